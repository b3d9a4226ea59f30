"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization.

The operators take a DataFrame of documents (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``) and read only the columns they need, so extra columns can't cause name collisions. Each
row is a separate document, even if its ID is null or duplicated. Null text is treated as empty.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
