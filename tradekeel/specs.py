"""Reference SQL specs that define each query's expected result, in DuckDB's dialect.

Each spec is in the ``sql`` folder next to its query's code and reads snapshot datasets as views.
Specs are written for clarity, not speed, and the tests compare the Spark jobs' output against them.
A ``{{name}}`` placeholder inlines another spec as a subquery.
"""

import re
from pathlib import Path

_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    return name in _SPEC_FILES


def render_spec_sql(name: str) -> str:
    """Return the SQL for spec ``name``, with referenced specs recursively inlined."""
    template = _SPEC_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_spec_sql(match[1])})", template
    )
