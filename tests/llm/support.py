"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba che di fo gu ha ki lé mo nu ö pa qui ro su ta ve wi xo zu".split()


def generate_words(count: int, seed: int) -> list[str]:
    """Generate ``count`` random words. Shorter words repeat more often."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    """Join the output of ``generate_words`` into sentences and lines."""
    rng = random.Random(-seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=count)
    return "".join(
        word + sep for word, sep in zip(generate_words(count, seed), separators)
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(spark: SparkSession, rows: Iterable[str | None | dict]) -> DataFrame:
    """Build a documents DataFrame from texts or dicts of column overrides. Ids start at 0."""
    documents = []
    for doc_id, row in enumerate(rows):
        overrides = row if isinstance(row, dict) else {"text": row}
        length = len(overrides.get("text") or "")
        documents.append(
            dict(doc_id=doc_id, lang="en", source="web", n_chars=length) | overrides
        )
    return make_df(spark, DOCUMENTS_SCHEMA, documents)


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}
