"""Duplicate detection and deduplication. Keys are compared with exact, null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradekeel.functions.literals import exprs
from tradekeel.operators.lookup import lookup_join


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicated keys with their row count (``copies``) and minimum id (``first_id``)."""
    key_counts = df.groupBy(*keys).agg(
        *exprs("count(*) AS copies", "min(id) AS first_id")
    )
    return key_counts.filter("copies > 1")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    Streaming ``dropDuplicates`` shuffles every duplicate to one task, whereas an aggregation
    combines them map-side. Rows in a micro-batch share one timestamp, so a row is new if its
    first-seen and last-seen timestamps match.
    """
    return (
        stream.selectExpr("*", "current_timestamp() AS _seen_at")
        .groupBy(*stream.columns)
        .agg(*exprs("min(_seen_at) = max(_seen_at) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate rows for each key, excluding the one with the lowest id.

    Duplicates are counted map-side and the result is joined back. Unlike a ranking window, this
    avoids sending all rows of a hot key to one task.
    """
    first_ids = find_duplicate_keys(df, keys).drop("copies")
    duplicates = lookup_join(df, first_ids, keys, "inner", nulls_equal=True)
    return duplicates.filter("id > first_id").drop("first_id")
