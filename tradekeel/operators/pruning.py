"""Pushdown filters that enable Parquet data skipping when a job needs only a subset of keys.

A join alone would scan every row. Rows are stored in load order, so file names, ids and timestamps
are clustered and row group statistics can prune most of the table. Any number of keys is covered by
a bounded number of ranges, and an old outlier key gets its own range. The ranges are collected to
the driver first because a subquery would not be pushed down to the scan.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradekeel.functions.literals import exprs, text, string_literals
from tradekeel.functions.times import hour_number, hour_start
from tradekeel.operators.lookup import lookup_join
from tradekeel.operators.ranking import get_top_n_per_key
from tradekeel.operators.sizing import is_known_empty
from tradekeel.schemas import DAY_COLUMN
from tradekeel.scratch import materialize

MAX_LISTED_NAMES = 1000
MAX_RANGES = 64
MAX_PREFIX_LENGTH = 64

# An integer's bucket ids, from coarsest to finest. The first bucket contains all values.
_NUMERIC_BUCKETS = (
    "array(0L) || transform(sequence(63, 3, -3), n -> shiftright(bigint(value), n))"
)


def filter_by_names(df: DataFrame, column: str, filter_values: DataFrame) -> DataFrame:
    """Keep rows whose string in ``column`` appears in the same column of ``filter_values``.

    Pushes down an IN list, or range predicates if there are more than ``MAX_LISTED_NAMES`` names.
    """
    if is_known_empty(df):
        return df
    names = filter_values.filter(f"{column} IS NOT NULL").select(column).distinct()
    collected_names = [name for (name,) in names.take(MAX_LISTED_NAMES + 1)]
    if len(collected_names) > MAX_LISTED_NAMES:
        names = materialize(names)
        return lookup_join(
            filter_by_value_ranges(df, column, names), names, [column], "left_semi"
        )
    return df.filter(
        f"{column} IN ({string_literals(collected_names)})"
        if collected_names
        else "false"
    )


def filter_by_value_ranges(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Keep rows whose string or integer ``column`` is null or within ranges covering ``values``.

    If ``values`` holds strings, it is scanned twice.
    """
    if is_known_empty(df):
        return df
    ranges = (
        [text(bound) if isinstance(bound, str) else f"{bound}L" for bound in bounds]
        for bounds in _compute_covering_ranges(values)
    )
    predicates = (f"({column} >= {low} AND {column} <= {high})" for low, high in ranges)
    return df.filter(" OR ".join([f"{column} IS NULL", *predicates]))


def filter_by_time_ranges(
    df: DataFrame, column: str, ranges: Sequence[tuple[str, str]]
) -> DataFrame:
    """Keep rows whose timestamp in ``column`` falls within any ``[start, end)`` range.

    Parquet can skip other days only if the table was read ``with_day``.
    """
    time_predicates = (
        f"({column} >= {start} AND {column} < {end})" for start, end in ranges
    )
    day_predicates = (
        f"({DAY_COLUMN} >= date({start}) AND {DAY_COLUMN} <= date({end}))"
        for start, end in ranges
    )
    if DAY_COLUMN in df.columns:
        df = df.filter(" OR ".join([f"{DAY_COLUMN} IS NULL", *day_predicates])).drop(
            DAY_COLUMN
        )
    return df.filter(" OR ".join(time_predicates) or "false")


def filter_by_hour_ranges(
    df: DataFrame, column: str, timestamps: DataFrame, margin: int = 0
) -> DataFrame:
    """Keep rows whose ``column`` falls within hour-aligned ranges covering ``timestamps``.

    Each range is padded by ``margin`` hours on both sides.
    """
    if is_known_empty(df):
        return df.drop(DAY_COLUMN)
    (time_col,) = timestamps.columns
    ranges: list[list[int]] = []
    for first, last in _compute_covering_ranges(
        timestamps.selectExpr(hour_number(time_col)).distinct()
    ):
        if not ranges or first - margin > ranges[-1][1]:
            ranges.append([first - margin, 0])
        ranges[-1][1] = last + margin + 1
    return filter_by_time_ranges(
        df,
        column,
        [(hour_start(f"{start}L"), hour_start(f"{end}L")) for start, end in ranges],
    )


def _compute_covering_ranges(values: DataFrame) -> list[tuple]:
    """Return each bucket's min and max, at the finest granularity within about ``MAX_RANGES``."""
    ((_, dtype),) = values.dtypes
    non_null = values.toDF("value").filter("value IS NOT NULL")
    return (
        _compute_string_ranges(non_null)
        if dtype == "string"
        else _compute_numeric_ranges(non_null)
    )


def _compute_string_ranges(values: DataFrame) -> list[tuple]:
    """Return min and max per prefix. Spark sorts for a string min, so the length is chosen first."""
    buckets = values.groupBy(*exprs(f"left(value, {_choose_prefix_length(values)})"))
    bounds = buckets.agg(*exprs("min(value) AS low", "max(value) AS high"))
    return sorted((bucket.low, bucket.high) for bucket in bounds.collect())


def _choose_prefix_length(values: DataFrame) -> int:
    """Return the longest prefix length that yields at most about ``MAX_RANGES`` distinct prefixes.

    Counts are approximate, so each task holds only small sketches. The ranges cover every value
    regardless of the length chosen.
    """
    lengths = f"sequence(0, least(length(value), {MAX_PREFIX_LENGTH}))"
    prefix_counts = (
        values.selectExpr("value", f"explode({lengths}) AS cut")
        .groupBy(*exprs("cut", "cut = length(value)"))
        .agg(*exprs("approx_count_distinct(left(value, cut))"))
        .collect()
    )

    def count_prefixes(length: int) -> int:
        # A string shorter than the prefix length counts as its own prefix.
        return sum(
            n
            for prefix_len, is_full_value, n in prefix_counts
            if prefix_len == length or is_full_value and prefix_len < length
        )

    return max(
        n for n in range(MAX_PREFIX_LENGTH + 1) if count_prefixes(n) <= MAX_RANGES
    )


def _compute_numeric_ranges(values: DataFrame) -> list[tuple]:
    buckets = (
        values.selectExpr("value", f"posexplode({_NUMERIC_BUCKETS}) AS (level, cell)")
        .groupBy("level", "cell")
        .agg(*exprs("min(value) AS low", "max(value) AS high"))
    )
    ranges_by_level = defaultdict(list)
    for bucket in get_top_n_per_key(
        buckets, ["level"], ["low"], MAX_RANGES + 1
    ).collect():
        ranges_by_level[bucket.level].append((bucket.low, bucket.high))
    eligible_levels = [
        level for level, ranges in ranges_by_level.items() if len(ranges) <= MAX_RANGES
    ]
    return sorted(ranges_by_level[max(eligible_levels, default=0)])
