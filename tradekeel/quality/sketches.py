"""Single-scan profiling with mergeable sketches. Shuffle size doesn't grow with cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.literals import exprs, text
from tradekeel.schemas import TRADE_KEY
from tradekeel.valuation.trades import IS_PRICED

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# A percentile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# With this many counters, the error in a frequent item's count is below 0.05% of all rows.
FREQUENT_ITEM_COUNTERS = 4096
MERGE_BUCKETS = 256


def _distinct_sketch_expr(column: str) -> str:
    """Build a HyperLogLog sketch expression for ``column``.

    Values are hashed first to support any type and to count empty strings, which the sketch skips.
    """
    return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {DISTINCT_PRECISION})"


def estimate_active_traders(staged_trades: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct accounts per coin, both daily and over a trailing window of ``days`` days.

    The window estimate merges the daily sketches, so trades are read only once.
    """
    window_spec = f"""PARTITION BY coin ORDER BY unix_date(trade_date)
        RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"""
    return (
        staged_trades.groupBy(*exprs("coin", "date(trade_time) AS trade_date"))
        .agg(
            *exprs(
                "count(*) AS trades", f"{_distinct_sketch_expr('user_id')} AS traders"
            )
        )
        .selectExpr(
            "* EXCEPT (traders)",
            "hll_sketch_estimate(traders) AS day_traders",
            f"hll_sketch_estimate(hll_union_agg(traders) OVER ({window_spec})) AS week_traders",
        )
    )


def estimate_trade_quantiles(
    valued_trades: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate USD trade size percentiles per coin. Each result is the value of an actual trade."""
    value_expr = (
        "coalesce(double(trade_value_usd), double(quantity) * double(price_usd))"
    )
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        valued_trades.filter(IS_PRICED)
        .groupBy("coin")
        .agg(
            *exprs(
                "count(*) AS priced_trades",
                f"approx_percentile({value_expr}, array({probabilities}), {QUANTILE_ACCURACY}) AS sizes",
            )
        )
        .selectExpr("*", "posexplode(sizes) AS (index, value_usd)")
        .selectExpr(
            "coin",
            f"array({', '.join(map(str, percentiles))})[index] AS percentile",
            "priced_trades",
            "value_usd",
        )
    )


def find_heavy_traders(staged_trades: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every account with at least ``share`` of all trades, and none below half that share.

    Per-partition sketches are merged into buckets first, so no single task receives them all.
    """
    bucket_sketches = (
        staged_trades.selectExpr(
            "user_id", f"spark_partition_id() % {MERGE_BUCKETS} AS lane"
        )
        .groupBy("lane")
        .agg(
            *exprs(
                "count(*) AS trades",
                f"approx_top_k_accumulate(user_id, {FREQUENT_ITEM_COUNTERS}) AS sketch",
            )
        )
    )
    # Group by a constant to handle empty input, since merging zero sketches raises an error.
    merged = bucket_sketches.groupBy(F.lit(True)).agg(
        *exprs(
            "sum(trades) AS total_trades",
            f"approx_top_k_combine(sketch, {FREQUENT_ITEM_COUNTERS}) AS sketch",
        )
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {round(2 / share)})) AS (user_id, estimated_trades)",
        "total_trades",
    ).filter(f"estimated_trades >= {0.75 * share}D * total_trades")


def profile_columns(trades: DataFrame, columns: Sequence[str] = TRADE_KEY) -> DataFrame:
    """Return exact row and null counts and estimated distinct counts per ingest date and column."""
    profile_structs = ", ".join(
        f"struct({text(name)}, count(*), count(*) - count({name}), "
        f"hll_sketch_estimate({_distinct_sketch_expr(name)}))"
        for name in columns
    )
    return (
        trades.filter("ingested_at IS NOT NULL")
        .groupBy(F.expr("date(ingested_at) AS ingest_date"))
        .agg(F.expr(f"array({profile_structs}) AS profiles"))
        .selectExpr(
            "ingest_date",
            "inline(profiles) AS (column_name, row_count, null_count, distinct_values)",
        )
    )
