"""Detect gaps and outliers in the price history."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.amounts import usd_value
from tradekeel.functions.literals import exprs
from tradekeel.functions.times import hour_number, hour_start
from tradekeel.operators.lookup import lookup_join
from tradekeel.operators.ranking import with_running_totals
from tradekeel.scratch import materialize
from tradekeel.valuation.staging import get_latest_per_hour, get_valid_ticks

OUTLIER_FACTOR = 2


def price_gaps(ticks: DataFrame, staged_trades: DataFrame) -> DataFrame:
    """Find consecutive hours without a valid tick per coin, and count the trades in each gap.

    Each coin is checked from its first priced hour to the last hour in which any coin was priced.
    Ticks and trades are pre-aggregated by hour, so each window partition has one row per hour.
    """
    events = ticks.selectExpr(
        "coin", f"{hour_number('fetched_at')} AS hour", "true AS is_tick"
    ).unionByName(
        staged_trades.selectExpr(
            "coin", f"{hour_number('trade_time')} AS hour", "false AS is_tick"
        )
    )
    latest_hour = ticks.selectExpr(hour_number("max(fetched_at)")).scalar()
    hourly = (
        events.groupBy("coin", "hour")
        .agg(
            *exprs(
                "max(if(is_tick, hour, NULL)) AS priced",
                "count_if(NOT is_tick) AS trades",
            )
        )
        .withColumn("newest", latest_hour)
        .filter("hour <= newest")
        .selectExpr(
            "*", "max(priced) OVER (PARTITION BY coin ORDER BY hour) AS last_priced"
        )
    )
    intervals = (
        hourly.filter("last_priced IS NOT NULL")
        .groupBy("coin", "last_priced", "newest")
        .agg(F.expr("sum(if(priced IS NULL, trades, 0)) AS trades"))
        .selectExpr(
            "*",
            "lead(last_priced) OVER (PARTITION BY coin ORDER BY last_priced) AS next_priced",
        )
    )
    end_hour = "coalesce(next_priced, newest + 1)"
    return intervals.selectExpr(
        "coin",
        f"{hour_start('last_priced + 1')} AS gap_start",
        f"{hour_start(end_hour)} AS gap_end",
        f"{end_hour} - last_priced - 1 AS missing_hours",
        "next_priced IS NULL AS ongoing",
        "trades",
    ).filter("missing_hours > 0")


def compute_daily_median_prices(ticks: DataFrame) -> DataFrame:
    """Compute the exact lower median price per ``coin`` and ``price_date``.

    Spark's exact percentile keeps a group's values in one task's memory. To avoid that, a quantile
    sketch bounds the median to a band ten times wider than the sketch's error. Ticks outside the
    band are only counted, so only the prices inside it need sorting.
    """
    group_keys = ["coin", "price_date"]
    dated_ticks = ticks.selectExpr(
        "coin", "date(fetched_at) AS price_date", "price_usd"
    )
    bands = dated_ticks.groupBy(*group_keys).agg(
        F.expr("approx_percentile(double(price_usd), array(0.49, 0.51), 1000) AS band")
    )
    zone_expr = "int(double(price_usd) > band[1]) - int(double(price_usd) < band[0])"
    histogram = materialize(
        lookup_join(dated_ticks, bands, group_keys)
        .selectExpr(
            *group_keys,
            f"{zone_expr} AS zone",
            "if(zone = 0, price_usd, NULL) AS median_price_usd",
        )
        .groupBy(*group_keys, "zone", "median_price_usd")
        .agg(F.expr("count(*) AS ticks"))
    )
    cumulative = with_running_totals(
        histogram, group_keys, ["zone", "median_price_usd"], {"seen": "ticks"}
    )
    medians = cumulative.filter(
        "(seen_total + 1) div 2 BETWEEN seen - ticks + 1 AND seen"
    )
    return medians.selectExpr(*group_keys, "median_price_usd")


def flag_price_outliers(
    df: DataFrame, time_col: str, ticks: DataFrame, factor: int
) -> DataFrame:
    """Add the ``median_price_usd`` for the date of ``time_col`` and an ``is_outlier`` flag."""
    with_date = df.selectExpr("*", f"date({time_col}) AS price_date")
    is_outlier = f"price_usd > {factor} * median_price_usd OR {factor} * price_usd < median_price_usd"
    with_median = lookup_join(
        with_date, compute_daily_median_prices(ticks), ["coin", "price_date"], "inner"
    )
    return with_median.selectExpr("*", f"{is_outlier} AS is_outlier")


def price_outliers(ticks: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return ticks over ``factor`` times above or below the daily median, with a ``staged`` flag."""
    outliers = flag_price_outliers(ticks, "fetched_at", ticks, factor).filter(
        "is_outlier"
    )
    staged = get_latest_per_hour(ticks.select("id", "coin", "fetched_at"))
    return outliers.join(
        staged.selectExpr("id", "true AS staged"), "id", "left"
    ).selectExpr(
        "id",
        "coin",
        "fetched_at",
        "price_usd",
        "median_price_usd",
        "staged IS NOT NULL AS staged",
    )


def misvalued_trades(
    valued_trades: DataFrame, ticks: DataFrame, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Return trades valued at an outlier price, along with their value at the daily median."""
    flagged = flag_price_outliers(valued_trades, "price_fetched_at", ticks, factor)
    return flagged.filter("is_outlier").selectExpr(
        "trade_id",
        "user_id",
        "coin",
        "price_fetched_at",
        "price_usd",
        "median_price_usd",
        "trade_value_usd",
        f"{usd_value('quantity', 'median_price_usd')} AS value_at_median_usd",
    )


def feed_scorecard(raw_prices: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Count total, invalid, outlier and staged ticks per feed and day."""
    ticks = get_valid_ticks(raw_prices)
    ticks_by_kind = {
        "sent": raw_prices,
        "valid": ticks,
        "outlier": flag_price_outliers(ticks, "fetched_at", ticks, factor).filter(
            "is_outlier"
        ),
        "staged": get_latest_per_hour(ticks),
    }
    labeled_dfs = (
        df.selectExpr("source", "date(fetched_at) AS price_date", f"'{kind}' AS kind")
        for kind, df in ticks_by_kind.items()
    )
    return (
        reduce(DataFrame.unionByName, labeled_dfs)
        .groupBy("source", "price_date")
        .agg(
            *exprs(
                "count_if(kind = 'sent') AS ticks",
                "count_if(kind = 'sent') - count_if(kind = 'valid') AS invalid_ticks",
                "count_if(kind = 'outlier') AS outlier_ticks",
                "count_if(kind = 'staged') AS staged_ticks",
            )
        )
    )
