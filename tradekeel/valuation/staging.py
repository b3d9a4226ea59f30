"""Staging models for normalized trades and prices deduplicated by coin and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.times import hour_number, seconds_between
from tradekeel.operators.ranking import get_latest_per_key

NORMALIZED_COIN = "upper(trim(coin))"
IS_STAGED = "quantity > 0"
# Break timestamp ties by id, so the last tick loaded is treated as the latest.
TICK_ORDER = ("fetched_at", "id")


def normalize_trades(raw_trades: DataFrame) -> DataFrame:
    """Trim ``user_id``, ``coin`` and ``side``, then uppercase ``coin`` and lowercase ``side``."""
    column_exprs = {
        "user_id": "trim(user_id)",
        "coin": NORMALIZED_COIN,
        "side": "lower(trim(side))",
    }
    return raw_trades.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


def stage_trades(raw_trades: DataFrame) -> DataFrame:
    """Return normalized trades with a positive quantity and non-null user, coin and trade time.

    Duplicates, unknown coins and missing sides are kept so that assertions can report them.
    """
    not_null = "user_id IS NOT NULL AND coin IS NOT NULL AND trade_time IS NOT NULL"
    return normalize_trades(
        raw_trades.filter(f"{IS_STAGED} AND {not_null}").drop("raw_quantity")
    )


def get_valid_ticks(raw_prices: DataFrame) -> DataFrame:
    """Keep ticks with a positive price and non-null coin, normalizing ``coin`` as for trades."""
    valid_ticks = raw_prices.filter("price_usd > 0 AND coin IS NOT NULL")
    return valid_ticks.withColumn("coin", F.expr(NORMALIZED_COIN))


def get_latest_per_hour(ticks: DataFrame) -> DataFrame:
    """Return the latest tick per coin and clock hour, preserving all columns."""
    ticks_with_hour = ticks.selectExpr("*", f"{hour_number('fetched_at')} AS _hour")
    return get_latest_per_key(ticks_with_hour, ["_hour", "coin"], TICK_ORDER).drop(
        "_hour"
    )


def stage_prices(raw_prices: DataFrame) -> DataFrame:
    """Deduplicate retries and overlapping feeds to one valid price per coin and clock hour."""
    hourly_prices = get_latest_per_hour(get_valid_ticks(raw_prices))
    return hourly_prices.select("coin", "fetched_at", "price_usd", "source")


def get_current_prices(raw_prices: DataFrame) -> DataFrame:
    """Return each coin's latest valid price as ``current_price_usd``, regardless of age."""
    return get_latest_per_key(
        get_valid_ticks(raw_prices), ["coin"], TICK_ORDER
    ).selectExpr("coin", "price_usd AS current_price_usd", "fetched_at", "source")


def with_price_age(prices: DataFrame) -> DataFrame:
    """Add ``age_seconds``, each price's lag behind the latest ``fetched_at`` across all coins."""
    max_fetched_at = prices.selectExpr("max(fetched_at)").scalar()
    return prices.withColumn("_newest", max_fetched_at).selectExpr(
        *prices.columns, f"{seconds_between('fetched_at', '_newest')} AS age_seconds"
    )
