"""USD trade valuation and aggregate reports on valued trades."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tradekeel.functions.amounts import usd_sum, usd_value
from tradekeel.functions.literals import exprs
from tradekeel.operators.nearest import nearest_join
from tradekeel.operators.pruning import filter_by_hour_ranges
from tradekeel.schemas import TRADE_KEY, TRADE_VALUES
from tradekeel.valuation.staging import IS_STAGED, normalize_trades, stage_prices

PRICE_TOLERANCE = timedelta(minutes=15)
BACKFILL_TOLERANCE = timedelta(minutes=60)
IS_PRICED = "price_usd IS NOT NULL"


def get_prices_for_trades(trades: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Return staged prices within an hour of any trade, without scanning the full price history."""
    return stage_prices(
        filter_by_hour_ranges(raw_prices, "fetched_at", trades.select("trade_time"), 1)
    )


def with_nearest_price(
    trades: DataFrame, staged_prices: DataFrame, tolerance: timedelta = PRICE_TOLERANCE
) -> DataFrame:
    """Join each trade to its coin's staged price nearest to ``trade_time`` and add its USD value."""
    prices = staged_prices.selectExpr(
        "coin", "price_usd", "fetched_at AS price_fetched_at"
    )
    joined = nearest_join(
        trades, prices, ["coin"], "trade_time", "price_fetched_at", tolerance
    )
    return joined.withColumnRenamed("gap_seconds", "price_lag_seconds").selectExpr(
        "*", f"{usd_value('quantity', 'price_usd')} AS trade_value_usd"
    )


def value_trades(
    staged_trades: DataFrame,
    staged_prices: DataFrame,
    tolerance: timedelta = PRICE_TOLERANCE,
) -> DataFrame:
    """Build the valued-trades mart, keeping unmatched trades with a null price and value."""
    trades = staged_trades.selectExpr("id AS trade_id", *TRADE_KEY)
    return with_nearest_price(trades, staged_prices, tolerance).selectExpr(
        *TRADE_VALUES.columns
    )


def backfill_price_gaps(
    staged_trades: DataFrame,
    staged_prices: DataFrame,
    tolerance: timedelta = BACKFILL_TOLERANCE,
) -> DataFrame:
    """Value trades using a wider tolerance and record the match type in ``price_match``.

    The nearest price doesn't depend on the tolerance, so one join covers both tolerances.
    """
    return value_trades(staged_trades, staged_prices, tolerance).selectExpr(
        "*",
        f"""CASE
            WHEN price_lag_seconds <= {PRICE_TOLERANCE.total_seconds()} THEN 'standard'
            WHEN {IS_PRICED} THEN 'backfilled'
            ELSE 'escalate'
        END AS price_match""",
    )


def price_coverage(valued_trades: DataFrame) -> DataFrame:
    """Compute price coverage, unpriced quantity and mean price lag per coin and day."""
    return valued_trades.groupBy(*exprs("coin", "date(trade_time) AS trade_date")).agg(
        *exprs(
            "count(*) AS trades",
            "count(price_usd) AS priced_trades",
            "count(price_usd) / count(*) AS coverage",
            f"try_sum(if({IS_PRICED}, 0, quantity)) AS unpriced_quantity",
            "avg(price_lag_seconds) AS mean_lag_seconds",
        )
    )


def daily_coin_volume(valued_trades: DataFrame) -> DataFrame:
    """Aggregate trade and trader counts, quantity by side, USD volume and VWAP per coin and day."""
    volume_expr = usd_sum("trade_value_usd", IS_PRICED)
    return valued_trades.groupBy(*exprs("coin", "date(trade_time) AS trade_date")).agg(
        *exprs(
            "count(*) AS trades",
            "count(DISTINCT user_id) AS traders",
            "try_sum(if(side = 'buy', quantity, 0)) AS buy_quantity",
            "try_sum(if(side = 'sell', quantity, 0)) AS sell_quantity",
            f"{volume_expr} AS volume_usd",
            f"double({volume_expr}) / try_sum(if({IS_PRICED}, quantity, NULL)) AS average_price_usd",
        )
    )


def reconcile_batches(raw_trades: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """Count raw rows by validation and pricing outcome and sum USD value per source file."""
    normalized_trades = normalize_trades(raw_trades.filter("source_file IS NOT NULL"))
    is_staged_and_priced = f"{IS_STAGED} AND {IS_PRICED}"
    return (
        with_nearest_price(normalized_trades, staged_prices)
        .groupBy("source_file")
        .agg(
            *exprs(
                "count(*) AS raw_rows",
                "count_if(quantity IS NULL AND raw_quantity IS NULL) AS no_quantity",
                "count_if(quantity IS NULL AND raw_quantity IS NOT NULL) AS unreadable",
                "count_if(quantity <= 0) AS not_positive",
                f"count_if({is_staged_and_priced}) AS priced",
                f"count_if({IS_STAGED} AND price_usd IS NULL) AS unpriced",
                f"{usd_sum('trade_value_usd', is_staged_and_priced, if_none='0')} AS value_usd",
            )
        )
    )
