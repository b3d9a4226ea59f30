"""Positions per account and coin, and their market value.

Every job here aggregates trades per position first, so map-side partial aggregation keeps a skewed
account or coin from overloading a single task.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.amounts import signed_amount, usd_sum, usd_value
from tradekeel.functions.literals import exprs, timestamp
from tradekeel.operators.lookup import lookup_join
from tradekeel.operators.ranking import get_top_n_per_key, get_latest_per_key
from tradekeel.schemas import AMOUNT_SUM, POSITION_KEY, TRADE_KEY
from tradekeel.valuation.staging import (
    TICK_ORDER,
    get_current_prices,
    stage_prices,
    stage_trades,
    get_valid_ticks,
)
from tradekeel.valuation.trades import value_trades

NET_QUANTITY = f"try_sum({signed_amount('quantity')})"

# Counters that allow a stored position to be updated incrementally from changed trades.
BOOKKEEPING_COLUMNS = ("trades", "costed_trades")


def net_positions(valued_trades: DataFrame) -> DataFrame:
    """Compute net quantity and cost per position: buys add, sells subtract, other sides are zero.

    An unpriced buy or sell changes the quantity but has no cost, so a position with only such
    trades has a null cost. ``costed_trades`` counts all other trades.
    """
    deltas = valued_trades.selectExpr(
        *POSITION_KEY, "price_usd", f"{signed_amount('quantity')} AS moved"
    )
    costs = deltas.selectExpr(
        "*", f"if(moved = 0, 0, {usd_value('moved', 'price_usd')}) AS cost"
    )
    has_cost = "price_usd IS NOT NULL OR moved = 0"
    return costs.groupBy(*POSITION_KEY).agg(
        *exprs(
            "try_sum(moved) AS net_quantity",
            f"{usd_sum('cost', has_cost)} AS net_cost_usd",
            "count(*) AS trades",
            f"count_if({has_cost}) AS costed_trades",
        )
    )


def compute_net_holdings(staged_trades: DataFrame) -> DataFrame:
    """Compute only the net quantity per position, which requires no prices."""
    return staged_trades.groupBy(*POSITION_KEY).agg(
        F.expr(f"{NET_QUANTITY} AS net_quantity")
    )


def with_current_price(df: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Add the coin's ``current_price_usd``, null for a coin that was never priced."""
    prices = get_current_prices(raw_prices).select("coin", "current_price_usd")
    return lookup_join(df, prices, ["coin"]).selectExpr(
        *df.columns, "current_price_usd"
    )


def mark_to_market(
    positions: DataFrame, raw_prices: DataFrame, as_of: datetime
) -> DataFrame:
    """Add each position's current price and market value, with ``as_of`` as ``calculated_at``."""
    return with_current_price(positions, raw_prices).selectExpr(
        "*",
        f"{usd_value('net_quantity', 'current_price_usd')} AS position_value_usd",
        f"{timestamp(as_of)} AS calculated_at",
    )


def portfolio_value(
    raw_trades: DataFrame, raw_prices: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the portfolio mart directly from the raw tables in a single query plan."""
    positions = net_positions(
        value_trades(stage_trades(raw_trades), stage_prices(raw_prices))
    )
    return mark_to_market(positions.drop(*BOOKKEEPING_COLUMNS), raw_prices, as_of)


def portfolio_as_of(
    raw_trades: DataFrame, raw_prices: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build a point-in-time portfolio mart from the trades and ticks known at ``cutoff``."""
    cutoff_ts = timestamp(cutoff)
    return portfolio_value(
        raw_trades.filter(f"trade_time <= {cutoff_ts} AND ingested_at <= {cutoff_ts}"),
        raw_prices.filter(f"fetched_at <= {cutoff_ts}"),
        cutoff,
    )


def account_totals(staged_trades: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Return each account's open position counts and its long, short and total market value."""
    positions = with_current_price(
        compute_net_holdings(staged_trades), raw_prices
    ).selectExpr(
        "user_id",
        "net_quantity",
        "current_price_usd IS NOT NULL AS valued",
        f"{usd_value('net_quantity', 'current_price_usd')} AS worth",
    )
    return positions.groupBy("user_id").agg(
        *exprs(
            "count_if(net_quantity != 0) AS open_positions",
            "count_if(net_quantity != 0 AND NOT valued) AS unvalued_positions",
            f"{usd_sum('worth', 'valued AND net_quantity > 0', if_none='0')} AS long_value_usd",
            f"{usd_sum('worth', 'valued AND net_quantity < 0', if_none='0')} AS short_value_usd",
            f"{usd_sum('worth', 'valued', if_none='0')} AS total_value_usd",
        )
    )


def top_holders(staged_trades: DataFrame, limit: int = 10) -> DataFrame:
    """Return each coin's largest holders, with their share of all long holdings in that coin."""
    holders = compute_net_holdings(staged_trades).filter(
        "net_quantity > 0 AND coin IS NOT NULL"
    )
    coin_totals = holders.groupBy("coin").agg(F.expr("sum(net_quantity) AS held"))
    top_n = get_top_n_per_key(
        holders, ["coin"], [F.desc("net_quantity"), "user_id"], limit
    )
    return top_n.join(coin_totals, "coin").selectExpr(
        "coin",
        "place",
        "user_id",
        "net_quantity",
        "double(net_quantity) / double(held) AS share",
    )


def daily_position_history(
    staged_trades: DataFrame, raw_prices: DataFrame
) -> DataFrame:
    """Return each position's running quantity and closing value for every day it traded.

    The window runs over daily totals, so each partition has at most one row per calendar day.
    """
    running_total = (
        "sum(day_change) OVER (PARTITION BY user_id, coin ORDER BY trade_date)"
    )
    daily_positions = (
        staged_trades.groupBy(*POSITION_KEY, F.expr("date(trade_time) AS trade_date"))
        .agg(F.expr(f"{NET_QUANTITY} AS day_change"))
        .selectExpr("*", f"try_cast({running_total} AS {AMOUNT_SUM}) AS net_quantity")
    )
    return _with_close_price(daily_positions, raw_prices).selectExpr(
        *daily_positions.columns,
        "close_price_usd",
        f"{usd_value('net_quantity', 'close_price_usd')} AS position_value_usd",
    )


def _with_close_price(df: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Add the coin's latest price as of the end of ``trade_date``, with no staleness limit."""
    ticks = get_valid_ticks(raw_prices).selectExpr(
        "coin", "date(fetched_at) AS close_date", *TICK_ORDER, "price_usd"
    )
    closes = get_latest_per_key(ticks, ["close_date", "coin"], TICK_ORDER).selectExpr(
        "*",
        "lead(close_date) OVER (PARTITION BY coin ORDER BY close_date) AS next_date",
    )
    # Forward-fill each close until the next one. The latest is open-ended, so join it on coin only.
    filled = closes.selectExpr(
        "coin",
        "explode(sequence(close_date, next_date - 1)) AS trade_date",
        "price_usd",
    )
    latest_closes = closes.filter("next_date IS NULL").selectExpr(
        "coin", "close_date AS last_date", "price_usd AS last_price"
    )
    priced = lookup_join(
        lookup_join(df, filled, ["coin", "trade_date"]), latest_closes, ["coin"]
    )
    return priced.selectExpr(
        "*", "if(trade_date >= last_date, last_price, price_usd) AS close_price_usd"
    )


def repair_impact(raw_trades: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Compute how each position would change if trades were deduplicated within each file."""
    trade_counts = raw_trades.groupBy("source_file", *TRADE_KEY).agg(
        *exprs("count(*) AS copies", "if(source_file IS NULL, count(*), 1) AS kept")
    )

    def net_quantity_expr(count_expr: str) -> str:
        # Casting the count to decimal(13,0) preserves all eight decimal places in the product.
        total = f"try_sum({signed_amount('quantity')} * cast({count_expr} AS decimal(13,0)))"
        return f"try_cast({total} AS {AMOUNT_SUM})"

    positions = (
        stage_trades(trade_counts)
        .groupBy(*POSITION_KEY)
        .agg(
            *exprs(
                "sum(copies - kept) AS surplus_trades",
                f"{net_quantity_expr('copies')} AS net_quantity_before",
                f"{net_quantity_expr('kept')} AS net_quantity_after",
                f"{net_quantity_expr('kept - copies')} AS _change",
            )
        )
        .filter("surplus_trades > 0")
    )
    return with_current_price(positions, raw_prices).selectExpr(
        "* EXCEPT (_change, current_price_usd)",
        f"{usd_value('_change', 'current_price_usd')} AS value_change_usd",
    )
