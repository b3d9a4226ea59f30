"""Realized gains using first-in, first-out (FIFO) matching."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tradekeel.functions.amounts import net_usd_sum, signed_amount, usd_value
from tradekeel.functions.literals import exprs, string_literals
from tradekeel.operators.ranking import with_running_totals
from tradekeel.schemas import AMOUNT, POSITION_KEY, SIDES
from tradekeel.scratch import materialize
from tradekeel.valuation.trades import BACKFILL_TOLERANCE, IS_PRICED, with_nearest_price


def fifo_realized_gains(
    staged_trades: DataFrame,
    staged_prices: DataFrame,
    tolerance: timedelta = BACKFILL_TOLERANCE,
) -> DataFrame:
    """Split each position's net cost into realized gain and open cost basis.

    Only buys and sells with a price within ``tolerance`` are included. No explicit lot matching is
    needed: FIFO closes exactly the first ``min(bought, sold)`` units on each side, so a trade's
    closed quantity follows from its side's running total. The gain is the value of closed sales
    minus the cost of closed purchases.
    """
    priced_trades = materialize(
        with_nearest_price(
            staged_trades.filter(f"side IN ({string_literals(SIDES)})"),
            staged_prices,
            tolerance,
        )
        .filter(IS_PRICED)
        .select(*POSITION_KEY, "trade_time", "id", "side", "quantity", "price_usd")
    )
    running_totals = with_running_totals(
        priced_trades,
        POSITION_KEY,
        ["trade_time", "id"],
        {
            "bought": "if(side = 'buy', quantity, 0)",
            "sold": "if(side = 'sell', quantity, 0)",
        },
    )
    excess_quantity = "if(side = 'buy', bought, sold) - least(bought_total, sold_total)"
    allocations = (
        running_totals.selectExpr(
            "*",
            f"cast(least(quantity, greatest({excess_quantity}, 0)) AS {AMOUNT}) AS unpaired",
        )
        .selectExpr(
            "*",
            f"cast(quantity - unpaired AS {AMOUNT}) AS paired",
            f"-{signed_amount('paired')} AS closed",
            f"{signed_amount('unpaired')} AS held",
        )
        .selectExpr(
            "*",
            f"{usd_value('closed', 'price_usd')} AS proceeds",
            f"{usd_value('held', 'price_usd')} AS held_cost",
        )
    )
    return allocations.groupBy(*POSITION_KEY).agg(
        *exprs(
            "try_sum(if(side = 'buy', paired, 0)) AS matched_quantity",
            f"{net_usd_sum('closed', 'price_usd', 'proceeds')} AS realized_gain_usd",
            "try_sum(held) AS open_quantity",
            f"{net_usd_sum('held', 'price_usd', 'held_cost')} AS open_cost_usd",
        )
    )
