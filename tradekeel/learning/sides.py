"""Impute the side (buy or sell) of trades where it is missing."""

from datetime import datetime

from pyspark.sql import DataFrame

from tradekeel.functions.literals import exprs, string_literals, timestamp
from tradekeel.operators.lookup import lookup_join
from tradekeel.schemas import SIDES
from tradekeel.scratch import materialize

_HAS_SIDE = f"side IN ({string_literals(SIDES)})"


def impute_missing_side(staged_trades: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict ``side`` where it is null and, for evaluation, for labeled trades from ``cutoff`` on.

    Accounts have a persistent buy or sell bias. The model is beta-binomial: each account's buy rate
    before ``cutoff`` is shrunk toward the overall rate, more so for accounts with fewer trades.
    """
    cutoff_ts = timestamp(cutoff)
    account_stats = materialize(
        staged_trades.filter(f"{_HAS_SIDE} AND trade_time < {cutoff_ts}")
        .groupBy("user_id")
        .agg(
            *exprs(
                "double(count(*)) AS trades", "double(count_if(side = 'buy')) AS buys"
            )
        )
    )
    prior_mean, prior_weight = _fit_prior(account_stats)
    to_score = staged_trades.filter(
        f"side IS NULL OR ({_HAS_SIDE} AND trade_time >= {cutoff_ts})"
    )
    buy_probability = f"coalesce((buys + {prior_mean * prior_weight}D) / (trades + {prior_weight}D), {prior_mean}D)"
    return lookup_join(to_score, account_stats, ["user_id"]).selectExpr(
        "id",
        "side",
        f"if({buy_probability} >= 0.5, 'buy', 'sell') AS predicted_side",
        f"{buy_probability} AS buy_probability",
    )


def _fit_prior(account_stats: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean buy rate and its weight, as a pseudocount of trades.

    Uses the method of moments: higher within-account correlation gives a weaker prior.
    """
    moments = (
        "count(*)",
        "avg(buys / trades)",
        "avg(buys / trades * (buys - 1) / (trades - 1))",
    )
    count, mean, second_moment = (
        account_stats.filter("trades > 1").selectExpr(*moments).first()
    )
    if not count or mean in (0, 1):
        return 0.5, 2.0
    correlation = min(max((second_moment - mean**2) / (mean * (1 - mean)), 0.001), 0.5)
    return round(mean, 6), round(1 / correlation - 1, 6)
