"""Column assertions for the staging models and marts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tradekeel.functions.literals import text
from tradekeel.operators.assertions import Assertions, count_failures
from tradekeel.schemas import COINS, SIDES

MODEL_ASSERTIONS = {
    "stage_trades": Assertions(
        not_null=("id", "user_id", "coin", "side", "quantity", "trade_time"),
        unique=("id",),
        accepted_values={"coin": COINS, "side": SIDES},
    ),
    "stage_hourly_prices": Assertions(not_null=("coin", "price_usd", "fetched_at")),
    "value_trades": Assertions(
        not_null=("trade_id", "user_id", "coin", "quantity", "trade_time"),
        unique=("trade_id",),
    ),
    "portfolio_value": Assertions(not_null=("user_id", "coin")),
}


def assert_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the result of every assertion for each of the given models."""
    results = (
        count_failures(df, MODEL_ASSERTIONS[name]).selectExpr(
            f"{text(name)} AS model", "*"
        )
        for name, df in models.items()
    )
    return reduce(DataFrame.unionByName, results)
