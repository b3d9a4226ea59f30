"""Valuation queries that run against a snapshot folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradekeel.schemas import PRICES, TRADES
from tradekeel.sources.snapshot import Snapshot, read_tables
from tradekeel.valuation import fifo, portfolios, staging, trades


def stage_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and filter raw trades into the staging model."""
    return staging.stage_trades(Snapshot(spark, folder).read(TRADES))


def stage_hourly_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid price per coin and clock hour."""
    return staging.stage_prices(Snapshot(spark, folder).read(PRICES))


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each coin's current price and the age of that price."""
    return staging.with_price_age(
        staging.get_current_prices(Snapshot(spark, folder).read(PRICES))
    )


def value_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Value staged trades at the nearest hourly price within 15 minutes."""
    return trades.value_trades(*_read_staged_tables(spark, folder))


def backfill_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Value staged trades at the nearest price within an hour and flag the rest for escalation."""
    return trades.backfill_price_gaps(*_read_staged_tables(spark, folder))


def price_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much trading has no USD value, per coin and day."""
    return trades.price_coverage(value_trades(spark, folder))


def daily_coin_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return each coin's daily trading activity and USD volume."""
    return trades.daily_coin_volume(value_trades(spark, folder))


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dropped, unpriced and valued row counts and the total value for each file."""
    raw_trades, raw_prices = read_tables(spark, folder, TRADES, PRICES)
    return trades.reconcile_batches(raw_trades, staging.stage_prices(raw_prices))


def net_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return net quantity and cost per account and coin, with the number of costed trades."""
    return portfolios.net_positions(value_trades(spark, folder))


def portfolio_value(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 3, 31, 8)
) -> DataFrame:
    """Return each account's holdings and cost per coin, marked to the latest price."""
    return portfolios.portfolio_value(
        *read_tables(spark, folder, TRADES, PRICES), as_of
    )


def portfolio_as_of(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 3, 27, 8)
) -> DataFrame:
    """Return the portfolios as they would have been reported at ``cutoff``."""
    return portfolios.portfolio_as_of(
        *read_tables(spark, folder, TRADES, PRICES), cutoff
    )


def daily_position_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each position's running quantity and end-of-day value for every day it traded."""
    raw_trades, raw_prices = read_tables(spark, folder, TRADES, PRICES)
    return portfolios.daily_position_history(
        staging.stage_trades(raw_trades), raw_prices
    )


def account_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's long, short and total market value."""
    raw_trades, raw_prices = read_tables(spark, folder, TRADES, PRICES)
    return portfolios.account_totals(staging.stage_trades(raw_trades), raw_prices)


def top_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest holders of each coin."""
    return portfolios.top_holders(stage_trades(spark, folder))


def repair_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how removing all in-file duplicates would change each position, before approval."""
    return portfolios.repair_impact(*read_tables(spark, folder, TRADES, PRICES))


def fifo_realized_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each position's realized gain and open cost basis using FIFO matching."""
    return fifo.fifo_realized_gains(*_read_staged_tables(spark, folder))


def _read_staged_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    raw_trades, raw_prices = read_tables(spark, folder, TRADES, PRICES)
    return staging.stage_trades(raw_trades), staging.stage_prices(raw_prices)
