"""Run each streaming job to completion on a snapshot in a sandbox and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tradekeel import schemas
from tradekeel.functions.literals import exprs
from tradekeel.sources.snapshot import Snapshot
from tradekeel.streaming import incidents, prices, trades


def stream_trade_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest into an empty trade table and summarize the final loaded delivery of each file."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.sandbox()
    trades.start_trade_ingest(
        snapshot.landing(schemas.RECEIPTS), warehouse
    ).awaitTermination()
    trades_by_file = warehouse.read(schemas.TRADES).groupBy("source_file")
    quantities = trades_by_file.agg(*exprs("try_sum(quantity) AS total_quantity"))
    loads = warehouse.read(schemas.LOADS).join(quantities, "source_file", "left")
    return loads.selectExpr(
        "source_file",
        "delivery_id",
        "rows_loaded",
        "total_quantity",
        "duplicate_groups",
        "bad_quantities",
        "size(missing_columns) + size(unexpected_columns) = 0 AS header_ok",
    )


def stream_trade_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Return trades deduplicated within each source file."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.sandbox()
    trades.start_trade_dedupe(
        snapshot.stream(schemas.TRADES), warehouse
    ).awaitTermination()
    return warehouse.read(schemas.DISTINCT_TRADES)


def stream_trade_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Return every staged trade with its USD value."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.sandbox(schemas.PRICES)
    trades.start_trade_valuation(
        snapshot.stream(schemas.TRADES), warehouse
    ).awaitTermination()
    return warehouse.read(schemas.LIVE_TRADE_VALUES)


def stream_net_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net position per account and coin."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.sandbox()
    trades.start_net_positions(
        snapshot.stream(schemas.TRADES), warehouse
    ).awaitTermination()
    return warehouse.read(schemas.LIVE_POSITIONS)


def stream_hourly_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest price per coin and hour from the pending payloads."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.sandbox()
    payloads = snapshot.stream(schemas.PRICE_PAYLOADS)
    prices.start_hourly_prices(payloads, warehouse).awaitTermination()
    return warehouse.read(schemas.HOURLY_PRICES)


def stream_price_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's outages detected in the pending payloads."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.sandbox()
    payloads = snapshot.stream(schemas.PRICE_PAYLOADS)
    prices.start_price_outages(payloads, warehouse).awaitTermination()
    return warehouse.read(schemas.PRICE_OUTAGES)


def stream_incident_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Return one incident per file with issues, triaged using the default policy."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.sandbox()
    results = snapshot.stream(schemas.CHECK_RESULTS)
    incidents.start_incident_triage(results, warehouse).awaitTermination()
    return warehouse.read(schemas.LIVE_INCIDENTS)
