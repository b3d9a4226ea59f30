"""Queries over pending input data in a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradekeel.ingest import deliveries, payloads
from tradekeel.operators.ranking import number_rows_per_group
from tradekeel.schemas import (
    PRICE_PAYLOADS,
    RECEIPTS,
    TRADE_FILE_LINES,
    TRADE_FILES,
    TRADE_KEY,
    TRADES,
)
from tradekeel.scratch import new_scratch_path
from tradekeel.sources import csv_export
from tradekeel.sources.snapshot import Snapshot


def parse_trade_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all delivered rows cast to the trade table's types, with lineage columns."""
    columns = [name for name in TRADES.columns if name != "id"]
    rows = deliveries.cast_rows(Snapshot(spark, folder).deliveries())
    return rows.selectExpr("delivery_id", "line_no", *columns)


def validate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each delivery against the trade table's constraints and report error counts."""
    return deliveries.validate(Snapshot(spark, folder).deliveries()).selectExpr(
        "delivery_id",
        "source_file",
        "data_rows",
        *deliveries.ROW_ERROR_CONDITIONS,
        "bad_rows",
        "first_bad_line",
        "accepted",
    )


def verify_alias_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each delivery's alias column was mapped to ``user_id``."""
    return deliveries.summarize_alias_mapping(Snapshot(spark, folder).deliveries())


def sample_null_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to five lines with a null ``user_id`` per delivery."""
    return deliveries.sample_null_users(Snapshot(spark, folder).deliveries())


def redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trades each pending correction would add to or remove from its loaded file."""
    snapshot = Snapshot(spark, folder)
    return deliveries.redelivery_diff(snapshot.deliveries(), snapshot.read(TRADES))


def normalize_price_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return one valid USD price per fetch and coin."""
    ticks = payloads.explode_price_ticks(_read_fetches(spark, folder))
    return ticks.selectExpr("fetch_id", "coin", "price_usd", "fetched_at", "source")


def hourly_price_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Check the completeness of each pending price fetch without loading it."""
    return payloads.check_completeness(_read_fetches(spark, folder))


def export_daily_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export all trades as daily CSV files and read them back."""
    export_path = new_scratch_path(spark, "export")
    csv_export.export_daily_csv(Snapshot(spark, folder).read(TRADES), export_path)
    return csv_export.read_export(spark, export_path)


def _read_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.deduplicate_fetches(Snapshot(spark, folder).read(PRICE_PAYLOADS))


def _with_archived_line_numbers(df: DataFrame, archived_lines: DataFrame) -> DataFrame:
    """Replace one-based file line numbers with the archive's line numbers where they differ."""
    is_irregular = F.expr("min(line_no) != 1 OR max(line_no) != count(*) AS irregular")
    if (
        archived_lines.groupBy("delivery_id")
        .agg(is_irregular)
        .filter("irregular")
        .isEmpty()
    ):
        return df
    line_mapping = number_rows_per_group(
        archived_lines.drop("line"), ["delivery_id"], ["line_no"]
    )
    return df.withColumnRenamed("line_no", "place").join(
        line_mapping, ["delivery_id", "place"]
    )
