"""Data-quality queries that run against a snapshot folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tradekeel.ingest.deliveries import with_headers
from tradekeel.operators.assertions import get_failing_rows
from tradekeel.quality import (
    arrivals,
    batches,
    prices,
    registry,
    resends,
    samples,
    sketches,
)
from tradekeel.quality.models import MODEL_ASSERTIONS
from tradekeel.schemas import (
    CATALOG_COLUMNS,
    PRICES,
    REGISTRY,
    TRADE_FILE_LINES,
    TRADE_FILES,
    TRADES,
)
from tradekeel.sources.snapshot import Snapshot, read_tables
from tradekeel.valuation import staging
from tradekeel.valuation.queries import stage_trades, value_trades


def check_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Check each delivered file's header against the five trade columns."""
    files = with_headers(*read_tables(spark, folder, TRADE_FILES, TRADE_FILE_LINES))
    return batches.check_schema_drift(files)


def check_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Check each loaded file's duplicate ratio."""
    return batches.check_duplicate_rows(_trades(spark, folder))


def check_quantity_types(spark: SparkSession, folder: str) -> DataFrame:
    """Check each loaded file for unparseable quantities."""
    return batches.check_quantity_types(_trades(spark, folder))


def check_volume_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Check each loaded file's row count against the trailing seven-day baseline."""
    return batches.check_volume_anomaly(_trades(spark, folder))


def clean_volume_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Flag low-volume files, including those masked by other small files in the baseline."""
    return batches.clean_volume_baseline(_trades(spark, folder))


def assertion_failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged trades that fail a column assertion, with their source files."""
    failing = get_failing_rows(
        stage_trades(spark, folder), MODEL_ASSERTIONS["stage_trades"]
    )
    return failing.selectExpr(
        "id", "column_name", "assertion", "bad_value", "source_file"
    )


def check_trade_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the trade table's stored schema against the registry."""
    snapshot = Snapshot(spark, folder)
    stored_trades = snapshot.read_as_stored(TRADES)
    return registry.check_table(stored_trades, TRADES.name, snapshot.read(REGISTRY))


def check_live_schemas(
    spark: SparkSession, folder: str, table_names: Collection[str] | None = None
) -> DataFrame:
    """Validate the given tables (default: all live or registered tables) against the registry."""
    snapshot = Snapshot(spark, folder)
    entries = snapshot.read(REGISTRY)
    if table_names is not None:
        entries = entries.filter(entries.table_name.isin(*table_names))
    live_tables = {
        name: snapshot.read_as_stored(table)
        for name, table in snapshot.live_tables().items()
        if table_names is None or name in table_names
    }
    return registry.check_tables(live_tables, entries)


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the schema differences between the catalog and the registry."""
    return registry.schema_diff(*read_tables(spark, folder, CATALOG_COLUMNS, REGISTRY))


def sample_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to five sample rows per loaded file and issue type."""
    return samples.sample_bad_rows(_trades(spark, folder))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return trades duplicated within a file, with the id that deduplication would keep."""
    return samples.duplicate_groups(_trades(spark, folder))


def sample_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to five duplicated trades per loaded file."""
    return samples.sample_duplicates(_trades(spark, folder))


def recover_unit_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Propose numeric values for quantities with a unit suffix."""
    return samples.recover_unit_quantities(_trades(spark, folder))


def cross_file_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return trades that were loaded from more than one file."""
    return resends.cross_file_duplicates(_trades(spark, folder))


def resend_file_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster files transitively linked by shared trades, so a replay counts as one incident."""
    return resends.resend_file_clusters(_trades(spark, folder))


def missing_trade_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates for which each venue has not delivered a file."""
    return arrivals.missing_trade_files(
        *read_tables(spark, folder, TRADES, TRADE_FILES)
    )


def late_trade_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of ingestion delays, in days, for each trade date."""
    return arrivals.late_trade_report(_trades(spark, folder))


def price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of consecutive hours in which a coin had no price."""
    raw_prices, raw_trades = read_tables(spark, folder, PRICES, TRADES)
    return prices.price_gaps(
        staging.get_valid_ticks(raw_prices), staging.stage_trades(raw_trades)
    )


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return ticks above twice or below half their coin's daily median."""
    return prices.price_outliers(
        staging.get_valid_ticks(Snapshot(spark, folder).read(PRICES))
    )


def misvalued_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return trades whose USD value was computed from an outlier tick."""
    ticks = staging.get_valid_ticks(Snapshot(spark, folder).read(PRICES))
    return prices.misvalued_trades(value_trades(spark, folder), ticks)


def feed_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, invalid, outlier and staged ticks per price feed and day."""
    return prices.feed_scorecard(Snapshot(spark, folder).read(PRICES))


def approx_active_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and weekly distinct traders per coin."""
    return sketches.estimate_active_traders(stage_trades(spark, folder))


def approx_trade_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of USD trade size per coin."""
    return sketches.estimate_trade_quantiles(value_trades(spark, folder))


def approx_heavy_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with at least one percent of all trades, using approximate counts."""
    return sketches.find_heavy_traders(stage_trades(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null counts and approximate distinct counts per trade column and ingest date."""
    return sketches.profile_columns(_trades(spark, folder))


def _trades(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).read(TRADES)
