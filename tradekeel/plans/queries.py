"""Dry runs: run each job in a sandbox warehouse seeded from a snapshot and return its result."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradekeel.functions.literals import exprs
from tradekeel.monitor import feedback
from tradekeel.monitor.issues import get_file_issues, with_daily_source_file
from tradekeel.monitor.replies import decide_by_replies
from tradekeel.plans import (
    daily,
    incremental,
    marts,
    monitoring,
    price_ingest,
    quantities,
    quarantine,
    repairs,
    setup,
)
from tradekeel.quality.batches import Thresholds, check_loads
from tradekeel.schemas import (
    ACTIONS,
    ASSERTION_RESULTS,
    CHECK_RESULTS,
    FEEDBACK,
    FETCHES,
    HANDLED_INCIDENTS,
    LOADS,
    OUTBOX,
    PORTFOLIOS,
    POSITION_KEY,
    PRICE_PAYLOADS,
    PRICES,
    RECEIPTS,
    REGISTRY,
    REPAIRED_QUANTITIES,
    REPLIES,
    TRADE_VALUES,
    TRADES,
)
from tradekeel.sources.snapshot import Snapshot
from tradekeel.valuation.portfolios import BOOKKEEPING_COLUMNS

# Dry runs default to a fixed timestamp so that their results are comparable.
RUN_TIME = datetime(2025, 4, 15, 8)
STRICTER_LIMITS = Thresholds(Decimal("0.02"), Decimal("0.4"), Decimal("0.8"))


def init_warehouse(
    spark: SparkSession, snapshot_dir: str, run_time: datetime = datetime(2025, 3, 31)
) -> DataFrame:
    """Initialize a warehouse from the snapshot's schema registry and return the registry."""
    location = Snapshot(spark, snapshot_dir).sandbox(REGISTRY).folder.path
    return setup.init_warehouse(spark, location, run_time).read(REGISTRY)


def ingest_price_payloads(
    spark: SparkSession, snapshot_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run price ingestion and return each loaded fetch with its completeness result."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = snapshot.sandbox(PRICES)
    payloads = snapshot.landing(PRICE_PAYLOADS).read(PRICE_PAYLOADS)
    price_ingest.ingest_price_payloads(warehouse, payloads, run_time)
    return warehouse.read(FETCHES)


def build_marts(
    spark: SparkSession, snapshot_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the models and return the results of the twenty column assertions."""
    warehouse = Snapshot(spark, snapshot_dir).sandbox(TRADES, PRICES)
    marts.build_marts(warehouse, run_time)
    return warehouse.read(ASSERTION_RESULTS)


def incremental_trade_values(
    spark: SparkSession, snapshot_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the valuations restated by ingesting pending prices and refreshing the mart."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = snapshot.sandbox(TRADES, PRICES)
    incremental.refresh_trade_values(warehouse)
    base_revision = warehouse.current().entry(TRADE_VALUES).revision
    price_ingest.ingest_price_payloads(
        warehouse, snapshot.read(PRICE_PAYLOADS), run_time
    )
    incremental.refresh_trade_values(warehouse)
    return incremental.restated_trades(
        warehouse.current().changes(TRADE_VALUES, base_revision)
    )


def monitor_with_policy(
    spark: SparkSession, snapshot_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the decision and removals for each file with issues, using the fixed policy."""
    warehouse = Snapshot(spark, snapshot_dir).sandbox(TRADES, CHECK_RESULTS)
    monitoring.run_monitor(warehouse, run_time)
    handled = warehouse.read(HANDLED_INCIDENTS)
    return handled.drop("batch_date", "action_id", "diagnosis", "action_taken")


def monitor_with_agent_replies(
    spark: SparkSession, snapshot_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the decision and removals for each file with issues, using agent replies."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = snapshot.sandbox(TRADES, CHECK_RESULTS)
    decide = partial(decide_by_replies, replies=snapshot.read(REPLIES))
    monitoring.run_monitor(warehouse, run_time, decide)
    return warehouse.read(HANDLED_INCIDENTS).drop("batch_date", "action_id", "cause")


def monitor_by_date(
    spark: SparkSession, snapshot_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return daily decisions and removals for a log without file names, using agent replies."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = snapshot.sandbox(TRADES, CHECK_RESULTS)
    decide = partial(
        decide_by_replies,
        replies=with_daily_source_file(snapshot.read(REPLIES), "batch_date"),
    )
    monitoring.run_monitor(warehouse, run_time, decide, by_date=True)
    issues = get_file_issues(
        with_daily_source_file(warehouse.read(CHECK_RESULTS), "checked_at")
    )
    failures = issues.groupBy("source_file").agg(
        *exprs("count_if(status = 'fail') AS failures")
    )
    return (
        warehouse.read(HANDLED_INCIDENTS)
        .join(failures, "source_file")
        .selectExpr(
            "batch_date AS check_date",
            "source_file",
            "failures",
            "issues - failures AS warnings",
            "decision",
            "confidence",
            "rows_removed",
            "rows_left",
        )
    )


def apply_approved_quantities(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the trade table after repairing quantities with units in approved files."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = snapshot.sandbox(TRADES, ACTIONS)
    quantities.apply_approved_quantities(warehouse, snapshot.read(FEEDBACK))
    approvals = warehouse.read(REPAIRED_QUANTITIES).select("id", "action_id")
    return warehouse.read(TRADES).join(approvals, "id", "left")


def quarantine_price_outliers(
    spark: SparkSession, snapshot_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each position's cost and value before and after quarantining outlier ticks."""
    warehouse = Snapshot(spark, snapshot_dir).sandbox(TRADES, PRICES)
    marts.build_marts(warehouse, run_time, steps=["marts"])
    baseline = warehouse.current()
    quarantine.quarantine_outliers(warehouse, run_time)
    join_keys = list(POSITION_KEY)
    restated = (
        warehouse.current()
        .changes(TRADE_VALUES, baseline.entry(TRADE_VALUES).revision)
        .added
    )
    old_positions = baseline.read(PORTFOLIOS).selectExpr(
        *join_keys,
        "net_cost_usd AS old_net_cost_usd",
        "position_value_usd AS old_position_value_usd",
    )
    return (
        warehouse.read(PORTFOLIOS)
        .join(old_positions, join_keys)
        .join(restated.groupBy(join_keys).count(), join_keys, "left")
        .selectExpr(
            *join_keys,
            "coalesce(count, 0) AS restated_trades",
            "old_net_cost_usd",
            "net_cost_usd",
            "old_position_value_usd",
            "position_value_usd",
        )
    )


def remove_duplicate_trades(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the trade table after deduplicating trades within each file."""
    warehouse = Snapshot(spark, snapshot_dir).sandbox(TRADES)
    with warehouse.transaction() as txn:
        repairs.remove_duplicates(txn)
    return warehouse.read(TRADES)


def apply_recorded_fixes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Apply the audit log's automatic fixes and return the result for each file."""
    warehouse = Snapshot(spark, snapshot_dir).sandbox(TRADES, CHECK_RESULTS, ACTIONS)
    return repairs.apply_recorded_fixes(warehouse)


def undo_rejected_fixes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each recorded removal after reverting those rejected by reviewers."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = snapshot.sandbox(TRADES, CHECK_RESULTS, ACTIONS)
    repairs.apply_recorded_fixes(warehouse)
    return repairs.undo_rejected_fixes(warehouse, snapshot.read(FEEDBACK))


def alert_outbox(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the outbox after queuing an alert for every recorded decision."""
    warehouse = Snapshot(spark, snapshot_dir).sandbox(ACTIONS)
    monitoring.queue_alerts(warehouse)
    return warehouse.read(OUTBOX)


def approval_queue(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the decisions needing approval after merging verdicts into the audit log."""
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = snapshot.sandbox(ACTIONS)
    verdicts = snapshot.read(FEEDBACK)
    monitoring.record_verdicts(warehouse, verdicts)
    return feedback.approval_queue(warehouse.read(ACTIONS), verdicts)


def daily_run(
    spark: SparkSession, snapshot_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily pipeline on all pending input and return the portfolio mart."""
    snapshot = Snapshot(spark, snapshot_dir)
    landing_location = snapshot.landing(RECEIPTS, PRICE_PAYLOADS).folder.path
    warehouse_location = snapshot.sandbox(TRADES, PRICES).folder.path
    warehouse = daily.daily_run(spark, landing_location, warehouse_location, run_time)
    return warehouse.read(PORTFOLIOS).drop(*BOOKKEEPING_COLUMNS)
