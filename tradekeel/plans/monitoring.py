"""Monitor job: triage incidents, apply safe fixes, write the audit log and queue alerts."""

import logging
from collections.abc import Callable
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.literals import date_literal, exprs, timestamp
from tradekeel.monitor.alerts import alert_messages
from tradekeel.monitor.feedback import with_verdicts
from tradekeel.monitor.issues import get_file_issues, with_daily_source_file
from tradekeel.monitor.policy import decide_by_policy
from tradekeel.operators.lookup import lookup_join
from tradekeel.operators.pruning import filter_by_time_ranges, filter_by_names
from tradekeel.operators.ranking import enumerate_rows
from tradekeel.plans.repairs import apply_fixes
from tradekeel.schemas import ACTIONS, CHECK_RESULTS, HANDLED_INCIDENTS, OUTBOX
from tradekeel.sources.warehouse import Transaction, Version, Warehouse

log = logging.getLogger(__name__)

# Maps issues to one row per ``source_file`` with its ``decision``, ``confidence``,
# ``diagnosis``, ``action_taken`` and, optionally, ``cause``.
Decider = Callable[[DataFrame], DataFrame]

TRIGGER_TYPE = "dq_failure"


def run_monitor(
    warehouse: Warehouse,
    run_time: datetime,
    decide: Decider = decide_by_policy,
    batch_date: date | None = None,
    itemize: bool = True,
    by_date: bool = False,
) -> None:
    """Process files with unhandled issues, optionally limited to one trading day.

    Fixes and their audit rows commit atomically. Alerts are queued separately: if that fails,
    the run stays committed and the next run retries them. An audit row lists a fix once per
    issue that triggered it, or only once if ``itemize`` is false.

    Use ``by_date`` for a check log without file names. All issues logged on the same day then
    form one incident, whose fixes apply to every file named for that day.
    """
    with warehouse.transaction() as txn:
        issues = _select_issues(txn.before, batch_date, by_date)
        _handle_incidents(txn, issues, run_time, decide, itemize, by_date)
    try:
        queue_alerts(warehouse)
    except Exception:
        log.exception("Alerts could not be queued and are left for the next run")


def queue_alerts(warehouse: Warehouse) -> None:
    """Append a message to the outbox for each recorded decision that has none yet."""
    with warehouse.transaction() as txn:
        queued_ids = txn.before.read(OUTBOX).selectExpr("action_id AS id")
        unqueued_actions = txn.before.read(ACTIONS).join(queued_ids, "id", "left_anti")
        if not unqueued_actions.isEmpty():
            txn.append(OUTBOX, alert_messages(unqueued_actions))


def record_verdicts(warehouse: Warehouse, feedback: DataFrame) -> None:
    """Upsert each action's current verdict into the audit log's ``human_feedback`` column."""
    with warehouse.transaction() as txn:
        actions = with_verdicts(txn.before.read(ACTIONS), feedback)
        updates = actions.filter(
            "verdict IS NOT NULL AND NOT verdict <=> human_feedback"
        )
        if not updates.isEmpty():
            txn.upsert(ACTIONS, updates.withColumn("human_feedback", F.col("verdict")))


def _select_issues(
    version: Version, batch_date: date | None, by_date: bool
) -> DataFrame:
    """Return all issues for files with an issue on ``batch_date``, pruning the rest of the log."""
    results = version.read(CHECK_RESULTS)
    if by_date:
        if batch_date:
            start = timestamp(datetime.combine(batch_date, time.min))
            day_range = (start, f"{start} + INTERVAL 1 DAY")
            results = filter_by_time_ranges(
                version.read(CHECK_RESULTS.with_day), "checked_at", [day_range]
            )
        return get_file_issues(with_daily_source_file(results, "checked_at"))
    issues = get_file_issues(results)
    if not batch_date:
        return issues
    return filter_by_names(
        issues, "source_file", issues.filter(f"batch_date = {date_literal(batch_date)}")
    )


def _get_pending_incidents(version: Version, issues: DataFrame) -> DataFrame:
    """Return files with unhandled issues. The log is append-only, so comparing counts is enough."""
    return (
        issues.groupBy("source_file")
        .agg(*exprs("count(*) AS issues", "max(batch_date) AS batch_date"))
        .join(version.read(HANDLED_INCIDENTS), ["source_file", "issues"], "left_anti")
    )


def _handle_incidents(
    txn: Transaction,
    selected_issues: DataFrame,
    run_time: datetime,
    decide: Decider,
    itemize: bool,
    by_date: bool,
) -> None:
    pending, count = enumerate_rows(
        _get_pending_incidents(txn.before, selected_issues), ["source_file"]
    )
    if not count:
        return
    first_id = txn.reserve_ids(ACTIONS, count)
    issues = lookup_join(
        selected_issues, pending.select("source_file"), ["source_file"], "left_semi"
    )
    decisions = decide(issues)
    if "cause" not in decisions.columns:
        decisions = decisions.selectExpr("*", "string(NULL) AS cause")
    triaged = pending.selectExpr("*", f"{first_id}L + place - 1 AS action_id").join(
        decisions.selectExpr(
            "source_file",
            "decision",
            "cause",
            "confidence",
            "diagnosis",
            "action_taken",
        ),
        "source_file",
    )
    outcomes = apply_fixes(txn, triaged, issues, itemize, by_date)
    handled = txn.upsert(HANDLED_INCIDENTS, outcomes).result()
    txn.append(
        ACTIONS,
        handled.selectExpr(
            "*",
            "action_id AS id",
            f"{timestamp(run_time)} AS decided_at",
            f"'{TRIGGER_TYPE}' AS trigger_type",
            f"try_cast(confidence AS {ACTIONS.columns['confidence_score']}) AS confidence_score",
            "NULL AS human_feedback",
        ),
    )
