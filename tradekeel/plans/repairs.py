"""Deduplicate the stored trade table and restore removed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.literals import exprs, text
from tradekeel.monitor import fixes
from tradekeel.monitor.feedback import with_verdicts
from tradekeel.monitor.issues import daily_incident_name_expr, get_file_issues
from tradekeel.operators.duplicates import find_duplicate_rows
from tradekeel.operators.lookup import lookup_join
from tradekeel.operators.pruning import filter_by_names
from tradekeel.quality.batches import HAS_SOURCE_FILE, compute_batch_sizes
from tradekeel.schemas import (
    ACTIONS,
    CHECK_RESULTS,
    REMOVED_TRADES,
    TRADE_KEY,
    TRADES,
    VETOED_REMOVALS,
)
from tradekeel.scratch import materialize
from tradekeel.sources.warehouse import Transaction, Warehouse

VETO_MESSAGE = "Left unchanged, as a person has rejected removing these duplicates"


def remove_duplicates(txn: Transaction, trades: DataFrame | None = None) -> DataFrame:
    """Keep only the first copy of each trade within a file and return ``rows_removed`` per file.

    ``trades`` must contain all rows of the files to repair, with the ``action_id`` that triggered
    the repair. If omitted, every file is deduplicated. Removed rows are archived in full, and only
    files that contain duplicates are rewritten.
    """
    if trades is None:
        trades = (
            txn.before.read(TRADES)
            .filter(HAS_SOURCE_FILE)
            .selectExpr("*", "NULL AS action_id")
        )
    duplicates = find_duplicate_rows(trades, ["source_file", *TRADE_KEY])
    removed = txn.append(REMOVED_TRADES, duplicates).result()
    removed_counts = removed.groupBy("source_file").agg(
        F.expr("count(*) AS rows_removed")
    )
    if not removed.isEmpty():
        affected_trades = filter_by_names(trades, "source_file", removed)
        txn.delete(TRADES, removed_counts)
        txn.append(
            TRADES, affected_trades.join(removed.select("id"), "id", "left_anti")
        )
    return removed_counts


def apply_fixes(
    txn: Transaction,
    decisions: DataFrame,
    issues: DataFrame,
    itemize: bool = True,
    by_date: bool = False,
) -> DataFrame:
    """Apply the ``auto_fix`` decisions in ``decisions``, which has one row per file.

    Returns all decisions with ``rows_removed``, ``rows_left`` and their final ``action_taken``,
    which has one message per issue, or one per fix type if ``itemize`` is false. With ``by_date``,
    a decision covers all files for its date. A removal rejected by a reviewer isn't repeated
    until the file is reloaded: its decision becomes ``needs_approval``.
    """
    incident_expr = (
        daily_incident_name_expr("source_file") if by_date else "source_file"
    )
    if txn.before.entry(VETOED_REMOVALS).rows:
        vetoed = txn.before.read(VETOED_REMOVALS).selectExpr(
            f"{incident_expr} AS source_file"
        )
        decisions = _apply_vetoes(decisions, issues, vetoed)
    decisions = materialize(decisions)
    planned_fixes = fixes.plan_fixes(decisions, issues, itemize)
    repairs = fixes.get_files_to_deduplicate(decisions, issues).selectExpr(
        "source_file AS incident", "action_id"
    )
    trades = txn.before.read(TRADES)
    pruned = (
        _filter_by_incident_dates(trades, decisions)
        if by_date
        else filter_by_names(trades, "source_file", decisions)
    )
    joined = lookup_join(
        pruned.selectExpr("*", f"{incident_expr} AS incident"), repairs, ["incident"]
    )
    # Scan the table once, dropping the payload of rows that only need to be counted.
    rows = materialize(
        joined.selectExpr(
            "incident", "if(action_id IS NOT NULL, struct(*), NULL) AS trade"
        )
    )
    removed_counts = remove_duplicates(
        txn, rows.filter("trade IS NOT NULL").select("trade.*")
    )
    totals = (
        rows.selectExpr("incident AS source_file", "1L AS held", "0L AS lost")
        .union(
            removed_counts.selectExpr(incident_expr, "-rows_removed", "rows_removed")
        )
        .groupBy("source_file")
        .agg(*exprs("sum(lost) AS rows_removed", "sum(held) AS rows_left"))
    )
    outcomes = (
        decisions.join(planned_fixes, "source_file", "left")
        .join(totals, "source_file", "left")
        .fillna(0, ["rows_removed", "rows_left"])
    )
    return fixes.describe_fixes(outcomes)


def _apply_vetoes(
    decisions: DataFrame, issues: DataFrame, vetoed: DataFrame
) -> DataFrame:
    blocked = fixes.get_files_to_deduplicate(decisions, issues).join(
        vetoed, "source_file", "left_semi"
    )
    flagged = decisions.join(
        blocked.selectExpr("source_file", "true AS held"), "source_file", "left"
    )
    return flagged.selectExpr(
        "* EXCEPT (held, decision, action_taken)",
        "if(held, 'needs_approval', decision) AS decision",
        f"if(held, {text(VETO_MESSAGE)}, action_taken) AS action_taken",
    )


def _filter_by_incident_dates(trades: DataFrame, incidents: DataFrame) -> DataFrame:
    """Filter trades to files whose names fall within the incidents' date range."""
    start_date, end_date = incidents.selectExpr(
        "min(batch_date)", "max(batch_date) + 1"
    ).first()
    return trades.filter(
        f"source_file >= 'trades_{start_date}' AND source_file < 'trades_{end_date}'"
    )


def apply_recorded_fixes(warehouse: Warehouse, itemize: bool = True) -> DataFrame:
    """Apply fixes to every file whose latest decision in the audit log is ``auto_fix``."""
    with warehouse.transaction() as txn:
        decisions = fixes.get_active_auto_fixes(txn.before.read(ACTIONS))
        issues = get_file_issues(txn.before.read(CHECK_RESULTS))
        outcomes = apply_fixes(txn, decisions, issues, itemize)
    return outcomes.select("source_file", "action_id", "action_taken", "rows_removed")


def restore_removed(txn: Transaction, repairs: DataFrame) -> None:
    """Restore the archived rows for each ``source_file`` and ``action_id``, preserving their ids.

    Records a veto so the monitor won't remove them again.
    """
    keys = repairs.selectExpr(*REMOVED_TRADES.key)
    if keys.isEmpty():
        return
    archived = txn.before.read(REMOVED_TRADES)
    rows = lookup_join(
        archived, keys, REMOVED_TRADES.key, "left_semi", nulls_equal=True
    )
    txn.append(TRADES, rows)
    txn.delete(REMOVED_TRADES, keys)
    txn.append(VETOED_REMOVALS, keys)


def undo_rejected_fixes(warehouse: Warehouse, feedback: DataFrame) -> DataFrame:
    """Revert rejected removals and report on all removals in effect before the call."""
    with warehouse.transaction() as txn:
        verdicts = with_verdicts(txn.before.read(ACTIONS), feedback)
        repairs = materialize(
            txn.before.read(REMOVED_TRADES)
            .groupBy(*REMOVED_TRADES.key)
            .agg(F.expr("count(*) AS rows_removed"))
            .join(
                verdicts.selectExpr("id AS action_id", "verdict"), "action_id", "left"
            )
        )
        restore_removed(txn, repairs.filter("verdict = 'rejected'"))
    sizes = compute_batch_sizes(
        filter_by_names(warehouse.read(TRADES), "source_file", repairs)
    )
    return repairs.join(sizes, "source_file", "left").selectExpr(
        "source_file",
        "action_id",
        "verdict",
        "rows_removed",
        "if(verdict = 'rejected', rows_removed, 0) AS rows_restored",
        "coalesce(rows_loaded, 0) AS rows_now",
    )
