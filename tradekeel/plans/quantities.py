"""Apply and revert approved repairs to trade quantities that were delivered with a unit."""

from pyspark.sql import DataFrame

from tradekeel.monitor.feedback import with_verdicts
from tradekeel.operators.pruning import filter_by_names
from tradekeel.operators.ranking import get_latest_per_key
from tradekeel.quality.samples import recover_unit_quantities
from tradekeel.schemas import ACTIONS, REPAIRED_QUANTITIES, TRADES
from tradekeel.scratch import materialize
from tradekeel.sources.warehouse import Transaction, Warehouse


def apply_approved_quantities(warehouse: Warehouse, feedback: DataFrame) -> None:
    """Backfill recoverable quantities in files whose latest decision was approved.

    Only null quantities are filled, so the repair is idempotent and can be reverted using just
    each row's id and the approved ``action_id``.
    """
    with warehouse.transaction() as txn:
        file_actions = txn.before.read(ACTIONS).filter("source_file IS NOT NULL")
        latest_actions = get_latest_per_key(
            file_actions.select("source_file", "decided_at", "id", "human_feedback"),
            ["source_file"],
            ["decided_at", "id"],
        )
        approved = materialize(
            with_verdicts(latest_actions, feedback)
            .filter("verdict = 'approved'")
            .selectExpr("source_file", "id AS action_id")
        )
        trades = filter_by_names(txn.before.read(TRADES), "source_file", approved)
        repairs = materialize(
            recover_unit_quantities(trades)
            .filter("outcome = 'recovered'")
            .join(approved, "source_file")
            .selectExpr(
                "*", "NULL AS old_quantity", "proposed_quantity AS new_quantity"
            )
            .selectExpr(
                *(
                    f"{name}::{dtype}"
                    for name, dtype in REPAIRED_QUANTITIES.columns.items()
                )
            )
        )
        if not repairs.isEmpty():
            txn.append(REPAIRED_QUANTITIES, repairs)
            _set_quantities(txn, repairs, "new_quantity")


def undo_quantity_repairs(warehouse: Warehouse, source_file: str | None = None) -> None:
    """Restore the original quantities of repaired rows, optionally limited to one file."""
    with warehouse.transaction() as txn:
        repairs = txn.before.read(REPAIRED_QUANTITIES)
        if source_file is not None:
            repairs = repairs.filter(repairs.source_file == source_file)
        if not repairs.isEmpty():
            txn.delete(REPAIRED_QUANTITIES, repairs.select("source_file").distinct())
            _set_quantities(txn, repairs, "old_quantity")


def _set_quantities(txn: Transaction, repairs: DataFrame, quantity_col: str) -> None:
    """Set quantities from ``quantity_col``, rewriting only trades from files with repairs."""
    updates = repairs.selectExpr("id", f"{quantity_col} AS value", "true AS is_set")
    trades = filter_by_names(txn.before.read(TRADES), "source_file", repairs).join(
        updates, "id", "left"
    )
    txn.delete(TRADES, repairs.select("source_file").distinct())
    txn.append(
        TRADES,
        trades.selectExpr(
            "* EXCEPT (quantity)", "if(is_set, value, quantity) AS quantity"
        ),
    )
