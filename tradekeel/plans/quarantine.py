"""Quarantine outlier ticks and restore them to the price table.

Ticks move in one transaction, and the marts are then refreshed incrementally. If interrupted in
between, a rerun finds no more ticks to move and only completes the refresh.
"""

from datetime import datetime

from tradekeel.plans.incremental import refresh_marts
from tradekeel.quality.prices import OUTLIER_FACTOR, flag_price_outliers
from tradekeel.schemas import PRICES, QUARANTINED_PRICES
from tradekeel.scratch import materialize
from tradekeel.sources.warehouse import Warehouse
from tradekeel.valuation.staging import get_valid_ticks


def quarantine_outliers(
    warehouse: Warehouse, as_of: datetime, factor: int = OUTLIER_FACTOR
) -> None:
    """Quarantine, unmodified, ticks more than ``factor`` times above or below their daily median.

    The medians include quarantined ticks, so removing outliers never creates new ones.
    """
    with warehouse.transaction() as txn:
        prices = txn.before.read(PRICES)
        all_ticks = get_valid_ticks(
            prices.unionByName(txn.before.read(QUARANTINED_PRICES))
        )
        candidates = get_valid_ticks(prices.selectExpr("*", "struct(*) AS stored"))
        flagged = flag_price_outliers(candidates, "fetched_at", all_ticks, factor)
        outliers = materialize(flagged.filter("is_outlier").select("stored.*"))
        if not outliers.isEmpty():
            txn.append(QUARANTINED_PRICES, outliers)
            txn.delete(PRICES, outliers)
    refresh_marts(warehouse, as_of)


def release_quarantine(warehouse: Warehouse, as_of: datetime) -> None:
    """Restore all quarantined ticks to the price table with their original ids."""
    with warehouse.transaction() as txn:
        quarantined = txn.before.read(QUARANTINED_PRICES)
        if not quarantined.isEmpty():
            txn.append(PRICES, quarantined)
            txn.overwrite(QUARANTINED_PRICES, quarantined.limit(0))
    refresh_marts(warehouse, as_of)
