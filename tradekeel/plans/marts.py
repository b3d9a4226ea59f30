"""Transform job: register the staging views, rebuild the marts and test all four models."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from tradekeel.quality.models import assert_models
from tradekeel.schemas import (
    ASSERTION_RESULTS,
    PORTFOLIOS,
    PRICES,
    TRADE_VALUES,
    TRADES,
    Table,
)
from tradekeel.scratch import materialize
from tradekeel.sources.warehouse import ChangeSet, Transaction, Version, Warehouse
from tradekeel.valuation.portfolios import mark_to_market, net_positions
from tradekeel.valuation.staging import stage_prices, stage_trades
from tradekeel.valuation.trades import value_trades

STEPS = ("staging", "marts", "tests")
SOURCES = {TRADE_VALUES: (TRADES, PRICES), PORTFOLIOS: (TRADE_VALUES, PRICES)}

# Per-build cache of staged prices, keyed by price table revision.
StagedPricesCache = dict[int, DataFrame]


def build_marts(
    warehouse: Warehouse,
    as_of: datetime,
    steps: Collection[str] = STEPS,
    resume: bool = False,
) -> None:
    """Run the selected ``STEPS``. Tests run after the marts commit; failures cause no rollback.

    With ``resume``, skip rebuilding the valued trades if they are up to date with the raw tables.
    """
    if "staging" in steps:
        for name, model in build_staging_models(warehouse.current()).items():
            model.createOrReplaceTempView(name)
    staged: StagedPricesCache = {}
    if "marts" in steps:
        with warehouse.transaction() as txn:
            if not (resume and is_current(txn.before, TRADE_VALUES)):
                # Materializing the staged prices is only worthwhile if the tests reuse them.
                if "tests" in steps:
                    prices = materialize(stage_prices(txn.before.read(PRICES)))
                    staged[txn.before.entry(PRICES).revision] = prices
                rebuild_trade_values(txn, staged)
        with warehouse.transaction() as txn:
            rebuild_portfolios(txn, as_of, staged)
    if "tests" in steps:
        with warehouse.transaction() as txn:
            models = build_staging_models(txn.before, staged) | {
                "value_trades": txn.before.read(TRADE_VALUES),
                "portfolio_value": txn.before.read(PORTFOLIOS),
            }
            txn.overwrite(ASSERTION_RESULTS, assert_models(models))


def build_staging_models(
    version: Version, staged: StagedPricesCache | None = None
) -> dict[str, DataFrame]:
    """Return the two staging models, keyed by view name."""
    prices = _get_cached_staged_prices(version, staged)
    return {
        "stage_trades": stage_trades(version.read(TRADES)),
        "stage_hourly_prices": (
            stage_prices(version.read(PRICES)) if prices is None else prices
        ),
    }


def rebuild_trade_values(
    change: Transaction, staged: StagedPricesCache | None = None
) -> None:
    change.overwrite(
        TRADE_VALUES,
        value_trades(*build_staging_models(change.before, staged).values()),
    )
    record_source_revisions(change, TRADE_VALUES)


def rebuild_portfolios(
    change: Transaction, as_of: datetime, staged: StagedPricesCache | None = None
) -> None:
    positions = net_positions(change.before.read(TRADE_VALUES))
    prices = _get_cached_staged_prices(change.before, staged)
    # Staging keeps each coin's latest tick and leaves no timestamp ties, so a constant id is safe.
    ticks = (
        change.before.read(PRICES)
        if prices is None
        else prices.selectExpr("*", "0L AS id")
    )
    change.overwrite(PORTFOLIOS, mark_to_market(positions, ticks, as_of))
    record_source_revisions(change, PORTFOLIOS)


def record_source_revisions(change: Transaction, mart: Table) -> None:
    """Record the source revisions a mart reflects, as the starting point for the next refresh."""
    change.marks[mart.name] = _get_source_revisions(change.before, mart)


def is_current(version: Version, mart: Table) -> bool:
    return version.marks.get(mart.name) == _get_source_revisions(version, mart)


def get_unapplied_changes(
    version: Version, mart: Table, source: Table
) -> ChangeSet | None:
    """Return the source rows added and removed since the mart was built, or None if unknown."""
    base_revisions = version.marks.get(mart.name)
    return (
        version.changes(source, base_revisions[source.name]) if base_revisions else None
    )


def _get_cached_staged_prices(
    version: Version, staged: StagedPricesCache | None
) -> DataFrame | None:
    """Return the cached prices, or None if absent or another job has changed the price table."""
    return staged.get(version.entry(PRICES).revision) if staged else None


def _get_source_revisions(version: Version, mart: Table) -> dict[str, int]:
    return {source.name: version.entry(source).revision for source in SOURCES[mart]}
