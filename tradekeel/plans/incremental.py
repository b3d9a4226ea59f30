"""Incremental refresh of the marts, based on source changes since their last build.

For any kind of change (new, corrected or repaired files, late or new ticks), the result matches a
full rebuild, and only changed rows are written. Falls back to a full rebuild if the mart was never
built or its source was overwritten.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tradekeel.functions.amounts import usd_sum
from tradekeel.functions.literals import exprs
from tradekeel.functions.times import hour_number
from tradekeel.operators.lookup import lookup_join
from tradekeel.operators.pruning import filter_by_hour_ranges
from tradekeel.operators.sizing import fits_broadcast, is_known_empty
from tradekeel.plans import marts
from tradekeel.schemas import (
    AMOUNT_SUM,
    PORTFOLIOS,
    POSITION_KEY,
    PRICES,
    TRADE_KEY,
    TRADE_VALUES,
    TRADES,
    Table,
)
from tradekeel.scratch import materialize
from tradekeel.sources.warehouse import ChangeSet, Version, Warehouse
from tradekeel.valuation.portfolios import mark_to_market, net_positions
from tradekeel.valuation.staging import NORMALIZED_COIN, stage_trades, get_valid_ticks
from tradekeel.valuation.trades import get_prices_for_trades, with_nearest_price

_POSITION_STATE = (
    "struct(net_quantity, net_cost_usd, current_price_usd, trades, costed_trades)"
)

# Per-refresh cache of added and removed ticks, keyed by the price table's (from, to) revisions.
ChangedTicksCache = dict[tuple[int, int], DataFrame]


def refresh_marts(warehouse: Warehouse, as_of: datetime) -> None:
    tick_cache: ChangedTicksCache = {}
    refresh_trade_values(warehouse, tick_cache)
    refresh_portfolios(warehouse, as_of, tick_cache)


def refresh_trade_values(
    warehouse: Warehouse, tick_cache: ChangedTicksCache | None = None
) -> None:
    """Delete removed trades, value new ones, and restate those near a changed tick."""
    with warehouse.transaction() as txn:
        version = txn.before
        if marts.is_current(version, TRADE_VALUES):
            return
        trade_changes = marts.get_unapplied_changes(version, TRADE_VALUES, TRADES)
        changed_ticks = _get_changed_ticks(version, TRADE_VALUES, tick_cache)
        if trade_changes is None or changed_ticks is None:
            marts.rebuild_trade_values(txn)
            return
        removed_ids = trade_changes.removed.selectExpr("id AS trade_id")
        affected_trades = (
            _filter_trades_near_ticks(
                version.read(TRADE_VALUES.with_day), changed_ticks
            )
            .join(removed_ids, "trade_id", "left_anti")
            .selectExpr(
                "trade_id", *TRADE_KEY, "struct(price_usd, price_fetched_at) AS stored"
            )
        )
        new_trades = stage_trades(trade_changes.added).selectExpr(
            "id AS trade_id", *TRADE_KEY
        )
        candidates = materialize(
            affected_trades.unionByName(new_trades, allowMissingColumns=True)
        )
        raw_prices = version.read(PRICES.with_day)
        if is_known_empty(new_trades):
            raw_prices = _get_candidate_prices(raw_prices, changed_ticks)
        valued = with_nearest_price(
            candidates, get_prices_for_trades(candidates, raw_prices)
        )
        if not is_known_empty(removed_ids):
            txn.delete(TRADE_VALUES, removed_ids)
        # Append new trades: they replace no rows, and an upsert would slow every later read.
        if not is_known_empty(new_trades):
            txn.append(TRADE_VALUES, valued.filter("stored IS NULL"))
        is_restated = (
            "stored IS NOT NULL AND NOT stored <=> struct(price_usd, price_fetched_at)"
        )
        if not is_known_empty(changed_ticks):
            txn.upsert(TRADE_VALUES, valued.filter(is_restated))
        marts.record_source_revisions(txn, TRADE_VALUES)


def refresh_portfolios(
    warehouse: Warehouse, as_of: datetime, tick_cache: ChangedTicksCache | None = None
) -> None:
    """Apply the valued-trades mart's added and removed rows to the positions as deltas.

    Unchanged trades aren't re-aggregated, and only positions with trade changes are shuffled.
    Only changed positions get the new ``calculated_at``.
    """
    with warehouse.transaction() as txn:
        version = txn.before
        if marts.is_current(version, PORTFOLIOS):
            return
        trade_changes = marts.get_unapplied_changes(version, PORTFOLIOS, TRADE_VALUES)
        if trade_changes is None:
            marts.rebuild_portfolios(txn, as_of)
            return
        deltas = materialize(_compute_position_deltas(trade_changes))
        delta_keys = materialize(deltas.selectExpr(*POSITION_KEY).distinct())
        stored = version.read(PORTFOLIOS).selectExpr(
            "*", f"{_POSITION_STATE} AS stored"
        )
        merged = _merge_positions(
            lookup_join(stored, delta_keys, POSITION_KEY, "left_semi"), deltas
        )
        to_reprice = _get_positions_to_reprice(
            stored, _get_changed_ticks(version, PORTFOLIOS, tick_cache)
        )
        reprice_only = lookup_join(to_reprice, delta_keys, POSITION_KEY, "left_anti")
        candidates = merged.union(
            reprice_only.selectExpr("*", "false AS overflowed").select(merged.columns)
        )
        valued = mark_to_market(candidates, version.read(PRICES), as_of)
        changed = materialize(
            valued.filter(f"overflowed OR NOT stored <=> {_POSITION_STATE}")
        )
        # A delta can't be applied to an overflowed amount, so recompute it from the trades.
        if not changed.filter("overflowed").isEmpty():
            changed = _recompute_overflowed_positions(changed, version, as_of)
        txn.delete(PORTFOLIOS, changed.filter("trades = 0"))
        txn.upsert(PORTFOLIOS, changed.filter("trades > 0"))
        marts.record_source_revisions(txn, PORTFOLIOS)


def restated_trades(trade_changes: ChangeSet) -> DataFrame:
    """Return existing trades in the valued-trades mart whose price or price timestamp changed."""
    old = trade_changes.removed.selectExpr(
        "trade_id", "price_usd AS old_price_usd", "price_fetched_at AS old_fetched_at"
    )
    return (
        trade_changes.added.join(old, "trade_id")
        .filter(
            "NOT (old_price_usd <=> price_usd AND old_fetched_at <=> price_fetched_at)"
        )
        .selectExpr(
            "trade_id",
            """CASE
                WHEN old_price_usd IS NULL THEN 'priced'
                WHEN price_usd IS NULL THEN 'unpriced'
                ELSE 'repriced'
            END AS change_type""",
            "old_price_usd",
            "price_usd",
            "price_fetched_at",
            "trade_value_usd",
        )
    )


def get_changed_positions(portfolio_changes: ChangeSet) -> DataFrame:
    """Return positions that were inserted or deleted, or whose quantity or cost changed."""
    old = portfolio_changes.removed.selectExpr(
        *POSITION_KEY,
        "net_quantity AS old_net_quantity",
        "net_cost_usd AS old_cost",
        "true AS was",
    )
    return (
        portfolio_changes.added.join(old, list(POSITION_KEY), "full")
        .selectExpr(
            *POSITION_KEY,
            """CASE
                WHEN was IS NULL THEN 'insert'
                WHEN trades IS NULL THEN 'delete'
                WHEN NOT (old_net_quantity <=> net_quantity AND old_cost <=> net_cost_usd)
                    THEN 'update'
            END AS change_type""",
            "old_net_quantity",
            "net_quantity",
            "net_cost_usd",
            "position_value_usd",
        )
        .filter("change_type IS NOT NULL")
    )


def _get_changed_ticks(
    version: Version, mart: Table, tick_cache: ChangedTicksCache | None
) -> DataFrame | None:
    """Return the ticks added or removed since the mart was built, or None if unknown.

    Finding removed ticks requires a scan of the price table, so they are materialized for reuse.
    """
    base_revision = version.marks.get(mart.name, {}).get(PRICES.name)
    revisions = (base_revision, version.entry(PRICES).revision)
    if tick_cache and revisions in tick_cache:
        return tick_cache[revisions]
    changes = marts.get_unapplied_changes(version, mart, PRICES)
    if changes is None:
        return None
    added, removed = changes
    ticks = added.unionByName(
        removed if is_known_empty(removed) else materialize(removed)
    )
    if tick_cache is not None:
        tick_cache[revisions] = ticks
    return ticks


def _get_hours_near_ticks(raw_ticks: DataFrame, margin: int) -> DataFrame:
    """Return the distinct (``coin``, ``hour``) pairs within ``margin`` hours of a tick."""
    hour = hour_number("fetched_at")
    hours = f"explode(sequence({hour} - {margin}, {hour} + {margin})) AS hour"
    return get_valid_ticks(raw_ticks).selectExpr("coin", hours).distinct()


def _filter_trades_near_ticks(
    valued_trades: DataFrame, raw_ticks: DataFrame
) -> DataFrame:
    """Keep trades within one clock hour of a tick, which may price them or supersede their tick."""
    if is_known_empty(raw_ticks):
        return valued_trades.limit(0)
    pruned = filter_by_hour_ranges(
        valued_trades, "trade_time", raw_ticks.select("fetched_at"), margin=1
    )
    with_hour = pruned.selectExpr("*", f"{hour_number('trade_time')} AS hour")
    return lookup_join(
        with_hour, _get_hours_near_ticks(raw_ticks, 1), ["coin", "hour"], "left_semi"
    )


def _get_candidate_prices(raw_prices: DataFrame, raw_ticks: DataFrame) -> DataFrame:
    """Return prices that may value a trade near the ticks, or all if filtering needs a shuffle.

    The margin is two clock hours: one from tick to trade, and one from trade to price.
    """
    hours = materialize(_get_hours_near_ticks(raw_ticks, 2).toDF("_coin", "_hour"))
    if not fits_broadcast(hours):
        return raw_prices
    with_hour = raw_prices.selectExpr(
        "*", f"{NORMALIZED_COIN} AS _coin", f"{hour_number('fetched_at')} AS _hour"
    )
    return lookup_join(with_hour, hours, hours.columns, "left_semi").drop(
        *hours.columns
    )


def _get_positions_to_reprice(
    positions: DataFrame, raw_ticks: DataFrame | None
) -> DataFrame:
    """Return positions in coins with changed ticks, or all positions if the ticks are unknown."""
    if raw_ticks is None:
        return positions
    coins = get_valid_ticks(raw_ticks).select("coin").distinct()
    return lookup_join(positions, coins, ["coin"], "left_semi")


def _compute_position_deltas(trade_changes: ChangeSet) -> DataFrame:
    """Return per-position deltas: one row for added trades and a negated row for removed ones."""
    reversals = trade_changes.removed.selectExpr(
        "* EXCEPT (quantity)", "-quantity AS quantity"
    )
    reversal_deltas = net_positions(reversals).selectExpr(
        "* EXCEPT (trades, costed_trades)",
        "-trades AS trades",
        "-costed_trades AS costed_trades",
    )
    return net_positions(trade_changes.added).unionByName(reversal_deltas)


def _merge_positions(stored: DataFrame, moves: DataFrame) -> DataFrame:
    """Return updated position totals with their ``stored`` state and an ``overflowed`` flag."""
    combined = stored.unionByName(moves, allowMissingColumns=True)
    cost = usd_sum("net_cost_usd", "costed_trades != 0")
    totals = combined.groupBy(*POSITION_KEY).agg(
        *exprs(
            f"try_cast(try_sum(net_quantity) AS {AMOUNT_SUM}) AS net_quantity",
            f"if(sum(costed_trades) > 0, {cost}, NULL) AS net_cost_usd",
            "sum(trades) AS trades",
            "sum(costed_trades) AS costed_trades",
            "max(stored) AS stored",
            "bool_or(net_quantity IS NULL) AS part_too_large",
        )
    )
    has_overflow = (
        "net_quantity IS NULL OR (costed_trades > 0 AND net_cost_usd IS NULL)"
    )
    return totals.selectExpr(
        "* EXCEPT (part_too_large)",
        f"trades > 0 AND (part_too_large OR {has_overflow}) AS overflowed",
    )


def _recompute_overflowed_positions(
    changed: DataFrame, version: Version, as_of: datetime
) -> DataFrame:
    keys = changed.filter("overflowed").selectExpr(*POSITION_KEY)
    trades = lookup_join(version.read(TRADE_VALUES), keys, POSITION_KEY, "left_semi")
    recomputed = mark_to_market(net_positions(trades), version.read(PRICES), as_of)
    return changed.filter("NOT overflowed").unionByName(
        recomputed, allowMissingColumns=True
    )
