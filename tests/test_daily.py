"""Test that the daily pipeline's stages share table scans. All file content is synthetic."""

import pytest

from tests.support import (
    assert_same_rows,
    at,
    populate_warehouse,
    settings,
    tick,
    trade,
    collect_sorted,
    written_plans,
)
from tradekeel.plans import marts
from tradekeel.schemas import (
    ASSERTION_RESULTS,
    LOADS,
    PORTFOLIOS,
    PRICES,
    TRADE_FILE_LINES,
    TRADE_FILES,
    TRADES,
)
from tradekeel.valuation.portfolios import BOOKKEEPING_COLUMNS, portfolio_value

NOW = at("12 06:00")
EDGE_CASE_TRADES = [
    trade(1),
    *[trade(2, source_file="peer.csv")] * 2,
    trade(3, source_file="peer.csv", ingested_at=at("01 06:00")),
    trade(None, source_file="peer.csv", ingested_at=None),
    trade(4, source_file="", user_id=None),
    trade(5, source_file="old.csv", coin="ETH", ingested_at=at("01 06:00")),
    trade(90, source_file=None),
]


def test_transform_scans_price_table_once(spark, warehouse):
    ticks = [
        *[tick(2, "10 10:00", 6, " btc")] * 2,
        tick(1, "10 10:00", 5),
        tick(3, "10 09:00", 4),
        tick(4, "10 11:00", None),
        tick(5, "10 11:00", 9, None),
        dict(tick(6, "10 11:00", 3, "ETH"), fetched_at=None),
    ]
    populate_warehouse(warehouse, {TRADES: EDGE_CASE_TRADES, PRICES: ticks})
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), written_plans() as plans:
        marts.build_marts(warehouse, NOW)
    assert_same_rows(
        warehouse.read(PORTFOLIOS).drop(*BOOKKEEPING_COLUMNS),
        portfolio_value(warehouse.read(TRADES), warehouse.read(PRICES), NOW),
    )
    assert sum("raw/crypto_prices" in plan for plan in plans) == 1


def test_ticks_appended_during_transform_are_visible_to_later_steps(
    warehouse, monkeypatch
):
    populate_warehouse(
        warehouse, {TRADES: [trade(1)], PRICES: [tick(1, "10 10:00", 5)]}
    )
    original_rebuild = marts.rebuild_trade_values

    def rebuild_then_append_tick(*args):
        original_rebuild(*args)
        populate_warehouse(warehouse, {PRICES: [tick(2, "11 10:00", 8)]})

    monkeypatch.setattr(marts, "rebuild_trade_values", rebuild_then_append_tick)
    marts.build_marts(warehouse, NOW)
    assert collect_sorted(
        warehouse.read(PORTFOLIOS), "net_cost_usd", "current_price_usd"
    ) == [(5, 8)]
    assertions_df = warehouse.read(ASSERTION_RESULTS).filter(
        "model = 'stage_hourly_prices'"
    )
    assert set(collect_sorted(assertions_df, "model_rows")) == {(2,)}
