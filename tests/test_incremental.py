"""Test that an incremental mart refresh matches a full rebuild after any raw table changes."""

from tests.odd_snapshot import RowGenerator
from tests.support import (
    assert_same_rows,
    at,
    populate_warehouse,
    make_df,
    settings,
    corrupt_parquet_data,
    tick,
    trade,
    collect_sorted,
    written_plans,
)
from tradekeel.plans import incremental, marts, quarantine, repairs
from tradekeel.schemas import (
    PORTFOLIOS,
    PRICES,
    REMOVED_TRADES,
    TRADE_FILE_LINES,
    TRADE_FILES,
    TRADE_VALUES,
    TRADES,
)
from tradekeel.valuation.portfolios import BOOKKEEPING_COLUMNS, portfolio_value
from tradekeel.valuation.trades import value_trades

NOW = at("31 08:00")


def refresh_and_compare(warehouse):
    incremental.refresh_trade_values(warehouse)
    incremental.refresh_portfolios(warehouse, NOW)
    version = warehouse.current()
    staging_dfs = marts.build_staging_models(version).values()
    assert_same_rows(version.read(TRADE_VALUES), value_trades(*staging_dfs))
    assert_same_rows(
        version.read(PORTFOLIOS).drop(*BOOKKEEPING_COLUMNS),
        portfolio_value(version.read(TRADES), version.read(PRICES), NOW),
    )


def delete_trades_by_file(warehouse, *source_files):
    with warehouse.transaction() as txn:
        txn.delete(
            TRADES, make_df(warehouse.spark, "source_file string", zip(source_files))
        )


def test_refresh_matches_rebuild_after_new_ticks_repairs_and_reverts(warehouse):
    gen = RowGenerator(5)
    trades = gen.trades(500)
    ticks = [gen.tick(n) for n in range(200)]
    populate_warehouse(warehouse, {TRADES: trades[:400], PRICES: ticks[:150]})
    marts.build_marts(warehouse, NOW, steps=["marts"])

    populate_warehouse(warehouse, {TRADES: trades[400:], PRICES: ticks[150:180]})
    with warehouse.transaction() as txn:
        repairs.remove_duplicates(txn)
    refresh_and_compare(warehouse)

    with warehouse.transaction() as txn:
        removed_keys_df = (
            txn.before.read(REMOVED_TRADES).select(*REMOVED_TRADES.key).distinct()
        )
        repairs.restore_removed(txn, removed_keys_df)
    delete_trades_by_file(warehouse, trades[0][7], None)
    populate_warehouse(warehouse, {PRICES: ticks[180:]})
    refresh_and_compare(warehouse)

    version_before = warehouse.current().number
    incremental.refresh_trade_values(warehouse)
    incremental.refresh_portfolios(warehouse, NOW)
    assert warehouse.current().number == version_before


def test_refresh_handles_deleted_positions_null_costs_and_overflow_recovery(warehouse):
    trades = [
        trade(1, user_id="gone"),
        trade(2, user_id="huge", quantity=10**15),
        trade(3, user_id="huge", source_file="b.csv"),
        trade(4, user_id="uncosted"),
        trade(5, user_id="uncosted", source_file="b.csv", trade_time=at("20 10:00")),
        trade(6, user_id="untouched", source_file="b.csv"),
    ]
    populate_warehouse(
        warehouse, {TRADES: trades, PRICES: [tick(1, "10 10:00", 10**8)]}
    )
    refresh_and_compare(warehouse)
    delete_trades_by_file(warehouse, "a.csv")
    refresh_and_compare(warehouse)
    changes = warehouse.current().changes(PORTFOLIOS, since=1)
    assert changes.added.count() == 2
    changed_positions_df = incremental.get_changed_positions(changes)
    assert collect_sorted(
        changed_positions_df, "user_id", "change_type", "net_cost_usd"
    ) == [
        ("gone", "delete", None),
        ("huge", "update", 10**8),
        ("uncosted", "update", None),
    ]


def test_refresh_merges_only_affected_positions_and_reads_only_affected_days(
    warehouse, monkeypatch
):
    populate_warehouse(warehouse, {PRICES: [tick(1, "10 10:00", 5)]})
    populate_warehouse(
        warehouse, {TRADES: [trade(n, user_id=f"u{n}") for n in range(200)]}
    )
    marts.build_marts(warehouse, NOW, steps=["marts"])
    corrupt_parquet_data(warehouse.current().entry(TRADE_VALUES).rows)
    merged_users = []
    original_merge = incremental._merge_positions

    def merge_spy(existing_df, deltas_df):
        merged_users.extend(collect_sorted(existing_df, "user_id"))
        return original_merge(existing_df, deltas_df)

    monkeypatch.setattr(incremental, "_merge_positions", merge_spy)
    ticks = [tick(2, "03 10:00", 1, "ETH"), tick(3, "20 10:00", 1, "ETH")]
    populate_warehouse(warehouse, {TRADES: [trade(200, user_id="u7")], PRICES: ticks})
    incremental.refresh_marts(warehouse, NOW)
    assert merged_users == [("u7",)]
    updated_df = warehouse.read(PORTFOLIOS).filter("net_quantity != 1")
    assert collect_sorted(updated_df, "user_id", "net_cost_usd") == [("u7", 10)]


def test_quarantine_is_idempotent_and_reversible(warehouse):
    # Without the three high ticks the median would fall to 4, and make 9 an outlier too.
    prices = [4, 4, 4, 8, 9, 100, 100, 100]
    ticks = [tick(n, f"10 1{n}:00", price, " btc") for n, price in enumerate(prices)]
    populate_warehouse(
        warehouse, {PRICES: ticks, TRADES: [trade(1, trade_time=at("10 17:00"))]}
    )
    marts.build_marts(warehouse, NOW, steps=["marts"])
    initial_version = warehouse.current()
    version_numbers = set()
    for _ in range(2):
        quarantine.quarantine_outliers(warehouse, NOW)
        version_numbers.add(warehouse.current().number)
    assert len(version_numbers) == 1
    assert collect_sorted(
        warehouse.read(PORTFOLIOS), "net_cost_usd", "position_value_usd"
    ) == [(None, 9)]
    quarantine.release_quarantine(warehouse, NOW)
    for table in (PRICES, TRADE_VALUES, PORTFOLIOS):
        assert_same_rows(warehouse.read(table), initial_version.read(table))


def test_deleted_tick_is_read_once_and_only_candidate_ticks_are_staged(
    spark, warehouse, monkeypatch
):
    ticks = [tick(n, f"10 1{n}:00", 5 + n) for n in range(9)] + [
        tick(9, "10 14:00", 1, "ETH")
    ]
    populate_warehouse(
        warehouse, {PRICES: ticks, TRADES: [trade(1, trade_time=at("10 14:00"))]}
    )
    marts.build_marts(warehouse, NOW, steps=["marts"])
    with warehouse.transaction() as txn:
        txn.delete(PRICES, make_df(spark, "id bigint", [(4,)]))
    staged_prices = []
    original_nearest_price = incremental.with_nearest_price

    def nearest_price_spy(trades_df, prices_df):
        staged_prices.extend(collect_sorted(prices_df, "coin", "price_usd"))
        return original_nearest_price(trades_df, prices_df)

    monkeypatch.setattr(incremental, "with_nearest_price", nearest_price_spy)
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), written_plans() as plans:
        incremental.refresh_marts(warehouse, NOW)
    assert staged_prices == [("BTC", 8), ("BTC", 10)]
    # One scan each for the deleted tick, its candidate replacements and the current prices.
    assert sum("raw/crypto_prices/000001" in plan for plan in plans) == 3
    assert sum("_match" in plan for plan in plans) == 1
    refresh_and_compare(warehouse)


def test_quarantine_reprices_from_two_hour_window_and_preserves_edge_case_rows(
    warehouse,
):
    ticks = [
        *(tick(n, f"10 0{n}:00", 5) for n in range(5)),
        *[tick(5, "10 10:55", 100, " btc")] * 2,
        tick(6, "10 10:50", 6, "btc "),
        tick(7, "10 12:05", 7),
        tick(8, "10 11:00", None),
        tick(9, "10 11:00", 5, None),
        dict(tick(10, "10 11:00", 5), fetched_at=None),
    ]
    trades = [
        *[trade(1, trade_time=at("10 11:00"))] * 2,
        trade(2, user_id="", trade_time=at("10 11:55")),
        trade(3, user_id=None),
        trade(4, trade_time=None),
    ]
    populate_warehouse(warehouse, {PRICES: ticks, TRADES: trades})
    marts.build_marts(warehouse, NOW, steps=["marts"])
    quarantine.quarantine_outliers(warehouse, NOW)
    assert collect_sorted(warehouse.read(TRADE_VALUES), "trade_id", "price_usd") == [
        (1, 6),
        (1, 6),
        (2, 7),
    ]
    assert collect_sorted(warehouse.read(PORTFOLIOS), "user_id", "net_cost_usd") == [
        ("", 7),
        ("ann", 12),
    ]


def test_marts_at_different_price_versions_each_catch_up(warehouse):
    populate_warehouse(
        warehouse,
        {PRICES: [tick(1, "10 10:00", 5)], TRADES: [trade(1), trade(2, coin="ETH")]},
    )
    marts.build_marts(warehouse, NOW, steps=["marts"])
    populate_warehouse(warehouse, {PRICES: [tick(2, "12 10:00", 6)]})
    incremental.refresh_trade_values(warehouse)
    populate_warehouse(warehouse, {PRICES: [tick(3, "12 10:00", 7, "ETH")]})
    incremental.refresh_marts(warehouse, NOW)
    assert collect_sorted(warehouse.read(PORTFOLIOS), "position_value_usd") == [
        (6,),
        (7,),
    ]
