"""Test that each stream converges to its SQL spec regardless of batching, order or restarts."""

import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    populate_warehouse,
    make_df,
    tick,
    trade,
    collect_sorted,
)
from tradekeel import schemas
from tradekeel.quality.batches import Thresholds
from tradekeel.scratch import get_checkpoint_root
from tradekeel.sources.snapshot import Snapshot
from tradekeel.sources.warehouse import Warehouse
from tradekeel.specs import render_spec_sql
from tradekeel.streaming import incidents, prices, sink, trades

STREAMS = {
    "stream_trade_dedupe": (
        trades.start_trade_dedupe,
        schemas.TRADES,
        schemas.DISTINCT_TRADES,
    ),
    "stream_trade_valuation": (
        trades.start_trade_valuation,
        schemas.TRADES,
        schemas.LIVE_TRADE_VALUES,
    ),
    "stream_net_positions": (
        trades.start_net_positions,
        schemas.TRADES,
        schemas.LIVE_POSITIONS,
    ),
    "stream_hourly_prices": (
        prices.start_hourly_prices,
        schemas.PRICE_PAYLOADS,
        schemas.HOURLY_PRICES,
    ),
    "stream_price_outages": (
        prices.start_price_outages,
        schemas.PRICE_PAYLOADS,
        schemas.PRICE_OUTAGES,
    ),
    "stream_incident_triage": (
        incidents.start_incident_triage,
        schemas.CHECK_RESULTS,
        schemas.LIVE_INCIDENTS,
    ),
}


class CrashAfterCommit(Warehouse):
    """Simulate a crash after a batch is committed to the tables but before it is checkpointed."""

    @contextmanager
    def transaction(self):
        with super().transaction() as txn:
            yield txn
        raise InterruptedError


def test_ingest_handles_out_of_order_files(spark, odd_folder, warehouse, landing):
    receipts = (
        Snapshot(spark, odd_folder).landing(schemas.RECEIPTS).read(schemas.RECEIPTS)
    )
    landing.add(schemas.RECEIPTS, receipts.filter("day(delivered_at) > 9"))
    with pytest.raises(StreamingQueryException):
        crashing_warehouse = CrashAfterCommit(spark, warehouse.folder.path)
        trades.start_trade_ingest(landing, crashing_warehouse).awaitTermination()
    landing.add(schemas.RECEIPTS, receipts)
    trades.start_trade_ingest(landing, warehouse).awaitTermination()
    expected_sql = f"""
        SELECT * EXCLUDE (delivery_id, line_no) FROM ({render_spec_sql("parse_trade_rows")})
        SEMI JOIN ({render_spec_sql("latest_accepted_deliveries")}) USING (delivery_id)"""
    assert_matches_sql(
        warehouse.read(schemas.TRADES).drop("id"), expected_sql, odd_folder
    )
    load_count = warehouse.read(schemas.LOADS).count()
    assert warehouse.read(schemas.CHECK_RESULTS).count() == 5 * load_count


def test_late_fetch_merges_two_outages(spark, warehouse, landing):
    def process_fetches(*fetches):
        rows = [(fetch_id, at(time), "north", "{}") for fetch_id, time in fetches]
        landing.add(
            schemas.PRICE_PAYLOADS, make_df(spark, schemas.PRICE_PAYLOADS, rows)
        )
        stream = landing.stream(schemas.PRICE_PAYLOADS)
        prices.start_price_outages(stream, warehouse).awaitTermination()
        return collect_sorted(
            warehouse.read(schemas.PRICE_OUTAGES), "started_at", "ended_at", "fetches"
        )

    assert len(process_fetches((1, "10 10:00"), (2, "10 13:00"))) == 2
    assert process_fetches((3, "10 11:30"), (1, "10 10:00")) == [
        (at("10 10:00"), at("10 13:00"), 3)
    ]


def test_streams_apply_custom_rule_and_policy(spark, tmp_path, warehouse, landing):
    (tmp_path / "inbox").mkdir()
    lines = [
        "user_id,coin,side,quantity,trade_time",
        "ann,BTC,buy,900,2025-03-10 10:00:00",
    ]
    (tmp_path / "inbox/a.csv").write_text("\n".join(lines))
    landing.register_files(str(tmp_path / "inbox"))
    thresholds = Thresholds(row_rules={"outsized": "quantity > 100"})
    trades.start_trade_ingest(landing, warehouse, limits=thresholds).awaitTermination()

    warehouse.read(schemas.CHECK_RESULTS).write.parquet(
        str(tmp_path / "dq_check_results.parquet")
    )
    results = Snapshot(spark, str(tmp_path)).stream(schemas.CHECK_RESULTS)
    policy = {"outsized": "needs_approval"}
    incidents.start_incident_triage(
        results, warehouse, policy=policy
    ).awaitTermination()
    incidents_df = warehouse.read(schemas.LIVE_INCIDENTS)
    assert collect_sorted(incidents_df, "source_file", "decision", "failures") == [
        ("a.csv", "needs_approval", 1)
    ]


def test_micro_batch_cleans_up_intermediate_files(spark, warehouse, landing):
    checkpoint_root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    files_before = set(checkpoint_root.rglob("*.parquet"))
    fetches = make_df(
        spark, schemas.PRICE_PAYLOADS, [(1, at("10 10:00"), "north", "{}")]
    )
    landing.add(schemas.PRICE_PAYLOADS, fetches)
    prices.start_price_outages(
        landing.stream(schemas.PRICE_PAYLOADS), warehouse
    ).awaitTermination()
    assert warehouse.read(schemas.PRICE_OUTAGES).count() == 1
    assert set(checkpoint_root.rglob("*.parquet")) == files_before


def test_delayed_file_is_loaded_exactly_once(tmp_path, warehouse, landing):
    (tmp_path / "inbox").mkdir()
    file = tmp_path / "inbox/a.csv"
    content = "user_id,coin,side,quantity,trade_time\nann,BTC,buy,1,2025-03-10 10:00:00"
    file.write_text(content)
    landing.register_files(str(tmp_path / "inbox"))
    counts = []
    for current_content in (content[:20], content[:40], content, content):
        file.write_text(current_content)
        trades.start_trade_ingest(landing, warehouse).awaitTermination()
        tables = (schemas.DELAYED_DELIVERIES, schemas.TRADES, schemas.CHECK_RESULTS)
        counts.append([warehouse.read(table).count() for table in tables])
    assert counts == [[1, 0, 0], [1, 0, 0], [0, 1, 5], [0, 1, 5]]


def test_valuation_stream_picks_up_new_prices_and_compacts_manifest(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(sink, "COMPACT_AFTER_APPENDS", 2)
    dataset = tmp_path / "raw_trades.parquet"
    dataset.mkdir()
    trade_stream = Snapshot(spark, str(tmp_path)).stream(schemas.TRADES)
    query = trades.start_trade_valuation(
        trade_stream, warehouse, every="100 milliseconds"
    )
    try:
        for day in (10, 11, 12):
            populate_warehouse(
                warehouse, {schemas.PRICES: [tick(day, f"{day} 10:00", day)]}
            )
            arrow_table = make_arrow_table(
                schemas.TRADES, [trade(day, trade_time=at(f"{day} 09:50"))]
            )
            pq.write_table(arrow_table, dataset / "_draft")
            (dataset / "_draft").rename(dataset / f"{day}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    valued_trades = collect_sorted(
        warehouse.read(schemas.LIVE_TRADE_VALUES), "trade_id", "price_usd"
    )
    assert valued_trades == [(10, 10), (11, 11), (12, 12)]
    assert len(warehouse.current().entry(schemas.LIVE_TRADE_VALUES).rows) == 1
