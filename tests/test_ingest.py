"""Test ingestion of on-disk files from a landing directory. All file content is synthetic."""

import csv
import io
import json
import os
import random
from datetime import date, timezone

import pytest

from tests.support import (
    at,
    populate_warehouse,
    make_df,
    tick,
    collect_sorted,
)
from tradekeel.functions.csv_fields import parse_header
from tradekeel.ingest.payloads import parse_payloads
from tradekeel.plans import queries
from tradekeel.plans.monitoring import run_monitor
from tradekeel.plans.price_ingest import ingest_landed_prices, ingest_price_payloads
from tradekeel.quality.batches import Thresholds
from tradekeel.schemas import (
    CHECK_RESULTS,
    DELIVERIES,
    FETCHES,
    PRICE_PAYLOADS,
    PRICES,
    RECEIPTS,
    TRADE_FILE_LINES,
    TRADE_FILES,
    TRADES,
)
from tradekeel.sources.snapshot import Snapshot

HEADER = "user_id,coin,side,quantity,trade_time"
NOW = at("31 06:00")


def line(user_id, quantity="1"):
    return f"{user_id},BTC,buy,{quantity},2025-03-10 10:00:00"


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "in box+ü"
    inbox_dir.mkdir()
    return inbox_dir


@pytest.fixture
def deliver(inbox, landing):
    def write_and_register(mtime, files):
        for name, lines in files.items():
            (inbox / name).write_bytes(
                "".join(f"{text}\r\n" for text in lines).encode()
            )
            os.utime(
                inbox / name, (0, at(mtime).replace(tzinfo=timezone.utc).timestamp())
            )
        landing.register_files(str(inbox))

    return write_and_register


def test_parse_payloads_uses_last_duplicate_key_and_preserves_precision(spark):
    payload = """{
        "bitcoin": {"usd": 1}, "bitcoin": {"usd": "2"},
        "ethereum": null, "ethereum": {"usd": 0, "usd": 1234567890123456123456785e-9},
        "tether": "{\\"usd\\": 1}", "other": {"solana": {"usd": 3}}
    }"""
    prices = (
        parse_payloads(make_df(spark, "payload string", [(payload,)])).first().prices
    )
    assert [(coin, str(price)) for coin, price in prices] == [
        ("ETH", "1234567890123456.12345679")
    ]


@pytest.mark.usefixtures("as_if_large")
def test_each_fetch_is_appended_once_with_increasing_ids(spark, warehouse):
    populate_warehouse(warehouse, {PRICES: [tick(50, "10 10:00", 1)]})
    fetches = [
        (
            10**n,
            at(f"10 {10 + n // 9}:30"),
            "north",
            json.dumps({"solana": {"usd": n + 2}}),
        )
        for n in range(18)
    ]
    payloads_df = make_df(
        spark, PRICE_PAYLOADS, [*fetches[::-1], *fetches, (0, at("10 10:00"))]
    )
    ingest_price_payloads(warehouse, payloads_df, NOW, hour=at("10 10:00"))
    assert warehouse.read(PRICES).count() == 10
    for _ in range(2):
        ingest_price_payloads(warehouse, payloads_df, NOW)
    prices_by_id = dict(collect_sorted(warehouse.read(PRICES), "id", "price_usd"))
    assert list(prices_by_id.values()) == list(range(1, 20))
    checks = collect_sorted(
        warehouse.read(CHECK_RESULTS), "id", "status", "source_file", "details"
    )
    assert [row[0] for row in checks] == list(range(1, 20))
    assert checks[0][1:3] == ("fail", "prices_2025-03-10.json")
    assert checks[1][1:3] == ("warning", "prices_2025-03-10_north.json")
    details = json.loads(checks[1][3])
    assert details == {
        "fetched_at": "2025-03-10 10:30:00",
        "rows_loaded": 1,
        "expected": 4,
    }


def test_only_new_or_changed_price_files_are_parsed(tmp_path, warehouse, landing):
    def write_and_ingest(name, mtime, *fetch_ids):
        file = tmp_path / "landing/prices" / name
        fetches = (
            dict(fetch_id=n, fetched_at="2025-03-10T10:00:00") for n in fetch_ids
        )
        file.write_text("\n".join(map(json.dumps, fetches)))
        os.utime(file, (0, mtime))
        ingest_landed_prices(warehouse, landing, NOW)
        return [
            fetch_id
            for (fetch_id,) in collect_sorted(warehouse.read(FETCHES), "fetch_id")
        ]

    assert write_and_ingest("a.json", 1000, 1) == [1]
    # Size and mtime are unchanged, so the new content would appear only if the file were reparsed.
    assert write_and_ingest("a.json", 1000, 9) == [1]
    assert write_and_ingest("b.json", 2000, 2) == [1, 2]
    assert write_and_ingest("b.json", 3000, 2, 3) == [1, 2, 3]
    assert write_and_ingest("moved in late.json", 1500, 4) == [1, 2, 3, 4]
