"""End-to-end CLI tests on a week of synthetic files with five common data quality issues."""

import json
import os
from datetime import timezone

import pytest

from tests.odd_snapshot import write_snapshot
from tests.support import at, make_df, issue, collect_sorted
from tradekeel import cli
from tradekeel.plans import daily
from tradekeel.schemas import (
    ACTIONS,
    ASSERTION_RESULTS,
    CHECK_RESULTS,
    FEEDBACK,
    LIVE_INCIDENTS,
    OUTBOX,
    PORTFOLIOS,
    PRICE_OUTAGES,
    PRICE_PAYLOADS,
    PRICES,
    REPLIES,
    TRADES,
)
from tradekeel.sources.csv_export import read_export

HEADER = "user_id,coin,side,quantity,trade_time"


def make_week_of_files():
    def make_rows(day, count=100, template="ann,BTC,buy,1,{}"):
        return [
            template.format(f"2025-03-{day} 10:00:00.{n:03d}") for n in range(count)
        ]

    return {
        10: [HEADER, *make_rows(10)],
        11: [HEADER.replace("user_id", "uid"), *make_rows(11)],
        12: [HEADER, *make_rows(12), *make_rows(12, count=15)],
        13: [HEADER, *make_rows(13, template="ann,BTC,buy,1 BTC,{}")],
        14: [HEADER.replace("side,", ""), *make_rows(14, template="ann,BTC,1,{}")],
        15: [HEADER, *make_rows(15, count=10)],
    }


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


def test_daily_pipeline_builds_portfolios_from_week_of_files(
    spark, run, tmp_path, warehouse, landing, monkeypatch, capsys
):
    def raise_interrupt(*_):
        raise InterruptedError

    warehouse_dir = warehouse.folder.path
    landing_dir = landing.folder.path
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for day, lines in make_week_of_files().items():
        file = inbox / f"trades_2025-03-{day}.csv"
        file.write_text("\n".join(lines))
        os.utime(
            file, (0, at(f"{day + 1} 06:00").replace(tzinfo=timezone.utc).timestamp())
        )
    response = dict(
        fetch_id=1, fetched_at="2025-03-12T10:00:00", payload='{"bitcoin":{"usd":2}}'
    )
    (tmp_path / "landing/prices/poll.json").write_text(json.dumps(response))

    run("register", landing_dir, inbox)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "run_monitor", raise_interrupt)
        run("daily", warehouse_dir, landing_dir)
    run("daily", warehouse_dir, landing_dir)

    checks_df = warehouse.read(CHECK_RESULTS)
    assert (checks_df.count(), warehouse.read(PRICES).count()) == (31, 1)
    assert collect_sorted(
        checks_df.filter("status = 'fail'"), "day(batch_date)", "check_name"
    ) == [
        (11, "schema_drift"),
        (12, "duplicate_rows"),
        (13, "quantity_type_error"),
        (14, "schema_drift"),
        (15, "volume_anomaly"),
    ]
    assert collect_sorted(warehouse.read(ACTIONS), "id", "source_file", "decision") == [
        (1, "prices_2025-03-12.json", "escalate"),
        (2, "trades_2025-03-11.csv", "auto_fix"),
        (3, "trades_2025-03-12.csv", "auto_fix"),
        (4, "trades_2025-03-13.csv", "escalate"),
        (5, "trades_2025-03-14.csv", "needs_approval"),
        (6, "trades_2025-03-15.csv", "escalate"),
    ]
    assert warehouse.read(OUTBOX).count() == 6
    position_cols = ("net_quantity", "net_cost_usd", "position_value_usd")
    assert collect_sorted(warehouse.read(PORTFOLIOS), *position_cols) == [
        (310, 200, 620)
    ]

    run(
        "feedback",
        warehouse_dir,
        write_snapshot(tmp_path / "verdicts", {FEEDBACK: [(3, "rejected")]}),
    )
    run("refresh", warehouse_dir)
    run("compact", warehouse_dir, PORTFOLIOS.name)
    assert collect_sorted(warehouse.read(PORTFOLIOS), *position_cols) == [
        (325, 230, 650)
    ]

    run("query", "portfolio_value", warehouse_dir, "--output", tmp_path / "result")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "result")), *position_cols
    ) == [(325, 230, 650)]
    run("query", "build_incidents", warehouse_dir, "--output", tmp_path / "incidents")
    assert (
        spark.read.parquet(str(tmp_path / "incidents")).filter("file_exists").count()
        == 5
    )
    capsys.readouterr()
    run(
        "sql",
        warehouse_dir,
        "SELECT count(*) FROM raw_trades ANTI JOIN stage_trades USING (id)",
    )
    assert "|100 " in capsys.readouterr().out


def test_subcommands_run_individually(spark, run, tmp_path, warehouse, landing):
    warehouse_dir = warehouse.folder.path
    landing_dir = landing.folder.path
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "trades_2025-03-12.csv").write_text("\n".join(make_week_of_files()[12]))
    landing.add(
        PRICE_PAYLOADS,
        make_df(spark, PRICE_PAYLOADS, [(1, at("11 10:00"), "north", "{}")]),
    )
    reply = dict(
        source_file="trades_2025-03-12.csv", content='{"decision": "needs_approval"}'
    )
    snapshot_dir = write_snapshot(
        tmp_path / "more", {REPLIES: [reply], CHECK_RESULTS: [issue(1, "x")]}
    )

    run("init", warehouse_dir)
    run("register", landing_dir, inbox)
    run("ingest-prices", warehouse_dir, landing_dir, "--hour", "2025-03-11T10:00")
    run("ingest-trades", warehouse_dir, landing_dir)
    replies_path = f"{snapshot_dir}/agent_replies.parquet"
    run(
        "monitor",
        warehouse_dir,
        landing_dir,
        "--batch-date",
        "2025-03-12",
        "--replies",
        replies_path,
    )
    run("monitor", warehouse_dir, landing_dir, "--model", "string:capwords")
    assert collect_sorted(
        warehouse.read(ACTIONS), "id", "decision", "action_taken"
    ) == [
        (1, "needs_approval", ""),
        (2, "escalate", "Manual review required"),
    ]

    run(
        "reload",
        warehouse_dir,
        landing_dir,
        "--batch-date",
        "2025-03-12",
        "--duplicates-fail-above",
        "0.5",
    )
    duplicate_checks_df = warehouse.read(CHECK_RESULTS).filter(
        "check_name = 'duplicate_rows'"
    )
    assert [
        status for _, status in collect_sorted(duplicate_checks_df, "id", "status")
    ] == ["fail", "warning"]
    run(
        "check-schema",
        warehouse_dir,
        "--tables",
        PRICES.name,
        "no.such",
        "--output",
        tmp_path / "diff",
    )
    findings_df = (
        spark.read.parquet(str(tmp_path / "diff"))
        .groupBy("table_name", "finding")
        .count()
    )
    assert collect_sorted(findings_df) == [
        (PRICES.name, "extra", 4),
        (PRICES.name, "internal", 1),
    ]

    run("fix-quantities", warehouse_dir, snapshot_dir)
    run("unfix-quantities", warehouse_dir, "--file", "trades_2025-03-12.csv")
    run("quarantine", warehouse_dir, "--release")
    run("dedupe", warehouse_dir)
    run("transform", warehouse_dir, "--steps", "tests")
    run("export", warehouse_dir, tmp_path / "export")
    run("stream", warehouse_dir, "trade-ingest", landing_dir)
    run("stream", warehouse_dir, "price-outages", landing_dir)
    run("stream", warehouse_dir, "incident-triage", snapshot_dir)
    tables = (TRADES, ASSERTION_RESULTS, PRICE_OUTAGES, LIVE_INCIDENTS)
    assert [warehouse.read(table).count() for table in tables] == [100, 20, 1, 1]
    assert read_export(spark, str(tmp_path / "export")).count() == 100
