"""Query tests on small datasets with hand-computed results, covering ties, nulls and boundaries."""

from datetime import date
from decimal import Decimal

import pytest

from tests.odd_snapshot import write_snapshot
from tests.support import (
    at,
    issue,
    large_table_plans,
    get_physical_plan,
    tick,
    trade,
    collect_sorted,
    written_plans,
)
from tradekeel.catalog import discover_queries
from tradekeel.schemas import (
    ACTIONS,
    CATALOG_COLUMNS,
    CHECK_RESULTS,
    FEEDBACK,
    PRICES,
    REGISTRY,
    TRADE_FILE_LINES,
    TRADE_FILES,
    TRADES,
)

TENTH, ELEVENTH, TWELFTH = (date(2025, 3, day) for day in (10, 11, 12))

# The day's lower median is 100. The bounds of 50 and 200 are inclusive; 201 and 49 are outliers.
TICKS = [
    tick(1, "10 09:00", 100) | dict(source="north"),
    tick(2, "10 10:00", 200) | dict(source="north"),
    tick(3, "10 10:00", 201, " btc") | dict(source="south"),
    tick(4, "10 11:00", 49) | dict(source="south"),
    tick(5, "10 11:01", 50) | dict(source="north"),
    tick(6, "10 12:00", 101) | dict(source=None),
    tick(7, "10 12:30", 0) | dict(source="south"),
    tick(8, "10 12:31", None) | dict(source="south"),
]


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, tables, *columns):
        return collect_sorted(
            discover_queries()[name](spark, write_snapshot(tmp_path, tables)), *columns
        )

    return run_query


def make_trade_at(trade_id, time, **overrides):
    return trade(trade_id, trade_time=at(time), **overrides)


def make_delivery_tables(*deliveries):
    """Build the file and line tables from (file name, lines) pairs delivered at the same time."""
    indexed = list(enumerate(deliveries))
    return {
        TRADE_FILES: [(n, name, TENTH, at("11 06:00")) for n, (name, _) in indexed],
        TRADE_FILE_LINES: [
            (n, *line) for n, (_, lines) in indexed for line in enumerate(lines, 1)
        ],
    }


def test_open_issues_sorts_by_severity_then_latest_then_highest_id(answer):
    check_results = [
        issue(1, "a", status="warning", checked_at=at("10 23:59:59.999999")),
        issue(2, "a", checked_at=at("10 06:00")),
        issue(3, None, None, checked_at=at("10 06:00")),
        issue(4, "a", checked_at=at("10 00:00")),
        issue(5, "a", checked_at=at("11 00:00")),
        issue(6, "a", checked_at=None),
        issue(7, "a", status="FAIL"),
        issue(8, "a", status="pass"),
    ]
    assert answer(
        "open_issues", {CHECK_RESULTS: check_results}, "check_date", "place", "id"
    ) == [
        (TENTH, 1, 3),
        (TENTH, 2, 2),
        (TENTH, 3, 4),
        (TENTH, 4, 1),
        (ELEVENTH, 1, 5),
    ]


def test_schema_diff_checks_case_and_types_but_ignores_nullability_and_internal_columns(
    answer,
):
    registered = [
        ("t", "same", "text", True),
        ("t", "coin", "text"),
        ("t", "id", "bigint"),
    ]
    registered += [("gone", "source_file", "text")]
    live = [("t", "same", "text", False), ("t", "Coin", "text"), ("t", "id", "integer")]
    live += [("new", "ingested_at", "date"), ("new", "ID", "bigint")]
    assert answer("schema_diff", {REGISTRY: registered, CATALOG_COLUMNS: live}) == [
        ("gone", "source_file", "missing", "text", None),
        ("new", "ID", "extra", None, "bigint"),
        ("t", "Coin", "extra", None, "text"),
        ("t", "coin", "missing", "text", None),
        ("t", "id", "type_mismatch", "bigint", "integer"),
    ]


def test_price_gaps_extend_to_latest_hour_of_any_coin_and_are_end_exclusive(answer):
    prices = [
        tick(1, "10 08:59", 1),
        tick(2, "10 09:30", 0),
        tick(3, "10 11:00", 1, "btc "),
    ]
    prices += [tick(4, "10 10:00", 1, "ETH")]
    trades = [
        make_trade_at(1, "10 09:00"),
        make_trade_at(2, "10 10:59:59"),
        make_trade_at(3, "10 11:00"),
    ]
    trades += [
        make_trade_at(4, "10 09:30", quantity=0),
        make_trade_at(5, "10 09:30", coin="DOGE"),
    ]
    assert answer("price_gaps", {PRICES: prices, TRADES: trades}) == [
        ("BTC", at("10 09:00"), at("10 11:00"), 2, False, 2),
        ("ETH", at("10 11:00"), at("10 12:00"), 1, True, 0),
    ]


def test_backfill_uses_inclusive_bounds_and_prefers_earlier_price(answer):
    prices = [tick(1, "10 10:00", 10), tick(2, "10 12:00", 20)]
    times = ["10:15", "10:15:00.000001", "11:00", "13:00", "13:00:00.000001"]
    trades = [
        make_trade_at(n, f"10 {time}", quantity="0.5") for n, time in enumerate(times)
    ]
    columns = ("trade_id", "price_match", "price_lag_seconds", "trade_value_usd")
    assert answer(
        "backfill_price_gaps", {PRICES: prices, TRADES: trades}, *columns
    ) == [
        (0, "standard", 900, 5),
        (1, "backfilled", 900.000001, 5),
        (2, "backfilled", 3600, 5),
        (3, "backfilled", 3600, 10),
        (4, "escalate", None, None),
    ]


def test_failure_episodes_group_by_origin_across_files_and_break_ties_by_id(answer):
    outcomes = [
        ("x_v1.csv", "warning", "10 06:00"),
        ("y_v1.csv", "fail", "12 06:00"),
        ("y_v1.csv", "skipped", "12 06:00"),
        ("y_v1.csv", "pass", "12 06:00:00.5"),
        ("y_v1.csv", "fail", "12 06:00:00.5"),
        ("plain.csv", "warning", "10 07:00"),
    ]
    check_results = [
        issue(n, "c", name, status=status, checked_at=at(time))
        for n, (name, status, time) in enumerate(outcomes)
    ]
    assert answer("failure_episodes", {CHECK_RESULTS: check_results}) == [
        (0, "v1.csv", "c", at("10 06:00"), 2, 1, at("12 06:00:00.5"), 172800.5),
        (4, "v1.csv", "c", at("12 06:00:00.5"), 1, 1, None, None),
        (5, "plain.csv", "c", at("10 07:00"), 1, 0, None, None),
    ]


def test_redelivery_diff_compares_values_with_latest_accepted_delivery(answer):
    header = "user_id,coin,side,quantity,trade_time"
    ann_line = "ann,BTC,buy,1.0e0,2025-03-10T10:00:00"
    deliveries = [
        ("a.csv", [header]),
        ("a.csv", [header, ann_line, ann_line.replace("ann", "Ann")]),
        ("a.csv", [header, "cut,BTC"]),
        ("same.csv", [header, ann_line]),
        ("emptied.csv", [header]),
        ("new.csv", [header, ann_line]),
    ]
    loaded_files = ["a.csv", "a.csv", "same.csv", "emptied.csv"]
    tables = make_delivery_tables(*deliveries)
    tables[TRADES] = [trade(n, source_file=name) for n, name in enumerate(loaded_files)]
    columns = ("source_file", "user_id", "old_count", "new_count")
    assert answer("redelivery_diff", tables, *columns) == [
        ("a.csv", "Ann", 0, 1),
        ("a.csv", "ann", 2, 1),
        ("emptied.csv", "ann", 1, 0),
    ]


def test_repair_impact_counts_only_exact_duplicates_within_non_null_source_file(answer):
    trades = [trade(1), trade(2), trade(3, coin="btc"), trade(4, source_file="b.csv")]
    trades += [trade(n, source_file=None) for n in (5, 6)]
    trades += [trade(n, coin="DOGE", side=None) for n in (7, 8, 9)]
    prices = [tick(1, "20 10:00", 5), tick(2, "20 10:00", 7), tick(3, "21 10:00", 0)]
    assert answer("repair_impact", {TRADES: trades, PRICES: prices}) == [
        ("ann", "BTC", 1, 6, 5, -7),
        ("ann", "DOGE", 2, 0, 0, None),
    ]


def test_daily_close_forward_fills_last_price_before_midnight(answer):
    trades = [
        make_trade_at(1, "10 10:00", quantity=5),
        make_trade_at(2, "11 00:00", quantity=2, side=" SELL"),
    ]
    trades += [make_trade_at(3, "12 10:00", side="hold")]
    prices = [tick(1, "11 00:00", 10), tick(2, "11 00:00", 11), tick(3, "13 00:00", 99)]
    assert answer("daily_position_history", {TRADES: trades, PRICES: prices}) == [
        ("ann", "BTC", TENTH, 5, 5, None, None),
        ("ann", "BTC", ELEVENTH, -2, 3, 11, 33),
        ("ann", "BTC", TWELFTH, 0, 3, 11, 33),
    ]


def test_top_holders_breaks_ties_by_code_point_and_computes_share_of_all_long_positions(
    answer,
):
    trades = [trade(n, user_id=name) for n, name in enumerate("éabcdefghiZ")]
    trades += [
        trade(20, user_id="whale", quantity=9),
        trade(21, user_id="short", side="sell"),
    ]
    trades += [trade(22, coin="ETH", side="sell")]
    assert answer("top_holders", {TRADES: trades}, "place", "user_id", "share") == [
        (1, "whale", 0.45),
        *((rank, name, 0.05) for rank, name in enumerate("Zabcdefgh", start=2)),
    ]


def test_misvalued_trades_includes_only_trades_priced_at_staged_outlier(answer):
    trades = [
        make_trade_at(n, f"10 {hour}:00", quantity=2)
        for n, hour in enumerate(("09", "10", "11"))
    ]
    assert answer("misvalued_trades", {TRADES: trades, PRICES: TICKS}) == [
        (1, "ann", "BTC", at("10 10:00"), 201, 100, 402, 200)
    ]


def test_feed_scorecard_counts_invalid_outlier_and_staged_ticks_per_feed(answer):
    assert answer("feed_scorecard", {PRICES: TICKS}) == [
        (None, TENTH, 1, 0, 0, 1),
        ("north", TENTH, 3, 0, 0, 2),
        ("south", TENTH, 4, 2, 2, 1),
    ]


def test_quarantining_outlier_restores_superseded_tick(answer):
    trades = [
        make_trade_at(1, "10 10:00", quantity=2),
        make_trade_at(2, "10 11:00", user_id="bob"),
    ]
    assert answer("quarantine_price_outliers", {TRADES: trades, PRICES: TICKS}) == [
        ("ann", "BTC", 1, 402, 400, 202, 202),
        ("bob", "BTC", 0, 50, 50, 101, 101),
    ]


def test_coverage_volume_and_reconciliation_account_for_every_row(answer):
    trades = [
        make_trade_at(1, "10 10:01", quantity=2),
        make_trade_at(2, "10 10:03", user_id="bob", side="sell"),
    ]
    trades += [
        make_trade_at(3, "10 10:30", quantity=4, side=None),
        trade(4, quantity=0),
    ]
    trades += [trade(5, quantity=None), trade(6, quantity=None, raw_quantity="")]
    tables = {TRADES: trades, PRICES: [tick(1, "10 10:00", 10)]}
    assert answer("price_coverage", tables) == [("BTC", TENTH, 3, 2, 2 / 3, 4, 120)]
    assert answer("daily_coin_volume", tables) == [("BTC", TENTH, 3, 2, 2, 1, 30, 10)]
    assert answer("batch_reconciliation", tables) == [("a.csv", 6, 1, 1, 1, 2, 1, 30)]


def test_check_run_summary_lists_duplicate_check_names_but_not_nulls(answer):
    check_results = [
        *map(issue, range(1, 5), ["b", "a", "b", None]),
        issue(5, "c", status="pass"),
    ]
    check_results += [
        issue(6, "d", status="warning"),
        issue(7, "a", None),
        issue(8, "a", checked_at=None),
    ]
    assert answer("check_run_summary", {CHECK_RESULTS: check_results}) == [
        ("a.csv", at("11 06:00"), 6, 4, 1, ["a", "b", "b"], ["d"])
    ]


def test_approval_queue_falls_back_to_recorded_feedback(answer):
    recorded = enumerate(["approved", "APPROVED", None])
    actions = [
        dict(id=n, decision="needs_approval", human_feedback=feedback)
        for n, feedback in recorded
    ]
    actions += [dict(id=3, decision="escalate")]
    assert answer("approval_queue", {ACTIONS: actions}, "action_id", "state") == [
        (0, "approved"),
        (1, "pending"),
        (2, "pending"),
    ]


def test_price_outliers_are_strictly_above_twice_or_below_half_lower_median(answer):
    columns = ("id", "coin", "median_price_usd", "staged")
    assert answer("price_outliers", {PRICES: TICKS}, *columns) == [
        (3, "BTC", 100, True),
        (4, "BTC", 100, False),
    ]


def test_latest_prices_and_account_totals_skip_invalid_ticks_and_closed_positions(
    answer,
):
    prices = [
        *TICKS,
        tick(9, "10 11:59:58.5", 7, "eth"),
        tick(10, "12 10:00", -1, "DOGE"),
    ]
    trades = [
        trade(1, quantity=2),
        trade(2, coin="ETH", side="sell"),
        trade(3, coin="DOGE"),
    ]
    trades += [trade(4, user_id="bob"), trade(5, user_id=" bob ", side="sell")]
    tables = {PRICES: prices, TRADES: trades}
    assert answer("latest_prices", tables) == [
        ("BTC", 101, at("10 12:00"), None, 0),
        ("ETH", 7, at("10 11:59:58.5"), None, 1.5),
    ]
    assert answer("account_totals", tables) == [
        ("ann", 3, 1, 202, -7, 195),
        ("bob", 0, 0, 0, 0, 0),
    ]


def test_portfolio_as_of_excludes_data_after_cutoff(answer):
    cutoff = "27 08:00"
    after_cutoff = "27 08:00:00.000001"
    trades = [
        make_trade_at(1, cutoff, ingested_at=at(cutoff)),
        make_trade_at(2, after_cutoff, ingested_at=at(cutoff)),
    ]
    trades += [trade(3, ingested_at=at(after_cutoff)), trade(4, ingested_at=None)]
    prices = [tick(1, cutoff, 5), tick(2, after_cutoff, 9)]
    assert answer("portfolio_as_of", {TRADES: trades, PRICES: prices}) == [
        ("ann", "BTC", 1, 5, 5, 5, at(cutoff))
    ]


def test_failing_rows_and_samples_distinguish_null_from_empty(answer):
    trades = [
        trade(1, side=None, coin=" doge"),
        trade(2, side=" "),
        trade(3, side="SELL"),
    ]
    trades += [trade(n, quantity=None, raw_quantity="") for n in range(4, 11)]
    assert answer("assertion_failing_rows", {TRADES: trades}) == [
        (1, "coin", "accepted_values", "DOGE", "a.csv"),
        (1, "side", "not_null", None, "a.csv"),
        (2, "side", "accepted_values", "", "a.csv"),
    ]
    assert answer("sample_bad_rows", {TRADES: trades}, "issue_type", "place", "id") == [
        *(("any", rank, rank) for rank in range(1, 6)),
        *(("null_quantity", rank, rank + 3) for rank in range(1, 6)),
        ("null_side", 1, 1),
    ]


def test_detects_duplicates_within_and_across_files_and_clusters_linked_files(answer):
    file_quantities = [
        ("b", 1),
        ("b", 1),
        ("c", 1),
        ("c", 2),
        ("a", 2),
        ("d", 3),
        (None, 3),
    ]
    file_quantities += [("b", None), ("b", None), ("d", None)]
    tables = {
        TRADES: [
            trade(n, source_file=f, quantity=q, side=None)
            for n, (f, q) in enumerate(file_quantities)
        ]
    }
    assert answer(
        "sample_duplicates", tables, "source_file", "place", "quantity", "cnt"
    ) == [
        ("b", 1, None, 2),
        ("b", 2, 1, 2),
    ]
    assert answer("duplicate_groups", tables, "first_id", "copies") == [(0, 2), (7, 2)]
    assert answer(
        "cross_file_duplicates", tables, "first_id", "first_file", "files", "copies"
    ) == [
        (0, "b", 2, 3),
        (3, "c", 2, 2),
    ]
    assert answer("resend_file_clusters", tables) == [
        *((f, "a", 3) for f in "abc"),
        ("d", "d", 1),
    ]


def test_missing_trade_files_spans_venue_first_date_to_latest_date_overall(answer):
    suffixes = ["10_v1", "11_V1", "32_v1", "09_v-1"]
    tables = make_delivery_tables(("trades_2025-03-12_V1.csv", []))
    tables[TRADES] = [
        trade(n, source_file=f"trades_2025-03-{x}.csv") for n, x in enumerate(suffixes)
    ]
    expected = [("v1", ELEVENTH, TENTH), ("v1", TWELFTH, TENTH)]
    assert answer("missing_trade_files", tables) == expected


def test_ingestion_delays_use_calendar_days_and_can_be_negative(answer):
    times = [at("09 23:59"), at("11 00:00"), at("11 23:59"), None]
    trades = [trade(n, ingested_at=time) for n, time in enumerate(times)]
    trades += [trade(9, source_file=None, quantity=0)]
    assert answer("late_trade_report", {TRADES: trades}) == [
        (TENTH, -1, 1, 1, 0.25),
        (TENTH, 1, 3, 1, 1),
    ]


def test_daily_check_queries_aggregate_metrics_and_filter_by_date(answer):
    details = [
        '{"ratio": 0.5}',
        '{"ratio": 1.5e0}',
        '{"ratio": "9"}',
        '{"ratio": 9',
        '[{"ratio": 9}]',
    ]
    statuses = ["fail", "pass", "warning", "FAIL", None]
    check_results = [
        issue(n, "volume_anomaly", details=details[n], status=statuses[n])
        for n in range(5)
    ]
    times = ["29 23:59:59.999999", "30 00:00", "30 00:00", "30 23:59", "31 00:00"]
    check_results += [
        issue(n, None, checked_at=at(time)) for n, time in enumerate(times, start=5)
    ]
    assert answer("daily_check_outcomes", {CHECK_RESULTS: check_results}) == [
        (ELEVENTH, "volume_anomaly", 5, 1, 1, 1, 0.2, 2, 1, 1.5)
    ]
    actual = answer("checks_for_date", {CHECK_RESULTS: check_results}, "place", "id")
    assert actual == [(1, 8), (2, 7), (3, 6)]


def test_response_times_are_measured_from_incident_start(answer):
    check_results = [
        issue(1, "x"),
        issue(2, "x", checked_at=at("12 06:00")),
        issue(3, "x", "b.csv"),
    ]
    times = [at("11 05:59"), None, at("11 06:00"), at("11 06:00"), at("13 06:00")]
    actions = [
        dict(id=n, source_file="a.csv", decided_at=time) for n, time in enumerate(times)
    ]
    assert answer(
        "incident_response_times", {CHECK_RESULTS: check_results, ACTIONS: actions}
    ) == [
        ("a.csv", at("11 06:00"), 3, 2, None, 0),
        ("b.csv", at("11 06:00"), 0, None, None, None),
    ]


def test_decisions_are_compared_with_policy_and_human_feedback(answer):
    decisions = [("a.csv", "auto_fix", score) for score in ("1", "0.9", None)]
    decisions += [
        ("a.csv", "escalate", "0.125"),
        ("calm.csv", "escalate", "1.5"),
        ("a.csv", None, 0),
    ]
    tables = {
        CHECK_RESULTS: [issue(1, "duplicate_rows", status="warning")],
        ACTIONS: [
            dict(id=n, source_file=name, decision=decision, confidence_score=score)
            for n, (name, decision, score) in enumerate(decisions)
        ],
        FEEDBACK: [(0, "approved"), (0, "approved"), (1, "approved"), (1, "rejected")],
    }
    assert answer("decision_policy_agreement", tables) == [
        ("auto_fix", "auto_fix", 3, 0.75, 0.95),
        ("auto_fix", "escalate", 1, 0.25, 0.125),
        ("no_action", "escalate", 1, 1, 1.5),
    ]
    assert answer("confidence_calibration", tables) == [
        ("auto_fix", 9, 2, 2, 1, 0.5, 0.95),
        ("escalate", 1, 1, 0, 0, None, 0.125),
    ]
    audit_rows = answer("audit_trail", tables, "place", "confidence_text")
    assert audit_rows == list(
        enumerate(["0%", "150%", "12%", "—", "90%", "100%"], start=1)
    )


def test_realized_gain_is_exact_when_individual_trade_values_overflow(answer):
    prices = [tick(1, "10 10:00", 6_000_000), tick(2, "10 12:00", "6000001.00000001")]
    large_qty = Decimal("2000000000000000.00000003")
    trades = [
        make_trade_at(1, "10 10:00", quantity=large_qty),
        make_trade_at(2, "10 12:00", quantity=large_qty, side="sell"),
    ]
    trades += [
        make_trade_at(3, "10 10:01", quantity=3),
        make_trade_at(4, "10 12:01", quantity=2, side="sell"),
    ]
    trades += [make_trade_at(5, "10 10:00", quantity=large_qty, user_id="bob")]
    columns = ("user_id", "realized_gain_usd", "open_cost_usd")
    assert answer(
        "fifo_realized_gains", {TRADES: trades, PRICES: prices}, *columns
    ) == [
        ("ann", Decimal("2000000020000002.0000000500000003"), 6_000_000),
        ("bob", 0, None),
    ]


@pytest.mark.parametrize(
    "name", ["value_trades", "daily_coin_volume", "fifo_realized_gains"]
)
def test_large_valuation_scans_trades_once_for_sizing_and_twice_for_data(
    spark, tmp_path, name
):
    tables = {TRADES: [trade(n) for n in range(2000)], PRICES: TICKS}
    with large_table_plans(spark), written_plans() as plans:
        plans.append(
            get_physical_plan(
                discover_queries()[name](spark, write_snapshot(tmp_path, tables))
            )
        )
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum("(quantity#" in scan for scan in scans) == 3
