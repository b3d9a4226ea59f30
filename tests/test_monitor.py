"""Test monitor decisions, repairs, auditing, alerts and rollback. Model replies are stubbed."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark import TaskContext

from tests.support import at, populate_warehouse, make_df, issue, trade, collect_sorted
from tradekeel.monitor import assistant
from tradekeel.monitor.policy import decide_by_policy
from tradekeel.monitor.replies import DECISION_COLUMNS, parse_decisions
from tradekeel.plans import monitoring, quantities, repairs
from tradekeel.reports import dashboard
from tradekeel.schemas import (
    ACTIONS,
    CHECK_RESULTS,
    FEEDBACK,
    OUTBOX,
    REGISTRY,
    REMOVED_TRADES,
    REPAIRED_QUANTITIES,
    TRADE_FILE_LINES,
    TRADE_FILES,
    TRADES,
)

NOW = at("11 07:00")
RENAMED_COLUMN_DETAILS = json.dumps(
    {"missing_columns": ["user_id"], "unexpected_columns": ["uid"]}
)


@pytest.fixture
def troubled(warehouse):
    """Load three files with duplicate trades: one fixable, one to escalate, one not flagged."""
    files = ["b.csv", "b.csv", "c.csv", "c.csv", "a.csv", "a.csv", "a.csv"]
    results = [
        issue(1, "duplicate_rows", status="warning"),
        issue(2, "schema_drift", details=RENAMED_COLUMN_DETAILS),
        issue(3, "duplicate_rows", "b.csv", batch_date=date(2025, 3, 9)),
        issue(4, "quantity_type_error", "b.csv", batch_date=date(2025, 3, 9)),
        issue(5, "duplicate_rows", "c.csv", status="pass"),
    ]
    trades = [trade(n, source_file=name) for n, name in enumerate(files, start=1)]
    populate_warehouse(warehouse, {TRADES: trades, CHECK_RESULTS: results})
    return warehouse


def ids(warehouse, table=TRADES):
    return [row_id for (row_id,) in collect_sorted(warehouse.read(table), "id")]


def test_reply_parsing_applies_defaults_or_escalates(spark):
    parse_failure = (False, "escalate", 0.3)
    expected = {
        "```json\n{}\n```": (True, "escalate", 0.5),
        'x { "decision": "retry", "confidence": "1e-1"} {"a"': (True, "retry", 0.1),
        '{ "decision": "second"} {"decision": "first"}': (True, "first", 0.5),
        '```json\nnone\n``` {"decision": "auto_fix"}': parse_failure,
        '{"decision": "auto_fix", "diagnosis": "{"}': parse_failure,
        '{"decision": "auto_fix", "confidence": true}': parse_failure,
        '{"decision": "auto_fix", "confidence": "NaN"}': parse_failure,
        '{"decision": "auto_fix", "action": null}': parse_failure,
    }
    parsed = parse_decisions(
        make_df(spark, "reply string", [(reply,) for reply in expected])
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted(parsed, "reply", *DECISION_COLUMNS[:3])
    } == expected


def test_custom_policy_overrides_default(troubled):
    issues = troubled.read(CHECK_RESULTS).filter("source_file = 'a.csv'")
    decisions = decide_by_policy(issues, {"duplicate_rows": "needs_approval"})
    assert collect_sorted(decisions, "decision", "cause") == [
        ("needs_approval", "duplicate_rows")
    ]


def test_incident_is_reprocessed_only_after_new_issue(troubled):
    monitoring.run_monitor(troubled, NOW, batch_date=date(2025, 3, 10))
    assert (ids(troubled), ids(troubled, REMOVED_TRADES)) == ([1, 2, 3, 4, 5], [6, 7])
    (action,) = troubled.read(ACTIONS).collect()
    assert (action.trigger_type, action.human_feedback) == ("dq_failure", None)
    assert (action.decision, action.confidence_score) == ("auto_fix", Decimal("0.9"))
    assert action.action_taken == (
        "uid→user_id mapping: 3 rows OK, 0 rows with NULL user_id in a.csv"
        " | Removed 2 duplicate rows from a.csv"
    )

    monitoring.run_monitor(troubled, NOW)
    version = troubled.current().number
    monitoring.run_monitor(troubled, NOW)
    assert troubled.current().number == version

    populate_warehouse(troubled, {CHECK_RESULTS: [issue(6, "volume_anomaly")]})
    monitoring.run_monitor(troubled, NOW)
    assert collect_sorted(troubled.read(ACTIONS), "id", "source_file", "decision") == [
        (1, "a.csv", "auto_fix"),
        (2, "b.csv", "escalate"),
        (3, "a.csv", "escalate"),
    ]
    assert collect_sorted(troubled.read(OUTBOX), "action_id", "icon") == [
        (1, "✅"),
        (2, "🚨"),
        (3, "🚨"),
    ]
    assert ids(troubled) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("itemize, further_messages", [(False, 0), (True, 500)])
def test_action_log_grows_with_issues_only_when_itemized(
    troubled, itemize, further_messages
):
    populate_warehouse(
        troubled, {CHECK_RESULTS: [issue(n, "duplicate_rows") for n in range(100, 600)]}
    )
    monitoring.run_monitor(troubled, NOW, batch_date=date(2025, 3, 10), itemize=itemize)
    messages = troubled.read(ACTIONS).first().action_taken.split(" | ")
    assert len(messages) == 2 + further_messages
    assert messages[0] == "Removed 2 duplicate rows from a.csv"
    assert (
        "uid→user_id mapping: 1 rows OK, 0 rows with NULL user_id in a.csv" in messages
    )
    assert ids(troubled) == [1, 2, 3, 4, 5]


def test_failed_alerts_are_non_fatal_and_retried_on_next_run(troubled, monkeypatch):
    def raise_outbox_error(_):
        raise OSError("outbox unavailable")

    with monkeypatch.context() as patch:
        patch.setattr(monitoring, "alert_messages", raise_outbox_error)
        monitoring.run_monitor(troubled, NOW)
    assert (troubled.read(ACTIONS).count(), troubled.read(OUTBOX).count()) == (2, 0)
    monitoring.run_monitor(troubled, NOW)
    assert (troubled.read(ACTIONS).count(), troubled.read(OUTBOX).count()) == (2, 2)


def test_deduplication_rewrites_only_affected_files(warehouse):
    populate_warehouse(
        warehouse, {TRADES: [trade(1), trade(2), trade(3, source_file="clean.csv")]}
    )
    removed_counts = []
    for _ in range(2):
        with warehouse.transaction() as txn:
            removed_counts.append(collect_sorted(repairs.remove_duplicates(txn)))
    assert removed_counts == [[("a.csv", 1)], []]
    assert collect_sorted(warehouse.current().changes(TRADES, since=1).added, "id") == [
        (1,)
    ]


def test_model_receives_evidence_and_its_decision_is_applied(spark, troubled):
    heading = assistant.EVIDENCE_HEADING

    def model(prompt):
        reply = {"decision": "auto_fix", "diagnosis": prompt.partition(heading)[2]}
        return f"```json{json.dumps(reply)}```"

    schema = (
        "source_file string, size_bytes bigint, header array<string>, line_count bigint"
    )
    landed = make_df(spark, schema, [("a.csv", 120, ["uid"], 4)])
    registry = make_df(spark, REGISTRY, [("raw.trades", "fee", "numeric")])
    sources = dict(trades=troubled.read(TRADES), landed_files=landed, registry=registry)
    sources["results"] = troubled.read(CHECK_RESULTS)
    decide = partial(assistant.decide_by_model, model=model, **sources)
    monitoring.run_monitor(troubled, NOW, decide)
    assert ids(troubled) == [1, 3, 4, 5]
    actions = collect_sorted(troubled.read(ACTIONS), "id", "diagnosis")
    first, second = (json.loads(diagnosis) for _, diagnosis in actions)
    assert [entry["check_name"] for entry in first["issues"]] == [
        "schema_drift",
        "duplicate_rows",
    ]
    assert first["delivered_file"] == {
        "size_bytes": 120,
        "header": ["uid"],
        "line_count": 4,
    }
    assert [row["id"] for row in first["example_rows"]] == [5, 6, 7]
    assert first["repeated_trades"][0]["cnt"] == 3
    assert {c["column_name"]: c["finding"] for c in first["schema_findings"]}[
        "fee"
    ] == "missing"
    assert second["delivered_file"] is None


def test_model_calls_are_retried_and_persistent_failure_escalates(spark):
    seen = set()

    def flaky_model(prompt):
        if prompt == "never" or prompt not in seen:
            seen.add(prompt)
            raise TimeoutError("no answer")
        return '{"decision": "auto_fix"}'

    prompts = make_df(
        spark, "name string, prompt string", [("a", "second time"), ("b", "never")]
    )
    decisions = parse_decisions(
        assistant.call_model(prompts, flaky_model, tasks=1, pause_seconds=0)
    )
    assert collect_sorted(decisions, "name", "decision", "error") == [
        ("a", "auto_fix", None),
        ("b", "escalate", "TimeoutError: no answer"),
    ]


def test_prompt_partition_size_is_bounded_unless_task_count_is_set(spark):
    def get_partition_id(prompt):
        return str(TaskContext.get().partitionId())

    count, length = 4000, 25_000
    prompts = spark.range(count).selectExpr("id", f"repeat('x', {length}) AS prompt")
    replies = collect_sorted(
        assistant.call_model(prompts, get_partition_id), "id", "reply"
    )
    assert [prompt_id for prompt_id, _ in replies] == list(range(count))
    assert (
        max(Counter(partition for _, partition in replies).values()) * length
        < 12_000_000
    )

    limited = collect_sorted(
        assistant.call_model(prompts, get_partition_id, tasks=2), "id", "reply"
    )
    assert [prompt_id for prompt_id, _ in limited] == list(range(count))
    assert {partition for _, partition in limited} == {"0", "1"}
    assert assistant.call_model(prompts.limit(0), get_partition_id).count() == 0


def test_dashboard_with_no_actions_and_single_check_date(spark):
    results = make_df(
        spark, CHECK_RESULTS, [issue(1, "x"), issue(2, "x", status="pass")]
    )
    metrics = dashboard.build_dashboard_metrics(make_df(spark, ACTIONS, []), results)
    assert collect_sorted(metrics) == [
        ("checks", "x", "fail", 1),
        ("checks", "x", "pass", 1),
        ("kpi", "auto_fixed", "", 0),
        ("kpi", "avg_confidence", "", None),
        ("kpi", "check_dates", "", 1),
        ("kpi", "escalated", "", 0),
        ("kpi", "failures", "", 1),
        ("kpi", "runs", "", 0),
    ]
    assert (
        dashboard.filter_checks_by_status(
            dashboard.get_recent_checks(results), statuses=[]
        ).count()
        == 2
    )


def test_prompt_includes_distinct_results_and_passing_checks(spark):
    logged = [
        ("fail", "old"),
        ("fail", "new"),
        ("fail", "old"),
        ("pass", "fine"),
        (None, None),
    ]
    rows = [
        issue(n, "x", status=status, details=text)
        for n, (status, text) in enumerate(logged)
    ]
    results = make_df(spark, CHECK_RESULTS, rows)
    schema = (
        "source_file string, size_bytes bigint, header array<string>, line_count bigint"
    )
    empty_dfs = (make_df(spark, table, []) for table in (TRADES, schema, REGISTRY))
    prompt = assistant.build_incident_prompts(
        results.filter("status = 'fail'"), results, *empty_dfs
    ).first()
    evidence = json.loads(prompt.prompt.partition(assistant.EVIDENCE_HEADING)[2])
    assert {entry["details"]: entry["times"] for entry in evidence["issues"]} == {
        "old": 2,
        "new": 1,
    }
    assert [entry["details"] for entry in evidence["other_results"]] == [None, "fine"]


def test_log_without_file_names_is_monitored_by_date(spark, tmp_path, warehouse):
    suffixes = ["10.csv", "10_v1.csv", "10x.csv", "10.csv.bak", "11_v1.csv"]
    names = [f"trades_2025-03-{suffix}" for suffix in suffixes for _ in range(2)]
    populate_warehouse(
        warehouse,
        {TRADES: [trade(n, source_file=name) for n, name in enumerate(names)]},
    )
    times = [at("10 00:00"), at("10 23:59"), at("11 00:00"), None]
    log = [issue(n, "duplicate_rows", checked_at=time) for n, time in enumerate(times)]
    log_df = make_df(spark, CHECK_RESULTS, log).drop("source_file", "batch_date")
    log_df.write.parquet(str(tmp_path / "log"))
    with warehouse.transaction() as txn:
        txn.adopt(CHECK_RESULTS, str(tmp_path / "log"))
    for day in (9, 10, 10):
        monitoring.run_monitor(
            warehouse, NOW, batch_date=date(2025, 3, day), by_date=True
        )
    assert ids(warehouse, REMOVED_TRADES) == [1, 3]
    assert collect_sorted(warehouse.read(ACTIONS), "source_file", "decision") == [
        (names[0], "auto_fix")
    ]
    assert collect_sorted(warehouse.read(OUTBOX), "alert_date") == [
        (date(2025, 3, 10),)
    ]
    repairs.undo_rejected_fixes(warehouse, make_df(spark, FEEDBACK, [(1, "rejected")]))
    assert ids(warehouse) == list(range(10))


def test_approved_quantity_repairs_are_idempotent_and_reversible(spark, warehouse):
    raw_quantities = {
        "a.csv": ["0.4 btc", "-2 BTC", "3 ETH"],
        "b.csv": ["5 BTC"],
        "c.csv": ["6 BTC"],
    }
    pairs = [
        (name, value) for name, values in raw_quantities.items() for value in values
    ]
    rows = [
        trade(n, source_file=name, quantity=None, raw_quantity=value)
        for n, (name, value) in enumerate(pairs)
    ]
    action_files = ["a.csv", "b.csv", "b.csv", "c.csv"]
    actions = [
        dict(id=n, source_file=name, decided_at=NOW)
        for n, name in enumerate(action_files)
    ]
    populate_warehouse(warehouse, {TRADES: rows, ACTIONS: actions})
    before = collect_sorted(warehouse.read(TRADES))
    versions = set()
    for _ in range(2):
        approvals = make_df(spark, FEEDBACK, [(n, "approved") for n in (0, 1, 3)])
        quantities.apply_approved_quantities(warehouse, approvals)
        versions.add(warehouse.current().number)
    assert len(versions) == 1
    repair_log = warehouse.read(REPAIRED_QUANTITIES)
    assert collect_sorted(repair_log, "id", "action_id") == [(0, 0), (1, 0), (4, 3)]

    def get_non_null_quantities():
        return collect_sorted(
            warehouse.read(TRADES).dropna(subset="quantity"), "id", "quantity"
        )

    assert get_non_null_quantities() == [(0, Decimal("0.4")), (1, -2), (4, 6)]
    quantities.undo_quantity_repairs(warehouse, "a.csv")
    assert get_non_null_quantities() == [(4, 6)]
    quantities.undo_quantity_repairs(warehouse)
    assert collect_sorted(warehouse.read(TRADES)) == before
