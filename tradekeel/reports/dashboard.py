"""KPIs, chart series and tables for the monitoring dashboard, based on the latest log records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.amounts import format_percent
from tradekeel.functions.literals import exprs, text, string_literals
from tradekeel.operators.ranking import get_top_n
from tradekeel.scratch import checkpoint

RECENT_ACTIONS_LIMIT = 200
RECENT_CHECKS_LIMIT = 500


def get_recent_actions(
    actions: DataFrame, limit: int = RECENT_ACTIONS_LIMIT
) -> DataFrame:
    """Return the latest actions, ranked in ``place``. Null timestamps sort first for visibility."""
    return get_top_n(actions, [F.desc_nulls_first("decided_at"), F.desc("id")], limit)


def get_recent_checks(
    results: DataFrame, limit: int = RECENT_CHECKS_LIMIT
) -> DataFrame:
    """Return the latest check results, ranked in ``place``. Null timestamps sort first."""
    return get_top_n(results, [F.desc_nulls_first("checked_at"), F.desc("id")], limit)


def audit_trail(recent_actions: DataFrame) -> DataFrame:
    """Format recent actions for display, with confidence as a whole percentage."""
    return recent_actions.selectExpr(
        "id",
        "place",
        "decided_at",
        "decision",
        f"{format_percent('confidence_score')} AS confidence_text",
        "diagnosis",
        "action_taken",
        "human_feedback",
    )


def filter_checks_by_status(
    recent_checks: DataFrame, statuses: Sequence[str] = ("fail", "warning")
) -> DataFrame:
    """Filter recent check results by status. If ``statuses`` is empty, return all rows."""
    filtered = (
        recent_checks.filter(f"status IN ({string_literals(statuses)})")
        if statuses
        else recent_checks
    )
    return filtered.selectExpr(
        "id", "place", "checked_at", "table_name", "check_name", "status", "details"
    )


def compute_action_kpis(actions: DataFrame) -> DataFrame:
    return actions.selectExpr(
        "count(*) AS runs",
        "count_if(decision = 'auto_fix') AS auto_fixed",
        "count_if(decision = 'escalate') AS escalated",
        "avg(double(confidence_score)) AS avg_confidence",
    )


def compute_check_kpis(results: DataFrame) -> DataFrame:
    return results.selectExpr(
        "count_if(status = 'fail') AS failures",
        "count(DISTINCT date(checked_at)) AS check_dates",
    )


def count_decisions(actions: DataFrame) -> DataFrame:
    decided_actions = actions.filter("decision IS NOT NULL")
    return decided_actions.groupBy("decision").agg(F.expr("count(*) AS actions"))


def count_checks_by_status(results: DataFrame) -> DataFrame:
    valid_results = results.filter("check_name IS NOT NULL AND status IS NOT NULL")
    return valid_results.groupBy("check_name", "status").agg(
        F.expr("count(*) AS results")
    )


def daily_failures(results: DataFrame) -> DataFrame:
    return (
        results.filter(
            "status = 'fail' AND check_name IS NOT NULL AND checked_at IS NOT NULL"
        )
        .groupBy(*exprs("date(checked_at) AS check_date", "check_name"))
        .agg(F.expr("count(*) AS failures"))
    )


def build_dashboard_metrics(actions: DataFrame, results: DataFrame) -> DataFrame:
    """Return all panels in long format: ``panel``, ``label``, ``detail`` and ``figure``.

    The latest rows of each log are checkpointed so that all panels use a consistent snapshot. The
    failure trend is omitted unless the recent check results cover at least two distinct dates.
    """
    decisions = checkpoint(
        get_recent_actions(actions).select("decision", "confidence_score")
    )
    checks = checkpoint(
        get_recent_checks(results).select("check_name", "status", "checked_at")
    )
    trend = daily_failures(checks).filter(
        compute_check_kpis(checks).select("check_dates").scalar() >= 2
    )
    panels = [
        _build_kpi_panel(compute_action_kpis(decisions)),
        _build_kpi_panel(compute_check_kpis(checks)),
        _build_panel(
            "decisions", count_decisions(decisions), "decision", "''", "actions"
        ),
        _build_panel(
            "checks", count_checks_by_status(checks), "check_name", "status", "results"
        ),
        _build_panel(
            "daily_failures", trend, "check_name", "string(check_date)", "failures"
        ),
    ]
    return reduce(DataFrame.unionByName, panels)


def _build_panel(
    name: str, df: DataFrame, label_expr: str, detail_expr: str, value_expr: str
) -> DataFrame:
    return df.selectExpr(
        f"{text(name)} AS panel",
        f"{label_expr} AS label",
        f"{detail_expr} AS detail",
        f"double({value_expr}) AS figure",
    )


def _build_kpi_panel(kpis: DataFrame) -> DataFrame:
    return _build_panel(
        "kpi", kpis.unpivot([], None, "name", "value"), "name", "''", "value"
    )
