"""Incident response time and decision quality reports over the full audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.literals import exprs
from tradekeel.functions.times import seconds_between
from tradekeel.monitor.feedback import with_verdicts
from tradekeel.monitor.policy import decide_by_policy
from tradekeel.operators.lookup import lookup_join

_MEAN_CONFIDENCE = "avg(double(confidence_score)) AS mean_confidence"


def incident_response_times(issues: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each file's response count and time to first response since its earliest issue."""
    timestamped_issues = issues.filter("checked_at IS NOT NULL")
    incidents = timestamped_issues.groupBy("source_file").agg(
        F.expr("min(checked_at) AS opened_at")
    )
    responses = (
        lookup_join(actions, incidents, ["source_file"], "inner")
        .filter("decided_at >= opened_at")
        .groupBy("source_file")
        .agg(
            *exprs(
                "count(*) AS responses",
                "min(struct(decided_at, id, decision)) AS first",
            )
        )
    )
    return incidents.join(responses, "source_file", "left").selectExpr(
        "source_file",
        "opened_at",
        "coalesce(responses, 0) AS responses",
        "first.id AS action_id",
        "first.decision",
        f"{seconds_between('opened_at', 'first.decided_at')} AS response_seconds",
    )


def decision_policy_agreement(actions: DataFrame, issues: DataFrame) -> DataFrame:
    """Return a long-format confusion matrix of recorded versus rule-based policy decisions."""
    policy_decisions = decide_by_policy(issues).selectExpr(
        "source_file", "decision AS policy_decision"
    )
    recorded_decisions = actions.filter(
        "source_file IS NOT NULL AND decision IS NOT NULL"
    )
    pair_stats = (
        lookup_join(recorded_decisions, policy_decisions, ["source_file"])
        .groupBy(
            *exprs(
                "coalesce(policy_decision, 'no_action') AS policy_decision", "decision"
            )
        )
        .agg(*exprs("count(*) AS actions", _MEAN_CONFIDENCE))
    )
    return pair_stats.selectExpr(
        "* EXCEPT (mean_confidence)",
        "actions / sum(actions) OVER (PARTITION BY policy_decision) AS share",
        "mean_confidence",
    )


def confidence_calibration(actions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute the reviewer approval rate per decision and confidence bucket of width 0.1."""
    scored_actions = actions.filter(
        "decision IS NOT NULL AND confidence_score BETWEEN 0 AND 1"
    )
    return (
        with_verdicts(scored_actions, feedback)
        .groupBy(
            *exprs("decision", "least(int(floor(confidence_score * 10)), 9) AS band")
        )
        .agg(
            *exprs(
                "count(*) AS actions",
                "count(verdict) AS reviewed",
                "count_if(verdict = 'approved') AS approved",
                "try_divide(count_if(verdict = 'approved'), count(verdict)) AS approval_rate",
                _MEAN_CONFIDENCE,
            )
        )
    )
