"""Monitoring report queries that run against a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from tradekeel.monitor.issues import get_file_issues
from tradekeel.reports import dashboard, decisions, trends
from tradekeel.schemas import ACTIONS, CHECK_RESULTS, FEEDBACK
from tradekeel.sources.snapshot import Snapshot, read_tables


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all dashboard KPIs and chart series."""
    return dashboard.build_dashboard_metrics(
        *read_tables(spark, folder, ACTIONS, CHECK_RESULTS)
    )


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 200 most recent decisions for the dashboard."""
    return dashboard.audit_trail(
        dashboard.get_recent_actions(Snapshot(spark, folder).read(ACTIONS))
    )


def check_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return failures and warnings among the 500 most recent check results for the dashboard."""
    return dashboard.filter_checks_by_status(
        dashboard.get_recent_checks(_read_check_results(spark, folder))
    )


def daily_check_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily status counts and measurement statistics for each check."""
    return trends.daily_check_outcomes(_read_check_results(spark, folder))


def failure_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return failure episodes and recovery times per check and venue or feed."""
    return trends.failure_episodes(_read_check_results(spark, folder))


def incident_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's time to first decision, which is null if no decision was made."""
    actions, results = read_tables(spark, folder, ACTIONS, CHECK_RESULTS)
    return decisions.incident_response_times(get_file_issues(results), actions)


def decision_policy_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare recorded decisions with those of the rule-based policy."""
    actions, results = read_tables(spark, folder, ACTIONS, CHECK_RESULTS)
    return decisions.decision_policy_agreement(actions, get_file_issues(results))


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare decision confidence scores with reviewer approval rates."""
    return decisions.confidence_calibration(
        *read_tables(spark, folder, ACTIONS, FEEDBACK)
    )


def _read_check_results(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).read(CHECK_RESULTS)
