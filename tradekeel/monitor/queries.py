"""Queries over the check results and agent replies in a snapshot folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradekeel.monitor import issues, policy, replies
from tradekeel.operators.sizing import repartition_small_input
from tradekeel.schemas import CHECK_RESULTS, REPLIES, TRADE_FILES, TRADES
from tradekeel.sources.snapshot import Snapshot


def checks_for_date(
    spark: SparkSession, folder: str, checked_on: date = date(2025, 3, 30)
) -> DataFrame:
    """Return the check results for the given date, ranked newest first."""
    return issues.checks_for_date(
        Snapshot(spark, folder).read(CHECK_RESULTS), checked_on
    )


def open_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Return failures and warnings, ranked by priority within each day."""
    return issues.open_issues(Snapshot(spark, folder).read(CHECK_RESULTS))


def check_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts and names of checks that failed or warned in each run."""
    return issues.check_run_summary(Snapshot(spark, folder).read(CHECK_RESULTS))


def build_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Build one incident per affected file, with its issues and diagnostic data."""
    snapshot = Snapshot(spark, folder)
    file_issues = issues.get_file_issues(snapshot.read(CHECK_RESULTS))
    return issues.build_incidents(
        file_issues, snapshot.read(TRADES), snapshot.read(TRADE_FILES)
    )


def triage_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rule-based triage decision for each affected file, without applying it."""
    file_issues = issues.get_file_issues(Snapshot(spark, folder).read(CHECK_RESULTS))
    return policy.decide_by_policy(file_issues).select(
        "source_file", "decision", "cause", "confidence"
    )


def parse_agent_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the structured decision from each agent reply."""
    reply_texts = replies.with_reply_text(
        repartition_small_input(Snapshot(spark, folder).read(REPLIES))
    )
    return replies.parse_decisions(reply_texts).selectExpr(
        "reply_id", *replies.DECISION_COLUMNS
    )
