"""Queries backed by models trained on the earlier part of a snapshot folder's history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tradekeel.learning import anomalies, diagnoses, incidents, sides, volumes
from tradekeel.monitor.issues import get_file_issues
from tradekeel.schemas import ACTIONS, CHECK_RESULTS, FEEDBACK, TRADES
from tradekeel.sources.snapshot import Snapshot
from tradekeel.valuation.queries import stage_trades


def learn_triage_decision(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 3, 10)
) -> DataFrame:
    """Compare recent decisions with predictions from a model trained on earlier ones."""
    snapshot = Snapshot(spark, folder)
    issues = get_file_issues(snapshot.read(CHECK_RESULTS))
    return incidents.learn_triage_decision(snapshot.read(ACTIONS), issues, cutoff)


def learn_approval_outcome(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 3, 10)
) -> DataFrame:
    """Predict each recent decision's approval probability, to prioritize low scores for review."""
    snapshot = Snapshot(spark, folder)
    issues = get_file_issues(snapshot.read(CHECK_RESULTS))
    actions = snapshot.read(ACTIONS)
    feedback = snapshot.read(FEEDBACK)
    return incidents.learn_approval_outcome(actions, feedback, issues, cutoff)


def impute_missing_side(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 3, 27)
) -> DataFrame:
    """Predict ``side`` for trades where it is null, and for recent trades to evaluate the model."""
    return sides.impute_missing_side(stage_trades(spark, folder), cutoff)


def forecast_file_volume(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 3, 24)
) -> DataFrame:
    """Compare each recent file's row count with the forecast for its venue and weekday."""
    return volumes.forecast_file_volume(Snapshot(spark, folder).read(TRADES), cutoff)


def score_batch_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank loaded files by how anomalous their content is relative to the other files."""
    return anomalies.score_batch_anomalies(Snapshot(spark, folder).read(TRADES))


def group_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Group the audit log's diagnoses into up to twelve clusters by text similarity."""
    return diagnoses.cluster_diagnoses(Snapshot(spark, folder).read(ACTIONS))
