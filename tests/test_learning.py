"""Test model quality on held-out data and check for label leakage."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import get_data_dir, collect_sorted
from tradekeel.catalog import discover_queries
from tradekeel.learning import anomalies, incidents, queries, sides, volumes
from tradekeel.monitor.issues import get_file_issues
from tradekeel.schemas import ACTIONS, CHECK_RESULTS, FEEDBACK, TRADES
from tradekeel.sources.snapshot import Snapshot
from tradekeel.valuation.staging import stage_trades

CUTOFF = datetime(2025, 3, 10)
ML_QUERIES = {
    name: q
    for name, q in discover_queries().items()
    if q.__module__ == queries.__name__
}


@pytest.fixture(scope="module")
def sample(spark):
    return Snapshot(spark, get_data_dir("sf0.01"))


def update_where(df, condition, **updates):
    return df.withColumns(
        {k: F.expr(f"if({condition}, {v}, {k})") for k, v in updates.items()}
    )


def test_triage_beats_majority_baseline_without_label_leakage(sample):
    actions = sample.read(ACTIONS)
    issues = get_file_issues(sample.read(CHECK_RESULTS))
    result = incidents.learn_triage_decision(actions, issues, CUTOFF)
    majority = (
        actions.where("decided_at < '2025-03-10'")
        .selectExpr("mode(decision)")
        .first()[0]
    )
    pdf = result.toPandas()
    accuracy = (pdf.decision == pdf.predicted_decision).mean()
    assert len(pdf) >= 60 and accuracy >= (pdf.decision == majority).mean() + 0.2
    assert pdf.probability.between(1 / 3, 1).all()

    holdout_filter = "decided_at >= '2025-03-10' AND decision = 'auto_fix'"
    masked = update_where(
        actions, holdout_filter, decision="'escalate'", confidence_score="NULL"
    )
    rerun = incidents.learn_triage_decision(masked, issues, CUTOFF)
    assert collect_sorted(rerun.drop("decision")) == collect_sorted(
        result.drop("decision")
    )


def test_approved_decisions_rank_above_rejected_without_label_leakage(spark):
    snapshot = Snapshot(spark, get_data_dir("sf0.1"))
    actions = snapshot.read(ACTIONS)
    feedback = snapshot.read(FEEDBACK)
    issues = get_file_issues(snapshot.read(CHECK_RESULTS))
    result = incidents.learn_approval_outcome(actions, feedback, issues, CUTOFF)
    pdf = result.toPandas()
    approved, rejected = (
        pdf.approval_probability[pdf.verdict == v].to_numpy()
        for v in ("approved", "rejected")
    )
    assert (approved[:, None] > rejected).mean() >= 0.68
    assert len(pdf) == actions.where("decided_at >= '2025-03-10'").count()

    train_ids = actions.where("decided_at < '2025-03-10'").selectExpr("id AS action_id")
    masked = update_where(actions, "decided_at >= '2025-03-10'", human_feedback="NULL")
    rerun = incidents.learn_approval_outcome(
        masked, feedback.join(train_ids, "action_id"), issues, CUTOFF
    )
    probabilities = [dict(collect_sorted(df.drop("verdict"))) for df in (rerun, result)]
    assert probabilities[0] == pytest.approx(probabilities[1], abs=2e-6)


def test_imputes_sides_without_label_leakage(sample):
    trades = stage_trades(sample.read(TRADES))
    cutoff = datetime(2025, 3, 27)
    result = sides.impute_missing_side(trades, cutoff)
    pdf = result.toPandas()
    labeled = pdf.dropna()
    assert (labeled.side == labeled.predicted_side).mean() >= 0.66
    assert pdf.buy_probability.between(0, 1).all()
    assert len(pdf) - len(labeled) == trades.where("side IS NULL").count()

    masked = update_where(
        trades, "trade_time >= '2025-03-27' AND side = 'buy'", side="'sell'"
    )
    rerun = sides.impute_missing_side(masked, cutoff)
    assert collect_sorted(rerun.drop("side")) == collect_sorted(result.drop("side"))


def test_volume_forecast_beats_global_mean_and_handles_unseen_venues(sample):
    trades = sample.read(TRADES)
    cutoff = date(2025, 3, 24)
    forecast = volumes.forecast_file_volume(trades, cutoff).toPandas()
    history = trades.where("source_file < 'trades_2025-03-24'")
    global_mean = history.selectExpr("count(*) / count(DISTINCT source_file)").first()[
        0
    ]
    error = (forecast.expected_rows - forecast.rows_loaded).abs()
    assert (error / forecast.rows_loaded).median() <= 0.12
    assert error.median() <= 0.6 * (forecast.rows_loaded - global_mean).abs().median()

    rename_expr = "replace(source_file, '_v', '_new')"
    renamed_df = update_where(
        trades, "source_file > 'trades_2025-03-24'", source_file=rename_expr
    )
    unseen = volumes.forecast_file_volume(renamed_df, cutoff).toPandas()
    assert len(unseen) == len(forecast) and (unseen.expected_rows > 0).all()


def test_rescaled_and_one_sided_files_rank_first(spark):
    trades = spark.range(12_000).selectExpr(
        "id",
        "concat('file ', id % 40) AS source_file",
        "string(id % 97) AS user_id",
        "if(rand(1) < 0.5, 'BTC', 'USDT') AS coin",
        "if(rand(2) < 0.5 AND id % 40 != 7, 'buy', 'sell') AS side",
        "exp(randn(3)) * if(coin = 'BTC', 1, 5000) * if(id % 40 = 21, 100, 1) AS quantity",
        "string(quantity) AS raw_quantity",
        "TIMESTAMP_NTZ '2025-03-10 00:00:00' + rand(4) * INTERVAL 1 DAY AS trade_time",
        "TIMESTAMP_NTZ '2025-03-11 06:00:00' AS ingested_at",
    )
    scored = anomalies.score_batch_anomalies(trades)
    ranked = collect_sorted(
        scored, "place", "source_file", "trait", "passes_checks", "anomaly_score > 6"
    )
    assert ranked[:2] == [
        (1, "file 21", "quantity_scale", True, True),
        (2, "file 7", "sell_share", True, True),
    ]
    assert [(row[0], row[-1]) for row in ranked[2:]] == [
        (rank, False) for rank in range(3, 41)
    ]


def test_diagnosis_clusters_explain_word_vector_variance(spark, sample):
    clustered = queries.group_diagnoses(spark, get_data_dir("sf0.01"))
    pdf = clustered.join(sample.read(ACTIONS), F.expr("action_id = id")).toPandas()
    tokens = pdf.diagnosis.str.findall("[A-Za-z]+")
    pdf["words"] = [frozenset(map(str.lower, words)) for words in tokens]
    vocabulary = sorted(frozenset.union(*pdf.words))
    vectors = np.array(
        [[(w in ws) / len(ws) ** 0.5 for w in vocabulary] for ws in pdf.words]
    )

    def compute_inertia(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    inertia = sum(
        compute_inertia(vectors[pdf.group_id == group]) for group in set(pdf.group_id)
    )
    assert inertia <= 0.6 * compute_inertia(vectors)
    assert set(pdf.group_id) <= set(range(12))
    assert len(set(zip(pdf.words, pdf.group_id))) == len(set(pdf.words))
    assert (pdf.group_size == pdf.groupby("group_id").id.transform("size")).all()


@pytest.mark.parametrize("name", ML_QUERIES)
def test_ml_queries_handle_edge_case_and_empty_input(
    spark, odd_folder, empty_folder, name
):
    pdf = ML_QUERIES[name](spark, odd_folder).toPandas()
    assert len(pdf) and pdf.iloc[:, 0].is_unique and pdf.iloc[:, -1].notna().all()
    assert ML_QUERIES[name](spark, empty_folder).isEmpty()
