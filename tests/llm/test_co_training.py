import numpy as np
import pytest

from tests.llm.support import collect_by_doc_id, corpus, generate_text
from tests.support import get_data_dir, make_df, get_physical_plan, collect_sorted
from tradekeel.llm.co_training import (
    CoTrainingConfig,
    drop_low_quality,
    fit_logistic,
    quality_score,
    score_quality,
    train,
    with_labels,
)
from tradekeel.llm.corpus import read_documents, read_labels
from tradekeel.llm.quality_views import featurize_documents

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_corpus_with_spam(spark, count=200):
    """Build a synthetic corpus where every fourth document is all-caps spam from source "ads"."""
    spam = [dict(text=f"BUY{n}!! NOW!! " * 20, source="ads") for n in range(count)]
    return corpus(
        spark, [generate_text(80, n) if n % 4 else spam[n] for n in range(count)]
    )


def make_true_labels(spark, count):
    return make_df(spark, LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(count)])


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    data_dir = get_data_dir("sf0.01")
    labels = read_labels(spark, data_dir)
    scored = score_quality(
        read_documents(spark, data_dir), labels.filter("doc_id % 3 > 0")
    )
    held_out = scored.join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert np.mean([row.kept for row in held_out if row.quality]) >= 0.98
    assert np.mean([row.kept for row in held_out if not row.quality]) <= 0.1
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out]) <= 0.02


def test_pseudo_labels_both_views_and_filters_spam_with_twelve_labels(spark):
    documents = make_corpus_with_spam(spark)
    labels = make_true_labels(spark, 12)
    config = CoTrainingConfig(confidence=0.75)
    model = train(with_labels(featurize_documents(documents), labels), config)
    assert model.taught == {"content": 36, "metadata": 36}
    filtered = drop_low_quality(documents, labels, config)
    assert collect_sorted(filtered) == collect_sorted(
        documents.filter("source = 'web'")
    )


def test_filtering_avoids_joins_and_matches_reported_scores(spark, as_if_large):
    nulls = corpus(
        spark, [dict(doc_id=-1, text=None, lang=None, source=None, n_chars=None)]
    )
    documents = make_corpus_with_spam(spark, 40).union(nulls)
    labels = make_true_labels(spark, 12)
    config = CoTrainingConfig(exchanges=0)
    assert "Join" not in get_physical_plan(drop_low_quality(documents, labels, config))
    model = train(with_labels(featurize_documents(documents), labels), config)
    reported = collect_by_doc_id(score_quality(documents, labels, config))
    inline_scores = dict(documents.select("doc_id", quality_score(model)).collect())
    assert inline_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in reported.items()}
    )


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    documents = make_corpus_with_spam(spark)
    labels = make_true_labels(spark, 150)
    config = CoTrainingConfig(max_labelled=40, exchanges=1, confidence=0.75)
    model_a, model_b = (
        train(
            with_labels(
                featurize_documents(documents.repartition(n_partitions)), labels
            ),
            config,
        )
        for n_partitions in (1, 5)
    )
    assert 0 < model_a.taught["content"] <= 40
    assert model_a.views["content"].weights == pytest.approx(
        model_b.views["content"].weights
    )


def test_keeps_all_documents_when_valid_labels_have_one_class(spark):
    unusable_labels = [(0, 0), (0, 1), (4, None), (None, 0), (999, 0)]
    labels = make_df(
        spark, LABELS_SCHEMA, [(1, 1), (1, 1), (2, 1), (2, 1), (2, 0), *unusable_labels]
    )
    assert (
        collect_sorted(
            score_quality(make_corpus_with_spam(spark, 8), labels), "score", "kept"
        )
        == [(None, True)] * 8
    )


def test_leave_one_out_estimate_approximates_refitting():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 6))
    labels = features[:, 0] + rng.normal(size=80) > 0
    model, estimated = fit_logistic(features, labels, 1, ridge=1)
    for i, fitted in enumerate(model.log_odds(features)):
        refitted, _ = fit_logistic(features, labels, np.arange(80) != i, ridge=1)
        shift = refitted.log_odds(features[i]) - fitted
        assert estimated[i] - fitted == pytest.approx(shift, rel=0.1)
