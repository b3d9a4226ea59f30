import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    generate_text,
    generate_words,
    split_words,
)
from tests.support import get_data_dir, collect_sorted
from tradekeel.llm import queries
from tradekeel.llm.corpus import read_labels
from tradekeel.llm.quality_rules import (
    FEATURES,
    QualityThresholds,
    chi_square_quantile,
    chi_square_cdf,
    evaluate_quality_rules,
    compute_text_statistics,
)


def plain_statistics(text: str | None) -> tuple:
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [words[i : i + 8] for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def robust_distances(points: np.ndarray) -> np.ndarray:
    """Compute reference robust Mahalanobis distances in NumPy, with sorting and random restarts."""
    variance_floor = np.diag([min_std**2 for _, min_std in FEATURES])

    def fit(subset, fraction):
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, 6), 8
        )
        scatter = consistency_factor * np.cov(subset.T, bias=True) + variance_floor
        centred = points - subset.mean(axis=0)
        return np.linalg.det(scatter), (centred @ np.linalg.inv(scatter) * centred).sum(
            axis=1
        )

    rng, fits = np.random.default_rng(0), []
    for _ in range(30):
        estimate = fit(rng.choice(points, 7, replace=False), 0.75)
        for _ in range(15):
            estimate = fit(
                points[np.argsort(estimate[1])[: len(points) * 3 // 4]], 0.75
            )
        fits.append(estimate)
    _, squared_distances = min(fits, key=lambda estimate: estimate[0])
    return np.sqrt(
        fit(points[squared_distances <= chi_square_quantile(0.975, 6)], 0.975)[1]
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "a\n", "b\r\n", "🙂#\t", "\n", " \n", "<|>\xa0\x0b"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 70))) for _ in range(300)]
    texts += [
        None,
        "a " * 8,
        "a " * 9,
        f"{generate_text(60_000, 1)}\n{' '.join(generate_words(9, 2) * 2)}",
    ]
    result = collect_by_doc_id(compute_text_statistics(corpus(spark, texts)))
    assert [result[n][3:8] for n in range(len(texts))] == list(
        map(plain_statistics, texts)
    )


def test_detects_outliers_at_twenty_percent_contamination(spark):
    clean = [generate_text(40 + 3 * n, n) for n in range(160)]
    outliers = [
        " ".join(f"{word}##" for word in generate_words(100, n)) for n in range(40)
    ]
    result = evaluate_quality_rules(corpus(spark, clean + outliers)).orderBy("doc_id")
    rows = result.selectExpr(
        "kept", "distance", *(expr for expr, _ in FEATURES)
    ).collect()
    assert [row.kept for row in rows] == [True] * 160 + [False] * 40
    expected = robust_distances(np.array([row[2:] for row in rows]))
    assert [row.distance for row in rows] == pytest.approx(expected, rel=0.02)


def test_detects_outliers_per_cohort(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("tradekeel.llm.quality_rules.MAX_BROADCAST_COHORTS", 0)

    def make_table_text(seed):
        return " | ".join(generate_words(100, seed))

    rows = [
        dict(text=make_table_text(0)),
        dict(text=generate_text(200, 0), source=None, lang=None),
    ]
    rows += [dict(text=make_table_text(0), source="tiny")]
    rows += [dict(text=generate_text(200, n)) for n in range(50)]
    rows += [dict(text=make_table_text(1), source=None, lang=None)] * 50
    rows += [dict(text=generate_text(200, n), source=f"blog{n % 9}") for n in range(50)]
    result = evaluate_quality_rules(corpus(spark, rows))
    assert collect_sorted(result.filter("NOT kept"), "doc_id", "cohort") == [
        (0, '["en","web"]'),
        (1, "[null,null]"),
        (2, '["en"]'),
    ]


def test_tiny_corpus_uses_only_base_rules(spark):
    repeated = generate_words(15, 1) + ["and"] + generate_words(15, 1)
    texts = [
        generate_words(19, 2),
        generate_words(20, 2),
        repeated + generate_words(69, 3),
        repeated + generate_words(68, 3),
    ]
    result = evaluate_quality_rules(
        corpus(spark, [*map(" ".join, texts), None]), QualityThresholds()
    )
    assert collect_sorted(result, "doc_id", "base_failed", "kept", "distance") == [
        (doc_id, failed, not failed, None)
        for doc_id, failed in enumerate([True, False, False, True, True])
    ]


def test_sample_verdicts_match_human_labels(spark):
    data_dir = get_data_dir("sf0.01")
    verdicts = queries.quality_verdicts(spark, data_dir).join(
        read_labels(spark, data_dir), "doc_id"
    )
    rows = verdicts.filter("NOT base_failed").collect()
    assert np.mean([row.kept for row in rows if row.quality]) >= 0.98
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.1
