"""Reject documents whose statistics are outliers for their language and source.

Each cohort is modeled with the minimum covariance determinant (MCD) estimator (Rousseeuw and Van
Driessen, 1999): the mean and covariance of its most concentrated 75%, which is robust to outliers.
Each concentration step is a single aggregation over the document statistics of all cohorts, and
the matrices are factorized with column expressions. No Python runs on executors.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.literals import exprs
from tradekeel.llm.corpus import store, text_or_empty
from tradekeel.llm.expressions import WORD_PATTERN, let, total, words
from tradekeel.operators.ranking import get_top_n_per_key
from tradekeel.operators.sizing import repartition_small_input

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Pairs of (statistic transformed to be roughly normal, standard deviation floor). The floor keeps
# the covariance invertible when most documents have the same value, such as zero symbols.
FEATURES = (
    ("ln(n_words)", 0.5),
    ("ln(word_chars / n_words)", 0.07),
    ("asin(sqrt(n_symbols / word_chars))", 0.04),
    ("asin(sqrt(n_capitals / word_chars))", 0.08),
    ("asin(sqrt(n_dup_lines / n_lines))", 0.12),
    ("asin(sqrt(n_repeat_words / n_words))", 0.12),
)

# Each estimate is about 300 bytes. Above this many cohorts, fall back to a shuffle join.
MAX_BROADCAST_COHORTS = 50_000

_FEATURE_INDICES = range(len(FEATURES))
_LOWER_TRIANGLE = [
    (row, column) for row in _FEATURE_INDICES for column in range(row + 1)
]
_MOMENTS = {
    "n": "1",
    **{f"sum_{i}": f"x_{i}" for i in _FEATURE_INDICES},
    **{f"sum_{i}_{j}": f"x_{i} * x_{j}" for i, j in _LOWER_TRIANGLE},
}
_REWEIGHTING_QUANTILE = 0.975
_BINS_PER_LOG_UNIT = 32
_LOG_DETERMINANT_TOLERANCE = 0.01


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the fixed rules and for outlier detection.

    A source with fewer than ``min_cohort`` documents that pass the fixed rules is pooled with its
    language's other small sources. Pools that are still too small are merged into a global pool.
    ``support`` is the fraction of a cohort used to fit an estimate, and ``false_alarms`` is the
    false positive rate for normally distributed documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_cohort: int = 50
    support: float = 0.75
    false_alarms: float = 1e-4
    max_steps: int = 20


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``lang`` and ``source``, with counts over its full text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by any repeated 8-gram, including its first occurrence.
    """
    text = F.col("text")
    tokenized = repartition_small_input(
        documents.select("doc_id", "lang", "source", text_or_empty().alias("text"))
    ).select(
        "*",
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
    }
    count_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    return tokenized.select("doc_id", "lang", "source", *count_cols)


def evaluate_quality_rules(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return text statistics with ``base_failed``, ``cohort``, robust ``distance`` and ``kept``.

    Documents that fail the fixed rules, including null or empty texts, are rejected with a null
    distance. Documents whose cohort is too small even after pooling are kept with a null distance.
    A null language or source is treated as a distinct value. Duplicate rows are counted
    individually and get the same result, as do all members of a cohort of identical documents.
    Empty input produces empty output.
    """
    failure_condition = (
        f"n_words < {thresholds.min_words} "
        f"OR 100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    )
    stats = store(compute_text_statistics(documents)).selectExpr(
        "*", f"{failure_condition} AS base_failed"
    )
    stats_with_cohorts = _with_cohorts(stats, thresholds.min_cohort)
    features = stats_with_cohorts.selectExpr(
        "*",
        *(
            f"if(base_failed, NULL, {expr}) AS x_{i}"
            for i, (expr, _) in enumerate(FEATURES)
        ),
    )
    cutoff = chi_square_quantile(1 - thresholds.false_alarms, len(FEATURES))
    return _with_distances(
        features, _fit_mcd(features.filter("NOT base_failed"), thresholds)
    ).selectExpr(
        *stats_with_cohorts.columns,
        "sqrt(squared) AS distance",
        f"NOT base_failed AND coalesce(squared <= {cutoff}, true) AS kept",
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in range(400)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 256.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _count_repeated_words(all_words: Column) -> Column:
    num_ngrams = F.size(all_words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), num_ngrams)

    def get_ngram(start: Column) -> Column:
        return F.slice(all_words, start, REPEAT_WINDOW)

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.words.isin(
                F.get(sorted_ngrams, index - 1).words,
                F.get(sorted_ngrams, index + 1).words,
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_words_until_next(start: Column, index: Column) -> Column:
            return F.least(
                F.get(repeat_starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            )

        return total(F.transform(repeat_starts, count_words_until_next))

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        )

    # Fast path: most texts have no repeats, which distinct hashes prove without sorting the n-grams.
    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    return (
        F.when(num_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_ngram_struct)),
                    find_repeat_starts,
                ),
                count_covered_words,
            )
        )
    )


def _with_cohorts(stats: DataFrame, min_cohort: int) -> DataFrame:
    df = stats.withColumn("cohort", F.expr("to_json(array(lang, source))"))
    for fallback_cohort in ("to_json(array(lang))", "'[]'"):
        cohort_sizes = store(
            df.groupBy("cohort").agg(F.expr("count_if(NOT base_failed) AS members"))
        )
        df = df.join(cohort_sizes, "cohort").selectExpr(
            *stats.columns,
            f"if(members >= {min_cohort}, cohort, {fallback_cohort}) AS cohort",
        )
    return store(df)


def _fit_mcd(features: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Fit a reweighted MCD estimate for each cohort that meets the minimum size.

    Concentration steps run from two initializations at once, the classical estimate and the
    medians, until the determinants converge. The estimate with the smaller determinant is selected.
    """
    # Rounding limits the number of distinct values an exact median must hold in memory.
    medians = (f"median(round(x_{i}, 2)) AS median_{i}" for i in _FEATURE_INDICES)
    cohorts = store(
        features.groupBy("cohort")
        .agg(*_moment_aggregates(), *exprs(*medians))
        .filter(f"n >= {thresholds.min_cohort}")
    )
    can_broadcast = cohorts.count() <= MAX_BROADCAST_COHORTS

    def maybe_broadcast(estimates: DataFrame) -> DataFrame:
        return F.broadcast(estimates) if can_broadcast else estimates

    classical_init = _covariance_from_moments(cohorts.withColumn("start", F.lit(0)), 1)
    median_init = cohorts.selectExpr(
        "cohort",
        "1 AS start",
        *(f"median_{i} AS mean_{i}" for i in _FEATURE_INDICES),
        *(f"0D AS cov_{i}_{j}" for i, j in _LOWER_TRIANGLE),
    )
    estimates = store(_cholesky_decompose(classical_init.unionByName(median_init)))
    for _ in range(thresholds.max_steps):
        previous_log_dets = estimates.selectExpr("cohort", "start", "log_det AS before")
        support_moments = _sum_nearest_moments(
            _with_distances(features, maybe_broadcast(estimates)), thresholds.support
        )
        estimates = store(
            _cholesky_decompose(
                _covariance_from_moments(support_moments, thresholds.support)
            )
        )
        comparison = estimates.join(
            maybe_broadcast(previous_log_dets), ["cohort", "start"]
        )
        if not comparison.filter(
            f"abs(log_det - before) > {_LOG_DETERMINANT_TOLERANCE}"
        ).count():
            break

    best_estimates = get_top_n_per_key(
        estimates, ["cohort"], [F.round("log_det", 9), "start"], 1
    )
    inliers = _with_distances(features, maybe_broadcast(best_estimates)).filter(
        f"squared <= {chi_square_quantile(_REWEIGHTING_QUANTILE, len(FEATURES))}"
    )
    reweighted = _covariance_from_moments(
        inliers.groupBy("cohort", "start").agg(*_moment_aggregates()),
        _REWEIGHTING_QUANTILE,
    )
    return maybe_broadcast(store(_cholesky_decompose(reweighted)))


def _moment_aggregates() -> list[Column]:
    return exprs(*(f"sum({term}) AS {name}" for name, term in _MOMENTS.items()))


def _sum_nearest_moments(features: DataFrame, support_fraction: float) -> DataFrame:
    """Sum the moments of each cohort's nearest ``support_fraction`` of points, without a full sort.

    Points are aggregated into narrow distance bins (``ring``), and only the bins are sorted. The
    bin that crosses the support fraction gets a partial weight.
    """
    partition_clause = "PARTITION BY cohort, start"
    remaining_support = f"{support_fraction}D * sum(n) OVER ({partition_clause}) - sum(n) OVER ({partition_clause} ORDER BY ring) + n"
    return (
        features.filter("start IS NOT NULL")
        .groupBy(
            "cohort",
            "start",
            F.expr(f"floor({_BINS_PER_LOG_UNIT} * log1p(squared)) AS ring"),
        )
        .agg(*_moment_aggregates())
        .selectExpr("*", f"least(greatest(({remaining_support}) / n, 0), 1) AS counted")
        .groupBy("cohort", "start")
        .agg(*exprs(*(f"sum(counted * {name}) AS {name}" for name in _MOMENTS)))
    )


def _covariance_from_moments(moments: DataFrame, support_fraction: float) -> DataFrame:
    """Compute means and covariances, correcting the latter for truncation to ``support_fraction``."""
    dof = len(FEATURES)
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dof), dof + 2
    )
    return moments.selectExpr(
        "cohort",
        "start",
        *(f"sum_{i} / n AS mean_{i}" for i in _FEATURE_INDICES),
        *(
            f"{consistency_factor}D * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n AS cov_{i}_{j}"
            for i, j in _LOWER_TRIANGLE
        ),
    )


def _cholesky_decompose(covariances: DataFrame) -> DataFrame:
    """Return the means, and the regularized covariance's Cholesky factor ``l`` and log determinant."""
    entries = []
    for i, j in _LOWER_TRIANGLE:
        residual = f"cov_{i}_{j}" + "".join(
            f" - l_{i}_{k} * l_{j}_{k}" for k in range(j)
        )
        entry = (
            f"sqrt({residual} + {FEATURES[i][1] ** 2}D)"
            if i == j
            else f"({residual}) / l_{j}_{j}"
        )
        entries.append(f"{entry} AS l_{i}_{j}")
    log_det = " + ".join(f"2 * ln(l_{i}_{i})" for i in _FEATURE_INDICES)
    means = (f"mean_{i}" for i in _FEATURE_INDICES)
    return covariances.selectExpr(
        "cohort", "start", *means, *entries, f"{log_det} AS log_det"
    )


def _with_distances(features: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the ``squared`` Mahalanobis distance from each of the cohort's estimates."""
    whitened = []
    for i in _FEATURE_INDICES:
        substitution_terms = "".join(f" - l_{i}_{k} * z_{k}" for k in range(i))
        whitened.append(f"(x_{i} - mean_{i}{substitution_terms}) / l_{i}_{i} AS z_{i}")
    squared_distance = " + ".join(f"z_{i} * z_{i}" for i in _FEATURE_INDICES)
    return features.join(estimates, "cohort", "left").selectExpr(
        *features.columns, "start", *whitened, f"{squared_distance} AS squared"
    )
