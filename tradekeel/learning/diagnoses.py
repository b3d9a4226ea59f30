"""Cluster free-text diagnoses to identify recurring root causes."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.scratch import materialize

WORD_BUCKETS = 1 << 14
_WORDS = """sort_array(array_distinct(
    transform(regexp_extract_all(diagnosis, '[A-Za-z]+', 0), word -> lower(word))
))"""


def cluster_diagnoses(
    actions: DataFrame, num_clusters: int = 12, num_runs: int = 3
) -> DataFrame:
    """Cluster actions by the words in their diagnosis, skipping diagnoses with no words.

    Diagnoses are often duplicated, so k-means runs on the distinct word sets, weighted by count.
    K-means can converge to a poor local optimum, so the best of ``num_runs`` fits is used.
    """
    tokenized = actions.filter("diagnosis RLIKE '[A-Za-z]'").selectExpr(
        "id AS action_id", f"{_WORDS} AS words"
    )
    word_set_counts = tokenized.groupBy("words").count().sortWithinPartitions("words")
    word_sets = materialize(_with_features(word_set_counts))
    if word_sets.isEmpty():
        return tokenized.selectExpr("action_id", "0 AS group_id", "0L AS group_size")
    # The block solver fails when there are fewer word sets than clusters.
    kmeans = KMeans(
        k=num_clusters, solver="row", weightCol="count", predictionCol="group_id"
    )
    model = _fit_best_model(kmeans, word_sets, num_runs)
    # One row per cluster, so it is always small enough to broadcast.
    sizes = (
        model.transform(word_sets)
        .groupBy("group_id")
        .agg(F.expr("sum(count) AS group_size"))
    )
    clustered = model.transform(_with_features(tokenized)).join(
        F.broadcast(sizes), "group_id", "left"
    )
    return clustered.select("action_id", "group_id", "group_size")


def _fit_best_model(kmeans: KMeans, train_df: DataFrame, num_runs: int) -> KMeansModel:
    with ThreadPoolExecutor(num_runs) as pool:
        futures = []
        for seed in range(num_runs):
            fit = inheritable_thread_target(train_df.sparkSession)(kmeans.fit)
            futures.append(pool.submit(fit, train_df, {kmeans.seed: seed}))
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Replace ``words`` with ``features``, an L2-normalized binary bag-of-words vector."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="present", numFeatures=WORD_BUCKETS, binary=True
    )
    normalizer = Normalizer(inputCol="present", outputCol="features")
    return normalizer.transform(hashing_tf.transform(df)).drop("words", "present")
