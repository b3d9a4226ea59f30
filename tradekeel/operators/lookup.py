"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.operators.sizing import fits_broadcast, get_shuffle_partitions
from tradekeel.scratch import materialize

# Minimum fraction of rows for a key to be salted (hot) or joined separately (skewed).
HOT_KEY_FRACTION = 0.001
SKEWED_KEY_FRACTION = 0.01
SAMPLE_FRACTION = 0.01


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_equal: bool = False,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key (left, inner, left_semi or left_anti).

    A lookup within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast to avoid shuffling ``df``.
    The planner overestimates aggregates and joins, so a lookup estimated to be larger is
    materialized and measured. If it is still too large, both sides are shuffled and hot keys are
    salted across all partitions. This requires sampling, so streams must be joined per micro-batch.

    ``split_by`` lists key columns where a few values cover most of ``df`` but little of the lookup.
    Those values are joined separately, so a large lookup only shuffles the remaining rows.
    """
    can_broadcast = fits_broadcast(lookup)
    if not can_broadcast:
        lookup = materialize(lookup)
        can_broadcast = fits_broadcast(lookup)
    if can_broadcast:
        # Without the hint, Spark may revert to a shuffle join after a large partial aggregate.
        return _equi_join(df, F.broadcast(lookup), on, how, nulls_equal)
    is_hot, is_skewed = _build_frequent_key_predicates(
        df, (on, HOT_KEY_FRACTION), (split_by or on, SKEWED_KEY_FRACTION)
    )

    def salted_join(left: DataFrame, right: DataFrame) -> DataFrame:
        left, right = _salt(left, right, is_hot)
        return _equi_join(left, right, [*on, "_salt"], how, nulls_equal).drop("_salt")

    def join_subset(predicate: str) -> DataFrame:
        lookup_subset = materialize(lookup.filter(predicate))
        if fits_broadcast(lookup_subset):
            return _equi_join(
                df.filter(predicate), F.broadcast(lookup_subset), on, how, nulls_equal
            )
        return salted_join(df.filter(predicate), lookup_subset)

    if not split_by:
        return salted_join(df, lookup)
    return join_subset(is_skewed).unionByName(join_subset(f"NOT {is_skewed}"))


def _equi_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, nulls_equal: bool
) -> DataFrame:
    if not nulls_equal:
        return df.join(lookup, list(on), how)
    key_aliases = {key: f"_lookup_{key}" for key in on}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def _build_frequent_key_predicates(
    df: DataFrame, *thresholds: tuple[Sequence[str], float]
) -> list[str]:
    """Build a predicate per ``(keys, fraction)`` matching values at least that frequent in a sample.

    At most ``1 / fraction`` values qualify, and all thresholds share one scan. Sampling only
    affects the join strategy, never the result.
    """
    hash_exprs = [f"xxhash64({', '.join(keys)})" for keys, _ in thresholds]
    sample = df.selectExpr(f"array({', '.join(hash_exprs)}) AS keys").sample(
        SAMPLE_FRACTION, seed=0
    )
    key_counts = materialize(
        sample.selectExpr("posexplode(keys) AS (test, key)")
        .groupBy("test", "key")
        .count()
    )
    sample_size = key_counts.filter("test = 0").selectExpr("sum(count)").scalar()
    min_count = (
        sample_size * F.lit([fraction for _, fraction in thresholds])[F.col("test")]
    )
    frequent_keys = key_counts.filter(F.col("count") >= min_count).collect()
    in_lists = (
        ", ".join(f"{r.key}L" for r in frequent_keys if r.test == i)
        for i in range(len(thresholds))
    )
    return [
        f"({hash_expr} IN ({in_list}))" if in_list else "false"
        for hash_expr, in_list in zip(hash_exprs, in_lists)
    ]


def _salt(df: DataFrame, lookup: DataFrame, is_hot: str) -> tuple[DataFrame, DataFrame]:
    """Salt rows with hot keys and replicate their lookup rows for every salt value."""
    num_salts = get_shuffle_partitions(df)
    # Ids and line numbers vary within a key and, unlike a random salt, are stable across task retries.
    bigint_cols = [name for name, dtype in df.dtypes if dtype == "bigint"]
    salt_expr = f"pmod(spark_partition_id() + bigint(hash({', '.join(['0', *bigint_cols])})), {num_salts})"
    return (
        df.selectExpr("*", f"if({is_hot}, int({salt_expr}), 0) AS _salt"),
        lookup.selectExpr(
            "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS _salt"
        ),
    )
