"""Corpus table readers, and helpers for materializing results and joining them to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradekeel.operators.sizing import repartition_small_input
from tradekeel.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read human labels for a subset of the documents: ``doc_id`` and ``quality`` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def non_text_struct() -> Column:
    return F.struct("*").dropFields("text")


def row_key(*extra_cols: Column) -> Column:
    """Build a 16-byte hash key from ``doc_id``, ``text`` and ``extra_cols``.

    This is the join key for results, since ``doc_id`` alone may be null or duplicated.
    """
    key_fields = F.struct("doc_id", F.xxhash64(text_or_empty()), *extra_cols)
    # Make the key non-nullable, so joins add no null filter and can reuse one shuffle of the text.
    return F.coalesce(F.unhex(F.md5(F.to_json(key_fields))), F.lit(b"")).alias(
        "row_key"
    )


def build_keyed_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``row_key``, ``text`` and ``extra_cols``, repartitioning small inputs."""
    doc_id = F.col("doc_id").cast("bigint")
    return repartition_small_input(
        documents.select(doc_id, row_key(), text_or_empty().alias("text"), *extra_cols)
    )


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated
    return updated.withColumn("n_chars", F.length(text_or_empty()).cast("bigint"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Deterministically keep one row per key, returned as ``row_key`` and the struct ``row``.

    Partial aggregation means only one row per key is shuffled from each input partition.
    """
    tiebreaker = F.xxhash64(F.to_json(non_text_struct()))
    return (
        df.select(
            key.alias("row_key"), F.struct("*").alias("row"), tiebreaker.alias("rank")
        )
        .groupBy("row_key")
        .agg(F.min_by("row", "rank").alias("row"))
    )


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` in preparation for a join with a potentially skewed table.

    AQE splits skewed join partitions only if both sides come directly from a shuffle. Emitting the
    key as an aggregate forces a separate shuffle on this smaller side of the join.
    """
    grouped = df.groupBy(F.col(key).alias("_key"))
    return grouped.agg(F.first(key).alias(key), *aggregates).drop("_key")


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory, then clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
