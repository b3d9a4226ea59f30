"""Size-based partitioning and broadcast heuristics, using query plan statistics."""

from pyspark.sql import Column, DataFrame, SparkSession

# Target minimum and maximum input bytes per task.
MIN_TASK_BYTES = 48 << 10
MAX_TASK_BYTES = 32 << 20
# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 << 20
# Maximum bytes of text that a task holds in memory.
MAX_TEXT_BYTES = 16 << 20
# Approximate size of a row in a compressed file.
ROW_BYTES = 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark takes ``rows`` to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan()) <= max(
        threshold, 0
    )


def is_known_empty(df: DataFrame) -> bool:
    """Return whether the plan alone proves ``df`` is empty, e.g. for a table never written to."""
    max_rows = df._jdf.queryExecution().analyzed().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_row_count(df: DataFrame) -> int:
    """Estimate the number of rows in the input files of ``df`` without reading them."""
    return _estimate_input_bytes(df) // ROW_BYTES


def get_split_bytes(spark: SparkSession) -> int:
    """Return the split size, in bytes, for reading text files."""
    return min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        MAX_TEXT_BYTES,
    )


def get_task_count_for_bytes(spark: SparkSession, size_bytes: int) -> int:
    """Return the task count for an input size: one per core, fewer if tiny, more if large."""
    cores = spark.sparkContext.defaultParallelism
    target_tasks = max(
        min(size_bytes // MIN_TASK_BYTES, cores), size_bytes // MAX_TASK_BYTES, 1
    )
    return min(target_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_task_count(df: DataFrame) -> int:
    """Return the task count for the estimated input size of ``df``."""
    return get_task_count_for_bytes(df.sparkSession, _estimate_input_bytes(df))


def repartition_small_input(df: DataFrame, *cols: Column) -> DataFrame:
    """Repartition ``df`` if its input files are too small to provide one split per core.

    Only worthwhile before expensive per-row work. Large inputs are returned without a shuffle.
    """
    if df.isStreaming:
        return df.repartition(
            min(_get_default_parallelism(df), get_shuffle_partitions(df)), *cols
        )
    if _estimate_input_bytes(df) >= _get_default_parallelism(df) * MIN_SPLIT_BYTES:
        return df
    task_count = get_task_count(df)
    return df.repartition(task_count, *cols) if task_count > 1 else df


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def _estimate_plan_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())
