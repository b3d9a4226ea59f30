"""Incrementally maintained token totals by source, language and tokenizer version.

All measures are additive, so changes are signed deltas: positive for inserts, negative for
deletes, and both for updates. Each batch is aggregated and merged into the stored totals. The cost
scales with the batch size and the number of groups, not with the corpus size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradekeel.llm.byte_pairs import Tokenizer
from tradekeel.llm.corpus import store, text_or_empty
from tradekeel.operators.sizing import repartition_small_input
from tradekeel.schemas import Table
from tradekeel.sources.warehouse import ConcurrentModificationError, Warehouse

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

TOTALS = Table(
    "tokens.totals",
    dict.fromkeys(GROUP_COLUMNS, "string") | dict.fromkeys(MEASURE_COLUMNS, "bigint"),
)
BATCHES = Table("tokens.batches", {"batch_id": "string"})


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each document's ``doc_id``, group columns and measures. Null text has zero tokens."""
    return repartition_small_input(
        documents.select("doc_id", "source", "lang", "text")
    ).select(
        "doc_id",
        "source",
        "lang",
        F.lit(tokenizer.version).alias("tokenizer"),
        F.lit(1).cast("bigint").alias("n_documents"),
        F.size(tokenizer.encode(text_or_empty())).cast("bigint").alias("n_tokens"),
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    return counts.select(*GROUP_COLUMNS, *MEASURE_COLUMNS)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that negate the counts the documents were inserted with."""
    return counts.select(
        *GROUP_COLUMNS, *((-F.col(name)).alias(name) for name in MEASURE_COLUMNS)
    )


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas for documents that were edited, moved to another group or recounted."""
    return build_delete_deltas(old_counts).unionByName(build_insert_deltas(new_counts))


class TokenTotals:
    """Token totals stored in a folder on a shared file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self._warehouse = Warehouse(spark, folder)

    def read(self) -> DataFrame:
        """Return one row per group with a nonzero measure. Source and language may be null."""
        return self._warehouse.read(TOTALS)

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply signed deltas and return True, or return False if ``batch_id`` was already applied.

        The totals and batch id are committed atomically, so retrying after any failure is safe.
        Batches may be committed in any order, or concurrently, with the same result. Duplicate
        rows are each counted, and an empty batch leaves the totals unchanged.
        """
        batch_id_df = deltas.sparkSession.range(1).select(
            F.lit(batch_id).alias("batch_id")
        )
        batch_totals = None
        while True:
            try:
                with self._warehouse.transaction() as txn:
                    applied_batches = txn.before.read(BATCHES)
                    if not applied_batches.filter(
                        F.col("batch_id") == batch_id
                    ).isEmpty():
                        return False
                    if batch_totals is None:
                        batch_totals = store(_sum_deltas(deltas))
                    txn.overwrite(
                        TOTALS, _sum_deltas(txn.before.read(TOTALS).union(batch_totals))
                    )
                    txn.overwrite(
                        BATCHES, applied_batches.union(batch_id_df).hint("rebalance")
                    )
                return True
            except ConcurrentModificationError:
                continue


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy(*GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
    )
    return sums.filter(" OR ".join(f"{name} != 0" for name in MEASURE_COLUMNS))
