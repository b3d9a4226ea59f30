"""Exactly-once streaming sink for warehouse tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradekeel.schemas import WAREHOUSE_TABLES, Table
from tradekeel.scratch import scratch_scope
from tradekeel.sources.warehouse import (
    ConcurrentModificationError,
    Transaction,
    Warehouse,
)

MAX_ATTEMPTS = 5
# Compaction thresholds for sink tables, in delete-key folders and total folders respectively.
COMPACT_AFTER_UPSERTS = 50
COMPACT_AFTER_APPENDS = 2000

# State that never expires outgrows the heap, so store it in RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def write_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    keep_compact: Table | None = None,
) -> StreamingQuery:
    """Start a streaming query that processes each micro-batch in one transaction.

    ``every`` is the trigger interval (e.g. ``"1 minute"``); by default the query processes all
    available data and stops. The batch id is committed atomically with the batch's changes, so a
    batch replayed after a restart is detected and skipped. The checkpoint is stored inside the
    warehouse to keep the two consistent.

    Every batch adds folders to the manifest, so tables are compacted at a folder-count threshold.
    The frequently upserted ``keep_compact`` table is compacted at a much lower threshold.
    """
    marker_key = f"stream.{name}"
    written_tables: set[str] = set()

    def process_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
            if txn.before.marks.get(marker_key, -1) >= batch_id:
                # Stateful operators commit their state only when the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            process_batch(txn, batch_df)
            txn.marks[marker_key] = batch_id
            written_tables.update(txn.tables)

    def needs_compaction(table: Table) -> bool:
        entry = warehouse.current().entry(table)
        if table is keep_compact and len(entry.retired_keys) >= COMPACT_AFTER_UPSERTS:
            return True
        return len(entry.rows) + len(entry.retired_keys) >= COMPACT_AFTER_APPENDS

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        for attempts_left in reversed(range(MAX_ATTEMPTS)):
            try:
                process_once(batch_df, batch_id)
                break
            except ConcurrentModificationError:
                if not attempts_left:
                    raise
        for table in WAREHOUSE_TABLES:
            if table.name in written_tables and needs_compaction(table):
                # On a write conflict, the next batch retries the compaction.
                with suppress(ConcurrentModificationError):
                    warehouse.compact(table)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.folder.child(f"_checkpoints/{name}"))
        .foreachBatch(commit_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _default_state_settings(stream.sparkSession):
        return writer.start()


def append_to(
    stream: DataFrame, warehouse: Warehouse, table: Table, every: str | None = None
) -> StreamingQuery:
    """Append each of the stream's rows to a table."""
    return write_batches(
        stream,
        warehouse,
        table.name,
        lambda txn, batch_df: txn.append(table, batch_df),
        every,
    )


def upsert_into(
    aggregate: DataFrame, warehouse: Warehouse, table: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table, writing only the groups that changed."""
    return write_batches(
        aggregate,
        warehouse,
        table.name,
        lambda txn, batch_df: txn.upsert(table, batch_df),
        every,
        keep_compact=table,
    )


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
