"""Transactional warehouse tables stored as Parquet folders and tracked by a versioned manifest.

Spark can neither delete Parquet rows nor update two tables atomically, and every job here needs
both to be safe to restart. A job therefore writes only new folders, containing data rows or delete
keys (tombstones), and then commits by publishing the next manifest. Readers see none of the job's
changes until that file exists, and all of them afterwards. Write cost scales with the size of the
change rather than the table, and no file is ever overwritten or removed.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradekeel.filesystem import Folder
from tradekeel.operators.pruning import filter_by_value_ranges
from tradekeel.schemas import DAY_COLUMN, Table

log = logging.getLogger(__name__)

_MANIFEST_PATH_TEMPLATE = "_manifests/{:010d}.json"

# Maps each Parquet folder path to the table revision that wrote it.
Folders = dict[str, int]


class ConcurrentModificationError(RuntimeError):
    """Another job modified the same table first. Nothing was committed; retry the transaction."""


class ChangeSet:
    """The rows added to and removed from a table since an earlier revision."""

    def __init__(self, added: DataFrame, find_removed: Callable[[], DataFrame]):
        self.added = added
        self._find_removed = find_removed

    @cached_property
    def removed(self) -> DataFrame:
        """The removed rows, resolved lazily because planning their scan triggers a Spark job."""
        return self._find_removed()

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.added, self.removed))


@dataclass
class TableEntry:
    """A table's manifest entry. Every commit to the table increments its revision."""

    schema: str
    revision: int = 0
    rewritten_at: int = 0
    next_id: int | None = None
    rows: Folders = field(default_factory=dict)
    retired_keys: Folders = field(default_factory=dict)


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimizer knows to be empty."""
    nulls = ", ".join(
        f"cast(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    return spark.sql(f"SELECT {nulls} LIMIT 0")


@dataclass
class Version:
    """A snapshot of all tables and job progress markers (``marks``) as of one manifest."""

    spark: SparkSession
    number: int = 0
    tables: dict[str, TableEntry] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def entry(self, table: Table) -> TableEntry:
        return self.tables.get(table.name) or TableEntry(table.ddl)

    def read(self, table: Table) -> DataFrame:
        entry = self.entry(table)
        return self._live_rows(table, entry.rows, entry.retired_keys)

    def read_as_stored(self, table: Table) -> DataFrame:
        """Like ``read``, but infer the schema from the table's files."""
        folders = self.entry(table).rows
        if not folders:
            return self.read(table)
        stored = self.spark.read.parquet(*folders, mergeSchema=True).drop(
            "_revision", DAY_COLUMN
        )
        return self.read(Table(table.name, dict(stored.dtypes), table.key))

    def highest_id(self, table: Table, summary: DataFrame | None = None) -> int:
        """Return the maximum id in the table's files, including superseded rows, or 0 if none.

        If given, ``summary`` is read instead of the files and must contain their maximum ``id``.
        """
        folders = self.entry(table).rows
        if not folders:
            return 0
        df = self._scan(table, folders) if summary is None else summary
        return df.selectExpr("greatest(max(id), 0)").first()[0]

    def changes(self, table: Table, since: int) -> ChangeSet | None:
        """Return the changes after revision ``since``, or None if they include a full rewrite."""
        entry = self.entry(table)
        if entry.rewritten_at > since:
            return None
        old_data, new_data = _split_by_revision(entry.rows, since)
        old_deletes, new_deletes = _split_by_revision(entry.retired_keys, since)

        def find_removed() -> DataFrame:
            if not new_deletes:
                return create_empty_df(self.spark, table)
            keys = self._keys(table, new_deletes)
            prune_col = table.key[0]
            before = self._live_rows(table, old_data, old_deletes)
            pruned = filter_by_value_ranges(
                before, prune_col, keys.select(f"_retired_{prune_col}")
            )
            return pruned.join(keys, F.expr(_key_join_condition(table)), "semi")

        return ChangeSet(self._live_rows(table, new_data, new_deletes), find_removed)

    def _scan(self, table: Table, folders: Folders) -> DataFrame:
        return self.spark.read.schema(f"{table.ddl}, _revision int").parquet(*folders)

    def _keys(self, table: Table, folders: Folders) -> DataFrame:
        return self._scan(table, folders).selectExpr(
            *(f"{name} AS _retired_{name}" for name in table.key),
            "_revision AS _retired_at",
        )

    def _live_rows(self, table: Table, data: Folders, deletes: Folders) -> DataFrame:
        affected, unaffected = _split_by_revision(
            data, max(deletes.values(), default=0) - 1
        )
        live = (
            self._scan(table, unaffected).drop("_revision")
            if unaffected
            else create_empty_df(self.spark, table)
        )
        if not affected:
            return live
        # Both sides are plain scans, so Spark can broadcast a small key set or split skewed keys.
        is_deleted = F.expr(
            f"{_key_join_condition(table)} AND _retired_at > coalesce(_revision, 0)"
        )
        retained = self._scan(table, affected).join(
            self._keys(table, deletes), is_deleted, "anti"
        )
        return retained.drop("_revision").unionByName(live)


def _split_by_revision(folders: Folders, revision: int) -> tuple[Folders, Folders]:
    """Split folders into those written at or before ``revision`` and those written after it."""
    return (
        {path: rev for path, rev in folders.items() if rev <= revision},
        {path: rev for path, rev in folders.items() if rev > revision},
    )


def _key_join_condition(table: Table) -> str:
    return " AND ".join(f"{name} <=> _retired_{name}" for name in table.key)


class Transaction:
    """Changes to any number of tables, committed atomically.

    ``before`` is the warehouse snapshot at the start of the transaction. Writes run concurrently in
    the background; each returns a future of the written rows for downstream steps.
    """

    def __init__(
        self, folder: Folder, before: Version, writer_pool: ThreadPoolExecutor
    ):
        self.before = before
        self.tables: dict[str, TableEntry] = {}
        self.marks: dict[str, Any] = {}
        self.writes: list[Future[DataFrame]] = []
        self._folder = folder
        self._writers = writer_pool

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.before.has(table):
            self._entry(table)

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files as the table's data without copying or modifying them."""
        entry = self._cleared_entry(table)
        entry.rows[path], entry.next_id = entry.revision, None

    def clone(self, table: Table, source: Version) -> None:
        """Shallow-clone the table from another warehouse, sharing its data files."""
        self.tables[table.name] = deepcopy(source.entry(table))

    def append(self, table: Table, df: DataFrame) -> Future[DataFrame]:
        return self._write(table, df, table.columns, self._entry(table).rows)

    def overwrite(self, table: Table, df: DataFrame) -> Future[DataFrame]:
        return self._write(table, df, table.columns, self._cleared_entry(table).rows)

    def upsert(self, table: Table, df: DataFrame) -> Future[DataFrame]:
        """Insert rows, replacing existing rows with the same key. Keys in ``df`` must be unique."""
        if not self.before.entry(table).rows:
            return self.append(table, df)
        entry = self._entry(table)
        return self._write(table, df, table.columns, entry.rows, entry.retired_keys)

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete rows matching the distinct ``keys``, except rows written by this transaction."""
        if self.before.entry(table).rows:
            self._write(table, keys, table.key, self._entry(table).retired_keys)

    def reserve_ids(
        self, table: Table, count: int, summary: DataFrame | None = None
    ) -> int:
        """Reserve ``count`` consecutive ids above any the table has used and return the first.

        For ``summary``, see ``Version.highest_id``.
        """
        entry = self._entry(table)
        if entry.next_id is None:
            entry.next_id = self.before.highest_id(table, summary) + 1
        entry.next_id += count
        return entry.next_id - count

    def _entry(self, table: Table) -> TableEntry:
        if table.name not in self.tables:
            self.tables[table.name] = deepcopy(self.before.entry(table))
            self.tables[table.name].revision += 1
        return self.tables[table.name]

    def _cleared_entry(self, table: Table) -> TableEntry:
        entry = self._entry(table)
        entry.rows, entry.retired_keys, entry.rewritten_at = {}, {}, entry.revision
        return entry

    def _write(
        self, table: Table, df: DataFrame, columns: Sequence[str], *folder_maps: Folders
    ) -> Future[DataFrame]:
        spark = self.before.spark
        revision = self._entry(table).revision
        layer, name = table.name.split(".")
        path = self._folder.child(f"{layer}/{name}/{revision:06d}-{uuid.uuid4().hex}")
        for folder_map in folder_maps:
            folder_map[path] = revision

        def write_parquet() -> DataFrame:
            casts = (
                f"cast({column} AS {table.columns[column]}) AS {column}"
                for column in columns
            )
            day_exprs = (
                [f"date({table.dated_by}) AS {DAY_COLUMN}"]
                if table.dated_by in columns
                else []
            )
            df.selectExpr(*casts, *day_exprs, f"{revision} AS _revision").write.parquet(
                path
            )
            return spark.read.schema(table.ddl).parquet(path)

        self.writes.append(
            self._writers.submit(inheritable_thread_target(spark)(write_parquet))
        )
        return self.writes[-1]


class Warehouse:
    """A set of tables stored under one root folder on a shared file system."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._known = Version(spark)

    def current(self) -> Version:
        """Return the latest committed version, a snapshot isolated from concurrent writes."""
        cached = self._known
        number = self.folder.last_number(_MANIFEST_PATH_TEMPLATE, cached.number)
        if number > cached.number:
            manifest = json.loads(
                self.folder.read(_MANIFEST_PATH_TEMPLATE.format(number))
            )
            tables = {
                name: TableEntry(**entry) for name, entry in manifest["tables"].items()
            }
            self._known = cached = Version(
                self.spark, number, tables, manifest["marks"]
            )
        return cached

    def read(self, table: Table) -> DataFrame:
        return self.current().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits when the block exits, or aborts if the block raises."""
        with ThreadPoolExecutor(thread_name_prefix="warehouse-writer") as writer_pool:
            txn = Transaction(self.folder, self.current(), writer_pool)
            yield txn
            for future in txn.writes:
                future.result()
        if txn.tables or txn.marks:
            self._publish(txn)

    def compact(self, table: Table) -> None:
        """Rewrite a table into one folder so reads no longer need to filter out superseded rows."""
        with self.transaction() as txn:
            if "id" in table.columns:
                # Record the id high-water mark first, since a dropped row may hold the maximum id.
                txn.reserve_ids(table, 0)
            txn.overwrite(table, txn.before.read(table))

    def _publish(self, txn: Transaction) -> None:
        while True:
            latest, before = self.current(), txn.before
            conflicts = [
                n for n in txn.tables if latest.tables.get(n) != before.tables.get(n)
            ]
            conflicts += [
                n for n in txn.marks if latest.marks.get(n) != before.marks.get(n)
            ]
            if conflicts:
                raise ConcurrentModificationError(
                    f"Changed by another job: {', '.join(conflicts)}"
                )
            merged = {
                "tables": latest.tables | txn.tables,
                "marks": latest.marks | txn.marks,
            }
            manifest = json.dumps(merged, default=asdict)
            if self.folder.publish(
                _MANIFEST_PATH_TEMPLATE.format(latest.number + 1), manifest
            ):
                log.info(
                    "Published version %d: %s", latest.number + 1, ", ".join(txn.tables)
                )
                return
