"""Landing zone for trade files and price responses awaiting ingestion.

``receipts/`` holds one JSON line per delivered trade file: its ``delivery_id``, ``source_file``,
``batch_date`` and ``delivered_at``, and the ``folder``, ``parts`` and ``size_bytes`` of its CSV
data. Receipts are written after their files to prevent partial reads, and they allow the same file
name to be redelivered. A large file may be split into parts at record boundaries; ``headed_parts``
indicates that each part repeats the header. In a ``multiline`` file, quoted fields may contain
line breaks. ``prices/`` holds one JSON line per price response.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tradekeel.filesystem import Folder
from tradekeel.functions.literals import exprs, text
from tradekeel.functions.parsing import extract_first_date
from tradekeel.operators.sizing import estimate_row_count
from tradekeel.schemas import PRICE_PAYLOADS, RECEIPTS, Table
from tradekeel.scratch import materialize
from tradekeel.sources.csv_export import get_current_export_path, export_exists
from tradekeel.sources.csv_records import resolve_arrow_path

# Restored files are split into enough parts to use all cores, within these part size limits.
MIN_PART_LINES, MAX_PART_LINES = 10_000, 4_000_000
_SUBFOLDERS = {RECEIPTS: "receipts", PRICE_PAYLOADS: "prices"}
_ID_AND_TIME_COLUMNS = {
    RECEIPTS: ("delivery_id", "delivered_at"),
    PRICE_PAYLOADS: ("fetch_id", "fetched_at"),
}
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "columnNameOfCorruptRecord": "unreadable",
}
_DATE_PARTITION_PREFIX = "trade_date="
_LISTING_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "name": pa.string(),
        "size": pa.int64(),
        "modified": pa.duration("us"),
    }
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


class Landing:
    """Reader and writer for the ``RECEIPTS`` and ``PRICE_PAYLOADS`` records in a landing folder.

    A line that is truncated or has no ID or timestamp is read as a corrupt record. Its text is kept
    in ``unreadable``, its ID is a hash of the file path and that text, its timestamp is the file's
    modification time, and all other columns are null.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        for name in _SUBFOLDERS.values():
            self.folder.make(name)

    def read(self, table: Table, min_modified_micros: int | None = None) -> DataFrame:
        """Read records, optionally only from files modified at or after ``min_modified_micros``."""
        reader = self.spark.read.schema(f"{table.ddl}, unreadable string").options(
            **_JSON_OPTIONS
        )
        records = reader.json(self._path(table))
        if min_modified_micros is not None:
            cutoff = f"timestamp_micros({min_modified_micros}L)"
            records = records.where(f"_metadata.file_modification_time >= {cutoff}")
        return _flag_corrupt_records(records, table)

    def files(self, table: Table) -> DataFrame:
        """List each file's ``path``, ``size_bytes`` and ``modified_micros`` without opening it."""
        return self.spark.read.load(self._path(table), format="binaryFile").selectExpr(
            "path",
            "length AS size_bytes",
            "unix_micros(modificationTime) AS modified_micros",
        )

    def stream(self, table: Table, files_per_batch: int = 1000) -> DataFrame:
        reader = self.spark.readStream.schema(f"{table.ddl}, unreadable string")
        reader = reader.options(maxFilesPerTrigger=files_per_batch, **_JSON_OPTIONS)
        return _flag_corrupt_records(reader.json(self._path(table)), table)

    def add(self, table: Table, records: DataFrame) -> None:
        writer = records.selectExpr(*table.columns).write.options(**_JSON_OPTIONS)
        writer.mode("append").json(self._path(table))

    def register_files(self, location: str, multiline: bool = False) -> None:
        """Write receipts for new or modified CSV files in ``location``.

        ``delivered_at`` is the file's modification time. ``batch_date`` is the first date in its
        name, falling back to the delivery date. ``location`` may also be an export or one of its
        date partitions; each partition of the current export is then registered as one delivery
        named ``trades_DATE.csv``.
        """
        if export_exists(self.spark, location):
            location = get_current_export_path(self.spark, location)
        root_df = self.spark.sql(
            f"SELECT {text(Folder(self.spark, location).path)} AS folder"
        )
        entries = materialize(_list_folders(root_df))
        partition_folders = entries.where(
            f"size IS NULL AND startswith(name, '{_DATE_PARTITION_PREFIX}')"
        ).selectExpr("folder || '/' || name AS folder")
        partition_entries = _list_folders(
            partition_folders.repartition(self.spark.sparkContext.defaultParallelism)
        )
        date_expr = (
            f"nullif(regexp_extract(folder, '/{_DATE_PARTITION_PREFIX}([^/]+)$'), '')"
        )
        receipts = (
            entries.union(partition_entries)
            .where("size IS NOT NULL AND endswith(name, '.csv')")
            .selectExpr(
                "*",
                f"coalesce('trades_' || {date_expr} || '.csv', name) AS source_file",
            )
            .groupBy("folder", "source_file")
            .agg(
                *exprs(
                    "sort_array(collect_list(name)) AS parts",
                    "sum(size) AS size_bytes",
                    "max(modified) AS modified",
                )
            )
            .selectExpr(
                "*",
                "xxhash64(folder, source_file, size_bytes, modified) AS delivery_id",
                f"{_EPOCH} + modified AS delivered_at",
                f"coalesce({extract_first_date('source_file')}, date(delivered_at)) AS batch_date",
                f"{date_expr} IS NOT NULL AS headed_parts",
                f"headed_parts OR {multiline} AS multiline",
            )
        )
        self.add(
            RECEIPTS, receipts.join(self.read(RECEIPTS), "delivery_id", "left_anti")
        )

    def restore_deliveries(
        self,
        files: DataFrame,
        lines: DataFrame,
        line_end: str = r"'\r\n'",
        multiline: bool = False,
    ) -> None:
        """Restore archived deliveries as CSV files with receipts so that they can be replayed.

        ``files`` and ``lines`` follow the ``TRADE_FILES`` and ``TRADE_FILE_LINES`` schemas.
        ``line_end`` is a SQL expression over ``lines`` that gives the line terminator.
        """
        output_folder = Folder(
            self.spark, self.folder.child(f"files/{uuid.uuid4().hex}")
        )
        output_folder.make()
        lines_per_part = estimate_row_count(lines) // (
            4 * self.spark.sparkContext.defaultParallelism
        )
        part_lines = lines.selectExpr(
            "delivery_id",
            f"line_no div {min(max(lines_per_part, MIN_PART_LINES), MAX_PART_LINES)} AS part",
            "line_no",
            f"line || {line_end} AS text",
        )
        # Add an empty placeholder so that a delivery with no lines still produces a zero-byte file.
        placeholders = files.selectExpr(
            "delivery_id", "0L AS part", "0L AS line_no", "'' AS text"
        )
        parts = _write_files(
            part_lines.unionByName(placeholders)
            .selectExpr(
                "concat(delivery_id, '_', part, '_part.csv') AS name", "line_no", "text"
            )
            .repartition("name")
            .sortWithinPartitions("name", "line_no")
            .drop("line_no"),
            output_folder.path,
        )
        delivery_metadata = parts.groupBy(
            *exprs("bigint(split_part(name, '_', 1)) AS delivery_id")
        ).agg(
            *exprs(
                "sort_array(collect_list((bigint(split_part(name, '_', 2)), name))).name AS parts",
                "sum(size_bytes) AS size_bytes",
                f"{text(output_folder.path)} AS folder",
                f"{multiline} AS multiline",
                "false AS headed_parts",
            )
        )
        self.add(RECEIPTS, files.join(delivery_metadata, "delivery_id"))

    def _path(self, table: Table) -> str:
        return self.folder.child(_SUBFOLDERS[table])


def _flag_corrupt_records(records: DataFrame, table: Table) -> DataFrame:
    id_col, time_col = _ID_AND_TIME_COLUMNS[table]
    json_expr = f"to_json(struct({', '.join(table.columns)}))"
    fallback_exprs = {
        id_col: "xxhash64(file.file_path, record)",
        time_col: f"{_EPOCH} + unix_micros(file.file_modification_time) * INTERVAL '0.000001' SECOND",
    }
    return records.selectExpr(
        *table.columns,
        "_metadata AS file",
        f"coalesce(unreadable, if({id_col} IS NULL OR {time_col} IS NULL, {json_expr}, NULL)) AS record",
    ).selectExpr(
        *(
            f"if(record IS NULL, {name}, {fallback_exprs.get(name, 'NULL')}) AS {name}"
            for name in table.columns
        ),
        "record AS unreadable",
    )


def _list_folders(folders: DataFrame) -> DataFrame:
    """List the entries of each ``folder`` on the executors. ``size`` is null for subfolders."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            filesystem, root = resolve_arrow_path(folder)
            entries = filesystem.get_file_info(FileSelector(root))
            columns = {
                "folder": [folder] * len(entries),
                "name": [entry.base_name for entry in entries],
                "size": [entry.size if entry.is_file else None for entry in entries],
                "modified": [(entry.mtime_ns or 0) // 1000 for entry in entries],
            }
            yield pa.record_batch(columns, _LISTING_SCHEMA)

    return folders.mapInArrow(list_entries, from_arrow_schema(_LISTING_SCHEMA))


def _write_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write consecutive rows with the same ``name`` to a file of that name and return file sizes.

    Spark's built-in writers cannot set file names or create empty files. Each file is written to a
    temporary path and renamed on completion, so task retries are idempotent.
    """

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            encoded_names = pc.run_end_encode(batch["name"])
            run_ends = encoded_names.run_ends.to_pylist()
            for name, start, end in zip(
                encoded_names.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield name, "".join(batch["text"][start:end].to_pylist()).encode()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_path(folder)
        sizes = {}
        for name, chunks in groupby(
            iter_file_chunks(batches), key=lambda item: item[0]
        ):
            temp_path = f"{root}/_{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as file:
                sizes[name] = sum(file.write(chunk) for _, chunk in chunks)
            filesystem.move(temp_path, f"{root}/{name}")
        if sizes:
            yield pa.record_batch(
                {"name": list(sizes), "size_bytes": list(sizes.values())}
            )

    return lines.mapInArrow(write_partition, "name string, size_bytes bigint")
