"""Read-only, point-in-time snapshots of the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from tradekeel import schemas
from tradekeel.ingest.deliveries import Deliveries, from_lines
from tradekeel.schemas import Table
from tradekeel.scratch import new_scratch_path
from tradekeel.sources.landing import Landing
from tradekeel.sources.warehouse import Warehouse

DATASET_NAMES = {
    schemas.TRADES: "raw_trades",
    schemas.PRICES: "raw_prices",
    schemas.TRADE_FILES: "trade_files",
    schemas.TRADE_FILE_LINES: "trade_file_lines",
    schemas.PRICE_PAYLOADS: "price_payloads",
    schemas.CHECK_RESULTS: "dq_check_results",
    schemas.REPLIES: "agent_replies",
    schemas.ACTIONS: "agent_actions",
    schemas.FEEDBACK: "action_feedback",
    schemas.REGISTRY: "expected_schemas",
    schemas.CATALOG_COLUMNS: "catalog_columns",
}


class Snapshot:
    """A view of a folder containing one ``NAME.parquet`` dataset per table, a warehouse, or both.

    Warehouse reads are pinned to the version that is current when the snapshot is opened. If there
    is no trade files dataset, the warehouse's deliveries table is used as a fallback.
    """

    def __init__(self, spark: SparkSession, folder: str):
        warehouse = Warehouse(spark, folder)
        self.spark = spark
        self._folder = warehouse.folder
        self._version = warehouse.current()

    def read(self, table: Table) -> DataFrame:
        if self._version.has(table):
            return self._version.read(table)
        if (
            table is schemas.TRADE_FILES
            and self._version.number
            and not self._has_dataset(table)
        ):
            return self._version.read(schemas.DELIVERIES).selectExpr(*table.columns)
        return self.spark.read.schema(table.ddl).parquet(self._dataset(table))

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read a table using the physical schema of its files instead of the declared schema."""
        if self._version.has(table):
            return self._version.read_as_stored(table)
        return self.spark.read.parquet(self._dataset(table))

    def live_tables(self) -> dict[str, Table]:
        """Return the warehouse tables present in this snapshot, keyed by layer-qualified name."""
        return {
            table.name: table
            for table in schemas.WAREHOUSE_TABLES
            if self._version.has(table)
            or table in DATASET_NAMES
            and self._has_dataset(table)
        }

    def stream(self, table: Table, bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Read a dataset as a file stream that also picks up files added later."""
        # A streaming source path must be a directory, but a glob can also match a single file.
        glob_pattern = self._folder.child(f"{{{DATASET_NAMES[table]}.parquet}}")
        reader = self.spark.readStream.schema(table.ddl)
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(
            glob_pattern
        )

    def deliveries(self) -> Deliveries:
        """Read the pending trade files directly from their archived lines."""
        return from_lines(
            self.read(schemas.TRADE_FILES), self.read(schemas.TRADE_FILE_LINES)
        )

    def landing(self, *tables: Table) -> Landing:
        """Create a scratch landing zone with the pending ``RECEIPTS`` and/or ``PRICE_PAYLOADS``."""
        landing = Landing(self.spark, new_scratch_path(self.spark, "landing"))
        if schemas.RECEIPTS in tables:
            files = self.read(schemas.TRADE_FILES)
            lines = self.read(schemas.TRADE_FILE_LINES)
            landing.restore_deliveries(files, lines)
        if schemas.PRICE_PAYLOADS in tables:
            landing.add(schemas.PRICE_PAYLOADS, self.read(schemas.PRICE_PAYLOADS))
        return landing

    def sandbox(self, *tables: Table) -> Warehouse:
        """Create a scratch warehouse with shallow clones of ``tables`` for jobs that modify them.

        The clones reference the snapshot's immutable files, so no data is copied.
        """
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        with warehouse.transaction() as txn:
            for table in tables:
                if self._version.has(table):
                    txn.clone(table, self._version)
                else:
                    txn.adopt(table, self._dataset(table))
        return warehouse

    def _has_dataset(self, table: Table) -> bool:
        return self._folder.has(f"{DATASET_NAMES[table]}.parquet")

    def _dataset(self, table: Table) -> str:
        return self._folder.child(f"{DATASET_NAMES[table]}.parquet")


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the same snapshot."""
    snapshot = Snapshot(spark, folder)
    return [snapshot.read(table) for table in tables]
