"""Warehouse initialization."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradekeel.quality.registry import build_trade_registry_entries
from tradekeel.schemas import LAYERS, REGISTRY, WAREHOUSE_TABLES
from tradekeel.sources.warehouse import Transaction, Warehouse


def init_warehouse(spark: SparkSession, location: str, run_time: datetime) -> Warehouse:
    """Create any missing layers, tables and registry rows, leaving existing ones unchanged."""
    warehouse = Warehouse(spark, location)
    for layer in LAYERS:
        warehouse.folder.make(layer)
    with warehouse.transaction() as txn:
        for table in WAREHOUSE_TABLES:
            txn.create(table)
        register_columns(txn, build_trade_registry_entries(spark, run_time))
    return warehouse


def register_columns(txn: Transaction, entries: DataFrame) -> None:
    """Insert new registry entries (one per table and column) without updating existing ones."""
    new_entries = entries.join(
        txn.before.read(REGISTRY), list(REGISTRY.key), "left_anti"
    )
    if not new_entries.isEmpty():
        txn.append(REGISTRY, new_entries)
