"""Shared helpers for building small test tables and comparing results against reference SQL."""

import math
import os
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradekeel.schemas import Table
from tradekeel.sources.snapshot import DATASET_NAMES
from tradekeel.sources.warehouse import Warehouse

# Session settings that the library doesn't control and must not depend on.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(text: str) -> datetime:
    """Parse ``DD HH:MM[:SS[.ffffff]]`` as a timestamp in March 2025."""
    return datetime.fromisoformat(f"2025-03-{text}")


def make_arrow_table(
    table_or_ddl: Table | str, rows: Iterable[dict | tuple]
) -> pa.Table:
    """Build an Arrow table from rows. Omitted columns are null, and decimals may be strings."""
    ddl = table_or_ddl if isinstance(table_or_ddl, str) else table_or_ddl.ddl
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    decimal_cols = {
        column.name for column in schema if pa.types.is_decimal(column.type)
    }
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    typed_records = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, schema)


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    ddl = table_or_ddl if isinstance(table_or_ddl, str) else table_or_ddl.ddl
    return spark.createDataFrame(make_arrow_table(table_or_ddl, rows), ddl)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting columns or SQL expressions first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def large_table_plans(spark: SparkSession):
    """Force large-table query plans on small inputs: no broadcast joins, and many partitions."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides), patch(
        "tradekeel.operators.sizing.MAX_TASK_BYTES", 1
    ):
        yield


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written as Parquet within this context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield plans


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def measure_sort_memory(df: DataFrame) -> int:
    """Execute the query and return the largest sort's peak memory in bytes, summed over tasks."""

    def iter_sort_peak_memory(node) -> Iterable[int]:
        if node.nodeName() == "Sort":
            yield node.metrics().apply("peakMemory").value()
        for index in range(node.children().size()):
            yield from iter_sort_peak_memory(node.children().apply(index))

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        return max(iter_sort_peak_memory(df._jdf.queryExecution().executedPlan()))


def corrupt_parquet_data(directories: Iterable[str]) -> None:
    """Deliberately corrupt all but the footers of Parquet files, so that reading any row fails."""
    for directory in directories:
        for file in Path(directory.removeprefix("file:")).glob("*.parquet"):
            content = file.read_bytes()
            footer_size = 8 + int.from_bytes(content[-8:-4], "little")
            file.write_bytes(content[-footer_size:].rjust(len(content), b"\xff"))
            file.with_name(f".{file.name}.crc").unlink()


def run_sql(query: str, snapshot_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DATASET_NAMES.values():
            path = Path(snapshot_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, snapshot_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(query, snapshot_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, non-nested types and rows (in any order), with a float tolerance."""
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        if not pa.types.is_nested(left.type):
            assert (
                left.type == right.type
            ), f"{left.name}: {left.type} is not {right.type}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, left, right)), f"{left} is not {right}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    sortable_values = [value for value in row if not isinstance(value, list)]
    return [(value is not None, value) for value in sortable_values]


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-10, abs_tol=1e-12)
    return ours == theirs


def trade(number: int, **changes) -> dict:
    """Build a raw trade record with default values, overridden by ``changes``."""
    defaults = dict(
        user_id="ann", coin="BTC", side="buy", quantity=1, trade_time=at("10 10:00")
    )
    return (
        dict(defaults, id=number, source_file="a.csv", ingested_at=at("11 06:00"))
        | changes
    )


def tick(number: int, time: str, price, coin: str = "BTC") -> dict:
    return dict(id=number, coin=coin, price_usd=price, fetched_at=at(time))


def issue(
    number: int, check_name: str | None, source_file: str = "a.csv", **changes
) -> dict:
    defaults = dict(
        status="fail", checked_at=at("11 06:00"), batch_date=at("10 00:00").date()
    )
    return (
        dict(defaults, id=number, check_name=check_name, source_file=source_file)
        | changes
    )


def populate_warehouse(warehouse: Warehouse, tables: dict[Table, list]) -> None:
    with warehouse.transaction() as txn:
        for table, rows in tables.items():
            txn.append(table, make_df(warehouse.spark, table, rows))
