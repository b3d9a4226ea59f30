"""Validate tables against the schema registry."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tradekeel.functions.literals import text, string_literals, timestamp
from tradekeel.schemas import TRADE_KEY, TRADES

# Columns added during ingestion, which are never reported as extra.
INTERNAL_COLUMNS = ("id", "raw_quantity", "source_file", "ingested_at")
OPTIONAL_TRADE_COLUMNS = ("side", "quantity")

# Maps Spark type names to the registry's standard SQL names, where they differ.
SQL_TYPE_NAMES = {
    "string": "character varying",
    "decimal": "numeric",
    "int": "integer",
    "float": "real",
    "double": "double precision",
    "timestamp_ntz": "timestamp without time zone",
    "timestamp": "timestamp with time zone",
}

_FINDING_EXPR = f"""CASE
    WHEN actual_type IS NULL THEN 'missing'
    WHEN expected_type IS NULL AND column_name IN ({string_literals(INTERNAL_COLUMNS)}) THEN 'internal'
    WHEN expected_type IS NULL THEN 'extra'
    WHEN expected_type != actual_type THEN 'type_mismatch'
    ELSE 'ok'
END"""


def to_sql_type_name(spark_type: str) -> str:
    base_type = spark_type.partition("(")[0]
    return SQL_TYPE_NAMES.get(base_type, spark_type)


def build_trade_registry_entries(
    spark: SparkSession, updated_at: datetime
) -> DataFrame:
    """Build the registry rows for the five columns required in a trade file."""
    entries = ", ".join(
        f"({text(TRADES.name)}, {text(name)}, {text(to_sql_type_name(TRADES.columns[name]))}, "
        f"{name in OPTIONAL_TRADE_COLUMNS}, {timestamp(updated_at)})"
        for name in TRADE_KEY
    )
    columns = "table_name, column_name, data_type, is_nullable, updated_at"
    return spark.sql(f"VALUES {entries} AS entries ({columns})")


def describe_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return a catalog row for each column of a live table, counting its ``nulls`` in one scan."""
    column_structs = ", ".join(
        f"struct({text(name)}, {text(to_sql_type_name(dtype))}, {position}, count(*) - count(`{name}`))"
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"array({column_structs}) AS described").selectExpr(
        f"{text(table_name)} AS table_name",
        "inline(described) AS (column_name, data_type, ordinal_position, nulls)",
    )


def compare_columns(catalog: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the actual type, expected type and ``finding`` of every catalog or registry column."""
    actual = catalog.drop("is_nullable").withColumnRenamed("data_type", "actual_type")
    expected = registry.withColumnRenamed("data_type", "expected_type")
    joined = actual.join(expected, ["table_name", "column_name"], "full")
    return joined.selectExpr("*", f"{_FINDING_EXPR} AS finding")


def schema_diff(catalog: DataFrame, registry: DataFrame) -> DataFrame:
    """Return missing columns, extra columns and type mismatches across all tables."""
    return (
        compare_columns(catalog, registry)
        .filter("finding NOT IN ('ok', 'internal')")
        .selectExpr(
            "table_name", "column_name", "finding", "expected_type", "actual_type"
        )
    )


def check_table(df: DataFrame, table_name: str, registry: DataFrame) -> DataFrame:
    """Validate a live table against the registry and count nulls in non-nullable columns."""
    entries = registry.filter(f"table_name = {text(table_name)}")
    return check_tables({table_name: df}, entries).drop("table_name")


def check_tables(tables: Mapping[str, DataFrame], registry: DataFrame) -> DataFrame:
    """Validate multiple live tables, keyed by name, as in ``check_table``.

    Registered tables that aren't in ``tables`` have all their columns reported as missing.
    """
    descriptions = (describe_columns(df, name) for name, df in tables.items())
    catalog = reduce(
        DataFrame.union, descriptions, describe_columns(registry, "").limit(0)
    )
    return compare_columns(catalog, registry).selectExpr(
        "table_name",
        "column_name",
        "ordinal_position",
        "actual_type",
        "expected_type",
        "finding",
        "if(NOT is_nullable, nulls, NULL) AS null_violations",
    )
