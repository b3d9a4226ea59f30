"""Parse delivered trade files using each file's own header.

A delivery is one arrival of a file; the same file name may be redelivered as a correction. Each
line is joined to its delivery's header, so files with different column layouts are processed in a
single job, and a large file is parallelized with one task per input split.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.csv_fields import (
    column_index,
    parse_header,
    split_fields,
    unquote,
)
from tradekeel.functions.literals import exprs, pushdown_barrier, text
from tradekeel.functions.parsing import parse_amount, parse_timestamp
from tradekeel.operators.lookup import lookup_join
from tradekeel.operators.pruning import filter_by_names
from tradekeel.operators.ranking import get_latest_per_key, get_smallest_n_per_key
from tradekeel.operators.sizing import repartition_small_input
from tradekeel.schemas import TRADE_KEY
from tradekeel.scratch import materialize

# Alternate column name that some venues use for user_id.
USER_ALIAS = "uid"
# Maximum value lengths allowed by the trade table, in characters.
MAX_LENGTHS = {"user_id": 50, "coin": 20, "side": 10}

ROW_ERROR_CONDITIONS = {
    "null_user": "user_id IS NULL",
    "null_coin": "coin IS NULL",
    "bad_time": "trade_time IS NULL",
    "too_long": " OR ".join(
        f"length({name}) > {limit}" for name, limit in MAX_LENGTHS.items()
    ),
}


class Deliveries(NamedTuple):
    """Metadata and raw lines for a set of delivered files.

    ``files`` has one row per ``delivery_id``, with ``source_file``, ``batch_date``,
    ``delivered_at``, ``header`` (column names) and ``header_line`` (the header's line number).
    ``lines`` has ``delivery_id``, ``line_no`` and ``line``. Lines whose delivery isn't in
    ``files`` are ignored.
    """

    files: DataFrame
    lines: DataFrame


def with_headers(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``header`` and ``header_line`` from each delivery's first line.

    A delivery with no lines has no column names.
    """
    first_lines = lines.groupBy("delivery_id").agg(
        *exprs("min(line_no) AS header_line", "min_by(line, line_no) AS _first")
    )
    return receipts.join(first_lines, "delivery_id", "left").selectExpr(
        "* EXCEPT (_first)", f"{parse_header('_first')} AS header"
    )


def from_lines(receipts: DataFrame, lines: DataFrame) -> Deliveries:
    """Build ``Deliveries`` from receipts and a table of numbered lines."""
    partition_keys = exprs("delivery_id", "line_no div 1024")
    return Deliveries(
        materialize(with_headers(receipts, lines)),
        repartition_small_input(lines, *partition_keys),
    )


def parse_fields(deliveries: Deliveries) -> DataFrame:
    """Parse non-empty data lines into the five trade columns as strings, plus delivery metadata.

    Columns missing from the header or from a short line are null; empty fields are empty strings.
    ``user_id`` falls back to the alias column if its source value (``own_user_id``) is null or
    empty.
    """
    aliases = {name: name for name in (*TRADE_KEY, USER_ALIAS)} | {
        "user_id": "own_user_id"
    }
    layouts = deliveries.files.selectExpr(
        "* EXCEPT (header)",
        *(f"{column_index('header', name)} AS _{name}_at" for name in aliases),
    )
    metadata_columns = [name for name in deliveries.files.columns if name != "header"]
    return (
        lookup_join(
            deliveries.lines.filter("line != ''"), layouts, ["delivery_id"], "inner"
        )
        .filter("line_no > header_line")
        .selectExpr("*", f"{pushdown_barrier(split_fields('line'))} AS _fields")
        .selectExpr(
            *metadata_columns,
            "line_no",
            "line",
            *(
                f"{unquote(f'get(_fields, _{name}_at)')} AS {alias}"
                for name, alias in aliases.items()
            ),
        )
        .selectExpr("*", f"if(own_user_id != '', own_user_id, {USER_ALIAS}) AS user_id")
    )


def cast_rows(deliveries: Deliveries) -> DataFrame:
    """Cast parsed fields to the trade table's types. ``raw_quantity`` keeps the original string."""
    return parse_fields(deliveries).selectExpr(
        "* EXCEPT (quantity, trade_time)",
        f"{parse_amount('quantity')} AS quantity",
        "quantity AS raw_quantity",
        f"{parse_timestamp('trade_time')} AS trade_time",
        "delivered_at AS ingested_at",
    )


def validate(deliveries: Deliveries) -> DataFrame:
    """Count trade table constraint violations per delivery. Any violation rejects the delivery."""
    return validate_typed_rows(deliveries.files, cast_rows(deliveries))


def validate_typed_rows(files: DataFrame, typed_rows: DataFrame) -> DataFrame:
    """Run the same checks as ``validate`` on rows that have already been cast."""
    is_invalid = " OR ".join(ROW_ERROR_CONDITIONS.values())
    counts = typed_rows.groupBy("delivery_id").agg(
        *exprs(
            "count(*) AS data_rows",
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in ROW_ERROR_CONDITIONS.items()
            ),
            f"count_if({is_invalid}) AS bad_rows",
            f"min(if({is_invalid}, line_no, NULL)) AS first_bad_line",
            "max(line_no) AS last_line",
        )
    )
    return (
        files.join(counts, "delivery_id", "left")
        .fillna(0, ["data_rows", *ROW_ERROR_CONDITIONS, "bad_rows"])
        .selectExpr("*", "bad_rows = 0 AS accepted")
    )


def get_latest_per_file(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per file name, breaking ties by highest ``delivery_id``."""
    return get_latest_per_key(
        deliveries, ["source_file"], ["delivered_at", "delivery_id"]
    )


def summarize_alias_mapping(deliveries: Deliveries) -> DataFrame:
    """Count rows per delivery by the source of their user ID: ``user_id``, its alias or neither."""
    counts = (
        parse_fields(deliveries)
        .groupBy("delivery_id")
        .agg(
            *exprs(
                "count_if(own_user_id != '') AS from_user_id",
                "count(user_id) - count_if(own_user_id != '') AS from_uid",
                "count_if(user_id IS NULL) AS null_user",
            )
        )
    )
    files = deliveries.files.selectExpr(
        "delivery_id",
        "source_file",
        f"array_contains(header, {text(USER_ALIAS)}) AS has_uid",
    )
    return files.join(counts, "delivery_id", "left").fillna(0)


def sample_null_users(deliveries: Deliveries, limit: int = 5) -> DataFrame:
    """Return each delivery's first ``limit`` lines with a null ``user_id``, and the total count."""
    null_user_rows = materialize(
        parse_fields(deliveries)
        .filter("user_id IS NULL")
        .select("delivery_id", "line_no", "source_file", "line")
    )
    counts = null_user_rows.groupBy("delivery_id").agg(
        F.expr("count(*) AS null_user_rows")
    )
    samples = get_smallest_n_per_key(null_user_rows, ["delivery_id"], "line_no", limit)
    return samples.drop("place").join(counts, "delivery_id")


def redelivery_diff(deliveries: Deliveries, raw_trades: DataFrame) -> DataFrame:
    """Return the trades whose row counts would change if the loaded files were reloaded now."""
    loaded = filter_by_names(raw_trades, "source_file", deliveries.files)
    accepted = validate(deliveries).filter("accepted").select(deliveries.files.columns)
    corrections = materialize(
        get_latest_per_file(accepted).join(
            loaded.select("source_file").distinct(), "source_file"
        )
    )
    old_trades = filter_by_names(raw_trades, "source_file", corrections)
    new_trades = cast_rows(Deliveries(corrections, deliveries.lines))
    key_columns = ("source_file", *TRADE_KEY)
    return (
        old_trades.selectExpr(*key_columns, "false AS is_new")
        .unionByName(new_trades.selectExpr(*key_columns, "true AS is_new"))
        .groupBy(*key_columns)
        .agg(
            *exprs("count_if(NOT is_new) AS old_count", "count_if(is_new) AS new_count")
        )
        .filter("old_count != new_count")
    )


def profile_files(expected_files: DataFrame, actual_files: DataFrame) -> DataFrame:
    """Report whether each expected ``source_file`` exists, with its size, header and row count."""
    file_names = (
        expected_files.filter("source_file IS NOT NULL")
        .select("source_file")
        .distinct()
    )
    return file_names.join(actual_files, "source_file", "left").selectExpr(
        "source_file",
        "delivery_id IS NOT NULL AS file_exists",
        "size_bytes",
        "header AS header_columns",
        "if(line_count = 0, 0, line_count - 1) AS row_count",
    )
