"""The five batch-level quality checks. A batch is the rows of one ``source_file``.

All batches are checked at once. Their rows are only ever aggregated, so even a very large file is
processed in parallel, with one task per input split.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from decimal import Decimal
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.json_values import to_json_object
from tradekeel.functions.literals import exprs, text, string_literals
from tradekeel.operators.trailing import trailing_totals
from tradekeel.schemas import TRADE_KEY
from tradekeel.scratch import materialize

HAS_SOURCE_FILE = "source_file IS NOT NULL"
IS_UNPARSEABLE_QUANTITY = "quantity IS NULL AND raw_quantity IS NOT NULL"
CHECKS_PER_LOAD = 5


@dataclass(frozen=True)
class Thresholds:
    """Check thresholds. Comparisons are exact, and a value equal to a threshold doesn't breach it.

    Ingestion logs any ``row_rules`` (see ``check_row_rules``) alongside the five built-in checks.
    """

    duplicates_fail_above: Decimal = Decimal("0.05")
    volume_fail_below: Decimal = Decimal("0.2")
    volume_warn_below: Decimal = Decimal("0.5")
    volume_history: timedelta = timedelta(days=7)
    row_rules: Mapping[str, str] = field(default_factory=dict)

    @property
    def duplicate_status(self) -> str:
        return f"""CASE
            WHEN duplicate_groups > {self.duplicates_fail_above} * rows_loaded THEN 'fail'
            WHEN duplicate_groups > 0 THEN 'warning'
            ELSE 'pass'
        END"""

    @property
    def volume_status(self) -> str:
        scaled_rows = "cast(rows_loaded AS decimal(19,0)) * peer_files"
        return f"""CASE
            WHEN {scaled_rows} < {self.volume_fail_below} * peer_rows THEN 'fail'
            WHEN {scaled_rows} < {self.volume_warn_below} * peer_rows THEN 'warning'
            ELSE 'pass'
        END"""


def _check_status_expr(fail_condition: str) -> str:
    return f"if({fail_condition}, 'fail', 'pass')"


def compute_batch_sizes(trades: DataFrame, size_expr: str = "count(*)") -> DataFrame:
    """Return each batch's latest ``ingested_at`` and aggregate ``size_expr`` as ``rows_loaded``."""
    batches = trades.filter(HAS_SOURCE_FILE).groupBy("source_file")
    return batches.agg(
        *exprs("max(ingested_at) AS ingested_at", f"{size_expr} AS rows_loaded")
    )


def compute_batch_metrics(trades: DataFrame) -> DataFrame:
    """Compute ``rows_loaded``, ``duplicate_groups`` and ``bad_quantities`` by batch in one scan."""
    return (
        trades.filter(HAS_SOURCE_FILE)
        .groupBy("source_file", *TRADE_KEY)
        .agg(
            *exprs(
                "count(*) AS copies",
                f"count_if({IS_UNPARSEABLE_QUANTITY}) AS unreadable",
            )
        )
        .groupBy("source_file")
        .agg(
            *exprs(
                "sum(copies) AS rows_loaded",
                "count_if(copies > 1) AS duplicate_groups",
                "sum(unreadable) AS bad_quantities",
            )
        )
    )


def with_header_drift(files: DataFrame) -> DataFrame:
    """Add the missing and unexpected columns of each ``header``, relative to the trade columns."""
    expected = f"array({string_literals(TRADE_KEY)})"
    return files.selectExpr(
        "*",
        f"sort_array(array_except({expected}, header)) AS missing_columns",
        f"sort_array(array_except(header, {expected})) AS unexpected_columns",
    )


def with_volume_baseline(
    sizes: DataFrame,
    thresholds: Thresholds = Thresholds(),
    is_peer: str = "rows_loaded > 0",
) -> DataFrame:
    """Add the count, total rows and mean size of the other batches in each batch's trailing window.

    The window covers ``thresholds.volume_history`` of ingestion time, one week by default.
    Only batches that meet ``is_peer`` count towards ``peer_files``, ``peer_rows`` and ``baseline``.
    """
    measures = {
        "_files": f"if({is_peer}, 1, 0)",
        "_rows": f"if({is_peer}, rows_loaded, 0)",
    }
    return trailing_totals(
        sizes, "ingested_at", thresholds.volume_history, measures
    ).selectExpr(
        *sizes.columns,
        f"coalesce(_files - {measures['_files']}, 0) AS peer_files",
        f"coalesce(_rows - {measures['_rows']}, 0) AS peer_rows",
        "try_divide(peer_rows, peer_files) AS baseline",
    )


def check_schema_drift(files: DataFrame) -> DataFrame:
    """Fail deliveries whose header differs from the five trade columns, even by a known alias."""
    return with_header_drift(files).selectExpr(
        "delivery_id",
        "source_file",
        "missing_columns",
        "unexpected_columns",
        f"{_check_status_expr('size(missing_columns) + size(unexpected_columns) > 0')} AS status",
    )


def check_duplicate_rows(
    trades: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Check each batch's ratio of duplicate groups to rows loaded."""
    return compute_batch_metrics(trades).selectExpr(
        "source_file",
        "rows_loaded",
        "duplicate_groups",
        "duplicate_groups / rows_loaded AS ratio",
        f"{thresholds.duplicate_status} AS status",
    )


def check_quantity_types(trades: DataFrame) -> DataFrame:
    """Fail each batch that contains an unparseable quantity."""
    batches = trades.filter(HAS_SOURCE_FILE).groupBy("source_file")
    bad_row_counts = batches.agg(
        F.expr(f"count_if({IS_UNPARSEABLE_QUANTITY}) AS bad_rows")
    )
    return bad_row_counts.selectExpr(
        "*", f"{_check_status_expr('bad_rows > 0')} AS status"
    )


def check_row_rules(trades: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Run custom checks, returning one result per batch and rule with a zero-based ``check_index``.

    ``rules`` maps each check name to a SQL predicate matching bad rows. Any match fails the batch.
    """
    count_structs = ", ".join(
        f"struct({index}, {text(name)}, count_if({predicate}))"
        for index, (name, predicate) in enumerate(rules.items())
    )
    return (
        trades.filter(HAS_SOURCE_FILE)
        .groupBy("source_file")
        .agg(F.expr(f"array({count_structs}) AS counts"))
        .selectExpr(
            "source_file", "inline(counts) AS (check_index, check_name, bad_rows)"
        )
        .selectExpr(
            "*",
            f"{_check_status_expr('bad_rows > 0')} AS status",
            f"{to_json_object({'bad_rows': 'bad_rows'})} AS details",
        )
    )


def check_volume_anomaly(
    trades: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Check each batch's row count against its baseline. Spikes and batches without peers pass."""
    return with_volume_baseline(
        materialize(compute_batch_sizes(trades)), thresholds
    ).selectExpr(
        "* EXCEPT (peer_rows)",
        "rows_loaded / baseline AS ratio",
        f"{thresholds.volume_status} AS status",
    )


def clean_volume_baseline(
    trades: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Iteratively flag low-volume batches, excluding those already flagged from the baseline.

    A series of small files lowers the mean and masks other anomalies. ``flagged_round`` is the
    iteration that flagged a batch. Trades are read once; each iteration processes one row per file.
    """
    sizes = materialize(compute_batch_sizes(trades)).selectExpr(
        "*", "int(NULL) AS flagged_round"
    )
    for iteration in count(1):
        flag_expr = f"coalesce(flagged_round, if({thresholds.volume_status} = 'pass', NULL, {iteration}))"
        checked = materialize(
            with_volume_baseline(
                sizes, thresholds, is_peer="flagged_round IS NULL"
            ).selectExpr(
                "source_file",
                "ingested_at",
                "rows_loaded",
                f"{flag_expr} AS flagged_round",
                "baseline",
            )
        )
        if checked.filter(f"flagged_round = {iteration}").isEmpty():
            return checked.drop("ingested_at")
        sizes = checked.drop("baseline")


def check_loads(loads: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Run all five checks on each load's metrics, numbering results by ``check_index`` from 0.

    Each result has the ``observed`` value, a ``status`` and the JSON ``details`` for the log.
    """
    drift_count = "size(missing_columns) + size(unexpected_columns)"
    baseline = "try_divide(peer_rows, peer_files)"
    volume_details = {"today": "rows_loaded", "7day_avg": f"round({baseline}, 1)"}
    # Maps each logged check name to its (observed, status, details) SQL expressions.
    checks = {
        "daily_row_count": (
            "rows_loaded",
            _check_status_expr("rows_loaded = 0"),
            to_json_object({"date": "batch_date", "rows_loaded": "rows_loaded"}),
        ),
        "schema_drift": (
            drift_count,
            _check_status_expr(f"{drift_count} > 0"),
            to_json_object(
                {name: name for name in ("missing_columns", "unexpected_columns")}
            ),
        ),
        "duplicate_rows": (
            "duplicate_groups",
            thresholds.duplicate_status,
            to_json_object(
                {
                    "duplicate_groups": "duplicate_groups",
                    "ratio": "round(duplicate_groups / greatest(rows_loaded, 1), 4)",
                }
            ),
        ),
        "quantity_type_error": (
            "bad_quantities",
            _check_status_expr("bad_quantities > 0"),
            to_json_object({"bad_rows": "bad_quantities"}),
        ),
        "volume_anomaly": (
            "rows_loaded",
            thresholds.volume_status,
            f"""if(
                peer_files > 0,
                {to_json_object(volume_details | {"ratio": f"round(rows_loaded / {baseline}, 4)"})},
                {to_json_object(volume_details | {"note": "'insufficient history'"})}
            )""",
        ),
    }
    stack_args = ", ".join(
        f"{index}, {text(name)}, {status}, bigint({observed}), {details}"
        for index, (name, (observed, status, details)) in enumerate(checks.items())
    )
    columns = "check_index, check_name, status, observed, details"
    return loads.selectExpr(
        "*", f"stack({CHECKS_PER_LOAD}, {stack_args}) AS ({columns})"
    ).selectExpr(
        "*", f"if(check_name = 'volume_anomaly', {baseline}, NULL) AS baseline"
    )
