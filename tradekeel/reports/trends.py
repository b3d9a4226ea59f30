"""Data quality trends over the full history of check results."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tradekeel.functions.json_values import as_number, parse_json_object, get_member
from tradekeel.functions.literals import exprs, text, string_literals
from tradekeel.functions.times import seconds_between
from tradekeel.operators.ranking import with_running_totals
from tradekeel.operators.sizing import repartition_small_input

# Maps each check to the field in its JSON details that holds its metric.
CHECK_METRIC_FIELDS = {
    "daily_row_count": "rows_loaded",
    "hourly_price_completeness": "rows_loaded",
    "duplicate_rows": "ratio",
    "volume_anomaly": "ratio",
    "quantity_type_error": "bad_rows",
}


def with_measurement(
    results: DataFrame, check_names: Collection[str] = tuple(CHECK_METRIC_FIELDS)
) -> DataFrame:
    """Add ``measurement`` from ``details`` for the given checks; null if missing or non-numeric."""
    when_clauses = " ".join(
        f"WHEN {text(name)} THEN {get_member('found', CHECK_METRIC_FIELDS[name])}"
        for name in check_names
    )
    metric_expr = f"transform(array({parse_json_object('details')}), found -> CASE check_name {when_clauses} END)[0]"
    is_measured = f"check_name IN ({string_literals(check_names)})"
    return results.selectExpr(
        "*", f"if({is_measured}, double({as_number(metric_expr)}), NULL) AS measurement"
    )


def daily_check_outcomes(results: DataFrame) -> DataFrame:
    """Aggregate status counts and the mean and maximum measurement per day and check."""
    valid_results = results.filter("checked_at IS NOT NULL AND check_name IS NOT NULL")
    return (
        with_measurement(repartition_small_input(valid_results))
        .groupBy(*exprs("date(checked_at) AS check_date", "check_name"))
        .agg(
            *exprs(
                "count(*) AS results",
                "count_if(status = 'pass') AS passed",
                "count_if(status = 'warning') AS warned",
                "count_if(status = 'fail') AS failed",
                "count_if(status = 'fail') / count(*) AS fail_rate",
                "count(measurement) AS measured",
                "avg(measurement) AS mean_measurement",
                "max(measurement) AS max_measurement",
            )
        )
    )


def failure_episodes(results: DataFrame) -> DataFrame:
    """Group consecutive failures and warnings into episodes per check and venue or feed.

    Uses the gaps-and-islands pattern: an episode's results and the pass that ends it all have the
    same number of preceding passes, so that running count serves as the grouping key.
    """
    partition_cols = ["origin", "check_name"]
    outcomes = results.filter(
        """status IN ('pass', 'warning', 'fail')
        AND source_file IS NOT NULL AND check_name IS NOT NULL AND checked_at IS NOT NULL"""
    ).selectExpr(
        "substring_index(source_file, '_', -1) AS origin",
        "check_name",
        "checked_at",
        "id",
        "status = 'pass' AS passed",
        "status = 'fail' AS failed",
    )
    episodes = (
        with_running_totals(
            outcomes, partition_cols, ["checked_at", "id"], {"passes": "int(passed)"}
        )
        .groupBy(*partition_cols, *exprs("passes - int(passed) AS episode"))
        .agg(
            *exprs(
                "min(struct(checked_at, id)) AS first",
                "count_if(NOT passed) AS results",
                "count_if(failed) AS failures",
                "max(if(passed, checked_at, NULL)) AS recovered_at",
            )
        )
    )
    return episodes.filter("results > 0").selectExpr(
        "first.id AS first_id",
        *partition_cols,
        "first.checked_at AS started_at",
        "results",
        "failures",
        "recovered_at",
        f"{seconds_between('started_at', 'recovered_at')} AS recovery_seconds",
    )
