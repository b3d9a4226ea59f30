"""Check log transformations: daily results, open issues, and one incident per affected file."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.literals import exprs, text, timestamp
from tradekeel.operators.pruning import filter_by_names
from tradekeel.operators.ranking import number_rows_per_group
from tradekeel.quality.batches import compute_batch_metrics
from tradekeel.quality.samples import sample_bad_rows

IS_ISSUE = "status IN ('fail', 'warning')"


def get_file_issues(results: DataFrame) -> DataFrame:
    """Return failures and warnings that have a source file, even if the check later passed."""
    return results.filter(f"{IS_ISSUE} AND source_file IS NOT NULL")


def with_daily_source_file(df: DataFrame, time_col: str) -> DataFrame:
    """Derive ``batch_date`` and ``source_file`` from ``time_col``, dropping rows where it is null.

    Logs without file names can then be grouped into one incident per day, ``trades_DATE.csv``.
    """
    date_expr = f"date({time_col})"
    return df.filter(f"{time_col} IS NOT NULL").withColumns(
        {
            "batch_date": F.expr(date_expr),
            "source_file": F.expr(f"'trades_' || {date_expr} || '.csv'"),
        }
    )


def daily_incident_name_expr(file_col: str) -> str:
    """Build SQL that maps ``trades_DATE.csv`` or ``trades_DATE_...`` to its daily incident name."""
    prefix_len = len("trades_yyyy-MM-dd")
    return f"if(substr({file_col}, {prefix_len + 1}, 1) = '_', left({file_col}, {prefix_len}) || '.csv', {file_col})"


def collect_by_priority_expr(value: str) -> str:
    """Build an aggregate listing each issue's ``value``: failures first, then undated, then newest."""
    return f"sort_array(collect_list({_priority_struct_expr(value)}), false).value"


def checks_by_priority_expr(checks: Iterable[str]) -> str:
    """Build an aggregate listing the ``checks`` with issues, once each, by highest-priority issue."""
    top_issue_exprs = ", ".join(
        f"max(if(check_name = {text(name)}, {_priority_struct_expr('check_name')}, NULL))"
        for name in checks
    )
    return f"sort_array(array_compact(array({top_issue_exprs})), false).value"


def _priority_struct_expr(value: str) -> str:
    return (
        f"struct(status = 'fail', checked_at IS NULL, checked_at, id, {value} AS value)"
    )


def checks_for_date(results: DataFrame, checked_on: date) -> DataFrame:
    """Return the check results logged on the given date, ranked newest first."""
    start = datetime.combine(checked_on, time.min)
    daily_results = results.filter(
        f"checked_at >= {timestamp(start)} AND checked_at < {timestamp(start + timedelta(days=1))}"
    ).selectExpr("id", "check_name", "status", "details", "checked_at")
    ranked = number_rows_per_group(
        daily_results, [], [F.desc("checked_at"), F.desc("id")]
    )
    return ranked.selectExpr("id", "place", "* EXCEPT (id, place)")


def open_issues(results: DataFrame) -> DataFrame:
    """Return issues across all tables, ranked by priority within each day."""
    dated_issues = results.filter(f"{IS_ISSUE} AND checked_at IS NOT NULL").selectExpr(
        "* EXCEPT (batch_date)", "date(checked_at) AS check_date"
    )
    order_by = [F.expr("status = 'fail'").desc(), F.desc("checked_at"), F.desc("id")]
    return number_rows_per_group(dated_issues, ["check_date"], order_by).selectExpr(
        "id",
        "check_date",
        "place",
        "table_name",
        "check_name",
        "status",
        "details",
        "source_file",
    )


def check_run_summary(results: DataFrame) -> DataFrame:
    """Count checks, failures and warnings per file and check time, listing those with issues.

    Repeated checks are pre-aggregated into counts to avoid shuffling each occurrence.
    """

    def check_names_expr(count_col: str) -> str:
        name_and_count = f"if(check_name IS NOT NULL AND {count_col} > 0, struct(check_name, {count_col}), NULL)"
        return f"""flatten(transform(
            sort_array(collect_list({name_and_count})), c -> array_repeat(c.check_name, int(c.{count_col}))
        ))"""

    return (
        results.filter("source_file IS NOT NULL AND checked_at IS NOT NULL")
        .groupBy("source_file", "checked_at", "check_name")
        .agg(
            *exprs(
                "count(*) AS results",
                "count_if(status = 'fail') AS failures",
                "count_if(status = 'warning') AS warnings",
            )
        )
        .groupBy("source_file", "checked_at")
        .agg(
            *exprs(
                "sum(results) AS checks",
                "sum(failures) AS failed",
                "sum(warnings) AS warned",
                f"{check_names_expr('failures')} AS failed_checks",
                f"{check_names_expr('warnings')} AS warned_checks",
            )
        )
    )


def build_incidents(
    issues: DataFrame, trades: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Build one incident per affected file, with its issues, load metrics and sample bad row ids."""
    incidents = issues.groupBy("source_file").agg(
        *exprs(
            "max(batch_date) AS batch_date",
            f"{collect_by_priority_expr('struct(id, check_name, status, details)')} AS issues",
        )
    )
    affected_trades = filter_by_names(trades, "source_file", issues)
    id_cols_by_issue_type = {
        "null_quantity": "bad_quantity_ids",
        "null_side": "null_side_ids",
    }
    sample_ids = (
        sample_bad_rows(affected_trades, tuple(id_cols_by_issue_type))
        .groupBy("source_file")
        .agg(
            *exprs(
                *(
                    f"sort_array(collect_list(if(issue_type = '{issue_type}', id, NULL))) AS {name}"
                    for issue_type, name in id_cols_by_issue_type.items()
                )
            )
        )
    )
    delivered_files = receipts.selectExpr(
        "source_file", "true AS file_exists"
    ).distinct()
    return (
        incidents.join(compute_batch_metrics(affected_trades), "source_file", "left")
        .join(sample_ids, "source_file", "left")
        .join(delivered_files, "source_file", "left")
        .selectExpr(
            "source_file",
            "batch_date",
            "issues",
            "coalesce(rows_loaded, 0) AS rows_loaded",
            "coalesce(duplicate_groups, 0) AS duplicate_groups",
            *(
                f"coalesce({name}, array()) AS {name}"
                for name in id_cols_by_issue_type.values()
            ),
            "file_exists IS NOT NULL AS file_exists",
        )
    )
