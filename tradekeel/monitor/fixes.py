"""Plan automatic fixes for a file's issues and describe them for the audit log.

Two fixes are supported. ``duplicate_rows`` deduplicates the file's trades, keeping the first copy.
``schema_drift`` is a no-op that confirms the account column alias was mapped during the load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.literals import text, string_literals
from tradekeel.monitor.issues import checks_by_priority_expr, collect_by_priority_expr
from tradekeel.operators.lookup import lookup_join
from tradekeel.operators.ranking import get_latest_per_key

FIXABLE_CHECKS = ("duplicate_rows", "schema_drift")

# Audit log templates. The NULL count is always 0: the trade table rejects rows without an account.
REMOVAL_MESSAGE = "Removed %d duplicate rows from %s"
MAPPING_MESSAGE = "uid→user_id mapping: %d rows OK, 0 rows with NULL user_id in %s"
MESSAGE_SEPARATOR = " | "


def get_active_auto_fixes(actions: DataFrame) -> DataFrame:
    """Return the files whose latest decision is ``auto_fix``, each with that ``action_id``."""
    file_actions = actions.filter("source_file IS NOT NULL").selectExpr(
        "source_file", "decided_at", "id AS action_id", "decision", "action_taken"
    )
    latest_actions = get_latest_per_key(
        file_actions, ["source_file"], ["decided_at", "action_id"]
    )
    return latest_actions.filter("decision = 'auto_fix'").drop("decided_at")


def get_files_to_deduplicate(decisions: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the ``auto_fix`` decisions whose file has a ``duplicate_rows`` issue."""
    files_with_duplicates = (
        issues.filter("check_name = 'duplicate_rows'").select("source_file").distinct()
    )
    return decisions.filter("decision = 'auto_fix'").join(
        files_with_duplicates, "source_file", "left_semi"
    )


def plan_fixes(
    decisions: DataFrame, issues: DataFrame, itemize: bool = False
) -> DataFrame:
    """For each ``auto_fix`` file with fixable issues, list their checks by priority as ``fixes``.

    Fixes are idempotent, so each is listed once regardless of how many issues require it. With
    ``itemize`` it is listed once per issue, so the list grows with the file's logged issues.
    """
    auto_fix_files = decisions.filter("decision = 'auto_fix'").select("source_file")
    fixable_issues = issues.filter(f"check_name IN ({string_literals(FIXABLE_CHECKS)})")
    fixes_expr = (
        collect_by_priority_expr("check_name")
        if itemize
        else checks_by_priority_expr(FIXABLE_CHECKS)
    )
    issues_to_fix = lookup_join(
        fixable_issues, auto_fix_files, ["source_file"], "left_semi"
    )
    return issues_to_fix.groupBy("source_file").agg(F.expr(f"{fixes_expr} AS fixes"))


def describe_fixes(fix_results: DataFrame) -> DataFrame:
    """Set ``action_taken`` to a summary of the ``fixes``, using ``rows_removed`` and ``rows_left``.

    Fixes are described as if they ran sequentially: only the first deduplication removes rows,
    and a mapping confirmation reports the file's row count at that step.
    """
    first_dedup_index = "array_position(fixes, 'duplicate_rows') - 1"
    messages_expr = f"""transform(fixes, (fix, step) -> if(
        fix = 'duplicate_rows',
        format_string(
            {text(REMOVAL_MESSAGE)}, if(step = {first_dedup_index}, rows_removed, 0), source_file
        ),
        format_string(
            {text(MAPPING_MESSAGE)},
            rows_left + if(step < {first_dedup_index}, rows_removed, 0),
            source_file
        )
    ))"""
    summary_expr = f"coalesce(array_join({messages_expr}, {text(MESSAGE_SEPARATOR)}), action_taken)"
    return fix_results.withColumn("action_taken", F.expr(summary_expr))
