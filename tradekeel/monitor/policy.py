"""Rule-based triage: map each issue to a decision and take the most severe one per file.

Duplicates are fixed automatically because deduplication is reversible. So are headers that differ
only by the account alias, which ingestion has already mapped. Any other schema drift could change
results and needs approval. All other issues may indicate data loss and are escalated.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tradekeel.functions.json_values import (
    equals_string_list,
    parse_json_object,
    get_member,
)
from tradekeel.functions.literals import exprs, text, string_literals, map_lookup
from tradekeel.ingest.deliveries import USER_ALIAS
from tradekeel.schemas import DECISIONS

# Maps check names to decisions. Issues from unlisted checks are escalated.
POLICY = {"duplicate_rows": "auto_fix", "schema_drift": "needs_approval"}

# Checks the policy recognizes. Decisions caused by any other check get a lower confidence.
KNOWN_CHECKS = (
    "daily_row_count",
    "schema_drift",
    "duplicate_rows",
    "quantity_type_error",
    "volume_anomaly",
    "hourly_price_completeness",
)
KNOWN_CONFIDENCE, UNKNOWN_CONFIDENCE = 0.9, 0.5
NEXT_STEPS = {
    "auto_fix": "Apply the automatic fixes",
    "needs_approval": "Left unchanged until the new layout is approved",
    "escalate": "Left unchanged and handed to the data team",
}
MOST_SEVERE_DECISION = f"array({string_literals(DECISIONS)})[max(severity)]"


def is_alias_only_drift(details_col: str = "details") -> str:
    """Build a predicate for schema drift where the only change is ``user_id`` using its alias."""
    only_user_id_missing = equals_string_list(
        get_member("drift", "missing_columns"), ["user_id"]
    )
    only_alias_unexpected = equals_string_list(
        get_member("drift", "unexpected_columns"), [USER_ALIAS]
    )
    return f"exists(array({parse_json_object(details_col)}), drift -> {only_user_id_missing} AND {only_alias_unexpected})"


def with_severity(issues: DataFrame, policy: Mapping[str, str] = POLICY) -> DataFrame:
    """Add ``severity``, the index of each issue's decision in ``DECISIONS``."""
    when_clauses = " ".join(
        f"WHEN check_name = {text(check)} THEN {DECISIONS.index(decision)}"
        for check, decision in policy.items()
    )
    return issues.selectExpr(
        "*",
        f"""CASE
            WHEN check_name = 'schema_drift' AND {is_alias_only_drift()}
                THEN {DECISIONS.index("auto_fix")}
            {when_clauses}
            ELSE {DECISIONS.index("escalate")}
        END AS severity""",
    )


def decide_by_policy(
    issues: DataFrame, policy: Mapping[str, str] = POLICY
) -> DataFrame:
    """Return each file's most severe decision and its ``cause``, breaking ties by check name."""
    file_decisions = (
        with_severity(issues, policy)
        .groupBy("source_file")
        .agg(
            *exprs(
                f"{MOST_SEVERE_DECISION} AS decision",
                "min(struct(-severity, check_name IS NULL, check_name)).check_name AS cause",
                "count_if(status = 'fail') AS failures",
                "count_if(status = 'warning') AS warnings",
            )
        )
    )
    is_known_check = f"cause IN ({string_literals(KNOWN_CHECKS)})"
    return file_decisions.selectExpr(
        "source_file",
        "decision",
        "cause",
        f"if({is_known_check}, {KNOWN_CONFIDENCE}D, {UNKNOWN_CONFIDENCE}D) AS confidence",
        """format_string(
            '%d failed and %d warned; the gravest is %s',
            failures, warnings, coalesce(cause, 'an unnamed check')
        ) AS diagnosis""",
        f"{map_lookup('decision', NEXT_STEPS, '')} AS action_taken",
    )
