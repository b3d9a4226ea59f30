"""Streaming incident triage over data quality check results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradekeel.functions.literals import exprs
from tradekeel.monitor.issues import get_file_issues
from tradekeel.monitor.policy import MOST_SEVERE_DECISION, POLICY, with_severity
from tradekeel.schemas import LIVE_INCIDENTS
from tradekeel.sources.warehouse import Warehouse
from tradekeel.streaming.sink import upsert_into


def start_incident_triage(
    results: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    policy: Mapping[str, str] = POLICY,
) -> StreamingQuery:
    """Open an incident on a file's first issue and escalate its decision on more severe issues."""
    incidents = (
        with_severity(get_file_issues(results), policy)
        .groupBy("source_file")
        .agg(
            *exprs(
                f"{MOST_SEVERE_DECISION} AS decision",
                "count_if(status = 'fail') AS failures",
                "count_if(status = 'warning') AS warnings",
                "min(checked_at) AS opened_at",
            )
        )
    )
    return upsert_into(incidents, warehouse, LIVE_INCIDENTS, every)
