"""Human feedback on recorded decisions."""

from pyspark.sql import DataFrame

from tradekeel.operators.ranking import get_latest_per_key

_VERDICTS = "('approved', 'rejected')"


def with_verdicts(actions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Add each action's ``verdict`` and its ``given_at`` timestamp, or null if there is none.

    Uses the latest approval or rejection, with rejections winning timestamp ties. If there is
    neither, falls back to the verdict in the action's ``human_feedback``.
    """
    valid_feedback = feedback.filter(f"verdict IN {_VERDICTS}").selectExpr(
        "action_id AS id", "verdict AS _given", "given_at"
    )
    latest_feedback = get_latest_per_key(valid_feedback, ["id"], ["given_at", "_given"])
    return actions.join(latest_feedback, "id", "left").selectExpr(
        "* EXCEPT (_given)",
        f"coalesce(_given, if(human_feedback IN {_VERDICTS}, human_feedback, NULL)) AS verdict",
    )


def approval_queue(actions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return the decisions that need approval, each ``approved``, ``rejected`` or ``pending``."""
    return with_verdicts(
        actions.filter("decision = 'needs_approval'"), feedback
    ).selectExpr(
        "id AS action_id",
        "source_file",
        "decided_at",
        "coalesce(verdict, 'pending') AS state",
        "given_at",
    )
