"""Build alert messages for recorded decisions. The outbox consumer is responsible for delivery."""

from pyspark.sql import DataFrame

from tradekeel.functions.amounts import format_percent
from tradekeel.functions.literals import map_lookup

# Alert prefix icon for each decision, with a fallback for unknown decisions.
ICONS = {"auto_fix": "✅", "needs_approval": "⚠️", "escalate": "🚨"}
UNKNOWN_ICON = "❓"


def alert_messages(actions: DataFrame) -> DataFrame:
    """Return one outbox row per action, omitting null fields from the message."""
    return actions.selectExpr(
        "id AS action_id",
        "batch_date AS alert_date",
        f"{map_lookup('decision', ICONS, UNKNOWN_ICON)} AS icon",
        f"{format_percent('confidence_score')} AS confidence_text",
        r"""concat_ws(
            '\n',
            concat_ws(' ', icon, 'Incident', 'of ' || string(batch_date)),
            'Decided: ' || decision,
            'Confidence: ' || confidence_text,
            'Why: ' || diagnosis,
            'Done: ' || action_taken,
            'File: ' || source_file
        ) AS message""",
    )
