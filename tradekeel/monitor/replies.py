"""Parse decisions from an agent's free-text replies, escalating when none can be parsed."""

from pyspark.sql import DataFrame

from tradekeel.functions.json_values import (
    as_number,
    as_string,
    has_member,
    parse_json_object,
    get_member,
)
from tradekeel.functions.literals import text
from tradekeel.functions.parsing import NUMBER_PATTERN
from tradekeel.operators.ranking import get_latest_per_key

# Defaults for missing keys and fallback values for unparseable replies.
DEFAULT_DECISION = "escalate"
DEFAULT_CONFIDENCE = 0.5
PARSE_FAILURE_CONFIDENCE = 0.3
PARSE_FAILURE_ACTION = "Manual review required"
EMPTY_REPLY_DIAGNOSIS = "No structured response from agent"
EXCERPT_LENGTH = 300

DECISION_COLUMNS = ("parsed", "decision", "confidence", "diagnosis", "action_taken")

_FENCED_JSON_PATTERN = text(r"(?s)```json(.*?)```")
_DECISION_JSON_PREFIXES = ('{"decision"', '{ "decision"')
_NUMERIC_STRING_PATTERN = text(rf"\A\s*+({NUMBER_PATTERN})\s*+\z")


def with_reply_text(replies: DataFrame) -> DataFrame:
    """Replace ``content`` and ``blocks`` with ``reply``, preferring the concatenated block text."""
    block_texts = (
        "transform(filter(blocks, block -> block IS NOT NULL), block -> block.text)"
    )
    return replies.selectExpr(
        "* EXCEPT (content, blocks)",
        f"coalesce(array_join({block_texts}, ' ', ''), content) AS reply",
    )


def parse_decisions(replies: DataFrame) -> DataFrame:
    """Add ``DECISION_COLUMNS`` parsed from ``reply``, treating a null reply as empty.

    Uses the JSON object in the first fenced ``json`` block. If there is no such block, falls back
    to the first unfenced object that starts with the key ``decision``.
    """
    fenced_json = f"get(regexp_extract_all(reply, {_FENCED_JSON_PATTERN}, 1), 0)"
    parsed_json = parse_json_object(
        f"coalesce({fenced_json}, {_unfenced_json_expr('reply')})"
    )
    excerpt = f"left(coalesce(reply, ''), {EXCERPT_LENGTH})"
    confidence = get_member("_answer", "confidence")
    quoted_confidence = (
        f"regexp_extract({as_string(confidence)}, {_NUMERIC_STRING_PATTERN}, 1)"
    )

    def field_expr(key: str, default: str, value: str | None = None) -> str:
        """Build SQL for the key's value: ``default`` if missing, null if it has the wrong type."""
        value = value or as_string(get_member("_answer", key))
        return f"if({has_member('_answer', key)}, {value}, {default}) AS _{key}"

    extracted = replies.selectExpr("*", f"{parsed_json} AS _answer").selectExpr(
        "*",
        field_expr("decision", text(DEFAULT_DECISION)),
        field_expr(
            "confidence",
            f"{DEFAULT_CONFIDENCE}D",
            f"try_cast(coalesce({as_number(confidence)}, {quoted_confidence}) AS double)",
        ),
        field_expr("diagnosis", excerpt),
        field_expr("action", "''"),
    )
    required_cols = ("_answer", "_decision", "_confidence", "_diagnosis", "_action")
    fallback_diagnosis = f"if(reply != '', {excerpt}, {text(EMPTY_REPLY_DIAGNOSIS)})"
    return extracted.selectExpr(
        *replies.columns,
        " AND ".join(f"{name} IS NOT NULL" for name in required_cols) + " AS parsed",
        f"if(parsed, _decision, {text(DEFAULT_DECISION)}) AS decision",
        f"if(parsed, _confidence, {PARSE_FAILURE_CONFIDENCE}D) AS confidence",
        f"if(parsed, _diagnosis, {fallback_diagnosis}) AS diagnosis",
        f"if(parsed, _action, {text(PARSE_FAILURE_ACTION)}) AS action_taken",
    )


def decide_by_replies(issues: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the decision from each affected file's latest reply, escalating files with no reply."""
    latest_replies = get_latest_per_key(
        with_reply_text(replies), ["source_file"], ["replied_at", "reply_id"]
    )
    files = issues.select("source_file").distinct()
    return parse_decisions(
        files.join(latest_replies.select("source_file", "reply"), "source_file", "left")
    )


def _unfenced_json_expr(reply_col: str) -> str:
    """Build SQL to extract the decision object by brace matching. Braces in strings also count."""
    prefix_positions = ", ".join(
        f"nullif(instr({reply_col}, {text(prefix)}), 0)"
        for prefix in _DECISION_JSON_PREFIXES
    )
    tail = f"substring({reply_col}, coalesce({prefix_positions}))"
    return f"""aggregate(
        split({tail}, '(?<=[{{}}])'),
        struct(0 AS depth, 0 AS length),
        (seen, piece) -> if(seen.length > 0 AND seen.depth = 0, seen, struct(
            seen.depth + int(endswith(piece, '{{')) - int(endswith(piece, '}}')) AS depth,
            seen.length + length(piece) AS length
        )),
        seen -> if(seen.depth = 0, left({tail}, seen.length), NULL)
    )"""
