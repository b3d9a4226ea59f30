"""Sample rows and proposed corrections that help a reviewer or a model assess a batch."""

from pyspark.sql import DataFrame

from tradekeel.functions.literals import text
from tradekeel.functions.parsing import NUMBER_PATTERN, parse_amount
from tradekeel.operators.duplicates import find_duplicate_keys
from tradekeel.operators.ranking import get_top_n_per_key, get_smallest_n_per_key
from tradekeel.quality.batches import HAS_SOURCE_FILE, IS_UNPARSEABLE_QUANTITY
from tradekeel.schemas import TRADE_KEY
from tradekeel.valuation.staging import NORMALIZED_COIN

SAMPLE_SIZE = 5
ISSUE_TYPES = {
    "null_quantity": IS_UNPARSEABLE_QUANTITY,
    "null_side": "side IS NULL",
    "any": "true",
}
_SAMPLE_COLUMNS = ("user_id", "coin", "side", "quantity", "raw_quantity", "trade_time")
_NUMBER_WITH_UNIT_PATTERN = text(rf"\A *+({NUMBER_PATTERN}) ++([A-Za-z]++) *+\z")


def sample_bad_rows(
    trades: DataFrame,
    issue_types: tuple[str, ...] = tuple(ISSUE_TYPES),
    limit: int = SAMPLE_SIZE,
) -> DataFrame:
    """Sample rows per batch and ``issue_type``, taking the lowest ids for deterministic results."""
    stack_args = ", ".join(f"{text(name)}, {ISSUE_TYPES[name]}" for name in issue_types)
    candidates = (
        trades.filter(HAS_SOURCE_FILE)
        .selectExpr(
            f"stack({len(issue_types)}, {stack_args}) AS (issue_type, _applies)", "*"
        )
        .filter("_applies")
        .select("issue_type", "id", "source_file", *_SAMPLE_COLUMNS)
    )
    samples = get_smallest_n_per_key(
        candidates, ["source_file", "issue_type"], "id", limit
    )
    return samples.select("issue_type", "id", "source_file", "place", *_SAMPLE_COLUMNS)


def duplicate_groups(trades: DataFrame) -> DataFrame:
    """Return each trade duplicated within a batch, with its ``copies`` and ``first_id``."""
    return find_duplicate_keys(
        trades.filter(HAS_SOURCE_FILE), ["source_file", *TRADE_KEY]
    )


def sample_duplicates(trades: DataFrame, limit: int = SAMPLE_SIZE) -> DataFrame:
    """Return each batch's first ``limit`` duplicate groups in trade key order, with counts."""
    samples = get_top_n_per_key(
        duplicate_groups(trades), ["source_file"], TRADE_KEY, limit
    )
    return samples.selectExpr("source_file", "place", *TRADE_KEY, "copies AS cnt")


def recover_unit_quantities(trades: DataFrame) -> DataFrame:
    """Propose numeric values for quantities like ``0.4 ETH`` whose unit matches the traded coin."""
    return (
        trades.filter(IS_UNPARSEABLE_QUANTITY)
        .selectExpr(
            "*",
            f"regexp_extract(raw_quantity, {_NUMBER_WITH_UNIT_PATTERN}, 1) AS digits",
            f"upper(regexp_extract(raw_quantity, {_NUMBER_WITH_UNIT_PATTERN}, 2)) = {NORMALIZED_COIN} AS fits",
        )
        .selectExpr("*", f"{parse_amount('digits')} AS amount")
        .selectExpr(
            "id",
            "source_file",
            "raw_quantity",
            """CASE
                WHEN amount IS NULL THEN 'unreadable' WHEN fits THEN 'recovered' ELSE 'wrong_unit'
            END AS outcome""",
            "if(fits, amount, NULL) AS proposed_quantity",
        )
    )
