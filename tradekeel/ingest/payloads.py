"""Parse price responses such as ``{"bitcoin": {"usd": 61234.5}, "solana": {}}``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tradekeel.functions.json_values import (
    as_number,
    as_object,
    parse_json_object,
    get_member,
    to_json_object,
)
from tradekeel.functions.literals import pushdown_barrier, text
from tradekeel.functions.parsing import parse_amount
from tradekeel.operators.sizing import repartition_small_input
from tradekeel.schemas import ASSET_SYMBOLS, PRICES


def parse_payloads(
    payloads: DataFrame, symbols: Mapping[str, str] = ASSET_SYMBOLS
) -> DataFrame:
    """Replace ``payload`` with ``prices``, an array of (``coin``, ``price_usd``) structs.

    A price is valid if the asset's ``usd`` field is a JSON number that is positive when rounded to
    8 decimal places. Invalid entries are dropped individually; a malformed payload yields no
    prices. Also supports streaming DataFrames.
    """

    def build_quote(asset: str, coin: str) -> str:
        raw_price = as_number(
            get_member(as_object(get_member("_assets", asset)), "usd")
        )
        return f"struct({text(coin)} AS coin, {raw_price} AS digits)"

    quotes = ", ".join(build_quote(asset, coin) for asset, coin in symbols.items())
    price = f"struct(quote.coin AS coin, {parse_amount('quote.digits')} AS price_usd)"
    prices = f"filter(transform(array({quotes}), quote -> {price}), found -> found.price_usd > 0)"
    parsed = repartition_small_input(payloads).selectExpr(
        "*", f"{parse_json_object('payload')} AS _assets"
    )
    return parsed.selectExpr(
        "* EXCEPT (payload, _assets)", f"{pushdown_barrier(prices)} AS prices"
    )


def deduplicate_fetches(payloads: DataFrame) -> DataFrame:
    """Parse payloads and deduplicate by ``fetch_id``. Parsing first reduces the shuffle size."""
    return parse_payloads(payloads).dropDuplicates(["fetch_id"])


def explode_price_ticks(fetches: DataFrame) -> DataFrame:
    """Explode each fetch into one row per price, with a zero-based ``index`` within the fetch."""
    return fetches.selectExpr("*", "posexplode(prices) AS (index, _price)").selectExpr(
        "* EXCEPT (prices, _price)", "_price.coin", "_price.price_usd"
    )


def check_completeness(
    fetches: DataFrame, expected_count: int = len(ASSET_SYMBOLS)
) -> DataFrame:
    """Mark each fetch ``pass`` if it has all prices, ``fail`` if it has none, else ``warning``."""
    return fetches.selectExpr(
        "* EXCEPT (prices)",
        "bigint(size(prices)) AS rows_loaded",
        f"{expected_count}L AS expected",
        f"""CASE size(prices)
            WHEN {expected_count} THEN 'pass' WHEN 0 THEN 'fail' ELSE 'warning'
        END AS status""",
    )


def build_completeness_results(checked_fetches: DataFrame) -> DataFrame:
    """Add the check log columns, deriving a synthetic ``source_file`` from the date and source."""
    details = to_json_object(
        {
            "fetched_at": "string(fetched_at)",
            "rows_loaded": "rows_loaded",
            "expected": "expected",
        }
    )
    return checked_fetches.selectExpr(
        "*",
        f"{text(PRICES.name)} AS table_name",
        "'hourly_price_completeness' AS check_name",
        f"{details} AS details",
        "concat_ws('_', 'prices', string(date(fetched_at)), source) || '.json' AS source_file",
        "date(fetched_at) AS batch_date",
    )
