"""Strict parsers for raw input strings. Invalid input returns null instead of raising an error.

Spark's casts accept many formats that aren't valid in a trade file (``1.5d``, ``2025-3``, time
zones), so each parser validates the format before casting.
"""

from tradekeel.functions.literals import text
from tradekeel.schemas import AMOUNT, TIME

NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_PADDED_NUMBER_PATTERN = text(rf"\A *+{NUMBER_PATTERN} *+\z")
_TIMESTAMP_PATTERN = text(rf"\A{_DATE_PATTERN}[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?\z")
_TRADE_FILE_NAME_PATTERN = text(rf"\Atrades_({_DATE_PATTERN})_([A-Za-z0-9]+)\.csv\z")


def parse_amount(value: str) -> str:
    """Parse a number in plain or scientific notation, rounding half away from zero to 8 places.

    Values with an exponent are range-checked as doubles first, because casting ``1e-999999999``
    directly to decimal would try to compute that power of ten.
    """
    magnitude = f"abs(try_cast({value} AS double))"
    return f"""CASE
        WHEN NOT {value} RLIKE {_PADDED_NUMBER_PATTERN} THEN NULL
        WHEN NOT (contains({value}, 'e') OR contains({value}, 'E'))
            OR ({magnitude} >= 1e-9 AND {magnitude} <= 1e17) THEN try_cast({value} AS {AMOUNT})
        WHEN {magnitude} < 1e-9 THEN 0
    END"""


def parse_timestamp(value: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss``, allowing a ``T`` separator and up to six fractional digits."""
    return f"if({value} RLIKE {_TIMESTAMP_PATTERN}, try_cast({value} AS {TIME}), NULL)"


def extract_first_date(value: str) -> str:
    """Extract the first ``yyyy-MM-dd`` match, or null if it isn't a valid date."""
    return f"try_cast(regexp_substr({value}, {text(_DATE_PATTERN)}) AS date)"


def file_date(file_name: str) -> str:
    """Extract DATE from ``trades_DATE_VENUE.csv``, or null if the file name doesn't match."""
    return (
        f"try_cast(regexp_extract({file_name}, {_TRADE_FILE_NAME_PATTERN}, 1) AS date)"
    )


def file_venue(file_name: str) -> str:
    """Extract VENUE from a file name. Assumes ``file_date`` is non-null for that name."""
    return f"regexp_extract({file_name}, {_TRADE_FILE_NAME_PATTERN}, 2)"
