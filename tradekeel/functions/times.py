"""Arithmetic on ``TIMESTAMP_NTZ`` values.

``date_trunc`` and ``timestampdiff`` use the session time zone and shift timestamps that fall in a
daylight-saving gap. Plain subtraction doesn't, so these helpers use it instead.
"""

from datetime import timedelta

# Early enough that offsets are never negative, so integer division always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_HOUR = "INTERVAL '1' HOUR"


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_micros(timestamp: str) -> str:
    """Convert a timestamp to integer microseconds since ``_ORIGIN``."""
    return f"(({timestamp} - {_ORIGIN}) div {_MICROSECOND})"


def hour_number(timestamp: str) -> str:
    """Return a timestamp's hour index: the number of whole hours since ``_ORIGIN``."""
    return f"(({timestamp} - {_ORIGIN}) div {_HOUR})"


def hour_start(hour_index: str) -> str:
    """Return the start timestamp for an hour index produced by ``hour_number``."""
    return f"({_ORIGIN} + ({hour_index}) * {_HOUR})"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end`` as a double, including fractional seconds."""
    return f"((({end} - {start}) div {_MICROSECOND}) / 1e6)"
