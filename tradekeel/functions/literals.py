"""Helpers for building SQL literals and expressions from Python values."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for ``agg`` and ``groupBy``, which don't parse SQL."""
    return [F.expr(expression) for expression in expressions]


def pushdown_barrier(expression: str) -> str:
    """Wrap an expensive expression so predicate pushdown doesn't duplicate it in later filters."""
    return f"explode(array({expression}))"


def text(value: str) -> str:
    """Build a SQL string literal, also escaping ``${`` to prevent Spark variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def string_literals(values: Iterable[str]) -> str:
    """Build comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(text, values))


def map_lookup(key: str, mapping: Mapping[str, str], default: str) -> str:
    """Look up ``key`` in a static ``mapping``, returning ``default`` for unknown or null keys."""
    branches = " ".join(f"WHEN {text(k)} THEN {text(v)}" for k, v in mapping.items())
    return f"CASE {key} {branches} ELSE {text(default)} END"


def timestamp(value: datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def date_literal(value: date) -> str:
    return f"DATE '{value.isoformat()}'"
