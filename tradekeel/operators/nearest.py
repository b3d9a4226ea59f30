"""As-of join on the nearest timestamp."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tradekeel.functions.literals import exprs
from tradekeel.functions.times import timedelta_to_micros, to_micros
from tradekeel.operators.lookup import lookup_join


def nearest_join(
    events: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    series_time_col: str,
    tolerance: timedelta,
    resolution: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Join each event to the nearest-in-time series row with the same key, adding ``gap_seconds``.

    A match may be up to ``tolerance`` before or after the event; ties go to the earlier row.
    Unmatched events are kept with nulls. ``series`` must have at most one row per key and
    clock-aligned time bucket of length ``resolution``.

    Each bucket therefore has at most three candidates: its own row, the last before it and the
    first after it. Pivoting them into columns turns the range join into an equi-join on key and
    bucket, with no fan-out or re-aggregation of events.
    """
    bucket_us = timedelta_to_micros(resolution)
    tolerance_us = timedelta_to_micros(tolerance)
    value_cols = [name for name in series.columns if name not in keys]
    row_struct = f"struct({to_micros(series_time_col)} AS _at, {', '.join(value_cols)})"
    buckets_in_range = f"sequence((_row._at - {tolerance_us}) div {bucket_us}, (_row._at + {tolerance_us}) div {bucket_us})"
    candidates = (
        series.selectExpr(*keys, f"{row_struct} AS _row")
        .selectExpr(
            "*",
            f"_row._at div {bucket_us} AS _own",
            f"explode({buckets_in_range}) AS _slot",
        )
        .groupBy("_slot", *keys)
        .agg(
            *exprs(
                "max(if(_own < _slot, _row, NULL)) AS _before",
                "max(if(_own = _slot, _row, NULL)) AS _within",
                "min(if(_own > _slot, _row, NULL)) AS _after",
            )
        )
    )
    bucketed_events = events.selectExpr(
        "*",
        f"{to_micros(event_time_col)} AS _at",
        f"{to_micros(event_time_col)} div {bucket_us} AS _slot",
    )
    return (
        lookup_join(bucketed_events, candidates, [*keys, "_slot"], split_by=keys)
        .selectExpr(
            "*",
            "if(_within._at <= _at, _within, _before) AS _earlier",
            "if(_within._at > _at, _within, _after) AS _later",
        )
        .selectExpr(
            "*",
            f"""CASE
                WHEN _at - _earlier._at <= least({tolerance_us}, _later._at - _at) THEN _earlier
                WHEN _later._at - _at <= {tolerance_us} THEN _later
            END AS _match""",
        )
        .selectExpr(
            *events.columns,
            *(f"_match.{name} AS {name}" for name in value_cols),
            "abs(_match._at - _at) / 1e6 AS gap_seconds",
        )
    )
