"""Streaming jobs over price payloads.

The target table serves as the state. Each micro-batch is merged with only the existing rows it can
affect, so late-arriving fetches are never dropped.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradekeel.functions.literals import exprs
from tradekeel.functions.times import (
    hour_number,
    hour_start,
    timedelta_to_micros,
    to_micros,
)
from tradekeel.ingest.payloads import check_completeness, parse_payloads
from tradekeel.operators.duplicates import deduplicate_stream
from tradekeel.operators.lookup import lookup_join
from tradekeel.operators.pruning import filter_by_hour_ranges
from tradekeel.operators.ranking import get_latest_per_key
from tradekeel.plans.price_ingest import append_fetches
from tradekeel.schemas import HOURLY_PRICES, PRICE_OUTAGES
from tradekeel.scratch import materialize
from tradekeel.sources.warehouse import Transaction, Warehouse
from tradekeel.streaming.sink import write_batches

OUTAGE_GAP = timedelta(minutes=90)

_OUTAGE_MERGE_AGGREGATES = (
    "min(started_at) AS started_at",
    "max(ended_at) AS ended_at",
    "sum(fetches) AS fetches",
    "sum(empty_fetches) AS empty_fetches",
)


def start_hourly_prices(
    payloads: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest and validate each fetch once, and upsert the latest price per coin and hour."""
    key_cols = list(HOURLY_PRICES.key)

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        ticks = append_fetches(txn, batch_df, datetime.now(timezone.utc))
        if ticks is None:
            return
        updates = ticks.selectExpr(
            "*", f"{hour_start(hour_number('fetched_at'))} AS hour_start"
        ).selectExpr(*HOURLY_PRICES.columns)
        hours = updates.select("hour_start")
        existing = filter_by_hour_ranges(
            txn.before.read(HOURLY_PRICES.with_day), "hour_start", hours
        )
        matched = existing.join(
            updates.select(key_cols).distinct(), key_cols, "left_semi"
        )
        latest = get_latest_per_key(
            updates.unionByName(matched), key_cols, ["fetched_at", "fetch_id"]
        )
        txn.upsert(HOURLY_PRICES, latest)

    return write_batches(
        payloads,
        warehouse,
        HOURLY_PRICES.name,
        merge_batch,
        every,
        keep_compact=HOURLY_PRICES,
    )


def start_price_outages(
    payloads: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap: timedelta = OUTAGE_GAP,
) -> StreamingQuery:
    """Track each feed's outages by sessionizing incomplete fetches at most ``gap`` apart.

    A late fetch may bridge two existing outages, which are then replaced by the merged outage.
    """
    checked = check_completeness(parse_payloads(payloads.filter("source IS NOT NULL")))
    incomplete = deduplicate_stream(
        checked.filter("rows_loaded < expected")
    ).selectExpr(
        "source",
        "fetched_at AS started_at",
        "fetched_at AS ended_at",
        "1L AS fetches",
        "bigint(rows_loaded = 0) AS empty_fetches",
    )

    def merge_batch(txn: Transaction, fetches: DataFrame) -> None:
        # Pre-aggregate: fetches in the same gap-sized time bucket always belong to the same outage.
        bucket = f"{to_micros('started_at')} div {timedelta_to_micros(gap)} AS slot"
        intervals = fetches.groupBy(*exprs("source", bucket)).agg(
            *exprs(*_OUTAGE_MERGE_AGGREGATES)
        )
        intervals = materialize(intervals.drop("slot"))
        existing = txn.before.read(PRICE_OUTAGES)
        matched = lookup_join(
            existing, intervals.select("source").distinct(), ["source"], "left_semi"
        )
        merged = materialize(_merge_outages(matched, intervals, gap))
        replaced_keys = merged.selectExpr("source", "explode(replaced) AS started_at")
        txn.delete(PRICE_OUTAGES, replaced_keys)
        txn.append(PRICE_OUTAGES, merged)

    return write_batches(
        incomplete,
        warehouse,
        PRICE_OUTAGES.name,
        merge_batch,
        every,
        keep_compact=PRICE_OUTAGES,
    )


def _merge_outages(
    existing: DataFrame, new_intervals: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge new intervals into existing outages and return the outages containing a new interval.

    ``replaced`` lists the start times of the existing outages that each result supersedes.
    Each input has at most one row per feed and ``gap`` of time, which bounds the window partitions.
    """
    window = "PARTITION BY source ORDER BY started_at, is_new ROWS BETWEEN UNBOUNDED PRECEDING"
    max_prev_end = to_micros(f"max(ended_at) OVER ({window} AND 1 PRECEDING)")
    return (
        existing.selectExpr("*", "false AS is_new")
        .unionByName(new_intervals.selectExpr("*", "true AS is_new"))
        .selectExpr(
            "*",
            f"{to_micros('started_at')} - {max_prev_end} > {timedelta_to_micros(gap)} AS after_break",
        )
        .selectExpr(
            "*", f"count_if(after_break) OVER ({window} AND CURRENT ROW) AS outage"
        )
        .groupBy("source", "outage")
        .agg(
            *exprs(
                *_OUTAGE_MERGE_AGGREGATES,
                "bool_or(is_new) AS has_new",
                "collect_list(if(is_new, NULL, started_at)) AS replaced",
            )
        )
        .filter("has_new")
    )
