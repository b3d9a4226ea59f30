"""Price ingestion: append valid prices from each new fetch and log its completeness check."""

from datetime import datetime

from pyspark.sql import DataFrame

from tradekeel.functions.json_values import parse_json_object, may_exceed_parser_limits
from tradekeel.functions.literals import timestamp
from tradekeel.functions.times import hour_number
from tradekeel.ingest.payloads import (
    build_completeness_results,
    deduplicate_fetches,
    check_completeness,
    explode_price_ticks,
)
from tradekeel.operators.pruning import filter_by_value_ranges
from tradekeel.operators.ranking import enumerate_rows
from tradekeel.plans.unreadable import log_unreadable
from tradekeel.schemas import (
    CHECK_RESULTS,
    COINS,
    FETCHES,
    PRICE_FILES,
    PRICE_PAYLOADS,
    PRICES,
)
from tradekeel.scratch import materialize
from tradekeel.sources.landing import Landing
from tradekeel.sources.warehouse import Transaction, Warehouse


def ingest_landed_prices(
    warehouse: Warehouse, landing: Landing, run_time: datetime
) -> None:
    """Ingest all pending responses, skipping files older than the oldest new or modified file."""
    with warehouse.transaction() as txn:
        ingested = txn.before.read(PRICE_FILES)
        new_files = materialize(
            landing.files(PRICE_PAYLOADS).join(ingested, ingested.columns, "left_anti")
        )
        (min_modified_micros,) = new_files.selectExpr("min(modified_micros)").first()
        if min_modified_micros is not None:
            txn.append(PRICE_FILES, new_files)
            append_fetches(
                txn, landing.read(PRICE_PAYLOADS, min_modified_micros), run_time
            )


def ingest_price_payloads(
    warehouse: Warehouse,
    payloads: DataFrame,
    run_time: datetime,
    hour: datetime | None = None,
) -> None:
    """Ingest landed responses, optionally only those fetched in the clock hour of ``hour``."""
    if hour:
        payloads = payloads.filter(
            f"{hour_number('fetched_at')} = {hour_number(timestamp(hour))}"
        )
    with warehouse.transaction() as txn:
        append_fetches(txn, payloads, run_time)


def append_fetches(
    txn: Transaction, payloads: DataFrame, run_time: datetime
) -> DataFrame | None:
    """Append new fetches and return their ticks, or None if there are no new fetches.

    Tick ids increase with ``fetch_id``, so staging keeps the latest fetch when timestamps tie.
    A corrupt record counts as a fetch with no prices, and is also logged in full.
    """
    loaded = filter_by_value_ranges(
        txn.before.read(FETCHES), "fetch_id", payloads.select("fetch_id")
    )
    new_payloads = _flag_corrupt_payloads(payloads).join(
        loaded, "fetch_id", "left_anti"
    )
    fetches, count = enumerate_rows(deduplicate_fetches(new_payloads), ["fetch_id"])
    if not count:
        return None
    first_tick_id = txn.reserve_ids(PRICES, count * len(COINS))
    first_result_id = txn.reserve_ids(CHECK_RESULTS, count)
    ticks = explode_price_ticks(fetches).selectExpr(
        "*", f"{first_tick_id}L + (place - 1) * {len(COINS)} + index AS id"
    )
    checked_fetches = check_completeness(fetches)
    txn.append(PRICES, ticks)
    txn.append(FETCHES, checked_fetches)
    txn.append(
        CHECK_RESULTS,
        build_completeness_results(checked_fetches).selectExpr(
            "*",
            f"{first_result_id}L + place - 1 AS id",
            f"{timestamp(run_time)} AS checked_at",
        ),
    )
    corrupt_records = fetches.filter("unreadable IS NOT NULL").select(
        "fetched_at", "unreadable"
    )
    if not corrupt_records.isEmpty():
        log_unreadable(txn, corrupt_records, PRICE_PAYLOADS, run_time)
    return ticks


def _flag_corrupt_payloads(payloads: DataFrame) -> DataFrame:
    """Flag unparseable payloads that may exceed parser limits, keeping any landing zone flags."""
    existing_flag = "unreadable" if "unreadable" in payloads.columns else "NULL"
    parse_failed = f"{may_exceed_parser_limits('payload')} AND {parse_json_object('payload')} IS NULL"
    return payloads.selectExpr(
        *PRICE_PAYLOADS.columns,
        f"if({parse_failed}, payload, {existing_flag}) AS unreadable",
    )
