"""Streaming jobs for trade ingestion, deduplication, valuation and net positions."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradekeel.functions.literals import exprs
from tradekeel.operators.duplicates import deduplicate_stream
from tradekeel.plans.trade_ingest import ingest_receipts
from tradekeel.quality.batches import HAS_SOURCE_FILE, Thresholds
from tradekeel.schemas import (
    DELAYED_DELIVERIES,
    DISTINCT_TRADES,
    LIVE_POSITIONS,
    LIVE_TRADE_VALUES,
    POSITION_KEY,
    PRICES,
    RECEIPTS,
)
from tradekeel.scratch import scratch_scope
from tradekeel.sources.landing import Landing
from tradekeel.sources.warehouse import Transaction, Warehouse, create_empty_df
from tradekeel.streaming.sink import append_to, upsert_into, write_batches
from tradekeel.valuation.portfolios import NET_QUANTITY
from tradekeel.valuation.staging import stage_trades
from tradekeel.valuation.trades import get_prices_for_trades, value_trades


def start_trade_ingest(
    landing: Landing,
    warehouse: Warehouse,
    every: str | None = None,
    limits: Thresholds = Thresholds(),
) -> StreamingQuery:
    """Ingest and validate each trade file when its receipt arrives in the landing zone.

    Each file's latest accepted delivery is retained, regardless of arrival order. A receipt whose
    file has not arrived yet is stored and retried on every micro-batch and at startup.
    """

    def ingest_batch(txn: Transaction, receipts: DataFrame) -> None:
        delayed = txn.before.read(DELAYED_DELIVERIES)
        pending = delayed.selectExpr("*", "string(NULL) AS unreadable").unionByName(
            receipts, allowMissingColumns=True
        )
        missing_deliveries = ingest_receipts(
            txn, pending, datetime.now(timezone.utc), limits
        )
        if missing_deliveries is not None:
            txn.overwrite(DELAYED_DELIVERIES, missing_deliveries)
        elif not delayed.isEmpty():
            txn.overwrite(DELAYED_DELIVERIES, delayed.limit(0))

    if not warehouse.read(DELAYED_DELIVERIES).isEmpty():
        with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
            ingest_batch(txn, create_empty_df(warehouse.spark, RECEIPTS))
    return write_batches(
        landing.stream(RECEIPTS), warehouse, "trade_ingest", ingest_batch, every
    )


def start_trade_dedupe(
    raw_trades: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Store trades deduplicated within each source file, however late a duplicate arrives."""
    trades = raw_trades.filter(HAS_SOURCE_FILE).selectExpr(*DISTINCT_TRADES.columns)
    return append_to(deduplicate_stream(trades), warehouse, DISTINCT_TRADES, every)


def start_trade_valuation(
    raw_trades: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Value each trade on arrival, using the hourly prices available at processing time."""

    def value_batch(txn: Transaction, trades: DataFrame) -> None:
        prices = get_prices_for_trades(trades, txn.before.read(PRICES.with_day))
        txn.append(LIVE_TRADE_VALUES, value_trades(trades, prices))

    return write_batches(
        stage_trades(raw_trades), warehouse, LIVE_TRADE_VALUES.name, value_batch, every
    )


def start_net_positions(
    raw_trades: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each position's net quantity, trade count and last trade time."""
    positions = (
        stage_trades(raw_trades)
        .groupBy(*POSITION_KEY)
        .agg(
            *exprs(
                f"{NET_QUANTITY} AS net_quantity",
                "count(*) AS trades",
                "max(trade_time) AS last_trade_time",
            )
        )
    )
    return upsert_into(positions, warehouse, LIVE_POSITIONS, every)
