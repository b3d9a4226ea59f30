"""Data model: schemas of all tables the jobs read or write, plus shared constants."""

from collections.abc import Mapping
from dataclasses import dataclass

LAYERS = ("raw", "staging", "marts", "monitoring")

# The columns of a trade file. Their raw values also form a trade's natural key.
TRADE_KEY = ("user_id", "coin", "side", "quantity", "trade_time")
POSITION_KEY = ("user_id", "coin")

# Maps price feed asset IDs to ticker symbols.
ASSET_SYMBOLS = {"bitcoin": "BTC", "ethereum": "ETH", "tether": "USDT", "solana": "SOL"}
COINS = tuple(ASSET_SYMBOLS.values())
SIDES = ("buy", "sell")

# Incident decisions, in order of increasing severity.
DECISIONS = ("auto_fix", "needs_approval", "escalate")

AMOUNT = "decimal(24,8)"
AMOUNT_SUM = "decimal(34,8)"
USD_VALUE = "decimal(38,16)"
TIME = "timestamp_ntz"
# Spark does not push timestamp_ntz predicates down to Parquet, so a date column is stored as well.
DAY_COLUMN = "_day"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types and the key columns used for upserts.

    If ``dated_by`` names a timestamp column, read the table ``with_day`` for data skipping by date.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def with_day(self) -> "Table":
        return Table(self.name, {**self.columns, DAY_COLUMN: "date"}, self.key)


_TRADE_COLUMNS = dict(
    user_id="string", coin="string", side="string", quantity=AMOUNT, trade_time=TIME
)

# Landing tables: input from outside the warehouse.

TRADE_FILES = Table(
    "landing.trade_files",
    dict(
        delivery_id="bigint", source_file="string", batch_date="date", delivered_at=TIME
    ),
)
TRADE_FILE_LINES = Table(
    "landing.trade_file_lines",
    dict(delivery_id="bigint", line_no="bigint", line="string"),
)
RECEIPTS = Table(
    "landing.receipts",
    dict(
        TRADE_FILES.columns,
        folder="string",
        parts="array<string>",
        size_bytes="bigint",
        multiline="boolean",
        headed_parts="boolean",
    ),
)
PRICE_PAYLOADS = Table(
    "landing.price_payloads",
    dict(fetch_id="bigint", fetched_at=TIME, source="string", payload="string"),
)
REPLIES = Table(
    "landing.agent_replies",
    dict(
        reply_id="bigint",
        source_file="string",
        batch_date="date",
        replied_at=TIME,
        content="string",
        blocks="array<struct<kind: string, text: string>>",
    ),
)
FEEDBACK = Table(
    "landing.action_feedback",
    dict(action_id="bigint", verdict="string", reviewer="string", given_at=TIME),
)
CATALOG_COLUMNS = Table(
    "landing.catalog_columns",
    dict(
        table_name="string",
        column_name="string",
        data_type="string",
        is_nullable="boolean",
        ordinal_position="int",
    ),
)

# Raw layer: source data as delivered, and audit tables that track what has been loaded.

TRADES = Table(
    "raw.trades",
    dict(
        id="bigint",
        user_id="string",
        coin="string",
        side="string",
        quantity=AMOUNT,
        raw_quantity="string",
        trade_time=TIME,
        source_file="string",
        ingested_at=TIME,
    ),
    key=("source_file",),
    dated_by="ingested_at",
)
PRICES = Table(
    "raw.crypto_prices",
    dict(
        id="bigint", coin="string", price_usd=AMOUNT, fetched_at=TIME, source="string"
    ),
    key=("id",),
    dated_by="fetched_at",
)
DELIVERIES = Table(
    "raw.deliveries",
    dict(
        TRADE_FILES.columns,
        header="array<string>",
        header_line="bigint",
        last_line="bigint",
        data_rows="bigint",
        bad_rows="bigint",
        first_bad_line="bigint",
        accepted="boolean",
    ),
    key=("delivery_id",),
)
DELAYED_DELIVERIES = Table(
    "raw.delayed_deliveries", RECEIPTS.columns, key=("delivery_id",)
)
LOADS = Table(
    "raw.trade_loads",
    dict(
        TRADE_FILES.columns,
        missing_columns="array<string>",
        unexpected_columns="array<string>",
        rows_loaded="bigint",
        duplicate_groups="bigint",
        bad_quantities="bigint",
        peer_files="bigint",
        peer_rows="bigint",
    ),
    key=("source_file",),
)
FETCHES = Table(
    "raw.price_fetches",
    dict(
        fetch_id="bigint",
        fetched_at=TIME,
        source="string",
        rows_loaded="bigint",
        expected="bigint",
        status="string",
    ),
    key=("fetch_id",),
)
PRICE_FILES = Table(
    "raw.price_files",
    dict(path="string", size_bytes="bigint", modified_micros="bigint"),
)

# Staging layer: the batch models are views; these two tables are maintained by streaming jobs.

HOURLY_PRICES = Table(
    "staging.live_hourly_prices",
    dict(
        coin="string",
        hour_start=TIME,
        price_usd=AMOUNT,
        fetched_at=TIME,
        fetch_id="bigint",
    ),
    key=("coin", "hour_start"),
    dated_by="hour_start",
)
DISTINCT_TRADES = Table(
    "staging.distinct_trades", dict(source_file="string", **_TRADE_COLUMNS)
)

# Marts layer: streaming jobs maintain the live_* tables; the batch transform maintains the rest.

TRADE_VALUES = Table(
    "marts.trade_values",
    dict(
        trade_id="bigint",
        **_TRADE_COLUMNS,
        price_usd=AMOUNT,
        trade_value_usd=USD_VALUE,
        price_fetched_at=TIME,
        price_lag_seconds="double",
    ),
    key=("trade_id",),
    dated_by="trade_time",
)
LIVE_TRADE_VALUES = Table(
    "marts.live_trade_values", TRADE_VALUES.columns, TRADE_VALUES.key
)
PORTFOLIOS = Table(
    "marts.portfolios",
    dict(
        user_id="string",
        coin="string",
        net_quantity=AMOUNT_SUM,
        net_cost_usd=USD_VALUE,
        current_price_usd=AMOUNT,
        position_value_usd=USD_VALUE,
        calculated_at=TIME,
        trades="bigint",
        costed_trades="bigint",
    ),
    key=POSITION_KEY,
)
LIVE_POSITIONS = Table(
    "marts.live_positions",
    dict(
        user_id="string",
        coin="string",
        net_quantity=AMOUNT_SUM,
        trades="bigint",
        last_trade_time=TIME,
    ),
    key=POSITION_KEY,
)

# Monitoring layer.

REGISTRY = Table(
    "monitoring.expected_schemas",
    dict(
        table_name="string",
        column_name="string",
        data_type="string",
        is_nullable="boolean",
        updated_at=TIME,
    ),
    key=("table_name", "column_name"),
)
CHECK_RESULTS = Table(
    "monitoring.dq_check_results",
    dict(
        id="bigint",
        table_name="string",
        check_name="string",
        status="string",
        details="string",
        checked_at=TIME,
        source_file="string",
        batch_date="date",
    ),
    key=("id",),
    dated_by="checked_at",
)
ACTIONS = Table(
    "monitoring.agent_actions",
    dict(
        id="bigint",
        decided_at=TIME,
        trigger_type="string",
        diagnosis="string",
        decision="string",
        action_taken="string",
        confidence_score="decimal(5,4)",
        human_feedback="string",
        source_file="string",
        batch_date="date",
    ),
    key=("id",),
)
HANDLED_INCIDENTS = Table(
    "monitoring.handled_incidents",
    dict(
        source_file="string",
        batch_date="date",
        issues="bigint",
        action_id="bigint",
        decision="string",
        cause="string",
        confidence="double",
        diagnosis="string",
        action_taken="string",
        rows_removed="bigint",
        rows_left="bigint",
    ),
    key=("source_file",),
)
LIVE_INCIDENTS = Table(
    "monitoring.live_incidents",
    dict(
        source_file="string",
        decision="string",
        failures="bigint",
        warnings="bigint",
        opened_at=TIME,
    ),
    key=("source_file",),
)
REMOVED_TRADES = Table(
    "monitoring.removed_trades",
    dict(TRADES.columns, action_id="bigint"),
    key=("source_file", "action_id"),
)
VETOED_REMOVALS = Table(
    "monitoring.vetoed_removals",
    dict(source_file="string", action_id="bigint"),
    key=TRADES.key,
)
REPAIRED_QUANTITIES = Table(
    "monitoring.repaired_quantities",
    dict(
        id="bigint",
        source_file="string",
        old_quantity=AMOUNT,
        new_quantity=AMOUNT,
        action_id="bigint",
    ),
    key=TRADES.key,
)
# Tables that track repairs to the currently loaded version of each file.
REPAIR_RECORDS = (REMOVED_TRADES, VETOED_REMOVALS, REPAIRED_QUANTITIES)
QUARANTINED_PRICES = Table("monitoring.quarantined_prices", PRICES.columns, PRICES.key)
OUTBOX = Table(
    "monitoring.alert_outbox",
    dict(
        action_id="bigint",
        alert_date="date",
        icon="string",
        confidence_text="string",
        message="string",
    ),
    key=("action_id",),
)
ASSERTION_RESULTS = Table(
    "monitoring.assertion_results",
    dict(
        model="string",
        column_name="string",
        assertion="string",
        failures="bigint",
        status="string",
        model_rows="bigint",
    ),
)
PRICE_OUTAGES = Table(
    "monitoring.price_outages",
    dict(
        source="string",
        started_at=TIME,
        ended_at=TIME,
        fetches="bigint",
        empty_fetches="bigint",
    ),
    key=("source", "started_at"),
)

WAREHOUSE_TABLES = (
    TRADES,
    PRICES,
    DELIVERIES,
    DELAYED_DELIVERIES,
    LOADS,
    FETCHES,
    PRICE_FILES,
    HOURLY_PRICES,
    DISTINCT_TRADES,
    TRADE_VALUES,
    LIVE_TRADE_VALUES,
    PORTFOLIOS,
    LIVE_POSITIONS,
    REGISTRY,
    CHECK_RESULTS,
    ACTIONS,
    HANDLED_INCIDENTS,
    LIVE_INCIDENTS,
    *REPAIR_RECORDS,
    QUARANTINED_PRICES,
    OUTBOX,
    ASSERTION_RESULTS,
    PRICE_OUTAGES,
)
