"""A small synthetic snapshot, sampled from few distinct values so that edge cases are common.

Ties, nulls, duplicates, boundary values and malformed text occur frequently. The dates include
2025-03-09, when US daylight saving time skips the hour from 02:00 to 03:00.
"""

import csv
import io
import json
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tradekeel import schemas
from tradekeel.schemas import Table
from tradekeel.sources.snapshot import DATASET_NAMES

DAYS = [datetime(2025, 3, day) for day in (2, 8, 9, 9, 9, 16, 27, 30)]
USERS = [
    *["ann"] * 3,
    " ann ",
    "Ann",
    "bob",
    "\tbob",
    "zoë",
    'desk "7", east',
    "",
    "a\r\nb",
]
COINS = [
    "BTC",
    "BTC",
    "BTC",
    " btc",
    "ETH",
    "eth ",
    "SOL",
    "USDT",
    "ZZZ",
    "\u00a0BTC",
    "",
]
SIDES = ["buy", "buy", "sell", "sell", " BUY", "Sell ", "hold", "", None]
QUANTITIES = [
    "1",
    "1",
    "2.5",
    "0.00000001",
    "123456789012.12345678",
    "0",
    "-3",
    None,
    None,
]
RAW_QUANTITIES = [
    "0.4 BTC",
    " 1e2  eth ",
    "-.5 SOL",
    "1e30 BTC",
    "2BTC",
    "n/a",
    "",
    None,
]
FILES = [
    *(
        f"trades_2025-03-{day:02d}_{venue}.csv"
        for day in (2, 9, 16, 27)
        for venue in ("a", "B7")
    ),
    "trades_2025-02-30_a.csv",
    "trades_2025-03-25_late.csv",
    "hand made/100% ü+.csv",
    "",
]
CHECKS = [
    *["duplicate_rows", "schema_drift"] * 9,
    "daily_row_count",
    "quantity_type_error",
    "volume_anomaly",
    "hourly_price_completeness",
    "clock_skew",
    None,
]
DETAILS = [
    *['{"missing_columns": ["user_id"], "unexpected_columns": ["uid"], "ratio": 0.25}']
    * 9,
    '{"missing_columns": ["side", "user_id"], "unexpected_columns": ["uid"]}',
    '{"missing_columns": "user_id", "unexpected_columns": ["uid"]}',
    '{"missing_columns": ["user_id"], "unexpected_columns": ["uid"]} and more',
    '{"rows_loaded": 3, "ratio": 1e-2, "bad_rows": -7}',
    '{"rows_loaded": "3", "ratio": null, "bad_rows": [1], "inner": {"ratio": 9}}',
    '[{"ratio": 1}]',
    '{"ratio": 0.5',
    "",
    None,
]
HEADERS = [
    *["user_id,coin,side,quantity,trade_time"] * 6,
    *["uid,coin,side,quantity,trade_time"] * 2,
    '"trade_time","quantity",side,coin,user_id,uid',
    "side,user_id,coin,side,quantity,trade_time,note",
    "user_id,coin,trade_time",
    "\ufeffside,user_id,coin,quantity,trade_time",
    "USER_ID,coin, side,quantity,trade_time,,",
    "",
]
MALFORMED_LINES = [
    "ann,BTC",
    '"ann,BTC,buy',
    "ann,BTC,buy,1,2025-02-30 10:00:00",
    "x" * 51 + ",,,,",
]
REPLIES = [
    *[
        'Seen.\n```json\n{"decision": "auto_fix", "confidence": 0.9, "action": "Fix"}\n```'
    ]
    * 8,
    '```json{}``` ```json{"decision": "auto_fix"}```',
    'So: { "decision": "retry", "confidence": " 0.25", "more": {"a": "{}"}} }',
    '```json\n{"decision": "auto_fix", "diagnosis": "cut off"}',
    '{"decision": "auto_fix", "diagnosis": "a } b"}',
    '{"decision": "auto_fix", "diagnosis": "a { b"}',
    '```json\n{"decision": "auto_fix", "confidence": "high"}\n```',
    '```json\n{"decision": "auto_fix", "confidence": null}\n```',
    '```json\n{"decision": "auto_fix", "confidence": 92}\n```',
    '```json\n{"decision": 1}\n```',
    '```json\n{"decision": "auto_fix",}\n```',
    "```json\n[1]\n```",
    "📊" * 400,
    "",
    None,
]


def write_snapshot(output_dir: Path, tables: Mapping[Table, list]) -> str:
    """Write the given tables as a Parquet snapshot. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, name in DATASET_NAMES.items():
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[Table, list]:
    gen = RowGenerator(seed)
    delivery_ids = gen.ids(30)
    action_ids = gen.ids(230)
    fetches = [(n, gen.time(), gen.feed(), gen.payload()) for n in gen.ids(120)]
    columns = [
        (table, column)
        for table in ("raw.trades", "desk.a", "desk.b")
        for column in ("id", "coin", "Coin", "side", "quantity", "fee", "source_file")
    ]
    data_types = ["character varying", "character varying", "numeric", "text"]
    return {
        schemas.TRADES: gen.trades(700),
        schemas.PRICES: [gen.tick(n) for n in gen.ids(300)],
        schemas.TRADE_FILES: [
            (
                n,
                gen.choice([*FILES[::2], "new_1.csv", f"new_{n}.csv"]),
                gen.date(),
                gen.moment(),
            )
            for n in delivery_ids
        ],
        schemas.TRADE_FILE_LINES: [
            line for n in [*delivery_ids, 9999] for line in gen.lines(n)
        ],
        schemas.PRICE_PAYLOADS: fetches + gen.choices(fetches, k=20),
        schemas.CHECK_RESULTS: [gen.result(n) for n in gen.ids(520)],
        schemas.REPLIES: [gen.reply(n) for n in gen.ids(150)],
        schemas.ACTIONS: [gen.action(n) for n in action_ids],
        schemas.FEEDBACK: [
            (
                gen.choice([*action_ids, 9999]),
                gen.verdict(),
                "kim",
                gen.maybe(gen.moment()),
            )
            for _ in range(300)
        ],
        schemas.REGISTRY: [
            (
                *key,
                gen.choice(data_types),
                gen.choice([False, True, None]),
                gen.maybe(gen.time()),
            )
            for key in gen.sample(columns, 14)
        ],
        schemas.CATALOG_COLUMNS: [
            (*key, gen.choice(data_types), True, position)
            for position, key in enumerate(gen.sample(columns, 14), start=1)
        ],
    }


class RowGenerator(random.Random):
    """Generate random rows for each table."""

    def ids(self, count: int) -> list[int]:
        return self.sample(range(-5, 3 * count), count)

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def date(self) -> date:
        return self.choice(DAYS).date()

    def moment(self) -> datetime:
        return self.choice(DAYS) + timedelta(
            hours=6, microseconds=self.choice([0, 0, 1])
        )

    def time(self) -> datetime:
        offset = timedelta(minutes=15 * self.randrange(-2, 20))
        return (
            self.choice(DAYS)
            + offset
            + timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        )

    def feed(self) -> str | None:
        return self.choice(["north", "north", "south", "", None])

    def verdict(self) -> str | None:
        return self.choice(["approved", "rejected", "rejected", "APPROVED", "", None])

    def incident(self) -> str:
        return (
            self.choice(FILES)
            if self.random() < 0.15
            else f"x_{self.randrange(40)}_feed.json"
        )

    def trades(self, count: int) -> list[tuple]:
        ingested_at = {
            filename: self.maybe(self.moment()) for filename in [*FILES, None]
        }
        weights = [self.choice([1, 3, 8, 20]) for _ in ingested_at]
        rows = []
        for trade_id in self.ids(count):
            filename = self.choices(list(ingested_at), weights)[0]
            quantity = self.choice(QUANTITIES)
            raw_quantity = quantity or self.choice(RAW_QUANTITIES)
            trade = (
                *map(self.choice, (USERS, COINS, SIDES)),
                quantity,
                raw_quantity,
                self.time(),
            )
            if rows and self.random() < 0.2:
                original = self.choice(rows)
                trade, filename = original[1:7], (
                    filename if self.random() < 0.05 else original[7]
                )
            rows.append((trade_id, *trade, filename, self.maybe(ingested_at[filename])))
        return rows

    def tick(self, tick_id: int) -> tuple:
        prices = [
            "100",
            "100",
            "101.12345678",
            "200",
            "50",
            "49.99999999",
            "900",
            "0",
            "-1",
            None,
        ]
        return (
            tick_id,
            self.choice(COINS[:-3] + [""]),
            self.choice(prices),
            self.time(),
            self.feed(),
        )

    def lines(self, delivery_id: int) -> list[tuple]:
        if self.random() < 0.1:
            return []
        header = self.choice(HEADERS)
        data_lines = [self.line(header) for _ in range(self.choice([0, 4, 30, 40, 50]))]
        data_lines += [*data_lines[:3], ""] + self.sample(
            MALFORMED_LINES, int(self.random() < 0.2)
        )
        self.shuffle(data_lines)
        line_numbers = sorted(self.sample(range(-3, 200), len(data_lines) + 1))
        return [
            (delivery_id, n, text)
            for n, text in zip(line_numbers, [header, *data_lines])
        ]

    def line(self, header: str) -> str:
        values = {
            "user_id": self.choice(USERS[:-1] if "uid" in header else USERS[:-2]),
            "uid": self.choice(["cy", "ann", ""]),
            "coin": self.choice(COINS),
            "side": self.choice(SIDES),
            "quantity": self.choice(
                [*QUANTITIES[:-2] * 8, " +1.5E1 ", ".123456785", "3 BTC"]
            ),
            "trade_time": self.time().isoformat(sep=self.choice(" T")),
        }
        column_names = next(csv.reader([header]))
        buffer = io.StringIO()
        csv.writer(buffer).writerow([values.get(name, "a, b") for name in column_names])
        return buffer.getvalue().removesuffix("\r\n")

    def payload(self) -> str | None:
        entries = [
            '{"usd": 100}',
            '{"usd":1.5e2}',
            '{"eur": 1, "usd": 0.123456785}',
        ] * 9
        entries += [
            '{"usd": "7"}',
            '{"usd": 0}',
            '{"usd": 1e-9}',
            '{"usd": 1e16}',
            "[5]",
            "null",
        ]
        assets = [*schemas.ASSET_SYMBOLS, "Bitcoin"]
        valid = (
            "{"
            + ",\n".join(f"{json.dumps(a)}: {self.choice(entries)}" for a in assets)
            + "}"
        )
        malformed = [valid[:-1], valid + "}", f"[{valid}]", "<html>", "", None]
        return self.choice([valid] * 14 + malformed)

    def result(self, result_id: int) -> tuple:
        return (
            result_id,
            self.maybe("raw.trades"),
            self.choice(CHECKS),
            self.choice(["pass", "pass", "fail", "fail", "warning", "FAIL", None]),
            self.choice(DETAILS),
            self.maybe(self.moment()),
            self.maybe(self.incident()),
            self.maybe(self.date()),
        )

    def reply(self, reply_id: int) -> tuple:
        text = self.choice(REPLIES)
        blocks = self.choice(
            [None, None, None, [], [{"text": None}, None, {"text": text}]]
        )
        return reply_id, self.incident(), self.date(), self.moment(), text, blocks

    def action(self, action_id: int) -> tuple:
        return (
            action_id,
            self.maybe(self.moment()),
            "dq_failure",
            self.choice(["Sent twice", "twice, SENT 2", "No\nprices", "42", "", None]),
            self.choice([*schemas.DECISIONS, *["auto_fix"] * 4, "Auto_Fix", None]),
            self.maybe("Looked"),
            self.choice(
                ["0", "0.125", "0.135", "0.9", "0.8999", "1", "1.5", "-0.004", None]
            ),
            self.verdict(),
            self.maybe(self.incident()),
            self.maybe(self.date()),
        )
