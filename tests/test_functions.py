"""Test SQL expressions against Python's parsers and arithmetic, using synthetic edge cases."""

import csv
import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pytest

from tests.support import make_df
from tradekeel.functions import (
    amounts,
    csv_fields,
    json_values,
    literals,
    parsing,
    times,
)


def evaluate(spark, values, expression, data_type="string"):
    df = make_df(spark, f"n int, x {data_type}", enumerate(values))
    return [row[1] for row in sorted(df.selectExpr("n", expression).collect())]


def test_line_splitting_matches_csv_module(spark):
    lines = [
        "".join(chars) for size in range(1, 7) for chars in product('a," ', repeat=size)
    ]
    lines += ['"é "x\u0085,y', '"' + 'a""' * 20_000 + '",b']
    assert evaluate(spark, lines, csv_fields.parse_header("x")) == [
        next(csv.reader([line])) for line in lines
    ]


def test_duplicate_header_name_resolves_to_last_column(spark):
    index_expr = csv_fields.column_index(csv_fields.parse_header("x"), "side")
    assert evaluate(spark, ["side,a,side,b", "Side", "", None], index_expr) == [
        2,
        None,
        None,
        None,
    ]


def test_parse_amount_is_strict_and_rounds_half_away_from_zero(spark):
    def reference_parse(text):
        if not re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        ):
            return None
        if Decimal(text).copy_abs() >= Decimal("9999999999999999.999999995"):
            return None
        return Decimal(text).quantize(Decimal("1e-8"), ROUND_HALF_UP)

    texts = [
        "".join(chars) for size in range(5) for chars in product("05.-e ", repeat=size)
    ]
    texts += [
        "0.000000005",
        "-0.000000005",
        "4.9e-9",
        "9999999999999999.999999994",
        "1e16",
        "0e99",
    ]
    texts += [
        "9999999999999999.999999995",
        "1e-999999999",
        "1e999999999",
        "0." + "3" * 60,
    ]
    texts += [
        "0" * 50 + "1",
        "1.5d",
        "NaN",
        "inf",
        "1_000",
        "0x1F",
        "١",
        "\t1",
        "1\n",
        "0.05 BTC",
    ]
    assert evaluate(spark, texts, parsing.parse_amount("x")) == list(
        map(reference_parse, texts)
    )


@pytest.mark.usefixtures("foreign_session")
def test_parse_timestamp_accepts_only_valid_complete_timestamps(spark):
    valid = [
        "2025-03-09 02:30:00",
        "2024-02-29T23:59:59.5",
        "1582-10-10 00:00:00.000001",
    ]
    invalid = [
        "2025-02-29 10:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "2025-03-01",
    ]
    invalid += [
        "2025-3-01 10:00:00",
        " 2025-03-01 10:00:00",
        "2025-03-01 10:00:00Z",
        "",
    ]
    invalid += [
        "2025-03-01 10:00:00.1234567",
        "2025-03-01 10:00:00.",
        "0000-01-01 00:00:00",
    ]
    parsed = evaluate(spark, valid + invalid, parsing.parse_timestamp("x"))
    assert parsed == [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]


@pytest.mark.usefixtures("foreign_session")
def test_hour_truncation_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 30),
    ]
    starts = evaluate(
        spark, timestamps, times.hour_start(times.hour_number("x")), "timestamp_ntz"
    )
    assert starts == [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23)]


def test_usd_value_is_exact_or_null_across_full_decimal_range(spark):
    rng = random.Random(0)
    with localcontext(prec=80):
        pairs = [
            (
                Decimal(sign * rng.randrange(10**q)) / 10**8,
                Decimal(rng.randrange(10**p)) / 10**8,
            )
            for sign, q, p in product((1, -1), range(35), range(25))
        ]
        expected = [q * p if abs(q * p) < 10**22 else None for q, p in pairs]
    data_type = "struct<q: decimal(34,8), p: decimal(24,8)>"
    assert (
        evaluate(spark, pairs, amounts.usd_value("x.q", "x.p"), data_type) == expected
    )


def test_usd_sum_is_null_when_any_term_overflowed(spark):
    df = make_df(
        spark,
        "v decimal(38,16), used boolean",
        [(1, True), (None, True), (None, False)],
    )
    conditions = ["used", "v IS NOT NULL", "false"]
    sums_df = df.selectExpr(
        *(amounts.usd_sum("v", condition, "0") for condition in conditions)
    )
    assert tuple(sums_df.first()) == (None, 1, 0)


def test_format_percent_rounds_half_to_even(spark):
    ratios = ["0.125", "0.135", "1", None]
    formatted = evaluate(spark, ratios, amounts.format_percent("x"), "decimal(5,4)")
    assert formatted == ["12%", "14%", "100%", "—"]


def test_json_parsing_matches_strict_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def reference_parse(document):
        try:
            parsed = json.loads(
                document,
                parse_int=str.encode,
                parse_float=str.encode,
                parse_constant=reject_constant,
            )
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            return False, False, None, None
        value = parsed.get("a")
        number = value.decode() if isinstance(value, bytes) else None
        return True, "a" in parsed, value if isinstance(value, str) else None, number

    rng = random.Random(0)
    valid_docs = [
        '{"a": -12.50e+3, "b": [1, {"a": 2}], "c": "x"}',
        '{"a":1,"b":null,"a":"q\\"1\\\\"}',
        '{"\\u0061": "", "end": "", "t": true}',
        ' {"a":0.123456789012345678901234567890}\n',
        '{"a": null}',
    ]
    documents = [
        *valid_docs,
        '{"a": NaN}',
        "{'a': 1}",
        "{1: 2}",
        '{},{"end":""}]',
        "{} {}",
        "null",
        "",
    ]
    documents.append('{"a": "' + "x\\n" * 30_000 + '", "b": [' + "1," * 30_000 + "1]}")
    for original in rng.choices(valid_docs, k=4000):
        offset = rng.randrange(len(original) + 1)
        noise = rng.choice(["", *'{}[]":,\\0 1.e-n\n\t'])
        documents.append(
            original[:offset] + noise + original[offset + rng.randrange(2) :]
        )
    member_expr = json_values.get_member("o", "a")
    result_expr = f"""transform(array({json_values.parse_json_object("x")}), o -> struct(
        o IS NOT NULL, {json_values.has_member("o", "a")},
        {json_values.as_string(member_expr)}, {json_values.as_number(member_expr)}
    ))[0]"""
    for document, actual in zip(documents, evaluate(spark, documents, result_expr)):
        assert tuple(actual) == reference_parse(document), document


def test_string_literal_round_trips_special_characters(spark):
    value = "it's a \\ \"test\" ${x} '' \\n"
    assert evaluate(spark, [""], literals.text(value)) == [value]
