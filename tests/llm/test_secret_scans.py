"""Tests for secret scanning and redaction. All keys, tokens and passwords here are fake."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_doc_id, corpus, generate_text
from tests.support import get_data_dir
from tradekeel.llm import queries
from tradekeel.llm.corpus import read_documents
from tradekeel.llm.secret_scans import (
    ALLOW_LIST,
    ScannerConfig,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)

HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"
AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HIGH_ENTROPY_SECRET = "q7Zp2Lk9Xv4Tn8Rb3Wc6Yd1Hs5"
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_rule_matches(text: str) -> list[tuple]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan_spans(spark, texts, config=ScannerConfig()) -> list[list]:
    result = collect_by_doc_id(scan_secrets(corpus(spark, texts), config))
    return [result[doc_id].spans for doc_id in range(len(texts))]


def test_rule_findings_match_python_reference(spark):
    rng = random.Random(0)
    parts = [
        "Token",
        "API_KEY",
        "paſswd",
        "secret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "🙂",
        "abc",
    ]
    parts += [
        "toKen=",
        HEX_SECRET,
        HEX_SECRET[:23],
        AWS_ACCESS_KEY,
        AWS_ACCESS_KEY[:-1],
        "token=token = abcdefgh",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)]
    assert scan_spans(spark, texts, ScannerConfig(classes=())) == [
        find_rule_matches(text) for text in texts
    ]


@pytest.mark.parametrize("size", [8, 20, 31, 32])
def test_incremental_entropy_matches_brute_force(spark, size):
    def entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(string.hexdigits[: rng.randint(1, 22)], k=rng.randint(size, 70))
        )
        for _ in range(100)
    ]
    texts += [character * 70 for character in string.hexdigits]
    entropy_col = peak_entropy(F.col("text"), string.hexdigits, size)
    for text, actual in corpus(spark, texts).select("text", entropy_col).collect():
        expected = max(entropy(text[i : i + size]) for i in range(len(text) - size + 1))
        assert actual == pytest.approx(expected, abs=1e-8)


def test_detects_high_entropy_strings_inside_low_entropy_padding(spark):
    padded = "A" * 200 + HIGH_ENTROPY_SECRET + "A" * 200
    assert scan_spans(
        spark, [f"🙂 {HIGH_ENTROPY_SECRET}.", padded, HEX_SECRET.upper(), "0a" * 20]
    ) == [
        [("entropy_base64", 2, 28)],
        [("entropy_base64", 0, 426)],
        [("entropy_hex", 0, 32)],
        [("hex", 0, 40)],
    ]


def test_detects_random_keys_with_high_recall(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    assert sum(map(bool, scan_spans(spark, keys))) >= 295


def test_allow_list_suppresses_only_entropy_findings(spark):
    non_secrets = [
        "3f2b8c1e-9d47-4a65-b0e3-7c5a1d9f4e28",
        "theQuickBrownFoxJumpsOverTheLazyDog",
        "docs/2024/quick-brown-fox/jumps_over",
        "98079157628044903614",
        f"sha256-{HIGH_ENTROPY_SECRET}",
        f"{HIGH_ENTROPY_SECRET}EXAMPLE",
    ]
    assert not any(scan_spans(spark, [*non_secrets, generate_text(2000, 1), None, ""]))
    assert all(scan_spans(spark, non_secrets, ScannerConfig(allow_list=())))
    lenient_config = ScannerConfig(allow_list=(*ALLOW_LIST, "^q7Z", "^9f8"))
    assert scan_spans(spark, [HIGH_ENTROPY_SECRET, HEX_SECRET], lenient_config) == [
        [],
        [("hex", 0, 32)],
    ]


def test_redaction_merges_overlapping_findings_and_preserves_other_text(spark):
    texts = [
        f'\ufeff🙂 token = "{HEX_SECRET}"\ufeff é {AWS_ACCESS_KEY}',
        f"{HIGH_ENTROPY_SECRET}\ufeff",
        "plain",
        "",
        None,
    ]
    result = collect_by_doc_id(redact_secrets(corpus(spark, texts)))
    expected = [
        '\ufeff🙂 <SECRET>"\ufeff é <SECRET>',
        "<SECRET>\ufeff",
        "plain",
        "",
        None,
    ]
    assert [result[doc_id].text for doc_id in range(5)] == expected
    assert [result[doc_id].n_chars for doc_id in range(5)] == [
        len(t or "") for t in expected
    ]


def test_long_text_with_many_findings_is_fully_scanned(spark):
    text = "é passwd=hunter22 and " * 50_000
    assert scan_spans(spark, [text, "aB" * 200_000]) == [find_rule_matches(text), []]
    assert (
        redact_secrets(corpus(spark, [text])).first().text == "é <SECRET> and " * 50_000
    )


def test_report_includes_counts_and_digest_of_rule_matches(spark):
    data_dir = get_data_dir("sf0.01")
    result = collect_by_doc_id(queries.secret_findings(spark, data_dir))
    assert any(row.n_assign for row in result.values())
    for row in read_documents(spark, data_dir).collect():
        matches = find_rule_matches(row.text)
        labels = [":".join(map(str, span)) for span in matches]
        counts = [
            sum(span[0] == rule[0] for span in matches) for rule in REFERENCE_RULES
        ]
        assert result[row.doc_id][1:5] == (
            *counts,
            sha256(",".join(labels).encode()).hexdigest(),
        )
        assert set(labels) <= set(result[row.doc_id].spans.split(","))
