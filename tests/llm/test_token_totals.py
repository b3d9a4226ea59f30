import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.support import corpus, generate_text
from tests.support import make_df, collect_sorted
from tradekeel.llm.byte_pairs import Tokenizer
from tradekeel.llm.token_totals import (
    TOTALS,
    TokenTotals,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)

WEB_ROW = ("web", "en", "v1", 1, 10, 40)
NULL_SOURCE_ROW = (None, None, "v1", 1, 0, 0)


@pytest.fixture
def totals(spark, tmp_path):
    return TokenTotals(spark, str(tmp_path))


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, TOTALS, rows)


def test_token_counts_include_tokenizer_version(spark):
    texts = [generate_text(30_000, 1), None]
    files = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
    tokenizers = [
        Tokenizer.load(spark, f"{os.environ['TOKENIZER_DIR']}/{name}") for name in files
    ]
    assert len({tokenizer.version for tokenizer in tokenizers}) == 2
    for tokenizer in tokenizers:
        token_count = len(tokenizer.encoding.value.encode_ordinary(texts[0]))
        assert collect_sorted(count_tokens(corpus(spark, texts), tokenizer)) == [
            (0, "web", "en", tokenizer.version, 1, token_count, len(texts[0].encode())),
            (1, "web", "en", tokenizer.version, 1, 0, 0),
        ]


def test_totals_reflect_inserts_deletes_and_updates(totals, counts):
    assert (
        totals.commit("empty", build_insert_deltas(counts()))
        and collect_sorted(totals.read()) == []
    )
    totals.commit(
        "load", build_insert_deltas(counts(WEB_ROW, WEB_ROW, WEB_ROW, NULL_SOURCE_ROW))
    )
    assert collect_sorted(totals.read()) == [
        NULL_SOURCE_ROW,
        ("web", "en", "v1", 3, 30, 120),
    ]
    edited = ("web", "en", "v1", 1, 4, 15)
    retokenized = ("web", "en", "v2", 1, 9, 40)
    deltas_df = build_update_deltas(
        counts(WEB_ROW, WEB_ROW), counts(edited, retokenized)
    ).union(build_delete_deltas(counts(NULL_SOURCE_ROW)))
    totals.commit("changes", deltas_df)
    assert collect_sorted(totals.read()) == [
        ("web", "en", "v1", 2, 14, 55),
        retokenized,
    ]


def test_commit_is_idempotent_across_restarts(spark, tmp_path, totals, counts):
    assert totals.commit("a", build_insert_deltas(counts(WEB_ROW))) and totals.commit(
        "b", build_insert_deltas(counts(NULL_SOURCE_ROW))
    )
    restarted = TokenTotals(spark, str(tmp_path))
    assert not restarted.commit("a", build_insert_deltas(counts(WEB_ROW)))
    assert collect_sorted(restarted.read()) == [NULL_SOURCE_ROW, WEB_ROW]


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(totals, counts):
    failing_df = counts(WEB_ROW).withColumn(
        "n_tokens", F.raise_error(F.col("source")).cast("bigint")
    )
    with pytest.raises(PySparkException):
        totals.commit("a", build_insert_deltas(failing_df))
    assert collect_sorted(totals.read()) == []
    assert totals.commit("a", build_insert_deltas(counts(WEB_ROW))) and collect_sorted(
        totals.read()
    ) == [WEB_ROW]


def test_commit_handles_concurrent_and_out_of_order_batches(totals, counts):
    batches = [
        ("gone", build_delete_deltas(counts(WEB_ROW))),
        *[("load", build_insert_deltas(counts(WEB_ROW, WEB_ROW)))] * 2,
    ]
    with ThreadPoolExecutor() as pool:
        applied = list(pool.map(lambda batch: totals.commit(*batch), batches))
    assert sorted(applied) == [False, True, True]
    assert collect_sorted(totals.read()) == [WEB_ROW]
