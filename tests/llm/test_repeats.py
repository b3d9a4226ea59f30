import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    generate_text,
    generate_words,
    split_words,
)
from tests.support import get_data_dir, collect_sorted
from tradekeel.llm.__main__ import main
from tradekeel.llm.corpus import read_documents
from tradekeel.llm.substrings import remove_repeated_passages
from tradekeel.llm.suffix_arrays import (
    compute_lcp_array,
    merge_runs,
    remove_repeated_bytes,
    build_suffix_array,
)

small_alphabet_bytes = st.lists(st.sampled_from(b"\0a\xff"), max_size=150).map(bytes)


def repeated(sequences: list, n: int) -> list[list[bool]]:
    """Return a mask per sequence marking elements in any repeated n-gram, using brute force."""
    ngrams_by_seq = [
        [seq[i : i + n] for i in range(len(seq) - n + 1)] for seq in sequences
    ]
    counts = Counter(ngram for ngrams in ngrams_by_seq for ngram in ngrams)
    masks = [[False] * len(seq) for seq in sequences]
    for mask, ngrams in zip(masks, ngrams_by_seq):
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                mask[i : i + n] = [True] * n
    return masks


def runs(mask: list[bool]) -> list[tuple[int, int]]:
    groups = (
        list(run)
        for marked, run in groupby(range(len(mask)), mask.__getitem__)
        if marked
    )
    return [(run[0], run[-1] + 1) for run in groups]


def assert_passages_removed(spark, texts, min_words=35, **options):
    result = collect_by_doc_id(
        remove_repeated_passages(corpus(spark, texts), min_words, **options)
    )
    tokenized = [tuple(split_words(text)) for text in texts]
    assert len(result) == len(texts)
    for doc_id, (words, mask) in enumerate(
        zip(tokenized, repeated(tokenized, min_words))
    ):
        expected_text = " ".join(
            word for word, removed in zip(words, mask) if not removed
        )
        assert result[doc_id][1:] == (
            len(words),
            sum(mask),
            runs(mask),
            expected_text,
        ), doc_id


def assert_bytes_removed(spark, texts, min_bytes=200, **options):
    result = collect_by_doc_id(
        remove_repeated_bytes(corpus(spark, texts), min_bytes, **options)
    )
    encoded = [(text or "").encode() for text in texts]
    assert len(result) == len(texts)
    for doc_id, (data, mask) in enumerate(zip(encoded, repeated(encoded, min_bytes))):
        expected_bytes = bytes(byte for byte, removed in zip(data, mask) if not removed)
        assert result[doc_id][1:] == (
            len(data),
            sum(mask),
            runs(mask),
            expected_bytes,
        ), doc_id


@given(small_alphabet_bytes, st.integers(1, 40))
@settings(deadline=None, database=None)
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    suffixes = [b"", *(text[i : i + limit] for i in suffix_array)]
    expected = [
        max(n for n in range(min(len(prev), len(curr)) + 1) if prev[:n] == curr[:n])
        for prev, curr in zip(suffixes, suffixes[1:])
    ]
    assert compute_lcp_array(data, suffix_array, limit).tolist() == expected


def test_runs_merge_only_within_their_group():
    data = np.frombuffer(b"aa" b"cc" b"bb" b"cc" b"aa" b"aa", np.uint8)
    suffixes = np.arange(0, 12, 2)
    run_ids = np.array([0, 0, 1, 1, 2, 3])
    groups = [0, 0, 0, 1]
    duplicates, distinct = merge_runs(
        data, suffixes, run_ids, np.array(groups), depth=2
    )
    assert set(duplicates) == {0, 2, 6, 8}
    assert distinct.tolist() == [10, 0, 4, 2]


def test_min_words_threshold_is_inclusive(spark):
    short = generate_words(34, 1)
    long = generate_words(35, 2)
    texts = [
        " ".join(["A", *short, "B", *long]),
        "\t\r\n".join([*long, "C", *short, "D"]),
        "\u00a0".join(long),
    ]
    result = collect_by_doc_id(remove_repeated_passages(corpus(spark, texts)))
    assert result[0][1:] == (71, 35, [(36, 71)], " ".join(["A", *short, "B"]))
    assert result[1][1:] == (71, 35, [(0, 35)], " ".join(["C", *short, "D"]))
    assert result[2][1:] == (1, 0, [], texts[2])


def test_min_bytes_threshold_is_inclusive_and_matches_stop_at_document_boundaries(
    spark,
):
    rng = random.Random(0)
    short, long, halved = (
        "".join(rng.choices("abcdefgh", k=k)) for k in (199, 200, 300)
    )
    texts = [f"A{short}B{long}", f"{long}C{short}D", halved[:150], halved[150:], halved]
    result = collect_by_doc_id(remove_repeated_bytes(corpus(spark, texts).coalesce(1)))
    assert result[0][1:] == (401, 200, [(201, 401)], f"A{short}B".encode())
    assert result[1][1:] == (401, 200, [(0, 200)], f"C{short}D".encode())
    assert [result[doc_id].n_removed for doc_id in (2, 3, 4)] == [0, 0, 0]


@pytest.mark.parametrize("part_size", [2, 1000])
def test_small_alphabet_texts_match_brute_force(spark, as_if_large, part_size):
    rng = random.Random(part_size)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(120)]
    texts += ["a " * 40, "a b c " * 20, "é" * 30, "\0" * 29, None, "", " \n"]
    assert_passages_removed(spark, texts, 14, seed_words=4, part_size=part_size)
    assert_bytes_removed(spark, texts, 28, anchor_bytes=8, part_size=part_size)


def test_seed_length_can_equal_window_size(spark):
    texts = ["a b c d e f g h", "x b c d e f y", "c d e"]
    assert_passages_removed(spark, texts, 4, seed_words=4)
    assert_bytes_removed(spark, texts, 8, anchor_bytes=8)


def test_finds_frequent_passage_when_skewed_groups_are_split(spark, as_if_large):
    common = generate_text(30, 1)
    rare = generate_text(12, 2)
    texts = [
        " ".join(
            [
                generate_text(20, n),
                common if n % 3 == 0 else "",
                rare if n in (30, 270) else "",
            ]
        )
        + f" {generate_text(20, 1000 + n)}"
        for n in range(10, 310)
    ]
    texts += [generate_text(80, 3)] * 100
    assert_passages_removed(spark, texts, part_size=8)
    assert_bytes_removed(spark, texts, part_size=8)


def test_long_text_is_fully_scanned(spark):
    body = generate_text(70_000, 1)
    texts = [
        f"{body} {generate_text(50_000, 2)} {body} {generate_text(60, 3)}",
        generate_text(60, 3),
        "a" * 300_000,
    ]
    assert_passages_removed(spark, texts)
    assert_bytes_removed(spark, texts)


def test_sample_documents_match_brute_force(spark):
    texts = [
        row.text for row in read_documents(spark, get_data_dir("sf0.001")).collect()
    ]
    assert_passages_removed(spark, texts)
    assert_bytes_removed(spark, texts)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_distinguishes_rows_with_duplicate_or_null_ids(spark, remove):
    rows = [(1, 1), (1, 1), (2, 2), (2, 3), (None, 4), (None, 5), (3, 5)]
    documents = corpus(
        spark,
        [dict(doc_id=doc_id, text=generate_text(60, seed)) for doc_id, seed in rows],
    )
    assert collect_sorted(remove(documents), "doc_id", "n_removed > 0") == [
        (None, False),
        (None, True),
        (1, True),
        (1, True),
        (2, False),
        (2, False),
        (3, True),
    ]


def test_rejects_invalid_anchor_lengths(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(corpus(spark, []), min_words=5, seed_words=6)
    with pytest.raises(ValueError):
        remove_repeated_bytes(corpus(spark, []), anchor_bytes=30)


def test_cli_reports_include_digest_of_deduplicated_text(spark, tmp_path):
    shared = " ".join(generate_words(60, 1))
    corpus(spark, [f"é {shared}\tx", f"{shared}\n"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    size = len(shared.encode())
    for query, counts, expected_text in [
        ("repeated_passages", (62, 60), "é x"),
        ("repeated_bytes", (size + 5, size, 1), "é \tx"),
    ]:
        main([query, str(tmp_path), f"{tmp_path}/{query}"], spark)
        report = collect_by_doc_id(spark.read.parquet(f"{tmp_path}/{query}"))
        assert report[0][1:] == (*counts, sha256(expected_text.encode()).hexdigest())
