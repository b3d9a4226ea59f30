import math
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_doc_id, corpus, generate_text, generate_words
from tests.support import make_df, collect_sorted
from tradekeel.llm.fingerprints import (
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)

TEXTS = [generate_text(400, seed) for seed in range(60)]


def extract_terms(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(
        corpus(spark, TEXTS), min_idf=math.log(10), max_idf=math.log(30)
    )


def fingerprints(spark, texts, lexicon) -> list[str]:
    result = collect_by_doc_id(fingerprint_documents(corpus(spark, texts), lexicon))
    return [result[doc_id].fingerprint for doc_id in range(len(texts))]


def compute_similarities(spark, pairs) -> list[float]:
    pairs_df = make_df(spark, "one string, other string", pairs)
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]


def test_lexicon_contains_terms_within_inclusive_idf_bounds(lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in extract_terms(text))
    codes = dict(lexicon.terms.collect())
    assert set(codes) == {term for term, count in doc_freqs.items() if 2 <= count <= 6}
    bit_freqs = [
        sum(code >> bit & 1 for code in codes.values()) / len(codes)
        for bit in (0, 1, 4)
    ]
    assert bit_freqs == pytest.approx([1, 2 / 3, 1 / 32], abs=0.03)


def test_signatures_match_iff_selected_terms_match(spark, lexicon):
    codes = dict(lexicon.terms.collect())
    words = generate_words(400, 0)
    texts = [" ".join(words[start:]) for start in range(0, 300, 7)]
    selected = [
        [
            {term for term in extract_terms(text) if codes.get(term, 0) >> bit & 1}
            for bit in range(32)
        ]
        for text in texts
    ]
    signatures = [
        fingerprint.split(".") for fingerprint in fingerprints(spark, texts, lexicon)
    ]
    for a, b in combinations(range(len(texts)), 2):
        for bit in range(32):
            assert (signatures[a][bit] == signatures[b][bit]) == (
                selected[a][bit] == selected[b][bit]
            )
            assert bool(signatures[a][bit]) == bool(selected[a][bit])


def test_fingerprint_ignores_order_case_repetition_and_unknown_terms(spark, lexicon):
    reversed_upper = " ".join(reversed(generate_words(400, 0))).upper()
    texts = [TEXTS[0], reversed_upper, f"{'typo ' * 200_000}{TEXTS[0]} {TEXTS[0]}"]
    assert len(set(fingerprints(spark, texts, lexicon))) == 1


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    prefix_lengths = (400, 390, 270, 0)
    texts = [
        " ".join(generate_words(length, seed) + generate_words(400 - length, seed + 30))
        for length in prefix_lengths
        for seed in range(30)
    ]
    doc_fingerprints = fingerprints(spark, texts, lexicon)
    scores = compute_similarities(
        spark, zip(doc_fingerprints[:30] * 4, doc_fingerprints)
    )
    same, light_edit, heavy_edit, unrelated = (
        sum(scores[i : i + 30]) / 30 for i in range(0, 120, 30)
    )
    assert 1 == same > light_edit > 0.7 > heavy_edit > 0.15 > 0.02 > unrelated


def test_texts_without_lexicon_terms_match_only_identical_texts(spark, lexicon):
    null, empty, symbols, unknown = fingerprints(
        spark, [None, "", "?!", "unheard"], lexicon
    )
    assert compute_similarities(
        spark, [(null, empty), (symbols, symbols), (symbols, unknown)]
    ) == [1, 1, 0]


def test_fingerprints_match_with_and_without_broadcast(
    spark, lexicon, as_if_large, monkeypatch
):
    documents = corpus(spark, [*TEXTS, None])
    expected = collect_sorted(fingerprint_documents(documents, lexicon))
    monkeypatch.setattr("tradekeel.llm.fingerprints.MAX_BROADCAST_TERMS", 0)
    assert collect_sorted(fingerprint_documents(documents, lexicon)) == expected
