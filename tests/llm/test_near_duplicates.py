import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    generate_text,
    generate_words,
    split_words,
)
from tests.support import get_data_dir, collect_sorted
from tradekeel.llm import arrays
from tradekeel.llm.corpus import read_documents
from tradekeel.llm.dart_minhash import (
    WeightedSets,
    build_shingle_sets,
    compute_signatures,
)
from tradekeel.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)


def compute_shingle_weights(text: str | None) -> dict[tuple, float]:
    words = tuple(split_words(text))
    counts = Counter(words[i : i + 5] for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def cluster_by_brute_force(texts: list) -> list[int]:
    sets, cluster_ids = [compute_shingle_weights(text) for text in texts], list(
        range(len(texts))
    )
    total_weights = [sum(weights.values()) for weights in sets]
    for a, b in combinations(range(len(texts)), 2):
        overlap = sum(
            min(sets[a][key], sets[b][key]) for key in sets[a].keys() & sets[b].keys()
        )
        if overlap / (total_weights[a] + total_weights[b] - overlap) >= 0.8 - 1e-9:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def assert_matches_brute_force(spark, texts, config=SimilarityConfig()):
    expected = cluster_by_brute_force(texts)
    sizes = Counter(expected)
    assert collect_sorted(group_near_duplicates(corpus(spark, texts), config)) == [
        (doc_id, cluster_id, sizes[cluster_id])
        for doc_id, cluster_id in enumerate(expected)
    ]


def replace_random_words(
    words: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(words)), n_edits)
    return [
        f"x{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("size", [1, 12, 3000])
def test_signature_match_rate_approximates_weighted_jaccard_similarity(size):
    weights_a, weights_b = np.random.default_rng(size).uniform(0.1, 4, (2, size))
    elements = np.tile(arrays.mix(np.arange(size, dtype=np.uint64)), 2)
    sets = WeightedSets(
        elements, np.concatenate((weights_a, weights_b)), np.array([0, size, 2 * size])
    )
    signature_a, signature_b = compute_signatures(sets, 4000)
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.03)


def test_signature_is_independent_of_other_texts_in_chunk():
    def minhash(*texts):
        return compute_signatures(
            build_shingle_sets(arrays.flatten(pa.array(texts)), 5), 160
        )

    assert (
        minhash("", "a b", generate_text(90, 1), "c " * 50)[2]
        == minhash(generate_text(90, 1))[0]
    ).all()


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words_a = generate_words(104, 1)
    words_b = generate_words(104, 2)
    chain = generate_words(400, 3)
    texts = [
        words_a,
        words_a[:84],
        words_b,
        words_b[:83],
        *(chain[i : i + 104] for i in range(0, 200, 10)),
    ]
    result = collect_by_doc_id(
        group_near_duplicates(corpus(spark, map(" ".join, texts)))
    )
    assert [result[doc_id].class_id for doc_id in range(24)] == [0, 0, 2, 3, *[4] * 20]


def test_finds_all_duplicates_in_skewed_buckets(spark, as_if_large):
    rng = random.Random(0)
    # Variants of a missing original, boilerplate texts with some near duplicates, and exact copies.
    variants = [
        replace_random_words(generate_words(150, 1), rng.randint(1, 5), rng)
        for _ in range(120)
    ]
    templated = [
        generate_words(120, 2) + generate_words(rng.randint(10, 40), 100 + n)
        for n in range(100)
    ]
    near_duplicates = [
        replace_random_words(words, 1, rng) for words in templated[40:60]
    ]
    texts = [
        *map(" ".join, variants + templated + near_duplicates),
        *[generate_text(50, 3)] * 120,
    ]
    assert_matches_brute_force(spark, texts, SimilarityConfig(block_bytes=24_000))


def test_sample_and_edge_case_texts_match_brute_force(spark):
    texts = [
        row.text for row in read_documents(spark, get_data_dir("sf0.001")).collect()
    ]
    long = generate_words(150_000, 1)
    texts += [
        None,
        "",
        " \n",
        "a b",
        "a\tb",
        "a b c",
        "a " * 30,
        "a " * 40,
        "a " * 3000,
    ]
    texts += [
        " ".join(long),
        " ".join(long[:140_000]),
        " ".join(long[:60_000] + generate_words(90_000, 2)),
    ]
    assert_matches_brute_force(spark, texts)


def test_keeps_exactly_one_row_per_cluster(spark):
    a, b, c, d = (generate_text(100, seed) for seed in range(1, 5))
    rows = [
        (7, a),
        (3, f"{a} more"),
        (None, a),
        (5, b),
        (5, b),
        (5, c),
        (None, d),
        (None, d),
    ]
    documents = corpus(spark, [dict(doc_id=doc_id, text=text) for doc_id, text in rows])
    assert collect_sorted(drop_near_duplicates(documents), "doc_id", "text") == [
        (None, d),
        (3, f"{a} more"),
        *sorted([(5, b), (5, c)]),
    ]
