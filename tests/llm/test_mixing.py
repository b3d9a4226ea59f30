from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import corpus, split_words
from tests.support import collect_sorted
from tradekeel.llm.mixing import (
    CYCLING_WEIGHTS,
    MixConfig,
    mix_blocks,
    mix_documents,
    mix_report,
    permute,
)

SMALL_BLOCK_CONFIG = MixConfig(CYCLING_WEIGHTS, block_words=8, shard_blocks=20)
# Sources are listed in code point order, so their weights are 1, 2, 3, 1 and 2.
SIZES = {
    "Z": [3000, 0, 990],
    "a": [5, 2, 3],
    "é": [300] * 2,
    "🙂": [50] * 20,
    None: [100, 7, 893],
}
# Of 6600 words, the epoch limit caps "a" at 30, then "é" at 1800. The rest is split 1:1:2.
TARGETS = {"Z": 1192.5, "a": 30, "é": 1800, "🙂": 1192.5, None: 2385}


@pytest.fixture(scope="module")
def documents(spark):
    """Build documents in which every word is a unique ``doc_id:position`` string."""
    doc_sizes = [(source, size) for source, sizes in SIZES.items() for size in sizes]
    return corpus(
        spark,
        [
            dict(
                source=source,
                text="\n".join(f"{doc_id}:{i}" for i in range(size)) or None,
            )
            for doc_id, (source, size) in enumerate(doc_sizes)
        ],
    )


@pytest.fixture(scope="module")
def report(documents):
    return mix_report(documents, SMALL_BLOCK_CONFIG).collect()


@pytest.fixture(scope="module")
def blocks(documents):
    return mix_blocks(documents, SMALL_BLOCK_CONFIG).orderBy("shard", "slot").collect()


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permutations_are_bijective_and_key_dependent(spark, size):
    permuted = spark.range(size).select(
        *(permute(F.col("id"), F.lit(size), F.lit(k)) for k in "ab")
    )
    perm_a, perm_b = zip(*permuted.collect())
    assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert (
        size < 3
        or abs(np.corrcoef([perm_a, perm_b, range(size)]) - np.eye(3)).max() < 0.3
    )


def test_targets_are_capped_at_three_epochs_and_met_to_nearest_word(report):
    assert len(report) == sum(map(len, SIZES.values()))
    for source, target in TARGETS.items():
        rows = [row for row in report if row.source == source]
        assert {(row.source_size, row.target) for row in rows} == {
            (sum(SIZES[source]), target)
        }
        assert sum(row.taken for row in rows) == pytest.approx(target, abs=0.5)
        epochs = target / sum(SIZES[source])
        for row in rows:
            assert (
                np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
            )


def test_sampling_depends_on_seed_but_not_query_plan(documents, report, as_if_large):
    assert collect_sorted(
        mix_report(documents.repartition(3), SMALL_BLOCK_CONFIG)
    ) == sorted(map(tuple, report))
    reseeded = MixConfig(CYCLING_WEIGHTS, block_words=8, shard_blocks=20, seed=1)
    assert collect_sorted(mix_report(documents, reseeded)) != sorted(map(tuple, report))


def test_blocks_fill_shards_and_match_reported_word_counts(blocks, report):
    assert [(row.shard, row.slot) for row in blocks] == [
        divmod(n, 20) for n in range(len(blocks))
    ]
    words_per_doc = Counter(
        int(word.split(":")[0]) for row in blocks for word in row.words
    )
    assert words_per_doc == Counter({row.doc_id: row.taken for row in report})
    blocks_by_epoch = defaultdict(list)
    for row in blocks:
        assert (row.source, row.epoch + 1) not in blocks_by_epoch
        blocks_by_epoch[row.source, row.epoch].append(row.words)
    for epoch_blocks in blocks_by_epoch.values():
        assert all(len(words) == 8 for words in epoch_blocks[:-1])
        assert (
            max(Counter(word for words in epoch_blocks for word in words).values()) == 1
        )


def test_source_counts_per_shard_have_multinomial_variance(blocks):
    share = np.mean([row.source is None for row in blocks])
    counts = np.bincount([row.shard for row in blocks if row.source is None])[:-1]
    assert 0.5 < counts.var() / (20 * share * (1 - share)) < 1.6


def test_mixed_documents_contain_same_words_as_blocks(documents, blocks):
    mixed = mix_documents(documents, SMALL_BLOCK_CONFIG).collect()
    word_counts = Counter(word for row in mixed for word in split_words(row.text))
    assert word_counts == Counter(word for row in blocks for word in row.words)
    assert all(row.n_chars == len(row.text) for row in mixed)
    expected = collect_sorted(documents.filter("source = 'é'")) * 3
    assert sorted(tuple(row) for row in mixed if row.source == "é") == sorted(expected)


def test_weights_can_exclude_sources_and_exceed_available_words(documents):
    config = MixConfig(
        "CASE source WHEN 'a' THEN 1 WHEN 'Z' THEN 0 END", share=0.5, max_epochs=2
    )
    sampled = mix_report(documents, config).filter("taken > 0 OR target > 0")
    assert collect_sorted(sampled, "size", "target", "taken") == [
        (2, 20, 4),
        (3, 20, 6),
        (5, 20, 10),
    ]


def test_heavily_duplicated_rows_are_all_sampled(spark, as_if_large):
    rows = [dict(doc_id=1, text="a b")] * 5000 + [
        dict(doc_id=1, text="a b", lang="fr"),
        "c",
    ]
    mixed = mix_documents(corpus(spark, rows), MixConfig("1", share=2))
    assert collect_sorted(mixed.groupBy("text", "lang").count()) == [
        ("a b", "en", 10_000),
        ("a b", "fr", 2),
        ("c", "en", 2),
    ]
