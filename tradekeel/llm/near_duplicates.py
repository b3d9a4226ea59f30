"""Cluster near-duplicate documents using banded LSH on DartMinHash signatures.

Two texts are connected by an edge if they share an LSH bucket and their exact weighted Jaccard
similarity meets the threshold. Clusters are the connected components of that graph. They are found
without enumerating all pairs in a bucket:

1. Exact duplicates are collapsed into one text.
2. Every text is compared with the *leader* of each of its buckets, the member with the most bucket
   collisions. This resolves nearly all buckets, regardless of size.
3. In a bucket that still contains multiple groups, a text outside the leader's group is pruned if
   it overlaps too little with the other groups. This resolves buckets caused by boilerplate.
4. The remaining texts are compared blockwise with the whole bucket, emitting only the edges that
   merge two groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.literals import exprs
from tradekeel.llm import arrays
from tradekeel.llm.corpus import (
    build_keyed_texts,
    deduplicate_by_key,
    aggregate_by_key,
    row_key,
    store,
)
from tradekeel.llm.dart_minhash import (
    WeightedSets,
    compute_lsh_buckets,
    build_shingle_sets,
    compute_signatures,
)
from tradekeel.operators.components import connected_components

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9
# Per-text overhead when sizing signature chunks, since even the shortest text needs many darts.
_DART_BYTES = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With 32 bands of 5 rows, the false negative rate for a pair at the threshold is about 3e-6.
    ``block_bytes`` limits the text held in memory per comparison and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    block_bytes: int = 1 << 18

    def shingles(self, batch: pa.RecordBatch) -> WeightedSets:
        return build_shingle_sets(arrays.flatten(batch["text"]), self.shingle_words)


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (lowest id in the cluster) and ``class_size`` per document.

    Null, empty and blank texts form one cluster. Other texts shorter than a shingle only match
    texts with the same words. Duplicate rows are counted individually. A cluster whose ids are all
    null has a null ``class_id``. Empty input produces empty output.
    """
    signatures = _compute_signatures(documents, similarity)
    clusters = store(_build_clusters(documents, signatures, similarity))
    return signatures.join(clusters, "content").selectExpr(
        "doc_id", "head.doc_id AS class_id", "copies AS class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per cluster, keeping the lowest id and all columns.

    Null ids sort last. Ties, including duplicate rows, are broken by row hash.
    """
    clusters = _build_clusters(
        documents, _compute_signatures(documents, similarity), similarity
    )
    representative_keys = store(
        clusters.filter("content = head.content").select("head.row_key")
    )
    return (
        deduplicate_by_key(documents, row_key())
        .join(representative_keys, "row_key")
        .select("row.*")
    )


def _compute_signatures(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches, _DART_BYTES):
            shingle_sets = similarity.shingles(chunk)
            signatures = compute_signatures(
                shingle_sets, similarity.bands * similarity.band_rows
            )
            buckets = compute_lsh_buckets(signatures, similarity.bands).ravel()
            offsets = np.arange(0, len(buckets) + 1, similarity.bands, dtype=np.int32)
            yield (
                chunk.drop_columns("text")
                .append_column("mass", pa.array(shingle_sets.masses()))
                .append_column("buckets", pa.ListArray.from_arrays(offsets, buckets))
            )

    texts = build_keyed_texts(documents).selectExpr(
        "*", "unhex(md5(text)) AS content", "octet_length(text) AS bytes"
    )
    passthrough_schema = "doc_id bigint, row_key binary, content binary, bytes int"
    return store(
        texts.mapInArrow(
            hash_batches, f"{passthrough_schema}, mass double, buckets array<bigint>"
        )
    )


def _build_clusters(
    documents: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cluster representative (``head``) and size (``copies``) per ``content`` hash."""
    distinct_texts = store(
        signatures.groupBy("content").agg(
            *exprs(
                "min(struct(doc_id IS NULL AS unnamed, doc_id, row_key, content)) AS head",
                "count(*) AS copies",
                "first(bytes) AS bytes",
                "first(mass) AS mass",
                "first(buckets) AS buckets",
            )
        )
    )
    nodes = _build_candidate_nodes(distinct_texts)
    texts = store(
        build_keyed_texts(documents)
        .join(nodes.select("head.row_key", "node"), "row_key")
        .groupBy("node")
        .agg(F.first("text").alias("text"))
    )
    leader_edges = store(
        _compare_candidates(_build_leader_groups(nodes), texts, similarity)
    )
    unresolved_buckets = _find_unresolved_buckets(nodes, leader_edges)
    edges = leader_edges
    if not unresolved_buckets.isEmpty():
        edges = leader_edges.union(
            _compare_candidates(
                _prune_probes(unresolved_buckets, texts, similarity), texts, similarity
            )
        )
    members = nodes.join(connected_components(edges), "node", "left").selectExpr(
        "content", "head", "copies", "coalesce(component, node) AS component"
    )
    component_stats = aggregate_by_key(
        members, "component", *exprs("min(head) AS lowest", "sum(copies) AS size")
    )
    member_clusters = members.select("content", "component").join(
        component_stats, "component"
    )
    return distinct_texts.join(member_clusters, "content", "left").selectExpr(
        "content", "coalesce(lowest, head) AS head", "coalesce(size, copies) AS copies"
    )


def _build_candidate_nodes(distinct_texts: DataFrame) -> DataFrame:
    """Return colliding texts and their shared ``buckets``, with ``node`` ids by descending centrality.

    Among edited copies, the original falls in the largest bucket of every band and becomes leader.
    """
    memberships = distinct_texts.selectExpr("content", "explode(buckets) AS bucket")
    shared_buckets = aggregate_by_key(
        memberships, "bucket", F.expr("count(*) AS crowd")
    ).filter("crowd > 1")
    candidates = store(
        memberships.join(shared_buckets, "bucket")
        .groupBy("content")
        .agg(*exprs("sum(crowd - 1) AS centrality", "collect_list(bucket) AS buckets"))
        .join(distinct_texts.drop("buckets"), "content")
    )
    sorted_candidates = candidates.orderBy(F.desc("centrality"), "content")
    return store(sorted_candidates.withColumn("node", F.monotonically_increasing_id()))


def _build_leader_groups(nodes: DataFrame) -> DataFrame:
    """Build a candidate group (``team``) from each leader's buckets, with the leader as the probe."""
    memberships = nodes.selectExpr("node", "bytes", "explode(buckets) AS bucket")
    leaders = aggregate_by_key(memberships, "bucket", F.expr("min(node) AS team"))
    candidate_groups = (
        memberships.join(leaders, "bucket").select("team", "node", "bytes").distinct()
    )
    return store(
        candidate_groups.selectExpr("*", "node AS label", "node = team AS is_probe")
    )


def _find_unresolved_buckets(nodes: DataFrame, leader_edges: DataFrame) -> DataFrame:
    """Return a candidate group for each bucket with uncompared pairs that differ in ``label``."""
    matched_leaders = leader_edges.groupBy(F.col("other").alias("node")).agg(
        F.min("one").alias("leader")
    )
    memberships = nodes.join(matched_leaders, "node", "left").selectExpr(
        "node",
        "bytes",
        "mass",
        "coalesce(leader, node) AS label",
        "explode(buckets) AS team",
    )
    bucket_stats = aggregate_by_key(
        memberships,
        "team",
        *exprs(
            "min(label) AS main",
            "min(mass) AS least_mass",
            "count(*) > 2 AND min(label) != max(label) AS is_open",
        ),
    )
    candidate_groups = memberships.join(bucket_stats.filter("is_open"), "team")
    return store(
        candidate_groups.selectExpr(
            *memberships.columns, "least_mass", "label != main AS is_probe"
        )
    )


def _prune_probes(
    candidate_groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop probes whose similarity upper bound against other labels is below the threshold."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches):
            shingle_sets = similarity.shingles(chunk)
            yield (
                chunk.drop_columns("text")
                .take(np.repeat(np.arange(len(chunk)), np.diff(shingle_sets.bounds)))
                .append_column(
                    "shingle", pa.array(shingle_sets.elements.view(np.int64))
                )
                .append_column("weight", pa.array(shingle_sets.weights))
            )

    candidate_nodes = candidate_groups.groupBy("node").agg(
        *exprs("min(label) AS label", "any(is_probe) AS is_probe")
    )
    shingles = store(
        candidate_nodes.join(texts, "node").mapInArrow(
            explode_shingles,
            "node bigint, label bigint, is_probe boolean, shingle bigint, weight double",
        )
    )
    shingle_flags = aggregate_by_key(
        shingles, "shingle", F.expr("min(label) != max(label) AS is_common")
    )
    max_overlaps = (
        shingles.filter("is_probe")
        .join(shingle_flags.filter("is_common"), "shingle")
        .groupBy("node")
        .agg(F.sum("weight").alias("reach"))
    )
    upper_bound = "reach / (mass + greatest(least_mass - reach, 0))"
    return store(
        candidate_groups.join(max_overlaps, "node", "left").filter(
            f"NOT is_probe OR {upper_bound} >= {similarity.threshold - 2 * _TOLERANCE}"
        )
    )


def _compare_candidates(
    candidate_groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each candidate group's probes with all its members and return edges between labels.

    Probes and non-probes are hash-partitioned into blocks. Each probe block is paired with every
    later block, and each pair forms a ``tile``.
    """
    block_fraction = (
        f"least((bytes + {arrays.ROW_BYTES}) / {similarity.block_bytes}, 1)"
    )
    block_counts = aggregate_by_key(
        candidate_groups,
        "team",
        *exprs(
            f"ceil(sum(if(is_probe, {block_fraction}, 0))) AS probing",
            f"greatest(ceil(sum(if(is_probe, 0, {block_fraction}))), 1) AS others",
        ),
    )
    block_expr = (
        "if(is_probe, pmod(hash(node), probing), probing + pmod(hash(node), others))"
    )
    tile_assignments = (
        candidate_groups.join(block_counts.filter("probing > 0"), "team")
        .selectExpr(
            "*",
            f"{block_expr} AS block",
            "explode(sequence(0, probing + if(is_probe, others, 0) - 1)) AS met",
        )
        .filter("block != met")
        .selectExpr(
            "team",
            "least(block, met) * (probing + others) + greatest(block, met) AS tile",
            "node",
            "label",
            "block < met AS is_probe",
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.group_chunks(batches, ["team", "tile"]):
            edges = np.array(
                list(_find_spanning_edges(chunk, similarity)), np.int64
            ).reshape(-1, 2)
            yield pa.record_batch({"one": edges[:, 0], "other": edges[:, 1]})

    return (
        tile_assignments.join(texts, "node")
        .repartition("team", "tile")
        .sortWithinPartitions("team", "tile", "node")
        .mapInArrow(find_edges, "one bigint, other bigint")
    )


def _find_spanning_edges(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """For each tile, yield a spanning forest over the labels connected by probe matches."""
    shingle_sets = similarity.shingles(tiles)
    all_masses = shingle_sets.masses()
    all_labels = tiles["label"].to_numpy()
    is_probe = tiles["is_probe"].to_numpy(zero_copy_only=False)
    is_tile_start = arrays.is_run_start(tiles["team"].to_numpy()) | arrays.is_run_start(
        tiles["tile"].to_numpy()
    )
    tile_bounds = [*np.flatnonzero(is_tile_start), len(tiles)]
    for start, end in zip(tile_bounds, tile_bounds[1:]):
        tile_slice = slice(shingle_sets.bounds[start], shingle_sets.bounds[end])
        vocabulary, shingle_ids = np.unique(
            shingle_sets.elements[tile_slice], return_inverse=True
        )
        weights = shingle_sets.weights[tile_slice]
        bounds = shingle_sets.bounds[start : end + 1] - tile_slice.start
        masses, labels = all_masses[start:end], all_labels[start:end].copy()
        for probe in np.flatnonzero(is_probe[start:end]):
            probe_slice = slice(bounds[probe], bounds[probe + 1])
            probe_vector = np.zeros(len(vocabulary))
            probe_vector[shingle_ids[probe_slice]] = weights[probe_slice]
            intersection = np.add.reduceat(
                np.minimum(probe_vector[shingle_ids], weights), bounds[:-1]
            )
            is_match = (
                intersection / (masses + masses[probe] - intersection)
                >= similarity.threshold - _TOLERANCE
            )
            labels_to_merge = np.unique(labels[is_match & (labels != labels[probe])])
            yield from ((labels[probe], label) for label in labels_to_merge)
            labels[np.isin(labels, labels_to_merge)] = labels[probe]
            if (labels == labels[probe]).all():
                break
