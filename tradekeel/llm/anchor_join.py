"""Self-join a corpus on its anchors to find every duplicate text window.

Only segments (``Stretches``) whose anchor occurs more than once are shuffled for comparison. A
skewed anchor with too many segments for one task is salted into ``parts`` buckets. Each bucket
emits one representative per distinct window, and a window with multiple representatives is also a
duplicate, so matches across buckets aren't missed.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tradekeel.llm import arrays
from tradekeel.llm.anchors import MATCH_SCHEMA, Stretches
from tradekeel.llm.corpus import aggregate_by_key, store


class Matcher(Protocol):
    """A three-step strategy for finding duplicate windows. Each step handles one chunk of rows."""

    part_size: int

    def anchor(self, texts: arrays.PackedTexts) -> tuple[Stretches, np.ndarray]:
        """Return the anchored segments and the text boundary offsets, in the same unit."""

    def send(self, documents: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit candidate segments and any known spans from documents with ``shared`` anchors."""

    def meet(self, segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Compare segments sorted by anchor, and emit duplicate spans and representatives."""


def with_repeats(texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Add ``repeats`` to keyed texts: duplicate spans that may overlap, or null if none exist."""
    schema = from_arrow_schema(MATCH_SCHEMA)
    # A task's output depends on which rows share a chunk. Both mapInArrow inputs are therefore
    # sorted into a total order, so that a retried task produces identical output.
    candidates = (
        texts.join(_find_shared_anchors(texts, matcher), "row_key")
        .sortWithinPartitions("row_key")
        .mapInArrow(
            lambda batches: _flat_map_chunks(matcher.send, arrays.chunks(batches)),
            schema,
        )
    )
    # Known spans pass through the same shuffle, salted to distribute them evenly.
    matches = (
        candidates.withColumn("serial", F.monotonically_increasing_id())
        .withColumn("part", F.expr("pmod(xxhash64(serial), coalesce(parts, 1000000))"))
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", "serial")
        .mapInArrow(lambda batches: _match_partition(matcher, batches), schema)
    )
    # Each salt bucket emits a digest at most once, so even the most frequent window has few rows.
    duplicate_spans = (
        matches.withColumn(
            "lane", F.expr("if(digest IS NULL, spark_partition_id(), 0)")
        )
        .withColumn("seen", F.count("*").over(Window.partitionBy("digest", "lane")))
        .where("digest IS NULL OR seen > 1")
    )
    spans_by_doc = aggregate_by_key(
        duplicate_spans, "row_key", F.expr("collect_set(struct(start, end)) AS repeats")
    )
    return texts.join(spans_by_doc, "row_key", "left")


def _find_shared_anchors(texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Collect each document's anchors that occur more than once in the corpus.

    Documents with no such anchors are omitted.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches):
            segments, offsets = matcher.anchor(arrays.flatten(chunk["text"]))
            doc_indices = arrays.find_segment_ids(offsets, segments.first)
            # Run-length encode, since periodic text repeats the same anchor many times in a row.
            run_starts = np.flatnonzero(
                arrays.is_run_start(segments.anchor) | arrays.is_run_start(doc_indices)
            )
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"].take(doc_indices[run_starts]),
                    "anchor": segments.anchor[run_starts],
                    "times": np.diff(run_starts, append=len(doc_indices)),
                }
            )

    doc_anchors = store(
        texts.select("row_key", "text").mapInArrow(
            extract_anchors, "row_key binary, anchor bigint, times bigint"
        )
    )
    shared_anchors = (
        aggregate_by_key(doc_anchors, "anchor", F.expr("sum(times) AS times"))
        .where("times > 1")
        .selectExpr("anchor", f"ceil(times / {matcher.part_size}) AS parts")
    )
    agg_expr = F.expr("collect_set(struct(anchor, parts)) AS shared")
    return store(
        doc_anchors.join(shared_anchors, "anchor").groupBy("row_key").agg(agg_expr)
    )


def _match_partition(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass through known spans, whose null anchors sort first, then match the segments."""
    for batch in batches:
        span_count = batch["anchor"].null_count
        if span_count:
            yield batch.slice(0, span_count).select(MATCH_SCHEMA.names).cast(
                MATCH_SCHEMA
            )
        if span_count < len(batch):
            segments = chain([batch.slice(span_count)], batches)
            yield from _flat_map_chunks(
                matcher.meet, arrays.group_chunks(segments, ["anchor", "part"])
            )


def _flat_map_chunks(
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch for chunk in chunks for batch in func(chunk) if len(batch))
