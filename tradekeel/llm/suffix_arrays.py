"""Byte-level substring deduplication using per-shard suffix arrays and a cross-shard merge.

A shard holds document text, excluding segments whose anchor shows they can't be duplicated. Its
suffixes are sorted by prefix doubling (Larsson and Sadakane, "Faster Suffix Sorting", 2007), and
the longest common prefix (LCP) array (Kasai et al., 2001) identifies duplicates within the shard.
The suffix array is then partitioned by anchor into sorted runs, and the runs from all shards are
merged by binary search. Partitioning by anchor avoids merging every pair of shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tradekeel.llm import anchors, arrays
from tradekeel.llm.anchor_join import with_repeats
from tradekeel.llm.corpus import build_keyed_texts

SHARD_BYTES = 1 << 18

# Two ranks and a position within a shard are packed into one integer for sorting.
_BITS = 21
_MASK = (1 << _BITS) - 1
# Number of windows winnowed at a time, which bounds memory usage for long texts.
_WINNOW_BLOCK_SIZE = 1 << 15
_LANE = 32


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 200,
    anchor_bytes: int = 64,
    part_size: int = 2048,
) -> DataFrame:
    """Remove every UTF-8 byte in a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones, both within and across documents.
    Matches never cross a document boundary. Returns one row per document: ``doc_id``, ``n_bytes``,
    ``n_removed``, the maximal removed ``spans`` (zero-based byte offsets, end exclusive) and the
    remaining bytes as ``kept``. A span boundary may split a multi-byte character.

    ``anchor_bytes`` and ``part_size``, the number of runs merged per task, affect only performance.
    Null or empty text has no bytes, and very long text spans several shards. Duplicate rows match
    each other. Null ids are preserved, and empty input returns no rows.
    """
    if anchor_bytes % 8 or not 0 <= min_bytes - anchor_bytes < min(min_bytes, 256):
        raise ValueError(
            "anchor_bytes must be a multiple of 8, up to min_bytes and within 255."
        )
    matcher = _SortAndMerge(min_bytes, anchor_bytes, part_size)
    return with_repeats(build_keyed_texts(documents), matcher).mapInArrow(
        lambda batches: map(_remove_byte_spans, arrays.chunks(batches)),
        f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {anchors.SPANS_TYPE}, kept binary",
    )


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of up to about two million bytes by prefix doubling.

    Suffixes that share their first ``depth`` bytes form a group, ranked by its first slot. Each
    pass sorts only the groups that still have ties, using the rank ``depth`` bytes ahead.
    """
    size, depth = len(data), 4
    if size >= _MASK:
        raise ValueError(f"A shard must be shorter than {_MASK} bytes.")
    symbols = np.append(data + np.int64(1), [0] * depth)
    keys = sum(symbols[i : i + size] << 9 * (depth - 1 - i) for i in range(depth))
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        packed = np.sort(keys << _BITS | suffixes)
        suffixes = packed & _MASK
        is_group_start = arrays.is_run_start(packed >> _BITS)
        group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        suffix_array[slots], ranks[suffixes] = suffixes, group_ranks
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] << _BITS | ranks[suffixes + depth]
        depth *= 2
    return suffix_array


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP with its predecessor in ``suffix_array``, capped at ``limit`` bytes.

    In text order, each LCP is at least the previous one minus one, so those bytes need not be
    compared again. The scan is vectorized across many short blocks of the text.
    """
    size = len(data)
    uint64_view = arrays.sliding_uint64(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros(size, np.int64)
    for step in range(min(_LANE, size)):
        starts = np.arange(step, size, _LANE)
        prev_starts = predecessors[step::_LANE]
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        n_matched = np.clip(lcp[starts - 1] - 1 if step else 0, 0, max_lcp)
        active = np.flatnonzero(n_matched < max_lcp)
        while len(active):
            offsets = n_matched[active]
            diff_bits = (
                uint64_view[starts[active] + offsets]
                ^ uint64_view[prev_starts[active] + offsets]
            )
            n_matched[active] = offsets = (
                offsets + np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            )
            active = active[(diff_bits == 0) & (offsets < max_lcp[active])]
        lcp[step::_LANE] = np.minimum(n_matched, max_lcp)
    return lcp[suffix_array]


def merge_runs(
    data: np.ndarray,
    suffixes: np.ndarray,
    run_ids: np.ndarray,
    group_ids: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each group's sorted runs pairwise, comparing prefixes of ``depth`` bytes.

    ``run_ids`` maps suffixes to runs and ``group_ids`` maps runs to groups; both must be ascending.
    Returns the suffixes with a duplicate prefix, and one suffix per distinct prefix in each group.
    """
    group_starts = np.searchsorted(group_ids, group_ids)
    run_offsets = np.arange(len(group_ids)) - group_starts
    group_sizes = np.searchsorted(group_ids, group_ids, "right") - group_starts
    prefixes = sliding_window_view(data, depth)
    duplicates = [suffixes[:0]]
    distinct = []
    width = 1
    while True:
        is_merged = group_sizes[run_ids] <= width
        distinct.append(suffixes[is_merged])
        suffixes = suffixes[~is_merged]
        run_ids = run_ids[~is_merged]
        if not len(suffixes):
            return np.concatenate(duplicates), np.concatenate(distinct)
        is_right = (run_offsets // width % 2 == 1)[run_ids]
        left = suffixes[~is_right]
        left_run_ids = run_ids[~is_right]
        right = suffixes[is_right]
        right_run_ids = run_ids[is_right] - width
        left_keys = _keys(prefixes, left, left_run_ids)
        right_keys = _keys(prefixes, right, right_run_ids)
        slots = np.searchsorted(left_keys, right_keys)
        is_new = left_keys.take(slots, mode="clip") != right_keys
        duplicates += [right[~is_new], left[slots[~is_new]]]
        suffixes = np.insert(left, slots[is_new], right[is_new])
        run_ids = np.insert(left_run_ids, slots[is_new], right_run_ids[is_new])
        width *= 2


def _keys(
    prefixes: np.ndarray, suffixes: np.ndarray, run_ids: np.ndarray
) -> np.ndarray:
    """Build composite (run id, prefix) sort keys, so that one binary search covers all runs."""
    keys = np.empty((len(suffixes), 4 + prefixes.shape[1]), np.uint8)
    keys[:, :4] = run_ids.astype(">u4")[:, None].view(np.uint8)
    keys[:, 4:] = prefixes[suffixes]
    return keys.view(f"S{keys.shape[1]}").ravel()


@dataclass(frozen=True)
class _SortAndMerge:
    window: int
    gram: int
    part_size: int

    def anchor(self, texts: arrays.PackedTexts) -> tuple[anchors.Stretches, np.ndarray]:
        block_results = []
        for start in range(0, len(texts.data) + 1, _WINNOW_BLOCK_SIZE):
            block = texts.data[start : start + _WINNOW_BLOCK_SIZE + self.window - 1]
            ngram_hashes = arrays.hash_grams(
                arrays.sliding_uint64(block).copy(), self.gram // 8, stride=8
            )
            bounds = np.clip(texts.bounds - start, 0, len(block))
            segments = anchors.winnow(ngram_hashes, bounds, self.window, self.gram)
            block_results.append(
                segments._replace(first=segments.first + start, at=segments.at + start)
            )
        return (
            anchors.Stretches(*map(np.concatenate, zip(*block_results))),
            texts.bounds,
        )

    def send(self, documents: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = arrays.flatten(documents["text"])
        segments, part_counts = anchors.filter_shared_anchors(
            self.anchor(texts)[0], documents
        )
        lengths = segments.count + self.window - 1
        new_bytes = np.minimum(lengths, np.diff(segments.first + lengths, prepend=0))
        shard_bounds = [
            *np.flatnonzero(arrays.is_run_start(np.cumsum(new_bytes) // SHARD_BYTES)),
            len(part_counts),
        ]
        for shard in map(slice, shard_bounds, shard_bounds[1:]):
            yield from self._sort_shard(
                documents, texts, segments.pick(shard), part_counts[shard]
            )

    def _sort_shard(
        self,
        documents: pa.RecordBatch,
        texts: arrays.PackedTexts,
        segments: anchors.Stretches,
        part_counts: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Emit the duplicate spans within a shard, then its distinct windows as sorted runs."""
        ends = segments.first + segments.count + self.window - 1
        merged_starts, merged_ends = arrays.merge_spans(segments.first, ends)
        source_positions = arrays.concat_ranges(
            merged_starts, merged_ends - merged_starts
        )
        shard = texts.data[source_positions]
        suffixes = build_suffix_array(shard)
        prefix_ids = np.cumsum(
            compute_lcp_array(shard, suffixes, self.window) < self.window
        )

        # Keep only suffixes that start a window. The others run into unrelated text, and dropping
        # them means the shard needs no separators.
        run_by_position = np.full(len(shard), -1, np.int32)
        window_starts = arrays.concat_ranges(
            np.searchsorted(source_positions, segments.first), segments.count
        )
        run_by_position[window_starts] = np.repeat(
            np.arange(len(part_counts)), segments.count
        )
        slots = np.flatnonzero(run_by_position[suffixes] >= 0)
        suffixes = suffixes[slots]
        is_group_start = arrays.is_run_start(prefix_ids[slots])
        duplicates = source_positions[
            suffixes[~(is_group_start & np.roll(is_group_start, -1))]
        ]
        yield anchors.spans(
            documents, texts.bounds, duplicates, duplicates + self.window
        )

        suffixes = suffixes[is_group_start]
        suffixes = suffixes[
            np.sort(
                np.int64(run_by_position[suffixes]) << _BITS | np.arange(len(suffixes))
            )
            & _MASK
        ]
        run_ids = run_by_position[suffixes]
        run_starts = np.flatnonzero(arrays.is_run_start(run_ids))
        offsets = (source_positions[suffixes] - segments.first[run_ids]).astype(
            np.uint8
        )
        segment_indices = run_ids[run_starts]
        starts = segments.first[segment_indices]
        data = memoryview(texts.data)
        doc_indices = arrays.find_segment_ids(texts.bounds, starts)
        yield anchors.build_match_batch(
            documents,
            doc_indices,
            start=starts - texts.bounds[doc_indices],
            anchor=segments.anchor[segment_indices],
            parts=part_counts[segment_indices],
            text=[
                bytes(data[start:end])
                for start, end in zip(starts.tolist(), ends[segment_indices].tolist())
            ],
            offsets=arrays.to_arrow_array(
                arrays.PackedTexts(offsets, np.append(run_starts, len(offsets))),
                pa.binary(),
            ),
        )

    def meet(self, segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, bounds = arrays.flatten(segments["text"])
        offsets = arrays.flatten(segments["offsets"])
        run_ids = np.repeat(np.arange(len(segments)), np.diff(offsets.bounds))
        group_ids = np.cumsum(arrays.is_run_start(segments["anchor"].to_numpy()))
        duplicates, distinct = merge_runs(
            data, bounds[run_ids] + offsets.data, run_ids, group_ids, self.window
        )
        yield anchors.spans(segments, bounds, duplicates, duplicates + self.window)
        is_split = np.repeat(segments["parts"].to_numpy() > 1, np.diff(bounds))
        yield anchors.select_representative_windows(
            segments, bounds, data, distinct[is_split[distinct]], self.window
        )


def _remove_byte_spans(documents: pa.RecordBatch) -> pa.RecordBatch:
    data, bounds = arrays.flatten(documents["text"])
    removal_mask, spans = anchors.compute_removal_mask(documents, bounds)
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    cumulative_removed = arrays.lengths_to_bounds(ends - starts)[
        spans.offsets.to_numpy()
    ]
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"],
            "n_bytes": np.diff(bounds),
            "n_removed": np.diff(cumulative_removed),
            "spans": spans,
            "kept": arrays.to_arrow_array(
                arrays.PackedTexts(data[~removal_mask], bounds - cumulative_removed),
                pa.binary(),
            ),
        }
    )
