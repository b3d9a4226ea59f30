"""Winnowing anchors, used as keys to find candidate duplicate substrings in a corpus.

Each sliding window has an *anchor*: the minimum hash of the n-grams it contains
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows have the same anchor, and
adjacent windows usually share one, so a few anchors per text are enough to find every duplicate. A
*stretch* is a run of consecutive windows with the same anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tradekeel.llm import arrays

# Task output: stretches set text, representative windows set digest, duplicate spans set neither.
MATCH_SCHEMA = pa.schema(
    {
        "row_key": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "anchor": pa.int64(),
        "parts": pa.int64(),
        "text": pa.binary(),
        "offsets": pa.binary(),
        "digest": pa.binary(),
    }
)
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Stretches(NamedTuple):
    """Runs of ``count`` windows starting at ``first``, sharing the ``anchor`` at offset ``at``."""

    first: np.ndarray
    count: np.ndarray
    at: np.ndarray
    anchor: np.ndarray

    def pick(self, selector: np.ndarray | slice) -> "Stretches":
        return self._make(field[selector] for field in self)


def winnow(
    gram_hashes: np.ndarray, bounds: np.ndarray, window_size: int, gram_size: int
) -> Stretches:
    """Group each text's windows into stretches, given the n-gram hash at every position."""
    num_windows = max(bounds[-1] - window_size + 1, 0)
    # Store the position in the low bits so that ties resolve to the leftmost n-gram.
    minima = (gram_hashes & ~_POSITION_MASK) | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, window_size - gram_size + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    text_edges = np.clip(
        np.concatenate((bounds, bounds - window_size + 1)), 0, num_windows
    )
    splits = np.sort(
        np.concatenate(
            (np.flatnonzero(arrays.is_run_start(minima[:num_windows])), text_edges)
        )
    )
    splits = splits[arrays.is_run_start(splits)]
    starts = splits[:-1]
    positions = (minima[starts] & _POSITION_MASK).view(np.int64)
    within_text = (
        starts + window_size <= bounds[arrays.find_segment_ids(bounds, starts) + 1]
    )
    return Stretches(
        starts, np.diff(splits), positions, gram_hashes[positions].view(np.int64)
    ).pick(within_text)


def filter_shared_anchors(
    stretches: Stretches, documents: pa.RecordBatch
) -> tuple[Stretches, np.ndarray]:
    """Return the stretches whose anchor occurs more than once, with their anchors' part counts."""
    anchors, part_counts = (
        field.to_numpy() for field in documents["shared"].flatten().flatten()
    )
    order = np.argsort(anchors)
    indices = order[np.searchsorted(anchors[order], stretches.anchor) % len(order)]
    is_shared = anchors[indices] == stretches.anchor
    return stretches.pick(is_shared), part_counts[indices[is_shared]]


def build_match_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a ``MATCH_SCHEMA`` batch for the selected rows, filling omitted columns with nulls."""
    columns["row_key"] = batch["row_key"].take(row_indices)
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(len(row_indices), field.type))
            for field in MATCH_SCHEMA
        ],
        MATCH_SCHEMA,
    )


def spans(
    batch: pa.RecordBatch, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build match rows for duplicate spans, given as offsets into the batch's packed texts."""
    starts, ends = arrays.merge_spans(starts, ends)
    row_indices, shift = _locate_positions(batch, bounds, starts)
    return build_match_batch(batch, row_indices, start=starts + shift, end=ends + shift)


def select_representative_windows(
    batch: pa.RecordBatch,
    bounds: np.ndarray,
    units: np.ndarray,
    starts: np.ndarray,
    window_size: int,
) -> pa.RecordBatch:
    """Deduplicate the windows at ``starts`` in ``units``, returning one match row per digest."""
    start_by_digest = {
        xxhash.xxh3_128_digest(units[pos : pos + window_size]): pos
        for pos in starts.tolist()
    }
    starts = np.fromiter(start_by_digest.values(), np.int64, len(start_by_digest))
    row_indices, shift = _locate_positions(batch, bounds, starts)
    return build_match_batch(
        batch,
        row_indices,
        start=starts + shift,
        end=starts + shift + window_size,
        digest=list(start_by_digest),
    )


def _locate_positions(
    batch: pa.RecordBatch, bounds: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's row index and the shift that converts it to a document offset."""
    row_indices = arrays.find_segment_ids(bounds, positions)
    row_starts = (
        batch["start"].to_numpy()[row_indices] if "start" in batch.column_names else 0
    )
    return row_indices, row_starts - bounds[row_indices]


def compute_removal_mask(
    documents: pa.RecordBatch, bounds: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of the units covered by ``repeats``, and each document's merged spans."""
    repeats = documents["repeats"]
    shift = np.repeat(bounds[:-1], repeats.value_lengths().fill_null(0).to_numpy())
    starts, ends = (field.to_numpy() + shift for field in repeats.flatten().flatten())
    starts, ends = arrays.merge_spans(starts, ends)
    row_indices = arrays.find_segment_ids(bounds, starts)
    is_new_run = arrays.is_run_start(row_indices) | (starts != np.roll(ends, 1))
    starts = starts[is_new_run]
    ends = ends[np.roll(is_new_run, -1)]
    row_indices = row_indices[is_new_run]
    runs = pa.StructArray.from_arrays(
        [starts - bounds[row_indices], ends - bounds[row_indices]], ["start", "end"]
    )
    offsets = np.searchsorted(row_indices, np.arange(len(bounds))).astype(np.int32)
    return arrays.spans_to_mask(starts, ends, bounds[-1]), pa.ListArray.from_arrays(
        offsets, runs
    )
