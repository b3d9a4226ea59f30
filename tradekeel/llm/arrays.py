"""NumPy helpers for processing text on executors, one size-bounded chunk of rows at a time."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Target text size per chunk. A single large row or group may exceed it.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, which limits the number of short rows in a chunk.
ROW_BYTES = 256

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class PackedTexts(NamedTuple):
    """Texts concatenated into one buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """The byte ranges and hashes of words; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def flatten(column: pa.Array) -> PackedTexts:
    """Return a zero-copy view of the bytes in a string or binary column."""
    binary = column.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return PackedTexts(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_arrow_array(texts: PackedTexts, data_type: pa.DataType) -> pa.Array:
    """Convert packed texts to a ``pa.string()`` or ``pa.binary()`` array, reversing ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(texts.bounds.astype(np.int32)),
        pa.py_buffer(texts.data),
    ]
    return pa.Array.from_buffers(data_type, len(texts.bounds) - 1, buffers)


def chunks(
    batches: Iterable[pa.RecordBatch], row_bytes: int = ROW_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the size of their ``text`` column."""
    for batch in batches:
        yield from _cut(batch, np.arange(len(batch)), row_bytes)


def group_chunks(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Like ``chunks``, but keep consecutive rows with equal ``key_cols`` in the same chunk."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch]) if pending else batch
        keys = [rows[name].to_numpy() for name in key_cols]
        group_starts = np.flatnonzero(
            np.logical_or.reduce([is_run_start(key) for key in keys])
        )
        yield from _cut(rows.slice(0, group_starts[-1]), group_starts[:-1], ROW_BYTES)
        pending = [rows.slice(group_starts[-1])]
    yield from pending


def _cut(
    batch: pa.RecordBatch, allowed_splits: np.ndarray, row_bytes: int
) -> Iterator[pa.RecordBatch]:
    if len(batch):
        bytes_before = (
            flatten(batch["text"]).bounds[allowed_splits] + row_bytes * allowed_splits
        )
        splits = [
            *allowed_splits[is_run_start(bytes_before // CHUNK_BYTES)],
            len(batch),
        ]
        yield from (
            batch.slice(start, end - start) for start, end in zip(splits, splits[1:])
        )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_segment_ids(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position, given the segment ``bounds``."""
    return np.searchsorted(bounds, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any span."""
    starts, ends = merge_spans(starts, ends)
    edges = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans and merge those that overlap. Spans that are only adjacent are not merged."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    is_disjoint = starts[1:] >= ends[:-1]
    return starts[np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must not be empty."""
    block_counts = (ends - starts + 7) // 8
    offsets = 8 * concat_ranges(0, block_counts)
    remaining = np.repeat(ends - starts, block_counts) - offsets
    blocks = (
        sliding_uint64(data)[np.repeat(starts, block_counts) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    sums = np.cumsum(mix(blocks + remaining.view(np.uint64) * GOLDEN_GAMMA))
    return np.diff(sums[np.cumsum(block_counts) - 1], prepend=np.uint64(0))


def split_words(texts: PackedTexts) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, bounds = texts
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return Words(
        starts, ends, hash_ranges(data, starts, ends), np.searchsorted(starts, bounds)
    )


def hash_grams(values: np.ndarray, gram_size: int, stride: int = 1) -> np.ndarray:
    """Hash every complete n-gram of ``gram_size`` values spaced ``stride`` apart."""
    count = max(len(values) - (gram_size - 1) * stride, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, gram_size * stride, stride):
        hashes += values[offset : offset + count]
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> np.uint64(29)
    return hashes
