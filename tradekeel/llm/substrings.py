"""Word-level substring deduplication using seed-and-extend matching.

Documents are joined on seeds, which are anchors selected by winnowing. Each seed match is
extended word by word in both directions and kept if it reaches the length threshold.
Overlapping matches from neighbouring seeds are merged into maximal repeats.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradekeel.llm import anchors, arrays
from tradekeel.llm.anchor_join import with_repeats
from tradekeel.llm.corpus import build_keyed_texts


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 35,
    seed_words: int = 14,
    part_size: int = 8192,
) -> DataFrame:
    """Remove every word in a sequence of ``min_words`` words that occurs more than once.

    All occurrences are removed, including the first, both within and across documents. Returns one
    row per document: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (zero-based word
    offsets, end exclusive) and ``text``, the remaining words joined by single spaces.

    ``seed_words`` and ``part_size``, the number of equal seeds compared per task, affect only
    performance. Null or empty text has no words, and text below the threshold keeps all its words.
    Duplicate rows match each other. Null ids are preserved, and empty input returns no rows.
    """
    if not 0 <= min_words - seed_words < min(min_words, 256):
        raise ValueError(
            "seed_words must be from 1 to min_words, and within 255 of it."
        )
    matcher = _SeedAndExtend(min_words, seed_words, part_size)
    return with_repeats(build_keyed_texts(documents), matcher).mapInArrow(
        lambda batches: map(_remove_repeated_words, arrays.chunks(batches)),
        f"doc_id bigint, n_words bigint, n_removed bigint, spans {anchors.SPANS_TYPE}, text string",
    )


@dataclass(frozen=True)
class _SeedAndExtend:
    window: int
    seed: int
    part_size: int

    def anchor(self, texts: arrays.PackedTexts) -> tuple[anchors.Stretches, np.ndarray]:
        words = arrays.split_words(texts)
        return self._seeds(words), words.bounds

    def _seeds(self, words: arrays.Words) -> anchors.Stretches:
        ngram_hashes = arrays.hash_grams(words.hashes, self.seed)
        return anchors.winnow(ngram_hashes, words.bounds, self.window, self.seed)

    def send(self, documents: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit each seed with its surrounding words, deduplicating seeds with identical context."""
        texts = arrays.flatten(documents["text"])
        words = arrays.split_words(texts)
        seeds, part_counts = anchors.filter_shared_anchors(
            self._seeds(words), documents
        )
        ends = seeds.first + seeds.count + self.window - 1
        data, index_by_context = texts.data.tobytes(), {}
        byte_ranges = zip(
            words.starts[seeds.first].tolist(), words.ends[ends - 1].tolist()
        )
        first_indices = np.array(
            [
                index_by_context.setdefault(data[start:end], i)
                for i, (start, end) in enumerate(byte_ranges)
            ],
            int,
        )
        is_duplicate = np.bincount(first_indices)[first_indices] > 1
        yield anchors.spans(
            documents, words.bounds, seeds.first[is_duplicate], ends[is_duplicate]
        )

        is_first = first_indices == np.arange(len(first_indices))
        seeds = seeds.pick(is_first)
        doc_indices = arrays.find_segment_ids(words.bounds, seeds.first)
        seed_offsets = arrays.PackedTexts(
            (seeds.at - seeds.first).astype(np.uint8), np.arange(len(doc_indices) + 1)
        )
        yield anchors.build_match_batch(
            documents,
            doc_indices,
            start=seeds.first - words.bounds[doc_indices],
            anchor=seeds.anchor,
            parts=part_counts[is_first],
            text=list(index_by_context),
            offsets=arrays.to_arrow_array(seed_offsets, pa.binary()),
        )

    def meet(self, segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Extend matches between equal seeds and emit those that reach the length threshold."""
        words = arrays.split_words(arrays.flatten(segments["text"]))
        seed_positions = words.bounds[:-1] + arrays.flatten(segments["offsets"]).data
        max_extension = self.window - self.seed
        hash_matrix = _align_on_seeds(words, seed_positions, max_extension, self.window)
        rows_a, rows_b = _find_longest_match_pairs(
            hash_matrix, segments["anchor"].to_numpy(), max_extension
        )
        is_equal = hash_matrix[rows_a] == hash_matrix[rows_b]
        n_left = _count_leading_true(is_equal[:, :max_extension][:, ::-1])
        n_right = _count_leading_true(is_equal[:, max_extension:])
        is_match = n_left + n_right >= self.window
        positions = seed_positions[np.stack((rows_a[is_match], rows_b[is_match]))]
        yield anchors.spans(
            segments,
            words.bounds,
            (positions - n_left[is_match]).ravel(),
            (positions + n_right[is_match]).ravel(),
        )

        is_split = segments["parts"].to_numpy() > 1
        window_counts = np.diff(words.bounds)[is_split] - self.window + 1
        starts = arrays.concat_ranges(words.bounds[:-1][is_split], window_counts)
        yield anchors.select_representative_windows(
            segments, words.bounds, words.hashes, starts, self.window
        )


def _align_on_seeds(
    words: arrays.Words, seed_positions: np.ndarray, n_before: int, n_after: int
) -> np.ndarray:
    """Build one row of word hashes per segment, aligned on the seed. Padding is unique per row."""
    positions = seed_positions[:, None] + np.arange(-n_before, n_after)
    in_bounds = (positions >= words.bounds[:-1, None]) & (
        positions < words.bounds[1:, None]
    )
    padding = np.arange(len(seed_positions), dtype=np.uint64)[:, None]
    return np.where(in_bounds, words.hashes.take(positions, mode="clip"), padding)


def _find_longest_match_pairs(
    hash_matrix: np.ndarray, seeds: np.ndarray, max_extension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs covering each row's longest match from every column up to ``max_extension``.

    A right-to-left radix sort orders each seed's rows by their suffix from each column. In that
    order a row's longest match is with an adjacent row, which avoids an all-pairs comparison.
    """
    is_group_start = arrays.is_run_start(seeds)
    group_ids = np.cumsum(is_group_start)
    pair_starts = np.flatnonzero(~is_group_start[1:])
    order, pair_keys = np.arange(len(hash_matrix)), []
    for column in reversed(range(hash_matrix.shape[1])):
        order = order[np.lexsort((hash_matrix[order, column], group_ids))]
        if column <= max_extension:
            rows_a = order[pair_starts]
            rows_b = order[pair_starts + 1]
            pair_keys.append(
                np.minimum(rows_a, rows_b) * len(hash_matrix)
                + np.maximum(rows_a, rows_b)
            )
    return np.divmod(np.unique(np.concatenate(pair_keys)), len(hash_matrix))


def _count_leading_true(mask: np.ndarray) -> np.ndarray:
    """Count the consecutive true values at the start of each row."""
    return np.logical_and.accumulate(mask, axis=1).sum(axis=1)


def _remove_repeated_words(documents: pa.RecordBatch) -> pa.RecordBatch:
    texts = arrays.flatten(documents["text"])
    words = arrays.split_words(texts)
    removal_mask, spans = anchors.compute_removal_mask(documents, words.bounds)
    kept_indices = np.flatnonzero(~removal_mask)
    kept_bounds = np.searchsorted(kept_indices, words.bounds)
    # Every word except a document's last keeps its trailing whitespace byte, normalized to a space.
    needs_space = np.ones(len(kept_indices) + 1, bool)
    needs_space[kept_bounds] = False
    starts = words.starts[kept_indices]
    ends = words.ends[kept_indices] + needs_space[1:]
    data = texts.data[arrays.spans_to_mask(starts, ends, len(texts.data))]
    output_offsets = arrays.lengths_to_bounds(ends - starts)
    data[output_offsets[needs_space] - 1] = ord(" ")
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(words.bounds - kept_bounds),
            "spans": spans,
            "text": arrays.to_arrow_array(
                arrays.PackedTexts(data, output_offsets[kept_bounds]), pa.string()
            ),
        }
    )
