"""Extract two separate feature views of a document for classifiers: content and metadata."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradekeel.llm import arrays
from tradekeel.llm.corpus import build_keyed_texts, text_or_empty

VIEWS = ("content", "metadata")

WORD_BUCKETS = 128
SOURCE_BUCKETS = 64
LANGUAGE_BUCKETS = 16
MAX_WORD_LENGTH = 16
REPEAT_NGRAM_SIZES = (1, 2, 5, 10)

# Each ASCII punctuation mark has its own class. Unlisted bytes fall into class 0.
_BYTE_CLASSES = (
    range(ord("a"), ord("z") + 1),
    range(ord("A"), ord("Z") + 1),
    range(ord("0"), ord("9") + 1),
    range(0x80, 0x100),
    b" \t\n\r",
    *([byte] for byte in range(0x21, 0x7F) if not chr(byte).isalnum()),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], float
)


def featurize_documents(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``row_key`` and a packed vector per view in ``VIEWS``."""

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches):
            keys = {key: chunk[key] for key in ("doc_id", "row_key")}
            yield pa.record_batch(keys | featurize_batch(chunk))

    schema = "doc_id bigint, row_key binary, content binary, metadata binary"
    return build_keyed_texts(documents, *metadata_columns()).mapInArrow(
        featurize_partition, schema
    )


def metadata_columns() -> list[Column]:
    """Return the non-null columns that ``featurize_batch`` requires in addition to the text."""
    return [
        F.hash("source").alias("source"),
        F.hash("lang").alias("lang"),
        F.coalesce("n_chars", F.length(text_or_empty())).alias("n_chars"),
    ]


def featurize_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return the packed feature vectors for a batch, keyed by view."""
    texts = arrays.flatten(batch["text"])
    words = arrays.split_words(texts)
    byte_counts = _histograms(texts.data, texts.bounds, 256)
    return {
        "content": _pack_features(_extract_content_features(words, byte_counts)),
        "metadata": _pack_features(
            _metadata(batch, words, byte_counts[:, ord("\n")] + 1)
        ),
    }


def unpack_features(vectors: pa.Array) -> np.ndarray:
    """Unpack a view's column into a feature matrix. The column must not be empty."""
    return arrays.flatten(vectors).data.reshape(len(vectors), -1) / 255


def _pack_features(features: list[np.ndarray]) -> pa.Array:
    """Quantize features in [0, 1] to one byte each and pack them into binary vectors."""
    matrix = np.rint(255 * np.column_stack(features)).astype(np.uint8)
    bounds = np.arange(0, matrix.size + 1, matrix.shape[1])
    return arrays.to_arrow_array(
        arrays.PackedTexts(matrix.ravel(), bounds), pa.binary()
    )


def _extract_content_features(
    words: arrays.Words, byte_counts: np.ndarray
) -> list[np.ndarray]:
    """Extract byte class, hashed vocabulary, word length and n-gram repetition features."""
    lengths = np.minimum(words.ends - words.starts, MAX_WORD_LENGTH) - 1
    buckets = (words.hashes % WORD_BUCKETS).view(np.int64)
    unclassified_counts = byte_counts @ (
        1 - _BYTE_CLASS_MATRIX.sum(axis=1, keepdims=True)
    )
    return [
        _sqrt_frequencies(
            np.hstack((unclassified_counts, byte_counts @ _BYTE_CLASS_MATRIX))
        ),
        _sqrt_frequencies(_histograms(buckets, words.bounds, WORD_BUCKETS)) / 4,
        _sqrt_frequencies(_histograms(lengths, words.bounds, MAX_WORD_LENGTH)) / 4,
        *(
            _repeated_ngram_fraction(words, ngram_size)
            for ngram_size in REPEAT_NGRAM_SIZES
        ),
    ]


def _metadata(
    batch: pa.RecordBatch, words: arrays.Words, line_counts: np.ndarray
) -> list[np.ndarray]:
    """Extract features from the source, language, and character, word and line counts."""
    char_counts = np.maximum(batch["n_chars"].to_numpy(), 1)
    word_counts = np.maximum(np.diff(words.bounds), 1)
    # Smooth with a few average-length words so one long word doesn't skew a very short document.
    chars_per_word = (char_counts + 30) / (word_counts + 5)
    return [
        np.eye(SOURCE_BUCKETS)[batch["source"].to_numpy() % SOURCE_BUCKETS] / 4,
        np.eye(LANGUAGE_BUCKETS)[batch["lang"].to_numpy() % LANGUAGE_BUCKETS] / 4,
        _soft_bins(np.log2(char_counts) / 2, 10),
        _soft_bins(np.log2(word_counts / line_counts), 12),
        _soft_bins(6 * np.log2(chars_per_word) - 8, 16),
    ]


def _histograms(values: np.ndarray, bounds: np.ndarray, num_bins: int) -> np.ndarray:
    """Return one histogram row per text, counting each value in ``[0, num_bins)``."""
    num_cells = (len(bounds) - 1) * num_bins
    row_offsets = np.repeat(np.arange(0, num_cells, num_bins), np.diff(bounds))
    return np.bincount(row_offsets + values, minlength=num_cells).reshape(-1, num_bins)


def _sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _soft_bins(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Split each value between its two nearest integer bins by linear interpolation."""
    return np.maximum(
        1 - np.abs(np.clip(values, 0, num_bins - 1)[:, None] - np.arange(num_bins)), 0
    )


def _repeated_ngram_fraction(words: arrays.Words, ngram_size: int) -> np.ndarray:
    """Return the fraction of each text's word n-grams that duplicate an earlier one."""
    ngram_counts = np.maximum(np.diff(words.bounds) - ngram_size + 1, 0)
    ngram_hashes = arrays.hash_grams(words.hashes, ngram_size)[
        arrays.concat_ranges(words.bounds[:-1], ngram_counts)
    ]
    text_indices = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
    is_first = arrays.is_run_start(
        np.sort(text_indices << 44 | (ngram_hashes >> 20).view(np.int64))
    )
    # Smooth the denominator so one chance repeat doesn't inflate the fraction for a very short text.
    return np.bincount(text_indices[~is_first], minlength=len(ngram_counts)) / (
        ngram_counts + 5
    )
