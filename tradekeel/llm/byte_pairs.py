"""Byte-level BPE encoding and decoding, using tiktoken with ranks from a local file."""

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradekeel.llm import arrays
from tradekeel.llm.corpus import text_or_empty
from tradekeel.operators.sizing import repartition_small_input

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern for RANK_FILE. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARS = 1 << 15

# Positions where a SPLIT_PATTERN match ends regardless of context: before whitespace, and
# between a letter or digit and a punctuation mark.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\n\r])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，])"
)


@dataclass(frozen=True)
class Tokenizer:
    """A broadcast BPE vocabulary. ``version`` combines the rank file's name and content hash."""

    version: str
    encoding: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, rank_file: str | None = None) -> "Tokenizer":
        """Load and broadcast a rank file, by default ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        content = path.read_bytes()
        entries = (line.rpartition(b" ") for line in content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        encoding = tiktoken.Encoding(
            version, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return cls(version, spark.sparkContext.broadcast(encoding))

    def encode(self, text: Column) -> Column:
        """Encode text as token ids, without special tokens. Null text yields an empty array."""
        encoding_bc = self.encoding

        @F.arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return _encode_batch(encoding_bc.value, texts.fill_null(""))

        return encode_texts(text)

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to raw bytes, which may end in an incomplete UTF-8 character."""
        encoding_bc = self.encoding

        @F.arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return arrays.to_arrow_array(
                _pack_buffers(_decode_batch(encoding_bc.value, id_lists)), pa.binary()
            )

        return decode_ids(token_ids)


def encode_documents(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each document, including duplicates.

    Null or empty text has no tokens. Very long text is encoded in segments, which does not change
    the token ids. Null document ids are preserved, and empty input produces empty output.
    """
    texts = repartition_small_input(documents.select("doc_id", "text"))
    encoded = texts.select(
        "doc_id", tokenizer.encode(text_or_empty()).alias("token_ids")
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def round_trip(
    documents: DataFrame, tokenizer: Tokenizer, keep_ids: bool = True
) -> DataFrame:
    """Like ``encode_documents``, but also decode the ids and add checksums for verification.

    ``ids_sha256`` hashes the comma-separated decimal ids, and ``decoded_sha256`` the decoded bytes.
    Both steps run in the same worker, one chunk at a time, so the decoded text is never
    transferred. The token ids are only returned if ``keep_ids`` is set.
    """
    encoding_bc = tokenizer.encoding
    column_types = {"doc_id": "bigint", "token_ids": "array<int>", "n_tokens": "bigint"}
    column_types |= {"ids_sha256": "string", "decoded_sha256": "string"}
    if not keep_ids:
        del column_types["token_ids"]

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches):
            token_ids = _encode_batch(encoding_bc.value, chunk["text"])
            ids_csv = pc.binary_join(token_ids.cast(pa.list_(pa.string())), ",")
            columns = {
                "doc_id": chunk["doc_id"],
                "token_ids": token_ids,
                "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                "ids_sha256": _sha256_digests(_iter_texts(ids_csv)),
                "decoded_sha256": _sha256_digests(
                    _decode_batch(encoding_bc.value, token_ids)
                ),
            }
            yield pa.record_batch({name: columns[name] for name in column_types})

    texts = repartition_small_input(
        documents.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )
    return texts.mapInArrow(
        encode_and_decode, ", ".join(map(" ".join, column_types.items()))
    )


def encode_text(
    encoding: tiktoken.Encoding, text: str, segment_chars: int = SEGMENT_CHARS
) -> np.ndarray:
    token_ids = []
    for segment in _split_segments(text, segment_chars):
        if len(segment) <= 2 * segment_chars:
            token_ids.append(np.array(encoding.encode_ordinary(segment), np.int32))
        else:
            # tiktoken's regex engine overflows its stack on very long runs of whitespace.
            pieces = (match[0] for match in regex.finditer(SPLIT_PATTERN, segment))
            tokens = (
                token
                for piece in pieces
                for token in encoding._encode_single_piece(piece)
            )
            token_ids.append(np.fromiter(tokens, np.int32))
    return np.concatenate(token_ids)


def _encode_batch(encoding: tiktoken.Encoding, texts: pa.Array) -> pa.ListArray:
    decoded = (str(text, "utf-8", "replace") for text in _iter_texts(texts))
    packed = _pack_buffers(encode_text(encoding, text).tobytes() for text in decoded)
    offsets = (packed.bounds // 4).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, packed.data.view(np.int32))


def _decode_batch(
    encoding: tiktoken.Encoding, id_lists: pa.ListArray
) -> Iterator[bytes]:
    flat_ids = id_lists.flatten().to_numpy()
    bounds = arrays.lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
    return (
        encoding.decode_bytes(flat_ids[start:end].tolist())
        for start, end in zip(bounds, bounds[1:])
    )


def _iter_texts(texts: pa.Array) -> Iterator[np.ndarray]:
    data, bounds = arrays.flatten(texts)
    return (data[start:end] for start, end in zip(bounds, bounds[1:]))


def _sha256_digests(contents: Iterator[bytes | np.ndarray]) -> list[str]:
    return [hashlib.sha256(content).hexdigest() for content in contents]


def _pack_buffers(buffers: Iterator[bytes]) -> arrays.PackedTexts:
    """Append a batch's results to a single buffer to avoid holding two copies in memory."""
    data, bounds = bytearray(), [0]
    for buffer in buffers:
        data += buffer
        bounds.append(len(data))
    return arrays.PackedTexts(np.frombuffer(data, np.uint8), np.array(bounds))


def _split_segments(text: str, segment_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``segment_chars`` characters."""
    start = 0
    while len(text) > start + segment_chars and (
        boundary := _SAFE_BOUNDARY.search(text, start + segment_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
