"""Packs documents into training sequences by powers of two.

A document's tokens are cut into pieces whose lengths are the binary digits
of its length: as many of `max_length` as fit, then ever shorter powers of
two. Each piece is a sequence of its own, and sequences of equal length form
a bucket from which batches are drawn. So no sequence crosses documents,
nothing is padded and no token is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chipguard.llm.encoding import WordEncoder, with_end
from chipguard.llm.texts import id_and_text, id_type, slices


def binary_pieces(lengths: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, length) of every piece, longest first in each document."""
    powers = 1 << np.arange(max_length.bit_length() - 1, -1, -1, dtype=np.int64)
    counts = (lengths[:, None] & powers[None, :]) > 0
    counts = counts.astype(np.int64)
    counts[:, 0] = lengths // max_length
    document = np.repeat(np.arange(len(lengths)), counts.sum(1))
    length = np.repeat(np.tile(powers, len(lengths)), counts.ravel())
    before = np.cumsum(length) - length
    return document, before - (np.cumsum(lengths) - lengths)[document], length


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, max_length: int = 2048) -> DataFrame:
    """One row per sequence: doc_id, start, length, doc_tokens, ids, sequence_id, offset.

    `ids` holds the tokens as little-endian unsigned 32-bit integers, `start` the
    document's tokens before them, and `length`, a power of two, names the bucket.
    `offset` is 0, as each sequence holds one piece. `max_length` must be a power of two.

    A null or empty text gives one sequence with the end token. Repeated rows are
    packed once each, an empty table gives no rows, and other columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for doc_ids, texts in slices(batches):
            ids, bounds = with_end(*encoder.encode(texts), end_id)
            document, start, length = binary_pieces(np.diff(bounds), max_length)
            # Pieces follow each other without gaps, so their ends are the offsets of one shared buffer.
            ends = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
            tokens = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(document)), pa.array(start), pa.array(length),
                 pa.array(np.diff(bounds)[document]), tokens],
                names=["doc_id", "start", "length", "doc_tokens", "ids"])

    pieces = id_and_text(docs).mapInArrow(
        packed, f"doc_id {id_type(docs)}, start long, length long, doc_tokens long, ids binary")
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Writes sequences as Parquet with one folder per length, so that a loader reads equal lengths together."""
    sequences.write.partitionBy("length").option("compression", "zstd").parquet(path)
