"""Near-duplicate documents by SimHash and multi-index hashing.

Every document gets a 64-bit fingerprint of its word shingles. Two link when
few bits differ. To find links without comparing all pairs, fingerprints are
cut into segments. If two differ in at most `max_bits` bits, then in some
segment they differ in no more than an equal share of them. So each
fingerprint enumerates the small Hamming ball around each of its segments,
fetches the fingerprints filed under those values, and checks all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from chipguard.llm.components import components
from chipguard.llm.texts import checkpointed, id_and_text, id_type, slices


def fingerprint(text: str, shingle: int) -> int:
    """Majority bits of the XXH64 values (seed 42) of all shingles, as a signed number; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width, digest = min(shingle, len(words)), xxhash.xxh64_intdigest
    starts = np.append(0, ends[:-1])[:len(words) - width + 1].tolist()
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[width - 1:] - 1).tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 100_000):
        ones += np.unpackbits(hashes[i:i + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and 64-bit fingerprint of every whole text. Only A-Z are lower-cased; words end at ASCII white space."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([fingerprint(t, shingle) for t in texts], pa.int64())], names=["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(made, f"doc_id {id_type(docs)}, fingerprint long")


def segment_balls(max_bits: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """(shift, mask, differences to enumerate) of each segment.

    With r = max_bits // segments, the first max_bits % segments + 1 segments need radius
    r and the others r - 1: otherwise all segments together would exceed `max_bits`.
    """
    bounds = [64 * i // segments for i in range(segments + 1)]
    out = []
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        radius = max_bits // segments - (i > max_bits % segments)
        if radius >= 0:
            out.append((low, (1 << (high - low)) - 1,
                        [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(high - low), k)]))
    return out


def links(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values in `fingerprint` that differ in 1 to `max_bits` bits.

    More segments mean fewer enumerated values but more candidates per value.
    """
    balls = segment_balls(max_bits, segments)
    value = [F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(mask)) for low, mask, _ in balls]

    def keys(differences: list[list[int]]) -> Column:
        return F.array(*[F.struct(F.lit(i).alias("segment"), v.bitwiseXOR(F.lit(d).cast("long")).alias("value"))
                         for i, v in enumerate(value) for d in differences[i]])

    filed, near = keys([[0]] * len(value)), keys([ball for _, _, ball in balls])
    index = prints.select(F.col("fingerprint").alias("b"), F.explode(filed).alias("at"))
    wanted = prints.select(F.col("fingerprint").alias("a"), F.explode(near).alias("at"))
    return (wanted.select("a", "at.segment", "at.value").join(index.select("b", "at.segment", "at.value"), ["segment", "value"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    `component_id` is the least doc_id that links lead to, the document's own
    included. Copies share a fingerprint and count as one while links are sought.
    Null, empty and blank texts have fingerprint 0 and link like any other.
    Repeated rows each keep their row; `doc_id` must not be null. An empty table
    gives no rows, and other columns are ignored.
    """
    prints = checkpointed(fingerprints(docs, shingle))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    first = distinct.select(F.col("fingerprint"), F.col("first"))
    pairs = (links(distinct, max_bits, segments)
             .join(first.toDF("a", "first_a"), "a").join(first.toDF("b", "first_b"), "b")
             .select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    named = first.join(components(pairs), F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
