"""Documents whose word shingles overlap almost wholly, by an exact join on Jaccard similarity.

All shingles stand in one global order, from rare to frequent. Two similar sets
must share one of their first (rarest) shingles, so only documents that meet
there are compared. To compare them, the global order is cut into fragments:
the overlap of a pair is counted in each fragment by itself, and the counts are
summed per pair. So no task needs more than a fragment of a document.

Documents that are linked already need no further link. Each document is first
compared with one other that shares a rare shingle with it. Only pairs that
these links leave apart are compared after that, and none is left out. They first
pass a test on 256 bits, each telling whether a set holds an odd number of the
shingles that fall on it: two sets differ in at least as many shingles as bits.
Then they pass a sharper test of the same kind, on how many shingles fall on each
of 128 places, which also tells long texts apart.

Shingles and sets go by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from chipguard.llm.components import components
from chipguard.llm.encoding import WordIndex
from chipguard.llm.texts import checkpointed, id_and_text, id_type, slices
from chipguard.workspace import new_workspace

#: Odd factors that tell a shingle's words apart by their place.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
#: Shingles are counted in so many cells, by the first bits of their hash.
CELL_BITS = 18
PARITY = [f"odd_{i}" for i in range(4)]
#: Ids of documents to read again are marked by a hash below this number.
MARKS = 1 << 20


class Shingler:
    """Hashes of the distinct shingles of `width` words; a shorter text is one shingle. Keeps at most `max_words` word hashes."""

    def __init__(self, width: int, max_words: int = 1_000_000):
        self.width, self.max_words = width, max_words
        self._forget()

    def _forget(self) -> None:
        self.words = WordIndex()
        self.words[None] = 0  # stands behind texts of fewer words than a shingle
        self.hashes = np.ones(1, np.uint64)

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        """The sorted hashes of each text. Only A-Z are lower-cased; words end at ASCII white space."""
        if len(self.words) > self.max_words:
            self._forget()
        codes, ends, look = [], [0], self.words.__getitem__
        for text in texts:
            words = text.encode().lower().split()
            codes.extend(map(look, words))
            codes.extend([0] * (self.width - len(words) if words else 0))
            ends.append(len(codes))
        self.hashes = np.append(self.hashes, np.array([xxhash.xxh64_intdigest(w) for w in self.words.new], np.uint64))
        self.words.new = []
        hashed = self.hashes[np.array(codes, np.int64)]
        count = max(0, len(hashed) - self.width + 1)
        rows = sum((hashed[i:i + count] * FACTORS[i] for i in range(self.width)), np.zeros(count, np.uint64))
        return [np.unique(rows[a:b - self.width + 1]) if b > a else rows[:0] for a, b in zip(ends, ends[1:])]


def _ragged(parts: list[np.ndarray]) -> pa.Array:
    ends = np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int64)))


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """256 bits for each set, as four numbers: whether an odd number of its hashes ends in each byte."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    last = (np.concatenate(sets) & np.uint64(255)).astype(np.int64)
    odd = np.bincount(owner * 256 + last, minlength=256 * len(sets)).reshape(-1, 256) & 1
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)


def profiles(sets: list[np.ndarray]) -> pa.Array:
    """How many hashes of each set end in each value of 7 bits."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    last = (np.concatenate(sets) & np.uint64(127)).astype(np.int64)
    counts = np.minimum(np.bincount(owner * 128 + last, minlength=128 * len(sets)), np.iinfo(np.int16).max)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * 128, pa.int32()), pa.array(counts.astype(np.int16)))


def cell_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _nodes(sets: list[np.ndarray]) -> pa.Array:
    """One number for each distinct set; null for an empty one."""
    nodes = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
    return pa.array(nodes, mask=np.array([len(s) == 0 for s in sets], bool))


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """Two kinds of rows, so that every text is read once.

    Every document has doc_id, n_shingles, node (the same for equal sets, null for empty ones), parity
    bits and profile. The other rows have a cell and how many shingles of a task's documents fall on it.
    """
    names = ["doc_id", "n_shingles", "node", *PARITY, "cell", "n", "profile"]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, total, kind = Shingler(width), np.zeros(1 << CELL_BITS, np.int64), None
        for doc_ids, texts in slices(batches):
            sets, kind = shingler.sets(texts), doc_ids.type
            total += np.bincount(cell_of(np.concatenate(sets)), minlength=len(total))
            none = pa.nulls(len(texts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array([len(s) for s in sets], pa.int64()), _nodes(sets), *map(pa.array, parities(sets).T), none, none,
                 profiles(sets)], names=names)
        if kind is not None:
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(cells), kind), *[pa.nulls(len(cells), pa.int64())] * 6, pa.array(cells), pa.array(total[cells]),
                 pa.nulls(len(cells), pa.list_(pa.int16()))], names=names)

    return id_and_text(docs).mapInArrow(described, f"doc_id {id_type(docs)}, " + ", ".join(f"{c} long" for c in names[1:-1])
                                        + ", profile array<smallint>")


def frequencies_of(described: DataFrame) -> np.ndarray:
    """How many sets hold a shingle of each cell, over all documents. The array's size is fixed, whatever the corpus."""
    found = described.where("cell is not null").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << CELL_BITS, np.int64)
    total[found["cell"].to_numpy()] = found["n"].to_numpy()
    return total


def rarest(docs: DataFrame, frequencies: np.ndarray, width: int, percent: int) -> DataFrame:
    """(key, node, at): the first shingles of each set in the global order; `at` is their place from 0.

    Two sets of at least `percent` similarity share one of them. Sets too small to be similar to another one have none.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for _, texts in slices(batches):
            sets = [s for s in shingler.sets(texts) if len(s) * (100 - percent) >= percent]
            if not sets:
                continue
            firsts = [s[np.lexsort((s, frequencies[cell_of(s)]))[:len(s) - -(-percent * len(s) // 100) + 1]] for s in sets]
            sizes = np.array([len(f) for f in firsts])
            at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(firsts).view(np.int64)), _nodes(sets).take(pa.array(np.repeat(np.arange(len(sets)), sizes))),
                 pa.array(at.astype(np.int32))], names=["key", "node", "at"])

    return id_and_text(docs).mapInArrow(listed, "key long, node long, at int")


def segments_of(docs: DataFrame, wanted: DataFrame, frequencies: np.ndarray, width: int, fragments: int) -> DataFrame:
    """(node, n, fragment, segment): sets of documents, cut by fragments of the global order.

    Fragments hold about equally many shingles of the corpus. All documents with a `doc_id` in
    `wanted` are there, and maybe some more.
    """
    order = np.argsort(frequencies, kind="stable")
    fragment_of = np.zeros(len(frequencies), np.int64)
    done = np.cumsum(frequencies[order])
    fragment_of[order] = np.minimum(done * fragments // max(1, done[-1]), fragments - 1)
    # Most documents can be passed over by a hash of their id, without moving their texts.
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).cast("int").alias("mark")
    marked = np.zeros(MARKS, bool)
    marked[wanted.select(mark).distinct().toArrow()["mark"].to_numpy()] = True

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for _, texts in slices(b.filter(pa.array(marked[b.column("mark").to_numpy()])) for b in batches):
            sets = shingler.sets(texts)
            every = np.concatenate(sets)
            place = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * fragments + fragment_of[cell_of(every)]
            by_place = np.argsort(place, kind="stable")
            used, first = np.unique(place[by_place], return_index=True)
            if len(used):
                owner = pa.array(used // fragments)
                yield pa.RecordBatch.from_arrays(
                    [_nodes(sets).take(owner), pa.array([len(s) for s in sets], pa.int64()).take(owner), pa.array(used % fragments),
                     _ragged(np.split(every[by_place], first[1:]))], names=["node", "n", "fragment", "segment"])

    return id_and_text(docs).select("doc_id", "text", mark).mapInArrow(cut, "node long, n long, fragment long, segment array<bigint>")


def _close(n_a: Column, n_b: Column, most: Column, percent: int) -> Column:
    """Whether `most` common shingles, twice, suffice for sets of these sizes."""
    return most * (100 + percent) >= 2 * percent * (n_a + n_b)


def _agreeing(percent: int) -> Column:
    """A test on sizes and parity bits that all similar pairs pass: sets differ in at least as many shingles as bits."""
    differ = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in PARITY), F.lit(0))
    n_a, n_b = F.col("n_shingles_a"), F.col("n_shingles_b")
    return _close(n_a, n_b, F.least(2 * F.least(n_a, n_b), n_a + n_b - differ), percent)


def similar(pairs: DataFrame, segments_a: DataFrame, segments_b: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct `pairs` (a, b) of nodes whose sets are at least `percent` similar.

    Their overlaps are counted fragment by fragment and summed per pair. Copies of a segment count once.
    """
    one = segments_a.toDF("a", "n_a", "fragment", "segment_a")
    other = segments_b.toDF("b", "n_b", "fragment", "segment_b")
    partial = (pairs.join(other, "b").join(one, ["a", "fragment"])
               .select("a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("segment_a", "segment_b")).alias("shared"))
               .groupBy("a", "b", "n_a", "n_b", "fragment").agg(F.max("shared").alias("shared")))
    counted = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return counted.where(_close(F.col("n_a"), F.col("n_b"), 2 * F.col("shared"), percent)).select("a", "b")


def similar_groups(docs: DataFrame, width: int = 3, percent: int = 90, fragments: int = 8) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents link when the Jaccard similarity of their sets of `width`-word shingles is at least
    `percent` in a hundred, and `component_id` is the least doc_id that links lead to, the document's own
    included. A text of fewer words is one shingle. Null, empty and blank texts have no
    shingles and link with nothing.

    Copies count as one set while links are sought. Repeated rows are kept, rows that share a
    doc_id share their links, an empty table gives no rows, and other columns are ignored.
    """
    spark, path = docs.sparkSession, new_workspace(docs.sparkSession, "similar-groups")
    describe_sets(docs, width).write.parquet(f"{path}/sets")
    described = spark.read.parquet(f"{path}/sets")
    frequencies, sets = frequencies_of(described), described.where("cell is null")
    rarest(docs, frequencies, width, percent).write.parquet(f"{path}/rarest")
    rare = spark.read.parquet(f"{path}/rarest")
    shared = checkpointed(rare.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last").select("key", "hub"))
    met = checkpointed(rare.join(shared, "key").distinct())
    first = checkpointed(sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first")))
    sizes = sets.select("node", "n_shingles", *PARITY).where("node is not null").distinct()

    def sided(df: DataFrame, side: str) -> DataFrame:
        return df.select([F.col(c).alias(f"{c}_{side}") for c in df.columns])

    places = sets.select("node", "n_shingles", "profile").where("node is not null").dropDuplicates(["node"])

    def probable(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that differ in no more shingles than similar ones may, by their counts at each place."""
        apart = F.aggregate(F.zip_with("profile_a", "profile_b", lambda x, y: F.abs(x.cast("int") - y)), F.lit(0), lambda x, y: x + y)
        n_a, n_b = F.col("n_shingles_a"), F.col("n_shingles_b")
        return (pairs.join(sided(places, "a"), F.col("a") == F.col("node_a")).join(sided(places, "b"), F.col("b") == F.col("node_b"))
                .where(_close(n_a, n_b, n_a + n_b - apart, percent)).select("a", "b"))

    def linked(pairs: DataFrame) -> DataFrame:
        def segments(side: str) -> DataFrame:
            ids = first.join(pairs.select(F.col(side).alias("node")).distinct(), "node", "left_semi").select(F.col("first").alias("doc_id"))
            return segments_of(docs, ids, frequencies, width, fragments)

        return checkpointed(similar(pairs, segments("a"), segments("b"), percent))

    stars = met.where("node != hub").select("node", "hub").distinct()
    agreeing = (stars.join(sided(sizes, "a"), F.col("hub") == F.col("node_a")).join(sided(sizes, "b"), F.col("node") == F.col("node_b"))
                .where(_agreeing(percent)).select(F.col("hub").alias("a"), F.col("node").alias("b")))
    links = linked(checkpointed(probable(agreeing).groupBy("b").agg(F.min("a").alias("a"))))

    grouped = met.join(components(links), "node", "left").select("key", "node", "at", F.coalesce("component", "node").alias("group"))
    apart = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("key")
    rest = checkpointed(grouped.join(apart, "key", "left_semi").join(sizes, "node"))
    # Common are at most the shingles before the one that meets, itself, and those after it.
    n_a, n_b, at_a, at_b = map(F.col, ("n_shingles_a", "n_shingles_b", "at_a", "at_b"))
    reach = _close(n_a, n_b, 2 * (F.least(at_a, at_b) + F.least(n_a - at_a, n_b - at_b)), percent)
    crossing = sided(rest, "a").join(sided(rest, "b"), (F.col("key_a") == F.col("key_b")) & (
        F.col("node_a") < F.col("node_b")) & (F.col("group_a") != F.col("group_b")) & reach & _agreeing(percent))
    more = linked(checkpointed(probable(crossing.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())))

    ends = links.union(more).join(first.toDF("a", "first_a"), "a").join(first.toDF("b", "first_b"), "b")
    found = components(ends.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    named = first.join(found.toDF("first", "component"), "first", "left").select("node", F.coalesce("component", "first").alias("component"))
    return sets.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
