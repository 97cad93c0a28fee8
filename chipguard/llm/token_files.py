"""Token-id files: one small zstandard frame per document under a shared dictionary.

Short documents compress badly alone, so a dictionary is trained on the
serialized ids of a bounded sample and used for every frame. A file is a
Parquet table of blocks; a block holds the frames of neighbouring documents
back to back, with an index of their offsets, and names its dictionary by
hash. One document can be read without decompressing its neighbours.

    <path>/dictionary   hash, content
    <path>/blocks       shard, start, dictionary, doc_ids, n_tokens, offsets, frames

Documents are in ascending `doc_id` order over shards and blocks. `start` is
the number of ids before the block in its shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from chipguard.llm.encoding import WordEncoder, with_end
from chipguard.llm.texts import id_and_text, sampled, slices

BLOCKS = ("shard int, start long, dictionary string, doc_ids array<long>, n_tokens array<long>, "
          "offsets array<long>, frames binary")


def train_dictionary(frames: list[bytes], size: int) -> bytes:
    """A zstandard dictionary for `frames`; their raw bytes where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, frames).as_bytes()
    except zstandard.ZstdError:
        return b"".join(frames)[-size:].ljust(8, b"\0")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, sample_docs: int = 1000,
                      sample_chars: int = 20_000, dictionary_bytes: int = 65_536, level: int = 3) -> None:
    """Encodes every whole text, appends `end_id` and writes the files under `path`.

    The dictionary is trained on about `sample_docs` documents of at most `sample_chars`
    characters. `doc_id` must be an integer; rows without one come first. A null or
    empty text holds the end id alone, repeated rows are kept, and an empty table
    gives files without documents.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    sample = rows.where(sampled(sample_docs, rows.count()) & (F.length("text") <= sample_chars)).orderBy("doc_id", "text").collect()
    encoder = WordEncoder(tokenizer)
    # Two bytes hold an id of any vocabulary up to 65,536 entries.
    kind = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 65_536 else "<u4"
    ids, bounds = with_end(*encoder.encode([r.text for r in sample]), end_id)
    content = train_dictionary([ids[a:b].astype(kind).tobytes() for a, b in zip(bounds, bounds[1:])], dictionary_bytes)
    name = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(name, bytearray(content), kind)], "hash string, content binary, kind string") \
        .coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = WordEncoder(tokenizer), 0
        compressor = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(content))
        for doc_ids, texts in slices(batches):
            ids, bounds = with_end(*encoder.encode(texts), end_id)
            ids = ids.astype(kind)
            frames = [compressor.compress(ids[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "start": start, "dictionary": name,
                "doc_ids": doc_ids.to_pylist(), "n_tokens": np.diff(bounds).tolist(),
                "offsets": np.cumsum([0, *map(len, frames)]).tolist(), "frames": b"".join(frames)}],
                schema=pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("dictionary", pa.string()),
                                  ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                                  ("offsets", pa.list_(pa.int64())), ("frames", pa.binary())]))
            start += int(bounds[-1])

    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, BLOCKS)
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes, str]:
    name, content, kind = spark.read.parquet(f"{path}/dictionary").first()
    return name, bytes(content), kind


def _opened(name: str, content: bytes, found: str) -> zstandard.ZstdDecompressor:
    if found != name:
        raise ValueError(f"the block was written with dictionary {found}, not {name}")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian unsigned 32-bit) of every document."""
    name, content, kind = _dictionary(spark, path)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per shard, so at most one per task that wrote the files.
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids"))
    before = shards.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                reader, at = _opened(name, content, block["dictionary"]), block["start"] + block["before"]
                ends, frames, n = block["offsets"], block["frames"], np.array(block["n_tokens"])
                ids = [np.frombuffer(reader.decompress(frames[a:b]), kind).astype("<u4").tobytes()
                       for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(at + np.cumsum(n) - n), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(before), "shard").mapInArrow(documents, "doc_id long, start long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The ids of one document, for each row it was written from; only its own frames are decompressed."""
    name, content, kind = _dictionary(spark, path)
    found = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks").where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
             .select("dictionary", "frames", F.posexplode("doc_ids").alias("at", "doc_id"), "offsets")
             .where(F.col("doc_id") == doc_id)
             .select("dictionary", F.expr("substring(frames, int(offsets[at]) + 1, int(offsets[at + 1] - offsets[at]))").alias("frame")))
    return [np.frombuffer(_opened(name, content, r.dictionary).decompress(bytes(r.frame)), kind).tolist() for r in found.collect()]
