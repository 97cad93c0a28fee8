"""Steps that several text operators share.

Python workers import this package, so it must be installed on the executors
or lie on their PYTHONPATH.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Characters of text that a Python worker holds expanded at a time.
SLICE_CHARS = 4_000_000


def id_and_text(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` alone; a null text counts as empty. Other columns play no part."""
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """(ids, texts) of some rows at a time, of about SLICE_CHARS characters; one longer text stands alone."""
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
        first, held = 0, 0
        for i, text in enumerate(texts):
            if held and held + len(text) > SLICE_CHARS:
                yield ids.slice(first, i - first), texts[first:i]
                first, held = i, 0
            held += len(text) + 100
        if first < len(texts):
            yield ids.slice(first), texts[first:]


def id_bucket(modulus: int) -> Column:
    """crc32 of the id's text, modulo `modulus`: the fold that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def sampled(size: int, total: int) -> Column:
    """True for about `size` of `total` rows, chosen by a hash of `doc_id`; for all if there are fewer."""
    return F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1_000_000)) < min(1_000_000, -(-1_000_000 * size // max(1, total)))


def stratified(df: DataFrame, key: str, size: int) -> DataFrame:
    """About `size` rows of each value of `key`, chosen by a hash of `doc_id` (all rows of a rarer value).

    The number of distinct values of `key` must be small: their counts come to the driver.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count().collect()
    chosen = F.lit(False)
    for value, n in counts:
        chosen = chosen | ((F.col(key) == F.lit(value)) & sampled(size, n))
    return df.where(chosen)


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared folder that `spark.checkpoint.dir` names."""
    spark: SparkSession = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="chipguard-"))
    return df.checkpoint()
