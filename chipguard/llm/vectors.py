"""Steps that operators on tables of vectors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Rows that a Python worker expands at a time.
BLOCK_ROWS = 4096
#: Greatest size of a scaled entry; larger ones count as this.
LARGEST = float(1 << 27)


def whole_vectors(rows: DataFrame, scale: int = 64, offset: int = 0, dimensions: int | None = None) -> DataFrame:
    """(vec_id, x): the vectors of `embedding` in whole numbers, floor(scale * entry) + offset.

    Vectors that are null or hold null, NaN or infinite entries are left out, and so are those of
    another length than `dimensions`, or than most vectors if it isn't given. Repeated rows are kept.
    """
    entries = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))  # false for NaN, which is the greatest value
    kept = rows.where(F.col("embedding").isNotNull() & finite)
    if dimensions is None:
        most = kept.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
        dimensions = most["length"] if most else 0

    def whole(c):
        return F.floor(F.greatest(F.least(c * scale, F.lit(LARGEST)), F.lit(-LARGEST))) + offset

    return kept.where(F.size("embedding") == dimensions).select("vec_id", F.transform(entries, whole).alias("x"))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Some rows at a time, and their vectors `x` as a matrix of whole numbers."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """The sum over all rows of `part`, which turns a matrix of some rows' `x` into an array of `shape`.

    Every task adds up its own rows, and Spark adds the tasks' sums cell by cell; only one array
    reaches the driver. `kind` is double or long.
    """
    size = int(np.prod(shape))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.float64 if kind == "double" else np.int64)
        for _, x in blocks(batches):
            total += part(x).ravel()
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "value"])

    found = vectors.select("x").mapInArrow(added, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size, np.float64 if kind == "double" else np.int64)
    out[found["cell"].to_numpy()] = found["value"].to_numpy()
    return out.reshape(shape)
