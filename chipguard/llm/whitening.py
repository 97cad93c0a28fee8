"""Whitening of embeddings: uncorrelated components of variance one.

The covariance matrix is never formed. Its leading eigenvectors come from
products with it, and each product is one distributed pass over the centred
vectors. Repeated vectors count once, so copies don't bend the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chipguard.llm.eigen import leading_eigenpairs
from chipguard.llm.texts import checkpointed
from chipguard.llm.vectors import blocks, summed


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n; whole numbers are subtracted first, so that no digits are lost."""
    return (x - sums // n).astype(float) - (sums % n) / n


@dataclass
class Whitening:
    """`n` distinct vectors with per-dimension `sums`; falling `variances`, and their unit directions as columns."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    #: The variance of all dimensions together.
    total: float
    #: The largest absolute entry of the whitened vectors' covariance less the identity.
    identity_error: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.project(centred(x, self.n, self.sums))

    def project(self, c: np.ndarray) -> np.ndarray:
        return c @ (self.directions / np.sqrt(self.variances))


def learn_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Learns from each distinct vector `x` of whole numbers once; all have the same length.

    Directions without variance (constant entries, or fewer vectors than components) are left out.
    """
    fit = checkpointed(vectors.select("x").distinct())
    n, size = fit.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not size:
        return Whitening(n, np.zeros(size, np.int64), np.zeros(0), np.zeros((size, 0)), 0.0, 0.0)
    sums = summed(fit, lambda x: x.sum(0), (size,), "long")

    def covariance_times(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x, n, sums)
            return c.T @ (c @ directions)

        return summed(fit, part, directions.shape) / n

    total = float(summed(fit, lambda x: np.square(centred(x, n, sums)).sum(), (1,))[0]) / n
    variances, directions = leading_eigenpairs(covariance_times, size, components) if total else (np.zeros(0), np.zeros((size, 0)))
    used = variances > total * 1e-13
    found = Whitening(n, sums, variances[used], directions[:, used], total, 0.0)
    k = int(used.sum())
    if k:
        spread = summed(fit, lambda x: (w := found(x)).T @ w, (k, k)) / n
        found.identity_error = float(np.abs(spread - np.eye(k)).max())
    return found


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation and whitened (one entry per component) of every row of `vectors`.

    `deviation` is the exact sum over dimensions of (n * x - sums) ** 2, or null where a long
    can't hold it. Repeated rows are kept, and an empty table gives no rows.
    """
    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in blocks(batches):
            # Whole numbers wrap around, so a sum that fits is right whatever its parts were.
            exact = np.square(x * model.n - model.sums).sum(1)
            c = centred(x, model.n, model.sums)
            about, w = np.square(c * model.n).sum(1), model.project(c)
            ends = pa.array(np.arange(len(w) + 1) * w.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), pa.array(exact, mask=about > 9.2e18), pa.ListArray.from_arrays(ends, pa.array(w.ravel()))],
                names=["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(whitened, f"vec_id {kind}, deviation long, whitened array<double>")
