"""Exact k-means clustering that finds the nearest centroid by the threshold algorithm.

Each dimension lists the centroids by their entry there. From a vector's own
value the lists are walked outward in step, and every centroid met for the
first time gets its full distance. One that no list has reached yet is at
least as far away as the frontiers of all lists together, so the walk ends when
that sum exceeds the best distance. All numbers are whole, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chipguard.llm.texts import checkpointed
from chipguard.llm.vectors import blocks, summed

FAR = np.iinfo(np.int64).max


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's nearest centroid (the smallest of equals) and the squared distance to it."""
    k, dimensions = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    edge = np.full((1, dimensions), FAR)
    lists = np.vstack([edge, np.take_along_axis(centroids, order, 0), edge])  # an edge on both sides ends a list
    column = np.arange(dimensions)
    best, cluster = np.full(len(x), FAR), np.full(len(x), k)
    met = np.zeros((len(x), k), bool)
    right = 1 + np.stack([np.searchsorted(lists[1:-1, j], x[:, j]) for j in column], 1)
    left = right - 1
    open_rows = np.arange(len(x))
    for _ in range(k):
        own = x[open_rows]
        below, above = left[open_rows], right[open_rows]
        down = np.where(below > 0, own - lists[below, column], FAR)
        up = np.where(above <= k, lists[above, column] - own, FAR)
        # Unmet centroids are no nearer than this in each dimension; the sum must exceed the best to end, as ties go to smaller numbers.
        going = np.square(np.minimum(down, up)).sum(1) <= best[open_rows]
        open_rows, below, above, lower = open_rows[going], below[going], above[going], (down <= up)[going]
        if not len(open_rows):
            break
        reached = np.zeros((len(open_rows), k), bool)
        reached[np.arange(len(open_rows))[:, None], order[np.where(lower, below, above) - 1, column]] = True
        left[open_rows], right[open_rows] = below - lower, above + ~lower
        row, number = np.nonzero(reached & ~met[open_rows])
        met[open_rows] |= reached
        row = open_rows[row]
        distance = np.square(x[row] - centroids[number]).sum(1)
        for c in range(k):
            mine = number == c
            r, d = row[mine], distance[mine]
            closer = (d < best[r]) | ((d == best[r]) & (c < cluster[r]))
            best[r[closer]], cluster[r[closer]] = d[closer], c
    return cluster, best


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of "seed:vec_id", in that order; rows without an id come last."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.x for r in vectors.orderBy(key.asc_nulls_last(), "x").select("x").limit(clusters).collect()], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, x, cluster, distance) of every row of `vectors`, and the final centroids.

    Vectors are whole numbers of one length. In each round every vector joins its nearest
    centroid, and each centroid with vectors moves to the floor of their mean. With fewer
    vectors than `clusters`, each starts one. Repeated rows are kept; an empty table gives no rows.
    """
    vectors = checkpointed(vectors.select("vec_id", "x"))
    centroids = first_centroids(vectors, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        k, size = centroids.shape

        def sums_and_counts(x: np.ndarray, at: np.ndarray = centroids) -> np.ndarray:
            cluster, _ = nearest(x, at)
            return np.vstack([np.append(x[cluster == c].sum(0), (cluster == c).sum()) for c in range(k)])

        total = summed(vectors, sums_and_counts, (k, size + 1), "long")
        counts = total[:, -1:]
        centroids = np.where(counts > 0, total[:, :-1] // np.maximum(counts, 1), centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in blocks(batches):
            cluster, distance = nearest(x, centroids)
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("x"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "x", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assigned, f"vec_id {kind}, x array<bigint>, cluster int, distance long"), centroids
