"""Partition a vector space into cells around k-means centroids fitted on all rows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatline.operators.joins import lookup_join
from karatline.session import materialize

ROWS_PER_TILE = 8192
_LLOYD_ITERATIONS = 15


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )


def nearest(
    points: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's `k` nearest `candidates`, nearest first."""
    # Mean-centring avoids precision loss in the matrix product when the points are close together.
    mean = candidates.mean(axis=0)
    centred = candidates - mean
    scores = (centred**2).sum(axis=1) - 2 * (points - mean) @ centred.T
    k = min(k, len(candidates))
    indices = (
        scores.argmin(axis=1)[:, None] if k == 1 else scores.argpartition(k - 1)[:, :k]
    )
    distances = np.stack(
        [np.linalg.norm(points - candidates[column], axis=1) for column in indices.T],
        axis=1,
    )
    order = distances.argsort(axis=1, kind="stable")
    return np.take_along_axis(indices, order, 1), np.take_along_axis(
        distances, order, 1
    )


def sum_by_cell(points: np.ndarray, cell_ids: np.ndarray, num_cells: int) -> np.ndarray:
    return np.stack(
        [np.bincount(cell_ids, column, num_cells) for column in points.T], axis=1
    )


def _fit_k_means(
    points: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` centroids and their cluster weights. The points must be distinct and in random order."""
    centroids = points[:k]
    for _ in range(_LLOYD_ITERATIONS):
        cell_ids = nearest(points, centroids, 1)[0][:, 0]
        cell_weights = np.bincount(cell_ids, weights, len(centroids))[:, None]
        means = sum_by_cell(
            points * weights[:, None], cell_ids, len(centroids)
        ) / np.maximum(cell_weights, 1)
        centroids, previous_centroids = (
            np.where(cell_weights > 0, means, centroids),
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            break
    return centroids, cell_weights[:, 0]


def fit_cell_centroids(
    vectors: DataFrame, k: int, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Fit up to `k` k-means centroids per `cell`, each with a zero-based `part` index and an `embedding`.

    No rows are sampled out. Each cell is hash-partitioned into tiles and each tile is reduced to weighted
    centroids, repeating until one tile remains (Guha et al., "Clustering Data Streams", 2003).
    The centroids do not depend on how the input is partitioned.
    """
    if rows_per_tile < 4 * k:
        raise ValueError(
            "A tile must hold at least four times as many rows as there are parts."
        )

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("lot")
        centroids, weights = _fit_k_means(
            as_matrix(tile["embedding"]), np.asarray(tile["weight"]), k
        )
        indices = np.arange(len(centroids))
        cell_ids = tile["cell"].take(indices)
        return pa.table(
            {
                "cell": cell_ids,
                "part": indices,
                "embedding": list(centroids),
                "weight": weights,
            }
        )

    points = vectors.select("cell", "embedding", F.lit(1.0).alias("weight"))
    while True:
        tile_counts = materialize(
            points.groupBy("cell").agg(
                F.ceil(F.count("*") / rows_per_tile).alias("tiles")
            )
        )
        distinct_df = points.groupBy("cell", "embedding").agg(
            F.sum("weight").alias("weight")
        )
        points = materialize(
            lookup_join(
                distinct_df.withColumn("lot", F.xxhash64("embedding")),
                tile_counts,
                ["cell"],
            )
            .groupBy("cell", F.pmod("lot", "tiles"))
            .applyInArrow(
                cluster_tile,
                "cell long, part long, embedding array<double>, weight double",
            )
        )
        if tile_counts.filter(F.col("tiles") > 1).isEmpty():
            return points.drop("weight")
