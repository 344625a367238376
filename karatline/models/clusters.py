"""K-means clustering of similar market states in the vector store."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.operators.cells import (
    as_matrix,
    sum_by_cell,
    fit_cell_centroids,
    nearest,
)
from karatline.operators.frames import create_literal_df
from karatline.plans.retrieval.search import filter_usable_vectors
from karatline.rules import EMBEDDING_SIZE
from karatline.session import new_scratch_dir
from karatline.sources.dataset import read_table

NUM_CLUSTERS = 16
# K-means has converged when an iteration reassigns at most this fraction of the rows.
_CONVERGENCE_FRACTION = 0.02
_MAX_PASSES = 100


def _run_lloyd_iteration(
    vectors: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the mean of the rows nearest each centroid and the number of rows reassigned since `previous_centroids`."""
    num_clusters, size = centroids.shape
    sum_columns = [f"sum_{dim}" for dim in range(size)]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["embedding"])
            labels, previous_labels = (
                nearest(points, candidates, 1)[0][:, 0]
                for candidates in (centroids, previous_centroids)
            )
            row_stats = np.column_stack(
                [np.ones(len(points)), labels != previous_labels, points]
            )
            totals = sum_by_cell(row_stats, labels, num_clusters)
            yield pa.record_batch(
                [np.arange(num_clusters), *totals.T],
                ["cluster", "rows", "moved", *sum_columns],
            )

    schema = ", ".join(
        [
            "cluster long",
            *(f"{name} double" for name in ("rows", "moved", *sum_columns)),
        ]
    )
    partial_sums = vectors.select("embedding").mapInArrow(compute_partial_sums, schema)
    totals = np.array(
        sorted(
            partial_sums.groupBy("cluster").sum("rows", "moved", *sum_columns).collect()
        )
    )
    row_counts = totals[:, 1:2]
    reassigned_counts = totals[:, 2]
    vector_sums = totals[:, 3:]
    return np.where(
        row_counts > 0, vector_sums / np.maximum(row_counts, 1), centroids
    ), int(reassigned_counts.sum())


def fit_clusters(
    vectors: DataFrame, num_rows: int, num_clusters: int = NUM_CLUSTERS
) -> tuple[np.ndarray, np.ndarray]:
    """Fit k-means on all rows. Returns the centroids used for assignment and the resulting cluster means.

    Spark ML's k-means depends on how its input is partitioned. Seeding with `fit_cell_centroids`,
    which does not, makes the result reproducible on any Spark cluster.
    """
    initial_centroids = fit_cell_centroids(
        vectors.withColumn("cell", F.lit(0).cast("long")), num_clusters
    )
    centroids = as_matrix(initial_centroids.toArrow().sort_by("part")["embedding"])
    means, _ = _run_lloyd_iteration(vectors, centroids, centroids)
    for _ in range(_MAX_PASSES):
        next_means, num_reassigned = _run_lloyd_iteration(vectors, means, centroids)
        if num_reassigned <= _CONVERGENCE_FRACTION * num_rows:
            return centroids, means
        centroids, means = means, next_means
    raise RuntimeError(f"The clusters have not settled after {_MAX_PASSES} passes.")


def cluster_vectors(
    vectors: DataFrame,
    centroids_path: str,
    num_clusters: int = NUM_CLUSTERS,
    size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Return each usable vector's `cluster` and `distance` to the cluster mean. Saves the means to `centroids_path`."""
    spark = vectors.sparkSession
    usable_vectors = filter_usable_vectors(vectors, size).select(
        "event_id", "metal", "embedding"
    )
    num_rows = usable_vectors.count()
    centroids, means = (
        fit_clusters(usable_vectors, num_rows, num_clusters)
        if num_rows
        else (np.zeros((0, 1)),) * 2
    )
    means_df = create_literal_df(
        spark, "cluster int, centre array<double>", enumerate(means.tolist())
    )
    means_df.coalesce(1).write.parquet(centroids_path)

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["embedding"])
            labels = nearest(points, centroids, 1)[0][:, 0]
            labelled = batch.drop_columns("embedding").append_column(
                "cluster", pa.array(labels, pa.int32())
            )
            yield labelled.append_column(
                "distance", pa.array(np.linalg.norm(points - means[labels], axis=1))
            )

    return usable_vectors.mapInArrow(
        assign_clusters, "event_id string, metal string, cluster int, distance double"
    )


def query_vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group the vector store's embeddings into 16 clusters."""
    return cluster_vectors(
        read_table(spark, folder, "context_vectors"),
        new_scratch_dir(spark, "cluster-centres"),
    )
