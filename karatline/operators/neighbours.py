"""Approximate nearest neighbour search using a hierarchical k-means tree.

Tree depth grows with the number of vectors, so leaves stay small and the cost per probe stays
nearly constant. Centroids are kept in a DataFrame and never collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatline.operators.cells import (
    ROWS_PER_TILE,
    as_matrix,
    fit_cell_centroids,
    nearest,
)
from karatline.operators.frames import create_literal_df
from karatline.operators.ranking import top_n_per_group
from karatline.session import materialize

ROWS_PER_LEAF = 64

_NEIGHBOUR_SCHEMA = "id string, rank int, target_id string, distance double"
# The root is cell 1, and the child IDs of cell n start at 32 * n.
_ROOT, _MAX_PARTS = 1, 32
_PROBES_PER_TILE = 2048
_CALIBRATION_PROBES = 64


@dataclass(frozen=True)
class CellTree:
    """A k-means tree. `centres` has each non-empty cell's zero-based `level`, parent `cell`, `id` and `embedding`."""

    centres: DataFrame
    depth: int

    @classmethod
    def fit(
        cls, vectors: DataFrame, rows_per_leaf: int = ROWS_PER_LEAF
    ) -> tuple[Self, DataFrame]:
        """Fit on rows with a unique `id` and an `embedding`. Return the tree and the rows with their leaf as `cell`."""
        num_leaves = max(vectors.count() / rows_per_leaf, 1)
        depth = max(math.ceil(math.log(num_leaves, _MAX_PARTS)), 1)
        fanout = min(math.ceil(num_leaves ** (1 / depth)), _MAX_PARTS)
        assigned_df = _assign_root_cell(vectors)
        levels = []
        for level in range(depth):
            child_id = (F.col("cell") * _MAX_PARTS + F.col("part")).alias("id")
            centroids = fit_cell_centroids(assigned_df, fanout).select(
                F.lit(level).alias("level"), "cell", child_id, "embedding"
            )
            assigned_df = materialize(
                _assign_child_cells(assigned_df, centroids, 1).drop("distance")
            )
            levels.append(
                centroids.join(
                    assigned_df.select(F.col("cell").alias("id")).distinct(),
                    "id",
                    "semi",
                )
            )
        return (
            cls(materialize(reduce(DataFrame.unionByName, levels)), depth),
            assigned_df,
        )

    @property
    def leaf_numbers_per_branch(self) -> int:
        """The divisor that maps a leaf ID to the ID of its first-level ancestor."""
        return _MAX_PARTS ** (self.depth - 1)

    def visits(self, probes: DataFrame, width: int) -> DataFrame:
        """Return up to `width` leaves per probe with their `rank`, using a beam search of `width` cells per level."""
        visits = _assign_root_cell(probes)
        for level in range(self.depth):
            candidates = _assign_child_cells(
                visits, self.centres.filter(F.col("level") == level), width
            )
            visits = materialize(
                top_n_per_group(candidates, ["id"], ["distance", "cell"], width)
            )
        return visits


def search_visited_leaves(
    visits: DataFrame, assigned_df: DataFrame, count: int
) -> DataFrame:
    """Return each probe's `count` nearest vectors within its own visited leaves, with the leaf as `cell`."""
    candidates = _search_cells(
        visits.select("id", "cell", "embedding"), assigned_df, count, ["id", "cell"]
    )
    return top_n_per_group(candidates, ["id"], ["distance", "target_id"], count)


def find_nearest_neighbours(
    probes: DataFrame,
    targets: DataFrame,
    count: int,
    recall: float = 0.95,
    rows_per_leaf: int = ROWS_PER_LEAF,
) -> DataFrame:
    """Find each probe's `count` nearest targets at approximately the given `recall`.

    Both inputs need a unique string `id` and an `embedding`. The result has `id`, `rank`,
    `target_id` and the exact `distance`. Each probe gets `count` targets if that many exist.
    """
    sample_df = materialize(probes.orderBy(F.xxhash64("id")).limit(_CALIBRATION_PROBES))
    # Keep only the first `count` duplicates of each embedding, since the rest can never be returned.
    targets = materialize(
        top_n_per_group(targets, ["embedding"], ["id"], count).drop("rank")
    )
    if sample_df.isEmpty() or targets.isEmpty():
        return create_literal_df(probes.sparkSession, _NEIGHBOUR_SCHEMA)
    tree, assigned_df = CellTree.fit(targets, rows_per_leaf)
    # Leaves are non-empty, so `count` leaves yield enough targets. Widen the beam until the sample reaches `recall`.
    ground_truth = _find_ground_truth_leaves(sample_df, assigned_df, count)
    width = count
    while True:
        visited = set(tree.visits(sample_df, width).select("id", "cell").collect())
        if sum(leaf in visited for leaf in ground_truth) >= recall * len(ground_truth):
            break
        width *= 2
    return search_visited_leaves(tree.visits(probes, width), assigned_df, count).select(
        "id", "rank", "target_id", "distance"
    )


def _find_ground_truth_leaves(
    sample_df: DataFrame, assigned_df: DataFrame, count: int
) -> list[tuple[str, int]]:
    """Run an exact search for a small sample of probes and return a (probe ID, leaf) pair per nearest target."""
    probes = sample_df.toArrow()
    probe_ids = probes["id"].combine_chunks()
    points = as_matrix(probes["embedding"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, distances = nearest(points, as_matrix(batch["embedding"]), count)
            repeated_ids = probe_ids.take(
                np.arange(len(probe_ids)).repeat(indices.shape[1])
            )
            yield pa.record_batch(
                {
                    "id": repeated_ids,
                    "cell": batch["cell"].take(indices.ravel()),
                    "gap": distances.ravel(),
                }
            )

    candidates = assigned_df.select("cell", "embedding").mapInArrow(
        search_partition, "id string, cell long, gap double"
    )
    return (
        top_n_per_group(candidates, ["id"], ["gap", "cell"], count)
        .select("id", "cell")
        .collect()
    )


def _assign_root_cell(df: DataFrame) -> DataFrame:
    # Cogroup keys must have the same type on both sides, or equal cell IDs hash to different partitions.
    return df.select("id", "embedding", F.lit(_ROOT).cast("long").alias("cell"))


def _assign_child_cells(df: DataFrame, centroids: DataFrame, count: int) -> DataFrame:
    """Assign each row to the `count` nearest children of its current cell."""
    return _search_cells(df, centroids, count, ["id", "embedding"]).withColumnRenamed(
        "target_id", "cell"
    )


def _search_cells(
    probes: DataFrame, targets: DataFrame, count: int, probe_cols: list[str]
) -> DataFrame:
    """Return each probe's `probe_cols` with its `count` nearest targets from every tile of its cell.

    Both sides of a cell are sharded into tiles of bounded size to keep each task's matrices small.
    """

    def count_shards(df: DataFrame, rows_per_shard: int, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / rows_per_shard).alias(output_col)
        )

    shard_counts = materialize(
        count_shards(probes, _PROBES_PER_TILE, "across").join(
            count_shards(targets, ROWS_PER_TILE, "down"), "cell"
        )
    )

    def group_by_tile(
        df: DataFrame, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        return (
            df.join(shard_counts, "cell")
            .select(
                "cell",
                "id",
                "embedding",
                F.pmod(F.xxhash64("id"), F.col(hash_axis)).alias(f"{hash_axis}_shard"),
                F.explode(F.sequence(F.lit(0), F.col(replication_axis) - 1)).alias(
                    f"{replication_axis}_shard"
                ),
            )
            .groupBy("cell", "across_shard", "down_shard")
        )

    def search_tile(tile_probes: pa.Table, tile_targets: pa.Table) -> pa.Table:
        if not len(tile_probes) or not len(tile_targets):
            return pa.table({})
        tile_targets = tile_targets.sort_by("id")
        indices, distances = nearest(
            as_matrix(tile_probes["embedding"]),
            as_matrix(tile_targets["embedding"]),
            count,
        )
        matches = tile_probes.select(probe_cols).take(
            np.arange(len(tile_probes)).repeat(indices.shape[1])
        )
        matches = matches.append_column(
            "target_id", tile_targets["id"].take(indices.ravel())
        )
        return matches.append_column("distance", pa.array(distances.ravel()))

    output_schema = (
        probes.select(*probe_cols)
        .schema.add("target_id", targets.schema["id"].dataType)
        .add("distance", "double")
    )
    return (
        group_by_tile(probes, "across", "down")
        .cogroup(group_by_tile(targets, "down", "across"))
        .applyInArrow(search_tile, output_schema)
    )
