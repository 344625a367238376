"""Approximate nearest neighbour search over vector bundles using NN-descent (Dong, Charikar and Li, 2011).

The distance between two bundles is their `gap`: the angle between their centres minus both radii.
This is a lower bound on the angle between their members, so only bundles whose gap is at most
`max_gap`, the angle of the cosine similarity threshold, can contain a matching pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from karatline.llm.arrays import numpy_columns
from karatline.llm.corpus import (
    sample_by_hash,
    iter_sorted_groups,
    materialize_and_clean_shuffle,
)
from karatline.llm.vector_bundles import (
    cosines_to_angles,
    split_by_length,
    map_leaves,
    lists_to_matrix,
)

# Tolerance for floating-point error in angles near zero.
ANGLE_MARGIN = 1e-6

_EDGE_SCHEMA = "node bigint, other bigint, gap double"
_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class NNDescentConfig:
    """Search and convergence settings for NN-descent.

    Neighbour lists have an initial capacity of `neighbours`. Each step draws candidates from neighbours
    of neighbours and from the leaves of `trees` new random projection trees. After `min_steps`, the search
    stops once the fraction of new edges among those within the threshold is at most `settled` and recall,
    estimated by brute force on `audit_size` sampled vectors, reaches `target_recall`. If it has not
    converged after `max_steps`, recall below `min_recall` raises an error.
    """

    neighbours: int = 6
    trees: int = 4
    leaf_size: int = 1024
    settled: float = 0.01
    audit_size: int = 2048
    target_recall: float = 0.99
    min_recall: float = 0.9
    min_steps: int = 3
    max_steps: int = 24


@dataclass(frozen=True)
class NeighbourGraph:
    """The `edges` (`node` < `other`, `gap`) within the distance threshold, and their estimated `recall`."""

    edges: DataFrame
    recall: float


def build_neighbour_graph(
    bundles_df: DataFrame, threshold: float, config: NNDescentConfig
) -> NeighbourGraph:
    """Find bundle pairs that may contain a pair of vectors with cosine similarity of at least `threshold`."""
    nodes_df = bundles_df.select("node", "centre", "radius")
    max_gap = math.acos(threshold) + ANGLE_MARGIN
    ground_truth_df = _sample_ground_truth_pairs(
        bundles_df, threshold, config.audit_size
    )

    def find_leaf_edges(leaf: pa.RecordBatch) -> pa.RecordBatch:
        return _build_edge_batch(
            *_find_candidate_edges(
                leaf, np.arange(len(leaf)), config.neighbours, max_gap
            )
        )

    graph_df = None
    for step in range(config.max_steps):
        tree_ids = range(1 + step * config.trees, 1 + (step + 1) * config.trees)
        candidates_df = map_leaves(
            nodes_df,
            "centre",
            tree_ids,
            config.leaf_size,
            find_leaf_edges,
            _EDGE_SCHEMA,
        ).withColumn("step", F.lit(step))
        if graph_df is not None:
            local_edges_df = _local_join(
                nodes_df, graph_df, step - 1, config.neighbours, max_gap
            )
            candidates_df = candidates_df.union(
                local_edges_df.withColumn("step", F.lit(step))
            ).union(graph_df)
        graph_df = materialize_and_clean_shuffle(
            _build_neighbour_lists(candidates_df, config.neighbours, max_gap)
        )
        endpoints = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        edges_df = materialize_and_clean_shuffle(
            _deduplicate_edges(
                graph_df.filter(F.col("gap") <= max_gap).select(
                    *endpoints, "gap", "step"
                )
            )
        )
        recall = _estimate_recall(edges_df, ground_truth_df)
        new_edge_fraction = (
            edges_df.agg(F.avg((F.col("step") == step).cast("double"))).first()[0]
            or 0.0
        )
        if (
            step + 1 >= config.min_steps
            and new_edge_fraction <= config.settled
            and recall >= config.target_recall
        ):
            break
    if recall < config.min_recall:
        raise RuntimeError(
            f"Recall is {recall:.3f} after {config.max_steps} steps; allow more steps or trees."
        )
    return NeighbourGraph(edges_df.drop("step"), recall)


def _build_edge_batch(
    node_ids: np.ndarray, neighbour_ids: np.ndarray, gaps: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"node": node_ids, "other": neighbour_ids, "gap": gaps})


def _find_candidate_edges(
    group: pa.RecordBatch, query_rows: np.ndarray, k: int, max_gap: float
) -> tuple[np.ndarray, ...]:
    """Return edges from each query row to its `k` nearest neighbours in the group and to all within `max_gap`."""
    (ids, radii), centres = numpy_columns(group, "node", "radius"), lists_to_matrix(
        group["centre"]
    )
    gaps = (
        cosines_to_angles(centres[query_rows] @ centres.T)
        - radii[query_rows, None]
        - radii
    )
    gaps[np.arange(len(query_rows)), query_rows] = np.inf
    kth = min(k, len(ids)) - 1
    cutoffs = np.clip(np.partition(gaps, kth, axis=1)[:, kth], max_gap, math.pi)
    query_indices, neighbour_indices = np.nonzero(gaps <= cutoffs[:, None])
    return (
        ids[query_rows[query_indices]],
        ids[neighbour_indices],
        gaps[query_indices, neighbour_indices],
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node", "other").agg(
        F.min("gap").alias("gap"), F.min("step").alias("step")
    )


def _build_neighbour_lists(edges_df: DataFrame, k: int, max_gap: float) -> DataFrame:
    """Keep each node's `k` nearest neighbours, doubling the capacity until it exceeds the number within `max_gap`."""
    node_window = Window.partitionBy("node").orderBy("gap", "other")
    unbounded_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_within_gap = F.count_if(F.col("gap") <= max_gap).over(unbounded_window)
    capacity = k * F.pow(
        2, F.greatest(F.ceil(F.log2((num_within_gap + 1) / k)), F.lit(0))
    )
    ranked_df = _deduplicate_edges(edges_df.repartition("node")).withColumn(
        "fits", F.row_number().over(node_window) <= capacity
    )
    return ranked_df.filter("fits").drop("fits")


def _local_join(
    nodes_df: DataFrame, graph_df: DataFrame, last_step: int, k: int, max_gap: float
) -> DataFrame:
    """Generate candidate edges among each node's neighbours, including its reverse neighbours.

    Old neighbours have already been compared. Only the `k` nearest new ones are compared with all
    the others, so the cost is linear in the length of the list.
    """

    def compare_neighbours(group: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        return _find_candidate_edges(
            group,
            np.flatnonzero(np.asarray(group["step"]) == last_step)[:k],
            1,
            max_gap,
        )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edge_arrays in batched(
            map(compare_neighbours, iter_sorted_groups(batches, "host")),
            _ROW_BATCH_SIZE,
        ):
            yield _build_edge_batch(*map(np.concatenate, zip(*edge_arrays)))

    bidirectional_df = graph_df.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other"),
        "gap",
        "step",
    )
    neighbours_df = (
        _build_neighbour_lists(bidirectional_df, 2 * k, max_gap)
        .toDF("host", "node", "gap", "step")
        .join(nodes_df, "node")
    )
    return (
        neighbours_df.repartition("host")
        .sortWithinPartitions("host", "gap", "node")
        .mapInArrow(join_partition, _EDGE_SCHEMA)
    )


def _sample_ground_truth_pairs(
    bundles_df: DataFrame, threshold: float, sample_size: int
) -> DataFrame:
    """Sample `sample_size` vectors and, by brute force, pair each one's `node` with every bundle containing a match."""
    vectors_df = bundles_df.select("node", F.inline("members")).select(
        "node", "member", "vector"
    )
    sample_batches = (
        sample_by_hash(
            vectors_df, F.xxhash64("vector"), vectors_df.count(), sample_size
        )
        .combine_chunks()
        .to_batches()
    )
    probes_by_dim = {
        len(group["vector"][0]): group
        for batch in sample_batches
        for group in split_by_length(batch, "vector")
    }

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[start : start + _ROW_BATCH_SIZE]
            for batch in batches
            for start in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        for block in (
            group for block in blocks for group in split_by_length(block, "vector")
        ):
            if (probes := probes_by_dim.get(len(block["vector"][0]))) is not None:
                probe_indices, match_indices = np.nonzero(
                    lists_to_matrix(probes["vector"])
                    @ lists_to_matrix(block["vector"]).T
                    >= threshold
                )
                probe_ids, probe_nodes = (
                    column[probe_indices]
                    for column in numpy_columns(probes, "member", "node")
                )
                match_ids, match_nodes = (
                    column[match_indices]
                    for column in numpy_columns(block, "member", "node")
                )
                yield pa.record_batch(
                    {"probe": probe_ids, "node": probe_nodes, "other": match_nodes}
                ).filter(probe_ids != match_ids)

    pairs_df = vectors_df.mapInArrow(
        find_matches, "probe bigint, node bigint, other bigint"
    ).distinct()
    return materialize_and_clean_shuffle(
        pairs_df.select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
    )


def _estimate_recall(edges_df: DataFrame, ground_truth_df: DataFrame) -> float:
    """Return the fraction of ground truth pairs in the same bundle or connected by an edge, or 1 if there are no pairs."""
    is_found = (F.col("node") == F.col("other")) | F.col("gap").isNotNull()
    recall = F.coalesce(F.avg(is_found.cast("double")), F.lit(1.0))
    return (
        ground_truth_df.join(edges_df, ["node", "other"], "left").agg(recall).first()[0]
    )
