"""Group near-duplicate vectors into bundles, each represented by one node in the neighbour graph.

A large group of near-duplicates has a quadratic number of links (similar pairs). Bundling reduces
the edge count by a factor of a million, and each edge's links are counted without emitting the pairs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatline.llm.arrays import list_array, run_offsets
from karatline.llm.corpus import (
    iter_sorted_groups,
    materialize_and_clean_shuffle,
    task_count,
)

_CODE_BITS = 48
_VECTORS_PER_TASK = 100_000
_BUNDLE_SCHEMA = (
    "node bigint, centre array<double>, radius double, weight bigint, "
    "members array<struct<member: bigint, copies: bigint, vector: array<double>>>"
)


def lists_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def split_by_length(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Split a batch by the length of a list column, so vectors of different dimensions are never compared."""
    lengths = np.asarray(batch[column].value_lengths())
    return (batch.filter(lengths == length) for length in np.unique(lengths))


def map_leaves(
    df: DataFrame,
    column: str,
    tree_seeds: range,
    leaf_size: int,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to the leaves of random projection trees over a vector column, one tree per seed.

    Rows are sorted by the signs of their projections onto a tree's hyperplane normals, then split
    into equal-sized leaves. This bounds the leaf size however skewed the vectors are.
    """

    def add_projection_codes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in (
            group for batch in batches for group in split_by_length(batch, column)
        ):
            vectors = lists_to_matrix(group[column])
            for seed in tree_seeds:
                hyperplanes = np.random.default_rng(seed).normal(
                    size=(vectors.shape[1], _CODE_BITS)
                )
                space_ids = np.full(len(group), seed << 32 | vectors.shape[1])
                codes = (vectors @ hyperplanes > 0) @ (1 << np.arange(_CODE_BITS))
                yield group.append_column("space", pa.array(space_ids)).append_column(
                    "code", pa.array(codes)
                )

    def process_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_sorted_groups(batches, "space"):
            bounds = np.linspace(0, len(group), -(-len(group) // leaf_size) + 1).astype(
                int
            )
            yield from (
                func(group[start:end]) for start, end in zip(bounds, bounds[1:])
            )

    # The hash tiebreaker lets equal codes be split across partitions and makes the order deterministic.
    sort_keys = ["space", "code", F.xxhash64(column)]
    num_partitions = task_count(
        df.sparkSession,
        df.count() * len(tree_seeds),
        _VECTORS_PER_TASK,
        least=4 * leaf_size,
    )
    encoded = df.mapInArrow(
        add_projection_codes, f"{df.schema.toDDL()}, space bigint, code bigint"
    )
    return (
        encoded.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(process_leaves, schema)
    )


def bundle_vectors(vectors: DataFrame, threshold: float, leaf_size: int) -> DataFrame:
    """Bundle distinct vectors (`member`, `copies`, `embedding`) by leader clustering on cosine similarity.

    A bundle's `node` is its leader's id and `weight` is the sum of its members' `copies`. All members are
    within the angle `radius` of its `centre`. Most bundles have one member, and none exceeds `leaf_size`.
    """

    def bundle_leaf(leaf: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = normalize_rows(lists_to_matrix(leaf["embedding"]))
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        leaders = np.arange(len(leaf))
        unassigned = np.ones(len(leaf), bool)
        degrees = adjacency.sum(axis=1)
        for row in np.argsort(-degrees, kind="stable")[: (degrees > 1).sum()]:
            if unassigned[row]:
                leaders[adjacency[row] & unassigned] = row
                unassigned &= ~adjacency[row]
        order = np.argsort(leaders, kind="stable")
        offsets = run_offsets(leaders[order])
        unit_vectors = unit_vectors[order]
        members = leaf.take(order)
        centroids = normalize_rows(np.add.reduceat(unit_vectors, offsets[:-1]))
        cosines = (unit_vectors * np.repeat(centroids, np.diff(offsets), axis=0)).sum(
            axis=1
        )
        member_records = members.select(["member", "copies"]).append_column(
            "vector", matrix_to_lists(unit_vectors)
        )
        return pa.record_batch(
            {
                "node": leaf["member"].take(leaders[order[offsets[:-1]]]),
                "centre": matrix_to_lists(centroids),
                "radius": cosines_to_angles(np.minimum.reduceat(cosines, offsets[:-1])),
                "weight": np.add.reduceat(np.asarray(members["copies"]), offsets[:-1]),
                "members": list_array(offsets, member_records.to_struct_array()),
            }
        )

    return materialize_and_clean_shuffle(
        map_leaves(
            vectors, "embedding", range(1), leaf_size, bundle_leaf, _BUNDLE_SCHEMA
        )
    )


def count_links(bundles: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Count links by comparing all members of each bundle pair (`node`, `other`). Self-pairs are allowed.

    Returns the `links` count, weighted by `copies`, for each `member` that has links in a pair.
    """

    def count_pair_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, other, *member_lists in zip(*batch.columns):
                left, right = (
                    pa.RecordBatch.from_struct_array(members.values)
                    for members in member_lists
                )
                adjacency = (
                    lists_to_matrix(left["vector"]) @ lists_to_matrix(right["vector"]).T
                    >= threshold
                )
                if node == other:
                    adjacency = np.triu(adjacency, 1)
                link_counts = np.append(
                    adjacency @ np.asarray(right["copies"]),
                    np.asarray(left["copies"]) @ adjacency,
                )
                count_columns = {
                    "member": np.append(left["member"], right["member"]),
                    "links": link_counts,
                }
                pair_columns = {
                    "node": pa.repeat(node, len(link_counts)),
                    "other": pa.repeat(other, len(link_counts)),
                }
                yield pa.record_batch(pair_columns | count_columns).filter(
                    link_counts > 0
                )

    other_bundles = bundles.select(
        F.col("node").alias("other"), F.col("members").alias("other_members")
    )
    pair_members = (
        pairs.join(bundles, "node")
        .join(other_bundles, "other")
        .select("node", "other", "members", "other_members")
    )
    return pair_members.mapInArrow(
        count_pair_links, "node bigint, other bigint, member bigint, links bigint"
    )
