"""Connected components of a graph represented as an edge list."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatline.operators.joins import lookup_join
from karatline.session import materialize

EDGES_PER_TILE = 1_000_000


class UnionFind:
    """A task-local disjoint-set structure over nodes 0 to `size` - 1 that processes edges in batches."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        roots = self.roots
        while (is_unmerged := roots[left] != roots[right]).any():
            left = roots[left[is_unmerged]]
            right = roots[right[is_unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
        self.roots = roots

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root nodes and their roots. A root is the smallest node in its component."""
        members = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return members, self.roots[members]


def connected_components(
    input_edges: DataFrame, edges_per_tile: int = EDGES_PER_TILE
) -> DataFrame:
    """Given edges (`left`, `right`), label each connected `node` with its component's smallest node as `root`.

    Each tile of edges is first reduced to its spanning forest. Components are then merged across tiles
    with the large-star / small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Even long chains converge in few iterations, the edge count never grows, and a
    high-degree node's neighbours are only aggregated and joined, never collected into a list.
    """
    edges = materialize(
        input_edges.filter(F.col("left") != F.col("right"))
        .select(
            F.greatest("left", "right").alias("node"),
            F.least("left", "right").alias("root"),
        )
        .distinct()
    )
    tile_id = F.pmod(
        F.xxhash64("node", "root"),
        F.lit(max(1, math.ceil(edges.count() / edges_per_tile))),
    )
    edges = materialize(
        edges.groupBy(tile_id).applyInArrow(_build_spanning_forest, edges.schema)
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.unionByName(
        edges.select(F.col("root").alias("node"), "root").distinct()
    )


def _build_spanning_forest(edges: pa.Table) -> pa.Table:
    nodes = (
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks).unique().sort()
    )
    forest = UnionFind(len(nodes))
    forest.join(
        *(
            np.asarray(pc.index_in(edges[endpoint], nodes))
            for endpoint in ("node", "root")
        )
    )
    members, roots = forest.links()
    return pa.table({"node": nodes.take(members), "root": nodes.take(roots)})


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "root", "root", "node").alias("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _to_bidirectional_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("edges"), F.min("other").alias("least"))
    )
    return degrees.filter(
        (F.col("least") < F.col("node")) & (F.col("edges") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        _to_bidirectional_edges(edges)
        .groupBy(F.col("node").alias("root"))
        .agg(F.min("other").alias("least"))
    )
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", F.least("root", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .select(source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )
