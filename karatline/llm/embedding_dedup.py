"""Near-duplicate embedding detection using connected components of a cosine-thresholded neighbour graph."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.llm.corpus import (
    join_lookup_columns,
    read_embeddings,
    materialize_and_clean_shuffle,
)
from karatline.llm.nn_descent import (
    ANGLE_MARGIN,
    NNDescentConfig,
    build_neighbour_graph,
)
from karatline.llm.vector_bundles import bundle_vectors, count_links
from karatline.operators.graphs import connected_components
from karatline.operators.joins import lookup_join

COSINE_THRESHOLD = 0.95


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Cluster rows by approximate search for `embedding` pairs with cosine similarity of at least `threshold`.

    Adds `n_links` (number of other directly linked rows), `component_id` (smallest `vec_id` in the connected
    component), `kept` (whether that is the row's own ID) and `audit_recall` (link recall measured on a sample).
    Every link is verified exactly in double precision, and the number of links per vector is not capped.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked;
    neither are vectors of different dimensions. Duplicate rows link to each other. `component_id`
    is null only if every ID in the component is null.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1.")
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_vector = F.when(
        is_finite & F.exists("embedding", lambda x: x != 0), F.col("embedding")
    )
    valid_df = embeddings.select("vec_id", valid_vector.alias("embedding")).filter(
        F.col("embedding").isNotNull()
    )
    distinct_df = valid_df.groupBy("embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    distinct_df = materialize_and_clean_shuffle(
        distinct_df.withColumn("member", F.monotonically_increasing_id())
    )

    bundles = bundle_vectors(
        distinct_df.select("member", "copies", "embedding"),
        threshold,
        descent.leaf_size,
    )
    graph = build_neighbour_graph(bundles, threshold, descent)
    members = distinct_df.join(
        _resolve_member_links(bundles, graph.edges, threshold), "member"
    )
    component_ids = members.groupBy("root").agg(F.min("first").alias("component_id"))
    results = lookup_join(members, component_ids, ["root"]).withColumn(
        "n_links", F.col("links") + F.col("copies") - 1
    )

    component = F.coalesce("component_id", "vec_id")
    return join_lookup_columns(
        embeddings,
        results,
        {"embedding": F.col("embedding")},
        ["n_links", "component_id"],
    ).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": component,
            "kept": component.eqNullSafe(F.col("vec_id")),
            "audit_recall": F.lit(graph.recall),
        }
    )


def _resolve_member_links(
    bundles: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Return each `member`'s count of `links` to rows with a different vector, and its component `root`.

    Pairwise comparison is skipped when even the farthest members of two bundles are guaranteed to be linked.
    """
    bundle_stats = bundles.select("node", "radius", "weight")
    edge_stats = edges.join(bundle_stats, "node").join(
        bundle_stats.toDF("other", "other_radius", "other_weight"), "other"
    )
    max_angle = F.col("gap") + 2 * (F.col("radius") + F.col("other_radius"))
    edge_stats = materialize_and_clean_shuffle(
        edge_stats.withColumn("whole", max_angle < math.acos(threshold) - ANGLE_MARGIN)
    )
    fully_linked = edge_stats.filter("whole")
    self_edges = bundles.filter(F.size("members") > 1).select(
        "node", F.col("node").alias("other")
    )
    link_counts = materialize_and_clean_shuffle(
        count_links(
            bundles,
            edge_stats.filter(~F.col("whole"))
            .select("node", "other")
            .union(self_edges),
            threshold,
        )
    )

    verified_edges = fully_linked.select("node", "other").union(
        link_counts.select("node", "other")
    )
    roots = connected_components(verified_edges.toDF("left", "right"))
    shared_links = fully_linked.select(
        F.stack(F.lit(2), "node", "other_weight", "other", "weight").alias(
            "node", "shared"
        )
    )
    total_links = F.coalesce("shared", F.lit(0)) + F.coalesce("links", F.lit(0))
    return materialize_and_clean_shuffle(
        bundles.join(roots, "node", "left")
        .join(
            shared_links.groupBy("node").agg(F.sum("shared").alias("shared")),
            "node",
            "left",
        )
        .select(
            F.explode("members.member").alias("member"),
            F.coalesce("root", "node").alias("root"),
            "shared",
        )
        .join(
            link_counts.groupBy("member").agg(F.sum("links").alias("links")),
            "member",
            "left",
        )
        .select("member", "root", total_links.alias("links"))
    )


def query_embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the link count and near-duplicate cluster of each embedding."""
    clustered_df = cluster_embeddings(read_embeddings(spark, folder))
    return clustered_df.select(
        "vec_id", "n_links", "component_id", "kept", "audit_recall"
    )
