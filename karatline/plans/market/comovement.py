"""Co-movement analysis: groups of correlated metals and the common market factor."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from karatline.functions.times import period_number
from karatline.operators.bars import compute_plausible_returns, ticks
from karatline.operators.graphs import UnionFind, connected_components
from karatline.operators.joins import lookup_join, salted_join
from karatline.operators.spectral import (
    to_coo_entries,
    compute_top_singular_vector,
    get_used_column_indices,
    with_projection,
)
from karatline.rules import POLL_INTERVAL
from karatline.session import materialize
from karatline.sources.dataset import read_table

LINK_CORRELATION_THRESHOLD = 0.7
MIN_COMMON_BUCKETS = 30
# Target number of metals per block. A task compares one tile (a pair of blocks) at a time.
BLOCK_SIZE = 48
# Maximum metals per block, so that any subset of a block fits in a bigint bitmask.
_BITMASK_WIDTH = 64
_TILES_PER_COPY = 64
# A variance this small relative to the mean square is rounding error, so the series is treated as constant.
_ROUNDING_TOLERANCE = 1e-12


def _pack_returns(returns: DataFrame) -> DataFrame:
    """Collect buckets and returns into arrays, one row per metal. Array length is bounded by the time range."""
    entries = F.collect_list(
        F.struct(period_number("bar_start", POLL_INTERVAL).alias("place"), "return_pct")
    )
    sum_of_squares = F.sum(F.col("return_pct") ** 2)
    return (
        returns.groupBy("metal")
        .agg(
            entries.alias("entries"),
            F.count("*").alias("returns_seen"),
            sum_of_squares.alias("energy"),
        )
        .withColumns(
            {"places": F.col("entries.place"), "values": F.col("entries.return_pct")}
        )
        .drop("entries")
    )


def _deduplicate_metal_lists(poll_metals: DataFrame) -> DataFrame:
    """Return the metals of one representative `poll` per distinct metal list, with the list's `size`."""
    # Summing truncated hashes allows map-side partial aggregation and cannot overflow.
    fingerprint = {
        f"hash_{seed}": F.sum(F.shiftright(F.xxhash64(F.lit(seed), "metal"), 40))
        for seed in range(4)
    }
    representative_polls = (
        poll_metals.groupBy("poll")
        .agg(*(hash_sum.alias(name) for name, hash_sum in fingerprint.items()))
        .groupBy(*fingerprint)
        .agg(F.min("poll").alias("poll"))
    )
    members = materialize(
        lookup_join(poll_metals, representative_polls, ["poll"], "semi").distinct()
    )
    return lookup_join(
        members, members.groupBy("poll").agg(F.count("*").alias("size")), ["poll"]
    )


def _drop_subset_lists(members: DataFrame) -> DataFrame:
    """Drop metal lists that are subsets of another and so add no pairs, such as those of incomplete polls.

    Each list is checked against only one candidate superset: the largest list containing its rarest metal.
    """
    metal_stats = members.groupBy("metal").agg(
        F.count("*").alias("lists"),
        F.max_by("poll", F.struct("size", "poll")).alias("home"),
    )
    candidates = (
        lookup_join(members, metal_stats, ["metal"])
        .groupBy("poll")
        .agg(F.min_by("home", F.struct("lists", "metal")).alias("container"))
        .filter(F.col("container") != F.col("poll"))
    )
    list_metals = members.select(F.col("poll").alias("container"), "metal")
    unmatched = lookup_join(
        lookup_join(members, candidates, ["poll"]),
        list_metals,
        ["container", "metal"],
        "anti",
    )
    return lookup_join(members, unmatched.select("poll").distinct(), ["poll"], "semi")


def compare_tile(tile: pa.Table) -> pa.Table:
    """Compute pairwise correlations between a tile's two blocks, or within its only block, using matrix products.

    Returns one row per linked metal, with its degree within the tile (`links`) and the smallest
    symbol in its connected component (`reached`).
    """
    tile = tile.sort_by("metal")
    rows, bucket_ids, returns = to_coo_entries(tile)
    buckets, columns = np.unique(bucket_ids, return_inverse=True)
    values, observed = np.zeros((2, len(tile), len(buckets)))
    values[rows, columns], observed[rows, columns] = returns, 1
    counts = observed @ observed.T
    sums = values @ observed.T
    squares = counts * (values**2 @ observed.T)
    variance = np.where(
        squares - sums**2 > _ROUNDING_TOLERANCE * squares, squares - sums**2, np.nan
    )
    correlation = (counts * (values @ values.T) - sums * sums.T) / np.sqrt(
        variance * variance.T
    )
    blocks, other_blocks, offsets, masks = (
        np.asarray(tile[name]) for name in ("block", "other", "seat", "partners")
    )
    polled_together = (other_blocks[:, None] == blocks) & (
        masks[:, None] >> offsets & 1 == 1
    )
    edges = np.triu(
        polled_together
        & (counts >= MIN_COMMON_BUCKETS)
        & (correlation >= LINK_CORRELATION_THRESHOLD),
        1,
    )
    metals = tile["metal"]
    union_find = UnionFind(len(tile))
    degrees = edges.sum(axis=0) + edges.sum(axis=1)
    union_find.join(*np.nonzero(edges))
    return pa.table(
        {"metal": metals, "links": degrees, "reached": metals.take(union_find.roots)}
    ).filter(degrees > 0)


def _build_partner_bitmasks(members: DataFrame, block_size: int) -> DataFrame:
    """For each metal and `other` block, build a `partners` bitmask of the metals in that block it was polled with.

    Each metal is assigned one bit position (`seat`) in one `block`, based on its largest metal list.
    A pair of metals is therefore compared in exactly one tile, however many lists they share.
    """
    shard = F.pmod(F.xxhash64("metal"), F.ceil(F.col("home.size") / block_size))
    row_index = (
        F.row_number().over(Window.partitionBy("home", "shard").orderBy("metal")) - 1
    )
    block_assignments = (
        members.groupBy("metal")
        .agg(F.max(F.struct("size", "poll")).alias("home"))
        .withColumn("shard", shard)
        .withColumn("number", row_index)
        .withColumn(
            "block",
            F.xxhash64("home", "shard", F.floor(F.col("number") / _BITMASK_WIDTH)),
        )
        .select("metal", "block", (F.col("number") % _BITMASK_WIDTH).alias("seat"))
    )
    assigned_members = materialize(
        lookup_join(members.select("poll", "metal"), block_assignments, ["metal"])
    )
    bitmask = F.bit_or(F.expr("shiftleft(1L, seat)")).alias("partners")
    block_masks = assigned_members.groupBy("poll", F.col("block").alias("other")).agg(
        bitmask
    )
    masks_by_poll = block_masks.groupBy("poll").agg(
        F.collect_list(F.struct("other", "partners")).alias("blocks")
    )
    return (
        salted_join(assigned_members, masks_by_poll, "poll", _TILES_PER_COPY)
        .select("metal", "block", "seat", F.inline("blocks"))
        .groupBy("metal", "block", "seat", "other")
        .agg(F.bit_or("partners").alias("partners"))
    )


def _compute_tile_summaries(
    prices: DataFrame, packed_returns: DataFrame, block_size: int
) -> DataFrame:
    """Apply `compare_tile` to every pair of blocks containing metals that were polled together."""
    series = packed_returns.filter(F.col("returns_seen") >= MIN_COMMON_BUCKETS).select(
        "metal", "places", "values"
    )
    poll_metals = (
        ticks(prices).select(F.col("airflow_run_id").alias("poll"), "metal").dropna()
    )
    members = materialize(
        _deduplicate_metal_lists(
            lookup_join(poll_metals, series.select("metal"), ["metal"], "semi")
        )
    )
    partner_masks = materialize(
        _build_partner_bitmasks(_drop_subset_lists(members), block_size)
    )
    tile_keys = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    tiles = (
        salted_join(partner_masks, series, "metal", _TILES_PER_COPY)
        .withColumns(tile_keys)
        .groupBy(*tile_keys)
    )
    return tiles.applyInArrow(
        compare_tile, "metal string, links bigint, reached string"
    )


def comovement_groups(prices: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Assign each metal to its connected component in the correlation graph.

    Two metals are linked if they were polled together and their returns correlate at 0.7 or more.
    Degrees and local components are computed per tile, so the full edge list is never materialized.
    """
    packed_returns = materialize(_pack_returns(compute_plausible_returns(prices)))
    summaries = materialize(_compute_tile_summaries(prices, packed_returns, block_size))
    degrees = summaries.groupBy("metal").agg(F.sum("links").alias("count"))
    edges = summaries.select(
        F.col("metal").alias("left"), F.col("reached").alias("right")
    )
    components = connected_components(edges).withColumnRenamed("node", "metal")
    sizes = components.groupBy("root").agg(F.count("*").alias("members"))
    return packed_returns.join(
        lookup_join(components, sizes, ["root"]).join(degrees, "metal"), "metal", "left"
    ).select(
        "metal",
        F.coalesce("root", "metal").alias("group_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"),
        F.coalesce("count", F.lit(0)).alias("links"),
    )


def market_factor(prices: DataFrame) -> DataFrame:
    """Compute each metal's `loading` on the dominant market factor, and that factor's explained share.

    The factor is the leading singular vector of the uncentred returns matrix, which has one row
    per metal and one column per 5-minute bucket. The rows stay distributed.
    """
    packed_returns = materialize(_pack_returns(compute_plausible_returns(prices)))
    sum_of_squares = packed_returns.agg(F.sum("energy")).first()[0]
    if not sum_of_squares:
        null = F.lit(None).cast("double")
        return packed_returns.select(
            "metal",
            "returns_seen",
            null.alias("loading"),
            null.alias("explained_share"),
        )

    buckets = get_used_column_indices(packed_returns)
    eigenvalue, singular_vector = compute_top_singular_vector(packed_returns, buckets)
    projected = with_projection(packed_returns, buckets, singular_vector, "projection")
    scale = math.copysign(
        math.sqrt(eigenvalue), projected.agg(F.sum("projection")).first()[0]
    )
    return projected.select(
        "metal",
        "returns_seen",
        (F.col("projection") / scale).alias("loading"),
        F.lit(eigenvalue / sum_of_squares).alias("explained_share"),
    )


def query_comovement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the groups of metals with correlated returns."""
    return comovement_groups(read_table(spark, folder, "raw_prices"))


def query_market_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each metal's loading on the common market factor."""
    return market_factor(read_table(spark, folder, "raw_prices"))
