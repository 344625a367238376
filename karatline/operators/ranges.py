"""Aggregate points over many overlapping ranges without a range join.

Positions (`place`) and values are each split into quantile bins of roughly equal row count. The two
position bins containing a range's endpoints are searched at point level. The position bins between
them are aggregated in the value bin containing the range's `limit`, where each position bin has one
weighted summary point for all lower value bins and one for all higher ones. Each point is therefore
shuffled at most twice, and each range is searched at most three times.

Both kinds of bin use the same numbering. Odd bins contain only a boundary value and are never
searched, so a very frequent position or value does not cause task skew.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from karatline.operators.joins import lookup_join
from karatline.operators.series import get_rows_per_slice

_POINT = ("place", "value", "weight")
_BOUNDS = ("first", "last", "limit")


def aggregate_ranges(points: DataFrame, ranges: DataFrame, key: str) -> DataFrame:
    """Aggregate the points in each non-empty range, returning one row per `key`.

    The result has the point count (`inside`), the count over the limit (`above`) and the maximum value (`greatest`).

    `points` has `place` and `value` columns. `ranges` has inclusive `first` and `last` bounds on `place`, and a
    `limit` threshold on `value`. All must be non-null bigints. Both DataFrames are scanned several times.
    """
    spark = points.sparkSession
    ranges = ranges.filter(F.col("first") <= F.col("last"))
    num_quantiles = math.ceil(
        (points.count() + 2 * ranges.count()) / get_rows_per_slice(spark)
    )
    num_quantiles = max(num_quantiles, spark.sparkContext.defaultParallelism)
    position_bin = _build_quantile_binner(
        points.select("place").union(
            ranges.select(F.explode(F.array("first", "last")))
        ),
        num_quantiles,
    )
    value_bin = _build_quantile_binner(
        points.select("value").union(ranges.select("limit")), num_quantiles
    )
    points = points.withColumns(
        {
            "stripe": position_bin("place"),
            "band": value_bin("value"),
            "weight": F.lit(1).cast("long"),
        }
    )
    ranges = ranges.withColumns(
        {
            "left": position_bin("first"),
            "right": position_bin("last"),
            "band": value_bin("limit"),
        }
    )

    endpoint_bins = F.explode(F.array_distinct(F.array("left", "right"))).alias("zone")
    endpoint_stats = _aggregate_within_zones(
        points.select(F.col("stripe").alias("zone"), *_POINT),
        ranges.select(endpoint_bins, key, *_BOUNDS),
    )

    binned_points = points.select(
        F.col("band").alias("zone"), F.col("stripe").alias("place"), "value", "weight"
    )
    interior_bounds = F.struct(
        (F.col("left") + 1 - F.col("left") % 2).alias("first"),
        (F.col("right") - 1 + F.col("right") % 2).alias("last"),
        "limit",
    )
    interiors = ranges.select(
        key,
        (F.col("band") + F.col("band") % 2).alias("zone"),
        interior_bounds.alias("middle"),
    )
    # Deduplicate to avoid skew: ranges with the same limit share a value bin, but have few distinct interiors.
    distinct_interiors = interiors.drop(key).distinct().select("*", "middle.*")
    distinct_stats = _aggregate_within_zones(
        binned_points.unionByName(
            _build_summary_points(binned_points, 2 * num_quantiles)
        ),
        distinct_interiors,
    )
    interior_stats = lookup_join(
        interiors.drop("zone"), distinct_stats, ["middle"], "inner"
    ).drop("middle")
    agg_exprs = (
        F.sum("inside").alias("inside"),
        F.sum("above").alias("above"),
        F.max("greatest").alias("greatest"),
    )
    return endpoint_stats.unionByName(interior_stats).groupBy(key).agg(*agg_exprs)


def _build_quantile_binner(
    df: DataFrame, num_quantiles: int
) -> Callable[[str], Column]:
    """Return a UDF that maps a value to its quantile bin. Approximate boundaries affect only load balancing."""
    probabilities = [i / num_quantiles for i in range(num_quantiles)]
    quantiles = df.agg(
        F.percentile_approx(df[0], probabilities, 20 * num_quantiles)
    ).first()[0]
    boundaries = np.unique(np.array(quantiles or [], np.int64))

    @F.arrow_udf("bigint")
    def assign_bin(column: pa.Array) -> pa.Array:
        values = np.asarray(column.fill_null(0))
        return pa.array(
            np.searchsorted(boundaries, values)
            + np.searchsorted(boundaries, values, "right")
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return assign_bin.asNondeterministic()


def _build_summary_points(points: DataFrame, last_zone: int) -> DataFrame:
    """Summarise the lower and higher zones of each `zone` and `place` as one weighted point each, at their maximum value."""
    zone_stats = points.groupBy("place", "zone").agg(
        F.max("value").alias("value"), F.sum("weight").alias("weight")
    )
    zone = F.col("zone")
    prefix_window = Window.partitionBy("place").orderBy("zone")
    suffix_window = prefix_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    summary_specs = [
        (prefix_window, zone + 1, F.lead(zone, default=last_zone).over(prefix_window)),
        (suffix_window, F.lag(zone, default=0).over(prefix_window), zone - 1),
    ]
    lower, higher = (
        zone_stats.select(
            "place",
            F.max("value").over(window).alias("value"),
            F.sum("weight").over(window).alias("weight"),
            F.when(first <= last, F.sequence(first, last)).alias("zones"),
        )
        for window, first, last in summary_specs
    )
    return lower.union(higher).select(F.explode("zones").alias("zone"), *_POINT)


def _aggregate_within_zones(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Aggregate each range over the points in the same `zone`. Odd zones and empty ranges are omitted."""
    key_schema = ranges.drop("zone", *_BOUNDS).schema

    def aggregate_zone(zone_points: pa.Table, zone_ranges: pa.Table) -> pa.Table:
        positions, values, weights = map(
            np.asarray, zone_points.select(_POINT).sort_by("place").columns
        )
        first, last, thresholds = map(np.asarray, zone_ranges.select(_BOUNDS).columns)
        low = np.searchsorted(positions, first)
        high = np.searchsorted(positions, last, "right")
        non_empty = np.flatnonzero(low < high)
        stats = _aggregate_slices(
            values, weights, low[non_empty], high[non_empty], thresholds[non_empty]
        )
        return pa.table(
            {
                **{
                    name: zone_ranges[name].take(non_empty) for name in key_schema.names
                },
                **stats,
            }
        )

    grouped_points, grouped_ranges = (
        df.filter(F.col("zone") % 2 == 0).groupBy("zone") for df in (points, ranges)
    )
    output_schema = (
        StructType([*key_schema])
        .add("inside", "long")
        .add("above", "long")
        .add("greatest", "long")
    )
    return grouped_points.cogroup(grouped_ranges).applyInArrow(
        aggregate_zone, output_schema
    )


def _aggregate_slices(
    values: np.ndarray,
    weights: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    thresholds: np.ndarray,
) -> dict[str, np.ndarray]:
    """Aggregate each `values[low:high]` with a bottom-up merge sort tree, using at most two blocks per level."""
    unique_values, ranks = np.unique(values, return_inverse=True)
    first_rank_above = np.searchsorted(unique_values, thresholds, "right")
    block_ids = np.arange(len(values))
    counts, counts_above, max_ranks = np.zeros((3, len(low)), np.int64)
    while (is_active := low < high).any():
        keys = block_ids * len(unique_values) + ranks
        order = np.argsort(keys, kind="stable")
        keys, ranks, weights = keys[order], ranks[order], weights[order]
        prefix_sums = np.append(0, np.cumsum(weights))
        for bound, block in (low, low), (high, high - 1):
            selected = np.flatnonzero(is_active & (bound % 2 == 1))
            search_keys = (
                block[selected] * len(unique_values) + rank
                for rank in (0, first_rank_above[selected], len(unique_values))
            )
            start, split, stop = (
                np.searchsorted(keys, search_key) for search_key in search_keys
            )
            counts[selected] += prefix_sums[stop] - prefix_sums[start]
            counts_above[selected] += prefix_sums[stop] - prefix_sums[split]
            max_ranks[selected] = np.maximum(max_ranks[selected], ranks[stop - 1])
        low = (low + 1) // 2
        high = high // 2
        block_ids = block_ids // 2
    return {
        "inside": counts,
        "above": counts_above,
        "greatest": unique_values[max_ranks],
    }
