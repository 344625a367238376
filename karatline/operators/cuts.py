"""Range-partition large groups using boundaries taken from a sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from karatline.operators.joins import lookup_join


def compute_range_bounds(
    sample_df: DataFrame, keys: Sequence[str], sort_key: Column, num_ranges: Column
) -> DataFrame:
    """Compute `_cuts`, the sorted boundaries that split each group's sample into `num_ranges` equal-sized ranges.

    `num_ranges` may reference the keys and `_sampled`, the group's sample size. Single-range groups are omitted.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("_place")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = sample_df.select(*keys, sort_key.alias("_place")).withColumns(
        {
            "_number": F.row_number().over(ordered_window).cast("long") - 1,
            "_sampled": F.count("*").over(full_window),
        }
    )
    is_range_start = (F.col("_number") > 0) & (
        F.col("_number") * num_ranges % F.col("_sampled") < num_ranges
    )
    return (
        numbered_df.filter(is_range_start)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
    )


def with_range_index(
    df: DataFrame,
    bounds_df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    max_bounds: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the number of the group's boundaries at or below each row's `sort_key`.

    The binary search is unrolled into native expressions, which Spark compiles together with the join.
    """
    indexed_df = lookup_join(df, bounds_df, keys).withColumns(
        {"_place": sort_key, output_col: F.lit(0)}
    )
    for bit in reversed(range(max_bounds.bit_length())):
        is_bound_reached = F.get(
            "_cuts", F.col(output_col) + ((1 << bit) - 1)
        ) <= F.col("_place")
        indexed_df = indexed_df.withColumn(
            output_col,
            F.col(output_col) + F.when(is_bound_reached, 1 << bit).otherwise(0),
        )
    return indexed_df.drop("_cuts", "_place")
