"""Salted sorting, top-N rows per group, and exact medians."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from karatline.operators.joins import lookup_join
from karatline.operators.series import Order, with_running_sum

# Scales the logarithm of any positive double to a bigint that preserves its sort order.
_LOG_SCALE = 1e15


def salted_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort with the input partition id as a salt, so that rows with equal sort keys can span several tasks."""
    return df.orderBy(*order_by, F.spark_partition_id())


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rank`.

    For limits up to 1,000, Spark applies the limit within each input partition before the
    shuffle, so a single task never receives all of a large group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column, *agg_exprs: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key, plus any additional aggregates."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order_by).alias("_row"), *agg_exprs
    )
    return latest.select("*", "_row.*").drop("_row")


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of a positive column and the row `count` per group.

    Spark's built-in `median` holds a group's values in one task's memory. This instead counts
    the distinct values, ranks them in slices, and keeps only the middle one or two.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("tally"))
    order = Order(
        keys,
        F.floor(F.log(value_col) * _LOG_SCALE),
        F.col(value_col),
        slice_width=1 << 62,
    )
    ranked = with_running_sum(value_counts, order, F.col("tally"), "below")
    count_below = F.coalesce("below", F.lit(0))
    half_count = F.col("count") / 2
    return (
        lookup_join(ranked, df.groupBy(*keys).count(), keys)
        .filter(
            (count_below <= half_count) & (count_below + F.col("tally") >= half_count)
        )
        .groupBy(*keys, "count")
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias("median"))
    )
