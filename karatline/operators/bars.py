"""Derive ticks, OHLC bars, returns and sessions from price rows.

Bars use map-side partial aggregation, so a high-volume metal is reduced before the shuffle.
After that each metal has at most one row per period, regardless of its tick count, so the
size of a window partition over a metal's bars is bounded by the time range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from karatline.functions.prices import is_valid_price, is_spike, pct_change
from karatline.functions.times import (
    floor_time,
    period_number,
    session_ends,
    shift_time,
)
from karatline.operators.series import Order, filter_by_previous, with_previous
from karatline.rules import IMPLAUSIBLE_PCT, POLL_INTERVAL, RUN_INTERVAL, SPIKE_PCT

TICK_COLUMNS = ("event_id", "metal", "ingestion_timestamp", "price_usd")


def filter_timestamped_rows(prices: DataFrame) -> DataFrame:
    """Keep rows with a non-null metal and ingestion timestamp, which a time series requires."""
    return prices.filter(
        F.col("metal").isNotNull() & F.col("ingestion_timestamp").isNotNull()
    )


def ticks(prices: DataFrame) -> DataFrame:
    """Return valid ticks: rows with a metal, an ingestion timestamp and a finite, positive price."""
    return filter_timestamped_rows(prices).filter(is_valid_price(F.col("price_usd")))


def tick_order(tiebreaker: str = "event_id") -> Column:
    """Return the sort key for a metal's rows: ingestion timestamp, then `tiebreaker`."""
    return F.struct("ingestion_timestamp", tiebreaker)


def _order_within_metal(tiebreaker: str) -> Order:
    return Order.by_time(["metal"], "ingestion_timestamp", F.col(tiebreaker))


def _previous_tick_struct() -> Column:
    return F.struct(
        F.col("ingestion_timestamp").alias("previous_time"),
        F.col("price_usd").alias("previous_price"),
    )


def _pct_change_from_previous() -> Column:
    return pct_change("_previous.previous_price", "price_usd").alias("pct_change")


def compute_tick_changes(df: DataFrame, tiebreaker: str = "event_id") -> DataFrame:
    """Add `previous_time`, `previous_price` and `pct_change` relative to the metal's previous row.

    Duplicate rows count once.
    """
    lagged_df = with_previous(
        df, _order_within_metal(tiebreaker), _previous_tick_struct(), "_previous"
    )
    return lagged_df.select(*df.columns, "_previous.*", _pct_change_from_previous())


def find_tick_spikes(df: DataFrame, threshold: float = SPIKE_PCT) -> DataFrame:
    """Return the `compute_tick_changes` rows that move more than `threshold` percent, materialized for cheap reuse."""
    spikes = filter_by_previous(
        df.select(*TICK_COLUMNS),
        _order_within_metal("event_id"),
        _previous_tick_struct(),
        "_previous",
        is_spike(_pct_change_from_previous(), threshold),
    )
    return spikes.select(*TICK_COLUMNS, "_previous.*", _pct_change_from_previous())


def bar_aggregates(sort_key: Column) -> list[Column]:
    """Return the aggregate expressions that build an OHLC bar from price rows ordered by `sort_key`."""
    return [
        F.min_by("price_usd", sort_key).alias("open_price"),
        F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"),
        F.max_by("price_usd", sort_key).alias("close_price"),
        F.count("*").alias("row_count"),
        F.min("ingestion_timestamp").alias("first_time"),
        F.max("ingestion_timestamp").alias("last_time"),
    ]


def bar_rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up non-overlapping bars into one bar."""
    return [
        F.min_by("open_price", "first_time").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "last_time").alias("close_price"),
        F.sum("row_count").alias("row_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]


def bars(
    df: DataFrame, width: timedelta = POLL_INTERVAL, tiebreaker: str = "event_id"
) -> DataFrame:
    """Build one bar per metal and non-empty period of length `width`, keyed by `bar_start`."""
    bar_start = floor_time("ingestion_timestamp", width).alias("bar_start")
    return df.groupBy("metal", bar_start).agg(*bar_aggregates(tick_order(tiebreaker)))


def closes(prices: DataFrame) -> DataFrame:
    """Return each metal's last valid price in every 5-minute bucket that has one."""
    return bars(ticks(prices)).select("metal", "bar_start", "close_price")


def bar_window() -> WindowSpec:
    return Window.partitionBy("metal").orderBy("bar_start")


def with_bucket(bars_df: DataFrame) -> DataFrame:
    """Add `bucket`, the sequential index of each row's 5-minute period."""
    return bars_df.withColumn("bucket", period_number("bar_start", POLL_INTERVAL))


def sum_over_buckets(value: Column, start: int, end: int = 0) -> Column:
    """Sum an integer or decimal `value` over a metal's buckets `start` to `end`, relative to the current bucket.

    Subtracts two cumulative sums, which Spark updates incrementally; a sliding frame is recomputed for every row.
    """
    bucket_window = Window.partitionBy("metal").orderBy("bucket")

    def cumulative_sum(offset: int) -> Column:
        return F.coalesce(
            F.sum(value).over(
                bucket_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0),
        )

    return cumulative_sum(end) - cumulative_sum(start - 1)


def with_returns(closes_df: DataFrame) -> DataFrame:
    """Add `return_pct`, the percentage change from the previous bucket, or null if that bucket is empty."""
    is_consecutive = F.lag("bar_start").over(bar_window()) == shift_time(
        "bar_start", -POLL_INTERVAL
    )
    return_pct = pct_change(F.lag("close_price").over(bar_window()), "close_price")
    return closes_df.withColumn("return_pct", F.when(is_consecutive, return_pct))


def compute_plausible_returns(prices: DataFrame) -> DataFrame:
    """Compute 5-minute returns per metal, excluding outliers that indicate a bad price."""
    returns = with_returns(closes(prices)).drop("close_price")
    return returns.filter(F.abs("return_pct") <= IMPLAUSIBLE_PCT)


def explode_sessions(df: DataFrame, time_col: str = "bar_start") -> DataFrame:
    """Explode each row into the twelve sessions that contain it, keyed by `session_end`."""
    return df.withColumn("session_end", F.explode(session_ends(time_col)))


def group_by_metal_and_session(bars_df: DataFrame) -> GroupedData:
    """Group bars by metal and session. Repartitioning before the explode keeps the shuffle small."""
    return explode_sessions(bars_df.repartition("metal")).groupBy(
        "metal", "session_end"
    )


def build_session_bars(df: DataFrame) -> DataFrame:
    """Build one bar per metal and session, pre-aggregating to 30-minute bars before the 12x explode."""
    return group_by_metal_and_session(bars(df, RUN_INTERVAL)).agg(
        *bar_rollup_aggregates()
    )
