"""Resampled price history per metal and the technical indicators derived from it."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from karatline.functions.prices import pct_change
from karatline.functions.times import DAY, HOUR, floor_time, shift_time, periods_between
from karatline.operators.bars import (
    bar_window,
    bars,
    closes,
    bar_rollup_aggregates,
    compute_plausible_returns,
    sum_over_buckets,
    ticks,
    with_bucket,
)
from karatline.operators.scans import scan_closes
from karatline.rules import POLL_INTERVAL, SESSION_DURATION, SPIKE_PCT
from karatline.sources.dataset import read_table

BAR_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "row_count")
_GRAINS = {"hour": HOUR, "day": DAY}
# Exponential moving average (EMA) spans, measured in 5-minute closes.
_AVERAGE_SPANS = {
    "fast_average": HOUR // POLL_INTERVAL,
    "slow_average": SESSION_DURATION // POLL_INTERVAL,
}


def price_bars(prices: DataFrame) -> DataFrame:
    """Build each metal's OHLC bar for every 5-minute bucket that has a price."""
    return bars(ticks(prices)).select("metal", "bar_start", *BAR_COLUMNS)


def bar_rollups(prices: DataFrame) -> DataFrame:
    """Build hourly and daily bars with the change from the previous close. Daily bars roll up hourly ones."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("first_time", interval).alias("bar_start"),
        )
        for grain, interval in _GRAINS.items()
    ]
    rollups = (
        bars(ticks(prices), HOUR)
        .drop("bar_start")
        .select("*", F.inline(F.array(*periods)))
        .repartition("metal", "grain")
        .groupBy("metal", "grain", "bar_start")
        .agg(*bar_rollup_aggregates())
    )
    previous_close = F.lag("close_price").over(
        Window.partitionBy("metal", "grain").orderBy("bar_start")
    )
    change = pct_change(previous_close, "close_price").alias("pct_change")
    return rollups.select("metal", "grain", "bar_start", *BAR_COLUMNS, change)


def filled_price_grid(prices: DataFrame) -> DataFrame:
    """Build a regular 5-minute series by forward-filling each close until the next one."""
    buckets_to_next = periods_between(
        "bar_start", F.lead("bar_start").over(bar_window()), POLL_INTERVAL
    )
    return (
        closes(prices)
        .withColumn("last_age", F.coalesce(buckets_to_next - 1, F.lit(0)))
        .withColumn("age_buckets", F.explode(F.sequence(F.lit(0), "last_age")))
        .select(
            "metal",
            shift_time("bar_start", POLL_INTERVAL, F.col("age_buckets")).alias(
                "bar_start"
            ),
            F.col("close_price").alias("price_usd"),
            "age_buckets",
        )
    )


def rolling_volatility(prices: DataFrame) -> DataFrame:
    """Compute the standard deviation of 5-minute returns over a trailing six-hour window."""
    decimal_return = F.col("return_pct").cast("decimal(14,13)")
    terms = {
        "returns_seen": F.lit(1),
        "total": decimal_return,
        "squares": decimal_return * decimal_return,
    }
    sums = {
        name: sum_over_buckets(term, 1 - SESSION_DURATION // POLL_INTERVAL)
        for name, term in terms.items()
    }
    count, total, sum_of_squares = (F.col(name).cast("double") for name in terms)
    stddev = F.sqrt(
        F.try_divide(
            F.greatest(sum_of_squares - total * total / count, F.lit(0.0)), count - 1
        )
    )
    return (
        with_bucket(compute_plausible_returns(prices))
        .withColumns(sums)
        .select(
            "metal",
            "bar_start",
            "return_pct",
            "returns_seen",
            stddev.alias("volatility"),
        )
    )


def _compute_moving_averages(
    starts: np.ndarray, prices: np.ndarray, steps: list[np.ndarray]
) -> dict[str, np.ndarray]:
    alphas = 2 / (np.array([*_AVERAGE_SPANS.values()])[:, None] + 1)
    averages = np.tile(prices, (len(alphas), 1))
    for idx in steps:
        averages[:, idx] = averages[:, idx - 1] + alphas * (
            prices[idx] - averages[:, idx - 1]
        )
    return {
        "start": starts,
        "close_price": prices,
        **dict(zip(_AVERAGE_SPANS, averages)),
    }


def smoothed_momentum(prices: DataFrame) -> DataFrame:
    """Compute one-hour and six-hour EMAs of closing prices over each metal's full history."""
    schema = (
        "start bigint, close_price double, fast_average double, slow_average double"
    )
    return scan_closes(closes(prices), _compute_moving_averages, schema).select(
        "metal",
        F.timestamp_micros("start").alias("bar_start"),
        "close_price",
        *_AVERAGE_SPANS
    )


def _detect_swings(
    starts: np.ndarray, prices: np.ndarray, steps: list[np.ndarray]
) -> dict[str, np.ndarray]:
    """Return each close's preceding swing candidate, with its swing number if the close confirms it, else 0."""
    candidates, (swing_counts, swing_numbers) = np.arange(len(prices)), np.zeros(
        (2, len(prices)), np.int64
    )
    for idx in steps:
        # Odd-numbered swings are highs; the sign inverts the comparisons for lows.
        candidate = candidates[idx - 1]
        sign = 1 - 2 * (swing_counts[idx - 1] % 2)
        signed_change = sign * (prices[idx] - prices[candidate])
        is_reversal = signed_change / prices[candidate] * 100 < -SPIKE_PCT
        swing_counts[idx] = swing_counts[idx - 1] + is_reversal
        swing_numbers[idx] = swing_counts[idx] * is_reversal
        candidates[idx] = np.where(is_reversal | (signed_change > 0), idx, candidate)
    swing_idx = np.roll(candidates, 1)
    return {
        "swing_no": swing_numbers,
        "start": starts[swing_idx],
        "price_usd": prices[swing_idx],
        "confirmed": starts,
    }


def price_swings(prices: DataFrame) -> DataFrame:
    """Detect each metal's alternating swing highs and lows, each confirmed by a reversal of over 0.3%."""
    schema = "swing_no bigint, start bigint, price_usd double, confirmed bigint"
    swings = scan_closes(closes(prices), _detect_swings, schema).filter(
        F.col("swing_no") > 0
    )
    return swings.select(
        "metal",
        "swing_no",
        F.when(F.col("swing_no").bitwiseAND(1) == 1, "HIGH")
        .otherwise("LOW")
        .alias("kind"),
        F.timestamp_micros("start").alias("bar_start"),
        "price_usd",
        F.timestamp_micros("confirmed").alias("confirmed_at"),
    )


def query_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return OHLC bars at the 5-minute polling interval."""
    return price_bars(read_table(spark, folder, "raw_prices"))


def query_bar_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly and daily bars with the percent change from the previous close."""
    return bar_rollups(read_table(spark, folder, "raw_prices"))


def query_filled_price_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return a regular 5-minute series per metal, forward-filled across missed polls."""
    return filled_price_grid(read_table(spark, folder, "raw_prices"))


def query_rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Return each metal's trailing six-hour volatility at every 5-minute step."""
    return rolling_volatility(read_table(spark, folder, "raw_prices"))


def query_smoothed_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fast and slow EMAs of each metal's closing prices."""
    return smoothed_momentum(read_table(spark, folder, "raw_prices"))


def query_price_swings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each metal's confirmed swing highs and lows."""
    return price_swings(read_table(spark, folder, "raw_prices"))
