"""Sliding six-hour session metrics over the full history, evaluated every 30 minutes or at every tick."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from karatline.functions.prices import momentum, pct_change, session_pct_change, trend
from karatline.functions.times import shift_time, periods_between
from karatline.operators.bars import (
    TICK_COLUMNS,
    bars,
    group_by_metal_and_session,
    build_session_bars,
    ticks,
)
from karatline.operators.series import self_as_of_join
from karatline.plans.market.history import BAR_COLUMNS
from karatline.rules import RUN_INTERVAL, SESSION_DURATION
from karatline.sources.dataset import read_table


def session_windows(prices: DataFrame) -> DataFrame:
    """Compute each metal's OHLC prices and percent change for sessions ending every 30 minutes."""
    return build_session_bars(ticks(prices)).select(
        "metal",
        "session_end",
        *BAR_COLUMNS,
        F.col("first_time").alias("data_window_start"),
        F.col("last_time").alias("data_window_end"),
        session_pct_change("open_price", "close_price").alias("session_pct_change"),
    )


def half_session_change_aggregates() -> list[Column]:
    """Build aggregates over a session's 30-minute bars for the percent change in each half of the session."""
    is_first_half = F.col("bar_start") < shift_time(
        "session_end", -SESSION_DURATION / 2
    )

    def change_where(condition: Column) -> Column:
        bar_start = F.when(condition, F.col("bar_start"))
        return pct_change(
            F.min_by("open_price", bar_start), F.max_by("close_price", bar_start)
        )

    return [
        change_where(is_first_half).alias("first_half_pct"),
        change_where(~is_first_half).alias("second_half_pct"),
    ]


def half_session_momentum(prices: DataFrame) -> DataFrame:
    """Classify momentum by whether each metal moved more in the second half of a session than in the first."""
    half_changes = (
        group_by_metal_and_session(bars(ticks(prices), RUN_INTERVAL))
        .agg(*half_session_change_aggregates())
        .filter(
            F.col("first_half_pct").isNotNull() & F.col("second_half_pct").isNotNull()
        )
    )
    return half_changes.withColumn(
        "momentum", momentum("first_half_pct", "second_half_pct")
    )


def final_trend(prices: DataFrame) -> DataFrame:
    """Label each metal's sessions UP, DOWN or SIDEWAYS, and count consecutive sessions with the same trend."""
    change = pct_change("open_price", "close_price")
    trends = build_session_bars(ticks(prices)).select(
        "metal",
        "session_end",
        "open_price",
        "close_price",
        change.alias("pct_change"),
        trend(change).alias("trend"),
    )
    metal_window = Window.partitionBy("metal").orderBy("session_end")
    continues_streak = (
        F.lag("session_end").over(metal_window)
        == shift_time("session_end", -RUN_INTERVAL)
    ) & (F.lag("trend").over(metal_window) == F.col("trend"))
    streak_start = F.max("fresh_start").over(metal_window)
    return (
        trends.withColumn(
            "fresh_start",
            F.when(continues_streak, None).otherwise(F.col("session_end")),
        )
        .withColumn(
            "streak", periods_between(streak_start, "session_end", RUN_INTERVAL) + 1
        )
        .drop("fresh_start")
    )


def rolling_session_change(prices: DataFrame) -> DataFrame:
    """Compute the session percent change as of each tick, as the snapshot reported it when that tick was the latest."""
    price_ticks = ticks(prices).select(*TICK_COLUMNS)
    session_start = shift_time("ingestion_timestamp", -SESSION_DURATION)
    with_open = self_as_of_join(
        price_ticks, keys=["metal"], at=session_start, name="opening", forward=True
    )
    return with_open.select(
        *TICK_COLUMNS,
        F.col("opening.price").alias("session_open"),
        session_pct_change("opening.price", "price_usd").alias("session_pct_change"),
    )


def query_session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each metal's six-hour session bars at 30-minute intervals."""
    return session_windows(read_table(spark, folder, "raw_prices"))


def query_half_session_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each metal's momentum was accelerating or cooling in each session."""
    return half_session_momentum(read_table(spark, folder, "raw_prices"))


def query_final_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each metal's trend and streak length per session."""
    return final_trend(read_table(spark, folder, "raw_prices"))


def query_rolling_session_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return every tick with its percent change over the preceding six hours."""
    return rolling_session_change(read_table(spark, folder, "raw_prices"))
