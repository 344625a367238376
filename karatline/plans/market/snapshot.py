"""Point-in-time market snapshots: data freshness checks and each metal's session performance."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.prices import is_finite, session_pct_change, trend_icon
from karatline.functions.times import timestamp_literal, seconds_between, shift_time
from karatline.operators.bars import bar_aggregates, tick_order, filter_timestamped_rows
from karatline.operators.joins import lookup_join
from karatline.operators.ranking import salted_sort
from karatline.rules import FRESHNESS_THRESHOLD, SESSION_DURATION
from karatline.sources.dataset import newest, filter_polled_since, read_table


def filter_lookback(
    prices: DataFrame, as_of: datetime | None, lookback: timedelta = SESSION_DURATION
) -> DataFrame:
    """Return rows polled at or after `as_of` minus `lookback`. No upper bound is applied."""
    return filter_polled_since(prices, shift_time(timestamp_literal(as_of), -lookback))


def check_freshness(
    prices: DataFrame, as_of: datetime | None, max_age: timedelta = FRESHNESS_THRESHOLD
) -> DataFrame:
    """Return a single row indicating whether any price is recent enough to run an analysis."""
    fresh_count = filter_lookback(prices, as_of, max_age).agg(
        F.count("*").alias("row_count")
    )
    return fresh_count.select(
        timestamp_literal(as_of).alias("as_of"),
        "row_count",
        (F.col("row_count") > 0).alias("has_new_data"),
    )


def stale_series(
    prices: DataFrame, as_of: datetime | None, max_age: timedelta = FRESHNESS_THRESHOLD
) -> DataFrame:
    """Check freshness per metal, returning its latest ingestion timestamp and whether it is stale."""
    is_fresh = F.col("ingestion_timestamp") >= shift_time(
        timestamp_literal(as_of), -max_age
    )
    freshness_stats = (
        filter_timestamped_rows(prices)
        .groupBy("metal")
        .agg(
            F.max("ingestion_timestamp").alias("last_seen"),
            F.count_if(is_fresh).alias("fresh_rows"),
        )
    )
    return freshness_stats.select(
        "metal",
        "last_seen",
        seconds_between("last_seen", timestamp_literal(as_of)).alias("silent_seconds"),
        "fresh_rows",
        (F.col("fresh_rows") == 0).alias("is_stale"),
    )


def get_session_prices(
    prices: DataFrame, as_of: datetime | None, lookback: timedelta = SESSION_DURATION
) -> DataFrame:
    """Return rows in the lookback window with a finite price. Zero and negative prices are retained."""
    return filter_lookback(prices, as_of, lookback).filter(
        is_finite(F.col("price_usd"))
    )


def with_session_open(df: DataFrame, session_prices: DataFrame) -> DataFrame:
    """Add `session_open`, each metal's first price in `session_prices`. Null metals form a single group.

    Uses an aggregation and a join instead of a window partitioned by metal to avoid sorting entire series.
    """
    open_prices = session_prices.groupBy("metal").agg(
        F.min_by("price_usd", tick_order()).alias("session_open")
    )
    return lookup_join(df, open_prices, ["metal"])


def compute_session_changes(
    prices: DataFrame, as_of: datetime | None, lookback: timedelta = SESSION_DURATION
) -> DataFrame:
    """Return the session's prices, oldest first, with the percent change from each metal's session open."""
    session_prices = get_session_prices(prices, as_of, lookback)
    change = session_pct_change("session_open", "price_usd").alias("session_pct_change")
    changes = with_session_open(session_prices, session_prices).select(
        "metal", "price_usd", "ingestion_timestamp", change
    )
    return salted_sort(changes, "ingestion_timestamp", "metal")


def market_snapshot(
    prices: DataFrame,
    as_of: datetime | None,
    lookback: timedelta = SESSION_DURATION,
    tie: str = "event_id",
) -> DataFrame:
    """Each metal's newest price, session change and trend icon, best performer first."""
    session_bars = (
        get_session_prices(prices, as_of, lookback)
        .groupBy("metal")
        .agg(*bar_aggregates(tick_order(tie)))
    )
    change = session_pct_change("open_price", "close_price")
    return session_bars.select(
        "metal",
        F.col("close_price").alias("price_usd"),
        change.alias("session_pct_change"),
        F.col("last_time").alias("ingestion_timestamp"),
        trend_icon(change).alias("trend_icon"),
    ).orderBy(F.desc_nulls_last("session_pct_change"), "metal")


def query_gate_new_data(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether any price was polled in the 30 minutes before the latest load."""
    prices = read_table(spark, folder, "raw_prices")
    return check_freshness(prices, newest(prices, "processed_at"))


def query_stale_series(spark: SparkSession, folder: str) -> DataFrame:
    """Flag metals with no data in the 30 minutes up to the latest poll."""
    prices = read_table(spark, folder, "raw_prices")
    return stale_series(
        prices, newest(filter_timestamped_rows(prices), "ingestion_timestamp")
    )


def query_session_pct_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last six hours of prices with their percent change from the session open."""
    prices = read_table(spark, folder, "raw_prices")
    return compute_session_changes(prices, newest(prices, "ingestion_timestamp"))


def query_market_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each metal's newest price and its change over the last six hours."""
    prices = read_table(spark, folder, "raw_prices")
    return market_snapshot(prices, newest(prices, "ingestion_timestamp"))
