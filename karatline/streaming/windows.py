"""Streaming results windowed by poll time: distinct records, bars, sessions, ratios and spike breadth."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from karatline.functions.prices import (
    pct_change,
    session_pct_change,
    spike_pattern,
    trend,
)
from karatline.functions.times import floor_time, shift_time
from karatline.operators.bars import group_by_metal_and_session, with_returns
from karatline.operators.ranking import latest_per_key
from karatline.plans.market.gold import gold_silver_aggregates
from karatline.rules import (
    GOLD,
    POLL_INTERVAL,
    RUN_INTERVAL,
    SESSION_DURATION,
    SILVER,
    SPIKE_PCT,
)
from karatline.streaming.monitor import screen_records
from karatline.streaming.periods import (
    PERIOD,
    RecordMonitor,
    WindowMonitor,
    period_column,
)

_POLL_KEY = ("airflow_run_id", "ingestion_timestamp")


def _partial_bars(ticks: DataFrame, width: timedelta = POLL_INTERVAL) -> DataFrame:
    """Aggregate a batch into partial bars. First and last ticks are kept as structs, so partials merge in any order."""
    tick = F.struct("ingestion_timestamp", "message_id", "price_usd")
    return (
        ticks.groupBy(
            "metal", floor_time("ingestion_timestamp", width).alias("bar_start")
        )
        .agg(
            F.min(tick).alias("first"),
            F.max(tick).alias("last"),
            F.max("price_usd").alias("high_price"),
            F.min("price_usd").alias("low_price"),
            F.count("*").alias("message_count"),
        )
        .select("*", period_column("bar_start"))
    )


def _merge_partial_bars(shares: GroupedData) -> DataFrame:
    return shares.agg(
        F.min("first")["price_usd"].alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max("last")["price_usd"].alias("close_price"),
        F.sum("message_count").alias("message_count"),
    )


def _compute_bars(shares: DataFrame) -> DataFrame:
    return _merge_partial_bars(shares.groupBy("metal", "bar_start")).select(
        "*", period_column("bar_start")
    )


def _compute_sessions(shares: DataFrame) -> DataFrame:
    return _merge_partial_bars(group_by_metal_and_session(shares)).select(
        "metal",
        "session_end",
        "open_price",
        "close_price",
        "message_count",
        session_pct_change("open_price", "close_price").alias("session_pct_change"),
        trend(pct_change("open_price", "close_price")).alias("trend"),
        period_column(shift_time("session_end", -RUN_INTERVAL)),
    )


def _compute_spike_breadth(shares: DataFrame) -> DataFrame:
    return_pct = F.col("return_pct")
    pattern = spike_pattern(
        F.col("spiking_up") + F.col("spiking_down"), F.col("metals_compared")
    )
    return (
        with_returns(_compute_bars(shares))
        .filter(return_pct.isNotNull())
        .groupBy("bar_start")
        .agg(
            F.count("*").alias("metals_compared"),
            F.count_if(return_pct > SPIKE_PCT).alias("spiking_up"),
            F.count_if(return_pct < -SPIKE_PCT).alias("spiking_down"),
        )
        .select("*", pattern.alias("pattern"), period_column("bar_start"))
    )


def _get_latest_pair_quotes(ticks: DataFrame) -> DataFrame:
    pair_ticks = ticks.filter(
        F.col("metal").isin(GOLD, SILVER) & F.col("airflow_run_id").isNotNull()
    )
    quotes = pair_ticks.select(*_POLL_KEY, "metal", "message_id", "price_usd")
    return latest_per_key(quotes, [*_POLL_KEY, "metal"], F.col("message_id")).select(
        "*", period_column("ingestion_timestamp")
    )


def _compute_ratios(sides: DataFrame) -> DataFrame:
    # Unlike a stream-stream join, aggregating per poll emits an unmatched price without waiting for the other metal.
    ratio = (F.col("xau_price") / F.col("xag_price")).alias("ratio")
    return (
        sides.groupBy(*_POLL_KEY)
        .agg(*gold_silver_aggregates("message_id"))
        .select("*", ratio, period_column("ingestion_timestamp"))
    )


DISTINCT_RECORDS = RecordMonitor(screen=screen_records)
LIVE_BARS = WindowMonitor(condense=_partial_bars, evaluate=_compute_bars)
LIVE_SESSIONS = WindowMonitor(
    condense=partial(_partial_bars, width=RUN_INTERVAL),
    evaluate=_compute_sessions,
    reach=SESSION_DURATION // PERIOD - 1,
)
LIVE_RATIOS = WindowMonitor(condense=_get_latest_pair_quotes, evaluate=_compute_ratios)
SPIKE_BREADTH = WindowMonitor(
    condense=_partial_bars, evaluate=_compute_spike_breadth, reach=1
)


def query_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic and return its deduplicated on-time records."""
    return DISTINCT_RECORDS.drain_dataset(spark, folder)


def query_stream_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic and return 5-minute OHLC bars."""
    return LIVE_BARS.drain_dataset(spark, folder)


def query_stream_session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic and return each metal's change and trend over six-hour windows sliding every 30 minutes."""
    return LIVE_SESSIONS.drain_dataset(spark, folder)


def query_stream_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic and return each poll's gold and silver prices and their ratio."""
    return LIVE_RATIOS.drain_dataset(spark, folder)


def query_stream_spike_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic and return how many metals spiked up or down in each 5-minute window."""
    return SPIKE_BREADTH.drain_dataset(spark, folder)
