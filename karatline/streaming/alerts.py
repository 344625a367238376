"""Streaming alerts for price spikes and data gaps. Both need a metal's previous price, regardless of its age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.prices import is_spike
from karatline.functions.times import timestamp_literal, shift_time
from karatline.operators.bars import bar_window, bars, compute_tick_changes
from karatline.rules import FRESHNESS_THRESHOLD
from karatline.sources.dataset import newest
from karatline.streaming.periods import OPEN_PERIOD, SeriesMonitor, period_column

# Messages with the same poll time are ordered by this column.
_TIEBREAKER = "message_id"


def _detect_spikes(ticks: DataFrame) -> DataFrame:
    spikes = compute_tick_changes(ticks, _TIEBREAKER).filter(is_spike("pct_change"))
    return spikes.select(
        *ticks.columns, "previous_price", F.round("pct_change", 4).alias("pct_change")
    )


def _detect_silences(ticks: DataFrame) -> DataFrame:
    # The bar interval equals the freshness threshold, so only gaps between bars can exceed it.
    resumed_at = F.lead("first_time").over(bar_window())
    gap_end = F.coalesce(
        "resumed_at", timestamp_literal(newest(ticks, "ingestion_timestamp"))
    )
    return (
        bars(ticks, FRESHNESS_THRESHOLD, _TIEBREAKER)
        .select(
            "metal",
            F.col("last_time").alias("last_seen"),
            resumed_at.alias("resumed_at"),
            F.col("close_price").alias("last_price"),
        )
        .filter(gap_end > shift_time("last_seen", FRESHNESS_THRESHOLD))
        .withColumn(
            "period", F.coalesce(period_column("resumed_at"), F.lit(OPEN_PERIOD))
        )
    )


SPIKE_ALERTS = SeriesMonitor(evaluate=_detect_spikes)
SILENCE_ALERTS = SeriesMonitor(evaluate=_detect_silences)


def query_stream_spikes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return an alert for each message whose price moved more than 0.3% from the metal's previous price."""
    return SPIKE_ALERTS.drain_dataset(spark, dataset_dir)


def query_stream_silence_alerts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return an alert for each gap of over 30 minutes in a metal's prices, with the time they resumed."""
    return SILENCE_ALERTS.drain_dataset(spark, dataset_dir)
