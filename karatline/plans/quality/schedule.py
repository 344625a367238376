"""Schedule adherence checks for the 5-minute polls and the half-hourly analysis runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.times import (
    DAY,
    EPOCH,
    floor_time,
    timestamp_literal,
    period_number,
    shift_time,
    periods_between,
)
from karatline.operators.bars import (
    bar_window,
    explode_sessions,
    filter_timestamped_rows,
)
from karatline.rules import FRESHNESS_THRESHOLD, POLL_INTERVAL, RUN_INTERVAL
from karatline.sources.dataset import Dataset, read_table, get_time_range


def poll_gaps(prices: DataFrame) -> DataFrame:
    """Find each metal's polling gaps and count the buckets in each gap where all metals were missing.

    A gap runs from the start of its first empty 5-minute bucket to the end of its last.
    """
    polled_buckets = (
        filter_timestamped_rows(prices)
        .select(
            "metal", floor_time("ingestion_timestamp", POLL_INTERVAL).alias("bar_start")
        )
        .distinct()
    )
    gaps = polled_buckets.select(
        "metal",
        shift_time(F.lag("bar_start").over(bar_window()), POLL_INTERVAL).alias(
            "gap_start"
        ),
        F.col("bar_start").alias("gap_end"),
    ).filter(F.col("gap_start") < F.col("gap_end"))
    # Grouping by day caps each set at 288 buckets and explodes each gap to only one row per day.
    active_buckets_by_day = polled_buckets.groupBy(
        period_number("bar_start", DAY).alias("day")
    ).agg(F.collect_set("bar_start").alias("live"))
    gap_days = F.explode(
        F.sequence(period_number("gap_start", DAY), period_number("gap_end", DAY))
    )
    active_buckets_in_gap = F.filter(
        "live", lambda start: (start >= F.col("gap_start")) & (start < F.col("gap_end"))
    )
    missed_buckets = periods_between("gap_start", "gap_end", POLL_INTERVAL)
    return (
        gaps.withColumn("day", gap_days)
        .join(active_buckets_by_day, "day", "left")
        .groupBy("metal", "gap_start", "gap_end")
        .agg(
            missed_buckets.alias("missed_buckets"),
            (
                missed_buckets
                - F.sum(F.coalesce(F.array_size(active_buckets_in_gap), F.lit(0)))
            ).alias("outage_buckets"),
        )
    )


def replay_analysis_schedule(prices: DataFrame, analysis: DataFrame) -> DataFrame:
    """For each historical 30-minute slot, report if the freshness check would have passed and if a run was stored."""
    min_time, max_time = get_time_range(prices, "ingestion_timestamp")
    slot_range = (
        ((min_time - EPOCH) // RUN_INTERVAL + 1, (max_time - EPOCH) // RUN_INTERVAL + 2)
        if min_time
        else (0, 0)
    )
    schedule = prices.sparkSession.range(*slot_range).select(
        shift_time(timestamp_literal(EPOCH), RUN_INTERVAL, F.col("id")).alias("due_at")
    )
    bucket_stats = prices.groupBy(
        floor_time("ingestion_timestamp", RUN_INTERVAL).alias("bar_start")
    ).agg(
        F.count("*").alias("rows"),
        F.min("ingestion_timestamp").alias("first_time"),
        F.max("ingestion_timestamp").alias("last_time"),
    )
    is_fresh = F.col("bar_start") >= shift_time("session_end", -FRESHNESS_THRESHOLD)
    window_stats = (
        explode_sessions(bucket_stats)
        .groupBy(F.col("session_end").alias("due_at"))
        .agg(
            F.sum(F.when(is_fresh, F.col("rows"))).alias("fresh_rows"),
            F.sum("rows").alias("context_rows"),
            F.min("first_time").alias("data_window_start"),
            F.max("last_time").alias("data_window_end"),
        )
    )
    run_counts = analysis.groupBy(
        floor_time("run_at", RUN_INTERVAL).alias("due_at")
    ).agg(F.count_distinct("run_id").alias("runs_stored"))
    status = (
        F.when(F.col("fresh_rows") == 0, "skipped")
        .when(F.col("runs_stored") == 0, "missed")
        .otherwise("ran")
    )
    return (
        schedule.join(window_stats, "due_at", "left")
        .join(run_counts, "due_at", "left")
        .fillna(0, ["fresh_rows", "context_rows", "runs_stored"])
        .withColumn("status", status)
    )


def query_poll_gaps(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return each metal's polling gaps and their overlap with outages affecting all metals."""
    return poll_gaps(read_table(spark, dataset_dir, "raw_prices"))


def query_replay_analysis_schedule(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Report which half-hourly runs were skipped, missed or stored."""
    dataset = Dataset(spark, dataset_dir)
    return replay_analysis_schedule(dataset["raw_prices"], dataset["enriched_analysis"])
