"""Audit analysis runs for late-arriving prices: those in a run's data window that were loaded after the run.

Joining runs to the prices in their windows would cause a row explosion. Instead, `aggregate_ranges` treats
each record as a point, with its poll time as `place` and its load time as `value`, and each window as a range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.operators.ranges import aggregate_ranges
from karatline.session import materialize
from karatline.sources.dataset import Dataset

# Sentinels for null load and run times, in microseconds. A record is never late if either time is unknown.
_BEFORE_ALL, _AFTER_ALL = -(1 << 62), 1 << 62


def late_context_audit(analysis: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each run's `window_records` and `late_records` counts, and its window's latest load time, `complete_at`.

    A record is one metal's price from one poll, deduplicated to its earliest load time. It is late if it was
    loaded after the run. All three columns are null if the run's window has no start or no end.
    """
    runs = materialize(
        analysis.groupBy("run_id").agg(
            F.min("run_at").alias("run_at"),
            F.unix_micros(F.min("data_window_start")).alias("first"),
            F.unix_micros(F.max("data_window_end")).alias("last"),
        )
    )
    load_times = materialize(
        prices.filter(F.col("ingestion_timestamp").isNotNull())
        .groupBy(
            "airflow_run_id",
            "metal",
            F.unix_micros("ingestion_timestamp").alias("place"),
        )
        .agg(
            F.coalesce(F.unix_micros(F.min("processed_at")), F.lit(_BEFORE_ALL)).alias(
                "value"
            )
        )
        .select("place", "value")
    )
    windows = runs.withColumn(
        "limit", F.coalesce(F.unix_micros("run_at"), F.lit(_AFTER_ALL))
    )
    default_count = F.when(F.col("first").isNotNull() & F.col("last").isNotNull(), 0)
    return runs.join(
        aggregate_ranges(load_times, windows, "run_id"), "run_id", "left"
    ).select(
        "run_id",
        "run_at",
        F.coalesce("inside", default_count).alias("window_records"),
        F.coalesce("above", default_count).alias("late_records"),
        F.timestamp_micros(F.nullif("greatest", F.lit(_BEFORE_ALL))).alias(
            "complete_at"
        ),
    )


def query_late_context_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the prices in each run's data window that were loaded after the run."""
    dataset = Dataset(spark, folder)
    return late_context_audit(dataset["enriched_analysis"], dataset["raw_prices"])
