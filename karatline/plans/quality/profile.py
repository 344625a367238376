"""Daily profiles of the price table: data quality, volume and latency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.prices import is_valid_price
from karatline.functions.statistics import quantile_estimates
from karatline.functions.times import seconds_between, shift_time, utc_date
from karatline.rules import ALLOWED_LATENESS
from karatline.sources.dataset import read_table

# A sketch retains 2 ** 14 hashes: counts are exact up to that cardinality and within about 0.8% above it.
_SKETCH_SIZE_LOG2 = 14


def price_table_quality(prices: DataFrame) -> DataFrame:
    """Count duplicate and replayed rows, invalid prices, missing fields and late loads per day and metal."""
    is_late = F.col("processed_at") > shift_time(
        "ingestion_timestamp", ALLOWED_LATENESS
    )
    # Rows with the same event ID are duplicates, so each ID belongs to exactly one record.
    records = prices.groupBy(
        "metal", "price_usd", "api_timestamp", "ingestion_timestamp", "airflow_run_id"
    ).agg(
        F.count("*").alias("rows"),
        F.count_distinct("event_id").alias("events"),
        F.count_if(is_late).alias("late_rows"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return records.groupBy(
        utc_date("ingestion_timestamp").alias("ingestion_date"), "metal"
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") - F.col("events")).alias("repeated_rows"),
        F.sum(F.col("events") - 1).alias("replayed_rows"),
        count_rows_where(~is_valid_price(F.col("price_usd"))).alias("bad_prices"),
        count_rows_where(F.col("api_timestamp").isNull()).alias("no_api_time"),
        count_rows_where(F.col("airflow_run_id").isNull()).alias("no_run_id"),
        F.sum("late_rows").alias("late_rows"),
    )


def estimate_distinct_counts(prices: DataFrame) -> DataFrame:
    """Estimate distinct polls, metals and records per day, plus a grand total row with a null date.

    The table is read once and only sketches are shuffled. Theta sketches are used because
    their merged estimate is unaffected by row order or duplicates.
    """
    columns_by_metric = {
        "polls": ["airflow_run_id"],
        "metals": ["metal"],
        "records": ["airflow_run_id", "metal"],
    }

    def build_sketch(columns: list[str]) -> Column:
        all_non_null = F.concat(*columns).isNotNull()
        return F.theta_sketch_agg(
            F.when(all_non_null, F.xxhash64(*columns)), _SKETCH_SIZE_LOG2
        )

    daily_sketches = (
        prices.filter(F.col("ingestion_timestamp").isNotNull())
        .groupBy(utc_date("ingestion_timestamp").alias("ingestion_date"))
        .agg(
            F.count("*").alias("rows"),
            *(
                build_sketch(columns).alias(name)
                for name, columns in columns_by_metric.items()
            ),
        )
    )
    return daily_sketches.rollup("ingestion_date").agg(
        F.sum("rows").alias("row_count"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_SIZE_LOG2)).alias(
                name
            )
            for name in columns_by_metric
        ),
    )


def compute_latency_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate daily quantiles of quote age at poll time and of poll-to-load delay."""
    latency_by_stage = {
        "quote_age": seconds_between("api_timestamp", "ingestion_timestamp"),
        "load_delay": seconds_between("ingestion_timestamp", "processed_at"),
    }
    return (
        prices.select(
            utc_date("ingestion_timestamp").alias("ingestion_date"),
            *(seconds.alias(stage) for stage, seconds in latency_by_stage.items()),
        )
        .unpivot("ingestion_date", list(latency_by_stage), "stage", "seconds")
        .filter(F.col("seconds").isNotNull())
        .groupBy("ingestion_date", "stage")
        .agg(
            F.count("*").alias("row_count"),
            F.max("seconds").alias("max_seconds"),
            *quantile_estimates("seconds"),
        )
    )


def query_price_table_quality(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return the price table's data quality metrics per day and metal."""
    return price_table_quality(read_table(spark, dataset_dir, "raw_prices"))


def query_approx_distinct_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Estimate distinct polls, metals and records, per day and overall."""
    return estimate_distinct_counts(read_table(spark, dataset_dir, "raw_prices"))


def query_approx_latency_quantiles(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Estimate quantiles of quote age and load delay per day."""
    return compute_latency_quantiles(read_table(spark, dataset_dir, "raw_prices"))
