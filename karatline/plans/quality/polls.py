"""Polling quality reports: failed attempts, metals omitted by the provider, and prices that were not loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.times import utc_date
from karatline.rules import MAIN_METALS
from karatline.sources.dataset import Dataset, read_table
from karatline.sources.polls import (
    ACCEPTED,
    OUTCOMES,
    validate_polls,
    explode_requested_prices,
)


def poll_failure_report(responses: DataFrame) -> DataFrame:
    """Count attempts by outcome per feed and day, along with runs that were retried or never succeeded."""
    runs = (
        validate_polls(responses)
        .groupBy(
            "feed_id",
            utc_date("ingestion_timestamp").alias("poll_date"),
            "airflow_run_id",
        )
        .agg(
            F.count("*").alias("attempts"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ),
            (F.min("ingestion_timestamp") < F.max("ingestion_timestamp")).alias(
                "retried"
            ),
        )
    )
    has_run_id = F.col("airflow_run_id").isNotNull()
    return runs.groupBy("feed_id", "poll_date").agg(
        *(F.sum(count_col).alias(count_col) for count_col in ("attempts", *OUTCOMES)),
        F.count_if(has_run_id & F.col("retried")).alias("retried_runs"),
        F.count_if(has_run_id & (F.col(ACCEPTED) == 0)).alias("failed_runs"),
    )


def missing_metals_report(
    responses: DataFrame, default_metals: Sequence[str] = MAIN_METALS
) -> DataFrame:
    """Count how often accepted responses omitted a requested metal or listed it without a price."""
    is_priced = F.col("price_usd").isNotNull()
    return (
        explode_requested_prices(
            validate_polls(responses), default_metals, keep_repeats=False
        )
        .filter(F.col("metal").isNotNull())
        .groupBy("metal")
        .agg(
            F.count("*").alias("requested"),
            F.count_if(~F.col("listed")).alias("absent"),
            F.count_if(F.col("listed") & ~is_priced).alias("unpriced"),
            F.count_if(is_priced).alias("priced"),
            F.max(F.when(is_priced, F.col("ingestion_timestamp"))).alias(
                "last_priced_at"
            ),
        )
    )


def poll_lineage(
    responses: DataFrame, prices: DataFrame, default_metals: Sequence[str] = MAIN_METALS
) -> DataFrame:
    """Count how many of each polling run's fetched prices were loaded into the price table."""
    key_cols = ["airflow_run_id", "metal"]
    run_responses = responses.filter(F.col("airflow_run_id").isNotNull())
    fetched_prices = explode_requested_prices(
        validate_polls(run_responses), default_metals
    ).filter(F.col("price_usd").isNotNull())
    # Union instead of joining so one partial aggregation matches both sides, regardless of key skew.
    load_counts = (
        fetched_prices.select(*key_cols, F.lit(True).alias("fetched"))
        .unionByName(
            prices.select(*key_cols, F.lit(True).alias("stored")),
            allowMissingColumns=True,
        )
        .groupBy(*key_cols)
        .agg(F.max("fetched").alias("fetched"), F.max("stored").alias("stored"))
        .filter(F.col("fetched"))
        .groupBy("airflow_run_id")
        .agg(
            F.count("*").alias("expected_metals"),
            F.count("stored").alias("stored_metals"),
        )
    )
    status = (
        F.when(F.col("expected_metals") == 0, "failed")
        .when(F.col("stored_metals") == 0, "not_loaded")
        .when(F.col("stored_metals") == F.col("expected_metals"), "complete")
        .otherwise("partial")
    )
    return (
        run_responses.groupBy("airflow_run_id")
        .agg(F.count_distinct("ingestion_timestamp").alias("attempts"))
        .join(load_counts, "airflow_run_id", "left")
        .fillna(0, ["expected_metals", "stored_metals"])
        .withColumn("status", status)
    )


def query_poll_failure_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Count poll attempts by outcome per feed and day."""
    return poll_failure_report(read_table(spark, dataset_dir, "poll_responses"))


def query_missing_metals_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Count how often the provider omitted each requested metal or its price."""
    return missing_metals_report(read_table(spark, dataset_dir, "poll_responses"))


def query_poll_lineage(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Report whether each polling run's prices were fully loaded into the price table."""
    dataset = Dataset(spark, dataset_dir)
    return poll_lineage(dataset["poll_responses"], dataset["raw_prices"])
