"""Topic delivery checks: lost or duplicated records and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.times import timestamp_literal, seconds_between, utc_date
from karatline.operators.series import Order, with_running_max
from karatline.rules import ALLOWED_LATENESS
from karatline.session import materialize
from karatline.sources.dataset import (
    Dataset,
    newest,
    filter_polled_since,
    read_table,
    get_time_range,
)
from karatline.sources.messages import decode_messages, filter_valid_messages

_RECORD_KEY = ("airflow_run_id", "metal", "ingestion_timestamp")
# Message IDs may be sparse, so their range is split into up to this many slices. Dense slices are split further.
_ID_SLICES = 1024


def reconcile_topic_and_table(messages: DataFrame, prices: DataFrame) -> DataFrame:
    """Return records not present exactly once in both the topic and the table, within their shared time range."""
    table_end = timestamp_literal(newest(prices, "ingestion_timestamp"))
    topic_keys = materialize(
        filter_valid_messages(decode_messages(messages))
        .filter(F.col("ingestion_timestamp") <= table_end)
        .select(*_RECORD_KEY)
    )
    topic_start, _ = get_time_range(topic_keys, "ingestion_timestamp")
    table_keys = filter_polled_since(prices, timestamp_literal(topic_start)).select(
        *_RECORD_KEY
    )
    topic_count = F.col("topic_count")
    table_count = F.col("table_count")
    status = (
        F.when(table_count == 0, "lost")
        .when(topic_count == 0, "unsourced")
        .when(table_count > 1, "doubled")
        .otherwise("resent")
    )
    return (
        topic_keys.withColumn("is_message", F.lit(True))
        .unionByName(table_keys.withColumn("is_message", F.lit(False)))
        .groupBy(*_RECORD_KEY)
        .agg(
            F.count_if(F.col("is_message")).alias("topic_count"),
            F.count_if(~F.col("is_message")).alias("table_count"),
        )
        .filter((topic_count != 1) | (table_count != 1))
        .withColumn("status", status)
    )


def out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Measure message lateness against the running maximum poll time, per topic partition and day.

    Use this to choose the watermark delay for a streaming job.
    """
    timestamped_messages = materialize(
        decode_messages(messages)
        .filter(F.col("ingestion_timestamp").isNotNull())
        .select(
            "topic_partition",
            "message_id",
            utc_date("broker_time").alias("arrival_date"),
            "ingestion_timestamp",
        )
    )
    min_id, max_id = (
        timestamped_messages.agg(F.min("message_id"), F.max("message_id"))
        .fillna(0)
        .first()
    )
    slice_width = 1 << ((max_id - min_id) // _ID_SLICES).bit_length()
    arrival_order = Order(
        ["topic_partition"], F.col("message_id"), F.lit(0), slice_width
    )
    delay = seconds_between(
        "ingestion_timestamp", F.greatest("newest_before", "ingestion_timestamp")
    )
    return (
        with_running_max(
            timestamped_messages,
            arrival_order,
            F.col("ingestion_timestamp"),
            "newest_before",
        )
        .groupBy("topic_partition", "arrival_date")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(delay > 0).alias("out_of_order"),
            F.count_if(delay > ALLOWED_LATENESS.total_seconds()).alias(
                "over_10_minutes"
            ),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def query_reconcile_topic_and_table(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return records that were lost, duplicated or resent between the topic and the price table."""
    dataset = Dataset(spark, dataset_dir)
    return reconcile_topic_and_table(dataset["price_messages"], dataset["raw_prices"])


def query_out_of_order_messages(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Report out-of-order message counts and lateness per topic partition and day."""
    return out_of_order_messages(read_table(spark, dataset_dir, "price_messages"))
