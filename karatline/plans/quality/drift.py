"""Schema drift detection: track message fields and JSON types to catch changes incompatible with the price table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.json_values import (
    json_key,
    json_string,
    json_type,
    with_json_members,
)
from karatline.functions.times import utc_date
from karatline.operators.frames import with_columns_once
from karatline.sources.dataset import read_table
from karatline.sources.messages import FIELDS


def message_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the message count and `first_seen` time per arrival date, top-level field and JSON type.

    Only payloads that are complete JSON objects are counted. Duplicate keys use the last value, and a
    `declared` field that is missing from a message has the type 'absent'.
    """
    parsed = with_columns_once(
        with_json_members(messages, "payload", "members"),
        keys=F.reverse(F.map_keys("members")),
        types=F.reverse(F.transform(F.map_values("members"), json_type)),
    )
    # There are few distinct message schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        parsed.filter(F.col("keys").isNotNull())
        .groupBy(utc_date("broker_time").alias("arrival_date"), "keys", "types")
        .agg(F.count("*").alias("messages"), F.min("broker_time").alias("first_seen"))
    )
    declared_keys = F.array(*(json_key(F.lit(field)) for field in FIELDS))
    field_type = F.coalesce(
        F.get("types", F.array_position("keys", F.col("key")).cast("int") - 1),
        F.lit("absent"),
    )
    return (
        schema_counts.withColumn("key", F.explode(F.array_union("keys", declared_keys)))
        .withColumn("field_name", json_string(F.col("key")))
        .withColumns(
            {"json_type": field_type, "declared": F.col("field_name").isin(*FIELDS)}
        )
        .groupBy("arrival_date", "field_name", "json_type", "declared")
        .agg(
            F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen")
        )
    )


def query_message_schema_drift(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the topic's messages per day."""
    return message_schema_drift(read_table(spark, dataset_dir, "price_messages"))
