"""Encode, decode and validate price messages: one flat JSON object per metal and poll."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karatline.functions.json_values import (
    json_number,
    json_string,
    json_text,
    with_json_object,
)
from karatline.functions.text import stable_id
from karatline.functions.times import parse_iso_time
from karatline.operators.frames import with_columns_once

FIELDS = (
    "metal",
    "price_usd",
    "api_timestamp",
    "ingestion_timestamp",
    "airflow_run_id",
)
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def encode_payload() -> Column:
    """Serialize the `FIELDS` columns to a JSON payload, with ISO 8601 timestamps in UTC."""
    return F.to_json(F.struct(*FIELDS), _JSON_OPTIONS)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into the `FIELDS` columns and add a rejection `reason`, null for valid messages.

    Only the price is required. Other fields become null if missing or malformed, and
    unknown fields are ignored.
    """
    record = F.col("_record")
    decoded = with_columns_once(
        with_json_object(messages, "payload", "_record", FIELDS),
        metal=json_text(record["metal"]),
        price_usd=json_number(record["price_usd"]),
        api_timestamp=parse_iso_time(json_string(record["api_timestamp"])),
        ingestion_timestamp=parse_iso_time(json_string(record["ingestion_timestamp"])),
        airflow_run_id=json_text(record["airflow_run_id"]),
        reason=F.when(record.isNull(), "unreadable").when(
            record["price_usd"].isNull(), "missing_price"
        ),
    )
    return apply_rejection_rules(
        decoded.drop("_record"), price_not_number=F.col("price_usd").isNull()
    )


def apply_rejection_rules(decoded: DataFrame, **rules: Column) -> DataFrame:
    """Set `reason` to the name of the first matching rule for messages not already rejected."""
    reasons = (F.when(condition, reason) for reason, condition in rules.items())
    return decoded.withColumn("reason", F.coalesce("reason", *reasons))


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull())


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Null out valid payloads to reduce the cached batch size. Rejected payloads are kept for quarantine."""
    return decoded.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that have a rejection `reason`, in the quarantine table schema."""
    rejected = with_json_object(
        decoded.filter(F.col("reason").isNotNull()), "payload", "_record", ["metal"]
    )
    metal = F.coalesce(json_string(F.col("_record.metal")), F.lit("UNKNOWN")).alias(
        "metal"
    )
    return rejected.select("message_id", "broker_time", "reason", metal, "payload")


def to_price_rows(decoded: DataFrame, loaded_at: Column) -> DataFrame:
    """Convert valid messages to price table rows.

    Event IDs are deterministic and include a content hash, since message IDs can collide across topics.
    """
    event_id = stable_id(
        "message", "message_id", F.xxhash64("topic_partition", *FIELDS)
    )
    return filter_valid_messages(decoded).select(
        "message_id",
        event_id.alias("event_id"),
        *FIELDS,
        loaded_at.alias("processed_at")
    )
