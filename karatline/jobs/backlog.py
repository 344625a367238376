"""Process a topic's backlog in batches of a fixed record count, independent of file boundaries."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from karatline.operators.joins import lookup_join
from karatline.operators.series import Order, with_running_sum
from karatline.session import materialize, new_scratch_dir
from karatline.sources.dataset import read_parquet_or_empty, read_table
from karatline.sources.messages import decode_messages, drop_valid_payloads
from karatline.sources.tables import DatePartitionedTable, price_table, quarantine_table
from karatline.streaming.load import store_messages

_LOG_SCHEMA = (
    "batch_no bigint, topic_partition int, loaded bigint, rejected bigint, last_message_id bigint, waiting bigint, "
    "position struct<broker_time: timestamp, message_id: bigint>"
)
_BATCHES_PER_SLICE = 1 << 16


def drain_backlog(
    messages: DataFrame,
    prices: DatePartitionedTable,
    quarantine: DatePartitionedTable,
    log_path: str,
    batch_size: int,
) -> DataFrame:
    """Load messages in arrival order, `batch_size` valid messages per batch, and return the full batch log.

    The log has one row per batch and topic partition, with the `loaded` and `rejected` counts, the
    highest message id and the remaining backlog (`waiting`). A batch is logged only after its rows are written.
    A rerun resumes after each partition's logged position and skips rows written by an interrupted batch.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive.")
    spark = messages.sparkSession
    log_schema = StructType.fromDDL(_LOG_SCHEMA)
    batch_log = read_parquet_or_empty(spark, log_path, log_schema)
    first_batch_no = (batch_log.agg(F.max("batch_no")).first()[0] or 0) + 1
    batches = _assign_batches(
        _filter_unprocessed_messages(messages, batch_log), first_batch_no, batch_size
    )
    log_entries = materialize(_build_log_entries(batches))
    for batch_no in range(
        first_batch_no, (log_entries.agg(F.max("batch_no")).first()[0] or 0) + 1
    ):
        batch, log_entry = (
            df.filter(F.col("batch_no") == batch_no) for df in (batches, log_entries)
        )
        store_messages(batch, prices, quarantine, is_repeat=batch_no == first_batch_no)
        # Write a single file so the batch's log entry is committed atomically.
        log_entry.drop("batch_no").coalesce(1).write.parquet(
            f"{log_path}/batch_no={batch_no}", mode="overwrite"
        )
    return (
        read_parquet_or_empty(spark, log_path, log_schema)
        .select(*log_schema.names)
        .drop("position")
    )


def _filter_unprocessed_messages(
    messages: DataFrame, batch_log: DataFrame
) -> DataFrame:
    positions = batch_log.groupBy("topic_partition").agg(
        F.max("position").alias("position")
    )
    is_unprocessed = F.col("position").isNull() | (
        F.struct("broker_time", "message_id") > F.col("position")
    )
    return (
        lookup_join(messages, materialize(positions), ["topic_partition"])
        .filter(is_unprocessed)
        .drop("position")
    )


def _assign_batches(
    messages: DataFrame, first_batch_no: int, batch_size: int
) -> DataFrame:
    """Decode messages and assign `batch_no`. The result is stored in order, so each batch scans only its own range."""
    decoded = materialize(drop_valid_payloads(decode_messages(messages)))
    arrival_order = Order.by_time([], "broker_time", F.col("message_id"))
    with_counts = with_running_sum(
        decoded, arrival_order, F.col("reason").isNull().cast("bigint"), "valid_before"
    )
    batch_offset = F.call_function(
        "div", F.coalesce("valid_before", F.lit(0)), F.lit(batch_size)
    )
    return materialize(
        with_counts.withColumn("batch_no", batch_offset + first_batch_no)
    )


def _build_log_entries(batches: DataFrame) -> DataFrame:
    entries = batches.groupBy("batch_no", "topic_partition").agg(
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count("reason").alias("rejected"),
        F.max("message_id").alias("last_message_id"),
        F.max(F.struct("broker_time", "message_id")).alias("position"),
    )
    reverse_order = Order(
        ["topic_partition"],
        F.col("batch_no"),
        F.lit(0),
        _BATCHES_PER_SLICE,
        descending=True,
    )
    with_backlog = with_running_sum(
        materialize(entries),
        reverse_order,
        F.col("loaded") + F.col("rejected"),
        "waiting",
    )
    return with_backlog.fillna({"waiting": 0})


def query_drain_topic_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole topic into a new price table in about four batches and return the batch log."""
    messages = read_table(spark, folder, "price_messages")
    output_dir = new_scratch_dir(spark, "backlog")
    tables = price_table(f"{output_dir}/raw_prices"), quarantine_table(
        f"{output_dir}/quarantine"
    )
    return drain_backlog(
        messages, *tables, f"{output_dir}/log", max(math.ceil(messages.count() / 4), 4)
    )
