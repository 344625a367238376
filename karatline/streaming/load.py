"""Streaming job that loads valid messages into the price table and quarantines the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from karatline.session import cached, new_scratch_dir
from karatline.sources.dataset import Dataset, read_table
from karatline.sources.messages import (
    to_price_rows,
    decode_messages,
    get_rejected_messages,
    drop_valid_payloads,
)
from karatline.sources.schemas import QUARANTINE, RAW_PRICES
from karatline.sources.tables import DatePartitionedTable, price_table, quarantine_table
from karatline.sources.topics import FolderTopic, Topic
from karatline.streaming.runner import (
    DRAIN_TRIGGER,
    Pace,
    start_batch_writer,
    await_queries,
)


def store_messages(
    decoded: DataFrame,
    prices: DatePartitionedTable,
    quarantine: DatePartitionedTable,
    is_repeat: bool,
) -> None:
    """Append valid messages to `prices` and rejected ones to `quarantine`. On replay, skip existing rows."""
    outputs = (
        (prices, to_price_rows(decoded, F.current_timestamp()), "event_id"),
        (quarantine, get_rejected_messages(decoded), "message_id"),
    )
    for table, df, key in outputs:
        if is_repeat:
            table.append_missing(df, [key])
        else:
            table.append(df)


def start_loading(
    spark: SparkSession,
    topic: Topic,
    prices: DatePartitionedTable,
    quarantine: DatePartitionedTable,
    checkpoint: str,
    pace: Pace = DRAIN_TRIGGER,
) -> list[StreamingQuery]:
    """Load every valid message from `topic` into `prices` exactly once, no matter how late it arrives.

    Spark commits a batch only after it is written, so no messages are lost. Event IDs are
    deterministic, so a replayed batch skips the rows already stored.
    """

    def process_batch(batch: DataFrame, is_repeat: bool) -> None:
        with cached(drop_valid_payloads(decode_messages(batch))) as decoded:
            store_messages(decoded, prices, quarantine, is_repeat)
        # Micro-batches run in a cloned session, so refresh the table in the caller's session too.
        prices.update_catalog(spark)

    return start_batch_writer(
        topic.subscribe(spark, pace.batch_size), process_batch, checkpoint, pace
    )


def query_load_price_stream(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Load the whole topic into a new price table and return its contents."""
    output_dir = new_scratch_dir(spark, "load")
    topic = FolderTopic(Dataset(spark, dataset_dir).path("price_messages"))
    prices = price_table(f"{output_dir}/raw_prices")
    await_queries(
        start_loading(
            spark,
            topic,
            prices,
            quarantine_table(f"{output_dir}/quarantine"),
            f"{output_dir}/checkpoint",
        )
    )
    return prices.read(spark).select(
        "message_id", *RAW_PRICES.names, prices.date_column
    )


def query_message_quarantine(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Write rejected messages and their rejection reasons to a new quarantine table and return its contents."""
    quarantine = quarantine_table(new_scratch_dir(spark, "quarantine"))
    quarantine.create(
        get_rejected_messages(
            decode_messages(read_table(spark, dataset_dir, "price_messages"))
        )
    )
    return quarantine.read(spark).select(*QUARANTINE.names)
