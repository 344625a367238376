"""The fetch job: convert landed provider responses into one message per requested metal."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from karatline.rules import MAIN_METALS
from karatline.session import cached, run_concurrently, new_scratch_dir
from karatline.sources.dataset import Dataset, stream_files
from karatline.sources.messages import FIELDS, decode_messages, encode_payload
from karatline.sources.polls import ACCEPTED, validate_polls, explode_requested_prices
from karatline.sources.schemas import POLL_RESPONSES
from karatline.sources.topics import FolderTopic, Topic
from karatline.streaming.runner import (
    DRAIN_TRIGGER,
    Pace,
    start,
    await_queries,
    write_batch,
)

FOLDER_PARTITIONS = 16
# Allows about a million entries in a poll's list of metals.
_ENTRY_BITS = 20


def build_poll_messages(entries: DataFrame) -> DataFrame:
    """Build a message for each requested metal that has a rate in the response, even a null one.

    A folder topic has no offsets, so its message ids increase with the poll id and the metal's list position.
    """
    return entries.filter(F.col("listed")).select(
        (F.shiftleft("poll_id", _ENTRY_BITS) + F.col("entry_no")).alias("message_id"),
        F.pmod("poll_id", F.lit(FOLDER_PARTITIONS))
        .cast("int")
        .alias("topic_partition"),
        F.current_timestamp().alias("broker_time"),
        encode_payload().alias("payload"),
    )


def find_poll_errors(entries: DataFrame) -> DataFrame:
    """Return rejected polls with their reasons, and metals missing from accepted polls."""
    is_rejected = F.col("outcome") != ACCEPTED
    is_absent = F.col("metal").isNotNull() & ~F.col("listed")
    reason = (
        F.when(is_rejected, F.col("outcome")).otherwise("metal_absent").alias("reason")
    )
    return entries.filter(is_rejected | is_absent).select(
        "poll_id",
        "feed_id",
        "airflow_run_id",
        "ingestion_timestamp",
        "http_status",
        reason,
        "metal",
    )


def start_publishing(
    spark: SparkSession,
    responses_path: str,
    topic: Topic,
    folder: str,
    default_metals: Sequence[str] = MAIN_METALS,
    pace: Pace = DRAIN_TRIGGER,
) -> list[StreamingQuery]:
    """Publish the responses that land at `responses_path`, and write errors to `folder/problems`.

    Progress is checkpointed in `folder`, so a rerun resumes with the unpublished responses.
    """
    checkpoint = f"{folder}/checkpoints/messages"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            explode_requested_prices(validate_polls(batch), default_metals)
        ) as entries:
            send_messages = partial(
                topic.publish, build_poll_messages(entries), checkpoint
            )
            write_errors = partial(
                write_batch, find_poll_errors(entries), f"{folder}/problems"
            )
            run_concurrently(
                batch.sparkSession,
                lambda write: write(batch_id),
                [send_messages, write_errors],
            )

    responses = stream_files(spark, responses_path, POLL_RESPONSES, pace.batch_size)
    return [start(responses.writeStream.foreachBatch(publish_batch), checkpoint, pace)]


def query_publish_poll_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all landed responses, and read the messages back."""
    output_dir = new_scratch_dir(spark, "publish")
    topic = FolderTopic(f"{output_dir}/topic")
    await_queries(
        start_publishing(
            spark, Dataset(spark, folder).path("poll_responses"), topic, output_dir
        )
    )
    return decode_messages(topic.read(spark)).select(*FIELDS)
