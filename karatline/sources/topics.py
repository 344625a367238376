"""File-backed and Kafka topics. Both expose the same four message columns."""

from dataclasses import dataclass
from typing import Protocol
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.sources import files
from karatline.sources.dataset import stream_files
from karatline.sources.schemas import PRICE_MESSAGES

_KAFKA_SCHEME = "kafka://"
# Maximum partition count supported when encoding offset and partition into one message ID.
_MAX_PARTITIONS = 1 << 16


class Topic(Protocol):
    def subscribe(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        """Stream messages, starting from the earliest."""

    def publish(self, messages: DataFrame, checkpoint: str, batch_id: int) -> None:
        """Publish a micro-batch from the stream checkpointed at `checkpoint`. The batch may be a replay."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, with exactly-once delivery. Batch size is measured in files."""

    path: str

    def subscribe(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        return stream_files(spark, self.path, PRICE_MESSAGES, batch_size)

    def publish(self, messages: DataFrame, checkpoint: str, batch_id: int) -> None:
        """Stage the files, then move them into the topic. Replaying a staged batch only moves the remaining files."""
        spark = messages.sparkSession
        marker_path = f"{checkpoint}/staged_batch.json"
        staging_path = f"{self.path}/_staging/{uuid5(NAMESPACE_URL, files.qualify_path(spark, checkpoint))}"
        if files.read_metadata_file(spark, marker_path) != batch_id:
            messages.select(*PRICE_MESSAGES.names).write.parquet(
                staging_path, mode="overwrite"
            )
            files.write_note(spark, marker_path, batch_id)
        files.move_data_files(spark, staging_path, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(PRICE_MESSAGES).parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Batch size is measured in messages. Spark's Kafka sink provides at-least-once delivery.
    """

    servers: str
    name: str

    def subscribe(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split a hot partition's offset range across multiple tasks.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        if batch_size:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, checkpoint: str, batch_id: int) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        messages.select(F.col("payload").alias("value")).write.format("kafka").options(
            **options
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        (F.col("offset") * _MAX_PARTITIONS + F.col("partition")).alias("message_id"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("payload"),
    )


def topic_at(address: str) -> Topic:
    """Return a Kafka topic for `kafka://host:port/name`, or a file-backed topic for any other path."""
    if address.startswith(_KAFKA_SCHEME):
        servers, _, name = address.removeprefix(_KAFKA_SCHEME).rpartition("/")
        return KafkaTopic(servers, name)
    return FolderTopic(address)
