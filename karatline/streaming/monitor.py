"""Shared logic for streaming monitors: message validation, quarantine and micro-batch processing.

Lateness is determined from the message alone, and monitors never finalize a period. Results are
therefore independent of batch sizes, restarts and partition lag. This rules out watermarks, which
advance with the fastest partition and drop records from slower ones.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from karatline.functions.prices import is_valid_price
from karatline.functions.times import shift_time
from karatline.operators.frames import create_literal_df
from karatline.rules import ALLOWED_LATENESS
from karatline.session import cached, short_lived_intermediates, new_scratch_dir
from karatline.sources.dataset import Dataset, read_parquet_or_empty
from karatline.sources.messages import (
    apply_rejection_rules,
    decode_messages,
    get_rejected_messages,
    filter_valid_messages,
    drop_valid_payloads,
)
from karatline.sources.schemas import PRICE_MESSAGES, QUARANTINE
from karatline.sources.topics import FolderTopic, Topic
from karatline.streaming.runner import (
    DRAIN_TRIGGER,
    Pace,
    start,
    await_queries,
    write_batch,
)


def screen_records(messages: DataFrame) -> DataFrame:
    """Decode messages, also rejecting those that have no poll time or exceed the allowed lateness."""
    is_late = F.col("broker_time") > shift_time("ingestion_timestamp", ALLOWED_LATENESS)
    return apply_rejection_rules(
        decode_messages(messages),
        no_time=F.col("ingestion_timestamp").isNull(),
        late=is_late,
    )


def screen_ticks(messages: DataFrame) -> DataFrame:
    """Apply `screen_records`, and also require a metal and a positive price."""
    return _validate_ticks(screen_records(messages))


def screen_ticks_of_any_age(messages: DataFrame) -> DataFrame:
    return _validate_ticks(
        apply_rejection_rules(
            decode_messages(messages), no_time=F.col("ingestion_timestamp").isNull()
        )
    )


def _validate_ticks(decoded: DataFrame) -> DataFrame:
    return apply_rejection_rules(
        decoded,
        no_metal=F.col("metal").isNull(),
        bad_price=~is_valid_price(F.col("price_usd")),
    )


def empty_message_batch(spark: SparkSession) -> DataFrame:
    """Return an empty batch of decoded messages, from which a monitor derives its table schemas."""
    return decode_messages(create_literal_df(spark, PRICE_MESSAGES))


@dataclass(frozen=True, kw_only=True)
class Monitor(ABC):
    """Base class for monitors that incrementally update a table at `output_dir/result` from a topic."""

    screen: Callable[[DataFrame], DataFrame] = screen_ticks

    @abstractmethod
    def apply(self, valid_messages: DataFrame, batch_id: int, output_dir: str) -> None:
        """Update the result with a micro-batch. After a failure, this is retried with the same batch."""

    @abstractmethod
    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the current result, including the latest periods."""

    def start(
        self,
        spark: SparkSession,
        topic: Topic,
        output_dir: str,
        trigger: Pace = DRAIN_TRIGGER,
    ) -> list[StreamingQuery]:
        """Start the monitor, or resume it from its checkpoint."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(
                drop_valid_payloads(self.screen(batch))
            ) as messages, short_lived_intermediates():
                write_batch(
                    get_rejected_messages(messages), f"{output_dir}/set_aside", batch_id
                )
                self.apply(filter_valid_messages(messages), batch_id, output_dir)

        writer = topic.subscribe(spark, trigger.batch_size).writeStream.foreachBatch(
            process_batch
        )
        return [start(writer, f"{output_dir}/checkpoint", trigger)]

    def set_aside(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the messages rejected by `screen`, with their rejection reasons."""
        return read_parquet_or_empty(
            spark, f"{output_dir}/set_aside", QUARANTINE
        ).select(*QUARANTINE.names)

    def drain_dataset(self, spark: SparkSession, dataset_dir: str) -> DataFrame:
        """Process all messages in a dataset and return the result."""
        output_dir = new_scratch_dir(spark, "monitor")
        await_queries(
            self.start(
                spark,
                FolderTopic(Dataset(spark, dataset_dir).path("price_messages")),
                output_dir,
            )
        )
        return self.read(spark, output_dir)
