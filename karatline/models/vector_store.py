"""A vector store that is refreshed incrementally from the price table by embedding only missing lines."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.prices import pct_change
from karatline.functions.times import timestamp_literal, shift_time, start_of_day
from karatline.models.embeddings import (
    TRAINING_PARTITIONS,
    Encoder,
    NetworkEncoder,
    build_question_lines,
)
from karatline.operators.bars import TICK_COLUMNS, ticks
from karatline.operators.frames import repartition_if_small
from karatline.operators.series import as_of_join
from karatline.plans.answers.parsing import Questions, load_questions
from karatline.plans.market.snapshot import filter_lookback
from karatline.plans.retrieval.lines import context_line
from karatline.plans.retrieval.search import (
    ALL_QUESTIONS,
    find_nearest_lines,
    get_question_targets,
)
from karatline.rules import SESSION_DURATION
from karatline.session import DENSE_COMPRESSION, materialize, new_scratch_dir
from karatline.sources.dataset import (
    Dataset,
    newest,
    read_parquet_or_empty,
    get_time_range,
)
from karatline.sources.schemas import QUESTION_VECTORS
from karatline.sources.tables import DatePartitionedTable, vector_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorStore:
    """Manages a dataset's `context_vectors` (partitioned by ingestion date) and `question_vectors` tables.

    All vectors must come from the same `encoder`, which defaults to the one saved in the dataset folder.
    A new store trains and saves a Word2Vec model on its initial load, using `training_parts` partitions.
    """

    data: Dataset
    encoder: Encoder | None = None
    training_parts: int = TRAINING_PARTITIONS

    @property
    def lines(self) -> DatePartitionedTable:
        return vector_table(self.data.path("context_vectors"))

    def refresh(
        self,
        prices: DataFrame,
        questions: Questions,
        since: datetime | None = None,
        load_no: int | None = None,
    ) -> int:
        """Embed valid prices that have no vector yet, including late arrivals, and return the number added.

        With `since`, only rows loaded at or after that time are considered, and only their date partitions
        are read. Stored vectors are immutable, so a refresh is idempotent and safe to rerun after a failure.
        """
        incoming_df = ticks(
            prices.filter(F.col("processed_at") >= timestamp_literal(since))
            if since
            else prices
        )
        missing_df = self._without_vector(incoming_df.select(*TICK_COLUMNS))
        min_timestamp, _ = get_time_range(missing_df, "ingestion_timestamp")
        if min_timestamp is None:
            return 0
        # The join's single shuffle also deduplicates the rows and co-locates them by date.
        session_open_df = as_of_join(
            missing_df,
            ticks(filter_lookback(prices, min_timestamp)),
            keys=["metal"],
            at=shift_time("ingestion_timestamp", -SESSION_DURATION),
            probe_id=F.col("event_id"),
            name="opening",
            forward=True,
            in_ranges=True,
        ).select(*TICK_COLUMNS, F.col("opening.price").alias("session_open"))
        new_df = materialize(session_open_df, DENSE_COMPRESSION)
        repartitioned_df = repartition_if_small(new_df, ranges_of="ingestion_timestamp")
        encoder = self.encoder or self._saved_encoder(
            _to_context_lines(repartitioned_df)
        )
        self._add_questions(questions, encoder)
        self.lines.append(
            repartitioned_df,
            widen=lambda df: encoder(_to_context_lines(df)).withColumn(
                "load_no", F.lit(load_no)
            ),
        )
        return new_df.count()

    def retrieve(self, as_of: datetime | None) -> DataFrame:
        """Return the 15 lines from the six hours before `as_of` that are nearest to the combined questions."""
        target = get_question_targets(self.data["question_vectors"], ALL_QUESTIONS)
        return find_nearest_lines(
            filter_lookback(self.lines.read(self.data.spark), as_of), target
        )

    def _without_vector(self, incoming_df: DataFrame) -> DataFrame:
        """Return rows not yet stored. Skip the anti-join and materialization if their date partitions are empty."""
        existing_df = self.lines.read_dates(
            self.data.spark, self.lines.dates_of(incoming_df)
        )
        return (
            incoming_df
            if existing_df.isEmpty()
            else materialize(
                incoming_df.join(existing_df, "event_id", "anti"), DENSE_COMPRESSION
            )
        )

    def _add_questions(self, questions: Questions, encoder: Encoder) -> None:
        spark = self.data.spark
        path = self.data.path("question_vectors")
        missing_df = build_question_lines(spark, questions).join(
            read_parquet_or_empty(spark, path, QUESTION_VECTORS), "topic", "anti"
        )
        if not missing_df.isEmpty():
            encoder(missing_df).select(*QUESTION_VECTORS.names).write.parquet(
                path, mode="append"
            )

    def _saved_encoder(self, lines: DataFrame) -> NetworkEncoder:
        if saved_encoder := NetworkEncoder.of_store(self.data):
            return saved_encoder
        if "context_vectors" in self.data or "question_vectors" in self.data:
            raise ValueError(
                f"{self.data.folder} holds vectors of another encoder; give that one."
            )
        return NetworkEncoder.fit(lines, self.data, self.training_parts)


def _to_context_lines(df: DataFrame) -> DataFrame:
    """Replace `session_open` with the percentage change since the open and the context line text."""
    session_change = pct_change("session_open", "price_usd")
    return df.withColumns(
        {"session_pct_change": session_change, "line": context_line()}
    ).drop("session_open")


def query_refresh_vector_store(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a store with all but the last day's loads, load that day incrementally, and return the contents."""
    dataset = Dataset(spark, folder)
    store = VectorStore(Dataset(spark, new_scratch_dir(spark, "vector-store")))
    prices = dataset["raw_prices"]
    questions = load_questions(dataset)
    last_day = start_of_day(newest(ticks(prices), "processed_at"))
    loads = (
        prices.filter(F.col("processed_at") < timestamp_literal(last_day)),
        None,
    ), (prices, last_day)
    for load_no, (loaded_df, since) in enumerate(loads, 1):
        if num_added := store.refresh(loaded_df, questions, since, load_no):
            nearest_lines = (
                store.retrieve(newest(ticks(loaded_df), "ingestion_timestamp"))
                .orderBy("rank")
                .collect()
            )
            logger.info(
                "Load %d added %d lines; nearest: %s",
                load_no,
                num_added,
                [row.event_id for row in nearest_lines],
            )
    return store.lines.read(spark).select(
        "event_id",
        "load_no",
        "metal",
        "ingestion_timestamp",
        "price_usd",
        "session_pct_change",
        "embedding",
    )
