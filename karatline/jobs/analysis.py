"""Half-hourly market analysis: check freshness, retrieve context, call the model and store its answers."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import NAMESPACE_OID, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.text import stable_id
from karatline.functions.times import EPOCH, timestamp_literal, to_micros, utc_date
from karatline.jobs.language_models import Model, replay_model
from karatline.operators.bars import TICK_COLUMNS
from karatline.plans.answers.parsing import (
    Questions,
    build_analysis_rows,
    load_questions,
)
from karatline.plans.market.snapshot import (
    check_freshness,
    filter_lookback,
    get_session_prices,
    with_session_open,
)
from karatline.plans.retrieval.prompts import concat_nearest_first, prompt_text
from karatline.plans.retrieval.search import (
    ALL_QUESTIONS,
    NEAREST_FIRST,
    Targets,
    get_question_targets,
    with_distances,
)
from karatline.rules import RETRIEVAL_TOP_K
from karatline.session import materialize, new_scratch_dir
from karatline.sources.dataset import Dataset, newest, get_time_range
from karatline.sources.tables import DatePartitionedTable, analysis_table, reply_table

logger = logging.getLogger(__name__)

DEFAULT_INSTRUCTION = "Answer as a market analyst, in numbered items from '1. ' on, with nothing before them."


@dataclass(frozen=True)
class MarketAnalysis:
    """Analysis job configured with questions, a model, and output tables for raw replies and parsed answers."""

    questions: Questions
    target: Targets
    model: Model
    replies: DatePartitionedTable
    analysis: DatePartitionedTable
    instruction: str = DEFAULT_INSTRUCTION
    anchored: bool = False

    def run(
        self, prices: DataFrame, vectors: DataFrame, as_of: datetime | None
    ) -> str | None:
        """Analyse the session before `as_of` and return the run id, or None if there are no fresh prices.

        Retries are idempotent: the id is derived from `as_of` and the reply is stored before parsing,
        so a retry resumes the same run and skips the model call if a reply already exists.
        """
        spark = prices.sparkSession
        if not check_freshness(prices, as_of).first().has_new_data:
            logger.info("No fresh price as of %s; the run is skipped.", as_of)
            return None
        as_of = as_of.replace(tzinfo=as_of.tzinfo or UTC)
        run_id = str(
            uuid5(NAMESPACE_OID, f"market analysis {to_micros(as_of - EPOCH)}")
        )

        def read_stored_reply() -> DataFrame:
            return self.replies.read_range(spark, as_of).filter(
                F.col("run_id") == run_id
            )

        if read_stored_reply().isEmpty():
            run_cols = {
                "run_id": F.lit(run_id),
                "run_at": timestamp_literal(max(as_of, datetime.now(UTC))),
            }
            self.replies.append(
                self.model(self.prompt(prices, vectors, as_of).withColumns(run_cols))
            )
        self.analysis.append_missing(
            build_analysis_rows(read_stored_reply(), self.questions, self.anchored),
            ["run_id"],
        )
        return run_id

    def prompt(
        self, prices: DataFrame, vectors: DataFrame, as_of: datetime
    ) -> DataFrame:
        """Return one row with the `prompt`, `retrieved_ids` and data window for the session before `as_of`.

        Only the session's vectors are scored. A date-partitioned vector store is pruned to the session's dates.
        """
        context_df = filter_lookback(prices, as_of)
        start, end = get_time_range(context_df, "ingestion_timestamp")
        pruned_df = (
            filter_lookback(vectors, as_of)
            if "ingestion_date" in vectors.columns
            else vectors
        )
        embedded_df = (
            context_df.select(*TICK_COLUMNS)
            .distinct()
            .join(pruned_df.select("event_id", "embedding"), "event_id")
        )
        top_k_df = (
            with_distances(embedded_df, self.target, RETRIEVAL_TOP_K)
            .orderBy(*NEAREST_FIRST)
            .limit(RETRIEVAL_TOP_K)
        )
        return with_session_open(top_k_df, get_session_prices(prices, as_of)).agg(
            prompt_text(self.questions, self.instruction).alias("prompt"),
            concat_nearest_first("event_id", ",").alias("retrieved_ids"),
            timestamp_literal(start).alias("data_window_start"),
            timestamp_literal(end).alias("data_window_end"),
        )


def generate_replies(
    prompts: DataFrame, model: Model, replies: DatePartitionedTable
) -> None:
    """Send each stored session prompt to the model and save the reply with `run_at` set to the session end.

    Replies are written one day at a time and answered runs are skipped, so an interrupted job loses
    at most one day's batch of replies. Pending prompts are first materialized in time order, so
    each daily batch reads only its own prompts.
    """
    spark = prompts.sparkSession
    run_cols = {
        "run_id": stable_id("prompted run", F.unix_micros("session_end")),
        "run_at": F.col("session_end"),
    }
    pending_df = prompts.withColumns(run_cols).join(
        replies.read(spark), "run_id", "anti"
    )
    runs_df = materialize(
        pending_df.withColumn("day", utc_date("run_at")).orderBy("run_at")
    )
    for day in sorted(replies.dates_of(runs_df)):
        replies.append(model(runs_df.filter(F.col("day") == day)))


def query_run_market_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run one analysis as of the last load, replaying the latest stored reply instead of calling a model."""
    dataset = Dataset(spark, folder)
    output_dir = new_scratch_dir(spark, "analysis")
    job = MarketAnalysis(
        load_questions(dataset),
        get_question_targets(dataset["question_vectors"], ALL_QUESTIONS),
        replay_model(dataset["model_replies"]),
        reply_table(f"{output_dir}/model_replies"),
        analysis_table(f"{output_dir}/enriched_analysis"),
    )
    prices_df = dataset["raw_prices"]
    job.run(prices_df, dataset["context_vectors"], newest(prices_df, "processed_at"))
    result_df = job.analysis.read(spark).join(
        job.replies.read(spark).select("run_id", "retrieved_ids"), "run_id"
    )
    return result_df.select(
        "question_no",
        "question",
        "answer",
        "run_id",
        "run_at",
        "data_window_start",
        "data_window_end",
        "retrieved_ids",
    )
