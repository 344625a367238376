"""Parse incoming model replies and append them to the analysis table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from karatline.plans.answers.parsing import (
    Questions,
    build_analysis_rows,
    deduplicate_replies,
    load_questions,
)
from karatline.session import cached, new_scratch_dir
from karatline.sources.dataset import Dataset, stream_files
from karatline.sources.schemas import ENRICHED_ANALYSIS, MODEL_REPLIES
from karatline.sources.tables import DatePartitionedTable, analysis_table
from karatline.streaming.runner import (
    DRAIN_TRIGGER,
    Pace,
    start_batch_writer,
    await_queries,
)


def start_appending_answers(
    spark: SparkSession,
    replies_path: str,
    questions: Questions,
    analysis: DatePartitionedTable,
    checkpoint: str,
    anchored: bool = False,
    pace: Pace = DRAIN_TRIGGER,
) -> list[StreamingQuery]:
    """Append one row per question for each reply that lands at `replies_path`.

    Replies are deduplicated by run ID against the table itself, no matter how late a duplicate
    arrives. A run's rows are produced by one task and written to one file, which is committed
    atomically.
    """

    def process_batch(batch: DataFrame, _is_repeat: bool) -> None:
        with cached(batch) as replies:
            analysis.append_missing(
                build_analysis_rows(deduplicate_replies(replies), questions, anchored),
                ["run_id"],
            )

    return start_batch_writer(
        stream_files(spark, replies_path, MODEL_REPLIES, pace.batch_size),
        process_batch,
        checkpoint,
        pace,
    )


def query_append_analysis_rows(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Parse all replies into a new analysis table and return its contents."""
    dataset = Dataset(spark, dataset_dir)
    output_dir = new_scratch_dir(spark, "answers")
    analysis = analysis_table(f"{output_dir}/enriched_analysis")
    questions = load_questions(dataset)
    await_queries(
        start_appending_answers(
            spark,
            dataset.path("model_replies"),
            questions,
            analysis,
            f"{output_dir}/checkpoint",
        )
    )
    run_id_column, *other_columns = ENRICHED_ANALYSIS.names
    return analysis.read(spark).select(
        run_id_column, "question_no", *other_columns, analysis.date_column
    )
