"""Parse model replies into one answer per question."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.replies import split_reply_loosely, extract_numbered_item
from karatline.rules import DEFAULT_QUESTIONS, NO_ANSWER
from karatline.sources.dataset import Dataset, collect_constant_rows

# Maps question number to question text, in the order the questions are asked.
Questions = Mapping[int, str]

_RUN_COLUMNS = ("run_id", "run_at", "data_window_start", "data_window_end")


def load_questions(dataset: Dataset) -> Questions:
    """Load the dataset's questions, falling back to the defaults if the table is missing."""
    if "analysis_questions" not in dataset:
        return DEFAULT_QUESTIONS
    return dict(
        sorted(
            (row.question_no, row.question)
            for row in collect_constant_rows(dataset["analysis_questions"])
        )
    )


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Return one reply per run. Rows with the same run id are exact duplicates, so any one can be kept."""
    return replies.distinct()


def parse_replies(replies: DataFrame, questions: Questions) -> DataFrame:
    """Return one row per reply and question, with `loose_answer` and `anchored_answer` (null if missing).

    Column pruning skips whichever parser the caller does not use.
    """
    item_cols = {
        f"item_{number}": extract_numbered_item("reply", number) for number in questions
    }
    question_structs = F.array(
        *(
            F.struct(
                F.lit(number).cast("long").alias("question_no"),
                F.lit(text).alias("question"),
            )
            for number, text in questions.items()
        )
    )
    anchored = F.coalesce(
        *(
            F.when(F.col("question_no") == number, F.col(f"item_{number}"))
            for number in questions
        )
    )
    return (
        replies.withColumns({"pieces": split_reply_loosely("reply"), **item_cols})
        .select("*", F.inline(question_structs))
        .select(
            *_RUN_COLUMNS,
            "question_no",
            "question",
            F.get("pieces", (F.col("question_no") - 1).cast("int")).alias(
                "loose_answer"
            ),
            anchored.alias("anchored_answer"),
        )
    )


def build_analysis_rows(
    replies: DataFrame, questions: Questions, anchored: bool
) -> DataFrame:
    """Convert replies to analysis table rows, filling missing answers with N/A."""
    answer = F.coalesce(
        "anchored_answer" if anchored else "loose_answer", F.lit(NO_ANSWER)
    )
    return parse_replies(replies, questions).select(
        *_RUN_COLUMNS, "question_no", "question", answer.alias("answer")
    )


def split_answers_anchored(replies: DataFrame, questions: Questions) -> DataFrame:
    """Split each run's reply by item number, so that a price within a sentence cannot misalign the answers."""
    return parse_replies(deduplicate_replies(replies), questions).select(
        "run_id",
        "question_no",
        "run_at",
        F.coalesce("anchored_answer", F.lit(NO_ANSWER)).alias("answer"),
        F.col("anchored_answer").isNotNull().alias("answered"),
    )


def parser_disagreements(replies: DataFrame, questions: Questions) -> DataFrame:
    """Return the answers that the loose parser drops, truncates, misaligns or extracts without an item marker."""
    loose = F.col("loose_answer")
    anchored = F.col("anchored_answer")
    mismatch_type = (
        F.when(loose.isNull(), "lost")
        .when(anchored.isNull(), "unmarked")
        .when(anchored.startswith(loose), "cut")
        .otherwise("shifted")
    )
    return (
        parse_replies(deduplicate_replies(replies), questions)
        .filter(~loose.eqNullSafe(anchored))
        .select("run_id", "question_no", loose, anchored, mismatch_type.alias("kind"))
    )


def query_split_answers_anchored(spark: SparkSession, folder: str) -> DataFrame:
    """Split each reply by item number into one answer per question."""
    dataset = Dataset(spark, folder)
    return split_answers_anchored(dataset["model_replies"], load_questions(dataset))


def query_parser_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the answers on which the loose and anchored parsers disagree."""
    dataset = Dataset(spark, folder)
    return parser_disagreements(dataset["model_replies"], load_questions(dataset))
