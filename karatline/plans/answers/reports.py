"""Saved reports on the analysis table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from karatline.functions.replies import extract_topic
from karatline.functions.text import strip
from karatline.functions.times import utc_date
from karatline.operators.ranking import salted_sort
from karatline.rules import NO_ANSWER, QUESTIONS_PER_RUN, TOPICS
from karatline.sources.dataset import read_table
from karatline.sources.schemas import ENRICHED_ANALYSIS

# Case-sensitive LIKE patterns that match every wording of a question.
MOMENTUM_QUESTION = "%momentum accelerating or cooling%"
RATIO_QUESTION = "%XAU/XAG%ratio%"
SENTIMENT_QUESTION = "%Risk-On%"
# Keywords used to classify the answers to the momentum and sentiment questions.
MOMENTUM_VERDICTS = ("accelerating", "cooling")
SENTIMENT_VERDICTS = ("risk-on", "risk-off")


def latest_session(analysis: DataFrame) -> DataFrame:
    """Return all rows of the latest run, oldest first. Ties between runs are broken by the greatest run id."""
    latest_run = (
        analysis.orderBy(F.desc("run_at"), F.desc("run_id")).select("run_id").first()
    )
    # A literal id enables predicate pushdown, and clustering by run lets the scan skip other runs.
    is_latest = F.col("run_id") == F.lit(latest_run.run_id if latest_run else None)
    return salted_sort(
        analysis.filter(is_latest).select(*ENRICHED_ANALYSIS.names), "run_at"
    )


def get_answer_history(
    analysis: DataFrame, question_pattern: str, output_col: str
) -> DataFrame:
    """Return the answers to questions matching a LIKE pattern as `output_col`, newest first."""
    answers = analysis.filter(F.col("question").like(question_pattern))
    return salted_sort(
        answers.select("run_at", F.col("answer").alias(output_col)), F.desc("run_at")
    )


def momentum_tracker(analysis: DataFrame) -> DataFrame:
    return get_answer_history(analysis, MOMENTUM_QUESTION, "momentum_analysis")


def ratio_history(analysis: DataFrame) -> DataFrame:
    return get_answer_history(analysis, RATIO_QUESTION, "ratio_analysis")


def incomplete_sessions(
    analysis: DataFrame, expected_count: int = QUESTIONS_PER_RUN
) -> DataFrame:
    """Return runs with fewer rows than expected, newest first. Use `answer_audit` to also validate their content."""
    return (
        analysis.groupBy("run_id")
        .agg(F.min("run_at").alias("run_at"), F.count("*").alias("completed_questions"))
        .filter(F.col("completed_questions") < expected_count)
        .withColumn("failed_questions", expected_count - F.col("completed_questions"))
        .orderBy(F.desc("run_at"), "run_id")
    )


def answer_audit(
    analysis: DataFrame, expected_count: int = QUESTIONS_PER_RUN
) -> DataFrame:
    """Count each run's rows, distinct questions, blank answers, and answers missing their topic keyword."""
    is_blank = strip(F.coalesce("answer", F.lit(""))).isin("", NO_ANSWER)
    is_off_topic = ~is_blank & ~F.lower("answer").contains(extract_topic("question"))
    is_healthy = (
        (F.col("row_count") == expected_count)
        & (F.col("questions") == expected_count)
        & (F.col("blank_answers") + F.col("off_topic_answers") == 0)
    )
    return (
        analysis.groupBy("run_id")
        .agg(
            F.min("run_at").alias("run_at"),
            F.count("*").alias("row_count"),
            F.count_distinct("question").alias("questions"),
            F.count_if(is_blank).alias("blank_answers"),
            F.count_if(is_off_topic).alias("off_topic_answers"),
        )
        .withColumn("healthy", is_healthy)
    )


def sessions_wide(analysis: DataFrame) -> DataFrame:
    """Pivot to one row per run with an answer column for each of the five topics, regardless of question wording."""
    answer_or_null = F.nullif("answer", F.lit(NO_ANSWER))
    answer_cols = {
        f"{topic}_answer": F.max(F.when(F.col("topic") == topic, answer_or_null))
        for topic in TOPICS
    }
    return (
        analysis.withColumn("topic", extract_topic("question"))
        .groupBy("run_id")
        .agg(
            F.min("run_at").alias("run_at"),
            F.min("data_window_start").alias("data_window_start"),
            F.max("data_window_end").alias("data_window_end"),
            *(answer.alias(name) for name, answer in answer_cols.items()),
        )
        .withColumn(
            "answered", sum(F.col(name).isNotNull().cast("int") for name in answer_cols)
        )
    )


def classify_verdict(first_keyword: str, second_keyword: str) -> Column:
    """Classify an answer by the keyword it contains, ignoring case. Return 'mixed' for both and 'none' for neither."""
    has_first, has_second = (
        F.lower("answer").contains(keyword)
        for keyword in (first_keyword, second_keyword)
    )
    return (
        F.when(has_first & has_second, "mixed")
        .when(has_first, first_keyword)
        .when(has_second, second_keyword)
        .otherwise("none")
    )


def verdict_history(analysis: DataFrame) -> DataFrame:
    """Return the daily count and share of runs for each momentum and sentiment verdict."""
    is_momentum = F.col("question").like(MOMENTUM_QUESTION)
    topic = F.when(is_momentum, "momentum").otherwise("sentiment")
    verdict = F.when(is_momentum, classify_verdict(*MOMENTUM_VERDICTS)).otherwise(
        classify_verdict(*SENTIMENT_VERDICTS)
    )
    return (
        analysis.filter(is_momentum | F.col("question").like(SENTIMENT_QUESTION))
        .groupBy(
            utc_date("run_at").alias("run_date"),
            topic.alias("topic"),
            verdict.alias("verdict"),
        )
        .agg(F.count_distinct("run_id").alias("runs"))
        .withColumn(
            "share",
            F.col("runs") / F.sum("runs").over(Window.partitionBy("run_date", "topic")),
        )
    )


def query_latest_session(spark: SparkSession, folder: str) -> DataFrame:
    """Return the questions and answers of the latest run."""
    return latest_session(read_table(spark, folder, "enriched_analysis"))


def query_momentum_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of the model's momentum answers."""
    return momentum_tracker(read_table(spark, folder, "enriched_analysis"))


def query_ratio_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of the model's gold-to-silver ratio answers."""
    return ratio_history(read_table(spark, folder, "enriched_analysis"))


def query_incomplete_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs that stored fewer than five rows."""
    return incomplete_sessions(read_table(spark, folder, "enriched_analysis"))


def query_answer_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each run for missing, duplicate, blank and off-topic answers."""
    return answer_audit(read_table(spark, folder, "enriched_analysis"))


def query_sessions_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per run with five answer columns."""
    return sessions_wide(read_table(spark, folder, "enriched_analysis"))


def query_verdict_history(spark: SparkSession, folder: str) -> DataFrame:
    """Count the model's momentum and sentiment verdicts per day."""
    return verdict_history(read_table(spark, folder, "enriched_analysis"))
