"""Build each run's prompt from its retrieved context lines and the numbered questions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.prices import is_finite
from karatline.operators.bars import (
    TICK_COLUMNS,
    explode_sessions,
    build_session_bars,
    filter_timestamped_rows,
)
from karatline.operators.joins import lookup_join
from karatline.plans.answers.parsing import Questions, load_questions
from karatline.plans.retrieval.lines import context_line
from karatline.plans.retrieval.search import (
    ALL_QUESTIONS,
    NEAREST_FIRST,
    Targets,
    find_nearest_per_session,
    get_question_targets,
    with_distances,
    with_half_hour,
)
from karatline.rules import RETRIEVAL_TOP_K
from karatline.session import materialize, new_scratch_dir
from karatline.sources.dataset import Dataset


def concat_nearest_first(column: Column | str, separator: str) -> Column:
    """Return an aggregate that concatenates `column` by ascending distance, for small groups of retrieved rows."""
    column = F.col(column) if isinstance(column, str) else column
    ranked = F.sort_array(
        F.collect_list(F.struct(*NEAREST_FIRST, column.alias("value")))
    )
    return F.array_join(ranked["value"], separator)


def format_numbered_questions(questions: Questions) -> str:
    return "\n".join(f"{number}. {text}" for number, text in questions.items())


def prompt_text(questions: Questions, instruction: str = "") -> Column:
    """Return an aggregate that builds the full prompt from retrieved rows. Requires a `session_open` column."""
    prefix = f"{instruction} Context: " if instruction else "Context: "
    lines = concat_nearest_first(context_line(), "\n\n")
    return F.concat(
        F.lit(prefix),
        lines,
        F.lit(f" Questions: {format_numbered_questions(questions)} Answer:"),
    )


def score_rows(prices: DataFrame, vectors: DataFrame, target: Targets) -> DataFrame:
    """Return the distinct price rows that have a usable embedding, with its distance to the query vector."""
    distances = with_distances(vectors.select("event_id", "embedding"), target)
    return lookup_join(
        prices.select(*TICK_COLUMNS), distances, ["event_id"], "inner"
    ).distinct()


def build_session_prompts(
    prices: DataFrame,
    vectors: DataFrame,
    target: Targets,
    questions: Questions,
    instruction: str = "",
    top_k: int = RETRIEVAL_TOP_K,
) -> DataFrame:
    """Build the prompt and data window for each half-hourly session with at least one retrieved row."""
    context = filter_timestamped_rows(prices).filter(is_finite(F.col("price_usd")))
    retrieved = materialize(
        find_nearest_per_session(
            with_half_hour(score_rows(context, vectors, target)), top_k
        )
    )
    session_bars = build_session_bars(
        lookup_join(context, retrieved.select("metal").distinct(), ["metal"], "semi")
    )
    open_prices = session_bars.select(
        "metal", "session_end", F.col("open_price").alias("session_open")
    )
    bucket_bounds = (
        with_half_hour(context)
        .groupBy("bar_start")
        .agg(
            F.min("ingestion_timestamp").alias("first_time"),
            F.max("ingestion_timestamp").alias("last_time"),
        )
    )
    data_windows = (
        explode_sessions(bucket_bounds)
        .groupBy("session_end")
        .agg(
            F.min("first_time").alias("data_window_start"),
            F.max("last_time").alias("data_window_end"),
        )
    )
    return (
        retrieved.join(open_prices, ["metal", "session_end"])
        .groupBy("session_end")
        .agg(prompt_text(questions, instruction).alias("prompt"))
        .join(data_windows, "session_end")
    )


def write_prompts(dataset: Dataset, path: str, instruction: str = "") -> DataFrame:
    """Write all session prompts for batch inference and read them back. `path` must not exist yet."""
    prompts = build_session_prompts(
        dataset["raw_prices"],
        dataset["context_vectors"],
        get_question_targets(dataset["question_vectors"], ALL_QUESTIONS),
        load_questions(dataset),
        instruction,
    )
    prompts.write.parquet(path)
    return dataset.spark.read.schema(prompts.schema).parquet(path)


def query_build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prompt for each half-hourly run to a scratch directory and return the stored prompts."""
    return write_prompts(
        Dataset(spark, folder), new_scratch_dir(spark, "prompts")
    ).select("session_end", "prompt")
