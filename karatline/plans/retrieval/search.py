"""Exact nearest-neighbor search for each question's context lines, across the vector store or per session."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from karatline.functions.times import floor_time
from karatline.functions.vectors import is_usable
from karatline.operators.bars import explode_sessions
from karatline.operators.cells import as_matrix
from karatline.operators.ranking import top_n_per_group
from karatline.rules import EMBEDDING_SIZE, MAIN_METALS, RETRIEVAL_TOP_K, RUN_INTERVAL
from karatline.sources.dataset import Dataset, collect_constant_rows

# Query vectors keyed by topic.
Targets = Mapping[str, Sequence[float]]

# Topic for the concatenation of all questions. A run uses its embedding as the query vector.
ALL_QUESTIONS = "all"
NEAREST_FIRST = ("distance", "event_id")


def get_question_targets(
    question_vectors: DataFrame, topic: str | None = None
) -> Targets:
    """Collect the static question embeddings by topic, optionally filtered to a single `topic`."""
    rows = collect_constant_rows(question_vectors)
    targets = {row.topic: row.embedding for row in rows if topic in (None, row.topic)}
    if not targets:
        raise ValueError(
            f"No question vector to search with (topic: {topic or 'any'})."
        )
    return targets


def filter_usable_vectors(
    vectors: DataFrame, embedding_size: int = EMBEDDING_SIZE
) -> DataFrame:
    return vectors.where(is_usable("embedding", embedding_size))


def with_distances(
    vectors: DataFrame,
    targets: Targets,
    depth: int | None = None,
    within: str | None = None,
) -> DataFrame:
    """Return one row per usable vector and `topic`, replacing the embedding with its Euclidean `distance`.

    Uses NumPy on Arrow batches because Spark has no compiled vector arithmetic. If `depth` is set,
    each batch is pruned to its `depth` nearest rows, including ties, per topic and `within` group.
    """
    passthrough_schema = vectors.drop("embedding").schema
    query_vectors = {topic: np.array(embedding) for topic, embedding in targets.items()}

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = as_matrix(batch["embedding"])
            passthrough = batch.drop_columns("embedding")
            group_keys = batch[within].to_numpy() if within else np.zeros(len(batch))
            for topic, query_vector in query_vectors.items():
                distances = np.sqrt(np.square(embeddings - query_vector).sum(axis=1))
                scored = passthrough.append_column("distance", pa.array(distances))
                if depth:
                    scored = scored.filter(
                        pa.array(
                            pd.Series(distances).groupby(group_keys).rank("min")
                            <= depth
                        )
                    )
                yield scored.append_column("topic", pa.repeat(topic, len(scored)))

    schema = (
        StructType([*passthrough_schema])
        .add("distance", "double")
        .add("topic", "string")
    )
    return filter_usable_vectors(
        vectors, len(next(iter(query_vectors.values())))
    ).mapInArrow(score_batches, schema)


def find_nearest_lines(
    vectors: DataFrame, targets: Targets, depth: int = RETRIEVAL_TOP_K
) -> DataFrame:
    """Return the `depth` nearest stored lines for each topic, breaking ties by lowest event ID."""
    return top_n_per_group(
        with_distances(vectors, targets, depth), ["topic"], NEAREST_FIRST, depth
    ).select("topic", "rank", "event_id", "metal", "ingestion_timestamp", "distance")


def with_half_hour(df: DataFrame) -> DataFrame:
    """Add `bar_start`, the ingestion timestamp floored to 30 minutes, dropping rows where it is null."""
    timestamped = df.where(F.col("ingestion_timestamp").isNotNull())
    return timestamped.withColumn(
        "bar_start", floor_time("ingestion_timestamp", RUN_INTERVAL)
    )


def find_nearest_per_session(
    scored: DataFrame, depth: int = RETRIEVAL_TOP_K
) -> DataFrame:
    """Return the `depth` nearest rows per session and topic. Requires `bar_start`, `topic` and `distance`.

    A session's top-k rows are a subset of the top-k rows of its twelve 30-minute buckets, so only
    those candidates are exploded into sessions.
    """
    candidates = top_n_per_group(scored, ["bar_start", "topic"], NEAREST_FIRST, depth)
    return top_n_per_group(
        explode_sessions(candidates), ["session_end", "topic"], NEAREST_FIRST, depth
    ).drop("bar_start")


def _search_sessions(vectors: DataFrame, targets: Targets, depth: int) -> DataFrame:
    return find_nearest_per_session(
        with_distances(with_half_hour(vectors), targets, depth, within="bar_start"),
        depth,
    )


def retrieve_per_run(
    vectors: DataFrame, targets: Targets, depth: int = RETRIEVAL_TOP_K
) -> DataFrame:
    """Return the lines each half-hourly run would retrieve from its own session, per topic."""
    return _search_sessions(vectors, targets, depth).select(
        "session_end", "topic", "rank", "event_id", "metal", "distance"
    )


def retrieval_coverage(
    vectors: DataFrame, target: Targets, depth: int = RETRIEVAL_TOP_K
) -> DataFrame:
    """Compute per-session retrieval coverage for one topic, listing main metals present but not retrieved."""
    [embedding] = target.values()
    main_metals = F.collect_set(
        F.when(F.col("metal").isin(*MAIN_METALS), F.col("metal"))
    )
    bucket_counts = (
        with_half_hour(filter_usable_vectors(vectors, len(embedding)))
        .groupBy("metal", "bar_start")
        .count()
    )
    context_stats = (
        explode_sessions(bucket_counts)
        .groupBy("session_end")
        .agg(
            F.sum("count").alias("context_rows"),
            F.count_distinct("metal").alias("context_metals"),
            main_metals.alias("present"),
        )
    )
    retrieval_stats = (
        _search_sessions(vectors, target, depth)
        .groupBy("session_end")
        .agg(
            F.size(F.collect_set("metal")).cast("long").alias("retrieved_metals"),
            F.min("ingestion_timestamp").alias("retrieved_from"),
            F.max("ingestion_timestamp").alias("retrieved_to"),
            main_metals.alias("seen"),
        )
    )
    missed_metals = F.array_intersect(
        F.lit(list(MAIN_METALS)), F.array_except("present", "seen")
    )
    return (
        context_stats.join(retrieval_stats, "session_end")
        .withColumn("unseen_main", F.array_join(missed_metals, ","))
        .drop("present", "seen")
    )


def query_retrieve_nearest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 nearest lines for each question across the whole vector store."""
    dataset = Dataset(spark, folder)
    return find_nearest_lines(
        dataset["context_vectors"], get_question_targets(dataset["question_vectors"])
    )


def query_retrieve_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 nearest lines for each question in each half-hourly run."""
    dataset = Dataset(spark, folder)
    return retrieve_per_run(
        dataset["context_vectors"], get_question_targets(dataset["question_vectors"])
    )


def query_retrieval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each run's market data its 15 retrieved lines cover."""
    dataset = Dataset(spark, folder)
    return retrieval_coverage(
        dataset["context_vectors"],
        get_question_targets(dataset["question_vectors"], ALL_QUESTIONS),
    )
