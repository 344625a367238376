"""Approximate vector search: a persisted index, and a lookup of similar history for the latest lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.times import timestamp_literal, shift_time
from karatline.operators.frames import create_literal_df
from karatline.operators.neighbours import (
    ROWS_PER_LEAF,
    CellTree,
    search_visited_leaves,
    find_nearest_neighbours,
)
from karatline.plans.retrieval.search import (
    Targets,
    get_question_targets,
    filter_usable_vectors,
)
from karatline.rules import EMBEDDING_SIZE, FRESHNESS_THRESHOLD, RETRIEVAL_TOP_K
from karatline.session import new_scratch_dir
from karatline.sources import files
from karatline.sources.dataset import Dataset, newest, read_table

_CELL_SCHEMA = "id string, embedding array<float>, cell long, branch long"
_RESULT_SCHEMA = "topic string, rank int, event_id string, distance double"
# Stop widening a search once the farther half of its leaves contributes at most this fraction of the hits.
_OUTER_HIT_FRACTION = 0.1


@dataclass(frozen=True)
class VectorIndex:
    """A hierarchical k-means index persisted in `folder`, with the vectors sorted by leaf."""

    folder: str

    def build(
        self,
        vectors: DataFrame,
        size: int = EMBEDDING_SIZE,
        rows_per_leaf: int = ROWS_PER_LEAF,
    ) -> None:
        """Index all usable vectors. The folder must not already contain an index."""
        usable_df = filter_usable_vectors(vectors, size).select(
            F.col("event_id").alias("id"), "embedding"
        )
        tree, assigned_df = CellTree.fit(usable_df, rows_per_leaf)
        branch = F.call_function(
            "div", F.col("cell"), F.lit(tree.leaf_numbers_per_branch)
        )
        sorted_df = assigned_df.withColumn("branch", branch).orderBy(
            "branch", "cell", "id"
        )
        sorted_df.write.parquet(f"{self.folder}/cells", partitionBy="branch")
        tree.centres.write.parquet(f"{self.folder}/centres")
        files.write_note(vectors.sparkSession, f"{self.folder}/depth.json", tree.depth)

    def search(
        self, spark: SparkSession, targets: Targets, top_k: int = RETRIEVAL_TOP_K
    ) -> DataFrame:
        """Return the approximate `top_k` nearest vectors for each topic, scoring only its nearby leaves.

        The beam width doubles while the outer leaves still contribute too many hits.
        """
        centroids = spark.read.parquet(f"{self.folder}/centres")
        tree = CellTree(
            centroids, files.read_metadata_file(spark, f"{self.folder}/depth.json")
        )
        topics, beam_width = (
            create_literal_df(
                spark, "id string, embedding array<double>", targets.items()
            ),
            top_k,
        )
        while True:
            visits = tree.visits(topics, beam_width)
            leaf_ranks = {
                (topic, leaf): rank
                for topic, leaf, rank in visits.select("id", "cell", "rank").collect()
            }
            vectors = self.read_leaves(spark, tree, {leaf for _, leaf in leaf_ranks})
            hits = search_visited_leaves(visits, vectors, top_k).collect()
            if sum(
                leaf_ranks[hit.id, hit.cell] > beam_width / 2 for hit in hits
            ) <= _OUTER_HIT_FRACTION * len(hits):
                return create_literal_df(
                    spark,
                    _RESULT_SCHEMA,
                    [(hit.id, hit.rank, hit.target_id, hit.distance) for hit in hits],
                )
            beam_width *= 2

    def read_leaves(
        self, spark: SparkSession, tree: CellTree, leaf_ids: set[int]
    ) -> DataFrame:
        """Read the given leaves. Partition pruning skips other branches, and Parquet statistics skip other leaves."""
        branch_filter = F.col("branch").isin(
            {leaf // tree.leaf_numbers_per_branch for leaf in leaf_ids}
        )
        return (
            spark.read.schema(_CELL_SCHEMA)
            .parquet(f"{self.folder}/cells")
            .filter(branch_filter & F.col("cell").isin(leaf_ids))
        )


def similar_history(
    vectors: DataFrame, top_k: int = RETRIEVAL_TOP_K, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Return the approximate `top_k` most similar historical lines for each line from the last 30 minutes."""
    usable_df = filter_usable_vectors(vectors, size)
    cutoff = shift_time(
        timestamp_literal(newest(usable_df, "ingestion_timestamp")),
        -FRESHNESS_THRESHOLD,
    )
    recent_df, history_df = (
        usable_df.filter(time_filter).select(F.col("event_id").alias("id"), "embedding")
        for time_filter in (
            F.col("ingestion_timestamp") >= cutoff,
            F.col("ingestion_timestamp") < cutoff,
        )
    )
    return find_nearest_neighbours(recent_df, history_df, top_k).withColumnsRenamed(
        {"id": "event_id", "target_id": "neighbour_id"}
    )


def query_indexed_retrieval(spark: SparkSession, folder: str) -> DataFrame:
    """Index the vector store, and search the index for each question's 15 nearest lines."""
    dataset = Dataset(spark, folder)
    index = VectorIndex(new_scratch_dir(spark, "vector-index"))
    index.build(dataset["context_vectors"])
    return index.search(spark, get_question_targets(dataset["question_vectors"]))


def query_similar_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 most similar historical lines for each line from the last 30 minutes."""
    return similar_history(read_table(spark, folder, "context_vectors"))
