"""Analysis table maintenance: upsert entire runs and repair incorrectly parsed answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.operators.joins import lookup_join
from karatline.plans.answers.parsing import (
    Questions,
    build_analysis_rows,
    deduplicate_replies,
    load_questions,
)
from karatline.session import materialize, new_scratch_dir
from karatline.sources.dataset import Dataset
from karatline.sources.schemas import ENRICHED_ANALYSIS
from karatline.sources.tables import DatePartitionedTable, analysis_table


def replace_runs(df: DataFrame, table: DatePartitionedTable) -> DataFrame:
    """Upsert `df` by `run_id`, replacing all existing rows of those runs in any date partition.

    Other runs and unaffected partitions are left unchanged. Returns the `action` taken for each run.
    """
    spark = df.sparkSession
    table.recover(spark)
    updates_df = materialize(table.conform(df))
    run_ids_df = updates_df.select("run_id").distinct()
    matched_df = materialize(
        lookup_join(
            table.read(spark).select("run_id", "run_at"), run_ids_df, ["run_id"], "semi"
        ).distinct()
    )
    affected_dates = table.dates_of(
        updates_df.select("run_at").union(matched_df.select("run_at"))
    )
    unchanged_df = lookup_join(
        table.read_dates(spark, affected_dates), run_ids_df, ["run_id"], "anti"
    )
    table.replace_dates(unchanged_df.unionByName(updates_df), affected_dates)
    replaced_df = matched_df.select(
        "run_id", F.lit("replaced").alias("action")
    ).distinct()
    return run_ids_df.join(replaced_df, "run_id", "left").fillna({"action": "inserted"})


def repair_analysis(
    replies: DataFrame, questions: Questions, table: DatePartitionedTable
) -> DataFrame:
    """Reparse stored replies by item number and upsert each run in full."""
    return replace_runs(
        build_analysis_rows(deduplicate_replies(replies), questions, anchored=True),
        table,
    )


def query_repair_analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a copy of the analysis table and return its rows with the action taken for each run."""
    dataset = Dataset(spark, folder)
    table = analysis_table(new_scratch_dir(spark, "repair"))
    table.create(dataset["enriched_analysis"])
    actions_df = repair_analysis(
        dataset["model_replies"], load_questions(dataset), table
    )
    merged_df = table.read(spark).select(*ENRICHED_ANALYSIS.names)
    return lookup_join(merged_df, actions_df, ["run_id"]).fillna({"action": "kept"})
