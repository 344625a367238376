"""Export tables and reports as JSON, and restore the analysis table from exports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from karatline.plans.answers.reports import (
    latest_session,
    momentum_tracker,
    ratio_history,
)
from karatline.session import run_concurrently, new_scratch_dir
from karatline.sources import schemas
from karatline.sources.dataset import Dataset
from karatline.sources.exports import read_json, read_json_text, write_json_lines
from karatline.sources.tables import DatePartitionedTable

_ANSWER_COLUMNS = ("answer", "momentum_analysis", "ratio_analysis")


def export_reports(
    prices: DataFrame, analysis: DataFrame, output_dir: str
) -> dict[str, StructType]:
    """Write both tables and the three saved reports as JSON, each to its own subdirectory of `output_dir`.

    Returns a mapping of export name to schema.
    """
    exports = {
        "raw_prices": prices.select(*schemas.RAW_PRICES.names),
        "all_answers": analysis.select(*schemas.ENRICHED_ANALYSIS.names),
        "latest_session": latest_session(analysis),
        "momentum_tracker": momentum_tracker(analysis),
        "ratio_history": ratio_history(analysis),
    }
    run_concurrently(
        prices.sparkSession,
        lambda name: write_json_lines(exports[name], output_dir, name),
        exports,
    )
    return {name: df.schema for name, df in exports.items()}


def describe_exports(
    spark: SparkSession, output_dir: str, export_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Read each export back and return its row count, latest timestamp and total answer length."""

    def describe_export(name: str) -> DataFrame:
        df = read_json_text(spark, f"{output_dir}/{name}", export_schemas[name])
        time_column = "run_at" if "run_at" in df.columns else "ingestion_timestamp"
        answer = next(
            (F.col(column) for column in _ANSWER_COLUMNS if column in df.columns),
            F.lit(""),
        )
        return df.agg(
            F.lit(name).alias("export_name"),
            F.count("*").alias("row_count"),
            F.max(time_column).alias("newest"),
            F.coalesce(F.sum(F.length(answer)), F.lit(0)).alias("answer_chars"),
        )

    return reduce(DataFrame.unionByName, map(describe_export, export_schemas))


def restore_analysis(
    spark: SparkSession,
    exports_path: str,
    table: DatePartitionedTable,
    arrays: bool = True,
) -> None:
    """Create an analysis table from JSON exports: one array per file, or JSON Lines if `arrays` is false."""
    table.create(read_json(spark, exports_path, schemas.ENRICHED_ANALYSIS, arrays))


def query_export_saved_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five exports and return summary statistics for each."""
    dataset = Dataset(spark, folder)
    output_dir = new_scratch_dir(spark, "exports")
    return describe_exports(
        spark,
        output_dir,
        export_reports(dataset["raw_prices"], dataset["enriched_analysis"], output_dir),
    )
