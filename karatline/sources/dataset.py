"""Readers for a dataset, a directory that stores each input table as `<table>.parquet`."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from karatline.functions.times import from_micros, utc_date
from karatline.operators.frames import (
    is_underpartitioned,
    create_literal_df,
    repartition_if_small,
)
from karatline.sources import files, schemas

TABLES = {
    "poll_responses": schemas.POLL_RESPONSES,
    "price_messages": schemas.PRICE_MESSAGES,
    "raw_prices": schemas.RAW_PRICES,
    "enriched_analysis": schemas.ENRICHED_ANALYSIS,
    "model_replies": schemas.MODEL_REPLIES,
    "context_vectors": schemas.CONTEXT_VECTORS,
    "analysis_questions": schemas.ANALYSIS_QUESTIONS,
    "question_vectors": schemas.QUESTION_VECTORS,
}

# JSON compresses so well that even a small file can be expensive to parse.
_JSON_TABLES = ("poll_responses", "price_messages")
_MAX_CONSTANT_ROWS = 100


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in a dataset, each a Parquet file or a directory of Parquet files."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def __contains__(self, table: str) -> bool:
        return files.exists(self.spark, self.path(table))

    def __getitem__(self, table: str) -> DataFrame:
        df = self.spark.read.schema(TABLES[table]).parquet(self.path(table))
        return repartition_if_small(df) if table in _JSON_TABLES else df


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return Dataset(spark, folder)[table]


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet from `path`, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_literal_df(spark, schema)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the files that land in a directory, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not files.is_file(spark, path):
        return reader.parquet(path)
    # The streaming file source accepts a single file only as a glob pattern.
    parent_dir, _, filename = files.qualify_path(spark, path).rpartition("/")
    stream = reader.parquet(f"{parent_dir}/{{{filename}}}")
    needs_repartition = is_underpartitioned(spark.read.schema(schema).parquet(path))
    return (
        stream.repartition(spark.sparkContext.defaultParallelism)
        if needs_repartition
        else stream
    )


def collect_constant_rows(df: DataFrame) -> list[Row]:
    """Collect a small static table, such as the questions. Raise ValueError if it exceeds the row limit."""
    rows = df.take(_MAX_CONSTANT_ROWS + 1)
    if len(rows) > _MAX_CONSTANT_ROWS:
        raise ValueError(f"Expected a list of at most {_MAX_CONSTANT_ROWS} rows.")
    return rows


def get_time_range(
    df: DataFrame, time_column: str
) -> tuple[datetime | None, datetime | None]:
    """Return the minimum and maximum of a timestamp column."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(time_column)), F.unix_micros(F.max(time_column))
    ).first()
    return from_micros(min_micros), from_micros(max_micros)


def newest(df: DataFrame, time_column: str) -> datetime | None:
    return get_time_range(df, time_column)[1]


def filter_polled_since(prices: DataFrame, start: Column) -> DataFrame:
    """Return prices polled at or after `start`, pruning `ingestion_date` partitions if that column exists."""
    recent = prices.filter(F.col("ingestion_timestamp") >= start)
    if "ingestion_date" in prices.columns:
        return recent.filter(F.col("ingestion_date") >= utc_date(start))
    return recent
