"""Helpers for creating DataFrames and controlling their evaluation and partitioning."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame. Using Arrow inlines the rows in the plan, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that downstream filters do not re-evaluate them."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def is_underpartitioned(scan_df: DataFrame) -> bool:
    """Return whether a plain scan has fewer partitions than the cluster has cores."""
    return (
        scan_df.rdd.getNumPartitions()
        < scan_df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(scan_df: DataFrame, ranges_of: str | None = None) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled.

    If `ranges_of` is given, range-partition by that column.
    """
    if not is_underpartitioned(scan_df):
        return scan_df
    num_partitions = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartitionByRange(num_partitions, ranges_of)
        if ranges_of
        else scan_df.repartition(num_partitions)
    )
