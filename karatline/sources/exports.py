"""Read and write JSON table exports, with timestamps formatted as `2025-01-31 08:05:09.120000 UTC`."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from karatline.functions.times import parse_iso_time, utc_date

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'",
    "ignoreNullFields": "false",
}


def _time_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, TimestampType)]


def write_json_lines(df: DataFrame, folder: str, name: str) -> None:
    """Write JSON Lines in row order, overwriting any existing export with the same `name`."""
    df.write.options(**_JSON_OPTIONS).json(f"{folder}/{name}", mode="overwrite")


def write_json_arrays(df: DataFrame, time_column: str, path: str) -> None:
    """Write one pretty-printed JSON array of objects per file, partitioned by UTC date.

    These files are not splittable, so each is limited to one Arrow batch of rows.
    """

    def to_json_arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            arrays = batch.groupby("export_date", dropna=False)["object"].agg(", ".join)
            yield ("[" + arrays + "]").reset_index()

    json_objects = df.select(
        utc_date(time_column).cast("string").alias("export_date"),
        F.to_json(F.struct(*df.columns), {**_JSON_OPTIONS, "pretty": "true"}).alias(
            "object"
        ),
    )
    (
        json_objects.hint("rebalance", "export_date")
        .sortWithinPartitions("export_date")
        .mapInPandas(to_json_arrays, json_objects.schema)
        .write.option("maxRecordsPerFile", 1)
        .partitionBy("export_date")
        .format("text")
        .save(path)
    )


def read_json_text(
    spark: SparkSession, path: str, schema: StructType, arrays: bool = False
) -> DataFrame:
    """Read an export, leaving timestamps as strings. Malformed JSON fails the read."""
    time_columns = _time_columns(schema)
    raw_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in time_columns else f.dataType)
            for f in schema
        ]
    )
    options = {"multiLine": arrays, "mode": "FAILFAST", "recursiveFileLookup": True}
    return spark.read.schema(raw_schema).options(**options).json(path)


def read_json(
    spark: SparkSession, path: str, schema: StructType, arrays: bool = False
) -> DataFrame:
    """Read a JSON Lines or JSON array export into typed columns. Fractional seconds may be shortened or omitted."""
    timestamps = {
        name: parse_iso_time(F.replace(name, F.lit(" UTC"), F.lit("")))
        for name in _time_columns(schema)
    }
    return read_json_text(spark, path, schema, arrays).withColumns(timestamps)
