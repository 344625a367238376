"""Parquet tables partitioned by UTC date and clustered by a key."""

import math
import secrets
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from karatline.functions.times import timestamp_literal, utc_date
from karatline.operators.cuts import compute_range_bounds, with_range_index
from karatline.operators.frames import create_literal_df
from karatline.session import DENSE_COMPRESSION, materialize
from karatline.sources import files, schemas
from karatline.sources.dataset import read_parquet_or_empty

ROWS_PER_FILE = 2_000_000
_SAMPLES_PER_FILE = 128

# Rows with a null timestamp share one partition, represented by None.
Dates = Collection[date | None]
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A transformation that adds columns to a DataFrame.
DataFrameTransform = Callable[[DataFrame], DataFrame]


def _partition_name(day: date | None) -> str:
    return str(day or _NULL_PARTITION)


def target_file_count(row_count: int) -> int:
    """Return the target number of files for a compacted date partition."""
    return math.ceil(row_count / ROWS_PER_FILE)


class RowCountMismatchError(RuntimeError):
    """The staged data did not match the expected row counts and was not committed."""


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table at `path` with one partition directory per UTC date of `time_column`.

    Only one job may write to a partition at a time. Only partition directories are replaced,
    using Spark's own partition overwrite, so other files under `path` are unaffected.
    """

    path: str
    schema: StructType
    time_column: str
    date_column: str
    cluster_column: str
    compression: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows with their partition date. The result is empty if the table does not exist yet."""
        return self._read_folder(spark, self.path)

    def read_dates(self, spark: SparkSession, dates: Dates) -> DataFrame:
        day = F.col(self.date_column)
        date_filter = day.isin([value for value in dates if value is not None])
        return self.read(spark).filter(
            date_filter | day.isNull() if None in dates else date_filter
        )

    def read_range(
        self, spark: SparkSession, start: datetime, end: datetime | None = None
    ) -> DataFrame:
        """Read rows from `start` (inclusive) to `end` (exclusive), with partition pruning."""
        time = F.col(self.time_column)
        day = F.col(self.date_column)
        df = self.read(spark).filter(
            (time >= timestamp_literal(start))
            & (day >= utc_date(timestamp_literal(start)))
        )
        return (
            df.filter(
                (time < timestamp_literal(end))
                & (day <= utc_date(timestamp_literal(end)))
            )
            if end
            else df
        )

    def exists(self, spark: SparkSession) -> bool:
        return files.exists(spark, self.path)

    def dates_of(self, df: DataFrame) -> set[date | None]:
        """Return the distinct partition dates of the rows in `df`."""
        return {
            row[0] for row in df.select(utc_date(self.time_column)).distinct().collect()
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the table schema and add the partition column. Missing columns are filled with nulls."""
        return self._with_date(df.select(*self._columns_from(df)))

    def create(self, df: DataFrame, widen: DataFrameTransform | None = None) -> None:
        """Write `df` as a new table, with the same layout as `append`. Fails if `path` already exists."""
        self._writer(df, widen).save(self.path)

    def append(self, df: DataFrame, widen: DataFrameTransform | None = None) -> None:
        """Append `df`, keeping the file count per partition low.

        `widen` adds large columns last, so that they are neither shuffled nor sorted. In that case `df` is
        not repartitioned and should already be range-partitioned by time: each task writes a file per date.
        """
        self._recover_before_appending(df)
        # With the default attempt ID, the commit would also publish files left over from a killed append.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df, widen).save(self.path, mode="append", **attempt_options)
        self.update_catalog(df.sparkSession)

    def register_as(self, spark: SparkSession, name: str) -> None:
        """Record the catalog table name alongside the data, so that every writer keeps that table in sync."""
        files.write_note(spark, f"{self.path}/_catalog.json", name)
        self.update_catalog(spark)

    def update_catalog(self, spark: SparkSession) -> None:
        """Add new partitions to the catalog table, if any, and invalidate this session's cached file listing."""
        name = files.read_metadata_file(spark, f"{self.path}/_catalog.json")
        if name and spark.catalog.tableExists(name):
            spark.catalog.recoverPartitions(name)

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append rows whose `key` is not already in the target partitions, making retries idempotent."""
        if self.exists(df.sparkSession):
            self._recover_before_appending(df)
            existing_keys = self.read_dates(df.sparkSession, self.dates_of(df)).select(
                *key
            )
            df = df.join(existing_keys, list(key), "anti")
        self.append(df)

    def replace_dates(
        self,
        df: DataFrame,
        dates: Dates,
        expected_rows: Mapping[date | None, int] | None = None,
        max_files: Mapping[date | None, int] | None = None,
    ) -> None:
        """Overwrite the partitions for `dates` with `df`, leaving all other partitions untouched.

        `df` may be derived from this table. It is fully staged first, so an interrupted
        partition swap loses no data: `recover` completes it. Each partition gets one file
        per `ROWS_PER_FILE` rows, capped by `max_files` if given.
        """
        if not dates:
            return
        spark = df.sparkSession
        staging = files.ScratchDirectory(spark, f"{self.path}/_staging")
        self.conform(df).write.parquet(f"{staging.path}/rows")
        row_counts = dict(
            self._read_folder(spark, f"{staging.path}/rows")
            .groupBy(self.date_column)
            .count()
            .collect()
        )
        if unexpected_dates := set(row_counts) - set(dates):
            staging.remove()
            raise ValueError(f"Rows belong to other dates: {unexpected_dates}")
        if expected_rows is not None and row_counts != dict(expected_rows):
            staging.remove()
            raise RowCountMismatchError(
                f"Expected {dict(expected_rows)} rows, staged {row_counts}."
            )
        file_counts = {day: target_file_count(row_counts.get(day, 0)) for day in dates}
        plan = {
            _partition_name(day): min(count, (max_files or file_counts)[day])
            for day, count in file_counts.items()
        }
        files.write_note(spark, f"{staging.path}/plan.json", plan)
        self._swap_in(spark, staging.path, plan)
        staging.remove()

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, creating the table if it does not exist."""
        spark = df.sparkSession
        if self.exists(spark):
            self.recover(spark)
            self.replace_dates(df, self.dates_of(df) | self.dates_of(self.read(spark)))
        else:
            self.create(df)

    def recover(self, spark: SparkSession) -> None:
        """Complete any interrupted `replace_dates`. Call this before reading data to rewrite it."""
        for folder, plan in self._unfinished_swaps(spark):
            self._swap_in(spark, folder, plan)

    def _recover_before_appending(self, df: DataFrame) -> None:
        """Finish swaps on the dates in `df`, or recovery would undo the append. Other swaps may still be running."""
        for folder, plan in self._unfinished_swaps(df.sparkSession):
            if any(_partition_name(day) in plan for day in self.dates_of(df)):
                self._swap_in(df.sparkSession, folder, plan)

    def _unfinished_swaps(
        self, spark: SparkSession
    ) -> Iterator[tuple[str, Mapping[str, int]]]:
        for folder in files.list_dir(spark, f"{self.path}/_staging"):
            plan = files.read_metadata_file(spark, f"{folder}/plan.json")
            if plan and not files.exists(spark, f"{folder}/done.json"):
                yield folder, plan

    def _swap_in(
        self, spark: SparkSession, folder: str, plan: Mapping[str, int]
    ) -> None:
        """Overwrite partitions with the staged rows. `plan` maps each partition to its maximum file count."""
        writer = self._sorted_writer(
            self._dealt_to_files(self._read_folder(spark, f"{folder}/rows"), plan)
        )
        writer.save(
            self.path,
            mode="overwrite",
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=0,
        )
        # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
        empty_df = create_literal_df(spark, self.schema)
        for day in (day for day, count in plan.items() if count == 0):
            empty_df.write.parquet(
                f"{self.path}/{self.date_column}={day}", mode="overwrite"
            )
        self.update_catalog(spark)
        files.write_note(spark, f"{folder}/done.json", True)

    def _read_folder(self, spark: SparkSession, folder: str) -> DataFrame:
        return read_parquet_or_empty(
            spark, folder, StructType([*self.schema]).add(self.date_column, "date")
        )

    def _dealt_to_files(self, df: DataFrame, plan: Mapping[str, int]) -> DataFrame:
        """Range-partition by cluster key and time, one task per planned file, so that a skewed key is split."""

        def lookup_by_date(values: Iterable[int]) -> Column:
            day = F.coalesce(
                F.col(self.date_column).cast("string"), F.lit(_NULL_PARTITION)
            )
            return F.create_map(*map(F.lit, chain(*zip(plan, values))))[day]

        keys = [self.date_column]
        max_files = max(plan.values())
        indexed_df = df.withColumn("_file", F.lit(0))
        if max_files > 1:
            sort_key = F.struct(
                self.cluster_column,
                self.time_column,
                F.xxhash64(*df.columns).alias("tie"),
            )
            sample = df.sample(min(1.0, _SAMPLES_PER_FILE / ROWS_PER_FILE), seed=0)
            range_bounds = materialize(
                compute_range_bounds(
                    sample, keys, sort_key, lookup_by_date(plan.values())
                )
            )
            indexed_df = with_range_index(
                df, range_bounds, keys, sort_key, max_files - 1, "_file"
            )
        partition_id = lookup_by_date(accumulate(plan.values(), initial=0)) + F.col(
            "_file"
        )
        return indexed_df.repartitionById(
            max(sum(plan.values()), 1), partition_id
        ).drop("_file")

    def _columns_from(self, df: DataFrame) -> list[Column]:
        return [
            (F.col(field.name) if field.name in df.columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in self.schema
        ]

    def _with_date(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.date_column, utc_date(self.time_column))

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(
            self.date_column, self.cluster_column, self.time_column
        )

    def _writer(
        self, df: DataFrame, widen: DataFrameTransform | None
    ) -> DataFrameWriter:
        """Build a writer that produces few files per date. Rebalancing splits dates too large for one task."""
        if widen is None:
            return self._sorted_writer(
                self.conform(df).hint("rebalance", self.date_column)
            )
        enriched_df = widen(self._sorted(self._with_date(df)))
        return self._plain_writer(
            enriched_df.select(*self._columns_from(enriched_df), self.date_column)
        )

    def _sorted_writer(self, df: DataFrame) -> DataFrameWriter:
        return self._plain_writer(self._sorted(df))

    def _plain_writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("parquet").partitionBy(self.date_column)
        return (
            writer.option("compression", self.compression)
            if self.compression
            else writer
        )


def price_table(
    path: str, schema: StructType = schemas.STORED_PRICES
) -> DatePartitionedTable:
    """Return a price table, partitioned by ingestion date and clustered by metal."""
    return DatePartitionedTable(
        path, schema, "ingestion_timestamp", "ingestion_date", "metal"
    )


def analysis_table(
    path: str, schema: StructType = schemas.STORED_ANALYSIS
) -> DatePartitionedTable:
    """Return a table of answers, partitioned by run date and clustered by run ID."""
    return DatePartitionedTable(path, schema, "run_at", "run_date", "run_id")


def reply_table(path: str) -> DatePartitionedTable:
    """Return a table of full model replies and their prompts, with the same layout as the analysis table."""
    return DatePartitionedTable(
        path, schemas.STORED_REPLIES, "run_at", "run_date", "run_id"
    )


def vector_table(path: str) -> DatePartitionedTable:
    """Return a table of price text embeddings, with the same layout as the price table."""
    return replace(
        price_table(path, schemas.STORED_VECTORS), compression=DENSE_COMPRESSION
    )


def quarantine_table(path: str) -> DatePartitionedTable:
    """Return a table of rejected messages, partitioned by arrival date and clustered by reason."""
    return DatePartitionedTable(
        path, schemas.QUARANTINE, "broker_time", "arrival_date", "reason"
    )
