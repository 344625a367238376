"""Monitors that log accepted messages in 30-minute partitions of poll time, and recompute those a batch affects.

A batch normally affects the latest one or two periods and reads nothing older. A lagging topic partition
simply affects earlier ones. Every step is an ordinary distributed job, so a hot key such as gold never ends
up in a single task. Every write overwrites its own previous attempt, so replaying a batch is idempotent.
"""

from collections.abc import Callable, Collection, Set
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.times import period_number, shift_time
from karatline.operators.bars import tick_order
from karatline.operators.frames import create_literal_df
from karatline.operators.joins import lookup_join
from karatline.operators.ranking import latest_per_key
from karatline.rules import ALLOWED_LATENESS, RUN_INTERVAL
from karatline.session import cached
from karatline.sources import files
from karatline.sources.dataset import read_parquet_or_empty
from karatline.sources.messages import FIELDS
from karatline.streaming.monitor import Monitor, empty_message_batch

PERIOD = RUN_INTERVAL
# Sentinel period for results that any batch may change, such as an ongoing silence.
OPEN_PERIOD = 2**31 - 1


def period_column(time: Column | str) -> Column:
    return period_number(time, PERIOD).alias("period")


def _collect_periods(df: DataFrame, period: Column | str = "period") -> set[int]:
    return {number for (number,) in df.select(period).distinct().collect()}


class _PeriodPartitionedTable:
    """A Parquet table at `path`, partitioned by `period`, with the schema of `template_df`."""

    def __init__(self, path: str, template_df: DataFrame) -> None:
        self._path = path
        self._spark = template_df.sparkSession
        self._schema = template_df.schema

    def periods(self) -> set[int]:
        parts = (
            child.rpartition("/")[2].partition("=")
            for child in files.list_dir(self._spark, self._path)
        )
        return {int(value) for name, _, value in parts if name == "period"}

    def read_all(self) -> DataFrame:
        return read_parquet_or_empty(self._spark, self._path, self._schema).select(
            *self._schema.names
        )

    def read(self, periods: Set[int]) -> DataFrame:
        """Read the given periods, listing files only in their partition directories."""
        partition_paths = [
            f"{self._path}/period={period}" for period in periods & self.periods()
        ]
        if not partition_paths:
            return create_literal_df(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*partition_paths)
        )

    def write(self, df: DataFrame, *subpartition_cols: str) -> None:
        """Overwrite only the partitions present in `df`."""
        writer = df.hint("rebalance", "period").write.partitionBy(
            "period", *subpartition_cols
        )
        writer.save(
            self._path, "parquet", "overwrite", partitionOverwriteMode="dynamic"
        )

    def log(self, df: DataFrame, batch_id: int) -> None:
        self.write(df.withColumn("batch_id", F.lit(batch_id)), "batch_id")

    def clear(self, periods: Collection[int]) -> None:
        empty_df = create_literal_df(self._spark, self._schema).drop("period")
        for period in periods:
            empty_df.write.parquet(f"{self._path}/period={period}", mode="overwrite")


@dataclass(frozen=True, kw_only=True)
class RecordMonitor(Monitor):
    """Appends deduplicated records. Duplicates share a poll time, so only the batch's own periods are checked."""

    def apply(self, accepted: DataFrame, batch_id: int, folder: str) -> None:
        records = self._records(accepted)
        result_table = self._table(accepted, folder)
        existing = result_table.read(_collect_periods(records)).filter(
            F.col("batch_id") != batch_id
        )
        result_table.log(
            lookup_join(records.distinct(), existing.select(*FIELDS), FIELDS, "anti"),
            batch_id,
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return (
            self._table(empty_message_batch(spark), folder).read_all().select(*FIELDS)
        )

    @staticmethod
    def _records(accepted: DataFrame) -> DataFrame:
        return accepted.select(*FIELDS, period_column("ingestion_timestamp"))

    def _table(self, accepted: DataFrame, folder: str) -> _PeriodPartitionedTable:
        return _PeriodPartitionedTable(
            f"{folder}/result",
            self._records(accepted).withColumn("batch_id", F.lit(0).cast("long")),
        )


@dataclass(frozen=True, kw_only=True)
class WindowMonitor(Monitor):
    """Maintains results that a message can affect only in its own period and the next `reach` periods.

    `condense` reduces a batch to partial aggregates, which are logged. `evaluate` merges the partial
    aggregates of any number of batches into result rows. Both return a `period` column.
    """

    condense: Callable[[DataFrame], DataFrame]
    evaluate: Callable[[DataFrame], DataFrame]
    reach: int = 0

    def apply(self, accepted: DataFrame, batch_id: int, folder: str) -> None:
        partial_aggs = self.condense(accepted)
        offsets = range(self.reach + 1)
        log_table = _PeriodPartitionedTable(f"{folder}/log", partial_aggs)
        log_table.log(partial_aggs, batch_id)
        affected = {
            period + offset
            for period in _collect_periods(
                accepted, period_column("ingestion_timestamp")
            )
            for offset in offsets
        }
        results = self.evaluate(
            log_table.read(
                {period - offset for period in affected for offset in offsets}
            )
        )
        _PeriodPartitionedTable(f"{folder}/result", results).write(
            results.filter(F.col("period").isin(affected))
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        result_table = _PeriodPartitionedTable(
            f"{folder}/result", self.evaluate(self.condense(empty_message_batch(spark)))
        )
        return result_table.read_all().drop("period")


@dataclass(frozen=True, order=True)
class _LastPrices:
    """Points to a completed batch's checkpoint of each metal's last tick prior to period `before`.

    Batches alternate between two slots, so the input of a replayed batch stays intact.
    """

    batch_id: int = -1
    before: int = -OPEN_PERIOD
    slot: int = 1

    @classmethod
    def newest(cls, spark: SparkSession, folder: str) -> "_LastPrices":
        slot_metadata = (
            files.read_metadata_file(spark, f"{cls(slot=slot).path(folder)}.json")
            for slot in (0, 1)
        )
        return max(
            (cls(**metadata) for metadata in slot_metadata if metadata), default=cls()
        )

    def path(self, folder: str) -> str:
        return f"{folder}/last_prices/slot{self.slot}"

    def save(self, ticks: DataFrame, folder: str) -> None:
        ticks.write.parquet(self.path(folder), mode="overwrite")
        files.write_note(ticks.sparkSession, f"{self.path(folder)}.json", vars(self))


@dataclass(frozen=True, kw_only=True)
class SeriesMonitor(Monitor):
    """Maintains results that compare a tick with its metal's previous tick, regardless of age.

    `evaluate` turns ticks into result rows, each with the `period` of its later tick. All periods before
    the slowest topic partition's position are summarised by a checkpoint of each metal's last price.
    If a message still arrives for one of those periods, the checkpoint is rebuilt from the log.
    """

    evaluate: Callable[[DataFrame], DataFrame]

    def apply(self, accepted: DataFrame, batch_id: int, folder: str) -> None:
        spark = accepted.sparkSession
        ticks = self._ticks(accepted)
        state = _LastPrices.newest(spark, folder)
        start_period = self._first_open_period(accepted)
        if batch_id <= state.batch_id or start_period is None:
            return
        log_table = _PeriodPartitionedTable(f"{folder}/log", ticks)
        log_table.log(ticks, batch_id)
        periods = log_table.periods()
        needs_rebuild = start_period < state.before
        history = log_table.read(
            {
                period
                for period in periods
                if period < start_period and (needs_rebuild or period >= state.before)
            }
        )
        history = history.select(*ticks.columns)
        if not needs_rebuild:
            history = history.unionByName(self.last_prices(spark, folder))
        recent_ticks = log_table.read(
            {period for period in periods if period >= start_period}
        ).select(*ticks.columns)
        with (
            cached(
                latest_per_key(history, ["metal"], tick_order("message_id"))
            ) as last_ticks,
            cached(self.evaluate(recent_ticks.unionByName(last_ticks))) as results,
        ):
            result_table = _PeriodPartitionedTable(f"{folder}/result", results)
            result_table.clear(
                {period for period in result_table.periods() if period >= start_period}
                - _collect_periods(results)
            )
            result_table.write(results)
            _LastPrices(batch_id, start_period, 1 - state.slot).save(last_ticks, folder)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        result_table = _PeriodPartitionedTable(
            f"{folder}/result", self.evaluate(self._ticks(empty_message_batch(spark)))
        )
        return result_table.read_all().drop("period")

    def last_prices(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return each metal's last tick before the periods recomputed by the latest batch."""
        path = _LastPrices.newest(spark, folder).path(folder)
        return read_parquet_or_empty(
            spark, path, self._ticks(empty_message_batch(spark)).schema
        )

    @staticmethod
    def _ticks(accepted: DataFrame) -> DataFrame:
        time_col = "ingestion_timestamp"
        return accepted.select(
            "message_id", "metal", time_col, "price_usd", period_column(time_col)
        )

    @staticmethod
    def _first_open_period(accepted: DataFrame) -> int | None:
        """Return the earliest period that is in the batch or can still get on-time data from its slowest partition."""
        earliest = F.least(
            F.min("ingestion_timestamp"),
            shift_time(F.max("broker_time"), -ALLOWED_LATENESS),
        )
        return (
            accepted.groupBy("topic_partition")
            .agg(period_column(earliest))
            .agg(F.min("period"))
            .first()[0]
        )
