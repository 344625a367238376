"""A persisted spike table, updated incrementally as new and late-arriving prices are loaded."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from karatline.functions.prices import is_spike
from karatline.functions.times import timestamp_literal, utc_date
from karatline.operators.bars import (
    TICK_COLUMNS,
    compute_tick_changes,
    tick_order,
    find_tick_spikes,
    ticks,
)
from karatline.session import materialize, new_scratch_dir
from karatline.sources.dataset import newest, read_table
from karatline.sources.schemas import STORED_SPIKES
from karatline.sources.tables import DatePartitionedTable, price_table

_BOUNDARY_TICKS_SCHEMA = StructType([STORED_SPIKES[name] for name in TICK_COLUMNS]).add(
    "opens_day", "boolean"
)


@dataclass(frozen=True)
class SpikeTable:
    """Spikes detected in all prices loaded so far, stored in `folder`.

    A late-arriving price can change whether the next tick is a spike, and that tick may fall on any
    later date. Each metal's first and last tick per day are therefore also stored, in `edges`. An
    update reads prices only for the affected dates and gets adjacent ticks from that table.
    """

    folder: str

    @property
    def spikes(self) -> DatePartitionedTable:
        return price_table(f"{self.folder}/spikes", STORED_SPIKES)

    @property
    def edges(self) -> DatePartitionedTable:
        return price_table(f"{self.folder}/day_edges", _BOUNDARY_TICKS_SCHEMA)

    def build(self, prices: DataFrame) -> None:
        """Fully rebuild the table from `prices`."""
        price_ticks = ticks(prices).select(*TICK_COLUMNS)
        self.edges.replace_all(_get_daily_boundary_ticks(price_ticks))
        self.spikes.replace_all(find_tick_spikes(price_ticks))

    def update(self, prices: DataFrame, loaded_since: datetime | None) -> DataFrame:
        """Incrementally update the table from `prices`, treating rows loaded at or after `loaded_since` as new.

        Returns the spikes that were inserted, updated or deleted. Unchanged spike partitions
        are not rewritten, and reapplying the same load is a no-op.
        """
        spark = prices.sparkSession
        self.spikes.recover(spark)
        self.edges.recover(spark)
        affected_dates = self.spikes.dates_of(
            ticks(prices).filter(
                F.col("processed_at") >= timestamp_literal(loaded_since)
            )
        )
        tick_date = (
            F.col("ingestion_date")
            if "ingestion_date" in prices.columns
            else utc_date("ingestion_timestamp")
        )
        price_ticks = (
            ticks(prices)
            .filter(tick_date.isin(list(affected_dates)))
            .select(*TICK_COLUMNS)
        )

        changes = materialize(self._differences(price_ticks, affected_dates))
        changed_dates = self.spikes.dates_of(changes)
        unchanged = self.spikes.read_dates(spark, changed_dates).join(
            changes, "event_id", "anti"
        )
        upserts = changes.filter(F.col("new_pct").isNotNull()).withColumn(
            "pct_change", F.col("new_pct")
        )
        self.spikes.replace_dates(
            unchanged.unionByName(self.spikes.conform(upserts)), changed_dates
        )
        self.edges.replace_dates(_get_daily_boundary_ticks(price_ticks), affected_dates)

        action = (
            F.when(F.col("old_pct").isNull(), "inserted")
            .when(F.col("new_pct").isNull(), "deleted")
            .otherwise("updated")
        )
        return changes.select(
            "event_id",
            "metal",
            "ingestion_timestamp",
            action.alias("action"),
            "old_pct",
            "new_pct",
        )

    def _differences(
        self, price_ticks: DataFrame, affected_dates: set[date]
    ) -> DataFrame:
        """Return ticks whose recomputed `new_pct` differs from the stored `old_pct`; null means no spike."""
        spark = price_ticks.sparkSession
        on_affected_date = utc_date("ingestion_timestamp").isin(list(affected_dates))
        follows_affected_date = F.col("opens_day") & utc_date("previous_time").isin(
            list(affected_dates)
        )
        boundary_ticks = (
            self.edges.read(spark)
            .filter(~on_affected_date)
            .select(*_BOUNDARY_TICKS_SCHEMA.names)
        )
        recomputed = materialize(
            compute_tick_changes(
                price_ticks.unionByName(boundary_ticks, allowMissingColumns=True)
            )
            .filter((on_affected_date & is_spike("pct_change")) | follows_affected_date)
            .select(
                *TICK_COLUMNS,
                F.when(is_spike("pct_change"), F.col("pct_change")).alias("new_pct"),
            )
        )
        existing = self.spikes.read_dates(
            spark, affected_dates | self.spikes.dates_of(recomputed)
        )
        return (
            recomputed.withColumn("recomputed", F.lit(True))
            .join(
                existing.select(*TICK_COLUMNS, F.col("pct_change").alias("old_pct")),
                list(TICK_COLUMNS),
                "full",
            )
            .filter(
                (on_affected_date | F.col("recomputed"))
                & ~F.col("old_pct").eqNullSafe(F.col("new_pct"))
            )
        )


def _get_daily_boundary_ticks(price_ticks: DataFrame) -> DataFrame:
    """Return each metal's first and last tick per day. A day's only tick is returned once, as the first."""
    tick = F.struct("event_id", "ingestion_timestamp", "price_usd")
    daily_bounds = price_ticks.groupBy("metal", utc_date("ingestion_timestamp")).agg(
        F.min_by(tick, tick_order()).alias("first"),
        F.max_by(tick, tick_order()).alias("last"),
    )
    boundary_ticks = daily_bounds.select(
        "metal",
        "first",
        F.explode(F.array_distinct(F.array("first", "last"))).alias("edge"),
    )
    return boundary_ticks.select(
        "metal", "edge.*", (F.col("edge") == F.col("first")).alias("opens_day")
    )


def query_incremental_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the spike table as of the start of the last load date, apply the remaining prices and return the changes."""
    prices = read_table(spark, folder, "raw_prices")
    last_loaded_at = newest(prices, "processed_at")
    cutoff = last_loaded_at and datetime.combine(last_loaded_at.date(), time.min, UTC)
    table = SpikeTable(new_scratch_dir(spark, "spike-table"))
    table.build(prices.filter(F.col("processed_at") < timestamp_literal(cutoff)))
    return table.update(prices, loaded_since=cutoff)
