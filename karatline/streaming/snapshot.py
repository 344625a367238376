"""The live market snapshot: a table with one row per metal, upserted after every batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from karatline.functions.prices import session_pct_change, trend_icon
from karatline.functions.times import shift_time, utc_date
from karatline.operators.joins import lookup_join
from karatline.rules import FRESHNESS_THRESHOLD, SESSION_DURATION
from karatline.session import materialize
from karatline.sources import files
from karatline.sources.dataset import read_parquet_or_empty, get_time_range
from karatline.sources.schemas import STORED_PRICES
from karatline.sources.tables import DatePartitionedTable, price_table
from karatline.streaming.monitor import Monitor, screen_ticks_of_any_age

# Field order matters: tick structs sort by timestamp, then by message id.
_TICK_SCHEMA = StructType(
    [STORED_PRICES[name] for name in ("ingestion_timestamp", "message_id", "price_usd")]
)
_REPORT_SCHEMA = (
    "metal string, price_usd double, ingestion_timestamp timestamp_ltz, "
    "session_open double, session_pct_change double, trend_icon string"
)


def _tick_struct() -> Column:
    return F.struct(*_TICK_SCHEMA.names)


@dataclass(frozen=True, kw_only=True)
class SnapshotMonitor(Monitor):
    """Upserts only the metals in a batch and writes only their new ticks. Accepts arbitrarily late messages."""

    screen: Callable[[DataFrame], DataFrame] = screen_ticks_of_any_age

    def apply(self, accepted: DataFrame, batch_id: int, folder: str) -> None:
        spark = accepted.sparkSession
        staging_path = f"{folder}/staged"
        marker_path = f"{folder}/staged.json"
        # Stage the full snapshot before overwriting the table, so a crash in between loses no data.
        if files.read_metadata_file(spark, marker_path) != batch_id:
            snapshot = self._rows(spark, f"{folder}/result")
            updates = _compute_updates(
                accepted.select("metal", *_TICK_SCHEMA.names),
                snapshot,
                self.candidates(folder),
            )
            snapshot.join(updates, "metal", "anti").unionByName(updates).write.parquet(
                staging_path, mode="overwrite"
            )
            files.write_note(spark, marker_path, batch_id)
        self._rows(spark, staging_path).hint("rebalance").write.parquet(
            f"{folder}/result", mode="overwrite"
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return self._rows(spark, f"{folder}/result").drop("first", "last")

    @staticmethod
    def candidates(folder: str) -> DatePartitionedTable:
        """Return the table of candidate opening ticks. Each is evicted once its metal's session moves past its date."""
        return price_table(
            f"{folder}/candidates", StructType([STORED_PRICES["metal"], *_TICK_SCHEMA])
        )

    @staticmethod
    def _rows(spark: SparkSession, path: str) -> DataFrame:
        return read_parquet_or_empty(
            spark,
            path,
            StructType.fromDDL(_REPORT_SCHEMA)
            .add("first", _TICK_SCHEMA)
            .add("last", _TICK_SCHEMA),
        )


def _compute_updates(
    ticks: DataFrame, snapshot: DataFrame, candidates: DatePartitionedTable
) -> DataFrame:
    """Compute new snapshot rows for the metals in `ticks`. A replay stores duplicate ticks, which affects no result."""
    candidates.recover(ticks.sparkSession)
    previous_bounds = snapshot.select(
        "metal", F.col("first").alias("old_first"), F.col("last").alias("old_last")
    )
    sessions = materialize(
        lookup_join(
            ticks.groupBy("metal").agg(F.max(_tick_struct()).alias("last")),
            previous_bounds,
            ["metal"],
        )
        .withColumn("last", F.greatest("last", "old_last"))
        .withColumn("start", shift_time("last.ingestion_timestamp", -SESSION_DURATION))
    )
    new_ticks = _filter_session_ticks(ticks, sessions)
    candidates.append(new_ticks)

    has_expired = F.col("old_first.ingestion_timestamp") < F.col("start")
    overlapping = sessions.filter(
        has_expired & (F.col("old_last.ingestion_timestamp") >= F.col("start"))
    )
    opening_candidates = new_ticks.union(
        sessions.filter(~has_expired).select("metal", "old_first.*")
    )
    for lookahead in (FRESHNESS_THRESHOLD, SESSION_DURATION + FRESHNESS_THRESHOLD):
        # The next opening tick is almost always near the session start, so scan the full session only as a fallback.
        earliest, latest = get_time_range(overlapping, "start")
        if earliest is None:
            break
        stored_ticks = _filter_session_ticks(
            candidates.read_range(ticks.sparkSession, earliest, latest + lookahead),
            overlapping,
        )
        opening_ticks = materialize(
            _get_opening_ticks(stored_ticks).select("metal", "first.*")
        )
        opening_candidates = opening_candidates.union(opening_ticks)
        overlapping = overlapping.join(opening_ticks, "metal", "anti")

    change = session_pct_change("first.price_usd", "last.price_usd")
    updates = materialize(
        sessions.join(_get_opening_ticks(opening_candidates), "metal").select(
            "metal",
            "last.price_usd",
            "last.ingestion_timestamp",
            F.col("first.price_usd").alias("session_open"),
            change.alias("session_pct_change"),
            trend_icon(change).alias("trend_icon"),
            "first",
            "last",
        )
    )
    _evict_expired_ticks(candidates, sessions)
    return updates


def _filter_session_ticks(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    ticks_with_start = lookup_join(
        ticks, sessions.select("metal", "start"), ["metal"], "inner"
    )
    return ticks_with_start.filter(
        F.col("ingestion_timestamp") >= F.col("start")
    ).select("metal", *_TICK_SCHEMA.names)


def _get_opening_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy("metal").agg(F.min(_tick_struct()).alias("first"))


def _evict_expired_ticks(candidates: DatePartitionedTable, sessions: DataFrame) -> None:
    """Rewrite the date partitions that any session just moved past, dropping ticks before their session's start."""
    old_dates = F.explode(
        F.array(
            utc_date("old_first.ingestion_timestamp"),
            utc_date("old_last.ingestion_timestamp"),
        )
    )
    expired = sessions.select("start", old_dates.alias("date")).filter(
        F.col("date") < utc_date("start")
    )
    dates = {date for (date,) in expired.select("date").distinct().collect()}
    ticks = lookup_join(
        candidates.read_dates(sessions.sparkSession, dates),
        sessions.select("metal", "start"),
        ["metal"],
    )
    should_retain = F.col("start").isNull() | (
        F.col("ingestion_timestamp") >= F.col("start")
    )
    candidates.replace_dates(ticks.filter(should_retain), dates)


LIVE_SNAPSHOT = SnapshotMonitor()


def query_stream_market_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each metal's newest price and session change, kept from the topic."""
    return LIVE_SNAPSHOT.drain_dataset(spark, folder)
