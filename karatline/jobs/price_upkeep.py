"""Price table maintenance: deduplicate, merge, backfill and compact."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from karatline.functions.text import stable_id
from karatline.functions.times import timestamp_literal
from karatline.operators.bars import tick_order
from karatline.operators.joins import lookup_join
from karatline.operators.ranking import latest_per_key
from karatline.rules import MAIN_METALS
from karatline.session import cached, materialize, new_scratch_dir
from karatline.sources.dataset import Dataset, read_table
from karatline.sources.messages import (
    apply_rejection_rules,
    to_price_rows,
    decode_messages,
    get_rejected_messages,
    filter_valid_messages,
    drop_valid_payloads,
)
from karatline.sources.polls import validate_polls, explode_requested_prices
from karatline.sources.schemas import RAW_PRICES
from karatline.sources.tables import (
    DatePartitionedTable,
    Dates,
    target_file_count,
    price_table,
    quarantine_table,
)

# Each scheduled poll yields one price per metal, regardless of retries or replays.
NATURAL_KEY = ["airflow_run_id", "metal"]
_PRICE_COLUMNS = ("price_usd", "api_timestamp", "ingestion_timestamp")
_EXCLUDED_ROWS_SCHEMA = StructType([*RAW_PRICES]).add("reason", "string")
_DEDUPLICATED_SCHEMA = (
    StructType([*RAW_PRICES]).add("copies", "long").add("record_id", "string")
)


def deduplicate(prices: DataFrame) -> DataFrame:
    """Return the latest row per poll and metal, with its number of `copies` and a stable `record_id`.

    Rows without a run id are keyed by poll time instead.
    """
    poll_time = F.when(
        F.col("airflow_run_id").isNull(), F.unix_micros("ingestion_timestamp")
    )
    dedup_key = [*NATURAL_KEY, "poll_time"]
    keyed_prices = prices.select(*RAW_PRICES.names, poll_time.alias("poll_time"))
    latest_prices = latest_per_key(
        keyed_prices, dedup_key, tick_order(), F.count("*").alias("copies")
    )
    return latest_prices.select(
        *RAW_PRICES.names, "copies", stable_id("record", *dedup_key).alias("record_id")
    )


def write_deduplicated(prices: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated prices to a new table at `path` and return its contents."""
    table = price_table(path, _DEDUPLICATED_SCHEMA)
    table.create(deduplicate(prices))
    return table.read(prices.sparkSession).drop(table.date_column)


def _has_null_key() -> Column:
    return (
        F.col("airflow_run_id").isNull()
        | F.col("metal").isNull()
        | F.col("ingestion_timestamp").isNull()
    )


def initialize_keyed_table(
    prices: DataFrame, table: DatePartitionedTable, excluded_rows_path: str
) -> None:
    """If `table` is empty, seed it with one row per poll and metal, as `merge_messages` requires."""
    table.recover(prices.sparkSession)
    if table.read(prices.sparkSession).isEmpty():
        null_key_rows = prices.filter(_has_null_key()).withColumn(
            "reason", F.lit("no_key")
        )
        price_table(excluded_rows_path, _EXCLUDED_ROWS_SCHEMA).append_missing(
            null_key_rows, ["event_id"]
        )
        table.replace_all(deduplicate(prices.filter(~_has_null_key())))


def filter_to_incoming_polls(
    table: DatePartitionedTable, incoming: DataFrame
) -> DataFrame:
    """Return the existing rows whose run id appears in `incoming`. Avoids shuffling the table for a small backlog."""
    run_ids = materialize(incoming.select("airflow_run_id").distinct())
    return lookup_join(
        table.read(incoming.sparkSession), run_ids, ["airflow_run_id"], "semi"
    )


def merge_messages(
    messages: DataFrame, table: DatePartitionedTable, quarantine: DatePartitionedTable
) -> DataFrame:
    """Upsert messages into a table keyed by poll and metal, keeping the row with the latest poll time.

    Redelivered messages are no-ops, and a retried poll replaces the older price even across date
    partitions. Only affected partitions are rewritten. Returns the `action` for each changed key.
    """
    spark = messages.sparkSession
    table.recover(spark)
    stored_time = F.max("ingestion_timestamp").alias("stored_time")
    is_new = F.col("stored_time").isNull()
    is_update = F.col("ingestion_timestamp") > F.col("stored_time")
    with cached(
        drop_valid_payloads(
            apply_rejection_rules(decode_messages(messages), no_key=_has_null_key())
        )
    ) as decoded:
        quarantine.append_missing(get_rejected_messages(decoded), ["message_id"])
        valid_messages = filter_valid_messages(decoded).drop("broker_time", "payload")
        # Both sides are already partitioned by the join key after aggregation, so the join needs no extra shuffle.
        incoming = latest_per_key(valid_messages, NATURAL_KEY, tick_order("message_id"))
        existing = (
            filter_to_incoming_polls(table, valid_messages)
            .groupBy(*NATURAL_KEY)
            .agg(stored_time)
        )
        changes = materialize(
            incoming.join(existing, NATURAL_KEY, "left").filter(is_new | is_update)
        )
    affected_timestamps = F.explode(
        F.array_compact(F.array("stored_time", "ingestion_timestamp"))
    )
    dates = table.dates_of(changes.select(affected_timestamps.alias(table.time_column)))
    unchanged = table.read_dates(spark, dates).join(
        changes.filter(~is_new), NATURAL_KEY, "anti"
    )
    table.replace_dates(
        unchanged.unionByName(
            table.conform(to_price_rows(changes, F.current_timestamp()))
        ),
        dates,
    )
    return changes.select(
        *NATURAL_KEY, F.when(is_new, "inserted").otherwise("updated").alias("action")
    )


def backfill_from_polls(
    responses: DataFrame,
    table: DatePartitionedTable,
    default_metals: Sequence[str] = MAIN_METALS,
) -> DataFrame:
    """Append prices from archived responses for (poll, metal) keys missing from the table.

    Existing rows are never modified, and a rerun appends only what is still missing. Returns the
    appended rows, read back from the table.
    """
    spark = responses.sparkSession
    loaded_at = timestamp_literal(datetime.now(UTC))
    table.recover(spark)
    polls = responses.filter(F.col("airflow_run_id").isNotNull())
    poll_prices = explode_requested_prices(
        validate_polls(polls), default_metals
    ).filter(F.col("price_usd").isNotNull())
    quotes = poll_prices.select(*NATURAL_KEY, *_PRICE_COLUMNS, "poll_id")
    candidates = materialize(latest_per_key(quotes, NATURAL_KEY, tick_order("poll_id")))
    existing_keys = (
        filter_to_incoming_polls(table, candidates).select(*NATURAL_KEY).distinct()
    )
    missing = candidates.join(existing_keys, NATURAL_KEY, "anti")
    table.append(
        missing.withColumns(
            {"event_id": stable_id("backfill", *NATURAL_KEY), "processed_at": loaded_at}
        )
    )
    return table.read(spark).filter(F.col("processed_at") == loaded_at)


def _get_partition_stats(
    df: DataFrame, table: DatePartitionedTable, column: str
) -> DataFrame:
    """Count rows, non-empty files and distinct `column` values per date partition in one scan of `table`."""
    # Count each file by its first row. A table that was never written has no file metadata.
    is_first_row = (
        F.col("_metadata.row_index") == 0
        if table.exists(df.sparkSession)
        else F.lit(False)
    )
    return df.groupBy(table.date_column).agg(
        F.count("*").alias("rows"),
        F.count_if(is_first_row).alias("files"),
        F.count_distinct(column).alias("distinct"),
    )


def compact_prices(
    spark: SparkSession, table: DatePartitionedTable, dates: Dates | None = None
) -> DataFrame:
    """Compact fragmented date partitions, clustering by metal and deduplicating by event id.

    A partition is replaced only if its new files contain exactly one row per original event id.
    Returns each partition's row and file counts before and after compaction.
    """
    table.recover(spark)
    date_column = table.date_column

    def read_partitions() -> DataFrame:
        return table.read(spark) if dates is None else table.read_dates(spark, dates)

    before = materialize(_get_partition_stats(read_partitions(), table, "event_id"))
    to_compact = [
        stats
        for stats in before.collect()
        if stats.rows > stats.distinct or stats.files > target_file_count(stats.rows)
    ]
    expected, max_files = (
        {stats[date_column]: stats[metric] for stats in to_compact}
        for metric in ("distinct", "files")
    )
    table.replace_dates(
        table.read_dates(spark, expected).dropDuplicates(["event_id"]),
        expected,
        expected,
        max_files,
    )

    after = _get_partition_stats(read_partitions(), table, "metal").toDF(
        date_column, "rows_after", "files_after", "metals"
    )
    return lookup_join(
        before.toDF(date_column, "rows_before", "files_before", "events"),
        after,
        [date_column],
    ).select(
        date_column,
        "rows_before",
        "rows_after",
        "metals",
        "files_before",
        "files_after",
    )


def query_dedup_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deduplicated table with one row per poll and metal and return its contents."""
    return write_deduplicated(
        read_table(spark, folder, "raw_prices"), new_scratch_dir(spark, "deduplicated")
    )


def query_merge_messages_into_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the topic into a copy of the price table and return each row with its merge action."""
    dataset = Dataset(spark, folder)
    output_dir = new_scratch_dir(spark, "merge")
    table = price_table(f"{output_dir}/raw_prices")
    initialize_keyed_table(
        dataset["raw_prices"], table, f"{output_dir}/rows_without_key"
    )
    actions = merge_messages(
        dataset["price_messages"], table, quarantine_table(f"{output_dir}/quarantine")
    )
    merged = table.read(spark).select(*NATURAL_KEY, *_PRICE_COLUMNS)
    return merged.join(actions, NATURAL_KEY, "left").fillna({"action": "kept"})


def query_backfill_prices_from_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a copy of the price table from the poll responses and return the inserted rows."""
    dataset = Dataset(spark, folder)
    table = price_table(new_scratch_dir(spark, "backfill"))
    table.create(dataset["raw_prices"])
    inserted = backfill_from_polls(dataset["poll_responses"], table)
    return inserted.select(*NATURAL_KEY, *_PRICE_COLUMNS, table.date_column, "event_id")
