"""Anomaly detection for the price history: bad prices, time zone errors and frozen quotes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.prices import is_valid_price, pct_change
from karatline.functions.times import (
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
)
from karatline.operators.bars import (
    TICK_COLUMNS,
    bar_window,
    bars,
    tick_order,
    ticks,
    filter_timestamped_rows,
)
from karatline.operators.joins import lookup_join
from karatline.operators.ranking import exact_median
from karatline.rules import FRESHNESS_THRESHOLD, IMPLAUSIBLE_PCT, POLL_INTERVAL
from karatline.session import materialize
from karatline.sources.dataset import read_table

_MIN_PRICES_FOR_OUTLIERS = 3
# Range of whole-hour offsets for time zones ahead of UTC.
_TZ_OFFSET_HOURS_RANGE = (1, 14)


def bad_ticks(prices: DataFrame) -> DataFrame:
    """Return prices that are not positive or deviate over 5% from the metal's median for that clock hour.

    These pass load validation and would cause false spikes. Medians are computed only for
    hours whose price range could contain a bad price.
    """
    hour_keys = ["metal", "hour"]
    price = F.col("price_usd")
    bucketed_prices = filter_timestamped_rows(prices).select(
        *TICK_COLUMNS, floor_time("ingestion_timestamp", HOUR).alias("hour")
    )
    is_suspect = F.bool_or(~is_valid_price(price)) | (
        pct_change(F.min(price), F.max(price)) > IMPLAUSIBLE_PCT
    )
    suspect_hours = materialize(
        bucketed_prices.groupBy(*hour_keys)
        .agg(is_suspect.alias("is_suspect"))
        .filter("is_suspect")
    )
    candidates = materialize(
        lookup_join(bucketed_prices, suspect_hours, hour_keys, "semi").distinct()
    )
    medians = exact_median(
        candidates.filter(is_valid_price(price)), hour_keys, "price_usd"
    )
    is_outlier = (F.col("count") >= _MIN_PRICES_FOR_OUTLIERS) & (
        F.abs(pct_change("median", price)) > IMPLAUSIBLE_PCT
    )
    reason = F.when(~is_valid_price(price), "invalid").when(is_outlier, "outlier")
    return (
        lookup_join(candidates, medians, hour_keys)
        .select(
            *TICK_COLUMNS, F.col("median").alias("median_price"), reason.alias("reason")
        )
        .filter(F.col("reason").isNotNull())
    )


def api_clock_repair(prices: DataFrame) -> DataFrame:
    """Correct API timestamps that are whole hours ahead of their poll time, which indicates a local time zone.

    Timestamps before the poll time are ignored because the quote may just be stale.
    """
    offset_micros = micros_between("ingestion_timestamp", "api_timestamp")
    offset_hours = F.call_function(
        "div", offset_micros + to_micros(HOUR / 2), F.lit(to_micros(HOUR))
    )
    return (
        prices.filter(offset_hours.between(*_TZ_OFFSET_HOURS_RANGE))
        .select(
            "event_id",
            "airflow_run_id",
            "ingestion_timestamp",
            "api_timestamp",
            offset_hours.cast("int").alias("offset_hours"),
            shift_time("api_timestamp", -HOUR, offset_hours).alias(
                "corrected_api_timestamp"
            ),
        )
        .distinct()
    )


def _find_frozen_candidates(valid_ticks: DataFrame) -> DataFrame:
    """Return the bars of intervals long enough to be a frozen quote, with the candidate `frozen_price`.

    A candidate interval starts at the close of `first_bar`, spans only flat bars,
    and ends at the open of `last_bar`.
    """
    unchanged_transitions = (
        bars(valid_ticks)
        .withColumns(
            {
                "from_bar": F.lag("bar_start").over(bar_window()),
                "from_flat": F.lag(F.col("low_price") == F.col("high_price")).over(
                    bar_window()
                ),
                "from_price": F.lag("close_price").over(bar_window()),
            }
        )
        .filter(F.col("from_price") == F.col("open_price"))
    )
    continues_interval = F.col("from_flat") & (
        F.lag("bar_start").over(bar_window()) == F.col("from_bar")
    )
    return (
        unchanged_transitions.withColumn(
            "opening_bar", F.when(continues_interval, None).otherwise(F.col("from_bar"))
        )
        .withColumn("first_bar", F.max("opening_bar").over(bar_window()))
        .groupBy("metal", "first_bar", F.col("open_price").alias("frozen_price"))
        .agg(F.max("bar_start").alias("last_bar"))
        .filter(F.col("last_bar") >= shift_time("first_bar", FRESHNESS_THRESHOLD))
        .withColumn("bar_start", F.explode(_bar_starts("first_bar", "last_bar")))
    )


def _bar_starts(first_bar_col: str, last_bar_col: str) -> Column:
    start_micros = F.sequence(
        F.unix_micros(first_bar_col),
        F.unix_micros(last_bar_col),
        F.lit(to_micros(POLL_INTERVAL)),
    )
    return F.transform(start_micros, F.timestamp_micros)


def frozen_quotes(prices: DataFrame) -> DataFrame:
    """Return intervals of at least 30 minutes in which a metal's price did not change.

    Candidates are detected on bars, and only their ticks are used to determine the exact boundaries.
    """
    valid_ticks = ticks(prices)
    candidates = materialize(_find_frozen_candidates(valid_ticks))
    candidate_ticks = materialize(
        valid_ticks.withColumn(
            "bar_start", floor_time("ingestion_timestamp", POLL_INTERVAL)
        )
        .select(*TICK_COLUMNS, "api_timestamp", "bar_start")
        .join(candidates, ["metal", "bar_start"])
    )
    interval_keys = ["metal", "first_bar"]
    price_differs = F.col("price_usd") != F.col("frozen_price")
    bounds = candidate_ticks.groupBy(*interval_keys).agg(
        F.max(
            F.when(
                price_differs & (F.col("bar_start") == F.col("first_bar")), tick_order()
            )
        ).alias("after"),
        F.min(
            F.when(
                price_differs & (F.col("bar_start") == F.col("last_bar")), tick_order()
            )
        ).alias("before"),
    )
    is_out_of_bounds = (tick_order() <= F.col("after")) | (
        tick_order() >= F.col("before")
    )
    return (
        lookup_join(candidate_ticks, bounds, interval_keys)
        .filter(~is_out_of_bounds.eqNullSafe(True))
        .groupBy(*interval_keys)
        .agg(
            F.min("ingestion_timestamp").alias("frozen_from"),
            F.max("ingestion_timestamp").alias("frozen_to"),
            F.min("price_usd").alias("price_usd"),
            F.count_distinct("ingestion_timestamp").alias("polls"),
            F.count_distinct("api_timestamp").alias("quote_times"),
        )
        .filter(F.col("frozen_to") >= shift_time("frozen_from", FRESHNESS_THRESHOLD))
        .drop("first_bar")
    )


def query_bad_ticks(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return invalid and outlier prices, such as zero, negative, tenfold or inverted values."""
    return bad_ticks(read_table(spark, dataset_dir, "raw_prices"))


def query_api_clock_repair(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return API timestamps written in a local time zone, with their corrected values."""
    return api_clock_repair(read_table(spark, dataset_dir, "raw_prices"))


def query_frozen_quotes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return intervals in which a price was unchanged for at least 30 minutes."""
    return frozen_quotes(read_table(spark, dataset_dir, "raw_prices"))
