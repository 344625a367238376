"""Format price rows as text lines for embedding and for use as prompt context."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.prices import is_finite, pct_change
from karatline.functions.text import format_fixed_point
from karatline.functions.times import shift_time, format_utc_timestamp
from karatline.operators.bars import TICK_COLUMNS
from karatline.operators.series import self_as_of_join
from karatline.plans.market.snapshot import get_session_prices, with_session_open
from karatline.rules import SESSION_DURATION
from karatline.sources.dataset import newest, read_table

_UNKNOWN = "n/a"


def price_line() -> Column:
    """Format a price row as `Time: 2025-01-31 08:05:09.120000+00:00 | Metal: XAU | Price: $3101.25`."""
    return F.concat(
        F.lit("Time: "),
        F.coalesce(format_utc_timestamp("ingestion_timestamp"), F.lit(_UNKNOWN)),
        F.lit(" | Metal: "),
        F.coalesce("metal", F.lit(_UNKNOWN)),
        F.lit(" | Price: $"),
        F.coalesce(format_fixed_point(F.col("price_usd"), 2), F.lit(_UNKNOWN)),
    )


def context_line() -> Column:
    """Return the price line with the change from `session_open` appended, e.g. ` | Change: -0.125%`."""
    change = format_fixed_point(pct_change("session_open", "price_usd"), 3)
    return F.concat(
        price_line(),
        F.lit(" | Change: "),
        F.coalesce(change, F.lit(_UNKNOWN)),
        F.lit("%"),
    )


def context_lines(prices: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return a context line for each price in the session before `as_of`."""
    session_prices = get_session_prices(prices, as_of)
    return with_session_open(session_prices, session_prices).select(
        "event_id", context_line().alias("line")
    )


def build_history_lines(prices: DataFrame) -> DataFrame:
    """Build a context line per distinct price row with its trailing six-hour change, range-partitioned by time."""
    ticks = prices.select(*TICK_COLUMNS)
    has_timestamp = F.col("ingestion_timestamp").isNotNull()
    ticks_with_open = self_as_of_join(
        ticks.filter(has_timestamp),
        keys=["metal"],
        at=shift_time("ingestion_timestamp", -SESSION_DURATION),
        name="opening",
        forward=True,
        is_quote=is_finite(F.col("price_usd")),
        in_ranges=True,
    )
    return (
        ticks_with_open.unionByName(
            ticks.filter(~has_timestamp).distinct(), allowMissingColumns=True
        )
        .withColumn("session_open", F.col("opening.price"))
        .select(
            "event_id", "metal", "ingestion_timestamp", context_line().alias("line")
        )
    )


def query_context_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last six hours of prices as context lines."""
    prices = read_table(spark, folder, "raw_prices")
    return context_lines(prices, newest(prices, "ingestion_timestamp"))
