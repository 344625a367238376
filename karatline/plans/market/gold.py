"""Metal prices and returns relative to gold."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.prices import pct_change
from karatline.functions.statistics import correlation, slope
from karatline.functions.times import shift_time
from karatline.operators.bars import TICK_COLUMNS, compute_plausible_returns, ticks
from karatline.operators.series import self_as_of_join
from karatline.rules import (
    FRESHNESS_THRESHOLD,
    GOLD,
    POLL_INTERVAL,
    RUN_INTERVAL,
    SESSION_DURATION,
    SILVER,
)
from karatline.session import materialize
from karatline.sources.dataset import read_table

_MAX_LAG_BUCKETS = RUN_INTERVAL // POLL_INTERVAL
_MIN_PAIRS = 12


def gold_silver_aggregates(tiebreaker_col: str) -> list[Column]:
    """Build aggregates for a group's gold and silver prices, each from the row with the highest `tiebreaker_col`."""
    return [
        F.max_by(
            "price_usd", F.when(F.col("metal") == metal, F.col(tiebreaker_col))
        ).alias(name)
        for metal, name in ((GOLD, "xau_price"), (SILVER, "xag_price"))
    ]


def ratio_trajectory(prices: DataFrame) -> DataFrame:
    """Compute the gold-to-silver ratio at every poll. Silver is STRONGER if the ratio fell over six hours."""
    ratios = materialize(
        ticks(prices)
        .filter(F.col("metal").isin(GOLD, SILVER))
        .groupBy("ingestion_timestamp")
        .agg(*gold_silver_aggregates("event_id"))
        .withColumn("ratio", F.col("xau_price") / F.col("xag_price"))
        .filter(F.col("ratio").isNotNull())
    )
    # There is one ratio per timestamp, so no event ID is needed as a tiebreaker.
    series = ratios.withColumns({"price_usd": F.col("ratio"), "event_id": F.lit("")})
    with_open = self_as_of_join(
        series,
        keys=[],
        at=shift_time("ingestion_timestamp", -SESSION_DURATION),
        name="opening",
        forward=True,
    )
    change = pct_change("opening.price", "ratio")
    silver_strength = (
        F.when(change < 0, "STRONGER").when(change > 0, "WEAKER").otherwise("FLAT")
    )
    return with_open.select(
        *ratios.columns,
        change.alias("ratio_pct_change"),
        silver_strength.alias("silver"),
    )


def prices_in_gold(prices: DataFrame) -> DataFrame:
    """Convert non-gold prices to units of gold, using the latest gold price in the preceding 30 minutes."""
    price_ticks = ticks(prices).select(*TICK_COLUMNS)
    is_gold = F.col("metal") == GOLD
    timestamp = F.col("ingestion_timestamp")
    with_gold = self_as_of_join(
        price_ticks,
        keys=[],
        at=timestamp,
        name="gold",
        is_probe=~is_gold,
        is_quote=is_gold,
    )
    gold_quote = F.when(
        F.col("gold.time") >= shift_time("ingestion_timestamp", -FRESHNESS_THRESHOLD),
        F.col("gold"),
    )
    return with_gold.select(
        *TICK_COLUMNS,
        gold_quote["time"].alias("gold_time"),
        gold_quote["price"].alias("gold_price"),
        (F.col("price_usd") / gold_quote["price"]).alias("price_in_gold"),
    )


def gold_lead_lag(prices: DataFrame) -> DataFrame:
    """Compute each metal's return correlation and beta against gold at lags of up to 30 minutes.

    A positive lag means the metal follows gold; a negative lag means it leads.
    """
    lags = F.explode(F.sequence(F.lit(-_MAX_LAG_BUCKETS), F.lit(_MAX_LAG_BUCKETS)))
    lagged_gold_returns = (
        compute_plausible_returns(prices.filter(F.col("metal") == GOLD))
        .withColumn("lag_buckets", lags)
        .select(
            shift_time("bar_start", POLL_INTERVAL, F.col("lag_buckets")).alias(
                "bar_start"
            ),
            "lag_buckets",
            F.col("return_pct").alias("gold_return"),
        )
    )
    return (
        compute_plausible_returns(prices.filter(F.col("metal") != GOLD))
        .join(lagged_gold_returns, "bar_start")
        .groupBy("metal", "lag_buckets")
        .agg(
            F.count("*").alias("pairs"),
            correlation("gold_return", "return_pct").alias("correlation"),
            slope("gold_return", "return_pct").alias("beta"),
        )
        .filter(F.col("pairs") >= _MIN_PAIRS)
    )


def query_ratio_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gold-to-silver ratio at every poll, with its six-hour change."""
    return ratio_trajectory(read_table(spark, folder, "raw_prices"))


def query_prices_in_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Return every non-gold price in units of gold."""
    return prices_in_gold(read_table(spark, folder, "raw_prices"))


def query_gold_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each metal's correlation and beta against gold at lags of up to 30 minutes."""
    return gold_lead_lag(read_table(spark, folder, "raw_prices"))
