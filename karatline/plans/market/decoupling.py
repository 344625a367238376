"""Detect metals that decouple from the market and derive risk sentiment from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.statistics import correlation
from karatline.operators.bars import (
    group_by_metal_and_session,
    compute_plausible_returns,
)
from karatline.rules import GOLD
from karatline.sources.dataset import read_table

DECOUPLING_THRESHOLD = 0.3
_MIN_BUCKETS = 12


def _compare_with_peers(prices: DataFrame, threshold: float) -> DataFrame:
    """Compute each metal's correlation with its peers and its excess return over them, per session.

    The peer mean is derived by subtracting the metal's own return from the bucket total, which
    avoids a pairwise self-join. Summing as decimals keeps that subtraction exact.
    """
    returns = compute_plausible_returns(prices).withColumn(
        "exact", F.col("return_pct").cast("decimal(18,16)")
    )
    totals = returns.groupBy("bar_start").agg(
        F.sum("exact").alias("total"), F.count("*").alias("metals")
    )
    peer_return = (F.col("total") - F.col("exact")).cast("double") / (
        F.col("metals") - 1
    )
    with_peers = returns.join(
        totals.filter(F.col("metals") > 1), "bar_start"
    ).withColumn("peer_return", peer_return)
    return (
        group_by_metal_and_session(with_peers)
        .agg(
            F.count("*").alias("buckets"),
            correlation("return_pct", "peer_return").alias("correlation"),
            F.sum(F.col("return_pct") - F.col("peer_return")).alias("excess_pct"),
        )
        .filter(F.col("buckets") >= _MIN_BUCKETS)
        .withColumn("decoupled", F.col("correlation") < threshold)
    )


def decoupled_series(
    prices: DataFrame, threshold: float = DECOUPLING_THRESHOLD
) -> DataFrame:
    """Flag metals whose correlation with the mean peer return is below `threshold`, per session."""
    return _compare_with_peers(prices, threshold).drop("excess_pct")


def market_sentiment(
    prices: DataFrame, threshold: float = DECOUPLING_THRESHOLD
) -> DataFrame:
    """Label each session Risk-On or Risk-Off by majority vote of its decoupled metals.

    A decoupled metal counts as Risk-On if it outperforms its peers and Risk-Off if it underperforms.
    The sign is inverted for gold, a safe-haven asset. Ties are broken by gold's excess return,
    whether or not gold is decoupled; a tied session without gold gets a null label.
    """
    risk_score = F.when(F.col("metal") == GOLD, -F.col("excess_pct")).otherwise(
        F.col("excess_pct")
    )
    sessions = (
        _compare_with_peers(prices, threshold)
        .groupBy("session_end")
        .agg(
            F.count("*").alias("metals"),
            F.count_if("decoupled").alias("decoupled_metals"),
            F.count_if(F.col("decoupled") & (risk_score > 0)).alias("risk_on_votes"),
            F.count_if(F.col("decoupled") & (risk_score < 0)).alias("risk_off_votes"),
            F.max(F.when(F.col("metal") == GOLD, F.col("excess_pct"))).alias(
                "gold_excess_pct"
            ),
        )
    )

    def classify_sentiment(score: Column) -> Column:
        return F.when(score > 0, "Risk-On").when(score < 0, "Risk-Off")

    majority_label = classify_sentiment(
        F.col("risk_on_votes") - F.col("risk_off_votes")
    )
    return sessions.withColumn(
        "sentiment",
        F.coalesce(majority_label, classify_sentiment(-F.col("gold_excess_pct"))),
    )


def query_decoupled_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each metal decoupled from the market in each session."""
    return decoupled_series(read_table(spark, folder, "raw_prices"))


def query_market_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Risk-On or Risk-Off label for each session."""
    return market_sentiment(read_table(spark, folder, "raw_prices"))
