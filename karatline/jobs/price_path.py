"""End-to-end price pipeline, from landed responses through messages and the price table to the market snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.plans.market.snapshot import market_snapshot
from karatline.rules import MAIN_METALS
from karatline.session import new_scratch_dir
from karatline.sources.dataset import Dataset, newest
from karatline.sources.tables import price_table, quarantine_table
from karatline.sources.topics import FolderTopic
from karatline.streaming.load import start_loading
from karatline.streaming.publish import start_publishing
from karatline.streaming.runner import await_queries


def polls_to_snapshot(
    spark: SparkSession,
    responses_path: str,
    work_dir: str,
    default_metals: Sequence[str] = MAIN_METALS,
) -> DataFrame:
    """Publish and load new responses, then return the market snapshot of the price table.

    Each stage stores its output and checkpoint in `work_dir`. After an interruption, or when
    more responses have landed, the same call resumes from those checkpoints.
    """
    topic = FolderTopic(f"{work_dir}/topic")
    table = price_table(f"{work_dir}/raw_prices")
    await_queries(
        start_publishing(
            spark, responses_path, topic, f"{work_dir}/publish", default_metals
        )
    )
    await_queries(
        start_loading(
            spark,
            topic,
            table,
            quarantine_table(f"{work_dir}/quarantine"),
            f"{work_dir}/load",
        )
    )

    prices = table.read(spark)
    # Break timestamp ties by price, since event ids are generated here and mean nothing to consumers.
    snapshot = market_snapshot(
        prices, newest(prices, "ingestion_timestamp"), tie="price_usd"
    )
    row_counts = prices.groupBy("metal").agg(F.count("*").alias("loaded_rows"))
    return snapshot.join(row_counts, "metal").select(
        "metal",
        "price_usd",
        "ingestion_timestamp",
        "session_pct_change",
        "trend_icon",
        "loaded_rows",
    )


def query_polls_to_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline on all landed responses and return the market snapshot."""
    return polls_to_snapshot(
        spark,
        Dataset(spark, folder).path("poll_responses"),
        new_scratch_dir(spark, "price-path"),
    )
