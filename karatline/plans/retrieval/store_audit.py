"""Reconcile the vector store with the price table to check which prices are searchable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.times import utc_date
from karatline.functions.vectors import is_usable
from karatline.rules import EMBEDDING_SIZE
from karatline.sources.dataset import Dataset


def vector_store_audit(
    prices: DataFrame, vectors: DataFrame, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Count distinct price events with a usable, invalid or missing vector, and orphaned vectors, by ingestion date."""
    ingestion_date = utc_date("ingestion_timestamp")
    events = prices.groupBy("event_id").agg(
        F.min(ingestion_date).alias("price_date"), F.lit(True).alias("is_price")
    )
    usable = is_usable("embedding", size).eqNullSafe(True)
    vector_status = vectors.select(
        "event_id", ingestion_date.alias("vector_date"), usable.alias("is_usable")
    )
    has_price = F.col("is_price").isNotNull()
    return (
        events.join(vector_status, "event_id", "full")
        .groupBy(
            F.when(has_price, F.col("price_date"))
            .otherwise(F.col("vector_date"))
            .alias("ingestion_date")
        )
        .agg(
            F.count_if(has_price & F.col("is_usable")).alias("searchable"),
            F.count_if(has_price & ~F.col("is_usable")).alias("damaged"),
            F.count_if(F.col("is_usable").isNull()).alias("not_embedded"),
            F.count_if(~has_price).alias("orphaned"),
        )
    )


def query_vector_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each day's prices have a usable vector and how many need embedding."""
    dataset = Dataset(spark, folder)
    return vector_store_audit(dataset["raw_prices"], dataset["context_vectors"])
