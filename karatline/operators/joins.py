"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a `lookup_df` that has one row per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed keys across tasks. AQE skips that split when a join shares its shuffle with an
    aggregation on the same keys, which a null-safe join never does.
    """
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_{key}_of_table")) for key in keys]
    key_aliases = {key: f"_{key}_of_table" for key in keys}
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, rows_per_copy: int
) -> DataFrame:
    """Inner-join a narrow `df` to a `lookup_df` with one wide row per key, replicated per `rows_per_copy` matches.

    Salting is needed because the skew is in the join output, which adaptive query execution cannot anticipate.
    """
    salt_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_copy).alias("_copies")
    )
    salted_df = lookup_join(df, salt_counts, [key]).withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.col("_copies"))
    )
    replicated_df = lookup_df.join(salt_counts, key).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))
    )
    return (
        salted_df.repartition(key, "_salt")
        .join(replicated_df, [key, "_salt"])
        .drop("_salt", "_copies")
    )
