"""Source mixing to target weights, using full copies plus Pareto sampling for the fractional remainder.

A source with a sampling rate of 1.4 contributes one full copy of every document. The remaining 0.4
is an order sample (Rosén, "On Sampling with Probability Proportional to Size", 1997): documents
are ranked by the odds of a uniform random number divided by the odds of their inclusion
probability, and a fixed number with the lowest ratios are selected.

Targets are measured in words, but the sample size is in documents. Each source is therefore stratified
by length, so that within a stratum the word count is nearly proportional to the document count. This
also preserves the source's document length distribution.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from karatline.llm.corpus import (
    join_lookup_columns,
    read_documents,
    materialize_and_clean_shuffle,
    temp_column_name,
)
from karatline.llm.texts import WORD_PATTERN
from karatline.operators.frames import create_literal_df
from karatline.operators.joins import lookup_join

_STRATUM_KEYS = ["source", "length_class"]
_CLASSES_PER_DOUBLING = 8
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a corpus mix.

    `weights` is either a mapping from source name to weight, with unlisted sources getting zero, or a
    list cycled over the sources in code point order, nulls last. The mix targets `volume` times the
    corpus word count. Each source is capped at `max_copies` times its own word count, and the excess
    is redistributed to the other sources by weight.

    Within a stratum, a document's inclusion probability is proportional to the column named by
    `priority`, or to its size by default. Null and non-positive priorities rank last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_copies: int = 2
    priority: str | None = None
    seed: int = 0


def _document_key_columns() -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id"),
        "source": F.col("source"),
        "text_hash": F.xxhash64("text"),
    }


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each document's number of `copies`, along with its `size`, `source_size` and `target` in words.

    Rows with the same `doc_id`, `source` and `text_hash` are deduplicated into one sampling unit,
    with their count in `rows`. A null source is treated as its own source. A null or empty text has
    size 0 and gets only the guaranteed copies. Random draws depend only on those three columns and
    the seed, and ties go to the smaller id, so results are deterministic regardless of partitioning.
    """
    size = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    raw_priority = (
        F.nanvl(F.col(config.priority).cast("double"), F.lit(0.0))
        if config.priority
        else F.lit(0.0)
    )
    keyed_df = documents.select(
        *(column.alias(name) for name, column in _document_key_columns().items()),
        size,
        raw_priority.alias("given")
    )
    units_df = keyed_df.groupBy(*_document_key_columns(), "size").agg(
        F.count("*").alias("rows"), F.max("given").alias("given")
    )
    word_count = F.col("size") * F.col("rows")
    priority = F.greatest(
        F.col("given") if config.priority else word_count, F.lit(1e-9)
    )
    units_df = materialize_and_clean_shuffle(
        units_df.withColumns({"words": word_count, "priority": priority}).drop("given")
    )

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    length_class = F.coalesce(
        F.floor(F.log2("words") * _CLASSES_PER_DOUBLING), F.lit(-1)
    )
    binned_df = units_df.withColumn("length_class", length_class)
    targets_df = _compute_source_targets(units_df, config).withColumn(
        "rate", sampling_rate
    )
    stratified_df = materialize_and_clean_shuffle(
        lookup_join(
            binned_df, _allocate_sample_sizes(binned_df, targets_df), _STRATUM_KEYS
        )
    )
    probabilities_df = _with_capped_shares(
        stratified_df,
        _STRATUM_KEYS,
        F.col("priority"),
        F.lit(1.0),
        F.col("sample_size"),
    )
    copies = F.floor("rate") + (F.col("rank") <= F.col("sample_size")).cast("bigint")
    ranked_df = _with_pareto_ranks(probabilities_df, config.seed)
    return ranked_df.select(
        *_document_key_columns(),
        "rows",
        "size",
        "source_size",
        "target",
        copies.alias("copies")
    )


def mix_sources(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus, replicating each row according to `plan_mix` and preserving its columns."""
    copies_col = temp_column_name()
    plan_df = materialize_and_clean_shuffle(
        plan_mix(documents, config).select(
            *_document_key_columns(), F.col("copies").cast("int").alias(copies_col)
        )
    )
    joined_df = join_lookup_columns(
        documents, plan_df, _document_key_columns(), [copies_col]
    )
    return joined_df.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    ).drop(copies_col)


def _compute_source_targets(units_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's `source_size` and `target`, in words."""
    sizes_df = units_df.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources_df = materialize_and_clean_shuffle(
        _assign_source_weights(sizes_df, config.weights).withColumn("pool", F.lit(0))
    )
    word_budget = F.lit(
        config.volume * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    )
    source_cap = (config.max_copies * F.col("source_size")).cast("double")
    shares_df = _with_capped_shares(
        sources_df, ["pool"], F.col("weight"), source_cap, word_budget
    )
    return shares_df.select("source", "source_size", F.col("share").alias("target"))


def _assign_source_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    spark = sources_df.sparkSession
    if isinstance(weights, Mapping):
        weights_df = create_literal_df(
            spark, "source string, weight double", weights.items()
        )
        return lookup_join(sources_df, weights_df, ["source"]).fillna({"weight": 0.0})
    # A source's global index is its index within its sorted partition plus the row count of all earlier partitions.
    sorted_df = materialize_and_clean_shuffle(
        sources_df.orderBy(F.asc_nulls_last("source")).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    sorted_df = sorted_df.withColumn("part", F.shiftright("number", _ROW_NUMBER_BITS))
    partition_sizes = dict(sorted(sorted_df.groupBy("part").count().collect()))
    offsets_df = create_literal_df(
        spark,
        "part bigint, earlier bigint",
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0)),
    )
    source_index = F.col("earlier") + F.col("number") % (1 << _ROW_NUMBER_BITS)
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (source_index % len(weights)).cast("int"),
    )
    return lookup_join(sorted_df, offsets_df, ["part"]).select(
        "source", "source_size", weight.alias("weight")
    )


def _with_capped_shares(
    df: DataFrame, keys: list[str], weight: Column, cap: Column, total: Column
) -> DataFrame:
    """Add each row's `share` of its group's `total`, proportional to `weight`, redistributing any excess over `cap`.

    Uses water-filling: the share per unit of weight is raised until no further row reaches its cap.
    """
    level = F.col("level")
    with_level_df = df.withColumn("level", F.lit(0.0))
    cap_level = F.try_divide(cap, weight)
    is_capped = F.coalesce(cap_level <= level, F.lit(False))
    remaining = F.max(total) - F.sum(F.when(is_capped, cap).otherwise(0.0))
    next_level = F.greatest(
        F.try_divide(remaining, F.sum(F.when(~is_capped, weight))), F.max(level)
    )
    while True:
        levels_df = with_level_df.groupBy(*keys).agg(
            next_level.alias("level"),
            F.min(F.when(~is_capped, cap_level)).alias("next_cap"),
        )
        levels_df = materialize_and_clean_shuffle(levels_df)
        with_level_df = lookup_join(df, levels_df.drop("next_cap"), keys)
        if levels_df.filter(F.col("next_cap") < level).isEmpty():
            return with_level_df.withColumn(
                "share", F.when(is_capped, cap).otherwise(level * weight)
            ).drop("level")


def _allocate_sample_sizes(units_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return each stratum's `units` and `sample_size`, carrying rounding error over to the next shorter stratum.

    The collected list is bounded: a source has at most 8 strata for each of the 63 doublings in length.
    """
    expected_words = F.sum(F.col("priority") * F.col("words")) / F.sum("priority")
    strata_df = units_df.groupBy(*_STRATUM_KEYS).agg(
        F.count("*").alias("units"),
        F.sum("words").alias("words"),
        F.round(expected_words, 6).alias("words_per_draw"),
    )
    sorted_strata = F.sort_array(
        F.collect_list(F.struct("length_class", "units", "words", "words_per_draw")),
        asc=False,
    )

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        word_quota = acc["owed"] + F.col("rate") % 1 * stratum["words"]
        sample_size = F.round(F.try_divide(word_quota, stratum["words_per_draw"])).cast(
            "bigint"
        )
        sample_size = F.least(F.greatest(sample_size, F.lit(0)), stratum["units"])
        remainder = word_quota - sample_size * stratum["words_per_draw"]
        return F.struct(
            remainder.alias("owed"),
            F.array_append(acc["sizes"], sample_size).alias("sizes"),
        )

    initial_state = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<bigint>").alias("sizes")
    )
    sample_sizes = F.aggregate("strata", initial_state, allocate_stratum)[
        "sizes"
    ].alias("sample_size")
    sources_df = lookup_join(
        strata_df.groupBy("source").agg(sorted_strata.alias("strata")),
        targets_df,
        ["source"],
    )
    return sources_df.select(
        *targets_df.columns,
        F.inline(F.arrays_zip("strata.length_class", "strata.units", sample_sizes))
    )


def _with_pareto_ranks(units_df: DataFrame, seed: int) -> DataFrame:
    """Add each sampling unit's 1-based `rank` within its stratum, using `share` as its inclusion probability.

    Ranking is bucketed by log odds ratio. Bucket count and size both grow only as the square root of the stratum size.
    """

    def log_odds(probability: Column) -> Column:
        clamped = F.least(F.greatest(probability, F.lit(1e-300)), F.lit(1 - 2**-53))
        return F.log(clamped) - F.log1p(-clamped)

    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(*_document_key_columns(), F.lit(seed)), 12)
        + 0.5
    ) / 2**52
    log_odds_ratio = F.when(F.col("share") >= 1, -1000.0).otherwise(
        log_odds(uniform_hash) - log_odds(F.col("share"))
    )
    bucketed_df = units_df.withColumn("ratio", log_odds_ratio).withColumn(
        "slot", F.floor(F.col("ratio") * F.sqrt("units") / 8)
    )
    bucket_keys = [*_STRATUM_KEYS, "slot"]
    bucket_offset = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEYS).orderBy("slot")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, bucket_offset.alias("earlier"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("ratio", "doc_id", "text_hash")
    )
    return lookup_join(bucketed_df, offsets_df, bucket_keys).withColumn(
        "rank", F.col("earlier") + rank_in_bucket
    )


def query_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to the default mix, with its source's size and target."""
    plan_df = plan_mix(read_documents(spark, folder))
    exploded_df = plan_df.withColumn("rows", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
    )
