"""SimHash near-duplicate detection: connected components of fingerprints within a small Hamming distance."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.llm.arrays import numpy_columns, concat_ranges, struct_array
from karatline.llm.corpus import (
    with_text_columns,
    join_lookup_columns,
    iter_sorted_groups,
    read_documents,
    materialize_and_clean_shuffle,
    task_count,
    temp_column_name,
)
from karatline.llm.gray_index import GrayIndex
from karatline.llm.texts import PackedTexts
from karatline.operators.graphs import UnionFind, connected_components
from karatline.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
FINGERPRINTS_PER_INDEX = 200_000

_MIN_ENTRIES_PER_TASK = 256


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add `fingerprint`, the text's 64-bit SimHash as a bigint.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Shingles
    are ASCII-lowercased, space-joined and not deduplicated. A text with fewer than `shingle_words`
    words is a single shingle; a null text or one without words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.StructArray:
        return struct_array(
            fingerprint=_compute_fingerprints(PackedTexts.of(texts), shingle_words)
        )

    return with_text_columns(documents, fingerprint_batch, "fingerprint bigint")


def _compute_fingerprints(texts: PackedTexts, shingle_words: int) -> np.ndarray:
    words = texts.lowered().words()
    shingle_widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_widths > 0, words.counts - shingle_widths + 1, 0)
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    spaced_words = words.spaced()
    starts = spaced_words.offsets[shingle_starts]
    ends = (
        spaced_words.offsets[shingle_starts + np.repeat(shingle_widths, shingle_counts)]
        - 1
    )
    buffer = spaced_words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [
            digest(buffer[start:end], HASH_SEED)
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        "<u8",
    )

    # Build a per-text histogram of each hash byte, then multiply by a bit lookup table to get per-bit counts.
    bit_table = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.float64)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    histograms = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ bit_table for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    fingerprints_per_index: int = FINGERPRINTS_PER_INDEX,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `text_hash`, `fingerprint`, `component_id` and `kept` per row.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`.
    `component_id` is the smallest id in the connected component, and that document is kept.
    Texts without words all have fingerprint zero and are linked like any others. Null ids sort
    last, so `component_id` is null only if every id in the component is null. Ties on id go to
    the smaller text hash; rows with the same id and text hash get the same `kept` value.

    Fingerprints are deduplicated before the search, so any number of exact duplicates costs one entry.
    """
    hashed_df = documents.select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash")
    )
    fingerprints_df = materialize_and_clean_shuffle(
        with_fingerprints(hashed_df, shingle_words).drop("text")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_df = materialize_and_clean_shuffle(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges_df = link_similar_fingerprints(
        distinct_df.select("fingerprint"), max_distance, fingerprints_per_index
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    clustered_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives_df = lookup_join(
        clustered_df.drop("first"),
        clustered_df.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    return lookup_join(fingerprints_df, representatives_df, ["fingerprint"]).select(
        *fingerprints_df.columns,
        F.col("first.doc_id").alias("component_id"),
        sort_key.eqNullSafe(F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by `cluster_by_simhash`.

    Ties between rows with the same id and text are broken by the lowest hash of the whole row.
    """
    count_col = temp_column_name()
    row_col = temp_column_name()
    clusters_df = cluster_by_simhash(documents, shingle_words, max_distance)
    representatives_df = materialize_and_clean_shuffle(
        clusters_df.filter("kept")
        .groupBy("doc_id", "text_hash")
        .agg(F.count("*").alias(count_col))
    )
    joined_df = join_lookup_columns(
        documents,
        representatives_df,
        {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")},
        [count_col],
    )
    unique_df = joined_df.filter(F.col(count_col) == 1).drop(count_col)
    if representatives_df.filter(F.col(count_col) > 1).isEmpty():
        return unique_df
    duplicates_df = (
        joined_df.filter(F.col(count_col) > 1)
        .drop(count_col)
        .select(F.struct("*").alias(row_col))
    )
    min_hash_row = F.min_by(row_col, F.xxhash64(F.to_json(row_col))).alias(row_col)
    return unique_df.union(
        duplicates_df.groupBy(f"{row_col}.doc_id", F.xxhash64(f"{row_col}.text"))
        .agg(min_hash_row)
        .select(f"{row_col}.*")
    )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    fingerprints_per_index: int = FINGERPRINTS_PER_INDEX,
) -> DataFrame:
    """Return edges (`left`, `right`) with the same connectivity as all distinct fingerprint pairs within `max_distance`.

    Each task indexes a subset of the groups from `_build_candidate_groups` and returns a spanning
    forest of the pairs it finds, so a dense cluster yields no more edges than it has members.
    """
    if not 0 <= max_distance < 16 or fingerprints_per_index < 2 << max_distance:
        raise ValueError(
            "max_distance must be from 0 to 15, and an index must hold 2 ** (max_distance + 1) entries."
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_sorted_groups(batches, "shard"):
            values, groups = numpy_columns(shard, "fingerprint", "group")
            nodes, node_indices = np.unique(values, return_inverse=True)
            forest = UnionFind(len(nodes))
            for left, right in GrayIndex(values.view(np.uint64), groups).close_pairs(
                max_distance
            ):
                forest.join(node_indices[left], node_indices[right])
            members, roots = forest.links()
            yield pa.record_batch({"left": nodes[members], "right": nodes[roots]})

    num_entries = fingerprints.count() * (max_distance + 1)
    num_shards = task_count(
        fingerprints.sparkSession,
        num_entries,
        fingerprints_per_index,
        least=_MIN_ENTRIES_PER_TASK,
    )
    return (
        _build_candidate_groups(fingerprints, max_distance + 1, fingerprints_per_index)
        .select("fingerprint", F.xxhash64("mask", "shared").alias("group"))
        .withColumn("shard", F.pmod("group", F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(find_edges, "left bigint, right bigint")
    )


def _build_candidate_groups(
    fingerprints: DataFrame, num_bands: int, max_group_size: int
) -> DataFrame:
    """Assign fingerprints to groups (`mask`, `shared`) of at most `max_group_size`, so every close pair shares one.

    Two fingerprints that differ in fewer than `num_bands` bits match on at least one of any
    `num_bands` disjoint bit bands. Oversized groups are split recursively in the same way, using
    the bits that still vary within the group.
    """

    def explode_bands(df: DataFrame, varying_bits: Column) -> DataFrame:
        banded_df = df.select(
            "fingerprint", F.explode(_band_masks(varying_bits, num_bands)).alias("mask")
        )
        return banded_df.withColumn(
            "shared", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    group_keys, completed_dfs = ["mask", "shared"], []
    entries_df = explode_bands(fingerprints, F.lit(-1).cast("bigint"))
    while True:
        varying_bits = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        oversized_df = (
            entries_df.groupBy(*group_keys)
            .agg(F.count("*").alias("size"), varying_bits)
            .filter(F.col("size") > max_group_size)
        )
        oversized_df = materialize_and_clean_shuffle(oversized_df)
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, entries_df)
        completed_dfs.append(entries_df.join(oversized_df, group_keys, "left_anti"))
        entries_df = materialize_and_clean_shuffle(
            explode_bands(
                entries_df.join(oversized_df, group_keys), F.col("varying")
            ).distinct()
        )


def _band_masks(varying_bits: Column, num_bands: int) -> Column:
    """Return `num_bands` masks, each covering all constant bits and every `num_bands`-th varying bit."""
    bits = F.array(*(F.shiftleft(F.lit(1).cast("bigint"), bit) for bit in range(64)))
    varying_bit_masks = F.filter(bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_mask(band: int) -> Column:
        band_bits = F.filter(varying_bit_masks, lambda _, i: i % num_bands == band)
        return F.aggregate(
            band_bits, F.bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*(build_mask(band) for band in range(num_bands)))


def query_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and cluster assignment."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return cluster_by_simhash(read_documents(spark, folder)).select(
        "doc_id", hex_fingerprint, "component_id", "kept"
    )
