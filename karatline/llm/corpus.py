"""Corpus table readers and Spark helpers shared by the operators."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from karatline.llm.arrays import numpy_columns, run_offsets
from karatline.llm.texts import split_by_byte_budget
from karatline.operators.frames import repartition_if_small
from karatline.session import materialize
from karatline.sources.dataset import Dataset

# Small enough for one chunk's arrays to roughly fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_MAX_BUFFERED_COUNTS = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(
        spark.read.parquet(Dataset(spark, folder).path("documents"))
    )


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(Dataset(spark, folder).path("embeddings"))


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read a driver-local tokenizer file from `path`, defaulting to `default_name` in `$TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a tokenizer's path, or set TOKENIZER_DIR to a folder with {default_name}."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null IDs."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` and immediately delete its shuffle files, which can be as large as the corpus."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def task_count(
    spark: SparkSession, total_work: float, max_per_task: float, least: float = 1
) -> int:
    """Return the shuffle partition count, adjusted so each task gets `least` to `max_per_task` units of work."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(total_work / max_per_task),
        min(shuffle_partitions, int(total_work / least)),
        1,
    )


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[Iterator[pa.Array]], Iterator[pa.StructArray]],
    schema_ddl: str,
) -> DataFrame:
    """Add the `schema_ddl` columns by applying `batch_fn` to batches of `input_col`. No other column leaves the JVM."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in batch_fn(batches):
            yield result.cast(arrow_type)

    # Mark the UDF nondeterministic so that a downstream filter on its result does not evaluate it again.
    batch_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    temp_col = temp_column_name()
    output_cols = {field: F.col(temp_col)[field] for field in schema.names}
    return (
        df.withColumn(temp_col, batch_udf(input_col))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def with_text_columns(
    documents: DataFrame,
    chunk_fn: Callable[[pa.Array], pa.StructArray],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the `schema_ddl` columns by applying `chunk_fn` to `text` in chunks of about `chunk_bytes` bytes."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        for texts in batches:
            for chunk in split_by_byte_budget(texts, chunk_bytes):
                yield chunk_fn(texts[chunk])

    return with_batch_columns(documents, valid_utf8_text(), process_chunks, schema_ddl)


def iter_document_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in chunks of about `chunk_bytes` bytes of `text`."""
    for batch in batches:
        for chunk in split_by_byte_budget(batch["text"], chunk_bytes):
            yield batch[chunk]


def aggregate_partial_counts(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the last column, `tally`, grouped by the others, flushing whenever the buffer fills."""

    def aggregate_buffer(buffer: list[pa.Table]) -> list[pa.RecordBatch]:
        names = buffer[0].column_names
        sums = (
            pa.concat_tables(buffer)
            .group_by(names[:-1], use_threads=False)
            .aggregate([("tally", "sum")])
        )
        return sums.rename_columns({"tally_sum": "tally"}).select(names).to_batches()

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from aggregate_buffer(buffer)
            buffer = []
    if buffer:
        yield from aggregate_buffer(buffer)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition sorted by the integer column `key`."""
    buffer, current_key = [], None
    for batch in batches:
        (keys,) = numpy_columns(batch, key)
        offsets = run_offsets(keys).tolist()
        for start, end in zip(offsets, offsets[1:]):
            if buffer and keys[start] != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
            current_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)


def join_lookup_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: dict[str, Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Left join `value_cols` from a narrow lookup table with one row per key. Unmatched rows get nulls.

    `join_keys` maps each lookup key column to an expression over `df`. The join is null-safe.
    The lookup table is the build side of a shuffle hash join, which avoids sorting wide rows.
    """
    aliases = {name: temp_column_name() for name in (*join_keys, *value_cols)}
    renamed = lookup_df.select(
        *(F.col(name).alias(alias) for name, alias in aliases.items())
    ).hint("shuffle_hash")
    joined = df.join(
        renamed,
        [expr.eqNullSafe(F.col(aliases[key])) for key, expr in join_keys.items()],
        "left",
    )
    return joined.withColumns({name: F.col(aliases[name]) for name in value_cols}).drop(
        *aliases.values()
    )


def sample_by_hash(
    df: DataFrame, hash_col: Column, total_rows: int, sample_size: int
) -> pa.Table:
    """Sample up to `sample_size` distinct rows out of `total_rows`, taking those with the lowest 64-bit `hash_col`.

    Rows unlikely to be selected are filtered map-side, so the data collected does not grow with the task count.
    """
    candidates = df.withColumn("lot", hash_col).where(
        F.col("lot") / 2.0**64 + 0.5 <= 2 * sample_size / max(total_rows, 1)
    )
    return (
        candidates.distinct()
        .orderBy("lot")
        .limit(sample_size)
        .toArrow()
        .sort_by("lot")
        .drop_columns("lot")
    )


def top_by_weight(df: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest positive `weight`, using a threshold from a small histogram."""
    weight_bucket = F.floor(F.log2(weight) * 16)
    threshold, total = None, 0
    for bucket, count in sorted(
        df.groupBy(weight_bucket).count().collect(), reverse=True
    ):
        total += count
        if total > limit:
            break
        threshold = bucket
    return df.where(F.lit(False) if threshold is None else weight_bucket >= threshold)
