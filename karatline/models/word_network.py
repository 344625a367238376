"""A CBOW Word2Vec model (Mikolov et al., 2013) that predicts each word from the rest of its line.

Spark ML's implementation lets tasks on the same executor update shared weights, so its vectors vary with
the number of cores and between runs. Here each partition trains an independent model replica.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karatline.operators.cells import as_matrix, sum_by_cell
from karatline.operators.frames import with_columns_once

_BATCH_SIZE = 100
_NEGATIVE_SAMPLES = 5
_LEARNING_RATE = 0.1
_SEED = 7


def init_vectors(vocab_size: int, vector_size: int) -> np.ndarray:
    """Return random vectors of roughly unit norm. Words unseen in training keep their initial vector."""
    return np.random.default_rng(_SEED).standard_normal(
        (vocab_size, vector_size), np.float32
    ) / np.float32(vector_size**0.5)


def train_vectors(
    sentences: DataFrame, vocab_size: int, vector_size: int, num_partitions: int
) -> DataFrame:
    """Train a `vector` for each `word` in the `words` column, an array of word IDs below `vocab_size`.

    Sentences are deduplicated and hash-partitioned across `num_partitions` tasks. A word's vector is the
    mean of its per-partition vectors, weighted by its frequency in each partition.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_weights = init_vectors(vocab_size, vector_size)
        output_weights = np.zeros((vocab_size, vector_size), np.float32)
        word_counts = np.zeros(vocab_size)
        rng = np.random.default_rng(_SEED)
        for batch in batches:
            word_counts += np.bincount(batch["words"].flatten(), minlength=vocab_size)
            for start in range(0, len(batch), _BATCH_SIZE):
                _train_cbow_step(
                    input_weights,
                    output_weights,
                    batch["words"][start : start + _BATCH_SIZE],
                    rng,
                )
        if len(seen_ids := np.flatnonzero(word_counts)):
            yield pa.record_batch(
                {
                    "word": seen_ids,
                    "uses": word_counts[seen_ids],
                    "total": list(
                        input_weights[seen_ids] * word_counts[seen_ids, None]
                    ),
                }
            )

    non_empty_df = with_columns_once(
        sentences.select("words"), length=F.size("words")
    ).filter(F.col("length") > 0)
    distinct_df = (
        non_empty_df.select("words").repartition(num_partitions, "words").distinct()
    )
    sorted_df = distinct_df.sortWithinPartitions(F.xxhash64("words"))
    replicas_df = sorted_df.mapInArrow(
        train_partition, "word bigint, uses double, total array<double>"
    )
    # Sort before summing so the floating-point result does not depend on task completion order.
    weighted_vectors = F.sort_array(F.collect_list("total"))
    zero_vector = F.array_repeat(F.lit(0.0), vector_size)
    vector_sum = F.aggregate(
        weighted_vectors,
        zero_vector,
        lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
    )
    totals_df = replicas_df.groupBy("word").agg(
        vector_sum.alias("total"), F.sum("uses").alias("uses")
    )
    return totals_df.select(
        "word", F.transform("total", lambda x: x / F.col("uses")).alias("vector")
    )


def to_embedding_matrix(
    word_vectors: DataFrame, vocab_size: int, vector_size: int
) -> np.ndarray:
    """Collect the trained vectors into a matrix with one row per vocabulary word."""
    embeddings = init_vectors(vocab_size, vector_size)
    table = word_vectors.toArrow()
    if len(table):
        embeddings[np.asarray(table["word"])] = as_matrix(table["vector"])
    return embeddings


def sum_sentence_vectors(embeddings: np.ndarray, sentences: pa.Array) -> np.ndarray:
    word_ids = np.asarray(sentences.flatten())
    sentence_indices = np.asarray(sentences.value_parent_indices())
    return sum_by_cell(embeddings[word_ids], sentence_indices, len(sentences))


def _train_cbow_step(
    input_weights: np.ndarray,
    output_weights: np.ndarray,
    sentences: pa.Array,
    rng: np.random.Generator,
) -> None:
    """Run one negative-sampling update, predicting a random word per sentence from the mean of its context."""
    word_ids = np.asarray(sentences.flatten())
    lengths = np.asarray(sentences.value_lengths())
    target_ids = word_ids[np.cumsum(lengths) - 1 - rng.integers(lengths)]
    contexts = (
        sum_sentence_vectors(input_weights, sentences) - input_weights[target_ids]
    ) / lengths[:, None]
    candidate_ids = np.column_stack(
        [target_ids, rng.choice(word_ids, (len(target_ids), _NEGATIVE_SAMPLES))]
    )
    probabilities = 0.5 + 0.5 * np.tanh(
        np.einsum("ld,lod->lo", contexts, output_weights[candidate_ids]) / 2
    )
    errors = _LEARNING_RATE * ((candidate_ids == target_ids[:, None]) - probabilities)
    input_updates = (
        np.einsum("lo,lod->ld", errors, output_weights[candidate_ids])
        / lengths[:, None]
    ).astype(np.float32)
    np.add.at(
        output_weights,
        candidate_ids,
        (errors[:, :, None] * contexts[:, None]).astype(np.float32),
    )
    np.add.at(input_weights, word_ids, np.repeat(input_updates, lengths, axis=0))
    np.subtract.at(input_weights, target_ids, input_updates)
