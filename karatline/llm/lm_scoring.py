"""Document likelihood scoring with a self-attention model trained on the corpus and a unigram baseline.

Both models treat a text as its ASCII-lowercased words followed by an end token. The pipeline is
`count_words`, `encode_documents`, `fit_language_model` and `score_documents`.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.llm.alphabet import NO_PAIR, NUM_PAIR_KEYS, Alphabet
from karatline.llm.arrays import (
    list_array,
    numpy_columns,
    lengths_to_offsets,
    segment_sums,
    struct_array,
)
from karatline.llm.attention import END, Adam, AttentionNetwork, ContextWindows
from karatline.llm.corpus import (
    CHUNK_BYTES,
    with_batch_columns,
    with_text_columns,
    iter_document_chunks,
    top_by_weight,
    in_fold,
    aggregate_partial_counts,
    read_documents,
    materialize_and_clean_shuffle,
    temp_column_name,
    valid_utf8_text,
)
from karatline.llm.subwords import SubwordTokenizer
from karatline.llm.texts import PackedTexts, split_by_byte_budget

# Limits on the word counts serialized with every task. Rarer and longer words are looked up with a join.
MAX_COMMON_WORDS = 500_000
MAX_COMMON_WORD_BYTES = 64

# Larger chunks have a lower ratio of distinct words to total words.
_TEXT_CHUNK_BYTES = 8 << 20
_ENCODED_CHUNK_BYTES = 4 << 20
_WINDOW_BATCH_SIZE = 1024
_MIN_STEPS_PER_CHUNK = 64
_WEIGHT_SLICES = 16
# A rarer pair's embedding would be too undertrained to outperform that of its last subword.
_MIN_PAIR_COUNT = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Architecture and training hyperparameters for the attention model.

    The embedding `width` must be even. Each window has `overlap` context tokens and `stride` new ones.
    The `max_symbols` most frequent subwords get their own weights. The rest share one symbol,
    whose probability is split among them by frequency. Up to `max_pairs` frequent subword pairs
    within a word also get embeddings.

    Training runs for one epoch, split into `phases` of (document fraction, learning rate). In each
    phase, every task runs gradient descent on its partition from the same starting weights, and
    the results are averaged. Early phases are short because tasks are more likely to diverge then.
    """

    width: int = 12
    stride: int = 12
    overlap: int = 4
    classes: int = 12
    max_symbols: int = 2_048
    max_pairs: int = 2_048
    phases: tuple[tuple[float, float], ...] = (
        (1 / 64, 0.04),
        (7 / 64, 0.04),
        (24 / 64, 0.03),
        (32 / 64, 0.02),
    )
    seed: int = 0

    def __post_init__(self) -> None:
        if self.width % 2 or self.overlap > self.stride or self.classes > 256:
            raise ValueError(
                "Needs an even width, overlap <= stride and classes <= 256."
            )
        if self.max_symbols + self.max_pairs > 32_000:
            raise ValueError("max_symbols and max_pairs may add up to 32000 at most.")


@dataclass(frozen=True)
class WordCounts:
    """A frequency `table` (`word`, `tally`), the text count, and total and distinct token counts including end tokens."""

    table: DataFrame
    texts: int
    tokens: int
    distinct: int


@dataclass(frozen=True)
class LanguageModel:
    """An attention network, its weights, and the alphabet that maps subwords to its symbols."""

    alphabet: Alphabet
    network: AttentionNetwork
    weights: np.ndarray

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[ContextWindows, np.ndarray]:
        symbols = self.alphabet.symbols.take(ids)
        inputs = self.alphabet.inputs(ids)
        return ContextWindows.of(
            symbols, offsets, self.network.stride, self.network.overlap, inputs
        )

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability, given concatenated subword ids and per-text offsets."""
        windows, window_offsets = self.windows(ids, offsets)
        log_probs = np.empty(windows.targets.shape, np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            log_probs[batch] = self.network.log_probabilities(
                self.weights, windows[batch]
            )
        log_share_sums = segment_sums(
            self.alphabet.log_shares.take(ids), offsets, np.float64
        )
        return (
            segment_sums(
                log_probs.ravel(), window_offsets * self.network.stride, np.float64
            )
            + log_share_sums
        ) / math.log(10)


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index of each occurrence, and per-text offsets."""
    # Arrow would otherwise retain the memory of large tables from previous chunks.
    pa.default_memory_pool().release_unused()
    word_chunks = (
        PackedTexts.of(texts[chunk]).lowered().words()
        for chunk in split_by_byte_budget(texts, CHUNK_BYTES)
    )
    word_arrays, counts = zip(
        *((words.to_arrow().cast(pa.binary()), words.counts) for words in word_chunks)
    )
    encoded = pa.concat_arrays(word_arrays).dictionary_encode()
    return (
        encoded.dictionary,
        np.asarray(encoded.indices),
        lengths_to_offsets(np.concatenate(counts)),
    )


def _unpack_subword_ids(
    batches: Iterable[pa.Array], id_type: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield concatenated ids and per-text offsets for each chunk of the `subword_ids` column."""
    for batch in batches:
        for chunk in split_by_byte_budget(batch, _ENCODED_CHUNK_BYTES):
            packed = PackedTexts.of(batch[chunk])
            yield packed.data.view(id_type), packed.offsets // id_type.itemsize


def count_words(documents: DataFrame) -> WordCounts:
    """Count words across all texts. Tasks pre-aggregate their counts so frequent words do not become hot keys."""

    def count_chunk_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in iter_document_chunks(batches, _TEXT_CHUNK_BYTES):
            distinct_words, word_indices, _ = _dictionary_encode_words(chunk["text"])
            yield pa.table({"word": distinct_words, "tally": np.bincount(word_indices)})

    texts_df = documents.select(valid_utf8_text())
    partial_counts_df = texts_df.mapInArrow(
        lambda batches: aggregate_partial_counts(count_chunk_words(batches)),
        "word binary, tally bigint",
    )
    counts_df = materialize_and_clean_shuffle(
        partial_counts_df.groupBy("word").agg(F.sum("tally").alias("tally"))
    )
    num_texts = texts_df.count()
    num_words, num_distinct = counts_df.agg(F.sum("tally"), F.count("*")).first()
    return WordCounts(
        counts_df,
        num_texts,
        (num_words or 0) + num_texts,
        num_distinct + bool(num_texts),
    )


def encode_documents(
    documents: DataFrame,
    tokenizer: SubwordTokenizer,
    counts: WordCounts,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Replace `text` with training and scoring features, materialized so that tokenization runs only once.

    Adds `subword_ids`, packed as binary, and a `words` struct with the word count, the summed log counts
    of common words, the list of rare words, and a row id used as the join key for their counts.
    """
    short_words_df = counts.table.filter(F.length("word") <= MAX_COMMON_WORD_BYTES)
    common_counts = top_by_weight(
        short_words_df, F.col("tally"), max_common_words
    ).toArrow()
    common_words = common_counts["word"].combine_chunks()
    log_counts = np.log10(np.append(common_counts["tally"], 0) + 1.0)

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        distinct_words, word_indices, offsets = _dictionary_encode_words(texts)
        word_log_counts = log_counts[
            np.asarray(pc.index_in(distinct_words, common_words).fill_null(-1))
        ].take(word_indices)
        rare_words = list_array(
            lengths_to_offsets(segment_sums(word_log_counts == 0, offsets)),
            distinct_words.take(word_indices[word_log_counts == 0]),
        )
        ids = tokenizer.of(distinct_words).take(word_indices)
        byte_offsets = (
            np.asarray(ids.offsets)[offsets].astype(np.int64)
            * tokenizer.id_type.itemsize
        )
        return struct_array(
            subword_ids=PackedTexts(
                np.asarray(ids.values).view(np.uint8), byte_offsets
            ).to_arrow(),
            words=struct_array(
                count=np.diff(offsets),
                common=segment_sums(word_log_counts, offsets, np.float64),
                rare=rare_words,
            ),
        )

    schema = "subword_ids binary, words struct<count: bigint, common: double, rare: array<binary>>"
    encoded_df = with_text_columns(
        documents, encode_batch, schema, _TEXT_CHUNK_BYTES
    ).drop("text")
    return materialize_and_clean_shuffle(
        encoded_df.withColumn(
            "words", F.col("words").withField("row", F.monotonically_increasing_id())
        )
    )


def fit_language_model(
    encoded_df: DataFrame,
    tokenizer: SubwordTokenizer,
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on every token of the encoded documents. Empty input gives a roughly uniform subword distribution.

    As with any data-parallel gradient descent, the weights depend slightly on the input partitioning.
    """
    # Additive smoothing ensures that no subword has zero probability.
    frequencies = (
        _count_keys(encoded_df, tokenizer.id_type, np.asarray, len(tokenizer)) + 0.1
    )
    alphabet = Alphabet.of(tokenizer, frequencies, config.max_symbols)
    pair_counts = _count_keys(
        encoded_df, tokenizer.id_type, alphabet.pair_keys, NUM_PAIR_KEYS
    )
    pair_counts[NO_PAIR] = 0
    pairs = np.argsort(-pair_counts, kind="stable")[
        : min(config.max_pairs, (pair_counts >= _MIN_PAIR_COUNT).sum())
    ]
    symbol_counts = np.bincount(alphabet.symbols, frequencies)
    symbol_counts[END] = encoded_df.count() + 1
    network = AttentionNetwork(
        symbol_counts,
        config.width,
        config.stride,
        config.overlap,
        config.classes,
        len(pairs),
    )
    model = LanguageModel(
        replace(alphabet, pairs=pairs), network, network.initial_weights(config.seed)
    )

    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(config.seed)), 11) / 2**53
    )
    phase_start = 0.0
    for fraction, learning_rate in config.phases:
        model = _train_phase(
            model,
            encoded_df.filter(
                (uniform_hash >= phase_start) & (uniform_hash < phase_start + fraction)
            ),
            learning_rate,
            config.seed,
        )
        phase_start += fraction
    return model


def _count_keys(
    encoded_df: DataFrame,
    id_type: np.dtype,
    key_fn: Callable[[np.ndarray], np.ndarray],
    num_keys: int,
) -> np.ndarray:
    """Apply `key_fn` to all subword ids and count the occurrences of each key in `range(num_keys)`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_keys, np.int64)
        for ids, _ in _unpack_subword_ids((batch[0] for batch in batches), id_type):
            counts += np.bincount(key_fn(ids), minlength=num_keys)
        yield pa.record_batch(
            {"key": np.flatnonzero(counts), "tally": counts[counts > 0]}
        )

    partial_counts_df = encoded_df.select("subword_ids").mapInArrow(
        count_partition, "key bigint, tally bigint"
    )
    totals = (
        partial_counts_df.groupBy("key").agg(F.sum("tally").alias("tally")).toArrow()
    )
    return np.bincount(*numpy_columns(totals, "key", "tally"), minlength=num_keys)


def _train_phase(
    model: LanguageModel, encoded_df: DataFrame, learning_rate: float, seed: int
) -> LanguageModel:
    """Train on each partition, then average the parameters slice by slice, weighted by each task's window count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.network
        weights = model.weights
        num_windows = 0
        optimiser = Adam(len(weights), learning_rate)
        rng = np.random.default_rng(seed)
        for ids, offsets in _unpack_subword_ids(
            (batch[0] for batch in batches), model.alphabet.id_type
        ):
            windows, _ = model.windows(ids, offsets)
            num_steps = max(
                len(windows) // _WINDOW_BATCH_SIZE,
                min(_MIN_STEPS_PER_CHUNK, len(windows) // 16),
                1,
            )
            for batch_indices in np.array_split(
                rng.permutation(len(windows)), num_steps
            ):
                weights = network.bounded(
                    weights
                    - optimiser.step(network.gradient(weights, windows[batch_indices]))
                )
            num_windows += len(windows)
        if num_windows:
            slices = pa.array(np.array_split(weights, _WEIGHT_SLICES))
            yield pa.record_batch(
                {
                    "slice": range(len(slices)),
                    "seen": [float(num_windows)] * len(slices),
                    "weights": slices,
                }
            )

    task_weights_df = encoded_df.select("subword_ids").mapInArrow(
        train_partition, "slice bigint, seen double, weights array<float>"
    )
    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector(F.col("weights")), F.col("seen"))
    )
    slices = [
        weights
        for _, weights in sorted(
            task_weights_df.groupBy("slice").agg(weighted_mean).collect()
        )
    ]
    return (
        replace(model, weights=np.concatenate(slices, dtype=np.float32))
        if slices
        else model
    )


def score_documents(
    encoded_df: DataFrame, model: LanguageModel, counts: WordCounts
) -> DataFrame:
    """Replace the columns from `encode_documents`, which must have used the same `counts`, with scores:

    - `score`, the log10 probability of the `n_subwords` subwords (end token included), and their `perplexity`;
    - `n_tokens`, the word count plus the end token, and `n_known`, how many of those appear in `counts`;
    - `base_score`, their unigram log10 probability with add-one smoothing, including one unknown-word entry.

    A null or empty text consists of just the end token. Each row is scored independently.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        for ids, offsets in _unpack_subword_ids(batches, model.alphabet.id_type):
            yield struct_array(
                n_subwords=np.diff(offsets) + 1,
                score=model.log10_probabilities(ids, offsets),
            )

    row_id_col, rare_known_col, rare_score_col = (temp_column_name() for _ in range(3))
    rare_stats_df = (
        encoded_df.select(
            F.col("words.row").alias(row_id_col), F.explode("words.rare").alias("word")
        )
        .join(counts.table.hint("shuffle_hash"), "word")
        .groupBy(row_id_col)
        .agg(
            F.count("*").alias(rare_known_col),
            F.sum(F.log10(F.col("tally") + 1)).alias(rare_score_col),
        )
    )
    num_tokens = F.col("words.count") + 1
    scored_df = with_batch_columns(
        encoded_df,
        F.col("subword_ids"),
        score_batches,
        "n_subwords bigint, score double",
    ).withColumns(
        {
            row_id_col: F.col("words.row"),
            "perplexity": F.pow(10.0, -F.col("score") / F.col("n_subwords")),
            "n_tokens": num_tokens,
            "n_known": num_tokens - F.size("words.rare") - int(not counts.texts),
            "base_score": F.col("words.common")
            - num_tokens * math.log10(counts.tokens + counts.distinct + 1),
        }
    )
    final_columns = {
        "n_known": F.col("n_known") + F.coalesce(rare_known_col, F.lit(0)),
        "base_score": F.col("base_score")
        + F.coalesce(rare_score_col, F.lit(0.0))
        + math.log10(counts.texts + 1),
    }
    joined_df = scored_df.drop("subword_ids", "words").join(
        rare_stats_df, row_id_col, "left"
    )
    return joined_df.withColumns(final_columns).drop(
        row_id_col, rare_known_col, rare_score_col
    )


def query_document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, excluding the `held_out` fold (one of seven) from training."""
    documents = read_documents(spark, folder).select(
        "doc_id", "text", in_fold(2, 7).alias("held_out")
    )
    tokenizer = SubwordTokenizer()
    counts = count_words(documents.filter(~F.col("held_out")))
    encoded_df = encode_documents(documents, tokenizer, counts)
    model = fit_language_model(encoded_df.filter(~F.col("held_out")), tokenizer)
    train_tokens = F.lit(counts.tokens).cast("bigint").alias("train_tokens")
    return score_documents(encoded_df, model, counts).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )
