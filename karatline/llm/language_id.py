"""Language identification using prediction by partial matching (PPM): pick the model that best compresses a text.

Each language has a byte-level context tree with method C escape probabilities and symbol
exclusion (Moffat, "Implementing the PPM Data Compression Scheme", 1990). The statistics are
frozen after training, so a text's code length does not depend on other texts or on their order.

An n-gram is a byte and its preceding context, packed into an integer with the last byte least significant.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.llm.arrays import (
    sliding_uint64,
    find,
    numpy_columns,
    run_offsets,
    segment_sums,
    struct_array,
)
from karatline.llm.corpus import (
    with_text_columns,
    iter_document_chunks,
    top_by_weight,
    in_fold,
    aggregate_partial_counts,
    read_documents,
    materialize_and_clean_shuffle,
    valid_utf8_text,
)
from karatline.llm.texts import PackedTexts
from karatline.operators.joins import lookup_join

UNDETERMINED = "und"
MAX_ORDER = 4
MAX_NGRAMS = 400_000

# Pads the context before the start of a text. This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class _ContextLevel:
    """One level of a context tree, with the cost in bits of each known n-gram and of each context's escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Static PPM model for one language, with levels indexed by context length starting at zero."""

    orders: list[_ContextLevel]

    @classmethod
    def of(cls, counts_by_order: list[tuple[np.ndarray, np.ndarray]]) -> Self:
        """Build a tree from each order's sorted n-grams and counts. All suffixes of an n-gram must be present.

        After an escape, the bytes seen in that context are excluded from the next shorter one.
        This scales all remaining probabilities equally, so the factor is included in the escape cost.
        """
        levels, lower_order_probs = [], None
        for order, (ngrams, counts) in enumerate(counts_by_order):
            offsets = run_offsets(ngrams >> 8)
            distinct_counts = np.diff(offsets)
            totals = segment_sums(counts, offsets) + distinct_counts
            probs = counts / np.repeat(totals, distinct_counts)
            if lower_order_probs is None:
                excluded_mass = distinct_counts / 256
            else:
                suffix_indices = find(levels[-1].grams, ngrams & _ngram_mask(order - 1))
                excluded_mass = segment_sums(
                    lower_order_probs[suffix_indices], offsets, np.float64
                )
            escape_factors = distinct_counts / totals / (1 - excluded_mass)
            levels.append(
                _ContextLevel(
                    ngrams,
                    -np.log2(probs),
                    ngrams[offsets[:-1]] >> 8,
                    -np.log2(escape_factors),
                )
            )
            lower_order_probs = probs
        return cls(levels)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed for each n-gram's last byte, including escapes to the longest matching context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for order, level in reversed(list(enumerate(self.orders))):
            suffixes = ngrams[pending] & _ngram_mask(order)
            indices = find(level.grams, suffixes)
            is_known = indices >= 0
            bits[pending[is_known]] += level.gram_bits[indices[is_known]]
            pending = pending[~is_known]
            indices = find(level.contexts, suffixes[~is_known] >> 8)
            bits[pending[indices >= 0]] += level.escape_bits[indices[indices >= 0]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """A context tree for each language, in alphabetical order."""

    trees: dict[str, ContextTree]
    max_order: int

    def code_lengths(self, texts: PackedTexts) -> np.ndarray:
        """Return code lengths in bits with shape (texts, languages). Each distinct n-gram is scored once."""
        encoded = pa.array(_extract_ngrams(texts, self.max_order)).dictionary_encode()
        ngrams = np.asarray(encoded.dictionary)
        indices = np.asarray(encoded.indices).astype(np.intp)
        sort_order = np.argsort(ngrams)
        ngram_bits = np.empty(len(ngrams))
        lengths = np.empty((len(texts), len(self.trees)))
        for lang_index, tree in enumerate(self.trees.values()):
            ngram_bits[sort_order] = tree.code_lengths(ngrams[sort_order])
            lengths[:, lang_index] = segment_sums(
                ngram_bits[indices], texts.offsets, np.float64
            )
        return lengths


def _ngram_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def _extract_ngrams(texts: PackedTexts, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte of the texts."""
    padded = np.concatenate([np.zeros(7, np.uint8), texts.data])
    ngrams = sliding_uint64(padded)[: len(texts.data)].byteswap().view(
        np.int64
    ) & _ngram_mask(order)
    padding = int.from_bytes(bytes([_PADDING] * (order + 1)))
    for position in range(order):
        indices = texts.offsets[:-1][np.diff(texts.offsets) > position] + position
        ngrams[indices] = ngrams[indices] & _ngram_mask(
            position
        ) | padding & ~_ngram_mask(position)
    return ngrams


def fit_language_models(
    documents: DataFrame, max_order: int = MAX_ORDER, max_grams: int = MAX_NGRAMS
) -> LanguageModels:
    """Count n-grams in all texts with a non-null `lang` and build a context tree per language.

    The trees hold at most `max_grams` n-grams in total, which bounds the data sent to the
    executors. Above that, the n-grams rarest within their language are pruned and handled by escapes.
    Languages without any text get no model.
    """
    if not 0 <= max_order <= 6:
        raise ValueError("max_order must be from 0 to 6.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in iter_document_chunks(batches, _CHUNK_BYTES):
            for lang in chunk["lang"].unique():
                texts = PackedTexts.of(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang))
                )
                ngrams, counts = np.unique(
                    _extract_ngrams(texts, max_order), return_counts=True
                )
                yield pa.table(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "tally": counts,
                    }
                )

    total_count = F.sum("tally").alias("tally")
    labelled_df = documents.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), valid_utf8_text()
    )
    partial_counts_df = labelled_df.mapInArrow(
        lambda batches: aggregate_partial_counts(count_ngrams(batches)),
        "lang string, gram bigint, tally bigint",
    )
    max_order_df = partial_counts_df.groupBy("lang", "gram").agg(total_count)
    suffixes = F.array(
        *(
            F.col("gram").bitwiseAND(_ngram_mask(order))
            for order in range(max_order + 1)
        )
    )
    suffixes_df = max_order_df.select(
        "lang", "tally", F.posexplode(suffixes).alias("order", "gram")
    )
    counts_df = materialize_and_clean_shuffle(
        suffixes_df.groupBy("lang", "order", "gram").agg(total_count)
    )
    lang_sizes_df = (
        counts_df.filter(F.col("order") == 0)
        .groupBy("lang")
        .agg(F.sum("tally").alias("size"))
    )
    # A suffix is at least as frequent as its n-gram, so pruning by frequency preserves a valid tree.
    top_ngrams_df = top_by_weight(
        lookup_join(counts_df, lang_sizes_df, ["lang"]),
        F.col("tally") / F.col("size"),
        max_grams,
    )
    table = top_ngrams_df.drop("size").toArrow().sort_by("gram")
    trees = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        orders, ngrams, counts = numpy_columns(
            table.filter(pc.equal(table["lang"], lang)), "order", "gram", "tally"
        )
        trees[lang] = ContextTree.of(
            [(ngrams[orders == n], counts[orders == n]) for n in range(max_order + 1)]
        )
    return LanguageModels(trees, max_order)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`, computed from the text alone without a shuffle.

    The score is the posterior probability of the predicted language under a uniform prior.
    Ties are broken alphabetically. If the text is null or has no letters, or if no language
    was trained, the prediction is `und` with score 0 and null `bits_per_byte`.
    """
    labels = pa.array([*models.trees, UNDETERMINED])

    def predict_batch(batch: pa.Array) -> pa.StructArray:
        label_indices = np.full(len(batch), len(models.trees))
        scores = np.zeros(len(batch))
        bits_per_byte = np.zeros(len(batch))
        is_scorable = np.asarray(
            pc.match_substring_regex(batch, r"\pL").fill_null(False)
        ) & bool(models.trees)
        if is_scorable.any():
            texts = PackedTexts.of(batch.filter(is_scorable))
            bits = models.code_lengths(texts)
            min_bits = bits.min(axis=1)
            label_indices[is_scorable], bits_per_byte[is_scorable] = bits.argmin(
                axis=1
            ), min_bits / np.diff(texts.offsets)
            scores[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        return struct_array(
            lang_pred=labels.take(label_indices),
            score=scores,
            bits_per_byte=pa.array(bits_per_byte, mask=~is_scorable),
        )

    return with_text_columns(
        documents,
        predict_batch,
        "lang_pred string, score double, bits_per_byte double",
        _CHUNK_BYTES,
    )


def query_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, excluding the `held_out` quarter from training."""
    documents = read_documents(spark, folder).withColumn("held_out", in_fold(2, 4))
    models = fit_language_models(documents.filter(~F.col("held_out")))
    return identify_languages(documents, models).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )
