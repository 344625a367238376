"""Repetition-based quality rules that measure how much of a text consists of duplicate lines and n-grams."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.llm.arrays import (
    min_by_key,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
    segment_sums,
    struct_array,
)
from karatline.llm.corpus import with_text_columns, read_documents
from karatline.llm.texts import RollingHash, PackedTexts, Words

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Text quality thresholds. Character shares are relative to the number of characters in words.

    The symbol and line thresholds follow Rae et al., "Scaling Language Models" (2021).
    The n-gram thresholds, keyed by n, are double the paper's because first occurrences also count here.
    Recurring lines have their own threshold and are added to the n-gram allowance; otherwise a
    short text would fail just for repeating its heading at the end.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_char_share: float = 0.2
    max_dup_ngram_char_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
    )

    def base_faults(self) -> dict[str, Column]:
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_word_percent * n_words,
        }

    def faults(self) -> dict[str, Column]:
        """Return each rule's failure condition, keyed by rule name."""
        word_chars = F.col("word_chars")
        recurring_line_chars = F.col("recurring_line_chars")
        return {
            **self.base_faults(),
            "symbols": F.col("n_symbols")
            > self.max_symbols_per_word * F.col("n_words"),
            "dup_line_chars": F.col("dup_line_chars")
            > self.max_dup_line_char_share * word_chars,
            **{
                f"dup_{n}gram_chars": F.col(f"dup_{n}gram_chars")
                > max_share * word_chars + recurring_line_chars
                for n, max_share in self.max_dup_ngram_char_shares.items()
            },
        }


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and evaluate the rules for each text, in one pass without a shuffle. Adds:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`);
    - `n_lines` (lines with a word), and `n_dup_lines` and `dup_line_chars` for duplicates of an earlier line;
    - `recurring_line_chars`: characters in all repeated lines, including the first occurrence;
    - `n_repeat_words`: words covered by a repeated trigram, including the first occurrence;
    - `dup_<n>gram_chars`: characters in words covered by a repeated n-gram, for each n-gram size in the rules;
    - `failed_rules` (rule names), `base_failed` (too short, or mostly repeated words) and `kept`.

    A null or empty text has all-zero metrics and fails as too short. A text exactly at a threshold
    passes. Rows are evaluated independently, so duplicate rows and null ids need no special handling.
    """
    ngram_sizes = sorted({REPEAT_NGRAM_SIZE, *rules.max_dup_ngram_char_shares})
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "dup_line_chars",
        "n_repeat_words",
    ]
    columns += ["recurring_line_chars", *(f"dup_{n}gram_chars" for n in ngram_sizes)]

    def compute_metrics(texts: pa.Array) -> pa.StructArray:
        metrics = _compute_text_metrics(PackedTexts.of(texts).words(), ngram_sizes)
        return struct_array(**{name: metrics[name] for name in columns})

    metrics_df = with_text_columns(
        documents, compute_metrics, ", ".join(f"{name} bigint" for name in columns)
    )
    failed = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in rules.faults().items())
        )
    )
    return metrics_df.withColumns(
        {
            "failed_rules": failed,
            "base_failed": F.greatest(*rules.base_faults().values()),
            "kept": F.size(failed) == 0,
        }
    )


def _compute_text_metrics(
    words: Words, ngram_sizes: list[int]
) -> dict[str, np.ndarray]:
    texts = words.texts
    word_lengths = _count_code_points(words)
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": segment_sums(word_lengths, words.offsets),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        **_compute_line_metrics(words, word_lengths),
    }
    rolling_hash = RollingHash(words)
    starts = np.arange(len(words))
    for n in ngram_sizes:
        # An n-gram can only repeat if its prefix does, so reuse the start positions from the previous size.
        starts = starts[words.remaining[starts] >= n]
        starts = starts[
            _is_repeated(rolling_hash.of(starts, n) + splitmix64(words.owners[starts]))
        ]
        covered = np.zeros(len(words), bool)
        for offset in range(n):
            covered[starts + offset] = True
        metrics[f"dup_{n}gram_chars"] = segment_sums(
            word_lengths * covered, words.offsets
        )
        if n == REPEAT_NGRAM_SIZE:
            metrics["n_repeat_words"] = segment_sums(covered, words.offsets)
    return metrics


def _count_code_points(words: Words) -> np.ndarray:
    """Return the length of each word in code points by excluding UTF-8 continuation bytes."""
    word_indices = (
        np.searchsorted(
            words.starts, np.flatnonzero(words.texts.data & 0xC0 == 0x80), "right"
        )
        - 1
    )
    return words.ends - words.starts - np.bincount(word_indices, minlength=len(words))


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    run_lengths = np.diff(run_offsets(keys[order]))
    repeated = np.empty(len(keys), bool)
    repeated[order] = np.repeat(run_lengths > 1, run_lengths)
    return repeated


def _compute_line_metrics(
    words: Words, word_lengths: np.ndarray
) -> dict[str, np.ndarray]:
    texts = words.texts
    breaks = np.flatnonzero(texts.data == ord("\n"))
    starts = np.sort(np.append(texts.offsets[:-1], breaks + 1))
    ends = np.sort(np.append(texts.offsets[1:], breaks))
    first_words = np.searchsorted(words.starts, starts)
    last_words = np.searchsorted(words.starts, ends)
    has_words = last_words > first_words
    starts, ends = starts[has_words], ends[has_words]
    char_offsets = lengths_to_offsets(word_lengths)
    line_chars = (char_offsets[last_words] - char_offsets[first_words])[has_words]
    keys = texts.hashes(starts, ends) + splitmix64(words.owners[first_words[has_words]])
    is_duplicate = min_by_key(keys, starts) < starts
    offsets = np.searchsorted(starts, texts.offsets)
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": segment_sums(is_duplicate, offsets),
        "dup_line_chars": segment_sums(line_chars * is_duplicate, offsets),
        "recurring_line_chars": segment_sums(line_chars * _is_repeated(keys), offsets),
    }


def query_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main quality metrics and rule results for each document."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = apply_quality_rules(read_documents(spark, folder))
    return quality_df.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )
