"""Mapping from subword IDs to the attention model's input and output symbols."""

from dataclasses import dataclass, field
from typing import Self

import numpy as np

from karatline.llm.subwords import SubwordTokenizer

# Only the most frequent symbols are paired, so that a dense lookup array can cover every pair key.
_MAX_PAIRED_SYMBOLS = 1 << 10
NUM_PAIR_KEYS = _MAX_PAIRED_SYMBOLS**2
NO_PAIR = 0


@dataclass(frozen=True)
class Alphabet:
    """Maps each subword ID to a symbol (1-based frequency rank) and its log probability given that symbol.

    Within a word, the next subword depends jointly on the previous two, which a sum of their
    embeddings cannot express. Frequent bigrams, stored by key in `pairs`, therefore get their own input IDs.
    """

    id_type: np.dtype
    continues_word: np.ndarray
    symbols: np.ndarray
    log_shares: np.ndarray
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @classmethod
    def of(
        cls, tokenizer: SubwordTokenizer, frequencies: np.ndarray, max_symbols: int
    ) -> Self:
        """Assign a symbol to each of the most frequent subwords and map the rest to one shared final symbol."""
        top_ids = np.argsort(-frequencies, kind="stable")[
            : min(max_symbols, len(frequencies) - 1)
        ]
        symbols = np.full(len(frequencies), len(top_ids) + 1, np.int16)
        symbols[top_ids] = np.arange(1, len(top_ids) + 1)
        log_shares = np.log(
            frequencies / np.bincount(symbols, frequencies)[symbols]
        ).astype(np.float32)
        return cls(tokenizer.id_type, tokenizer.continues_word, symbols, log_shares)

    def pair_keys(self, ids: np.ndarray) -> np.ndarray:
        """Return the key of the in-word bigram ending at each subword, or `NO_PAIR`. `ids` must span whole words."""
        symbols = self.symbols.take(ids)
        prev_symbols = np.roll(symbols, 1)
        is_paired = self.continues_word.take(ids) & (
            np.maximum(prev_symbols, symbols) < _MAX_PAIRED_SYMBOLS
        )
        return (
            prev_symbols.astype(np.int32) * _MAX_PAIRED_SYMBOLS + symbols
        ) * is_paired

    def inputs(self, ids: np.ndarray) -> np.ndarray:
        """Return each subword's symbol, or its pair ID if it ends one of `pairs`. Pair IDs follow all symbols."""
        pair_ids = np.zeros(NUM_PAIR_KEYS, np.int16)
        pair_ids[self.pairs] = self.symbols.max() + 1 + np.arange(len(self.pairs))
        return np.maximum(self.symbols.take(ids), pair_ids.take(self.pair_keys(ids)))
