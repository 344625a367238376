"""Subword tokenization of words, using a byte-level BPE vocabulary in tiktoken's rank format."""

import base64
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from karatline.llm.arrays import list_array, lengths_to_offsets
from karatline.llm.corpus import read_tokenizer_file
from karatline.llm.texts import PackedTexts

# Matches a word with its leading space. Very long words are split into chunks to keep BPE merging linear in time.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,64}"


class SubwordTokenizer:
    """BPE tokenizer loaded from a rank file on the submitting machine.

    Defaults to `byte_bpe_multi_50k.tiktoken` in `$TOKENIZER_DIR`.
    """

    def __init__(self, path: str | None = None) -> None:
        entries = map(
            bytes.split,
            read_tokenizer_file(path, "byte_bpe_multi_50k.tiktoken").splitlines(),
        )
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._lengths = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self._lengths[list(self._ranks.values())] = list(map(len, self._ranks))
        self.continues_word = np.ones(len(self._lengths), bool)
        self.continues_word[
            [rank for token, rank in self._ranks.items() if token.startswith(b" ")]
        ] = False
        self.id_type = np.min_scalar_type(len(self._lengths))

    def __len__(self) -> int:
        return len(self._lengths)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. All words are encoded as one string, then split by byte offset."""
        spaced_words = PackedTexts.of(
            pc.binary_join_element_wise(b"", words.cast(pa.binary()), b" ")
        )
        ids = self._encoding.encode_to_numpy(
            spaced_words.data.tobytes().decode(), disallowed_special=()
        )
        return list_array(
            np.searchsorted(
                lengths_to_offsets(self._lengths[ids]), spaced_words.offsets
            ),
            ids.astype(self.id_type),
        )
