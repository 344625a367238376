"""Flat byte and word array representations of a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from karatline.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    chunk_slices,
    concat_ranges,
    splitmix64,
    segment_sums,
)

# Package-wide definition of a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = 0x20
_BYTES_PER_ROW = 256
_HASH_BASE = 0xD6E8FEB86659FD93


def split_by_byte_budget(texts: pa.Array, budget: int) -> Iterator[slice]:
    """Split a batch into slices of about `budget` bytes to limit the memory used by their arrays."""
    return chunk_slices(
        np.asarray(pc.binary_length(texts).fill_null(0)) + _BYTES_PER_ROW, budget
    )


@dataclass(frozen=True)
class PackedTexts:
    """Byte strings in one contiguous buffer. String i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Build from an Arrow array of strings (as UTF-8) or binary values. Nulls are treated as empty."""
        filled = texts.cast(pa.large_binary()).fill_null(b"")
        if not len(filled):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = filled.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        return type(self)(
            self.data | ((self.data - np.uint8(ord("A")) < 26).view(np.uint8) * 32),
            self.offsets,
        )

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract byte ranges as binary values. The ranges must be sorted and non-overlapping."""
        bounds = np.append(np.stack([starts, ends], axis=1).ravel(), len(self.data))
        return (
            type(self)(self.data, bounds)
            .to_arrow()
            .take(np.arange(0, 2 * len(starts), 2))
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each non-empty byte range to 64 bits by summing position-dependent hashes of its 8-byte lanes."""
        lanes = sliding_uint64(self.data)
        lengths = ends - starts

        def hash_lanes(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            return splitmix64(
                (lanes[positions] << excess_bits)
                + remaining.view(np.uint64) * np.uint64(_HASH_BASE)
            )

        hashes = hash_lanes(starts, lengths)
        multi_lane = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[multi_lane] - 1) // 8
        lane_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = hash_lanes(
            np.repeat(starts[multi_lane], tail_counts) + lane_offsets,
            np.repeat(lengths[multi_lane], tail_counts) - lane_offsets,
        )
        hashes[multi_lane] += segment_sums(
            tail_hashes, lengths_to_offsets(tail_counts), np.uint64
        )
        return hashes

    def words(self) -> "Words":
        in_word = (self.data != _SPACE) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Byte ranges of all words in a batch of texts. The words of text i are at `offsets[i]:offsets[i + 1]`."""

    texts: PackedTexts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def to_arrow(self) -> pa.Array:
        return self.texts.pieces(self.starts, self.ends)

    def spaced(self) -> PackedTexts:
        """Return each word with a single trailing space."""
        space = pa.scalar(b" ", pa.large_binary())
        empty = pa.scalar(b"", pa.large_binary())
        return PackedTexts.of(
            pc.binary_join_element_wise(self.to_arrow(), empty, space)
        )


class RollingHash:
    """Polynomial rolling hash for word n-grams of any length, each computed from two prefix sums."""

    def __init__(self, words: Words) -> None:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(words), base, np.uint64))

        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words.texts.hashes(words.starts, words.ends) * compute_powers(_HASH_BASE),
            out=self._sums[1:],
        )
        self._rewind = compute_powers(pow(_HASH_BASE, -1, 1 << 64))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._rewind[
            starts
        ]
