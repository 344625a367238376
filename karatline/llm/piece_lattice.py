"""Tokenize a batch of strings using a lattice of all piece occurrences.

The strings are concatenated and indexed with a suffix array. Two binary searches per piece find
all its occurrences, which form the lattice edges. Edges are sorted by position and relaxed in that
order, for all strings at once, recording the last piece of the best path to each position.

For a unigram model, the best path has the highest total score. A BPE model is defined by merges
instead, but its output is the unique path on which every pair of adjacent pieces is unchanged when
encoded in isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). BPE edges
are relaxed with this compatibility check, which gives exactly the same pieces as applying the merges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from karatline.llm.arrays import find, is_run_start, concat_ranges, run_offsets
from karatline.llm.piece_model import ModelType, PieceType, PieceModel

# Characters are encoded as code point + 1, reserving zero as the string separator.
_CODE_POINT_SENTINEL = 0x110001
_UNKNOWN_PENALTY = 10
_MAX_WAVES = 64
_PAIR_CACHE_SIZE = 1_048_573


def suffix_array(chars: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first `depth` characters, using prefix doubling."""
    keys = np.cumsum(np.bincount(chars) > 0)[chars] * (chars > 0)
    length, bits = 1, int(keys.max()).bit_length()
    while length < depth:
        if 2 * bits > 63:
            order = np.argsort(keys)
            keys[order] = np.cumsum(is_run_start(keys[order]))
            bits = int(keys[order[-1]]).bit_length()
        next_keys = keys[length:]
        keys = keys << bits
        keys[: len(next_keys)] |= next_keys
        length, bits = 2 * length, 2 * bits
    return np.argsort(keys)


class _Merges:
    """The merge history of each BPE piece, used to check whether two pieces can be adjacent."""

    def __init__(self, model: PieceModel) -> None:
        ids = {
            model.pieces[piece_id]: piece_id
            for piece_id in model.ids_of(PieceType.NORMAL).tolist()
        }
        scores = {
            piece: float(model.scores[piece_id]) for piece, piece_id in ids.items()
        }
        self.size = len(model.pieces)
        unknown_id = model.unknown_id
        # Indexed by piece and merge step: the first part, the last part and the score of the next merge.
        self._firsts, self._lasts = np.full(
            (2, self.size, max(map(len, ids))), unknown_id, np.int32
        )
        self._next = np.full(self._firsts.shape, -np.inf, np.float32)
        self.reachable = np.zeros(self.size, bool)
        merge_scores = {}
        for piece, piece_id in ids.items():
            splits = (
                (ids.get(piece[:i]), ids.get(piece[i:])) for i in range(1, len(piece))
            )
            merge_scores |= {
                a * self.size + b: scores[piece]
                for a, b in splits
                if a is not None and b is not None
            }
            parts = list(piece)
            for step in range(len(piece)):
                self._firsts[piece_id, step] = ids.get(parts[0], unknown_id)
                self._lasts[piece_id, step] = ids.get(parts[-1], unknown_id)
                pair_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in zip(parts, parts[1:])
                ]
                if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                    break
                self._next[piece_id, step], pos = best_score, pair_scores.index(
                    best_score
                )
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self.reachable[piece_id] = len(parts) == 1
        self._joins = np.array(sorted(merge_scores), np.int64)
        self._join_scores = np.array(
            [*map(merge_scores.get, sorted(merge_scores)), -np.inf], np.float32
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges (highest score, then leftmost) and check that none crosses the piece boundary."""
        is_compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(rows):
            boundary_keys = (
                self._lasts[left, left_step].astype(np.int64) * self.size
                + self._firsts[right, right_step]
            )
            boundary_score = self._join_scores[find(self._joins, boundary_keys)]
            left_score = self._next[left, left_step]
            right_score = self._next[right, right_step]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[rows[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            state = (
                rows,
                left,
                right,
                left_step + (left_score >= right_score),
                right_step + (left_score < right_score),
            )
            rows, left, right, left_step, right_step = (
                column[is_active] for column in state
            )
        return is_compatible


@dataclass(frozen=True)
class _Edges:
    """Lattice edges, one per piece occurrence."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def take(self, indices: np.ndarray) -> "_Edges":
        return _Edges(self.starts[indices], self.ends[indices], self.pieces[indices])

    def one_by_one(self) -> Iterator[tuple[int, int, int]]:
        return zip(*map(memoryview, (self.starts, self.ends, self.pieces)))


@dataclass(frozen=True)
class _Schedule:
    """Edges grouped by end offset from the previous cut point (a position that no edge spans).

    Edges with the same offset are independent and form one batch in `waves`. `tail` holds the
    remaining edges, deep inside long segments, where batches would be too small to vectorize.
    """

    is_cut: np.ndarray
    waves: list[_Edges]
    tail: _Edges

    @classmethod
    def of(cls, edges: _Edges, size: int) -> "_Schedule":
        positions = np.arange(size + 1)
        max_ends = np.zeros(size + 1, np.int64)
        np.maximum.at(max_ends, edges.starts + 1, edges.ends)
        is_cut = np.maximum.accumulate(max_ends) == positions
        cut_distances = positions + 1 - np.maximum.accumulate(positions * is_cut)
        depths = cut_distances.astype(np.min_scalar_type(cut_distances.max()))[
            edges.ends - 1
        ]
        order = np.argsort(depths, kind="stable")
        *waves, tail = map(
            edges.take, np.split(order, run_offsets(depths[order])[1 : _MAX_WAVES + 1])
        )
        return cls(is_cut, waves, tail)


class Lattice:
    """Finds the best segmentation of strings into a model's pieces."""

    def __init__(self, model: PieceModel) -> None:
        self._merges = _Merges(model) if model.algorithm == ModelType.BPE else None
        self._unknown = model.unknown_id
        ids = model.ids_of(PieceType.NORMAL)
        self._lengths = np.array([len(piece) for piece in model.pieces], np.int32)
        self._scores = model.scores.astype(np.float64)
        self._lengths[self._unknown], self._scores[self._unknown] = (
            1,
            self._scores[ids].min() - _UNKNOWN_PENALTY,
        )
        if self._merges:
            ids = ids[self._merges.reachable[ids]]
        # Sort shortest first so that when several edges write to one position, the longest overwrites the rest.
        self._ids = np.array(
            sorted(ids, key=lambda i: (self._lengths[i], model.pieces[i])), np.int32
        )
        self._spellings = np.array([model.pieces[piece_id] for piece_id in self._ids])

    @cached_property
    def _bounds(self) -> np.ndarray:
        """Lexicographic lower and upper bounds of the strings that start with each piece."""
        code_points = self._spellings.view(np.uint32).reshape(len(self._ids), -1)
        in_piece = np.arange(code_points.shape[1]) < self._lengths[self._ids, None]
        bounds = [
            np.where(in_piece, code_points + 1, np.uint32(padding))
            for padding in (0, _CODE_POINT_SENTINEL)
        ]
        return np.stack(bounds).view(self._spellings.dtype)[..., 0]

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Per-task cache of pair compatibility. Each entry is `2 * pair_key + is_compatible`."""
        return np.full(_PAIR_CACHE_SIZE, -1)

    def best_path(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return piece start offsets and ids. Each separator or out-of-vocabulary character is one unknown piece."""
        schedule = _Schedule.of(self._occurrences(chars), len(chars))
        backpointers = (
            self._relax_by_merges(schedule)
            if self._merges
            else self._relax_by_scores(schedule)
        )
        on_path = np.zeros(len(backpointers), bool)
        ends = np.flatnonzero(schedule.is_cut)[1:]
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lengths[backpointers[ends]]
            ends = ends[~schedule.is_cut[ends]]
        ends = np.flatnonzero(on_path)
        return np.append(0, ends[:-1]), backpointers[ends]

    def _occurrences(self, chars: np.ndarray) -> _Edges:
        depth = self._spellings.itemsize // 4
        order = suffix_array(chars, depth)
        windows = sliding_window_view(
            np.append(chars, np.zeros(depth, np.uint32)), depth
        )
        suffixes = windows[order].view(self._spellings.dtype).ravel()
        first_matches = np.searchsorted(suffixes, self._bounds[0], "left")
        counts = np.searchsorted(suffixes, self._bounds[1], "right") - first_matches
        starts = order[concat_ranges(first_matches, counts)]
        pieces = np.repeat(self._ids, counts)
        in_vocab = np.zeros(len(chars), bool)
        in_vocab[starts[: counts[self._lengths[self._ids] == 1].sum()]] = True
        oov_pos = np.flatnonzero(~in_vocab)
        starts = np.append(oov_pos, starts)
        pieces = np.append(np.full(len(oov_pos), self._unknown, np.int32), pieces)
        return _Edges(starts, starts + self._lengths[pieces], pieces)

    def _relax_by_scores(self, schedule: _Schedule) -> np.ndarray:
        is_cut = schedule.is_cut
        backpointers = np.full(len(is_cut), self._unknown)
        best_scores = np.full(len(is_cut), -np.inf)
        for edges in schedule.waves:
            scores = (
                np.where(is_cut[edges.starts], 0, best_scores[edges.starts])
                + self._scores[edges.pieces]
            )
            np.maximum.at(best_scores, edges.ends, scores)
            is_best = scores == best_scores[edges.ends]
            backpointers[edges.ends[is_best]] = edges.pieces[is_best]
        for start, end, piece in schedule.tail.one_by_one():
            if (
                score := self._scores[piece]
                + (0 if is_cut[start] else best_scores[start])
            ) >= best_scores[end]:
                best_scores[end], backpointers[end] = score, piece
        return backpointers

    def _relax_by_merges(self, schedule: _Schedule) -> np.ndarray:
        is_cut = schedule.is_cut
        vocab_size = self._merges.size
        backpointers = np.full(len(is_cut), self._unknown)
        for edges in schedule.waves:
            prev_pieces = np.where(
                is_cut[edges.starts], self._unknown, backpointers[edges.starts]
            )
            compatible_indices = np.flatnonzero(
                self._stay_apart(prev_pieces * vocab_size + edges.pieces)
            )
            backpointers[edges.ends[compatible_indices]] = edges.pieces[
                compatible_indices
            ]
        is_compatible = cache(
            lambda pair_key: self._stay_apart(np.array([pair_key])).item()
        )
        for start, end, piece in schedule.tail.one_by_one():
            if is_cut[start] or is_compatible(
                backpointers.item(start) * vocab_size + piece
            ):
                backpointers[end] = piece
        return backpointers

    def _stay_apart(self, pair_keys: np.ndarray) -> np.ndarray:
        slots = pair_keys % _PAIR_CACHE_SIZE
        entries = self._verdicts[slots]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            unique_keys, inverse = np.unique(
                pair_keys[cache_misses], return_inverse=True
            )
            new_entries = 2 * unique_keys + self._merges.stay_apart(
                *np.divmod(unique_keys, self._merges.size)
            )
            self._verdicts[slots[cache_misses]] = entries[cache_misses] = new_entries[
                inverse
            ]
        return entries & 1
