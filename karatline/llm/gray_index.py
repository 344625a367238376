"""A hierarchical index over Gray-ordered fingerprints for finding all pairs within a small Hamming distance.

Based on the HA-Index of Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce" (2015). Neighbours in Gray order share many bits.
Each node stores the bits common to all fingerprints in its subtree that no ancestor already
stores. The Hamming distance between two paths therefore accumulates during traversal, and a
pair of subtrees is pruned as soon as it exceeds the limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_FAN_OUT = 4
_PAIR_BATCH_SIZE = 1 << 14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each 64-bit code in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


@dataclass(frozen=True)
class _Level:
    """One tree level: each node's bit mask, masked bit values, and the first and last group in its subtree."""

    masks: np.ndarray
    patterns: np.ndarray
    first_groups: np.ndarray
    last_groups: np.ndarray


class GrayIndex:
    """An index over unsigned 64-bit `fingerprints`. Only those with the same value in `groups` are compared."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray) -> None:
        self._order = np.lexsort((gray_rank(fingerprints), groups))
        and_bits = or_bits = fingerprints[self._order]
        first_groups = last_groups = groups[self._order]
        self._levels = []
        while len(and_bits) > 1:
            child_starts = np.arange(0, len(and_bits), _FAN_OUT)
            parent_and = np.bitwise_and.reduceat(and_bits, child_starts)
            parent_or = np.bitwise_or.reduceat(or_bits, child_starts)
            parent_varying_bits = np.repeat(parent_and ^ parent_or, _FAN_OUT)[
                : len(and_bits)
            ]
            masks = ~(and_bits ^ or_bits) & parent_varying_bits
            self._levels.insert(
                0, _Level(masks, and_bits & masks, first_groups, last_groups)
            )
            and_bits = parent_and
            or_bits = parent_or
            first_groups = first_groups[child_starts]
            last_groups = np.maximum.reduceat(last_groups, child_starts)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all unique same-group pairs within `max_distance` bits, in bounded batches."""
        if not self._levels:
            return
        # State per pair of paths: both nodes, each side's known-bit mask and values, and the accumulated distance.
        zero_bits = np.zeros((2, 1), np.uint64)
        stack = [
            (0, np.zeros((2, 1), np.int64), zero_bits, zero_bits, np.zeros(1, np.uint8))
        ]
        while stack:
            depth, *paths = stack.pop()
            nodes, *state = _expand_node_pairs(
                self._levels[depth], *paths, max_distance
            )
            if depth + 1 == len(self._levels):
                left, right = self._order[nodes[:, nodes[0] != nodes[1]]]
                yield left, right
                continue
            for start in range(0, nodes.shape[1], _PAIR_BATCH_SIZE):
                stack.append(
                    (
                        depth + 1,
                        *(
                            part[..., start : start + _PAIR_BATCH_SIZE]
                            for part in (nodes, *state)
                        ),
                    )
                )


def _expand_node_pairs(
    level: _Level,
    nodes: np.ndarray,
    known_bits: np.ndarray,
    values: np.ndarray,
    distances: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, ...]:
    """Expand node pairs into child pairs, pruning those with disjoint groups or a distance above `max_distance`."""
    child_offsets = np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, 1, -1)
    children = (nodes[:, :, None] * _FAN_OUT + child_offsets).reshape(2, -1)
    candidates = np.flatnonzero(
        (children[0] <= children[1]) & (children[1] < len(level.masks))
    )
    candidates = candidates[
        level.last_groups[children[0, candidates]]
        >= level.first_groups[children[1, candidates]]
    ]
    children = children[:, candidates]
    parents = candidates // _FAN_OUT**2
    compared_bits = known_bits[0, parents] & known_bits[1, parents]
    known_bits = known_bits[:, parents] | level.masks[children]
    values = values[:, parents] | level.patterns[children]
    distances = distances[parents] + np.bitwise_count(
        (values[0] ^ values[1]) & known_bits[0] & known_bits[1] & ~compared_bits
    )
    is_close = distances <= max_distance
    return (
        children[:, is_close],
        known_bits[:, is_close],
        values[:, is_close],
        distances[is_close],
    )
