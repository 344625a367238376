"""Vectorized multikey quicksort (Bentley and Sedgewick, 1997) that processes all unsorted partitions in each pass."""

import numpy as np

from karatline.llm.arrays import lengths_to_offsets, concat_ranges


def multikey_argsort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix lexicographically.

    Each partition is split three ways on one eight-byte symbol. Only rows equal to the pivot
    advance to the next symbol, so a known common prefix is never compared again.
    """
    num_rows, width = strings.shape
    padded = np.zeros((num_rows, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = strings
    symbols = padded.view("<u8").byteswap(inplace=True).ravel()
    symbols_per_row = padded.shape[1] // 8
    sort_order = np.zeros(num_rows, np.int64)
    rng = np.random.default_rng(0)
    # `cursors` point to the current symbol of each unsorted row, grouped by partition.
    cursors = np.arange(num_rows) * symbols_per_row
    starts = np.zeros(1, np.int64)
    sizes = np.array([num_rows])
    while len(cursors):
        offsets, current = lengths_to_offsets(sizes)[:-1], symbols[cursors]
        a, b, c = current[
            offsets + (rng.random((3, len(sizes))) * sizes).astype(np.int64)
        ]
        pivots = np.repeat(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), sizes
        )
        splits = [
            np.flatnonzero(mask)
            for mask in (current < pivots, current == pivots, current > pivots)
        ]
        num_less, num_equal = (
            np.diff(np.searchsorted(split, offsets), append=len(split))
            for split in splits[:2]
        )
        at_last_symbol = cursors[offsets] % symbols_per_row == symbols_per_row - 1
        equal_cursors = cursors[splits[1]] + np.repeat(~at_last_symbol, num_equal)
        cursors = np.concatenate(
            [cursors[splits[0]], equal_cursors, cursors[splits[2]]]
        )
        starts = np.concatenate(
            [starts, starts + num_less, starts + num_less + num_equal]
        )
        sizes = np.concatenate([num_less, num_equal, sizes - num_less - num_equal])
        partition_done = sizes <= 1
        partition_done[len(num_equal) : 2 * len(num_equal)] |= at_last_symbol
        row_done = np.repeat(partition_done, sizes)
        sort_order[concat_ranges(starts[partition_done], sizes[partition_done])] = (
            cursors[row_done] // symbols_per_row
        )
        cursors = cursors[~row_done]
        starts = starts[~partition_done]
        sizes = sizes[~partition_done]
    return sort_order


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, in bytes; 0 for the first row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)
