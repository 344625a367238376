"""Exact substring deduplication at the byte level, using a distributed sparse suffix array.

1. Each window's anchor is its minimizer: of the suffixes whose prefix fits in the window, the one
   with the lowest prefix hash. Identical windows select the same anchor, so sorting only the
   anchors (about one suffix in eighteen) misses no duplicates.
2. The suffixes are range-partitioned by prefix, using range bounds computed from a sample.
3. Each bucket sorts its suffixes with multikey quicksort, and does the same for their preceding
   bytes. Two windows are equal if the longest common prefix (LCP) in both orders is long enough.
4. Suffixes that share a prefix with a range bound may fall on either side of it. Their windows are
   compared across buckets, so even a passage shared by a third of all documents causes no skew.

Windows are compared byte by byte. Hashing and sampling only affect how the work is partitioned.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.llm.arrays import (
    sliding_uint64,
    numpy_columns,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    segment_sums,
    sliding_min,
    struct_array,
)
from karatline.llm.corpus import read_documents, materialize_and_clean_shuffle
from karatline.llm.multikey import common_prefix_lengths, multikey_argsort
from karatline.llm.packing import PACK_SCHEMA, BucketShuffler
from karatline.llm.repeats import (
    MATCH_SCHEMA,
    ANCHOR_FIELDS,
    bucket_count,
    select_valid_texts,
    remove_spans,
    iter_distinct_chunks,
    in_spans,
    find_window_matches,
    merge_match_spans,
    sample_texts,
    group_windows_by_anchor,
    total_text_bytes,
)
from karatline.llm.texts import PackedTexts

WINDOW_BYTES = 50
BYTES_PER_BUCKET = 4 << 20
# Packed suffixes are over twice the size of the text. Sorting in multiple passes materializes only a subset at a time.
PASSES = 2
# Caps the range bounds, which every task holds in memory, at 48 MB.
MAX_BUCKETS = 1 << 21

_PREFIX_BYTES = 16
# Range partitioning key of a suffix: its prefix, followed by a hash of its location as a tiebreaker.
_SORT_KEY_DTYPE = np.dtype(f"S{_PREFIX_BYTES + 8}")
_SAMPLE_FRACTION = 1 / 16
_SAMPLES_PER_BUCKET = 64
_POSITION_BITS = 17
_STRIDE = 1 << 16


@dataclass(frozen=True)
class _SuffixAnchors:
    """Extracts and compares anchors for a given window length. An anchor's `context` holds the bytes its windows cover."""

    window: int

    @property
    def reach(self) -> int:
        """The maximum lead (offset of an anchor in its window), which is also the suffix's offset in its context."""
        return self.window - _PREFIX_BYTES

    @property
    def layout(self) -> pa.Schema:
        return pa.schema(
            [*ANCHOR_FIELDS, ("context", pa.binary(self.reach + self.window))]
        )

    def of(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield the sort keys and columns of a partition's anchors, one stride of text at a time."""
        width = self.reach + self.window
        tail_masks = np.triu(np.full((width + 1, width), 255, np.uint8))
        for chunk in iter_distinct_chunks(batches):
            doc_ids, hashes = numpy_columns(chunk, "doc_id", "text_hash")
            texts = PackedTexts.of(chunk["text"])
            padding = np.zeros(width, np.uint8)
            contexts = sliding_window_view(
                np.concatenate([padding[: self.reach], texts.data, padding]), width
            )
            for start in range(0, len(texts.data), _STRIDE):
                anchors, leads = self._anchors(texts, start)
                text_indices = np.searchsorted(texts.offsets, anchors, "right") - 1
                positions = (anchors - texts.offsets[text_indices]).astype(np.int32)
                # Zero the bytes outside the anchor's own windows so they cost almost nothing to shuffle.
                context = (
                    contexts[anchors]
                    & tail_masks[self.reach - leads["max_lead"].astype(np.intp)]
                )
                context &= ~tail_masks[width - leads["min_lead"].astype(np.intp)]
                tiebreakers = (
                    splitmix64((doc_ids ^ hashes)[text_indices] + positions)
                    .view(np.uint8)
                    .reshape(-1, 8)
                )
                keys = (
                    np.hstack(
                        [
                            context[:, self.reach : self.reach + _PREFIX_BYTES],
                            tiebreakers,
                        ]
                    )
                    .view(_SORT_KEY_DTYPE)
                    .ravel()
                )
                locations = {
                    "doc_id": doc_ids[text_indices],
                    "text_hash": hashes[text_indices],
                    "position": positions,
                }
                yield keys, {
                    **locations,
                    **leads,
                    "context": _matrix_to_binary(context),
                }

    def _anchors(
        self, texts: PackedTexts, start: int
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        range_starts = np.maximum(texts.offsets[:-1], start)
        range_ends = np.minimum(texts.offsets[1:] - self.window + 1, start + _STRIDE)
        window_starts = concat_ranges(
            range_starts, np.maximum(range_ends - range_starts, 0)
        )
        lanes = sliding_uint64(texts.data[start : start + _STRIDE + self.window]).copy()
        hashes = splitmix64(lanes[:-8] * np.uint64(0xD6E8FEB86659FD93) + lanes[8:])
        indexed_hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = sliding_min(indexed_hashes, self.reach + 1)[window_starts - start]
        return group_windows_by_anchor(
            window_starts, start + minimizers.view(np.int64) % (1 << _POSITION_BITS)
        )

    def compare(
        self,
        anchors: pa.RecordBatch,
        boundaries: np.ndarray,
        match_shuffler: BucketShuffler,
    ) -> Iterator[pa.RecordBatch]:
        """Sort one bucket's anchors and find matching windows. `boundaries` are the bucket's range bounds."""
        contexts = _binary_to_matrix(anchors["context"])
        order = multikey_argsort(contexts[:, self.reach :])
        suffixes = contexts[order, self.reach :]
        forward_lcp = common_prefix_lengths(suffixes)
        on_boundary = np.zeros(len(anchors), bool)
        for boundary in boundaries.view(np.uint8).reshape(-1, _SORT_KEY_DTYPE.itemsize):
            on_boundary |= (
                suffixes[:, :_PREFIX_BYTES] == boundary[:_PREFIX_BYTES]
            ).all(axis=1)

        # A suffix is unique if its prefix matches neither an adjacent suffix nor a range bound.
        matches_previous = forward_lcp >= _PREFIX_BYTES
        is_candidate = (
            matches_previous | np.append(matches_previous[1:], False) | on_boundary
        )
        order, forward_lcp, on_boundary = (
            order[is_candidate],
            forward_lcp[is_candidate],
            on_boundary[is_candidate],
        )
        contexts = contexts[order]
        prefix_group_ids = (
            np.cumsum(forward_lcp < _PREFIX_BYTES)
            .astype(">u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        backward_keys = np.hstack(
            [prefix_group_ids, contexts[:, : self.reach][:, ::-1]]
        )
        backward_order = multikey_argsort(backward_keys)
        backward_lcp = common_prefix_lengths(backward_keys[backward_order]) - 4
        backward_ranks = np.argsort(backward_order)

        def get_window_group_ids(rows: np.ndarray, lead: int) -> np.ndarray:
            forward_ids = np.cumsum(forward_lcp < self.window - lead)
            backward_ids = np.cumsum(backward_lcp < lead)
            return forward_ids[rows] << 32 | backward_ids[backward_ranks[rows]]

        def get_window_bytes(rows: np.ndarray, lead: int) -> PackedTexts:
            windows = contexts[
                rows, self.reach - lead : self.reach - lead + self.window
            ]
            return PackedTexts(windows.ravel(), np.arange(len(rows) + 1) * self.window)

        return find_window_matches(
            anchors.drop_columns("context").take(order),
            on_boundary,
            self.window,
            get_window_group_ids,
            get_window_bytes,
            match_shuffler,
        )


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )


def _binary_to_matrix(values: pa.Array) -> np.ndarray:
    width = values.type.byte_width
    return np.frombuffer(
        values.buffers()[1], np.uint8, len(values) * width, values.offset * width
    ).reshape(-1, width)


def _compute_range_bounds(
    texts: DataFrame, suffix_anchors: _SuffixAnchors, total_bytes: int, num_buckets: int
) -> np.ndarray:
    """Return sorted keys that split the anchors of `total_bytes` of text into about `num_buckets` equal ranges.

    The sample is sorted in Spark, and only evenly spaced keys are collected to the driver.
    """
    expected_anchors = total_bytes * _SAMPLE_FRACTION * 2 / (suffix_anchors.reach + 2)
    step = max(1, int(expected_anchors / (num_buckets * _SAMPLES_PER_BUCKET)))

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _ in suffix_anchors.of(batches):
            sampled = keys[
                keys.view(np.uint64).reshape(-1, _SORT_KEY_DTYPE.itemsize // 8)[:, -1]
                % step
                == 0
            ]
            yield pa.record_batch(
                {
                    "key": _matrix_to_binary(
                        sampled.view(np.uint8).reshape(-1, _SORT_KEY_DTYPE.itemsize)
                    ).cast(pa.binary())
                }
            )

    sample = materialize_and_clean_shuffle(
        sample_texts(texts, _SAMPLE_FRACTION).mapInArrow(sample_keys, "key binary")
    )
    keys_per_bucket = sample.count() // num_buckets + 1
    indexed_keys = sample.orderBy("key").withColumn(
        "place", F.monotonically_increasing_id() % (1 << 33)
    )
    bounds = (
        indexed_keys.filter(F.col("place") % keys_per_bucket == keys_per_bucket // 2)
        .select("key")
        .toArrow()
    )
    return np.unique(
        PackedTexts.of(bounds["key"].combine_chunks()).data.view(_SORT_KEY_DTYPE)
    )


def _sort_ranges(
    texts: DataFrame,
    suffix_anchors: _SuffixAnchors,
    range_bounds: np.ndarray,
    range_ids: range,
    match_shuffler: BucketShuffler,
) -> DataFrame:
    """Sort the anchors in the ranges selected by `range_ids` and return their packed matches."""
    anchor_shuffler = BucketShuffler(suffix_anchors.layout, len(range_ids))

    def bucket_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, columns in suffix_anchors.of(batches):
            bucket_ids, pass_indices = np.divmod(
                np.searchsorted(range_bounds, keys), range_ids.step
            )
            yield anchor_shuffler.records(bucket=bucket_ids, **columns).filter(
                pass_indices == range_ids.start
            )

    def find_matches(buckets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in buckets:
            range_id = range_ids[bucket["bucket"][0].as_py()]
            yield from suffix_anchors.compare(
                bucket,
                range_bounds[max(range_id - 1, 0) : range_id + 1],
                match_shuffler,
            )

    packed_anchors = texts.mapInArrow(
        lambda batches: anchor_shuffler.pack(bucket_anchors(batches)), PACK_SCHEMA
    )
    return materialize_and_clean_shuffle(
        anchor_shuffler.process(
            packed_anchors,
            lambda buckets: match_shuffler.pack(find_matches(buckets)),
            PACK_SCHEMA,
        )
    )


def remove_repeated_bytes(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    bytes_per_bucket: int = BYTES_PER_BUCKET,
    passes: int = PASSES,
) -> DataFrame:
    """Remove every substring of `window` bytes that also occurs in a document with a smaller id.

    Adds `n_bytes`, `removed_spans` (maximal UTF-8 byte ranges, zero-based, end exclusive), `n_removed`
    and `kept_bytes`, which is binary because a span boundary may split a multi-byte character.

    Substrings are matched against the original input and never span documents. Null, empty and short
    texts have nothing removed. Rows with the same id are not deduplicated against each other, and
    rows with a null id are excluded from matching.
    """
    if not _PREFIX_BYTES < window < _PREFIX_BYTES + 256:
        raise ValueError(
            f"window must be from {_PREFIX_BYTES + 1} to {_PREFIX_BYTES + 255} bytes."
        )
    texts = select_valid_texts(documents)
    suffix_anchors = _SuffixAnchors(window)
    total_bytes = total_text_bytes(texts)
    num_buckets = min(bucket_count(texts, total_bytes, bytes_per_bucket), MAX_BUCKETS)
    range_bounds = _compute_range_bounds(
        texts, suffix_anchors, total_bytes, num_buckets
    )
    match_shuffler = BucketShuffler(
        MATCH_SCHEMA, bucket_count(texts, total_bytes, 4 * bytes_per_bucket)
    )
    ranges_by_pass = (
        range(pass_index, len(range_bounds) + 1, passes) for pass_index in range(passes)
    )
    matches_by_pass = [
        _sort_ranges(texts, suffix_anchors, range_bounds, range_ids, match_shuffler)
        for range_ids in ranges_by_pass
        if range_ids
    ]
    duplicate_spans = merge_match_spans(
        reduce(DataFrame.union, matches_by_pass), match_shuffler
    )
    return remove_spans(
        documents, duplicate_spans, _cut, "n_bytes bigint, kept_bytes binary"
    )


def _cut(texts: PackedTexts, spans: pa.ListArray) -> pa.StructArray:
    keep_mask = ~in_spans(spans, texts.offsets)
    kept_texts = PackedTexts(
        texts.data[keep_mask],
        lengths_to_offsets(segment_sums(keep_mask, texts.offsets)),
    )
    return struct_array(
        n_bytes=np.diff(texts.offsets), kept_bytes=kept_texts.to_arrow()
    )


def query_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, removed byte and span counts, and the SHA-256 of its remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
