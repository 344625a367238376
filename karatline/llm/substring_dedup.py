"""Word-level substring deduplication using fixed-size blocks as anchors.

1. Split each document into non-overlapping blocks of half a window. Every window contains a
   complete block, so only these blocks need to be indexed.
2. Probe the index with the rolling hash at every word. If a block is found in another document, all
   its occurrences are hits.
3. Shuffle the hits by block, along with their surrounding words, and extend them in both directions while
   they match. Matches that reach the window length are duplicates; overlapping ones merge into maximal spans.

A block's hits are extended together, in equivalence classes that split where the words differ, which avoids
pairwise comparison. Words are compared exactly; hashing and sampling only affect how the work is partitioned.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.llm.arrays import (
    find,
    min_by_key,
    list_array,
    numpy_columns,
    lengths_to_offsets,
    chunk_slices,
    splitmix64,
    segment_sums,
    sliding_min,
    struct_array,
)
from karatline.llm.corpus import (
    top_by_weight,
    read_documents,
    materialize_and_clean_shuffle,
)
from karatline.llm.packing import PACK_SCHEMA, BucketShuffler
from karatline.llm.repeats import (
    MATCH_SCHEMA,
    LOCATION_FIELDS,
    ANCHOR_FIELDS,
    build_confirmed_matches,
    bucket_count,
    select_valid_texts,
    total_span_length,
    remove_spans,
    iter_distinct_chunks,
    in_spans,
    find_window_matches,
    merge_match_spans,
    sample_texts,
    group_windows_by_anchor,
    total_text_bytes,
    with_spans,
)
from karatline.llm.texts import RollingHash, PackedTexts, Words

WINDOW_WORDS = 50
BYTES_PER_BUCKET = 6 << 20
# Caps the hot block lookup table, which every task holds in memory, at 16 MB.
MAX_HOT_BLOCKS = 1 << 20

_PROBE_SCHEMA = pa.schema(
    [
        *LOCATION_FIELDS,
        ("check", pa.uint32()),
        ("is_block", pa.bool_()),
        ("is_crowded", pa.bool_()),
    ]
)
_HIT_SCHEMA = pa.schema(
    [*ANCHOR_FIELDS, ("divided", pa.bool_()), ("context", pa.large_binary())]
)
_SAMPLE_FRACTION = 1 / 16
_BYTES_PER_HIT = 512
_SAMPLES_PER_BUCKET = 4
_NO_HIT = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class _HotBlocks:
    """Sorted hashes of blocks with too many hits for one bucket, and the number of salt buckets for each."""

    hashes: np.ndarray
    buckets: np.ndarray

    def spreads(self, hashes: np.ndarray) -> np.ndarray:
        return np.append(self.buckets, 1).astype(np.uint64)[find(self.hashes, hashes)]


def _hash_blocks(words: Words, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every sequence of `block_size` words within a single text."""
    starts = np.flatnonzero(words.remaining >= block_size)
    return starts, splitmix64(RollingHash(words).of(starts, block_size))


def _get_locations(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray
) -> dict[str, np.ndarray]:
    doc_ids, text_hashes = numpy_columns(chunk, "doc_id", "text_hash")
    doc_indices = words.owners[starts]
    positions = (starts - words.offsets[doc_indices]).astype(np.int32)
    return {
        "doc_id": doc_ids[doc_indices],
        "text_hash": text_hashes[doc_indices],
        "position": positions,
    }


def _hash_locations(locations: dict[str, np.ndarray]) -> np.ndarray:
    """Return a deterministic pseudorandom hash for each location."""
    return splitmix64(
        splitmix64(locations["doc_id"] ^ locations["text_hash"]).view(np.int64)
        + locations["position"]
    )


def _find_hot_blocks(
    texts: DataFrame, block_size: int, hits_per_bucket: float
) -> _HotBlocks:
    sample_interval = max(
        1, int(hits_per_bucket * _SAMPLE_FRACTION / _SAMPLES_PER_BUCKET)
    )

    def sample_block_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_distinct_chunks(batches):
            words = PackedTexts.of(chunk["text"]).words()
            starts, hashes = _hash_blocks(words, block_size)
            yield pa.record_batch(
                {
                    "hash": hashes[
                        _hash_locations(_get_locations(chunk, words, starts))
                        % sample_interval
                        == 0
                    ].view(np.int64)
                }
            )

    counts_df = (
        sample_texts(texts, _SAMPLE_FRACTION)
        .mapInArrow(sample_block_hashes, "hash bigint")
        .groupBy("hash")
        .count()
    )
    hot_blocks_df = materialize_and_clean_shuffle(
        counts_df.filter(F.col("count") > _SAMPLES_PER_BUCKET)
    )
    hashes, counts = numpy_columns(
        top_by_weight(hot_blocks_df, F.col("count"), MAX_HOT_BLOCKS).toArrow(),
        "hash",
        "count",
    )
    order = np.argsort(hashes.view(np.uint64))
    return _HotBlocks(hashes.view(np.uint64)[order], counts[order])


def _generate_probes(
    batches: Iterable[pa.RecordBatch],
    block_size: int,
    hot_blocks: _HotBlocks,
    probe_shuffler: BucketShuffler,
) -> Iterator[pa.RecordBatch]:
    """Yield a probe per word; every `block_size`-th is also an index entry. Hot blocks are bucketed by location."""
    for chunk in iter_distinct_chunks(batches):
        words = PackedTexts.of(chunk["text"]).words()
        starts, hashes = _hash_blocks(words, block_size)
        locations = _get_locations(chunk, words, starts)
        is_hot = hot_blocks.spreads(hashes) > 1
        yield probe_shuffler.records(
            bucket=probe_shuffler.by_hash(
                np.where(is_hot, _hash_locations(locations), hashes)
                if is_hot.any()
                else hashes
            ),
            check=hashes.astype(np.uint32),
            is_block=locations["position"] % block_size == 0,
            is_crowded=is_hot,
            **locations,
        )


def _match_probes(
    probes: pa.RecordBatch, match_shuffler: BucketShuffler
) -> pa.RecordBatch:
    """Return a bucket's probes that match a block found in multiple documents. Hot block probes always count as hits."""
    checksums, doc_ids, is_block, is_hot = numpy_columns(
        probes, "check", "doc_id", "is_block", "is_crowded"
    )
    is_indexed = np.asarray(
        pc.is_in(probes["check"], pa.array(checksums[is_block & ~is_hot]))
    )
    matched_rows = np.flatnonzero(is_indexed & ~is_hot)
    is_duplicate = (
        min_by_key(checksums[matched_rows], doc_ids[matched_rows])
        < doc_ids[matched_rows]
    )
    shared_rows = matched_rows[
        np.isin(checksums[matched_rows], checksums[matched_rows[is_duplicate]])
    ]
    hits = probes.take(np.append(shared_rows, np.flatnonzero(is_hot)))
    return build_confirmed_matches(
        match_shuffler, hits, np.asarray(hits["position"]), np.ones(len(hits), np.int32)
    )


def _extract_hit_contexts(
    batches: Iterable[pa.RecordBatch],
    window: int,
    hot_blocks: _HotBlocks,
    hit_shuffler: BucketShuffler,
) -> Iterator[pa.RecordBatch]:
    """Yield hits with their surrounding words. A window with several hits is anchored at the one with the lowest hash."""
    block_size = window // 2
    for chunk in iter_distinct_chunks(batches):
        words = PackedTexts.of(chunk["text"]).words()
        hits = np.flatnonzero(in_spans(chunk["hits"], words.offsets))
        rolling_hash = RollingHash(words)
        sort_keys = np.full(len(words), _NO_HIT)
        sort_keys[hits] = rolling_hash.of(hits, block_size) >> 33 << 32 | hits.view(
            np.uint64
        )
        window_starts = np.flatnonzero(words.remaining >= window)
        min_keys = sliding_min(sort_keys, window - block_size + 1)[window_starts]
        has_anchor = min_keys != _NO_HIT
        anchors, leads = group_windows_by_anchor(
            window_starts[has_anchor],
            min_keys[has_anchor].astype(np.uint32).astype(np.int64),
        )
        locations = _get_locations(chunk, words, anchors)
        hashes = splitmix64(rolling_hash.of(anchors, block_size))
        salt_counts = hot_blocks.spreads(hashes)
        spaced_words = words.spaced()
        buckets = hit_shuffler.by_hash(
            splitmix64(hashes + _hash_locations(locations) % salt_counts)
        )
        columns = {"bucket": buckets, "divided": salt_counts > 1, **locations, **leads}
        starts = anchors - leads["max_lead"]
        ends = anchors - leads["min_lead"] + window
        for row_slice in chunk_slices(
            spaced_words.offsets[ends] - spaced_words.offsets[starts], BYTES_PER_BUCKET
        ):
            context = _extract_phrases(
                spaced_words, starts[row_slice], ends[row_slice]
            ).to_arrow()
            yield hit_shuffler.records(
                context=context,
                **{name: values[row_slice] for name, values in columns.items()},
            )


def _extract_phrases(
    spaced_words: PackedTexts, starts: np.ndarray, ends: np.ndarray
) -> PackedTexts:
    """Extract the text of each word range [start, end)."""
    buffer = memoryview(spaced_words.data)
    byte_starts = spaced_words.offsets[starts]
    byte_ends = spaced_words.offsets[ends]
    joined = b"".join(
        [
            buffer[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]
    )
    return PackedTexts(
        np.frombuffer(joined, np.uint8), lengths_to_offsets(byte_ends - byte_starts)
    )


def _extend_matches(
    hits: pa.RecordBatch, window: int, match_shuffler: BucketShuffler
) -> Iterator[pa.RecordBatch]:
    """Extend a bucket's hits word by word and check the resulting windows for duplicates."""
    block_size = window // 2
    words = PackedTexts.of(hits["context"]).words()
    spaced_words = PackedTexts(
        words.texts.data, np.append(words.starts, len(words.texts.data))
    )
    tokens = np.asarray(words.to_arrow().dictionary_encode().indices)
    anchors = words.offsets[:-1] + np.asarray(hits["max_lead"])

    def refine_classes(classes: np.ndarray, offsets: Iterable[int]) -> list[np.ndarray]:
        """Return the hits' equivalence classes initially and after comparing the word at each successive offset."""
        stages = [classes]
        for offset in offsets:
            keys = stages[-1].astype(np.int64) << 32 | tokens.take(
                anchors + offset, mode="clip"
            )
            stages.append(np.asarray(pa.array(keys).dictionary_encode().indices))
        return stages

    block_classes = refine_classes(np.zeros(len(hits), np.int32), range(block_size))[-1]
    left_classes = refine_classes(block_classes, range(-1, block_size - window - 1, -1))
    right_classes = refine_classes(block_classes, range(block_size, window))

    def get_window_keys(rows: np.ndarray, lead: int) -> np.ndarray:
        return (
            left_classes[lead][rows].astype(np.int64) << 32
            | right_classes[window - block_size - lead][rows]
        )

    def extract_windows(rows: np.ndarray, lead: int) -> PackedTexts:
        return _extract_phrases(
            spaced_words, anchors[rows] - lead, anchors[rows] - lead + window
        )

    return find_window_matches(
        hits,
        np.asarray(hits["divided"]),
        window,
        get_window_keys,
        extract_windows,
        match_shuffler,
    )


def _cut(texts: PackedTexts, spans: pa.ListArray) -> pa.StructArray:
    words = texts.words()
    keep_mask = ~in_spans(spans, words.offsets)
    kept_words = list_array(
        lengths_to_offsets(segment_sums(keep_mask, words.offsets)),
        words.to_arrow().filter(keep_mask),
    )
    joined = pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary()))
    return struct_array(n_words=words.counts, kept_text=joined.view(pa.large_string()))


def remove_repeated_words(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_bucket: int = BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove every word in a sequence of `window` words that also occurs in a document with a smaller id.

    Adds `n_words`, `removed_spans` (maximal word ranges, zero-based, end exclusive), `n_removed` and
    `kept_text`, the remaining words joined by single spaces.

    Sequences are matched against the original input, ignoring whitespace differences. Nothing is
    removed from null, empty or short texts. Rows with the same id are not deduplicated against each
    other, and a row with a null id neither has words removed nor causes removals in other rows.
    """
    if not 2 <= window <= 510:
        raise ValueError("window must be from 2 to 510 words.")
    texts = select_valid_texts(documents)
    block_size = window // 2
    total_bytes = total_text_bytes(texts)
    hot_blocks = _find_hot_blocks(texts, block_size, bytes_per_bucket / _BYTES_PER_HIT)
    probe_shuffler = BucketShuffler(
        _PROBE_SCHEMA, bucket_count(texts, total_bytes, bytes_per_bucket)
    )
    match_shuffler = BucketShuffler(
        MATCH_SCHEMA, bucket_count(texts, total_bytes, 2 * bytes_per_bucket)
    )

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return probe_shuffler.pack(
            _generate_probes(batches, block_size, hot_blocks, probe_shuffler)
        )

    def find_hits(buckets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return match_shuffler.pack(
            _match_probes(bucket, match_shuffler) for bucket in buckets
        )

    hits_df = merge_match_spans(
        probe_shuffler.process(
            texts.mapInArrow(emit_probes, PACK_SCHEMA), find_hits, PACK_SCHEMA
        ),
        match_shuffler,
    )
    # A run of consecutive hits has roughly one anchor per half block.
    estimated_anchors = (
        hits_df.agg(
            F.sum(F.size("spans") + 2 * total_span_length(F.col("spans")) / block_size)
        ).first()[0]
        or 0
    )
    hit_shuffler = BucketShuffler(
        _HIT_SCHEMA,
        bucket_count(texts, estimated_anchors * _BYTES_PER_HIT, 2 * bytes_per_bucket),
    )

    def emit_hit_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return hit_shuffler.pack(
            _extract_hit_contexts(batches, window, hot_blocks, hit_shuffler)
        )

    def extend_hits(buckets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return match_shuffler.pack(
            matches
            for bucket in buckets
            for matches in _extend_matches(bucket, window, match_shuffler)
        )

    candidates_df = with_spans(texts, "hits", hits_df).filter(F.size("hits") > 0)
    duplicate_spans_df = merge_match_spans(
        hit_shuffler.process(
            candidates_df.mapInArrow(emit_hit_contexts, PACK_SCHEMA),
            extend_hits,
            PACK_SCHEMA,
        ),
        match_shuffler,
    )
    return remove_spans(
        documents, duplicate_spans_df, _cut, "n_words bigint, kept_text string"
    )


def query_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words removed from each document and a SHA-256 digest of the remaining text."""
    return remove_repeated_words(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
    )
