"""Shared logic for byte- and word-level substring deduplication: turn matching windows into spans to remove.

A window is a fixed number of consecutive tokens (bytes or words). It is a duplicate if it also
occurs in a document with a smaller id. Both implementations assign each window an anchor inside it
that depends only on the window's content, so shuffling by anchor co-locates identical windows.
A window's *lead* is the number of tokens between its start and its anchor.

An anchor that is too frequent for one bucket is *salted* across several. Each bucket resolves its
local duplicates and forwards only the earliest occurrences of each window for cross-bucket comparison.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karatline.llm.arrays import (
    min_by_key,
    list_array,
    numpy_columns,
    is_run_start,
    concat_ranges,
    run_offsets,
    splitmix64,
    struct_array,
)
from karatline.llm.corpus import (
    CHUNK_BYTES,
    with_batch_columns,
    join_lookup_columns,
    iter_document_chunks,
    materialize_and_clean_shuffle,
    task_count,
)
from karatline.llm.packing import BucketShuffler
from karatline.llm.texts import PackedTexts, split_by_byte_budget

SPANS_TYPE = "array<struct<start: int, end: int>>"
LOCATION_FIELDS = [
    ("bucket", pa.int32()),
    ("doc_id", pa.int64()),
    ("text_hash", pa.int64()),
    ("position", pa.int32()),
]
ANCHOR_FIELDS = [*LOCATION_FIELDS, ("min_lead", pa.uint8()), ("max_lead", pa.uint8())]
# A confirmed duplicate span or, if `window` is set, a candidate that needs an earlier match in another bucket.
MATCH_SCHEMA = pa.schema(
    [*LOCATION_FIELDS, ("length", pa.int32()), ("window", pa.large_binary())]
)

_SAMPLING_RESOLUTION = 1 << 30
_MIN_BYTES_PER_TASK = 1 << 16


def _document_key_columns() -> dict[str, Column]:
    """Return the document key expressions. The text hash distinguishes different texts that share an id."""
    return {"doc_id": F.col("doc_id").cast("bigint"), "text_hash": F.xxhash64("text")}


def select_valid_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text` for documents with a non-null id and text."""
    valid_df = documents.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return valid_df.select(
        *(expr.alias(name) for name, expr in _document_key_columns().items()), "text"
    )


def total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def bucket_count(texts: DataFrame, total_bytes: float, bytes_per_bucket: int) -> int:
    return task_count(
        texts.sparkSession, total_bytes, bytes_per_bucket, least=_MIN_BYTES_PER_TASK
    )


def sample_texts(texts: DataFrame, fraction: float) -> DataFrame:
    """Return a deterministic hash-based sample of the documents, used to plan partitioning."""
    return texts.filter(
        F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(_SAMPLING_RESOLUTION))
        < fraction * _SAMPLING_RESOLUTION
    )


def iter_distinct_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's documents in chunks, deduplicated by `doc_id` and `text_hash` within the task."""
    seen = set()
    for chunk in iter_document_chunks(batches):
        keys = zip(chunk["doc_id"].to_pylist(), chunk["text_hash"].to_pylist())
        new_rows = {key: row for row, key in enumerate(keys) if key not in seen}
        seen.update(new_rows)
        if new_rows:
            yield chunk.take(list(new_rows.values()))


def group_windows_by_anchor(
    window_starts: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Group consecutive windows by anchor and return the anchors with their minimum and maximum leads."""
    runs = run_offsets(anchors)
    leads = (anchors - window_starts).astype(np.uint8)
    return anchors[runs[:-1]], {
        "min_lead": leads[runs[1:] - 1],
        "max_lead": leads[runs[:-1]],
    }


def build_confirmed_matches(
    match_shuffler: BucketShuffler,
    locations: pa.RecordBatch,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    """Build match records that need no further comparison, bucketed by document key."""
    doc_ids, text_hashes = numpy_columns(locations, "doc_id", "text_hash")
    bucket = match_shuffler.by_hash(splitmix64(doc_ids ^ text_hashes))
    window = pa.nulls(len(doc_ids), pa.large_binary())
    return match_shuffler.records(
        bucket=bucket,
        doc_id=doc_ids,
        text_hash=text_hashes,
        position=starts,
        length=lengths,
        window=window,
    )


def find_window_matches(
    anchors: pa.RecordBatch,
    is_salted: np.ndarray,
    window: int,
    get_window_keys: Callable[[np.ndarray, int], np.ndarray],
    extract_windows: Callable[[np.ndarray, int], PackedTexts],
    match_shuffler: BucketShuffler,
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed and candidate matches for all windows around a bucket's anchors.

    Both callbacks take anchor row indices and a lead. `get_window_keys` returns integer keys that are
    equal if and only if the windows are equal, and `extract_windows` returns the window contents.
    """
    doc_ids, text_hashes, positions = numpy_columns(
        anchors, "doc_id", "text_hash", "position"
    )
    min_leads, max_leads = numpy_columns(anchors, "min_lead", "max_lead")
    min_match_leads = np.full(len(anchors), window)
    max_match_leads = np.full(len(anchors), -1)
    for lead in range(int(max_leads.max(initial=0)) + 1):
        rows = np.flatnonzero((min_leads <= lead) & (lead <= max_leads))
        is_duplicate = (
            min_by_key(get_window_keys(rows, lead), doc_ids[rows]) < doc_ids[rows]
        )
        matched_rows = rows[is_duplicate]
        candidate_rows = rows[~is_duplicate & is_salted[rows]]
        min_match_leads[matched_rows], max_match_leads[matched_rows] = (
            np.minimum(min_match_leads[matched_rows], lead),
            lead,
        )
        if len(candidate_rows):
            window_texts = extract_windows(candidate_rows, lead)
            yield match_shuffler.records(
                bucket=match_shuffler.by_hash(
                    window_texts.hashes(
                        window_texts.offsets[:-1], window_texts.offsets[1:]
                    )
                ),
                doc_id=doc_ids[candidate_rows],
                text_hash=text_hashes[candidate_rows],
                position=positions[candidate_rows] - lead,
                length=np.full(len(candidate_rows), window),
                window=window_texts.to_arrow(),
            )
    # All windows of an anchor overlap at that anchor, so the duplicates form one contiguous span.
    matched_rows = np.flatnonzero(max_match_leads >= 0)
    locations = anchors.select(["doc_id", "text_hash"]).take(matched_rows)
    yield build_confirmed_matches(
        match_shuffler,
        locations,
        (positions - max_match_leads)[matched_rows],
        (max_match_leads - min_match_leads + window)[matched_rows],
    )


def merge_match_spans(
    packed_df: DataFrame, match_shuffler: BucketShuffler
) -> DataFrame:
    """Merge overlapping or adjacent matches into sorted `spans`, one row per document with matches."""

    def resolve_matches(buckets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in buckets:
            yield _spans_by_document(_confirm_matches(bucket))

    partial_spans_df = match_shuffler.process(
        packed_df,
        resolve_matches,
        f"doc_id bigint, text_hash bigint, spans {SPANS_TYPE}",
    )
    all_spans = F.flatten(F.collect_list("spans"))
    bounds_df = partial_spans_df.groupBy(*_document_key_columns()).agg(
        *(F.sort_array(all_spans[field]).alias(field) for field in ("start", "end"))
    )
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    starts = F.filter(
        "start", lambda start, i: F.coalesce(start > F.get("end", i - 1), F.lit(True))
    )
    ends = F.filter(
        "end", lambda end, i: F.coalesce(end < F.get("start", i + 1), F.lit(True))
    )
    return materialize_and_clean_shuffle(
        bounds_df.select(
            *_document_key_columns(),
            F.arrays_zip(starts, ends).cast(SPANS_TYPE).alias("spans"),
        )
    )


def with_spans(documents: DataFrame, output_col: str, spans: DataFrame) -> DataFrame:
    """Add each document's spans from `merge_match_spans` as `output_col`, defaulting to an empty array."""
    joined_df = join_lookup_columns(
        documents,
        spans.withColumnRenamed("spans", output_col),
        _document_key_columns(),
        [output_col],
    )
    return joined_df.withColumn(
        output_col, F.coalesce(output_col, F.array().cast(SPANS_TYPE))
    )


def _confirm_matches(bucket: pa.RecordBatch) -> pa.RecordBatch:
    """Compare candidate windows forwarded by different buckets and drop the earliest occurrences of each."""
    candidate_rows = np.flatnonzero(np.asarray(bucket["window"].is_valid()))
    doc_ids = np.asarray(bucket["doc_id"])[candidate_rows]
    window_keys = np.asarray(bucket["window"].dictionary_encode().indices.drop_null())
    is_duplicate = np.ones(len(bucket), bool)
    is_duplicate[candidate_rows] = min_by_key(window_keys, doc_ids) < doc_ids
    return bucket.drop_columns("window").filter(is_duplicate)


def _spans_by_document(matches: pa.RecordBatch) -> pa.RecordBatch:
    columns = numpy_columns(matches, "doc_id", "text_hash", "position", "length")
    order = np.lexsort(columns[2::-1])
    doc_ids, text_hashes, starts, lengths = (column[order] for column in columns)
    # Offset each document into its own disjoint range so that all spans can be merged in one pass.
    base_offsets = np.cumsum(is_run_start(doc_ids, text_hashes)) << 32
    running_max_end = np.maximum.accumulate(base_offsets + starts + lengths)
    span_first_rows = np.flatnonzero(
        base_offsets + starts > np.append(0, running_max_end)[:-1]
    )
    ends = (
        running_max_end[np.append(span_first_rows, len(order))[1:] - 1]
        - base_offsets[span_first_rows]
    )
    offsets = run_offsets(base_offsets[span_first_rows])
    spans = list_array(
        offsets, struct_array(start=starts[span_first_rows], end=ends.astype(np.int32))
    )
    doc_first_rows = span_first_rows[offsets[:-1]]
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_first_rows],
            "text_hash": text_hashes[doc_first_rows],
            "spans": spans,
        }
    )


def in_spans(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens covered by their text's spans, for concatenated texts delimited by `offsets`."""
    starts, ends = (np.asarray(field) for field in spans.flatten().flatten())
    mask = np.zeros(offsets[-1], bool)
    mask[
        concat_ranges(
            np.repeat(offsets[:-1], np.asarray(spans.value_lengths())) + starts,
            ends - starts,
        )
    ] = True
    return mask


def remove_spans(
    documents: DataFrame,
    duplicate_spans: DataFrame,
    remove_fn: Callable[[PackedTexts, pa.ListArray], pa.StructArray],
    output_schema: str,
) -> DataFrame:
    """Add `removed_spans`, `n_removed`, and the `output_schema` columns that `remove_fn` computes from texts and spans."""

    def remove_in_chunks(batches: Iterator[pa.StructArray]) -> Iterator[pa.StructArray]:
        for texts, spans in (batch.flatten() for batch in batches):
            for chunk in split_by_byte_budget(texts, CHUNK_BYTES):
                yield remove_fn(PackedTexts.of(texts[chunk]), spans[chunk])

    annotated_df = with_spans(documents, "removed_spans", duplicate_spans).withColumn(
        "n_removed", total_span_length(F.col("removed_spans"))
    )
    return with_batch_columns(
        annotated_df, F.struct("text", "removed_spans"), remove_in_chunks, output_schema
    )


def total_span_length(spans: Column) -> Column:
    """Return the total number of tokens in an array of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
