"""Test word- and byte-level substring deduplication against a brute-force index of all sliding windows."""

import hashlib
import random
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from karatline.llm.multikey import common_prefix_lengths, multikey_argsort
from karatline.llm.packing import PACK_SCHEMA, BucketShuffler
from karatline.llm.substring_dedup import query_repeated_words, remove_repeated_words
from karatline.llm.suffix_dedup import query_repeated_bytes, remove_repeated_bytes
from tests.llm.support import (
    corpus,
    odd_documents,
    generate_text,
    sample_rows,
    tally,
    with_conflicting_columns,
    split_words,
)


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode()


def as_words(text: str | None) -> tuple[str, ...]:
    return tuple(split_words(text))


def expected_removals(
    rows: list[tuple], tokenize: Callable[[str | None], Sequence], window: int
) -> list[tuple]:
    """Return the document ID, token count, removed spans and kept tokens for each row."""
    documents = [(doc_id, tokenize(text)) for doc_id, text in rows]
    min_doc_ids = {}
    results = []
    for doc_id, tokens in sorted(
        (row for row in documents if row[0] is not None), key=lambda row: row[0]
    ):
        for start in range(len(tokens) - window + 1):
            min_doc_ids.setdefault(tokens[start : start + window], doc_id)
    for doc_id, tokens in documents:
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            if (
                doc_id is not None
                and min_doc_ids[tokens[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_tokens = [
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        ]
        results.append(
            (
                doc_id,
                len(tokens),
                tuple((run[0], run[-1] + 1) for run in runs),
                kept_tokens,
            )
        )
    return results


def assert_bytes_removed(
    spark, rows: list[tuple], window: int = 50, **options: int
) -> None:
    result = remove_repeated_bytes(corpus(spark, rows), window, **options).collect()
    actual = Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in result
    )
    assert actual == Counter(
        (*rest, bytes(kept_bytes))
        for *rest, kept_bytes in expected_removals(rows, as_bytes, window)
    )


def assert_words_removed(
    spark, rows: list[tuple], window: int = 50, **options: int
) -> None:
    result = remove_repeated_words(corpus(spark, rows), window, **options).collect()
    actual = Counter(
        (r.doc_id, r.n_words, tuple(map(tuple, r.removed_spans)), r.kept_text)
        for r in result
    )
    assert actual == Counter(
        (*rest, " ".join(kept_words))
        for *rest, kept_words in expected_removals(rows, as_words, window)
    )


def make_skewed_documents() -> list[tuple]:
    """Embed excerpts of one passage at random offsets, using a tiny filler vocabulary so context often repeats too."""
    rng = random.Random(3)
    passage = generate_text(0, 60).split()

    def make_filler() -> list[str]:
        return rng.choices(["yes", "no"], k=rng.randrange(40))

    excerpts = (passage[rng.randrange(15) : rng.randrange(40, 61)] for _ in range(900))
    return [
        (rng.randrange(2_000), " ".join(make_filler() + excerpt + make_filler()))
        for excerpt in excerpts
    ]


@pytest.mark.parametrize("check", [assert_bytes_removed, assert_words_removed])
class TestBothRemovers:
    def test_edge_case_rows(self, spark, check):
        check(spark, odd_documents())

    def test_empty_input(self, spark, check):
        check(spark, [])

    @pytest.mark.parametrize("window", [21, 50])
    def test_skewed_passage_exceeding_bucket_size(self, spark, check, window):
        check(spark, make_skewed_documents(), window, bytes_per_bucket=16_000)


def test_removes_only_full_window_duplicates_at_any_offset(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(words))] + [
        (1, " ".join(words[n : n + size])) for n in range(60) for size in (49, 50)
    ]
    assert tally(
        remove_repeated_words(corpus(spark, rows)), "n_words", "n_removed"
    ) == {
        (200, 0): 1,
        (49, 0): 60,
        (50, 50): 60,
    }
    line = "".join(words)
    rows = [(0, line)] + [
        (1, line[n : n + size]) for n in range(60) for size in (49, 50)
    ]
    assert tally(
        remove_repeated_bytes(corpus(spark, rows)), "n_bytes", "n_removed"
    ) == {
        (len(line), 0): 1,
        (49, 0): 60,
        (50, 50): 60,
    }


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_conflicting_column_names(spark, remove):
    docs_df = corpus(spark, [(1, generate_text(1, 60)), (2, generate_text(1, 60))])
    result = remove(
        with_conflicting_columns(
            docs_df, "removed_spans", "n_removed", "text_hash", "spans", "hits"
        )
    ).collect()
    assert {(r.doc_id, r.n_removed > 0, r.text_hash, r.spans) for r in result} == {
        (1, False, "mine", "mine"),
        (2, True, "mine", "mine"),
    }


def test_sample_word_deduplication_matches_reference(spark, sample):
    assert tally(
        query_repeated_words(spark, sample),
        "doc_id",
        "n_words",
        "n_removed",
        "kept_sha256",
    ) == Counter(
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, n_words, _, kept_words in expected_removals(
            sample_rows(sample), as_words, 50
        )
    )


def test_sample_byte_deduplication_matches_reference(spark, sample):
    assert tally(query_repeated_bytes(spark, sample), "*") == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(bytes(kept_bytes)).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in expected_removals(
            sample_rows(sample), as_bytes, 50
        )
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3_000])
def test_multikey_argsort_sorts_lexicographically(count):
    strings = np.random.default_rng(1).choice(
        np.array([0, 255], np.uint8), (count, 21), p=[0.9, 0.1]
    )
    order = multikey_argsort(strings)
    assert sorted(order) == list(range(count))
    assert list(map(bytes, strings[order])) == sorted(map(bytes, strings))


def test_common_prefix_lengths():
    strings = np.frombuffer(b"abcabdabdxbd", np.uint8).reshape(4, 3)
    assert common_prefix_lengths(strings).tolist() == [0, 2, 3, 0]


def test_multi_stage_shuffle_routes_records_to_their_buckets(spark):
    shuffler = BucketShuffler(
        pa.schema([("bucket", pa.int32()), ("value", pa.int64())]), count=11, fan_out=3
    )

    def pack_batches(batches):
        id_arrays = (np.asarray(batch["id"]) for batch in batches)
        return shuffler.pack(
            shuffler.records(bucket=ids % 11, value=ids) for ids in id_arrays
        )

    def sum_buckets(batches):
        for batch in batches:
            yield pa.record_batch({"total": [sum(batch["value"].to_pylist())]})

    totals_df = shuffler.process(
        spark.range(1_000).mapInArrow(pack_batches, PACK_SCHEMA),
        sum_buckets,
        "total bigint",
    )
    assert tally(totals_df, "total") == Counter(
        (sum(range(start, 1_000, 11)),) for start in range(11)
    )
