import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from karatline.llm.gray_index import GrayIndex, gray_rank
from karatline.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    query_simhash_groups,
    cluster_by_simhash,
)
from karatline.operators.frames import create_literal_df
from tests.llm.support import (
    corpus,
    min_id_per_component,
    lower_ascii,
    odd_documents,
    generate_text,
    sample_rows,
    tally,
    with_conflicting_columns,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(fingerprints: list[int], max_distance: int) -> set[tuple[int, int]]:
    values = np.array(fingerprints, np.uint64)
    return set(
        map(
            tuple,
            np.argwhere(
                np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
            ).tolist(),
        )
    )


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    return list(
        zip(ids, fingerprints, min_id_per_component(ids, close_pairs(fingerprints, 2)))
    )


def clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by random walks that flip one to three bits per step, mostly in the top 14 bits."""
    rng = random.Random(7)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        start = rng.getrandbits(64) if rng.random() < 0.1 else rng.choice(fingerprints)
        flipped_bits = rng.sample(
            range(64) if rng.random() < 0.3 else range(50, 64), rng.randint(1, 3)
        )
        fingerprints.append(start ^ sum(1 << bit for bit in flipped_bits))
    return sorted(set(fingerprints))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_index_finds_each_close_pair_within_group_exactly_once(distance):
    fingerprints = clustered_fingerprints(2_000) + [0, 0]
    groups = np.arange(len(fingerprints)) % 2
    batches = GrayIndex(np.array(fingerprints, np.uint64), groups).close_pairs(distance)
    pairs = [
        tuple(sorted(pair))
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(pairs) == sorted(
        (a, b) for a, b in close_pairs(fingerprints, distance) if groups[a] == groups[b]
    )


def test_splitting_oversized_groups_preserves_connected_components(spark):
    fingerprints = clustered_fingerprints(600)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = link_similar_fingerprints(
        create_literal_df(spark, "fingerprint bigint", zip(signed)), 2, 16
    ).collect()
    pairs = [(signed.index(left), signed.index(right)) for left, right in edges]
    assert min_id_per_component(signed, pairs) == min_id_per_component(
        signed, close_pairs(fingerprints, 2)
    )


def test_sample_clusters_match_brute_force(spark, sample):
    expected = Counter(
        (doc_id, f"{bits:016x}", root)
        for doc_id, bits, root in expected_groups(sample_rows(sample))
    )
    assert (
        tally(
            query_simhash_groups(spark, sample), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )


def test_edge_case_clusters_match_brute_force(spark):
    rows = [*odd_documents(), (None, generate_text(99, 40))]
    groups = cluster_by_simhash(corpus(spark, rows)).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in groups
    ) == Counter(expected_groups(rows))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a, text_b, text_c = (generate_text(seed, 400) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a.replace("a", "A")),
        (None, text_a),
        (7, text_b, "en"),
        (7, text_b, "de"),
        (7, text_c),
        (None, ""),
    ]
    docs_df = with_conflicting_columns(
        corpus(spark, rows), "fingerprint", "kept", "text_hash"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert tally(deduped_df, "doc_id", "kept") == Counter(
        [(3, "mine"), (7, "mine"), (7, "mine"), (None, "mine")]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(corpus(spark, [])).count() == 0
