import math
from collections import Counter

import numpy as np
import pytest

from karatline.llm.embedding_dedup import cluster_embeddings
from karatline.llm.nn_descent import NNDescentConfig
from karatline.operators.frames import create_literal_df
from tests.llm.support import min_id_per_component, tally, with_conflicting_columns


def embeddings(spark, rows):
    return create_literal_df(
        spark, "vec_id bigint, embedding array<float>", rows
    ).repartition(3)


def make_near_duplicate_vectors() -> np.ndarray:
    """Generate unrelated vectors, pairs around the threshold, tight and loose clusters, duplicates and a chain."""
    rng = np.random.default_rng(4)

    def add_noise(centres: np.ndarray, stddev: float) -> np.ndarray:
        return centres + rng.normal(0, stddev, centres.shape)

    base_vectors = rng.normal(size=(900, 32))
    angles = np.arange(12) * 0.25
    clusters = [
        add_noise(base_vectors[[0] * 500], 0.05),
        add_noise(base_vectors[[1] * 120], 0.22),
        base_vectors[[2] * 40],
    ]
    chain = np.outer(np.cos(angles), np.eye(32)[0]) + np.outer(
        np.sin(angles), np.eye(32)[1]
    )
    vectors = np.vstack(
        [base_vectors, add_noise(base_vectors[100:300], 0.32), *clusters, chain]
    ).astype(np.float32)
    return rng.permutation(vectors)


def test_link_counts_and_components_match_brute_force(spark):
    vectors = make_near_duplicate_vectors()
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    expected_ids = min_id_per_component(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    result = cluster_embeddings(
        embeddings(spark, enumerate(vectors.tolist())),
        descent=NNDescentConfig(leaf_size=64),
    )
    rows = sorted(result.collect())
    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all() and link_counts.max() >= 500
    assert (
        np.mean(link_counts == adjacency.sum(axis=1)) > 0.98
        and rows[0].audit_recall >= 0.99
    )
    assert (
        np.mean(
            [
                row.component_id == expected_id
                for row, expected_id in zip(rows, expected_ids)
            ]
        )
        > 0.995
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_raises_when_recall_audit_fails(spark):
    low_recall_config = NNDescentConfig(trees=1, leaf_size=2, max_steps=1)
    with pytest.raises(RuntimeError, match="Recall"):
        cluster_embeddings(
            embeddings(spark, enumerate(make_near_duplicate_vectors().tolist())),
            descent=low_recall_config,
        )


def test_handles_edge_case_vectors_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(10 + index, vector) for index, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (3, [1e30, -0.0]),
        (None, [1e-30, 1e-32]),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows += [(None, [0.0, 1.0]), (6, [-1.0, 0.0])]
    result = cluster_embeddings(
        with_conflicting_columns(embeddings(spark, rows), "kept", "n_links", "member")
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(10, 22), 4, 6, None]]
    expected += [
        (5, 3, 3, False),
        (5, 3, 3, False),
        (3, 3, 3, True),
        (None, 3, 3, False),
    ]
    actual = tally(result, "vec_id", "n_links", "component_id", "kept", "member")
    assert actual == Counter((*row, "mine") for row in expected)


def test_empty_input(spark):
    assert cluster_embeddings(embeddings(spark, [])).count() == 0
