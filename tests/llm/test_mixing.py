from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from karatline.llm.mixing import MixConfig, mix_sources, plan_mix, query_source_mix
from tests.llm.support import (
    corpus,
    odd_documents,
    sample_rows,
    tally,
    with_conflicting_columns,
    split_words,
)


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, allocated = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(allocated.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped := {
                source: 2.0 * sizes[source]
                for source in weights
                if shares[source] > 2 * sizes[source]
            }
        ):
            return allocated | shares
        allocated |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
    return allocated


def test_sample_mix_approximates_target_sizes(spark, sample):
    source_sizes = Counter()
    sampled_sizes = Counter()
    rows = query_source_mix(spark, sample).collect()
    expected = {doc_id: len(split_words(text)) for doc_id, text in sample_rows(sample)}
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(expected.items())
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    target_sizes = targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(target_sizes[row.source]),
        )
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and abs(row.copies - row.target / row.source_size) < 1
        )
    assert sampled_sizes == pytest.approx(target_sizes, rel=0.02)


def test_assigns_weights_in_code_point_order_and_redistributes_excess(spark):
    sizes = {"Z": 10, "a": 400, "é": 90, "😀": 200, None: 300}
    plan_df = plan_mix(
        corpus(
            spark, [(1, "w " * size, None, source) for source, size in sizes.items()]
        )
    )
    assert {row.source: row.target for row in plan_df.collect()} == {
        "Z": 20,
        "a": 450,
        "é": 180,
        "😀": 400,
        None: 450,
    }


def test_sampling_has_fixed_size_and_is_weighted_by_priority(spark):
    docs_df = corpus(
        spark,
        [(doc_id, "five words in every text", None, "web") for doc_id in range(8_000)],
    )
    weighted_df = docs_df.withColumn(
        "worth", F.get(F.lit([1.0, 3.0, 1e6, None]), (F.col("doc_id") % 4).cast("int"))
    )
    plans = [
        plan_mix(
            weighted_df.repartition(n),
            MixConfig({"web": 1}, volume=1.45, priority="worth"),
        )
        for n in (1, 7)
    ]
    first, second = (tally(plan_df, "doc_id", "copies") for plan_df in plans)
    extra_copies = Counter(doc_id % 4 for doc_id, copies in first if copies == 2)
    assert first == second and extra_copies.total() == 3_600
    assert extra_copies == {
        0: pytest.approx(400, rel=0.12),
        1: pytest.approx(1_200, rel=0.05),
        2: 2_000,
    }


def test_replicates_edge_case_rows_as_planned_and_preserves_columns(spark):
    rows = [
        (n, text, None, None if n is None else f"s{n % 3}")
        for n, text in odd_documents()
    ]
    docs_df = with_conflicting_columns(
        corpus(spark, [*rows, (50, None, None, "blank")]), "size", "copies", "text_hash"
    )
    mixed_df = mix_sources(docs_df)
    expected = defaultdict(int)
    for row in plan_mix(docs_df).filter("copies > 0").collect():
        assert row.copies <= 2
        expected[row.doc_id, "mine"] += row.rows * row.copies
    assert (
        mixed_df.columns == docs_df.columns
        and tally(mixed_df, "doc_id", "copies") == expected
    )


def test_excludes_source_without_weight(spark):
    docs_df = corpus(spark, [(1, "a b", None, "wanted"), (2, "c d", None, "other")])
    assert tally(mix_sources(docs_df, MixConfig({"wanted": 1})), "doc_id") == {(1,): 2}


def test_empty_input(spark):
    assert mix_sources(corpus(spark, [])).count() == 0
