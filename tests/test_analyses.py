"""Test the analyses for hand-computed edge cases, approximation error bounds and physical plan structure."""

import math
import re
from collections import defaultdict

import numpy as np
import pytest

from karatline.plans.answers.reports import (
    answer_audit,
    incomplete_sessions,
    latest_session,
)
from karatline.plans.market import comovement, history, snapshot, spikes
from karatline.plans.market import sql as market_sql
from karatline.plans.market.gold import prices_in_gold
from karatline.plans.quality import faults, profile
from karatline.plans.quality import sql as quality_sql
from karatline.plans.retrieval import search
from karatline.plans.retrieval import sql as retrieval_sql
from karatline.plans.retrieval.lines import context_lines
from karatline.rules import DEFAULT_QUESTIONS, TOPICS
from karatline.sources.dataset import read_table
from karatline.sources.messages import filter_valid_messages
from karatline.streaming.monitor import screen_ticks
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    executed_plan,
    make_df,
    collect_rows,
    run_sql,
    settings,
    tick,
)


def gold(spark, *points):
    """Create a DataFrame of gold prices from (minute, price) points."""
    return make_df(
        spark,
        "raw_prices",
        [tick(f"e{n}", "XAU", float(p), at(m)) for n, (m, p) in enumerate(points)],
    )


def test_lookback_has_inclusive_start_and_no_upper_bound(spark):
    prices = gold(spark, (-1e-6, 50), (0, 100), (400, 101))
    assert collect_rows(snapshot.market_snapshot(prices, at(360))) == [
        ("XAU", 101.0, 1.0, at(400), "▲")
    ]
    assert collect_rows(snapshot.check_freshness(prices, at(430))) == [
        (at(430), 1, True)
    ]
    assert collect_rows(snapshot.check_freshness(prices, at(431))) == [
        (at(431), 0, False)
    ]


def test_spike_threshold_is_exclusive_and_applied_before_rounding(spark):
    prices = gold(spark, (0, 1000), (5, 1003), (10, 1000), (3000, 1003.0001))
    assert collect_rows(spikes.volatility_spikes(prices)) == [
        ("e3", "XAU", at(3000), 1003.0001, 0.3)
    ]


def test_spikes_up_to_30_minutes_apart_form_one_episode(spark):
    episodes = spikes.spike_episodes(
        gold(spark, (0, 100), (5, 110), (20, 110), (35, 121), (66, 60.5))
    )
    assert_same_rows(
        episodes,
        [
            ("XAU", at(5), at(35), 2, 10.0, 21.0),
            ("XAU", at(66), at(66), 1, 50.0, -50.0),
        ],
    )


def test_frozen_quote_period_spans_missed_polls_and_ends_on_price_change(spark):
    prices = gold(spark, (0, 9), (1, 7), (31, 7), (32, 8), (33, 7), (62, 7), (63, 9))
    assert collect_rows(faults.frozen_quotes(prices)) == [
        ("XAU", at(1), at(31), 7.0, 2, 2)
    ]


def test_gold_asof_join_looks_back_30_minutes_and_never_ahead(spark):
    silver = make_df(
        spark,
        "raw_prices",
        [tick(f"s{minute}", "XAG", 30.0, at(minute)) for minute in (-1, 0, 30, 31)],
    )
    result = prices_in_gold(gold(spark, (0, 3000)).union(silver)).select(
        "event_id", "price_in_gold"
    )
    assert_same_rows(
        result, [("s-1", None), ("s0", 0.01), ("s30", 0.01), ("s31", None)]
    )


def test_context_line_formats_time_metal_price_and_change(spark):
    lines = dict(
        collect_rows(context_lines(gold(spark, (0, 2000), (5.002, 1997.505)), at(10)))
    )
    assert (
        lines["e1"]
        == "Time: 2025-03-01 00:05:00.120000+00:00 | Metal: XAU | Price: $1997.51 | Change: -0.125%"
    )


def test_audit_flags_shifted_and_padded_answers_in_complete_runs(spark):
    # Synthetic answers: each is its topic name, unless an extra fragment has shifted it to the next question.
    answers = {
        "good": TOPICS,
        "shifted": (TOPICS[0], "However", *TOPICS[1:4]),
        "padded": (*TOPICS[:4], "N/A"),
    }
    rows = [
        (run_id, at(0), *pair)
        for run_id in answers
        for pair in zip(DEFAULT_QUESTIONS.values(), answers[run_id])
    ]
    analysis = make_df(spark, "enriched_analysis", rows)

    assert collect_rows(incomplete_sessions(analysis)) == []
    audit = answer_audit(analysis).select(
        "run_id", "blank_answers", "off_topic_answers", "healthy"
    )
    assert_same_rows(
        audit, [("good", 0, 0, True), ("shifted", 0, 4, False), ("padded", 1, 0, False)]
    )
    assert {row[0] for row in collect_rows(latest_session(analysis))} == {"shifted"}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (history.query_smoothed_momentum, market_sql.SMOOTHED_MOMENTUM),
        (history.query_price_swings, market_sql.PRICE_SWINGS),
        (search.query_retrieve_per_run, retrieval_sql.NEAREST_LINES_PER_RUN),
    ],
    ids=["averages", "swings", "retrieval"],
)
def test_results_do_not_depend_on_arrow_batch_size(spark, odd, query, sql):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 23}):
        assert_matches_sql(query(spark, odd), odd, sql)


def test_comovement_groups_do_not_depend_on_block_size(spark, odd):
    groups = comovement.comovement_groups(
        read_table(spark, odd, "raw_prices"), block_size=2
    )
    assert_matches_sql(groups, odd, market_sql.COMOVEMENT_GROUPS)


def test_metals_are_linked_only_if_polled_together(spark):
    prices = 100 * np.cumprod(1 + np.random.default_rng(10).normal(0, 0.002, 40))
    metals_by_feed = {"left": "AB", "right": "BC", "apart": "D", "alone": "E"}
    rows = [
        tick(f"{feed}{metal}{step}", metal, price, at(5 * step), f"{feed}{step}")
        for step, price in enumerate(prices.tolist())
        for feed, metals in metals_by_feed.items()
        for metal in metals
    ]
    groups = comovement.comovement_groups(
        make_df(
            spark, "raw_prices", [*rows, tick("x", "E", prices[0], at(0), "apart0")]
        )
    )
    assert_same_rows(
        groups,
        [
            ("A", "A", 3, 1),
            ("B", "A", 3, 2),
            ("C", "A", 3, 1),
            ("D", "D", 2, 1),
            ("E", "D", 2, 1),
        ],
    )


@pytest.mark.parametrize("dataset", ["odd", "sample"])
def test_market_factor_matches_dense_svd(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    returns = run_sql(data_dir, market_sql.PLAUSIBLE_RETURNS).to_pandas()
    matrix = returns.pivot(index="bar_start", columns="metal", values="return_pct")
    _, singular_values, components = np.linalg.svd(
        matrix.fillna(0), full_matrices=False
    )

    result = (
        comovement.query_market_factor(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("metal")
        .sort_index()
    )
    assert result["returns_seen"].to_dict() == matrix.count().to_dict()
    assert (
        np.linalg.norm(result["loading"] - components[0] * np.sign(components[0].sum()))
        < 1e-4
    )
    assert result["explained_share"].to_numpy() == pytest.approx(
        singular_values[0] ** 2 / (singular_values**2).sum()
    )


def test_market_factor_is_null_for_constant_prices(spark):
    assert collect_rows(comovement.market_factor(gold(spark, (0, 7), (5, 7)))) == [
        ("XAU", 1, None, None)
    ]


def values_by_key(data_dir, sql):
    groups = defaultdict(list)
    for *key, value in collect_rows(run_sql(data_dir, sql)):
        groups[tuple(key)].append(value)
    return {key: np.array(values) for key, values in groups.items()}


def assert_quantiles_within_one_percent(estimates, values):
    assert list(estimates) == sorted(estimates)
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


@pytest.mark.parametrize("dataset", ["odd", "sample", "empty"])
def test_move_quantiles_are_within_tolerance_and_counts_are_exact(
    request, spark, dataset
):
    data_dir = request.getfixturevalue(dataset)
    exact = values_by_key(data_dir, market_sql.PRICE_MOVES)
    for metal, move_count, spike_count, *estimates in collect_rows(
        spikes.query_approx_move_quantiles(spark, data_dir)
    ):
        values = exact.pop((metal,))
        assert (move_count, spike_count) == (len(values), (values > 0.3).sum())
        assert_quantiles_within_one_percent(estimates, values)
    assert not exact


@pytest.mark.parametrize("dataset", ["odd", "sample", "empty"])
def test_latency_quantiles_are_within_tolerance_and_max_is_exact(
    request, spark, dataset
):
    data_dir = request.getfixturevalue(dataset)
    exact = values_by_key(data_dir, quality_sql.LATENCIES)
    for day, stage, count, max_latency, *estimates in collect_rows(
        profile.query_approx_latency_quantiles(spark, data_dir)
    ):
        values = exact.pop((day, stage))
        assert count == len(values) and math.isclose(max_latency, values.max())
        assert_quantiles_within_one_percent(estimates, values)
    assert not exact


@pytest.mark.parametrize("dataset", ["odd", "sample", "empty"])
def test_distinct_counts_are_within_five_percent(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact = {
        day: counts
        for day, *counts in collect_rows(
            run_sql(data_dir, quality_sql.EXACT_DISTINCT_COUNTS)
        )
    }
    for day, row_count, *estimates in collect_rows(
        profile.query_approx_distinct_counts(spark, data_dir)
    ):
        exact_row_count, *exact_distinct_counts = exact.pop(day)
        assert row_count == exact_row_count and estimates == pytest.approx(
            exact_distinct_counts, rel=0.05
        )
    assert not exact


def test_snapshot_uses_predicate_pushdown_and_column_pruning_without_window(spark, odd):
    plan = executed_plan(
        snapshot.market_snapshot(read_table(spark, odd, "raw_prices"), at(300))
    )
    assert "GreaterThanOrEqual(ingestion_timestamp" in plan
    assert (
        "ReadSchema: struct<event_id:string,metal:string,price_usd:double,ingestion_timestamp:timestamp>"
        in plan
    )
    assert "Window" not in plan


def test_nearest_lines_are_limited_before_shuffle(spark, odd):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        executed_plan(search.query_retrieve_nearest_lines(spark, odd)),
    )


def test_filtering_decoded_messages_parses_json_once(spark, odd):
    plan = executed_plan(
        filter_valid_messages(screen_ticks(read_table(spark, odd, "price_messages")))
    )
    assert plan.count("from_json(") == 1
