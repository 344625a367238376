"""Hand-computed test cases for boundary conditions and tie-breaking. The model answers are synthetic."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from karatline.plans.answers import fact_checks
from karatline.plans.answers.late_context import late_context_audit
from karatline.plans.market import (
    comovement,
    decoupling,
    gold,
    history,
    sessions,
    spikes,
)
from karatline.plans.quality.delivery import out_of_order_messages
from karatline.plans.quality.schedule import poll_gaps
from karatline.plans.retrieval.store_audit import vector_store_audit
from tests.support import (
    assert_same_rows,
    at,
    executed_plan,
    make_df,
    message,
    collect_rows,
    tick,
)

MICROSECOND_IN_MINUTES = 1 / 60e6


def prices(spark, **series):
    """Build a raw_prices DataFrame from each metal's (minute, price) or (minute, price, run_id) tuples."""
    points = [
        (metal, *point)
        for metal, metal_points in series.items()
        for point in metal_points
    ]
    rows = [
        tick(f"e{n:03}", metal, price, at(minute), *run_id)
        for n, (metal, minute, price, *run_id) in enumerate(points)
    ]
    return make_df(spark, "raw_prices", rows)


def prices_from_returns(returns, start_minute=0):
    """Convert percentage returns to (minute, price) points at 5-minute intervals."""
    levels = 100 * np.cumprod([1, *(1 + np.array(returns) / 100)])
    return [(start_minute + 5 * step, level) for step, level in enumerate(levels)]


def answers(spark, *runs, question="Any question"):
    """Build an enriched_analysis DataFrame from (run_id, answer, start minute, end minute) tuples.

    Each run is timestamped at the end of its window.
    """
    rows = [
        (
            run_id,
            at(end),
            question,
            answer,
            None if start is None else at(start),
            at(end),
        )
        for run_id, answer, start, end in runs
    ]
    return make_df(spark, "enriched_analysis", rows)


def session(df, end_minute):
    return df.filter(F.col("session_end") == F.lit(at(end_minute))).drop("session_end")


def test_coordinated_spikes_use_exclusive_threshold_and_break_ties_alphabetically(
    spark,
):
    prices_df = prices(
        spark,
        A=[(0, 1000), (5, 1010, "both"), (5, 1010, "some"), (5, 1010, "one")],
        B=[(0, 1000), (5, 990, "both"), (11, 990, "some")],
        C=[(0, 1000), (5, 5000, "some"), (6, 1003, "one"), (6, 1003, "calm")],
        D=[(5, 1, "both")],
    )
    expected = [
        ("both", 2, 2, "COORDINATED", "A"),
        ("some", 3, 2, "PARTIAL", "A"),
        ("one", 2, 1, "ISOLATED", "A"),
    ]
    assert_same_rows(
        spikes.coordinated_spikes(prices_df),
        [(run_id, at(5), *rest) for run_id, *rest in expected],
    )


def test_coordinated_spikes_scan_once_for_polls_and_once_for_closes(spark, sample):
    assert (
        executed_plan(spikes.query_coordinated_spikes(spark, sample)).count("FileScan")
        == 2
    )


def test_momentum_accelerates_only_if_second_half_move_is_strictly_larger(spark):
    first_half = [(0, 100), (180 - MICROSECOND_IN_MINUTES, 110)]
    prices_df = prices(
        spark,
        EQUAL=[*first_half, (180, 200), (359, 180), (360, 1)],
        FASTER=[*first_half, (180, 200), (359, 179)],
        EARLY=first_half,
    )
    expected = [
        ("EQUAL", 10.0, -10.0, "COOLING"),
        ("FASTER", 10.0, -10.5, "ACCELERATING"),
    ]
    assert_same_rows(session(sessions.half_session_momentum(prices_df), 360), expected)


@pytest.mark.parametrize(("correlation", "decoupled"), [(0.299, True), (0.301, False)])
def test_decoupling_requires_correlation_below_threshold_and_twelve_buckets(
    spark, correlation, decoupled
):
    base_returns = np.array([1, -1] * 6)
    uncorrelated_returns = np.array([1, 1, -1, -1] * 3)
    prices_df = prices(
        spark,
        A=prices_from_returns(base_returns),
        B=prices_from_returns(
            correlation * base_returns
            + math.sqrt(1 - correlation**2) * uncorrelated_returns
        ),
    )
    result_df = decoupling.decoupled_series(prices_df)
    assert_same_rows(
        session(result_df, 90), [(metal, 12, correlation, decoupled) for metal in "AB"]
    )
    assert session(result_df, 60).isEmpty()


@pytest.mark.parametrize(
    ("drift", "votes", "label"), [(0.1, (0, 2), "Risk-Off"), (-0.1, (2, 0), "Risk-On")]
)
def test_sentiment_is_risk_off_when_gold_outperforms_peers(spark, drift, votes, label):
    prices_df = prices(
        spark,
        XAU=prices_from_returns(np.array([1, -1] * 6) + drift),
        XAG=prices_from_returns([1, 1, -1, -1] * 3),
    )
    assert_same_rows(
        session(decoupling.market_sentiment(prices_df), 90),
        [(2, 2, *votes, 12 * drift, label)],
    )


def test_ratio_trajectory_uses_inclusive_six_hour_lookback_and_latest_quote(spark):
    past_boundary = 360 + MICROSECOND_IN_MINUTES
    prices_df = prices(
        spark,
        XAU=[(0, 1), (0, 100), (5, 100), (360, 80), (past_boundary, 100)],
        XAG=[(0, 2), (360, 2), (past_boundary, 2)],
    )
    expected = [
        (at(0), 100.0, 2.0, 50.0, 0.0, "FLAT"),
        (at(360), 80.0, 2.0, 40.0, -20.0, "STRONGER"),
        (at(past_boundary), 100.0, 2.0, 50.0, 25.0, "WEAKER"),
    ]
    assert_same_rows(gold.ratio_trajectory(prices_df), expected)


def test_trend_uses_exclusive_threshold_and_resets_streak_after_empty_session(spark):
    prices_df = prices(
        spark, XAU=[(0, 1000), (30, 1003), (60, 1003.01), (90, 996.99), (480, 1)]
    )
    trends = {
        end: rest
        for end, *rest in collect_rows(
            sessions.final_trend(prices_df).select("session_end", "trend", "streak")
        )
    }
    expected = {
        30: ["SIDEWAYS", 1],
        60: ["SIDEWAYS", 2],
        90: ["UP", 1],
        120: ["DOWN", 1],
        420: ["DOWN", 11],
    }
    expected |= {450: ["SIDEWAYS", 1], 480: None, 510: ["SIDEWAYS", 1]}
    assert {minute: trends.get(at(minute)) for minute in expected} == expected


def test_spike_causes_at_boundary_values(spark):
    points = [
        (0, 100),
        (30, 105),
        (60 + MICROSECOND_IN_MINUTES, 100),
        (64, 101),
        (65, 100),
        (70, 105.01),
        (75, 0),
    ]
    causes_df = (
        spikes.spike_causes(prices(spark, XAU=points))
        .orderBy("event_id")
        .select("cause")
    )
    assert collect_rows(causes_df) == [
        ("market",),
        ("gap",),
        ("conflicting_quotes",),
        ("market",),
        *[("bad_price",)] * 2,
    ]


def test_price_swings_use_exclusive_threshold_and_keep_first_high_on_tie(spark):
    points = enumerate([990, 1000, 1000, 997, 996, 990, 1000])
    swings_df = history.price_swings(
        prices(spark, XAU=[(5 * step, price) for step, price in points], XAG=[(0, 1)])
    )
    assert_same_rows(
        swings_df,
        [
            ("XAU", 1, "HIGH", at(5), 1000.0, at(20)),
            ("XAU", 2, "LOW", at(25), 990.0, at(30)),
        ],
    )


def test_lead_lag_is_positive_when_gold_leads_and_requires_twelve_pairs(spark):
    returns = np.array([1, -2, 0.5, 1.5, -1, 0, 2, -0.5, 1, -1.5, 0.25, -1])
    prices_df = prices(
        spark,
        XAU=prices_from_returns(returns),
        XAG=prices_from_returns(2 * returns, 30),
        XPT=prices_from_returns(returns, 35),
    )
    assert_same_rows(gold.gold_lead_lag(prices_df), [("XAG", 6, 12, 1.0, 2.0)])


def test_trend_claim_check_uses_only_prices_within_inclusive_window(spark):
    prices_df = prices(
        spark,
        XAU=[
            (-MICROSECOND_IN_MINUTES, 1),
            (0, 1000),
            (60, 1010),
            (60 + MICROSECOND_IN_MINUTES, 1),
        ],
        XAG=[(0, 1000), (60, 1003)],
    )
    answers_df = answers(
        spark,
        ("a", "XAU: UP, XAG: UP, XPT: DOWN, XPD: UPWARD", 0, 60),
        ("b", "XAU: UP", None, 60),
    )
    expected = [
        ("a", "XAU", "UP", 1.0, "UP", True),
        ("a", "XAG", "UP", 0.3, "SIDEWAYS", False),
    ]
    unverifiable_claims = [
        ("a", "XPT", "DOWN", None, None, None),
        ("b", "XAU", "UP", None, None, None),
    ]
    assert_same_rows(
        fact_checks.trend_claim_check(answers_df, prices_df),
        expected + unverifiable_claims,
    )


def test_momentum_claim_check_assigns_midpoint_to_second_half_and_treats_tie_as_cooling(
    spark,
):
    prices_df = prices(spark, XAU=[(0, 100), (29, 110), (30, 200), (60, 220)])
    runs = (
        ("a", "It is accelerating.", 0, 60),
        ("b", "Cooling.", 0, 58),
        ("c", "Accelerating, not cooling.", 0, 60),
    )
    answers_df = answers(spark, *runs, question="Is momentum accelerating or cooling?")
    incorrect_claims = [
        ("a", "ACCELERATING", 10.0, 10.0, "COOLING"),
        ("b", "COOLING", 0.0, 900 / 11, "ACCELERATING"),
    ]
    assert_same_rows(
        fact_checks.momentum_claim_check(answers_df, prices_df),
        [(*claim, False) for claim in incorrect_claims],
    )


def test_price_grounding_requires_match_within_half_cent_inside_window(spark):
    prices_df = prices(
        spark, XAU=[(60, 10.005), (0, 20.0051), (60 + MICROSECOND_IN_MINUTES, 30)]
    )
    answers_df = answers(
        spark,
        (
            "a",
            "XAU at $10.00, XAU at $20.00, XAU at $30.00, XAG at $10.00, XAU at $10.005",
            0,
            60,
        ),
    )
    expected = [
        ("XAU", 10.0, True),
        ("XAU", 20.0, False),
        ("XAU", 30.0, False),
        ("XAG", 10.0, False),
    ]
    assert_same_rows(
        fact_checks.answer_price_grounding(answers_df, prices_df).drop("run_id"),
        expected,
    )


def test_record_is_late_only_if_first_loaded_after_run(spark):
    polls = [
        (0, 60),
        (0, 500),
        (30, 60 + MICROSECOND_IN_MINUTES),
        (30 + MICROSECOND_IN_MINUTES, 31),
        (60, 90),
        (60 + MICROSECOND_IN_MINUTES, 700),
        (-MICROSECOND_IN_MINUTES, 800),
    ]
    rows = [
        (f"e{n}", "XAU", 1.0, None, at(poll_minute), at(load_minute), None)
        for n, (poll_minute, load_minute) in enumerate(polls)
    ]
    answers_df = answers(
        spark, ("a", "", 0, 60), ("backwards", "", 60, 0), ("open", "", None, 60)
    )
    expected = [
        ("a", at(60), 4, 2, at(90)),
        ("backwards", at(0), 0, 0, None),
        ("open", at(60), None, None, None),
    ]
    assert_same_rows(
        late_context_audit(answers_df, make_df(spark, "raw_prices", rows)), expected
    )


def test_late_context_audit_avoids_materializing_fan_out_from_overlapping_windows(
    spark, tmp_path, monkeypatch
):
    rows = [
        (f"e{n}", "XAU", 1.0, None, at(n), at(n + 1000 * (n % 2)), None)
        for n in range(400)
    ]
    answers_df = answers(spark, *((f"run{n}", "", n, n + 359) for n in range(40)))
    monkeypatch.setattr("karatline.session._shared_folder", lambda _: str(tmp_path))
    audit_df = late_context_audit(answers_df, make_df(spark, "raw_prices", rows))
    assert_same_rows(
        audit_df,
        [(f"run{n}", at(n + 359), 360, 180, at(n + 1359 - n % 2)) for n in range(40)],
    )
    assert (
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() <= 400 + 40
    )


def test_vector_store_audit_deduplicates_prices_and_counts_orphans_by_vector_date(
    spark,
):
    rows = [
        tick(event_id, "XAU", 1.0, at(0))
        for event_id in ("good", "good", "short", "nan", "none")
    ]
    vectors_by_id = {
        "good": [1.0, 0.0],
        "short": [1.0],
        "nan": [math.nan, 0.0],
        "orphan": [1.0, 0.0],
    }
    vectors_df = make_df(
        spark,
        "context_vectors",
        [
            (event_id, "XAU", at(-MICROSECOND_IN_MINUTES), vector)
            for event_id, vector in vectors_by_id.items()
        ],
    )
    audit_df = vector_store_audit(
        make_df(spark, "raw_prices", rows), vectors_df, size=2
    )
    assert_same_rows(
        audit_df, [(date(2025, 3, 1), 1, 2, 1, 0), (date(2025, 2, 28), 0, 0, 0, 1)]
    )


def test_poll_gaps_lie_between_nonempty_buckets_and_count_outages_when_all_metals_are_missing(
    spark,
):
    prices_df = prices(
        spark, XAU=[(-15, 1), (-5 - MICROSECOND_IN_MINUTES, 1), (10, 1)], XAG=[(4, -1)]
    )
    assert collect_rows(poll_gaps(prices_df)) == [("XAU", at(-5), at(10), 3, 2)]


def test_out_of_order_delay_is_per_partition_and_tolerates_exactly_ten_minutes(spark):
    messages = [
        message(3 * n, "XAU", 1, at(minute), delay=30)
        for n, minute in enumerate([20, 20, 10, 10 - MICROSECOND_IN_MINUTES])
    ]
    result_df = out_of_order_messages(
        make_df(spark, "price_messages", [*messages, message(100, "XAU", 1, at(0))])
    )
    assert_same_rows(
        result_df,
        [
            (0, date(2025, 3, 1), 4, 2, 1, 600.000001),
            (1, date(2025, 3, 1), 1, 0, 0, 0.0),
        ],
    )


def test_compare_tile_returns_one_row_per_metal_when_all_are_correlated():
    returns = np.sin(np.arange(40)).tolist()
    num_metals = 50
    shared_fields = {
        "block": 1,
        "other": 1,
        "partners": -1,
        "places": list(range(40)),
        "values": returns,
    }
    tile = pa.Table.from_pylist(
        [
            {"metal": f"M{index:02}", "seat": index, **shared_fields}
            for index in range(num_metals)
        ]
    )
    assert collect_rows(comovement.compare_tile(tile)) == [
        (f"M{index:02}", num_metals - 1, "M00") for index in range(num_metals)
    ]
