"""Test the results and scan efficiency of the saved price queries. All prices are synthetic."""

import math
import random
import re
from datetime import timedelta

import pytest

from karatline.jobs.saved_queries import saved_query
from karatline.jobs.setup import catalog_tables, allocate_database, recreate_tables
from tests.support import (
    assert_same_rows,
    at,
    executed_plan,
    make_df,
    collect_rows,
    tick,
)


def load_prices(spark, rows):
    """Load `rows` into a new database and return its name."""
    target, database = allocate_database(spark)
    recreate_tables(target, database)
    catalog_tables(target)[0].storage.append(make_df(spark, "raw_prices", rows))
    return database


def test_spikes_query_uses_single_scan_and_no_join(spark):
    database = load_prices(
        spark, [tick(str(n), "XAU", 100.0 + n, at(20 * n)) for n in range(9)]
    )
    plan = executed_plan(saved_query(spark, database, "volatility_spikes"))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_spikes_per_metal_handle_hour_boundaries_gaps_duplicates_and_invalid_rows(
    spark,
):
    rng = random.Random(5)
    prices = [100.0, 100.0, 100.1, 100.2, 101.0, 0.0, -5.0, math.nan, math.inf, None]
    timestamps = [
        None,
        at(-1),
        at(0),
        at(30),
        at(59),
        at(60),
        at(61),
        at(300),
        at(days=3),
    ]
    rows = [
        tick(
            str(n), rng.choice(["XAU", "XAG", "", None]), rng.choice(prices), timestamp
        )
        for n in range(100)
        for timestamp in rng.sample(timestamps, 2)
    ]
    rows += [
        tick(None, "XPT", 1.0, at(0)),
        tick("alone", "XPT", 2.0, at(120)),
        tick("last", "XPT", 3.0, at(240)),
    ]
    database = load_prices(spark, rows + rows[::3])

    finite_rows = [row for row in rows if row[2] is not None and math.isfinite(row[2])]
    series = sorted(
        finite_rows, key=lambda row: (repr(row[1]), row[4] or at(days=-1), row[0] or "")
    )
    pairs = [
        (prev, curr)
        for prev, curr in zip(series, series[1:])
        if prev[1] == curr[1] and prev[2]
    ]
    changes = [
        (
            curr[0],
            curr[1],
            curr[4],
            curr[2],
            round((curr[2] - prev[2]) / prev[2] * 100, 4),
        )
        for prev, curr in pairs
    ]
    assert_same_rows(
        saved_query(spark, database, "volatility_spikes"),
        [row for row in changes if abs(row[4]) > 0.3],
    )


def test_snapshot_prunes_price_scan_to_session_dates(spark):
    database = load_prices(
        spark, [tick("old", "XAU", 1.0, at(-1)), tick("new", "XAU", 2.0, at(360))]
    )
    plan = (
        saved_query(spark, database, "market_snapshot")
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    [scan] = [
        line for line in plan.splitlines() if "FileScan" in line and "price_usd" in line
    ]
    assert re.search(r"PartitionFilters: \[[^]]*ingestion_date[^]]*subquery", scan)


@pytest.mark.parametrize("start", [at(0), at(microseconds=-1), at(-90, days=-21000)])
def test_snapshot_window_starts_exactly_six_hours_before_latest_row(spark, start):
    def after_start(minutes):
        return start + timedelta(minutes=minutes)

    rows = [
        tick("stale", "XAG", 5.0, after_start(-0.001)),
        tick("opening", "XAU", 100.0, start),
        tick("newest", "XAU", 101.0, after_start(300)),
        tick("no metal", None, 7.0, after_start(5)),
        tick("no time", "XAU", 9.0, None),
        tick("no number", "XAU", math.nan, after_start(360)),
    ]
    database = load_prices(spark, rows * 2)
    expected = [
        ("XAU", 101.0, 1.0, after_start(300), "▲"),
        (None, 7.0, 0.0, after_start(5), "▬"),
    ]
    assert collect_rows(saved_query(spark, database, "market_snapshot")) == expected


@pytest.mark.parametrize("rows", [[], [tick("no time", "XAU", 1.0, None)]])
def test_snapshot_and_spikes_are_empty_without_timestamps(spark, rows):
    database = load_prices(spark, rows)
    assert all(
        saved_query(spark, database, name).isEmpty()
        for name in ("market_snapshot", "volatility_spikes")
    )
