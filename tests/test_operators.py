"""Compare operators with brute-force results, using thresholds low enough to exercise every partitioning path."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from karatline.operators.cells import fit_cell_centroids
from karatline.operators.frames import create_literal_df, repartition_if_small
from karatline.operators.graphs import connected_components
from karatline.operators.joins import lookup_join, salted_join
from karatline.operators.neighbours import find_nearest_neighbours
from karatline.operators.ranges import aggregate_ranges
from karatline.operators.ranking import exact_median
from karatline.operators.series import (
    ROWS_PER_SLICE_SETTING,
    Order,
    as_of_join,
    filter_by_previous,
    self_as_of_join,
    with_previous,
    with_range_ends,
    with_running_max,
)
from karatline.operators.spectral import (
    compute_top_singular_vector,
    get_used_column_indices,
)
from tests.support import (
    assert_same_rows,
    at,
    executed_plan,
    make_df,
    collect_rows,
    settings,
    tick,
)


@pytest.fixture
def small_slices(spark):
    with settings(spark, {ROWS_PER_SLICE_SETTING: 20}):
        yield


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing, which would put small data in one task and hide partitioning bugs."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_skewed_ticks():
    """Build ticks skewed towards gold, with a third of its rows at one timestamp and one heavily duplicated row."""
    rng = random.Random(4)
    rows = []
    for index, metal in enumerate(rng.choices(["XAU", "XAG", None], [8, 1, 1], k=300)):
        timestamp = at(rng.choice([17, rng.randrange(-3000, 3000), rng.randrange(60)]))
        rows.append(tick(f"{rng.getrandbits(32):08x}", metal, float(index), timestamp))
    return rows + [rows[0]] * 40 + [tick("alone", "XAG", 301.0, at(days=9))] * 2


def sorted_distinct_ticks(rows, metal):
    return sorted(
        {row for row in rows if row[1] == metal}, key=lambda row: (row[4], row[0])
    )


@pytest.mark.parametrize("descending", [False, True])
def test_previous_value_matches_lag(spark, small_slices, descending):
    rows, expected = make_skewed_ticks(), []
    for metal in ("XAU", "XAG", None):
        series = sorted_distinct_ticks(rows, metal)[:: -1 if descending else 1]
        expected += zip((row[0] for row in series), [None, *(row[2] for row in series)])

    order = Order.by_time(
        ["metal"], "ingestion_timestamp", F.col("event_id"), descending
    )
    args = make_df(spark, "raw_prices", rows), order, F.col("price_usd"), "previous"
    assert_same_rows(with_previous(*args).select("event_id", "previous"), expected)
    filtered_df = filter_by_previous(
        *args, keep=(F.col("previous") > 99) | (F.col("event_id") == "alone")
    )
    expected_filtered = [
        (event_id, prev)
        for event_id, prev in expected
        if (prev or 0) > 99 or event_id == "alone"
    ]
    assert_same_rows(filtered_df.select("event_id", "previous"), expected_filtered)


@pytest.mark.parametrize("tie", ["id", "concat('same long prefix ', id)"])
def test_series_with_skewed_sort_key_is_distributed_across_tasks(
    spark, many_tasks, tie
):
    df = spark.range(4000).select(
        F.lit("XAU").alias("metal"), F.expr(tie).alias("tie"), "id"
    )
    order = Order(["metal"], F.lit(5).cast("long"), F.col("tie"), slice_width=100)
    with settings(spark, {ROWS_PER_SLICE_SETTING: 200}):
        result_df = with_previous(df, order, F.col("tie"), "previous")
        actual = sorted(
            collect_rows(result_df.select("tie", "previous", F.spark_partition_id()))
        )

    tiebreakers, previous, partition_ids = zip(*actual)
    assert previous == (None, *tiebreakers[:-1]) and len(tiebreakers) == 4000
    assert np.bincount(partition_ids).max() < 4000 / 3


def test_skewed_series_is_planned_in_one_pass(spark, small_slices):
    rows = make_skewed_ticks()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    prices_df = make_df(spark, "raw_prices", rows)
    order = Order.by_time(["metal"], "ingestion_timestamp", F.col("event_id"))
    with_previous(
        prices_df.mapInArrow(count_rows, prices_df.schema),
        order,
        F.col("price_usd"),
        "previous",
    )
    assert rows_read.value == len(rows)


def test_self_as_of_join_scans_input_only_twice(spark, odd):
    prices_df = spark.read.parquet(f"{odd}/raw_prices.parquet").dropna()
    joined_df = self_as_of_join(
        prices_df, keys=["metal"], at=F.col("api_timestamp"), name="quote"
    )
    assert executed_plan(joined_df).count("FileScan") == 2


def test_range_ends_include_both_bounds(spark, small_slices):
    quotes = make_skewed_ticks()
    bounds = [(17, 17), (-4000, 4000), (18, 16), (4000, 5000), (-5000, 20)]
    series = sorted_distinct_ticks(quotes, "XAU")
    ranges = [(f"{n}", "XAU", at(a), at(b)) for n, (a, b) in enumerate(bounds)]
    ranges_df = create_literal_df(
        spark, "name string, metal string, start timestamp, end timestamp", ranges
    )
    result_df = with_range_ends(
        ranges_df,
        make_df(spark, "raw_prices", quotes),
        keys=["metal"],
        range_id=F.col("name"),
    )
    openings = [
        next((row[2] for row in series if row[4] >= start), None)
        for *_, start, _ in ranges
    ]
    closings = [
        next((row[2] for row in series[::-1] if row[4] <= end), None)
        for *_, end in ranges
    ]
    assert collect_rows(
        result_df.orderBy("name").select("opening.price", "closing.price")
    ) == list(zip(openings, closings))


def test_running_max_includes_all_preceding_slices(spark, small_slices):
    values = random.Random(5).choices(range(10_000), k=200)
    df = create_literal_df(
        spark,
        "place long, value long",
        [(index**3, value) for index, value in enumerate(values)],
    )
    result_df = with_running_max(
        df, Order([], F.col("place"), F.lit(0), 1 << 32), F.col("value"), "best"
    )
    assert_same_rows(
        result_df,
        [
            (n**3, value, max(values[:n], default=None))
            for n, value in enumerate(values)
        ],
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_quote_in_given_direction(
    spark, small_slices, forward
):
    quotes = make_skewed_ticks()
    minutes = [-4000, 16, 17, 17, 18, 4000, *range(-3000, 3000, 450)]
    probes = [
        (f"{metal}{n}", metal, at(m))
        for n, m in enumerate(minutes)
        for metal in ("XAU", "XAG", "XPT")
    ]

    def find_expected_price(metal, timestamp):
        series = sorted_distinct_ticks(quotes, metal)
        if forward:
            return next((row[2] for row in series if row[4] >= timestamp), None)
        return next((row[2] for row in reversed(series) if row[4] <= timestamp), None)

    result_df = as_of_join(
        create_literal_df(spark, "probe string, metal string, time timestamp", probes),
        make_df(spark, "raw_prices", quotes),
        keys=["metal"],
        at=F.col("time"),
        probe_id=F.col("probe"),
        name="quote",
        forward=forward,
    )
    assert_same_rows(
        result_df.select("probe", "quote.price"),
        [(name, find_expected_price(*rest)) for name, *rest in probes],
    )


def test_aggregate_ranges_matches_range_join_on_skewed_points(spark, small_slices):
    rng = random.Random(5)

    def sample_int():
        return rng.choice([17, rng.randrange(-40, 40), rng.randrange(-3000, 3000)])

    points = [(sample_int(), sample_int()) for _ in range(300)]
    ranges = [
        (range_id, sample_int(), sample_int(), sample_int()) for range_id in range(200)
    ]
    expected = []
    for range_id, start, end, threshold in ranges:
        if in_range := [
            value for position, value in points if start <= position <= end
        ]:
            expected.append(
                (
                    range_id,
                    len(in_range),
                    sum(value > threshold for value in in_range),
                    max(in_range),
                )
            )
    result_df = aggregate_ranges(
        create_literal_df(spark, "place bigint, value bigint", points),
        create_literal_df(
            spark, "name int, first bigint, last bigint, limit bigint", ranges
        ),
        "name",
    )
    assert_same_rows(result_df, expected)


def test_exact_median_handles_even_counts_duplicates_and_large_groups(
    spark, small_slices
):
    rng = random.Random(6)
    groups = {
        "one": [3.0],
        "even": [1.0, 2.0, 4.0, 8.0],
        "repeats": [5.0] * 30 + [1e-9, 1e9],
        "large": [round(rng.uniform(99, 101), 2) for _ in range(400)],
    }
    df = create_literal_df(
        spark,
        "name string, value double",
        [(name, v) for name in groups for v in groups[name]],
    )
    expected = [
        (name, len(values), statistics.median(values))
        for name, values in groups.items()
    ]
    assert_same_rows(exact_median(df, ["name"], "value"), expected)


@pytest.mark.parametrize("links_per_tile", [5, 1000])
def test_connected_components_handles_paths_stars_and_cycles(spark, links_per_tile):
    path = random.Random(7).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 130)),
        (200, 201),
        (201, 202),
        (202, 200),
    ]
    expected = [
        (node, node // 100 * 100)
        for node in {endpoint for edge in edges for endpoint in edge}
    ]
    edges_df = create_literal_df(spark, "left long, right long", edges)
    assert_same_rows(connected_components(edges_df, links_per_tile), expected)


def test_lookup_join_matches_null_keys(spark):
    df = create_literal_df(spark, "key string", [("a",), (None,), ("b",)])
    lookup_df = create_literal_df(
        spark, "key string, value long", [("a", 1), (None, 2)]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"]), [("a", 1), (None, 2), ("b", None)]
    )
    assert_same_rows(lookup_join(df, lookup_df, ["key"], "anti"), [("b",)])


def test_lookup_join_uses_skew_join_when_broadcast_is_disabled(spark):
    df = spark.range(0, 60_000, 1, 8).select(
        (F.col("id") % 2 * F.col("id")).alias("key"), "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(
            df, df.groupBy("key").agg(F.max("id").alias("top")), ["key"]
        )
        assert "skew=true" in executed_plan(
            joined_df.groupBy("key").agg(F.sum(F.col("top") - F.col("id")))
        )


def test_salted_join_matches_unsalted_join(spark):
    df = spark.range(200).select(F.least(F.col("id") % 9, F.lit(3)).alias("key"), "id")
    lookup_df = create_literal_df(
        spark, "key long, value string", [(0, "a"), (3, "busy"), (7, "unused")]
    )
    assert_same_rows(
        salted_join(df, lookup_df, "key", rows_per_copy=10), df.join(lookup_df, "key")
    )


def test_repartition_if_small_shuffles_only_with_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, 2 * cores)
    assert repartition_if_small(partitioned_df) is partitioned_df
    assert (
        repartition_if_small(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == cores
    )


def test_top_singular_vector_converges_with_small_spectral_gap_and_sparse_indices(
    spark,
):
    rng = np.random.default_rng(8)
    left, right = (
        np.linalg.qr(rng.standard_normal((size, 30)))[0] for size in (50, 30)
    )
    dense = left @ np.diag([10, 9.8, *np.linspace(9, 1, 28)]) @ right.T
    indices = [index * 10**12 for index in range(-15, 15)]
    matrix_df = create_literal_df(
        spark,
        "places array<long>, values array<double>",
        [(indices, row) for row in dense.tolist()],
    )

    eigenvalue, vector = compute_top_singular_vector(
        matrix_df, get_used_column_indices(matrix_df)
    )
    assert eigenvalue == pytest.approx(100)
    assert np.linalg.norm(vector * np.sign(vector @ right[:, 0]) - right[:, 0]) < 1e-4


def test_centroids_include_all_rows_across_multiple_tile_levels(spark, many_tasks):
    points = np.random.default_rng(3).standard_normal((500, 2)).round(1)
    df = create_literal_df(
        spark, "cell long, embedding array<double>", zip([0, 1] * 250, points.tolist())
    )
    centroids = dict(
        fit_cell_centroids(df, 1, rows_per_tile=8).select("cell", "embedding").collect()
    )
    assert centroids == {
        cell: pytest.approx(points[cell::2].mean(axis=0).tolist()) for cell in (0, 1)
    }


def make_vector_df(spark, points):
    return create_literal_df(
        spark,
        "id string, embedding array<float>",
        [(f"{n:05}", p) for n, p in enumerate(points)],
    )


@pytest.mark.parametrize("rows_per_leaf", [100, 8])
def test_nearest_neighbours_meet_recall_threshold(spark, many_tasks, rows_per_leaf):
    rng = np.random.default_rng(9)
    centroids = rng.standard_normal((12, 8))
    points = (
        centroids[rng.integers(12, size=2100)] + 0.3 * rng.standard_normal((2100, 8))
    ).astype(np.float32)
    # A third of the targets are duplicates of one vector, which is also among the probes.
    probes = points[:100]
    targets = np.vstack([points[100:], np.tile(points[0], (1000, 1))])
    exact_distances = np.linalg.norm(probes[:, None].astype(float) - targets, axis=2)

    input_dfs = (
        make_vector_df(spark, vectors.tolist()) for vectors in (probes, targets)
    )
    actual = collect_rows(
        find_nearest_neighbours(*input_dfs, count=5, rows_per_leaf=rows_per_leaf)
    )
    assert sorted((int(probe), rank) for probe, rank, *_ in actual) == [
        (p, r) for p in range(100) for r in range(1, 6)
    ]
    assert len({(probe, target) for probe, _, target, _ in actual}) == 500
    assert all(
        distance == pytest.approx(exact_distances[int(probe), int(target)])
        for probe, _, target, distance in actual
    )
    kth_distances = np.sort(exact_distances, axis=1)[:, 4]
    assert (
        np.mean(
            [
                distance <= kth_distances[int(probe)] + 1e-9
                for probe, *_, distance in actual
            ]
        )
        >= 0.85
    )


def test_nearest_neighbours_include_all_targets_when_fewer_than_requested(spark):
    targets_df = make_vector_df(spark, [[float(n), 0.0] for n in range(9)])
    result_df = find_nearest_neighbours(
        make_vector_df(spark, [[0.0, 0.0]]), targets_df, count=15
    )
    assert_same_rows(
        result_df, [("00000", n + 1, f"{n:05}", float(n)) for n in range(9)]
    )
