"""Test batch job writes to stored tables, including reruns and crash recovery. Model replies are synthetic."""

import io
import json
import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from karatline.jobs import analysis, backlog, language_models, price_upkeep
from karatline.jobs.analysis import MarketAnalysis, generate_replies
from karatline.jobs.answer_upkeep import repair_analysis
from karatline.jobs.export import export_reports, restore_analysis
from karatline.jobs.price_path import polls_to_snapshot
from karatline.jobs.price_upkeep import (
    backfill_from_polls,
    compact_prices,
    deduplicate,
    merge_messages,
    initialize_keyed_table,
)
from karatline.jobs.session_report import write_session_report
from karatline.jobs.setup import recreate_tables
from karatline.jobs.spike_table import SpikeTable
from karatline.operators.frames import create_literal_df
from karatline.plans.answers.reports import answer_audit
from karatline.rules import DEFAULT_QUESTIONS
from karatline.session import materialize
from karatline.sources import tables
from karatline.sources.dataset import Dataset, read_table
from karatline.sources.messages import to_price_rows, decode_messages
from karatline.sources.tables import (
    DatePartitionedTable,
    analysis_table,
    price_table,
    quarantine_table,
    reply_table,
)
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    data_files,
    executed_plan,
    make_df,
    write_landing_files,
    message,
    response,
    collect_rows,
    settings,
    tick,
)

MINUTES_PER_DAY = 1440
QUESTIONS = {1: "First?", 2: "Second?"}


class Stop(Exception):
    """Raised to simulate the job being killed."""


def stop(*_):
    raise Stop


def changed_dates(table, files_before):
    return sorted(
        day
        for day, file_names in data_files(table.path).items()
        if file_names != files_before.get(day)
    )


@pytest.fixture
def intermediates(monkeypatch):
    """Capture the executed plan and DataFrame of each intermediate result that `price_upkeep` materializes."""
    captured = []

    def spy_materialize(df):
        captured.append((executed_plan(df), materialize(df)))
        return captured[-1][1]

    monkeypatch.setattr(price_upkeep, "materialize", spy_materialize)
    return captured


def test_setup_recreates_tables_with_comments_and_properties(spark, odd, tmp_path):
    target = Dataset(spark, str(tmp_path / "tables"))
    recreate_tables(target, "setup_test", Dataset(spark, odd))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        recreate_tables(
            target, "setup_test", Dataset(spark, str(tmp_path / "mistyped"))
        )
    assert (
        spark.table("setup_test.raw_prices").count()
        == read_table(spark, odd, "raw_prices").count()
    )
    recreate_tables(target, "setup_test")

    for name, layer, date_column in (
        ("raw_prices", "raw", "ingestion_date"),
        ("enriched_analysis", "enriched", "run_date"),
    ):
        table = f"setup_test.{name}"
        columns = spark.catalog.listColumns(table)
        assert (
            spark.table(table).isEmpty() and spark.catalog.getTable(table).description
        )
        assert all(column.description for column in columns)
        assert [column.name for column in columns if column.isPartition] == [
            date_column
        ]
        assert (
            dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())["layer"] == layer
        )


def test_export_overwrites_previous_output_and_can_be_restored(spark, odd, tmp_path):
    data = Dataset(spark, odd)
    restored_table = analysis_table(str(tmp_path / "restored"))
    for _ in range(2):
        export_reports(data["raw_prices"], data["enriched_analysis"], str(tmp_path))

    for name in ("momentum_tracker", "ratio_history"):
        lines = [
            line
            for file in sorted((tmp_path / name).glob("part-*"))
            for line in file.read_bytes().splitlines()
        ]
        run_times = [json.loads(line)["run_at"] for line in lines]
        assert run_times and run_times == sorted(run_times, reverse=True)
    restore_analysis(spark, str(tmp_path / "all_answers"), restored_table, arrays=False)
    assert_same_rows(
        restored_table.read(spark).select(data["enriched_analysis"].columns),
        data["enriched_analysis"],
    )


def test_deduplicate_keeps_record_ids_across_replays_and_is_idempotent(spark):
    rows = [
        tick("a", "XAU", 1.0, at(0), "run"),
        tick("b", "XAU", 1.0, at(0)),
        tick("c", None, 1.0, None),
    ]
    initial_df = deduplicate(make_df(spark, "raw_prices", rows))
    replayed_df = deduplicate(
        make_df(
            spark,
            "raw_prices",
            [*rows, rows[1], tick("retry", "XAU", 2.0, at(2), "run")],
        )
    )

    assert_same_rows(
        replayed_df.select("event_id", "copies"), [("retry", 2), ("b", 2), ("c", 1)]
    )
    assert_same_rows(replayed_df.select("record_id"), initial_df.select("record_id"))
    assert_same_rows(
        deduplicate(replayed_df).drop("copies"), replayed_df.drop("copies")
    )


def test_interrupted_merge_recovers_and_moves_keys_between_partitions(
    spark, tmp_path, monkeypatch
):
    table = price_table(str(tmp_path / "prices"))
    quarantine = quarantine_table(str(tmp_path / "quarantine"))
    existing_rows = [
        tick("old", "XAU", 1.0, at(-3 * MINUTES_PER_DAY), "untouched"),
        tick("a", "XAU", 2.0, at(-1), "retried"),
        tick("b", "XAU", 3.0, at(5), "resent"),
        tick("keyless", "XAU", 4.0, at(5)),
    ]
    messages = [
        message(1, "XAU", 20, at(1), "retried"),
        message(2, "XAU", 30, at(5), "resent"),
        message(3, "XAG", 40, at(5), "resent"),
        message(4, None, 50, at(5)),
    ]
    messages_df = make_df(spark, "price_messages", messages)
    initialize_keyed_table(
        make_df(spark, "raw_prices", existing_rows), table, str(tmp_path / "aside")
    )
    files_before = data_files(table.path)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(DatePartitionedTable, "_swap_in", stop)
        merge_messages(messages_df, table, quarantine)

    assert merge_messages(messages_df, table, quarantine).isEmpty()
    expected = [
        ("untouched", "XAU", 1.0),
        ("retried", "XAU", 20.0),
        ("resent", "XAU", 3.0),
        ("resent", "XAG", 40.0),
    ]
    assert_same_rows(
        table.read(spark).select("airflow_run_id", "metal", "price_usd"), expected
    )
    assert changed_dates(table, files_before) == ["2025-02-28", "2025-03-01"]
    assert collect_rows(quarantine.read(spark).select("message_id", "reason")) == [
        (4, "no_key")
    ]
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "aside")).select("event_id", "reason")
    ) == [("keyless", "no_key")]


def test_merge_replaces_existing_duplicates_with_one_row(spark, tmp_path):
    table = price_table(str(tmp_path / "prices"))
    table.create(
        make_df(
            spark,
            "raw_prices",
            [
                tick(event_id, "XAU", 1.0, at(0), "run")
                for event_id in ("first", "replay")
            ],
        )
    )
    retry_df = make_df(spark, "price_messages", [message(1, "XAU", 2, at(2), "run")])
    merge_messages(retry_df, table, quarantine_table(str(tmp_path / "quarantine")))
    assert collect_rows(table.read(spark).select("price_usd")) == [(2.0,)]


def test_merge_shuffles_messages_once_and_materializes_only_upserts(
    spark, tmp_path, intermediates
):
    table = price_table(str(tmp_path / "prices"))
    table.create(make_df(spark, "raw_prices", [tick("a", "XAU", 1.0, at(0), "run")]))
    messages_df = make_df(
        spark,
        "price_messages",
        [message(1, "XAU", 1, at(0)), message(2, "XAG", 2, at(0))],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        merge_messages(
            messages_df, table, quarantine_table(str(tmp_path / "quarantine"))
        )

    price_intermediates = [
        (plan, df) for plan, df in intermediates if "price_usd" in df.columns
    ]
    assert [collect_rows(df.select("message_id")) for _, df in price_intermediates] == [
        [(2,)]
    ]
    # One shuffle for the messages and one for the stored keys.
    assert (
        price_intermediates[0][0].count("Exchange hashpartitioning(airflow_run_id") == 2
    )


def test_merge_handles_ties_duplicates_nulls_and_empty_backlog(spark, tmp_path):
    table = price_table(str(tmp_path / "prices"))
    quarantine = quarantine_table(str(tmp_path / "quarantine"))
    existing_rows = [
        tick("a", "XAU", 1.0, at(0), "run"),
        tick("b", "XAG", 2.0, None, "run"),
        tick("c", None, 3.0, at(0)),
    ]
    table.create(make_df(spark, "raw_prices", existing_rows * 2))
    # All messages are synthetic, including the malformed payloads.
    upserts = [
        message(2, "XAU", 20, at(1)),
        message(3, "XAG", 30, at(1)),
        message(4, "", 40, at(1), ""),
    ]
    rejected = [
        message(1, "XAU", 10, at(1)),
        message(5, None, 50, at(1)),
        (6, 0, at(1), None),
        (7, 0, at(1), ""),
    ]

    assert merge_messages(
        make_df(spark, "price_messages", []), table, quarantine
    ).isEmpty()
    actions_df = merge_messages(
        make_df(spark, "price_messages", upserts * 2 + rejected), table, quarantine
    )
    assert_same_rows(
        actions_df,
        [("run", "XAU", "updated"), ("run", "XAG", "inserted"), ("", "", "inserted")],
    )
    upserts_df = to_price_rows(
        decode_messages(make_df(spark, "price_messages", upserts)),
        F.current_timestamp(),
    )
    expected = (
        collect_rows(upserts_df.select("event_id", "price_usd"))
        + [("b", 2.0), ("c", 3.0)] * 2
    )
    assert_same_rows(table.read(spark).select("event_id", "price_usd"), expected)
    assert_same_rows(quarantine.read(spark).select("message_id"), [(5,), (6,), (7,)])


def test_backfill_is_append_only_and_idempotent(spark, tmp_path):
    table = price_table(str(tmp_path / "prices"))
    table.create(make_df(spark, "raw_prices", [tick("a", "XAU", 1.0, at(0), "run")]))
    files_before = data_files(table.path)["2025-03-01"]
    polls_df = make_df(
        spark,
        "poll_responses",
        [response(1, at(0), None, XAU=9, XAG=2), response(2, at(2), None, XAG=3)],
    )

    assert collect_rows(
        backfill_from_polls(polls_df, table).select("metal", "price_usd")
    ) == [("XAG", 3.0)]
    assert backfill_from_polls(polls_df, table).isEmpty()
    assert (
        table.read(spark).count() == 2
        and files_before < data_files(table.path)["2025-03-01"]
    )


def test_compaction_skips_already_compact_partitions(spark, tmp_path):
    table = price_table(str(tmp_path / "prices"))
    untouched_row = tick("tidy", "XAU", 1.0, at(-5))
    rows = [
        tick("a", "XAU", 1.0, at(0)),
        tick("b", "XAG", 2.0, at(5)),
        tick("c", None, 3.0, None),
    ]
    for batch in ([untouched_row, *rows], rows[:1], rows[2:]):
        table.append(make_df(spark, "raw_prices", batch))
    files_before = data_files(table.path)

    expected = [
        (date(2025, 2, 28), 1, 1, 1, 1, 1),
        (date(2025, 3, 1), 3, 2, 2, 2, 1),
        (None, 2, 1, 0, 2, 1),
    ]
    assert_same_rows(compact_prices(spark, table), expected)
    assert_same_rows(
        table.read(spark).drop("message_id", "ingestion_date"), [untouched_row, *rows]
    )
    assert "2025-02-28" not in changed_dates(table, files_before)
    compacted_files = data_files(table.path)
    compact_prices(spark, table)
    assert data_files(table.path) == compacted_files


def test_compaction_collects_stats_in_one_scan_before_and_one_after(
    spark, tmp_path, intermediates
):
    table = price_table(str(tmp_path / "prices"))
    table.create(make_df(spark, "raw_prices", [tick("a", "XAU", 1.0, at(0))] * 2))
    plan_after = executed_plan(compact_prices(spark, table))
    [(plan_before, _)] = intermediates
    assert (plan_before.count(table.path), plan_after.count(table.path)) == (1, 1)


def test_compaction_counts_split_files_once_and_ignores_empty_files(spark, tmp_path):
    table = price_table(str(tmp_path / "prices"))
    partition_date = date(2025, 3, 1)
    initial_rows = [
        tick("a", None, 1.0, at(0)),
        tick("b", None, 2.0, None),
        tick("not asked for", "XAU", 3.0, at(-5)),
    ]
    table.create(make_df(spark, "raw_prices", initial_rows * 2))
    rows = [tick(str(n % 900), "XAU" if n % 2 else "", 1.0, at(0)) for n in range(1000)]
    for name, file_rows in (("split", rows), ("empty", [])):
        path = f"{table.path}/ingestion_date={partition_date}/{name}.parquet"
        pq.write_table(arrow_table("raw_prices", file_rows), path, row_group_size=100)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        report_df = compact_prices(spark, table, [partition_date, None])
        assert_same_rows(
            report_df, [(partition_date, 1002, 901, 2, 2, 1), (None, 2, 1, 0, 1, 1)]
        )
    assert compact_prices(spark, table, []).isEmpty()


def test_compaction_of_empty_table_returns_empty_report(spark, tmp_path):
    table = price_table(str(tmp_path / "prices"))
    table.create(make_df(spark, "raw_prices", []))
    assert collect_rows(compact_prices(spark, table)) == []


@pytest.mark.parametrize(("files_before", "files_after"), [(2, 2), (8, 4)])
def test_large_partition_never_gains_files_and_stays_compacted(
    spark, tmp_path, monkeypatch, files_before, files_after
):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 1000)
    table = price_table(str(tmp_path / "prices"))
    rows = [
        tick(str(n), "XAU" if n % 4 else f"X{n % 37}", 1.0, at(n / 10))
        for n in range(4000)
    ]
    repartitioned_df = table.conform(
        make_df(spark, "raw_prices", [*rows, rows[0]])
    ).repartition(files_before)
    repartitioned_df.write.parquet(table.path, partitionBy=table.date_column)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        assert collect_rows(compact_prices(spark, table)) == [
            (date(2025, 3, 1), 4001, 4000, 38, files_before, files_after)
        ]
        compacted_files = data_files(table.path)
        compact_prices(spark, table)
    assert data_files(table.path) == compacted_files
    assert (
        table.read(spark)
        .filter("metal = 'XAU'")
        .select("_metadata.file_name")
        .distinct()
        .count()
        > 1
    )


def test_merge_and_backfill_filter_table_before_any_shuffle(spark, tmp_path):
    table = price_table(str(tmp_path / "prices"))
    table.create(
        make_df(
            spark,
            "raw_prices",
            [tick(str(n), "XAU", 1.0, at(n), f"run{n}") for n in range(50)],
        )
    )
    candidates_df = price_upkeep.filter_to_incoming_polls(
        table, make_df(spark, "raw_prices", [tick("x", "XAG", 2, None, "run7")])
    )
    assert (
        candidates_df.count() == 1
        and "Exchange hashpartitioning" not in executed_plan(candidates_df)
    )


def test_backlog_drain_resumes_mid_batch_and_consumes_lagging_partition(
    spark, tmp_path, monkeypatch
):
    table = price_table(str(tmp_path / "prices"))
    quarantine = quarantine_table(str(tmp_path / "quarantine"))
    published = [message(n, "XAU", None if n in (2, 5) else n, at(n)) for n in range(6)]
    store_messages = backlog.store_messages

    def drain(messages):
        return backlog.drain_backlog(
            make_df(spark, "price_messages", messages),
            table,
            quarantine,
            f"{tmp_path}/log",
            2,
        )

    def fail_after_second_batch(*args, is_repeat):
        store_messages(*args, is_repeat)
        if not is_repeat:
            raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(backlog, "store_messages", fail_after_second_batch)
        drain(published)
    expected_log = [
        (1, 0, 1, 0, 0, 1),
        (1, 1, 1, 0, 1, 1),
        (2, 2, 0, 1, 2, 1),
        (2, 0, 1, 0, 3, 0),
        (2, 1, 1, 0, 4, 0),
    ]
    assert_same_rows(drain(published), [*expected_log, (3, 2, 0, 1, 5, 0)])
    assert collect_rows(
        drain([*published, message(6, "XAU", 6, at(3.5))]).filter("batch_no > 3")
    ) == [(4, 0, 1, 0, 6, 0)]
    assert_same_rows(
        table.read(spark).select("message_id"), [(0,), (1,), (3,), (4,), (6,)]
    )


def test_compaction_of_missing_table_returns_empty_report(spark, tmp_path):
    assert (
        collect_rows(compact_prices(spark, price_table(str(tmp_path / "prices")))) == []
    )


def test_repair_replaces_entire_runs_across_date_partitions(spark, tmp_path):
    table = analysis_table(str(tmp_path / "analysis"))
    untouched_rows = [("kept", at(-3 * MINUTES_PER_DAY), "First?", "as it was")] * 2
    table.create(
        make_df(
            spark,
            "enriched_analysis",
            [*untouched_rows, ("a", at(-1), "Old?", "x"), ("a", at(1), "First?", "y")],
        )
    )
    files_before = data_files(table.path)
    replies_df = make_df(
        spark,
        "model_replies",
        [("a", at(2), "1. At $1.50. Up\n2. No"), ("b", at(3), None)],
    )

    assert_same_rows(
        repair_analysis(replies_df, QUESTIONS, table),
        [("a", "replaced"), ("b", "inserted")],
    )
    assert_same_rows(
        repair_analysis(replies_df, QUESTIONS, table),
        [("a", "replaced"), ("b", "replaced")],
    )
    expected = [("kept", "as it was")] * 2 + [
        ("a", "At $1.50. Up"),
        ("a", "No"),
        ("b", "N/A"),
        ("b", "N/A"),
    ]
    assert_same_rows(table.read(spark).select("run_id", "answer"), expected)
    assert changed_dates(table, files_before) == ["2025-02-28", "2025-03-01"]


def test_session_report_runs_pass_audit_and_are_replaced_on_rerun(spark, tmp_path):
    table = analysis_table(str(tmp_path / "analysis"))
    initial_rows = [
        tick(f"{metal}{minute}", metal, 100.0, at(minute))
        for metal in ("XAU", "XAG")
        for minute in (0, 340)
    ]
    for rows in (initial_rows, [*initial_rows, tick("late", "XAU", 102.0, at(350))]):
        write_session_report(
            make_df(spark, "raw_prices", rows), DEFAULT_QUESTIONS, table
        )

    stored_df = table.read(spark)
    audit_df = answer_audit(stored_df).select(
        "run_at", "row_count", "blank_answers", "off_topic_answers"
    )
    # The first run has no prices in the first half of its session, so momentum cannot be computed.
    assert_same_rows(audit_df, [(at(30), 5, 1, 0), (at(360), 5, 0, 0)])
    last_run_df = stored_df.filter(F.col("run_at") == F.lit(at(360))).orderBy(
        "question_no"
    )
    assert [
        row[0] for row in collect_rows(last_run_df.select("figure"))
    ] == pytest.approx([1, 2, 1, 1.02, 1])
    assert collect_rows(
        last_run_df.select("data_window_start", "data_window_end").distinct()
    ) == [(at(0), at(350))]


def loaded(row, load_no):
    return (*row[:5], at(days=30 + load_no), None)


def test_late_price_corrects_later_spike_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table = SpikeTable(str(tmp_path))
    points = [
        ("a", 100, -3 * MINUTES_PER_DAY),
        ("b", 110, -3 * MINUTES_PER_DAY + 5),
        ("c", 120, 2 * MINUTES_PER_DAY),
        ("d", 130, 4 * MINUTES_PER_DAY),
    ]
    initial_rows = [
        loaded(tick(event_id, "XAU", float(price), at(minute)), 0)
        for event_id, price, minute in points
    ]
    prices_df = make_df(
        spark,
        "raw_prices",
        [*initial_rows, loaded(tick("late", "XAU", 120.0, at(0)), 1)],
    )
    table.build(make_df(spark, "raw_prices", initial_rows))
    files_before = data_files(table.spikes.path)

    changes_df = table.update(prices_df, at(days=31)).select("event_id", "action")
    assert_same_rows(changes_df, [("late", "inserted"), ("c", "deleted")])
    assert changed_dates(table.spikes, files_before) == ["2025-03-01", "2025-03-03"]
    assert table.update(prices_df, at(days=31)).isEmpty()


def test_incremental_spike_table_matches_full_recompute_after_each_load(
    spark, tmp_path
):
    rng = random.Random(11)
    table = SpikeTable(str(tmp_path))
    rows = []
    for load_no, days in enumerate([(0, 2, 5), (1, 2), (-1, 3, 6)]):
        for i in range(25):
            timestamp = at(days=rng.choice(days), hours=rng.randrange(0, 24, 6))
            rows.append(
                loaded(
                    tick(
                        f"{i}.{load_no}",
                        rng.choice("ABC"),
                        rng.choice([99.0, 100.0]),
                        timestamp,
                    ),
                    load_no,
                )
            )
        prices_df = make_df(spark, "raw_prices", rows)
        if load_no:
            table.update(prices_df, at(days=30 + load_no))
        else:
            table.build(prices_df)

        series = sorted(rows, key=lambda row: (row[1], row[4], row[0]))
        changes = [
            (curr[0], (curr[2] - prev[2]) / prev[2] * 100)
            for prev, curr in zip(series, series[1:])
            if prev[1] == curr[1]
        ]
        assert_same_rows(
            table.spikes.read(spark).select("event_id", "pct_change"),
            [change for change in changes if change[1]],
        )


def test_price_pipeline_resumes_after_failure_and_ingests_new_responses(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "path")
    write_landing_files(
        landing_dir, "poll_responses", [[response(1, at(0), None, XAU=100, XAG=None)]]
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        patch.setattr(DatePartitionedTable, "append", stop)
        polls_to_snapshot(spark, str(landing_dir), output_dir)
    write_landing_files(
        landing_dir, "poll_responses", [[response(2, at(5), None, XAU=99)]]
    )

    assert collect_rows(polls_to_snapshot(spark, str(landing_dir), output_dir)) == [
        ("XAU", 99.0, at(5), -1.0, "▼", 2)
    ]
    quarantined_df = quarantine_table(f"{output_dir}/quarantine").read(spark)
    assert collect_rows(quarantined_df.select("metal", "reason")) == [
        ("XAG", "missing_price")
    ]


@pytest.fixture
def market(spark):
    rows = [
        tick("stale", "XAU", 1.0, at(-400)),
        tick("a", "XAU", 100.0, at(0)),
        tick("b", "XAU", 101.0, at(5)),
    ]
    vectors = [
        ("stale", None, None, [0.0, 0.0]),
        ("a", None, None, [0.0, 2.0]),
        ("b", None, None, [1.0, 0.0]),
    ]
    return make_df(spark, "raw_prices", rows * 2), make_df(
        spark, "context_vectors", vectors
    )


@pytest.fixture
def calls():
    return []


@pytest.fixture
def analysis_job(tmp_path, calls):
    def fake_model(prompts_df):
        calls.append(prompts_df)
        return prompts_df.withColumn("reply", F.lit("1. Gold rose."))

    output_tables = reply_table(str(tmp_path / "replies")), analysis_table(
        str(tmp_path / "analysis")
    )
    return MarketAnalysis(
        QUESTIONS,
        {"all": [0.0, 0.0]},
        fake_model,
        *output_tables,
        instruction="Be brief.",
    )


def test_analysis_without_fresh_prices_writes_nothing(
    analysis_job, market, calls, tmp_path
):
    assert analysis_job.run(*market, as_of=at(36)) is None
    assert not calls and not list(tmp_path.iterdir())


def test_analysis_scores_only_vectors_in_its_session(analysis_job, market, monkeypatch):
    scored_ids = []
    with_distances = analysis.with_distances

    def spy_with_distances(vectors_df, *args):
        scored_ids.extend(row.event_id for row in vectors_df.collect())
        return with_distances(vectors_df, *args)

    monkeypatch.setattr(analysis, "with_distances", spy_with_distances)
    assert analysis_job.prompt(
        *market, at(30)
    ).first().retrieved_ids == "b,a" and sorted(scored_ids) == ["a", "b"]


def test_retried_analysis_writes_one_run_and_calls_model_once(
    spark, analysis_job, market, calls, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(DatePartitionedTable, "append_missing", stop)
        analysis_job.run(*market, as_of=at(30))
    [run_id] = {analysis_job.run(*market, as_of=at(30)) for _ in range(2)}

    answers_df = analysis_job.analysis.read(spark).select(
        "run_id", "answer", "data_window_start", "data_window_end"
    )
    assert_same_rows(
        answers_df,
        [(run_id, "Gold rose.", at(0), at(5)), (run_id, "N/A", at(0), at(5))],
    )
    assert len(calls) == 1
    assert analysis_job.replies.read(spark).first().prompt == (
        "Be brief. Context: Time: 2025-03-01 00:05:00.000000+00:00 | Metal: XAU | Price: $101.00 | Change: 1.000%\n\n"
        "Time: 2025-03-01 00:00:00.000000+00:00 | Metal: XAU | Price: $100.00 | Change: 0.000%"
        " Questions: 1. First?\n2. Second? Answer:"
    )


def test_generate_replies_skips_already_answered_prompts(spark, tmp_path):
    table = reply_table(str(tmp_path / "replies"))
    schema = "session_end timestamp, prompt string"
    prompts = [(at(-30), "One"), (at(0), "Two"), (at(30), "Three")]
    uppercase_model = language_models.completion_model(lambda: str.upper)
    lowercase_model = language_models.completion_model(lambda: str.lower)
    generate_replies(
        create_literal_df(spark, schema, prompts[:2]), uppercase_model, table
    )
    generate_replies(create_literal_df(spark, schema, prompts), lowercase_model, table)

    stored_df = table.read(spark).select("run_at", "reply")
    assert_same_rows(stored_df, [(at(-30), "ONE"), (at(0), "TWO"), (at(30), "three")])


def test_http_model_clients_send_openai_compatible_payloads(monkeypatch):
    payloads = []

    def fake_urlopen(request, timeout):
        payloads.append(json.loads(request.data))
        vectors = [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": [1.0]}]
        return io.StringIO(
            json.dumps(
                {"choices": [{"message": {"content": "1. Calm."}}], "data": vectors}
            )
        )

    monkeypatch.setattr(language_models, "urlopen", fake_urlopen)
    assert (
        language_models.http_completion("http://models.invalid", "small")(
            "How is gold?"
        )
        == "1. Calm."
    )
    assert language_models.http_embedding("http://models.invalid", "tiny")(
        ["a", "b"]
    ) == [[1.0], [2.0]]
    assert payloads == [
        {
            "model": "small",
            "temperature": 0.1,
            "messages": [{"role": "user", "content": "How is gold?"}],
        },
        {"model": "tiny", "input": ["a", "b"]},
    ]
