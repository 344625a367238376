"""Test that streaming output is unaffected by batch sizes, restarts and failed writes."""

import signal
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import batched, chain

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from karatline.rules import DEFAULT_QUESTIONS
from karatline.sources import files
from karatline.sources.messages import decode_messages
from karatline.sources.tables import (
    DatePartitionedTable,
    analysis_table,
    price_table,
    quarantine_table,
)
from karatline.sources.topics import FolderTopic
from karatline.streaming import alerts, publish, runner, snapshot, sql, windows
from karatline.streaming.answers import start_appending_answers
from karatline.streaming.load import start_loading
from karatline.streaming.publish import start_publishing
from karatline.streaming.runner import Pace, run_to_completion, await_queries
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    data_files,
    executed_plan,
    write_landing_files,
    message,
    response,
    collect_rows,
    settings,
    write_dataset,
)

ONE_FILE_AT_A_TIME = Pace(batch_size=1)

MONITORS = {
    "dedup": (windows.DISTINCT_RECORDS, sql.DISTINCT_RECORDS),
    "bars": (windows.LIVE_BARS, sql.LIVE_BARS),
    "sessions": (windows.LIVE_SESSIONS, sql.LIVE_SESSIONS),
    "ratio": (windows.LIVE_RATIOS, sql.LIVE_RATIOS),
    "spikes": (alerts.SPIKE_ALERTS, sql.SPIKE_ALERTS),
    "silence": (alerts.SILENCE_ALERTS, sql.SILENCE_ALERTS),
    "breadth": (windows.SPIKE_BREADTH, sql.SPIKE_BREADTH),
    "snapshot": (snapshot.LIVE_SNAPSHOT, sql.LIVE_SNAPSHOT),
}


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, since these tests run many small micro-batches."""
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def ingest_batches(spark, monitor, base_dir, *batches):
    """Append batches to the topic, then start a new run of the monitor to process them one at a time."""
    write_landing_files(base_dir / "topic", "price_messages", batches)
    await_queries(
        monitor.start(
            spark,
            FolderTopic(str(base_dir / "topic")),
            str(base_dir),
            ONE_FILE_AT_A_TIME,
        )
    )


def lose_the_connection(*_):
    raise RuntimeError("lost the connection")


def in_arrival_order(messages):
    return list(batched(messages, len(messages) // 4 + 1))


def one_partition_after_another(messages):
    return [
        [row for row in messages if row[1] == partition]
        for partition in {row[1] for row in messages}
    ]


def lagging_partition(_):
    """Return two batches that run half an hour ahead, then an on-time message from a lagging partition."""
    return [
        [message(1, "XAU", 110, at(30))],
        [message(2, "XAU", 110, at(35))],
        [message(3, "XAU", 100, at(0))],
    ]


@pytest.fixture(
    scope="module",
    params=[in_arrival_order, one_partition_after_another, lagging_partition],
)
def restarted_monitors(request, spark, odd, tmp_path_factory):
    """Run each monitor with a mid-stream restart; return the full message dataset and each monitor's result future."""
    batches = request.param(
        collect_rows(pq.read_table(f"{odd}/price_messages.parquet"))
    )
    full_dataset = write_dataset(
        tmp_path_factory.mktemp("topic"), {"price_messages": chain(*batches)}
    )

    def run_with_restart(monitor, base_dir):
        ingest_batches(spark, monitor, base_dir, *batches[:2])
        ingest_batches(spark, monitor, base_dir, *batches[2:])
        return monitor.read(spark, str(base_dir))

    with ThreadPoolExecutor(4) as pool:
        return full_dataset, {
            name: pool.submit(
                run_with_restart, MONITORS[name][0], tmp_path_factory.mktemp(name)
            )
            for name in MONITORS
        }


@pytest.mark.parametrize("name", MONITORS)
def test_output_matches_sql_regardless_of_batching_order_and_restart(
    restarted_monitors, name
):
    full_dataset, futures = restarted_monitors
    assert_matches_sql(futures[name].result(), full_dataset, MONITORS[name][1])


@pytest.mark.parametrize("name", MONITORS)
def test_monitor_output_is_empty_before_first_run(spark, empty, tmp_path, name):
    monitor, reference_sql = MONITORS[name]
    assert_matches_sql(monitor.read(spark, str(tmp_path)), empty, reference_sql)


def test_dedup_is_append_only_and_quarantines_late_records(spark, tmp_path):
    monitor = windows.DISTINCT_RECORDS
    first_batch = [message(n, "XAU", 100 + n, at(n)) for n in range(5)]
    new_messages = [
        message(5, "XAU", 100, at(0), delay=60),
        message(6, "XAU", None, at(60)),
        message(7, "XAU", 1, at(60)),
    ]
    ingest_batches(spark, monitor, tmp_path, first_batch)
    files_before = set(tmp_path.glob("result/*/*/*.parquet"))
    ingest_batches(
        spark,
        monitor,
        tmp_path,
        [*new_messages, message(8, "XAU", 100, at(0), delay=10)],
    )

    assert files_before < set(tmp_path.glob("result/*/*/*.parquet"))
    assert monitor.read(spark, str(tmp_path)).count() == 6
    quarantined_df = monitor.set_aside(spark, str(tmp_path))
    assert_same_rows(
        quarantined_df.select("message_id", "reason"),
        [(5, "late"), (6, "missing_price")],
    )


def test_producer_clock_skew_does_not_mark_other_messages_late(spark, tmp_path):
    batches = [
        [message(0, "XAG", 1, at(600), delay=-600)],
        *([message(n, "XAU", n, at(n))] for n in (1, 2)),
    ]
    ingest_batches(spark, windows.LIVE_BARS, tmp_path, *batches)
    bars_df = windows.LIVE_BARS.read(spark, str(tmp_path))
    assert_same_rows(bars_df.select("metal", "message_count"), [("XAG", 1), ("XAU", 2)])


@pytest.mark.parametrize(
    ("name", "log"), [("dedup", "result"), ("bars", "log"), ("spikes", "log")]
)
def test_batch_does_not_read_old_partitions(spark, tmp_path, name, log):
    monitor = MONITORS[name][0]
    ingest_batches(spark, monitor, tmp_path, [message(1, "XAU", 100, at(0))])
    [old_file] = tmp_path.glob(f"{log}/*/*/*.parquet")
    ingest_batches(spark, monitor, tmp_path, [message(2, "XAG", 30, at(200))])
    original_bytes = old_file.read_bytes()
    old_file.write_bytes(b"corrupted on purpose, so that reading it would fail")
    ingest_batches(spark, monitor, tmp_path, [message(3, "XAU", 110, at(400))])
    old_file.write_bytes(original_bytes)
    assert monitor.read(spark, str(tmp_path)).count() == (1 if name == "spikes" else 3)


def test_message_from_lagging_partition_retracts_silence_alert(spark, tmp_path):
    monitor = alerts.SILENCE_ALERTS
    ingest_batches(
        spark, monitor, tmp_path, [message(3 * n, "XAU", 1, at(n)) for n in (0, 60, 90)]
    )
    assert collect_rows(monitor.read(spark, str(tmp_path))) == [
        ("XAU", at(0), at(60), 1.0)
    ]
    ingest_batches(
        spark,
        monitor,
        tmp_path,
        [message(600, "XAU", 1, at(120))],
        [message(1, "XAU", 1, at(30))],
    )
    assert collect_rows(monitor.read(spark, str(tmp_path))) == []


def test_unmatched_gold_price_is_emitted_then_paired_with_silver(spark, tmp_path):
    monitor = windows.LIVE_RATIOS
    ingest_batches(spark, monitor, tmp_path, [message(1, "XAU", 3000, at(0))])
    assert collect_rows(monitor.read(spark, str(tmp_path))) == [
        ("run", at(0), 3000.0, None, None)
    ]
    ingest_batches(spark, monitor, tmp_path, [message(2, "XAG", 30, at(0), delay=10)])
    assert collect_rows(monitor.read(spark, str(tmp_path))) == [
        ("run", at(0), 3000.0, 30.0, 100.0)
    ]


def test_silence_alert_opens_during_gap_and_closes_when_prices_resume(spark, tmp_path):
    monitor = alerts.SILENCE_ALERTS
    ingest_batches(
        spark,
        monitor,
        tmp_path,
        [
            message(0, "XAG", 30, at(0)),
            *(message(n, "XAU", 1, at(n)) for n in (20, 31)),
        ],
    )
    assert collect_rows(monitor.read(spark, str(tmp_path))) == [
        ("XAG", at(0), None, 30.0)
    ]
    ingest_batches(spark, monitor, tmp_path, [message(40, "XAG", 31, at(40))])
    assert collect_rows(monitor.read(spark, str(tmp_path))) == [
        ("XAG", at(0), at(40), 30.0)
    ]


def test_batch_failing_at_last_step_is_replayed_without_duplicate_alerts(
    spark, tmp_path, monkeypatch
):
    monitor = alerts.SPIKE_ALERTS
    ingest_batches(
        spark,
        monitor,
        tmp_path,
        [message(1, "XAU", 100, at(0)), message(2, "XAU", 110, at(8))],
    )
    # Message 3 falls between messages 1 and 2 in event time, so its alert replaces the one for message 2.
    out_of_order_message = message(3, "XAU", 110, at(4), delay=5)
    second_batch = [
        out_of_order_message,
        message(4, "XAU", 99, at(60)),
        message(5, "XAU", 1, at(0), delay=60),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_note", lose_the_connection)
        ingest_batches(spark, monitor, tmp_path, second_batch)

    ingest_batches(spark, monitor, tmp_path, [message(6, "XAU", 99, at(200))])
    assert_same_rows(
        monitor.read(spark, str(tmp_path)).select("message_id", "pct_change"),
        [(3, 10.0), (4, -10.0)],
    )
    assert_same_rows(
        monitor.last_prices(spark, str(tmp_path)).select("message_id"), [(4,)]
    )
    assert collect_rows(
        monitor.set_aside(spark, str(tmp_path)).select("message_id", "reason")
    ) == [(5, "late")]


def test_snapshot_accepts_late_prices_and_evicts_dates_before_session(spark, tmp_path):
    monitor = snapshot.LIVE_SNAPSHOT
    first_batch = [
        message(0, "XAG", 30, at(-20)),
        message(1, "XAU", 50, at(-10)),
        message(2, "XAU", 55, at(300)),
    ]
    ingest_batches(
        spark, monitor, tmp_path, first_batch, [message(3, "XAU", 110, at(400))]
    )
    silver_row = ("XAG", 30.0, at(-20), 30.0, 0.0, "▬")
    assert_same_rows(
        monitor.read(spark, str(tmp_path)),
        [silver_row, ("XAU", 110.0, at(400), 55.0, 100.0, "▲")],
    )

    candidates = monitor.candidates(str(tmp_path))
    files_before = data_files(candidates.path)["2025-03-01"]
    ingest_batches(
        spark,
        monitor,
        tmp_path,
        [message(n, "XAU", 100, at(n), delay=500) for n in (39, 40)],
    )
    result_df = spark.read.parquet(str(tmp_path / "result")).drop("first", "last")
    assert_same_rows(result_df, [silver_row, ("XAU", 110.0, at(400), 100.0, 10.0, "▲")])
    assert_same_rows(
        candidates.read(spark).select("message_id"), [(0,), (2,), (3,), (40,)]
    )
    assert files_before < data_files(candidates.path)["2025-03-01"]


def test_publisher_failing_after_send_does_not_resend(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    topic = FolderTopic(str(tmp_path / "topic"))
    plans = []
    write_landing_files(
        landing_dir, "poll_responses", [[response(1, at(0), None, XAU=1, XAG=2)]]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(publish, "write_batch", lose_the_connection)
        await_queries(start_publishing(spark, str(landing_dir), topic, str(tmp_path)))
    published_files = topic.read(spark).inputFiles()

    monkeypatch.setattr(
        publish,
        "write_batch",
        lambda problems_df, *_: plans.append(executed_plan(problems_df)),
    )
    await_queries(start_publishing(spark, str(landing_dir), topic, str(tmp_path)))
    assert (
        topic.read(spark).inputFiles() == published_files
        and topic.read(spark).count() == 2
    )
    assert "from_json" not in plans[0].partition("InMemoryRelation")[0]


def test_publishing_resumes_and_reports_rejected_polls_and_missing_metals(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    topic = FolderTopic(str(tmp_path / "topic"))
    first_batch = [
        response(1, at(0), None, XAU=1, XPT=2),
        (2, 0, "run", at(1), None, 503, None),
    ]
    for batch in (first_batch, [response(3, at(5), "XAG,XAG", XAG=3)]):
        write_landing_files(landing_dir, "poll_responses", [batch])
        await_queries(
            start_publishing(
                spark,
                str(landing_dir),
                topic,
                str(tmp_path),
                default_metals=["XAU", "XAG"],
            )
        )

    published_df = decode_messages(topic.read(spark))
    assert_same_rows(
        published_df.select("metal", "price_usd"),
        [("XAU", 1.0), ("XAG", 3.0), ("XAG", 3.0)],
    )
    assert published_df.select("message_id").distinct().count() == 3
    problems_df = spark.read.parquet(str(tmp_path / "problems")).select(
        "poll_id", "reason", "metal"
    )
    assert_same_rows(problems_df, [(1, "metal_absent", "XAG"), (2, "http_error", None)])


class Loader:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.prices = price_table(str(folder / "prices"))
        self.quarantine = quarantine_table(str(folder / "rejects"))
        duplicate_payloads = [
            message(message_id, "XAU", 100, at(0)) for message_id in (1, 2)
        ]
        write_landing_files(
            folder / "topic",
            "price_messages",
            [duplicate_payloads, [message(3, "XAU", -1, at(-5)), (4, 0, at(0), "{")]],
        )

    def start(self, trigger=ONE_FILE_AT_A_TIME):
        topic = FolderTopic(str(self.folder / "topic"))
        checkpoint = str(self.folder / "checkpoint")
        return start_loading(
            self.spark, topic, self.prices, self.quarantine, checkpoint, trigger
        )

    def assert_each_message_stored_once(self):
        assert_same_rows(
            self.prices.read(self.spark).select("message_id"), [(1,), (2,), (3,)]
        )
        assert_same_rows(
            self.quarantine.read(self.spark).select("message_id", "reason"),
            [(4, "unreadable")],
        )


def fail_after_third_write(monkeypatch, error):
    """Make the third append, which stores the second batch's prices, raise `error` after writing its data."""
    original_append = DatePartitionedTable.append
    writes = []

    def flaky_append(table, df):
        original_append(table, df)
        writes.append(table)
        if len(writes) == 3:
            raise error

    monkeypatch.setattr(DatePartitionedTable, "append", flaky_append)
    monkeypatch.setattr(runner, "_RETRY_PAUSE", timedelta(0))


def test_load_retries_failed_write_without_duplicates(spark, tmp_path, monkeypatch):
    loader = Loader(spark, tmp_path)
    fail_after_third_write(monkeypatch, OSError("storage is busy"))
    await_queries(loader.start())
    loader.assert_each_message_stored_once()


def test_load_resumes_mid_batch_without_duplicates(spark, tmp_path, monkeypatch):
    loader = Loader(spark, tmp_path)
    fail_after_third_write(monkeypatch, RuntimeError("killed"))
    with pytest.raises(StreamingQueryException):
        await_queries(loader.start())
    await_queries(loader.start())
    loader.assert_each_message_stored_once()


def test_load_does_not_read_target_table_on_clean_restart(spark, tmp_path, monkeypatch):
    loader = Loader(spark, tmp_path)
    await_queries(loader.start(Pace()))
    write_landing_files(
        tmp_path / "topic", "price_messages", [[message(5, "XAU", 101, at(5))]]
    )
    monkeypatch.delattr(DatePartitionedTable, "read_dates")
    await_queries(loader.start())
    assert loader.prices.read(spark).count() == 4


def test_interrupted_load_drains_pending_messages_before_shutdown(spark, tmp_path):
    loader = Loader(spark, tmp_path)

    def start_and_interrupt(trigger):
        queries = loader.start(trigger)
        if trigger.interval:
            threading.Timer(
                0.5, signal.pthread_kill, [threading.get_ident(), signal.SIGINT]
            ).start()
        return queries

    run_to_completion(
        start_and_interrupt, Pace(batch_size=1, interval=timedelta(hours=1))
    )
    loader.assert_each_message_stored_once()
    assert [len(names) for names in data_files(loader.prices.path).values()] == [1, 1]


def test_replies_are_deduplicated_regardless_of_arrival_delay(spark, tmp_path):
    # Synthetic replies.
    first_reply = ("a", at(0), "1. One\n2. Two")
    second_reply = ("b", at(days=9), None)
    landing_dir = tmp_path / "replies"
    table = analysis_table(str(tmp_path / "analysis"))
    for batch in ([first_reply, first_reply], [second_reply, first_reply]):
        write_landing_files(landing_dir, "model_replies", [batch])
        await_queries(
            start_appending_answers(
                spark,
                str(landing_dir),
                DEFAULT_QUESTIONS,
                table,
                str(tmp_path / "checkpoint"),
            )
        )

    counts_df = table.read(spark).groupBy("run_id", "_metadata.file_name").count()
    assert_same_rows(counts_df.select("run_id", "count"), [("a", 5), ("b", 5)])
