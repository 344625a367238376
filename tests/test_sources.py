"""Test partitioned tables, exports, topics and the shared scratch directory."""

import json
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from karatline.operators.frames import create_literal_df
from karatline.session import materialize, short_lived_intermediates, new_scratch_dir
from karatline.sources import exports, files, schemas, tables
from karatline.sources.dataset import collect_constant_rows, read_table
from karatline.sources.messages import FIELDS, decode_messages, encode_payload
from karatline.sources.tables import (
    DatePartitionedTable,
    RowCountMismatchError,
    price_table,
)
from karatline.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    topic_at,
)
from tests.support import (
    assert_same_rows,
    at,
    data_files,
    executed_plan,
    make_df,
    collect_rows,
    tick,
)

FEBRUARY = date(2025, 2, 28)
MARCH = date(2025, 3, 1)
ROWS = [
    tick("a", "XAU", 1.0, at(-1)),
    tick("b", "XAG", 2.0, at(0)),
    tick("c", "XAU", 3.0, None),
]


@pytest.fixture
def table(spark, tmp_path):
    prices = price_table(str(tmp_path / "prices"))
    prices.create(make_df(spark, "raw_prices", ROWS))
    return prices


def ids(df):
    return sorted(row[0] for row in collect_rows(df.select("event_id")))


def test_rows_are_partitioned_by_utc_date(spark, table):
    dates_df = table.read(spark).select("event_id", "ingestion_date")
    assert_same_rows(dates_df, [("a", FEBRUARY), ("b", MARCH), ("c", None)])
    assert ids(table.read_dates(spark, [None, MARCH])) == ["b", "c"]


def test_read_range_prunes_date_partitions(spark, table):
    df = table.read_range(spark, at(0), at(60))
    assert ids(df) == ["b"]
    assert (
        "2025-03-01"
        in executed_plan(df).partition("PartitionFilters: [")[2].partition("]")[0]
    )


def test_create_fails_if_path_exists(spark, table):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        table.create(make_df(spark, "raw_prices", []))


def test_append_missing_is_idempotent(spark, table):
    for _ in range(2):
        table.append_missing(
            make_df(spark, "raw_prices", [*ROWS, tick("d", "XAU", 4.0, at(5))]),
            ["event_id"],
        )
    assert ids(table.read(spark)) == ["a", "b", "c", "d"]


def test_append_does_not_commit_orphaned_task_output_from_killed_job(spark, table):
    df = make_df(spark, "raw_prices", [tick("d", "XAU", 4.0, at(5))])
    # Hadoop's output committer stages a completed task's files here until the job commits.
    orphaned_task_dir = f"{table.path}/_temporary/0/task_0_0_m_000000"
    table.conform(df).write.parquet(orphaned_task_dir, partitionBy=table.date_column)
    table.append_missing(df, ["event_id"])
    assert ids(table.read(spark)) == ["a", "b", "c", "d"]


def test_replace_all_clears_old_partitions_and_preserves_unrelated_files(spark, table):
    unrelated_file = Path(table.path) / "_notes.txt"
    unrelated_file.write_text("kept")
    table.replace_all(make_df(spark, "raw_prices", [tick("d", "XAU", 4.0, at(5))]))
    assert ids(table.read(spark)) == ["d"] and unrelated_file.read_text() == "kept"


def test_replace_dates_can_read_from_target_and_preserves_other_partitions(
    spark, table
):
    files_before = data_files(table.path)
    table.replace_dates(
        table.read_dates(spark, [MARCH]).withColumn("event_id", F.lit("new")), [MARCH]
    )
    assert ids(table.read(spark)) == ["a", "c", "new"]
    assert [
        day
        for day, names in data_files(table.path).items()
        if names != files_before[day]
    ] == [str(MARCH)]


def test_replace_dates_leaves_table_unchanged_when_validation_fails(spark, table):
    files_before = data_files(table.path)
    with pytest.raises(RowCountMismatchError):
        table.replace_dates(
            table.read_dates(spark, [MARCH]), [MARCH], expected_rows={MARCH: 2}
        )
    with pytest.raises(ValueError, match="other dates"):
        table.replace_dates(table.read(spark), [MARCH])
    table.recover(spark)
    assert data_files(table.path) == files_before


def test_interrupted_partition_swap_is_recovered_exactly_once(
    spark, table, monkeypatch
):
    def truncate_partition_and_interrupt(*_):
        create_literal_df(spark, table.schema).write.parquet(
            f"{table.path}/ingestion_date={MARCH}", mode="overwrite"
        )
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            DatePartitionedTable, "_swap_in", truncate_partition_and_interrupt
        )
        table.replace_dates(table.read_dates(spark, [MARCH]), [MARCH])
    assert ids(table.read(spark)) == ["a", "c"]

    table.append(make_df(spark, "raw_prices", [tick("d", "XAU", 4.0, at(5))]))
    table.recover(spark)
    assert ids(table.read(spark)) == ["a", "b", "c", "d"]


def test_large_partition_is_split_into_sorted_files(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 100)
    rows = [
        tick(str(n), "XAU" if n % 2 else f"X{n % 37}", 1.0, at(n)) for n in range(600)
    ]
    table.replace_dates(make_df(spark, "raw_prices", rows), [MARCH])

    stored_pdf = (
        table.read_dates(spark, [MARCH])
        .select("_metadata.file_name", "metal")
        .toArrow()
        .to_pandas()
    )
    assert (
        len(stored_pdf) == 600 and stored_pdf["file_name"].value_counts().max() <= 100
    )
    assert stored_pdf.groupby("file_name")["metal"].is_monotonic_increasing.all()


@pytest.mark.parametrize("arrays", [False, True])
def test_json_export_round_trip(spark, odd, tmp_path, arrays):
    analysis_df = read_table(spark, odd, "enriched_analysis")
    path = tmp_path / "answers"
    if arrays:
        exports.write_json_arrays(analysis_df, "run_at", str(path))
        records = [
            row
            for file in path.glob("*/part-*")
            for row in json.loads(file.read_text())
        ]
    else:
        exports.write_json_lines(analysis_df, str(tmp_path), "answers")
        records = [
            json.loads(line)
            for file in path.glob("part-*")
            for line in file.read_bytes().splitlines()
        ]

    assert "2025-03-01 00:30:00.000000 UTC" in {row["run_at"] for row in records}
    assert all(list(row) == analysis_df.columns for row in records)
    assert_same_rows(
        exports.read_json(spark, str(path), schemas.ENRICHED_ANALYSIS, arrays),
        analysis_df,
    )


def test_read_json_parses_timestamps_with_optional_fractional_seconds(spark, tmp_path):
    rows = [
        {"run_at": "2025-03-01 00:05:00 UTC"},
        {"run_at": "2025-03-01 00:05:00.25 UTC"},
    ]
    (tmp_path / "export.json").write_text(json.dumps(rows, indent=2))
    restored_df = exports.read_json(
        spark, str(tmp_path), schemas.ENRICHED_ANALYSIS, arrays=True
    )
    assert collect_rows(restored_df.select("run_at")) == [
        (at(5),),
        (at(5, seconds=0.25),),
    ]


def test_message_encoding_round_trip(spark):
    rows = [
        tick("a", 'Zü"rich', 1e-7, at(0, microseconds=1), "run"),
        tick("b", None, 0.1 + 0.2, None),
    ]
    prices_df = make_df(spark, "raw_prices", rows).select(*FIELDS)
    decoded_df = decode_messages(prices_df.select(encode_payload().alias("payload")))
    assert collect_rows(decoded_df.select(*FIELDS)) == collect_rows(prices_df)


def test_uri_resolves_to_kafka_or_folder_topic():
    assert topic_at("kafka://one:9092,two:9092/prices") == KafkaTopic(
        "one:9092,two:9092", "prices"
    )
    assert topic_at("hdfs:///landing/prices") == FolderTopic("hdfs:///landing/prices")


def test_kafka_message_ids_are_unique_and_increase_within_partition(spark):
    rows = [
        (partition, offset, at(0), "ü".encode())
        for offset in (0, 1)
        for partition in (0, 1)
    ]
    records_df = create_literal_df(
        spark, "partition int, offset long, timestamp timestamp, value binary", rows
    )
    messages_df = from_kafka_records(records_df)
    message_ids = [row[0] for row in collect_rows(messages_df)]
    assert message_ids == sorted(set(message_ids))
    assert (
        messages_df.dtypes == make_df(spark, "price_messages", []).dtypes
        and messages_df.first().payload == "ü"
    )


def test_collect_constant_rows_rejects_large_tables(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_constant_rows(spark.range(1000))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 5


def test_only_short_lived_intermediates_are_cleaned_up(spark):
    long_lived_df = materialize(spark.range(5))
    with short_lived_intermediates():
        short_lived_df = materialize(long_lived_df)
        assert short_lived_df.count() == 5
    assert not any(files.exists(spark, path) for path in short_lived_df.inputFiles())
    assert materialize(long_lived_df).count() == 5


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(session, "anything")
