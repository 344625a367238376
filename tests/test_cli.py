"""Test that CLI commands run their jobs against the given input and output paths."""

import re

import pytest
from pyspark.sql import SparkSession

from karatline.cli import main
from karatline.jobs import sql as jobs_sql
from karatline.jobs.saved_queries import SAVED_QUERIES
from karatline.plans.market import sql as market_sql
from karatline.plans.quality.delivery import out_of_order_messages
from karatline.queries import discover_queries
from karatline.rules import DEFAULT_QUESTIONS
from karatline.sources.topics import FolderTopic
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    write_landing_files,
    response,
    run_sql,
)


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Return a CLI runner that captures stdout and uses the test SparkSession, even if another one is active."""
    monkeypatch.setattr(SparkSession, "getActiveSession", lambda: spark)

    def run_command(command_line):
        main(command_line.split())
        return capsys.readouterr().out

    return run_command


def test_every_command_supports_help(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    commands = re.findall(r"^    (\S+)", capsys.readouterr().out, re.MULTILINE)
    assert {"setup", "publish", "load", "analyse", "export", "monitor", "query"} <= set(
        commands
    )
    for command in commands:
        with pytest.raises(SystemExit, match="0"):
            main([command, "--help"])


def test_lists_queries_and_rejects_unknown_names(run):
    assert re.search(
        r"^market_snapshot +Each metal's newest price",
        run("list-queries"),
        re.MULTILINE,
    )
    with pytest.raises(SystemExit, match="no query"):
        run("query --name nonsense --data anywhere")


def test_fresh_install_runs_end_to_end_from_responses_to_exports(spark, run, tmp_path):
    data = tmp_path / "data"
    topic = tmp_path / "topic"
    state = tmp_path / "state"
    prices = data / "raw_prices.parquet"
    analysis = data / "enriched_analysis.parquet"
    write_landing_files(
        tmp_path / "landing",
        "poll_responses",
        [[response(n, at(5 * n), None, XAU=100 + n, XAG=30)] for n in (0, 1)],
    )
    # Stub the language model with a canned reply.
    write_landing_files(
        data / "model_replies.parquet",
        "model_replies",
        [[("earlier", at(0), "1. Gold spiked.")]],
    )

    run(f"setup --output {data} --database cli_test")
    run(
        f"publish --responses {tmp_path}/landing --topic {topic} --state {state} --metals XAU"
    )
    run(f"load --topic {topic} --prices {prices} --state {state} --batch-size 1")
    assert re.search(
        r"2025-03-01\|\s+2\|\s+2\|\s+1\|\s+2\|\s+1\|", run(f"compact --prices {prices}")
    )
    assert re.search(
        r"XAU\|\s+101.0\|\s+1.0\|",
        run(f"snapshot --data {data} --as-of 2025-03-01T00:30"),
    )
    run(f"embed --data {data} --output {data}")
    analyse_command = (
        f"analyse --data {data} --analysis {analysis} --replies {state}/replies"
    )
    with pytest.raises(SystemExit, match="--rehearse"):
        run(analyse_command)
    analyse_command += " --rehearse"
    assert "No fresh prices" in run(analyse_command)
    assert "Stored run" in run(f"{analyse_command} --as-of 2025-03-01T01:30+01:00")
    run(f"export --data {data} --output {tmp_path}/exports")
    run(
        f"restore --exports {tmp_path}/exports/latest_session --analysis {tmp_path}/restored --json-lines"
    )

    exported = spark.read.parquet(f"{tmp_path}/restored").select("question", "answer")
    assert_same_rows(
        exported, list(zip(DEFAULT_QUESTIONS.values(), ["Gold spiked.", *["N/A"] * 4]))
    )


def test_published_polls_arrive_in_order_and_are_immediately_visible_in_catalog_table(
    spark, run, tmp_path
):
    data = tmp_path / "data"
    topic = tmp_path / "topic"
    state = tmp_path / "state"
    run(f"setup --output {data} --database live_test")
    for polls in (range(100), range(100, 200)):
        assert spark.table("live_test.raw_prices").count() == 2 * polls.start
        write_landing_files(
            tmp_path / "landing",
            "poll_responses",
            [[response(n, at(10 * n), None, XAU=1, XAG=2) for n in polls]],
        )
        run(f"publish --responses {tmp_path}/landing --topic {topic} --state {state}")
        run(f"load --topic {topic} --prices {data}/raw_prices.parquet --state {state}")
    assert spark.table("live_test.raw_prices").count() == 400

    delivery_stats = out_of_order_messages(
        FolderTopic(str(topic)).read(spark)
    ).collect()
    assert sum(row.messages for row in delivery_stats) == 400 and not any(
        row.out_of_order for row in delivery_stats
    )
    assert len({row.topic_partition for row in delivery_stats}) > 1


def test_saved_sql_matches_named_queries_in_new_catalog(spark, run, odd, tmp_path):
    run(f"setup --data {odd} --output {tmp_path}/data --database first_catalog")
    for name in SAVED_QUERIES:
        run(
            f"saved-query --report {name} --data {tmp_path}/data --database second_catalog --output {tmp_path}/{name}"
        )
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}"),
            discover_queries()[name](spark, odd),
        )


def test_query_results_match_on_partitioned_and_unpartitioned_tables(
    spark, run, odd, tmp_path
):
    run(f"setup --data {odd} --output {tmp_path}/data --database partitioned_test")
    statements = {
        "market_snapshot": market_sql.MARKET_SNAPSHOT,
        "incremental_spikes": jobs_sql.SPIKE_TABLE_CHANGES,
    }
    for name, sql in statements.items():
        run(f"query --name {name} --data {tmp_path}/data --output {tmp_path}/{name}")
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), odd, sql)


def test_merge_initializes_table_and_is_idempotent(spark, run, odd, tmp_path):
    merge_command = (
        f"merge --data {odd} --prices {tmp_path}/prices --state {tmp_path}/state"
    )
    assert "inserted" in run(merge_command) and "inserted" not in run(merge_command)
    expected = run_sql(odd, jobs_sql.MERGED_PRICES).drop_columns("action")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/prices").select(expected.column_names), expected
    )


@pytest.mark.parametrize(
    ("line", "written"),
    [
        (
            "price-path --responses {data}/poll_responses.parquet --state {out}",
            "raw_prices",
        ),
        (
            "monitor --watch ratio --topic {data}/price_messages.parquet --state {out}",
            "ratio/result",
        ),
        (
            "append-answers --data {data} --replies {data}/model_replies.parquet --analysis {out}/a --state {out}",
            "a",
        ),
        (
            "drain --topic {data}/price_messages.parquet --prices {out}/p --state {out} --records 5000",
            "p",
        ),
        ("compute-answers --data {data} --analysis {out}/analysis", "analysis"),
        ("repair --data {data} --analysis {out}/analysis", "analysis"),
        ("write-prompts --data {data} --output {out}/prompts", "prompts"),
        ("dedup --data {data} --output {out}/prices", "prices"),
        ("backfill --data {data} --prices {out}/prices --metals XAU,XAG", "prices"),
        ("spike-table --data {data} --output {out} --since 2025-01-01", "spikes"),
        ("train --learner text-vectors --data {data} --output {out}", "vectors"),
        ("index --data {data} --output {out}", "cells"),
        ("cluster --data {data} --output {out} --dimensions 31", "members"),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_writes_to_given_output_path(spark, run, odd, tmp_path, line, written):
    run(line.format(data=odd, out=tmp_path))
    assert not spark.read.parquet(str(tmp_path / written)).isEmpty()
