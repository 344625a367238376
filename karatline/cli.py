"""Command-line interface. Run `python -m karatline <command> --help` for details on each job.

Each command is a function below whose keyword-only parameters become its CLI options.
"""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from karatline.jobs import answer_upkeep, language_models, price_upkeep
from karatline.jobs.analysis import (
    DEFAULT_INSTRUCTION,
    MarketAnalysis,
    generate_replies,
)
from karatline.jobs.backlog import drain_backlog
from karatline.jobs.export import describe_exports, export_reports, restore_analysis
from karatline.jobs.price_path import polls_to_snapshot
from karatline.jobs.saved_queries import SAVED_QUERIES, saved_query
from karatline.jobs.session_report import write_session_report
from karatline.jobs.setup import (
    register_existing_tables,
    describe_partitions,
    recreate_tables,
)
from karatline.jobs.spike_table import SpikeTable
from karatline.models import embeddings
from karatline.models.answer_topics import find_shifted_answers
from karatline.models.clusters import cluster_vectors
from karatline.models.spike_forecast import forecast_spikes
from karatline.models.vector_index import VectorIndex
from karatline.models.vector_store import VectorStore
from karatline.plans.answers.parsing import load_questions
from karatline.plans.market.snapshot import filter_lookback, market_snapshot
from karatline.plans.retrieval.prompts import write_prompts
from karatline.plans.retrieval.search import ALL_QUESTIONS, get_question_targets
from karatline.queries import discover_queries
from karatline.rules import EMBEDDING_SIZE, MAIN_METALS
from karatline.session import build_session
from karatline.sources.dataset import Dataset, read_table
from karatline.sources.tables import (
    analysis_table,
    price_table,
    quarantine_table,
    reply_table,
)
from karatline.sources.topics import FolderTopic, topic_at
from karatline.streaming import alerts, snapshot, windows
from karatline.streaming.answers import start_appending_answers
from karatline.streaming.load import start_loading
from karatline.streaming.publish import start_publishing
from karatline.streaming.runner import Pace, run_to_completion

STREAMING_MONITORS = {
    "dedup": windows.DISTINCT_RECORDS,
    "bars": windows.LIVE_BARS,
    "sessions": windows.LIVE_SESSIONS,
    "ratio": windows.LIVE_RATIOS,
    "spikes": alerts.SPIKE_ALERTS,
    "silence": alerts.SILENCE_ALERTS,
    "breadth": windows.SPIKE_BREADTH,
    "snapshot": snapshot.LIVE_SNAPSHOT,
}

# Maps each model to its training table and the function that fits it and saves it to a directory.
ML_JOBS = {
    "text-vectors": ("raw_prices", embeddings.write_text_vectors),
    "spike-forecast": ("raw_prices", forecast_spikes),
    "answer-topics": ("enriched_analysis", find_shifted_answers),
}


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_OPTIONS = {
    "data": {"help": "dataset folder that holds the input tables"},
    "output": {"help": "folder to write to"},
    "state": {"help": "folder in which the job keeps its position and side outputs"},
    "responses": {"help": "folder in which provider responses land"},
    "topic": {"help": "folder of messages, or kafka://host:port/name"},
    "prices": {"help": "folder of the price table"},
    "analysis": {"help": "folder of the analysis table"},
    "replies": {"help": "folder of the model's whole replies"},
    "prompts": {"help": "folder that `write-prompts` wrote"},
    "exports": {"help": "folder of JSON exports"},
    "database": {"help": "catalog database for the tables"},
    "name": {"help": "a name that `list-queries` shows"},
    "report": {"choices": SAVED_QUERIES, "help": "the saved query to run"},
    "watch": {"choices": STREAMING_MONITORS, "help": "the result to keep current"},
    "learner": {"choices": ML_JOBS, "help": "the model to fit"},
    "metals": {
        "type": lambda text: text.split(","),
        "help": "symbols of a poll without its own list, with commas",
    },
    "dimensions": {"type": int, "help": "length of the stored vectors"},
    "batch_size": {"type": int, "help": "most files (messages, for Kafka) in a batch"},
    "every": {
        "type": _seconds,
        "help": "keep running, with a batch every so many seconds; else drain and end",
    },
    "training_parts": {
        "type": int,
        "help": "tasks that train the encoder of a new store",
    },
    "records": {"type": int, "help": "valid messages in a batch"},
    "parallel_requests": {
        "type": int,
        "help": "how many prompts are sent at a time; default one per core",
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "ISO 8601 time, UTC unless it has an offset; default now",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "consider only the rows loaded since then; default all",
    },
    "dates": {"type": date.fromisoformat, "nargs": "+", "help": "only these dates"},
    "instruction": {"help": "opening instruction of the prompt"},
    "model_url": {"help": "a model server's /v1/chat/completions address"},
    "model": {"help": "name of the language model on that server"},
    "embedding_url": {"help": "a model server's /v1/embeddings address"},
    "embedding_model": {
        "help": "the encoder's name on that server, or else its folder of ONNX files"
    },
    "anchored": {
        "action": "store_true",
        "help": "split replies only at numbers that start a line",
    },
    "rehearse": {
        "action": "store_true",
        "help": "ask no model, and store the dataset's newest reply as this run's",
    },
    "json_lines": {
        "action": "store_true",
        "help": "the files hold one object per line, not one array each",
    },
}

_COMMANDS: dict[str, Callable[..., None]] = {}


def command(run: Callable[..., None]) -> Callable[..., None]:
    """Register a function named `run_some_job` as the subcommand `some-job`."""
    _COMMANDS[run.__name__.removeprefix("run_").replace("_", "-")] = run
    return run


def _show(df: DataFrame) -> None:
    df.show(50, truncate=80)


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        _show(df)


def _build_remote_model(
    url: str, name: str, parallel_requests: int | None
) -> language_models.Model:
    return language_models.completion_model(
        partial(language_models.http_completion, url, name), parallel_requests
    )


def _build_encoder(url: str | None, model: str) -> embeddings.Encoder:
    if url:
        return language_models.embedding_model(
            partial(language_models.http_embedding, url, model)
        )
    return language_models.embedding_model(
        partial(language_models.onnx_embedding, model)
    )


@command
def run_setup(
    spark: SparkSession,
    *,
    output: str,
    data: str | None = None,
    database: str = "karatline",
) -> None:
    """Drop and recreate the price and analysis tables, and load them from a dataset if one is given."""
    target = Dataset(spark, output)
    recreate_tables(target, database, Dataset(spark, data) if data else None)
    _show(describe_partitions(target, database))


@command
def run_publish(
    spark: SparkSession,
    *,
    responses: str,
    topic: str,
    state: str,
    metals: Sequence[str] = MAIN_METALS,
    batch_size: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Publish provider responses from the landing directory as price messages."""
    run_to_completion(
        partial(start_publishing, spark, responses, topic_at(topic), state, metals),
        Pace(batch_size, every),
    )


@command
def run_load(
    spark: SparkSession,
    *,
    topic: str,
    prices: str,
    state: str,
    batch_size: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Append the topic's valid messages to the price table, and quarantine the rest."""
    tables = price_table(prices), quarantine_table(f"{state}/quarantine")
    start_query = partial(
        start_loading, spark, topic_at(topic), *tables, f"{state}/checkpoints/load"
    )
    run_to_completion(start_query, Pace(batch_size, every))


@command
def run_drain(
    spark: SparkSession, *, topic: str, prices: str, state: str, records: int
) -> None:
    """Load a file-based topic's backlog in batches of the given size, and show progress per partition."""
    tables = price_table(prices), quarantine_table(f"{state}/quarantine")
    progress_df = drain_backlog(
        FolderTopic(topic).read(spark), *tables, f"{state}/backlog", records
    )
    _show(progress_df.orderBy("batch_no", "topic_partition", ascending=[False, True]))


@command
def run_saved_query(
    spark: SparkSession,
    *,
    report: str,
    data: str,
    database: str = "karatline",
    output: str | None = None,
) -> None:
    """Run a saved SQL query on the tables that `setup` created in the dataset directory."""
    register_existing_tables(Dataset(spark, data), database)
    _show_or_write(saved_query(spark, database, report), output)


@command
def run_price_path(
    spark: SparkSession,
    *,
    responses: str,
    state: str,
    metals: Sequence[str] = MAIN_METALS,
) -> None:
    """Run the price pipeline end to end: publish, load and show the market snapshot."""
    _show(polls_to_snapshot(spark, responses, state, metals))


@command
def run_snapshot(
    spark: SparkSession, *, data: str, as_of: datetime | None = None
) -> None:
    """Show each metal's newest price and its change over the session."""
    _show(
        market_snapshot(
            read_table(spark, data, "raw_prices"), as_of or datetime.now(UTC)
        )
    )


@command
def run_analyse(
    spark: SparkSession,
    *,
    data: str,
    analysis: str,
    replies: str,
    as_of: datetime | None = None,
    model_url: str | None = None,
    model: str = "",
    embedding_url: str | None = None,
    embedding_model: str = "",
    instruction: str = DEFAULT_INSTRUCTION,
    anchored: bool = False,
    rehearse: bool = False,
) -> None:
    """Run one market analysis. Without an embedding model, retrieval uses the dataset's vector store."""
    if bool(model_url) == rehearse:
        raise SystemExit(
            "Give either --model-url, or --rehearse to store an old reply in tables meant for trials."
        )
    dataset = Dataset(spark, data)
    as_of = as_of or datetime.now(UTC)
    prices_df = dataset["raw_prices"]
    questions = load_questions(dataset)
    if embedding_model:
        encoder = _build_encoder(embedding_url, embedding_model)
        vectors_df, target = embeddings.embed_session(
            prices_df, as_of, questions, encoder
        )
    else:
        vectors_df = filter_lookback(dataset["context_vectors"], as_of)
        target = get_question_targets(dataset["question_vectors"], ALL_QUESTIONS)
    if model_url:
        llm = _build_remote_model(model_url, model, parallel_requests=1)
    else:
        llm = language_models.replay_model(dataset["model_replies"])
    tables = reply_table(replies), analysis_table(analysis)
    run_id = MarketAnalysis(questions, target, llm, *tables, instruction, anchored).run(
        prices_df, vectors_df, as_of
    )
    print(f"Stored run {run_id}." if run_id else "No fresh prices; nothing was stored.")


@command
def run_append_answers(
    spark: SparkSession,
    *,
    data: str,
    replies: str,
    analysis: str,
    state: str,
    anchored: bool = False,
    batch_size: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Parse incoming model replies and append the answers to the analysis table."""
    questions = load_questions(Dataset(spark, data))
    table = analysis_table(analysis)
    checkpoint = f"{state}/checkpoints/answers"
    trigger = Pace(batch_size, every)
    run_to_completion(
        partial(
            start_appending_answers,
            spark,
            replies,
            questions,
            table,
            checkpoint,
            anchored,
        ),
        trigger,
    )


@command
def run_embed(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    since: datetime | None = None,
    embedding_url: str | None = None,
    embedding_model: str = "",
    training_parts: int = embeddings.TRAINING_PARTITIONS,
) -> None:
    """Embed the price lines missing from a vector store, using the store's encoder unless one is given."""
    dataset = Dataset(spark, data)
    encoder = (
        _build_encoder(embedding_url, embedding_model) if embedding_model else None
    )
    store = VectorStore(Dataset(spark, output), encoder, training_parts)
    added_count = store.refresh(dataset["raw_prices"], load_questions(dataset), since)
    print(f"Embedded {added_count} lines.")


@command
def run_write_prompts(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    instruction: str = DEFAULT_INSTRUCTION,
) -> None:
    """Write a prompt for every historical half-hourly session."""
    write_prompts(Dataset(spark, data), output, instruction)


@command
def run_answer_prompts(
    spark: SparkSession,
    *,
    prompts: str,
    replies: str,
    model_url: str,
    model: str,
    parallel_requests: int | None = None,
) -> None:
    """Send unanswered stored prompts to a language model."""
    llm = _build_remote_model(model_url, model, parallel_requests)
    generate_replies(spark.read.parquet(prompts), llm, reply_table(replies))


@command
def run_compute_answers(spark: SparkSession, *, data: str, analysis: str) -> None:
    """Backfill an analysis run for every half hour of history, computing the answers without a model."""
    dataset = Dataset(spark, data)
    write_session_report(
        dataset["raw_prices"], load_questions(dataset), analysis_table(analysis)
    )


@command
def run_export(spark: SparkSession, *, data: str, output: str) -> None:
    """Export the price and analysis tables and the three saved reports as JSON."""
    dataset = Dataset(spark, data)
    _show(
        describe_exports(
            spark,
            output,
            export_reports(dataset["raw_prices"], dataset["enriched_analysis"], output),
        )
    )


@command
def run_restore(
    spark: SparkSession, *, exports: str, analysis: str, json_lines: bool = False
) -> None:
    """Restore JSON exports into a new analysis table."""
    restore_analysis(spark, exports, analysis_table(analysis), arrays=not json_lines)


@command
def run_repair(spark: SparkSession, *, data: str, analysis: str) -> None:
    """Reparse stored replies by item number and upsert their runs into the analysis table."""
    dataset = Dataset(spark, data)
    actions_df = answer_upkeep.repair_analysis(
        dataset["model_replies"], load_questions(dataset), analysis_table(analysis)
    )
    _show(actions_df.groupBy("action").count())


@command
def run_dedup(spark: SparkSession, *, data: str, output: str) -> None:
    """Write a deduplicated price table with one row per poll and metal."""
    price_upkeep.write_deduplicated(read_table(spark, data, "raw_prices"), output)


@command
def run_merge(spark: SparkSession, *, data: str, prices: str, state: str) -> None:
    """Upsert the dataset's messages into a price table keyed by poll and metal."""
    dataset = Dataset(spark, data)
    table = price_table(prices)
    price_upkeep.initialize_keyed_table(
        dataset["raw_prices"], table, f"{state}/rows_without_key"
    )
    actions_df = price_upkeep.merge_messages(
        dataset["price_messages"], table, quarantine_table(f"{state}/quarantine")
    )
    _show(actions_df.groupBy("action").count())


@command
def run_backfill(
    spark: SparkSession, *, data: str, prices: str, metals: Sequence[str] = MAIN_METALS
) -> None:
    """Backfill missing rows in the price table from archived responses."""
    inserted_df = price_upkeep.backfill_from_polls(
        read_table(spark, data, "poll_responses"), price_table(prices), metals
    )
    _show(inserted_df.groupBy("ingestion_date").count().orderBy("ingestion_date"))


@command
def run_compact(
    spark: SparkSession, *, prices: str, dates: Sequence[date] | None = None
) -> None:
    """Compact small files in fragmented date partitions of the price table."""
    _show(price_upkeep.compact_prices(spark, price_table(prices), dates))


@command
def run_spike_table(
    spark: SparkSession, *, data: str, output: str, since: datetime | None = None
) -> None:
    """Build the spike table, or update it incrementally after a load."""
    prices_df = read_table(spark, data, "raw_prices")
    table = SpikeTable(output)
    if since:
        _show(table.update(prices_df, since).groupBy("action").count())
    else:
        table.build(prices_df)


@command
def run_monitor(
    spark: SparkSession,
    *,
    watch: str,
    topic: str,
    state: str,
    batch_size: int | None = None,
    every: timedelta | None = None,
) -> None:
    """Run a streaming monitor on the topic."""
    monitor = STREAMING_MONITORS[watch]
    monitor_dir = f"{state}/{watch}"
    run_to_completion(
        partial(monitor.start, spark, topic_at(topic), monitor_dir),
        Pace(batch_size, every),
    )
    _show(monitor.read(spark, monitor_dir))


@command
def run_train(spark: SparkSession, *, learner: str, data: str, output: str) -> None:
    """Fit a model on the dataset and save it."""
    table_name, fit = ML_JOBS[learner]
    fit(read_table(spark, data, table_name), output)


@command
def run_index(
    spark: SparkSession, *, data: str, output: str, dimensions: int = EMBEDDING_SIZE
) -> None:
    """Build and save an approximate nearest neighbour index of the vector store."""
    VectorIndex(output).build(read_table(spark, data, "context_vectors"), dimensions)


@command
def run_cluster(
    spark: SparkSession, *, data: str, output: str, dimensions: int = EMBEDDING_SIZE
) -> None:
    """Cluster the stored vectors and write the centroids and cluster assignments."""
    assignments_df = cluster_vectors(
        read_table(spark, data, "context_vectors"), f"{output}/centres", size=dimensions
    )
    assignments_df.write.parquet(f"{output}/members")


@command
def run_query(
    spark: SparkSession, *, name: str, data: str, output: str | None = None
) -> None:
    """Run a named query on a dataset, and show the first rows or write the full result as Parquet."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"There is no query {name!r}; `list-queries` shows them all.")
    _show_or_write(queries[name](spark, data), output)


@command
def run_list_queries() -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="karatline",
        description="Ingest, check and analyse metal price feeds with Spark.",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for param in inspect.signature(handler).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                kwargs = (
                    {"required": True}
                    if param.default is param.empty
                    else {"default": param.default}
                )
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    **kwargs,
                    **_OPTIONS[param.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if "spark" in inspect.signature(handler).parameters:
        options["spark"] = SparkSession.getActiveSession() or build_session(
            settings=spark_conf
        )
    handler(**options)
