"""The six saved reports as Spark SQL on the catalog tables, for notebooks and dashboards that query by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.functions.times import (
    DAY,
    HOUR,
    from_micros,
    timestamp_literal,
    to_micros,
    start_of_day,
)
from karatline.jobs.setup import catalog_tables, allocate_database, recreate_tables
from karatline.operators.frames import create_literal_df
from karatline.plans.answers.reports import MOMENTUM_QUESTION, RATIO_QUESTION
from karatline.rules import QUESTIONS_PER_RUN, SESSION_DURATION, SPIKE_PCT
from karatline.session import run_concurrently
from karatline.sources.dataset import Dataset, newest

_IS_FINITE = "abs(price_usd) < double('infinity')"
_HOURLY_WINDOW_SPEC = (
    "PARTITION BY metal, hour ORDER BY ingestion_timestamp, event_id, price_usd"
)


def _answer_history_sql(question_pattern: str, answer_alias: str) -> str:
    return f"""
        SELECT run_at, answer AS {answer_alias} FROM {{analysis}}
        WHERE question LIKE '{question_pattern}' ORDER BY run_at DESC, run_id"""


# `{prices}` and `{analysis}` are placeholders for the table names.
SAVED_QUERIES = {
    "latest_session": """
        SELECT * EXCEPT (run_date) FROM {analysis}
        WHERE run_id = (SELECT max(struct(run_at, run_id)).run_id FROM {analysis}) ORDER BY run_at""",
    "momentum_tracker": _answer_history_sql(MOMENTUM_QUESTION, "momentum_analysis"),
    "ratio_history": _answer_history_sql(RATIO_QUESTION, "ratio_analysis"),
    "incomplete_sessions": f"""
        SELECT run_id, min(run_at) AS run_at, count(*) AS completed_questions,
               {QUESTIONS_PER_RUN} - count(*) AS failed_questions
        FROM {{analysis}} GROUP BY run_id HAVING failed_questions > 0 ORDER BY run_at DESC, run_id""",
    # The date predicate prunes partitions that end before the session starts.
    "market_snapshot": f"""
        WITH session_start AS (
            SELECT timestamp_micros(unix_micros(max(ingestion_timestamp)) - {to_micros(SESSION_DURATION)}) FROM {{prices}}),
        sessions AS (
            SELECT metal, min(struct(ingestion_timestamp, event_id, price_usd)).price_usd AS opening,
                   max(struct(ingestion_timestamp, event_id, price_usd)) AS newest
            FROM {{prices}}
            WHERE {_IS_FINITE} AND ingestion_timestamp >= (SELECT * FROM session_start)
              AND (unix_date(ingestion_date) + 1) * {to_micros(DAY)} > unix_micros((SELECT * FROM session_start))
            GROUP BY metal)
        SELECT metal, newest.price_usd,
               round(try_divide(newest.price_usd - opening, opening) * 100, 3) AS session_pct_change,
               newest.ingestion_timestamp,
               CASE WHEN session_pct_change > 0 THEN '▲' WHEN session_pct_change < 0 THEN '▼' ELSE '▬' END AS trend_icon
        FROM sessions ORDER BY session_pct_change DESC NULLS LAST, metal""",
    # Partition the window by metal and hour to avoid skew from sending all gold ticks to one task.
    # Only each hour's first tick (null `before`) goes through a per-metal window to look up the previous close.
    "volatility_spikes": f"""
        WITH ticks AS (
            SELECT *, unix_micros(ingestion_timestamp) DIV {to_micros(HOUR)} AS hour
            FROM (SELECT DISTINCT event_id, metal, ingestion_timestamp, price_usd FROM {{prices}} WHERE {_IS_FINITE})),
        compared AS (
            SELECT *, lag(price_usd) OVER ({_HOURLY_WINDOW_SPEC}) AS before,
                   last(price_usd) OVER ({_HOURLY_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS close
            FROM ticks),
        candidates AS (
            SELECT *, before IS NULL AS is_first FROM compared
            WHERE before IS NULL OR abs(try_divide(price_usd - before, before) * 100) > {SPIKE_PCT}D),
        changes AS (
            SELECT *, lag(close) OVER (PARTITION BY metal, is_first, if(is_first, 0, hour) ORDER BY hour) AS last_close,
                   coalesce(before, last_close) AS previous,
                   try_divide(price_usd - previous, previous) * 100 AS change
            FROM candidates)
        SELECT event_id, metal, ingestion_timestamp, price_usd, round(change, 4) AS pct_change
        FROM changes WHERE abs(change) > {SPIKE_PCT}D ORDER BY ingestion_timestamp DESC NULLS LAST, event_id""",
}

# The load timestamp column of each table.
_LOAD_TIME_COLUMNS = {"raw_prices": "processed_at", "enriched_analysis": "run_at"}


def saved_query(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Run the named query from `SAVED_QUERIES` against the current tables in `database` and return all rows."""
    tables = {
        "prices": f"`{database}`.raw_prices",
        "analysis": f"`{database}`.enriched_analysis",
    }
    return spark.sql(SAVED_QUERIES[name].format(**tables))


def summarise_saved_queries(spark: SparkSession, database: str) -> list[tuple]:
    """Return the name, row count and latest timestamp of each saved query."""

    def summarise_query(name: str) -> tuple:
        df = saved_query(spark, database, name)
        time_column = "run_at" if "run_at" in df.columns else "ingestion_timestamp"
        row_count, latest_micros = df.agg(
            F.count("*"), F.unix_micros(F.max(time_column))
        ).first()
        return name, row_count, from_micros(latest_micros)

    return run_concurrently(spark, summarise_query, SAVED_QUERIES)


def query_query_live_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load two new catalog tables with history, then the last day, summarising the saved queries after each load."""
    sources, (target, database) = Dataset(spark, folder), allocate_database(spark)
    recreate_tables(target, database)
    last_day_filters = {
        name: F.col(column)
        >= timestamp_literal(start_of_day(newest(sources[name], column)))
        for name, column in _LOAD_TIME_COLUMNS.items()
    }
    summaries = []
    for load_no in (1, 2):
        for table in catalog_tables(target):
            table.storage.append(
                sources[table.name].filter(
                    last_day_filters[table.name] == (load_no == 2)
                )
            )
        summaries += [
            (load_no, *summary) for summary in summarise_saved_queries(spark, database)
        ]
    return create_literal_df(
        spark,
        "load_no int, query_name string, row_count bigint, newest timestamp",
        summaries,
    )
