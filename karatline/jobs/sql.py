"""DuckDB reference queries for the batch job outputs. Generated ID and free-text columns are excluded."""

from karatline.plans.answers.sql import (
    INCOMPLETE_SESSIONS,
    LATEST_SESSION,
    MOMENTUM_TRACKER,
    PARSED_REPLIES,
    RATIO_HISTORY,
)
from karatline.plans.market.sql import MARKET_SNAPSHOT, VOLATILITY_SPIKES
from karatline.plans.retrieval.sql import SCORED
from karatline.sources.sql import (
    MESSAGES,
    POLLS,
    TICKS,
    bucket,
    pct_change_where,
    first_price,
    trend_icon,
    explode_sessions,
    last_price,
    pct_change,
    round_half_up,
    trend,
    utc_date,
    utc_text,
)


def _partition_summary_sql(
    table: str, layer: str, time_col: str, cluster_col: str
) -> str:
    return f"""
SELECT '{table}' AS table_name, {utc_date(time_col)} AS partition_date, '{layer}' AS layer, count(*) AS row_count,
       count(DISTINCT {cluster_col}) AS cluster_keys, min({time_col}) AS first_time, max({time_col}) AS last_time
FROM {table} GROUP BY ALL"""


TABLE_PARTITIONS = f"""
{_partition_summary_sql("raw_prices", "raw", "ingestion_timestamp", "metal")}
UNION ALL {_partition_summary_sql("enriched_analysis", "enriched", "run_at", "run_id")}
"""


def _export_summary_sql(name: str, query: str, time_col: str, answer_expr: str) -> str:
    return f"""
SELECT '{name}' AS export_name, count(*) AS row_count, {utc_text(f"max({time_col})", " UTC")} AS newest,
       coalesce(sum(length({answer_expr})), 0)::BIGINT AS answer_chars
FROM ({query})"""


EXPORT_SUMMARY = " UNION ALL ".join(
    [
        _export_summary_sql(
            "raw_prices", "FROM raw_prices", "ingestion_timestamp", "''"
        ),
        _export_summary_sql(
            "all_answers", "FROM enriched_analysis", "run_at", "answer"
        ),
        _export_summary_sql("latest_session", LATEST_SESSION, "run_at", "answer"),
        _export_summary_sql(
            "momentum_tracker", MOMENTUM_TRACKER, "run_at", "momentum_analysis"
        ),
        _export_summary_sql("ratio_history", RATIO_HISTORY, "run_at", "ratio_analysis"),
    ]
)

SNAPSHOT_OF_POLLS = f"""
WITH {POLLS},
loaded AS (SELECT *, count(*) OVER (PARTITION BY metal) AS loaded_rows FROM entries WHERE price_usd IS NOT NULL),
sessions AS (
    SELECT metal, loaded_rows, {first_price("price_usd")} AS opening, {last_price("price_usd")} AS latest,
           max(ingestion_timestamp) AS last_time
    FROM loaded WHERE ingestion_timestamp >= (SELECT max(ingestion_timestamp) FROM loaded) - INTERVAL 6 HOUR
    GROUP BY metal, loaded_rows)
SELECT metal, latest AS price_usd, last_time AS ingestion_timestamp,
       {round_half_up(pct_change("opening", "latest"), 3)} AS session_pct_change, {trend_icon("session_pct_change")} AS trend_icon,
       loaded_rows
FROM sessions
"""

DEDUPLICATED_PRICES = """
SELECT *, count(*) OVER record AS copies FROM raw_prices
WINDOW record AS (PARTITION BY airflow_run_id, metal, if(airflow_run_id IS NULL, ingestion_timestamp, NULL))
QUALIFY row_number() OVER (record ORDER BY ingestion_timestamp DESC NULLS LAST, event_id DESC) = 1
"""

MERGED_PRICES = f"""
WITH {MESSAGES},
candidates AS (
    SELECT *, true AS is_stored FROM raw_prices
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM messages WHERE price_usd IS NOT NULL)
SELECT airflow_run_id, metal, price_usd, api_timestamp, ingestion_timestamp,
       CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER record THEN 'updated' ELSE 'inserted' END AS action
FROM candidates WHERE airflow_run_id IS NOT NULL AND metal IS NOT NULL AND ingestion_timestamp IS NOT NULL
WINDOW record AS (PARTITION BY airflow_run_id, metal)
QUALIFY row_number() OVER (record ORDER BY ingestion_timestamp DESC, is_stored DESC, event_id DESC, message_id DESC) = 1
"""

BACKFILLED_PRICES = f"""
WITH {POLLS}
SELECT airflow_run_id, metal, price_usd, api_timestamp, ingestion_timestamp,
       {utc_date("ingestion_timestamp")} AS ingestion_date
FROM entries ANTI JOIN raw_prices USING (airflow_run_id, metal)
WHERE airflow_run_id IS NOT NULL AND price_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY airflow_run_id, metal ORDER BY ingestion_timestamp DESC, poll_id DESC) = 1
"""


def _spikes_sql(condition: str, alias: str) -> str:
    return f"""(
    SELECT event_id, metal, ingestion_timestamp, {pct_change("lag(price_usd) OVER earlier", "price_usd")} AS {alias}
    FROM ticks WHERE {condition}
    WINDOW earlier AS (PARTITION BY metal ORDER BY ingestion_timestamp, event_id) QUALIFY abs({alias}) > 0.3)"""


SPIKE_TABLE_CHANGES = f"""
WITH {TICKS}
SELECT event_id, metal, ingestion_timestamp,
       CASE WHEN old_pct IS NULL THEN 'inserted' WHEN new_pct IS NULL THEN 'deleted' ELSE 'updated' END AS action,
       old_pct, new_pct
FROM {_spikes_sql(f"processed_at < (SELECT {bucket('max(processed_at)', 1440)} FROM raw_prices)", "old_pct")}
FULL JOIN {_spikes_sql("true", "new_pct")} USING (event_id, metal, ingestion_timestamp)
WHERE old_pct IS DISTINCT FROM new_pct
"""

REPAIRED_ANALYSIS = f"""
WITH {PARSED_REPLIES}
SELECT run_id, run_at, question, coalesce(anchored_answer, 'N/A') AS answer, data_window_start, data_window_end,
       if(run_id IN (SELECT run_id FROM enriched_analysis), 'replaced', 'inserted') AS action
FROM parsed
UNION ALL
SELECT *, 'kept' FROM enriched_analysis WHERE run_id NOT IN (SELECT run_id FROM model_replies)
"""

_IS_FIRST_HALF = "ingestion_timestamp < session_end - INTERVAL 3 HOUR"

SESSION_FIGURES = f"""
WITH {TICKS},
moves AS (
    SELECT *, {pct_change("lag(price_usd) OVER earlier", "price_usd")} AS change FROM {explode_sessions("ticks")}
    WINDOW earlier AS (PARTITION BY session_end, metal ORDER BY ingestion_timestamp, event_id)),
metals AS (
    SELECT session_end, metal, bool_or(abs(change) > 0.3) AS spiked, {last_price()} AS latest,
           {trend(pct_change(first_price(), last_price()))} AS trend, max(ingestion_timestamp) AS last_time,
           abs({pct_change_where(f"NOT {_IS_FIRST_HALF}")}) - abs({pct_change_where(_IS_FIRST_HALF)}) AS speedup
    FROM moves GROUP BY session_end, metal),
runs AS (
    SELECT session_end AS run_at,
           [count(*) FILTER (spiked), max(speedup) FILTER (metal = 'XAU'), sum((trend <> gold_trend)::INT),
            max(latest) FILTER (metal = 'XAU') / max(latest) FILTER (metal = 'XAG'),
            count(*) FILTER (trend = 'UP') - count(*) FILTER (trend = 'DOWN')] AS figures
    FROM (SELECT *, max(trend) FILTER (metal = 'XAU') OVER (PARTITION BY session_end) AS gold_trend FROM metals)
    GROUP BY session_end HAVING max(last_time) >= session_end - INTERVAL 30 MINUTE)
SELECT run_at, question_no, question, figures[question_no] AS figure FROM runs, analysis_questions
"""

ANALYSIS_RUN = f"""
WITH {SCORED}, {PARSED_REPLIES},
context AS (
    SELECT *, (SELECT max(processed_at) FROM raw_prices) AS as_of FROM raw_prices
    WHERE ingestion_timestamp >= as_of - INTERVAL 6 HOUR),
retrieved AS (
    SELECT * FROM scored WHERE topic = 'all' AND event_id IN (SELECT event_id FROM context)
    ORDER BY distance, event_id LIMIT 15),
answers AS (
    SELECT question_no, loose_answer FROM parsed QUALIFY rank() OVER (ORDER BY run_at DESC, run_id DESC) = 1)
SELECT question_no, question, coalesce(loose_answer, 'N/A') AS answer,
       (SELECT min(ingestion_timestamp) FROM context) AS data_window_start,
       (SELECT max(ingestion_timestamp) FROM context) AS data_window_end,
       (SELECT coalesce(string_agg(event_id, ',' ORDER BY distance, event_id), '') FROM retrieved) AS retrieved_ids
FROM analysis_questions LEFT JOIN answers USING (question_no)
WHERE EXISTS (FROM context WHERE ingestion_timestamp >= as_of - INTERVAL 30 MINUTE)
"""

BACKLOG_LOG = f"""
WITH {MESSAGES},
batches AS (
    SELECT *, count(price_usd) OVER earlier // greatest((count(*) OVER () + 3) // 4, 4) + 1 AS batch_no
    FROM messages WINDOW earlier AS (ORDER BY broker_time, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT batch_no, topic_partition, count(price_usd) AS loaded, count(*) - count(price_usd) AS rejected,
       max(message_id) AS last_message_id,
       (sum(count(*)) OVER (PARTITION BY topic_partition ORDER BY batch_no DESC) - count(*))::BIGINT AS waiting
FROM batches GROUP BY batch_no, topic_partition
"""

_SAVED_QUERIES = {
    "latest_session": (LATEST_SESSION, "run_at"),
    "momentum_tracker": (MOMENTUM_TRACKER, "run_at"),
    "ratio_history": (RATIO_HISTORY, "run_at"),
    "incomplete_sessions": (INCOMPLETE_SESSIONS, "run_at"),
    "market_snapshot": (MARKET_SNAPSHOT, "ingestion_timestamp"),
    "volatility_spikes": (VOLATILITY_SPIKES, "ingestion_timestamp"),
}


def _loaded_table_cte(table: str, time_col: str, load_no: int) -> str:
    last_day = f"(SELECT max({utc_date(time_col)}) FROM {table})"
    return f"{table} AS (SELECT * FROM {table} WHERE {load_no} = 2 OR {utc_date(time_col)} < {last_day})"


SAVED_QUERY_SUMMARIES = " UNION ALL ".join(
    f"""(
WITH {_loaded_table_cte("raw_prices", "processed_at", load_no)}, {_loaded_table_cte("enriched_analysis", "run_at", load_no)}
SELECT {load_no} AS load_no, '{name}' AS query_name, count(*) AS row_count, max({time_col}) AS newest FROM ({query}))"""
    for load_no in (1, 2)
    for name, (query, time_col) in _SAVED_QUERIES.items()
)
