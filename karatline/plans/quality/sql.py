"""DuckDB reference SQL for the data quality reports."""

from karatline.sources.sql import (
    MESSAGES,
    POLLS,
    TICKS,
    bucket,
    pct_change,
    seconds,
    utc_date,
)

_TIMESTAMPED_PRICES = "timed AS (SELECT * FROM raw_prices WHERE metal IS NOT NULL AND ingestion_timestamp IS NOT NULL)"
_IS_VALID_PRICE = "(isfinite(price_usd) AND price_usd > 0)"

POLL_FAILURE_REPORT = f"""
WITH {POLLS},
dated AS (
    SELECT *, {utc_date("ingestion_timestamp")} AS poll_date,
           count(DISTINCT ingestion_timestamp) OVER run > 1 AS retried,
           NOT bool_or(outcome = 'accepted') OVER run AS failed
    FROM polls WINDOW run AS (PARTITION BY feed_id, {utc_date("ingestion_timestamp")}, airflow_run_id))
SELECT feed_id, poll_date, count(*) AS attempts, count(*) FILTER (outcome = 'no_response') AS no_response,
       count(*) FILTER (outcome = 'http_error') AS http_error, count(*) FILTER (outcome = 'unreadable') AS unreadable,
       count(*) FILTER (outcome = 'api_error') AS api_error, count(*) FILTER (outcome = 'accepted') AS accepted,
       count(DISTINCT airflow_run_id) FILTER (retried) AS retried_runs,
       count(DISTINCT airflow_run_id) FILTER (failed) AS failed_runs
FROM dated GROUP BY ALL
"""

MISSING_METALS_REPORT = f"""
WITH {POLLS}
SELECT metal, count(*) AS requested, count(*) - count(rate_type) AS absent,
       count(rate_type) - count(price_usd) AS unpriced, count(price_usd) AS priced,
       max(ingestion_timestamp) FILTER (price_usd IS NOT NULL) AS last_priced_at
FROM (SELECT DISTINCT poll_id, metal, rate_type, price_usd, ingestion_timestamp FROM entries) GROUP BY metal
"""

POLL_LINEAGE = f"""
WITH {POLLS},
expected AS (SELECT DISTINCT airflow_run_id AS run, metal FROM entries WHERE price_usd IS NOT NULL),
stored AS (SELECT * FROM expected INTERSECT SELECT airflow_run_id, metal FROM raw_prices),
runs AS (
    SELECT airflow_run_id, count(DISTINCT ingestion_timestamp) AS attempts,
           (SELECT count(*) FROM expected WHERE run = airflow_run_id) AS expected_metals,
           (SELECT count(*) FROM stored WHERE run = airflow_run_id) AS stored_metals
    FROM polls WHERE airflow_run_id IS NOT NULL GROUP BY airflow_run_id)
SELECT *, CASE WHEN expected_metals = 0 THEN 'failed' WHEN stored_metals = 0 THEN 'not_loaded'
               WHEN stored_metals = expected_metals THEN 'complete' ELSE 'partial' END AS status
FROM runs
"""

TOPIC_AND_TABLE_MISMATCHES = f"""
WITH {MESSAGES},
sides AS (
    SELECT airflow_run_id, metal, ingestion_timestamp, true AS in_topic FROM messages WHERE price_usd IS NOT NULL
    UNION ALL
    SELECT airflow_run_id, metal, ingestion_timestamp, false FROM raw_prices)
SELECT airflow_run_id, metal, ingestion_timestamp, count(*) FILTER (in_topic) AS topic_count,
       count(*) FILTER (NOT in_topic) AS table_count,
       CASE WHEN table_count = 0 THEN 'lost' WHEN topic_count = 0 THEN 'unsourced'
            WHEN table_count > 1 THEN 'doubled' ELSE 'resent' END AS status
FROM sides
WHERE ingestion_timestamp BETWEEN (SELECT min(ingestion_timestamp) FROM sides WHERE in_topic)
                              AND (SELECT max(ingestion_timestamp) FROM raw_prices)
GROUP BY airflow_run_id, metal, ingestion_timestamp HAVING topic_count <> 1 OR table_count <> 1
"""

OUT_OF_ORDER_MESSAGES = f"""
WITH {MESSAGES}
SELECT topic_partition, {utc_date("broker_time")} AS arrival_date, count(*) AS messages,
       count(*) FILTER (delay > 0) AS out_of_order, count(*) FILTER (delay > 600) AS over_10_minutes,
       max(delay) AS max_delay_seconds
FROM (SELECT *, {seconds("ingestion_timestamp", "max(ingestion_timestamp) OVER so_far")} AS delay
      FROM messages WHERE ingestion_timestamp IS NOT NULL
      WINDOW so_far AS (PARTITION BY topic_partition ORDER BY message_id))
GROUP BY ALL
"""

PRICE_TABLE_QUALITY = f"""
SELECT {utc_date("ingestion_timestamp")} AS ingestion_date, metal, count(*) AS row_count,
       count(*) - count(DISTINCT event_id) AS repeated_rows,
       count(DISTINCT event_id)
           - count(DISTINCT (price_usd, api_timestamp, ingestion_timestamp, airflow_run_id)) AS replayed_rows,
       count(*) FILTER (NOT {_IS_VALID_PRICE}) AS bad_prices, count(*) - count(api_timestamp) AS no_api_time,
       count(*) - count(airflow_run_id) AS no_run_id,
       count(*) FILTER (processed_at > ingestion_timestamp + INTERVAL 10 MINUTE) AS late_rows
FROM raw_prices GROUP BY ALL
"""

# Exact counts for validating the approximations of `estimate_distinct_counts`.
EXACT_DISTINCT_COUNTS = f"""
SELECT {utc_date("ingestion_timestamp")} AS ingestion_date, count(*) AS row_count,
       count(DISTINCT airflow_run_id) AS polls, count(DISTINCT metal) AS metals,
       count(DISTINCT (airflow_run_id, metal)) FILTER (airflow_run_id || metal IS NOT NULL) AS records
FROM raw_prices WHERE ingestion_timestamp IS NOT NULL GROUP BY ROLLUP (1) HAVING row_count > 0
"""

# Exact latencies for validating the approximate quantiles of `compute_latency_quantiles`.
LATENCIES = f"""
UNPIVOT (SELECT {utc_date("ingestion_timestamp")} AS ingestion_date,
                {seconds("api_timestamp", "ingestion_timestamp")} AS quote_age,
                {seconds("ingestion_timestamp", "processed_at")} AS load_delay
         FROM raw_prices)
ON quote_age, load_delay INTO NAME stage VALUE seconds
"""

BAD_TICKS = f"""
WITH {_TIMESTAMPED_PRICES}
SELECT event_id, metal, ingestion_timestamp, price_usd, median_price,
       CASE WHEN NOT {_IS_VALID_PRICE} THEN 'invalid'
            WHEN sound_prices >= 3 AND abs({pct_change("median_price", "price_usd")}) > 5 THEN 'outlier' END AS reason
FROM (SELECT *, median(price_usd) FILTER ({_IS_VALID_PRICE}) OVER clock_hour AS median_price,
             count(*) FILTER ({_IS_VALID_PRICE}) OVER clock_hour AS sound_prices
      FROM (SELECT DISTINCT * FROM timed)
      WINDOW clock_hour AS (PARTITION BY metal, {bucket("ingestion_timestamp", 60)}))
WHERE reason IS NOT NULL
"""

API_CLOCK_REPAIR = f"""
SELECT DISTINCT event_id, airflow_run_id, ingestion_timestamp, api_timestamp,
       floor({seconds("ingestion_timestamp", "api_timestamp")} / 3600 + 0.5)::INT AS offset_hours,
       api_timestamp - offset_hours * INTERVAL 1 HOUR AS corrected_api_timestamp
FROM raw_prices WHERE offset_hours BETWEEN 1 AND 14
"""

FROZEN_QUOTES = f"""
WITH {TICKS},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY metal ORDER BY ingestion_timestamp, event_id)
            - row_number() OVER (PARTITION BY metal, price_usd ORDER BY ingestion_timestamp, event_id) AS island
    FROM (SELECT DISTINCT * FROM ticks))
SELECT metal, min(ingestion_timestamp) AS frozen_from, max(ingestion_timestamp) AS frozen_to, price_usd,
       count(DISTINCT ingestion_timestamp) AS polls, count(DISTINCT api_timestamp) AS quote_times
FROM islands GROUP BY metal, price_usd, island HAVING frozen_to >= frozen_from + INTERVAL 30 MINUTE
"""

POLL_GAPS = f"""
WITH {_TIMESTAMPED_PRICES},
polled AS (SELECT DISTINCT metal, {bucket("ingestion_timestamp", 5)} AS bar_start FROM timed),
gaps AS (
    SELECT metal, lag(bar_start) OVER (PARTITION BY metal ORDER BY bar_start) + INTERVAL 5 MINUTE AS gap_start,
           bar_start AS gap_end
    FROM polled QUALIFY gap_start < gap_end)
SELECT metal, gap_start, gap_end, count(*) AS missed_buckets,
       count(*) FILTER (missed NOT IN (SELECT bar_start FROM polled)) AS outage_buckets
FROM (SELECT *, unnest(range(gap_start, gap_end, INTERVAL 5 MINUTE)) AS missed FROM gaps) GROUP BY ALL
"""

ANALYSIS_SCHEDULE = f"""
WITH schedule AS (
    SELECT unnest(generate_series({bucket("min(ingestion_timestamp)", 30)}, {bucket("max(ingestion_timestamp)", 30)},
                                  INTERVAL 30 MINUTE)) + INTERVAL 30 MINUTE AS due_at
    FROM raw_prices),
replayed AS (
    SELECT due_at, count(*) FILTER (ingestion_timestamp >= due_at - INTERVAL 30 MINUTE) AS fresh_rows,
           count(ingestion_timestamp) AS context_rows, min(ingestion_timestamp) AS data_window_start,
           max(ingestion_timestamp) AS data_window_end,
           (SELECT count(DISTINCT run_id) FROM enriched_analysis
            WHERE run_at >= due_at AND run_at < due_at + INTERVAL 30 MINUTE) AS runs_stored
    FROM schedule LEFT JOIN raw_prices
      ON ingestion_timestamp >= due_at - INTERVAL 6 HOUR AND ingestion_timestamp < due_at
    GROUP BY due_at)
SELECT *, CASE WHEN fresh_rows = 0 THEN 'skipped' WHEN runs_stored = 0 THEN 'missed' ELSE 'ran' END AS status
FROM replayed
"""

MESSAGE_SCHEMA_DRIFT = f"""
WITH {MESSAGES},
declared AS (SELECT unnest(['metal', 'price_usd', 'api_timestamp', 'ingestion_timestamp', 'airflow_run_id']) AS name),
fields AS (
    SELECT broker_time, field.key AS name, arg_max(field.type, field.id) AS kind
    FROM messages, json_each(doc) AS field GROUP BY message_id, broker_time, field.key
    UNION ALL
    SELECT broker_time, name, 'ABSENT' FROM messages, declared WHERE NOT list_contains(json_keys(doc), name))
SELECT {utc_date("broker_time")} AS arrival_date, name AS field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(kind) END AS json_type,
       name IN (SELECT name FROM declared) AS declared, count(*) AS messages, min(broker_time) AS first_seen
FROM fields GROUP BY ALL
"""
