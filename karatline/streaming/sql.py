"""DuckDB reference SQL for the output of the streaming jobs once they have drained their input."""

from karatline.plans.answers.sql import PARSED_REPLIES
from karatline.sources.sql import (
    MESSAGES,
    POLLS,
    bucket,
    first_price,
    trend_icon,
    explode_sessions,
    last_price,
    pct_change,
    build_returns_ctes,
    round_half_up,
    trend,
    utc_date,
)

_FIELDS = "metal, price_usd, api_timestamp, ingestion_timestamp, airflow_run_id"
_IS_ON_TIME = "broker_time <= ingestion_timestamp + INTERVAL 10 MINUTE"
_FIRST = first_price("message_id")
_LAST = last_price("message_id")

_LIVE_CTES = f"""{MESSAGES},
ticks AS (
    SELECT * FROM messages
    WHERE metal IS NOT NULL AND isfinite(price_usd) AND price_usd > 0 AND ingestion_timestamp IS NOT NULL),
on_time AS (SELECT * FROM ticks WHERE {_IS_ON_TIME})"""

PUBLISHED_RECORDS = (
    f"WITH {POLLS} SELECT {_FIELDS} FROM entries WHERE rate_type IS NOT NULL"
)

# Excludes `event_id` and `processed_at`, which are generated at load time.
LOADED_PRICES = f"""
WITH {MESSAGES}
SELECT message_id, {_FIELDS}, {utc_date("ingestion_timestamp")} AS ingestion_date
FROM messages WHERE price_usd IS NOT NULL
"""

QUARANTINED_MESSAGES = f"""
WITH {MESSAGES}
SELECT message_id, broker_time,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN coalesce(json_type(doc, '$.price_usd'), 'NULL') = 'NULL' THEN 'missing_price'
            ELSE 'price_not_number' END AS reason,
       if(json_type(doc, '$.metal') = 'VARCHAR', metal, 'UNKNOWN') AS metal, payload
FROM messages WHERE price_usd IS NULL
"""

APPENDED_ANSWERS = f"""
WITH {PARSED_REPLIES}
SELECT run_id, question_no, run_at, question, coalesce(loose_answer, 'N/A') AS answer, data_window_start,
       data_window_end, {utc_date("run_at")} AS run_date
FROM parsed
"""

DISTINCT_RECORDS = f"""
WITH {MESSAGES} SELECT DISTINCT {_FIELDS} FROM messages WHERE price_usd IS NOT NULL AND {_IS_ON_TIME}
"""

LIVE_BARS = f"""
WITH {_LIVE_CTES}
SELECT metal, {bucket("ingestion_timestamp", 5)} AS bar_start, {_FIRST} AS open_price, max(price_usd) AS high_price,
       min(price_usd) AS low_price, {_LAST} AS close_price, count(*) AS message_count
FROM on_time GROUP BY ALL
"""

LIVE_SESSIONS = f"""
WITH {_LIVE_CTES}
SELECT metal, session_end, {_FIRST} AS open_price, {_LAST} AS close_price, count(*) AS message_count,
       {round_half_up(pct_change("open_price", "close_price"), 3)} AS session_pct_change,
       {trend(pct_change("open_price", "close_price"))} AS trend
FROM {explode_sessions("on_time")} GROUP BY metal, session_end
"""

LIVE_RATIOS = f"""
WITH {_LIVE_CTES}
SELECT airflow_run_id, ingestion_timestamp, {_LAST} FILTER (metal = 'XAU') AS xau_price,
       {_LAST} FILTER (metal = 'XAG') AS xag_price, xau_price / xag_price AS ratio
FROM on_time WHERE metal IN ('XAU', 'XAG') AND airflow_run_id IS NOT NULL GROUP BY airflow_run_id, ingestion_timestamp
"""

SPIKE_ALERTS = f"""
WITH {_LIVE_CTES}
SELECT message_id, metal, ingestion_timestamp, price_usd, previous_price,
       {round_half_up(pct_change("previous_price", "price_usd"), 4)} AS pct_change
FROM (SELECT *, lag(price_usd) OVER (PARTITION BY metal ORDER BY ingestion_timestamp, message_id) AS previous_price
      FROM on_time)
WHERE abs({pct_change("previous_price", "price_usd")}) > 0.3
"""

SILENCE_ALERTS = f"""
WITH {_LIVE_CTES}
SELECT metal, ingestion_timestamp AS last_seen,
       lead(ingestion_timestamp) OVER (PARTITION BY metal ORDER BY ingestion_timestamp, message_id) AS resumed_at,
       price_usd AS last_price
FROM on_time
QUALIFY coalesce(resumed_at, max(ingestion_timestamp) OVER ()) > ingestion_timestamp + INTERVAL 30 MINUTE
"""

SPIKE_BREADTH = f"""
WITH {_LIVE_CTES}, {build_returns_ctes("on_time", "message_id")}
SELECT bar_start, count(*) AS metals_compared, count(*) FILTER (return_pct > 0.3) AS spiking_up,
       count(*) FILTER (return_pct < -0.3) AS spiking_down,
       CASE spiking_up + spiking_down WHEN 0 THEN 'NONE' WHEN 1 THEN 'ISOLATED'
            WHEN metals_compared THEN 'COORDINATED' ELSE 'PARTIAL' END AS pattern
FROM returns GROUP BY bar_start
"""

LIVE_SNAPSHOT = f"""
WITH {_LIVE_CTES},
sessions AS (
    SELECT metal, {_FIRST} AS opening, {_LAST} AS latest, max(ingestion_timestamp) AS last_time
    FROM (FROM ticks
          QUALIFY ingestion_timestamp >= max(ingestion_timestamp) OVER (PARTITION BY metal) - INTERVAL 6 HOUR)
    GROUP BY metal)
SELECT metal, latest AS price_usd, last_time AS ingestion_timestamp, opening AS session_open,
       {round_half_up(pct_change("opening", "latest"), 3)} AS session_pct_change, {trend_icon("session_pct_change")} AS trend_icon
FROM sessions
"""
