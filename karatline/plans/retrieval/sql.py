"""DuckDB reference SQL for the exact retrieval queries."""

from karatline.sources.sql import (
    SESSION,
    to_decimal,
    explode_sessions,
    pct_change,
    utc_date,
    utc_text,
)

_LINE = f"""'Time: ' || {utc_text("ingestion_timestamp", "+00:00")} || ' | Metal: ' || coalesce(metal, 'n/a')
       || ' | Price: $' || {to_decimal("price_usd", 2)}
       || ' | Change: ' || coalesce({to_decimal(pct_change("opening", "price_usd"), 3)}::VARCHAR, 'n/a') || '%'"""

_IS_USABLE = (
    "len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32"
)

SCORED = f"""
scored AS (
    SELECT topic, event_id, metal, ingestion_timestamp,
           list_distance(line.embedding::DOUBLE[], question.embedding::DOUBLE[]) AS distance
    FROM (FROM context_vectors WHERE {_IS_USABLE}) line, question_vectors question)"""

_RANKED_IN_SESSIONS = f"""{SCORED},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY session_end, topic ORDER BY distance, event_id)::INT AS rank
    FROM {explode_sessions("scored")} WHERE session_end IS NOT NULL)"""

CONTEXT_LINES = f"WITH {SESSION} SELECT event_id, {_LINE} AS line FROM session"

NEAREST_LINES = f"""
WITH {SCORED}
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY distance, event_id)::INT AS rank, event_id, metal,
       ingestion_timestamp, distance
FROM scored QUALIFY rank <= 15
"""

NEAREST_LINES_PER_RUN = f"""
WITH {_RANKED_IN_SESSIONS}
SELECT session_end, topic, rank, event_id, metal, distance FROM ranked WHERE rank <= 15
"""

RETRIEVAL_COVERAGE = f"""
WITH {_RANKED_IN_SESSIONS},
sessions AS (
    SELECT session_end, count(*) AS context_rows, count(DISTINCT metal) AS context_metals,
           count(DISTINCT metal) FILTER (rank <= 15) AS retrieved_metals,
           min(ingestion_timestamp) FILTER (rank <= 15) AS retrieved_from,
           max(ingestion_timestamp) FILTER (rank <= 15) AS retrieved_to,
           list(DISTINCT metal) AS present, list(metal) FILTER (rank <= 15) AS seen
    FROM ranked WHERE topic = 'all' GROUP BY session_end)
SELECT * EXCLUDE (present, seen),
       coalesce(array_to_string(list_filter(['XAU', 'XAG', 'XPT', 'XPD'],
           lambda main: list_contains(present, main) AND NOT list_contains(seen, main)), ','), '') AS unseen_main
FROM sessions
"""

SESSION_PROMPTS = f"""
WITH {SCORED},
context AS (
    SELECT *, first_value(price_usd)
                  OVER (PARTITION BY session_end, metal ORDER BY ingestion_timestamp, event_id) AS opening
    FROM {explode_sessions("(SELECT DISTINCT * FROM raw_prices)")}
    WHERE metal IS NOT NULL AND isfinite(price_usd) AND session_end IS NOT NULL),
retrieved AS (
    SELECT *, row_number() OVER (PARTITION BY session_end ORDER BY distance, event_id) AS rank
    FROM context JOIN (SELECT event_id, distance FROM scored WHERE topic = 'all') USING (event_id) QUALIFY rank <= 15)
SELECT session_end,
       'Context: ' || string_agg({_LINE}, chr(10) || chr(10) ORDER BY rank) || ' Questions: '
       || (SELECT string_agg(question_no || '. ' || question, chr(10) ORDER BY question_no) FROM analysis_questions)
       || ' Answer:' AS prompt
FROM retrieved GROUP BY session_end
"""

VECTOR_STORE_AUDIT = f"""
WITH states AS (
    SELECT DISTINCT event_id, ingestion_timestamp,
           CASE WHEN event_id IN (SELECT event_id FROM context_vectors WHERE {_IS_USABLE}) THEN 'searchable'
                WHEN event_id IN (SELECT event_id FROM context_vectors) THEN 'damaged' ELSE 'absent' END AS state
    FROM raw_prices
    UNION ALL
    SELECT event_id, ingestion_timestamp, 'orphaned' FROM context_vectors ANTI JOIN raw_prices USING (event_id))
SELECT {utc_date("ingestion_timestamp")} AS ingestion_date, count(*) FILTER (state = 'searchable') AS searchable,
       count(*) FILTER (state = 'damaged') AS damaged, count(*) FILTER (state = 'absent') AS not_embedded,
       count(*) FILTER (state = 'orphaned') AS orphaned
FROM states GROUP BY ALL
"""
