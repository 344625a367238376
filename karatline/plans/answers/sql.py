"""DuckDB SQL equivalents of the reports on the model's answers."""

from karatline.sources.sql import (
    TICKS,
    WHITE_SPACE,
    pct_change_where,
    first_price,
    last_price,
    pct_change,
    strip_whitespace,
    trend,
    utc_date,
)

_TOPIC = "list_filter(['spike', 'momentum', 'decoupled', 'ratio', 'trend'], lambda word: word IN lower(question))[1]"

LATEST_SESSION = """
SELECT * FROM enriched_analysis
WHERE run_id = (SELECT first(run_id ORDER BY run_at DESC, run_id DESC) FROM enriched_analysis) ORDER BY run_at
"""

MOMENTUM_TRACKER = """
SELECT run_at, answer AS momentum_analysis FROM enriched_analysis
WHERE contains(question, 'momentum accelerating or cooling') ORDER BY run_at DESC
"""

RATIO_HISTORY = """
SELECT run_at, answer AS ratio_analysis FROM enriched_analysis
WHERE regexp_matches(question, 'XAU/XAG.*ratio', 's') ORDER BY run_at DESC
"""

INCOMPLETE_SESSIONS = """
SELECT run_id, min(run_at) AS run_at, count(*) AS completed_questions, 5 - count(*) AS failed_questions
FROM enriched_analysis GROUP BY run_id HAVING count(*) < 5 ORDER BY 2 DESC
"""

ANSWER_AUDIT = f"""
SELECT run_id, min(run_at) AS run_at, count(*) AS row_count, count(DISTINCT question) AS questions,
       count(*) FILTER (blank) AS blank_answers,
       count(*) FILTER (NOT blank AND NOT contains(lower(answer), topic)) AS off_topic_answers,
       row_count = 5 AND questions = 5 AND blank_answers = 0 AND off_topic_answers = 0 AS healthy
FROM (SELECT *, {_TOPIC} AS topic, answer IS NULL OR {strip_whitespace("answer")} IN ('', 'N/A') AS blank
      FROM enriched_analysis)
GROUP BY run_id
"""

SESSIONS_WIDE = f"""
SELECT run_id, min(run_at) AS run_at, min(data_window_start) AS data_window_start,
       max(data_window_end) AS data_window_end, max(given) FILTER (topic = 'spike') AS spike_answer,
       max(given) FILTER (topic = 'momentum') AS momentum_answer,
       max(given) FILTER (topic = 'decoupled') AS decoupled_answer, max(given) FILTER (topic = 'ratio') AS ratio_answer,
       max(given) FILTER (topic = 'trend') AS trend_answer,
       (count(DISTINCT topic) FILTER (given IS NOT NULL))::INT AS answered
FROM (SELECT *, {_TOPIC} AS topic, nullif(answer, 'N/A') AS given FROM enriched_analysis) GROUP BY run_id
"""

VERDICT_HISTORY = f"""
WITH asked AS (
    SELECT *, CASE WHEN contains(question, 'momentum accelerating or cooling') THEN 'momentum'
                   WHEN contains(question, 'Risk-On') THEN 'sentiment' END AS topic,
           list_filter(if(topic = 'momentum', ['accelerating', 'cooling'], ['risk-on', 'risk-off']),
                       lambda word: word IN lower(answer)) AS words
    FROM enriched_analysis WHERE topic IS NOT NULL),
counted AS (
    SELECT {utc_date("run_at")} AS run_date, topic,
           CASE len(words) WHEN 2 THEN 'mixed' WHEN 1 THEN words[1] ELSE 'none' END AS verdict,
           count(DISTINCT run_id) AS runs
    FROM asked GROUP BY ALL)
SELECT *, runs / sum(runs) OVER (PARTITION BY run_date, topic) AS share FROM counted
"""

# Both parsers' answers for every distinct reply and question. Replies are split into items by inserting
# a sentinel character, which no reply contains, before each numbered marker.
PARSED_REPLIES = rf"""
replies AS (SELECT DISTINCT *, {strip_whitespace("coalesce(reply, '')")} AS text FROM model_replies),
split AS (
    SELECT *, list_filter(list_transform(regexp_split_to_array(text, '\p{{Nd}}+\.{WHITE_SPACE}+'),
                                         lambda piece: {strip_whitespace("piece")}),
                          lambda piece: length(piece) > 2) AS pieces,
           string_split(regexp_replace(text, '(?m)^([0-9]+\.{WHITE_SPACE})', chr(1114111) || '\1', 'g'),
                        chr(1114111))[2:] AS items
    FROM replies),
parsed AS (
    SELECT *, pieces[question_no] AS loose_answer,
           list_filter(items, lambda item: starts_with(item, question_no || '.'))[1] AS item,
           nullif({strip_whitespace("item[length(question_no || '.') + 1:]")}, '') AS anchored_answer
    FROM split, analysis_questions)"""

ANCHORED_ANSWERS = f"""
WITH {PARSED_REPLIES}
SELECT run_id, question_no, run_at, coalesce(anchored_answer, 'N/A') AS answer, anchored_answer IS NOT NULL AS answered
FROM parsed
"""

PARSER_DISAGREEMENTS = f"""
WITH {PARSED_REPLIES}
SELECT run_id, question_no, loose_answer, anchored_answer,
       CASE WHEN loose_answer IS NULL THEN 'lost' WHEN anchored_answer IS NULL THEN 'unmarked'
            WHEN starts_with(anchored_answer, loose_answer) THEN 'cut' ELSE 'shifted' END AS kind
FROM parsed WHERE loose_answer IS DISTINCT FROM anchored_answer
"""

_WINDOWS = """
windows AS (
    SELECT run_id, min(data_window_start) AS window_start, max(data_window_end) AS window_end
    FROM enriched_analysis GROUP BY run_id)"""


def _statements_sql(separator: str, pattern: str) -> str:
    """Build CTEs for each run's data window and its distinct symbol/value pairs, split on `separator`."""
    return f"""{_WINDOWS},
statements AS (
    SELECT DISTINCT run_id, window_start, window_end, regexp_extract(parts[place], '[A-Z0-9]+$') AS metal,
           regexp_extract(parts[place + 1], '{pattern}', 1) AS said
    FROM (SELECT run_id, string_split(answer, '{separator}') AS parts, unnest(range(1, len(parts))) AS place
          FROM enriched_analysis)
    JOIN windows USING (run_id) WHERE metal <> '' AND said <> '')"""


PRICE_GROUNDING = f"""
WITH {_statements_sql(" at $", r"^([0-9]+\.[0-9]{2})([^0-9]|$)")}
SELECT run_id, metal, said::DOUBLE AS quoted_price,
       CASE WHEN window_start IS NOT NULL AND window_end IS NOT NULL THEN EXISTS (
           FROM raw_prices price
           WHERE price.metal = statements.metal AND ingestion_timestamp BETWEEN window_start AND window_end
             AND abs(price_usd - said::DOUBLE) < 0.00505) END AS grounded
FROM statements
"""

TREND_CLAIM_CHECK = f"""
WITH {TICKS}, {_statements_sql(": ", "^(UP|DOWN|SIDEWAYS)([^A-Za-z]|$)")}
SELECT run_id, statements.metal, said AS claimed,
       {pct_change(first_price(), last_price())} AS pct_change,
       {trend("pct_change")} AS actual, actual = said AS agrees
FROM statements LEFT JOIN ticks
  ON ticks.metal = statements.metal AND ingestion_timestamp BETWEEN window_start AND window_end
GROUP BY run_id, statements.metal, said
"""

MOMENTUM_CLAIM_CHECK = f"""
WITH {TICKS}, {_WINDOWS},
claims AS (
    SELECT DISTINCT run_id, if('cooling' IN lower(answer), 'COOLING', 'ACCELERATING') AS claimed, window_start,
           window_end, make_timestamptz((epoch_us(window_start) + epoch_us(window_end)) // 2) AS middle
    FROM enriched_analysis JOIN windows USING (run_id)
    WHERE contains(question, 'momentum accelerating or cooling') AND middle IS NOT NULL
      AND ('cooling' IN lower(answer)) <> ('accelerating' IN lower(answer)))
SELECT run_id, claimed, {pct_change_where("ingestion_timestamp < middle")} AS first_half_pct,
       {pct_change_where("ingestion_timestamp >= middle")} AS second_half_pct,
       CASE abs(second_half_pct) > abs(first_half_pct) WHEN true THEN 'ACCELERATING' WHEN false THEN 'COOLING' END
           AS actual,
       actual = claimed AS agrees
FROM claims LEFT JOIN (FROM ticks WHERE metal = 'XAU') ON ingestion_timestamp BETWEEN window_start AND window_end
GROUP BY run_id, claimed
"""

LATE_CONTEXT_AUDIT = """
WITH runs AS (
    SELECT run_id, min(run_at) AS run_at, min(data_window_start) AS opens, max(data_window_end) AS closes,
           opens IS NOT NULL AND closes IS NOT NULL AS has_window
    FROM enriched_analysis GROUP BY run_id),
records AS (
    SELECT ingestion_timestamp, min(processed_at) AS loaded_at
    FROM raw_prices GROUP BY airflow_run_id, metal, ingestion_timestamp)
SELECT run_id, run_at, CASE WHEN has_window THEN count(loaded_at) END AS window_records,
       CASE WHEN has_window THEN count(*) FILTER (loaded_at > run_at) END AS late_records, max(loaded_at) AS complete_at
FROM runs LEFT JOIN records ON ingestion_timestamp BETWEEN opens AND closes
GROUP BY run_id, run_at, has_window
"""
