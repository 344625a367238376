"""SQL fragments for the DuckDB reference queries that define each query's expected output.

The reference SQL favors readability over scalability. It reads the dataset's tables as views.
"""

WHITE_SPACE = r"[\t-\r \x{85}\pZ]"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def pct_change(old_value: str, new_value: str) -> str:
    return f"(({new_value} - {old_value}) / nullif({old_value}, 0) * 100)"


def to_decimal(number: str, scale: int) -> str:
    """Round a number's shortest decimal representation, with ties rounded away from zero."""
    return f"({number})::VARCHAR::DECIMAL(38, {scale})"


def round_half_up(number: str, scale: int) -> str:
    return f"{to_decimal(number, scale)}::DOUBLE"


def bucket(timestamp: str, minutes: int) -> str:
    return f"make_timestamptz(epoch_us({timestamp}) // {minutes * 60_000_000} * {minutes * 60_000_000})"


def utc_date(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def utc_text(timestamp: str, suffix: str) -> str:
    return f"strftime({timestamp} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f{suffix}')"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def trend(change: str) -> str:
    return (
        f"CASE WHEN {change} > 0.3 THEN 'UP' WHEN {change} < -0.3 THEN 'DOWN' "
        f"WHEN {change} IS NOT NULL THEN 'SIDEWAYS' END"
    )


def trend_icon(change: str) -> str:
    return f"CASE WHEN {change} > 0 THEN '▲' WHEN {change} < 0 THEN '▼' ELSE '▬' END"


def first_price(tiebreaker: str = "event_id") -> str:
    return f"first(price_usd ORDER BY ingestion_timestamp, {tiebreaker})"


def last_price(tiebreaker: str = "event_id") -> str:
    return f"last(price_usd ORDER BY ingestion_timestamp, {tiebreaker})"


def pct_change_where(condition: str) -> str:
    return pct_change(
        f"{first_price()} FILTER ({condition})", f"{last_price()} FILTER ({condition})"
    )


def explode_sessions(relation: str, timestamp: str = "ingestion_timestamp") -> str:
    """Explode each row of `relation` into one row per session that contains it."""
    session_ends = (
        f"unnest(range(1, 13)) * INTERVAL 30 MINUTE + {bucket(timestamp, 30)}"
    )
    return f"(SELECT *, {session_ends} AS session_end FROM {relation})"


def build_returns_ctes(relation: str, tiebreaker: str = "event_id") -> str:
    """Build the `closes` and `returns` CTEs from the prices in `relation`."""
    return f"""
closes AS (
    SELECT metal, {bucket("ingestion_timestamp", 5)} AS bar_start, {last_price(tiebreaker)} AS close_price
    FROM {relation} GROUP BY ALL),
returns AS (
    SELECT later.metal, later.bar_start, {pct_change("earlier.close_price", "later.close_price")} AS return_pct
    FROM closes later JOIN closes earlier
      ON earlier.metal = later.metal AND earlier.bar_start + INTERVAL 5 MINUTE = later.bar_start)"""


TICKS = """
ticks AS (
    SELECT * FROM raw_prices
    WHERE metal IS NOT NULL AND ingestion_timestamp IS NOT NULL AND isfinite(price_usd) AND price_usd > 0)"""

RETURNS = f"""{TICKS}, {build_returns_ctes("ticks")},
plausible AS (SELECT * FROM returns WHERE abs(return_pct) <= 5)"""

CHANGES = f"""{TICKS},
changes AS (
    SELECT *, lag(price_usd) OVER (PARTITION BY metal ORDER BY ingestion_timestamp, event_id) AS previous,
           {pct_change("previous", "price_usd")} AS change
    FROM (SELECT DISTINCT * FROM ticks)),
spikes AS (SELECT * FROM changes WHERE abs(change) > 0.3)"""

SESSION = """
session AS (
    SELECT *, first_value(price_usd) OVER (PARTITION BY metal ORDER BY ingestion_timestamp, event_id) AS opening
    FROM raw_prices
    WHERE isfinite(price_usd)
      AND ingestion_timestamp >= (SELECT max(ingestion_timestamp) FROM raw_prices) - INTERVAL 6 HOUR)"""

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"


def _json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def _iso_time(field: str) -> str:
    text = f"(doc ->> '$.{field}')"
    has_offset = rf"regexp_matches({text}, ':\d\d(\.\d+)?(Z|[+-][\d:]+)$')"
    return (
        f"CASE WHEN {has_offset} THEN try_cast({text} AS TIMESTAMPTZ) "
        f"ELSE try_cast({text} AS TIMESTAMP) AT TIME ZONE 'UTC' END"
    )


MESSAGES = f"""
messages AS (
    SELECT *, doc ->> '$.metal' AS metal,
           CASE WHEN json_type(doc, '$.price_usd') IN {_NUMBER_TYPES}
                THEN (doc ->> '$.price_usd')::DOUBLE END AS price_usd,
           {_iso_time("api_timestamp")} AS api_timestamp,
           {_iso_time("ingestion_timestamp")} AS ingestion_timestamp,
           doc ->> '$.airflow_run_id' AS airflow_run_id
    FROM (SELECT *, {_json_object("payload")} AS doc FROM price_messages))"""

POLLS = f"""
polls AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error'
                   WHEN doc IS NULL THEN 'unreadable'
                   WHEN (doc -> '$.success')::VARCHAR IS DISTINCT FROM 'true' THEN 'api_error'
                   ELSE 'accepted' END AS outcome,
           CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN to_timestamp(nullif((doc ->> '$.timestamp')::BIGINT, 0)) END AS api_timestamp
    FROM (SELECT *, {_json_object("body")} AS doc FROM poll_responses)),
entries AS (
    SELECT *, json_type(doc, '/rates/USD' || metal) AS rate_type,
           CASE WHEN rate_type IN {_NUMBER_TYPES} THEN (doc ->> ('/rates/USD' || metal))::DOUBLE END AS price_usd
    FROM (SELECT *, {strip_whitespace("unnest(string_split(coalesce(metals, 'XAU,XAG,XPT,XPD'), ','))")} AS metal
          FROM polls WHERE outcome = 'accepted')
    WHERE metal <> '')"""
