"""DuckDB reference queries for the market analyses."""

from karatline.sources.sql import (
    CHANGES,
    RETURNS,
    SESSION,
    TICKS,
    bucket,
    first_price,
    trend_icon,
    explode_sessions,
    last_price,
    pct_change,
    round_half_up,
    seconds,
    trend,
)

_BAR_AGGREGATES = f"""{first_price()} AS open_price, max(price_usd) AS high_price, min(price_usd) AS low_price,
       {last_price()} AS close_price, count(*) AS row_count"""

FRESHNESS_CHECK = """
SELECT as_of, count(ingestion_timestamp) AS row_count, row_count > 0 AS has_new_data
FROM (SELECT max(processed_at) AS as_of FROM raw_prices)
LEFT JOIN raw_prices ON ingestion_timestamp >= as_of - INTERVAL 30 MINUTE GROUP BY as_of
"""

STALE_SERIES = f"""
SELECT metal, max(ingestion_timestamp) AS last_seen, {seconds("last_seen", "max(as_of)")} AS silent_seconds,
       count(*) FILTER (ingestion_timestamp >= as_of - INTERVAL 30 MINUTE) AS fresh_rows, fresh_rows = 0 AS is_stale
FROM (SELECT *, max(ingestion_timestamp) OVER () AS as_of FROM raw_prices
      WHERE metal IS NOT NULL AND ingestion_timestamp IS NOT NULL)
GROUP BY metal
"""

SESSION_CHANGES = f"""
WITH {SESSION}
SELECT metal, price_usd, ingestion_timestamp, {round_half_up(pct_change("opening", "price_usd"), 3)} AS session_pct_change
FROM session ORDER BY ingestion_timestamp
"""

MARKET_SNAPSHOT = f"""
WITH {SESSION}
SELECT metal, price_usd, {round_half_up(pct_change("opening", "price_usd"), 3)} AS session_pct_change, ingestion_timestamp,
       {trend_icon("session_pct_change")} AS trend_icon
FROM session
QUALIFY row_number() OVER (PARTITION BY metal ORDER BY ingestion_timestamp DESC, event_id DESC) = 1
ORDER BY session_pct_change DESC NULLS LAST
"""

PRICE_BARS = f"""
WITH {TICKS}
SELECT metal, {bucket("ingestion_timestamp", 5)} AS bar_start, {_BAR_AGGREGATES} FROM ticks GROUP BY ALL
"""

BAR_ROLLUPS = f"""
WITH {TICKS},
bars AS (
    SELECT metal, 'hour' AS grain, {bucket("ingestion_timestamp", 60)} AS bar_start, {_BAR_AGGREGATES} FROM ticks GROUP BY ALL
    UNION ALL
    SELECT metal, 'day', {bucket("ingestion_timestamp", 1440)}, {_BAR_AGGREGATES} FROM ticks GROUP BY ALL)
SELECT *, {pct_change("lag(close_price) OVER earlier", "close_price")} AS pct_change
FROM bars WINDOW earlier AS (PARTITION BY metal, grain ORDER BY bar_start)
"""

FILLED_PRICE_GRID = f"""
WITH {RETURNS},
grid AS (
    SELECT metal, unnest(generate_series(min(bar_start), max(bar_start), INTERVAL 5 MINUTE)) AS bar_start
    FROM closes GROUP BY metal)
SELECT grid.metal, grid.bar_start, close_price AS price_usd,
       ({seconds("closes.bar_start", "grid.bar_start")} / 300)::BIGINT AS age_buckets
FROM grid ASOF JOIN closes ON closes.metal = grid.metal AND closes.bar_start <= grid.bar_start
"""

ROLLING_VOLATILITY = f"""
WITH {RETURNS}
SELECT metal, bar_start, return_pct, count(*) OVER recent AS returns_seen,
       stddev_samp(return_pct) OVER recent AS volatility
FROM plausible
WINDOW recent AS (PARTITION BY metal ORDER BY bar_start RANGE INTERVAL 355 MINUTE PRECEDING)
"""

_NUMBERED_CLOSES = "numbered AS (SELECT *, row_number() OVER (PARTITION BY metal ORDER BY bar_start) AS n FROM closes)"

SMOOTHED_MOMENTUM = f"""
WITH RECURSIVE {RETURNS}, {_NUMBERED_CLOSES},
averages AS (
    SELECT *, close_price AS fast_average, close_price AS slow_average FROM numbered WHERE n = 1
    UNION ALL
    SELECT next.*, 2 / 13 * next.close_price + (1 - 2 / 13) * fast_average,
           2 / 73 * next.close_price + (1 - 2 / 73) * slow_average
    FROM averages JOIN numbered next ON next.metal = averages.metal AND next.n = averages.n + 1)
SELECT metal, bar_start, close_price, fast_average, slow_average FROM averages
"""

PRICE_SWINGS = f"""
WITH RECURSIVE {RETURNS}, {_NUMBERED_CLOSES},
walk AS (
    SELECT metal, n, 0::BIGINT AS swing_no, bar_start AS best_start, close_price AS best, false AS confirms,
           bar_start AS point_start, close_price AS point
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT metal, n, swing_no + confirms::INT, if(confirms OR improves, bar_start, best_start),
           if(confirms OR improves, close_price, best), confirms, best_start, best
    FROM (SELECT next.*, swing_no, best_start, best,
                 {pct_change("best", "close_price")} AS change, if(swing_no % 2 = 0, change < -0.3, change > 0.3) AS confirms,
                 if(swing_no % 2 = 0, close_price > best, close_price < best) AS improves
          FROM walk JOIN numbered next ON next.metal = walk.metal AND next.n = walk.n + 1))
SELECT metal, swing_no, if(swing_no % 2 = 1, 'HIGH', 'LOW') AS kind, point_start AS bar_start, point AS price_usd,
       best_start AS confirmed_at
FROM walk WHERE confirms
"""

VOLATILITY_SPIKES = f"""
SELECT event_id, metal, ingestion_timestamp, price_usd, {round_half_up("change", 4)} AS pct_change
FROM (SELECT *, {pct_change("lag(price_usd) OVER earlier", "price_usd")} AS change
      FROM raw_prices WHERE isfinite(price_usd)
      WINDOW earlier AS (PARTITION BY metal ORDER BY ingestion_timestamp NULLS FIRST, event_id))
WHERE abs(change) > 0.3 ORDER BY ingestion_timestamp DESC NULLS LAST
"""

SPIKE_CAUSES = f"""
SELECT event_id, metal, ingestion_timestamp, price_usd, previous_price,
       {pct_change("previous_price", "price_usd")} AS pct_change,
       CASE WHEN price_usd <= 0 OR previous_price <= 0 OR abs(pct_change) > 5 THEN 'bad_price'
            WHEN {bucket("ingestion_timestamp", 5)} = {bucket("previous_time", 5)} THEN 'conflicting_quotes'
            WHEN ingestion_timestamp <= previous_time + INTERVAL 30 MINUTE THEN 'market' ELSE 'gap' END AS cause
FROM (SELECT *, lag(price_usd) OVER earlier AS previous_price, lag(ingestion_timestamp) OVER earlier AS previous_time
      FROM raw_prices WHERE isfinite(price_usd)
      WINDOW earlier AS (PARTITION BY metal ORDER BY ingestion_timestamp NULLS FIRST, event_id))
WHERE abs(pct_change) > 0.3
"""

SPIKE_EPISODES = f"""
WITH {CHANGES},
marked AS (
    SELECT *, coalesce(ingestion_timestamp > lag(ingestion_timestamp) OVER earlier + INTERVAL 30 MINUTE, true) AS opens
    FROM spikes WINDOW earlier AS (PARTITION BY metal ORDER BY ingestion_timestamp, event_id))
SELECT metal, min(ingestion_timestamp) AS episode_start, max(ingestion_timestamp) AS episode_end,
       count(*) AS spikes, max(abs(change)) AS peak_pct,
       {pct_change("first(previous ORDER BY ingestion_timestamp, event_id)", last_price())} AS net_pct
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY metal ORDER BY ingestion_timestamp, event_id) AS episode FROM marked)
GROUP BY metal, episode
"""

SPIKE_FOLLOW_THROUGH = f"""
WITH {CHANGES}
SELECT spike.event_id, spike.metal, spike.ingestion_timestamp, spike.change AS spike_pct,
       last(later.price_usd ORDER BY later.ingestion_timestamp, later.event_id) AS later_price,
       {pct_change("spike.price_usd", "later_price")} AS later_pct,
       CASE sign(later_pct) * sign(spike.change) WHEN 1 THEN 'CONTINUED' WHEN -1 THEN 'REVERSED'
            WHEN 0 THEN 'FLAT' END AS outcome
FROM spikes spike LEFT JOIN ticks later
  ON later.metal = spike.metal AND later.ingestion_timestamp > spike.ingestion_timestamp
 AND later.ingestion_timestamp <= spike.ingestion_timestamp + INTERVAL 30 MINUTE
GROUP BY spike.event_id, spike.metal, spike.ingestion_timestamp, spike.change, spike.price_usd
"""

COORDINATED_SPIKES = f"""
WITH {RETURNS},
members AS (
    SELECT DISTINCT airflow_run_id, metal,
           {bucket("min(ingestion_timestamp) OVER (PARTITION BY airflow_run_id)", 5)} AS bar_start
    FROM ticks WHERE airflow_run_id IS NOT NULL)
SELECT airflow_run_id, bar_start, count(*) AS metals_compared,
       count(*) FILTER (abs(return_pct) > 0.3) AS metals_spiking,
       CASE metals_spiking WHEN 1 THEN 'ISOLATED' WHEN metals_compared THEN 'COORDINATED'
            ELSE 'PARTIAL' END AS pattern,
       first(metal ORDER BY abs(return_pct) DESC, metal) AS top_metal
FROM members JOIN returns USING (metal, bar_start)
GROUP BY airflow_run_id, bar_start HAVING metals_spiking > 0
"""

# The exact price moves whose quantiles `compute_move_quantiles` estimates.
PRICE_MOVES = f"""
WITH {TICKS},
instants AS (SELECT metal, ingestion_timestamp, {last_price()} AS price FROM ticks GROUP BY ALL)
SELECT metal, abs({pct_change("lag(price) OVER earlier", "price")}) AS move
FROM instants WINDOW earlier AS (PARTITION BY metal ORDER BY ingestion_timestamp) QUALIFY move IS NOT NULL
"""

SESSION_WINDOWS = f"""
WITH {TICKS}
SELECT metal, session_end, {_BAR_AGGREGATES}, min(ingestion_timestamp) AS data_window_start,
       max(ingestion_timestamp) AS data_window_end,
       {round_half_up(pct_change("open_price", "close_price"), 3)} AS session_pct_change
FROM {explode_sessions("ticks")} GROUP BY metal, session_end
"""

HALF_SESSION_MOMENTUM = f"""
WITH {TICKS},
halves AS (
    SELECT metal, session_end, ingestion_timestamp < session_end - INTERVAL 3 HOUR AS is_first,
           {pct_change(first_price(), last_price())} AS change
    FROM {explode_sessions("ticks")} GROUP BY ALL)
SELECT metal, session_end, early.change AS first_half_pct, late.change AS second_half_pct,
       if(abs(late.change) > abs(early.change), 'ACCELERATING', 'COOLING') AS momentum
FROM halves early JOIN halves late USING (metal, session_end) WHERE early.is_first AND NOT late.is_first
"""

FINAL_TREND = f"""
WITH {TICKS},
sessions AS (
    SELECT metal, session_end, {first_price()} AS open_price, {last_price()} AS close_price,
           {pct_change("open_price", "close_price")} AS pct_change, {trend("pct_change")} AS trend
    FROM {explode_sessions("ticks")} GROUP BY metal, session_end),
islands AS (
    SELECT *, epoch_us(session_end) // 1800000000
              - row_number() OVER (PARTITION BY metal, trend ORDER BY session_end) AS island
    FROM sessions)
SELECT * EXCLUDE (island), row_number() OVER (PARTITION BY metal, trend, island ORDER BY session_end) AS streak
FROM islands
"""

ROLLING_SESSION_CHANGE = f"""
WITH {TICKS},
openings AS (SELECT metal, ingestion_timestamp AS opened_at, {first_price()} AS session_open FROM ticks GROUP BY ALL)
SELECT event_id, tick.metal, ingestion_timestamp, price_usd, session_open,
       {round_half_up(pct_change("session_open", "price_usd"), 3)} AS session_pct_change
FROM (SELECT DISTINCT *, ingestion_timestamp - INTERVAL 6 HOUR AS since FROM ticks) tick
ASOF JOIN openings ON openings.metal = tick.metal AND opened_at >= since
"""

RATIO_TRAJECTORY = f"""
WITH {TICKS},
ratios AS (
    SELECT ingestion_timestamp, {last_price()} FILTER (metal = 'XAU') AS xau_price,
           {last_price()} FILTER (metal = 'XAG') AS xag_price, xau_price / xag_price AS ratio
    FROM ticks GROUP BY ingestion_timestamp HAVING ratio IS NOT NULL)
SELECT *, {pct_change("first_value(ratio) OVER recent", "ratio")} AS ratio_pct_change,
       CASE sign(ratio_pct_change) WHEN -1 THEN 'STRONGER' WHEN 1 THEN 'WEAKER' ELSE 'FLAT' END AS silver
FROM ratios WINDOW recent AS (ORDER BY ingestion_timestamp RANGE INTERVAL 6 HOUR PRECEDING)
"""

PRICES_IN_GOLD = f"""
WITH {TICKS},
gold AS (SELECT ingestion_timestamp AS seen_at, {last_price()} AS price FROM ticks WHERE metal = 'XAU' GROUP BY ALL)
SELECT event_id, metal, ingestion_timestamp, price_usd,
       if(seen_at >= ingestion_timestamp - INTERVAL 30 MINUTE, seen_at, NULL) AS gold_time,
       if(gold_time IS NULL, NULL, price) AS gold_price, price_usd / gold_price AS price_in_gold
FROM (SELECT DISTINCT * FROM ticks WHERE metal <> 'XAU') ASOF LEFT JOIN gold ON seen_at <= ingestion_timestamp
"""

_BOTH_VARY = "min(x) < max(x) AND min(y) < max(y)"

GOLD_LEAD_LAG = f"""
WITH {RETURNS},
gold AS (SELECT bar_start, return_pct AS x, unnest(range(-6, 7))::INT AS lag_buckets FROM plausible WHERE metal = 'XAU')
SELECT metal, lag_buckets, count(*) AS pairs, if({_BOTH_VARY}, corr(y, x), NULL) AS correlation,
       if({_BOTH_VARY}, regr_slope(y, x), NULL) AS beta
FROM (SELECT *, return_pct AS y FROM plausible WHERE metal <> 'XAU') other
JOIN gold ON other.bar_start = gold.bar_start + lag_buckets * INTERVAL 5 MINUTE
GROUP BY metal, lag_buckets HAVING pairs >= 12
"""

_PEER_COMPARISON = f"""{RETURNS},
paired AS (
    SELECT own.metal, bar_start, own.return_pct AS x, avg(peer.return_pct) AS y
    FROM plausible own JOIN plausible peer USING (bar_start) WHERE peer.metal <> own.metal GROUP BY ALL),
compared AS (
    SELECT metal, session_end, count(*) AS buckets, if({_BOTH_VARY}, corr(x, y), NULL) AS correlation,
           correlation < 0.3 AS decoupled, sum(x - y) AS excess
    FROM {explode_sessions("paired", "bar_start")} GROUP BY metal, session_end HAVING buckets >= 12)"""

DECOUPLED_SERIES = f"WITH {_PEER_COMPARISON} SELECT * EXCLUDE (excess) FROM compared"

MARKET_SENTIMENT = f"""
WITH {_PEER_COMPARISON}
SELECT session_end, count(*) AS metals, count(*) FILTER (decoupled) AS decoupled_metals,
       count(*) FILTER (decoupled AND if(metal = 'XAU', excess < 0, excess > 0)) AS risk_on_votes,
       count(*) FILTER (decoupled AND if(metal = 'XAU', excess > 0, excess < 0)) AS risk_off_votes,
       max(excess) FILTER (metal = 'XAU') AS gold_excess_pct,
       CASE WHEN risk_on_votes > risk_off_votes THEN 'Risk-On' WHEN risk_on_votes < risk_off_votes THEN 'Risk-Off'
            WHEN gold_excess_pct < 0 THEN 'Risk-On' WHEN gold_excess_pct > 0 THEN 'Risk-Off' END AS sentiment
FROM compared GROUP BY session_end
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {RETURNS},
members AS (SELECT DISTINCT airflow_run_id, metal FROM ticks),
polled_together AS (
    SELECT DISTINCT one.metal AS a, other.metal AS b
    FROM members one JOIN members other USING (airflow_run_id) WHERE one.metal <> other.metal),
links AS (
    SELECT a, b
    FROM (SELECT a, b, one.return_pct AS x, other.return_pct AS y
          FROM polled_together JOIN plausible one ON one.metal = a
          JOIN plausible other ON other.metal = b AND other.bar_start = one.bar_start)
    GROUP BY a, b HAVING count(*) >= 30 AND {_BOTH_VARY} AND corr(x, y) >= 0.7),
reach AS (
    SELECT DISTINCT metal, metal AS reached FROM plausible
    UNION
    SELECT metal, b FROM reach JOIN links ON a = reached)
SELECT metal, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE a = metal) AS links
FROM reach GROUP BY metal
"""

# The entries of the returns matrix used by `market_factor`.
PLAUSIBLE_RETURNS = f"WITH {RETURNS} SELECT * FROM plausible"
