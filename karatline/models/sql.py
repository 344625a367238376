"""DuckDB reference SQL for the model outputs, excluding the learned columns."""

from karatline.sources.sql import RETURNS, TICKS, pct_change, utc_date

FORECAST_LABELS = f"""
WITH {RETURNS}
SELECT metal, bar_start, count(*) FILTER (abs(return_pct) > 0.3) OVER ahead > 0 AS spiked
FROM closes LEFT JOIN returns USING (metal, bar_start)
WINDOW ahead AS (PARTITION BY metal ORDER BY bar_start
                 RANGE BETWEEN INTERVAL 5 MINUTE FOLLOWING AND INTERVAL 30 MINUTE FOLLOWING)
QUALIFY 2 * epoch_us(bar_start) >= epoch_us(min(bar_start) OVER ()) + epoch_us(max(bar_start) OVER ())
    AND bar_start <= max(bar_start) OVER () - INTERVAL 30 MINUTE
"""

EMBEDDED_PRICES = f"""
WITH {TICKS},
loads AS (
    SELECT DISTINCT *, 1 + ({utc_date("processed_at")} = max({utc_date("processed_at")}) OVER ())::INT AS load_no
    FROM ticks)
SELECT own.event_id, own.load_no, own.metal, own.ingestion_timestamp, own.price_usd,
       {pct_change("first(seen.price_usd ORDER BY seen.ingestion_timestamp, seen.event_id)", "own.price_usd")}
           AS session_pct_change
FROM loads own JOIN loads seen ON seen.metal = own.metal AND seen.load_no <= own.load_no
 AND seen.ingestion_timestamp BETWEEN own.ingestion_timestamp - INTERVAL 6 HOUR AND own.ingestion_timestamp
GROUP BY 1, 2, 3, 4, 5
"""
