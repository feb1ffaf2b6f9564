"""DuckDB reference queries for the feed streams' results after all available input is processed."""

from dugout.plans.feeds_sql import PLAYED_ROUNDS_CTE, RESPONSES_CTE, ALL_LISTINGS_CTE

STREAM_HISTORY_INGEST = (
    f"WITH {PLAYED_ROUNDS_CTE} SELECT * EXCLUDE (scouts) FROM played_rounds"
)

STREAM_MARKET_STATUS = f"""
WITH {ALL_LISTINGS_CTE}
SELECT athlete_id, league_id, status, lag(status) OVER w AS previous_status, fetched_at AS seen_at,
       coalesce(previous_status = 'Provável', false) AND status IS DISTINCT FROM 'Provável' AS ruled_out
FROM listings WINDOW w AS (PARTITION BY athlete_id ORDER BY fetched_at, payload_id)
QUALIFY lead(payload_id) OVER w IS NULL"""

STREAM_FEED_HEALTH = f"""
WITH {RESPONSES_CTE}
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS payloads,
       count(*) FILTER (NOT is_usable) AS unusable, unusable / payloads AS failure_rate
FROM responses GROUP BY feed, hour_start"""
