"""DuckDB SQL queries for the expected output of the load jobs."""

from dugout.plans.features_sql import STATS_CTE, latest_stats_sql

ROUND_STATS_UPSERT = f"""
WITH {STATS_CTE}
SELECT athlete_id, round_id, record_id, league_id, status, played, points, price_open, mpv, recorded_at, load_week
FROM stats"""

SNAPSHOT_BACKFILL = " UNION ALL ".join(
    f"""SELECT {as_of_round} AS as_of_round, athlete_id, round_id, record_id, points, price_open, price_close, points_mean
        FROM {latest_stats_sql(f"(FROM round_stats WHERE load_week < {as_of_round} AND round_id <= {as_of_round})")}"""
    for as_of_round in (10, 11, 12)
)

INCREMENTAL_FORM_REFRESH = f"""
WITH {STATS_CTE}, earlier AS {latest_stats_sql("(FROM round_stats WHERE load_week <= 10)")}
SELECT athlete_id, round_id, IF(o.record_id IS NULL, 'insert', 'update') AS change,
       n.record_id, n.points_mean, n.price_close
FROM stats n LEFT JOIN earlier o USING (athlete_id, round_id)
WHERE n.record_id IS DISTINCT FROM o.record_id
   OR abs(n.points_mean - o.points_mean) > 0.000001 OR (n.points_mean IS NULL) <> (o.points_mean IS NULL)
   OR abs(n.price_close - o.price_close) > 0.000001 OR (n.price_close IS NULL) <> (o.price_close IS NULL)"""
