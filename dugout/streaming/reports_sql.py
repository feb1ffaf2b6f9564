"""DuckDB reference queries for the report streams' results after all available input is processed."""

from dugout.plans.features_sql import CLUB_MEMBERS_JOIN, STATS_CTE

STREAM_ATHLETE_FORM = f"""
WITH {STATS_CTE}
SELECT athlete_id, count(*) AS rounds, max(round_id) AS last_round, first(points ORDER BY round_id DESC) AS points_prev,
       list_avg(list(points ORDER BY round_id DESC)[1:3]) AS points_mean
FROM stats WHERE round_id < 12 GROUP BY athlete_id"""

STREAM_CLUB_MEANS = f"""
WITH {STATS_CTE}
SELECT club_id, round_id, count(*) AS athletes, count(*) FILTER (played = 1) AS appearances,
       avg(points) AS points_club, avg(price_open) AS price_open_club
FROM stats {CLUB_MEMBERS_JOIN} GROUP BY ALL"""

STREAM_PRICE_CHANGES = f"""
WITH {STATS_CTE}
SELECT athlete_id, round_id, next_round, price_open, price_close, round(price_change, 2) AS price_change
FROM stats WHERE next_round IS NOT NULL"""
