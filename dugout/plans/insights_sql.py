"""DuckDB SQL equivalents of the season reports and data quality checks."""

from dugout.plans.features_sql import FIXTURES_CTE, STATS_CTE

_SCORED_WITH_FIXTURE = """stats JOIN athletes USING (athlete_id) JOIN fixtures USING (club_id, round_id)
WHERE played = 1 AND points IS NOT NULL AND position <> 'Técnico'"""

POINTS_RECONCILIATION = f"""
WITH {STATS_CTE},
totals AS (
    SELECT record_id, sum(events * weight) AS total, count(*) FILTER (weight IS NULL) AS strangers
    FROM (SELECT record_id, unnest(map_keys(scouts)) AS code, unnest(map_values(scouts)) AS events FROM stats)
    LEFT JOIN scout_weights USING (code) GROUP BY ALL)
SELECT athlete_id, round_id, record_id, league_id, points, round(coalesce(total, 0), 2) AS scout_total,
       round(points - scout_total, 2) AS difference, coalesce(strangers, 0)::INT AS unknown_codes
FROM stats LEFT JOIN totals USING (record_id) LEFT JOIN athletes USING (athlete_id)
WHERE played = 1 AND position IS DISTINCT FROM 'Técnico' AND difference <> 0"""

FIXTURE_CONFLICTS = f"""
WITH {FIXTURES_CTE},
calendar AS (
    SELECT club_id, unnest(range(1, 13))::INT AS round_id
    FROM (SELECT club_id FROM sides UNION SELECT club_id FROM athletes WHERE club_id IS NOT NULL)),
counted AS (
    SELECT club_id, round_id, count(DISTINCT match_id) AS match_count
    FROM calendar LEFT JOIN sides USING (club_id, round_id) GROUP BY ALL)
SELECT club_id, round_id, IF(match_count = 0, 'no_match', 'several') AS issue, match_count,
       match_id AS kept_match_id, opponent_id, is_home
FROM counted LEFT JOIN fixtures USING (club_id, round_id) WHERE match_count <> 1"""

FORM_LEADERS = f"""
WITH {STATS_CTE}
SELECT league_id, position,
       (row_number() OVER (PARTITION BY league_id, position ORDER BY form DESC, athlete_id))::INT AS place,
       athlete_id, nickname, club, form AS points_mean, price_open
FROM (SELECT *, round(points_mean, 6) AS form FROM stats) JOIN athletes USING (athlete_id)
WHERE round_id = 12 AND status = 'Provável' AND position <> 'Técnico' AND form IS NOT NULL
QUALIFY place <= 10"""

SEASON_SUMMARY = f"""
WITH {STATS_CTE}
SELECT athlete_id, count(*) AS rounds, count(*) FILTER (played = 1) AS appearances,
       coalesce(sum(points) FILTER (played = 1), 0) AS total_points, avg(points) FILTER (played = 1) AS mean_points,
       max(points) FILTER (played = 1) AS best_points,
       first(round_id ORDER BY points DESC, round_id) FILTER (played = 1 AND points IS NOT NULL) AS best_round,
       stddev_samp(points) FILTER (played = 1) AS points_stddev,
       first(price_open ORDER BY round_id) FILTER (price_open IS NOT NULL) AS first_price,
       last(price_open ORDER BY round_id) FILTER (price_open IS NOT NULL) AS last_price,
       last_price - first_price AS price_gain
FROM stats GROUP BY athlete_id"""

SCOUT_POINTS_BREAKDOWN = f"""
WITH {STATS_CTE},
appearances AS (
    SELECT league_id, position, scouts, count(*) OVER (PARTITION BY league_id, position) AS appeared
    FROM stats JOIN athletes USING (athlete_id) WHERE played = 1 AND position IS NOT NULL)
SELECT league_id, position, code, coalesce(sum(counted), 0) AS events, events * coalesce(weight, 1) AS points,
       points / appeared AS points_per_appearance
FROM (SELECT *, unnest(map_keys(scouts)) AS code, unnest(map_values(scouts)) AS counted FROM appearances)
LEFT JOIN scout_weights USING (code) GROUP BY league_id, position, code, weight, appeared"""

POINTS_CONCEDED_BY_OPPONENT = f"""
WITH {STATS_CTE}, {FIXTURES_CTE}
SELECT opponent_id, position, count(*) AS appearances, count(DISTINCT round_id) AS rounds, avg(points) AS mean_points,
       avg(points) FILTER (round_id >= 9) AS recent_mean_points
FROM {_SCORED_WITH_FIXTURE} AND round_id BETWEEN 1 AND 11 AND opponent_id IS NOT NULL GROUP BY ALL"""

HOME_ADVANTAGE = f"""
WITH {STATS_CTE}, {FIXTURES_CTE}
SELECT league_id, position, count(*) FILTER (is_home) AS home_count, count(*) FILTER (NOT is_home) AS away_count,
       avg(points) FILTER (is_home) AS home_mean, avg(points) FILTER (NOT is_home) AS away_mean,
       home_mean - away_mean AS advantage
FROM {_SCORED_WITH_FIXTURE} GROUP BY league_id, position"""

AVAILABILITY_RATES = f"""
WITH {STATS_CTE}
SELECT league_id, status, count(*) AS listed, count(*) FILTER (played = 1) AS appearances,
       appearances / listed AS play_rate, coalesce(sum(points) FILTER (played = 1), 0) / listed AS points_per_listing
FROM stats WHERE round_id BETWEEN 1 AND 11 AND played IN (0, 1) AND status IS NOT NULL GROUP BY league_id, status"""

PRICE_MOVERS = f"""
WITH {STATS_CTE}
SELECT league_id, round_id, IF(moved > 0, 'rise', 'fall') AS direction,
       (row_number() OVER (PARTITION BY league_id, round_id, moved > 0 ORDER BY abs(moved) DESC, athlete_id))::INT
           AS place,
       athlete_id, price_open, moved AS price_change, points_surplus
FROM (SELECT *, round(price_change, 2) AS moved FROM stats) WHERE moved <> 0 QUALIFY place <= 5"""
