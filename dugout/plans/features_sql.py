"""DuckDB SQL versions of the feature queries, and the CTEs shared with the other SQL modules."""

from dugout.rules import SCOUT_CODES


def render_per_scout(template: str) -> str:
    """Render ``template`` once per event code, comma-separated, with {0} as the column name and {1} as the code."""
    return ", ".join(
        template.format(f"scout_{code.lower()}", code) for code in SCOUT_CODES
    )


def parse_threshold_sql(text_expr: str) -> str:
    cast_expr = f"TRY_CAST({text_expr} AS DOUBLE)"
    return f"CASE WHEN {text_expr} = '-' THEN 0 WHEN isfinite({cast_expr}) THEN {cast_expr} END"


def latest_stats_sql(reports: str) -> str:
    return f"""(
    SELECT *, lag(points) OVER w AS points_prev, lead(round_id) OVER w AS next_round,
           lead(price_open) OVER w AS price_close, lead(mpv_open) OVER w AS mpv_close,
           points - mpv_open AS points_surplus, price_close - price_open AS price_change,
           avg(points) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS points_mean
    FROM (SELECT DISTINCT ON (athlete_id, round_id) *, {parse_threshold_sql("mpv")} AS mpv_open FROM {reports}
          ORDER BY recorded_at DESC, record_id DESC)
    WINDOW w AS (PARTITION BY athlete_id ORDER BY round_id))"""


STATS_CTE = f"stats AS {latest_stats_sql('round_stats')}"

WEIGHTS_CTE = (
    "weights AS (SELECT map(list(code), list(weight)) AS worth FROM scout_weights)"
)

SCOUT_POINTS = render_per_scout(
    "IF(round_id < 12, coalesce(scouts['{1}'], 0) * coalesce(worth['{1}'], 1), NULL) AS {0}"
)

FEATURES_CTE = f"""{STATS_CTE}, {WEIGHTS_CTE},
scored AS (SELECT stats.*, {SCOUT_POINTS} FROM stats, weights),
featured AS (
    SELECT *, {render_per_scout("avg({0}) OVER earlier AS {0}_mean")}, avg(price_close) OVER recent AS price_mean,
           avg(mpv_close) OVER recent AS mpv_mean, avg(price_open) OVER recent AS price_open_mean
    FROM scored
    WINDOW earlier AS (PARTITION BY athlete_id ORDER BY round_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           recent AS (PARTITION BY athlete_id ORDER BY round_id ROWS 2 PRECEDING))"""

FIXTURES_CTE = """
sides AS (
    FROM (SELECT match_id, round_id, home_club_id AS club_id, away_club_id AS opponent_id, true AS is_home
          FROM club_matches
          UNION SELECT match_id, round_id, away_club_id, home_club_id, false FROM club_matches)
    WHERE club_id IS NOT NULL),
fixtures AS (SELECT DISTINCT ON (club_id, round_id) * FROM sides ORDER BY is_home DESC, match_id)"""

CLUB_MEMBERS_JOIN = "JOIN athletes USING (athlete_id) WHERE club_id IS NOT NULL AND position IS DISTINCT FROM 'Técnico'"

WEIGHTED_SCOUTS = f"WITH {FEATURES_CTE} SELECT athlete_id, round_id, {render_per_scout('{0}')} FROM scored"

OPEN_CLOSE_VALUES = f"""
WITH {STATS_CTE}
SELECT athlete_id, round_id, points, points_prev, price_open, price_close, mpv_open, mpv_close, points_surplus,
       price_change
FROM stats"""

PRIOR_FORM_MEANS = f"WITH {FEATURES_CTE} SELECT athlete_id, round_id, points_mean, {render_per_scout('{0}_mean')} FROM featured"

TRAILING_PRICE_MEANS = f"""
WITH {FEATURES_CTE}
SELECT athlete_id, round_id, price_close, price_mean, mpv_mean, price_open_mean,
       round(price_close - price_mean, 6) AS appreciation
FROM featured"""

ATHLETE_PANEL = f"""
WITH {STATS_CTE}, {FIXTURES_CTE}
SELECT athlete_id, round_id, club_id, league_id, status, played, points, price_open, nickname, club, position,
       opponent_id, is_home
FROM (FROM stats LEFT JOIN athletes USING (athlete_id) WHERE position IS DISTINCT FROM 'Técnico')
FULL JOIN fixtures USING (club_id, round_id)
WHERE athlete_id IS NOT NULL OR round_id BETWEEN 1 AND 12"""

CLUB_ROUND_MEANS = f"""
WITH {FEATURES_CTE}
SELECT club_id, round_id, count(*) AS athletes, avg(points) AS points_club, avg(price_close) AS price_club,
       avg(mpv_close) AS mpv_club, {render_per_scout("avg({0}) AS {0}_club")}
FROM scored {CLUB_MEMBERS_JOIN} GROUP BY ALL"""

POINTS_VERSUS_CLUB = f"""
WITH {STATS_CTE}
SELECT athlete_id, round_id, club_id, points, avg(points) OVER team AS points_club,
       round(points - points_club, 6) AS points_above_club, price_close, avg(price_close) OVER team AS price_club
FROM stats {CLUB_MEMBERS_JOIN} WINDOW team AS (PARTITION BY club_id, round_id)"""

EXTRA_SCOUT_FEATURES = f"""
WITH {STATS_CTE}, extra AS (SELECT unnest(map_keys(scouts)) AS code FROM stats EXCEPT SELECT code FROM scout_weights)
SELECT *, avg(events) OVER (
    PARTITION BY athlete_id, code ORDER BY round_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS events_mean
FROM (SELECT athlete_id, round_id, code, IF(round_id < 12, coalesce(scouts[code], 0), NULL) AS events
      FROM stats, extra)"""

CATEGORY_FLAGS = f"""WITH {STATS_CTE}, players AS (
    SELECT athlete_id, round_id, position, status FROM stats LEFT JOIN athletes USING (athlete_id)
    WHERE (played = 1 OR round_id = 12) AND position IS DISTINCT FROM 'Técnico'),
found AS (SELECT coalesce(list_sort(list_distinct(list(position))), []) AS positions FROM players)
SELECT players.*, [(position IS NOT DISTINCT FROM known)::INT FOR known IN positions] AS position_flags,
    [(status IS NOT DISTINCT FROM known)::INT FOR known IN ['Provável', 'Dúvida', 'Suspenso', 'Lesionado']]
        AS status_flags
FROM players, found"""
