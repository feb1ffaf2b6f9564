"""The model input and the single-feature price model in DuckDB SQL."""

from dugout.plans.features_sql import (
    FEATURES_CTE,
    FIXTURES_CTE,
    STATS_CTE,
    render_per_scout,
)

_POSITION_FLAGS = ", ".join(
    f"IF(position = '{position}', 1, 0) AS pos_{position.lower()}"
    for position in ("Atacante", "Goleiro", "Lateral", "Meia", "Zagueiro")
)

ROW_COLUMNS = "athlete_id, round_id, league_id, split"

UNFILLED_MODEL_ROWS = f"""
WITH {FEATURES_CTE}, {FIXTURES_CTE}
SELECT athlete_id, round_id, league_id,
       CASE WHEN round_id = 12 THEN 'test' WHEN round_id >= 10 THEN 'eval' ELSE 'train' END AS split,
       points, points_prev, points_mean, price_open, price_open_mean, is_home::INT AS is_home,
       {_POSITION_FLAGS}, {render_per_scout("{0}_mean")}
FROM featured JOIN athletes USING (athlete_id) JOIN fixtures USING (club_id, round_id)
WHERE position IS DISTINCT FROM 'Técnico' AND (round_id = 12 OR played = 1 AND round_id BETWEEN 2 AND 11)"""

MODEL_ROWS = f"""
SELECT {ROW_COLUMNS}, points, coalesce(COLUMNS(* EXCLUDE ({ROW_COLUMNS}, points)), 0) FROM ({UNFILLED_MODEL_ROWS})"""

PRICE_MODEL = f"""
WITH {STATS_CTE},
moves AS (
    SELECT unnest([league_id, NULL]) AS league_id, round_id <= 9 AS is_train,
           round(points_surplus, 2) AS x, round(price_change, 2) AS y
    FROM stats LEFT JOIN athletes USING (athlete_id)
    WHERE played = 1 AND round_id BETWEEN 2 AND 11 AND x + y IS NOT NULL AND position IS DISTINCT FROM 'Técnico'),
lines AS (
    SELECT league_id, count(*) AS train_rows, IF(min(x) = max(x), 0, regr_slope(y, x)) AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM moves WHERE is_train GROUP BY league_id),
scored AS (
    SELECT s.league_id, train_rows, slope, intercept, round_even(y * 10, 0) / 10 AS actual,
           round_even((intercept + slope * x) * 10, 0) / 10 AS predicted
    FROM (SELECT league_id FROM moves UNION SELECT NULL) s
    LEFT JOIN lines l ON l.league_id IS NOT DISTINCT FROM s.league_id
    LEFT JOIN moves m ON m.league_id IS NOT DISTINCT FROM s.league_id AND NOT is_train)
SELECT league_id, coalesce(train_rows, 0) AS train_rows, count(actual) AS eval_rows, slope, intercept,
       avg((predicted - actual) ^ 2) AS mse,
       IF(min(actual) = max(actual), (mse = 0)::DOUBLE, 1 - mse / var_pop(actual)) AS r2
FROM scored GROUP BY league_id, scored.train_rows, slope, intercept"""
