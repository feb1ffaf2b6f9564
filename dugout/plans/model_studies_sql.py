"""DuckDB SQL equivalents of the feature analysis queries."""

from dugout.operators.points_model import FEATURES
from dugout.plans.forecasts_sql import MODEL_ROWS, ROW_COLUMNS, UNFILLED_MODEL_ROWS

FEATURE_RANGES = f"""
WITH cells AS (UNPIVOT ({MODEL_ROWS}) ON COLUMNS(* EXCLUDE ({ROW_COLUMNS})) INTO NAME feature VALUE x),
trained AS (SELECT feature, min(x) AS train_min, max(x) AS train_max FROM cells WHERE split = 'train' GROUP BY ALL)
SELECT feature, train_min, train_max, min(x) AS overall_min, max(x) AS overall_max,
       count(*) FILTER (split = 'eval' AND greatest(train_min - x, x - train_max) > 0.000001) AS eval_outside,
       count(*) FILTER (split = 'test' AND greatest(train_min - x, x - train_max) > 0.000001) AS test_outside
FROM (SELECT unnest({["points", *FEATURES]}) AS feature)
LEFT JOIN cells USING (feature) LEFT JOIN trained USING (feature) GROUP BY ALL"""


def _scaled(column: str) -> str:
    train_min, train_max = (
        f"{agg_func}({column}) FILTER (split = 'train') OVER ()"
        for agg_func in ("min", "max")
    )
    return f"({column} - {train_min}) / coalesce(nullif({train_max} - {train_min}, 0), 1) AS {column}"


SCALED_MODEL_ROWS = f"""
SELECT athlete_id, round_id, split, {", ".join(map(_scaled, ["points", *FEATURES]))} FROM ({MODEL_ROWS})"""

TARGET_CORRELATIONS = f"""
WITH cells AS (UNPIVOT (FROM ({UNFILLED_MODEL_ROWS}) WHERE points IS NOT NULL)
               ON COLUMNS(* EXCLUDE ({ROW_COLUMNS}, points)) INTO NAME feature VALUE x)
SELECT split, feature, count(x) AS pairs,
       IF(count(DISTINCT x) > 1 AND count(DISTINCT points) > 1, corr(x, points), NULL) AS correlation
FROM (SELECT split, unnest({list(FEATURES)}) AS feature FROM (VALUES ('train'), ('eval')) AS splits(split))
LEFT JOIN cells USING (split, feature) GROUP BY ALL"""
