"""DuckDB SQL equivalents of the squad queries that do not require combinatorial search."""

REQUESTS_CTE = """
parsed AS (
    SELECT DISTINCT *, regexp_extract(coalesce(formation, '4-3-3'),
        '^ *([0-9][0-9]?) *- *([0-9][0-9]?) *- *([0-9][0-9]?) *$', ['d', 'm', 'a']) AS parts,
        TRY_CAST(parts['d'] AS INT) AS defenders
    FROM scenarios),
requests AS (
    SELECT scenario_id, pool_id, coalesce(objective, 'appreciation') AS objective,
           round(coalesce(budget, 137) * 100) AS funds, coalesce(defenders IN (3, 4, 5), false) AS valid,
           IF(valid, 1, NULL) AS keepers, IF(valid, IF(defenders = 4, 2, 3), NULL) AS centre_backs,
           defenders - centre_backs AS full_backs, IF(valid, TRY_CAST(parts.m AS INT), NULL) AS midfielders,
           IF(valid, TRY_CAST(parts.a AS INT), NULL) AS forwards
    FROM parsed)"""

OFFERS_CTE = """
eligible AS (
    SELECT DISTINCT *, round(price_open * 100) AS cost FROM candidates
    WHERE round_id = 12 AND status = 'Provável' AND price_open >= 0),
offers AS (
    SELECT *, round(tip * 100) AS worth
    FROM (UNPIVOT eligible ON points, appreciation INTO NAME objective VALUE tip))"""

FORMATION_QUOTAS = f"""
WITH {REQUESTS_CTE}
SELECT scenario_id, valid, keepers, centre_backs, full_backs, midfielders, forwards,
       keepers + centre_backs + full_backs + midfielders + forwards AS squad_size
FROM requests"""

CANDIDATE_SHORTLIST = f"""
WITH {OFFERS_CTE}
SELECT a.objective, a.athlete_id, a.pool_id, a.position, a.price_open, a.tip AS value, count(b.athlete_id) AS dominators
FROM offers a LEFT JOIN offers b
  ON a.pool_id = b.pool_id AND a.objective = b.objective AND a.position = b.position
 AND b.cost <= a.cost AND b.worth >= a.worth AND (b.cost < a.cost OR b.worth > a.worth OR b.athlete_id < a.athlete_id)
GROUP BY ALL
HAVING dominators < CASE any_value(a.position)
    WHEN 'Goleiro' THEN 1 WHEN 'Lateral' THEN 2 WHEN 'Zagueiro' THEN 3 WHEN 'Meia' THEN 5 WHEN 'Atacante' THEN 3 END"""

MINIMUM_BUDGET = f"""
WITH {OFFERS_CTE},
quotas AS (
    SELECT formation, unnest(['Goleiro', 'Zagueiro', 'Lateral', 'Meia', 'Atacante']) AS position,
           unnest(counts) AS quota
    FROM (VALUES ('3-4-3', [1, 3, 0, 4, 3]), ('3-5-2', [1, 3, 0, 5, 2]), ('4-3-3', [1, 2, 2, 3, 3]),
                 ('4-4-2', [1, 2, 2, 4, 2]), ('4-5-1', [1, 2, 2, 5, 1]), ('5-3-2', [1, 3, 2, 3, 2]),
                 ('5-4-1', [1, 3, 2, 4, 1])) AS usual(formation, counts)),
places AS (
    SELECT pool_id, formation, position, unnest(range(1, quota + 1)) AS place
    FROM quotas, (SELECT DISTINCT pool_id FROM candidates)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY pool_id, position ORDER BY cost) AS place FROM eligible)
SELECT pool_id, formation, (count(*) - count(cost))::INT AS shortfall,
       IF(shortfall = 0, sum(cost) / 100, NULL) AS min_cost
FROM places LEFT JOIN ranked USING (pool_id, position, place) GROUP BY pool_id, formation"""
