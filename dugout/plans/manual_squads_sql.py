"""DuckDB SQL equivalents of the manual squad validation, bench and swap queries."""

from dugout.plans.squads_sql import OFFERS_CTE, REQUESTS_CTE

_VALIDATED_SQUADS_CTE = f"""{REQUESTS_CTE}, {OFFERS_CTE},
picks AS (FROM (SELECT DISTINCT scenario_id, athlete_id FROM manual_picks) JOIN requests USING (scenario_id)),
priced AS (FROM picks LEFT JOIN offers USING (pool_id, objective, athlete_id)),
checked AS (
    SELECT scenario_id, count(*) AS picks, count(*) - count(tip) AS ineligible,
           coalesce(sum(cost), 0) AS spent, coalesce(sum(worth), 0) AS earned,
           CASE WHEN NOT valid THEN 'invalid_formation'
                WHEN ineligible > 0 THEN 'ineligible_pick'
                WHEN count(*) <> keepers + centre_backs + full_backs + midfielders + forwards
                  OR count(*) FILTER (position = 'Goleiro') <> keepers
                  OR count(*) FILTER (position = 'Zagueiro') <> centre_backs
                  OR count(*) FILTER (position = 'Lateral') <> full_backs
                  OR count(*) FILTER (position = 'Meia') <> midfielders
                  OR count(*) FILTER (position = 'Atacante') <> forwards THEN 'wrong_positions'
                WHEN spent > funds THEN 'over_budget'
                ELSE 'ok' END AS verdict
    FROM priced GROUP BY scenario_id, valid, funds, keepers, centre_backs, full_backs, midfielders, forwards)"""

MANUAL_SQUAD_CHECK = f"""
WITH {_VALIDATED_SQUADS_CTE}
SELECT scenario_id, picks, ineligible, spent / 100 AS total_cost, earned / 100 AS total_value, verdict FROM checked"""

MANUAL_SQUAD_BENCH = f"""
WITH {_VALIDATED_SQUADS_CTE},
lines AS (
    SELECT scenario_id, pool_id, position, count(*) AS starters, min(price_open) AS price_floor, list(athlete_id) AS ids
    FROM picks JOIN eligible USING (pool_id, athlete_id)
    WHERE position IN ('Goleiro', 'Zagueiro', 'Lateral', 'Meia', 'Atacante') GROUP BY ALL)
SELECT scenario_id, l.position, starters, price_floor,
       first(athlete_id ORDER BY price_open, athlete_id) AS bench_id, min(price_open) AS bench_price
FROM lines l LEFT JOIN eligible e
  ON e.pool_id = l.pool_id AND e.position = l.position AND price_open < price_floor AND athlete_id NOT IN ids
GROUP BY ALL"""

BEST_SINGLE_SWAP = f"""
WITH {_VALIDATED_SQUADS_CTE},
legal AS (FROM checked WHERE verdict = 'ok'),
swaps AS (
    SELECT DISTINCT ON (scenario_id) scenario_id, o.athlete_id AS out_id, i.athlete_id AS in_id,
           i.worth - o.worth AS gained, spent - o.cost + i.cost AS afterwards
    FROM priced o JOIN legal USING (scenario_id) JOIN offers i USING (pool_id, objective, position)
    WHERE gained > 0 AND afterwards <= funds
      AND NOT EXISTS (FROM manual_picks m WHERE m.scenario_id = o.scenario_id AND m.athlete_id = i.athlete_id)
    ORDER BY gained DESC, afterwards, out_id, in_id)
SELECT scenario_id, out_id, in_id, coalesce(gained, 0) / 100 AS gain, coalesce(afterwards, spent) / 100 AS new_cost
FROM legal LEFT JOIN swaps USING (scenario_id)"""
