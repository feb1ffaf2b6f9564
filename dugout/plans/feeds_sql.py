"""The feed queries in DuckDB SQL."""

from dugout.plans.features_sql import (
    SCOUT_POINTS,
    WEIGHTS_CTE,
    parse_threshold_sql,
    render_per_scout,
)

ORDER_BY_LATEST = "ORDER BY fetched_at DESC, payload_id DESC"
PAYLOAD_JSON = "CAST(CASE WHEN json_valid(payload) THEN payload END AS JSON)"


def is_usable(array_field: str) -> str:
    return f"coalesce(json_type({PAYLOAD_JSON}, '$.{array_field}') = 'ARRAY', false)"


def usable_payloads_sql(table: str, array_field: str) -> str:
    return f"(SELECT DISTINCT * EXCLUDE (payload), {PAYLOAD_JSON} AS body FROM {table} WHERE {is_usable(array_field)})"


def latest_payloads_sql(table: str, array_field: str, request_keys: str) -> str:
    return f"(FROM {usable_payloads_sql(table, array_field)} QUALIFY row_number() OVER (PARTITION BY {request_keys} {ORDER_BY_LATEST}) = 1)"


def elements(payloads_sql: str, array_field: str) -> str:
    array_expr = f"json_extract(body, '$.{array_field}[*]')"
    return f"(SELECT * EXCLUDE (body), unnest({array_expr}) AS e, generate_subscripts({array_expr}, 1) AS n FROM {payloads_sql})"


USABLE_MARKETS = usable_payloads_sql("market_payloads", "atletas")
LATEST_HISTORIES = latest_payloads_sql("history_payloads", "rodadas", "athlete_id")

LOOKUP_ENTRIES_CTE = f"""
entries AS (
    SELECT league_id, payload_id, fetched_at, kind, TRY_CAST(e ->> 'id' AS BIGINT) AS lookup_id, e ->> named AS label
    FROM (SELECT * EXCLUDE (body), unnest(json_extract(body -> member, '$.*')) AS e
          FROM {USABLE_MARKETS}, (VALUES ('club', 'clubes', 'nome_fantasia'), ('position', 'posicoes', 'nome'),
                                  ('status', 'status', 'nome')) AS kinds(kind, member, named))
    WHERE lookup_id IS NOT NULL),
labels AS (SELECT league_id, payload_id, fetched_at, kind, lookup_id, min(label) AS label FROM entries GROUP BY ALL)"""


def listings_cte(markets_sql: str, dedup_keys: str) -> str:
    return f"""{LOOKUP_ENTRIES_CTE},
listed AS (
    SELECT league_id, payload_id, fetched_at, e ->> 'apelido' AS nickname,
           TRY_CAST(e ->> 'atleta_id' AS BIGINT) AS athlete_id, TRY_CAST(e ->> 'clube_id' AS BIGINT) AS club_id,
           TRY_CAST(e ->> 'posicao_id' AS BIGINT) AS position_id, TRY_CAST(e ->> 'status_id' AS BIGINT) AS status_id
    FROM {elements(markets_sql, "atletas")}
    WHERE athlete_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {dedup_keys} {ORDER_BY_LATEST}, n DESC) = 1),
listings AS (
    SELECT l.*, c.label AS club, p.label AS position, s.label AS status,
           c.kind IS NULL AS bad_club, p.kind IS NULL AS bad_position, s.kind IS NULL AS bad_status
    FROM listed l
    LEFT JOIN labels c ON c.payload_id = l.payload_id AND c.kind = 'club' AND c.lookup_id = l.club_id
    LEFT JOIN labels p ON p.payload_id = l.payload_id AND p.kind = 'position' AND p.lookup_id = l.position_id
    LEFT JOIN labels s ON s.payload_id = l.payload_id AND s.kind = 'status' AND s.lookup_id = l.status_id)"""


ALL_LISTINGS_CTE = listings_cte(USABLE_MARKETS, "athlete_id, payload_id")

ROSTER_CTE = f"""{listings_cte(latest_payloads_sql("market_payloads", "atletas", "division_id"), "athlete_id")},
roster AS (FROM listings WHERE NOT (bad_club OR bad_position OR bad_status)),
players AS (FROM roster WHERE position IS DISTINCT FROM 'Técnico')"""


def played_rounds(histories_sql: str) -> str:
    return f"""
played_rounds AS (
    SELECT athlete_id, TRY_CAST(e ->> 'rodada' AS INT) AS round_id, payload_id, e ->> 'status_pre' AS status,
           TRY_CAST(e ->> 'entrou_em_campo' AS BOOLEAN)::INT AS played,
           TRY_CAST(e ->> '$.pontos.num' AS DOUBLE) AS points, TRY_CAST(e ->> '$.preco.open' AS DOUBLE) AS price_open,
           {parse_threshold_sql("(e ->> 'mpv')")} AS mpv_open, TRY_CAST(e -> 'scouts' AS MAP(VARCHAR, DOUBLE)) AS scouts
    FROM {elements(histories_sql, "rodadas")}
    WHERE round_id BETWEEN 1 AND 11
    QUALIFY row_number() OVER (PARTITION BY payload_id, round_id ORDER BY n DESC) = 1)"""


PLAYED_ROUNDS_CTE = played_rounds(LATEST_HISTORIES)

MARKET_ROSTER = f"WITH {ROSTER_CTE} SELECT athlete_id, league_id, nickname, club_id, club, position, status FROM roster"

DROPPED_LISTINGS = f"""
WITH {ROSTER_CTE}
SELECT athlete_id, league_id, payload_id, club_id, position_id, status_id, bad_club, bad_position, bad_status
FROM listings ANTI JOIN roster USING (athlete_id)"""

MARKET_LOOKUPS = f"""
WITH {LOOKUP_ENTRIES_CTE}
SELECT * FROM (SELECT league_id, kind, lookup_id, first(label {ORDER_BY_LATEST}) AS label FROM labels GROUP BY ALL)
JOIN (SELECT league_id, kind, lookup_id, count(DISTINCT label) AS labels_seen,
             min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
      FROM entries GROUP BY ALL) USING (league_id, kind, lookup_id)"""

MARKET_CHANGE_LOG = f"""
WITH {ALL_LISTINGS_CTE},
marked AS (
    SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY athlete_id) AS total,
           [club_id, position_id, status_id] IS DISTINCT FROM lag([club_id, position_id, status_id]) OVER w AS opens
    FROM listings WINDOW w AS (PARTITION BY athlete_id ORDER BY fetched_at, payload_id))
SELECT athlete_id, (row_number() OVER w)::INT AS version, club_id, position_id, status_id,
       coalesce(lead(n) OVER w, total + 1) - n AS sightings, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to
FROM marked WHERE opens WINDOW w AS (PARTITION BY athlete_id ORDER BY n)"""

CLUB_FIXTURES = f"""
WITH matches AS (
    SELECT *, TRY_CAST(e ->> 'clube_casa_id' AS BIGINT) AS home, TRY_CAST(e ->> 'clube_visitante_id' AS BIGINT) AS away
    FROM {elements(latest_payloads_sql("match_payloads", "partidas", "division_id, round_id"), "partidas")}
    WHERE round_id BETWEEN 1 AND 12)
SELECT round_id, club_id, league_id, opponent_id, is_home
FROM (SELECT *, home AS club_id, away AS opponent_id, true AS is_home FROM matches
      UNION ALL SELECT *, away, home, false FROM matches)
WHERE club_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY round_id, club_id ORDER BY is_home DESC, fetched_at DESC, payload_id DESC, n) = 1"""

ATHLETE_HISTORY = f"""
WITH {ROSTER_CTE}, {PLAYED_ROUNDS_CTE}, {WEIGHTS_CTE},
rounds AS (
    SELECT * FROM played_rounds SEMI JOIN players USING (athlete_id)
    UNION ALL BY NAME
    SELECT athlete_id, 12 AS round_id, status, TRY_CAST(body ->> 'preco' AS DOUBLE) AS price_open,
           {parse_threshold_sql("(body ->> 'mpv')")} AS mpv_open
    FROM {LATEST_HISTORIES} JOIN players USING (athlete_id))
SELECT athlete_id, round_id, status, played, points, lag(points) OVER w AS points_prev,
       price_open, lead(price_open) OVER w AS price_close, mpv_open, lead(mpv_open) OVER w AS mpv_close, {SCOUT_POINTS}
FROM rounds, weights WINDOW w AS (PARTITION BY athlete_id ORDER BY round_id)"""

BUILD_FEATURE_TABLE = f"""
WITH history AS ({ATHLETE_HISTORY}), register AS ({MARKET_ROSTER}), fixtures AS ({CLUB_FIXTURES}),
featured AS (
    SELECT h.*, r.* EXCLUDE (athlete_id, status),
           points - mpv_open AS points_surplus, price_close - price_open AS price_change,
           avg(points) OVER earlier AS points_mean, {render_per_scout("avg({0}) OVER earlier AS {0}_mean")},
           avg(price_close) OVER recent AS price_mean, avg(mpv_close) OVER recent AS mpv_mean,
           avg(price_open) OVER recent AS price_open_mean,
           avg(points) OVER team AS points_club, avg(price_close) OVER team AS price_club,
           avg(mpv_close) OVER team AS mpv_club, {render_per_scout("avg({0}) OVER team AS {0}_club")}
    FROM history h JOIN register r USING (athlete_id)
    WINDOW earlier AS (PARTITION BY athlete_id ORDER BY round_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           recent AS (PARTITION BY athlete_id ORDER BY round_id ROWS 2 PRECEDING),
           team AS (PARTITION BY club_id, round_id))
SELECT * EXCLUDE (league_id), coalesce(featured.league_id, fixtures.league_id) AS league_id
FROM featured FULL JOIN fixtures USING (club_id, round_id)"""

FEED_UNKNOWN_SCOUTS = f"""
WITH {ROSTER_CTE}, {PLAYED_ROUNDS_CTE},
rounds AS (
    SELECT athlete_id, round_id, club_id, scouts
    FROM (FROM played_rounds UNION ALL BY NAME SELECT athlete_id, 12 AS round_id FROM {LATEST_HISTORIES})
    JOIN players USING (athlete_id)),
extra AS (SELECT unnest(map_keys(scouts)) AS code FROM rounds EXCEPT SELECT code FROM scout_weights)
SELECT *, avg(events) OVER (PARTITION BY club_id, round_id, code) AS events_club, avg(events) OVER (
    PARTITION BY athlete_id, code ORDER BY round_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS events_mean
FROM (SELECT athlete_id, round_id, code, club_id, IF(round_id < 12, coalesce(scouts[code], 0), NULL) AS events
      FROM rounds, extra)"""

HISTORY_REVISIONS = f"""
WITH {played_rounds(usable_payloads_sql("history_payloads", "rodadas"))},
figures AS (
    SELECT * REPLACE (coalesce(list_sort([e FOR e IN map_entries(scouts) IF e.value != 0]), []) AS scouts)
    FROM played_rounds),
refetches AS (
    SELECT payload_id, athlete_id, fetched_at,
           lead(payload_id) OVER (PARTITION BY athlete_id {ORDER_BY_LATEST}) AS previous_payload_id
    FROM {usable_payloads_sql("history_payloads", "rodadas")} QUALIFY previous_payload_id IS NOT NULL)
SELECT r.*, CASE WHEN a.round_id IS NULL THEN 'added' WHEN b.round_id IS NULL THEN 'removed' ELSE 'revised' END change,
       IF(change = 'revised', [name FOR name IN [
           IF(a.mpv_open IS DISTINCT FROM b.mpv_open, 'mpv_open', NULL),
           IF(a.played IS DISTINCT FROM b.played, 'played', NULL),
           IF(a.points IS DISTINCT FROM b.points, 'points', NULL),
           IF(a.price_open IS DISTINCT FROM b.price_open, 'price_open', NULL),
           IF(a.scouts IS DISTINCT FROM b.scouts, 'scouts', NULL),
           IF(a.status IS DISTINCT FROM b.status, 'status', NULL)] IF name IS NOT NULL], []) AS changed_fields,
       a.points AS points_before, b.points AS points_after
FROM (SELECT *, unnest(range(1, 12))::INT AS round_id FROM refetches) r
LEFT JOIN figures a ON a.payload_id = r.previous_payload_id AND a.round_id = r.round_id
LEFT JOIN figures b ON b.payload_id = r.payload_id AND b.round_id = r.round_id
WHERE coalesce(a.round_id, b.round_id) IS NOT NULL AND (change != 'revised' OR len(changed_fields) > 0)"""

HISTORY_REFETCH_LIST = f"""
WITH {ROSTER_CTE}, attempts AS (SELECT DISTINCT *, {is_usable("rodadas")} AS is_usable FROM history_payloads)
SELECT p.athlete_id, p.league_id, p.status,
       CASE WHEN count(a.payload_id) = 0 THEN 'never_fetched'
            WHEN NOT bool_or(is_usable) THEN 'unusable'
            WHEN NOT bool_or(is_usable AND a.fetched_at >= p.fetched_at) THEN 'stale' END AS reason,
       count(a.payload_id) AS attempts, max(a.fetched_at) AS last_attempt_at
FROM players p LEFT JOIN attempts a USING (athlete_id)
GROUP BY ALL HAVING reason IS NOT NULL"""

HISTORY_GAPS = f"""
WITH listed AS (
    SELECT *, [TRY_CAST(e ->> 'rodada' AS INT) FOR e IN json_extract(body, '$.rodadas[*]')] AS rounds
    FROM {LATEST_HISTORIES})
FROM (SELECT athlete_id, league_id, payload_id, len(rounds)::INT AS entries,
             [r FOR r IN range(1, 12) IF len([x FOR x IN rounds IF x = r]) = 0]::INT[] AS missing_rounds,
             [r FOR r IN range(1, 12) IF len([x FOR x IN rounds IF x = r]) > 1]::INT[] AS repeated_rounds,
             len([x FOR x IN rounds IF x IS NULL OR x < 1 OR x > 11])::INT AS stray_entries
      FROM listed)
WHERE len(missing_rounds) > 0 OR len(repeated_rounds) > 0 OR stray_entries > 0"""

SCOUT_CODE_INVENTORY = f"""
WITH mentions AS (
    SELECT athlete_id, league_id, unnest(map_keys(scouts)) AS code, unnest(map_values(scouts)) AS counted
    FROM (SELECT *, TRY_CAST(e -> 'scouts' AS MAP(VARCHAR, DOUBLE)) AS scouts
          FROM {elements(LATEST_HISTORIES, "rodadas")}))
SELECT code, w.weight IS NOT NULL AS known, coalesce(w.weight, 1) AS weight, count(athlete_id) AS mentions,
       count(DISTINCT athlete_id) AS athletes, count(DISTINCT league_id) AS leagues,
       coalesce(sum(counted), 0) AS events, coalesce(sum(counted * coalesce(w.weight, 1)), 0) AS weighted_total
FROM mentions FULL JOIN scout_weights w USING (code) GROUP BY ALL"""

RESPONSES_CTE = f"""
responses AS (
    SELECT 'market' AS feed, payload_id, league_id, division_id AS request_id, NULL::INT AS round_id, fetched_at,
           payload, {is_usable("atletas")} AS is_usable
    FROM market_payloads
    UNION SELECT 'match', payload_id, league_id, division_id, round_id, fetched_at, payload, {is_usable("partidas")}
    FROM match_payloads
    UNION SELECT 'history', payload_id, league_id, athlete_id, NULL, fetched_at, payload, {is_usable("rodadas")}
    FROM history_payloads)"""

PAYLOAD_QUARANTINE = rf"""
WITH {RESPONSES_CTE}
SELECT feed, payload_id, league_id, request_id, round_id, fetched_at,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN json_type({PAYLOAD_JSON}) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
            ELSE 'missing_list' END AS reason,
       bool_or(is_usable) OVER (PARTITION BY feed, request_id, round_id {ORDER_BY_LATEST}) AS recovered, payload
FROM responses QUALIFY NOT is_usable"""
