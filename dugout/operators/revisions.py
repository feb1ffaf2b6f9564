"""Change detection between consecutive fetches of an athlete's history."""

from pyspark.sql import DataFrame

from dugout.operators.history import extract_history_rounds
from dugout.operators.ranking import first_per_key
from dugout.operators.relational import aggregate
from dugout.sources.payloads import HISTORY, parse_usable, with_rejection_reason
from dugout.sources.scratch import materialize_as_table

_COMPARED_COLUMNS = ("mpv_open", "played", "points", "price_open", "scouts", "status")
_FETCH_COLUMNS = ["payload_id", "athlete_id", "fetched_at", "previous_payload_id"]


def _find_refetches(history_payloads: DataFrame) -> DataFrame:
    """Pair each valid payload with the id of the athlete's previous one, dropping first fetches.

    Payloads are ordered within each day, then days are ordered, so no window holds all of an athlete's fetches.
    """
    valid_payloads = with_rejection_reason(history_payloads, HISTORY).filter(
        "reason IS NULL"
    )
    fetches = valid_payloads.selectExpr(
        *_FETCH_COLUMNS[:3], "unix_seconds(fetched_at) DIV 86400 AS day"
    ).distinct()
    daily_latest = aggregate(
        fetches,
        ["athlete_id", "day"],
        "max(struct(fetched_at, payload_id)).payload_id AS last_id",
    )
    daily_lagged = daily_latest.selectExpr(
        "*", "lag(last_id) OVER (PARTITION BY athlete_id ORDER BY day) AS carried"
    )
    intraday_lag = "lag(payload_id) OVER (PARTITION BY athlete_id, day ORDER BY fetched_at, payload_id)"
    joined = fetches.join(daily_lagged, ["athlete_id", "day"])
    return joined.selectExpr(
        *_FETCH_COLUMNS[:3], f"coalesce({intraday_lag}, carried) AS previous_payload_id"
    ).dropna()


def find_revisions(history_payloads: DataFrame, current_round: int) -> DataFrame:
    """Return the past rounds each payload added, removed or revised. Only payloads in a refetch pair are parsed."""
    refetches = materialize_as_table(_find_refetches(history_payloads))
    unpivoted = refetches.selectExpr(
        "struct(*) AS refetch",
        "stack(2, payload_id, true, previous_payload_id, false) AS (payload_id, is_newer)",
    )
    comparisons = aggregate(
        unpivoted, ["payload_id"], "collect_list(struct(refetch.*, is_newer)) AS uses"
    )
    deduplicated = first_per_key(history_payloads, ["payload_id"], "fetched_at").select(
        "payload_id", "payload"
    )
    rounds = extract_history_rounds(
        parse_usable(deduplicated.join(comparisons, "payload_id"), HISTORY),
        current_round,
    )
    normalized_scouts = "coalesce(sort_array(filter(map_entries(scouts), event -> event.value != 0)), array()) AS scouts"
    versions = (
        rounds.filter(f"round_id < {current_round}")
        .selectExpr("* EXCEPT (scouts)", normalized_scouts)
        .selectExpr(
            "round_id",
            f"struct({', '.join(_COMPARED_COLUMNS)}) AS figures",
            "inline(uses)",
        )
    )
    paired = aggregate(
        versions,
        [*_FETCH_COLUMNS, "round_id"],
        "first(figures) FILTER (WHERE NOT is_newer) AS before",
        "first(figures) FILTER (WHERE is_newer) AS after",
    )
    diff_sql = ", ".join(
        f"IF(before.{name} <=> after.{name}, NULL, '{name}')"
        for name in _COMPARED_COLUMNS
    )
    return paired.selectExpr(
        "payload_id",
        "round_id",
        *_FETCH_COLUMNS[1:],
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'revised' END AS change",
        f"IF(change = 'revised', array_compact(array({diff_sql})), array()) AS changed_fields",
        "before.points AS points_before",
        "after.points AS points_after",
    ).filter("change != 'revised' OR size(changed_fields) > 0")
