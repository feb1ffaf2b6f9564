"""Optimal completion of a partial squad, given the athletes that its manager has locked in."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dugout.operators import frontiers, selection
from dugout.operators.ranking import top_per_key
from dugout.operators.relational import aggregate
from dugout.operators.shortlist import DEPTHS_SQL, build_requested_shortlists
from dugout.rules import MAX_QUOTA, POSITIONS
from dugout.sources.scratch import materialize


def _with_remaining_constraints(
    requests: DataFrame, valid_picks: DataFrame, pool_keys: Sequence[str]
) -> DataFrame:
    """Return each request with its ``taken`` ids per slot and remaining ``quotas`` (null if exceeded) and ``budget``."""
    # MAX_QUOTA + 1 picks already exceed every quota, so cap each slot there to keep collect_list bounded.
    capped_picks = top_per_key(
        valid_picks, ["scenario_id", "slot"], "athlete_id", MAX_QUOTA + 1
    )
    slot_exprs = (
        f"sort_array(collect_list(athlete_id) FILTER (WHERE slot = {slot}))"
        for slot in range(len(POSITIONS))
    )
    pick_summary = aggregate(
        requests.join(capped_picks, "scenario_id", "left"),
        requests.columns,
        f"array({', '.join(slot_exprs)}) AS taken",
        *(
            f"zeroifnull(sum({column})) AS taken_{column}"
            for column in ("cost", "value")
        ),
    )
    return pick_summary.selectExpr(
        "*", "zip_with(quotas, taken, (quota, ids) -> quota - size(ids)) AS vacant"
    ).selectExpr(
        *pool_keys,
        *"scenario_id taken taken_cost taken_value vacant".split(),
        "string(taken) AS without",
        "IF(array_min(vacant) >= 0, vacant, NULL) AS quotas",
        "budget - taken_cost AS budget",
    )


def complete_requests(
    pool_offers: DataFrame,
    requests: DataFrame,
    picks: DataFrame,
    pool_keys: Sequence[str],
) -> DataFrame:
    """Find the optimal squad per ``scenario_id`` that includes all of its ``picks`` available in some position.

    Returns ``status`` and ``kept_ids``, plus ``added_ids``, ``starter_ids``, ``cost`` and ``value`` when the status is
    ``ok``. Requests and picks are deduplicated, and a request without picks gets its pool's optimal squad.
    ``kept_ids`` is also null when the status is ``too_many_picks`` (for a position) or ``invalid_formation``.
    """
    requests = requests.select("scenario_id", *pool_keys, "quotas", "budget").distinct()
    requested_picks = (
        picks.select("scenario_id", "athlete_id")
        .distinct()
        .join(requests, "scenario_id")
    )
    valid_picks = requested_picks.join(
        pool_offers.filter("slot IS NOT NULL"), [*pool_keys, "athlete_id"]
    )
    remaining = materialize(
        _with_remaining_constraints(
            requests,
            valid_picks.select("scenario_id", "athlete_id", "slot", "cost", "value"),
            pool_keys,
        )
    )

    shortlists = build_requested_shortlists(
        pool_offers, aggregate(requests, pool_keys, DEPTHS_SQL), pool_keys
    )
    steps = frontiers.build_completion_frontiers(
        shortlists,
        frontiers.aggregate_demand(remaining, [*pool_keys, "taken", "without"]),
        pool_keys,
    )
    is_full = "shape = 0 AND budget >= 0"
    solutions = selection.solve_from_frontiers(
        steps, remaining, [*pool_keys, "without"]
    ).selectExpr(
        "* EXCEPT (status, starter_ids)",
        f"""CASE WHEN {is_full} THEN 'ok'
                 WHEN array_min(vacant) < 0 THEN 'too_many_picks'
                 ELSE status END AS status""",
        "IF(quotas IS NULL, NULL, sort_array(flatten(taken))) AS kept_ids",
        f"IF({is_full}, array(), starter_ids) AS added_ids",
    )
    total_exprs = (
        f"IF(status = 'ok', taken_{name} + zeroifnull({name}), NULL) AS {name}"
        for name in ("cost", "value")
    )
    starters_expr = "sort_array(concat(kept_ids, added_ids)) AS starter_ids"
    return solutions.selectExpr(
        "scenario_id", "status", "kept_ids", "added_ids", starters_expr, *total_exprs
    )
