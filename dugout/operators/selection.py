"""Batch squad selection across pools, formations and budgets, using Pareto frontier lookups.

A squad is a step of ``dugout.operators.frontiers``: its ``starter_ids``, ``cost``, ``value`` and any additive measures.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dugout.functions.numbers import budget_to_fixed_point
from dugout.functions.once import evaluate_once
from dugout.functions.positions import parse_formation, quotas
from dugout.operators import frontiers
from dugout.operators.ranking import top_per_key
from dugout.operators.relational import aggregate, join_summary
from dugout.rules import DEFAULT_BUDGET, DEFAULT_FORMATION, DEFAULT_OBJECTIVE, POSITIONS
from dugout.sources.scratch import materialize, materialize_as_table

# SQL aggregate for a pool's cheapest athlete per position, who is the only candidate for that bench slot.
_CHEAPEST_SQL_TEMPLATE = "min(struct(cost, athlete_id)) FILTER (WHERE slot = {})"
RESERVES_SQL = f"array({', '.join(map(_CHEAPEST_SQL_TEMPLATE.format, range(len(POSITIONS))))}).athlete_id AS reserves"


def normalize_requests(scenarios: DataFrame) -> DataFrame:
    """Fill in scenario defaults, convert ``budget`` to hundredths and derive ``quotas`` (null if invalid)."""
    formation_expr = parse_formation(f"coalesce(formation, '{DEFAULT_FORMATION}')")
    return scenarios.selectExpr(
        "* EXCEPT (formation)", f"{evaluate_once(formation_expr)} AS numbers"
    ).selectExpr(
        "* EXCEPT (numbers, budget, objective)",
        f"coalesce(objective, '{DEFAULT_OBJECTIVE}') AS objective",
        f"{quotas('numbers')} AS quotas",
        f"{budget_to_fixed_point(f'coalesce(budget, {DEFAULT_BUDGET})')} AS budget",
    )


def solve_from_frontiers(
    steps: DataFrame, requests: DataFrame, pool_keys: Sequence[str]
) -> DataFrame:
    """Add ``shape``, ``status`` and the best squad in ``steps`` to each request. Lookups are deduplicated."""
    with_shape = requests.selectExpr(
        "*", f"{frontiers.encode_shape('quotas')} AS shape"
    )
    frontier_keys = [*pool_keys, "shape"]
    budgets = (
        with_shape.filter("shape IS NOT NULL")
        .select(*frontier_keys, "budget")
        .distinct()
    )
    return with_shape.join(
        frontiers.as_of(budgets, steps, frontier_keys), budgets.columns, "left"
    ).selectExpr(
        "*",
        """CASE WHEN shape IS NULL THEN 'invalid_formation'
                WHEN starter_ids IS NULL THEN 'infeasible'
                ELSE 'ok' END AS status""",
    )


def solve_requests(
    pool_offers: DataFrame,
    requests: DataFrame,
    pool_keys: Sequence[str],
    tolerance: int = 0,
) -> DataFrame:
    """Return the ``status`` and best squad for each distinct request, given its pool, ``quotas`` and ``budget``.

    By default the result is exact, including tie-breaking. Otherwise its value may be up to ``tolerance`` below the
    optimum. Either way, each result is independent of the other requests.
    """
    distinct_requests = materialize(requests.distinct())
    steps = frontiers.build_requested_frontiers(
        pool_offers,
        frontiers.aggregate_demand(distinct_requests, pool_keys),
        pool_keys,
        tolerance,
    )
    return solve_from_frontiers(steps, distinct_requests, pool_keys)


def _single_budget_range(budget: float) -> list[str]:
    """Return SQL expressions that set both ``low`` and ``high`` to ``budget``."""
    return [
        f"{budget_to_fixed_point(f'{budget}D')} AS {bound}" for bound in ("low", "high")
    ]


def find_best_squads(
    lines: DataFrame,
    pool_keys: Sequence[str],
    position_counts: Sequence[int],
    budget: float,
    places: int = 1,
) -> DataFrame:
    """Return the top ``places`` distinct squads per pool for one formation and budget, with their rank in ``place``.

    ``lines`` must be deep enough for ``places - 1`` extra athletes per position. A pool may have fewer squads, or none.
    """
    steps = frontiers.build_formation_frontiers(
        lines, pool_keys, position_counts, _single_budget_range(budget), places
    )
    return top_per_key(steps, pool_keys, frontiers.BEST_FIRST, places)


def find_dropout_squads(
    lines: DataFrame,
    pool_keys: Sequence[str],
    position_counts: Sequence[int],
    budget: float,
) -> DataFrame:
    """Pair each pool's best squad with the best leave-one-out squad per ``absent`` starter (nulls if infeasible).

    ``lines`` must be deep enough for one extra athlete per position. Frontiers unaffected by an absence are built once
    and reused for the whole pool.
    """

    def select_best_squad(halves: DataFrame, keys: Sequence[str]) -> DataFrame:
        steps = frontiers.build_squad_frontiers(
            halves, keys, position_counts, _single_budget_range(budget)
        )
        return top_per_key(steps, keys, frontiers.BEST_FIRST, 1)

    lines = materialize(lines)
    absence_keys = [*pool_keys, "absent"]
    positions = materialize_as_table(
        frontiers.position_frontiers(lines, pool_keys, position_counts)
    )
    halves = materialize_as_table(
        frontiers.build_half_frontiers(positions, pool_keys, position_counts)
    )
    starter_exprs = (
        "starter_ids AS best_ids",
        "value AS best_value",
        "explode(starter_ids) AS absent",
    )
    absences = materialize_as_table(
        select_best_squad(halves, pool_keys).selectExpr(*pool_keys, *starter_exprs)
    )
    affected_slots = lines.selectExpr(*pool_keys, "athlete_id AS absent", "slot").join(
        absences, absence_keys, "left_semi"
    )
    remaining_athletes = lines.join(affected_slots, [*pool_keys, "slot"]).filter(
        "athlete_id != absent"
    )
    leave_one_out_halves = frontiers.build_leave_one_out_halves(
        remaining_athletes, positions, halves, pool_keys, position_counts
    )
    return absences.join(
        select_best_squad(leave_one_out_halves, absence_keys), absence_keys, "left"
    )


def find_successive_squads(
    lines: DataFrame,
    pool_keys: Sequence[str],
    rounds: Sequence[int],
    position_counts: Sequence[int],
    budget: float,
) -> DataFrame:
    """Return each pool's ``budget`` and best squad (or nulls) per round, adding gains to the next round's budget.

    ``lines`` are keyed by pool and ``round_id``, and include a ``gain`` in hundredths. The frontiers of all rounds are
    built at once, so only the lookups run sequentially.
    """
    lines = materialize(lines)
    steps = materialize_as_table(
        frontiers.build_formation_frontiers(
            lines, [*pool_keys, "round_id"], position_counts
        ),
        "round_id",
    )
    squad_columns = ", ".join(
        name for name in steps.columns if name not in (*pool_keys, "round_id")
    )
    state = (
        lines.select(*pool_keys)
        .distinct()
        .selectExpr("*", f"{budget_to_fixed_point(f'{budget}D')} AS budget")
    )
    turns_type = steps.selectExpr(
        f"array(struct(round_id, 0L AS budget, {squad_columns}))"
    ).dtypes[0][1]
    state = state.selectExpr("*", f"CAST(array() AS {turns_type}) AS turns")
    for round_id in rounds:
        selected = frontiers.as_of(
            state, steps.filter(f"round_id = {round_id}").drop("round_id"), pool_keys
        )
        turns_expr = f"array_append(turns, struct({round_id} AS round_id, budget, {squad_columns})) AS turns"
        state = selected.selectExpr(
            *pool_keys, turns_expr, "budget + bigint(zeroifnull(gain)) AS budget"
        )
    return state.selectExpr(*pool_keys, "inline(turns)")


def reserves_to_bench(squads: DataFrame) -> DataFrame:
    """Convert ``reserves`` to ``bench_ids``, keeping those whose position has starters who all cost more."""
    bench_expr = (
        "sort_array(filter(reserves, (reserve, slot) -> getbit(bench_slots, slot) = 1))"
    )
    return squads.selectExpr(
        "* EXCEPT (reserves, bench_slots)",
        f"IF(starter_ids IS NULL, NULL, {bench_expr}) AS bench_ids",
    )


def with_bench(
    squads: DataFrame, pool_offers: DataFrame, pool_keys: Sequence[str]
) -> DataFrame:
    """Add ``bench_ids``: for each position with starters, the cheapest non-starter if cheaper than all of them."""
    return reserves_to_bench(
        join_summary(
            squads, aggregate(pool_offers, pool_keys, RESERVES_SQL), pool_keys, "left"
        )
    )
