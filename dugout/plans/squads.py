"""Squad optimization from candidate predictions.

A candidate is eligible if their row is for the current round, they are likely to play, their price is non-negative
and they have a prediction for the objective. Amounts are rounded to hundredths so that sums are exact. Ties in squad
value are broken by lowest cost, then by the lexicographically smallest sorted list of ids.
"""

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.positions import DEFAULT_DEPTHS, counts_array, head_counts
from dugout.operators import frontiers, selection
from dugout.operators.frontier_table import FRONTIER_KEYS, FrontierTable
from dugout.operators.ranking import top_per_key
from dugout.operators.relational import aggregate, join_summary
from dugout.operators.shortlist import (
    POOL_OBJECTIVE_KEYS,
    eligible,
    offers,
    build_shortlist,
    prune_across_bands,
)
from dugout.operators.team_sheets import members, format_numbered_lines
from dugout.rules import (
    DEFAULT_BUDGET,
    DEFAULT_FORMATION,
    DEFAULT_OBJECTIVE,
    OBJECTIVES,
    POSITIONS,
    SEASON,
    STANDARD_FORMATIONS,
    Season,
)
from dugout.session import run_concurrently
from dugout.sources.scratch import materialize, new_scratch_path
from dugout.sources.snapshots import Snapshot
from dugout.sources.tables import Tables

SQUAD_COLUMNS = (
    "starter_ids",
    "cost / 100 AS total_cost",
    "value / 100 AS total_value",
)

# Maximum optimality gap for an approximate squad, in hundredths of value.
_APPROXIMATION_SLACK = 25

_STANDARD_FORMATIONS_SQL = ", ".join(
    f"struct('{name}' AS formation, {counts_array(head_counts(name))} AS quotas)"
    for name in STANDARD_FORMATIONS
)


def solve_scenarios(
    candidates: DataFrame, scenarios: DataFrame, current_round: int
) -> DataFrame:
    """Return each distinct scenario with its ``status`` and optimal squad."""
    return selection.solve_requests(
        offers(candidates, current_round),
        selection.normalize_requests(scenarios),
        POOL_OBJECTIVE_KEYS,
    )


def formation_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's formation and return the number of athletes required per position."""
    quota_columns = ("keepers", "centre_backs", "full_backs", "midfielders", "forwards")
    counts = selection.normalize_requests(
        Tables(spark, data_dir)["scenarios"].distinct()
    ).selectExpr(
        "scenario_id",
        "quotas IS NOT NULL AS valid",
        *(f"quotas[{slot}] AS {name}" for slot, name in enumerate(quota_columns)),
    )
    return counts.selectExpr("*", f"{' + '.join(quota_columns)} AS squad_size")


def candidate_shortlist(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Shortlist athletes per objective by Pareto dominance on price and value.

    An athlete is kept if they have fewer dominators than their position's largest quota in any standard formation.
    """
    pool_offers = offers(Tables(spark, data_dir)["candidates"], season.current_round)
    shortlists = build_shortlist(
        pool_offers, POOL_OBJECTIVE_KEYS, DEFAULT_DEPTHS, carry=["price_open", "tip"]
    )
    explode_expr = "inline(arrays_zip(line, dominators)) AS (offer, dominators)"
    return (
        prune_across_bands(shortlists, POOL_OBJECTIVE_KEYS)
        .selectExpr(*POOL_OBJECTIVE_KEYS, "slot", explode_expr)
        .selectExpr(
            "objective",
            "offer.athlete_id",
            "pool_id",
            f"array{POSITIONS}[slot] AS position",
            "offer.price_open",
            "offer.tip AS value",
            "dominators",
        )
    )


def minimum_budget(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the athlete shortfall per pool and standard formation, and the minimum squad cost if it can be filled."""
    candidates = Tables(spark, data_dir)["candidates"]
    athlete_costs = (
        eligible(candidates, season.current_round)
        .select("pool_id", "athlete_id", "slot", "cost")
        .distinct()
    )
    cheapest = top_per_key(
        athlete_costs.filter("slot IS NOT NULL"),
        ["pool_id", "slot"],
        "cost",
        max(DEFAULT_DEPTHS),
    )
    pools = candidates.select("pool_id").distinct().join(cheapest, "pool_id", "left")
    formation_totals = aggregate(
        pools.selectExpr("*", f"inline(array({_STANDARD_FORMATIONS_SQL}))"),
        ["pool_id", "formation", "quotas"],
        "count_if(place <= get(quotas, slot)) AS available",
        "sum(cost) FILTER (WHERE place <= get(quotas, slot)) AS cost",
    )
    return formation_totals.selectExpr(
        "pool_id",
        "formation",
        "CAST(aggregate(quotas, 0, (total, quota) -> total + quota) - available AS INT) AS shortfall",
        "IF(shortfall = 0, cost / 100, NULL) AS min_cost",
    )


def best_starters(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the optimal starters for each request's objective, subject to its formation and budget."""
    tables = Tables(spark, data_dir)
    solutions = solve_scenarios(
        tables["candidates"], tables["scenarios"], season.current_round
    )
    return solutions.selectExpr("scenario_id", "status", *SQUAD_COLUMNS)


def near_best_starters(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return feasible starters for each request, guaranteed within 0.25 of the optimum, using smaller frontiers."""
    tables = Tables(spark, data_dir)
    pool_offers = offers(tables["candidates"], season.current_round)
    requests = selection.normalize_requests(tables["scenarios"])
    solutions = selection.solve_requests(
        pool_offers, requests, POOL_OBJECTIVE_KEYS, _APPROXIMATION_SLACK
    )
    return solutions.selectExpr("scenario_id", "status", *SQUAD_COLUMNS)


def _explode_squad_members(
    solutions: DataFrame, candidates: DataFrame, current_round: int
) -> DataFrame:
    """Return one row per starter and substitute in each solved scenario, joined with their candidate details."""
    squad_members = members(
        solutions.selectExpr("scenario_id", *SQUAD_COLUMNS, "bench_ids")
    )
    detail_columns = (
        "position",
        "nickname",
        "club",
        "price_open",
        "points",
        "appreciation",
    )
    athlete_details = (
        eligible(candidates, current_round)
        .select("athlete_id", *detail_columns)
        .distinct()
    )
    return join_summary(squad_members, athlete_details, ["athlete_id"]).select(
        "scenario_id", "athlete_id", "role", *detail_columns, "total_cost"
    )


def store_squads(
    candidates: DataFrame, scenarios: DataFrame, current_round: int, output_dir: str
) -> DataFrame:
    """Select starters and a bench for every scenario, write them to ``squads``, and return the stored rows.

    Scenarios without a squad are written to ``unanswered`` with their status. A rerun overwrites both snapshots for the
    round. Frontiers are cached under ``frontiers``, so later scenarios only need a lookup unless their pool changes.
    """
    spark = candidates.sparkSession
    solutions = materialize(
        FrontierTable.of(candidates, current_round, output_dir).answer(
            selection.normalize_requests(scenarios)
        )
    )
    squad_members = _explode_squad_members(solutions, candidates, current_round)
    unsolved = solutions.filter("status != 'ok'").select(
        "scenario_id", "pool_id", "status"
    )
    stored_squads, _ = run_concurrently(
        spark,
        lambda: Snapshot(spark, output_dir, "squads", current_round).replace(
            squad_members
        ),
        lambda: Snapshot(spark, output_dir, "unanswered", current_round).replace(
            unsolved
        ),
    )
    return stored_squads


def pick_squads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
) -> DataFrame:
    """Select and store a squad for each request: the optimal starters and a free bench of cheaper substitutes."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "squads")
    return store_squads(
        tables["candidates"], tables["scenarios"], season.current_round, output_dir
    )


def formation_frontiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
) -> DataFrame:
    """Precompute and store each pool's Pareto frontiers for the standard formations, and return their budget ranges.

    Returns one row per pool, objective and feasible formation, with the number of frontier steps and the cost and value
    of the cheapest and best squads. A budget above the best squad's cost adds no value. ``pick_squads`` reuses these
    frontiers when given the same ``output_dir``.
    """
    candidates = Tables(spark, data_dir)["candidates"]
    frontier_table = FrontierTable.of(
        candidates,
        season.current_round,
        output_dir or new_scratch_path(spark, "frontiers"),
    )
    pools = (
        candidates.select("pool_id")
        .distinct()
        .selectExpr("*", f"explode(array{OBJECTIVES}) AS objective")
    )
    formations = frontier_table.prepare(
        pools.selectExpr(
            "*", f"inline(array({_STANDARD_FORMATIONS_SQL}))", "0L AS budget"
        )
    )
    requested_frontiers = formations.selectExpr(
        "* EXCEPT (quotas, budget, reserves)",
        f"{frontiers.encode_shape('quotas')} AS shape",
    )
    range_exprs = (
        f"{agg_func}({column}) / 100 AS {agg_func}_{column}"
        for agg_func in ("min", "max")
        for column in ("cost", "value")
    )
    ranges = aggregate(
        frontier_table.steps(), FRONTIER_KEYS, "count(*) AS steps", *range_exprs
    )
    return requested_frontiers.join(ranges, FRONTIER_KEYS).drop("edition", "shape")


def budget_upgrades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
) -> DataFrame:
    """Return the minimum extra budget that improves each request's squad, with the value gain and athlete changes.

    ``advice`` is 'upgrade', or 'raise_budget' with a null gain if no squad fits the current budget. No upgrade exists
    for 'best_possible', 'unfillable' (too few athletes in the pool) or 'invalid_formation'. Frontiers are shared with
    ``pick_squads`` when both use the same ``output_dir``.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "frontiers")
    frontier_table = FrontierTable.of(
        tables["candidates"], season.current_round, output_dir
    )
    return frontier_table.upgrades(
        selection.normalize_requests(tables["scenarios"])
    ).selectExpr(
        "scenario_id",
        """CASE WHEN shape IS NULL THEN 'invalid_formation'
                WHEN upgrade IS NULL THEN IF(best IS NULL, 'unfillable', 'best_possible')
                ELSE IF(best IS NULL, 'raise_budget', 'upgrade') END AS advice""",
        "(budget - best.cost) / 100 AS unspent",
        "(upgrade.cost - budget) / 100 AS extra_budget",
        "(upgrade.value - best.value) / 100 AS gain",
        "array_except(upgrade.starter_ids, coalesce(best.starter_ids, array())) AS incoming_ids",
        "array_except(coalesce(best.starter_ids, array()), upgrade.starter_ids) AS outgoing_ids",
    )


def squad_report(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Format each selected squad as numbered report lines: starters, bench and total cost."""
    tables = Tables(spark, data_dir)
    solutions = solve_scenarios(
        tables["candidates"], tables["scenarios"], season.current_round
    )
    squads = selection.with_bench(
        solutions,
        offers(tables["candidates"], season.current_round),
        POOL_OBJECTIVE_KEYS,
    )
    squad_members = _explode_squad_members(
        squads, tables["candidates"], season.current_round
    )
    lines = format_numbered_lines(squad_members, ["scenario_id"], "price_open")
    return lines.select(
        "scenario_id", "line_no", "role", "position", "athlete_id", "line"
    )


def best_formation(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the best standard formation for each request and its gain over the requested formation."""
    tables = Tables(spark, data_dir)
    requests = selection.normalize_requests(tables["scenarios"]).selectExpr(
        "scenario_id",
        *POOL_OBJECTIVE_KEYS,
        "budget",
        f"inline(array(struct(CAST(NULL AS STRING) AS formation, quotas), {_STANDARD_FORMATIONS_SQL}))",
    )
    solutions = selection.solve_requests(
        offers(tables["candidates"], season.current_round),
        requests,
        POOL_OBJECTIVE_KEYS,
    )
    is_feasible_option = "formation IS NOT NULL AND value IS NOT NULL"
    formation_order = f"array_position(array{STANDARD_FORMATIONS}, formation)"
    by_scenario = aggregate(
        solutions,
        ["scenario_id"],
        f"CAST(count_if({is_feasible_option}) AS INT) AS feasible",
        f"min_by(struct(formation, value, cost), struct(-value, cost, {formation_order})) FILTER (WHERE {is_feasible_option}) AS best",
        "max(value) FILTER (WHERE formation IS NULL) AS own_value",
    )
    return by_scenario.selectExpr(
        "scenario_id",
        "feasible",
        "best.formation",
        "best.value / 100 AS total_value",
        "best.cost / 100 AS total_cost",
        "(best.value - own_value) / 100 AS gain",
    )


def _build_pool_shortlists(
    tables: Tables, season: Season, objective: str, formation: str, spare: int = 0
) -> DataFrame:
    """Build each pool's shortlists for one formation, allowing for ``spare`` extra athletes per required position."""
    pool_offers = offers(tables["candidates"], season.current_round, [objective])
    depths = [quota + spare if quota else 0 for quota in head_counts(formation)]
    return build_shortlist(pool_offers, ["pool_id"], depths)


def budget_frontier(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    formation: str = DEFAULT_FORMATION,
) -> DataFrame:
    """Return each pool's Pareto frontier of squad cost and predicted points, to show the gain from extra budget."""
    shortlists = _build_pool_shortlists(
        Tables(spark, data_dir), season, "points", formation
    )
    frontier = frontiers.filter_pareto_optimal(
        frontiers.build_formation_frontiers(
            shortlists, ["pool_id"], head_counts(formation)
        ),
        ["pool_id"],
    )
    step_expr = "row_number() OVER (PARTITION BY pool_id ORDER BY cost) AS step"
    return frontier.selectExpr(
        "pool_id", step_expr, "cost / 100 AS total_cost", "value / 100 AS total_points"
    )


def top_squads(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    formation: str = DEFAULT_FORMATION,
    budget: float = DEFAULT_BUDGET,
    places: int = 5,
) -> DataFrame:
    """Return the top ``places`` distinct squads per pool by appreciation, to give managers alternatives."""
    shortlists = _build_pool_shortlists(
        Tables(spark, data_dir), season, DEFAULT_OBJECTIVE, formation, spare=places - 1
    )
    ranked = selection.find_best_squads(
        shortlists, ["pool_id"], head_counts(formation), budget, places
    )
    return ranked.selectExpr("pool_id", "place", *SQUAD_COLUMNS)


def starter_dropout_cost(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    formation: str = DEFAULT_FORMATION,
    budget: float = DEFAULT_BUDGET,
) -> DataFrame:
    """Compute the appreciation lost by excluding each starter from a pool's best squad and re-optimizing the squad."""
    shortlists = _build_pool_shortlists(
        Tables(spark, data_dir), season, DEFAULT_OBJECTIVE, formation, spare=1
    )
    return selection.find_dropout_squads(
        shortlists, ["pool_id"], head_counts(formation), budget
    ).selectExpr(
        "pool_id",
        "absent AS athlete_id",
        "best_value / 100 AS best_value",
        "value / 100 AS value_without",
        "(best_value - value) / 100 AS loss",
        "array_except(starter_ids, best_ids) AS incoming_ids",
    )
