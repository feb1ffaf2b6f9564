"""Validation and optimization of manually picked squads."""

from pyspark.sql import DataFrame, SparkSession

from dugout.operators import selection
from dugout.operators.completion import complete_requests
from dugout.operators.ranking import top_per_key
from dugout.operators.relational import aggregate, join_summary, union_by_name
from dugout.operators.shortlist import (
    DEPTHS_SQL,
    POOL_OBJECTIVE_KEYS,
    eligible,
    offers,
    build_requested_shortlists,
    prune_across_bands,
)
from dugout.plans.squads import SQUAD_COLUMNS, solve_scenarios
from dugout.rules import MAX_QUOTA, POSITIONS, SEASON, Season
from dugout.sources.scratch import materialize
from dugout.sources.tables import Tables


def _load_picks(tables: Tables) -> DataFrame:
    """Return deduplicated manual picks joined to their scenario's request, dropping unknown scenarios."""
    picks = tables["manual_picks"].select("scenario_id", "athlete_id").distinct()
    return picks.join(
        selection.normalize_requests(tables["scenarios"].distinct()), "scenario_id"
    )


def _load_priced_picks(tables: Tables, pool_offers: DataFrame) -> DataFrame:
    """Left join the picks to their offers. ``value`` is null for an athlete who isn't eligible for the scenario."""
    return _load_picks(tables).join(
        pool_offers, [*POOL_OBJECTIVE_KEYS, "athlete_id"], "left"
    )


def _validate_squads(priced_picks: DataFrame) -> DataFrame:
    """Return each manual squad's request, its totals over eligible picks, and the first validation rule it fails."""
    position_counts_sql = ", ".join(
        f"CAST(count_if(slot = {slot}) AS INT)" for slot in range(len(POSITIONS))
    )
    totals = aggregate(
        priced_picks,
        ["scenario_id", *POOL_OBJECTIVE_KEYS, "quotas", "budget"],
        "count(*) AS picks",
        "count_if(value IS NULL) AS ineligible",
        "count_if(slot IS NULL) AS unplaced",
        f"array({position_counts_sql}) AS head_counts",
        "coalesce(sum(cost), 0) AS squad_cost",
        "coalesce(sum(value), 0) AS squad_value",
    )
    return totals.selectExpr(
        "*",
        """CASE WHEN quotas IS NULL THEN 'invalid_formation'
                WHEN ineligible > 0 THEN 'ineligible_pick'
                WHEN unplaced > 0 OR head_counts != quotas THEN 'wrong_positions'
                WHEN squad_cost > budget THEN 'over_budget'
                ELSE 'ok' END AS verdict""",
    )


def manual_squad_check(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Validate each manual squad against the eligibility, formation and budget rules."""
    tables = Tables(spark, data_dir)
    return _validate_squads(
        _load_priced_picks(tables, offers(tables["candidates"], season.current_round))
    ).selectExpr(
        "scenario_id",
        "picks",
        "ineligible",
        "squad_cost / 100 AS total_cost",
        "squad_value / 100 AS total_value",
        "verdict",
    )


def manual_squad_bench(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Select each manual squad's bench: the cheapest athlete per position, if cheaper than all of its starters."""
    tables = Tables(spark, data_dir)
    eligible_athletes = eligible(tables["candidates"], season.current_round).filter(
        "slot IS NOT NULL"
    )
    prices = eligible_athletes.select("pool_id", "athlete_id", "position", "price_open")
    starters_by_position = aggregate(
        _load_picks(tables).join(prices.distinct(), ["pool_id", "athlete_id"]),
        ["scenario_id", "pool_id", "position"],
        "count(*) AS starters",
        "min(price_open) AS price_floor",
    )
    # An athlete cheaper than every starter cannot be a starter, so only the pool's cheapest needs to be checked.
    cheapest = aggregate(
        prices,
        ["pool_id", "position"],
        "min(struct(price_open, athlete_id)) AS reserve",
    )
    return join_summary(
        starters_by_position, cheapest, ["pool_id", "position"]
    ).selectExpr(
        "scenario_id",
        "position",
        "starters",
        "price_floor",
        "IF(reserve.price_open < price_floor, reserve.athlete_id, NULL) AS bench_id",
        "IF(reserve.price_open < price_floor, reserve.price_open, NULL) AS bench_price",
    )


def completed_squads(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Keep each manager's eligible picks and fill the rest of the squad optimally within the remaining budget.

    This completes partial squads and replaces ineligible athletes. Return one row per scenario that has picks, with
    the kept IDs, added IDs and squad totals, or a ``status`` explaining why no squad could be built.
    """
    tables = Tables(spark, data_dir)
    picks = tables["manual_picks"]
    pool_offers = offers(tables["candidates"], season.current_round)
    manual_scenarios = (
        tables["scenarios"]
        .distinct()
        .join(picks.select("scenario_id").distinct(), "scenario_id")
    )
    completed = complete_requests(
        pool_offers,
        selection.normalize_requests(manual_scenarios),
        picks,
        POOL_OBJECTIVE_KEYS,
    )
    return completed.selectExpr(
        "scenario_id", "status", "kept_ids", "added_ids", *SQUAD_COLUMNS
    )


def best_single_swap(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Find the same-position swap that most improves each valid manual squad within its budget.

    Ties are broken by lowest squad cost, then outgoing ID, then incoming ID. The best replacement is always on the
    pool's shortlist, which avoids comparing each pick with the whole pool.
    """
    tables = Tables(spark, data_dir)
    pool_offers = offers(tables["candidates"], season.current_round)
    picks = materialize(
        _load_priced_picks(tables, pool_offers).drop(
            "requested_at", "price_open", "tip"
        )
    )
    valid_squads = (
        _validate_squads(picks)
        .filter("verdict = 'ok'")
        .select("scenario_id", "squad_cost")
    )
    # Cap the picks per slot so an oversized scenario can't inflate collect_list. No valid squad exceeds this limit.
    picks_by_slot = aggregate(
        top_per_key(picks, ["scenario_id", "slot"], "athlete_id", MAX_QUOTA),
        ["scenario_id", *POOL_OBJECTIVE_KEYS, "slot", "budget"],
        "collect_list(struct(athlete_id, cost, value)) AS picked",
    ).join(valid_squads, "scenario_id")
    shortlist_depths = aggregate(
        selection.normalize_requests(tables["scenarios"]),
        POOL_OBJECTIVE_KEYS,
        DEPTHS_SQL,
    )
    replacements = prune_across_bands(
        build_requested_shortlists(pool_offers, shortlist_depths, POOL_OBJECTIVE_KEYS),
        POOL_OBJECTIVE_KEYS,
    ).selectExpr(
        *POOL_OBJECTIVE_KEYS,
        "slot",
        "sort_array(transform(line, one -> struct(-one.value AS loss, one.cost, one.athlete_id))) AS best_first",
    )
    best_replacement_expr = """get(filter(best_first, option ->
        squad_cost - pick.cost + option.cost <= budget AND NOT array_contains(picked_ids, option.athlete_id)), 0)"""
    swaps = (
        join_summary(picks_by_slot, replacements, [*POOL_OBJECTIVE_KEYS, "slot"])
        .selectExpr("*", "picked.athlete_id AS picked_ids", "explode(picked) AS pick")
        .selectExpr(
            "scenario_id", "squad_cost", "pick", f"{best_replacement_expr} AS newcomer"
        )
    )
    best_swaps = aggregate(
        swaps,
        ["scenario_id", "squad_cost"],
        """min(struct(pick.value + newcomer.loss AS loss, newcomer.cost - pick.cost AS extra_cost,
                      pick.athlete_id AS out_id, newcomer.athlete_id AS in_id))
           FILTER (WHERE pick.value + newcomer.loss < 0) AS swap""",
    )
    return best_swaps.selectExpr(
        "scenario_id",
        "swap.out_id",
        "swap.in_id",
        "coalesce(-swap.loss, 0) / 100 AS gain",
        "(squad_cost + coalesce(swap.extra_cost, 0)) / 100 AS new_cost",
    )


def pick_rates(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return each athlete's pick count and pick rate in optimal and manual squads, per pool."""
    tables = Tables(spark, data_dir)
    optimal_squads = solve_scenarios(
        tables["candidates"], tables["scenarios"], season.current_round
    ).filter("status = 'ok'")
    manual_scenario_ids = tables["manual_picks"].select("scenario_id").distinct()
    manual_squads = (
        tables["scenarios"]
        .select("scenario_id", "pool_id")
        .distinct()
        .join(manual_scenario_ids, "scenario_id")
    )
    # Add a sentinel row with a null athlete_id per squad, so one aggregation counts both picks and squads.
    starters_with_sentinel = "array_append(starter_ids, NULL)"
    pick_rows = union_by_name(
        [
            optimal_squads.selectExpr(
                "pool_id",
                f"explode({starters_with_sentinel}) AS athlete_id",
                "1 AS optimal",
            ),
            _load_picks(tables).selectExpr("pool_id", "athlete_id", "1 AS manual"),
            manual_squads.selectExpr("pool_id", "1 AS manual"),
        ]
    )
    counts = materialize(
        aggregate(
            pick_rows,
            ["pool_id", "athlete_id"],
            "count(optimal) AS optimal_count",
            "count(manual) AS manual_count",
        )
    )
    squad_counts = counts.filter("athlete_id IS NULL").selectExpr(
        "pool_id", "optimal_count AS optimal_squads", "manual_count AS manual_squads"
    )
    return (
        counts.filter("athlete_id IS NOT NULL")
        .join(squad_counts, "pool_id")
        .selectExpr(
            "pool_id",
            "athlete_id",
            "optimal_count",
            "try_divide(optimal_count, optimal_squads) AS optimal_rate",
            "manual_count",
            "try_divide(manual_count, manual_squads) AS manual_rate",
        )
    )
