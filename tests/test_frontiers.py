"""Tests for Pareto frontiers in Spark: worst-case pools, cost bands, the as-of lookup and the persisted table."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from dugout.operators import frontiers, selection
from dugout.operators.frontier_table import FrontierTable
from dugout.operators.shortlist import build_shortlist
from dugout.plans import squads
from dugout.rules import POSITIONS
from dugout.sources.tables import Tables, small_table
from tests import plain
from tests.support import assert_rows_equal, make_candidate, make_scenario, values


def make_price_correlated_offers(num_athletes: int, price_span: int) -> list[tuple]:
    prices = (
        np.random.default_rng(0).integers(100, 100 + price_span, num_athletes).tolist()
    )
    return [
        (athlete, POSITIONS[athlete % 5], price, (price + 1) // 2)
        for athlete, price in enumerate(prices)
    ]


def make_offers_df(spark, *pools):
    rows = [
        (pool, o[0], POSITIONS.index(o[1]), *o[2:])
        for pool, offers in enumerate(pools)
        for o in offers
    ]
    return small_table(
        spark,
        rows,
        "pool_id INT, athlete_id BIGINT, slot INT, cost BIGINT, value BIGINT",
    )


def answers(spark, pools, requests, slack: int = 0) -> dict:
    """Solve the requests and map each (pool, quotas, budget) to its squad as (-value, cost, ids), or None."""
    requests_df = small_table(
        spark, requests, "pool_id INT, quotas ARRAY<INT>, budget BIGINT"
    )
    rows = selection.solve_requests(
        make_offers_df(spark, *pools), requests_df, ["pool_id"], slack
    ).collect()
    return {
        (r.pool_id, tuple(r.quotas), r.budget): r.starter_ids
        and (-r.value, r.cost, r.starter_ids)
        for r in rows
    }


@pytest.mark.parametrize("slack", [0, 25])
def test_small_pools_with_narrow_bands_match_brute_force_within_slack(
    spark, monkeypatch, slack
):
    monkeypatch.setattr(frontiers, "_STEPS_PER_BAND", 2)
    rng = np.random.default_rng(5)
    pools = []
    requests = []
    for pool, bound in enumerate([2, 8, 40, 1000, 10**13, 2**53] * 40):
        amounts = zip(
            rng.integers(0, bound + 1, 17).tolist(),
            rng.integers(-bound, bound + 1, 17).tolist(),
        )
        pools.append(
            [
                (athlete - 8, POSITIONS[rng.integers(5)], *pair)
                for athlete, pair in enumerate(amounts)
            ]
        )
        formations = {(1, *rng.integers(0, 3, 4).tolist()) for _ in range(2)}
        requests += product([pool], formations, rng.integers(-1, 6 * bound, 4).tolist())
    result = answers(spark, pools, requests, slack)
    assert set(result) == set(requests) and sum(map(bool, result.values())) > 500
    for (pool, quotas, budget), squad in result.items():
        all_squads = plain.enumerate_squads(pools[pool], quotas)
        best = plain.select_best_squad(all_squads, budget)
        assert squad == best or (
            slack
            and squad in all_squads
            and squad[1] <= budget
            and squad[0] - best[0] <= slack
        )


def test_formations_sharing_partial_frontiers_break_ties_exactly(spark, monkeypatch):
    monkeypatch.setattr(frontiers, "_STEPS_PER_BAND", 16)
    offers = [
        (n, position, price, value * (n >= 70))
        for n, position, price, value in make_price_correlated_offers(220, 40)
    ]
    formations = [plain.QUOTAS_4_3_3, (1, 3, 0, 5, 2), (1, 2, 2, 5, 1)]
    steps = {quotas: plain.frontier(offers, quotas) for quotas in formations}
    requests = list(product([0], formations, range(1150, 1550, 7)))
    assert answers(spark, [offers], requests) == {
        req: plain.select_best_squad(steps[req[1]], req[2]) for req in requests
    }


def test_large_price_correlated_pool_is_merged_across_multiple_partitions(spark):
    offers = make_price_correlated_offers(6000, 2400)
    request = (0, plain.QUOTAS_4_3_3, 13700)
    shortlist = build_shortlist(
        make_offers_df(spark, offers), ["pool_id"], plain.QUOTAS_4_3_3
    )
    steps = frontiers.build_formation_frontiers(
        shortlist, ["pool_id"], plain.QUOTAS_4_3_3, ["13000L AS low", "13700L AS high"]
    )
    rows = values(
        steps.withColumn("task", spark_partition_id()), "value", "cost", "task"
    )
    assert len({partition_id for _, _, partition_id in rows}) > 2
    # Values are rounded up only for odd prices, and eleven odd prices cannot sum to the even budget.
    assert min((-value, cost) for value, cost, _ in rows) == (-6855, 13699)
    neg_value, cost, _ = answers(spark, [offers], [request], slack=25)[request]
    assert cost <= 13700 and -neg_value >= 6855 - 25


def test_shortlist_keeps_one_row_per_athlete_across_price_bands_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(frontiers, "_OFFERS_AT_ONCE", 7)
    samples = (
        np.random.default_rng(1)
        .integers([0, 0, -50], [5, 10**5, 50], (3, 200, 3))
        .tolist()
    )
    pools = [
        [(n, POSITIONS[slot], *amounts) for n, (slot, *amounts) in enumerate(sample)]
        for sample in samples
    ]
    shortlist = build_shortlist(
        make_offers_df(spark, *pools), ["pool_id"], plain.QUOTAS_4_3_3
    )
    assert {dtype for _, dtype in shortlist.dtypes} == {"int", "bigint"}
    steps = frontiers.filter_pareto_optimal(
        frontiers.build_formation_frontiers(shortlist, ["pool_id"], plain.QUOTAS_4_3_3),
        ["pool_id"],
    )
    assert values(steps, "pool_id", "cost", "value", "starter_ids") == [
        (pool, cost, -neg_value, ids)
        for pool, offers in enumerate(pools)
        for neg_value, cost, ids in plain.frontier(offers, plain.QUOTAS_4_3_3)
    ]


def test_approximate_solution_is_independent_of_other_requests(spark):
    base_requests = [
        (plain.QUOTAS_4_3_3, budget) for budget in range(3000, 3000 + 64 * 250, 250)
    ]
    requests_by_pool = [
        [*base_requests, ((1, 3, 2, 9, 9), 20000)],
        base_requests[:1],
        base_requests[:63],
        base_requests,
    ]
    requests = [
        (pool, *request)
        for pool, pool_requests in enumerate(requests_by_pool)
        for request in pool_requests
    ]
    result = answers(
        spark, [make_price_correlated_offers(300, 2400)] * 4, requests, slack=25
    )
    assert all(
        squad and squad == result[0, *request]
        for (_, *request), squad in result.items()
    )


@pytest.mark.parametrize("quotas", [(1, 2, 1, 2, 1), (1, 2, 0, 2, 0), (1, 1, 0, 0, 0)])
def test_dropout_squads_match_brute_force_in_small_pools_with_ties(
    spark, monkeypatch, quotas
):
    monkeypatch.setattr(frontiers, "_STEPS_PER_BAND", 2)
    rng = np.random.default_rng(7)
    budget = 400 * sum(quotas)
    expected = {}
    samples = rng.integers([0, 0, -3], [5, 10, 4], (60, 16, 3)).tolist()
    pools = [
        [
            (n, POSITIONS[slot], 100 * cost, value)
            for n, (slot, cost, value) in enumerate(s)
        ]
        for s in samples
    ]
    for pool, offers in enumerate(pools):
        all_squads = plain.enumerate_squads(offers, quotas)
        for absent in (
            best[2] if (best := plain.select_best_squad(all_squads, budget)) else []
        ):
            expected[pool, absent] = plain.select_best_squad(
                [squad for squad in all_squads if absent not in squad[2]], budget
            )
    shortlist = build_shortlist(
        make_offers_df(spark, *pools), ["pool_id"], [quota + 1 for quota in quotas]
    )
    rows = selection.find_dropout_squads(
        shortlist, ["pool_id"], quotas, budget / 100
    ).collect()
    assert (
        len(rows) == len(expected)
        and None in expected.values()
        and any(expected.values())
    )
    assert {
        (r.pool_id, r.absent): r.starter_ids and (-r.value, r.cost, r.starter_ids)
        for r in rows
    } == expected


def test_dropout_rebuilds_only_affected_position_frontier(spark, monkeypatch):
    inputs = []
    original = frontiers.position_frontiers
    monkeypatch.setattr(
        frontiers,
        "position_frontiers",
        lambda df, *args: inputs.append(df) or original(df, *args),
    )
    shortlist = build_shortlist(
        make_offers_df(spark, make_price_correlated_offers(50, 40)),
        ["pool_id"],
        [4] * 5,
    )
    selection.find_dropout_squads(shortlist, ["pool_id"], plain.QUOTAS_4_3_3, 137)
    assert [
        df.drop("athlete_id", "cost", "value").distinct().count() for df in inputs
    ] == [5, 11]


def test_as_of_lookup_returns_best_step_at_or_below_budget(spark):
    rows = [
        (1, 10, 5, [3]),
        (1, 20, 7, [4]),
        (1, 20, 7, [2]),
        (1, 30, 7, [1]),
        (2, 0, 99, [9]),
    ]
    steps = small_table(
        spark, rows, "pool_id INT, cost BIGINT, value BIGINT, starter_ids ARRAY<BIGINT>"
    )
    requests = small_table(
        spark,
        [(1, 9), (1, 10), (1, 19), (1, 20), (1, 99), (3, 99)],
        "pool_id INT, budget BIGINT",
    )
    result = values(
        frontiers.as_of(requests, steps, ["pool_id"]),
        "pool_id",
        "budget",
        "starter_ids",
    )
    assert [ids for _, _, ids in result] == [None, [3], [3], [2], [2], None]


def test_new_requests_reuse_stored_frontiers_without_rebuilding_or_ranking(
    spark, small_dir, output_dir, plans
):
    sources = Tables(spark, small_dir)
    squads.formation_frontiers(spark, small_dir, output_dir)
    request_exprs = (
        "'4-4-2' AS formation",
        "athlete_id % 200D AS budget",
        "'points' AS objective",
    )
    new_scenarios = sources["candidates"].selectExpr(
        "athlete_id AS scenario_id", "pool_id", *request_exprs
    )
    plans.clear()
    result = squads.store_squads(sources["candidates"], new_scenarios, 12, output_dir)
    assert not result.isEmpty()
    assert "MapInArrow" not in "".join(plans) and "price_rank" not in "".join(plans)
    assert_rows_equal(
        result,
        squads.store_squads(
            sources["candidates"], new_scenarios, 12, f"{output_dir}/afresh"
        ),
    )


def test_steps_far_from_every_budget_are_pruned_before_lookup(
    spark, tables, output_dir, monkeypatch
):
    keepers = [
        make_candidate(price, "Goleiro", float(price), float(price))
        for price in (*range(10, 200), 300, 307, 400)
    ]
    candidates = [
        *keepers,
        *(make_candidate(n, "Zagueiro", 0.0, 1.0) for n in (1, 2, 3)),
    ]
    keeper_by_budget = {
        -1: None,
        9.99: None,
        10: 10,
        10.24: 10,
        None: 137,
        299.99: 199,
        306.99: 300,
        307: 307,
        1e30: 400,
    }
    scenarios = [
        make_scenario(n, formation="3-0-0", budget=budget)
        for n, budget in enumerate(keeper_by_budget)
    ]
    invalid = [
        make_scenario(20, formation="none"),
        make_scenario(21, pool_id=2),
        make_scenario(22, pool_id=None),
    ]
    sources = Tables(
        spark, tables(candidates=candidates, scenarios=scenarios * 2 + invalid)
    )
    captured_steps, original = [], frontiers.as_of
    monkeypatch.setattr(
        frontiers,
        "as_of",
        lambda *args: captured_steps.append(args[1]) or original(*args),
    )
    table = FrontierTable.of(sources["candidates"], 12, output_dir)
    requests = selection.normalize_requests(sources["scenarios"])
    result = values(table.answer(requests), "scenario_id", "starter_ids")
    assert [ids and ids[-1] for _, ids in result] == [
        *keeper_by_budget.values(),
        None,
        None,
        None,
    ]
    assert captured_steps[0].count() < table.steps().count() / 10
    assert table.answer(requests.limit(0)).isEmpty()


def test_frontier_table_updates_incrementally_and_never_serves_stale_results(
    spark, tables, output_dir
):
    def ingest_and_solve(*scenarios, candidates=()):
        sources = Tables(
            spark, tables(scenarios=list(scenarios), candidates=list(candidates))
        )
        table = FrontierTable.of(sources["candidates"], 12, output_dir)
        result = values(
            table.answer(selection.normalize_requests(sources["scenarios"])),
            "scenario_id",
            "starter_ids",
        )
        return (
            [ids for _, ids in result],
            len(table.versions.committed()),
            table.steps().count(),
        )

    rows = [
        make_candidate(9, "Goleiro", 5.0, 1.0),
        *(make_candidate(n, "Zagueiro", 1.0, 1.0) for n in (1, 2, 3)),
    ]
    initial_scenarios = make_scenario(1, formation="3-0-0"), make_scenario(
        2, formation="3-9-0"
    )
    assert ingest_and_solve(
        *initial_scenarios, candidates=[*rows, make_candidate(4, "Meia", 1.0, 1.0)]
    ) == ([[1, 2, 3, 9], None], 1, 1)
    assert ingest_and_solve(make_scenario(3, formation="3-1-0")) == (
        [[1, 2, 3, 9], None, [1, 2, 3, 4, 9]],
        2,
        2,
    )
    assert ingest_and_solve(candidates=[make_candidate(8, "Goleiro", 5.0, 2.0)]) == (
        [[1, 2, 3, 8], None, [1, 2, 3, 4, 8]],
        3,
        4,
    )


def test_corrected_candidate_rebuilds_only_affected_pool_and_objective(
    spark, small_dir, output_dir
):
    sources = Tables(spark, small_dir)
    candidates = sources["candidates"]
    requests = selection.normalize_requests(sources["scenarios"])
    initial_result = FrontierTable.of(candidates, 12, output_dir).answer(requests)
    squad = (
        initial_result.filter("status = 'ok' AND objective = 'points'")
        .orderBy("scenario_id")
        .first()
    )
    corrected = candidates.withColumn(
        "points", expr(f"IF(athlete_id = {squad.starter_ids[0]}, -50, points)")
    )

    table = FrontierTable.of(
        corrected.union(corrected).withColumn("nickname", lit("renamed")),
        12,
        output_dir,
    )
    columns = "scenario_id", "status", "starter_ids", "cost", "value"
    expected = squads.solve_scenarios(corrected, sources["scenarios"], 12)
    assert (
        values(table.answer(requests), *columns)
        == values(expected, *columns)
        != values(initial_result, *columns)
    )
    added_df = spark.read.parquet(table.versions.committed()[0].path)
    assert set(values(added_df, "pool_id", "objective")) == {(squad.pool_id, "points")}


def test_budget_upgrades_match_brute_force_in_small_pools_with_ties(spark, tables):
    samples = (
        np.random.default_rng(2).integers([0, 1, -2], [4, 6, 4], (30, 14, 3)).tolist()
    )
    pools = [
        [(100 * p + n, POSITIONS[o[0]], *o[1:]) for n, o in enumerate(sample)]
        for p, sample in enumerate(samples)
    ]
    candidates = [
        make_candidate(*o[:2], *map(float, o[2:]), pool_id=p)
        for p, offers in enumerate(pools)
        for o in offers
    ]
    scenarios = [make_scenario(-1, formation="7-1-1")]
    expected = [(-1, "invalid_formation", *[None] * 5)]
    for scenario_id, (pool, budget) in enumerate(
        product(range(len(pools) + 1), (-1, 12, 15, 16))
    ):
        all_squads = plain.enumerate_squads([*pools, []][pool], (1, 3, 0, 1, 0))
        best = plain.select_best_squad(all_squads, budget)
        upgrades = sorted(
            (squad[1], squad) for squad in all_squads if not best or squad[0] < best[0]
        )
        unspent = best and budget - best[1]
        old_ids = set(best[2] if best else ())
        if upgrades:
            neg_value, cost, ids = upgrades[0][1]
            change = (
                cost - budget,
                best and best[0] - neg_value,
                sorted(set(ids) - old_ids),
                sorted(old_ids - set(ids)),
            )
            expected.append(
                (scenario_id, "upgrade" if best else "raise_budget", unspent, *change)
            )
        else:
            expected.append(
                (
                    scenario_id,
                    "best_possible" if best else "unfillable",
                    unspent,
                    *[None] * 4,
                )
            )
        scenarios += [
            make_scenario(
                scenario_id, pool_id=pool, formation="3-1-0", budget=float(budget)
            )
        ] * 2
    result = squads.budget_upgrades(
        spark, tables(candidates=candidates, scenarios=scenarios)
    )
    assert len({advice for _, advice, *_ in expected}) == 5
    assert values(result, *result.columns) == expected
