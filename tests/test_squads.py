"""Tests for squad selection against a reference solver, using sample pools and small edge-case pools."""

from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from dugout.plans import manual_squads, squads
from dugout.rules import OBJECTIVES, POSITIONS, STANDARD_FORMATIONS
from dugout.streaming.requests import stream_scenario_answers
from tests import plain
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_candidate,
    run_duckdb_query,
    run_duckdb_query_as_pandas,
    make_scenario,
    settings,
    read_job_output,
    values,
    write_tables,
)


class ReferenceSquadSolver:
    """Compute expected squads without Spark from the candidates and scenarios in a data directory."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.sheet = run_duckdb_query_as_pandas(
            data_dir,
            "SELECT DISTINCT * FROM candidates WHERE round_id = 12 AND status = 'Provável'",
        )
        self.pools = sorted(set(self.sheet.pool_id))
        self.scenarios = run_duckdb_query(
            data_dir, "SELECT DISTINCT * FROM scenarios"
        ).to_pylist()
        self.offers = cache(self._offers)
        self.frontier = cache(
            lambda pool, objective, quotas: plain.frontier(
                self.offers(pool, objective), quotas
            )
        )

    def _offers(self, pool, objective):
        objective = "appreciation" if objective is None else objective
        return (
            plain.build_offers(self.sheet[self.sheet.pool_id == pool], objective)
            if objective in OBJECTIVES
            else []
        )

    def best(self, request, formation):
        quotas = plain.parse_formation_quotas(formation)
        budget = 137 if request["budget"] is None else request["budget"]
        frontier = (
            self.frontier(request["pool_id"], request["objective"], quotas)
            if quotas
            else []
        )
        return plain.select_best_squad(frontier, round(budget * 100))

    def solved(self):
        return [
            (request, best)
            for request in self.scenarios
            if (best := self.best(request, request["formation"]))
        ]

    def answers(self):
        rows = []
        for request in self.scenarios:
            best = self.best(request, request["formation"])
            status = (
                "ok"
                if best
                else (
                    "infeasible"
                    if plain.parse_formation_quotas(request["formation"])
                    else "invalid_formation"
                )
            )
            rows.append(
                {
                    "scenario_id": request["scenario_id"],
                    "status": status,
                    **summarize_squad(best),
                }
            )
        return rows


def summarize_squad(squad):
    return (
        {
            "starter_ids": squad[2],
            "total_cost": squad[1] / 100,
            "total_value": -squad[0] / 100,
        }
        if squad
        else {}
    )


@pytest.fixture(scope="module")
def tied_market(tmp_path_factory):
    """Build pools small enough to enumerate, with many ties and edge-case candidate and scenario rows."""
    rng = np.random.default_rng(11)
    ids = iter((rng.permutation(2000) * 10**10 - 10**12).tolist())
    candidates = [
        make_candidate(
            next(ids),
            position,
            rng.integers(5) * 5.5,
            rng.integers(-2, 3) / 2,
            pool_id=pool,
        )
        for pool in range(12)
        for position, base_count in zip(POSITIONS, (3, 4, 3, 10 if pool == 0 else 5, 4))
        for _ in range(
            base_count
            if pool == 0
            else rng.integers(base_count - 2, base_count + 1) + 1
        )
    ]
    candidates += [
        *candidates[:40],
        make_candidate(1, "Meia", -1.0, 50.0),
        make_candidate(2, "Meia", None, 50.0),
        make_candidate(3, "Meia", 1.0, None),
        make_candidate(4, "meia", 1.0, 50.0),
        make_candidate(5, None, 1.0, 50.0),
        make_candidate(6, "Meia", 1.0, 50.0, status="provável"),
        make_candidate(7, "Meia", 1.0, 50.0, round_id=11),
    ]
    formations = [
        None,
        "3-4-3",
        "5-4-1",
        " 04 - 0 - 00",
        "3-9-0",
        "4-99-1",
        "6-3-1",
        "4-3-3\n",
        "",
        "٤-3-3",
    ]
    budgets = [None, 0.0, -1e300, 1e300, 55.0, 54.99, 82.5, 110.0]
    scenarios = [
        make_scenario(
            scenario_id,
            pool_id=scenario_id % 13,
            requested_at=timestamp_at(scenario_id),
            formation=rng.choice(formations),
            budget=rng.choice(budgets),
            objective=rng.choice([None, "points", "points", "appreciation", "Points"]),
        )
        for scenario_id in range(600)
    ]
    picks = [
        {"scenario_id": scenario_id, "athlete_id": 6, "picked_at": timestamp_at(0)}
        for scenario_id in (1, 1, 12, 999)
    ]
    data_dir = tmp_path_factory.mktemp("tied")
    return ReferenceSquadSolver(
        write_tables(
            data_dir,
            candidates=candidates,
            scenarios=scenarios + scenarios[:9],
            manual_picks=picks,
        )
    )


@pytest.fixture(scope="module", params=["sample", "tied"])
def market(request, rough_dir, tied_market):
    return ReferenceSquadSolver(rough_dir) if request.param == "sample" else tied_market


def test_best_starters(spark, market):
    expected = market.answers()
    assert {row["status"] for row in expected} == {
        "ok",
        "infeasible",
        "invalid_formation",
    }
    assert_rows_equal(squads.best_starters(spark, market.data_dir), expected)


def test_small_band_and_batch_sizes_do_not_change_results(
    spark, tied_market, monkeypatch
):
    monkeypatch.setattr("dugout.operators.frontiers._STEPS_PER_BAND", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            squads.best_starters(spark, tied_market.data_dir), tied_market.answers()
        )


def test_large_amounts_are_exact_or_rejected(spark, tables):
    candidates = [
        make_candidate(9, "Goleiro", 5e11, 1.0),
        *(make_candidate(athlete, "Zagueiro", 0.01, 1.0) for athlete in (1, 2, 3)),
    ]
    scenarios = [
        make_scenario(n, formation="3-0-0", budget=budget)
        for n, budget in enumerate([2e11, 5e11 + 0.02, 5e11 + 0.03])
    ]
    result = squads.best_starters(
        spark, tables(candidates=candidates, scenarios=scenarios)
    )
    assert values(result, "scenario_id", "total_cost") == [
        (0, None),
        (1, None),
        (2, 500_000_000_000.03),
    ]
    with pytest.raises(SparkRuntimeException, match="too large"):
        squads.candidate_shortlist(
            spark, tables(candidates=[make_candidate(8, "Goleiro", 1e15, 1.0)])
        ).collect()


def test_streamed_answers_match_best_starters(spark, market):
    timestamps = [
        {"requested_at": request["requested_at"]} for request in market.scenarios
    ]
    assert_rows_equal(
        stream_scenario_answers(spark, market.data_dir),
        [a | b for a, b in zip(market.answers(), timestamps)],
    )


def test_near_best_starters_are_feasible_and_within_tolerance(spark, market):
    rows_by_scenario = {
        row.scenario_id: row
        for row in squads.near_best_starters(spark, market.data_dir).collect()
    }
    assert {key: row.status for key, row in rows_by_scenario.items()} == {
        a["scenario_id"]: a["status"] for a in market.answers()
    }
    for request, (neg_value, _, _) in market.solved():
        row = rows_by_scenario[request["scenario_id"]]
        starters = [
            o
            for o in market.offers(request["pool_id"], request["objective"])
            if o[0] in row.starter_ids
        ]
        assert row.starter_ids == sorted(offer[0] for offer in starters)
        assert tuple(
            sum(o[1] == position for o in starters) for position in POSITIONS
        ) == plain.parse_formation_quotas(request["formation"])
        assert row.total_cost == sum(offer[2] for offer in starters) / 100
        assert row.total_cost <= (
            137 if request["budget"] is None else request["budget"]
        )
        assert row.total_value == sum(offer[3] for offer in starters) / 100
        assert -neg_value - sum(offer[3] for offer in starters) <= max(
            25, 0.02 * abs(neg_value)
        )


def test_pick_squads_writes_starters_bench_and_unanswered(spark, market, output_dir):
    detail_columns = [
        "position",
        "nickname",
        "club",
        "price_open",
        "points",
        "appreciation",
    ]
    members = [
        {
            "scenario_id": request["scenario_id"],
            "athlete_id": athlete,
            "role": role,
            "total_cost": cost / 100,
        }
        for request, (_, cost, ids) in market.solved()
        for role, athletes in [
            ("starter", ids),
            (
                "bench",
                plain.select_bench(
                    market.offers(request["pool_id"], request["objective"]), ids
                ),
            ),
        ]
        for athlete in athletes
    ]
    expected = pd.DataFrame(members).merge(
        market.sheet[["athlete_id", *detail_columns]]
    )
    assert_rows_equal(squads.pick_squads(spark, market.data_dir, output_dir), expected)

    squads.pick_squads(spark, market.data_dir, output_dir)
    assert_rows_equal(read_job_output(spark, output_dir, "squads"), expected)
    unanswered = sorted(
        (row["scenario_id"], row["status"])
        for row in market.answers()
        if row["status"] != "ok"
    )
    assert (
        values(
            read_job_output(spark, output_dir, "unanswered"), "scenario_id", "status"
        )
        == unanswered
    )


def test_best_formation(spark, market):
    expected = []
    for request in market.scenarios:
        options = [
            (*best[:2], name)
            for name in STANDARD_FORMATIONS
            if (best := market.best(request, name))
        ]
        row = {"scenario_id": request["scenario_id"], "feasible": len(options)}
        if options:
            (neg_value, cost, name), baseline = min(options), market.best(
                request, request["formation"]
            )
            row |= {
                "formation": name,
                "total_value": -neg_value / 100,
                "total_cost": cost / 100,
            }
            row |= {"gain": (baseline[0] - neg_value) / 100} if baseline else {}
        expected.append(row)
    assert_rows_equal(squads.best_formation(spark, market.data_dir), expected)


def test_budget_frontier(spark, market):
    expected = [
        {
            "pool_id": pool,
            "step": step,
            "total_cost": cost / 100,
            "total_points": -neg_value / 100,
        }
        for pool in market.pools
        for step, (neg_value, cost, _) in enumerate(
            market.frontier(pool, "points", plain.QUOTAS_4_3_3), 1
        )
    ]
    assert_rows_equal(squads.budget_frontier(spark, market.data_dir), expected)


def test_formation_frontiers(spark, market):
    expected = []
    for pool, objective, formation in product(
        market.pools, OBJECTIVES, STANDARD_FORMATIONS
    ):
        if frontier := market.frontier(
            pool, objective, plain.parse_formation_quotas(formation)
        ):
            row = {
                "pool_id": pool,
                "objective": objective,
                "formation": formation,
                "steps": len(frontier),
            }
            for bound, (neg_value, cost, _) in (
                ("min", frontier[0]),
                ("max", frontier[-1]),
            ):
                row |= {f"{bound}_cost": cost / 100, f"{bound}_value": -neg_value / 100}
            expected.append(row)
    assert_rows_equal(squads.formation_frontiers(spark, market.data_dir), expected)


@pytest.mark.parametrize("budget", [137, 77])
def test_top_squads_match_brute_force(spark, tied_market, budget):
    expected = []
    for pool in tied_market.pools:
        all_squads = plain.enumerate_squads(
            tied_market.offers(pool, None), plain.QUOTAS_4_3_3
        )
        affordable = [squad for squad in all_squads if squad[1] <= budget * 100]
        expected += [
            {"pool_id": pool, "place": n, **summarize_squad(squad)}
            for n, squad in enumerate(affordable[:5], 1)
        ]
    assert_rows_equal(
        squads.top_squads(spark, tied_market.data_dir, budget=budget), expected
    )


def test_starter_dropout_cost(spark, market):
    expected = []
    for pool in market.pools:
        best = plain.select_best_squad(
            market.frontier(pool, None, plain.QUOTAS_4_3_3), 13700
        )
        for athlete in best[2] if best else []:
            remaining_offers = [
                offer for offer in market.offers(pool, None) if offer[0] != athlete
            ]
            row = {"pool_id": pool, "athlete_id": athlete, "best_value": -best[0] / 100}
            if fallback := plain.select_best_squad(
                plain.frontier(remaining_offers, plain.QUOTAS_4_3_3), 13700
            ):
                row |= {
                    "value_without": -fallback[0] / 100,
                    "loss": (fallback[0] - best[0]) / 100,
                }
                row |= {"incoming_ids": sorted(set(fallback[2]) - set(best[2]))}
            expected.append(row)
    assert_rows_equal(squads.starter_dropout_cost(spark, market.data_dir), expected)


def test_pick_rates(spark, market):
    picks = run_duckdb_query_as_pandas(
        market.data_dir,
        "SELECT DISTINCT pool_id, scenario_id, athlete_id FROM manual_picks JOIN scenarios USING (scenario_id)",
    )
    manual_counts = Counter(zip(picks.pool_id, picks.athlete_id))
    manual_totals = picks.groupby("pool_id").scenario_id.nunique()
    optimal_counts = Counter(
        (request["pool_id"], athlete)
        for request, best in market.solved()
        for athlete in best[2]
    )
    solved_totals = Counter(request["pool_id"] for request, _ in market.solved())
    expected = [
        {
            "pool_id": pool,
            "athlete_id": athlete,
            "optimal_count": optimal_counts[pool, athlete],
            "optimal_rate": (
                optimal_counts[pool, athlete] / solved_totals[pool]
                if solved_totals[pool]
                else None
            ),
            "manual_count": manual_counts[pool, athlete],
            "manual_rate": (
                manual_counts[pool, athlete] / manual_totals[pool]
                if pool in manual_totals
                else None
            ),
        }
        for pool, athlete in optimal_counts | manual_counts
    ]
    assert_rows_equal(manual_squads.pick_rates(spark, market.data_dir), expected)


def test_report_lines_use_each_athletes_own_values(spark, tables):
    candidates = [
        make_candidate(
            9,
            "Goleiro",
            1234.5,
            6.0,
            nickname='Zé "Luva"\nJr',
            club="Alfa",
            appreciation=-0.004,
        ),
        make_candidate(
            8, "Goleiro", 3.0, -1.0, nickname="Reserva", club=None, appreciation=None
        ),
        *(
            make_candidate(athlete, "Zagueiro", 0.0, 0.125, nickname="", club="Beta")
            for athlete in (3, 1, 2)
        ),
        make_candidate(4, "Atacante", 10.0, 2.0, club="Beta", appreciation=-1.5),
    ]
    scenarios = [
        make_scenario(1, formation="3-0-1", budget=2000.0, objective="points"),
        make_scenario(2, formation="3-0-2"),
    ]
    report = squads.squad_report(
        spark, tables(candidates=candidates, scenarios=scenarios)
    )
    assert values(
        report, "scenario_id", "line_no", "role", "position", "athlete_id", "line"
    ) == [
        (1, 1, "starter", "Atacante", 4, "-  (Beta) – C$10.00 - 2.00 pontos (C$-1.50)"),
        (
            1,
            2,
            "starter",
            "Goleiro",
            9,
            '- Zé "Luva"\nJr (Alfa) – C$1234.50 - 6.00 pontos (C$0.00)',
        ),
        *(
            (
                1,
                2 + n,
                "starter",
                "Zagueiro",
                n,
                "-  (Beta) – C$0.00 - 0.13 pontos (C$0.13)",
            )
            for n in (1, 2, 3)
        ),
        (1, 6, "bench", "Goleiro", 8, "- Reserva () – C$3.00 - -1.00 pontos (C$)"),
        (1, 7, "total", None, None, "# TOTAL: C$1244.50"),
    ]
