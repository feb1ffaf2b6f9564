"""Test squad completion from a manager's picks against brute-force enumeration."""

import numpy as np

from dugout.operators import frontiers
from dugout.operators.completion import complete_requests
from dugout.plans.manual_squads import completed_squads
from dugout.rules import POSITIONS
from dugout.sources.tables import small_table
from tests import plain
from tests.support import timestamp_at, make_candidate, make_scenario, values
from tests.test_frontiers import make_offers_df


def test_completion_matches_brute_force_with_ties_and_small_bands(spark, monkeypatch):
    monkeypatch.setattr(frontiers, "_STEPS_PER_BAND", 2)
    rng = np.random.default_rng(3)
    requests = []
    picks = []
    expected = {}
    samples = rng.integers([0, 0, -3], [5, 10, 4], (20, 18, 3)).tolist()
    pools = [
        [
            (n - 9, POSITIONS[pos_idx], cost, value)
            for n, (pos_idx, cost, value) in enumerate(sample)
        ]
        for sample in samples
    ]
    for scenario_id in range(600):
        pool_id, quotas, budget = (
            scenario_id % 20,
            (1, *rng.integers(0, 4, 4).tolist()),
            int(rng.integers(60)),
        )
        picked_ids = rng.integers(-9, 9, rng.integers(4)).tolist()
        requests.append((scenario_id, pool_id, quotas, budget))
        picks += [(scenario_id, athlete_id) for athlete_id in (*picked_ids, 99)]
        squads = (
            squad
            for squad in plain.enumerate_squads(pools[pool_id], quotas)
            if set(picked_ids) <= set(squad[2])
        )
        expected[scenario_id] = plain.select_best_squad(squads, budget)
    requests_df = small_table(
        spark,
        requests * 2,
        "scenario_id INT, pool_id INT, quotas ARRAY<INT>, budget BIGINT",
    )
    picks_df = small_table(spark, picks, "scenario_id INT, athlete_id BIGINT")
    rows = complete_requests(
        make_offers_df(spark, *pools), requests_df, picks_df, ["pool_id"]
    ).collect()
    assert len(rows) == len(expected) and sum(map(bool, expected.values())) > 100
    assert {
        row.scenario_id: row.starter_ids and (-row.value, row.cost, row.starter_ids)
        for row in rows
    } == expected


def test_completed_squads_match_hand_computed_results_for_each_status(spark, tables):
    goalkeepers = [
        make_candidate(8, "Goleiro", 9.0, 5.0),
        make_candidate(9, "Goleiro", 1.0, 1.0),
    ]
    defenders = [
        make_candidate(athlete_id, "Zagueiro", 1.0, float(athlete_id))
        for athlete_id in (1, 2, 3, 4)
    ]
    midfielders = [
        make_candidate(athlete_id, "Meia", 0.0, 1.0) for athlete_id in range(100, 400)
    ]
    cases = [
        ("3-0-0", 12.0, [1, 1, 7], ("ok", [1], [3, 4, 8], 12.0, 13.0)),
        ("3-0-0", 11.99, [1], ("ok", [1], [3, 4, 9], 4.0, 9.0)),
        ("3-0-0", 12.0, [7], ("ok", [], [2, 3, 4, 8], 12.0, 14.0)),
        ("3-0-0", 4.0, [1, 2, 3, 9], ("ok", [1, 2, 3, 9], [], 4.0, 7.0)),
        ("3-0-0", 3.99, [1, 2, 3, 9], ("infeasible", [1, 2, 3, 9], None, None, None)),
        ("3-0-1", 99.0, [1], ("infeasible", [1], None, None, None)),
        ("3-0-0", 99.0, [8, 9], ("too_many_picks", None, None, None, None)),
        ("3-99-0", 99.0, range(100, 400), ("too_many_picks", None, None, None, None)),
        ("6-3-1", 99.0, [1], ("invalid_formation", None, None, None, None)),
    ]
    data_dir = tables(
        candidates=[
            *goalkeepers,
            *defenders,
            *midfielders,
            make_candidate(7, "Zagueiro", 1.0, 50.0, status="Lesionado"),
        ],
        scenarios=[
            make_scenario(99),
            *(
                make_scenario(n, formation=case[0], budget=case[1])
                for n, case in enumerate(cases)
            ),
        ],
        manual_picks=[
            {"scenario_id": n, "athlete_id": athlete_id, "picked_at": timestamp_at(0)}
            for n, case in enumerate(cases)
            for athlete_id in case[2]
        ],
    )
    columns = "scenario_id status kept_ids added_ids total_cost total_value".split()
    assert values(completed_squads(spark, data_dir), *columns) == [
        (n, *case[3]) for n, case in enumerate(cases)
    ]


def test_empty_tables(spark, empty_dir):
    assert not completed_squads(spark, empty_dir).collect()
