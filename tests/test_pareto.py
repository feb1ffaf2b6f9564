"""Tests for the task-local Pareto frontier operations, checked against brute-force squad enumeration."""

from functools import partial, reduce
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dugout.functions.numbers import MAX_AMOUNT, UNLIMITED_BUDGET
from dugout.operators import pareto
from dugout.rules import POSITIONS
from tests import plain


@st.composite
def problems(draw):
    """Generate (offers, quotas, budgets) for a small pool with many ties, zero costs and negative values."""
    max_amount = draw(st.sampled_from([2, 8, 1000, 10**13, MAX_AMOUNT]))
    offer = st.tuples(
        st.sampled_from(POSITIONS[:3]),
        st.integers(0, max_amount),
        st.integers(-max_amount, max_amount),
    )
    offers = [
        (athlete, *rest)
        for athlete, rest in enumerate(draw(st.lists(offer, min_size=1, max_size=15)))
    ]
    quotas = (1, draw(st.integers(0, 3)), draw(st.integers(0, 2)), 0, 0)
    return (
        offers,
        quotas,
        sorted(draw(st.sets(st.integers(-1, 5 * max_amount), min_size=1, max_size=6))),
    )


PROBLEM_BATCHES = st.lists(problems(), min_size=1, max_size=4)


def compute_merged_frontier(
    offers, quotas, low=-1, high=UNLIMITED_BUDGET, places=1
) -> list[tuple]:
    """Merge the per-position frontiers into (-value, cost, ids) tuples. Offers must be sorted by ID."""
    lines = []
    for position, quota in zip(POSITIONS, quotas):
        ids, cost, value = (
            np.array([(o[0], *o[2:]) for o in offers if o[1] == position], np.int64)
            .reshape(-1, 3)
            .T
        )
        _, members = pareto.compute_line_frontiers(
            0 * ids, cost, value, np.array([quota]), places
        )
        members = members[(members >= 0).sum(axis=1) == quota, :quota]
        totals = cost[members].sum(axis=1), value[members].sum(axis=1)
        lines.append(pareto.Frontier(*totals, ids[members], np.ones((len(members), 1))))
    if not all(len(line.cost) for line in lines):
        return []
    frontier = reduce(
        partial(pareto.merged, low=-1, high=high, places=places), lines[1:]
    )
    frontier = pareto.merged(lines[0], frontier, low, high, places)
    assert (frontier.extras == len(POSITIONS)).all()
    return list(
        zip((-frontier.value).tolist(), frontier.cost.tolist(), frontier.ids.tolist())
    )


def answers(batch) -> list[dict]:
    results = []
    for offers, quotas, budgets in batch:
        frontier = compute_merged_frontier(offers, quotas, min(budgets), max(budgets))
        results.append(
            {
                budget: best[2]
                for budget in budgets
                if (best := plain.select_best_squad(frontier, budget))
            }
        )
    return results


@settings(max_examples=400, deadline=None, database=None)
@given(PROBLEM_BATCHES)
def test_best_squads_match_brute_force_including_ties(batch):
    for (offers, quotas, budgets), actual in zip(batch, answers(batch)):
        squads = plain.enumerate_squads(offers, quotas)
        assert actual == {
            budget: best[2]
            for budget in budgets
            if (best := plain.select_best_squad(squads, budget))
        }


@settings(max_examples=200, deadline=None, database=None)
@given(PROBLEM_BATCHES, st.integers(1, 5))
def test_top_k_affordable_squads_match_brute_force(batch, places):
    for offers, quotas, budgets in batch:
        affordable = [
            squad[2]
            for squad in plain.enumerate_squads(offers, quotas)
            if squad[1] <= budgets[-1]
        ]
        actual = sorted(
            compute_merged_frontier(offers, quotas, budgets[-1], budgets[-1], places)
        )
        assert [squad[2] for squad in actual[:places]] == affordable[:places]


@settings(max_examples=200, deadline=None, database=None)
@given(PROBLEM_BATCHES)
def test_merged_frontier_matches_reference(batch):
    for offers, quotas, _ in batch:
        assert compute_merged_frontier(offers, quotas) == plain.frontier(offers, quotas)


@settings(max_examples=200, deadline=None, database=None)
@given(PROBLEM_BATCHES, st.sampled_from([1, 40]))
def test_batched_line_frontiers_match_reference_for_mixed_lengths_and_depths(
    batch, repeats
):
    lines = [
        [o for o in offers if o[1] == position]
        for offers, _, _ in batch
        for position in POSITIONS
    ]
    depths = [quota for _, quotas, _ in batch for quota in quotas]
    expected = [
        [
            ids
            for size in range(depth + 1)
            for *_, ids in plain.frontier(offers, np.eye(5, dtype=int)[n % 5] * size)
        ]
        for n, (offers, depth) in enumerate(zip(lines, depths))
    ]
    line_ids, ids, cost, value = np.array(
        [(n, o[0], *o[2:]) for n, offers in enumerate(lines * repeats) for o in offers]
    ).T
    actual = [[] for _ in lines * repeats]
    for line_id, members in zip(
        *pareto.compute_line_frontiers(
            line_ids, cost, value, np.array(depths * repeats), 1
        )
    ):
        actual[line_id].append(ids[members[members >= 0]].tolist())
    assert actual == expected * repeats


@pytest.mark.parametrize("in_small_turns", [False, True])
def test_full_size_pools_with_correlated_value_and_price_match_reference(
    monkeypatch, in_small_turns
):
    if in_small_turns:
        monkeypatch.setattr(pareto, "_UNIONS_AT_ONCE", 50)
    rng, batch = np.random.default_rng(4), []
    for noise, step in product((0, 1, 30, 500), (1, 10, 100)):
        prices = rng.integers(10, 250, 40) * 10
        values = (
            np.rint((prices / 2 + rng.normal(0, noise, 40)) / step).astype(int) * step
        )
        offers = [
            (n, POSITIONS[n % 5], *amounts)
            for n, amounts in enumerate(zip(prices.tolist(), values.tolist()))
        ]
        batch += [
            (offers, plain.QUOTAS_4_3_3, range(2000, 24000, budget_step))
            for budget_step in (377, 89)
        ]
    for (offers, quotas, budgets), actual in zip(batch, answers(batch)):
        frontier = plain.frontier(offers, quotas)
        assert actual == {
            budget: best[2]
            for budget in budgets
            if (best := plain.select_best_squad(frontier, budget))
        }


@settings(max_examples=200, deadline=None, database=None)
@given(problems())
def test_reference_frontier_matches_brute_force(problem):
    offers, quotas, budgets = problem
    frontier = plain.frontier(offers, quotas)
    squads = plain.enumerate_squads(offers, quotas)
    assert [plain.select_best_squad(frontier, budget) for budget in budgets] == [
        plain.select_best_squad(squads, budget) for budget in budgets
    ]


def test_value_equal_to_price_spends_the_budget_exactly():
    prices = np.random.default_rng(3).integers(100, 2500, 100).tolist()
    offers = [
        (athlete, POSITIONS[athlete % 5], price, price)
        for athlete, price in enumerate(prices)
    ]
    (squad,) = answers([(offers, plain.QUOTAS_4_3_3, [13700])])[0].values()
    assert sum(prices[athlete] for athlete in squad) == 13700


def test_no_precision_loss_at_max_amount_and_line_size():
    offers = [(n, "Meia", MAX_AMOUNT - n, MAX_AMOUNT - 2 * n) for n in range(41)]
    budget = sum(cost for athlete, _, cost, _ in offers if athlete != 2)
    assert answers([(offers, (0, 0, 0, 40, 0), [budget])]) == [
        {budget: [0, 1, *range(3, 41)]}
    ]
