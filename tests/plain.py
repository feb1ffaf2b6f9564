"""Naive reference implementations of the squad searches and model fits, used to compute expected results."""

import math
import re
from itertools import chain, combinations, product

import numpy as np
import pandas as pd

from dugout.operators.points_model import FEATURES
from dugout.rules import POSITIONS

QUOTAS_4_3_3 = (1, 2, 2, 3, 3)


def parse_formation_quotas(formation):
    formation = "4-3-3" if formation is None else formation
    match = re.fullmatch(r" *0?([345]) *- *([0-9]{1,2}) *- *([0-9]{1,2}) *", formation)
    return match and (
        1,
        *{"3": (3, 0), "4": (2, 2), "5": (3, 2)}[match[1]],
        int(match[2]),
        int(match[3]),
    )


def build_offers(df: pd.DataFrame, objective: str, scale: int = 100) -> list[tuple]:
    """Return (athlete_id, position, cost, value) for rows with a non-negative price and a non-null objective."""
    df = df[(df.price_open >= 0) & df[objective].notna()]
    records = zip(df.athlete_id, df.position, df.price_open, df[objective])
    return [
        (int(athlete_id), position, round(p * 100), round(v * scale))
        for athlete_id, position, p, v in records
    ]


def enumerate_squads(offers, quotas) -> list[tuple]:
    """Return every possible squad as (-value, cost, ids), best first."""
    position_combos = [
        combinations([o for o in offers if o[1] == position], n)
        for position, n in zip(POSITIONS, quotas)
    ]
    squads = (list(chain(*selection)) for selection in product(*position_combos))
    return sorted(
        (-sum(o[3] for o in s), sum(o[2] for o in s), sorted(o[0] for o in s))
        for s in squads
    )


def _pareto_frontier(squads):
    non_dominated = []
    for squad in sorted(squads, key=lambda squad: (squad[1], squad)):
        if not non_dominated or squad[0] < non_dominated[-1][0]:
            non_dominated.append(squad)
    return non_dominated


def frontier(offers, quotas) -> list[tuple]:
    """Return the Pareto-optimal squads as (-value, cost, ids), cheapest first."""

    def combine_squads(left, right):
        return [
            (a[0] + b[0], a[1] + b[1], sorted(a[2] + b[2])) for a in left for b in right
        ]

    squads = [(0, 0, [])]
    for position, quota in zip(POSITIONS, quotas):
        by_size = [[(0, 0, [])]] + [[] for _ in range(quota)]
        for athlete_id, _, cost, value in (
            offer for offer in offers if offer[1] == position
        ):
            for size in range(quota, 0, -1):
                by_size[size] = _pareto_frontier(
                    by_size[size]
                    + combine_squads(by_size[size - 1], [(-value, cost, [athlete_id])])
                )
        squads = _pareto_frontier(combine_squads(squads, by_size[quota]))
    return squads


def select_best_squad(squads, budget=math.inf):
    return min((squad for squad in squads if squad[1] <= budget), default=None)


def select_bench(offers, starter_ids) -> list[int]:
    bench = []
    for position in {offer[1] for offer in offers if offer[0] in starter_ids}:
        candidates = sorted(
            (cost, athlete_id)
            for athlete_id, offer_position, cost, _ in offers
            if offer_position == position
        )
        min_starter_cost = min(
            cost for cost, athlete_id in candidates if athlete_id in starter_ids
        )
        bench += [
            athlete_id
            for cost, athlete_id in candidates
            if athlete_id not in starter_ids and cost < min_starter_cost
        ][:1]
    return sorted(bench)


def tenth(values):
    return np.rint(np.asarray(values, float) * 10) / 10


def fit(
    train_df: pd.DataFrame,
    features=FEATURES,
    penalty: float = 0.0,
    scale_by: pd.DataFrame | None = None,
):
    """Fit minimum-norm least squares on min-max scaled features and return a prediction function."""
    features = list(features)
    scaling_df = (
        (train_df if scale_by is None else scale_by)[features].fillna(0).astype(float)
    )
    feature_min = scaling_df.min()
    feature_range = (scaling_df.max() - scaling_df.min()).replace(0, 1)
    labelled_df = train_df[train_df.points.notna()]

    def scale_features(df):
        return ((df[features].fillna(0) - feature_min) / feature_range).to_numpy(float)

    x_mean = scale_features(labelled_df).mean(axis=0)
    y_mean = labelled_df.points.mean()
    design = np.vstack(
        [
            scale_features(labelled_df) - x_mean,
            math.sqrt(penalty * len(labelled_df)) * np.eye(len(features)),
        ]
    )
    weights = np.linalg.lstsq(
        design,
        np.append(labelled_df.points - y_mean, np.zeros(len(features))),
        rcond=1e-10,
    )[0]
    return lambda df: (scale_features(df) - x_mean) @ weights + y_mean


def fit_price_model(stats: pd.DataFrame, last_round: int):
    """Fit price change on points surplus over rounds 2 to ``last_round``; the predictor rounds to one decimal."""
    train_df = stats[(stats.played == 1) & stats.round_id.between(2, last_round)]
    train_df = train_df[["points_surplus", "price_change"]].dropna().round(2)
    coefficients = np.polyfit(train_df.points_surplus, train_df.price_change, 1)
    return lambda surplus: tenth(np.polyval(coefficients, surplus))


def compute_regression_metrics(predicted, actual) -> dict:
    actual = tenth(actual)
    mse = np.mean((np.asarray(predicted) - actual) ** 2)
    return {
        "eval_rows": len(actual),
        "mse": mse,
        "r2": 1 - mse / actual.var() if np.ptp(actual) else float(mse == 0),
    }
