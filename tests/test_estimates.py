"""Check estimates, clustering and ratings against exact reference computations."""

import numpy as np
import pandas as pd
import pytest

from dugout.operators import styles
from dugout.operators.neighbours import find_nearest_affordable
from dugout.operators.ratings import fit_club_ratings
from dugout.plans import insights, scouting
from dugout.plans.features_sql import (
    ATHLETE_PANEL,
    FEATURES_CTE,
    STATS_CTE,
    render_per_scout,
)
from dugout.rules import POSITIONS
from tests.support import assert_rows_equal, run_duckdb_query_as_pandas, report, values

PROFILES_SQL = f"""
WITH {FEATURES_CTE},
profiles AS (
    SELECT athlete_id, count(*) AS appearances, [{render_per_scout("avg({0})")}] AS profile
    FROM scored WHERE played = 1 AND round_id < 12 GROUP BY athlete_id HAVING appearances >= 3)
SELECT athlete_id, position, appearances, profile, league_id, status, price_open AS price
FROM profiles JOIN athletes USING (athlete_id) LEFT JOIN (FROM stats WHERE round_id = 12) USING (athlete_id)"""

NEIGHBOR_SEARCH_SCHEMA = (
    "athlete_id BIGINT, cell STRING, price DOUBLE, profile ARRAY<DOUBLE>"
)


@pytest.fixture(scope="module")
def stats(rough_dir):
    return run_duckdb_query_as_pandas(
        rough_dir, f"WITH {STATS_CTE} FROM stats LEFT JOIN athletes USING (athlete_id)"
    )


@pytest.fixture(scope="module")
def profiles(rough_dir):
    return run_duckdb_query_as_pandas(rough_dir, PROFILES_SQL)


def test_approx_quantiles_are_within_rank_tolerance(spark, rough_dir, stats):
    scores = stats[stats.played == 1].dropna(subset=["points", "position"])
    groups = dict(list(scores.groupby(["league_id", "position"]).points))
    groups |= {
        (None, position): points
        for position, points in scores.groupby("position").points
    }
    result = insights.approx_points_quantiles(spark, rough_dir).collect()
    assert {(row.league_id, row.position): row.appearances for row in result} == {
        k: len(g) for k, g in groups.items()
    }
    for row in result:
        points = groups[row.league_id, row.position]
        for quantile, value in (
            (0.1, row.p10),
            (0.5, row.p50),
            (0.9, row.p90),
            (0.99, row.p99),
        ):
            min_rank = (points < value).sum() + 1
            max_rank = (points <= value).sum()
            tolerance = 0.005 * len(points) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(points) <= max_rank + tolerance
            )


def test_approx_active_athlete_counts_are_within_five_percent(spark, rough_dir, stats):
    appearances = stats[stats.played == 1]
    result = insights.approx_active_athletes(spark, rough_dir).collect()
    assert {row[:2]: row.appearances for row in result} == dict(
        appearances.groupby(["league_id", "round_id"]).size()
    )
    for row in result:
        season_to_date = appearances[
            (appearances.league_id == row.league_id)
            & (appearances.round_id <= row.round_id)
        ]
        recent = season_to_date[season_to_date.round_id >= row.round_id - 2]
        assert row.season_athletes == pytest.approx(
            season_to_date.athlete_id.nunique(), rel=0.05, abs=2
        )
        assert row.recent_athletes == pytest.approx(
            recent.athlete_id.nunique(), rel=0.05, abs=2
        )


def test_play_probability_outperforms_status_only_baseline(spark, rough_dir, stats):
    train = stats[stats.played.isin([0, 1]) & stats.round_id.between(2, 9)]
    result = scouting.play_probability(spark, rough_dir).toPandas()
    assert len(result) == stats.round_id.between(10, 12).sum()
    assert result.probability.between(0, 1).all()
    labelled = result[result.played.isin([0, 1]) & (result.round_id < 12)]
    holdout = labelled.merge(stats[["athlete_id", "round_id", "status"]])
    baseline = holdout.status.map(train.groupby("status").played.mean()).fillna(
        train.played.mean()
    )
    assert ((holdout.probability - holdout.played) ** 2).mean() < (
        (baseline - holdout.played) ** 2
    ).mean()


def test_play_probability_has_no_target_leakage(spark, tables):
    history = [
        report(athlete, r, status="Dúvida", played=r % 2)
        for athlete in (1, 2)
        for r in range(1, 10)
    ]
    outcomes = [
        report(1, 10, status="unseen", played=0),
        report(2, 10, status="unseen", played=1),
    ]
    assert (
        values(
            scouting.play_probability(spark, tables(round_stats=history + outcomes)),
            "probability",
        )
        == [0.5] * 2
    )


def assert_nearest_neighbors(result, queries, candidates):
    result = dict(list(result.toPandas().sort_values("place").groupby("athlete_id")))
    candidates_by_cell = dict(list(candidates.groupby("cell")))
    for query in queries.itertuples():
        eligible = candidates_by_cell.get(query.cell, candidates[:0])
        eligible = eligible[eligible.price <= query.price]
        if eligible.empty:
            continue
        distances = pd.Series(
            np.linalg.norm(np.stack(eligible.profile) - query.profile, axis=1),
            eligible.athlete_id,
        )
        neighbors = result.pop(query.athlete_id)
        expected_distances = distances.nsmallest(3).to_numpy()
        assert list(neighbors.place) == [1, 2, 3][: len(expected_distances)]
        assert neighbors.similar_id.is_unique
        assert list(neighbors.distance) == pytest.approx(
            list(distances[neighbors.similar_id]), abs=1e-9
        )
        assert neighbors.distance.is_monotonic_increasing
        assert list(neighbors.distance) == pytest.approx(
            list(expected_distances), abs=1e-9
        )
    assert not result


def test_similar_cheaper_athletes_returns_nearest_neighbors(spark, rough_dir, profiles):
    priced = profiles[profiles.position != "Técnico"].dropna(
        subset=["position", "price"]
    )
    priced = priced.assign(cell=priced.league_id.astype(str) + priced.position)
    is_likely = priced.status == "Provável"
    assert_nearest_neighbors(
        scouting.similar_cheaper_athletes(spark, rough_dir),
        priced[~is_likely],
        priced[is_likely],
    )


def test_neighbor_search_is_exact_after_splitting_skewed_cell(spark, profiles):
    athletes = profiles.dropna(subset=["price"]).reset_index(drop=True)
    athletes["cell"] = np.where(athletes.index < 30, "quiet", "crowded")
    # A third of the athletes have identical profiles, so no split can separate them.
    athletes["profile"] = [
        athletes.profile[n if n % 3 else 0].tolist() for n in athletes.index
    ]
    is_likely = athletes.status == "Provável"
    queries, candidates = (
        athletes[mask][["athlete_id", "cell", "price", "profile"]]
        for mask in (~is_likely, is_likely)
    )
    result = find_nearest_affordable(
        *(
            spark.createDataFrame(pdf, NEIGHBOR_SEARCH_SCHEMA)
            for pdf in (queries, candidates)
        ),
        20,
        3,
        leaf_size=60,
    )
    assert_nearest_neighbors(result, queries, candidates)


def assert_clusters_converged(clustered, group_col):
    for _, athletes in clustered.groupby(group_col):
        vectors, labels = np.stack(athletes.profile), athletes["style"].to_numpy()
        assert sorted(set(labels)) == list(
            range(min(4, len(np.unique(vectors, axis=0))))
        )
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in sorted(set(labels))]
        )
        distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
        assert list(athletes.distance) == pytest.approx(
            list(distances[np.arange(len(labels)), labels]), abs=1e-9
        )
        assert (distances.min(axis=1) < athletes.distance - 1e-9).mean() <= 0.02
        assert (
            athletes.groupby(athletes.profile.map(tuple))["style"].nunique().max() == 1
        )


def test_style_clusters_converge(spark, rough_dir, profiles):
    result = scouting.athlete_style_clusters(spark, rough_dir).toPandas()
    clustered = result.merge(profiles)
    assert len(result) == len(clustered) == profiles.position.isin(POSITIONS).sum()
    assert_clusters_converged(clustered, "position")


def test_style_clusters_converge_with_few_distinct_profiles(spark):
    random_rows = [
        (0, point) for point in np.random.default_rng(2).normal(size=(300, 2)).tolist()
    ]
    rows = [*random_rows, *[(1, [1.0, 1.0])] * 5, (1, [2.0, 0.0]), (2, [0.0, 0.0])]
    profiles_df = spark.createDataFrame(rows, "slot INT, profile ARRAY<DOUBLE>")
    assert_clusters_converged(
        styles.with_style_clusters(profiles_df, 2, 4, 0.02).toPandas(), "slot"
    )


def test_single_outlier_in_large_dataset_gets_its_own_cluster(spark):
    profile_expr = "array(IF(id = 31416, 1e9D, id % 3 * 1000 + id / 1e5D)) AS profile"
    clustered_df = styles.with_style_clusters(
        spark.range(100_000).selectExpr("0 AS slot", profile_expr), 1, 4, 0.02
    )
    assert values(clustered_df.groupBy("style").count(), "count") == [
        1,
        33_333,
        33_333,
        33_333,
    ]


def test_empty_clusters_are_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        styles, "_seed", lambda *_: {0: [[0.0], [1.0], [500.0], [600.0]]}
    )
    profiles_df = spark.createDataFrame(
        [(0, [float(n)]) for n in range(9)], "slot INT, profile ARRAY<DOUBLE>"
    )
    assert_clusters_converged(
        styles.with_style_clusters(profiles_df, 1, 4, 0.02).toPandas(), "slot"
    )


def solve_club_ratings_dense(observations):
    clubs = sorted({*observations.club_id, *observations.opponent_id})
    indicators = [
        observations[column].to_numpy()[:, None] == clubs
        for column in ("club_id", "opponent_id")
    ]
    design = np.hstack(indicators).astype(float)
    mean = observations.points.mean()
    effects = np.linalg.solve(
        design.T @ design + 3 * np.eye(2 * len(clubs)),
        design.T @ (observations.points - mean),
    )
    scores, concedes = mean + effects.reshape(2, -1)
    counts = {
        "rounds_for": indicators[0].sum(axis=0),
        "rounds_against": indicators[1].sum(axis=0),
    }
    return pd.DataFrame(
        {"club_id": clubs, "scores": scores, "concedes": concedes, **counts}
    )


def test_club_strength_ratings(spark, rough_dir):
    observations = run_duckdb_query_as_pandas(
        rough_dir,
        f"""SELECT club_id, round_id, opponent_id, avg(points) AS points FROM ({ATHLETE_PANEL})
            WHERE round_id <= 11 AND played = 1 AND points IS NOT NULL AND opponent_id IS NOT NULL GROUP BY ALL""",
    )
    assert_rows_equal(
        scouting.club_strength_ratings(spark, rough_dir),
        solve_club_ratings_dense(observations),
        1e-9,
    )


def test_ratings_match_dense_solver_when_leagues_span_blocks_and_share_an_opponent(
    spark,
):
    rng = np.random.default_rng(5)
    rows = [
        (
            club // 12,
            club,
            99 if match == 0 else int(club // 12 * 12 + rng.integers(12)),
            rng.normal(4, 2),
        )
        for club in range(18)
        for match in range(3)
    ]
    observations = pd.DataFrame(
        [*rows, (7, 70, 71, 9.0)],
        columns=["league_id", "club_id", "opponent_id", "points"],
    )
    ratings = fit_club_ratings(spark.createDataFrame(observations), 3.0, block_size=20)
    assert_rows_equal(ratings, solve_club_ratings_dense(observations), 1e-7)
