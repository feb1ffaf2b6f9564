"""Test the season backtests and the weekly run against reference model fits and squad searches."""

from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest

from dugout.operators.points_model import FEATURES
from dugout.plans import weekly
from dugout.plans.features_sql import FEATURES_CTE, FIXTURES_CTE
from dugout.plans.feeds_sql import (
    BUILD_FEATURE_TABLE,
    FEED_UNKNOWN_SCOUTS,
    MARKET_ROSTER,
    PAYLOAD_QUARANTINE,
)
from dugout.plans.weekly import (
    DEFAULT_CHOICES,
    WeeklyRun,
    forecast_squads,
    payloads_to_squads,
    weekly_team_sheets,
)
from dugout.rules import POSITIONS
from dugout.sources.intake import Intake
from dugout.sources.snapshots import Snapshot
from dugout.sources.tables import Tables
from tests import plain
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    run_duckdb_query_as_pandas,
    append_table_file,
    read_job_output,
    values,
)


def encode_features(players):
    position_flags = {
        f"pos_{position.lower()}": (players.position == position).astype(int)
        for position in POSITIONS
    }
    return players.assign(is_home=players.is_home.astype(float), **position_flags)


@pytest.fixture(scope="module")
def stats(rough_dir):
    sql = f"""WITH {FEATURES_CTE}, {FIXTURES_CTE}
        SELECT *, avg(price_close) OVER (
            PARTITION BY athlete_id ORDER BY round_id ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS known_mean
        FROM featured LEFT JOIN athletes USING (athlete_id) LEFT JOIN fixtures USING (club_id, round_id)"""
    return encode_features(run_duckdb_query_as_pandas(rough_dir, sql))


def choose(pool, objective, scale, budget=13700):
    """Return the status and starter IDs of the best 4-3-3 squad in ``pool``, along with the starters' rows."""
    best = plain.select_best_squad(
        plain.frontier(plain.build_offers(pool, objective, scale), plain.QUOTAS_4_3_3),
        budget,
    )
    if best is None:
        return {"status": "infeasible"}, pool[:0]
    return {"status": "ok", "starter_ids": best[2]}, pool[pool.athlete_id.isin(best[2])]


def reference_backtest(stats, first_round, eligible_mask, objective, scale, metrics):
    expected = []
    for (league_id, round_id), group in stats[
        stats.round_id.between(first_round, 11)
    ].groupby(["league_id", "round_id"]):
        squad, starters = choose(group[eligible_mask[group.index]], objective, scale)
        totals = {
            name: metric(starters) for name, metric in metrics.items() if len(starters)
        }
        expected.append(
            {"league_id": league_id, "round_id": round_id, **squad, **totals}
        )
    return expected


def total(column, decimals=6):
    return lambda starters: starters[column].round(decimals).sum()


def predict(players, last_train_round, round_id, price_mean_column, features=FEATURES):
    """Predict points and appreciation for the players with a match in ``round_id``."""
    with_match = players[players.is_home.notna()]
    test_df = with_match[with_match.round_id == round_id]
    train_df = with_match[
        (with_match.played == 1) & with_match.round_id.between(2, last_train_round)
    ]
    points = plain.tenth(plain.fit(train_df, features)(test_df))
    price_close = test_df.price_open + plain.fit_price_model(players, last_train_round)(
        points - test_df.mpv_open
    )
    return test_df.assign(
        predicted=points,
        price_close=price_close,
        appreciation=price_close - test_df[price_mean_column],
    )


def build_candidate_pool(forecasts, league_id, cost_column):
    """Return a league's likely starters with their predicted points, using ``cost_column`` as the price."""
    pool = forecasts[
        (forecasts.league_id == league_id) & (forecasts.status == "Provável")
    ]
    return pool.assign(points=pool.predicted, price_open=pool[cost_column])


def recommend_squad(pool, objective, budget=13700):
    squad, starters = choose(pool, objective, 1000, budget)
    if len(starters):
        squad["bench_ids"] = plain.select_bench(
            plain.build_offers(pool, objective), squad["starter_ids"]
        )
        squad["total_cost"], squad["total_points"] = (
            starters.price_open.sum(),
            starters.predicted.sum(),
        )
        squad["total_appreciation"] = starters.appreciation.round(3).sum()
    return squad


def sheet(forecasts, league_id, objective, cost_column, budget=13700):
    def format_number(number):
        return "" if pd.isna(number) else round(Decimal(f"{number:.6f}"), 2) + 0

    pool = build_candidate_pool(forecasts, league_id, cost_column)
    rows = []
    squad = recommend_squad(pool, objective, budget)
    for role in ("starter", "bench") if squad["status"] == "ok" else ():
        selected = pool[pool.athlete_id.isin(squad[f"{role}_ids"])].sort_values(
            ["position", "athlete_id"]
        )
        for _, athlete in selected.iterrows():
            price, points, gain = map(
                format_number, athlete[["price_open", "points", "appreciation"]]
            )
            line = f"- {athlete.nickname or ''} ({athlete.club or ''}) – C${price} - {points} pontos (C${gain})"
            row = {
                "role": role,
                "value": round(athlete[objective], 3),
                "cost": athlete.price_open,
                "line": line,
            }
            rows.append(
                {**athlete[["position", "athlete_id", "nickname", "club"]], **row}
            )
    if rows:
        value = sum(row["value"] for row in rows[:11])
        cost = squad["total_cost"]
        rows.append(
            {
                "role": "total",
                "value": value,
                "cost": cost,
                "line": f"# TOTAL: C${format_number(cost)}",
            }
        )
    key = {"league_id": league_id, "objective": objective, "cost_column": cost_column}
    return [{**key, "line_no": line_no, **row} for line_no, row in enumerate(rows, 1)]


@pytest.fixture(scope="module")
def from_feeds(rough_dir):
    """Return the upcoming round's player forecasts (null for players without a match) and all league IDs."""
    players = encode_features(
        run_duckdb_query_as_pandas(
            rough_dir, f"FROM ({BUILD_FEATURE_TABLE}) WHERE athlete_id IS NOT NULL"
        )
    )
    without_match = players[(players.round_id == 12) & players.is_home.isna()]
    forecasts = pd.concat([predict(players, 9, 12, "price_mean"), without_match])
    return forecasts, set(
        run_duckdb_query_as_pandas(rough_dir, MARKET_ROSTER).league_id
    )


def test_weekly_run_and_team_sheets(spark, rough_dir, output_dir, from_feeds):
    forecasts, league_ids = from_feeds
    expected = [
        {
            "league_id": n,
            **recommend_squad(
                build_candidate_pool(forecasts, n, "price_open"), "appreciation"
            ),
        }
        for n in league_ids
    ]
    assert_rows_equal(payloads_to_squads(spark, rough_dir, output_dir), expected)
    rejected = run_duckdb_query(
        rough_dir, f"SELECT * EXCLUDE (recovered) FROM ({PAYLOAD_QUARANTINE})"
    )
    assert_rows_equal(
        Intake(Snapshot(spark, output_dir, "payloads", 12)).rejected(), rejected
    )

    points_squads_df = payloads_to_squads(
        spark, rough_dir, output_dir, objective="points", cost_column="price_close"
    )
    expected = [
        {
            "league_id": n,
            **recommend_squad(
                build_candidate_pool(forecasts, n, "price_close"), "points"
            ),
        }
        for n in league_ids
    ]
    assert_rows_equal(points_squads_df, expected)

    assert weekly_team_sheets(
        spark, rough_dir, output_dir, budget=1, resume=True
    ).isEmpty()
    sheets = {
        (league_id, *choice): sheet(forecasts, league_id, *choice)
        for league_id in league_ids
        for choice in DEFAULT_CHOICES
    }
    expected_lines = [line for sheet_lines in sheets.values() for line in sheet_lines]
    assert_rows_equal(weekly_team_sheets(spark, rough_dir, output_dir), expected_lines)
    assert_rows_equal(read_job_output(spark, output_dir, "team_sheets"), expected_lines)
    infeasible = values(
        read_job_output(spark, output_dir, "infeasible"),
        "league_id",
        "objective",
        "cost_column",
    )
    assert infeasible == sorted(
        key for key, sheet_lines in sheets.items() if not sheet_lines
    )
    with pytest.raises(ValueError, match="points_mean"):
        weekly_team_sheets(
            spark,
            rough_dir,
            output_dir,
            choices=[("nickname", "price_open")],
            resume=True,
        )


def compute_raw_forecasts(players, features):
    """Return unrounded forecasts for the eval and test rows of players with a match."""
    with_match = players[players.is_home.notna()]
    train_df = with_match[(with_match.played == 1) & with_match.round_id.between(2, 9)]
    holdout_df = with_match[
        ((with_match.played == 1) & with_match.round_id.between(10, 11))
        | (with_match.round_id == 12)
    ]
    split = holdout_df.round_id.map({10: "eval", 11: "eval", 12: "test"})
    scored_df = holdout_df.assign(
        split=split, predicted_raw=plain.fit(train_df, features)(holdout_df)
    )
    return scored_df[
        ["athlete_id", "round_id", "league_id", "split", "points", "predicted_raw"]
    ]


def test_model_includes_all_discovered_event_codes_and_positions(
    spark, rough_dir, tables, output_dir
):
    data_dir = tables()
    # Use a non-standard spelling of one position in half of the divisions.
    payload_expr = "IF(division_id % 2 = 0, replace(payload, 'Lateral', 'lateral''s'), payload) AS payload"
    append_table_file(
        data_dir,
        "market_payloads",
        run_duckdb_query(
            rough_dir, f"SELECT * REPLACE ({payload_expr}) FROM market_payloads"
        ),
    )
    for name in ("match_payloads", "history_payloads", "scout_weights"):
        append_table_file(data_dir, name, run_duckdb_query(rough_dir, f"FROM {name}"))

    join_keys = ["athlete_id", "round_id"]
    players = encode_features(
        run_duckdb_query_as_pandas(
            data_dir, f"FROM ({BUILD_FEATURE_TABLE}) WHERE athlete_id IS NOT NULL"
        )
    )
    events = run_duckdb_query_as_pandas(data_dir, FEED_UNKNOWN_SCOUTS).pivot(
        index=join_keys, columns="code", values="events_mean"
    )
    position_flags = pd.get_dummies(players.position, dtype=int)
    assert len(events.columns) and "lateral's" in position_flags
    features = [
        *(name for name in FEATURES if not name.startswith("pos_")),
        *events.columns,
        *position_flags.columns,
    ]
    players = players.join(position_flags).join(events, on=join_keys)
    forecasts = predict(players, 9, 12, "price_mean", features)
    squads = [
        recommend_squad(
            build_candidate_pool(forecasts, league_id, "price_open"), "appreciation"
        )
        for league_id in set(forecasts.league_id)
    ]
    roles = [
        (n, 12, role)
        for squad in squads
        for role in ("starter", "bench")
        for n in squad.get(f"{role}_ids", [])
    ]
    assert roles
    expected = compute_raw_forecasts(players, features).merge(
        pd.DataFrame(roles, columns=[*join_keys, "role"]), how="left"
    )
    assert_rows_equal(
        weekly.discovered_features_run(spark, data_dir, output_dir), expected
    )
    assert read_job_output(spark, output_dir, "forecast_model").count() == 1 + len(
        features
    )


def test_weekly_run_uses_extra_codes_and_lagged_club_means(
    spark, small_dir, output_dir
):
    feature_patterns = ["points_.*mean", "points_club", "extra_.*_mean"]
    run = WeeklyRun(
        Tables(spark, small_dir),
        output_dir,
        features=feature_patterns,
        extra_codes=["NEVER"],
    )
    run.run_to_forecast(refresh=False)
    terms = values(read_job_output(spark, output_dir, "forecast_model"), "term")
    assert terms == ["extra_never_mean", "intercept", "points_club", "points_mean"]
    sql = f"""WITH players AS (FROM ({BUILD_FEATURE_TABLE}) WHERE athlete_id IS NOT NULL)
        FROM (SELECT * EXCLUDE (points_club) FROM players) LEFT JOIN
            (SELECT DISTINCT club_id, round_id + 1 AS round_id, points_club FROM players) USING (club_id, round_id)"""
    expected = compute_raw_forecasts(
        run_duckdb_query_as_pandas(small_dir, sql), ["points_mean", "points_club"]
    )
    assert_rows_equal(run.predictions().select(*expected.columns), expected)


@pytest.mark.parametrize("objective", ["appreciation", "points"])
def test_forecast_squads(spark, rough_dir, stats, output_dir, objective):
    players = stats[stats.position != "Técnico"]
    forecasts = predict(players, 9, 12, "price_mean")
    league_ids = set(players.league_id)
    expected = [
        {
            "league_id": n,
            **recommend_squad(
                build_candidate_pool(forecasts, n, "price_open"), objective, 6000
            ),
        }
        for n in league_ids
    ]
    assert {row["status"] for row in expected} == {"ok", "infeasible"}
    assert any(row.get("bench_ids") for row in expected)
    assert_rows_equal(
        forecast_squads(spark, rough_dir, output_dir, budget=60, objective=objective),
        expected,
    )
    expected_lines = [
        line
        for league_id in league_ids
        for line in sheet(forecasts, league_id, objective, "price_open", 6000)
    ]
    assert_rows_equal(
        read_job_output(spark, output_dir, "squad_sheets"), expected_lines
    )


def test_weekly_run_resumes_after_interruption_and_recomputes_on_config_change(
    spark, small_dir, output_dir, monkeypatch
):
    versions = {name: set() for name in ("features", "forecast", "league_squads")}

    def count_writes():
        for name, seen in versions.items():
            seen.add(Snapshot(spark, output_dir, name, 12).version())
        return [len(seen - {None}) for seen in versions.values()]

    def simulate_interrupted_write(*_):
        version_dir = Path(
            Snapshot(spark, output_dir, "forecast", 12).versions.path,
            "000000001-stopped",
        )
        version_dir.mkdir(parents=True)
        # Simulate the truncated Parquet file left by an interrupted write.
        (version_dir / "part-0.parquet").write_text("PAR1")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(WeeklyRun, "build_forecast", simulate_interrupted_write)
        payloads_to_squads(spark, small_dir, output_dir)
    assert count_writes() == [1, 0, 0]

    resumed = payloads_to_squads(spark, small_dir, output_dir).toArrow()
    assert count_writes() == [1, 1, 1]
    assert_rows_equal(payloads_to_squads(spark, small_dir, output_dir), resumed)
    assert count_writes() == [1, 1, 1]

    assert (
        payloads_to_squads(spark, small_dir, output_dir, budget=1)
        .where("status = 'ok'")
        .isEmpty()
    )
    assert count_writes() == [1, 1, 2]

    assert_rows_equal(
        payloads_to_squads(spark, small_dir, output_dir, refresh=True), resumed
    )
    assert count_writes() == [2, 2, 3]
