"""Build per-round athlete and club features from the flat input tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.numbers import rounded
from dugout.functions.positions import NOT_A_COACH
from dugout.operators.categories import CategoryEncoder
from dugout.operators.extra_codes import unpivot_codes, unknown_codes, with_extra_counts
from dugout.operators.fixtures import CLUB_ROUND_KEYS, fixtures_from_matches
from dugout.operators.panel import (
    CLUB_MEANS,
    club_means,
    get_club_members,
    build_player_panel,
)
from dugout.operators.relational import join_summary, union_by_name
from dugout.operators.stats import (
    ATHLETE_ROUND_KEYS,
    collect_event_weights,
    get_latest_stats,
    with_athlete_features,
    with_closing_values,
    with_form,
    with_price_means,
    with_scout_form,
    with_scout_points,
)
from dugout.rules import SCOUT_COLUMNS, SEASON, STATUSES, Season
from dugout.sources.scratch import materialize, new_scratch_path
from dugout.sources.snapshots import Snapshot
from dugout.sources.tables import Tables


def _load_scored_stats(tables: Tables, season: Season) -> DataFrame:
    weights = collect_event_weights(tables["scout_weights"])
    return with_scout_points(
        get_latest_stats(tables["round_stats"]), weights, season.current_round
    )


def build_player_features(
    tables: Tables, season: Season, reports: DataFrame | None = None
) -> DataFrame:
    """Build player stats with features, athlete attributes and fixtures from ``reports`` (default: all reports)."""
    stats = get_latest_stats(tables["round_stats"] if reports is None else reports)
    features = with_athlete_features(
        stats, collect_event_weights(tables["scout_weights"]), season.current_round
    )
    return build_player_panel(
        features, tables["athletes"], fixtures_from_matches(tables["club_matches"])
    )


def weighted_scouts(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return fantasy points per athlete and round, with one column for each of the 20 event types."""
    return _load_scored_stats(Tables(spark, data_dir), season).selectExpr(
        *ATHLETE_ROUND_KEYS, "scout_points.*"
    )


def open_close_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's previous points, opening and closing price and threshold, surplus and price change."""
    return with_closing_values(
        get_latest_stats(Tables(spark, data_dir)["round_stats"])
    ).selectExpr(
        *ATHLETE_ROUND_KEYS,
        *"points points_prev price_open price_close mpv_open mpv_close points_surplus price_change".split(),
    )


def prior_form_means(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return each athlete's pre-round form: mean total and per-event points over their three previous stats."""
    form = with_scout_form(
        with_form(_load_scored_stats(Tables(spark, data_dir), season))
    )
    return form.selectExpr(
        *ATHLETE_ROUND_KEYS,
        *(f"{column}_mean" for column in ("points", *SCOUT_COLUMNS)),
    )


def trailing_price_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-stat rolling means of each athlete's price and threshold, and the closing price minus its mean."""
    means = with_price_means(
        with_closing_values(get_latest_stats(Tables(spark, data_dir)["round_stats"]))
    )
    return means.selectExpr(
        *ATHLETE_ROUND_KEYS,
        *"price_close price_mean mpv_mean price_open_mean".split(),
        f"{rounded('price_close - price_mean', 6)} AS appreciation",
    )


def athlete_panel(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Join player stats to athlete attributes and fixtures, and add a row for each fixture with no players."""
    tables = Tables(spark, data_dir)
    reports = tables["round_stats"]
    athletes = tables["athletes"]
    fixtures = fixtures_from_matches(tables["club_matches"])
    # Any report implies a stat for its round, so this branch reads only two columns and skips ranking the reports.
    club_rounds_with_stats = (
        reports.select(*ATHLETE_ROUND_KEYS)
        .join(get_club_members(athletes), "athlete_id")
        .select(*CLUB_ROUND_KEYS)
        .distinct()
    )
    unmatched_fixtures = fixtures.filter(
        f"round_id BETWEEN 1 AND {season.current_round}"
    ).join(club_rounds_with_stats, CLUB_ROUND_KEYS, "left_anti")
    return union_by_name(
        [
            build_player_panel(get_latest_stats(reports), athletes, fixtures),
            unmatched_fixtures,
        ]
    ).selectExpr(
        *ATHLETE_ROUND_KEYS,
        *"club_id league_id status played points price_open nickname club position opponent_id is_home".split(),
    )


def club_round_means(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the players' mean points, closing price, closing threshold and event points per club and round."""
    tables = Tables(spark, data_dir)
    closing_stats = with_closing_values(get_latest_stats(tables["round_stats"]))
    member_stats = closing_stats.join(
        get_club_members(tables["athletes"]), "athlete_id"
    )
    scored_stats = with_scout_points(
        member_stats,
        collect_event_weights(tables["scout_weights"]),
        season.current_round,
    )
    return club_means(scored_stats.selectExpr("*", "scout_points.*"))


def with_previous_club_means(
    players: DataFrame, tables: Tables, season: Season, feature_patterns: Sequence[str]
) -> DataFrame:
    """Add the club means matching ``feature_patterns`` from the previous round, the latest known at prediction time."""
    mean_columns = [
        column
        for column in CLUB_MEANS
        if any(re.fullmatch(pattern, column) for pattern in feature_patterns)
    ]
    if not mean_columns:
        return players
    means = club_round_means(tables.spark, tables.data_dir, season).filter(
        f"round_id < {season.current_round}"
    )
    return players.join(
        means.selectExpr("club_id", "round_id + 1 AS round_id", *mean_columns),
        CLUB_ROUND_KEYS,
        "left",
    )


def points_versus_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's points and closing price with their club's round means, to identify top contributors."""
    tables = Tables(spark, data_dir)
    closing_stats = with_closing_values(get_latest_stats(tables["round_stats"]))
    member_stats = closing_stats.join(
        get_club_members(tables["athletes"]), "athlete_id"
    )
    # Aggregating and joining back lets Spark split a skewed club across tasks, which a window by club would prevent.
    means = club_means(
        member_stats, {"points_club": "points", "price_club": "price_close"}
    )
    return join_summary(member_stats, means, CLUB_ROUND_KEYS, "left").selectExpr(
        *ATHLETE_ROUND_KEYS,
        "club_id",
        "points",
        "points_club",
        f"{rounded('points - points_club', 6)} AS points_above_club",
        "price_close",
        "price_club",
    )


def extra_scout_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
) -> DataFrame:
    """Compute counts and form means for event codes that occur in the stats but not in the scoring rules.

    Returns one row per stat and code. The same values are written to ``extra_scouts`` in wide format.
    """
    tables = Tables(spark, data_dir)
    stats = get_latest_stats(tables["round_stats"]).select(
        *ATHLETE_ROUND_KEYS, "scouts"
    )
    codes = unknown_codes(stats, tables["scout_weights"])
    snapshot = Snapshot(
        spark, output_dir or new_scratch_path(spark, "extra-scouts"), "extra_scouts"
    )
    wide_features = snapshot.replace(
        with_extra_counts(stats, codes, season.current_round).drop("scouts")
    )
    return unpivot_codes(wide_features, ATHLETE_ROUND_KEYS, codes, "_mean")


def category_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
) -> DataFrame:
    """One-hot encode position and status as arrays, for each player's appearances and the current round.

    Position categories are all values observed in these rows, however rare, and status categories are the four standard
    ones. Both are saved to ``categories`` so that later rows can be encoded consistently.
    """
    tables = Tables(spark, data_dir)
    stats = get_latest_stats(tables["round_stats"]).filter(
        f"played = 1 OR round_id = {season.current_round}"
    )
    players = stats.join(tables["athletes"], "athlete_id", "left").filter(NOT_A_COACH)
    encoder_input = materialize(
        players.select(*ATHLETE_ROUND_KEYS, "position", "status")
    )
    encoder = CategoryEncoder.fit(encoder_input, {"position": None, "status": STATUSES})
    snapshot = Snapshot(
        spark, output_dir or new_scratch_path(spark, "categories"), "categories"
    )
    return CategoryEncoder.from_table(
        snapshot.replace(encoder.to_table(spark))
    ).with_flag_lists(encoder_input)
