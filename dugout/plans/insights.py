"""Season reports and data quality checks over the flat tables."""

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.numbers import rounded
from dugout.functions.positions import HAS_PLAYING_POSITION, IS_LIKELY
from dugout.operators.fixtures import CLUB_ROUND_KEYS, fixtures_from_matches, sides
from dugout.operators.panel import build_player_panel
from dugout.operators.ranking import top_per_key
from dugout.operators.relational import aggregate, aggregate_with_total, union_by_name
from dugout.operators.stats import (
    ATHLETE_ROUND_KEYS,
    get_latest_stats,
    with_closing_values,
    with_form,
)
from dugout.rules import COACH, FORM_WINDOW_SIZE, SEASON, Season
from dugout.sources.tables import Tables

SCORED_APPEARANCE = "played = 1 AND points IS NOT NULL"

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}

# 2 ** 14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14


def get_scored_appearances(tables: Tables) -> DataFrame:
    """Return appearances with non-null points, joined to athlete and fixture details."""
    stats = get_latest_stats(tables["round_stats"]).filter(SCORED_APPEARANCE)
    return build_player_panel(
        stats, tables["athletes"], fixtures_from_matches(tables["club_matches"])
    )


def points_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appearances whose reported points differ from the weighted sum of scout events, excluding coaches."""
    tables = Tables(spark, data_dir)
    coaches = tables["athletes"].filter(f"position = '{COACH}'")
    stat_columns = [*ATHLETE_ROUND_KEYS, "record_id", "league_id", "points"]
    events = (
        get_latest_stats(tables["round_stats"])
        .filter(SCORED_APPEARANCE)
        .selectExpr(*stat_columns, "explode_outer(scouts) AS (code, events)")
    )
    totals = aggregate(
        events.join(tables["scout_weights"], "code", "left"),
        stat_columns,
        f"{rounded('coalesce(sum(events * weight), 0D)', 2)} AS scout_total",
        "CAST(count(code) - count(weight) AS INT) AS unknown_codes",
    )
    difference_expr = rounded("points - scout_total", 2)
    compared = totals.selectExpr(
        *stat_columns,
        "scout_total",
        f"{difference_expr} AS difference",
        "unknown_codes",
    )
    return compared.filter("difference != 0").join(coaches, "athlete_id", "left_anti")


def fixture_conflicts(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the rounds in which a club has zero or multiple matches, with the match selected for the features."""
    tables = Tables(spark, data_dir)
    match_sides = sides(tables["club_matches"])
    clubs = union_by_name(
        [match_sides.select("club_id"), tables["athletes"].select("club_id").dropna()]
    ).distinct()
    club_rounds = clubs.selectExpr(
        "club_id", f"explode(sequence(1, {season.current_round})) AS round_id"
    )
    match_counts = aggregate(
        match_sides,
        CLUB_ROUND_KEYS,
        "count(DISTINCT match_id) AS match_count",
        "min(struct(NOT is_home AS is_away, match_id, opponent_id)) AS kept",
    )
    conflicts = club_rounds.join(match_counts, CLUB_ROUND_KEYS, "left").filter(
        "match_count IS DISTINCT FROM 1"
    )
    return conflicts.selectExpr(
        *CLUB_ROUND_KEYS,
        "IF(match_count IS NULL, 'no_match', 'several') AS issue",
        "coalesce(match_count, 0) AS match_count",
        "kept.match_id AS kept_match_id",
        "kept.opponent_id",
        "NOT kept.is_away AS is_home",
    )


def form_leaders(
    spark: SparkSession, data_dir: str, season: Season = SEASON, places: int = 10
) -> DataFrame:
    """Return the top ``places`` likely starters by form for the upcoming round, per league and position."""
    tables = Tables(spark, data_dir)
    likely_starters = (
        with_form(get_latest_stats(tables["round_stats"]))
        .filter(
            f"round_id = {season.current_round} AND {IS_LIKELY} AND points_mean IS NOT NULL"
        )
        .selectExpr(
            "athlete_id",
            "league_id",
            "price_open",
            f"{rounded('points_mean', 6)} AS points_mean",
        )
        .join(tables["athletes"].filter(HAS_PLAYING_POSITION), "athlete_id")
    )
    leaders = top_per_key(
        likely_starters,
        ["league_id", "position"],
        "points_mean DESC, athlete_id",
        places,
    )
    return leaders.selectExpr(
        *"league_id position place athlete_id nickname club points_mean price_open".split()
    )


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per athlete with season appearances, points statistics, best round and price gain."""
    stats = get_latest_stats(Tables(spark, data_dir)["round_stats"]).selectExpr(
        "athlete_id",
        "round_id",
        "played",
        "price_open",
        "IF(played = 1, points, NULL) AS scored",
        "IF(price_open IS NULL, NULL, round_id) AS priced_round",
    )
    summary = aggregate(
        stats,
        ["athlete_id"],
        "count(*) AS rounds",
        "count_if(played = 1) AS appearances",
        "coalesce(sum(scored), 0D) AS total_points",
        "avg(scored) AS mean_points",
        "max(scored) AS best_points",
        "min_by(round_id, struct(-scored, round_id)) FILTER (WHERE scored IS NOT NULL) AS best_round",
        "stddev_samp(scored) AS points_stddev",
        "min_by(price_open, priced_round) AS first_price",
        "max_by(price_open, priced_round) AS last_price",
    )
    return summary.selectExpr("*", "last_price - first_price AS price_gain")


def scout_points_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and per-appearance points by league, position and scout event code."""
    tables = Tables(spark, data_dir)
    positions = tables["athletes"].filter("position IS NOT NULL")
    appearances = (
        get_latest_stats(tables["round_stats"])
        .filter("played = 1")
        .join(positions, "athlete_id")
    )
    events = appearances.selectExpr(
        "league_id", "position", "posexplode_outer(scouts) AS (entry, code, events)"
    )
    # Count each appearance on its first exploded row (null if it has no events) to get both totals in a single pass.
    by_code = aggregate(
        events,
        ["league_id", "position", "code"],
        "coalesce(sum(events), 0D) AS events",
        "count_if(coalesce(entry, 0) = 0) AS counted",
    )
    totals = by_code.selectExpr(
        "*", "sum(counted) OVER (PARTITION BY league_id, position) AS appearances"
    )
    return (
        totals.filter("code IS NOT NULL")
        .join(tables["scout_weights"], "code", "left")
        .selectExpr("*", "events * coalesce(weight, 1D) + 0D AS points")
        .selectExpr(
            *"league_id position code events points".split(),
            "points / appearances AS points_per_appearance",
        )
    )


def points_conceded_by_opponent(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the mean points each club concedes per opposing position, for the season and the last 3 rounds."""
    appearances = get_scored_appearances(Tables(spark, data_dir)).filter(
        f"{HAS_PLAYING_POSITION} AND opponent_id IS NOT NULL AND round_id BETWEEN 1 AND {season.last_played}"
    )
    return aggregate(
        appearances,
        ["opponent_id", "position"],
        "count(*) AS appearances",
        "count(DISTINCT round_id) AS rounds",
        "avg(points) AS mean_points",
        f"avg(IF(round_id > {season.last_played - FORM_WINDOW_SIZE}, points, NULL)) AS recent_mean_points",
    )


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean home and away points, and their difference, per league and position."""
    by_venue = aggregate(
        get_scored_appearances(Tables(spark, data_dir)).filter(
            f"{HAS_PLAYING_POSITION} AND is_home IS NOT NULL"
        ),
        ["league_id", "position"],
        "count_if(is_home) AS home_count",
        "count_if(NOT is_home) AS away_count",
        "avg(points) FILTER (WHERE is_home) AS home_mean",
        "avg(points) FILTER (WHERE NOT is_home) AS away_mean",
    )
    return by_venue.selectExpr("*", "home_mean - away_mean AS advantage")


def availability_rates(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the play rate and mean points per listing for each league and pre-match status.

    Statuses are not normalized before grouping, because squad selection compares the raw values.
    """
    listings = get_latest_stats(Tables(spark, data_dir)["round_stats"]).filter(
        f"round_id BETWEEN 1 AND {season.last_played} AND played IN (0, 1) AND status IS NOT NULL"
    )
    return aggregate(
        listings,
        ["league_id", "status"],
        "count(*) AS listed",
        "sum(played) AS appearances",
        "avg(played) AS play_rate",
        "avg(IF(played = 1, coalesce(points, 0D), 0D)) AS points_per_listing",
    )


def price_movers(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the top ``places`` price rises and falls per league and round, with each athlete's points surplus."""
    price_changes = (
        with_closing_values(get_latest_stats(Tables(spark, data_dir)["round_stats"]))
        .selectExpr(
            "* EXCEPT (price_change)", f"{rounded('price_change', 2)} AS price_change"
        )
        .filter("price_change != 0")
        .selectExpr("*", "IF(price_change > 0, 'rise', 'fall') AS direction")
    )
    group_keys = ["league_id", "round_id", "direction"]
    movers = top_per_key(
        price_changes, group_keys, "abs(price_change) DESC, athlete_id", places
    )
    return movers.select(
        *group_keys,
        "place",
        "athlete_id",
        "price_open",
        "price_change",
        "points_surplus",
    )


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate points quantiles per position, by league and across all leagues (null ``league_id``)."""
    tables = Tables(spark, data_dir)
    positions = tables["athletes"].filter("position IS NOT NULL")
    scores = (
        get_latest_stats(tables["round_stats"])
        .filter(SCORED_APPEARANCE)
        .join(positions, "athlete_id")
    )
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    quantiles = aggregate_with_total(
        scores,
        ["position"],
        "league_id",
        "count(*) AS appearances",
        f"percentile_approx(points, array({probabilities}), {_QUANTILE_ACCURACY}) AS quantiles",
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    )
    return quantiles.selectExpr("league_id", "position", "appearances", *quantile_exprs)


def approx_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active athletes per league and round, over the last three rounds and the season to date.

    One HyperLogLog sketch is built per league and round. The windows merge these sketches to avoid rescanning rows.
    """
    sketches = aggregate(
        get_latest_stats(Tables(spark, data_dir)["round_stats"]).filter("played = 1"),
        ["league_id", "round_id"],
        "count(*) AS appearances",
        f"hll_sketch_agg(athlete_id, {_SKETCH_BITS}) AS sketch",
    )

    def distinct_athletes_expr(preceding: str) -> str:
        window = f"PARTITION BY league_id ORDER BY round_id RANGE BETWEEN {preceding} PRECEDING AND CURRENT ROW"
        return f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window}))"

    return sketches.selectExpr(
        "* EXCEPT (sketch)",
        f"{distinct_athletes_expr(str(FORM_WINDOW_SIZE - 1))} AS recent_athletes",
        f"{distinct_athletes_expr('UNBOUNDED')} AS season_athletes",
    )
