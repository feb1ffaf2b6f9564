"""Athlete and club scouting: style clusters, similar lower-cost athletes, play probability and club ratings."""

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.numbers import is_in
from dugout.functions.positions import HAS_PLAYING_POSITION, IS_LIKELY, SLOT
from dugout.functions.windows import prior_mean
from dugout.operators.fixtures import CLUB_ROUND_KEYS
from dugout.operators.neighbours import find_nearest_affordable
from dugout.operators.ratings import fit_club_ratings
from dugout.operators.relational import aggregate, join_summary
from dugout.operators.stats import (
    ATHLETE_ROUND_KEYS,
    collect_event_weights,
    get_latest_stats,
)
from dugout.operators.styles import with_style_clusters
from dugout.plans.insights import get_scored_appearances
from dugout.rules import SCOUT_CODES, SEASON, Season
from dugout.sources.scratch import materialize
from dugout.sources.tables import Tables

_PROFILE_APPEARANCES = 3

# Window size and number of rounding steps for ``record``, an athlete's bucketed appearance rate over preceding rows.
_RECORD_ROWS, _RECORD_STEPS = 8, 4

# Pseudo-counts used to smooth each appearance rate towards the rate of its parent group.
_STATUS_PRIOR, _RECORD_PRIOR = 1, 30


def _build_profiles(tables: Tables, season: Season) -> DataFrame:
    """Build a profile of mean points per appearance by event type for each athlete with enough appearances.

    Includes the athlete's position and current-round attributes.
    """
    is_past_appearance = f"played = 1 AND round_id < {season.current_round}"
    # Apply weights after averaging so that athletes with the same event rates get exactly the same profile.
    weighted_means_sql = ", ".join(
        f"avg(IF({is_past_appearance}, coalesce(scouts['{code}'], 0D), NULL)) * {weight}D + 0D"
        for code, weight in collect_event_weights(tables["scout_weights"]).items()
    )
    current_round_exprs = (
        f"max(IF(round_id = {season.current_round}, {expr}, NULL)) AS {name}"
        for name, expr in {
            "league_id": "league_id",
            "price": "price_open",
            "is_likely": IS_LIKELY,
        }.items()
    )
    by_athlete = aggregate(
        get_latest_stats(tables["round_stats"]),
        ["athlete_id"],
        f"count_if({is_past_appearance}) AS appearances",
        f"array({weighted_means_sql}) AS profile",
        *current_round_exprs,
    )
    eligible_profiles = by_athlete.filter(f"appearances >= {_PROFILE_APPEARANCES}")
    return eligible_profiles.join(
        tables["athletes"].select("athlete_id", "position"), "athlete_id"
    )


def similar_cheaper_athletes(
    spark: SparkSession, data_dir: str, season: Season = SEASON, places: int = 3
) -> DataFrame:
    """Find similar likely starters at the same or a lower price for each athlete who may miss the upcoming round.

    Candidates come from the same league and position. The nearest-neighbour search is exact for any league size.
    """
    profiles = _build_profiles(Tables(spark, data_dir), season).filter(
        f"{HAS_PLAYING_POSITION} AND price IS NOT NULL"
    )
    blocking_key_expr = "concat(league_id, ':', hex(position)) AS cell"
    athletes = materialize(
        profiles.selectExpr(
            "athlete_id", "price", "profile", "is_likely", blocking_key_expr
        )
    )
    queries, candidates = (
        athletes.filter(condition).drop("is_likely")
        for condition in ("NOT is_likely", "is_likely")
    )
    return find_nearest_affordable(queries, candidates, len(SCOUT_CODES), places)


def athlete_style_clusters(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    num_clusters: int = 4,
    tolerance: float = 0.015,
) -> DataFrame:
    """Cluster athletes with enough appearances into playing styles per position, using their points by event type."""
    profiles = _build_profiles(Tables(spark, data_dir), season).selectExpr(
        "athlete_id", "position", "appearances", "profile", f"{SLOT} AS slot"
    )
    clustered = with_style_clusters(
        materialize(profiles.filter("slot IS NOT NULL")),
        len(SCOUT_CODES),
        num_clusters,
        tolerance,
    )
    return clustered.select(
        "athlete_id", "position", "appearances", "style", "distance"
    )


def play_probability(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Estimate each athlete's probability of playing in the eval rounds and the upcoming round.

    The estimate is the appearance rate among training rows with the same status and recent-appearance bucket. Sparse
    groups are smoothed towards the rate for their status, which is in turn smoothed towards the overall rate.
    """
    recent_rate_expr = prior_mean("IF(played IN (0, 1), played, NULL)", _RECORD_ROWS)
    stats = materialize(
        get_latest_stats(Tables(spark, data_dir)["round_stats"]).selectExpr(
            *ATHLETE_ROUND_KEYS,
            "played",
            # Wrap status in an array to make the join key null-safe.
            "array(status) AS status",
            f"coalesce(rint({recent_rate_expr} * {_RECORD_STEPS}), -1) AS record",
        )
    )
    train_df = stats.filter(
        f"{is_in('round_id', season.train_rounds)} AND played IN (0, 1)"
    )
    by_bucket = aggregate(
        train_df,
        ["status", "record"],
        "count(*) AS record_stats",
        "sum(played) AS record_played",
    )
    by_status = aggregate(
        by_bucket,
        ["status"],
        "sum(record_stats) AS stats",
        "sum(record_played) AS appearances",
    )
    overall_rate = by_bucket.selectExpr(
        "coalesce(sum(record_played) / sum(record_stats), 0.5D)"
    ).scalar()

    holdout_df = stats.filter(
        is_in("round_id", [*season.eval_rounds, season.current_round])
    ).withColumn("overall", overall_rate)
    status_rate_expr = f"(coalesce(appearances, 0) + {_STATUS_PRIOR} * overall) / (coalesce(stats, 0) + {_STATUS_PRIOR})"
    bucket_rate_expr = f"""(coalesce(record_played, 0) + {_RECORD_PRIOR} * {status_rate_expr})
                    / (coalesce(record_stats, 0) + {_RECORD_PRIOR})"""
    with_counts = join_summary(
        join_summary(holdout_df, by_status, ["status"], "left"),
        by_bucket,
        ["status", "record"],
        "left",
    )
    return with_counts.selectExpr(
        *ATHLETE_ROUND_KEYS, "played", f"{bucket_rate_expr} AS probability"
    )


def club_strength_ratings(
    spark: SparkSession, data_dir: str, season: Season = SEASON, penalty: float = 3.0
) -> DataFrame:
    """Estimate the player points scored and conceded by each club, adjusted for opponent strength.

    ``penalty`` shrinks the ratings of clubs with few matches towards the mean of all clubs.
    """
    appearances = get_scored_appearances(Tables(spark, data_dir)).filter(
        f"opponent_id IS NOT NULL AND round_id BETWEEN 1 AND {season.last_played}"
    )
    observations = aggregate(
        appearances,
        [*CLUB_ROUND_KEYS, "opponent_id"],
        "avg(points) AS points",
        "min(league_id) AS league_id",
    )
    return fit_club_ratings(observations, penalty)
