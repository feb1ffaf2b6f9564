"""Per-round athlete stats with club context: the player panel, club means and the full feature table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from dugout.functions.positions import NOT_A_COACH
from dugout.operators.extra_codes import extra_column, with_extra_counts
from dugout.operators.fixtures import CLUB_ROUND_KEYS, with_athlete_and_fixture
from dugout.operators.history import build_player_stats
from dugout.operators.relational import aggregate, join_summary, union_by_name
from dugout.operators.stats import (
    with_athlete_means,
    with_closing_values,
    with_scout_points,
)
from dugout.rules import SCOUT_COLUMNS
from dugout.session import compute_partitions
from dugout.sources.scratch import materialize_as_table, materialize_in_buckets

SALTED_CLUB_KEYS = ["club_id", "lane"]
_PLAYERS_PER_LANE = 10_000

# Each task sorts a whole bucket; the rows for this many players fit in task memory.
_PLAYERS_PER_BUCKET = 40_000

# Club mean -> the column it averages.
CLUB_MEANS = {
    "points_club": "points",
    "price_club": "price_close",
    "mpv_club": "mpv_close",
    **{f"{column}_club": column for column in SCOUT_COLUMNS},
}

FEATURE_TABLE_COLUMNS = (
    *"athlete_id round_id club_id league_id nickname club position opponent_id is_home status played".split(),
    *"points points_prev price_open price_close mpv_open mpv_close points_surplus price_change".split(),
    *SCOUT_COLUMNS,
    *(
        f"{column}_mean"
        for column in ("points", "price", "mpv", "price_open", *SCOUT_COLUMNS)
    ),
    *CLUB_MEANS,
)


def get_club_members(athletes: DataFrame) -> DataFrame:
    """Return ``athlete_id`` and ``club_id`` for the players included in club means."""
    return athletes.filter(f"club_id IS NOT NULL AND {NOT_A_COACH}").select(
        "athlete_id", "club_id"
    )


def with_club_salt(players: DataFrame) -> DataFrame:
    """Add a salt (``lane``) and the club's salt count (``lanes``). Only clubs too large for one task are split."""
    salt_counts = aggregate(
        players, ["club_id"], f"ceil(count(*) / {_PLAYERS_PER_LANE}) AS lanes"
    )
    return join_summary(players, salt_counts, ["club_id"]).selectExpr(
        "*", "pmod(xxhash64(athlete_id), lanes) AS lane"
    )


def club_means(
    member_stats: DataFrame, means: Mapping[str, str] = CLUB_MEANS, *agg_exprs: str
) -> DataFrame:
    """Compute the player count and ``means`` per club and round, including players who did not play."""
    avg_exprs = (f"avg({column}) AS {name}" for name, column in means.items())
    return aggregate(
        member_stats, CLUB_ROUND_KEYS, "count(*) AS athletes", *avg_exprs, *agg_exprs
    )


def build_player_panel(
    stats: DataFrame, athletes: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Join stats to each athlete's current record and that club's fixture, excluding coaches."""
    return with_athlete_and_fixture(stats, athletes, fixtures).filter(NOT_A_COACH)


def bucket_stats_by_club(
    roster: DataFrame,
    latest_histories: DataFrame,
    weights: Mapping[str, float],
    current_round: int,
    keep_counts: bool,
) -> DataFrame:
    """Materialize the roster's per-round stats with closing values and ``scout_points``, bucketed by club and salt.

    Athlete and club means both depend on these values, so they are computed once, while parsing the histories. The
    event count map is stored only if ``keep_counts`` is set. An athlete never spans buckets, and only very large clubs
    do, so the windows that add feature columns and the join with club means both run without shuffling these rows.
    """
    num_buckets = max(
        compute_partitions(roster.sparkSession), roster.count() // _PLAYERS_PER_BUCKET
    )
    stats = build_player_stats(
        with_club_salt(roster).drop("lanes"),
        latest_histories,
        current_round,
        SALTED_CLUB_KEYS,
        num_buckets,
    )
    closing_stats = with_closing_values(stats, SALTED_CLUB_KEYS).selectExpr(
        "*", "scouts AS counts"
    )
    scored = with_scout_points(closing_stats, weights, current_round).withColumnRenamed(
        "counts", "scouts"
    )
    return materialize_in_buckets(
        scored if keep_counts else scored.drop("scouts"), num_buckets, *SALTED_CLUB_KEYS
    )


def feature_table(
    stats: DataFrame,
    fixtures: DataFrame,
    current_round: int,
    extra_codes: Sequence[str] = (),
) -> DataFrame:
    """Add athlete means, fixtures and club means to the output of ``bucket_stats_by_club``.

    Fixtures without players get one row each. Each of ``extra_codes`` adds three columns: its unweighted count, and
    the athlete and club means of that count.
    """
    with_counts = with_extra_counts(stats, extra_codes, current_round, SALTED_CLUB_KEYS)
    extra_columns = [*map(extra_column, extra_codes)]
    players = with_athlete_means(with_counts, SALTED_CLUB_KEYS)
    means = club_means(
        players,
        CLUB_MEANS | {f"{column}_club": column for column in extra_columns},
        "max(lane) AS last_lane",
    )
    # Spark cannot split a skewed key in a full outer join, so join while both sides have one row per key.
    club_rounds = materialize_as_table(means.join(fixtures, CLUB_ROUND_KEYS, "full"))
    salted_club_rounds = club_rounds.selectExpr(
        "* EXCEPT (league_id, round_id)",
        "round_id AS of_round",
        "explode(sequence(0, last_lane)) AS lane",
    )
    # Use BETWEEN: equality would make round_id a join key, and as it is not a bucket key, the wide rows would shuffle.
    with_players = players.join(salted_club_rounds, SALTED_CLUB_KEYS).filter(
        "round_id BETWEEN of_round AND of_round"
    )
    return union_by_name(
        [with_players, club_rounds.filter("athletes IS NULL")]
    ).selectExpr(
        *FEATURE_TABLE_COLUMNS,
        *(
            column + suffix
            for column in extra_columns
            for suffix in ("", "_mean", "_club")
        ),
    )
