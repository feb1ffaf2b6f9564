"""Fixtures derived from matches, with one opponent and venue per club and round."""

from pyspark.sql import DataFrame

from dugout.functions.json_values import variant_to_integer
from dugout.operators.ranking import first_per_key
from dugout.operators.relational import aggregate, join_summary
from dugout.sources.payloads import MATCH, LATEST_PAYLOAD_ORDER, parsed

CLUB_ROUND_KEYS = ["club_id", "round_id"]


def sides(matches: DataFrame) -> DataFrame:
    """Unpivot each match into a home row and an away row, dropping rows with a null ``club_id``."""
    return matches.selectExpr(
        "* EXCEPT (home_club_id, away_club_id)",
        """stack(2, home_club_id, away_club_id, true,
                    away_club_id, home_club_id, false) AS (club_id, opponent_id, is_home)""",
    ).filter("club_id IS NOT NULL")


def fixtures_from_matches(club_matches: DataFrame) -> DataFrame:
    """Deduplicate to one fixture per club and round, preferring home matches and then the earliest published."""
    return first_per_key(sides(club_matches), CLUB_ROUND_KEYS, "is_home DESC, match_id")


def fixtures_from_feed(latest_schedules: DataFrame, current_round: int) -> DataFrame:
    """Return one fixture per club and round up to ``current_round``, from each division's latest valid round schedule."""
    schedules = parsed(
        latest_schedules.filter(f"round_id BETWEEN 1 AND {current_round}"), MATCH
    )
    matches = schedules.selectExpr(
        "* EXCEPT (body)", "posexplode_outer(body.partidas) AS (element, match)"
    ).selectExpr(
        "* EXCEPT (match)",
        f"{variant_to_integer('match.clube_casa_id')} AS home_club_id",
        f"{variant_to_integer('match.clube_visitante_id')} AS away_club_id",
    )
    deduplicated = first_per_key(
        sides(matches),
        CLUB_ROUND_KEYS,
        f"is_home DESC, {LATEST_PAYLOAD_ORDER}, element",
    )
    return deduplicated.select(
        "round_id", "club_id", "league_id", "opponent_id", "is_home"
    )


def with_athlete_and_fixture(
    stats: DataFrame, athletes: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Enrich ``stats`` with athlete attributes and the club's ``opponent_id`` and ``is_home``, null if unmatched.

    Each club's fixtures are joined to ``athletes`` as a small map keyed by round. ``stats``, by far the largest input,
    is then joined only on ``athlete_id`` and never shuffled by club, where a large club or null would be a hot key.
    """
    schedules = aggregate(
        fixtures,
        ["club_id"],
        "map_from_entries(collect_list(struct(round_id, struct(opponent_id, is_home)))) AS schedule",
    )
    joined = stats.join(
        join_summary(athletes, schedules, ["club_id"], "left"), "athlete_id", "left"
    )
    return joined.selectExpr(
        "* EXCEPT (schedule)",
        "schedule[round_id].opponent_id AS opponent_id",
        "schedule[round_id].is_home AS is_home",
    )
