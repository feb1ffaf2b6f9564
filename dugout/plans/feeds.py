"""Reading and auditing the three raw JSON feeds."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.numbers import number
from dugout.functions.once import expand_struct_once
from dugout.functions.positions import NOT_A_COACH
from dugout.operators import market
from dugout.operators.extra_codes import unpivot_codes, unknown_codes
from dugout.operators.fixtures import fixtures_from_feed
from dugout.operators.history import (
    LISTED_ROUNDS,
    get_latest_player_histories,
    build_player_stats,
)
from dugout.operators.panel import feature_table, bucket_stats_by_club
from dugout.operators.relational import aggregate, join_summary, union_by_name
from dugout.operators.revisions import find_revisions
from dugout.operators.stats import (
    ATHLETE_ROUND_KEYS,
    collect_event_weights,
    with_closing_values,
    with_scout_points,
)
from dugout.rules import SEASON, Season
from dugout.session import run_concurrently
from dugout.sources import payloads
from dugout.sources.intake import Intake
from dugout.sources.payloads import FEEDS, HISTORY, MARKET, MATCH, Feed
from dugout.sources.scratch import materialize, new_scratch_path
from dugout.sources.snapshots import Snapshot
from dugout.sources.tables import Tables

log = logging.getLogger(__name__)


def _load_latest_payloads(tables: Tables, feed: Feed) -> DataFrame:
    return payloads.get_latest_raw_payloads(tables[feed.table], feed)


def market_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the athletes currently on the market, with club, position and availability.

    Uses each division's latest valid snapshot. Athletes whose latest listing has an unknown club, position or status
    are excluded; see ``dropped_listings``.
    """
    return market.roster(_load_latest_payloads(Tables(spark, data_dir), MARKET)).drop(
        "listed_at"
    )


def dropped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the athletes excluded from the roster because their club, position or status id can't be resolved."""
    listings = market.get_latest_listings(
        _load_latest_payloads(Tables(spark, data_dir), MARKET)
    )
    return listings.filter(market.IS_UNRESOLVED).select(
        "athlete_id",
        "league_id",
        "payload_id",
        *market.LOOKUP_IDS,
        "bad_club",
        "bad_position",
        "bad_status",
    )


def market_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's clubs, positions and statuses across all snapshots, with latest label and label count."""
    return aggregate(
        market.extract_lookup_entries(Tables(spark, data_dir)["market_payloads"]),
        ["league_id", "kind", "lookup_id"],
        # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
        "min_by(label, struct(~unix_micros(fetched_at), ~payload_id, unlabelled, label)) AS label",
        "count(DISTINCT label) AS labels_seen",
        "min(fetched_at) AS first_seen",
        "max(fetched_at) AS last_seen",
    )


def market_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an SCD Type 2 history of each athlete's club, position and status ids."""
    return market.versions(market.sightings(Tables(spark, data_dir)["market_payloads"]))


def club_fixtures(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return each club's opponent and venue for every round to date, from the match feed.

    Invalid payloads are skipped, and their count per round is logged.
    """
    raw_payloads = Tables(spark, data_dir)["match_payloads"]
    invalid_payloads = payloads.rejected(
        raw_payloads.filter(f"round_id BETWEEN 1 AND {season.current_round}"), MATCH
    )
    invalid_counts = dict(
        sorted(invalid_payloads.groupBy("round_id").count().collect())
    )
    if invalid_counts:
        log.warning("unusable match payloads by round: %s", invalid_counts)
    return fixtures_from_feed(
        payloads.get_latest_raw_payloads(raw_payloads, MATCH), season.current_round
    )


def athlete_history(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return each listed player's rounds from the history feed, with event points, opening and closing values.

    The upcoming round is appended with the market status and no outcome, even if the history is empty.
    """
    tables = Tables(spark, data_dir)
    roster = materialize(market.roster(_load_latest_payloads(tables, MARKET)))
    stats = build_player_stats(
        roster,
        get_latest_player_histories(roster, tables["history_payloads"]),
        season.current_round,
    )
    scored = with_scout_points(
        with_closing_values(stats),
        collect_event_weights(tables["scout_weights"]),
        season.current_round,
    )
    return scored.selectExpr(
        *"athlete_id round_id status played points points_prev price_open price_close mpv_open mpv_close".split(),
        "scout_points.*",
    )


def build_features_from_feeds(
    tables: Tables,
    roster: DataFrame,
    latest_histories: DataFrame,
    latest_matches: DataFrame,
    season: Season,
    extra_codes: Sequence[str] = (),
    discover_codes: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Return the feature table for a materialized ``roster`` and its extra event codes, both given and discovered."""
    weights = collect_event_weights(tables["scout_weights"])
    has_extra_codes = bool(extra_codes) or discover_codes
    stats, fixtures = run_concurrently(
        tables.spark,
        lambda: bucket_stats_by_club(
            roster,
            latest_histories,
            weights,
            season.current_round,
            keep_counts=has_extra_codes,
        ),
        lambda: materialize(fixtures_from_feed(latest_matches, season.current_round)),
    )
    discovered_codes = (
        unknown_codes(stats, tables["scout_weights"]) if discover_codes else ()
    )
    codes = list(dict.fromkeys([*extra_codes, *discovered_codes]))
    return feature_table(stats, fixtures, season.current_round, codes), codes


def _store_features(
    tables: Tables,
    output_dir: str | None,
    season: Season,
    extra_codes: Sequence[str],
    discover_codes: bool,
) -> tuple[DataFrame, list[str]]:
    roster = materialize(market.roster(_load_latest_payloads(tables, MARKET)))
    histories = get_latest_player_histories(roster, tables["history_payloads"])
    matches = _load_latest_payloads(tables, MATCH)
    table, codes = build_features_from_feeds(
        tables, roster, histories, matches, season, extra_codes, discover_codes
    )
    output_dir = output_dir or new_scratch_path(tables.spark, "features")
    return (
        Snapshot(tables.spark, output_dir, "features", season.current_round).replace(
            table
        ),
        codes,
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
    extra_codes: Sequence[str] = (),
) -> DataFrame:
    """Join the three feeds into one athlete-by-round table with fixtures, form, price means and club means.

    Players without a match are kept, and a match without players gets a row with a null athlete. The table is written
    to ``features`` as the upcoming round's snapshot, which a rerun overwrites.
    """
    return _store_features(
        Tables(spark, data_dir), output_dir, season, extra_codes, discover_codes=False
    )[0]


def feed_unknown_scouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
) -> DataFrame:
    """Compute counts, rolling means and club means for event codes in player histories that have no scoring rule.

    Returns one row per player, round and code. Also writes the feature table to ``features`` with the same values
    pivoted by code. A rerun overwrites it, dropping the columns of codes that no longer appear.
    """
    table, codes = _store_features(
        Tables(spark, data_dir), output_dir, season, (), discover_codes=True
    )
    players = table.filter("athlete_id IS NOT NULL")
    unpivoted = unpivot_codes(
        players, [*ATHLETE_ROUND_KEYS, "club_id"], codes, "_mean", "_club"
    )
    return unpivoted.select(
        *ATHLETE_ROUND_KEYS, "code", "club_id", "events", "events_mean", "events_club"
    )


def history_revisions(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the played rounds that each history refetch added, removed or revised, with the changed fields.

    Features written before such a refetch are stale. Compares parsed values, so JSON formatting is ignored.
    """
    return find_revisions(
        Tables(spark, data_dir)["history_payloads"], season.current_round
    )


def history_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed players whose history was never fetched, is invalid, or is older than their listing."""
    tables = Tables(spark, data_dir)
    attempts = aggregate(
        payloads.with_rejection_reason(tables["history_payloads"], HISTORY),
        ["athlete_id"],
        "count(DISTINCT payload_id) AS attempts",
        "max(fetched_at) AS last_attempt_at",
        "max(IF(reason IS NULL, fetched_at, NULL)) AS last_usable_at",
    )
    players = market.roster(_load_latest_payloads(tables, MARKET)).filter(NOT_A_COACH)
    to_refetch = players.join(attempts, "athlete_id", "left").filter(
        "last_usable_at IS NULL OR last_usable_at < listed_at"
    )
    return to_refetch.selectExpr(
        "athlete_id",
        "league_id",
        "status",
        """CASE WHEN attempts IS NULL THEN 'never_fetched'
                WHEN last_usable_at IS NULL THEN 'unusable'
                ELSE 'stale' END AS reason""",
        "coalesce(attempts, 0) AS attempts",
        "last_attempt_at",
    )


def history_gaps(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the histories with missing, duplicate or invalid rounds, which distort row-based rolling means."""
    histories = payloads.newest_usable(
        Tables(spark, data_dir)["history_payloads"], HISTORY
    )
    expected_rounds = f"array_remove(sequence(0, {season.last_played}), 0)"
    audit_expr = f"""struct(
        size(listed) AS entries,
        array_except({expected_rounds}, listed) AS missing_rounds,
        filter({expected_rounds}, r -> size(listed) - size(array_remove(listed, r)) > 1) AS repeated_rounds,
        size(filter(listed, r -> r IS NULL OR r NOT BETWEEN 1 AND {season.last_played})) AS stray_entries)"""
    audited = histories.selectExpr("*", f"{LISTED_ROUNDS} AS listed").selectExpr(
        "athlete_id", "league_id", "payload_id", expand_struct_once(audit_expr)
    )
    return audited.filter(
        "size(missing_rounds) + size(repeated_rounds) + stray_entries > 0"
    )


def scout_code_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every event code in the latest histories or scoring rules, with usage counts and whether it has a rule."""
    tables = Tables(spark, data_dir)
    mentions = (
        payloads.newest_usable(tables["history_payloads"], HISTORY)
        .selectExpr(
            "athlete_id", "league_id", "explode_outer(body.rodadas.scouts) AS scouts"
        )
        .selectExpr("athlete_id", "league_id", "explode(scouts) AS (code, events)")
    )
    # Each athlete has one history in one league, so a staged rollup counts athletes and leagues without COUNT DISTINCT.
    by_athlete = aggregate(
        mentions,
        ["code", "league_id", "athlete_id"],
        "count(*) AS mentions",
        f"sum({number('events')}) AS events",
    )
    sum_exprs = ["sum(mentions) AS mentions", "sum(events) AS events"]
    by_league = aggregate(
        by_athlete, ["code", "league_id"], *sum_exprs, "count(*) AS athletes"
    )
    by_code = aggregate(
        by_league,
        ["code"],
        *sum_exprs,
        "sum(athletes) AS athletes",
        "count(*) AS leagues",
    )
    return by_code.join(tables["scout_weights"], "code", "full").selectExpr(
        "code",
        "weight IS NOT NULL AS known",
        "coalesce(weight, 1D) AS weight",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("mentions", "athletes", "leagues", "events")
        ),
        "coalesce(events, 0D) * coalesce(weight, 1D) + 0D AS weighted_total",
    )


def payload_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition raw payloads by validation result and feed under ``payloads``, then write and return ``quarantine``.

    A rejected payload keeps its raw text and gets a rejection reason. It is ``recovered`` if the same request has a
    newer valid response. Each payload is validated once, and a rerun overwrites all tables.
    """
    output_dir = output_dir or new_scratch_path(spark, "quarantine")
    intake = Intake(Snapshot(spark, output_dir, "payloads"))
    intake.sort_out(Tables(spark, data_dir), newest_only=False)

    def join_rejected_to_latest_valid(feed: Feed) -> DataFrame:
        request_keys = ["request_id", *feed.request[1:]]
        accepted = intake.accepted(feed).withColumnRenamed(
            feed.request[0], "request_id"
        )
        latest_valid = aggregate(
            accepted,
            request_keys,
            "max(struct(fetched_at, payload_id)) AS newest_usable",
        )
        return join_summary(
            intake.rejected().filter(f"feed = '{feed.name}'"),
            latest_valid,
            request_keys,
            "left",
        )

    quarantine = union_by_name(map(join_rejected_to_latest_valid, FEEDS)).selectExpr(
        *"feed payload_id league_id request_id round_id fetched_at reason".split(),
        "coalesce(newest_usable > struct(fetched_at, payload_id), false) AS recovered",
        "payload",
    )
    return Snapshot(spark, output_dir, "quarantine").replace(quarantine)
