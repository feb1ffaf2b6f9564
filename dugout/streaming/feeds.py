"""Streaming ingestion of the three JSON feeds."""

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.positions import IS_LIKELY
from dugout.operators import market
from dugout.operators.history import extract_history_rounds
from dugout.operators.ranking import top_per_key
from dugout.operators.relational import aggregate, union_by_name
from dugout.operators.stats import ATHLETE_ROUND_KEYS
from dugout.rules import LIKELY, SEASON, Season
from dugout.session import run_concurrently
from dugout.sources import payloads
from dugout.sources.payloads import FEEDS, HISTORY, LATEST_PAYLOAD_ORDER
from dugout.sources.scratch import materialize, new_scratch_path
from dugout.sources.storage import StoredTable
from dugout.sources.tables import Tables
from dugout.sources.versions import Versions
from dugout.streaming.live import LiveTable, deduplicate_stream

_HISTORIES_SCHEMA = """athlete_id BIGINT, fetched_at TIMESTAMP, payload_id BIGINT, rounds ARRAY<STRUCT<
    round_id: INT, status: STRING, played: INT, points: DOUBLE, price_open: DOUBLE, mpv_open: DOUBLE>>"""
_QUARANTINE_SCHEMA = """feed STRING, payload_id BIGINT, league_id BIGINT, request_id BIGINT, round_id INT,
    fetched_at TIMESTAMP, reason STRING, payload STRING"""
_LISTINGS_SCHEMA = "athlete_id BIGINT, fetched_at TIMESTAMP, payload_id BIGINT, league_id BIGINT, status STRING"
_HEALTH_SCHEMA = "feed STRING, hour_start TIMESTAMP, payloads BIGINT, unusable BIGINT, failure_rate DOUBLE"


def live_histories(tables: Tables, folder: str, season: Season = SEASON) -> LiveTable:
    """Build the live history table with one row per athlete, so a newer payload replaces all rounds, even if empty.

    The state store holds each athlete's latest valid payload and the IDs of rejected payloads.
    """
    histories = StoredTable(
        Versions(tables.spark, f"{folder}/histories"), ["athlete_id"], _HISTORIES_SCHEMA
    )
    quarantine = StoredTable(
        Versions(tables.spark, f"{folder}/quarantine"),
        ["payload_id"],
        _QUARANTINE_SCHEMA,
    )
    value_cols = ("status", "played", "points", "price_open", "mpv_open")
    rounds_expr = f"collect_list(struct(round_id, {', '.join(value_cols)})) FILTER (WHERE round_id < {season.current_round})"

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        payloads_df = materialize(batch_df)
        rounds_df = extract_history_rounds(
            payloads.parse_usable(payloads_df.filter("reason IS NULL"), HISTORY),
            season.current_round,
        )
        latest_df = aggregate(
            rounds_df,
            ["athlete_id", "fetched_at", "payload_id"],
            f"{rounds_expr} AS rounds",
        )
        rejected_df = payloads.rejected(
            payloads_df.filter("reason IS NOT NULL").drop("reason"), HISTORY
        )
        run_concurrently(
            tables.spark,
            lambda: histories.upsert(latest_df, tag),
            lambda: quarantine.upsert_once(rejected_df, tag),
        )

    def read() -> DataFrame:
        return (
            histories.read()
            .selectExpr("*", "inline(rounds)")
            .select(*ATHLETE_ROUND_KEYS, "payload_id", *value_cols)
        )

    def compact() -> None:
        run_concurrently(tables.spark, histories.compact, quarantine.compact)

    validated_df = payloads.with_rejection_reason(
        tables.stream("history_payloads"), HISTORY
    )
    latest_valid_df = aggregate(
        validated_df.filter("reason IS NULL"),
        ["athlete_id"],
        "max((fetched_at, payload_id, payload)) AS held",
    )
    combined_df = union_by_name(
        [
            latest_valid_df.select("athlete_id", "held.*"),
            deduplicate_stream(validated_df.dropna(subset="reason"), "payload_id"),
        ]
    )
    return LiveTable(combined_df, folder, process_batch, read, compact)


def stream_history_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
) -> DataFrame:
    """Return each athlete's played rounds from their latest valid history payload, quarantining invalid payloads."""
    return live_histories(
        Tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "histories"),
        season,
    ).catch_up()


def live_market_status(tables: Tables, folder: str) -> LiveTable:
    """Build the live market status table.

    Storing each batch's latest two listings per athlete is enough, since they include the latest two overall.
    """
    listings_table = StoredTable(
        Versions(tables.spark, f"{folder}/sightings"),
        ["athlete_id", "payload_id"],
        _LISTINGS_SCHEMA,
    )

    def get_latest_two(listings_df: DataFrame) -> DataFrame:
        return top_per_key(listings_df, ["athlete_id"], LATEST_PAYLOAD_ORDER, 2)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        listings_df = market.sightings(batch_df).select(
            "athlete_id", "fetched_at", "payload_id", "league_id", "status"
        )
        listings_table.upsert(get_latest_two(listings_df).drop("place"), tag)

    def compact() -> None:
        listings_table.replace(get_latest_two(listings_table.read()).drop("place"))

    def read() -> DataFrame:
        with_previous_df = get_latest_two(listings_table.read()).selectExpr(
            "*",
            "lead(status) OVER (PARTITION BY athlete_id ORDER BY place) AS previous_status",
        )
        return with_previous_df.filter("place = 1").selectExpr(
            "athlete_id",
            "league_id",
            "status",
            "previous_status",
            "fetched_at AS seen_at",
            f"previous_status <=> '{LIKELY}' AND NOT {IS_LIKELY} AS ruled_out",
        )

    return LiveTable(
        tables.stream("market_payloads"), folder, process_batch, read, compact
    )


def stream_market_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each athlete's latest and previous status, flagging those who just stopped being likely to play."""
    return live_market_status(
        Tables(spark, data_dir), output_dir or new_scratch_path(spark, "market-status")
    ).catch_up()


def live_feed_health(tables: Tables, folder: str) -> LiveTable:
    """Build the live feed health table.

    The state store holds seen payload IDs and hourly counts. Payload bodies are dropped before any shuffle.
    """
    health = StoredTable(
        Versions(tables.spark, f"{folder}/health"),
        ["feed", "hour_start"],
        _HEALTH_SCHEMA,
    )
    responses_df = union_by_name(
        payloads.with_rejection_reason(tables.stream(feed.table), feed).selectExpr(
            f"'{feed.name}' AS feed",
            "payload_id",
            "fetched_at",
            "reason IS NOT NULL AS is_unusable",
        )
        for feed in FEEDS
    )
    deduplicated_df = deduplicate_stream(responses_df, "feed", "payload_id")
    hourly_df = aggregate(
        deduplicated_df.selectExpr(
            "*",
            "timestamp_seconds(floor(unix_seconds(fetched_at) / 3600) * 3600) AS hour_start",
        ),
        ["feed", "hour_start"],
        "count(*) AS payloads",
        "count_if(is_unusable) AS unusable",
        "count_if(is_unusable) / count(*) AS failure_rate",
    )
    return LiveTable(hourly_df, folder, health.upsert, health.read, health.compact)


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return total and invalid response counts per feed and UTC fetch hour."""
    return live_feed_health(
        Tables(spark, data_dir), output_dir or new_scratch_path(spark, "feed-health")
    ).catch_up()
