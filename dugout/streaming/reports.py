"""Streaming queries over the report log, where corrections and late data can change any earlier result."""

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.numbers import is_in, rounded
from dugout.functions.windows import lead_expr, lag_expr
from dugout.operators.fixtures import CLUB_ROUND_KEYS
from dugout.operators.panel import get_club_members, with_club_salt
from dugout.operators.points_model import (
    FEATURE_GROUPS,
    FEATURES,
    DEFAULT_CATEGORIES,
    DesignMatrix,
    PointsModel,
    encode,
)
from dugout.operators.relational import aggregate, union_by_name
from dugout.operators.stats import ATHLETE_ROUND_KEYS, newest_reports
from dugout.plans.features import build_player_features
from dugout.plans.forecasts import get_model_snapshot, train_and_save
from dugout.rules import FORM_WINDOW_SIZE, SEASON, SEASON_ROUNDS, Season
from dugout.sources.scratch import materialize, new_scratch_path
from dugout.sources.snapshots import Snapshot
from dugout.sources.storage import StoredTable
from dugout.sources.tables import Tables
from dugout.sources.versions import Versions
from dugout.streaming.live import LiveTable

# Player slots per state row for a club and round. Very large clubs are salted across several buckets.
_SEATS = 32

_CLUB_PART_KEYS = [*CLUB_ROUND_KEYS, "part"]
_CLUB_MEANS_SCHEMA = """club_id BIGINT, round_id INT, part BIGINT, athletes BIGINT, appearances BIGINT,
    scored BIGINT, points_club DOUBLE, priced BIGINT, price_open_club DOUBLE"""


def _latest_per_slot_sql(report_expr: str, slot_col: str, slots: range) -> str:
    """Build a SQL aggregate for the maximum ``report_expr`` per slot. State is bounded by the number of slots."""
    max_exprs = ", ".join(
        f"max({report_expr}) FILTER (WHERE {slot_col} = {slot})" for slot in slots
    )
    return f"array_compact(array({max_exprs}))"


def _aggregate_stats_by_athlete(reports_df: DataFrame, value: str) -> DataFrame:
    """Aggregate reports into one state row per athlete, emitting all ``stats`` for each athlete in a batch.

    The state holds the latest report for each round of the season, plus all distinct reports for out-of-range rounds.
    """
    report_expr = f"struct(round_id, recorded_at, record_id, {value})"
    latest_expr = _latest_per_slot_sql(report_expr, "round_id", SEASON_ROUNDS)
    out_of_range_expr = f"collect_set({report_expr}) FILTER (WHERE NOT {is_in('round_id', SEASON_ROUNDS)})"
    return aggregate(
        reports_df,
        ["athlete_id"],
        f"concat({latest_expr}, {out_of_range_expr}) AS stats",
    )


def _explode_stats(batch_df: DataFrame) -> DataFrame:
    """Explode a micro-batch from ``_aggregate_stats_by_athlete`` into the latest report per athlete and round."""
    return newest_reports(batch_df.selectExpr("athlete_id", "inline(stats)"))


def live_athlete_form(
    tables: Tables, folder: str, season: Season = SEASON
) -> LiveTable:
    """Build the live form table, recomputing an athlete's form from state whenever a report for them arrives."""
    schema = "athlete_id BIGINT, rounds BIGINT, last_round INT, points_prev DOUBLE, points_mean DOUBLE"
    form = StoredTable(Versions(tables.spark, f"{folder}/form"), ["athlete_id"], schema)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        recency_rank_expr = (
            "row_number() OVER (PARTITION BY athlete_id ORDER BY round_id DESC) AS age"
        )
        updates_df = aggregate(
            _explode_stats(batch_df).selectExpr("*", recency_rank_expr),
            ["athlete_id"],
            "count(*) AS rounds",
            "max(round_id) AS last_round",
            "max(IF(age = 1, points, NULL)) AS points_prev",
            f"avg(IF(age <= {FORM_WINDOW_SIZE}, points, NULL)) AS points_mean",
        )
        form.upsert(updates_df, tag)

    played_rounds_df = tables.stream("round_stats").filter(
        f"round_id < {season.current_round}"
    )
    return LiveTable(
        _aggregate_stats_by_athlete(played_rounds_df, "points"),
        folder,
        process_batch,
        form.read,
        form.compact,
    )


def stream_athlete_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
) -> DataFrame:
    """Return each athlete's form for the upcoming round: latest points and the mean of their last three rounds."""
    return live_athlete_form(
        Tables(spark, data_dir), output_dir or new_scratch_path(spark, "form"), season
    ).catch_up()


def _assign_club_slots(players_df: DataFrame) -> DataFrame:
    """Assign each player a unique slot (``seat``) within a partition (``part``) of their club."""
    index_expr = (
        "(row_number() OVER (PARTITION BY club_id, lane ORDER BY athlete_id) - 1)"
    )
    part_expr = f"{index_expr} DIV {_SEATS} * lanes + lane AS part"
    slot_expr = f"{index_expr} % {_SEATS} AS seat"
    return with_club_salt(players_df).selectExpr(
        "athlete_id", "club_id", part_expr, slot_expr
    )


def live_club_means(tables: Tables, folder: str) -> LiveTable:
    """Build the live club means table.

    Registered players are assigned slots on the first run. The state holds the latest report per slot and round.
    """
    members = Snapshot(tables.spark, folder, "members")
    if members.version() is None:
        members.replace(_assign_club_slots(get_club_members(tables["athletes"])))
    means = StoredTable(
        Versions(tables.spark, f"{folder}/club_means"),
        _CLUB_PART_KEYS,
        _CLUB_MEANS_SCHEMA,
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        updates_df = aggregate(
            batch_df.selectExpr(*_CLUB_PART_KEYS, "inline(stats)"),
            _CLUB_PART_KEYS,
            "count(*) AS athletes",
            "count_if(played = 1) AS appearances",
            "count(points) AS scored",
            "avg(points) AS points_club",
            "count(price_open) AS priced",
            "avg(price_open) AS price_open_club",
        )
        means.upsert(updates_df, tag)

    def read() -> DataFrame:
        return aggregate(
            means.read(),
            CLUB_ROUND_KEYS,
            "sum(athletes) AS athletes",
            "sum(appearances) AS appearances",
            "try_divide(sum(scored * points_club), sum(scored)) AS points_club",
            "try_divide(sum(priced * price_open_club), sum(priced)) AS price_open_club",
        )

    latest_expr = _latest_per_slot_sql(
        "struct(recorded_at, record_id, played, points, price_open)",
        "seat",
        range(_SEATS),
    )
    reports_df = tables.stream("round_stats").join(members.read(), "athlete_id")
    return LiveTable(
        aggregate(reports_df, _CLUB_PART_KEYS, f"{latest_expr} AS stats"),
        folder,
        process_batch,
        read,
        means.compact,
    )


def stream_club_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return athlete count, appearances, mean points and mean opening price per club and round, after corrections."""
    return live_club_means(
        Tables(spark, data_dir), output_dir or new_scratch_path(spark, "club-means")
    ).catch_up()


def live_price_changes(tables: Tables, folder: str) -> LiveTable:
    """Build the live price change table for closed rounds.

    An athlete's latest round is held only in state until a later opening price closes it.
    """
    schema = """athlete_id BIGINT, round_id INT, next_round INT, price_open DOUBLE, price_close DOUBLE,
        price_change DOUBLE"""
    prices = StoredTable(
        Versions(tables.spark, f"{folder}/prices"), ATHLETE_ROUND_KEYS, schema
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        next_round_expr = lead_expr("round_id")
        price_close_expr = lead_expr("price_open")
        with_next_df = _explode_stats(batch_df).selectExpr(
            *ATHLETE_ROUND_KEYS,
            f"{next_round_expr} AS next_round",
            "price_open",
            f"{price_close_expr} AS price_close",
        )
        change_expr = f"{rounded('price_close - price_open', 2)} AS price_change"
        prices.upsert(
            with_next_df.filter("next_round IS NOT NULL").selectExpr("*", change_expr),
            tag,
        )

    athlete_stats_df = _aggregate_stats_by_athlete(
        tables.stream("round_stats"), "price_open"
    )
    return LiveTable(
        athlete_stats_df, folder, process_batch, prices.read, prices.compact
    )


def stream_price_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each athlete's price change per closed round. A round closes once a later opening price arrives."""
    return live_price_changes(
        Tables(spark, data_dir), output_dir or new_scratch_path(spark, "prices")
    ).catch_up()


def _prepare_scoring(
    tables: Tables, season: Season, model_store: Snapshot, feature_store: Snapshot
) -> None:
    """Save the model and player features, except upcoming-round prices, in one pass over the played rounds."""
    played_rounds_df = tables["round_stats"].filter(
        f"round_id < {season.current_round}"
    )
    upcoming_df = tables["athletes"].selectExpr(
        "athlete_id", f"{season.current_round} AS round_id"
    )
    price_lag_exprs = ", ".join(
        lag_expr("price_open", offset) for offset in range(FORM_WINDOW_SIZE - 1, 0, -1)
    )
    features_df = materialize(
        encode(
            build_player_features(
                tables, season, union_by_name([played_rounds_df, upcoming_df])
            ),
            season,
        )
        .selectExpr(
            *ATHLETE_ROUND_KEYS,
            "split",
            "points",
            *FEATURES,
            f"array({price_lag_exprs}) AS earlier_prices",
        )
        .filter("split != 'eval'")
    )
    if model_store.version() is None:
        train_and_save(
            DesignMatrix(features_df, FEATURES, DEFAULT_CATEGORIES), season, model_store
        )
    feature_store.replace(
        features_df.filter("split = 'test'").drop(
            "round_id", "split", "points", *FEATURE_GROUPS["price"]
        )
    )


def live_points_scoring(
    tables: Tables, folder: str, season: Season = SEASON
) -> LiveTable:
    """Build the live predictions table, saving the model and player features on the first run.

    Features are streamed into state once, alongside each athlete's latest report, so batches need no lookup join.
    """
    model_store = get_model_snapshot(tables.spark, folder)
    feature_store = Snapshot(tables.spark, folder, "players")
    if feature_store.version() is None:
        _prepare_scoring(tables, season, model_store, feature_store)
    model = PointsModel.from_table(model_store.read())
    schema = "athlete_id BIGINT, record_id BIGINT, status STRING, price_open DOUBLE, predicted_raw DOUBLE"
    predictions = StoredTable(
        Versions(tables.spark, f"{folder}/predictions"), ["athlete_id"], schema
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        model_input_df = (
            batch_df.filter("report IS NOT NULL AND form IS NOT NULL")
            .selectExpr("report.*", "form.*")
            .selectExpr(
                "*", "array_compact(array_append(earlier_prices, price_open)) AS prices"
            )
            .selectExpr(
                "*",
                "try_divide(reduce(prices, 0D, (a, b) -> a + b), size(prices)) AS price_open_mean",
            )
        )
        scored_df = model.predict(model_input_df)
        predictions.upsert(
            scored_df.select(
                "athlete_id", "record_id", "status", "price_open", "predicted_raw"
            ),
            tag,
        )

    upcoming_df = tables.stream("round_stats").filter(
        f"round_id = {season.current_round}"
    )
    reports_df = upcoming_df.selectExpr(
        "athlete_id", "struct(recorded_at, record_id, status, price_open) AS report"
    )
    features_df = tables.spark.readStream.schema(feature_store.read().schema).parquet(
        feature_store.path
    )
    combined_df = union_by_name(
        [reports_df, features_df.selectExpr("athlete_id", "struct(*) AS form")]
    )
    latest_df = aggregate(
        combined_df, ["athlete_id"], "max(report) AS report", "max(form) AS form"
    )
    return LiveTable(
        latest_df, folder, process_batch, predictions.read, predictions.compact
    )


def stream_points_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
) -> DataFrame:
    """Predict points for the upcoming round, rescoring with the saved model whenever an athlete's report changes."""
    folder = output_dir or new_scratch_path(spark, "scoring")
    return live_points_scoring(Tables(spark, data_dir), folder, season).catch_up()
