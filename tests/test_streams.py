"""Tests that streaming queries produce the same final table regardless of arrival order or restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dugout.plans.feeds_sql import PAYLOAD_QUARANTINE
from dugout.plans.forecasts import forecast_points
from dugout.plans.squads import best_starters
from dugout.sources.storage import StoredTable
from dugout.sources.tables import SCHEMAS, Tables
from dugout.streaming import feeds, feeds_sql, reports, reports_sql
from dugout.streaming.requests import live_scenario_answers, stream_scenario_answers
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    run_duckdb_query,
    make_history_round,
    append_table_file,
    payload,
    report,
    random_split_with_duplicates,
    values,
)

MIDFIELDER_FILTER = "athlete_id IN (SELECT athlete_id FROM athletes WHERE position = 'Meia' AND club_id IS NOT NULL)"


@pytest.fixture
def in_three_deliveries(spark, small_dir, tables, output_dir, monkeypatch):
    """Run a query after each of three random input batches. The second run fails after its upsert and is retried."""
    original_upsert = StoredTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    def run(query, streamed, stream_filter="true"):
        data_dir = tables()
        for name in SCHEMAS:
            append_table_file(
                data_dir,
                name,
                run_duckdb_query(
                    small_dir,
                    f"FROM {name} WHERE {f'NOT {stream_filter}' if name in streamed else 1}",
                ),
            )
        batches = {
            name: random_split_with_duplicates(
                run_duckdb_query(small_dir, f"FROM {name} WHERE {stream_filter}"), 3
            )
            for name in streamed
        }
        for batch_index in range(3):
            for name in streamed:
                append_table_file(data_dir, name, batches[name][batch_index])
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(StoredTable, "upsert", upsert_then_fail)
                    query(spark, data_dir, output_dir)
            result = query(spark, data_dir, output_dir)
        return result

    return run


@pytest.mark.parametrize(
    ("query", "streamed", "sql"),
    [
        (
            feeds.stream_market_status,
            ["market_payloads"],
            feeds_sql.STREAM_MARKET_STATUS,
        ),
        (feeds.stream_feed_health, list(SCHEMAS)[:3], feeds_sql.STREAM_FEED_HEALTH),
        (reports.stream_athlete_form, ["round_stats"], reports_sql.STREAM_ATHLETE_FORM),
        (reports.stream_club_means, ["round_stats"], reports_sql.STREAM_CLUB_MEANS),
        (
            reports.stream_price_changes,
            ["round_stats"],
            reports_sql.STREAM_PRICE_CHANGES,
        ),
    ],
    ids=["market status", "feed health", "athlete form", "club means", "price changes"],
)
def test_stream_output_matches_batch_result(
    in_three_deliveries, small_dir, query, streamed, sql
):
    assert_rows_equal(
        in_three_deliveries(query, streamed), run_duckdb_query(small_dir, sql)
    )


def test_history_stream_quarantines_each_bad_payload_once(
    spark, in_three_deliveries, small_dir, output_dir
):
    result = in_three_deliveries(feeds.stream_history_ingest, ["history_payloads"])
    assert_rows_equal(
        result, run_duckdb_query(small_dir, feeds_sql.STREAM_HISTORY_INGEST)
    )
    rejected = run_duckdb_query(
        small_dir,
        f"SELECT * EXCLUDE (recovered) FROM ({PAYLOAD_QUARANTINE}) WHERE feed = 'history'",
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/quarantine/*").select(*rejected.column_names),
        rejected,
    )


def test_each_request_is_answered_once(
    spark, in_three_deliveries, small_dir, output_dir
):
    result = in_three_deliveries(stream_scenario_answers, ["scenarios"])
    expected = best_starters(spark, small_dir).toArrow()
    assert_rows_equal(result.drop("requested_at"), expected)
    assert spark.read.parquet(f"{output_dir}/answers/*").count() == expected.num_rows


def test_scoring_reuses_the_saved_model(
    spark, in_three_deliveries, small_dir, output_dir
):
    result = in_three_deliveries(
        reports.stream_points_scoring, ["round_stats"], stream_filter="round_id = 12"
    )
    columns = ["athlete_id", "predicted_raw"]
    assert_rows_equal(
        result.select(columns),
        forecast_points(spark, small_dir).filter("split = 'test'").select(columns),
        1e-9,
    )
    assert len(list(Path(output_dir, "points_model", "_versions").iterdir())) == 1


def test_backlog_is_processed_in_micro_batches_and_can_be_compacted(
    spark, small_dir, tables, output_dir, monkeypatch
):
    monkeypatch.setattr("dugout.sources.tables._BATCH_BYTES_PER_CORE", 1)
    data_dir = tables()
    for batch in random_split_with_duplicates(
        run_duckdb_query(small_dir, "FROM round_stats"), 4
    ):
        append_table_file(data_dir, "round_stats", batch)
    stream = reports.live_athlete_form(Tables(spark, data_dir), output_dir)
    expected_sql = reports_sql.STREAM_ATHLETE_FORM
    assert_rows_equal(stream.catch_up(), run_duckdb_query(small_dir, expected_sql))
    assert len({Path(file).parent for file in stream.read().inputFiles()}) >= 4
    stream.compact()
    assert_rows_equal(stream.read(), run_duckdb_query(small_dir, expected_sql))
    assert len({Path(file).parent for file in stream.read().inputFiles()}) == 1


@pytest.mark.parametrize(
    ("live_table", "streamed", "sql", "compact_every"),
    [
        (
            feeds.live_market_status,
            "market_payloads",
            feeds_sql.STREAM_MARKET_STATUS,
            1,
        ),
        (reports.live_athlete_form, "round_stats", reports_sql.STREAM_ATHLETE_FORM, 2),
    ],
    ids=["stopped after folding", "folded after a stop"],
)
def test_stream_auto_compacts_output_table(
    in_three_deliveries, small_dir, live_table, streamed, sql, compact_every
):
    def run_query(spark, data_dir, output_dir):
        return live_table(Tables(spark, data_dir), output_dir).catch_up(compact_every)

    result = in_three_deliveries(run_query, [streamed])
    assert_rows_equal(result, run_duckdb_query(small_dir, sql))
    assert len({Path(file).parent for file in result.inputFiles()}) == 2


@pytest.mark.parametrize(
    ("live_table", "table", "key", "kind", "most_rows"),
    [
        (
            feeds.live_histories,
            "history_payloads",
            "payload_id",
            "payload LIKE '%rodadas%]%}'",
            1,
        ),
        (
            feeds.live_market_status,
            "market_payloads",
            "payload_id",
            "payload LIKE '%atleta_id%]%}'",
            400,
        ),
        (reports.live_athlete_form, "round_stats", "record_id", "round_id = 5", 1),
        (reports.live_club_means, "round_stats", "record_id", MIDFIELDER_FILTER, 1),
        (reports.live_price_changes, "round_stats", "record_id", "round_id = 5", 11),
        (
            reports.live_points_scoring,
            "round_stats",
            "record_id",
            f"round_id = 12 AND {MIDFIELDER_FILTER}",
            1,
        ),
        (live_scenario_answers, "scenarios", "scenario_id", "true", 1),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_single_row_batch_does_not_read_or_rewrite_output_table(
    spark, small_dir, tables, output_dir, live_table, table, key, kind, most_rows
):
    data_dir = tables()
    for name in SCHEMAS:
        append_table_file(data_dir, name, run_duckdb_query(small_dir, f"FROM {name}"))
    stream = live_table(Tables(spark, data_dir), output_dir)
    stream.catch_up()
    existing_files = set(Path(output_dir).glob("*/[0-9]*/*.parquet"))
    # Deliberately corrupt the existing files so that any attempt to read them fails.
    for file in existing_files:
        file.write_bytes(b"unreadable")
    append_table_file(
        data_dir,
        table,
        run_duckdb_query(
            small_dir,
            f"SELECT * REPLACE ({2**62} AS {key}) FROM {table} WHERE {kind} LIMIT 1",
        ),
    )
    stream.start(availableNow=True).awaitTermination()
    new_files = set(Path(output_dir).glob("*/[0-9]*/*.parquet")) - existing_files
    assert existing_files
    assert (
        1
        <= spark.read.schema("unused INT").parquet(*map(str, new_files)).count()
        <= most_rows
    )


def test_club_means_match_batch_result_when_large_clubs_are_sharded(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(reports, "_SEATS", 3)
    monkeypatch.setattr("dugout.operators.panel._PLAYERS_PER_LANE", 10)
    assert_rows_equal(
        reports.stream_club_means(spark, small_dir),
        run_duckdb_query(small_dir, reports_sql.STREAM_CLUB_MEANS),
    )


def test_price_changes_include_rounds_outside_the_season(spark, tables):
    prices = [(-1, 0, 9.0), (-1, 1, 1.0), (5, 0, 2.0), (700, 1, 4.0), (700, 0, 9.0)]
    data_dir = tables(
        round_stats=[
            report(1, round_id, hours, price_open=price)
            for round_id, hours, price in prices
        ]
    )
    assert values(
        reports.stream_price_changes(spark, data_dir), "round_id", "price_change"
    ) == [(-1, 1.0), (5, 2.0)]


def test_rounds_missing_from_latest_history_are_deleted(spark, tables, output_dir):
    def ingest_history(hours, *round_ids):
        history_payload = payload(
            {"rodadas": [make_history_round(round_id, 1, 1) for round_id in round_ids]},
            hours,
        )
        return values(
            feeds.stream_history_ingest(
                spark, tables(history_payloads=[history_payload]), output_dir
            ),
            "round_id",
        )

    assert ingest_history(1, 1, 2) == [1, 2]
    assert ingest_history(3) == []
    assert ingest_history(2, 5) == []


def test_feed_health_counts_late_or_duplicate_payloads_once_in_their_event_hour(
    spark, tables, output_dir
):
    valid = payload({"rodadas": []}, hours=0.99)
    malformed = payload("<html>", hours=1)
    feeds.stream_feed_health(
        spark, tables(history_payloads=[valid, malformed, malformed]), output_dir
    )
    data_dir = tables(
        history_payloads=[valid, payload(None)],
        match_payloads=[payload({"rodadas": []}, hours=5.5)],
    )
    health_df = feeds.stream_feed_health(spark, data_dir, output_dir)
    expected = [
        ("history", timestamp_at(0), 2, 1, 0.5),
        ("history", timestamp_at(1), 1, 1, 1.0),
        ("match", timestamp_at(5), 1, 1, 1.0),
    ]
    assert_rows_equal(
        health_df, [dict(zip(health_df.columns, row)) for row in expected]
    )


def test_running_stream_processes_new_files(spark, tables, output_dir):
    stream = reports.live_price_changes(
        Tables(spark, tables(round_stats=[report(1, 1, price_open=5.0)])), output_dir
    )
    query = stream.start()
    try:
        for round_id, expected in ((3, [(1, 3, 2.0)]), (2, [(1, 2, 1.0), (2, 3, 1.0)])):
            tables(round_stats=[report(1, round_id, price_open=4.0 + round_id)])
            query.processAllAvailable()
            assert (
                values(stream.read(), "round_id", "next_round", "price_change")
                == expected
            )
    finally:
        query.stop()
