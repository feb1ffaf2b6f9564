"""Tests for stored tables, snapshots and the jobs that load them."""

from pathlib import Path

import pytest

from dugout.plans import features, loads
from dugout.plans.features_sql import STATS_CTE
from dugout.rules import Season
from dugout.sources.snapshots import DATABASE_SETTING, Snapshot
from dugout.sources.storage import RoundTable, StoredTable
from dugout.sources.tables import Tables, small_table
from dugout.sources.versions import Versions
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    get_executed_plan,
    report,
    settings,
    read_job_output,
    values,
)

SCHEMA = "id INT, label STRING"


def stop(*_):
    raise InterruptedError


def test_upserts_replace_whole_rows_and_can_be_compacted(spark, output_dir):
    table = StoredTable(Versions(spark, output_dir), ["id"], SCHEMA)
    assert table.read().isEmpty()
    for rows in ([(1, "a"), (2, "b")], [(2, None)], []):
        table.upsert(small_table(spark, rows, SCHEMA))
    table.compact()
    for label in "de":
        table.upsert_once(small_table(spark, [(3, "c"), (1, label)], SCHEMA), "last")
    assert values(table.read(), "id", "label") == [(1, "d"), (2, None), (3, "c")]
    assert [version.tag for version in table.versions.committed()] == [
        "last",
        "full",
        "",
        "",
        "",
    ]


def test_upsert_reads_and_writes_only_affected_partitions(spark, output_dir):
    schema = f"round_id INT, {SCHEMA}"
    table = RoundTable(Versions(spark, output_dir), ["round_id", "id"], schema)
    assert table.read().isEmpty()
    table.upsert(small_table(spark, [(-1, 1, "a"), (2, 1, "b"), (2, 2, "c")], schema))
    unaffected_files = {
        file: file.read_bytes()
        for file in Path(output_dir).glob("*/round=-1/*.parquet")
    }
    # Temporarily corrupt the unaffected partition so that any attempt to read it fails.
    for file in unaffected_files:
        file.write_bytes(b"unreadable")
    table.upsert(small_table(spark, [(2, 2, None), (10, 1, "d")], schema))
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert set(Path(output_dir).glob("*/round=-1/*.parquet")) == set(unaffected_files)
    assert values(table.read(), "round_id", "id", "label") == [
        (-1, 1, "a"),
        (2, 1, "b"),
        (2, 2, None),
        (10, 1, "d"),
    ]
    assert "Exchange" not in get_executed_plan(table.read())


@pytest.mark.parametrize("kind", [Snapshot, StoredTable])
def test_failed_write_leaves_table_unchanged(spark, output_dir, kind):
    table = (
        kind(spark, output_dir, "ids")
        if kind is Snapshot
        else kind(Versions(spark, output_dir), ["id"], "id LONG")
    )
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(spark.range(8).filter("id < 7 OR raise_error('stopped') IS NULL"))
    assert values(table.read(), "id") == [0, 1, 2]
    table.replace(table.read().filter("id > 5"))
    assert table.read().isEmpty()


def test_snapshot_is_visible_only_after_commit_and_moves_no_files(spark, output_dir):
    snapshot = Snapshot(spark, output_dir, "ids", as_of_round=3)
    uncommitted_writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{snapshot.versions.path}/000000001-stopped")
    with pytest.raises(FileNotFoundError):
        snapshot.read()
    previous_df = snapshot.replace(spark.range(4), tag="other settings")
    files = set(Path(output_dir).rglob("*"))
    snapshot.replace(spark.range(2), tag="these settings")
    assert (
        snapshot.version("these settings")
        == snapshot.version()
        != snapshot.version("other settings")
    )
    assert values(snapshot.read(), "id") == [0, 1]
    assert files < set(Path(output_dir).rglob("*")) and previous_df.count() == 4


@pytest.mark.parametrize("as_of_round", [None, 3])
def test_catalog_exposes_one_complete_version_after_any_failure(
    spark, output_dir, monkeypatch, as_of_round
):
    snapshot = Snapshot(
        spark, f"{output_dir}/it's here", f"ids_{as_of_round}".lower(), as_of_round
    )
    with settings(spark, {DATABASE_SETTING: "default"}):
        snapshot.replace(spark.range(3))
        with pytest.raises(Exception, match="stopped"):
            snapshot.replace(
                spark.range(8).filter("id < 7 OR raise_error('stopped') IS NULL")
            )
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Snapshot, "publish", stop)
            snapshot.replace(spark.range(5))
        assert (spark.table(snapshot.name).count(), snapshot.read().count()) == (3, 5)
        snapshot.replace(spark.range(1).selectExpr("id", "'new' AS label"))
    assert values(spark.table(snapshot.name), "id", "label") == [(0, "new")]


def test_load_resumes_from_first_uncommitted_batch(spark, tables, output_dir):
    first_batch = [report(1, 1, hours=5, points=1.0), report(2, 1, hours=5, points=2.0)]
    loads.round_stats_upsert(spark, tables(round_stats=first_batch), output_dir)
    second_batch = [
        report(1, 1, hours=4, points=9.0, load_week=2),
        report(2, 1, hours=5, load_week=2),
        report(1, 2),
    ]
    data_dir = tables(round_stats=second_batch)
    expected = [(1, 1, 1.0), (1, 2, None), (2, 1, None)]
    assert (
        values(
            loads.round_stats_upsert(spark, data_dir, output_dir),
            "athlete_id",
            "round_id",
            "points",
        )
        == expected
    )

    table = loads.stats_table(spark, output_dir)
    assert [
        version.tag.partition("_")[0] for version in table.versions.committed()
    ] == ["week2", "week1"]
    partitions_before = table.partitions()
    loads.merge_delivery(
        table, Tables(spark, data_dir)["round_stats"].filter("load_week = 2"), [1, 2]
    )
    assert table.partitions() == partitions_before


def test_only_reports_with_duplicate_keys_in_a_week_are_shuffled_or_sorted(
    spark, tables, plans
):
    unique_reports = [report(athlete_id, 1, points=1.0) for athlete_id in (1, 2)]
    repeated_report = report(3, 1, points=3.0)
    duplicates = [
        repeated_report,
        repeated_report,
        report(4, 1, hours=2),
        report(4, 1, hours=1, points=4.0),
    ]
    data_dir = tables(
        round_stats=[*unique_reports, *duplicates, report(1, 2, points=5.0)]
    )
    result = values(
        loads.round_stats_upsert(spark, data_dir), "athlete_id", "round_id", "points"
    )
    assert result == [(1, 1, 1.0), (1, 2, 5.0), (2, 1, 1.0), (3, 1, 3.0), (4, 1, None)]

    staging_plan, *merge_plans = (plan for plan in plans if "scouts" in plan)
    post_filter_plan, bloom_filter, _ = staging_plan.partition("LeftAnti")
    assert (
        bloom_filter
        and "Exchange" not in post_filter_plan
        and "Sort" not in post_filter_plan
    )
    assert len(merge_plans) == 2 and not any("Exchange" in plan for plan in merge_plans)


def test_merge_scans_partitions_once_to_compare_and_once_to_rewrite(
    spark, tables, output_dir, monkeypatch
):
    first_batch = [
        report(athlete_id, round_id, hours=5, load_week=1)
        for athlete_id in (1, 2)
        for round_id in (1, 2)
    ]
    late_batch = [
        report(1, 1, hours=6, points=1.0, load_week=3),
        report(1, 2, hours=4, points=2.0, load_week=3),
    ]
    reports_df = Tables(
        spark, tables(round_stats=[*first_batch, *late_batch, report(1, 3)])
    )["round_stats"]
    table = loads.stats_table(spark, output_dir)
    df_class = type(reports_df)
    scans = []
    loads.merge_delivery(table, reports_df.filter("load_week = 1"), [1, 2])
    partitions_before = table.partitions()
    original_write = df_class.write.fget

    def record_scans(df):
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        scans.extend(
            leaves.apply(n).relation().location().rootPaths().toString()
            for n in range(leaves.size())
        )
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(record_scans))
    loads.merge_delivery(table, reports_df.filter("load_week = 3"), [1, 2, 3])
    assert [
        sum(partitions_before[round_id] in scan for scan in scans)
        for round_id in (1, 2)
    ] == [2, 1]
    assert table.partitions()[2] == partitions_before[2]
    expected = [(1, 1, 1.0), (1, 2, None), (1, 3, None), (2, 1, None), (2, 2, None)]
    assert values(table.read(), "athlete_id", "round_id", "points") == expected


def test_merge_handles_duplicates_nulls_and_empty_input(spark, tables, output_dir):
    first_batch = [
        report(None, 1, hours=5, points=1.0),
        report(1, 1, points=2.0),
        report(2, 1, points=3.0, recorded_at=None),
    ]
    late_batch = [
        report(None, 1, points=4.0),
        report(1, 1, points=5.0, recorded_at=None),
        report(2, 1, points=6.0),
    ]
    data_dir = tables(
        round_stats=first_batch + [row | {"load_week": 2} for row in late_batch] * 2
    )
    result = loads.round_stats_upsert(spark, data_dir, output_dir)
    assert values(result, "athlete_id", "points") == [
        (1, 2.0),
        (2, 6.0),
        (None, 1.0),
        (None, 4.0),
    ]
    table = loads.stats_table(spark, output_dir)
    partitions_before = table.partitions()
    for no_match_predicate in ("load_week = 3", "false"):
        loads.merge_delivery(
            table,
            Tables(spark, data_dir)["round_stats"].filter(no_match_predicate),
            [1],
        )
    assert table.partitions() == partitions_before


def test_round_partitions_are_written_without_sorting(spark, output_dir):
    table = RoundTable(Versions(spark, output_dir), ["id"], "id BIGINT, round_id INT")
    conf_before = spark.conf.getAll
    table.replace_rounds(spark.range(30).selectExpr("id", "int(id % 3) AS round_id"))
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    write_plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in write_plan and "Sort" not in write_plan
    assert spark.conf.getAll == conf_before
    assert values(table.read([1]), "id") == list(range(1, 30, 3))


@pytest.mark.parametrize("is_form", [False, True], ids=["stats", "form"])
def test_incremental_load_matches_rebuild_after_late_files_skipped_weeks_and_failures(
    spark, tables, output_dir, monkeypatch, is_form
):
    def load_and_verify(upcoming_round, *new_reports):
        data_dir = tables(round_stats=list(new_reports))
        if is_form:
            loads.incremental_form_refresh(
                spark, data_dir, output_dir, Season.going_into(upcoming_round)
            )
        else:
            loads.round_stats_upsert(spark, data_dir, output_dir)
        columns = [
            "athlete_id",
            "round_id",
            "record_id",
            "points",
            *["points_mean", "price_close"] * is_form,
        ]
        table = (loads.form_table if is_form else loads.stats_table)(spark, output_dir)
        assert_rows_equal(
            table.read().select(columns),
            run_duckdb_query(data_dir, f"WITH {STATS_CTE} FROM stats").select(columns),
        )

    def make_round_report(round_id):
        return report(1, round_id, points=float(round_id), price_open=float(round_id))

    load_and_verify(10, make_round_report(8), make_round_report(9))
    load_and_verify(12, make_round_report(10), make_round_report(11))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RoundTable, "upsert", stop)
        load_and_verify(
            12, report(1, 8, hours=1, points=-9.0), report(2, 8, points=2.0)
        )
    load_and_verify(12)


def test_snapshot_rewrite_is_idempotent_and_leaves_other_rounds_unchanged(
    spark, small_dir, output_dir
):
    result = loads.snapshot_backfill(spark, small_dir, output_dir).toArrow()
    snapshots = {
        as_of: Snapshot(spark, output_dir, "form_snapshots", as_of)
        for as_of in (10, 11, 12)
    }
    versions_before = {
        as_of: snapshot.version() for as_of, snapshot in snapshots.items()
    }
    loads.write_form_snapshot(Tables(spark, small_dir)["round_stats"], output_dir, 11)
    assert [
        snapshot.version() == versions_before[as_of]
        for as_of, snapshot in snapshots.items()
    ] == [True, False, True]
    assert all("as_of_round=11" in path for path in snapshots[11].read().inputFiles())
    assert_rows_equal(spark.table(snapshots[11].publish()), result)


def test_incremental_refresh_matches_rebuild_and_is_idempotent(
    spark, small_dir, output_dir
):
    assert not loads.incremental_form_refresh(spark, small_dir, output_dir).isEmpty()
    assert loads.incremental_form_refresh(spark, small_dir, output_dir).isEmpty()
    columns = "athlete_id, round_id, record_id, points_mean, price_close"
    expected = run_duckdb_query(
        small_dir, f"WITH {STATS_CTE} SELECT {columns} FROM stats"
    )
    assert_rows_equal(
        loads.form_table(spark, output_dir).read().select(*expected.column_names),
        expected,
    )


def test_many_and_unusual_scout_codes_share_one_table_overwritten_on_rerun(
    spark, tables, output_dir
):
    counts = {
        "ZZ": 1.0,
        "zz": 2.0,
        "z'z.`é": 3.0,
        "": 4.0,
        "ZZ_MEAN": 5.0,
        **{f"N{n}": float(n) for n in range(245)},
    }
    superseded_report = report(1, 1, hours=-1, scouts={"GONE": 1})
    data_dir = tables(
        round_stats=[superseded_report, report(1, 1, scouts=counts), report(1, 12)]
    )
    result = features.extra_scout_features(spark, data_dir, output_dir)
    assert dict(values(result.filter("round_id = 12"), "code", "events_mean")) == counts
    wide_df = read_job_output(spark, output_dir, "extra_scouts")
    assert (wide_df.count(), len(wide_df.columns)) == (2, 502)

    assert features.extra_scout_features(
        spark, tables(round_stats=[report(1, 1, hours=1)]), output_dir
    ).isEmpty()
    assert read_job_output(spark, output_dir, "extra_scouts").columns == [
        "athlete_id",
        "round_id",
    ]
