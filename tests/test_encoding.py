"""Tests for categorical encoding, scaling, column patterns and per-competition features, using hand-computed rows."""

import pytest

from dugout.functions.names import columns_matching
from dugout.operators.categories import CategoryEncoder
from dugout.operators.scaler import Bounds, Scaler
from dugout.plans import archive, model_studies
from dugout.sources.snapshots import Snapshot
from dugout.sources.tables import small_table
from tests.support import assert_rows_equal, report, read_job_output, values


def test_reloaded_encoder_encodes_new_rows_with_explicit_and_inferred_categories(
    spark, output_dir
):
    schema = "id INT, `odd.name` STRING, club_id BIGINT, status STRING, note STRING"
    spellings = ["🧤", "meia", "Meia", "MEIA", "", "\uffff", "it's \\", None, "Meia"]
    train_df = small_table(
        spark,
        [(0, name, 7 + n % 2, "x", None) for n, name in enumerate(spellings)],
        schema,
    )
    fitted = CategoryEncoder.fit(
        train_df,
        {"odd.name": None, "club_id": None, "status": ["b", "a"], "note": None},
    )
    loaded = CategoryEncoder.from_table(
        Snapshot(spark, output_dir, "categories").replace(fitted.to_table(spark))
    )
    assert loaded == fitted
    assert loaded.by_column["odd.name"] == (
        "",
        "MEIA",
        "Meia",
        "it's \\",
        "meia",
        "\uffff",
        "🧤",
    )

    new_df = small_table(
        spark,
        [(1, "", 8, "a", "new"), (2, "Meia ", 9, "x", None), (3, *[None] * 4)],
        schema,
    )
    vectors = sorted(
        tuple(row)[:1] + tuple(row)[5:]
        for row in loaded.with_flag_lists(new_df).collect()
    )
    zero_vectors = [0] * 7, [0, 0], [0, 0], []
    assert vectors == [
        (1, [1, 0, 0, 0, 0, 0, 0], [0, 1], [0, 1], []),
        (2, *zero_vectors),
        (3, *zero_vectors),
    ]
    encoded_rows = values(loaded.with_flag_columns(new_df), "id", *loaded.flags())
    assert encoded_rows == [(key, *sum(flags, [])) for key, *flags in vectors]


def test_encoder_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="too many"):
        CategoryEncoder.fit(spark.range(10_001), {"id": None})


def test_reloaded_scaler_scales_and_unscales_new_rows_without_clipping(
    spark, output_dir
):
    schema = "id INT, points DOUBLE, flat INT, unknown DOUBLE"
    train_df = small_table(
        spark, [(0, -2.0, 5, None), (0, 6.0, 5, None), (0, None, None, None)], schema
    )
    saved_df = Snapshot(spark, output_dir, "scaler").replace(
        Scaler.fit(train_df, train_df.columns[1:]).to_table(spark)
    )
    scaler = Scaler.from_table(saved_df)
    new_df = small_table(spark, [(1, 10.0, 7, 1.0), (2, None, 5, None)], schema)
    scaled_df = scaler.scale(new_df)
    assert values(scaled_df, *new_df.columns) == [
        (1, 1.5, 2.0, None),
        (2, None, 0.0, None),
    ]
    assert values(
        scaler.unscale(scaled_df.drop("unknown")), "id", "points", "flat"
    ) == [(1, 10.0, 7), (2, None, 5)]
    assert values(
        scaler.unscale(scaled_df, points=Bounds(-10.0, 10.0)), "points", "flat"
    ) == [(20.0, 7), (None, 5)]


def test_unscaling_is_correct_with_training_bounds_but_not_full_table_bounds(
    spark, tables
):
    points_by_round = {1: -10.0, 2: 0.0, 3: 10.0, 10: 5.0, 11: 30.0}
    data_dir = tables(
        round_stats=[
            report(1, round_id, points=points)
            for round_id, points in points_by_round.items()
        ],
        athletes=[{"athlete_id": 1, "club_id": 1}],
        club_matches=[
            {"match_id": round_id, "round_id": round_id, "home_club_id": 1}
            for round_id in (2, 3, 10)
        ],
    )
    result = model_studies.unscaled_predictions(spark, data_dir)
    assert values(
        result, "bounds", "low", "high", "points_scaled", "points_restored"
    ) == [
        ("table", -10, 30, 0.5, 10),
        ("train", 0, 10, 0.5, 5),
    ]


def test_columns_matching_requires_full_match_and_rejects_unknown_names(spark):
    df = spark.sql(
        "SELECT 1 points, 2 extra_zz, 3 extra_zz_mean, 4 scout_g_mean, 5 points_mean, 6 `a+b`"
    )
    matched = columns_matching(
        df, ["points_mean", "a+b", ".*_mean", "nothing_.*", "points"]
    )
    assert matched == ("points_mean", "a+b", "extra_zz_mean", "scout_g_mean", "points")
    with pytest.raises(ValueError, match="point_mean"):
        columns_matching(df, ["point_mean"])


def test_features_are_computed_independently_per_competition(spark, output_dir):
    schema = "cup STRING, athlete_id INT, round_id INT, club_id INT, points DOUBLE, price_open DOUBLE, scout_g DOUBLE"
    north = [
        ("north", 1, 1, 5, 2.0, 10.0, 8.0),
        ("north", 1, 3, 5, 4.0, 11.0, None),
        ("north", 2, 1, 5, 6.0, 1.0, 0.0),
    ]
    null_cup = [(None, 1, 1, 5, 50.0, 20.0, 0.0), (None, 1, 2, None, 70.0, 30.0, 0.0)]
    archive.store_archive_features(small_table(spark, north, schema), [], output_dir)
    expected = read_job_output(spark, output_dir, "archive_features")
    combined_df = archive.store_archive_features(
        small_table(spark, north * 2 + null_cup, schema), ["cup"], output_dir
    )
    assert_rows_equal(
        read_job_output(spark, output_dir, "archive_features")
        .filter("cup = 'north'")
        .drop("cup"),
        expected,
    )
    assert values(
        combined_df,
        *"cup athlete_id round_id points_prev price_mean points_club scout_g_mean".split(),
    ) == [
        ("north", 1, 1, None, 11, 4, None),
        ("north", 1, 3, 2, 11, 4, 8),
        ("north", 2, 1, None, None, 4, None),
        (None, 1, 1, None, 30, 50, None),
        (None, 1, 2, 50, 30, None, 0),
    ]


def test_archive_is_scanned_once(spark, tmp_path, output_dir, plans):
    columns = (
        "id % 2 AS cup",
        "id % 5 AS athlete_id",
        "id AS round_id",
        "1 AS club_id",
        "1D AS points",
        "2D price_open",
    )
    spark.range(20).selectExpr(*columns, "0D AS goals").write.parquet(
        str(tmp_path / "seasons")
    )
    seasons_df = spark.read.parquet(str(tmp_path / "seasons")).withColumnRenamed(
        "goals", "scout_g"
    )
    assert archive.store_archive_features(seasons_df, ["cup"], output_dir).count() == 20
    assert (
        sum(
            "FileScan" in line and "goals#" in line
            for plan in plans
            for line in plan.splitlines()
        )
        == 1
    )


def test_club_means_include_null_keys_and_conflicting_rows_in_same_round(spark):
    schema = "`the cup` STRING, athlete_id INT, round_id INT, club_id INT, points DOUBLE, price_open DOUBLE"
    first_round = [
        (None, 1, 1, 5, 1.0, 1.0),
        (None, 1, 1, 5, 1.0, 2.0),
        (None, None, 1, 5, 7.0, 1.0),
    ]
    other_rows = [
        (None, 2, None, 5, 4.0, None),
        (None, 3, None, 5, None, None),
        (None, 4, 1, None, 9.0, 1.0),
    ]
    result = archive.build_competition_features(
        small_table(spark, first_round * 2 + other_rows, schema), ["the cup"]
    )
    expected = [
        (1, 1, 3),
        (1, 1, 3),
        (2, None, 4),
        (3, None, 4),
        (4, 1, None),
        (None, 1, 3),
    ]
    assert values(result, "athlete_id", "round_id", "points_club") == expected
    assert archive.build_competition_features(
        small_table(spark, [], schema), ["the cup"]
    ).isEmpty()
