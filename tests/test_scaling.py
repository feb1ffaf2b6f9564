"""Tests for query plan properties that affect scalability on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from dugout.operators.bloom import apply_bloom_filter
from dugout.operators.ranks import with_ranks
from dugout.operators.relational import aggregate, join_summary
from dugout.operators.shortlist import build_shortlist, prune_across_bands
from dugout.operators.stats import get_latest_stats
from dugout.plans import features, feeds, squads, weekly
from dugout.plans.feeds_sql import BUILD_FEATURE_TABLE
from dugout.sources.scratch import new_scratch_path
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    get_executed_plan,
    settings,
    values,
)


def reports(spark, athlete_id_expr):
    columns = [
        f"{athlete_id_expr} AS athlete_id",
        "CAST(id % 10 AS INT) AS round_id",
        "id AS record_id",
        "'-' AS mpv",
    ]
    return spark.range(30_000).selectExpr(
        *columns, "timestamp_seconds(0) AS recorded_at"
    )


def test_evenly_distributed_reports_are_shuffled_once(spark):
    assert (
        get_executed_plan(get_latest_stats(reports(spark, "id DIV 10"))).count(
            "Exchange"
        )
        == 1
    )


def test_skewed_reports_are_partially_deduplicated_before_shuffle(spark):
    stats_df = get_latest_stats(reports(spark, "IF(id % 3 = 0, -1, id DIV 10)"))
    assert "Partial" in get_executed_plan(stats_df).rpartition("Exchange")[2]
    assert values(stats_df.filter("athlete_id = -1"), "record_id") == list(
        range(29_970, 30_000, 3)
    )


def test_join_summary_splits_skewed_key_across_partitions(spark):
    df = spark.range(200_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS club_id")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_summary(
            df, aggregate(df, ["club_id"], "max(id) AS last"), ["club_id"]
        )
        partition_sizes = (
            joined_df.filter("id <= last")
            .withColumn("task", spark_partition_id())
            .groupBy("task")
            .count()
            .collect()
        )
    assert sum(size for _, size in partition_sizes) == 200_000
    assert max(size for _, size in partition_sizes) < 100_000


@pytest.mark.parametrize("depth", [1, 6, 20])
def test_large_pool_is_pruned_to_bounded_shortlist_at_any_depth(spark, depth):
    offers_df = spark.range(200_000).selectExpr(
        "1 AS pool_id",
        "id AS athlete_id",
        "0 AS slot",
        "pmod(xxhash64(id), 4000) AS cost",
        "xxhash64(id, 1) AS value",
    )
    (size,) = (
        prune_across_bands(
            build_shortlist(offers_df, ["pool_id"], [depth]), ["pool_id"]
        )
        .selectExpr("size(line)")
        .first()
    )
    assert depth <= size <= 25 * depth


def test_histories_are_ranked_and_filtered_before_parsing(spark, small_dir):
    plan = get_executed_plan(feeds.athlete_history(spark, small_dir))
    pre_parse_plan = plan.rpartition("entrou_em_campo")[2]
    assert "Join" in pre_parse_plan
    assert (
        pre_parse_plan.count("WindowGroupLimit") == plan.count("WindowGroupLimit") > 0
    )


def test_coaches_and_unlisted_athletes_are_filtered_before_json_parsing(
    spark, small_dir
):
    pre_parse_plan = get_executed_plan(
        feeds.athlete_history(spark, small_dir)
    ).rpartition("from_json")[2]
    post_scan_plan = pre_parse_plan.partition("FileScan parquet [payload_id")[0]
    assert (
        re.search("BroadcastHashJoin.*LeftSemi", post_scan_plan)
        and "Exchange" not in post_scan_plan
    )


@pytest.mark.parametrize(
    ("words", "most_strays"), [(2**21, 0), (250, 1500), (1, 99_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, words, most_strays
):
    df = spark.range(-50_000, 50_000)
    matched_ids = values(
        apply_bloom_filter(df, df.filter("id % 100 = 0"), "id", words), "id"
    )
    assert [key for key in matched_ids if key % 100 == 0] == list(
        range(-50_000, 50_000, 100)
    )
    assert len(matched_ids) - 1000 <= most_strays


def test_weekly_run_scans_and_validates_each_feed_once(spark, small_dir, plans):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        weekly.payloads_to_squads(spark, small_dir)
    assert [
        "".join(plans).count(f"{feed}_payloads.parquet")
        for feed in ("market", "match", "history")
    ] == [1, 1, 1]
    assert sum("not_an_object" in plan for plan in plans) == 1


def test_wide_rows_are_materialized_once_without_shuffle_when_clubs_are_salted(
    spark, small_dir, plans, monkeypatch
):
    monkeypatch.setattr("dugout.operators.panel._PLAYERS_PER_LANE", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features_df = feeds.build_feature_table(spark, small_dir)
    (feature_plan,) = (plan for plan in plans if "points_mean" in plan)
    post_scan_plan = feature_plan.partition("Bucketed: true")[0]
    assert "SortMergeJoin" in post_scan_plan and "Exchange" not in post_scan_plan
    assert_rows_equal(features_df, run_duckdb_query(small_dir, BUILD_FEATURE_TABLE))


def test_round_values_are_computed_once_and_bucket_count_scales_with_roster(
    spark, small_dir, plans, monkeypatch
):
    roster_size = feeds.market_roster(spark, small_dir).count()
    monkeypatch.setattr(
        "dugout.operators.panel._PLAYERS_PER_BUCKET", bucket_size := roster_size // 20
    )
    features_df = feeds.build_feature_table(spark, small_dir)
    (parse_plan,) = (plan for plan in plans if "lead(" in plan or "scouts#" in plan)
    assert re.search(
        rf"hashpartitioning\(club_id#\w+, lane#\w+, {roster_size // bucket_size}\)",
        parse_plan,
    )
    assert "Exchange" not in parse_plan.partition("from_json")[0]
    assert "Window" not in next(plan for plan in plans if "points_club" in plan)
    assert_rows_equal(features_df, run_duckdb_query(small_dir, BUILD_FEATURE_TABLE))


def test_skewed_group_is_ranked_exactly_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) AS club_id", "xxhash64(id) % 100 AS points"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_ranks(df, "club_id", "points")
    club_window = "OVER (PARTITION BY club_id"
    assert len(ranked_df.inputFiles()) == 8
    assert_rows_equal(
        ranked_df,
        df.selectExpr(
            "*",
            f"row_number() {club_window} ORDER BY points) - 1 AS rank",
            f"count(*) {club_window}) group_size",
        ),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "scouts" not in get_executed_plan(
            features.open_close_values(spark, small_dir)
        )
        selection_plan = get_executed_plan(squads.best_starters(spark, small_dir))
    assert "nickname" not in selection_plan
    assert "EqualTo(round_id,12)" in selection_plan


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")
