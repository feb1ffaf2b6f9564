"""Test the CLI, the season's train/eval split, and every query on empty tables."""

import re

import pytest

from dugout.__main__ import main
from dugout.catalog import get_all_queries
from dugout.functions.positions import head_counts
from dugout.rules import Season
from tests.support import get_executed_plan, report, values

# Queries that return a fixed number of rows, even on empty input.
FIXED_ROW_COUNTS = {
    "feature_group_ablation": 6,
    "feature_ranges": 31,
    "points_model_weights": 31,
    "price_model": 1,
    "ridge_penalty_search": 7,
    "target_correlations": 60,
    "walk_forward_backtest": 8,
}


@pytest.mark.parametrize("name", get_all_queries())
def test_query_runs_on_empty_tables_with_scalable_plans(spark, empty_dir, name, plans):
    result_df = get_all_queries()[name](spark, empty_dir)
    for plan in (*plans, get_executed_plan(result_df)):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
    assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(name, 0)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())


def test_cli_passes_options_to_query(spark, tables, output_dir):
    reports = [
        report(a, r, status="Provável", points=float(a))
        for a in (1, 2, 3)
        for r in (4, 5)
    ]
    data_dir = tables(
        round_stats=reports,
        athletes=[{"athlete_id": a, "position": "Meia"} for a in (1, 2, 3)],
    )
    main(
        [
            "form_leaders",
            data_dir,
            "--round",
            "5",
            "--places",
            "2",
            "--save",
            output_dir,
        ]
    )
    assert values(spark.read.parquet(output_dir), "place", "athlete_id") == [
        (1, 3),
        (2, 2),
    ]


def test_default_split_depends_on_target_round():
    assert Season.going_into(12) == Season()
    assert Season.going_into(4) == Season(4, range(2, 3), range(3, 4))
    assert not Season.going_into(2).train_rounds


@pytest.mark.parametrize(
    ("train", "held_out"),
    [(range(2, 11), range(10, 12)), (range(2, 10), range(10, 13))],
)
def test_rejects_split_with_data_leakage(train, held_out):
    with pytest.raises(ValueError, match="round"):
        Season(12, train, held_out)


def test_validates_formation_parameter():
    assert head_counts("5-3-2") == (1, 3, 2, 3, 2)
    with pytest.raises(ValueError, match="defenders"):
        head_counts("2-5-3")
