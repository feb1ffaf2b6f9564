"""Tests that validate the corpus queries on sample tables against reference SQL and held-out labels."""

import re

import duckdb
import pyarrow as pa
import pytest

from dugout.llm import queries, queries_sql
from dugout.llm.__main__ import main
from tests.support import assert_rows_equal, get_executed_plan


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


@pytest.mark.parametrize(
    ("query", "sql", "in_the_jvm"),
    [
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS, True),
        (queries.source_mix, queries_sql.SOURCE_SIZES, True),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES, False),
        (queries.quality_verdicts, queries_sql.QUALITY_MEASUREMENTS, False),
        (queries.whitened_embeddings, queries_sql.EMBEDDING_DEVIATIONS, False),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS, False),
    ],
    ids=[
        "exact duplicates",
        "source mix",
        "archived pages",
        "quality verdicts",
        "whitening",
        "nearest embeddings",
    ],
)
def test_query_matches_reference_sql_and_avoids_expensive_operators(
    spark, small_dir, query, sql, in_the_jvm, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(get_executed_plan(df)) or get_writer(df)),
    )
    expected = run_duckdb_query(small_dir, sql)
    result_df = query(spark, small_dir)
    assert_rows_equal(result_df.select(expected.column_names), expected)
    forbidden_pattern = "Cartesian|NestedLoop|BatchEvalPython" + (
        "|Python|Arrow|Pandas|RDD" if in_the_jvm else ""
    )
    assert not re.search(
        forbidden_pattern, "".join([*plans, get_executed_plan(result_df)])
    )


def test_cli_saves_query_result(spark, small_dir, output_dir):
    main(["simhash_components", small_dir, "--save", output_dir])
    saved_df = spark.read.parquet(output_dir).where(
        "fingerprint RLIKE '^[0-9a-f]{16}$' AND component_id <= doc_id"
    )
    assert_rows_equal(
        saved_df.select("doc_id"),
        run_duckdb_query(small_dir, "SELECT doc_id FROM documents"),
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = queries.language_predictions(spark, medium_dir).toPandas()
    labeled = predictions.merge(
        run_duckdb_query(medium_dir, "SELECT doc_id, lang FROM documents").to_pandas(),
        how="right",
    )
    assert labeled.held_out.mean() == pytest.approx(1 / 4, abs=0.05)
    assert (labeled.lang == labeled.lang_pred)[labeled.held_out].mean() > 0.99


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, medium_dir
):
    predictions = queries.toxicity_scores(spark, medium_dir).toPandas()
    assert predictions.held_out.mean() == pytest.approx(1 / 5, abs=0.05)
    labeled = predictions[predictions.held_out].merge(
        run_duckdb_query(medium_dir, "FROM labels").to_pandas()
    )
    assert labeled.predicted[labeled.toxic == 1].mean() > 0.6
    assert labeled.predicted[labeled.toxic == 0].mean() < 0.03


def test_quality_rules_drop_low_quality_and_keep_high_quality_documents(
    spark, medium_dir
):
    labeled = (
        queries.quality_verdicts(spark, medium_dir)
        .toPandas()
        .merge(run_duckdb_query(medium_dir, "FROM labels").to_pandas())
    )
    assert not labeled.kept[labeled.base_failed | (labeled.quality == 0)].any()
    assert labeled.kept[~labeled.base_failed & (labeled.quality == 1)].all()
