"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from dugout.sources.snapshots import Snapshot
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import get_executed_plan, settings, values

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"


def build_stage_tables(spark, rows, tmp_path):
    docs = documents(spark, rows, SCHEMA).selectExpr(
        "*", "7 AS score", "map('a', 1) AS lang_pred"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "9000000"}):
        original_conf = spark.conf.getAll
        packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
        assert spark.conf.getAll == original_conf
    sequences_df = Snapshot(spark, str(tmp_path / "stages"), "sequences").read()
    assert sum(values(sequences_df, "length")) == sum(values(packed_df, "length"))
    tables = [
        Snapshot(spark, str(tmp_path / "stages"), name).read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.dtypes == docs.dtypes for table in tables)
    return *tables, packed_df


def test_pipeline_applies_stages_in_order(spark, tmp_path):
    langs = dict(enumerate(list(SYLLABLES) * 30, 100))
    clean_rows = [
        (
            doc_id,
            generate_text(doc_id, 400, lang),
            lang,
            "large" if doc_id % 3 else "small",
        )
        for doc_id, lang in langs.items()
    ]
    original = generate_text(1, 4000)
    duplicate_rows = [
        (200, original, "en", "large"),
        (201, original, None, "large"),
        (202, original + " The end.", "en", None),
    ]
    edge_case_rows = [(*row, None, None) for row in EDGE_CASE_ROWS]
    known_lang_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = (
        build_stage_tables(
            spark, clean_rows + duplicate_rows + edge_case_rows, tmp_path
        )
    )

    def count_ids(df):
        return Counter(values(df, "doc_id"))

    assert count_ids(known_lang_df) >= Counter(
        [*langs, 200, 201, 202, 7, 9, 9, 9, None, None]
    )
    assert not count_ids(known_lang_df).keys() & {1, 2, 3, 4}
    assert count_ids(known_lang_df) - count_ids(exact_deduped_df) == Counter(
        [200, 9, None, -(2**63)]
    )
    assert count_ids(exact_deduped_df) - count_ids(near_deduped_df) == Counter([202])
    # One long document gives the null source most of the words, so the other two sources are upsampled to the cap.
    assert {count_ids(mixed_df)[doc_id] for doc_id in langs if doc_id % 3 == 0} == {3}
    assert set(count_ids(mixed_df)) <= set(count_ids(near_deduped_df))
    assert count_ids(packed_df.filter("piece = 0")) == count_ids(mixed_df)


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None)]], ids=["no rows", "only nulls"]
)
def test_empty_or_all_null_input_produces_empty_tables(spark, tmp_path, rows):
    assert all(table.isEmpty() for table in build_stage_tables(spark, rows, tmp_path))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Return edge-case rows that upstream stages would filter out, for testing each stage in isolation."""
    return documents(spark, [(*row, None, None) for row in EDGE_CASE_ROWS], SCHEMA)


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.keep_known_languages, []),
        (
            corpus_pipeline.keep_distinct_texts,
            [2, 3, 4, 5, 6, 7, 8, 9, 9, 2**63 - 1, None],
        ),
        (corpus_pipeline.keep_one_near_copy, [-(2**63), 1, 4, 5, 6, 7, 8, 9, 9, None]),
        (corpus_pipeline.mix_sources, [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
    ],
    ids=["no known language", "distinct texts", "one near copy", "one source"],
)
def test_isolated_stage_returns_expected_edge_case_rows_unchanged(
    spark, odd_docs, stage, ids
):
    result_df = stage(spark, odd_docs, "")
    assert result_df.dtypes == odd_docs.dtypes
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert Counter(rows) <= Counter(odd_docs.collect())


def test_exact_deduplication_shuffles_only_candidate_duplicates(spark):
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id % 399, 200), None, None)
            for doc_id in range(400)
        ],
        SCHEMA,
    )
    anti_join_plan, _, _ = get_executed_plan(
        corpus_pipeline.keep_distinct_texts(spark, docs, "")
    ).partition("LocalTableScan")
    assert "LeftAnti" in anti_join_plan and "Exchange" not in anti_join_plan


def test_isolated_packing_emits_first_piece_for_every_edge_case_row(spark, odd_docs):
    first_pieces = values(
        corpus_pipeline.pack_sequences(spark, odd_docs, "").filter("piece = 0"),
        "doc_id",
        "length",
    )
    assert Counter(doc_id for doc_id, _ in first_pieces) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert [doc_id for doc_id, length in first_pieces if length == 1] == [1, 2, 3, None]


def test_interrupted_run_resumes_without_reusing_stale_snapshots(
    spark, tmp_path, monkeypatch
):
    executed_stages, failing_stages = [], set()

    def make_increment_stage(amount):
        def stage(spark, docs, sf_dir):
            if amount in failing_stages:
                raise InterruptedError
            executed_stages.append(amount)
            return docs.selectExpr(f"id + {amount} AS id")

        return f"plus_{amount}", stage

    def run_pipeline(resume):
        executed_stages.clear()
        return (
            values(
                corpus_pipeline.run(
                    spark, str(tmp_path), str(tmp_path / "stages"), resume
                ),
                "id",
            ),
            executed_stages,
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            make_increment_stage(10),
            make_increment_stage(100),
            make_increment_stage(1000),
        ],
    )
    monkeypatch.setattr(corpus_pipeline, "assemble_sequences", lambda pieces: pieces)
    spark.range(0, 1, 1, 1).write.parquet(str(tmp_path / "documents.parquet"))
    assert run_pipeline(resume=True) == ([1110], [10, 100, 1000])
    assert run_pipeline(resume=True) == ([1110], [])

    spark.range(1, 2, 1, 1).write.mode("append").parquet(
        str(tmp_path / "documents.parquet")
    )
    failing_stages.add(100)
    with pytest.raises(InterruptedError):
        run_pipeline(resume=False)
    failing_stages.clear()
    assert run_pipeline(resume=True) == ([1110, 1111], [100, 1000])
