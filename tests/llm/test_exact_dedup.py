"""Tests for chunk-based exact deduplication against a reference that groups by full text."""

from collections import defaultdict
from hashlib import sha256

import pytest

from dugout.llm.exact_dedup import (
    build_chunk_store,
    drop_exact_duplicates,
    find_exact_duplicates,
    group_recipes,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import values

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    results = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = sha256(text.encode()).hexdigest()
        results += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return sort_rows(results)


def test_only_identical_texts_are_grouped(spark):
    text_a = generate_text(1, 900)
    text_b = generate_text(2, 900)
    near_duplicates = [
        LONG_TEXT,
        LONG_TEXT + " ",
        LONG_TEXT[:-1],
        f"{text_a}\n{text_b}\n",
        f"{text_b}\n{text_a}\n",
        "one",
        "One.",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(near_duplicates, 100),
        *((doc_id, text_a) for doc_id in range(200, 230)),
    ]
    assert values(
        find_exact_duplicates(documents(spark, rows)), *RESULT_COLUMNS
    ) == reference_dedup(rows)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS * 2).withColumnsRenamed(
        {"doc_id": "id", "text": "body"}
    )
    deduplicated_df = drop_exact_duplicates(docs_df, doc_id="id", text="body")
    assert deduplicated_df.columns == docs_df.columns
    dropped_rows = [
        (1, None),
        (None, None),
        (None, generate_text(9, 60)),
        (-(2**63), generate_text(12, 60)),
    ]
    assert values(deduplicated_df, "id", "body", "row") == sort_rows(
        (*row, "extra") for row in set(EDGE_CASE_ROWS) - set(dropped_rows)
    )


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    text = generate_text(1, 3000)
    rows = [
        (1, text),
        (2, f"A new start. {text}"),
        (3, None),
        (4, "x" * 5000),
        (5, "\n..\0c\0n\0\r\n🧤" * 99),
    ]
    store = build_chunk_store(documents(spark, rows), chunk_bytes=200)
    chunks = {bytes(chunk_id): chunk for chunk_id, chunk in store.chunks.collect()}
    recipes = {
        row.doc_id: list(map(bytes, row.recipe)) for row in store.recipes.collect()
    }
    assert {
        doc_id: "".join(map(chunks.get, recipe)) for doc_id, recipe in recipes.items()
    } == {**dict(rows), 3: ""}
    assert len(recipes[1]) > 30
    assert len(set(recipes[1]) ^ set(recipes[2])) <= 3


def test_texts_with_many_sentences_are_compared_in_full(spark):
    docs_df = spark.range(3).selectExpr(
        "id AS doc_id", "concat(repeat('Ab. Cd.', 100000), least(id, 1)) AS text"
    )
    assert values(
        find_exact_duplicates(docs_df, chunk_bytes=4), "doc_id", "keep_id"
    ) == [(0, 0), (1, 2), (2, 2)]


def test_hash_collisions_do_not_merge_different_texts(spark):
    rows = [(doc_id, f"text {doc_id % 22}") for doc_id in range(30)]
    assert len({sha256(f"0:{text}".encode()).digest()[0] for _, text in rows}) < 22
    store = build_chunk_store(documents(spark, rows), id_bytes=1)
    assert values(group_recipes(store.recipes), *RESULT_COLUMNS) == reference_dedup(
        rows
    )


def test_raises_on_unresolvable_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr("dugout.llm.exact_dedup._SALTS", 2)
    with pytest.raises(ValueError, match="too short"):
        build_chunk_store(
            documents(spark, [(doc_id, str(doc_id)) for doc_id in range(300)]),
            id_bytes=1,
        )


def test_handles_empty_input(spark):
    assert not drop_exact_duplicates(documents(spark, [])).collect()
