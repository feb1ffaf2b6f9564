"""Tests that compare bit-sliced arithmetic with NumPy, and top-k search with brute-force scoring."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from dugout.llm import bit_slices, top_k
from dugout.llm.top_k import BitSlicedIndex
from tests.llm.vectors import INVALID_VECTORS, embeddings, whole
from tests.support import get_executed_plan, values


def brute_force_top_k(rows, queries, k: int) -> list[tuple]:
    results = []
    quantized_rows = whole([row for row in rows if row[0] is not None], 64)
    for query_id, query in whole([row for row in queries if row[0] is not None], 64):
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in quantized_rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def search(spark, rows, queries, k: int, **options) -> list[tuple]:
    hits = BitSlicedIndex.build(embeddings(spark, rows), **options).search(
        embeddings(spark, queries), k
    )
    return values(hits, "query_id", "rank", "vec_id", "score")


def make_random_vectors(num_rows: int, width: int, stddev: float = 0.3) -> list[tuple]:
    rng = np.random.default_rng(2)
    return list(
        zip(
            (rng.permutation(num_rows) - 50).tolist(),
            rng.normal(0, stddev, (num_rows, width)).tolist(),
        )
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(0),
    st.integers(1, 200),
    st.integers(1, 9),
    st.sampled_from([1, 2, 9, 2**20]),
    st.integers(1, 70),
)
def test_bit_sliced_sums_and_top_k_match_numpy(seed, num_rows, width, bound, k):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, bound, (width, num_rows))
    weights = rng.integers(-bound, bound, (3, width))
    eligible = rng.random((3, num_rows)) < 0.8
    sums, bias = bit_slices.SubsetSums(
        bit_slices.to_bit_slices(matrix), run=1 + seed % 8
    ).weighted(weights)
    query_indices, row_indices, biased_scores = bit_slices.select_top_k(
        sums, bit_slices.pack_bitmaps(eligible), k
    )
    scores = biased_scores.astype(np.int64) - bias
    for query, exact_scores in enumerate(weights @ matrix):
        expected = sorted(
            (-exact_scores[row], row) for row in np.flatnonzero(eligible[query])
        )[:k]
        assert (
            sorted(
                zip(
                    -scores[query_indices == query], row_indices[query_indices == query]
                )
            )
            == expected
        )


@pytest.mark.parametrize(
    "spread", [0.01, 0.3, 1e6], ids=["mostly ties", "usual", "large"]
)
def test_search_matches_brute_force(spark, spread):
    rows = make_random_vectors(400, 12, spread)
    assert search(spark, rows, rows[::7], 20) == brute_force_top_k(rows, rows[::7], 20)


def test_results_are_independent_of_block_shard_and_group_sizes(spark, monkeypatch):
    monkeypatch.setattr(top_k, "_SHARD_BYTES", 1500)
    monkeypatch.setattr(top_k, "_GROUP_NUMBERS", 100)
    rows = make_random_vectors(300, 5)
    assert search(spark, rows, rows[:40], 9, block_rows=17) == brute_force_top_k(
        rows, rows[:40], 9
    )


def test_ties_between_duplicate_vectors_are_broken_by_id(spark):
    rows = [
        (vec_id, [1.0, -1.0, 0.5] if vec_id % 3 == 0 else vector)
        for vec_id, vector in make_random_vectors(900, 3)
    ]
    assert search(spark, rows, rows[:30], 20) == brute_force_top_k(rows, rows[:30], 20)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        *enumerate([*INVALID_VECTORS, [], [0.0, 0.0], [-0.001], [1.0, 2.0, 3.0]]),
        *[(20, [0.5, -0.5])] * 2,
        (20, [1.0, 1.0]),
        (None, [9.0, 9.0]),
        (-(2**63), [0.5, -0.5]),
        (2**63 - 1, [0.5, -0.5]),
    ]
    queries = [*rows, (77, [1.0] * 9)]
    assert search(spark, rows, queries, 20) == brute_force_top_k(rows, queries, 20)


def test_returns_no_hits_for_empty_index_empty_queries_or_self_match(spark):
    single_row = [(1, [1.0])]
    assert (
        search(spark, [], single_row, 3)
        == search(spark, single_row, [], 3)
        == search(spark, single_row, single_row, 3)
        == []
    )


def test_saved_index_preserves_scale_and_is_searched_without_a_join(spark, output_dir):
    BitSlicedIndex.build(
        embeddings(spark, [(1, [0.25, 1.0]), (2, [0.5, -1.0])]), output_dir, scale=4
    )
    hits = BitSlicedIndex.load(spark, output_dir).search(
        embeddings(spark, [(9, [1.0, -0.25])])
    )
    assert (
        "Join" not in get_executed_plan(hits)
        and get_executed_plan(hits).count("Exchange") == 3
    )
    assert values(hits, "rank", "vec_id", "score") == [(1, 2, 12), (2, 1, 0)]


def test_searches_multiple_indexes_and_rejects_mismatched_scales(spark, output_dir):
    rows = make_random_vectors(90, 4)
    paths = [f"{output_dir}/{i}" for i in range(4)]
    batches = [rows[:60], [], [*rows[55:], (500, [1.0] * 6)]]
    for batch, path in zip(batches, paths):
        BitSlicedIndex.build(embeddings(spark, batch), path)
    hits = BitSlicedIndex.load(spark, *paths[:3]).search(
        embeddings(spark, rows[::5]), 7
    )
    assert values(hits, *hits.columns) == brute_force_top_k(
        batches[0] + batches[2], rows[::5], 7
    )

    BitSlicedIndex.build(embeddings(spark, rows), paths[3], scale=8)
    with pytest.raises(ValueError, match="scales"):
        BitSlicedIndex.load(spark, *paths).search(embeddings(spark, rows))


def test_rejects_scores_that_overflow_64_bits(spark):
    rows = [(1, [1e9]), (2, [1e9])]
    with pytest.raises(PythonException, match="smaller scale"):
        search(spark, rows, rows, 1)
