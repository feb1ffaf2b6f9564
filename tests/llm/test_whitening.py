"""Test whitening against an exact cross-product covariance and a reference SVD."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import PythonException

from dugout.llm import queries
from dugout.llm.whitening import Centre, Whitener, polarised_covariance
from dugout.sources.tables import small_table
from tests.llm.corpus import sort_rows
from tests.llm.vectors import INVALID_VECTORS, embeddings, whole
from tests.support import get_executed_plan, values


def make_correlated_vectors(num_rows: int, width: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    return list(
        enumerate(
            (
                rng.normal(size=(num_rows, width)) @ rng.normal(size=(width, width)) + 3
            ).tolist()
        )
    )


def reference_whitening(
    rows, num_components: int
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the deviations and whitened vectors of the valid rows, and the explained variance ratios."""
    vectors = [vector for _, vector in whole(rows, 256)]
    distinct_vectors = np.array(sorted(set(vectors)), object)
    deviations = (
        (
            len(distinct_vectors) * np.array(vectors, object)
            - distinct_vectors.sum(axis=0)
        )
        ** 2
    ).sum(axis=1)
    mean = distinct_vectors.astype(float).mean(axis=0)
    _, singular_values, axes = np.linalg.svd(
        distinct_vectors.astype(float) - mean, full_matrices=False
    )
    axes *= np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    whitened = (
        (vectors - mean)
        @ axes[:num_components].T
        / singular_values[:num_components]
        * np.sqrt(len(distinct_vectors))
    )
    return (
        deviations.tolist(),
        whitened,
        (singular_values**2 / (singular_values**2).sum())[:num_components],
    )


@pytest.mark.parametrize(("offset", "spread"), [(0, 100), (10**12, 2), (0, 10**12)])
def test_covariance_is_exact_with_large_offsets_and_beyond_int64(spark, offset, spread):
    matrix = (
        np.random.default_rng(1).integers(-spread, spread, (50, 5)) + offset
    ).astype(object)
    centred = matrix - np.array([Fraction(total, 50) for total in matrix.sum(axis=0)])
    vectors_df = small_table(
        spark, [(row,) for row in matrix.tolist()], "vector ARRAY<BIGINT>"
    ).repartition(7)
    assert (
        polarised_covariance(vectors_df, Centre.of(vectors_df))
        == (centred.T @ centred / 50).astype(float)
    ).all()


def test_drops_invalid_vectors_pads_short_vectors_and_deduplicates_for_fit(spark):
    rows = make_correlated_vectors(60, 6)
    rows += [
        *enumerate([*INVALID_VECTORS, [], [0.5, -0.001], *[rows[0][1]] * 40], 100),
        rows[1],
        (None, rows[2][1]),
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    whitener = Whitener.fit(embeddings(spark, rows))
    result_df = whitener.transform(embeddings(spark, rows))
    ids, deviations, whitened = zip(
        *values(result_df, "vec_id", "deviation", "whitened")
    )
    expected = reference_whitening(rows, 6)
    assert (list(ids), list(deviations)) == (
        [vec_id for vec_id, _ in whole(rows, 256)],
        expected[0],
    )
    assert np.array(whitened) == pytest.approx(expected[1], abs=1e-9)
    assert whitener.components.explained == pytest.approx(expected[2])
    assert whitener.components.centre.rows == 62 and whitener.identity_error() < 1e-10


def test_fit_is_identical_across_row_order_and_partitioning(spark):
    rows = make_correlated_vectors(200, 8)
    baseline, reordered = (
        Whitener.fit(embeddings(spark, *layout)).components
        for layout in ((rows, 1), (rows[::-1], 9))
    )
    assert (baseline.axes == reordered.axes).all() and (
        baseline.variances == reordered.variances
    ).all()


def test_handles_equal_eigenvalues_and_drops_zero_variance_components(spark):
    rows = list(
        enumerate(
            [[1.0, 0.0, 5.0], [-1.0, 0.0, 5.0], [0.0, 1.0, 5.0], [0.0, -1.0, 5.0]]
        )
    )
    whitener = Whitener.fit(embeddings(spark, rows), components=4)
    assert (
        whitener.components.explained.tolist() == [0.5, 0.5]
        and whitener.identity_error() < 1e-12
    )
    (unseen_row,) = whitener.transform(
        embeddings(spark, [(9, [3.0, 4.0, 1e9])])
    ).collect()
    assert np.linalg.norm(unseen_row.whitened) == pytest.approx(5 * np.sqrt(2))
    assert unseen_row.deviation == (4 * 256) ** 2 * (25 + (10**9 - 5) ** 2)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (list(enumerate(INVALID_VECTORS)), []),
        ([(1, [2.0]), (2, [2.0])], [(1, 0, []), (2, 0, [])]),
    ],
    ids=["no rows", "no usable row", "one distinct vector"],
)
def test_too_few_vectors_produce_no_components(spark, rows, expected):
    whitener = Whitener.fit(embeddings(spark, rows))
    assert sort_rows(whitener.transform(embeddings(spark, rows)).collect()) == expected
    assert whitener.identity_error() == 0


@pytest.mark.parametrize(
    "rows",
    [make_correlated_vectors(40, 5), [(1, [2.0])], []],
    ids=["usual", "no components", "no rows"],
)
def test_save_and_load_round_trip(spark, output_dir, rows):
    embeddings_df = embeddings(spark, rows, 1)
    fitted = Whitener.fit(embeddings_df, components=3, scale=100)
    fitted.save(spark, output_dir)
    loaded = Whitener.load(spark, output_dir)
    assert (
        loaded.transform(embeddings_df).collect()
        == fitted.transform(embeddings_df).collect()
    )
    assert loaded.components.explained.tolist() == fitted.components.explained.tolist()
    assert max(loaded.drift(embeddings_df)) < 1e-10


def test_drift_measures_mean_and_covariance_shift_of_distinct_vectors(spark):
    whitener = Whitener.fit(
        embeddings(
            spark, list(enumerate([[2.0, 0.0], [-2.0, 0.0], [0.0, 1.0], [0.0, -1.0]]))
        )
    )
    new_vectors = [
        [5.0, 0.0],
        [5.0],
        [-3.0, 0.0],
        [1.0, 1.0],
        [1.0, -1.0],
        *INVALID_VECTORS,
    ]
    assert whitener.drift(
        embeddings(spark, list(enumerate(new_vectors)))
    ) == pytest.approx((1 / np.sqrt(2), 3))
    assert whitener.drift(embeddings(spark, [])) == (0, 0)


def test_rejects_values_too_large_for_exact_arithmetic(spark):
    with pytest.raises(PythonException, match="smaller scale"):
        Whitener.fit(embeddings(spark, [(1, [1e30]), (2, [0.0])]))


def test_whitened_embeddings_query_on_sample_and_empty_input(
    spark, small_dir, tmp_path
):
    embeddings_df = queries.read_table(spark, small_dir, "embeddings")
    _, whitened, explained = reference_whitening(
        values(embeddings_df, "vec_id", "embedding"), 4
    )
    result_df = queries.whitened_embeddings(spark, small_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    actual = result_df.toPandas().sort_values(["vec_id", "component"])
    assert actual.whitened.to_numpy().reshape(-1, 4) == pytest.approx(
        whitened, abs=1e-9
    )
    assert actual.explained.to_numpy() == pytest.approx(
        np.tile(explained, len(whitened))
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-10

    embeddings_df.limit(0).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert not queries.whitened_embeddings(spark, str(tmp_path)).collect()
