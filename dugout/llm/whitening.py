"""PCA whitening of embeddings, using an exact covariance computed from integer sums of squares.

By the polarisation identity, ``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. Spark therefore sums the squared
centred values of each dimension and of each pairwise sum of dimensions, without computing cross products. Integer
arithmetic avoids catastrophic cancellation and makes the result independent of row order and partitioning. Only these
sums, one per pair of dimensions, are collected to the driver for the eigendecomposition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from dugout.llm.quantised import as_padded_matrix, quantise_embeddings
from dugout.llm.training import share, sum_over_tasks
from dugout.operators.relational import aggregate
from dugout.sources.scratch import materialize_as_table
from dugout.sources.tables import small_table

# The covariance matrix takes 128 MB at this many dimensions.
_MAX_DIMENSIONS = 4096
_ENTRIES_PER_CHUNK = 2**16

# Eigenvalues below this fraction of the largest one are treated as rounding noise.
_TOLERANCE = 1e-12

_EXACT_DECIMAL_TYPE = pa.decimal128(38, 0)

# A saved whitener has one row per component, numbered from 1. Row 0 stores the scale and centre.
_MODEL_SCHEMA = """component INT, axis ARRAY<DOUBLE>, variance DOUBLE, explained DOUBLE,
    scale BIGINT, vectors BIGINT, pivot ARRAY<BIGINT>, remainder ARRAY<BIGINT>"""


def _cast_to_safe_dtype(values: np.ndarray, max_result: int) -> np.ndarray:
    """Cast ``values`` to int64 if ``max_result`` fits, otherwise to arbitrary-precision Python integers."""
    return values.astype(np.int64 if max_result < 2**63 else object, copy=False)


@dataclass(frozen=True, eq=False)
class Centre:
    """The exact mean of ``rows`` vectors, stored per dimension as an integer ``pivot`` plus ``remainder / rows``."""

    rows: int
    pivot: np.ndarray
    remainder: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame) -> Centre:
        """Compute the mean of equal-length vectors."""
        entries = vectors.selectExpr("posexplode(vector) AS (dimension, entry)")
        stats = aggregate(
            entries, ["dimension"], "count(*)", "sum(CAST(entry AS DECIMAL(28)))"
        ).collect()
        mean_parts = np.array(
            [divmod(int(total), count) for _, count, total in sorted(stats)], np.int64
        ).reshape(-1, 2)
        return cls(stats[0][1] if stats else 0, *mean_parts.T)

    def shifted(self, vectors: pa.Array) -> np.ndarray:
        """Subtract the pivot from each vector."""
        matrix = as_padded_matrix(vectors, len(self.pivot))
        if matrix.shape[1] > len(self.pivot):
            raise ValueError(
                f"a vector has more than the {len(self.pivot)} dimensions that were fitted"
            )
        return matrix - self.pivot

    def deviations(self, shifted: np.ndarray) -> pa.Array:
        """Return each vector's squared distance from the mean, scaled by ``rows**2`` to make it an integer."""
        abs_bound = self.rows * (int(np.abs(shifted).max(initial=0)) + 1)
        centred = (
            _cast_to_safe_dtype(shifted, shifted.shape[1] * abs_bound**2) * self.rows
            - self.remainder
        )
        return pa.array((centred * centred).sum(axis=1).tolist(), _EXACT_DECIMAL_TYPE)


def _summed_squares(
    batches: Iterator[pa.RecordBatch], centre: Centre
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sums of squares about the pivot.

    Rows with ``first = second`` cover that single dimension, and the others cover the sum of the two dimensions.
    """
    width = len(centre.pivot)
    totals = np.zeros((width, width), object)
    chunk_size = 1 + _ENTRIES_PER_CHUNK // width
    for batch in batches:
        shifted = centre.shifted(batch["vector"])
        shifted = _cast_to_safe_dtype(
            shifted, len(shifted) * (2 * int(np.abs(shifted).max(initial=0))) ** 2
        )
        squares = np.zeros((width, width), shifted.dtype)
        for start in range(0, len(shifted), chunk_size):
            dimensions = shifted[start : start + chunk_size].T.copy()
            for i in range(width):
                pair_sums = dimensions[i:] + dimensions[i]
                pair_sums[0] = dimensions[i]
                squares[i, i:] += np.einsum("ij,ij->i", pair_sums, pair_sums)
        totals += squares
    i, j = totals.nonzero()
    yield pa.record_batch(
        {
            "first": i,
            "second": j,
            "squares": pa.array(list(totals[i, j]), _EXACT_DECIMAL_TYPE),
        }
    )


def polarised_covariance(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """Compute the population covariance of ``vectors``. Only the final division introduces rounding error."""
    partial_sums = vectors.mapInArrow(
        partial(_summed_squares, centre=centre),
        "first LONG, second LONG, squares DEC(38)",
    )
    totals = aggregate(
        partial_sums, ["first", "second"], "sum(squares) AS squares"
    ).toArrow()
    squares = np.zeros((len(centre.pivot),) * 2, object)
    i = totals["first"].to_numpy()
    j = totals["second"].to_numpy()
    squares[i, j] = squares[j, i] = np.array(
        list(map(int, totals["squares"].to_pylist())), object
    )

    # Correct exactly for the offset between each mean and its pivot. The variances are scaled by the squared row count.
    remainder = centre.remainder.astype(object)
    variances = (
        centre.rows * squares
        - (remainder[:, None] + remainder - np.diag(remainder)) ** 2
    )
    diagonal = variances.diagonal()
    twice_covariance = variances - diagonal[:, None] - diagonal
    np.fill_diagonal(twice_covariance, 2 * diagonal)
    return (twice_covariance / (2 * centre.rows**2)).astype(np.float64)


def _deduplicate_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Zero-pad the vectors to ``width`` and drop duplicates."""
    return vectors.selectExpr(
        f"concat(vector, array_repeat(0L, {width} - size(vector))) AS vector"
    ).distinct()


def _whiten_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shifted = shared.value.centre.shifted(batch["vector"])
        projected = shared.value.project(shifted)
        vectors = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * projected.shape[1], projected.ravel()
        )
        deviations = shared.value.centre.deviations(shifted)
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "deviation": deviations, "whitened": vectors}
        )


def _whitened_moments(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> np.ndarray:
    """Return the flattened Gram matrix of the whitened components, augmented with a leading column of ones."""
    moments = np.zeros((len(shared.value.variances) + 1,) * 2)
    for batch in batches:
        projected = shared.value.project(shared.value.centre.shifted(batch["vector"]))
        augmented = np.column_stack([np.ones(len(batch)), projected])
        moments += augmented.T @ augmented
    return moments.ravel()


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """PCA result: unit eigenvectors as columns of ``axes``, their ``variances`` and ``explained`` variance ratios."""

    centre: Centre
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def of(
        cls, centre: Centre, covariance: np.ndarray, num_components: int | None
    ) -> PrincipalComponents:
        """Compute the top ``num_components`` by descending variance, each with its largest-magnitude entry positive."""
        variances, axes = np.linalg.eigh(covariance)
        selected = np.flatnonzero(variances > _TOLERANCE * variances.max(initial=0))[
            ::-1
        ][:num_components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[selected]]
        return cls(
            centre,
            axes[:, selected] * signs,
            variances[selected],
            variances[selected] / covariance.trace(),
        )

    def project(self, shifted: np.ndarray) -> np.ndarray:
        return (
            (shifted - self.centre.remainder / self.centre.rows)
            @ self.axes
            / np.sqrt(self.variances)
        )


class WhiteningDeviation(NamedTuple):
    """Maximum absolute deviation of the whitened ``mean`` from zero and of the ``covariance`` from the identity."""

    mean: float
    covariance: float


@dataclass(frozen=True, eq=False)
class Whitener:
    """Projects embeddings onto ``components`` that are uncorrelated with unit variance on the ``fitted_on`` vectors."""

    components: PrincipalComponents
    scale: int
    fitted_on: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        components: int | None = None,
        scale: int = 256,
        vector_col: str = "embedding",
    ) -> Whitener:
        """Fit the top ``components`` (all by default) to the vectors quantised to multiples of ``1 / scale``.

        Vectors are deduplicated so that frequent ones don't bias the axes. Vectors that are null or contain a null or
        non-finite entry are dropped, and shorter ones are zero-padded. Zero-variance directions cannot be whitened and
        are excluded, so empty input or a single vector yields no components. For equal eigenvalues the basis is
        arbitrary but deterministic. Other columns are ignored.
        """
        vectors = quantise_embeddings(embeddings, scale, vector_col, vector_col).select(
            "vector"
        )
        (width,) = vectors.selectExpr("greatest(max(size(vector)), 1)").first()
        if width > _MAX_DIMENSIONS:
            raise ValueError(
                f"the covariance of {width} dimensions is too large; the limit is {_MAX_DIMENSIONS}"
            )
        deduplicated = materialize_as_table(_deduplicate_vectors(vectors, width))
        centre = Centre.of(deduplicated)
        covariance = (
            polarised_covariance(deduplicated, centre)
            if centre.rows
            else np.zeros((0, 0))
        )
        return cls(
            PrincipalComponents.of(centre, covariance, components), scale, deduplicated
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the whitener to a new Parquet folder at ``path``, so later vectors can be mapped to the same space."""
        pca = self.components
        centre = self.components.centre
        metadata = (
            0,
            None,
            None,
            None,
            self.scale,
            centre.rows,
            centre.pivot,
            centre.remainder,
        )
        numbered_components = enumerate(
            zip(pca.axes.T, pca.variances, pca.explained), 1
        )
        component_rows = [
            (number, *values, None, None, None, None)
            for number, values in numbered_components
        ]
        small_table(spark, [metadata, *component_rows], _MODEL_SCHEMA).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitener:
        """Load a saved whitener. Its parameters are restored bit for bit, but the training vectors are not included."""
        saved = (
            spark.read.schema(_MODEL_SCHEMA)
            .parquet(path)
            .toArrow()
            .sort_by("component")
        )
        (metadata,), pca_rows = saved[:1].to_pylist(), saved[1:]
        centre = Centre(
            metadata["vectors"],
            *(np.array(metadata[field], np.int64) for field in ("pivot", "remainder")),
        )
        axes = (
            pca_rows["axis"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(pca_rows), len(centre.pivot))
            .T
        )
        return cls(
            PrincipalComponents(
                centre,
                axes,
                pca_rows["variance"].to_numpy(),
                pca_rows["explained"].to_numpy(),
            ),
            metadata["scale"],
        )

    def transform(
        self,
        embeddings: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return vec_id, the ``whitened`` vector and its exact ``deviation`` from the mean for each valid vector.

        The deviation is the squared distance multiplied by the squared number of training vectors. Rows are transformed
        independently without a shuffle, so null ids are allowed and duplicate rows are preserved. A whitener fitted on
        empty input has no mean and returns no rows.
        """
        vectors = quantise_embeddings(
            embeddings, self.scale, id_col, vector_col
        ).filter(f"{self.components.centre.rows} > 0")
        schema = f"vec_id {vectors.dtypes[0][1]}, deviation DECIMAL(38), whitened ARRAY<DOUBLE>"
        return vectors.mapInArrow(
            partial(
                _whiten_batches, shared=share(vectors.sparkSession, self.components)
            ),
            schema,
        )

    def identity_error(self) -> float:
        """Return the maximum absolute deviation of the whitened training vectors' covariance from the identity."""
        if self.fitted_on is None:
            raise ValueError(
                "a loaded whitener lacks the vectors that it was fitted on; measure its drift instead"
            )
        return self._departure(self.fitted_on).covariance

    def drift(
        self, embeddings: DataFrame, vector_col: str = "embedding"
    ) -> WhiteningDeviation:
        """Measure how far new embeddings are from zero mean and identity covariance after whitening.

        Use this to decide when to refit. As in ``fit``, invalid and duplicate vectors are dropped. Both deviations are
        zero if there are no valid vectors or no components.
        """
        vectors = quantise_embeddings(embeddings, self.scale, vector_col, vector_col)
        return self._departure(
            _deduplicate_vectors(vectors, len(self.components.centre.pivot))
        )

    def _departure(self, vectors: DataFrame) -> WhiteningDeviation:
        num_components = len(self.components.variances)
        compute_moments = partial(
            _whitened_moments, shared=share(vectors.sparkSession, self.components)
        )
        if (
            not num_components
            or not (
                sums := sum_over_tasks(
                    vectors, (num_components + 1) ** 2, compute_moments
                )
            )[0]
        ):
            return WhiteningDeviation(0.0, 0.0)
        moments = sums.reshape(num_components + 1, -1) / sums[0]
        mean = moments[0, 1:]
        second_moments = moments[1:, 1:]
        return WhiteningDeviation(
            *(
                float(np.abs(error).max())
                for error in (
                    mean,
                    second_moments - np.outer(mean, mean) - np.eye(num_components),
                )
            )
        )
