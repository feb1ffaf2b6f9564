"""Single-pass distributed least squares using tall-skinny QR (TSQR).

Each task reduces its rows to the triangular factor R of the matrix [1, features, label]. Factors are merged by stacking
and factoring again (Demmel et al., "Communication-optimal Parallel and Sequential QR and LU Factorizations", 2012). R
is sufficient for every fit and squared error, so refitting with different rounds, features or penalties does not rescan
the data. MLlib's solver is not used because it does not guarantee the minimum-norm solution that collinear features
require, and because it would run a separate job for each model.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from dugout.operators.vectors import as_matrix

_SUMMARY_SCHEMA = "key BIGINT, rows BIGINT, factor ARRAY<DOUBLE>, low ARRAY<DOUBLE>, high ARRAY<DOUBLE>"

# Variation below this fraction of a feature's scale is treated as rounding error.
_TOLERANCE = 1e-9

# A task flushes its buffer at this many summaries, which bounds memory use regardless of key cardinality.
_MAX_BUFFERED_SUMMARIES = 1024

# Each key's summaries are merged by up to this many tasks before they are collected to the driver.
_MERGE_PARTITIONS = 32


@dataclass(frozen=True)
class LeastSquaresSummary:
    """Sufficient statistics: the count and R factor of the labelled rows, and each feature's range over all rows."""

    rows: int
    factor: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> LeastSquaresSummary:
        """Summarise a feature matrix whose last column is the label (NaN if missing)."""
        labelled = values[~np.isnan(values[:, -1])]
        factor = np.linalg.qr(
            np.column_stack([np.ones(len(labelled)), labelled]), mode="r"
        )
        return cls(
            len(labelled),
            factor,
            values[:, :-1].min(axis=0),
            values[:, :-1].max(axis=0),
        )

    @classmethod
    def merged(
        cls, summaries: Iterable[LeastSquaresSummary | None]
    ) -> LeastSquaresSummary | None:
        """Merge ``summaries``, ignoring None entries. Return None if there is nothing to merge."""
        summaries = [summary for summary in summaries if summary]
        if len(summaries) <= 1:
            return summaries[0] if summaries else None
        return cls(
            sum(summary.rows for summary in summaries),
            np.linalg.qr(
                np.vstack([summary.factor for summary in summaries]), mode="r"
            ),
            np.min([summary.low for summary in summaries], axis=0),
            np.max([summary.high for summary in summaries], axis=0),
        )

    def fit(
        self, without: Collection[int] = (), penalty: float = 0.0
    ) -> np.ndarray | None:
        """Return the intercept followed by the feature weights in original units, or None if no rows are labelled.

        Features are scaled by their range. The fit minimises the mean squared error plus ``penalty`` times the sum of
        squared scaled weights (ridge), breaking ties by the minimum norm of the scaled weights. Features that are
        constant or whose index is in ``without`` get weight 0.
        """
        if not self.rows:
            return None
        ranges = self.high - self.low
        is_active = ranges > _TOLERANCE * np.maximum(
            np.abs(self.low), np.abs(self.high)
        )
        is_active[list(without)] = False
        # Dropping the intercept row and column of R gives the factor of the centred data.
        centred = self.factor[1:, 1:]
        u, singular, vt = np.linalg.svd(
            centred[:, :-1][:, is_active] / ranges[is_active], full_matrices=False
        )
        is_nonzero = singular > _TOLERANCE * np.sqrt(self.rows)
        ridge_inverse = singular[is_nonzero] / (
            singular[is_nonzero] ** 2 + penalty * self.rows
        )
        weights = np.zeros(len(ranges))
        weights[is_active] = (
            vt[is_nonzero].T
            @ (ridge_inverse * (u[:, is_nonzero].T @ centred[:, -1]))
            / ranges[is_active]
        )
        means = self.factor[0, 1:] / self.factor[0, 0]
        return np.concatenate([[means[-1] - means[:-1] @ weights], weights])

    def squared_error(self, weights: np.ndarray) -> float:
        """Return the sum of squared errors for ``weights`` over the labelled rows."""
        return float(np.sum((self.factor @ np.append(weights, -1.0)) ** 2))

    def residuals(self, weights: np.ndarray) -> LeastSquaresSummary:
        """Return a summary with the label replaced by the residuals for ``weights``."""
        residual_column = self.factor @ np.append(-weights, 1.0)
        return LeastSquaresSummary(
            self.rows,
            np.column_stack([self.factor[:, :-1], residual_column]),
            self.low,
            self.high,
        )

    def of_features(self, indices: Sequence[int]) -> LeastSquaresSummary:
        """Return a summary restricted to the features at ``indices``."""
        factor = np.linalg.qr(
            self.factor[:, [0, *(1 + index for index in indices), -1]], mode="r"
        )
        return LeastSquaresSummary(
            self.rows, factor, self.low[list(indices)], self.high[list(indices)]
        )

    def label_varies(self) -> bool:
        return bool(
            np.linalg.norm(self.factor[1:, -1])
            > _TOLERANCE * np.linalg.norm(self.factor[:, -1])
        )

    def scaled_like(self, other: LeastSquaresSummary) -> LeastSquaresSummary:
        """Return a summary that uses the feature ranges of ``other`` for scaling."""
        return LeastSquaresSummary(self.rows, self.factor, other.low, other.high)

    def correlations(self) -> list[float | None]:
        """Return each feature's Pearson correlation with the label, or None where either is constant."""
        centred = self.factor[1:, 1:]
        norms = np.linalg.norm(centred, axis=0)
        has_variance = norms > _TOLERANCE * np.linalg.norm(self.factor[:, 1:], axis=0)
        return [
            (
                float(centred[:, i] @ centred[:, -1] / (norms[i] * norms[-1]))
                if has_variance[i] and has_variance[-1]
                else None
            )
            for i in range(len(self.low))
        ]


def _summarize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, LeastSquaresSummary]]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        values = as_matrix(batch["values"])
        order = np.argsort(keys, kind="stable")
        unique_keys, starts = np.unique(keys[order], return_index=True)
        for key, row_indices in zip(unique_keys.tolist(), np.split(order, starts[1:])):
            yield key, LeastSquaresSummary.of(values[row_indices])


def _deserialize_summaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, LeastSquaresSummary]]:
    for batch in batches:
        for key, row_count, *arrays in zip(*batch.columns):
            factor, low, high = (array.values.to_numpy() for array in arrays)
            yield key.as_py(), LeastSquaresSummary(
                row_count.as_py(), factor.reshape(-1, len(low) + 2), low, high
            )


def _serialize_summaries(summaries: dict[int, LeastSquaresSummary]) -> pa.RecordBatch:
    array_type = pa.list_(pa.float64())
    columns = {
        "key": list(summaries),
        "rows": [summary.rows for summary in summaries.values()],
    }
    for name in ("factor", "low", "high"):
        columns[name] = pa.array(
            [getattr(summary, name).ravel() for summary in summaries.values()],
            array_type,
        )
    return pa.record_batch(columns)


def _merge_summaries(
    keyed_summaries: Iterable[tuple[int, LeastSquaresSummary]],
) -> Iterator[pa.RecordBatch]:
    buffer: dict[int, LeastSquaresSummary] = {}
    for key, summary in keyed_summaries:
        buffer[key] = LeastSquaresSummary.merged([buffer.get(key), summary])
        if len(buffer) >= _MAX_BUFFERED_SUMMARIES:
            yield _serialize_summaries(buffer)
            buffer = {}
    if buffer:
        yield _serialize_summaries(buffer)


def _summarize_partitions(
    df: DataFrame, key: str, features: Sequence[str], label: str
) -> DataFrame:
    values_expr = f"array({', '.join(features)}, coalesce({label}, double('NaN')))"
    keyed_values = df.selectExpr(
        f"CAST({key} AS BIGINT) AS key", f"{values_expr} AS values"
    )
    return keyed_values.mapInArrow(
        lambda batches: _merge_summaries(_summarize_batches(batches)), _SUMMARY_SCHEMA
    )


def summarize_by_key(
    df: DataFrame, key: str, features: Sequence[str], label: str
) -> dict[int, LeastSquaresSummary]:
    """Collect one summary per value of a low-cardinality integer ``key``, such as the round.

    ``features`` must be non-null SQL expressions. At most ``_MERGE_PARTITIONS`` summaries per key are collected to the
    driver, regardless of the number of input partitions.
    """
    salt = spark_partition_id() % _MERGE_PARTITIONS
    partial_summaries = (
        _summarize_partitions(df, key, features, label)
        .withColumn("lane", salt)
        .repartition("key", "lane")
        .drop("lane")
    )
    merged = partial_summaries.mapInArrow(
        lambda batches: _merge_summaries(_deserialize_summaries(batches)),
        _SUMMARY_SCHEMA,
    )
    summaries: dict[int, LeastSquaresSummary] = {}
    for key_value, summary in _deserialize_summaries(merged.toArrow().to_batches()):
        summaries[key_value] = LeastSquaresSummary.merged(
            [summaries.get(key_value), summary]
        )
    return summaries


def fit_per_key(
    df: DataFrame, key: str, features: Sequence[str], label: str, spread_by: str
) -> DataFrame:
    """Fit one model per value of ``key`` and return its ``train_rows`` and ``weights``. Supports high-cardinality keys.

    Range partitioning on the key and ``spread_by`` keeps a small key in one task and splits a skewed key across many.
    """

    def fit_group(group: pa.Table) -> pa.Table:
        summary = LeastSquaresSummary.merged(
            summary for _, summary in _deserialize_summaries(group.to_batches())
        )
        weights = pa.array([summary.fit()], pa.list_(pa.float64()))
        return pa.table(
            {key: group["key"][:1], "train_rows": [summary.rows], "weights": weights}
        )

    partial_summaries = _summarize_partitions(
        df.repartitionByRange(key, spread_by), key, features, label
    )
    return partial_summaries.groupBy("key").applyInArrow(
        fit_group, f"{key} BIGINT, train_rows BIGINT, weights ARRAY<DOUBLE>"
    )


def prediction_sql(features: Sequence[str], weights_col: str = "weights") -> str:
    """Return SQL for the prediction of the linear model stored in the array column ``weights_col``."""
    return " + ".join(
        f"get({weights_col}, {index}) * {term}"
        for index, term in enumerate(["1", *features])
    )


def weights_literal(weights: np.ndarray | None) -> str:
    """Return ``weights`` as a SQL array literal, or a typed NULL for None."""
    if weights is None:
        return "CAST(NULL AS ARRAY<DOUBLE>)"
    return f"array({', '.join(f'{weight!r}D' for weight in weights.tolist())})"
