"""Helpers for fixed-length array columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def aggregate_by_axis_sql(agg_function: str, vector_expr: str, width: int) -> str:
    """Build SQL that aggregates ``vector_expr`` element-wise with ``agg_function`` and returns an array."""
    return (
        "array("
        + ", ".join(f"{agg_function}({vector_expr}[{axis}])" for axis in range(width))
        + ")"
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of vectors to a matrix with one row per vector, for use inside a task."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
