"""Quantise embeddings to integer vectors so that sums and products are exact and order-independent."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MAX_ABS_ENTRY = 2**40


def quantise_embeddings(
    embeddings: DataFrame, scale: int, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each entry cast to double, multiplied by ``scale`` and floored.

    Rows whose vector is null or contains a null or non-finite entry are dropped.
    """
    vectors = embeddings.select(
        col(vec_id).alias("vec_id"), col(vector).cast("array<double>").alias("vector")
    )
    finite_vectors = vectors.filter(
        "forall(vector, entry -> abs(entry) < double('inf'))"
    )
    return finite_vectors.selectExpr(
        "vec_id", f"transform(vector, entry -> floor({scale} * entry)) AS vector"
    )


def as_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Stack a task's vectors as matrix rows, zero-padded to the longest vector or ``width``, whichever is greater.

    Raises ValueError if an entry's magnitude exceeds ``MAX_ABS_ENTRY``, since its products could not be summed exactly.
    """
    lengths = np.asarray(pc.list_value_length(vectors))
    entries = np.asarray(pc.list_flatten(vectors))
    if (
        entries.min(initial=0) < -MAX_ABS_ENTRY
        or entries.max(initial=0) > MAX_ABS_ENTRY
    ):
        raise ValueError(
            f"a quantised entry lies beyond {MAX_ABS_ENTRY}; choose a smaller scale"
        )
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = entries
    return matrix
