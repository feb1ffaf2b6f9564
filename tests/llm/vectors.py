"""Helpers for building small test tables of synthetic embeddings."""

import math

import numpy as np
from pyspark.sql.functions import lit

from dugout.sources.tables import small_table

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, 0.0],
]

_CONFLICTING_COLUMN_NAMES = "vector cell ids lows slices score rank query_id query_no whitened deviation entry a.b".split()


def embeddings(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from (id, vector) pairs, with extra columns whose names collide with operator columns."""
    df = small_table(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>").repartition(
        num_partitions
    )
    return df.select(
        "*", *(lit("extra").alias(name) for name in _CONFLICTING_COLUMN_NAMES)
    )


def whole(rows, scale: int) -> list[tuple]:
    """Return the rows with valid vectors, quantised and zero-padded to the same length."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None and np.isfinite(np.array(row[1], float)).all()
    ]
    width = max((len(vector) for _, vector in valid_rows), default=0)
    return [
        (vec_id, tuple(math.floor(scale * x) for x in [*vector, *[0] * width][:width]))
        for vec_id, vector in valid_rows
    ]
