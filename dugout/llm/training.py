"""Distributed training helpers for broadcasting a model and aggregating per-task results."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from dugout.operators.relational import aggregate


class _PickledByValue:
    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its class definition. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def sum_over_tasks(
    df: DataFrame,
    size: int,
    compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
) -> np.ndarray:
    """Apply ``compute_vector`` to each partition and return the element-wise sum of the results.

    The sum is computed in Spark, so the driver collects at most ``size`` values regardless of the number of tasks.
    """

    def emit_nonzero(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": indices, "value": vector[indices].astype(np.float64)}
        )

    sums = aggregate(
        df.mapInArrow(emit_nonzero, "place BIGINT, value DOUBLE"),
        ["place"],
        "sum(value) AS value",
    ).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
