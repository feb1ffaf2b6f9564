"""Skew-aware repartitioning by key with minimal shuffling."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from dugout.session import shuffle_partitions

# A partition is skewed if it would exceed this multiple of the mean row count.
_SKEW_FACTOR = 2

# Once every core has a task, more tasks are worth their overhead only with this many rows each.
_ROWS_PER_TASK = 50_000


def repartition_by_key(
    df: DataFrame, key: str, thin: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition ``df`` by ``key`` so that downstream windows, joins and aggregations on it share one shuffle.

    The key column is scanned first to count the rows per partition. If a hot key would skew a partition, ``thin`` is
    applied before repartitioning and must pre-aggregate every key to a few rows. This costs a second shuffle, so it is
    skipped for evenly distributed data.
    """
    spark = df.sparkSession
    max_partitions = shuffle_partitions(spark)
    row_counts = [
        count
        for _, count in df.groupBy(pmod(F.hash(key), max_partitions)).count().collect()
    ]
    if max(row_counts, default=0) > _SKEW_FACTOR * sum(row_counts) / max_partitions:
        df = thin(df)
    return df.repartition(
        min(
            max_partitions,
            max(
                spark.sparkContext.defaultParallelism, sum(row_counts) // _ROWS_PER_TASK
            ),
        ),
        key,
    )
