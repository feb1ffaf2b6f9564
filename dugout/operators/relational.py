"""Helpers for aggregating with SQL expressions, joining aggregates back, and unioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dugout.functions.once import expand_struct_once


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and evaluate the SQL expressions ``agg_exprs``."""
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def aggregate_with_total(
    df: DataFrame, keys: Sequence[str], dimension: str, *agg_exprs: str
) -> DataFrame:
    """Aggregate by ``keys`` and ``dimension``, adding a subtotal row per key in which ``dimension`` is null."""
    return df.groupingSets([[*keys, dimension], [*keys]], *keys, dimension).agg(
        *map(expr, agg_exprs)
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``summary`` that was aggregated by the same ``keys``.

    Spark broadcasts the summary if it is small at runtime, and otherwise splits the hot key over many tasks. That skew
    join optimization requires both sides to come directly from a shuffle, but an aggregate is already partitioned by
    its keys. Passing the summary's keys through a generator hides that partitioning from the planner.
    """
    keys_sql = ", ".join(keys)
    return df.join(
        summary.selectExpr(
            f"* EXCEPT ({keys_sql})", expand_struct_once(f"struct({keys_sql})")
        ),
        list(keys),
        how,
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
