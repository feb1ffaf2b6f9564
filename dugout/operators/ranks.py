"""Exact ranks within groups that are too large for one task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from dugout.operators.relational import aggregate
from dugout.sources.scratch import materialize_as_table


def with_ranks(
    df: DataFrame, group_key: str, *order_by: str, few_groups: bool = False
) -> DataFrame:
    """Add a zero-based ``rank`` by ``order_by`` within each non-null ``group_key``, and the ``group_size``.

    Range partitioning, which reads ``df`` twice, spreads a large group over many tasks. The result is materialized to
    fix the partition boundaries, and the window runs only over per-partition group counts. Ties get distinct ranks.
    Set ``few_groups`` for a low-cardinality key to broadcast those counts and avoid shuffling the rows again.
    """
    sorted_df = df.repartitionByRange(group_key, *order_by).sortWithinPartitions(
        group_key, *order_by
    )
    numbered = materialize_as_table(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS run",
            "monotonically_increasing_id() AS row_no",
        )
    )
    offsets = aggregate(
        numbered, [group_key, "run"], "count(*) AS length", "min(row_no) AS first_row"
    ).selectExpr(
        group_key,
        "run",
        f"sum(length) OVER (PARTITION BY {group_key} ORDER BY run) - length - first_row AS shift",
        f"sum(length) OVER (PARTITION BY {group_key}) AS group_size",
    )
    with_offsets = numbered.join(
        broadcast(offsets) if few_groups else offsets, [group_key, "run"]
    )
    return with_offsets.selectExpr(
        "* EXCEPT (run, row_no, shift)", "row_no + shift AS rank"
    )
