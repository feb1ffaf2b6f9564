"""Top-N rows per key.

Spark applies a literal limit on ``row_number`` inside every map task before the shuffle (a partial window group
limit), so even a heavily skewed key sends only ``limit`` rows per task to its reducer. This applies to
limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1000 by default.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_column``."""
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_column}",
    )
    return ranked.filter(f"{rank_column} <= {limit}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
