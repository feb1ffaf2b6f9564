"""Scratch storage shared by all executors, so that intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="dugout-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for a job with no output directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so multiple actions or loop iterations can reuse it without recomputing."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``materialize``, but as Parquet: slower to write, but provides size statistics and partition pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_in_buckets(df: DataFrame, buckets: int, *keys: str) -> DataFrame:
    """Like ``materialize_as_table``, but bucketed, so later windows, aggregates and joins on ``keys`` don't shuffle."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "buckets")
    table_name = f"buckets_{uuid.uuid4().hex}"
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).saveAsTable(
        table_name, "parquet", path=path
    )
    # A resolved DataFrame retains its bucket spec without the catalog. Dropping an external table leaves its files.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
