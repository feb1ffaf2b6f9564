"""Versioned writes that supersede earlier ones without moving or deleting files.

Each write is a single Spark job into a new numbered directory, and becomes visible once Spark commits it with a
``_SUCCESS`` marker. A job that fails before the commit leaves earlier versions intact. Cleanup of obsolete directories
is left to the storage retention policy. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Version(NamedTuple):
    """A committed write. ``tag`` is a writer-supplied label that identifies its inputs."""

    path: str
    tag: str


@dataclass(frozen=True)
class Versions:
    spark: SparkSession
    path: str

    def write(
        self, df: DataFrame, tag: str = "", partition_by: Sequence[str] = ()
    ) -> Version:
        *_, latest_path = "0", *self.glob("[0-9]*")
        path = f"{self.path}/{int(latest_path.rpartition('/')[2].partition('-')[0]) + 1:09d}-{tag}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(path)
        return Version(path, tag)

    def committed(self) -> list[Version]:
        """Return the committed versions, newest first."""
        paths = (
            marker.removesuffix("/_SUCCESS")
            for marker in reversed(self.glob("[0-9]*/_SUCCESS"))
        )
        return [
            Version(path, path.rpartition("/")[2].partition("-")[2]) for path in paths
        ]

    def glob(self, pattern: str) -> list[str]:
        """List the paths under ``path`` that match ``pattern``, sorted by name. Works on any Hadoop file system."""
        glob_path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        statuses = (
            glob_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(
                glob_path
            )
            or []
        )
        return [status.getPath().toString() for status in statuses]
