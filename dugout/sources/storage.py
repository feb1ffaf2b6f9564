"""Parquet tables with upserts: copy-on-write for weekly loads, merge-on-read for small, frequent streaming batches."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dugout.functions.numbers import is_in
from dugout.operators.bloom import bloom_anti_join
from dugout.operators.ranking import first_per_key
from dugout.session import unsorted_writes
from dugout.sources.tables import small_table
from dugout.sources.versions import Versions

_FULL = "full"


def _scan(versions: Versions, directories: Iterable[str], schema: str) -> DataFrame:
    spark, paths = versions.spark, list(directories)
    return (
        spark.read.load(paths, "parquet", schema)
        if paths
        else small_table(spark, [], schema)
    )


@dataclass(frozen=True)
class RoundTable:
    """A copy-on-write table, unique on ``keys`` and partitioned by ``round_id``. Empty until the first write.

    An upsert rewrites only the affected partitions, so no merge is needed on read.
    """

    versions: Versions
    keys: Sequence[str]
    schema: str

    def partitions(self) -> dict[int, str]:
        """Map each round to its partition directory in the latest committed version that contains it."""
        committed_paths = {version.path for version in self.versions.committed()}
        split_paths = (
            path.rpartition("/round=") for path in self.versions.glob("[0-9]*/round=*")
        )
        return {
            int(parts[2]): "".join(parts)
            for parts in split_paths
            if parts[0] in committed_paths
        }

    def read(self, rounds: Collection[int] | None = None) -> DataFrame:
        paths = (
            path
            for round_id, path in self.partitions().items()
            if rounds is None or round_id in rounds
        )
        return _scan(self.versions, paths, self.schema)

    def upsert(
        self,
        rows: DataFrame,
        tag: str = "",
        updated_rounds: Collection[int] | None = None,
        candidates: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key and may be evaluated more than once.

        Unchanged rows are copied from file to file, so a few corrections don't shuffle entire partitions.
        Passing ``updated_rounds``, the existing rounds that ``rows`` affects, saves a scan of ``rows``. Passing
        ``candidates``, the possible matches as ``bloom_anti_join`` expects them, saves a scan of those rounds.
        """
        if updated_rounds is None:
            incoming_rounds = {
                round_id for (round_id,) in rows.select("round_id").distinct().collect()
            }
            updated_rounds = incoming_rounds & self.partitions().keys()
        if updated_rounds:
            round_filter = is_in("round_id", updated_rounds)
            candidates = None if candidates is None else candidates.filter(round_filter)
            rows = bloom_anti_join(
                self.read(updated_rounds),
                rows.filter(round_filter),
                self.keys,
                candidates,
            ).unionByName(rows)
        self.replace_rounds(rows, tag)

    def replace_rounds(self, rows: DataFrame, tag: str = "") -> None:
        """Overwrite the round partitions present in ``rows`` in a single commit."""
        with unsorted_writes(rows.sparkSession):
            self.versions.write(
                rows.withColumn("round", col("round_id")), tag, ["round"]
            )


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table, unique on ``keys``. Empty until the first write.

    An upsert writes only the incoming rows without reading existing data, and reads return the latest row per key.
    """

    versions: Versions
    keys: Sequence[str]
    schema: str

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self.upsert(rows, _FULL)

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Upsert ``rows``, which must be unique by key."""
        self.versions.write(rows, tag)

    def upsert_once(self, rows: DataFrame, tag: str) -> None:
        """Upsert unless the latest commit has the same ``tag``, so that retrying an interrupted step is idempotent."""
        if tag not in (latest.tag for latest in self.versions.committed()[:1]):
            self.upsert(rows, tag)

    def compact(self) -> None:
        """Rewrite the table as one full version, so that reads no longer have to merge earlier upserts."""
        self.replace(self.read())

    def read(self) -> DataFrame:
        active_paths = []
        for version in self.versions.committed():
            active_paths.append(version.path)
            if version.tag == _FULL:
                break
        df = _scan(self.versions, active_paths, self.schema)
        if len(active_paths) <= 1:
            return df
        with_file_path = df.selectExpr("*", "_metadata.file_path AS _file")
        return first_per_key(with_file_path, self.keys, "_file DESC").drop("_file")
