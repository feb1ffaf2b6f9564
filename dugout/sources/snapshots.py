"""Snapshot tables that a rerun replaces in full, or one round partition at a time.

A snapshot resolves to its latest committed version. If ``spark.dugout.database`` is set, the matching catalog table is
pointed at the new directory after the commit, so SQL readers also see exactly one version, old or new, even if a job
fails partway through.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dugout.sources.versions import Versions

DATABASE_SETTING = "spark.dugout.database"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Snapshot:
    """The versioned table ``name`` in ``output_dir``, optionally scoped to its ``as_of_round`` partition."""

    spark: SparkSession
    output_dir: str
    name: str
    as_of_round: int | None = None

    @property
    def versions(self) -> Versions:
        # Readers skip directories that start with an underscore, which prevents reading all versions as one table.
        partition = (
            "" if self.as_of_round is None else f"/as_of_round={self.as_of_round}"
        )
        return Versions(
            self.spark, f"{self.output_dir}/{self.name}/_versions{partition}"
        )

    @property
    def path(self) -> str:
        """The Parquet directory of the latest committed version."""
        if not (committed := self.versions.committed()):
            raise FileNotFoundError(f"{self.versions.path} holds no finished snapshot")
        return committed[0].path

    def replace(
        self, rows: DataFrame, tag: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` as the new version and read it back. ``tag`` identifies the inputs that produced it.

        Versions written with ``partition_by`` are intermediate job data and are not published to the catalog.
        """
        new_version = self.versions.write(
            rows, f"{_digest(tag)}-{uuid.uuid4().hex[:8]}", partition_by
        )
        if not partition_by and self.spark.conf.get(DATABASE_SETTING, None):
            self.publish()
        return self.spark.read.schema(rows.schema).parquet(new_version.path)

    def version(self, tag: str | None = None) -> str | None:
        """Return the latest committed version's ID, or None if there is none or it was written with another ``tag``."""
        prefix = "" if tag is None else _digest(tag)
        return next(
            (
                latest.tag
                for latest in self.versions.committed()[:1]
                if latest.tag.startswith(prefix)
            ),
            None,
        )

    def read(self, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(self.path, "parquet", schema)

    def publish(self) -> str:
        """Point the catalog table, or this round's partition, at the latest version and return the table name.

        Creates the table if needed and adds any new columns. If no database is configured, the table goes in the
        current database and its name is suffixed with a digest of ``output_dir``.
        """
        spark = self.spark
        name = self.name.replace("/", "_")
        schema = self.read().schema
        database = spark.conf.get(DATABASE_SETTING, None)
        table = (
            f"{database}.{name}" if database else f"{name}_{_digest(self.output_dir)}"
        )
        partition_spec = (
            ""
            if self.as_of_round is None
            else f"PARTITION (as_of_round = {self.as_of_round})"
        )
        locations = {"current": self.path, "root": f"{self.output_dir}/{self.name}"}
        storage_clause = (
            "PARTITIONED BY (as_of_round INT) LOCATION :root"
            if partition_spec
            else "LOCATION :current"
        )

        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet {storage_clause}",
            locations,
        )
        existing_columns = spark.table(table).columns
        if new_fields := [
            field for field in schema if field.name not in existing_columns
        ]:
            spark.sql(
                f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        if partition_spec:
            spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_spec} LOCATION :current",
                locations,
            )
        spark.sql(
            f"ALTER TABLE {table} {partition_spec} SET LOCATION :current", locations
        )
        return table
