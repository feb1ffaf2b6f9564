"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "market_payloads": "payload_id BIGINT, league_id BIGINT, division_id BIGINT, fetched_at TIMESTAMP, payload STRING",
    "match_payloads": """payload_id BIGINT, league_id BIGINT, division_id BIGINT, round_id INT, fetched_at TIMESTAMP,
        payload STRING""",
    "history_payloads": "payload_id BIGINT, league_id BIGINT, athlete_id BIGINT, fetched_at TIMESTAMP, payload STRING",
    "scout_weights": "code STRING, weight DOUBLE",
    "round_stats": """record_id BIGINT, league_id BIGINT, athlete_id BIGINT, round_id INT, status STRING, played INT,
        points DOUBLE, price_open DOUBLE, mpv STRING, scouts MAP<STRING, DOUBLE>, recorded_at TIMESTAMP,
        load_week INT""",
    "athletes": "athlete_id BIGINT, nickname STRING, club_id BIGINT, club STRING, position STRING",
    "club_matches": "match_id BIGINT, round_id INT, home_club_id BIGINT, away_club_id BIGINT",
    "candidates": """athlete_id BIGINT, pool_id BIGINT, round_id INT, nickname STRING, club STRING, position STRING,
        status STRING, price_open DOUBLE, points DOUBLE, appreciation DOUBLE""",
    "scenarios": """scenario_id BIGINT, pool_id BIGINT, formation STRING, budget DOUBLE, objective STRING,
        requested_at TIMESTAMP""",
    "manual_picks": "scenario_id BIGINT, athlete_id BIGINT, picked_at TIMESTAMP",
}

# Approximate input size per core of each micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class Tables:
    """Reader for the tables under ``data_dir``, each a Parquet file or directory named ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming file source."""
        batch_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The streaming file source rejects a single-file path, but accepts a glob that matches a file or directory.
        return reader.parquet(f"{self.data_dir}/{{{name}}}.parquet")


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few rows, such as model weights, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
