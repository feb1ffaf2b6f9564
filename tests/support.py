"""Test helpers for building input tables and comparing results."""

import json
import re
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dugout.sources.snapshots import Snapshot
from dugout.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "MAP": pa.map_(pa.string(), pa.float64()),
}

# Table name -> (deduplication key columns, nullable columns).
_NULLABLE_COLUMNS = {
    "market_payloads": ("payload_id", "payload"),
    "match_payloads": ("payload_id", "payload"),
    "history_payloads": ("payload_id", "payload"),
    "round_stats": ("record_id", "status played points price_open mpv scouts"),
    "athletes": ("athlete_id", "nickname club_id club position"),
    "club_matches": ("match_id", "home_club_id away_club_id"),
    "candidates": (
        "athlete_id, round_id",
        "nickname club position status price_open points appreciation",
    ),
    "scenarios": ("scenario_id", "formation budget objective"),
}

_ids = count(5_000_000_000)


def timestamp_at(hours: float) -> datetime:
    return datetime(2025, 5, 1, tzinfo=UTC) + timedelta(hours=hours)


def append_table_file(folder: Path, name: str, rows: pa.Table) -> None:
    """Append a Parquet file to a table, using an atomic rename so a running stream never reads a partial file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / ".landing")
    (table_dir / ".landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Append a file to every table, empty if no rows are given for it. Missing fields are written as null."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[sql_type])
            for column, sql_type in re.findall(r"([a-z_]+) ([A-Z]+)", ddl)
        )
        append_table_file(
            folder, name, pa.Table.from_pylist(rows.pop(name, []), schema)
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def random_split_with_duplicates(rows: pa.Table, num_splits: int) -> list[pa.Table]:
    """Duplicate every twentieth row, then shuffle and split the rows into ``num_splits`` tables."""
    rng = np.random.default_rng(7)
    indices = rng.permutation(
        np.concatenate([np.arange(len(rows)), np.arange(0, len(rows), 20)])
    )
    return [rows.take(split) for split in np.array_split(indices, num_splits)]


def write_dirty_copy(source_dir: str, folder: Path) -> str:
    for name in SCHEMAS:
        key, nullable = _NULLABLE_COLUMNS.get(name, ("", ""))
        null_exprs = ", ".join(
            f"IF(hash({key}, '{c}') % 53 = 0, NULL, {c}) AS {c}"
            for c in nullable.split()
        )
        rows = run_duckdb_query(
            source_dir,
            f"SELECT * {f'REPLACE ({null_exprs})' if null_exprs else ''} FROM {name}",
        )
        for split in (
            [rows]
            if name in ("athletes", "scout_weights")
            else random_split_with_duplicates(rows, 3)
        ):
            append_table_file(folder, name, split)
    return str(folder)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def run_duckdb_query_as_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_duckdb_query(data_dir, sql).to_pandas()


def _sorted_rows(
    table: pa.Table, columns: list[str], sort_columns: list[str]
) -> list[dict]:
    return sorted(
        table.select(columns).to_pylist(),
        key=lambda row: [str(row[column]) for column in sort_columns],
    )


def assert_rows_equal(actual, expected, tolerance: float = 1.5e-6) -> None:
    """Assert rows match in any order, floats within ``tolerance``. Accepts Spark, Arrow or pandas tables, or dicts."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    nullable_schema = pa.schema(field.with_nullable(True) for field in actual.schema)
    if isinstance(expected, pd.DataFrame):
        assert sorted(expected.columns) == sorted(actual.column_names)
        expected = pa.Table.from_pandas(expected, nullable_schema, preserve_index=False)
    elif isinstance(expected, list):
        assert all(set(row) <= set(actual.column_names) for row in expected)
        expected = pa.Table.from_pylist(expected, nullable_schema)
    elif not isinstance(expected, pa.Table):
        expected = expected.toArrow()
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    for actual_row, expected_row in zip(
        *(
            _sorted_rows(table, actual.column_names, exact_columns)
            for table in (actual, expected)
        )
    ):
        for column in () if actual_row == expected_row else actual_row:
            if actual_row[column] != expected_row[column]:
                assert column not in exact_columns, (column, actual_row, expected_row)
                assert actual_row[column] == pytest.approx(
                    expected_row[column], abs=tolerance
                ), (column, actual_row, expected_row)


def values(df, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def read_job_output(spark, output_dir: str, name: str):
    """Read a job's current snapshot, using round 12 for outputs stored per round."""
    round_snapshot = Snapshot(spark, output_dir, name, 12)
    return (
        round_snapshot
        if round_snapshot.version()
        else Snapshot(spark, output_dir, name)
    ).read()


@contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_executed_plan(rows) -> str:
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def payload(body, hours: float = 0, **columns) -> dict:
    """Build a row for any payload table. ``body`` is serialised as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    row = {
        "payload_id": next(_ids),
        "league_id": 1,
        "division_id": 1,
        "athlete_id": 1,
        "round_id": 1,
    }
    return {**row, "fetched_at": timestamp_at(hours), "payload": text, **columns}


def report(athlete_id: int, round_id: int, hours: float = 0, **columns) -> dict:
    row = {
        "record_id": next(_ids),
        "league_id": 1,
        "athlete_id": athlete_id,
        "round_id": round_id,
    }
    return {
        **row,
        "recorded_at": timestamp_at(hours),
        "load_week": min(round_id, 11),
        "played": 1,
        **columns,
    }


def make_candidate(
    athlete_id: int,
    position: str | None,
    price: float | None,
    forecast: float | None,
    **columns,
) -> dict:
    row = {
        "athlete_id": athlete_id,
        "pool_id": 1,
        "round_id": 12,
        "position": position,
        "status": "Provável",
    }
    return {
        **row,
        "price_open": price,
        "points": forecast,
        "appreciation": forecast,
        **columns,
    }


def make_scenario(scenario_id: int, **columns) -> dict:
    return {
        "scenario_id": scenario_id,
        "pool_id": 1,
        "requested_at": timestamp_at(0),
        **columns,
    }


def listing(athlete_id, **members) -> dict:
    return {
        "atleta_id": athlete_id,
        "clube_id": 10,
        "posicao_id": 4,
        "status_id": 7,
        **members,
    }


def make_market_payload(listings: list, **members) -> dict:
    return {
        "clubes": {"10": {"id": 10, "nome_fantasia": "Alfa"}},
        "posicoes": {"4": {"id": 4, "nome": "Meia"}, "6": {"id": 6, "nome": "Técnico"}},
        "status": {
            "7": {"id": 7, "nome": "Provável"},
            "2": {"id": 2, "nome": "Dúvida"},
        },
        "atletas": listings,
        **members,
    }


def make_history_round(round_id, points, price, **members) -> dict:
    outcome = {"entrou_em_campo": True, "pontos": {"num": points}}
    return {
        "rodada": round_id,
        "status_pre": "Dúvida",
        "preco": {"open": price},
        **outcome,
        **members,
    }
