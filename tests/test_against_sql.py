"""Check every query that has a SQL equivalent against DuckDB's result."""

from importlib import import_module

import pytest

from tests.support import assert_rows_equal, run_duckdb_query

MODULES = (
    *(
        f"plans.{name}"
        for name in "feeds features insights loads forecasts model_studies squads manual_squads".split()
    ),
    "streaming.feeds",
    "streaming.reports",
)


def _iter_queries_with_sql():
    for name in MODULES:
        query_module = import_module(f"dugout.{name}")
        sql_module = import_module(f"dugout.{name}_sql")
        for attr_name, sql in vars(sql_module).items():
            query = getattr(query_module, attr_name.lower(), None)
            if (
                attr_name.isupper()
                and getattr(query, "__module__", None) == query_module.__name__
            ):
                yield pytest.param(query, sql, id=query.__name__)


@pytest.mark.parametrize(("query", "sql"), list(_iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, rough_dir, query, sql):
    expected = run_duckdb_query(rough_dir, sql)
    assert expected.num_rows
    assert_rows_equal(query(spark, rough_dir), expected)
