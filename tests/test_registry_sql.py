"""Forecast and log jobs against their DuckDB reference statements."""

from __future__ import annotations

import pytest

from conftest import data_dir, duckdb_rows, rows_equal
from tradeloom.plans import reference_sql
from tradeloom.plans import registry_jobs as P

JOBS = [n for n in reference_sql.names() if getattr(getattr(P, n, None), "__module__", None) == P.__name__]


@pytest.mark.parametrize("name", JOBS)
def test_matches_duckdb_statement(spark, name):
    root = data_dir("sf0.01")
    actual = [tuple(r) for r in getattr(P, name)(spark, root).collect()]
    expected = duckdb_rows(reference_sql.statement(name), root)
    assert rows_equal(actual, expected) is None, rows_equal(actual, expected)
