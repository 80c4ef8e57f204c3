"""Each job against the same result stated in SQL and run in DuckDB, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from glucospark.plans import  features, incremental, readings
from oracle import assert_same_rows, duckdb_connection


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_connection(sf001)


@pytest.mark.parametrize("job,sql", [
    ("merge_device_log_upserts", "MERGE_DEVICE_LOG_UPSERTS_SQL"),
    ("incremental_window_refresh", "INCREMENTAL_WINDOW_REFRESH_SQL"),
])
def test_incremental_jobs_on_small_tables(spark, sf0001, job, sql):
    duck = duckdb_connection(sf0001)
    assert_same_rows(getattr(incremental, job)(spark, sf0001), duck, getattr(incremental, sql))
