"""Daily trip summaries against DuckDB statements and hand-computed edge cases."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from tests.duck import assert_same_rows, duck_rows
from tripsense.plans import trip_summaries as ts

CASES = [
    (ts.trip_daily_summary, ts.TRIP_DAILY_SUMMARY_SQL),
    (ts.trip_daily_summary_by_trip, ts.TRIP_DAILY_SUMMARY_BY_TRIP_SQL),
    (ts.trip_daily_summary_by_start, ts.TRIP_DAILY_SUMMARY_BY_START_SQL),
    (ts.trip_daily_summary_clean, ts.TRIP_DAILY_SUMMARY_CLEAN_SQL),
    (ts.trip_distinct_grain, ts.TRIP_DISTINCT_GRAIN_SQL),
    (ts.trip_daily_purpose_counts, ts.TRIP_DAILY_PURPOSE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_duckdb(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_rows(data_dir, sql))


def test_flagship_plan_is_one_scan_without_python(spark, sf_dir):
    plan = ts.trip_daily_summary(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
