"""Trip report jobs against DuckDB statements, brute force and error bounds."""

from __future__ import annotations

import datetime
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from tests.duck import assert_same_rows, duck_rows
from tripsense.plans import trip_reports as tr
from tripsense.plans.trip_summaries import TRIP_DAY_SQL

CASES = [
    (tr.trip_time_parse, tr.TRIP_TIME_PARSE_SQL),
    (tr.trip_label_flags, tr.TRIP_LABEL_FLAGS_SQL),
    (tr.trip_monthly_category_summary, tr.TRIP_MONTHLY_CATEGORY_SUMMARY_SQL),
    (tr.trip_route_counts, tr.TRIP_ROUTE_COUNTS_SQL),
    (tr.trip_top_routes_monthly, tr.TRIP_TOP_ROUTES_MONTHLY_SQL),
    (tr.trip_duration_stats, tr.TRIP_DURATION_STATS_SQL),
    (tr.trip_speed_outliers, tr.TRIP_SPEED_OUTLIERS_SQL),
    (tr.trip_duplicate_rows, tr.TRIP_DUPLICATE_ROWS_SQL),
    (tr.trip_weekday_hour_profile, tr.TRIP_WEEKDAY_HOUR_PROFILE_SQL),
    (tr.trip_daily_moving_average, tr.TRIP_DAILY_MOVING_AVERAGE_SQL),
    (tr.trip_cumulative_distance, tr.TRIP_CUMULATIVE_DISTANCE_SQL),
    (tr.trip_category_rollup, tr.TRIP_CATEGORY_ROLLUP_SQL),
    (tr.trip_origin_relative_distance, tr.TRIP_ORIGIN_RELATIVE_DISTANCE_SQL),
    (tr.trip_quality_report, tr.TRIP_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_duckdb(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_rows(data_dir, sql))


def test_time_parse_examples(spark):
    from pyspark.sql import functions as F

    from tripsense.functions.trip_time import parse_trip_time

    texts = ["3-7-2026 9:05", " 03-07-2026 09:05:59", "2026-03-07 09:05", "03-07-26 09:05", "n/a", "",
             "02-30-2026 10:00", "13-01-2026 10:00", "01-01-2026 24:00", "01-01-2026 23:60", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_trip_time(F.col("t"))).collect()]
    import datetime

    ok = datetime.datetime(2026, 3, 7, 9, 5)
    assert got == [ok, ok] + [None] * 9


_TRIP_RE = re.compile(r"^ *(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})")


def _trip_time(text):
    """Timestamp of a month-first trip time text, or None."""
    m = _TRIP_RE.match(text) if text is not None else None
    if not m:
        return None
    month, day, year, hour, minute = map(int, m.groups())
    if hour > 23 or minute > 59:
        return None
    try:
        return datetime.datetime(year, month, day, hour, minute)
    except ValueError:
        return None


def _trip_day(text):
    """Day of a month-first trip time text, or None."""
    at = _trip_time(text)
    return at.date() if at else None


def _fold(s: str) -> str:
    d = unicodedata.normalize("NFD", s)
    return "".join(c for c in d if not unicodedata.combining(c)).strip().lower()


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_label_spellings_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = duck_rows(data_dir, "select category, purpose from trip_log")
    expected = []
    for i, field in enumerate(["category", "purpose"]):
        counts = Counter(r[i] for r in rows if r[i] is not None)
        groups = defaultdict(set)
        for v in counts:
            groups[_fold(v)].add(v)
        expected += [(field, v, _fold(v), n, len(groups[_fold(v)])) for v, n in counts.items()]
    assert_same_rows(tr.trip_label_spellings(spark, data_dir), expected)


def _rank_ok(values: list[int], reported, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    first = values.index(reported) + 1
    last = n - values[::-1].index(reported)
    return first - 0.01 * n <= target <= last + 0.01 * n


def test_distance_quantiles_within_rank_error(spark, sf_dir):
    rows = duck_rows(sf_dir, f"select {TRIP_DAY_SQL} d, distance from trip_log "
                     f"where {TRIP_DAY_SQL} is not null and distance is not null")
    by_day = defaultdict(list)
    for d, v in rows:
        by_day[d].append(v)
    got = tr.trip_distance_quantiles_approx(spark, sf_dir).collect()
    assert len(got) == len(by_day)
    for r in got:
        vals = by_day[r.trip_date]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_distinct_origins_within_error(spark, odd_dir):
    exact = dict(duck_rows(odd_dir, f"select cast(date_trunc('month', {TRIP_DAY_SQL}) as date), "
                           f"count(distinct origin) from trip_log where {TRIP_DAY_SQL} is not null "
                           "group by 1"))
    got = tr.trip_distinct_origins_approx(spark, odd_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.n_origins_approx - exact[r.month]) <= max(1, 0.05 * exact[r.month])


def test_speed_outliers_parse_each_time_once(spark, sf_dir):
    plan = tr.trip_speed_outliers(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(start_text") == plan.count("regexp_extract(end_text") == 1
