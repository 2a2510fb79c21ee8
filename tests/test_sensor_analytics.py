"""Sensor analytics jobs against DuckDB statements and brute force."""

from __future__ import annotations

import datetime
import math
import unicodedata
from collections import Counter, defaultdict

import pytest

from tests import sensor_rules as ref
from tests.duck import assert_same_rows, duck_rows
from tripsense.plans import sensor_batch as sb

CASES = [
    (sb.sensor_partition_progress, sb.SENSOR_PARTITION_PROGRESS_SQL),
    (sb.sensor_location_daily_stats, sb.SENSOR_LOCATION_DAILY_STATS_SQL),
    (sb.sensor_zscore_anomalies, sb.SENSOR_ZSCORE_ANOMALIES_SQL),
    (sb.sensor_latest_by_location, sb.SENSOR_LATEST_BY_LOCATION_SQL),
    (sb.sensor_temp_humidity_correlation, sb.SENSOR_TEMP_HUMIDITY_CORRELATION_SQL),
    (sb.sensor_gap_detection, sb.SENSOR_GAP_DETECTION_SQL),
    (sb.sensor_resend_report, sb.SENSOR_RESEND_REPORT_SQL),
]


@pytest.fixture(scope="module", params=["sf_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), duck_rows(data_dir, sql))


def _accepted(data_dir):
    msgs = duck_rows(data_dir, "select topic_partition, msg_offset, published_at, payload from sensor_messages")
    stored = [r[0] for r in duck_rows(data_dir, "select sensor_id from sensor_readings")]
    return msgs, ref.outcomes(msgs, stored)[1]


def test_sessions_and_top_locations(spark, data_dir):
    _, winners = _accepted(data_dir)
    by_loc = defaultdict(list)
    monthly = Counter()
    for _, _, _, _, _, t, loc in winners:
        if loc is not None and t is not None:
            by_loc[loc].append(t)
            monthly[(t.date().replace(day=1), loc)] += 1
    sessions = []
    gap = datetime.timedelta(minutes=30)
    for loc, times in by_loc.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > gap:
                sessions.append((loc, start, last + gap, n))
                start, n = t, 0
            last, n = t, n + 1
        sessions.append((loc, start, last + gap, n))
    assert_same_rows(sb.sensor_activity_sessions(spark, data_dir), sessions)
    top = []
    months = defaultdict(list)
    for (m, loc), n in monthly.items():
        months[m].append((-n, loc))
    for m, items in months.items():
        for rank, (neg, loc) in enumerate(sorted(items)[:10], 1):
            top.append((m, rank, loc, -neg))
    assert_same_rows(sb.sensor_top_locations(spark, data_dir), top)


def test_key_frequency_and_distinct_keys(spark, data_dir):
    msgs = duck_rows(data_dir, "select topic_partition, msg_offset, published_at, payload from sensor_messages")
    stored = {r[0] for r in duck_rows(data_dir, "select sensor_id from sensor_readings")}
    per_key = defaultdict(list)
    per_day = defaultdict(set)
    for _, _, pub, payload in msgs:
        if ref.reason(payload) is None:
            pairs = ref.parse_object(payload)
            raw = ref.field(pairs, "sensor_id")
            key = ref.canonical(raw)
            per_key[key].append((pub, raw))
            per_day[pub.date()].add(key)
    expected = [
        (k, len(v), len({r for _, r in v}), min(p for p, _ in v), max(p for p, _ in v), k in stored)
        for k, v in per_key.items()
        if len(v) >= 2
    ]
    assert_same_rows(sb.sensor_key_frequency(spark, data_dir), expected)
    got = {r.publish_date: r.n_keys_approx for r in sb.sensor_distinct_keys_approx(spark, data_dir).collect()}
    assert set(got) == set(per_day)
    for d, keys in per_day.items():
        assert abs(got[d] - len(keys)) <= max(2, 0.02 * len(keys))


def test_lateness_report(spark, data_dir):
    msgs = duck_rows(data_dir, "select topic_partition, msg_offset, published_at, payload from sensor_messages")
    days = defaultdict(list)
    for _, _, pub, payload in msgs:
        pairs = ref.parse_object(payload)
        if pairs is None or not ref.unique_ci(pairs):
            continue
        t = ref.iso_time(ref.field(pairs, "data_hora"))
        if t is not None:
            days[pub.date()].append(pub - t)
    hour, day = datetime.timedelta(hours=1), datetime.timedelta(days=1)
    expected = [
        (d, len(lags), sum(x > hour for x in lags), sum(x > day for x in lags),
         sum(x < datetime.timedelta(0) for x in lags), int(max(lags) / datetime.timedelta(seconds=1)))
        for d, lags in days.items()
    ]
    assert_same_rows(sb.sensor_lateness_report(spark, data_dir), expected)


def _fold(s):
    d = unicodedata.normalize("NFD", s)
    return "".join(c for c in d if not unicodedata.combining(c)).strip().lower()


def test_location_spellings(spark, data_dir):
    texts = [r[0] for r in duck_rows(data_dir, "select location from sensor_readings where location is not null")]
    for (payload,) in duck_rows(data_dir, "select payload from sensor_messages"):
        pairs = ref.parse_object(payload)
        found = [v for k, v in pairs or () if k.lower() == "localizacao" and isinstance(v, str)]
        texts += found[-1:]
    counts = Counter(texts)
    groups = defaultdict(set)
    for t in counts:
        groups[_fold(t)].add(t)
    assert_same_rows(sb.sensor_location_spellings(spark, data_dir),
                     [(t, _fold(t), n, len(groups[_fold(t)])) for t, n in counts.items()])


def test_temperature_quantiles(spark, data_dir):
    rows = duck_rows(data_dir, "select location, temperature from sensor_readings "
                     "where location is not null and temperature is not null")
    by_loc = defaultdict(list)
    for loc, t in rows:
        by_loc[loc].append(t)
    for r in sb.sensor_temperature_quantiles_approx(spark, data_dir).collect():
        vals = sorted(by_loc[r.location])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            target = math.ceil(q * n)
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_trip_start_conditions(spark, data_dir):
    assert_same_rows(sb.trip_start_conditions(spark, data_dir), duck_rows(data_dir, sb.TRIP_START_CONDITIONS_SQL))


def test_asof_ties_and_buckets(spark):
    """Made-up readings: same-time ties take the smallest key; earlier buckets carry over."""
    import datetime as dt

    from tripsense.operators.asof import asof_latest

    t = dt.datetime(2026, 5, 1, 10, 0)
    left = spark.createDataFrame(
        [("A", t), ("A", t + dt.timedelta(days=3)), ("B", t), ("A", t - dt.timedelta(days=9)), (None, t)],
        "k string, at timestamp_ntz",
    )
    right = spark.createDataFrame(
        [("A", t, "s2", 1.0), ("A", t, "s1", 2.0), ("A", t - dt.timedelta(days=2), "s0", 3.0),
         ("B", t + dt.timedelta(minutes=1), "s9", 4.0), ("A", None, "s8", 5.0)],
        "loc string, obs timestamp_ntz, sid string, v double",
    )
    got = [(r.k, r.at, r.r_sid, r.r_v) for r in asof_latest(left, right, "k", "at", "loc", "obs", "sid", ["v"]).collect()]
    assert_same_rows_list = [
        ("A", t, "s1", 2.0), ("A", t + dt.timedelta(days=3), "s1", 2.0), ("B", t, None, None),
        ("A", t - dt.timedelta(days=9), None, None), (None, t, None, None),
    ]
    from tests.duck import normalize

    assert normalize(got) == normalize(assert_same_rows_list)
