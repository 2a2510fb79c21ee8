"""Results do not depend on the session time zone or on ANSI mode: times are zoneless, casts are safe."""

from __future__ import annotations

import pytest

from tests.duck import normalize
from tripsense.plans import sensor_batch, trip_reports, trip_summaries
from tripsense.operators import sensor_analytics as sa
from tripsense.streaming import sensor_windows as sw

JOBS = [
    trip_summaries.trip_daily_summary,
    trip_reports.trip_weekday_hour_profile,
    trip_reports.trip_duration_stats,
    sensor_batch.sensor_lateness_report,
    sensor_batch.trip_start_conditions,
    sensor_batch.sensor_gap_detection,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_zone(spark, sf_dir, job):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "UTC")
        utc = normalize(job(spark, sf_dir).collect())
        spark.conf.set(key, "America/New_York")
        other = normalize(job(spark, sf_dir).collect())
    finally:
        spark.conf.set(key, before)
    assert utc == other


def test_windows_in_another_zone(spark, sf_dir):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    accepted = sensor_batch.accepted(spark, sf_dir)
    try:
        spark.conf.set(key, "UTC")
        utc = (normalize(sw.merge_sliding(sw.sliding_partials(accepted)).collect()),
               normalize(sw.merge_hourly(sw.hourly_partials(accepted)).collect()),
               normalize(sa.activity_sessions(accepted, 30).collect()))
        spark.conf.set(key, "America/New_York")
        other = (normalize(sw.merge_sliding(sw.sliding_partials(accepted)).collect()),
                 normalize(sw.merge_hourly(sw.hourly_partials(accepted)).collect()),
                 normalize(sa.activity_sessions(accepted, 30).collect()))
    finally:
        spark.conf.set(key, before)
    assert utc == other


ANSI_JOBS = [
    trip_summaries.trip_daily_summary,
    trip_reports.trip_time_parse,
    sensor_batch.sensor_message_validate,
    sensor_batch.sensor_json_decode,
    sensor_batch.sensor_first_write_wins,
]


@pytest.mark.parametrize("job", ANSI_JOBS, ids=[j.__name__ for j in ANSI_JOBS])
def test_same_result_without_ansi_mode(spark, odd_dir, job):
    key = "spark.sql.ansi.enabled"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "true")
        strict = normalize(job(spark, odd_dir).collect())
        spark.conf.set(key, "false")
        lenient = normalize(job(spark, odd_dir).collect())
    finally:
        spark.conf.set(key, before)
    assert strict == lenient
