"""Fleet peak, daily series, demand forecast, export slices and discarded updates."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.duck import assert_same_rows, duck_rows
from tripsense.functions.trip_time import trip_day
from tripsense.operators.fleet import fleet_peak
from tripsense.operators.forecast import demand_forecast
from tripsense.operators.series import daily_series
from tripsense.plans import sensor_batch, sensor_io, trip_reports
from tripsense.sources.inputs import trip_log


def test_fleet_peak(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(trip_reports.trip_fleet_peak(spark, folder), duck_rows(folder, trip_reports.TRIP_FLEET_PEAK_SQL))


def test_fleet_peak_over_midnight(spark):
    trips = spark.createDataFrame(
        [("03-01-2026 22:00", "03-04-2026 00:00"), ("03-01-2026 23:00", "03-02-2026 10:00"),
         ("03-02-2026 10:00", "03-02-2026 11:00"), ("03-04-2026 00:00", "03-04-2026 00:01"),
         ("03-05-2026 09:00", "03-05-2026 09:00"), ("03-05-2026 09:00", None)], "start_text string, end_text string")
    got = [(str(r[0]), r[1], r[2], r[3].strftime("%H:%M")) for r in fleet_peak(trips).orderBy("trip_date").collect()]
    assert got == [("2026-03-01", 2, 2, "23:00"), ("2026-03-02", 1, 2, "00:00"), ("2026-03-04", 1, 1, "00:00")]


def test_daily_series(spark, sf_dir):
    assert_same_rows(sensor_batch.sensor_daily_series(spark, sf_dir), duck_rows(sf_dir, sensor_batch.SENSOR_DAILY_SERIES_SQL))


def test_daily_series_over_new_year(spark):
    rows = [("a", "2025-12-30 08:00", 10.0), ("a", "2025-12-30 20:00", 12.0), ("a", "2026-01-02 00:00", 17.0),
            ("b", "2026-01-01 00:00", 5.0), ("b", None, 9.0), (None, "2026-01-01 00:00", 9.0), ("c", "2026-01-01 00:00", None)]
    readings = spark.createDataFrame(rows, "location string, observed_at string, temperature double").withColumn(
        "observed_at", F.col("observed_at").cast("timestamp_ntz"))
    got = [(r[0], str(r[1]), r[2], round(r[3], 9)) for r in daily_series(readings).orderBy("location", "day").collect()]
    assert got == [("a", "2025-12-30", 2, 11.0), ("a", "2025-12-31", 0, 13.0), ("a", "2026-01-01", 0, 15.0),
                   ("a", "2026-01-02", 1, 17.0), ("b", "2026-01-01", 1, 5.0)]


@pytest.mark.parametrize("weeks_back", [0, 6, 20])
def test_forecast_beats_the_mean_and_keeps_up_with_last_week(spark, sf_dir, weeks_back):
    trips = trip_log(spark, sf_dir).withColumn("day", trip_day("start_text")).where("day IS NOT NULL")
    counts = dict(trips.groupBy("day").count().collect())
    cut = max(counts) - timedelta(days=28 + 7 * weeks_back)
    forecast = {r[0]: r[1] for r in demand_forecast(trips.where(F.col("day") <= F.lit(cut))).collect()}
    assert sorted(forecast) == [cut + timedelta(days=i) for i in range(1, 29)]
    known = [counts.get(min(counts) + timedelta(days=i), 0) for i in range((cut - min(counts)).days + 1)]

    def error(expected):
        return sum(abs(counts.get(d, 0) - expected(d)) for d in forecast) / 28

    mine = error(forecast.get)
    assert mine < error(lambda d: sum(known) / len(known))
    assert mine <= 1.1 * error(lambda d: known[-7:][((d - cut).days - 1) % 7])


def test_forecast_of_short_and_empty_histories(spark):
    schema = "start_text string"
    one = demand_forecast(spark.createDataFrame([("12-31-2025 10:00",), ("12-31-2025 11:00",), ("x",)], schema)).collect()
    assert len(one) == 28 and one[0].trip_date == date(2026, 1, 1) and all(r[1] == 2 for r in one)
    assert demand_forecast(spark.createDataFrame([(None,)], schema)).collect() == []


def test_export_slices(spark, odd_dir, sf_dir):
    for folder in (odd_dir, sf_dir):
        for slices in (1, 3, 16):
            got = sensor_io.sensor_store_readback_files(spark, folder, slices)
            assert_same_rows(got, duck_rows(folder, "select * from sensor_readings"))
    empty = sensor_io.new_work_dir(spark, "test-empty-readings")
    spark.createDataFrame([], sensor_io.READINGS_DDL).write.parquet(f"{empty}/sensor_readings.parquet")
    assert sensor_io.sensor_store_readback_files(spark, empty).collect() == []


def test_discarded_updates(spark, sf_dir):
    found = {r.sensor_id: r for r in sensor_batch.sensor_discarded_updates(spark, sf_dir).collect()}
    duplicates = {r.outcome: r.n_messages for r in sensor_batch.sensor_reject_counts(spark, sf_dir).collect()}["duplicate_key"]
    assert sum(r.n_discarded for r in found.values()) == duplicates

    # The same message by message, in order of arrival.
    columns = ("temperature", "humidity", "observed_at", "location")
    stored = {r.sensor_id: tuple(r[c] for c in columns) for r in spark.read.parquet(f"{sf_dir}/sensor_readings.parquet").collect()}
    decoded = sensor_batch._decoded(spark, sf_dir).select("reason", "published_at", "topic_partition", "msg_offset", "sensor_id", *columns)
    expected = {}
    for r in sorted((r for r in decoded.collect() if r.reason is None), key=lambda r: tuple(r)[1:4]):
        values = tuple(r[c] for c in columns)
        if r.sensor_id not in stored:
            stored[r.sensor_id] = values
            continue
        kept = stored[r.sensor_id]
        n, different, newer, latest = expected.get(r.sensor_id, (0, 0, 0, None))
        at, old = r.observed_at, kept[2]
        expected[r.sensor_id] = (n + 1, different + (values != kept), newer + bool(at and old and at > old),
                                 max((t for t in (latest, at) if t), default=None))
    got = {k: (r.n_discarded, r.n_different, r.n_newer, r.latest_at) for k, r in found.items()}
    assert got == expected and all(found[k].stored_at == stored[k][2] for k in found)
