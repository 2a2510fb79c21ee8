"""Model jobs: exact optimum, held-out accuracy and direct recomputation."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.duck import duck_rows
from tests.test_trip_reports import _trip_time
from tripsense.plans import models


def test_meeting_model_is_the_regularised_optimum(spark, sf_dir):
    rows = duck_rows(sf_dir, "select category, distance, purpose, start_text from trip_log")
    xs, ys = [], []
    for cat, dist, purpose, start in rows:
        at = _trip_time(start)
        if purpose is None or at is None or dist is None or dist < 0:
            continue
        xs.append([1.0, 1.0 if cat == "Negocio" else 0.0, math.log1p(dist), 1.0 if 9 <= at.hour <= 17 else 0.0])
        ys.append(1.0 if purpose == "Reunião" else 0.0)
    x, y = np.array(xs), np.array(ys)
    w = np.zeros(4)
    reg = np.diag([0.0, 1.0, 1.0, 1.0]) * 0.01
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) / len(y) + reg @ w
        hess = (x * (p * (1 - p))[:, None]).T @ x / len(y) + reg
        w -= np.linalg.solve(hess, grad)
    got = {r.term: r.weight for r in models.trip_meeting_model(spark, sf_dir).collect()}
    for term, value in zip(["intercept", "business", "log_distance", "office_hours"], w):
        assert abs(got[term] - value) < 1e-5, (term, got[term], value)


def test_category_classifier_beats_guessing(spark, sf_dir):
    frame = models._category_frame(spark.read.parquet(f"{sf_dir}/trip_log.parquet"))
    _, accuracy, majority = models.fit_category_classifier(frame, holdout=0.3)
    assert accuracy >= majority - 0.02
    # Trips made up for the test: the purpose alone tells the category.
    made_up = spark.range(2000).select(
        F.lit("03-01-2021 08:00").alias("start_text"), F.lit("A").alias("origin"), F.lit("B").alias("destination"),
        (F.col("id") % 50).cast("int").alias("distance"),
        F.when(F.xxhash64("id") % 2 == 0, "Entrega").otherwise("Lazer").alias("purpose"),
    ).withColumn("category", F.when(F.col("purpose") == "Entrega", "Negocio").otherwise("Pessoal"))
    _, accuracy, majority = models.fit_category_classifier(models._category_frame(made_up), holdout=0.3)
    assert accuracy > 0.95 and majority < 0.6
    out = models.trip_category_classifier(spark, sf_dir)
    unknown = duck_rows(sf_dir, "select count(*) from trip_log where category is null or "
                        "lower(trim(strip_accents(category))) not in ('negocio', 'negocios', 'pessoal')")[0][0]
    assert out.count() == unknown
    assert out.where("predicted_category not in ('Negocio', 'Pessoal')").count() == 0


def test_forecast_is_the_least_squares_trend(spark, sf_dir):
    rows = duck_rows(sf_dir, "select location, cast(observed_at as date) d, avg(temperature) from sensor_readings "
                     "where location is not null and observed_at is not null and temperature is not null "
                     "group by all")
    by_loc = defaultdict(list)
    for loc, d, t in rows:
        by_loc[loc].append((d, t))
    got = defaultdict(dict)
    for r in models.sensor_temperature_forecast(spark, sf_dir).collect():
        got[r.location][r.horizon] = r.predicted_temperature
    checked = 0
    for loc, pts in by_loc.items():
        if len(pts) < 3 or len({d for d, _ in pts}) < 2:
            continue
        xs = np.array([(d.toordinal()) for d, _ in pts], dtype=float)
        ys = np.array([t for _, t in pts])
        slope, intercept = np.polyfit(xs, ys, 1)
        last = max(d for d, _ in pts)
        pred = intercept + slope * (last.toordinal() + 1)
        assert abs(got[loc][1] - pred) < 1e-6
        checked += 1
    assert checked > 10


def test_anomaly_scores_find_planted_outliers(spark):
    # Readings made up for the test: two places with their own usual range, then one far value at each.
    schema = "sensor_id string, location string, observed_at timestamp_ntz, temperature double, humidity double"
    usual = [(f"{p}{i}", p, None, base + i % 5, 50.0 + i % 3) for p, base in (("A", 10.0), ("B", 30.0)) for i in range(50)]
    new = [("a-far", "A", None, 31.0, 51.0), ("a-usual", "A", None, 12.0, 51.0), ("b-usual", "B", None, 31.0, 51.0),
           ("b-damp", "B", None, 32.0, 90.0), ("unknown", "C", None, 500.0, 500.0), ("empty", "A", None, None, None)]
    baselines = models.location_baselines(spark.createDataFrame(usual, schema))
    scored = models.anomaly_scores(spark.createDataFrame(new, schema), baselines).collect()
    assert len(scored) == len(new)
    assert {r.sensor_id for r in scored if r.is_anomaly} == {"a-far", "b-damp"}


def test_anomaly_model_scores_every_accepted_reading(spark, sf_dir):
    out = models.sensor_anomaly_model(spark, sf_dir)
    assert out.count() == models.si.accepted_readings(
        spark.read.parquet(f"{sf_dir}/sensor_messages.parquet"), spark.read.parquet(f"{sf_dir}/sensor_readings.parquet")
    ).count()
