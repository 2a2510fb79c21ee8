"""Model jobs: trip meeting model, category classifier, sensor anomaly scores and forecasts.

Training runs on Spark ML (distributed tree aggregation of gradients) or on
SQL aggregate functions; nothing is collected to the driver except fitted
coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsense.functions.labels import BUSINESS, FOLDED_BUSINESS, FOLDED_PERSONAL, MEETING, PERSONAL, fold_text
from tripsense.functions.trip_time import parse_trip_time
from tripsense.operators import sensor_ingest as si
from tripsense.sources.inputs import sensor_messages, sensor_readings, trip_log

MEETING_TERMS = ["business", "log_distance", "office_hours"]


def meeting_features(trips: DataFrame) -> DataFrame:
    """Rows and features of the meeting model: label, business, log_distance, office_hours."""
    t = trips.select("category", "distance", "purpose", parse_trip_time("start_text").alias("start_at"))
    t = t.where(F.col("purpose").isNotNull() & F.col("start_at").isNotNull() & (F.col("distance") >= 0))
    return t.select(
        F.when(F.col("purpose") == MEETING, 1.0).otherwise(0.0).alias("label"),
        F.when(F.col("category") == BUSINESS, 1.0).otherwise(0.0).alias("business"),
        F.log1p(F.col("distance").cast("double")).alias("log_distance"),
        F.when(F.hour("start_at").between(9, 17), 1.0).otherwise(0.0).alias("office_hours"),
    )


def fit_meeting_model(features: DataFrame, l2: float = 0.005) -> DataFrame:
    """Weights minimising mean logistic loss + ``l2``*|w|^2 (intercept free), as (term, weight).

    Spark ML's objective is mean loss + regParam/2 * |w|^2 on unstandardised
    features, so regParam = 2 * l2.
    """
    assembled = VectorAssembler(inputCols=MEETING_TERMS, outputCol="features").transform(features)
    lr = LogisticRegression(
        regParam=2 * l2,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
        family="binomial",
    )
    model = lr.fit(assembled)
    spark = features.sparkSession
    rows = [("intercept", float(model.intercept))]
    rows += [(t, float(w)) for t, w in zip(MEETING_TERMS, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, weight double")


def trip_meeting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularised logistic model of meeting purpose from category, distance and start hour."""
    return fit_meeting_model(meeting_features(trip_log(spark, data_dir)))


def _category_frame(trips: DataFrame) -> DataFrame:
    start = parse_trip_time("start_text")
    folded = fold_text("category")
    known = F.when(folded.isin(*FOLDED_BUSINESS), F.lit(BUSINESS)).when(
        folded.isin(*FOLDED_PERSONAL), F.lit(PERSONAL)
    )
    return trips.select(
        "start_text",
        "origin",
        "destination",
        "distance",
        "purpose",
        "category",
        known.alias("known_category"),
        F.coalesce(F.hour(start), F.lit(-1)).cast("string").alias("hour"),
        F.coalesce(F.weekday(F.to_date(start)), F.lit(-1)).cast("string").alias("weekday"),
        F.log1p(F.greatest(F.coalesce(F.col("distance"), F.lit(0)), F.lit(0)).cast("double")).alias(
            "log_distance"
        ),
        F.coalesce(fold_text("purpose"), F.lit("")).alias("purpose_key"),
        F.coalesce(F.col("origin"), F.lit("")).alias("origin_key"),
        F.coalesce(F.col("destination"), F.lit("")).alias("destination_key"),
    )


def category_pipeline() -> Pipeline:
    hasher = FeatureHasher(
        inputCols=["origin_key", "destination_key", "purpose_key", "hour", "weekday", "log_distance"],
        outputCol="features",
        categoricalCols=["hour", "weekday"],
        numFeatures=1 << 14,
    )
    lr = LogisticRegression(labelCol="label", regParam=0.01, maxIter=200)
    return Pipeline(stages=[hasher, lr])


def fit_category_classifier(frame: DataFrame, seed: int = 7, holdout: float = 0.2):
    """Fit on rows with a known category; returns (model, held-out accuracy, majority rate).

    With ``holdout`` 0 the model learns from every known row and no accuracy is measured.
    """
    known = frame.where(F.col("known_category").isNotNull()).withColumn(
        "label", F.when(F.col("known_category") == BUSINESS, 1.0).otherwise(0.0)
    )
    if holdout <= 0:
        return category_pipeline().fit(known), None, None
    train, test = known.randomSplit([1 - holdout, holdout], seed)
    model = category_pipeline().fit(train)
    scored = model.transform(test)
    stats = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("business_rate"),
    ).first()
    majority = max(stats["business_rate"], 1 - stats["business_rate"])
    return model, stats["accuracy"], majority


def trip_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category for raw trips whose category is missing or unknown.

    The model learns from rows whose category folds to business or personal
    (hashed places and purpose, start hour and weekday, log distance).
    """
    frame = _category_frame(trip_log(spark, data_dir))
    model, _, _ = fit_category_classifier(frame, holdout=0.0)
    unknown = frame.where(F.col("known_category").isNull())
    scored = model.transform(unknown)
    p_business = vector_to_array("probability")[1]
    return scored.select(
        "start_text",
        "origin",
        "destination",
        "distance",
        "purpose",
        "category",
        F.when(F.col("prediction") == 1.0, F.lit(BUSINESS)).otherwise(F.lit(PERSONAL)).alias("predicted_category"),
        F.greatest(p_business, 1 - p_business).alias("confidence"),
    )


def location_baselines(readings: DataFrame, min_history: int = 10, accuracy: int = 10000) -> DataFrame:
    """Per location: robust centre and spread (median, MAD) of temperature and humidity."""
    rows = readings.where(F.col("location").isNotNull())
    med = rows.groupBy("location").agg(
        F.count("temperature").alias("n_t"),
        F.count("humidity").alias("n_h"),
        F.percentile_approx("temperature", 0.5, accuracy).alias("med_t"),
        F.percentile_approx("humidity", 0.5, accuracy).alias("med_h"),
    )
    dev = rows.join(med, "location").groupBy("location").agg(
        F.percentile_approx(F.abs(F.col("temperature") - F.col("med_t")), 0.5, accuracy).alias("mad_t"),
        F.percentile_approx(F.abs(F.col("humidity") - F.col("med_h")), 0.5, accuracy).alias("mad_h"),
    )
    return med.join(dev, "location").where((F.col("n_t") >= min_history) | (F.col("n_h") >= min_history))


def anomaly_scores(readings: DataFrame, baselines: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-scores |x - median| / (1.4826 * MAD) against each location's baseline."""
    def score(x: str, med: str, mad: str):
        return F.when(F.col(mad) > 0, F.abs(F.col(x) - F.col(med)) / (F.lit(1.4826) * F.col(mad)))

    scored = readings.join(baselines, "location", "left").select(
        "sensor_id",
        "location",
        "observed_at",
        "temperature",
        "humidity",
        score("temperature", "med_t", "mad_t").alias("temperature_score"),
        score("humidity", "med_h", "mad_h").alias("humidity_score"),
    )
    flag = (F.coalesce(F.col("temperature_score"), F.lit(0.0)) > threshold) | (
        F.coalesce(F.col("humidity_score"), F.lit(0.0)) > threshold
    )
    return scored.withColumn("is_anomaly", flag)


def sensor_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings of the topic scored against baselines learned from stored history."""
    stored = sensor_readings(spark, data_dir)
    accepted = si.accepted_readings(sensor_messages(spark, data_dir), stored)
    return anomaly_scores(accepted, location_baselines(stored))


def daily_means(readings: DataFrame) -> DataFrame:
    return (
        readings.where(F.col("location").isNotNull() & F.col("observed_at").isNotNull())
        .groupBy("location", F.to_date("observed_at").alias("day"))
        .agg(F.avg("temperature").alias("avg_temperature"))
        .where(F.col("avg_temperature").isNotNull())
    )


def trend_forecast(daily: DataFrame, horizon: int = 7, min_days: int = 3) -> DataFrame:
    """Least-squares linear trend of daily means per location, extended ``horizon`` days.

    With fewer than ``min_days`` days there is no trend yet, and their mean is the forecast.

    Slope and intercept are SQL regression aggregates over the day number, so
    the fit is one partial aggregation per location.
    """
    x = F.unix_date("day").cast("double")
    fit = daily.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max("day").alias("last_day"),
        F.regr_slope("avg_temperature", x).alias("slope"),
        F.regr_intercept("avg_temperature", x).alias("intercept"),
        F.avg("avg_temperature").alias("mean"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    day = F.date_add("last_day", F.col("horizon"))
    trend = F.when(F.col("n_days") >= min_days, F.col("intercept") + F.col("slope") * F.unix_date(day).cast("double"))
    predicted = F.coalesce(trend, F.col("mean"))
    return steps.select(
        "location",
        day.alias("forecast_date"),
        F.col("horizon").cast("int"),
        predicted.alias("predicted_temperature"),
        F.col("n_days").cast("bigint"),
    )


def sensor_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next seven days of each location's daily mean temperature from its linear trend."""
    return trend_forecast(daily_means(sensor_readings(spark, data_dir)))


__all__ = [
    "trip_meeting_model",
    "trip_category_classifier",
    "sensor_anomaly_model",
    "sensor_temperature_forecast",
]
