"""Expected trips per day, from the same weekdays of the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsense.functions.trip_time import trip_day

FORECAST_DDL = "trip_date date, n_trips_forecast double"


def demand_forecast(trips: DataFrame, days: int = 28, weeks: int = 12, fading: float = 0.9) -> DataFrame:
    """Expected number of trips for each of the ``days`` after the last day with trips.

    Demand follows the week, and single weeks vary by chance. So a day is expected to see the mean of the same
    weekday in the last ``weeks`` weeks, in which each week counts ``fading`` times as much as the next.
    Days without trips count as 0 from the first day with trips on. Without any dated trip there is no forecast.
    """
    spark = trips.sparkSession
    counts = trips.groupBy(trip_day("start_text").alias("known_date")).agg(F.count(F.lit(1)).alias("n")).where(
        F.col("known_date").isNotNull())
    first, last = counts.agg(F.min("known_date"), F.max("known_date")).first()
    if last is None:
        return spark.createDataFrame([], FORECAST_DDL)
    ahead = spark.range(1, days + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("trip_date"), ((F.col("id") - 1) % 7 + 1).alias("step"))
    same_weekday = ahead.select("trip_date", "step", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week")).select(
        "trip_date", "week", F.date_add(F.lit(last), (F.col("step") - 7 * F.col("week")).cast("int")).alias("known_date"),
    ).where(F.col("known_date") >= F.lit(first))
    weight = F.pow(F.lit(fading), F.col("week"))
    expected = same_weekday.join(counts, "known_date", "left").groupBy("trip_date").agg(
        (F.sum(weight * F.coalesce("n", F.lit(0))) / F.sum(weight)).alias("n_trips_forecast"))
    # A weekday that the history does not reach yet is expected to be as busy as the mean day.
    mean_day = counts.agg(F.sum("n")).first()[0] / ((last - first).days + 1)
    return ahead.join(expected, "trip_date", "left").select(
        "trip_date", F.coalesce("n_trips_forecast", F.lit(float(mean_day))).alias("n_trips_forecast"))
