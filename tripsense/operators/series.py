"""Unbroken daily series: days without readings are filled in between their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_series(readings: DataFrame) -> DataFrame:
    """Mean temperature per location for every calendar day between its first and last measured day.

    A day without readings lies on the straight line between the nearest measured days on both sides. The
    readings are averaged per day first, so a location is one row per measured day when its days are put in
    order, however many readings it has.
    """
    measured = (
        readings.where(F.col("location").isNotNull() & F.col("observed_at").isNotNull() & F.col("temperature").isNotNull())
        .groupBy("location", F.to_date("observed_at").alias("measured_day"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("mean"))
    )
    order = Window.partitionBy("location").orderBy("measured_day")
    spans = measured.withColumns({"next_day": F.lead("measured_day").over(order), "next_mean": F.lead("mean").over(order)})
    days = F.sequence("measured_day", F.coalesce(F.date_sub("next_day", 1), F.col("measured_day")))
    filled = spans.withColumn("day", F.explode(days))
    is_measured = F.col("day") == F.col("measured_day")
    part = F.datediff("day", "measured_day") / F.datediff("next_day", "measured_day")
    return filled.select(
        "location", "day", F.when(is_measured, F.col("n")).otherwise(F.lit(0)).cast("long").alias("n_readings"),
        F.when(is_measured, F.col("mean")).otherwise(F.col("mean") + (F.col("next_mean") - F.col("mean")) * part)
        .alias("temperature"))
