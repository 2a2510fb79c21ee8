"""How many vehicles the trips need: in all at a day's busiest moment, and at each place from the outset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsense.functions.trip_time import parse_trip_time


def timed_trips(trips: DataFrame) -> DataFrame:
    """Start and end of the trips that have both, the end after the start."""
    timed = trips.select(parse_trip_time("start_text").alias("start_at"), parse_trip_time("end_text").alias("end_at"))
    return timed.where(F.col("end_at") > F.col("start_at"))


def fleet_peak(trips: DataFrame) -> DataFrame:
    """Per day on which trips start: the largest number of trips under way and when it was first reached.

    A trip counts from its start up to, but not at, its end, and over midnight it is carried into the next
    days. Starts and ends are first summed per minute, so that a day is at most 1,440 rows whatever its number
    of trips. What is carried into each day is a running total of one row per day.
    """
    changes = timed_trips(trips).select(F.explode(F.array(
        F.struct(F.col("start_at").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end_at").alias("moment"), F.lit(-1).alias("change")),
    )).alias("c")).select("c.*")
    moments = changes.groupBy("moment").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("n_started"),
    ).withColumn("trip_date", F.to_date("moment"))
    days = moments.groupBy("trip_date").agg(F.sum("change").alias("change"), F.sum("n_started").alias("n_started"))
    before = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("carried", F.coalesce(F.sum("change").over(before), F.lit(0))).where("n_started > 0")

    # The number carried into a day holds from midnight on, so midnight is a moment of every day.
    steps = moments.select("trip_date", "moment", "change").unionByName(
        carried.select("trip_date", F.col("trip_date").cast("timestamp_ntz").alias("moment"), F.col("carried").alias("change")))
    at = steps.groupBy("trip_date", "moment").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("trip_date").orderBy("moment")
    peaks = at.withColumn("under_way", F.sum("change").over(so_far)).groupBy("trip_date").agg(
        F.min(F.struct((-F.col("under_way")).alias("less"), "moment")).alias("top"))
    return peaks.join(carried, "trip_date").select(
        "trip_date", "n_started", (-F.col("top.less")).alias("peak"), F.col("top.moment").alias("peak_at"))


def vehicle_needs(trips: DataFrame) -> DataFrame:
    """Per place: the vehicles that must stand there at the outset so that no departure lacks one.

    Each trip takes a vehicle from its origin when it starts and leaves it at its destination when it ends, free
    for a trip that starts at that moment. Only trips with both places and both times count, the end after the
    start. The balance of a place is followed within each day first, where at most 1,440 minutes are put in
    order, and then over the days, so that a busy place is spread over many tasks.
    """
    used = trips.select(
        "origin", "destination", parse_trip_time("start_text").alias("start_at"), parse_trip_time("end_text").alias("end_at"),
    ).where(F.col("origin").isNotNull() & F.col("destination").isNotNull() & (F.col("end_at") > F.col("start_at")))
    moves = used.select(F.explode(F.array(
        F.struct(F.col("origin").alias("place"), F.col("start_at").alias("moment"), F.lit(-1).alias("change")),
        F.struct(F.col("destination").alias("place"), F.col("end_at").alias("moment"), F.lit(1).alias("change")),
    )).alias("m")).select("m.*")
    moments = moves.groupBy("place", "moment").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") < 0).alias("n_out"), F.count_if(F.col("change") > 0).alias("n_in"))

    within = Window.partitionBy("place", "day").orderBy("moment")
    days = (
        moments.withColumn("day", F.to_date("moment")).withColumn("balance", F.sum("change").over(within))
        .groupBy("place", "day").agg(
            F.min(F.struct("balance", "moment")).alias("low"), F.sum("change").alias("change"),
            F.sum("n_out").alias("n_out"), F.sum("n_in").alias("n_in"))
    )
    before = Window.partitionBy("place").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(before), F.lit(0))
    places = days.withColumn("low", F.struct((carried + F.col("low.balance")).alias("balance"), F.col("low.moment"))).groupBy(
        "place").agg(F.min("low").alias("low"), F.sum("change").alias("change"), F.sum("n_out").alias("n_departures"),
                     F.sum("n_in").alias("n_arrivals"))
    needed = F.greatest(-F.col("low.balance"), F.lit(0))
    return places.select(
        "place", "n_departures", "n_arrivals", needed.alias("n_needed"),
        F.when(needed > 0, F.col("low.moment")).alias("empty_at"), (needed + F.col("change")).alias("n_final"))
