"""Weekly close of the sensor feed: store a week's readings, refresh the days they touch and log the changes.

The close keeps its lasting tables in one folder. Every run adds its own partition to them, numbered by run:

* ``readings``: stored readings, by month of the reading and run; run 0 holds those stored before the first close;
* ``rejects``: messages not stored, with partition, offset, payload and reason;
* ``statistics``: daily statistics per location of the days that the run touched, which replace earlier ones;
* ``log``: the days that the run changed;
* ``positions``: the last offset read per topic partition. It is written last and so marks a finished run.

A run that broke off is repeated under its own number and replaces what it left; a finished run finds no new
messages and changes nothing. Readers of the log and the statistics see finished runs only.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsense.operators import sensor_ingest as si
from tripsense.operators.sensor_analytics import location_daily_stats
from tripsense.session import new_work_dir
from tripsense.sources.inputs import sensor_messages, sensor_readings
from tripsense.sources.tables import read_batches, table_exists_at, write_batch, write_partitions

POSITIONS_DDL = "run_week date, topic_partition int, last_offset bigint"
LOG_DDL = "run_week date, day date, n_stored bigint, n_readings bigint, n_locations bigint"
REJECTS_DDL = "topic_partition int, msg_offset bigint, published_at timestamp_ntz, payload string, reason string"
READINGS_DDL = ("sensor_id string, temperature double, humidity double, observed_at timestamp_ntz, location string, "
                "topic_partition int, msg_offset bigint, month date, batch_id long")
STATISTICS_DDL = ("location string, day date, n_readings bigint, n_temperature bigint, min_temperature double, "
                  "max_temperature double, avg_temperature double, avg_humidity double")


def _store(readings: DataFrame, folder: str, run: int) -> None:
    month = F.trunc("observed_at", "month").alias("month")
    rows = readings.select(*si.READING_COLUMNS, "topic_partition", "msg_offset", month, F.lit(run).cast("long").alias("batch_id"))
    write_partitions(rows, f"{folder}/readings", "month", "batch_id")


def readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """All stored readings with their ``month`` and the run that stored them (``batch_id``)."""
    path = f"{folder}/readings"
    return spark.read.schema(READINGS_DDL).parquet(path) if table_exists_at(spark, path) else spark.createDataFrame([], READINGS_DDL)


def open_tables(stored: DataFrame, folder: str) -> None:
    """Begin the lasting tables of ``folder`` with the readings ``stored`` so far, unless that was done before."""
    spark = stored.sparkSession
    if table_exists_at(spark, f"{folder}/positions"):
        return
    unread = {"topic_partition": F.lit(None).cast("int"), "msg_offset": F.lit(None).cast("bigint")}
    _store(stored.withColumns(unread), folder, 0)
    write_batch(location_daily_stats(stored), f"{folder}/statistics", 0)
    nowhere = [F.lit(None).cast(kind).alias(name) for name, kind in (part.split() for part in POSITIONS_DDL.split(", "))]
    write_batch(spark.range(1).select(*nowhere), f"{folder}/positions", 0)


def land_messages(messages: DataFrame, path: str) -> DataFrame:
    """Decode the messages once, write them by the Monday of their publish week (``week``) and read them back."""
    decoded = si.decode_messages(messages).select(
        "payload", "reason", *si.ARRIVAL, *si.READING_COLUMNS, F.to_date(F.date_trunc("week", "published_at")).alias("week"))
    decoded.write.partitionBy("week").parquet(path)
    return messages.sparkSession.read.schema(decoded.schema).parquet(path)


def close_week(spark: SparkSession, decoded: DataFrame, run_week: date, folder: str) -> bool:
    """Take those of the ``decoded`` messages that ``folder`` has not read yet; returns whether there were any.

    ``decoded`` comes from :func:`land_messages`, or holds the same columns in another written table.
    """
    positions = read_batches(spark, f"{folder}/positions", POSITIONS_DDL)
    run = positions.agg(F.max("batch_id")).first()[0] + 1
    read = positions.groupBy("topic_partition").agg(F.max("last_offset").alias("last_offset"))
    new = decoded.join(F.broadcast(read), "topic_partition", "left").where(
        F.col("last_offset").isNull() | (F.col("msg_offset") > F.col("last_offset"))).drop("last_offset")
    # One row per topic partition.
    ends = new.groupBy("topic_partition").agg(F.max("msg_offset").alias("last_offset")).collect()
    if not ends:
        return False

    earlier = readings_table(spark, folder).where(F.col("batch_id") < run)
    _store(si.first_write_wins_against_store(new, earlier), folder, run)
    winners = readings_table(spark, folder).where(F.col("batch_id") == run)
    write_batch(si.rejects(si.classify(new, winners)), f"{folder}/rejects", run)

    touched = winners.where(F.col("observed_at").isNotNull()).groupBy(
        F.trunc("observed_at", "month").alias("month"), F.to_date("observed_at").alias("day"),
    ).agg(F.count(F.lit(1)).alias("n_stored")).persist(StorageLevel.MEMORY_AND_DISK)
    # The months are named, so that Spark reads only those that hold a touched day.
    months = [r["month"] for r in touched.select("month").distinct().toLocalIterator()]
    held = readings_table(spark, folder).where((F.col("batch_id") <= run) & F.col("month").isin(months)).withColumn(
        "day", F.to_date("observed_at"))
    write_batch(location_daily_stats(held.join(touched, ["month", "day"], "left_semi")), f"{folder}/statistics", run)
    statistics = read_batches(spark, f"{folder}/statistics", STATISTICS_DDL).where(F.col("batch_id") == run)
    after = statistics.groupBy("day").agg(F.sum("n_readings").alias("n_readings"), F.count(F.lit(1)).alias("n_locations"))
    write_batch(touched.join(after, "day").select(F.lit(run_week).alias("run_week"), "day", "n_stored", "n_readings", "n_locations"),
                f"{folder}/log", run)
    write_batch(spark.createDataFrame([(run_week, *end) for end in ends], POSITIONS_DDL), f"{folder}/positions", run)
    touched.unpersist()
    return True


def _finished(spark: SparkSession, folder: str, table: str, columns: str) -> DataFrame:
    runs = read_batches(spark, f"{folder}/positions", POSITIONS_DDL).select("batch_id").distinct()
    return read_batches(spark, f"{folder}/{table}", columns).join(runs, "batch_id", "left_semi")


def close_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every day that a finished run changed."""
    return _finished(spark, folder, "log", LOG_DDL).drop("batch_id")


def statistics_table(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statistics per location: for each day those of the last finished run that touched it."""
    written = _finished(spark, folder, "statistics", STATISTICS_DDL)
    last = written.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return written.join(last, ["day", "batch_id"], "left_semi").drop("batch_id")


def sensor_weekly_close(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Close every calendar week in which messages were published, in order, and return the log of changed days.

    ``work`` holds the lasting tables; given again, only messages that it has not read are taken.
    """
    folder = work or new_work_dir(spark, "sensor-close")
    open_tables(sensor_readings(spark, data_dir), folder)
    landed = land_messages(sensor_messages(spark, data_dir), new_work_dir(spark, "sensor-landing"))
    for monday in sorted(r["week"] for r in landed.select("week").distinct().toLocalIterator()):
        close_week(spark, landed.where(F.col("week") == F.lit(monday)), monday, folder)
    return close_log(spark, folder)
