"""Monthly close of the trip log: load what arrived in a month and log every published day that it changed.

The close keeps four lasting tables in one folder. Every run adds its own partition to them, numbered by run:

* ``rows``: loaded trip rows, by month of the trip and run;
* ``set_aside``: lines that could not be loaded, with file, line number and reason;
* ``log``: the days that the run published, with their trips before and after;
* ``files``: the files seen, with a digest of their content. It is written last and so marks a finished run.

A fifth table, ``daily``, holds the published summary, one partition per day. A run that broke off is repeated
under its own number and replaces what it left; a finished run finds no new files and changes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripsense.functions.trip_time import trip_day
from tripsense.operators import daily
from tripsense.operators.trip_files import quarantine
from tripsense.session import new_work_dir
from tripsense.sources.inputs import trip_lines
from tripsense.sources.landing import TRIP_COLUMNS
from tripsense.sources.tables import read_batches, table_exists_at, write_batch, write_partitions
from tripsense.streaming.trip_stream import RAW_DDL, read_daily

FILES_DDL = "file_name string, arrived_at timestamp_ntz, content string, run_month date"
SET_ASIDE_DDL = "file_name string, line_no int, reason string"
LOG_DDL = "run_month date, trip_date date, n_rows bigint, n_trips_before int, n_trips int, restated boolean"
ROWS_DDL = f"{RAW_DDL}, trip_date date, trip_month date, batch_id long"


def content_digest() -> Column:
    """Aggregate over a file's lines that is equal for files with the same numbered lines, in any order."""
    hashes = (F.xxhash64("line_no", "line"), F.xxhash64("line", "line_no"))
    return F.concat_ws(":", F.count(F.lit(1)), *(F.sum(h.cast("decimal(20,0)")) for h in hashes))


def delivered_files(lines: DataFrame) -> DataFrame:
    """One row per file: its name, arrival and content digest."""
    return lines.groupBy("file_name").agg(
        F.min("arrived_at").cast("timestamp_ntz").alias("arrived_at"), content_digest().alias("content"))


def first_deliveries(new: DataFrame, seen: DataFrame) -> DataFrame:
    """Those of the ``new`` files whose content neither a ``seen`` file nor an earlier new one holds."""
    order = Window.partitionBy("content").orderBy("arrived_at", "file_name")
    unseen = new.join(seen.select("content").distinct(), "content", "left_anti")
    return unseen.withColumn("delivery", F.row_number().over(order)).where("delivery = 1").drop("delivery")


def _changes(before: DataFrame, after: DataFrame, loaded: DataFrame, run_month: date) -> DataFrame:
    """The log of one run: for each day with ``loaded`` rows, the published row before and after."""
    values = [F.struct(*[c for c in daily.DAILY_COLUMNS if c != "trip_date"]).alias(name) for name in ("old", "new")]
    return (
        loaded.join(after.select("trip_date", values[1]), "trip_date")
        .join(before.select("trip_date", values[0]), "trip_date", "left")
        .select(F.lit(run_month).alias("run_month"), "trip_date", "n_rows", F.col("old.n_trips").alias("n_trips_before"),
                F.col("new.n_trips").alias("n_trips"),
                (F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("restated"))
    )


def close_month(spark: SparkSession, lines: DataFrame, run_month: date, folder: str) -> bool:
    """Load the files of ``lines`` that ``folder`` has not seen; returns whether there were any.

    ``lines`` holds the landing lines of the month (``file_name``, ``arrived_at``, ``line_no``, ``line``).
    """
    seen = read_batches(spark, f"{folder}/files", FILES_DDL)
    new = delivered_files(lines).join(seen.select("file_name"), "file_name", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    if new.isEmpty():
        new.unpersist()
        return False
    run = (seen.agg(F.max("batch_id")).first()[0] or 0) + 1

    fresh = first_deliveries(new, seen).select("file_name")
    checked = quarantine(lines.join(fresh, "file_name", "left_semi")).persist(StorageLevel.MEMORY_AND_DISK)
    write_batch(checked.where("reason IS NOT NULL").select("file_name", F.col("line_no").cast("int"), "reason"),
                f"{folder}/set_aside", run)
    dated = checked.where("reason IS NULL").select(*TRIP_COLUMNS, trip_day("start_text").alias("trip_date"))
    write_partitions(dated.withColumns({"trip_month": F.trunc("trip_date", "month"), "batch_id": F.lit(run).cast("long")}),
                     f"{folder}/rows", "trip_month", "batch_id")
    checked.unpersist()

    if table_exists_at(spark, f"{folder}/rows"):
        rows = spark.read.schema(ROWS_DDL).parquet(f"{folder}/rows").where("trip_date IS NOT NULL")
        loaded = rows.where(F.col("batch_id") == run).groupBy("trip_month", "trip_date").agg(
            F.count(F.lit(1)).alias("n_rows")).persist(StorageLevel.MEMORY_AND_DISK)
        # The months are named, so that Spark reads only those that hold a touched day.
        months = [r["trip_month"] for r in loaded.select("trip_month").distinct().toLocalIterator()]
        touched = rows.where((F.col("batch_id") <= run) & F.col("trip_month").isin(months)).join(
            loaded, ["trip_month", "trip_date"], "left_semi")
        # Both states come from the rows, which a repeated run finds unchanged, not from the table being replaced.
        after = daily.daily_summary(touched).persist(StorageLevel.MEMORY_AND_DISK)
        before = daily.daily_summary(touched.where(F.col("batch_id") < run))
        write_batch(_changes(before, after, loaded.drop("trip_month"), run_month), f"{folder}/log", run)
        write_partitions(after, f"{folder}/daily", "trip_date")
        after.unpersist()
        loaded.unpersist()
    write_batch(new.select("file_name", "arrived_at", "content", F.lit(run_month).alias("run_month")), f"{folder}/files", run)
    new.unpersist()
    return True


def close_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every published day that a finished run added or restated."""
    finished = read_batches(spark, f"{folder}/files", FILES_DDL).select("batch_id").distinct()
    return read_batches(spark, f"{folder}/log", LOG_DDL).join(finished, "batch_id", "left_semi").drop("batch_id")


def published_days(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table as the last run left it."""
    return read_daily(spark, f"{folder}/daily")


def trip_monthly_close(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Close every month in which files arrived, in order, and return the log of published days.

    ``work`` holds the lasting tables; given again, only files that it has not seen are loaded.
    """
    folder = work or new_work_dir(spark, "trip-close")
    landing = new_work_dir(spark, "trip-landing")
    lines = trip_lines(spark, data_dir)
    arrival = lines.groupBy("file_name").agg(F.trunc(F.min("arrived_at"), "month").alias("run_month"))
    lines.join(arrival, "file_name").write.partitionBy("run_month").parquet(landing)
    landed = spark.read.schema("file_name string, arrived_at timestamp_ntz, line_no int, line string, run_month date").parquet(landing)
    for month in sorted(r["run_month"] for r in landed.select("run_month").distinct().toLocalIterator()):
        close_month(spark, landed.where(F.col("run_month") == F.lit(month)), month, folder)
    return close_log(spark, folder)
