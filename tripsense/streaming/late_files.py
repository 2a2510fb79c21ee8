"""Which loaded days a late landing file reopens, reported as the files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripsense.functions.trip_time import trip_day
from tripsense.sources.landing import FILE_KEY
from tripsense.sources.tables import read_batches, write_batch

DAYS_DDL = "trip_date date, n_rows bigint"
REPORT_DDL = ("file_name string, arrived_at timestamp_ntz, trip_date date, n_rows_before bigint, n_rows bigint, "
              "lag_days int")


def reopened_days(counts: DataFrame, loaded: DataFrame) -> DataFrame:
    """Days of new files that earlier files held already.

    ``counts`` has the rows per day of each new file (``file_name``, ``arrived_at``, ``trip_date``, ``n_rows``),
    ``loaded`` the rows per day of all files before them. Files of ``counts`` reopen each other's days, too.
    """
    earlier = Window.partitionBy("trip_date").orderBy("arrived_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)) + F.coalesce("n_loaded", F.lit(0))
    known = loaded.groupBy("trip_date").agg(F.sum("n_rows").alias("n_loaded"))
    return counts.join(known, "trip_date", "left").withColumn("n_rows_before", before).where("n_rows_before > 0").select(
        "file_name", "arrived_at", "trip_date", "n_rows_before", "n_rows",
        F.datediff(F.to_date("arrived_at"), "trip_date").alias("lag_days"))


def start_late_report(rows: DataFrame, manifest: str, folder: str) -> StreamingQuery:
    """Report reopened days after each micro-batch of landing ``rows``, which carry their file's key.

    Files must stream in order of arrival. ``manifest`` names and dates them by key. Between batches only the
    number of rows per day is kept. A repeated batch replaces its own report and counts.
    """
    spark = rows.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        files = spark.read.parquet(manifest)
        counts = (
            batch.groupBy(FILE_KEY, trip_day("start_text").alias("trip_date")).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("trip_date").isNotNull()).join(files, FILE_KEY).persist()
        )
        loaded = read_batches(spark, f"{folder}/days", DAYS_DDL, below=batch_id)
        write_batch(reopened_days(counts, loaded), f"{folder}/report", batch_id)
        write_batch(counts.groupBy("trip_date").agg(F.sum("n_rows").alias("n_rows")), f"{folder}/days", batch_id)
        counts.unpersist()

    return rows.writeStream.foreachBatch(run).option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True).start()


def late_report(spark: SparkSession, folder: str) -> DataFrame:
    """All reports so far."""
    return read_batches(spark, f"{folder}/report", REPORT_DDL).drop("batch_id")
