"""Per-batch outputs of the sensor stream: window partial aggregates and alerts.

Window statistics are kept as partial aggregates (count, sum, max) written
per micro-batch under its ``batch_id``; the current result merges the
partials. Late messages simply add partials to old windows, and the merged
result is the same whatever the batch boundaries, so no watermark drops data.
Alerts are rows written per batch: a replay rewrites its own partition, so
each alert is emitted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsense.sources.tables import read_batches, write_batch
from tripsense.streaming.sensor_ingest import BatchOutput, BatchResult

HOURLY_DDL = "location string, window_start timestamp_ntz, n bigint, n_t bigint, sum_t double, max_t double"
SLIDING_DDL = "location string, window_start timestamp_ntz, window_end timestamp_ntz, n bigint, sum_t double"
ALERTS_DDL = (
    "sensor_id string, location string, observed_at timestamp_ntz, temperature double, humidity double, "
    "alert string"
)
REJECT_RATE_DDL = "window_start timestamp_ntz, n bigint, n_rejected bigint"


def hourly_partials(accepted: DataFrame) -> DataFrame:
    """Per (location, hour) partial statistics of accepted readings."""
    rows = accepted.where(F.col("observed_at").isNotNull())
    return rows.groupBy("location", F.window("observed_at", "1 hour")["start"].cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("temperature").alias("n_t"),
        F.sum("temperature").alias("sum_t"),
        F.max("temperature").alias("max_t"),
    )


def merge_hourly(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy("location", "window_start").agg(
        F.sum("n").alias("n_readings"),
        F.sum("n_t").alias("n_t"),
        F.sum("sum_t").alias("sum_t"),
        F.max("max_t").alias("max_temperature"),
    )
    return merged.select(
        "location",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "n_readings",
        F.when(F.col("n_t") > 0, F.col("sum_t") / F.col("n_t")).alias("avg_temperature"),
        "max_temperature",
    )


def sliding_partials(accepted: DataFrame, length: str = "30 minutes", step: str = "10 minutes") -> DataFrame:
    """Per (location, sliding window) count and temperature sum; windows aligned to midnight."""
    rows = accepted.where(F.col("observed_at").isNotNull() & F.col("temperature").isNotNull())
    return rows.groupBy("location", F.window("observed_at", length, step).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("sum_t")
    ).select(
        "location",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "n",
        "sum_t",
    )


def merge_sliding(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy("location", "window_start", "window_end").agg(
        F.sum("n").alias("n_readings"), F.sum("sum_t").alias("sum_t")
    )
    return merged.select(
        "location",
        "window_start",
        "window_end",
        "n_readings",
        (F.col("sum_t") / F.col("n_readings")).alias("avg_temperature"),
    )


def threshold_alerts(
    accepted: DataFrame,
    temperature_range: tuple[float, float] = (12.0, 40.0),
    humidity_range: tuple[float, float] = (20.0, 80.0),
) -> DataFrame:
    """Accepted readings whose temperature or humidity leaves its range (NULL never alerts)."""
    t_out = ~F.col("temperature").between(*temperature_range)
    h_out = ~F.col("humidity").between(*humidity_range)
    t_flag = F.coalesce(t_out, F.lit(False))
    h_flag = F.coalesce(h_out, F.lit(False))
    alert = F.when(t_flag & h_flag, "both").when(t_flag, "temperature").when(h_flag, "humidity")
    return accepted.select(
        "sensor_id", "location", "observed_at", "temperature", "humidity", alert.alias("alert")
    ).where(F.col("alert").isNotNull())


def reject_rate_partials(classified: DataFrame, length: str = "10 minutes") -> DataFrame:
    """Per broker-time window: messages and rejected messages (duplicates included)."""
    return classified.groupBy(F.window("published_at", length).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") != "stored").alias("n_rejected")
    ).select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "n", "n_rejected")


def merge_reject_rate(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy("window_start").agg(
        F.sum("n").alias("n_messages"), F.sum("n_rejected").alias("n_rejected")
    )
    return merged.select(
        "window_start", "n_messages", "n_rejected", (F.col("n_rejected") / F.col("n_messages")).alias("reject_rate")
    )


def partial_output(path: str, build) -> BatchOutput:
    """A per-batch output writing ``build(result)`` under the batch's partition of ``path``."""

    def write(result: BatchResult) -> None:
        write_batch(build(result), path, result.batch_id)

    return write


def hourly_output(path: str) -> BatchOutput:
    return partial_output(path, lambda r: hourly_partials(r.accepted))


def sliding_output(path: str) -> BatchOutput:
    return partial_output(path, lambda r: sliding_partials(r.accepted))


def alerts_output(path: str) -> BatchOutput:
    return partial_output(path, lambda r: threshold_alerts(r.accepted))


def reject_rate_output(path: str) -> BatchOutput:
    return partial_output(path, lambda r: reject_rate_partials(r.classified))


def read_partials(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return read_batches(spark, path, ddl).drop("batch_id")
