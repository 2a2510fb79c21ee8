"""Reading the four raw inputs of the project from a data folder.

Every job reads whole tables with ``spark.read.parquet``; column pruning and
filter pushdown then reach the parquet scan through Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRIP_LINES = "trip_lines"
TRIP_LOG = "trip_log"
SENSOR_MESSAGES = "sensor_messages"
SENSOR_READINGS = "sensor_readings"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (one parquet file or folder each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def trip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip table: start_text, end_text, category, origin, destination, distance, purpose."""
    return read_input(spark, data_dir, TRIP_LOG)


def trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing CSV files, one row per line: file_name, arrived_at, line_no, line."""
    return read_input(spark, data_dir, TRIP_LINES)


def sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic of readings: topic_partition, msg_offset, published_at, payload."""
    return read_input(spark, data_dir, SENSOR_MESSAGES)


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table of stored readings."""
    return read_input(spark, data_dir, SENSOR_READINGS)
