"""Sensor output jobs: day-partitioned export, topic publishing, store setup, relational reads."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsense.functions.sensor_json import MAX_LOCATION
from tripsense.operators.sensor_ingest import assign_positions, message_keys
from tripsense.session import new_work_dir
from tripsense.sources import catalog
from tripsense.sources.inputs import sensor_messages, sensor_readings
from tripsense.sources.topic import encode_readings, publish_files, publish_topic_files, read_published_files, read_topic_files

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType(), nullable=False),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("location", T.VarcharType(MAX_LOCATION)),
    ]
)
READINGS_DDL = "sensor_id string, temperature double, humidity double, observed_at timestamp_ntz, location string"


def export_readings_by_day(readings: DataFrame, out_dir: str) -> None:
    """Write readings partitioned by observation day, replacing the folder's contents."""
    (
        readings.withColumn("observed_date", F.to_date("observed_at"))
        .write.mode("overwrite")
        .partitionBy("observed_date")
        .parquet(out_dir)
    )


def read_readings_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(f"{READINGS_DDL}, observed_date date").parquet(out_dir)


def sensor_readings_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings exported to a folder partitioned by observation day, read back."""
    out = new_work_dir(spark, "readings-by-day")
    export_readings_by_day(sensor_readings(spark, data_dir), out)
    return read_readings_by_day(spark, out)


def sensor_readings_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings published as keyed JSON messages (JSON-lines transport), read back."""
    out = new_work_dir(spark, "readings-topic")
    publish_files(encode_readings(sensor_readings(spark, data_dir)), out)
    return read_published_files(spark, out)


def sensor_topic_repartition(spark: SparkSession, data_dir: str, partitions: int = 12) -> DataFrame:
    """The sensor topic republished into more partitions by sensor id, each sensor's messages in order, read back."""
    out = new_work_dir(spark, "repartitioned-topic")
    keyed = message_keys(sensor_messages(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    publish_topic_files(assign_positions(keyed, partitions), out)
    keyed.unpersist()
    return read_topic_files(spark, out).select(
        "topic_partition", "msg_offset", "msg_key", "payload", "new_partition", "new_offset")


def export_readings(readings: DataFrame, out_dir: str, slices: int) -> None:
    """Write readings in ``slices`` parts by key, replacing the folder's contents."""
    part = F.pmod(F.xxhash64("sensor_id"), F.lit(slices)).cast("int")
    readings.withColumn("slice", part).hint("rebalance", F.col("slice")).write.mode("overwrite").partitionBy("slice").parquet(out_dir)


def read_readings_slice(spark: SparkSession, out_dir: str, number: int) -> DataFrame:
    """One part of an export; only its own files are read."""
    whole = spark.read.schema(f"{READINGS_DDL}, slice int").parquet(out_dir)
    return whole.where(F.col("slice") == number).drop("slice")


def sensor_store_readback_files(spark: SparkSession, data_dir: str, slices: int = 16) -> DataFrame:
    """Stored readings exported to columnar files and read back in ``slices`` disjoint parts."""
    out = new_work_dir(spark, "readings-export")
    export_readings(sensor_readings(spark, data_dir), out, slices)
    return reduce(DataFrame.unionByName, (read_readings_slice(spark, out, i) for i in range(slices)))


def ensure_store(spark: SparkSession, namespace: str, table: str, location: str | None = None) -> dict[str, bool]:
    """Create the readings namespace and keyed table when absent; never alter an existing one.

    The table refuses longer locations itself. Parquet tables cannot refuse a NULL key, so rows enter
    through :func:`store_readings`, which does.

    Returns whether namespace and table exist afterwards.
    """
    catalog.ensure_namespace(spark, namespace, location)
    catalog.create_table(spark, f"{namespace}.{table}", READINGS_SCHEMA, if_not_exists=True)
    return {
        "namespace": catalog.namespace_exists(spark, namespace),
        "table": catalog.table_exists(spark, f"{namespace}.{table}"),
    }


def store_readings(readings: DataFrame, table: str) -> None:
    """Append readings to the keyed table; a NULL key fails the load and nothing is stored."""
    key = F.when(F.col("sensor_id").isNull(), F.raise_error(F.lit("a reading has no sensor_id"))).otherwise(
        F.col("sensor_id"))
    catalog.append_to_table(readings.withColumn("sensor_id", key), table)


def sensor_store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store setup run twice over an existing readings table: the rows stay exactly as they were."""
    work = new_work_dir(spark, "readings-store")
    namespace = f"sensors_{uuid.uuid4().hex[:10]}"
    catalog.ensure_namespace(spark, namespace, f"{work}/catalog")
    table = f"{namespace}.readings"
    catalog.overwrite_table(sensor_readings(spark, data_dir), table)
    for _ in range(2):
        state = ensure_store(spark, namespace, "readings")
        if not (state["namespace"] and state["table"]):
            raise RuntimeError(f"readings store missing after setup: {state}")
    return spark.table(table)


def read_jdbc_slices(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "sensor_id",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole keyed table through JDBC in 16 parallel slices on the key's first hex digit.

    Keys are canonical lower-case UUIDs, so the slices ``key < '1'``, ``'1' <=
    key < '2'``, ..., ``key >= 'f'`` cover every row exactly once; an empty
    table gives an empty DataFrame.
    """
    digits = "123456789abcdef"
    bounds = [f"{key} < '1'"]
    bounds += [f"{key} >= '{lo}' AND {key} < '{hi}'" for lo, hi in zip(digits, digits[1:])]
    bounds.append(f"{key} >= 'f'")
    return spark.read.jdbc(url, table, predicates=bounds, properties=properties or {})


def write_jdbc(readings: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append readings to a relational table by column name."""
    readings.write.jdbc(url, table, mode="append", properties=properties or {})
