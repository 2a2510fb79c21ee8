"""Catalog tables: namespaces, replace / append / partition-overwrite loads, describe.

Tables are managed parquet tables of a namespace whose location is given, so
their data lives on shared storage. Partition overwrite uses Spark's dynamic
mode, set for the statement and restored afterwards.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create namespace ``name`` if absent (at ``location`` when given)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`{where}")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_by: list[str] | None = None,
    if_not_exists: bool = True,
    fmt: str = "parquet",
) -> None:
    """Create an empty typed table, optionally partitioned; keeps an existing one when asked."""
    guard = "IF NOT EXISTS " if if_not_exists else ""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {guard}{name} ({_ddl(schema)}) USING {fmt}{parts}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Discard a managed table with its data (no-op when absent)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A whole catalog table by name."""
    return spark.table(name)


def replace_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Drop a table with its data and recreate it empty."""
    drop_table(spark, name)
    create_table(spark, name, schema, partition_by, if_not_exists=False, fmt=fmt)


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Create the table from ``df`` or replace its contents."""
    df.write.format(fmt).mode("overwrite").saveAsTable(name)


def _partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def _clustered(df: DataFrame, name: str) -> DataFrame:
    """Rows of each table partition gathered in one task, so each partition gets one file."""
    parts = _partition_columns(df.sparkSession, name)
    return df.repartition(*parts) if parts else df


def append_to_table(df: DataFrame, name: str) -> None:
    """Append ``df`` bound to the table's columns by name (partition columns may sit last)."""
    columns = df.sparkSession.table(name).columns
    _clustered(df.select(*columns), name).write.insertInto(name)


def insert_rows(spark: SparkSession, name: str, rows: list[tuple], columns: list[str]) -> None:
    """Append literal rows (NULLs allowed) given under a column list, typed by the table's schema.

    Columns not listed are NULL.
    """
    table_schema = spark.table(name).schema
    given = spark.createDataFrame(rows, T.StructType([table_schema[c] for c in columns]))
    full = given.select(
        *[F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in table_schema.fields]
    )
    append_to_table(full, name)


@contextmanager
def _dynamic_partition_overwrite(spark: SparkSession):
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they were."""
    spark = df.sparkSession
    columns = spark.table(name).columns
    with _dynamic_partition_overwrite(spark):
        _clustered(df.select(*columns), name).write.insertInto(name, overwrite=True)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a table with type and whether each is a partition column."""
    cols = spark.catalog.listColumns(name)
    rows = [(c.name, c.dataType, bool(c.isPartition)) for c in cols]
    return spark.createDataFrame(rows, "column_name string, data_type string, is_partition boolean")


def namespace_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.databaseExists(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)
