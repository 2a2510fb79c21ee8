"""Column profiles: what a table holds, before jobs rely on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(table: DataFrame, table_name: str, position: int) -> DataFrame:
    """One row describing the column at ``position`` (from 1): missing, distinct, commonest and longest values.

    Values are counted per task before they are shuffled, so one that fills most of the table is no burden.
    """
    name, data_type = table.dtypes[position - 1]
    value = F.col("value")
    values = table.select(F.col(f"`{name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    length = F.max(F.char_length(value)) if data_type == "string" else F.lit(None).cast("int")
    return values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count(value).alias("n_distinct"),
        F.coalesce(F.max(F.when(value.isNotNull(), F.col("n"))), F.lit(0)).alias("n_top"),
        length.alias("max_length"),
    ).select(
        F.lit(table_name).alias("table_name"), F.lit(position).alias("position"), F.lit(name).alias("column_name"),
        F.lit(data_type).alias("data_type"), "n_rows", "n_null", "n_distinct", "n_top", "max_length")


def table_profile(table: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``table``; each reads only its own column from a columnar file."""
    columns = (column_profile(table, table_name, i) for i in range(1, len(table.columns) + 1))
    return reduce(DataFrame.unionByName, columns)
