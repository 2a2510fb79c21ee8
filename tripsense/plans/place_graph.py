"""Place network jobs: connected components and stationary rank of places in the trip network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsense.operators.graph import connected_components, pagerank
from tripsense.sources.inputs import trip_log


def place_network(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices, weighted edges) of the trip network: places, and trips per (origin, destination).

    Edges are summed per pair first (partial aggregation), so a place that
    starts a tenth of all trips contributes one row per destination.
    """
    vertices = (
        trips.select(F.col("origin").alias("id"))
        .unionByName(trips.select(F.col("destination").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    edges = (
        trips.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .groupBy(F.col("origin").alias("src"), F.col("destination").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    return vertices, edges


def place_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place with the smallest place of its connected component."""
    vertices, edges = place_network(trip_log(spark, data_dir))
    comps = connected_components(vertices, edges)
    return comps.select(F.col("id").alias("place"), "component")


def place_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary rank of places in the directed trip network weighted by trip counts."""
    vertices, edges = place_network(trip_log(spark, data_dir))
    return pagerank(vertices, edges).select(F.col("id").alias("place"), "rank")
