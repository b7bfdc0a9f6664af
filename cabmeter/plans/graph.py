"""The zone graph: location ids as nodes, trips as directed, weighted edges.

Trips are first reduced to one row per (pickup id, dropoff id) with its trip count,
merged map-side; the iterative algorithms then run on that edge table only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.operators.graph import connected_components, hops_from, pagerank


def trip_edges(trips: DataFrame) -> DataFrame:
    """One edge per (pickup id, dropoff id) with its number of trips as weight."""
    return (trips.groupBy(F.col("pickup_location_id").alias("src"),
                          F.col("dropoff_location_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def zone_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every location id in the trip-weighted flow graph."""
    ranks = pagerank(trip_edges(trips), damping)
    return ranks.select(F.col("node").cast("int").alias("location_id"), "pagerank")


def zone_components(trips: DataFrame) -> DataFrame:
    """Connected component (smallest member id) and its size for every location id."""
    labels = connected_components(trip_edges(trips))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").cast("int").alias("location_id"),
        F.col("component").cast("int").alias("component_id"), "component_size")


def zone_hops_from_hub(trips: DataFrame, hub: int = 142) -> DataFrame:
    """Fewest trip legs from ``hub`` to every zone reachable along trip direction."""
    hops = hops_from(trip_edges(trips), hub)
    return hops.select(F.col("node").cast("int").alias("location_id"), F.col("hops").cast("int"))


