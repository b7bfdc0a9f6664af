"""Origin-destination pairs of location ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.operators.relational import top_k
from cabmeter.plans.cleaning import ASSESSED_SQL

ZONE_PAIR_COUNTS_SQL = f"""WITH {ASSESSED_SQL}
SELECT service, pickup_location_id, dropoff_location_id, count(*) AS trip_count,
  avg(trip_distance) AS mean_distance, avg(fare_amount) AS mean_fare
FROM clean GROUP BY ALL"""

TOP_ZONE_PAIRS_SQL = f"""SELECT service, rank, pickup_location_id, dropoff_location_id, trip_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY service ORDER BY trip_count DESC, pickup_location_id,
    dropoff_location_id) AS INTEGER) AS rank FROM ({ZONE_PAIR_COUNTS_SQL})) WHERE rank <= 10"""


def zone_pair_counts(trips: DataFrame) -> DataFrame:
    """Trips, mean distance and mean fare per service and (pickup id, dropoff id)."""
    return trips.groupBy("service", "pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("trip_distance").alias("mean_distance"),
        F.avg("fare_amount").alias("mean_fare"))


def top_zone_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pairs per service, ties by pickup id then dropoff id."""
    ranked = top_k(pairs, k, [F.desc("trip_count"), F.asc("pickup_location_id"),
                              F.asc("dropoff_location_id")], within=["service"])
    return ranked.select("service", "rank", "pickup_location_id", "dropoff_location_id", "trip_count")
