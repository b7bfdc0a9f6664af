"""Trips for outsiders, in rows that stand for several trips each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.operators.relational import materialize
from cabmeter.plans.zones import ENRICHED_SQL

LEAST_TRIPS = 5

_BOROUGHS = "pickup_borough, dropoff_borough"
PUBLIC_TRIP_RELEASE_SQL = f"""WITH {ENRICHED_SQL}, t AS (
  SELECT service, date_trunc('hour', pickup_ts) AS h, CAST(date_trunc('day', pickup_ts) AS TIMESTAMP) AS d, {_BOROUGHS},
         pickup_location_id AS p, dropoff_location_id AS q, trip_distance, fare_amount FROM (SELECT DISTINCT * FROM enriched)
), a AS (SELECT *, count(*) OVER (PARTITION BY service, h, p, q) >= {LEAST_TRIPS} AS one FROM t
), b AS (SELECT *, NOT one AND count(*) OVER (PARTITION BY one, service, h, {_BOROUGHS}) >= {LEAST_TRIPS} AS two FROM a
), c AS (SELECT *, NOT one AND NOT two AND count(*) OVER (PARTITION BY one OR two, service, d, {_BOROUGHS}) >= {LEAST_TRIPS} AS three FROM b
), r AS (SELECT *, CASE WHEN one THEN 1 WHEN two THEN 2 WHEN three THEN 3 END AS level FROM c)
SELECT level, service, CASE WHEN level < 3 THEN h ELSE d END AS period_start, {_BOROUGHS}, CASE WHEN one THEN p END AS pickup_location_id,
       CASE WHEN one THEN q END AS dropoff_location_id, count(*) AS trip_count, avg(trip_distance) AS mean_distance, avg(fare_amount) AS mean_fare
FROM r WHERE level IS NOT NULL GROUP BY ALL"""


def public_trip_release(enriched: DataFrame, least: int = LEAST_TRIPS) -> DataFrame:
    """Trips grouped as finely as leaves at least ``least`` different trips in every row.

    First by hour and both locations; what is in smaller groups by hour and boroughs; what is
    still in smaller groups by date and boroughs; the rest is withheld. Rows equal in every
    column are one trip. Small groups move on as sums, so trips are grouped only once.
    """
    places = ["pickup_borough", "dropoff_borough", "pickup_location_id", "dropoff_location_id"]
    hour = F.to_date("pickup_ts").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("pickup_ts"))
    groups = materialize(enriched.distinct().groupBy("service", hour.alias("period_start"), *places)
                         .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("trip_distance").alias("distance"), F.sum("fare_amount").alias("fare")))
    day = F.to_date("period_start").cast("timestamp_ntz")
    published = []
    for level, period in ((1, None), (2, F.col("period_start")), (3, day)):
        if period is not None:
            groups = (groups.filter(F.col("trip_count") < least).withColumn("period_start", period)
                      .groupBy("service", "period_start", *places[:2])
                      .agg(*[F.sum(c).alias(c) for c in ("trip_count", "distance", "fare")])
                      .withColumns({c: F.lit(None).cast("int") for c in places[2:]}))
        published.append(groups.filter(F.col("trip_count") >= least).select(
            F.lit(level).alias("level"), "service", "period_start", *places, "trip_count",
            (F.col("distance") / F.col("trip_count")).alias("mean_distance"), (F.col("fare") / F.col("trip_count")).alias("mean_fare")))
    return reduce(DataFrame.unionByName, published)
