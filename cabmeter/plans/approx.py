"""Approximate statistics with mergeable sketches, cheap enough for a full year.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), a partial
aggregate built per task and merged, so no group's rows ever meet in one place.
Counts over the bounded zone-pair domain are exact: their state is no larger than a
sketch's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.numbers import safe_ratio
from cabmeter.functions.timestamps import duration_seconds, pickup_date
from cabmeter.operators.relational import share_of_total
from cabmeter.plans.cleaning import ASSESSED_SQL

APPROX_DISTINCT_ZONE_PAIRS_BY_DAY_SQL = f"""WITH {ASSESSED_SQL}
SELECT service, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count,
  count(DISTINCT CAST(pickup_location_id AS VARCHAR) || ':' || CAST(dropoff_location_id AS VARCHAR)) AS distinct_pairs
FROM clean WHERE year(pickup_ts) = 2023 GROUP BY ALL"""

APPROX_HEAVY_ZONE_PAIRS_SQL = f"""WITH {ASSESSED_SQL}, p AS (
  SELECT service, pickup_location_id, dropoff_location_id, count(*) AS est_count FROM clean GROUP BY ALL)
SELECT service, pickup_location_id, dropoff_location_id, est_count FROM (
  SELECT *, est_count / sum(est_count) OVER (PARTITION BY service) * 100.0 AS pct FROM p) AS shares
WHERE pct >= 1.0"""

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# Sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_fare_per_mile_quantiles(trips: DataFrame, quantiles=QUANTILES,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of fare per mile per service, over trips with a distance.

    Each value is a ratio occurring in the data whose rank is within n / accuracy of
    the target rank.
    """
    rated = trips.filter(F.col("trip_distance") > 0).select(
        "service", safe_ratio("fare_amount", "trip_distance").alias("ratio"))
    probs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = rated.groupBy("service").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx("ratio", probs, accuracy).alias("values"))
    pairs = F.arrays_zip(probs.alias("quantile"), F.col("values").alias("value"))
    return (sketch.select("service", "trip_count", F.explode(pairs).alias("q"))
            .select("service", F.col("q.quantile").alias("quantile"), "trip_count",
                    F.col("q.value").alias("value")))


def approx_median_duration_by_borough(enriched: DataFrame,
                                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median duration in minutes per service and pickup borough."""
    minutes = duration_seconds("pickup_ts", "dropoff_ts") / F.lit(60.0)
    return (enriched.select("service", "pickup_borough", minutes.alias("minutes"))
            .groupBy("service", "pickup_borough")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.percentile_approx("minutes", 0.5, accuracy).alias("median_minutes")))


def approx_distinct_zone_pairs_by_day(trips: DataFrame, year: int = 2023) -> DataFrame:
    """Per service and pickup date of ``year``: trips and distinct (pickup id, dropoff id)
    pairs.

    The pairs are counted exactly by two aggregations: trips per (service, date,
    pair), combined map-side, then pairs per (service, date). Their number is bounded
    by the square of the zone count per day, so the exact count costs no more memory
    than a sketch with a 1% error would, and small days, where a sketch's hash
    collisions are a large relative error, come out right.
    """
    in_year = trips.filter(F.year("pickup_ts") == year)
    day = pickup_date().alias("pickup_date")
    per_pair = in_year.groupBy("service", day, "pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("service", "pickup_date").agg(
        F.sum("n").cast("long").alias("trip_count"),
        F.count(F.lit(1)).alias("distinct_pairs"))


def approx_heavy_zone_pairs(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Zone pairs carrying at least ``share`` of a service's trips.

    Pair counts are aggregated with map-side combining, whose state is bounded by
    the number of distinct pairs a task sees (at most the square of the zone
    count) and spills beyond memory; the counts reported are exact, so they meet
    any error allowance. The threshold compares each pair's count with its
    service's total over the aggregated pairs.
    """
    pairs = trips.groupBy("service", "pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("est_count"))
    shares = share_of_total(pairs, "est_count", "__pct", within=["service"])
    return (shares.filter(F.col("__pct") >= F.lit(share * 100.0))
            .select("service", "pickup_location_id", "dropoff_location_id", "est_count"))
