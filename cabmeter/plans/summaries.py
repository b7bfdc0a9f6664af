"""Answers about any span of months from small stored monthly summaries.

A summary holds a month's number of trips and two sketches of fixed size: one of the routes
that occurred (HyperLogLog) and one of the fares (KLL). Sketches of several months merge into
that of the whole span, so a question reads a few kilobytes per month and no trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.timestamps import year_month_text

#: 2**15 registers: the count of routes is off by 0.6 percent, one standard error.
ROUTE_PRECISION = 15
#: The rank of a fare is off by well under one percent of the trips.
FARE_ACCURACY = 1000
SCHEMA = "service string, trip_count bigint, routes binary, fares binary, pickup_month string"


def month_summaries(trips: DataFrame) -> DataFrame:
    """One summary per service and pickup month; partial sketches are merged map-side."""
    route = F.shiftleft(F.col("pickup_location_id").cast("long"), 32) + F.col("dropoff_location_id")
    return trips.groupBy("service", year_month_text("pickup_ts").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.hll_sketch_agg(route, ROUTE_PRECISION).alias("routes"),
        F.kll_sketch_agg_double("fare_amount", FARE_ACCURACY).alias("fares"))


def store_summaries(trips: DataFrame, table_path: str) -> None:
    """Summarise ``trips`` and replace the stored summaries of their months; others stay as they are."""
    (month_summaries(trips).repartition("pickup_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("pickup_month").parquet(table_path))


def summaries_of_all_periods(spark: SparkSession, table_path: str, year: int = 2023) -> DataFrame:
    """Trips, different routes, and the median and 90 percent fare for every run of months of ``year``.

    ``zone_pairs`` is an estimate; the fares are ones that occur, of nearly the right rank.
    """
    stored = spark.read.schema(SCHEMA).parquet(table_path).filter(F.col("pickup_month").startswith(f"{year}-"))
    month = F.substring("pickup_month", 6, 2).cast("int")
    spans = (stored.withColumn("first", F.explode(F.sequence(F.lit(1), month)))
             .withColumn("last", F.explode(F.sequence(month, F.lit(12)))))
    merged = spans.groupBy("service", "first", "last").agg(
        F.sum("trip_count").alias("trip_count"), F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("zone_pairs"),
        F.kll_merge_agg_double("fares").alias("fares"))
    return merged.select(
        "service", F.format_string(f"{year}-%02d", "first").alias("first_month"), F.format_string(f"{year}-%02d", "last").alias("last_month"),
        "trip_count", "zone_pairs", F.kll_sketch_get_quantile_double("fares", F.lit(0.5)).alias("median_fare"),
        F.kll_sketch_get_quantile_double("fares", F.lit(0.9)).alias("p90_fare"))
