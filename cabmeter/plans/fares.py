"""Fares per mile, passenger counts and fare statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.numbers import safe_ratio
from cabmeter.functions.timestamps import year_month_text
from cabmeter.operators.ordering import row_index, sample_exact
from cabmeter.operators.relational import attach_scalar, count_by, share_of_total
from cabmeter.plans.series import in_date_range
from cabmeter.plans.cleaning import ASSESSED_SQL

_CLEAN = f"WITH {ASSESSED_SQL}"

FARE_PER_MILE_SQL = f"""{_CLEAN}, f AS (
  SELECT fare_amount / nullif(trip_distance, 0) AS fare_per_mile, fare_amount, trip_distance FROM clean
  WHERE service = 'yellow' AND CAST(pickup_ts AS DATE) BETWEEN DATE '2023-03-01' AND DATE '2023-03-31')
SELECT fare_per_mile, (SELECT avg(fare_per_mile) FROM f) AS mean_fpm, fare_amount, trip_distance FROM f"""

FARE_PER_MILE_OUTLIERS_SQL = f"SELECT * FROM ({FARE_PER_MILE_SQL}) WHERE fare_per_mile > 10000"

FARE_PER_MILE_RANKED_SQL = f"""SELECT row_number() OVER (ORDER BY fare_per_mile ASC NULLS LAST,
  fare_amount ASC NULLS LAST, trip_distance ASC NULLS LAST) - 1 AS row_index, *
FROM ({FARE_PER_MILE_SQL})"""

MONTHLY_FARE_PER_MILE_SQL = f"""{_CLEAN}
SELECT service, strftime(pickup_ts, '%Y-%m') AS pickup_month, count(*) AS trip_count,
  count(*) FILTER (WHERE trip_distance > 0) AS rated_trips,
  avg(fare_amount / trip_distance) FILTER (WHERE trip_distance > 0) AS mean_fpm
FROM clean GROUP BY ALL"""

PASSENGER_SHARE_SQL = f"""{_CLEAN}, c AS (
  SELECT service, passenger_count, count(*) AS trip_count FROM clean GROUP BY ALL)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY service) * 100.0 AS percent_pass_count FROM c"""

PASSENGER_SHARE_SUMMARY_SQL = f"""SELECT service,
  coalesce(max(percent_pass_count) FILTER (WHERE passenger_count = 1), 0) AS percent_solo,
  coalesce(max(percent_pass_count) FILTER (WHERE passenger_count IS NULL), 0) AS percent_blank
FROM ({PASSENGER_SHARE_SQL}) GROUP BY service"""

BLANK_PASSENGER_TRIPS_SQL = f"{_CLEAN}\nSELECT * FROM clean WHERE passenger_count IS NULL"

FARE_DISTANCE_SUMMARY_SQL = f"""{_CLEAN}
SELECT service, count(*) AS trip_count,
  avg(fare_amount) AS mean_fare, stddev_samp(fare_amount) AS stddev_fare,
  min(fare_amount) AS min_fare, max(fare_amount) AS max_fare,
  avg(trip_distance) AS mean_distance, stddev_samp(trip_distance) AS stddev_distance,
  min(trip_distance) AS min_distance, max(trip_distance) AS max_distance
FROM clean GROUP BY service"""

FARE_COLUMNS = ["fare_per_mile", "mean_fpm", "fare_amount", "trip_distance"]


def fare_per_mile(trips: DataFrame, start: str = "2023-03-01", end: str = "2023-03-31",
                  service: str = "yellow") -> DataFrame:
    """Fare per mile of every trip of ``service`` picked up in ``[start, end]``, beside
    the period's mean of those ratios (NULL ratios, from zero distances, are left out
    of the mean). The mean is one aggregated row broadcast to every trip row."""
    rows = in_date_range(trips.filter(F.col("service") == service), start, end).select(
        safe_ratio("fare_amount", "trip_distance").alias("fare_per_mile"),
        "fare_amount", "trip_distance")
    with_mean = attach_scalar(rows, F.avg("fare_per_mile"), "mean_fpm")
    return with_mean.select(*FARE_COLUMNS)


def fare_per_mile_outliers(fares: DataFrame, above: float = 10000.0) -> DataFrame:
    """Rows of ``fare_per_mile`` whose ratio is strictly above ``above``."""
    return fares.filter(F.col("fare_per_mile") > above)


def fare_per_mile_sample(fares: DataFrame, fraction: float = 0.5, seed: int = 1) -> DataFrame:
    """An exact-size seeded sample of the fare rows; ``mean_fpm`` keeps the full value."""
    return sample_exact(fares, fraction, seed, [c for c in fares.columns if c != "mean_fpm"])


def fare_per_mile_ranked(fares: DataFrame) -> DataFrame:
    """Fare rows numbered from 0 by ratio (NULL last), then fare, then distance."""
    order = [F.asc_nulls_last("fare_per_mile"), F.asc_nulls_last("fare_amount"),
             F.asc_nulls_last("trip_distance")]
    return row_index(fares, order)


def monthly_fare_per_mile(trips: DataFrame) -> DataFrame:
    """Mean fare per mile per service and pickup year-month, over trips with a distance."""
    rated = F.col("trip_distance") > 0
    return trips.groupBy("service", year_month_text().alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(rated).alias("rated_trips"),
        F.avg(F.when(rated, safe_ratio("fare_amount", "trip_distance"))).alias("mean_fpm"))


def passenger_share(trips: DataFrame) -> DataFrame:
    """Trips per service and passenger count, with the percentage of the service's
    trips (the blank group stays in the denominator)."""
    counts = count_by(trips, "service", "passenger_count")
    return share_of_total(counts, "trip_count", "percent_pass_count", within=["service"])


def passenger_share_summary(shares: DataFrame) -> DataFrame:
    """Per service, the percentage of solo trips and of trips with a blank count."""
    def pct(cond):
        return F.coalesce(F.max(F.when(cond, F.col("percent_pass_count"))), F.lit(0.0))
    return shares.groupBy("service").agg(
        pct(F.col("passenger_count") == 1).alias("percent_solo"),
        pct(F.col("passenger_count").isNull()).alias("percent_blank"))


def blank_passenger_trips(trips: DataFrame) -> DataFrame:
    """Trips whose passenger count was left blank (0 is not blank)."""
    return trips.filter(F.col("passenger_count").isNull())


def fare_distance_summary(trips: DataFrame) -> DataFrame:
    """Per service: trips, and mean, sample deviation, minimum and maximum of fare and
    distance; one partial-and-final aggregation."""
    aggs = [F.count(F.lit(1)).alias("trip_count")]
    for col, name in (("fare_amount", "fare"), ("trip_distance", "distance")):
        aggs += [F.avg(col).alias(f"mean_{name}"), F.stddev_samp(col).alias(f"stddev_{name}"),
                 F.min(col).alias(f"min_{name}"), F.max(col).alias(f"max_{name}")]
    return trips.groupBy("service").agg(*aggs)
