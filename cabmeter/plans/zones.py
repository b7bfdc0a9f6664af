"""Zone labels on trips and everything keyed by borough or zone.

The zone lookup is small, so Spark broadcasts it (``lookup_join``) and the trip side
is not shuffled for it. Analyses that
do not read a zone column do not join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.numbers import safe_ratio
from cabmeter.functions.timestamps import year_month_text
from cabmeter.operators.relational import (
    count_by,
    lookup_join,
    share_of_total,
    top_k,
)
from cabmeter.plans.cleaning import ASSESSED_SQL

ENRICHED_SQL = ASSESSED_SQL + """, enriched AS (
  SELECT c.*, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
         dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
  FROM clean c
  LEFT JOIN trip_zones pz ON c.pickup_location_id = pz.LocationID
  LEFT JOIN trip_zones dz ON c.dropoff_location_id = dz.LocationID
)"""

ENRICH_ZONES_SQL = f"WITH {ENRICHED_SQL}\nSELECT * FROM enriched"

PICKUP_BOROUGH_COUNTS_SQL = f"""WITH {ENRICHED_SQL}
SELECT service, pickup_borough, count(*) AS trip_count FROM enriched GROUP BY ALL"""

DROPOFF_BOROUGH_COUNTS_SQL = f"""WITH {ENRICHED_SQL}
SELECT service, dropoff_borough, count(*) AS trip_count FROM enriched GROUP BY ALL"""

TOP_PICKUP_BOROUGHS_SQL = f"""WITH {ENRICHED_SQL}, c AS (
  SELECT service, pickup_borough, count(*) AS trip_count FROM enriched GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY service
  ORDER BY trip_count DESC, pickup_borough ASC NULLS LAST) AS INTEGER) AS rank FROM c) WHERE rank <= 5"""

TOP_DROPOFF_BOROUGHS_SQL = f"""WITH {ENRICHED_SQL}, c AS (
  SELECT service, dropoff_borough, count(*) AS trip_count FROM enriched GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY service
  ORDER BY trip_count DESC, dropoff_borough ASC NULLS LAST) AS INTEGER) AS rank FROM c) WHERE rank <= 5"""

TOP_SERVICE_BOROUGHS_SQL = f"""WITH {ENRICHED_SQL}, c AS (
  SELECT pickup_borough, count(*) AS trip_count, service FROM enriched GROUP BY pickup_borough, service)
SELECT * FROM (SELECT *, CAST(row_number() OVER (
  ORDER BY trip_count DESC, pickup_borough ASC NULLS LAST, service ASC) AS INTEGER) AS rank FROM c) WHERE rank <= 10"""

MONTHLY_BOROUGH_COUNTS_SQL = f"""WITH {ENRICHED_SQL}
SELECT service, strftime(pickup_ts, '%Y-%m') AS pickup_month, pickup_borough, count(*) AS trip_count
FROM enriched GROUP BY ALL"""

PEAK_MONTH_PER_BOROUGH_SQL = f"""WITH {ENRICHED_SQL}, c AS (
  SELECT pickup_borough, CAST(month(pickup_ts) AS INTEGER) AS pickup_month, count(*) AS trip_count
  FROM enriched WHERE year(pickup_ts) = 2023 GROUP BY ALL)
SELECT pickup_borough, pickup_month, trip_count FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_borough ORDER BY trip_count DESC, pickup_month) AS r FROM c)
WHERE r = 1"""

BOROUGH_FLOW_MATRIX_SQL = f"""WITH {ENRICHED_SQL}, c AS (
  SELECT service, pickup_borough, dropoff_borough, count(*) AS trip_count FROM enriched GROUP BY ALL)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY service) * 100.0 AS percent_of_service FROM c"""

AIRPORT_TRIPS_SQL = f"""WITH {ENRICHED_SQL}
SELECT service, CAST(month(pickup_ts) AS INTEGER) AS pickup_month, count(*) AS trip_count,
       count(*) FILTER (WHERE pickup_service_zone IN ('Airports', 'Airfield')
                           OR dropoff_service_zone IN ('Airports', 'Airfield')) AS airport_count,
       airport_count / trip_count * 100.0 AS airport_percent
FROM enriched WHERE year(pickup_ts) = 2023 GROUP BY ALL"""

TOP_ZONES_PER_BOROUGH_SQL = f"""WITH {ENRICHED_SQL}, c AS (
  SELECT service, pickup_borough, pickup_location_id, pickup_zone, count(*) AS trip_count
  FROM enriched WHERE pickup_borough IS NOT NULL GROUP BY ALL)
SELECT service, pickup_borough, rank, pickup_location_id, pickup_zone, trip_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY service, pickup_borough
    ORDER BY trip_count DESC, pickup_location_id) AS INTEGER) AS rank FROM c) WHERE rank <= 3"""

PASSENGER_MIX_BY_BOROUGH_SQL = f"""WITH {ENRICHED_SQL}, c AS (
  SELECT service, pickup_borough, passenger_count, count(*) AS trip_count FROM enriched GROUP BY ALL)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY service, pickup_borough) * 100.0
  AS percent_in_borough FROM c"""

FARE_PER_MILE_BY_BOROUGH_SQL = f"""WITH {ENRICHED_SQL}
SELECT service, pickup_borough, count(*) AS trip_count, avg(fare_amount / trip_distance) AS mean_fpm
FROM enriched WHERE year(pickup_ts) = 2023 AND trip_distance > 0 GROUP BY ALL"""

MEDIAN_FARE_BY_BOROUGH_SQL = f"""WITH {ENRICHED_SQL}
SELECT service, pickup_borough, count(*) AS trip_count,
       quantile_disc(fare_amount, 0.5) AS median_fare
FROM enriched WHERE year(pickup_ts) = 2023 GROUP BY ALL"""

ZONE_ACTIVITY_SQL = f"""WITH {ASSESSED_SQL}
SELECT z.LocationID AS location_id, z.Borough AS borough, z.Zone AS zone,
  (SELECT count(*) FROM clean c WHERE c.service = 'yellow' AND c.pickup_location_id = z.LocationID) AS yellow_pickups,
  (SELECT count(*) FROM clean c WHERE c.service = 'yellow' AND c.dropoff_location_id = z.LocationID) AS yellow_dropoffs,
  (SELECT count(*) FROM clean c WHERE c.service = 'green' AND c.pickup_location_id = z.LocationID) AS green_pickups,
  (SELECT count(*) FROM clean c WHERE c.service = 'green' AND c.dropoff_location_id = z.LocationID) AS green_dropoffs
FROM trip_zones z"""

UNMATCHED_LOCATION_IDS_SQL = f"""WITH {ASSESSED_SQL}, ends AS (
  SELECT service, pickup_location_id AS location_id, 1 AS p, 0 AS d FROM clean
  UNION ALL SELECT service, dropoff_location_id, 0, 1 FROM clean)
SELECT service, location_id, sum(p)::BIGINT AS pickup_count, sum(d)::BIGINT AS dropoff_count
FROM ends WHERE location_id NOT IN (SELECT LocationID FROM trip_zones) GROUP BY ALL"""

TRIP_TOTALS_ALL_LEVELS_SQL = f"""WITH {ENRICHED_SQL}, t AS (
  SELECT service, pickup_borough, strftime(pickup_ts, '%Y-%m') AS pickup_month, fare_amount FROM enriched WHERE year(pickup_ts) = 2023)
SELECT service, pickup_borough, pickup_month, grouping(service) = 1 AS all_services, grouping(pickup_borough) = 1 AS all_boroughs,
       grouping(pickup_month) = 1 AS all_months, count(*) AS trip_count, sum(fare_amount) AS fare_total
FROM t GROUP BY CUBE (service, pickup_borough, pickup_month)"""

_LABELS = {"Borough": "borough", "Zone": "zone", "service_zone": "service_zone"}
AIRPORT_SERVICE_ZONES = ("Airports", "Airfield")


def enrich_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add borough, zone and service zone of the pickup and the dropoff location.

    Two left joins to the lookup, each with its columns prefixed by the trip end, so
    nothing is ambiguous. Unknown ids give NULL labels; zone text is copied exactly.
    """
    out = trips
    for role in ("pickup", "dropoff"):
        out = lookup_join(out, zones, f"{role}_location_id", "LocationID",
                          {src: f"{role}_{dst}" for src, dst in _LABELS.items()})
    return out


def borough_counts(enriched: DataFrame, role: str = "pickup") -> DataFrame:
    """Trips per service and pickup (or dropoff) borough; unmatched ids form the NULL group."""
    return count_by(enriched, "service", f"{role}_borough")


def top_boroughs(counts: DataFrame, role: str = "pickup", k: int = 5) -> DataFrame:
    """The ``k`` busiest boroughs per service: count descending, then borough text,
    the NULL group after named boroughs with the same count."""
    borough = f"{role}_borough"
    return top_k(counts, k, [F.desc("trip_count"), F.asc_nulls_last(borough)],
                 within=["service"]).select("service", borough, "trip_count", "rank")


def top_service_boroughs(pickup_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (pickup borough, service) pairs across both services."""
    ranked = top_k(pickup_counts, k, [F.desc("trip_count"), F.asc_nulls_last("pickup_borough"),
                                      F.asc("service")])
    return ranked.select("pickup_borough", "trip_count", "service", "rank")


def monthly_borough_counts(enriched: DataFrame) -> DataFrame:
    """Trips per service, pickup year-month (``yyyy-MM``) and pickup borough."""
    return count_by(enriched, "service", year_month_text("pickup_ts").alias("pickup_month"),
                    "pickup_borough")


def peak_month_per_borough(enriched: DataFrame, year: int = 2023) -> DataFrame:
    """For each pickup borough, the month of ``year`` with most trips of both services."""
    in_year = enriched.filter(F.year("pickup_ts") == year)
    counts = count_by(in_year, "pickup_borough", F.month("pickup_ts").alias("pickup_month"))
    best = top_k(counts, 1, [F.desc("trip_count"), F.asc("pickup_month")],
                 within=["pickup_borough"])
    return best.select("pickup_borough", "pickup_month", "trip_count")


def borough_flow_matrix(enriched: DataFrame) -> DataFrame:
    """Trips per service between pickup and dropoff borough, with each cell's share of
    the service's trips."""
    counts = count_by(enriched, "service", "pickup_borough", "dropoff_borough")
    return share_of_total(counts, "trip_count", "percent_of_service", within=["service"])


def airport_trips(enriched: DataFrame, year: int = 2023) -> DataFrame:
    """Per service and pickup month of ``year``: all trips, trips touching an airport
    zone, and their percentage."""
    airport = (F.col("pickup_service_zone").isin(*AIRPORT_SERVICE_ZONES)
               | F.col("dropoff_service_zone").isin(*AIRPORT_SERVICE_ZONES))
    counts = (enriched.filter(F.year("pickup_ts") == year)
              .groupBy("service", F.month("pickup_ts").alias("pickup_month"))
              .agg(F.count(F.lit(1)).alias("trip_count"),
                   F.count_if(F.coalesce(airport, F.lit(False))).alias("airport_count")))
    return counts.withColumn("airport_percent",
                             F.col("airport_count") / F.col("trip_count") * F.lit(100.0))


def top_zones_per_borough(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest pickup zones per service and borough, ties to the smaller id."""
    counts = count_by(enriched.filter(F.col("pickup_borough").isNotNull()),
                      "service", "pickup_borough", "pickup_location_id", "pickup_zone")
    ranked = top_k(counts, k, [F.desc("trip_count"), F.asc("pickup_location_id")],
                   within=["service", "pickup_borough"])
    return ranked.select("service", "pickup_borough", "rank", "pickup_location_id",
                         "pickup_zone", "trip_count")


def passenger_mix_by_borough(enriched: DataFrame) -> DataFrame:
    """Share of each passenger count within each service and pickup borough."""
    counts = count_by(enriched, "service", "pickup_borough", "passenger_count")
    return share_of_total(counts, "trip_count", "percent_in_borough",
                          within=["service", "pickup_borough"])


def fare_per_mile_by_borough(enriched: DataFrame, year: int = 2023) -> DataFrame:
    """Mean fare per mile (a mean of per-trip ratios) per service and pickup borough."""
    rated = enriched.filter((F.year("pickup_ts") == year) & (F.col("trip_distance") > 0))
    return rated.groupBy("service", "pickup_borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(safe_ratio("fare_amount", "trip_distance")).alias("mean_fpm"))


def exact_lower_median(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Exact lower median of ``value`` per group: the value at position ceil(n / 2).

    Rows are first reduced to (group, value, copies), merged map-side. Counts per whole
    number tell in which range of width 1 a group's median lies, and only the distinct
    values of that range are put in order.
    """
    copies = (df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__copies"))
              .withColumn("__range", F.floor(value)))
    group = Window.partitionBy(*keys)
    ranges = (copies.groupBy(*keys, "__range").agg(F.sum("__copies").alias("__held"))
              .withColumn("__all", F.sum("__held").over(group))
              .withColumn("__upto", F.sum("__held").over(group.orderBy("__range"))))
    target = F.ceil(F.col("__all") / F.lit(2))
    hit = (ranges.filter((F.col("__upto") >= target) & (F.col("__upto") - F.col("__held") < target))
           .select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("__range").alias("__at"), "__all",
                   (F.col("__upto") - F.col("__held")).alias("__before")))
    same = F.col("__range") == F.col("__at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    place = F.col("__before") + F.sum("__copies").over(group.orderBy(value))
    return (copies.join(hit, same).withColumn("__place", place).filter(F.col("__place") >= target)
            .groupBy(*keys).agg(F.first("__all").cast("long").alias("trip_count"), F.min(value).alias(name)))


def median_fare_by_borough(enriched: DataFrame, year: int = 2023) -> DataFrame:
    """Exact lower median fare per service and pickup borough for trips of ``year``."""
    in_year = enriched.filter(F.year("pickup_ts") == year)
    return exact_lower_median(in_year, ["service", "pickup_borough"], "fare_amount", "median_fare")


def zone_activity(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups and dropoffs per service for every zone of the lookup, used or not.

    Trips are first reduced to counts per (service, end, id), which is at most a
    few rows per id; only those counts are joined to the lookup.
    """
    ends = trips.select(
        "service",
        F.explode(F.array(
            F.struct(F.lit("pickups").alias("end"), F.col("pickup_location_id").alias("id")),
            F.struct(F.lit("dropoffs").alias("end"), F.col("dropoff_location_id").alias("id")),
        )).alias("e"))
    per_slot = (ends.groupBy(F.col("e.id").cast("long").alias("__id"))
                .agg(*[F.count_if((F.col("service") == svc) & (F.col("e.end") == end))
                       .alias(f"{svc}_{end}")
                       for svc in ("yellow", "green") for end in ("pickups", "dropoffs")]))
    labelled = zones.select(F.col("LocationID").cast("long").alias("location_id"),
                            F.col("Borough").alias("borough"), F.col("Zone").alias("zone"))
    slots = ["yellow_pickups", "yellow_dropoffs", "green_pickups", "green_dropoffs"]
    joined = labelled.join(per_slot, labelled["location_id"] == per_slot["__id"], "left")
    return joined.select("location_id", "borough", "zone",
                         *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in slots])


def unmatched_location_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids used by trips that the lookup does not know, with use per end."""
    ends = trips.select(
        "service",
        F.explode(F.array(
            F.struct(F.col("pickup_location_id").alias("id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
            F.struct(F.col("dropoff_location_id").alias("id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
        )).alias("e"))
    counts = ends.groupBy("service", F.col("e.id").alias("location_id")).agg(
        F.sum("e.p").cast("long").alias("pickup_count"),
        F.sum("e.d").cast("long").alias("dropoff_count"))
    known = zones.select(F.col("LocationID").cast("long").alias("__known"))
    unmatched = counts.join(known, counts["location_id"].cast("long") == known["__known"], "left_anti")
    return unmatched


def trip_totals_all_levels(enriched: DataFrame, year: int = 2023) -> DataFrame:
    """Trips and fares of ``year`` by service, pickup borough and month, with every subtotal.

    A column that a row sums over is NULL and its ``all_`` flag is true, so a subtotal and
    trips without a known borough can be told apart. Trips are first summed to the finest
    level, and only those few rows are repeated for the eight levels.
    """
    keys = {"service": "all_services", "pickup_borough": "all_boroughs", "pickup_month": "all_months"}
    finest = (enriched.filter(F.year("pickup_ts") == year).withColumn("pickup_month", year_month_text("pickup_ts"))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fares")))
    return finest.cube(*keys).agg(
        *[(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()],
        F.sum("trips").alias("trip_count"), F.sum("fares").alias("fare_total"))
