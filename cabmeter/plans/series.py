"""Daily and monthly series of trip counts and the anomalies found in them.

All series are grouped counts first; any window then runs over one row per day or
month, never over trip rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.numbers import outside_band
from cabmeter.functions.timestamps import pickup_date, year_month_text
from cabmeter.operators.relational import count_by
from cabmeter.plans.cleaning import ASSESSED_SQL
from cabmeter.schema import SERVICES


def _days_between(start: str, end: str) -> int:
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1


def in_date_range(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Trips whose pickup date lies in ``[start, end]``, both ends inclusive."""
    d = pickup_date("pickup_ts")
    return trips.filter(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def in_year(trips: DataFrame, year: int) -> DataFrame:
    return trips.filter(F.year("pickup_ts") == year)


def calendar_dates(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Every date of ``[start, end]`` as a one-column frame (``pickup_date``).

    Built by exploding a date sequence on the executors from the trips' own session;
    its size is the number of days, independent of the data.
    """
    spark = trips.sparkSession
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"),
                                                      F.lit(end).cast("date"))).alias("pickup_date"))


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per service and pickup date; dates without trips are absent."""
    return count_by(trips, "service", pickup_date().alias("pickup_date"))


def short_expensive_trips(trips: DataFrame, start: str = "2023-01-01", end: str = "2023-01-07",
                          fare_above: float = 50.0, distance_below: float = 1.0) -> DataFrame:
    """Yellow trips per pickup date with fare strictly above and distance strictly
    below the thresholds."""
    hits = in_date_range(trips.filter(F.col("service") == "yellow"), start, end).filter(
        (F.col("fare_amount") > fare_above) & (F.col("trip_distance") < distance_below))
    counts = count_by(hits, pickup_date().alias("pickup_date"))
    return counts.select("pickup_date", F.dayofmonth("pickup_date").alias("pickup_day"), "trip_count")


def _flag_days(counts: DataFrame, ndays: int, lower: float, upper: float) -> DataFrame:
    """Mean over calendar days, bounds and the strict outside-band flag, on daily counts."""
    mean = F.sum("trip_count").over(Window.partitionBy()) / F.lit(float(ndays))
    flagged = (counts.withColumn("mean_trips", mean)
               .withColumn("anom_upper", F.col("mean_trips") * F.lit(upper))
               .withColumn("anom_lower", F.col("mean_trips") * F.lit(lower)))
    return flagged.select(
        "pickup_date", "trip_count", F.dayofmonth("pickup_date").alias("pickup_day"),
        F.col("mean_trips").cast("double"), "anom_upper", "anom_lower",
        outside_band("trip_count", F.col("anom_lower"), F.col("anom_upper")).alias("anomaly"))


def daily_volume_anomalies(trips: DataFrame, start: str = "2023-06-01", end: str = "2023-06-30",
                           lower: float = 0.2, upper: float = 1.8,
                           fill_missing_days: bool = False, service: str = "yellow") -> DataFrame:
    """Days whose trip count is strictly outside ``[lower, upper] x`` the mean daily count.

    The mean divides all trips in range by the number of calendar days in range. With
    ``fill_missing_days`` every calendar day gets a row, days without trips counting 0.
    The window for the mean runs over at most one row per day.
    """
    rows = in_date_range(trips.filter(F.col("service") == service), start, end)
    counts = count_by(rows, pickup_date().alias("pickup_date"))
    if fill_missing_days:
        days = calendar_dates(trips, start, end)
        counts = days.join(counts, "pickup_date", "left").select(
            "pickup_date", F.coalesce("trip_count", F.lit(0)).cast("long").alias("trip_count"))
    return _flag_days(counts, _days_between(start, end), lower, upper)


def rolling_7day_trips(trips: DataFrame, year: int = 2023, days: int = 7, services: Sequence[str] = SERVICES) -> DataFrame:
    """Daily trips per service through ``year``, every service and date present, with the trailing
    total and mean over the date and the ``days - 1`` dates before it within the year."""
    start, end = f"{year}-01-01", f"{year}-12-31"
    counts = daily_trip_counts(in_year(trips, year))
    named = trips.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, services))).alias("service"))
    grid = named.select(
        "service", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("pickup_date"))
    series = grid.join(counts, ["service", "pickup_date"], "left").select(
        "service", "pickup_date", F.coalesce("trip_count", F.lit(0)).cast("long").alias("trip_count"))
    w = Window.partitionBy("service").orderBy("pickup_date").rowsBetween(-(days - 1), 0)
    return series.select(
        "service", "pickup_date", "trip_count",
        F.sum("trip_count").over(w).cast("long").alias("rolling_trips"),
        (F.sum("trip_count").over(w) / F.count(F.lit(1)).over(w)).alias("rolling_mean"))


def monthly_service_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup year and month, yellow and green side by side."""
    return (trips.groupBy(F.year("pickup_ts").alias("pickup_year"),
                          F.month("pickup_ts").alias("pickup_month"))
            .agg(F.count_if(F.col("service") == "yellow").alias("count_yellow"),
                 F.count_if(F.col("service") == "green").alias("count_green"))
            .withColumn("total_trips", F.col("count_yellow") + F.col("count_green")))


def peak_month(trips: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` calendar months (any year) with most trips, among months that both
    services have; ties go to the smaller month."""
    months = (trips.groupBy(F.month("pickup_ts").alias("pickup_month"))
              .agg(F.count_if(F.col("service") == "yellow").alias("count_yellow"),
                   F.count_if(F.col("service") == "green").alias("count_green"))
              .filter((F.col("count_yellow") > 0) & (F.col("count_green") > 0))
              .withColumn("total_trips", F.col("count_yellow") + F.col("count_green")))
    return months.orderBy(F.desc("total_trips"), F.asc("pickup_month")).limit(k)


def out_of_period_trips(trips: DataFrame, year: int = 2023) -> DataFrame:
    """Trips per service and pickup year-month outside ``year``."""
    stray = trips.filter(F.year("pickup_ts") != year)
    return count_by(stray, "service", year_month_text().alias("pickup_month"))


def hourly_pickup_profile(trips: DataFrame, year: int = 2023) -> DataFrame:
    """Trips per service, weekday (1 Monday .. 7 Sunday) and pickup hour in ``year``."""
    return count_by(in_year(trips, year), "service",
                    (F.weekday("pickup_ts") + 1).alias("weekday"),
                    F.hour("pickup_ts").alias("hour"))


def daily_fare_totals(trips: DataFrame, year: int = 2023) -> DataFrame:
    """Fare takings per service and pickup date in ``year``."""
    return (in_year(trips, year).groupBy("service", pickup_date().alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("fare_amount").alias("fare_total"))
            .withColumn("mean_fare", F.col("fare_total") / F.col("trip_count")))


def zone_daily_anomalies(trips: DataFrame, start: str = "2023-06-01", end: str = "2023-06-30",
                         lower: float = 0.2, upper: float = 1.8) -> DataFrame:
    """Per service and pickup zone, days whose count is strictly outside the band
    around the zone's mean daily count over the calendar days in range."""
    counts = count_by(in_date_range(trips, start, end), "service", "pickup_location_id",
                      pickup_date().alias("pickup_date"))
    zone = Window.partitionBy("service", "pickup_location_id")
    mean = F.sum("trip_count").over(zone) / F.lit(float(_days_between(start, end)))
    flagged = counts.withColumn("mean_trips", mean)
    return flagged.select(
        "service", "pickup_location_id", "pickup_date", "trip_count", "mean_trips",
        outside_band("trip_count", F.col("mean_trips") * F.lit(lower),
                     F.col("mean_trips") * F.lit(upper)).alias("anomaly"))


_CLEAN = f"WITH {ASSESSED_SQL}"

DAILY_TRIP_COUNTS_SQL = f"""{_CLEAN}
SELECT service, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count FROM clean GROUP BY ALL"""

SHORT_EXPENSIVE_TRIPS_SQL = f"""{_CLEAN}
SELECT CAST(pickup_ts AS DATE) AS pickup_date, CAST(day(pickup_ts) AS INTEGER) AS pickup_day,
       count(*) AS trip_count
FROM clean WHERE service = 'yellow' AND CAST(pickup_ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-07'
  AND fare_amount > 50 AND trip_distance < 1 GROUP BY ALL"""

DAILY_VOLUME_ANOMALIES_SQL = f"""{_CLEAN}, d AS (
  SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count FROM clean
  WHERE service = 'yellow' AND CAST(pickup_ts AS DATE) BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'
  GROUP BY ALL), m AS (SELECT CAST(sum(trip_count) AS DOUBLE) / 30 AS mean_trips FROM d)
SELECT pickup_date, trip_count, CAST(day(pickup_date) AS INTEGER) AS pickup_day, mean_trips,
       mean_trips * CAST(1.8 AS DOUBLE) AS anom_upper, mean_trips * CAST(0.2 AS DOUBLE) AS anom_lower,
       (trip_count > mean_trips * CAST(1.8 AS DOUBLE) OR trip_count < mean_trips * CAST(0.2 AS DOUBLE)) AS anomaly
FROM d, m"""

DAILY_VOLUME_ANOMALIES_FILLED_SQL = f"""{_CLEAN}, days AS (
  SELECT CAST(x AS DATE) AS pickup_date FROM range(DATE '2023-06-01', DATE '2023-07-01', INTERVAL 1 DAY) t(x)),
  c AS (SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS n FROM clean
        WHERE service = 'yellow' GROUP BY ALL),
  d AS (SELECT days.pickup_date, coalesce(n, 0)::BIGINT AS trip_count FROM days LEFT JOIN c USING (pickup_date)),
  m AS (SELECT CAST(sum(trip_count) AS DOUBLE) / 30 AS mean_trips FROM d)
SELECT pickup_date, trip_count, CAST(day(pickup_date) AS INTEGER) AS pickup_day, mean_trips,
       mean_trips * CAST(1.8 AS DOUBLE) AS anom_upper, mean_trips * CAST(0.2 AS DOUBLE) AS anom_lower,
       (trip_count > mean_trips * CAST(1.8 AS DOUBLE) OR trip_count < mean_trips * CAST(0.2 AS DOUBLE)) AS anomaly
FROM d, m"""

ROLLING_7DAY_TRIPS_SQL = f"""{_CLEAN}, days AS (
  SELECT CAST(x AS DATE) AS pickup_date FROM range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(x)),
  s AS (SELECT unnest(['yellow', 'green']) AS service),
  c AS (SELECT service, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS n FROM clean
        WHERE year(pickup_ts) = 2023 GROUP BY ALL),
  g AS (SELECT s.service, days.pickup_date, coalesce(c.n, 0)::BIGINT AS trip_count
        FROM s CROSS JOIN days LEFT JOIN c ON c.service = s.service AND c.pickup_date = days.pickup_date)
SELECT service, pickup_date, trip_count,
  sum(trip_count) OVER w::BIGINT AS rolling_trips,
  sum(trip_count) OVER w / count(*) OVER w AS rolling_mean
FROM g WINDOW w AS (PARTITION BY service ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

MONTHLY_SERVICE_COUNTS_SQL = f"""{_CLEAN}
SELECT CAST(year(pickup_ts) AS INTEGER) AS pickup_year, CAST(month(pickup_ts) AS INTEGER) AS pickup_month,
  count(*) FILTER (WHERE service = 'yellow') AS count_yellow,
  count(*) FILTER (WHERE service = 'green') AS count_green,
  count(*) AS total_trips
FROM clean GROUP BY ALL"""

PEAK_MONTH_SQL = f"""{_CLEAN}, m AS (
  SELECT CAST(month(pickup_ts) AS INTEGER) AS pickup_month,
    count(*) FILTER (WHERE service = 'yellow') AS count_yellow,
    count(*) FILTER (WHERE service = 'green') AS count_green
  FROM clean GROUP BY ALL)
SELECT pickup_month, count_yellow, count_green, count_yellow + count_green AS total_trips
FROM m WHERE count_yellow > 0 AND count_green > 0
ORDER BY total_trips DESC, pickup_month LIMIT 1"""

OUT_OF_PERIOD_TRIPS_SQL = f"""{_CLEAN}
SELECT service, strftime(pickup_ts, '%Y-%m') AS pickup_month, count(*) AS trip_count
FROM clean WHERE year(pickup_ts) <> 2023 GROUP BY ALL"""

HOURLY_PICKUP_PROFILE_SQL = f"""{_CLEAN}
SELECT service, CAST(isodow(pickup_ts) AS INTEGER) AS weekday, CAST(hour(pickup_ts) AS INTEGER) AS hour,
  count(*) AS trip_count
FROM clean WHERE year(pickup_ts) = 2023 GROUP BY ALL"""

DAILY_FARE_TOTALS_SQL = f"""{_CLEAN}
SELECT service, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count,
  sum(fare_amount) AS fare_total, sum(fare_amount) / count(*) AS mean_fare
FROM clean WHERE year(pickup_ts) = 2023 GROUP BY ALL"""

ZONE_DAILY_ANOMALIES_SQL = f"""{_CLEAN}, d AS (
  SELECT service, pickup_location_id, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count
  FROM clean WHERE CAST(pickup_ts AS DATE) BETWEEN DATE '2023-06-01' AND DATE '2023-06-30' GROUP BY ALL),
  m AS (SELECT *, CAST(sum(trip_count) OVER (PARTITION BY service, pickup_location_id) AS DOUBLE) / 30 AS mean_trips FROM d)
SELECT service, pickup_location_id, pickup_date, trip_count, mean_trips,
  (trip_count > mean_trips * CAST(1.8 AS DOUBLE) OR trip_count < mean_trips * CAST(0.2 AS DOUBLE)) AS anomaly
FROM m"""
