"""Trip durations, distances and speeds on the wall clock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.timestamps import duration_hours, duration_seconds
from cabmeter.operators.relational import count_by
from cabmeter.plans.series import in_date_range, in_year
from cabmeter.plans.cleaning import ASSESSED_SQL

_CLEAN = f"WITH {ASSESSED_SQL}"
_SECS = "CAST(trunc(epoch(dropoff_ts - pickup_ts)) AS BIGINT)"

TRIP_DURATIONS_SQL = f"""{_CLEAN}
SELECT service, pickup_ts, dropoff_ts, {_SECS} AS duration_seconds, {_SECS} / 3600.0 AS trip_duration_hours
FROM clean"""

DURATION_VS_DISTANCE_SQL = f"""{_CLEAN}
SELECT trip_distance, {_SECS} / 3600.0 AS trip_duration_hours FROM clean
WHERE service = 'yellow' AND CAST(pickup_ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'"""

TRIM_DURATION_DISTANCE_SQL = f"""SELECT * FROM ({DURATION_VS_DISTANCE_SQL})
WHERE trip_distance < 100 AND trip_duration_hours < 10"""

DURATION_DISTANCE_GRID_SQL = f"""SELECT CAST(floor(trip_duration_hours / 0.25) AS BIGINT) AS hour_cell,
  CAST(floor(trip_distance / 1) AS BIGINT) AS mile_cell, count(*) AS trip_count
FROM ({TRIM_DURATION_DISTANCE_SQL}) GROUP BY ALL"""

DURATION_DISTANCE_CORR_SQL = f"""SELECT count(*) AS trip_count,
  covar_samp(trip_distance, trip_duration_hours) / nullif(stddev_samp(trip_distance) * stddev_samp(trip_duration_hours), 0) AS correlation
FROM ({DURATION_VS_DISTANCE_SQL})"""

TRIMMED_DURATION_DISTANCE_CORR_SQL = f"""SELECT count(*) AS trip_count,
  covar_samp(trip_distance, trip_duration_hours) / nullif(stddev_samp(trip_distance) * stddev_samp(trip_duration_hours), 0) AS correlation
FROM ({TRIM_DURATION_DISTANCE_SQL})"""

IMPLAUSIBLE_DURATIONS_SQL = f"""{_CLEAN}, k AS (
  SELECT service, CASE WHEN {_SECS} < 0 THEN 'negative' WHEN {_SECS} = 0 THEN 'zero'
                       WHEN {_SECS} > 86400 THEN 'over_day' END AS kind FROM clean)
SELECT service, kind, count(*) AS trip_count FROM k WHERE kind IS NOT NULL GROUP BY ALL"""

DISTANCE_HISTOGRAM_SQL = f"""{_CLEAN}
SELECT service, CAST(least(floor(trip_distance), 100) AS INTEGER) AS mile_cell, count(*) AS trip_count
FROM clean GROUP BY ALL"""

DURATION_HISTOGRAM_SQL = f"""{_CLEAN}
SELECT service, CAST(CASE WHEN {_SECS} < 0 THEN -1 WHEN {_SECS} >= 14400 THEN 48
                          ELSE floor({_SECS} / 300) END AS INTEGER) AS minute_cell, count(*) AS trip_count
FROM clean GROUP BY ALL"""

AVERAGE_SPEED_BY_HOUR_SQL = f"""{_CLEAN}
SELECT service, CAST(hour(pickup_ts) AS INTEGER) AS hour, count(*) AS trip_count,
  avg(trip_distance / ({_SECS} / 3600.0)) AS mean_mph
FROM clean WHERE year(pickup_ts) = 2023 AND trip_distance > 0 AND dropoff_ts > pickup_ts GROUP BY ALL"""

SPEED_OUTLIERS_SQL = f"""{_CLEAN}, s AS (
  SELECT service, pickup_ts, dropoff_ts, trip_distance, fare_amount,
         trip_distance / ({_SECS} / 3600.0) AS speed_mph FROM clean WHERE dropoff_ts > pickup_ts)
SELECT * FROM s WHERE speed_mph > 90"""


def trip_durations(trips: DataFrame) -> DataFrame:
    """Wall-clock duration of every trip in whole seconds and in hours."""
    return trips.select("service", "pickup_ts", "dropoff_ts",
                        duration_seconds("pickup_ts", "dropoff_ts").alias("duration_seconds"),
                        duration_hours("pickup_ts", "dropoff_ts").alias("trip_duration_hours"))


def duration_vs_distance(trips: DataFrame, start: str = "2023-01-01", end: str = "2023-01-31",
                         service: str = "yellow") -> DataFrame:
    """Distance and duration in hours of every trip of ``service`` in ``[start, end]``;
    zero and negative durations stay."""
    rows = in_date_range(trips.filter(F.col("service") == service), start, end)
    return rows.select("trip_distance",
                       duration_hours("pickup_ts", "dropoff_ts").alias("trip_duration_hours"))


def trim_duration_distance(durations: DataFrame, distance_below: float = 100.0,
                           hours_below: float = 10.0) -> DataFrame:
    """Rows with distance and duration strictly below the limits; no lower bound."""
    return durations.filter((F.col("trip_distance") < distance_below)
                            & (F.col("trip_duration_hours") < hours_below))


def duration_distance_grid(durations: DataFrame, hour_bin: float = 0.25,
                           mile_bin: float = 1.0) -> DataFrame:
    """Trips per (duration, distance) cell, cells floored toward minus infinity."""
    return count_by(durations,
                    F.floor(F.col("trip_duration_hours") / F.lit(hour_bin)).cast("long").alias("hour_cell"),
                    F.floor(F.col("trip_distance") / F.lit(mile_bin)).cast("long").alias("mile_cell"))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Row count and Pearson correlation of two columns: sample covariance over the
    product of sample deviations; NULL with under two rows or a constant column."""
    denom = F.stddev_samp(x) * F.stddev_samp(y)
    return df.agg(F.count(F.lit(1)).alias("trip_count"),
                  F.when(denom != 0, F.try_divide(F.covar_samp(x, y), denom)).alias("correlation"))


def duration_distance_corr(durations: DataFrame) -> DataFrame:
    """Pearson correlation of distance and duration."""
    return pearson(durations, "trip_distance", "trip_duration_hours")


def implausible_durations(trips: DataFrame, over_seconds: int = 86400) -> DataFrame:
    """Trips per service whose duration is negative, zero or longer than a day."""
    secs = duration_seconds("pickup_ts", "dropoff_ts")
    kind = (F.when(secs < 0, F.lit("negative")).when(secs == 0, F.lit("zero"))
            .when(secs > over_seconds, F.lit("over_day")))
    return count_by(trips.select("service", kind.alias("kind")).filter(F.col("kind").isNotNull()),
                    "service", "kind")


def distance_histogram(trips: DataFrame, top_cell: int = 100) -> DataFrame:
    """Trips per service in one-mile cells, the last cell holding ``top_cell`` miles or more."""
    cell = F.least(F.floor("trip_distance"), F.lit(top_cell)).cast("int")
    return count_by(trips, "service", cell.alias("mile_cell"))


def duration_histogram(trips: DataFrame, cell_seconds: int = 300,
                       top_seconds: int = 14400) -> DataFrame:
    """Trips per service in five-minute cells; negatives in cell -1, four hours or more
    in the last cell."""
    secs = duration_seconds("pickup_ts", "dropoff_ts")
    cell = (F.when(secs < 0, F.lit(-1)).when(secs >= top_seconds, F.lit(top_seconds // cell_seconds))
            .otherwise(F.floor(secs / F.lit(cell_seconds))).cast("int"))
    return count_by(trips, "service", cell.alias("minute_cell"))


def _speed_mph():
    return F.col("trip_distance") / duration_hours("pickup_ts", "dropoff_ts")


def average_speed_by_hour(trips: DataFrame, year: int = 2023) -> DataFrame:
    """Mean speed (a mean of per-trip speeds) per service and pickup hour in ``year``,
    over trips with a distance and a positive duration."""
    moving = in_year(trips, year).filter((F.col("trip_distance") > 0)
                                         & (F.col("dropoff_ts") > F.col("pickup_ts")))
    return moving.groupBy("service", F.hour("pickup_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg(_speed_mph()).alias("mean_mph"))


def speed_outliers(trips: DataFrame, max_mph: float = 90.0) -> DataFrame:
    """Trips with a positive duration whose speed is strictly above ``max_mph``."""
    moving = trips.filter(F.col("dropoff_ts") > F.col("pickup_ts"))
    rows = moving.select("service", "pickup_ts", "dropoff_ts", "trip_distance", "fare_amount",
                         _speed_mph().alias("speed_mph"))
    return rows.filter(F.col("speed_mph") > max_mph)
