"""Fitted models of the trip data.

Least-squares fits are solved in closed form from one pass of partial aggregates
(sample covariances), so they cost one aggregation whatever the data size. The
clustering and the duration model use Spark ML estimators, which train by
distributed aggregation on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.timestamps import duration_hours, duration_seconds, pickup_date
from cabmeter.operators.relational import materialize
from cabmeter.plans.series import calendar_dates, in_year
from cabmeter.plans.durations import TRIM_DURATION_DISTANCE_SQL
from cabmeter.plans.cleaning import ASSESSED_SQL

DURATION_DISTANCE_FIT_SQL = f"""SELECT count(*) AS trip_count,
  regr_intercept(trip_duration_hours, trip_distance) AS intercept,
  regr_slope(trip_duration_hours, trip_distance) AS slope,
  regr_r2(trip_duration_hours, trip_distance) AS r2
FROM ({TRIM_DURATION_DISTANCE_SQL})"""

_FARE_ROWS = """
  SELECT fare_amount AS y, trip_distance AS x1,
         CAST(trunc(epoch(dropoff_ts - pickup_ts)) AS BIGINT) / 3600.0 AS x2
  FROM clean WHERE service = 'yellow' AND year(pickup_ts) = 2023
    AND trip_distance > 0 AND trip_distance < 100
    AND CAST(trunc(epoch(dropoff_ts - pickup_ts)) AS BIGINT) > 0
    AND CAST(trunc(epoch(dropoff_ts - pickup_ts)) AS BIGINT) < 36000"""

FARE_REGRESSION_SQL = f"""WITH {ASSESSED_SQL}, r AS ({_FARE_ROWS}), m AS (
  SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
         covar_samp(x1, x1) AS s11, covar_samp(x2, x2) AS s22, covar_samp(x1, x2) AS s12,
         covar_samp(x1, y) AS s1y, covar_samp(x2, y) AS s2y, covar_samp(y, y) AS syy FROM r),
  b AS (SELECT *, s11 * s22 - s12 * s12 AS det FROM m),
  c AS (SELECT n, my, m1, m2, s11, s22, s1y, s2y, syy,
          CASE WHEN det > 1e-12 * s11 * s22 THEN (s22 * s1y - s12 * s2y) / det END AS per_mile,
          CASE WHEN det > 1e-12 * s11 * s22 THEN (s11 * s2y - s12 * s1y) / det END AS per_hour FROM b)
SELECT n AS trip_count, my - per_mile * m1 - per_hour * m2 AS intercept, per_mile, per_hour,
  CASE WHEN syy > 0 THEN CASE WHEN per_mile IS NOT NULL THEN (per_mile * s1y + per_hour * s2y) / syy
    WHEN s11 > 0 THEN s1y * s1y / (s11 * syy) WHEN s22 > 0 THEN s2y * s2y / (s22 * syy) ELSE 0 END END AS r2 FROM c"""


def duration_distance_fit(durations: DataFrame) -> DataFrame:
    """Least-squares line of duration (hours) on distance, with R squared.

    Slope, intercept and R squared are NULL with fewer than two rows or a constant
    distance; R squared is 1 when every duration is the same.
    """
    x, y = "trip_distance", "trip_duration_hours"
    return durations.agg(F.count(F.lit(1)).alias("trip_count"),
                         F.regr_intercept(y, x).alias("intercept"),
                         F.regr_slope(y, x).alias("slope"),
                         F.regr_r2(y, x).alias("r2"))


def fare_regression_rows(trips: DataFrame, year: int = 2023, service: str = "yellow",
                         max_miles: float = 100.0, max_hours: float = 10.0) -> DataFrame:
    """Fare, distance and hours of the trips the tariff model is fitted on."""
    secs = duration_seconds("pickup_ts", "dropoff_ts")
    rows = in_year(trips.filter(F.col("service") == service), year).filter(
        (F.col("trip_distance") > 0) & (F.col("trip_distance") < max_miles)
        & (secs > 0) & (secs < int(max_hours * 3600)))
    return rows.select(F.col("fare_amount").alias("y"), F.col("trip_distance").alias("x1"),
                       duration_hours("pickup_ts", "dropoff_ts").alias("x2"))


def fare_regression(trips: DataFrame, year: int = 2023) -> DataFrame:
    """Least-squares fare = intercept + per_mile x distance + per_hour x hours.

    Solved from the 2 x 2 sample covariance matrix of the features (centred normal
    equations); coefficients are NULL when that matrix is singular, i.e. the fit is
    not unique. R squared is defined even then: one feature explains all that both do.
    """
    r = fare_regression_rows(trips, year)
    m = r.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"), F.avg("x1").alias("m1"),
              F.avg("x2").alias("m2"), F.covar_samp("x1", "x1").alias("s11"),
              F.covar_samp("x2", "x2").alias("s22"), F.covar_samp("x1", "x2").alias("s12"),
              F.covar_samp("x1", "y").alias("s1y"), F.covar_samp("x2", "y").alias("s2y"),
              F.covar_samp("y", "y").alias("syy"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = det > F.lit(1e-12) * F.col("s11") * F.col("s22")
    b = m.select("*",
                 F.when(unique, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det).alias("per_mile"),
                 F.when(unique, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det).alias("per_hour"))
    return b.select(
        F.col("n").alias("trip_count"),
        (F.col("my") - F.col("per_mile") * F.col("m1") - F.col("per_hour") * F.col("m2")).alias("intercept"),
        "per_mile", "per_hour",
        F.when(F.col("syy") > 0, F.when(
            F.col("per_mile").isNotNull(), F.col("per_mile") * F.col("s1y") + F.col("per_hour") * F.col("s2y"))
            .when(F.col("s11") > 0, F.col("s1y") * F.col("s1y") / F.col("s11"))
            .when(F.col("s22") > 0, F.col("s2y") * F.col("s2y") / F.col("s22"))
            .otherwise(0.0) / F.col("syy")).alias("r2"))


WEEK_SLOTS = 7 * 24


def weekly_profiles(trips: DataFrame, year: int = 2023, usual_trips: int = WEEK_SLOTS) -> DataFrame:
    """Per pickup zone: its trips in ``year``, the share of them in each of the 168
    (weekday, hour) slots, and ``profile``, an ML vector of these shares after adding
    ``usual_trips`` trips spread like those of all zones, which steadies quiet zones.

    Counts are aggregated per (zone, slot) first; a zone's profile then gathers at
    most 168 numbers.
    """
    from pyspark.ml.functions import array_to_vector

    slot = ((F.weekday("pickup_ts") * 24) + F.hour("pickup_ts")).alias("slot")
    counts = materialize(in_year(trips, year).groupBy("pickup_location_id", slot)
                         .agg(F.count(F.lit(1)).alias("n")))

    def per_slot(n):
        return F.map_from_entries(F.collect_list(F.struct("slot", n)))

    usual = counts.groupBy("slot").agg(F.sum("n").alias("n")).agg(per_slot("n").alias("usual"))
    zones = counts.groupBy("pickup_location_id").agg(
        F.sum("n").alias("trip_count"), per_slot("n").alias("slots")).withColumn("usual", usual.scalar())
    everywhere = F.aggregate(F.map_values("usual"), F.lit(0).cast("long"), lambda total, n: total + n)

    def dense(share):
        return F.transform(F.sequence(F.lit(0), F.lit(WEEK_SLOTS - 1)), share)

    def count_in(slots, i):
        return F.coalesce(F.try_element_at(slots, i), F.lit(0)).cast("double")

    return zones.withColumn("everywhere", everywhere).select(
        "pickup_location_id", F.col("trip_count").cast("long"),
        dense(lambda i: count_in(F.col("slots"), i) / F.col("trip_count")).alias("shares"),
        array_to_vector(dense(lambda i: (
            count_in(F.col("slots"), i) + usual_trips * count_in(F.col("usual"), i) / F.col("everywhere"))
            / (F.col("trip_count") + usual_trips))).alias("profile"))


def zone_demand_clusters(trips: DataFrame, k: int = 6, seed: int = 1, year: int = 2023) -> DataFrame:
    """Group pickup zones whose weekly demand curves look alike (k-means on the profiles
    of ``weekly_profiles``). Zones weigh as much as they have trips, so the chance peaks
    of quiet zones form no clusters; every zone is assigned. Also reports each zone's
    busiest weekday (1 Monday .. 7 Sunday) and hour."""
    from pyspark.ml.clustering import KMeans

    profiles = weekly_profiles(trips, year)
    if profiles.isEmpty():
        return trips.sparkSession.createDataFrame(
            [], "pickup_location_id int, cluster int, trip_count bigint, peak_weekday int, peak_hour int")
    model = KMeans(k=k, seed=seed, featuresCol="profile", predictionCol="cluster",
                   weightCol="trip_count", maxIter=50).fit(profiles)
    assigned = model.transform(profiles)
    peak = F.array_position("shares", F.array_max("shares")) - 1
    return assigned.select(
        F.col("pickup_location_id"), F.col("cluster").cast("int"), "trip_count",
        (F.floor(peak / 24) + 1).cast("int").alias("peak_weekday"),
        (peak % 24).cast("int").alias("peak_hour"))


def daily_borough_series(enriched: DataFrame, start: str, end: str) -> DataFrame:
    """Trips per service, pickup borough and date of ``[start, end]``, every date
    present (0 when there were none)."""
    d = pickup_date()
    rows = enriched.filter(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    counts = materialize(rows.groupBy(F.col("service").alias("c_service"),
                                      F.col("pickup_borough").alias("c_borough"),
                                      d.alias("c_date")).agg(F.count(F.lit(1)).alias("c_trips")))
    keys = counts.select(F.col("c_service").alias("service"),
                         F.col("c_borough").alias("pickup_borough")).distinct()
    grid = keys.select("service", "pickup_borough", F.explode(
        F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("pickup_date"))
    cond = ((grid["service"] == counts["c_service"])
            & grid["pickup_borough"].eqNullSafe(counts["c_borough"])
            & (grid["pickup_date"] == counts["c_date"]))
    return grid.join(counts, cond, "left").select(
        "service", "pickup_borough", "pickup_date",
        F.coalesce("c_trips", F.lit(0)).cast("long").alias("trip_count"))


def seasonal_forecast(series: DataFrame, last_day: str, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Forecast each of the ``horizon`` days after ``last_day`` per service and borough.

    Forecast = recent level x weekday factor: the level is the mean daily count over
    the last ``weeks`` weeks up to ``last_day``; the factor is the weekday's mean over
    the whole series divided by the overall mean, so the weekly shape is learnt from
    the full year while the level follows recent demand. All steps aggregate the
    daily series (one row per key and day).
    """
    import datetime as dt

    keys = ["service", "pickup_borough"]
    end = dt.date.fromisoformat(last_day)
    first = (end - dt.timedelta(days=7 * weeks - 1)).isoformat()
    upto = series.filter(F.col("pickup_date") <= F.lit(last_day).cast("date"))
    level = (upto.filter(F.col("pickup_date") >= F.lit(first).cast("date"))
             .groupBy(*keys).agg(F.avg("trip_count").alias("level"),
                                 F.count(F.lit(1)).alias("basis_days")))
    overall = upto.groupBy(*keys).agg(F.avg("trip_count").alias("overall"))
    by_day = upto.groupBy(*keys, F.weekday("pickup_date").alias("wd")).agg(F.avg("trip_count").alias("day_mean"))
    shape = (by_day.join(overall, [by_day[k].eqNullSafe(overall[k]) for k in keys])
             .select(*[by_day[k] for k in keys], "wd",
                     F.when(F.col("overall") > 0, F.col("day_mean") / F.col("overall"))
                     .otherwise(F.lit(1.0)).alias("factor")))
    ahead = calendar_dates(series, (end + dt.timedelta(days=1)).isoformat(),
                           (end + dt.timedelta(days=horizon)).isoformat())
    future = ahead.select(F.col("pickup_date").alias("forecast_date"), F.weekday("pickup_date").alias("wd"))
    per_day = shape.join(F.broadcast(future), "wd")
    joined = per_day.join(level, [per_day[k].eqNullSafe(level[k]) for k in keys])
    return joined.select(
        *[per_day[k] for k in keys], "forecast_date", (F.col("wd") + 1).alias("weekday"),
        (F.col("level") * F.col("factor")).alias("forecast_trips"), "basis_days")


def daily_demand_forecast(enriched: DataFrame, year: int = 2023, horizon: int = 7,
                          weeks: int = 4) -> DataFrame:
    """Next-week daily trips per service and pickup borough from the year's series."""
    start, end = f"{year}-01-01", f"{year}-12-31"
    return seasonal_forecast(daily_borough_series(enriched, start, end), end, horizon, weeks)


def trip_duration_model(trips: DataFrame, year: int = 2023, test_fraction: float = 0.2,
                        seed: int = 7) -> DataFrame:
    """Every trip of ``year`` with its expected duration, for arrival estimates and outliers.

    The logarithm of the duration is fitted on pickup zone, dropoff zone, pickup hour,
    service and the logarithm of the distance, so a meter left running for a day weighs
    little. Trips without distance or duration teach nothing but are scored too.

    Adds ``duration_minutes``, ``expected_minutes``, ``difference_minutes`` (duration less
    expectation) and ``held_out``: a hash of the row keeps ``test_fraction`` of the trips
    away from the fit, to measure accuracy on. Without any trip to learn from, nothing is expected (NULL).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in trips.columns]), F.lit(1_000_000))
    rows = in_year(trips, year).select(
        "*", (duration_seconds("pickup_ts", "dropoff_ts") / F.lit(60.0)).alias("duration_minutes"),
        (draw < int(test_fraction * 1_000_000)).alias("held_out"),
        F.hour("pickup_ts").alias("hour"), F.log1p("trip_distance").alias("log_distance"))
    train = (rows.filter(~F.col("held_out") & (F.col("trip_distance") > 0) & (F.col("duration_minutes") > 0))
             .withColumn("log_minutes", F.log("duration_minutes")))
    stages = [
        StringIndexer(inputCols=["service", "pickup_location_id", "dropoff_location_id"],
                      outputCols=["service_i", "pu_i", "do_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["service_i", "pu_i", "do_i", "hour"],
                      outputCols=["service_v", "pu_v", "do_v", "hour_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["service_v", "pu_v", "do_v", "hour_v", "log_distance"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_minutes",
                         predictionCol="expected_log_minutes", regParam=1e-3),
    ]
    if train.isEmpty():
        scored = rows.withColumn("expected_log_minutes", F.lit(None).cast("double"))
    else:
        scored = Pipeline(stages=stages).fit(train).transform(rows)
    expected = F.exp("expected_log_minutes")
    return scored.select(*trips.columns, "duration_minutes", expected.alias("expected_minutes"),
                         (F.col("duration_minutes") - expected).alias("difference_minutes"), "held_out")
