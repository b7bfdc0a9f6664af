"""Fitted models against numpy on made-up rows, and held-out accuracy on the trips."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmeter import jobs
from cabmeter.plans import models


def test_line_fit_against_numpy(spark):
    # Made-up points near a line, with one outlier.
    xs = [0.5, 1.0, 2.0, 3.5, 4.0, 7.0, 9.5]
    ys = [0.1, 0.22, 0.35, 0.6, 0.58, 1.3, 3.0]
    df = spark.createDataFrame(list(zip(xs, ys)), "trip_distance double, trip_duration_hours double")
    row = models.duration_distance_fit(df).first()
    slope, intercept = np.polyfit(xs, ys, 1)
    resid = np.array(ys) - (intercept + slope * np.array(xs))
    r2 = 1 - (resid ** 2).sum() / ((np.array(ys) - np.mean(ys)) ** 2).sum()
    assert row.trip_count == 7
    assert math.isclose(row.slope, slope, rel_tol=1e-9)
    assert math.isclose(row.intercept, intercept, rel_tol=1e-9)
    assert math.isclose(row.r2, r2, rel_tol=1e-9)


def test_line_fit_undefined(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "trip_distance double, trip_duration_hours double")
    row = models.duration_distance_fit(df).first()
    assert row.slope is None and row.intercept is None and row.r2 is None
    one = models.duration_distance_fit(df.limit(1)).first()
    assert one.trip_count == 1 and one.slope is None


def _trip_rows(spark, rows):
    return spark.createDataFrame(
        [("yellow", p, d, 1, dist, 1, 2, fare) for p, d, dist, fare in rows],
        "service string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, passenger_count int, "
        "trip_distance double, pickup_location_id int, dropoff_location_id int, fare_amount double")


def test_fare_regression_against_numpy(spark):
    import datetime as dt
    rng = np.random.default_rng(3)
    base = dt.datetime(2023, 5, 1, 8)
    rows = []
    for i in range(60):
        miles = float(rng.uniform(0.2, 20))
        minutes = int(rng.uniform(3, 90))
        fare = 3.0 + 2.5 * miles + 30.0 * minutes / 60 + float(rng.normal(0, 1))
        start = base + dt.timedelta(hours=i)
        rows.append((start, start + dt.timedelta(minutes=minutes), miles, fare))
    # Rows the model must leave out: another year, zero distance, zero duration.
    rows.append((dt.datetime(2022, 5, 1), dt.datetime(2022, 5, 1, 0, 10), 2.0, 500.0))
    rows.append((base, base + dt.timedelta(minutes=5), 0.0, 500.0))
    rows.append((base, base, 3.0, 500.0))
    got = models.fare_regression(_trip_rows(spark, rows)).first()
    x = np.array([[1.0, r[2], (r[1] - r[0]).total_seconds() / 3600] for r in rows[:60]])
    y = np.array([r[3] for r in rows[:60]])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    pred = x @ coef
    r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert got.trip_count == 60
    for a, b in zip((got.intercept, got.per_mile, got.per_hour, got.r2), (*coef, r2)):
        assert math.isclose(a, b, rel_tol=1e-7)


def test_fare_regression_singular(spark):
    import datetime as dt
    base = dt.datetime(2023, 5, 1, 8)
    # Made-up rows whose duration grows exactly with distance: the fit is not unique.
    rows = [(base, base + dt.timedelta(minutes=10 * k), float(k), 5.0 + k) for k in range(1, 6)]
    got = models.fare_regression(_trip_rows(spark, rows)).first()
    assert got.per_mile is None and got.per_hour is None and got.intercept is None
    assert math.isclose(got.r2, 1.0, rel_tol=1e-9)


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.01"


def test_clusters_recover_planted_shapes(spark, sf01):
    import datetime as dt
    # Made-up zones that peak in the morning, in the evening or at weekends; every third is quiet.
    rng = np.random.default_rng(5)
    hours = np.arange(168)
    shapes = [np.where((hours % 24 >= 7) & (hours % 24 < 10), 8.0, 1.0),
              np.where((hours % 24 >= 17) & (hours % 24 < 20), 8.0, 1.0), np.where(hours >= 120, 6.0, 1.0)]
    monday, rows = dt.datetime(2023, 5, 1), []
    for zone in range(36):
        shape = shapes[zone % 3]
        for h in rng.choice(168, p=shape / shape.sum(), size=60 if zone // 3 % 3 == 0 else 1500):
            rows.append((zone, monday + dt.timedelta(hours=int(h))))
    trips = spark.createDataFrame(rows, "pickup_location_id int, pickup_ts timestamp_ntz")
    clusters = {r.pickup_location_id: r.cluster for r in models.zone_demand_clusters(trips, k=3).collect()}
    assert len(clusters) == 36
    names = [clusters[3], clusters[4], clusters[5]]
    assert len(set(names)) == 3
    assert sum(clusters[z] == names[z % 3] for z in clusters) >= 34
    real = jobs.trips(spark, sf01, pickup_window=jobs.YEAR_WINDOW)
    assert models.zone_demand_clusters(real).count() == real.select("pickup_location_id").distinct().count()


def test_forecast_beats_a_flat_mean_on_held_out_weeks(spark, data_root):
    import pandas as pd

    sf = f"{data_root}/sf0.1"
    enriched = jobs.enriched(spark, sf, pickup_window=jobs.YEAR_WINDOW)
    series = models.daily_borough_series(enriched, "2023-01-01", "2023-12-31").cache()
    days = series.toPandas()
    days["pickup_date"] = pd.to_datetime(days.pickup_date)
    keys = ["service", "pickup_borough"]
    seasonal = flat = rows = 0
    for cut in pd.date_range("2023-03-05", "2023-12-10", freq="28D"):
        upto = cut.date().isoformat()
        fc = models.seasonal_forecast(series.filter(F.col("pickup_date") <= F.lit(upto).cast("date")),
                                      upto, 7, 4).toPandas()
        fc["pickup_date"] = pd.to_datetime(fc.forecast_date)
        recent = days[(days.pickup_date <= cut) & (days.pickup_date > cut - pd.Timedelta(days=28))]
        level = recent.groupby(keys, dropna=False).trip_count.mean().rename("flat").reset_index()
        held = days[(days.pickup_date > cut) & (days.pickup_date <= cut + pd.Timedelta(days=7))]
        m = held.merge(fc, on=keys + ["pickup_date"]).merge(level, on=keys)
        assert len(m) == len(held)
        seasonal += (m.forecast_trips - m.trip_count).abs().sum()
        flat += (m.flat - m.trip_count).abs().sum()
        rows += len(m)
    assert rows > 0
    assert seasonal < flat
    full = jobs.daily_demand_forecast(spark, f"{data_root}/sf0.01")
    assert full.select("forecast_date").distinct().count() == 7


def test_duration_model_generalises(spark, sf01):
    trips = jobs.trips(spark, sf01, pickup_window=jobs.YEAR_WINDOW)
    scored = models.trip_duration_model(trips).cache()
    assert scored.count() == trips.filter(F.year("pickup_ts") == 2023).count()
    assert scored.filter("duration_minutes > 180 and expected_minutes is not null").count() > 0
    usual = F.expr("percentile(duration_minutes, 0.5)")
    rows = {r.held_out: r for r in scored.groupBy("held_out").agg(
        F.count("*").alias("n"), usual.alias("usual"), F.expr("percentile(abs(difference_minutes), 0.5)").alias("off")).collect()}
    assert 0.15 < rows[True].n / (rows[True].n + rows[False].n) < 0.25
    # Held-out trips are foretold far better than by the usual duration, and as well as the others.
    flat = scored.filter("held_out").agg(F.expr(f"percentile(abs(duration_minutes - {rows[False].usual}), 0.5)")).first()[0]
    assert rows[True].off < 0.6 * flat and rows[True].off < 1.2 * rows[False].off
