"""Approximate statistics within their stated error of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from cabmeter import jobs
from cabmeter.functions.timestamps import duration_seconds


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.01"


def _rank_ok(values, value, target, n):
    """``value`` occurs and one of its ranks is within 0.01 n of ``target``, plus the
    half rank by which a whole rank can miss a fractional target such as n / 2."""
    values = sorted(values)
    if value not in values:
        return False
    lo = values.index(value) + 1
    hi = len(values) - values[::-1].index(value)
    slack = 0.01 * n + 0.5
    return lo - slack <= target <= hi + slack


def test_fare_per_mile_quantiles(spark, sf01):
    trips = jobs.clean_trips(spark, sf01).filter("trip_distance > 0")
    ratios = {}
    for r in trips.select("service", (F.col("fare_amount") / F.col("trip_distance")).alias("x")).collect():
        ratios.setdefault(r.service, []).append(r.x)
    got = jobs.approx_fare_per_mile_quantiles(spark, sf01).collect()
    assert len(got) == 10
    for r in got:
        n = len(ratios[r.service])
        assert r.trip_count == n
        assert _rank_ok(ratios[r.service], r.value, r.quantile * n, n)
    for svc in ratios:
        vals = [r.value for r in sorted((r for r in got if r.service == svc), key=lambda r: r.quantile)]
        assert vals == sorted(vals)


def test_median_duration(spark, sf01):
    enriched = jobs.enrich_zones(spark, sf01)
    groups = {}
    for r in enriched.select("service", "pickup_borough",
                             (duration_seconds("pickup_ts", "dropoff_ts") / 60.0).alias("m")).collect():
        groups.setdefault((r.service, r.pickup_borough), []).append(r.m)
    got = jobs.approx_median_duration_by_borough(spark, sf01).collect()
    assert {(r.service, r.pickup_borough) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.service, r.pickup_borough)]
        assert r.trip_count == len(vals)
        assert _rank_ok(vals, r.median_minutes, len(vals) / 2, len(vals))


def test_distinct_pairs(spark, sf01):
    exact = (jobs.trips(spark, sf01, pickup_window=jobs.YEAR_WINDOW).filter(F.year("pickup_ts") == 2023)
             .groupBy("service", F.to_date("pickup_ts").alias("pickup_date"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.countDistinct("pickup_location_id", "dropoff_location_id").alias("d")))
    want = {(r.service, r.pickup_date): (r.n, r.d) for r in exact.collect()}
    got = jobs.approx_distinct_zone_pairs_by_day(spark, sf01).collect()
    assert len(got) == len(want)
    for r in got:
        n, d = want[(r.service, r.pickup_date)]
        assert r.trip_count == n and r.distinct_pairs <= n
        assert abs(r.distinct_pairs - d) <= 0.05 * d


def test_heavy_pairs(spark, sf01):
    pairs = jobs.zone_pair_counts(spark, sf01).collect()
    totals = {}
    for p in pairs:
        totals[p.service] = totals.get(p.service, 0) + p.trip_count
    got = {(r.service, r.pickup_location_id, r.dropoff_location_id): r.est_count
           for r in jobs.approx_heavy_zone_pairs(spark, sf01).collect()}
    for p in pairs:
        key = (p.service, p.pickup_location_id, p.dropoff_location_id)
        n = totals[p.service]
        if p.trip_count >= 0.01 * n:
            assert key in got
        if p.trip_count < 0.009 * n:
            assert key not in got
        if key in got:
            assert abs(got[key] - p.trip_count) <= 0.001 * n
    assert not math.isnan(sum(got.values()))
