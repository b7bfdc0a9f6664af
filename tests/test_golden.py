"""The hand-made fixture through every analysis, under ANSI on and off and in UTC
and New York sessions."""

import math

import pytest
from pyspark.sql import functions as F

from cabmeter.plans import cleaning, durations, fares, pairs, series, zones
from cabmeter.sources.feeds import TripSources, read_feed, read_zones
from tests.golden import write_fixture

SESSIONS = [("false", "UTC"), ("true", "UTC"), ("true", "America/New_York"), ("false", "America/New_York")]


@pytest.fixture(params=SESSIONS, ids=lambda s: f"ansi={s[0]}-{s[1]}")
def session(spark, request):
    ansi, tz = request.param
    old = (spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone"))
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", tz)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old[0])
    spark.conf.set("spark.sql.session.timeZone", old[1])


@pytest.fixture(scope="module")
def fixture_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    write_fixture(str(folder))
    return str(folder)


def _inputs(spark, folder):
    sources = TripSources.in_folder(folder, fmt="csv")
    feeds = {svc: read_feed(spark, sources, svc) for svc in ("yellow", "green")}
    return feeds, read_zones(spark, sources)


def _d(df, *cols):
    return {tuple(r[c] for c in cols[:-1]) if len(cols) > 2 else r[cols[0]]: r[cols[-1]]
            for r in df.collect()}


def test_cleaning_and_counts(session, fixture_dir):
    feeds, zone_lookup = _inputs(session, fixture_dir)
    trips = cleaning.clean_trips(feeds)
    counts = _d(trips.groupBy("service").count(), "service", "count")
    assert counts == {"yellow": 14, "green": 4}
    reasons = {(r.service, r.reason) for r in cleaning.rejected_trips(feeds).collect()}
    assert reasons == {("yellow", "pickup_time"), ("yellow", "dropoff_time"), ("yellow", "distance"),
                       ("yellow", "fare"), ("green", "pickup_time")}
    assert cleaning.reclean(trips).count() == trips.count()

    enriched = zones.enrich_zones(trips, zone_lookup)
    pu = zones.borough_counts(enriched, "pickup")
    yellow_pu = {r.pickup_borough: r.trip_count for r in pu.filter("service = 'yellow'").collect()}
    assert yellow_pu == {"Manhattan": 7, "Queens": 2, "Bronx": 1, "Brooklyn": 1, "N/A": 1,
                         "Unknown": 1, None: 1}
    do = zones.borough_counts(enriched, "dropoff")
    yellow_do = {r.dropoff_borough: r.trip_count for r in do.filter("service = 'yellow'").collect()}
    assert yellow_do == {"Manhattan": 7, "Queens": 3, "Brooklyn": 1, "EWR": 1, "Unknown": 1, None: 1}
    green_pu = {r.pickup_borough: r.trip_count for r in pu.filter("service = 'green'").collect()}
    assert green_pu == {"Brooklyn": 2, "Manhattan": 1, "Queens": 1}

    top = zones.top_boroughs(pu, "pickup", 5).filter("service = 'yellow'").orderBy("rank")
    assert [r.pickup_borough for r in top.collect()] == ["Manhattan", "Queens", "Bronx", "Brooklyn", "N/A"]
    top10 = zones.top_service_boroughs(pu, 10).orderBy("rank").collect()
    assert [(r.pickup_borough, r.service, r.trip_count) for r in top10[:3]] == [
        ("Manhattan", "yellow", 7), ("Brooklyn", "green", 2), ("Queens", "yellow", 2)]
    assert [(r.pickup_borough, r.service) for r in top10[3:]] == [
        ("Bronx", "yellow"), ("Brooklyn", "yellow"), ("Manhattan", "green"), ("N/A", "yellow"),
        ("Queens", "green"), ("Unknown", "yellow"), (None, "yellow")]
    assert [r.rank for r in top10] == list(range(1, 11))

    peak = series.peak_month(trips).collect()
    assert [(r.pickup_month, r.count_yellow, r.count_green, r.total_trips) for r in peak] == [(1, 9, 1, 10)]
    assert [r.pickup_month for r in series.peak_month(trips, 12).collect()] == [1, 3]


def test_period_analyses(session, fixture_dir):
    feeds, _ = _inputs(session, fixture_dir)
    trips = cleaning.clean_trips(feeds)
    short = {r.pickup_day: r.trip_count for r in series.short_expensive_trips(trips).collect()}
    assert short == {1: 1, 7: 1}

    anomalies = series.daily_volume_anomalies(trips).collect()
    assert len(anomalies) == 2
    assert all(r.anomaly for r in anomalies)
    assert all(math.isclose(r.mean_trips, 2 / 30) for r in anomalies)
    filled = series.daily_volume_anomalies(trips, fill_missing_days=True).collect()
    assert len(filled) == 30 and all(r.anomaly for r in filled)

    fpm = fares.fare_per_mile(trips).collect()
    ratios = sorted((r.fare_per_mile for r in fpm), key=lambda v: (v is None, v))
    assert ratios == [5.0, 10240.0, None]
    assert all(math.isclose(r.mean_fpm, 5122.5) for r in fpm)
    outliers = fares.fare_per_mile_outliers(fares.fare_per_mile(trips)).collect()
    assert [r.fare_per_mile for r in outliers] == [10240.0]
    assert fares.fare_per_mile_sample(fares.fare_per_mile(trips)).count() == 2
    ranked = fares.fare_per_mile_ranked(fares.fare_per_mile(trips)).orderBy("row_index").collect()
    assert [(r.row_index, r.fare_per_mile) for r in ranked] == [(0, 5.0), (1, 10240.0), (2, None)]

    dvd = durations.duration_vs_distance(trips)
    rows = dvd.collect()
    assert len(rows) == 8
    assert any(r.trip_duration_hours == -0.25 for r in rows)
    trimmed = durations.trim_duration_distance(dvd)
    assert trimmed.count() == 6
    grid = {(r.hour_cell, r.mile_cell): r.trip_count for r in durations.duration_distance_grid(trimmed).collect()}
    assert grid == {(-1, 2): 1, (1, 0): 2, (2, 0): 2, (4, 1): 1}
    corr = durations.duration_distance_corr(dvd).first()
    assert corr.trip_count == 8 and math.isclose(corr.correlation, 0.217499, abs_tol=1e-6)
    assert math.isclose(durations.duration_distance_corr(trimmed).first().correlation, -0.397360, abs_tol=1e-6)

    secs = durations.trip_durations(trips).filter(
        F.col("pickup_ts") == F.lit("2023-03-12 01:50:00").cast("timestamp_ntz")).first()
    assert secs.duration_seconds == 4800


def test_passenger_shares(session, fixture_dir):
    feeds, _ = _inputs(session, fixture_dir)
    shares = fares.passenger_share(cleaning.clean_trips(feeds))
    yellow = {r.passenger_count: (r.trip_count, round(r.percent_pass_count, 6))
              for r in shares.filter("service = 'yellow'").collect()}
    assert yellow == {1: (9, 64.285714), 2: (2, 14.285714), 0: (1, 7.142857), 3: (1, 7.142857),
                      None: (1, 7.142857)}
    green = {r.passenger_count: r.percent_pass_count for r in shares.filter("service = 'green'").collect()}
    assert green == {1: 50.0, 2: 25.0, None: 25.0}
    summary = {r.service: (round(r.percent_solo, 6), round(r.percent_blank, 6))
               for r in fares.passenger_share_summary(shares).collect()}
    assert summary == {"yellow": (64.285714, 7.142857), "green": (50.0, 25.0)}


def test_empty_input_keeps_schema(session, fixture_dir):
    feeds, zone_lookup = _inputs(session, fixture_dir)
    empty = {svc: df.limit(0) for svc, df in feeds.items()}
    trips = cleaning.clean_trips(empty)
    for df in (trips, zones.enrich_zones(trips, zone_lookup), fares.fare_per_mile(trips),
               series.daily_volume_anomalies(trips), pairs.zone_pair_counts(trips),
               fares.passenger_share(trips)):
        assert df.count() == 0
    corr = durations.duration_distance_corr(durations.duration_vs_distance(trips)).first()
    assert corr.trip_count == 0 and corr.correlation is None
    assert series.daily_volume_anomalies(trips, fill_missing_days=True).filter("anomaly").count() == 0


def test_csv_ids_with_decimal_point(spark, tmp_path):
    from cabmeter.plans import zones as zone_plans

    folder = str(tmp_path)
    write_fixture(folder)
    # Made-up feed whose ids were exported with a decimal point.
    with open(f"{folder}/yellow_trips.csv", "w", encoding="utf-8") as fh:
        fh.write("tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
                 "PULocationID,DOLocationID,fare_amount\n"
                 "2023-01-01 00:00:00,2023-01-01 00:10:00,1.0,1.0,4.0,2.5,10.0\n")
    feeds, zone_lookup = _inputs(spark, folder)
    row = zone_plans.enrich_zones(cleaning.clean_trips({"yellow": feeds["yellow"]}), zone_lookup).first()
    assert row.pickup_location_id == 4 and row.pickup_borough == "Manhattan"
    assert row.dropoff_location_id is None and row.dropoff_borough is None


def test_mixed_headers_raise(spark, tmp_path):
    from cabmeter.sources.feeds import csv_scan

    folder = tmp_path / "feed"
    folder.mkdir()
    # Made-up files of one feed with their columns in different orders.
    (folder / "a.csv").write_text("PULocationID,fare_amount\n1,2.0\n", encoding="utf-8")
    (folder / "b.csv").write_text("fare_amount,PULocationID\n3.0,4\n", encoding="utf-8")
    with pytest.raises(Exception):
        csv_scan(spark, str(folder), {"PULocationID": "bigint", "fare_amount": "double"}).collect()


def test_cleaned_trips_survive_a_csv_round_trip(spark, fixture_dir, tmp_path):
    from cabmeter.schema import TRIP_SCHEMA
    from cabmeter.sources.report_files import csv_sink, read_csv_result

    feeds, _ = _inputs(spark, fixture_dir)
    trips = cleaning.clean_trips(feeds)
    csv_sink(trips, str(tmp_path / "trips"))
    back = read_csv_result(spark, str(tmp_path / "trips"), TRIP_SCHEMA)
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0
