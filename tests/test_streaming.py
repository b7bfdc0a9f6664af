"""Streams over raw files arriving in several batches and restarts, against batch answers."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cabmeter import jobs
from cabmeter.plans import cleaning, series, zones
from cabmeter.schema import ENRICHED_COLUMNS, TRIP_COLUMNS
from cabmeter.streaming import trips as streams


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def feed_parts(spark, data_root, tmp_path_factory):
    """The sf0.001 feeds split into four files each, staged to arrive in two waves."""
    data_dir = f"{data_root}/sf0.001"
    split = str(tmp_path_factory.mktemp("split"))
    for svc in ("yellow", "green"):
        raw = spark.read.parquet(f"{data_dir}/{svc}_trips.parquet")
        raw.repartition(4).write.parquet(f"{split}/{svc}")
        for i, f in enumerate(sorted(p for p in os.listdir(f"{split}/{svc}") if p.startswith("part-"))):
            shutil.copy(f"{split}/{svc}/{f}", f"{split}/{svc}_trips_{i}.parquet")
    return data_dir, split


def _arrive(split, folder, parts):
    for svc in ("yellow", "green"):
        for i in parts:
            src = f"{split}/{svc}_trips_{i}.parquet"
            if os.path.exists(src):
                shutil.copy(src, f"{folder}/{svc}_trips_{i}.parquet")


def test_clean_stream_survives_restarts_and_failures(spark, feed_parts, tmp_path):
    data_dir, split = feed_parts
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    feeds = streams.feed_folders(inbox)
    _arrive(split, inbox, [0, 1])
    streams.stream_clean_trips(spark, feeds, f"{out}/clean", f"{out}/quarantine", ckpt, files_per_batch=1)

    # A made-up failure after the batch's writes but before its commit: the batch is
    # replayed on restart and must not duplicate rows.
    _arrive(split, inbox, [2])
    calls = []

    def fail_once(batch_id):
        calls.append(batch_id)
        if len(calls) == 1:
            raise RuntimeError("made-up failure after writing")

    with pytest.raises(Exception):
        streams.stream_clean_trips(spark, feeds, f"{out}/clean", f"{out}/quarantine", ckpt,
                                   files_per_batch=1, on_batch=fail_once)
    _arrive(split, inbox, [3])
    streams.stream_clean_trips(spark, feeds, f"{out}/clean", f"{out}/quarantine", ckpt, files_per_batch=1)

    got = streams.read_batch_table(spark, f"{out}/clean", TRIP_COLUMNS)
    assert _same(got, jobs.clean_trips(spark, data_dir))
    rejected = streams.read_batch_table(spark, f"{out}/quarantine",
                                        ["service", "pickup_text", "dropoff_text", "trip_distance",
                                         "fare_amount", "reason"])
    assert _same(rejected, jobs.rejected_trips(spark, data_dir))
    assert spark.read.parquet(f"{out}/clean").select("batch_id").distinct().count() > 2


def test_running_counts_and_windows(spark, feed_parts, tmp_path):
    data_dir, split = feed_parts
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    feeds = streams.feed_folders(inbox)
    zone_lookup = jobs.zone_table(spark, data_dir)
    outs = {k: (str(tmp_path / k), str(tmp_path / f"{k}-ckpt")) for k in ("daily", "boroughs", "sliding", "enrich")}
    for wave in ([0, 1], [2, 3]):
        _arrive(split, inbox, wave)
        streams.stream_daily_counts(spark, feeds, *outs["daily"], files_per_batch=1)
        streams.stream_borough_counts(spark, feeds, zone_lookup, *outs["boroughs"], files_per_batch=1)
        streams.stream_sliding_pickup_counts(spark, feeds, *outs["sliding"], files_per_batch=2)
        streams.stream_enrich_zones(spark, feeds, zone_lookup, *outs["enrich"], files_per_batch=1)
    trips = jobs.clean_trips(spark, data_dir)
    assert _same(spark.read.parquet(outs["daily"][0]), series.daily_trip_counts(trips))
    enriched = zones.enrich_zones(trips, zone_lookup)
    assert _same(spark.read.parquet(outs["boroughs"][0]), zones.borough_counts(enriched, "pickup"))
    assert _same(spark.read.parquet(outs["enrich"][0]).select(*ENRICHED_COLUMNS), enriched)
    sliding = spark.read.parquet(outs["sliding"][0])
    assert _same(sliding, streams.sliding_window_counts(trips))
    per_trip = sliding.agg(F.sum("trip_count")).first()[0]
    assert per_trip == 4 * trips.count()


def test_hourly_zone_counts_close_hours(spark, feed_parts, tmp_path):
    data_dir, split = feed_parts
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    _arrive(split, inbox, [0, 1, 2, 3])
    out, ckpt = str(tmp_path / "hourly"), str(tmp_path / "hourly-ckpt")
    streams.stream_hourly_zone_counts(spark, streams.feed_folders(inbox), out, ckpt, files_per_batch=1)
    got = spark.read.parquet(out)
    exact = (jobs.clean_trips(spark, data_dir).groupBy("service", "pickup_location_id",
                           F.date_trunc("hour", "pickup_ts").alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("exact")))
    joined = got.join(exact, ["service", "pickup_location_id", "hour_start"], "left")
    # Every closed hour is counted at most once and never above the exact count.
    assert joined.filter(F.col("exact").isNull() | (F.col("trip_count") > F.col("exact"))).count() == 0
    assert got.groupBy("service", "pickup_location_id", "hour_start").count().filter("count > 1").count() == 0
    assert (got.select((F.col("hour_end") - F.col("hour_start")).cast("long").alias("s"))
            .distinct().collect()[0].s) == 3600


def test_volume_alerts_on_made_up_days(spark):
    import datetime as dt
    # Made-up daily counts: a steady week, then a day that overshoots while streaming.
    days = [(dt.date(2023, 6, d), 10) for d in range(1, 8)]
    batch0 = spark.createDataFrame([("yellow", d, n) for d, n in days], "service string, pickup_date date, trip_count long")
    state, alerts = streams.volume_alerts_for_batch(None, batch0, 0)
    assert alerts.count() == 0
    batch1 = spark.createDataFrame([("yellow", dt.date(2023, 6, 8), 19)], "service string, pickup_date date, trip_count long")
    state1, alerts1 = streams.volume_alerts_for_batch(state, batch1, 1)
    rows = alerts1.collect()
    assert [(r.pickup_date, r.alert) for r in rows] == [(dt.date(2023, 6, 8), "above")]
    batch2 = spark.createDataFrame([("yellow", dt.date(2023, 6, 8), 5), ("yellow", dt.date(2023, 6, 9), 1)],
                                   "service string, pickup_date date, trip_count long")
    state2, alerts2 = streams.volume_alerts_for_batch(state1, batch2, 2)
    assert [(r.pickup_date, r.alert) for r in alerts2.collect()] == []
    batch3 = spark.createDataFrame([("yellow", dt.date(2023, 6, 10), 3)], "service string, pickup_date date, trip_count long")
    _, alerts3 = streams.volume_alerts_for_batch(state2, batch3, 3)
    assert [(r.pickup_date, r.alert) for r in alerts3.collect()] == [(dt.date(2023, 6, 9), "below")]
    assert {r.pickup_date: r.running_trips for r in state2.collect()}[dt.date(2023, 6, 8)] == 24


def test_clean_stream_matches_batch_cleaning_rules(spark, feed_parts, tmp_path):
    data_dir, split = feed_parts
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    _arrive(split, inbox, [0])
    batch = cleaning.clean_trips({svc: spark.read.parquet(f"{inbox}/{svc}_trips_0.parquet")
                                  for svc in ("yellow", "green")})
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    streams.stream_clean_trips(spark, streams.feed_folders(inbox), f"{out}/c", f"{out}/q", ckpt)
    assert _same(streams.read_batch_table(spark, f"{out}/c", TRIP_COLUMNS), batch)


def test_volume_alert_state_is_exact_across_restarts(spark, feed_parts, tmp_path):
    data_dir, split = feed_parts
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    feeds = streams.feed_folders(inbox)
    state, alerts, ckpt = str(tmp_path / "state"), str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    for wave in ([0, 1], [2], [3]):
        _arrive(split, inbox, wave)
        streams.stream_volume_alerts(spark, feeds, state, alerts, ckpt, files_per_batch=1)
    snapshots = spark.read.parquet(state)
    last = snapshots.agg(F.max("batch_id")).first()[0]
    final = snapshots.filter(F.col("batch_id") == last).select(
        "service", "pickup_date", F.col("running_trips").alias("trip_count"))
    assert _same(final, series.daily_trip_counts(jobs.clean_trips(spark, data_dir)))
    raised = spark.read.parquet(alerts)
    assert raised.groupBy("service", "pickup_date", "alert").count().filter("count > 1").count() == 0


def _raw_yellow_file(path, pickups):
    """A raw yellow feed file with made-up trips picked up at the given times."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    n = len(pickups)
    table = pa.table({
        "tpep_pickup_datetime": pickups,
        "tpep_dropoff_datetime": [p[:11] + "23:59:00" for p in pickups],
        "passenger_count": [1.0] * n,
        "trip_distance": [1.0] * n,
        "PULocationID": pa.array([7] * n, pa.int64()),
        "DOLocationID": pa.array([8] * n, pa.int64()),
        "fare_amount": [10.0] * n,
    })
    pq.write_table(table, path)


def test_hourly_counts_drop_rows_after_their_hour_closed(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    out, ckpt = str(tmp_path / "hourly"), str(tmp_path / "ckpt")
    feeds = {"yellow": streams.FeedStream(inbox, "yellow_trips*")}
    _raw_yellow_file(f"{inbox}/yellow_trips_0.parquet", ["2023-05-01 10:00:00", "2023-05-01 15:00:00"])
    streams.stream_hourly_zone_counts(spark, feeds, out, ckpt, lateness="2 hours")
    # 10:30 arrives after the watermark (15:00 - 2 h) closed hour 10; 18:00 closes hour 15.
    _raw_yellow_file(f"{inbox}/yellow_trips_1.parquet", ["2023-05-01 10:30:00", "2023-05-01 18:00:00"])
    streams.stream_hourly_zone_counts(spark, feeds, out, ckpt, lateness="2 hours")
    rows = {(r.hour_start.hour, r.trip_count) for r in spark.read.parquet(out).collect()}
    assert (10, 1) in rows and (15, 1) in rows
    assert all(hour != 18 for hour, _ in rows)


def test_feeds_as_folders_of_files(spark, data_root, scratch):
    """Streams over folders of several files, one file at a time, equal the batch answers."""
    for name in ("yellow_trips", "green_trips"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    feeds = streams.feed_folders(scratch)
    streams.stream_daily_counts(spark, feeds, f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1)
    want = jobs.daily_trip_counts(spark, f"{data_root}/sf0.001")
    got = spark.read.parquet(f"{scratch}/out")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_feed_with_stored_timestamps(spark, data_root, scratch):
    for svc, prefix in (("yellow", "tpep"), ("green", "lpep")):
        raw = spark.read.parquet(f"{data_root}/sf0.001/{svc}_trips.parquet")
        times = {c: F.col(c).try_cast("timestamp_ntz") for c in (f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime")}
        raw.withColumns(times).write.parquet(f"{scratch}/{svc}_trips.parquet")
    streams.stream_daily_counts(spark, streams.feed_folders(scratch), f"{scratch}/out", f"{scratch}/ckpt")
    want = jobs.daily_trip_counts(spark, scratch)
    assert spark.read.parquet(f"{scratch}/out").exceptAll(want).isEmpty() and want.count() > 0
