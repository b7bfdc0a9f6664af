"""The live feed in several parts, with restarts, failures and late messages, against the whole table."""

import pytest
from pyspark.sql import functions as F

from cabmeter import jobs
from cabmeter.streaming import live


@pytest.fixture(scope="module")
def parts(spark, data_root, tmp_path_factory):
    """The messages in order of receipt, in five parts with uneven bounds."""
    folder = str(tmp_path_factory.mktemp("live"))
    rows = spark.read.parquet(f"{data_root}/sf0.01/live_pickups.parquet")
    bounds = [None, *rows.approxQuantile("message_id", [0.1, 0.35, 0.6, 0.97], 0.001), None]
    times = [rows.where(F.col("message_id") >= b).agg(F.min("received_at")).first()[0] if b is not None else None for b in bounds]
    out = []
    for k, (low, high) in enumerate(zip(times, times[1:])):
        keep = (F.lit(True) if low is None else F.col("received_at") >= low) & (F.lit(True) if high is None else F.col("received_at") < high)
        rows.where(keep).coalesce(1).write.parquet(f"{folder}/{k}")
        out.append(f"{folder}/{k}")
    return out


def arrive(spark, part, inbox, number):
    spark.read.parquet(part).coalesce(1).write.parquet(f"{inbox}/live_pickups_{number}")


@pytest.mark.parametrize("name, tables", [("stream_silent_zones", ("state", "alerts")), ("stream_pickup_bursts", ("open", "bursts"))])
def test_parts_and_restarts_change_nothing(spark, data_root, parts, scratch, monkeypatch, name, tables):
    held, results = (f"{scratch}/{table}" for table in tables)
    seen = []
    for number, part in enumerate(parts):
        arrive(spark, part, f"{scratch}/in", number)
        run = lambda: getattr(live, name)(spark, live.message_stream(spark, f"{scratch}/in"), held, results, f"{scratch}/checkpoint")
        if number == 2:
            # A made-up failure once the results are written but before the batch is done.
            with monkeypatch.context() as patch:
                def fail(rows, table, batch, real=live.overwrite_batch):
                    if table == held:
                        raise RuntimeError("made-up failure")
                    real(rows, table, batch)
                patch.setattr(live, "overwrite_batch", fail)
                with pytest.raises(Exception):
                    run()
        run()
        seen.append(spark.read.schema(live.SILENCE_ALERTS if name == "stream_silent_zones" else live.BURSTS).parquet(results).count())
    got = (spark.read.schema(live.SILENCE_ALERTS).parquet(results).drop("batch_id") if name == "stream_silent_zones"
           else live.read_bursts(spark, held, results))
    want = getattr(jobs, name)(spark, f"{data_root}/sf0.01")
    assert want.count() > 0 and seen == sorted(seen)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_alert_comes_while_the_zone_is_still_silent(spark, scratch):
    # Made up for the test: zone 1 sends hourly for eight days and then stops, zone 2 goes on.
    hours = spark.range(24 * 12).select(F.expr("timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(0, int(id))").alias("received_at"), "id")
    rows = hours.select("received_at", F.lit(2).cast("long").alias("PULocationID")).union(
        hours.where("id <= 192").select("received_at", F.lit(1).cast("long"))).withColumn("pickup_datetime", F.lit(None).cast("string"))
    alerts = []
    for number, (low, high) in enumerate([("2024-01-01", "2024-01-09 02:00:01"), ("2024-01-09 02:00:01", "2024-01-09 05:00:00"), ("2024-01-09 05:00:00", "2024-02-01")]):
        rows.where((F.col("received_at") >= low) & (F.col("received_at") < high)).coalesce(1).write.parquet(f"{scratch}/in/live_pickups_{number}")
        live.stream_silent_zones(spark, live.message_stream(spark, f"{scratch}/in"), f"{scratch}/state", f"{scratch}/alerts", f"{scratch}/checkpoint")
        alerts.append([(r.pickup_location_id, str(r.silent_since), str(r.alert_at)) for r in spark.read.schema(live.SILENCE_ALERTS).parquet(f"{scratch}/alerts").collect()])
    assert alerts == [[], [(1, "2024-01-09 00:00:00", "2024-01-09 02:00:00")], [(1, "2024-01-09 00:00:00", "2024-01-09 02:00:00")]]
