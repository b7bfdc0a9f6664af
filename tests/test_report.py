"""The published report: sixteen single-file results, refusal to overwrite, resume,
typed read-back and monthly partition loads."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from cabmeter import jobs
from cabmeter.plans import loads, report
from cabmeter.sources import storage
from cabmeter.sources.feeds import TripSources
from cabmeter.sources.object_store import StoreConfig
from cabmeter.sources.report_files import csv_sink, read_csv_result


@pytest.fixture(scope="module")
def sources(data_root):
    return TripSources.in_folder(f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def published(spark, sources, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("report"))
    rows = report.full_trip_report(spark, sources, root, "02-01-2024_10-00-00").collect()
    return root, "02-01-2024_10-00-00", {r.result: r.row_count for r in rows}


def test_sixteen_single_files(published):
    root, stamp, counts = published
    assert sorted(counts) == sorted(report.RESULT_NAMES) and len(counts) == 16
    for name, n in counts.items():
        folder = os.path.join(root, stamp, name)
        parts = glob.glob(os.path.join(folder, "part-*.csv"))
        assert len(parts) == 1, name
        assert os.path.exists(os.path.join(folder, "_SUCCESS"))
        with open(parts[0], encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert len(lines) == n + 1


def test_counts_match_the_analyses(spark, sources, published):
    _, _, counts = published
    expected = report.expected_results(spark, sources)
    assert {k: f().count() for k, f in expected.items()} == counts


def test_read_back_equals(spark, sources, published):
    root, stamp, counts = published
    back = report.load_report(spark, f"{root}/{stamp}", report.expected_results(spark, sources)).collect()
    assert {r.result: r.row_count for r in back} == counts
    assert all(r.equal for r in back)


def test_times_and_order_in_files(published):
    root, stamp, _ = published
    part = glob.glob(os.path.join(root, stamp, "task5/yellow/part-*.csv"))[0]
    with open(part, encoding="utf-8") as fh:
        header, *rows = fh.read().splitlines()
    assert header == "pickup_date,trip_count,pickup_day,mean_trips,anom_upper,anom_lower,anomaly"
    dates = [r.split(",")[0] for r in rows]
    assert dates == sorted(dates)
    part = glob.glob(os.path.join(root, stamp, "task2/pu_yellow/part-*.csv"))[0]
    with open(part, encoding="utf-8") as fh:
        counts = [int(r.split(",")[2]) for r in fh.read().splitlines()[1:]]
    assert counts == sorted(counts, reverse=True)


def test_refuses_existing_run(spark, sources, published):
    root, stamp, _ = published
    with pytest.raises(FileExistsError):
        report.full_trip_report(spark, sources, root, stamp)


def test_resume_finishes_a_stopped_run(spark, sources, tmp_path):
    root, stamp = str(tmp_path), "03-01-2024_10-00-00"
    done = {r.result: r.row_count for r in report.full_trip_report(spark, sources, root, stamp).collect()}
    run = os.path.join(root, stamp)
    # Stop the run part way: one result half written, one never started.
    half = os.path.join(run, "task7/green")
    os.remove(os.path.join(half, "_SUCCESS"))
    part = glob.glob(os.path.join(half, "part-*"))[0]
    for crc in glob.glob(os.path.join(half, ".*.crc")):
        os.remove(crc)
    with open(part, "r+", encoding="utf-8") as fh:
        lines = fh.readlines()
        fh.seek(0)
        fh.writelines(lines[:2])
        fh.truncate()
    gone = os.path.join(run, "task3/yellow")
    for f in glob.glob(os.path.join(gone, "*")) + glob.glob(os.path.join(gone, ".*")):
        os.remove(f)
    os.rmdir(gone)
    resumed = {r.result: (r.row_count, r.written)
               for r in report.resume_trip_report(spark, sources, root, stamp).collect()}
    assert {k: v[0] for k, v in resumed.items()} == done
    assert {k for k, v in resumed.items() if v[1]} == {"task7/green", "task3/yellow"}
    again = report.resume_trip_report(spark, sources, root, stamp).collect()
    assert not any(r.written for r in again)
    assert all(r.equal for r in report.load_report(spark, run, report.expected_results(spark, sources)).collect())


def month_counts(spark, table):
    rows = loads.read_months(spark, table).groupBy("service", "pickup_month").count().collect()
    return {(r.service, r.pickup_month): r["count"] for r in rows}


def test_reload_without_rows_of_a_service_empties_its_month(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    feeds, zone_lookup = jobs.feeds(spark, data_dir), jobs.zone_table(spark, data_dir)
    table = str(tmp_path / "trips")
    loads.load_months(spark, feeds, zone_lookup, ["2023-03", "2023-04"], table)
    before = month_counts(spark, table)
    no_green = feeds | {"green": feeds["green"].filter("false")}
    again = loads.load_months(spark, no_green, zone_lookup, ["2023-03"], table).collect()
    assert [(r.service, r.pickup_month) for r in again] == [("yellow", "2023-03")]
    assert month_counts(spark, table) == {k: v for k, v in before.items() if k != ("green", "2023-03")}


def test_month_without_trips_in_a_new_table(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    loaded = loads.load_months(spark, jobs.feeds(spark, data_dir), jobs.zone_table(spark, data_dir), ["1999-01"], str(tmp_path / "t"))
    assert loaded.count() == 0


@pytest.mark.parametrize("text", [" outer ", "", 'a "quoted", text', "two\nlines", "back\\slash", None])
def test_text_survives_a_result_file(spark, tmp_path, text):
    df = spark.createDataFrame([(text, 1.5)], "borough string, value double")
    csv_sink(df, str(tmp_path / "r"))
    assert read_csv_result(spark, str(tmp_path / "r"), df.schema).collect() == df.collect()


def test_doubles_compare_within_relative_tolerance(spark):
    base = spark.createDataFrame([("a", 1.0)], "k string, v double")
    near, far = (spark.createDataFrame([("a", v)], "k string, v double") for v in (1.0 + 5e-10, 1.0 + 3e-9))
    assert report.same_rows(base, near) and not report.same_rows(base, far)


def test_monthly_loads_replace_months(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    feeds, zone_lookup = jobs.feeds(spark, data_dir), jobs.zone_table(spark, data_dir)
    table = str(tmp_path / "trips")
    first = loads.load_months(spark, feeds, zone_lookup, ["2023-03", "2023-01"], table)
    again = loads.load_months(spark, feeds, zone_lookup, ["2023-01", "2023-01"], table)
    want = (jobs.enrich_zones(spark, data_dir)
            .filter(F.date_format("pickup_ts", "yyyy-MM").isin("2023-01", "2023-03"))
            .groupBy("service", F.date_format("pickup_ts", "yyyy-MM").alias("pickup_month")).count())
    want = {(r.service, r.pickup_month): r["count"] for r in want.collect()}
    assert {(r.service, r.pickup_month): r.trip_count for r in first.collect()} == want
    assert {(r.service, r.pickup_month): r.trip_count for r in again.collect()} == {
        k: v for k, v in want.items() if k[1] == "2023-01"}
    assert month_counts(spark, table) == want
    assert loads.read_months(spark, table).drop("pickup_month").exceptAll(jobs.enrich_zones(spark, data_dir)).count() == 0
    assert loads.read_months(spark, table, ["2023-03", "1999-01"]).count() == sum(n for (_, month), n in want.items() if month == "2023-03")


def test_stopped_loads_leave_the_table_whole(spark, data_root, tmp_path, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    feeds, zone_lookup = jobs.feeds(spark, data_dir), jobs.zone_table(spark, data_dir)
    table = str(tmp_path / "trips")
    loads.load_months(spark, feeds, zone_lookup, ["2023-02", "2023-03", "2023-04"], table)
    before = month_counts(spark, table)
    fewer = {"yellow": feeds["yellow"].filter("PULocationID = 142")}

    def fail(*args):
        raise RuntimeError("made-up failure")

    # A row that cannot be computed stops the write; then the load stops after its files, and before its version is in place.
    broken = {"yellow": feeds["yellow"].withColumn("trip_distance", F.raise_error(F.lit("made-up failure")))}
    with pytest.raises(Exception):
        loads.load_months(spark, broken, zone_lookup, ["2023-02"], table)
    assert month_counts(spark, table) == before
    for place, name in ((loads, "publish_text"), (storage, "_fs_and_path")):
        with monkeypatch.context() as patch:
            patch.setattr(place, name, fail if place is loads else lambda spark, path, real=storage._fs_and_path: fail() if path.endswith("_versions/00000002") else real(spark, path))
            with pytest.raises(RuntimeError):
                loads.load_months(spark, fewer, zone_lookup, ["2023-02", "2023-03"], table)
        assert month_counts(spark, table) == before
    loads.load_months(spark, fewer, zone_lookup, ["2023-02"], table)
    after = month_counts(spark, table)
    assert ("green", "2023-02") not in after and {k: v for k, v in after.items() if k[1] != "2023-02"} == {k: v for k, v in before.items() if k[1] != "2023-02"}


def test_only_one_of_two_loads_publishes_a_version(spark, scratch):
    storage.publish_text(spark, f"{scratch}/v/1", "a")
    with pytest.raises(FileExistsError):
        storage.publish_text(spark, f"{scratch}/v/1", "b")
    assert storage.read_text(spark, f"{scratch}/v/1") == "a"


def test_row_level_results_in_parts(spark, sources, tmp_path):
    root = str(tmp_path)
    rows = report.full_trip_report(spark, sources.__class__(
        sources.yellow, sources.green, sources.zones), root, "parts", single_file_rows=False).collect()
    counts = {r.result: r.row_count for r in rows}
    back = report.load_report(spark, f"{root}/parts", report.expected_results(spark, sources)).collect()
    assert all(r.equal for r in back)
    assert {r.result: r.row_count for r in back} == counts


def test_report_through_uris(spark, data_root, sources):
    rows = {r.result: r.row_count for r in jobs.read_trips_from_store(spark, f"{data_root}/sf0.001").collect()}
    expected = report.expected_results(spark, sources)
    assert rows == {k: f().count() for k, f in expected.items()}


def test_report_from_one_store_into_another(spark, data_root, scratch):
    # Two mounts over local folders stand in for two stores.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.feeds.link./trips", f"file://{data_root}/sf0.001")
    conf.set("fs.viewfs.mounttable.results.link./reports", f"file://{scratch}")
    stores = [StoreConfig("https://feeds.example.com", bucket="feeds"), StoreConfig("https://results.example.com", bucket="results")]
    rows = jobs.read_trips_from_store(spark, "viewfs://feeds/trips", "viewfs://results/reports", stores).collect()
    assert len(rows) == 16 and all(conf.get(f"fs.s3a.bucket.{s.bucket}.endpoint") == s.endpoint for s in stores)
    (run,) = os.listdir(scratch)
    profile = spark.read.option("header", True).csv(f"{scratch}/{run}/dataset_profile")
    assert {r.service: int(r.trip_count) for r in profile.collect()} == {
        r.service: r.trip_count for r in jobs.dataset_profile(spark, f"{data_root}/sf0.001").collect()}


def test_command_line_report(spark, data_root, tmp_path, capsys):
    from cabmeter.__main__ import main

    folder = f"{data_root}/sf0.001"
    code = main(["report", "--yellow", f"{folder}/yellow_trips.parquet", "--green",
                 f"{folder}/green_trips.parquet", "--zones", f"{folder}/trip_zones.parquet",
                 "--output", str(tmp_path), "--run-stamp", "cli"])
    assert code == 0
    lines = [ln for ln in capsys.readouterr().out.splitlines() if ln.startswith("task")]
    assert len(lines) == 16
    assert os.path.exists(os.path.join(str(tmp_path), "cli", "task10", "join", "_SUCCESS"))
