"""Jobs over feeds from which no trip, or none of one service, survives cleaning."""

import pytest
from pyspark.sql import functions as F

from cabmeter import jobs
from cabmeter.plans import cleaning


@pytest.fixture(scope="module")
def without_trips(spark, data_root, tmp_path_factory):
    """Raw tables whose yellow rows lack a dropoff and which have no green rows at all."""
    folder, source = str(tmp_path_factory.mktemp("feeds")), f"{data_root}/sf0.001"
    yellow = spark.read.parquet(f"{source}/yellow_trips.parquet").withColumn("tpep_dropoff_datetime", F.lit(None).cast("string"))
    yellow.write.parquet(f"{folder}/yellow_trips.parquet")
    spark.read.parquet(f"{source}/green_trips.parquet").limit(0).write.parquet(f"{folder}/green_trips.parquet")
    spark.read.parquet(f"{source}/trip_zones.parquet").write.parquet(f"{folder}/trip_zones.parquet")
    return folder


@pytest.mark.parametrize("name", ["stream_clean_trips", "zone_demand_clusters", "trip_duration_model", "monthly_trip_load",
                                  "peak_trips_under_way", "shareable_trips", "trip_totals_all_levels"])
def test_no_rows_but_columns(spark, data_root, without_trips, name):
    got = getattr(jobs, name)(spark, without_trips)
    assert got.count() == 0 and got.columns


def test_every_service_has_its_calendar(spark, without_trips):
    rows = jobs.rolling_7day_trips(spark, without_trips).groupBy("service").agg(F.count("*"), F.sum("trip_count")).collect()
    assert sorted(map(tuple, rows)) == [("green", 365, 0), ("yellow", 365, 0)]


def test_rejected_rows_are_written_beside_cleaned_trips(spark, data_root, without_trips, scratch):
    feeds = jobs.feeds(spark, f"{data_root}/sf0.001")
    clean, rejected = cleaning.write_assessed_trips(feeds, f"{scratch}/assessed")
    for written, wanted in ((clean, cleaning.clean_trips(feeds)), (rejected, cleaning.rejected_trips(feeds))):
        assert written.columns == wanted.columns
        assert written.exceptAll(wanted).count() == wanted.exceptAll(written).count() == 0
    assert jobs.rejected_trips(spark, without_trips, f"{scratch}/none").where("reason != 'dropoff_time'").count() > 0
