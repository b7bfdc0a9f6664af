"""Physical plan shape: no Python in the hot path, broadcast lookups, pushed scans."""

import contextlib
import io

import pytest

from cabmeter import jobs


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def _explain(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


NATIVE = ["clean_trips", "enrich_zones", "pickup_borough_counts", "top_pickup_boroughs",
          "daily_volume_anomalies", "fare_per_mile", "passenger_share", "duration_vs_distance",
          "top_service_boroughs", "peak_month", "zone_pair_counts", "median_fare_by_borough",
          "approx_fare_per_mile_quantiles", "rolling_7day_trips"]


@pytest.mark.parametrize("name", NATIVE)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _explain(getattr(jobs, name)(spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_zone_lookup_is_broadcast(spark, data_dir):
    plan = _explain(jobs.enrich_zones(spark, data_dir))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_period_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = _explain(jobs.fare_per_mile(spark, data_dir))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-03-01)" in pushed
    assert "LessThanOrEqual(tpep_pickup_datetime,2023-03-31~)" in pushed
    assert "GreaterThanOrEqual(trip_distance,0.0)" in pushed
    assert "ReadSchema: struct<tpep_pickup_datetime:string,tpep_dropoff_datetime:string,trip_distance:double,fare_amount:double>" in plan


def test_counts_aggregate_partially_before_shuffle(spark, data_dir):
    plan = _explain(jobs.pickup_borough_counts(spark, data_dir))
    assert "partial_count" in plan


def test_full_scans_prune_columns(spark, data_dir):
    plan = _explain(jobs.passenger_share(spark, data_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("VendorID" not in line and "tip_amount" not in line for line in schemas)


def test_raw_rows_are_dealt_out_before_they_are_compared(spark, data_dir):
    tree = _explain(jobs.duplicate_trip_summary(spark, data_dir)).split("(1) ")[0]
    nodes = [line.strip(" :+-").split(" (")[0].strip() for line in tree.splitlines()]
    above_scans = [next(n for n in reversed(nodes[:i]) if n not in ("Project", "Filter", "ColumnarToRow"))
                   for i, node in enumerate(nodes) if node.startswith("Scan")]
    assert above_scans == ["Exchange", "Exchange"]
