"""Every analysis with a DuckDB statement of its result matches it on the shared tables."""

import os

import pytest

from cabmeter import jobs
from cabmeter.plans import approx, charges, cleaning, durations, fares, fleet, live, loads, models, pairs, quality, release, series, zones
from cabmeter.streaming import live as live_streams
from cabmeter.streaming import trips as streams
from tests.frames import assert_same_rows, duck_rows, spark_rows

CASES = {
    "clean_trips": cleaning.CLEAN_TRIPS_SQL,
    "normalize_trips": cleaning.NORMALIZE_TRIPS_SQL,
    "rejected_trips": cleaning.REJECTED_TRIPS_SQL,
    "reject_reason_counts": cleaning.REJECT_REASON_COUNTS_SQL,
    "duplicate_trip_summary": cleaning.DUPLICATE_TRIP_SUMMARY_SQL,
    "vendor_reject_rates": quality.VENDOR_REJECT_RATES_SQL,
    "refund_trips_by_month": quality.REFUND_TRIPS_BY_MONTH_SQL,
    "enrich_zones": zones.ENRICH_ZONES_SQL,
    "pickup_borough_counts": zones.PICKUP_BOROUGH_COUNTS_SQL,
    "dropoff_borough_counts": zones.DROPOFF_BOROUGH_COUNTS_SQL,
    "top_pickup_boroughs": zones.TOP_PICKUP_BOROUGHS_SQL,
    "top_dropoff_boroughs": zones.TOP_DROPOFF_BOROUGHS_SQL,
    "top_service_boroughs": zones.TOP_SERVICE_BOROUGHS_SQL,
    "monthly_borough_counts": zones.MONTHLY_BOROUGH_COUNTS_SQL,
    "peak_month_per_borough": zones.PEAK_MONTH_PER_BOROUGH_SQL,
    "borough_flow_matrix": zones.BOROUGH_FLOW_MATRIX_SQL,
    "airport_trips": zones.AIRPORT_TRIPS_SQL,
    "top_zones_per_borough": zones.TOP_ZONES_PER_BOROUGH_SQL,
    "passenger_mix_by_borough": zones.PASSENGER_MIX_BY_BOROUGH_SQL,
    "fare_per_mile_by_borough": zones.FARE_PER_MILE_BY_BOROUGH_SQL,
    "median_fare_by_borough": zones.MEDIAN_FARE_BY_BOROUGH_SQL,
    "zone_activity": zones.ZONE_ACTIVITY_SQL,
    "unmatched_location_ids": zones.UNMATCHED_LOCATION_IDS_SQL,
    "daily_trip_counts": series.DAILY_TRIP_COUNTS_SQL,
    "short_expensive_trips": series.SHORT_EXPENSIVE_TRIPS_SQL,
    "daily_volume_anomalies": series.DAILY_VOLUME_ANOMALIES_SQL,
    "daily_volume_anomalies_filled": series.DAILY_VOLUME_ANOMALIES_FILLED_SQL,
    "rolling_7day_trips": series.ROLLING_7DAY_TRIPS_SQL,
    "monthly_service_counts": series.MONTHLY_SERVICE_COUNTS_SQL,
    "peak_month": series.PEAK_MONTH_SQL,
    "out_of_period_trips": series.OUT_OF_PERIOD_TRIPS_SQL,
    "hourly_pickup_profile": series.HOURLY_PICKUP_PROFILE_SQL,
    "daily_fare_totals": series.DAILY_FARE_TOTALS_SQL,
    "zone_daily_anomalies": series.ZONE_DAILY_ANOMALIES_SQL,
    "fare_per_mile": fares.FARE_PER_MILE_SQL,
    "fare_per_mile_outliers": fares.FARE_PER_MILE_OUTLIERS_SQL,
    "fare_per_mile_ranked": fares.FARE_PER_MILE_RANKED_SQL,
    "monthly_fare_per_mile": fares.MONTHLY_FARE_PER_MILE_SQL,
    "passenger_share": fares.PASSENGER_SHARE_SQL,
    "passenger_share_summary": fares.PASSENGER_SHARE_SUMMARY_SQL,
    "blank_passenger_trips": fares.BLANK_PASSENGER_TRIPS_SQL,
    "fare_distance_summary": fares.FARE_DISTANCE_SUMMARY_SQL,
    "trip_durations": durations.TRIP_DURATIONS_SQL,
    "duration_vs_distance": durations.DURATION_VS_DISTANCE_SQL,
    "trim_duration_distance": durations.TRIM_DURATION_DISTANCE_SQL,
    "duration_distance_grid": durations.DURATION_DISTANCE_GRID_SQL,
    "duration_distance_corr": durations.DURATION_DISTANCE_CORR_SQL,
    "trimmed_duration_distance_corr": durations.TRIMMED_DURATION_DISTANCE_CORR_SQL,
    "implausible_durations": durations.IMPLAUSIBLE_DURATIONS_SQL,
    "distance_histogram": durations.DISTANCE_HISTOGRAM_SQL,
    "duration_histogram": durations.DURATION_HISTOGRAM_SQL,
    "average_speed_by_hour": durations.AVERAGE_SPEED_BY_HOUR_SQL,
    "speed_outliers": durations.SPEED_OUTLIERS_SQL,
    "feed_drift_by_month": quality.FEED_DRIFT_BY_MONTH_SQL,
    "public_trip_release": release.PUBLIC_TRIP_RELEASE_SQL,
    "trip_charge_audit": charges.TRIP_CHARGE_AUDIT_SQL,
    "trip_totals_all_levels": zones.TRIP_TOTALS_ALL_LEVELS_SQL,
    "peak_trips_under_way": fleet.PEAK_TRIPS_UNDER_WAY_SQL,
    "cabs_needed_by_zone": fleet.CABS_NEEDED_BY_ZONE_SQL,
    "shareable_trips": fleet.SHAREABLE_TRIPS_SQL,
    "live_pickup_demand": live.LIVE_PICKUP_DEMAND_SQL,
    "zone_pair_counts": pairs.ZONE_PAIR_COUNTS_SQL,
    "top_zone_pairs": pairs.TOP_ZONE_PAIRS_SQL,
    "approx_distinct_zone_pairs_by_day": approx.APPROX_DISTINCT_ZONE_PAIRS_BY_DAY_SQL,
    "approx_heavy_zone_pairs": approx.APPROX_HEAVY_ZONE_PAIRS_SQL,
    "duration_distance_fit": models.DURATION_DISTANCE_FIT_SQL,
    "fare_regression": models.FARE_REGRESSION_SQL,
    "monthly_trip_load": loads.MONTHLY_TRIP_LOAD_SQL,
    "stream_silent_zones": live_streams.STREAM_SILENT_ZONES_SQL,
    "stream_pickup_bursts": live_streams.STREAM_PICKUP_BURSTS_SQL,
    "stream_clean_trips": streams.STREAM_CLEAN_TRIPS_SQL,
    "stream_enrich_zones": streams.STREAM_ENRICH_ZONES_SQL,
    "stream_daily_counts": streams.STREAM_DAILY_COUNTS_SQL,
    "stream_borough_counts": streams.STREAM_BOROUGH_COUNTS_SQL,
    "stream_sliding_pickup_counts": streams.STREAM_SLIDING_PICKUP_COUNTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = duck_rows(data_dir, CASES[name])
    assert_same_rows(got, want)
