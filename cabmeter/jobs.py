"""One job per analysis: read the feeds in ``data_dir``, run the analysis, return its DataFrame.

``data_dir`` is a folder holding ``yellow_trips``, ``green_trips`` and ``trip_zones``
(Parquet by default). Each job reads only the feeds and columns it needs, and jobs
limited to a period pass that period down to the scan as a prefilter on the raw
pickup text, so Parquet row groups outside it are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.plans import (
    approx,
    charges,
    cleaning,
    durations,
    fares,
    fleet,
    graph,
    live,
    loads,
    models,
    pairs,
    quality,
    release,
    report,
    series,
    shifts,
    summaries,
    zones,
)
from cabmeter.schema import ENRICHED_COLUMNS, SERVICES, TRIP_COLUMNS
from cabmeter.streaming import live as live_streams
from cabmeter.streaming import trips as streams
from cabmeter.sources.feeds import TripSources, read_feed, read_raw_table, read_zones
from cabmeter.sources.object_store import StoreConfig, apply_to_session
from cabmeter.sources.storage import work_folder

YEAR = 2023
YEAR_WINDOW = (f"{YEAR}-01-01", f"{YEAR}-12-31")


def feeds(spark: SparkSession, data_dir: str, services=SERVICES) -> dict[str, DataFrame]:
    sources = TripSources.in_folder(data_dir)
    return {svc: read_feed(spark, sources, svc) for svc in services}


def raw_tables(spark: SparkSession, data_dir: str, services=SERVICES) -> dict[str, DataFrame]:
    sources = TripSources.in_folder(data_dir)
    return {svc: read_raw_table(spark, sources.feed(svc), sources.fmt) for svc in services}


def trips(spark: SparkSession, data_dir: str, services=SERVICES,
          pickup_window: tuple[str, str] | None = None) -> DataFrame:
    return cleaning.clean_trips(feeds(spark, data_dir, services), pickup_window)


def zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, TripSources.in_folder(data_dir))


def enriched(spark: SparkSession, data_dir: str, services=SERVICES,
             pickup_window: tuple[str, str] | None = None) -> DataFrame:
    return zones.enrich_zones(trips(spark, data_dir, services, pickup_window),
                              zone_table(spark, data_dir))


# Cleaning and profiling

def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips(spark, data_dir)


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_trips(feeds(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The rejected rows, which are written beside the cleaned trips into ``folder``, by default a
    fresh one under the session's checkpoint directory."""
    return cleaning.write_assessed_trips(feeds(spark, data_dir), folder or work_folder(spark, "assessed-trips"))[1]


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reject_reason_counts(feeds(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dataset_profile(raw_tables(spark, data_dir))


def duplicate_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_trip_summary(raw_tables(spark, data_dir))


def vendor_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.vendor_reject_rates(raw_tables(spark, data_dir))


def refund_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.refund_trips_by_month(raw_tables(spark, data_dir))


def trip_charge_audit(spark: SparkSession, data_dir: str, follow_up: str | None = None) -> DataFrame:
    """Charges against their items; the mismatched rows go to ``follow_up``, by default a fresh
    folder under the session's checkpoint directory."""
    return charges.trip_charge_audit(raw_tables(spark, data_dir), follow_up or work_folder(spark, "charge-mismatches"))


def feed_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_drift_by_month(raw_tables(spark, data_dir), YEAR)


# Zones and boroughs

def enrich_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(spark, data_dir)


def pickup_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.borough_counts(enriched(spark, data_dir), "pickup").orderBy(
        F.desc("trip_count"), "service", F.asc_nulls_last("pickup_borough"))


def dropoff_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.borough_counts(enriched(spark, data_dir), "dropoff").orderBy(
        F.desc("trip_count"), "service", F.asc_nulls_last("dropoff_borough"))


def top_pickup_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.top_boroughs(pickup_borough_counts(spark, data_dir), "pickup", 5)


def top_dropoff_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.top_boroughs(dropoff_borough_counts(spark, data_dir), "dropoff", 5)


def top_service_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.top_service_boroughs(pickup_borough_counts(spark, data_dir), 10)


def monthly_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.monthly_borough_counts(enriched(spark, data_dir))


def peak_month_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.peak_month_per_borough(enriched(spark, data_dir, pickup_window=YEAR_WINDOW), YEAR)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.borough_flow_matrix(enriched(spark, data_dir))


def airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.airport_trips(enriched(spark, data_dir, pickup_window=YEAR_WINDOW), YEAR)


def top_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.top_zones_per_borough(enriched(spark, data_dir), 3)


def passenger_mix_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.passenger_mix_by_borough(enriched(spark, data_dir))


def fare_per_mile_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.fare_per_mile_by_borough(enriched(spark, data_dir, pickup_window=YEAR_WINDOW), YEAR)


def median_fare_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.median_fare_by_borough(enriched(spark, data_dir, pickup_window=YEAR_WINDOW), YEAR)


def trip_totals_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.trip_totals_all_levels(enriched(spark, data_dir, pickup_window=YEAR_WINDOW), YEAR)


def zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_activity(trips(spark, data_dir), zone_table(spark, data_dir))


def unmatched_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.unmatched_location_ids(trips(spark, data_dir), zone_table(spark, data_dir))


# Calendar series

def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_trip_counts(trips(spark, data_dir))


def short_expensive_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    window = ("2023-01-01", "2023-01-07")
    return series.short_expensive_trips(trips(spark, data_dir, ["yellow"], window), *window)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    window = ("2023-06-01", "2023-06-30")
    return series.daily_volume_anomalies(trips(spark, data_dir, ["yellow"], window), *window)


def daily_volume_anomalies_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    window = ("2023-06-01", "2023-06-30")
    return series.daily_volume_anomalies(trips(spark, data_dir, ["yellow"], window), *window,
                                           fill_missing_days=True)


def rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_7day_trips(trips(spark, data_dir, pickup_window=YEAR_WINDOW), YEAR)


def monthly_service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.monthly_service_counts(trips(spark, data_dir))


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.peak_month(trips(spark, data_dir))


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.out_of_period_trips(trips(spark, data_dir), YEAR)


def hourly_pickup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hourly_pickup_profile(trips(spark, data_dir, pickup_window=YEAR_WINDOW), YEAR)


def daily_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_fare_totals(trips(spark, data_dir, pickup_window=YEAR_WINDOW), YEAR)


def zone_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    window = ("2023-06-01", "2023-06-30")
    return series.zone_daily_anomalies(trips(spark, data_dir, pickup_window=window), *window)


# Fares and passengers

def fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    window = ("2023-03-01", "2023-03-31")
    return fares.fare_per_mile(trips(spark, data_dir, ["yellow"], window), *window)


def fare_per_mile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.fare_per_mile_outliers(fare_per_mile(spark, data_dir))


def fare_per_mile_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.fare_per_mile_sample(fare_per_mile(spark, data_dir))


def fare_per_mile_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.fare_per_mile_ranked(fare_per_mile(spark, data_dir))


def monthly_fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.monthly_fare_per_mile(trips(spark, data_dir))


def passenger_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.passenger_share(trips(spark, data_dir)).orderBy(
        F.desc("trip_count"), "service", F.asc_nulls_last("passenger_count"))


def passenger_share_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.passenger_share_summary(passenger_share(spark, data_dir))


def blank_passenger_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.blank_passenger_trips(trips(spark, data_dir))


def fare_distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.fare_distance_summary(trips(spark, data_dir))


# Durations and speeds

def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.trip_durations(trips(spark, data_dir))


def duration_vs_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    window = ("2023-01-01", "2023-01-31")
    return durations.duration_vs_distance(trips(spark, data_dir, ["yellow"], window), *window)


def trim_duration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.trim_duration_distance(duration_vs_distance(spark, data_dir))


def duration_distance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.duration_distance_grid(trim_duration_distance(spark, data_dir))


def duration_distance_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.duration_distance_corr(duration_vs_distance(spark, data_dir))


def trimmed_duration_distance_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.duration_distance_corr(trim_duration_distance(spark, data_dir))


def implausible_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.implausible_durations(trips(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.distance_histogram(trips(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.duration_histogram(trips(spark, data_dir))


def average_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.average_speed_by_hour(trips(spark, data_dir, pickup_window=YEAR_WINDOW), YEAR)


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.speed_outliers(trips(spark, data_dir))


# Origin-destination pairs

def zone_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.zone_pair_counts(trips(spark, data_dir))


def top_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.top_zone_pairs(zone_pair_counts(spark, data_dir), 10)


# Cabs and demand

def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.peak_trips_under_way(trips(spark, data_dir))


def cabs_needed_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.cabs_needed_by_zone(trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.shareable_trips(enriched(spark, data_dir))


def live_pickup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.live_pickup_demand(spark.read.parquet(f"{data_dir}/live_pickups.parquet"))


def zone_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts.zone_demand_shifts(trips(spark, data_dir, pickup_window=YEAR_WINDOW), f"{YEAR}-01-02", 52)


# The zone graph

def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.zone_pagerank(trips(spark, data_dir))


def zone_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.zone_components(trips(spark, data_dir))


def zone_hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.zone_hops_from_hub(trips(spark, data_dir), 142)


# Approximate statistics

def approx_fare_per_mile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_fare_per_mile_quantiles(trips(spark, data_dir))


def approx_median_duration_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_duration_by_borough(enriched(spark, data_dir))


def approx_distinct_zone_pairs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_zone_pairs_by_day(trips(spark, data_dir, pickup_window=YEAR_WINDOW), YEAR)


def approx_heavy_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_zone_pairs(trips(spark, data_dir))


def trip_summary_any_period(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Summarise every month of the report year into ``table``, by default a fresh one under the
    session's checkpoint directory, and answer for every span of months from there."""
    table = table or work_folder(spark, "month-summaries")
    summaries.store_summaries(series.in_year(trips(spark, data_dir, pickup_window=YEAR_WINDOW), YEAR), table)
    return summaries.summaries_of_all_periods(spark, table, YEAR)


# Models

def duration_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.duration_distance_fit(trim_duration_distance(spark, data_dir))


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fare_regression(trips(spark, data_dir, ["yellow"], YEAR_WINDOW), YEAR)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.zone_demand_clusters(trips(spark, data_dir, pickup_window=YEAR_WINDOW), year=YEAR)


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily_demand_forecast(enriched(spark, data_dir, pickup_window=YEAR_WINDOW), YEAR)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.trip_duration_model(trips(spark, data_dir, pickup_window=YEAR_WINDOW), YEAR)


# Publishing and loading

def public_trip_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return release.public_trip_release(enriched(spark, data_dir))


def full_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole report into a fresh folder under the session's checkpoint directory."""
    root = work_folder(spark, "trip-report")
    return report.full_trip_report(spark, TripSources.in_folder(data_dir), root)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a report, read it back typed and check each result against its analysis."""
    sources = TripSources.in_folder(data_dir)
    root = work_folder(spark, "trip-report")
    stamp = "checked"
    report.full_trip_report(spark, sources, root, stamp)
    expected = report.expected_results(spark, sources)
    return report.load_report(spark, f"{root}/{stamp}", expected).select("result", "row_count", "equal")


def monthly_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every month of the report year into a fresh partitioned table."""
    table = work_folder(spark, "monthly-trips")
    months = [f"{YEAR}-{m:02d}" for m in range(1, 13)]
    return loads.load_months(spark, feeds(spark, data_dir), zone_table(spark, data_dir), months, table)


def read_trips_from_store(spark: SparkSession, data_dir: str, output_root: str | None = None,
                          stores: Sequence[StoreConfig] = ()) -> DataFrame:
    """The report, read from one store and written to another.

    ``data_dir`` and ``output_root`` are URIs that the session can reach, such as
    ``s3a://`` ones; ``stores`` says how to reach their buckets. Without an output root
    the report goes into a fresh folder under the session's checkpoint directory.
    """
    apply_to_session(spark, *stores)
    uri = data_dir if "://" in data_dir else "file://" + data_dir
    root = output_root or work_folder(spark, "store-report")
    return report.full_trip_report(spark, TripSources.in_folder(uri), root)


# Streams: each job streams the feeds in ``data_dir`` to completion into fresh
# folders under the checkpoint directory and returns the resulting table.

def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_folder(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream-clean")
    streams.stream_clean_trips(spark, streams.feed_folders(data_dir), f"{out}/clean",
                               f"{out}/quarantine", ckpt)
    return streams.read_batch_table(spark, f"{out}/clean", TRIP_COLUMNS)


def stream_enrich_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream-enrich")
    streams.stream_enrich_zones(spark, streams.feed_folders(data_dir), zone_table(spark, data_dir), out, ckpt)
    return spark.read.parquet(out).select(*ENRICHED_COLUMNS)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream-daily")
    streams.stream_daily_counts(spark, streams.feed_folders(data_dir), out, ckpt)
    return spark.read.parquet(out)


def stream_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream-boroughs")
    streams.stream_borough_counts(spark, streams.feed_folders(data_dir), zone_table(spark, data_dir), out, ckpt)
    return spark.read.parquet(out)


def stream_sliding_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream-sliding")
    streams.stream_sliding_pickup_counts(spark, streams.feed_folders(data_dir), out, ckpt)
    return spark.read.parquet(out)


def stream_hourly_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream-hourly")
    streams.stream_hourly_zone_counts(spark, streams.feed_folders(data_dir), out, ckpt)
    return spark.read.parquet(out)


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream-alerts")
    streams.stream_volume_alerts(spark, streams.feed_folders(data_dir), f"{out}/state", f"{out}/alerts", ckpt)
    return spark.read.schema(streams.ALERT_SCHEMA).parquet(f"{out}/alerts")


def stream_silent_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream-silences")
    live_streams.stream_silent_zones(spark, live_streams.message_stream(spark, data_dir), f"{out}/state", f"{out}/alerts", ckpt)
    return spark.read.schema(live_streams.SILENCE_ALERTS).parquet(f"{out}/alerts").drop("batch_id")


def stream_pickup_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "stream-bursts")
    live_streams.stream_pickup_bursts(spark, live_streams.message_stream(spark, data_dir), f"{out}/open", f"{out}/bursts", ckpt)
    return live_streams.read_bursts(spark, f"{out}/open", f"{out}/bursts")
