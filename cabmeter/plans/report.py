"""The trip report: sixteen CSV results under one run folder, plus reading them back.

One pass over both raw feeds builds a *trip summary*: trips counted per service,
cleaning outcome, pickup and dropoff borough, passenger count, pickup date and
whether the trip is short and expensive. Its size is bounded by those key domains,
not by the data, and it is checkpointed once. Fourteen of the sixteen results are
small aggregations of the summary; the row-level fare-per-mile and duration results
read only their own month of yellow trips, and the scan skips the other months' row
groups.

Each result is written as one CSV file by a single Spark job; the commit protocol
writes the folder's success marker only after all of its rows are in place, which is
what a resumed run uses to tell complete results from partial ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.operators.ordering import row_index

from cabmeter.functions.timestamps import pickup_date
from cabmeter.operators.relational import materialize, share_of_total
from cabmeter.plans import cleaning, durations, fares, series, zones
from cabmeter.sources.feeds import TripSources, read_feed, read_raw_table, read_zones
from cabmeter.sources.report_files import csv_sink, read_csv_result
from cabmeter.sources.storage import is_complete, path_exists, write_text

# Folder name format of a run, from its start time.
RUN_STAMP_FORMAT = "%d-%m-%Y_%H-%M-%S"
RUN_MARKER = "_report_run"
PROFILE = "dataset_profile"

FIRST_WEEK = ("2023-01-01", "2023-01-07")
JUNE = ("2023-06-01", "2023-06-30")
MARCH = ("2023-03-01", "2023-03-31")
JANUARY = ("2023-01-01", "2023-01-31")


BOROUGH_COUNT = {"pickup": "service string, pickup_borough string, trip_count bigint",
                 "dropoff": "service string, dropoff_borough string, trip_count bigint"}
TOP_BOROUGH = {r: ddl + ", rank int" for r, ddl in BOROUGH_COUNT.items()}


@dataclass(frozen=True)
class ResultSpec:
    """One published result: its folder name, column types and write order."""

    name: str
    ddl: str
    order: tuple[str, ...]
    row_level: bool = False

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)


RESULTS: tuple[ResultSpec, ...] = (
    *(ResultSpec(f"task2/{'do' if r == 'dropoff' else 'pu'}_{svc}", BOROUGH_COUNT[r],
                 ("trip_count DESC", f"{r}_borough"))
      for r in ("pickup", "dropoff") for svc in ("yellow", "green")),
    ResultSpec("task3/yellow", "pickup_date date, pickup_day int, trip_count bigint", ("pickup_date",)),
    *(ResultSpec(f"task4/{'do' if r == 'dropoff' else 'pu'}_{svc}", TOP_BOROUGH[r], ("rank",))
      for r in ("pickup", "dropoff") for svc in ("yellow", "green")),
    ResultSpec("task5/yellow", "pickup_date date, trip_count bigint, pickup_day int, mean_trips double, "
               "anom_upper double, anom_lower double, anomaly boolean", ("pickup_date",)),
    ResultSpec("task6/yellow", "fare_per_mile double, mean_fpm double, fare_amount double, "
               "trip_distance double", (), row_level=True),
    *(ResultSpec(f"task7/{svc}", "service string, passenger_count int, trip_count bigint, "
                 "percent_pass_count double", ("trip_count DESC", "passenger_count"))
      for svc in ("yellow", "green")),
    ResultSpec("task8/yellow", "trip_distance double, trip_duration_hours double", (), row_level=True),
    ResultSpec("task9/union", "pickup_borough string, trip_count bigint, service string, rank int", ("rank",)),
    ResultSpec("task10/join", "pickup_month int, count_yellow bigint, count_green bigint, "
               "total_trips bigint", ("total_trips DESC",)),
)

RESULT_NAMES = tuple(r.name for r in RESULTS)


def _in_range(date_col: Column, window: tuple[str, str]) -> Column:
    return date_col.between(F.lit(window[0]).cast("date"), F.lit(window[1]).cast("date"))


def trip_summary(feeds: Mapping[str, DataFrame], zone_lookup: DataFrame,
                 fare_above: float = 50.0, distance_below: float = 1.0) -> DataFrame:
    """Raw rows counted per service, outcome and the keys every aggregate result needs.

    Rejected rows keep only service and outcome, so they collapse to one group per
    service. Counts are combined map-side before the shuffle.
    """
    assessed = cleaning.assess_feeds(feeds)
    kept = F.col("reason").isNull()
    labelled = zones.enrich_zones(assessed, zone_lookup)

    def when_kept(c: Column) -> Column:
        return F.when(kept, c)

    short_expensive = (F.col("fare_amount") > fare_above) & (F.col("trip_distance") < distance_below)
    return labelled.groupBy(
        "service", kept.alias("kept"),
        when_kept(F.col("pickup_borough")).alias("pickup_borough"),
        when_kept(F.col("dropoff_borough")).alias("dropoff_borough"),
        when_kept(F.col("passenger_count")).alias("passenger_count"),
        when_kept(pickup_date()).alias("pickup_date"),
        when_kept(short_expensive).alias("short_expensive"),
    ).agg(F.count(F.lit(1)).alias("trip_count"))


class ReportBuilder:
    """Builds every result of the report from one trip summary and two month scans."""

    def __init__(self, spark: SparkSession, sources: TripSources):
        self.spark = spark
        self.sources = sources
        self.feeds = {svc: read_feed(spark, sources, svc) for svc in ("yellow", "green")}
        self.zones = read_zones(spark, sources)
        self._summary: DataFrame | None = None

    @property
    def summary(self) -> DataFrame:
        """The trip summary, computed and checkpointed on first use."""
        if self._summary is None:
            self._summary = materialize(trip_summary(self.feeds, self.zones))
        return self._summary

    def prepare(self) -> None:
        """Compute the trip summary now, before several writers share it."""
        _ = self.summary

    def kept(self) -> DataFrame:
        return self.summary.filter(F.col("kept"))

    def _sum_by(self, df: DataFrame, *keys) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("trip_count").cast("long").alias("trip_count"))

    def borough_counts(self, role: str) -> DataFrame:
        return self._sum_by(self.kept(), "service", f"{role}_borough")

    def yellow_window(self, window: tuple[str, str]) -> DataFrame:
        return cleaning.clean_trips({"yellow": self.feeds["yellow"]}, window)

    def profile(self) -> DataFrame:
        """dataset_profile from the summary: raw rows and cleaned trips per service."""
        parts = []
        for svc, raw in self.feeds.items():
            raw_full = read_raw_table(self.spark, self.sources.feed(svc), self.sources.fmt)
            parts.append(self.summary.filter(F.col("service") == svc).agg(
                F.lit(svc).alias("service"),
                F.sum("trip_count").cast("long").alias("raw_rows"),
                F.sum(F.when(F.col("kept"), F.col("trip_count")).otherwise(0)).cast("long").alias("trip_count"),
                F.lit(len(raw_full.columns) + 6).alias("column_count"),
                F.lit(cleaning.labelled_schema_ddl(raw_full)).alias("schema_ddl")))
        return parts[0].unionByName(parts[1])

    def build(self, name: str) -> DataFrame:
        task, part = name.split("/")
        if task in ("task2", "task4"):
            role = "pickup" if part.startswith("pu") else "dropoff"
            svc = part.split("_")[1]
            counts = self.borough_counts(role)
            if task == "task4":
                counts = zones.top_boroughs(counts, role, 5)
            return counts.filter(F.col("service") == svc)
        if task == "task3":
            hits = self.kept().filter((F.col("service") == "yellow") & F.col("short_expensive")
                                      & _in_range(F.col("pickup_date"), FIRST_WEEK))
            daily = self._sum_by(hits, "pickup_date")
            return daily.select("pickup_date", F.dayofmonth("pickup_date").alias("pickup_day"), "trip_count")
        if task == "task5":
            june = self.kept().filter((F.col("service") == "yellow") & _in_range(F.col("pickup_date"), JUNE))
            return series._flag_days(self._sum_by(june, "pickup_date"),
                                       series._days_between(*JUNE), 0.2, 1.8)
        if task == "task6":
            return fares.fare_per_mile(self.yellow_window(MARCH), *MARCH)
        if task == "task7":
            counts = self._sum_by(self.kept(), "service", "passenger_count")
            shares = share_of_total(counts, "trip_count", "percent_pass_count", within=["service"])
            return shares.filter(F.col("service") == part)
        if task == "task8":
            return durations.duration_vs_distance(self.yellow_window(JANUARY), *JANUARY)
        if task == "task9":
            return zones.top_service_boroughs(self.borough_counts("pickup"), 10)
        if task == "task10":
            months = (self.kept().groupBy(F.month("pickup_date").alias("pickup_month"))
                      .agg(F.sum(F.when(F.col("service") == "yellow", F.col("trip_count")).otherwise(0))
                           .cast("long").alias("count_yellow"),
                           F.sum(F.when(F.col("service") == "green", F.col("trip_count")).otherwise(0))
                           .cast("long").alias("count_green"))
                      .filter((F.col("count_yellow") > 0) & (F.col("count_green") > 0))
                      .withColumn("total_trips", F.col("count_yellow") + F.col("count_green")))
            return months.orderBy(F.desc("total_trips"), F.asc("pickup_month")).limit(1)
        raise KeyError(name)


def expected_results(spark: SparkSession, sources: TripSources) -> dict[str, Callable[[], DataFrame]]:
    """Each result computed the direct way, from cleaned and labelled trips with the
    analysis functions, independent of the trip summary; used to check a report."""
    feeds = {svc: read_feed(spark, sources, svc) for svc in ("yellow", "green")}
    zone_lookup = read_zones(spark, sources)

    def enriched():
        return zones.enrich_zones(cleaning.clean_trips(feeds), zone_lookup)

    def trips():
        return cleaning.clean_trips(feeds)

    def yellow(window):
        return cleaning.clean_trips({"yellow": feeds["yellow"]}, window)

    out: dict[str, Callable[[], DataFrame]] = {}
    for role, tag in (("pickup", "pu"), ("dropoff", "do")):
        for svc in ("yellow", "green"):
            out[f"task2/{tag}_{svc}"] = (lambda r=role, s=svc: zones.borough_counts(enriched(), r)
                                         .filter(F.col("service") == s))
            out[f"task4/{tag}_{svc}"] = (lambda r=role, s=svc: zones.top_boroughs(
                zones.borough_counts(enriched(), r), r, 5).filter(F.col("service") == s))
    out["task3/yellow"] = lambda: series.short_expensive_trips(yellow(FIRST_WEEK), *FIRST_WEEK)
    out["task5/yellow"] = lambda: series.daily_volume_anomalies(yellow(JUNE), *JUNE)
    out["task6/yellow"] = lambda: fares.fare_per_mile(yellow(MARCH), *MARCH)
    for svc in ("yellow", "green"):
        out[f"task7/{svc}"] = lambda s=svc: fares.passenger_share(trips()).filter(F.col("service") == s)
    out["task8/yellow"] = lambda: durations.duration_vs_distance(yellow(JANUARY), *JANUARY)
    out["task9/union"] = lambda: zones.top_service_boroughs(zones.borough_counts(enriched(), "pickup"), 10)
    out["task10/join"] = lambda: series.peak_month(trips())
    return out


def _ordered(df: DataFrame, spec: ResultSpec, single_file: bool = True) -> DataFrame:
    if spec.row_level:
        # Keep the scan parallel: shuffle the rows into the single writing task, or
        # leave them in their partitions when many part files are acceptable.
        return df.repartition(1) if single_file else df
    # Aggregated results are small: sort them inside the single writing task.
    single = df.coalesce(1)
    if not spec.order:
        return single
    exprs = []
    for o in spec.order:
        col, _, direction = o.partition(" ")
        exprs.append(F.desc_nulls_last(col) if direction == "DESC" else F.asc_nulls_last(col))
    return single.sortWithinPartitions(*exprs)


def _write_result(df: DataFrame, spec: ResultSpec, folder: str, mode: str,
                  single_file: bool = True) -> int:
    obs = Observation()
    single = single_file or not spec.row_level
    observed = _ordered(df.select(*[f.name for f in spec.schema.fields]), spec, single).observe(
        obs, F.count(F.lit(1)).alias("rows"))
    csv_sink(observed, folder, single_file=single, mode=mode)
    return int(obs.get["rows"])


def _publish(spark: SparkSession, sources: TripSources, run_folder: str, resume: bool,
             parallel: int = 4, single_file_rows: bool = True) -> DataFrame:
    """Write (or, when resuming, finish) every result of a run folder.

    Results are independent Spark jobs, so up to ``parallel`` of them are submitted
    at once from a thread pool; small aggregate writes then overlap with the scans of
    the row-level results instead of waiting for them.
    """
    from concurrent.futures import ThreadPoolExecutor

    builder = ReportBuilder(spark, sources)
    pending = [s for s in RESULTS if not (resume and is_complete(spark, f"{run_folder}/{s.name}"))]
    if pending:
        builder.prepare()

    def publish(spec: ResultSpec) -> tuple[str, int, bool]:
        folder = f"{run_folder}/{spec.name}"
        if resume and is_complete(spark, folder):
            return spec.name, read_csv_result(spark, folder, spec.schema).count(), False
        mode = "overwrite" if resume else "errorifexists"
        return spec.name, _write_result(builder.build(spec.name), spec, folder, mode,
                                        single_file_rows), True

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(publish, RESULTS))
    profile = f"{run_folder}/{PROFILE}"
    if not (resume and is_complete(spark, profile)):
        csv_sink(builder.profile().coalesce(1), profile, mode="overwrite" if resume else "errorifexists")
    return spark.createDataFrame(rows, "result string, row_count bigint, written boolean")


def full_trip_report(spark: SparkSession, sources: TripSources, output_root: str,
                     run_stamp: str | None = None, single_file_rows: bool = True) -> DataFrame:
    """Clean, label and analyse both feeds and publish the sixteen results under
    ``output_root/run_stamp``; refuses to write into an existing run folder.

    Returns one row per result with the number of data rows written. The per-service
    dataset profile is written beside them, as ``dataset_profile``. Every result is one CSV file by default; the two
    row-level results (a month of trips each) are then written by one task, so with
    very large feeds pass ``single_file_rows=False`` to write them as parallel part
    files, which every reader here accepts.
    """
    stamp = run_stamp or dt.datetime.now().strftime(RUN_STAMP_FORMAT)
    run_folder = f"{output_root.rstrip('/')}/{stamp}"
    if path_exists(spark, run_folder):
        raise FileExistsError(f"run folder {run_folder} already exists")
    write_text(spark, f"{run_folder}/{RUN_MARKER}", stamp + "\n")
    out = _publish(spark, sources, run_folder, resume=False, single_file_rows=single_file_rows)
    return out.select("result", "row_count")


def resume_trip_report(spark: SparkSession, sources: TripSources, output_root: str,
                       run_stamp: str, single_file_rows: bool = True) -> DataFrame:
    """Finish a stopped run: complete results are left alone, partial or missing ones
    are written (a partial one is replaced whole). Running it on a finished run writes
    nothing. ``written`` tells which results this call wrote."""
    run_folder = f"{output_root.rstrip('/')}/{run_stamp}"
    if not path_exists(spark, f"{run_folder}/{RUN_MARKER}"):
        raise FileNotFoundError(f"{run_folder} is not a report run folder")
    return _publish(spark, sources, run_folder, resume=True, single_file_rows=single_file_rows)


def same_rows(got: DataFrame, want: DataFrame, tolerance: float = 1e-9) -> bool:
    """True when two frames hold the same rows as multisets, doubles within ``tolerance``
    relative to the larger one.

    Both sides are numbered in the order of their values, doubles last, and compared
    row by row.
    """
    doubles = [f.name for f in got.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    exact = [c for c in got.columns if c not in doubles]
    order = [F.asc_nulls_first(c) for c in exact + doubles]
    a, b = (row_index(df.select(*got.columns), order, "__row").alias(side) for side, df in (("a", got), ("b", want)))
    apart = F.col("a.__row").isNull() | F.col("b.__row").isNull()
    for c in got.columns:
        x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
        close = F.coalesce(F.abs(x - y) <= F.greatest(F.abs(x), F.abs(y)) * tolerance, F.lit(False)) if c in doubles else F.lit(False)
        apart = apart | ~(x.eqNullSafe(y) | close)
    return a.join(b, F.col("a.__row") == F.col("b.__row"), "full").filter(apart).isEmpty()


def load_report(spark: SparkSession, run_folder: str,
                expected: Mapping[str, Callable[[], DataFrame]] | None = None) -> DataFrame:
    """Read every result of a run folder back with its declared types.

    Returns the result name, the data rows read and, when ``expected`` gives the
    named analyses, whether the rows read equal them as a multiset.
    """
    rows = []
    for spec in RESULTS:
        folder = f"{run_folder.rstrip('/')}/{spec.name}"
        if not path_exists(spark, folder):
            continue
        back = read_csv_result(spark, folder, spec.schema)
        equal = None
        if expected is not None:
            equal = same_rows(back, expected[spec.name]().select(*back.columns))
        rows.append((spec.name, back.count(), equal))
    return spark.createDataFrame(rows, "result string, row_count bigint, equal boolean")
