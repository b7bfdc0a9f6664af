"""Trip feeds as streams of appended raw files.

Each feed is a folder that receives raw files; a stream reads only the files it has
not seen, by column name with the declared raw types, and applies the same cleaning
and labelling code as the batch analyses. Progress is recorded in a checkpoint
location, and every sink is idempotent per micro-batch, so a stream that is stopped
and restarted any number of times ends with each raw row counted exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.functions.timestamps import pickup_date, wallclock_from_instant, wallclock_instant
from cabmeter.operators.relational import count_by, materialize
from cabmeter.plans import cleaning, series, zones
from cabmeter.plans.cleaning import ASSESSED_SQL
from cabmeter.schema import SERVICES, TRIP_COLUMNS, TRIP_SCHEMA, raw_declared_types
from cabmeter.sources.feeds import declared_columns
from cabmeter.sources.storage import any_match


# Once every raw row has been processed, the streams hold exactly the batch answers.
STREAM_CLEAN_TRIPS_SQL = cleaning.CLEAN_TRIPS_SQL
STREAM_ENRICH_ZONES_SQL = zones.ENRICH_ZONES_SQL
STREAM_DAILY_COUNTS_SQL = series.DAILY_TRIP_COUNTS_SQL
STREAM_BOROUGH_COUNTS_SQL = zones.PICKUP_BOROUGH_COUNTS_SQL
STREAM_SLIDING_PICKUP_COUNTS_SQL = f"""WITH {ASSESSED_SQL}, w AS (
  SELECT service, time_bucket(INTERVAL 15 MINUTE, pickup_ts) - k * INTERVAL 15 MINUTE AS window_start
  FROM clean CROSS JOIN range(4) AS t(k))
SELECT service, window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*) AS trip_count
FROM w GROUP BY ALL"""


@dataclass(frozen=True)
class FeedStream:
    """Where a feed's raw files arrive: the pattern names files or folders of files."""

    folder: str
    pattern: str = "*.parquet"
    fmt: str = "parquet"


def feed_folders(folder: str) -> dict[str, FeedStream]:
    """Both feeds arriving in one folder as ``yellow_trips*`` and ``green_trips*``, files or folders."""
    return {svc: FeedStream(folder, f"{svc}_trips*") for svc in SERVICES}


def read_feed_stream(spark: SparkSession, feed: FeedStream, service: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """A stream of the raw rows of one feed, with the declared types of the columns the
    trip table needs (read by name). Parquet files that are there at the start tell how
    the columns are stored; without any, the declared types are expected."""
    types = raw_declared_types(service)
    schema = T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in types.items()))
    path = f"{feed.folder.rstrip('/')}/{feed.pattern}"
    if feed.fmt == "parquet" and any_match(spark, path):
        stored = spark.read.parquet(path).schema
        schema = T.StructType([stored[c] if c in stored.names else schema[c] for c in types])
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if feed.fmt == "csv":
        return reader.option("header", "true").csv(path)
    return declared_columns(reader.format(feed.fmt).load(path), types, path)


def assessed_stream(spark: SparkSession, feeds: Mapping[str, FeedStream],
                    files_per_batch: int | None = None) -> DataFrame:
    """Every raw row of every feed stream, assessed as in batch cleaning."""
    raw = {svc: read_feed_stream(spark, feed, svc, files_per_batch) for svc, feed in feeds.items()}
    return cleaning.assess_feeds(raw)


def clean_stream(spark: SparkSession, feeds: Mapping[str, FeedStream],
                 files_per_batch: int | None = None) -> DataFrame:
    """The stream of cleaned trips."""
    assessed = assessed_stream(spark, feeds, files_per_batch)
    return assessed.filter(cleaning.passes_cleaning(assessed)).select(*TRIP_COLUMNS)


def run_stream(writer, trigger_once: bool = True):
    """Start a stream writer; with ``trigger_once`` process what is available and stop."""
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into the ``batch_id`` partition of a table, replacing any
    earlier attempt of the same batch; replays therefore never duplicate rows."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def stream_clean_trips(spark: SparkSession, feeds: Mapping[str, FeedStream], clean_table: str,
                       quarantine_table: str, checkpoint: str, files_per_batch: int | None = None,
                       trigger_once: bool = True,
                       on_batch: Callable[[int], None] | None = None):
    """Clean raw rows as they arrive: cleaned trips to ``clean_table``, rejected rows
    with their reason to ``quarantine_table``.

    Both tables are partitioned by micro-batch id and each batch overwrites its own
    partition, so a batch replayed after a failure replaces its earlier output.
    ``on_batch`` is called after both writes of a batch (used to observe progress).
    """
    assessed = assessed_stream(spark, feeds, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            kept = batch.filter(F.col("reason").isNull()).select(*TRIP_COLUMNS)
            rejected = batch.filter(F.col("reason").isNotNull()).select(
                "service", "pickup_text", "dropoff_text", "trip_distance", "fare_amount", "reason")
            overwrite_batch(kept, clean_table, batch_id)
            overwrite_batch(rejected, quarantine_table, batch_id)
        finally:
            batch.unpersist()
        if on_batch is not None:
            on_batch(batch_id)

    writer = assessed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_stream(writer, trigger_once)


def read_batch_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Columns of a table written by ``stream_clean_trips``; no rows if no batch had any."""
    schema = T.StructType([*TRIP_SCHEMA, *[T.StructField(c, T.StringType()) for c in ("pickup_text", "dropoff_text", "reason")]])
    return spark.read.schema(schema).parquet(path).select(*columns)


def stream_enrich_zones(spark: SparkSession, feeds: Mapping[str, FeedStream], zone_lookup: DataFrame,
                        output: str, checkpoint: str, files_per_batch: int | None = None,
                        trigger_once: bool = True):
    """Label streaming cleaned trips with zones from the static lookup (a stream-static
    broadcast join) and append them to a Parquet file sink, whose commit log makes
    the output exactly-once."""
    labelled = zones.enrich_zones(clean_stream(spark, feeds, files_per_batch), zone_lookup)
    writer = (labelled.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run_stream(writer, trigger_once)


def _complete_snapshot(counts: DataFrame, output: str, checkpoint: str, trigger_once: bool):
    """Keep a running aggregation in the state store and overwrite ``output`` with the
    complete result after every micro-batch; the rewrite is idempotent."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return run_stream(writer, trigger_once)


def stream_daily_counts(spark: SparkSession, feeds: Mapping[str, FeedStream], output: str,
                        checkpoint: str, files_per_batch: int | None = None, trigger_once: bool = True):
    """Running trips per service and pickup date; late rows still add to their date
    (no watermark: the state holds one count per service and date)."""
    counts = count_by(clean_stream(spark, feeds, files_per_batch), "service",
                      pickup_date().alias("pickup_date"))
    return _complete_snapshot(counts, output, checkpoint, trigger_once)


def stream_borough_counts(spark: SparkSession, feeds: Mapping[str, FeedStream], zone_lookup: DataFrame,
                          output: str, checkpoint: str, files_per_batch: int | None = None,
                          trigger_once: bool = True):
    """Running pickups per service and pickup borough."""
    labelled = zones.enrich_zones(clean_stream(spark, feeds, files_per_batch), zone_lookup)
    counts = count_by(labelled, "service", "pickup_borough")
    return _complete_snapshot(counts, output, checkpoint, trigger_once)


def sliding_window_counts(trips: DataFrame, length: str = "60 minutes", slide: str = "15 minutes") -> DataFrame:
    """Trips per service in sliding windows of pickup time (batch or stream).

    Windows start at multiples of ``slide`` on the wall clock; each trip falls in
    every window containing its pickup time.
    """
    w = F.window("pickup_ts", length, slide)
    counts = trips.groupBy("service", w.alias("w")).agg(F.count(F.lit(1)).alias("trip_count"))
    return counts.select("service", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "trip_count")


def stream_sliding_pickup_counts(spark: SparkSession, feeds: Mapping[str, FeedStream], output: str,
                                 checkpoint: str, files_per_batch: int | None = None,
                                 trigger_once: bool = True):
    """One-hour windows sliding every fifteen minutes over the trip stream; no row is
    dropped as late."""
    counts = sliding_window_counts(clean_stream(spark, feeds, files_per_batch))
    return _complete_snapshot(counts, output, checkpoint, trigger_once)


def stream_hourly_zone_counts(spark: SparkSession, feeds: Mapping[str, FeedStream], output: str,
                              checkpoint: str, lateness: str = "2 hours",
                              files_per_batch: int | None = None, trigger_once: bool = True):
    """Pickups per service, zone and hour, each hour closed and appended once the
    watermark (latest pickup seen minus ``lateness``) passes its end; rows arriving
    after their hour closed are dropped.

    Each feed has its own watermark and the slower one decides, so a feed that lags
    behind the other loses nothing. A pickup time far ahead of the others closes all
    hours before it for the batches that follow.
    """
    timed = [clean_stream(spark, {svc: feed}, files_per_batch)
             .withColumn("event_time", wallclock_instant("pickup_ts")).withWatermark("event_time", lateness)
             for svc, feed in feeds.items()]
    counts = (reduce(DataFrame.unionByName, timed)
              .groupBy("service", "pickup_location_id", F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("trip_count"))
              .select("service", "pickup_location_id",
                      wallclock_from_instant(F.col("w.start")).alias("hour_start"),
                      wallclock_from_instant(F.col("w.end")).alias("hour_end"), "trip_count"))
    writer = (counts.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run_stream(writer, trigger_once)


STATE_SCHEMA = ("service string, pickup_date date, running_trips bigint, above_raised boolean, "
                "below_raised boolean, batch_id int")
ALERT_SCHEMA = ("service string, pickup_date date, running_trips bigint, recent_mean double, "
                "band_lower double, band_upper double, alert string, batch_id int")
ALERT_COLUMNS = ("service", "pickup_date", "running_trips", "recent_mean", "band_lower",
                 "band_upper", "alert", "batch_id")


def volume_alerts_for_batch(previous: DataFrame | None, batch_counts: DataFrame, batch_id: int,
                            recent_days: int = 7, lower: float = 0.2, upper: float = 1.8,
                            min_active_days: int = 5):
    """Merge one micro-batch's daily counts into the running state and find new alerts.

    ``previous`` is the state before this batch: per service and pickup date the
    running trip count and whether an ``above`` or ``below`` alert was already
    raised. A day is compared with the mean daily count over the days with trips
    among the ``recent_days`` calendar days before it, and judged only when at least
    ``min_active_days`` of them had trips, so stray records from distant dates
    never make a thin history look normal. An ``above`` alert is raised once, the first
    time a day's running count exceeds ``upper`` x that mean, while the day is still
    receiving trips; a ``below`` alert once, when a later day has started and the day
    stayed under ``lower`` x the mean. Returns the new state and this batch's alerts.
    Everything here runs on per-day counts, never on trip rows.
    """
    from pyspark.sql import Window

    cols = ["service", "pickup_date", "running_trips", "above_raised", "below_raised"]
    added = batch_counts.select("service", "pickup_date", F.col("trip_count").alias("running_trips"),
                                F.lit(False).alias("above_raised"), F.lit(False).alias("below_raised"))
    merged = added if previous is None else previous.select(*cols).unionByName(added)
    state = merged.groupBy("service", "pickup_date").agg(
        F.sum("running_trips").alias("running_trips"),
        F.bool_or("above_raised").alias("above_raised"),
        F.bool_or("below_raised").alias("below_raised"))

    days = F.datediff("pickup_date", F.lit("1970-01-01"))
    w = Window.partitionBy("service").orderBy(days).rangeBetween(-recent_days, -1)
    active = F.count(F.lit(1)).over(w)
    mean = F.sum("running_trips").over(w) / active
    service = Window.partitionBy("service")
    judged = active >= min_active_days
    closed = F.col("pickup_date") < F.max("pickup_date").over(service)
    banded = (state.withColumn("recent_mean", F.when(judged, mean))
              .withColumn("band_lower", F.col("recent_mean") * F.lit(lower))
              .withColumn("band_upper", F.col("recent_mean") * F.lit(upper))
              .withColumn("is_above", F.coalesce((F.col("recent_mean") > 0)
                                                 & (F.col("running_trips") > F.col("band_upper")), F.lit(False)))
              .withColumn("is_below", F.coalesce(closed & (F.col("recent_mean") > 0)
                                                 & (F.col("running_trips") < F.col("band_lower")), F.lit(False))))
    fire = (F.when(F.col("is_above") & ~F.col("above_raised"), F.lit("above"))
            .when(F.col("is_below") & ~F.col("below_raised"), F.lit("below")))
    alerts = (banded.withColumn("alert", fire).filter(F.col("alert").isNotNull())
              .withColumn("batch_id", F.lit(batch_id)).select(*ALERT_COLUMNS))
    new_state = banded.select(
        "service", "pickup_date", "running_trips",
        (F.col("above_raised") | F.col("is_above")).alias("above_raised"),
        (F.col("below_raised") | F.col("is_below")).alias("below_raised"))
    return new_state, alerts


def stream_volume_alerts(spark: SparkSession, feeds: Mapping[str, FeedStream], state_table: str,
                         alerts_table: str, checkpoint: str, files_per_batch: int | None = None,
                         trigger_once: bool = True, **band):
    """Raise volume alerts while days are still streaming.

    Each micro-batch is reduced to trips per (service, date) with map-side combining;
    the running counts are kept as a snapshot per batch id in ``state_table`` (read
    back from the previous batch's snapshot), and new alerts are written to the
    batch's partition of ``alerts_table``. Both writes replace any earlier attempt of
    the same batch, so replays after a failure change nothing.
    """
    trips = clean_stream(spark, feeds, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = count_by(batch, "service", pickup_date().alias("pickup_date"))
        previous = None
        if batch_id > 0:
            snapshots = spark.read.schema(STATE_SCHEMA).parquet(state_table)
            previous = materialize(snapshots.filter(F.col("batch_id") == batch_id - 1).drop("batch_id"))
        state, alerts = volume_alerts_for_batch(previous, counts, batch_id, **band)
        state = materialize(state)
        overwrite_batch(state, state_table, batch_id)
        overwrite_batch(alerts.drop("batch_id"), alerts_table, batch_id)

    writer = trips.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_stream(writer, trigger_once)


