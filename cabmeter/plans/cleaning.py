"""From raw feeds to the typed trip table: normalise, validate, clean and quarantine.

A raw row is *assessed* once: its times are parsed and the first rule it fails is
recorded. Cleaned trips, rejected rows and outcome counts are all projections of that
one assessment, so each is a single scan with no join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.numbers import finite_non_negative, whole_number
from cabmeter.functions.timestamps import parse_wallclock, text_prefix_range
from cabmeter.schema import FEEDS, TRIP_COLUMNS

REJECT_RULES = ("pickup_time", "dropoff_time", "distance", "fare")
REJECTED_COLUMNS = ("service", "pickup_text", "dropoff_text", "trip_distance", "fare_amount", "reason")

# About how many whole raw rows one task compares, and into how many slots the hashes of rows
# fall when those with very many copies are looked for. Many small tasks save no memory: beyond
# 200, Spark sorts the rows it deals out, and holds all that a task has read.
ROWS_PER_TASK = 1_000_000
HASH_SLOTS = 65_536

# Shared by the DuckDB statements below: the cleaning rules written for DuckDB over the
# raw tables yellow_trips and green_trips.
ASSESSED_SQL = r"""
assessed AS (
  SELECT service, pickup_text, dropoff_text,
         CASE WHEN regexp_full_match(pickup_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN CAST(try_strptime(pickup_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS pickup_ts,
         CASE WHEN regexp_full_match(dropoff_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN CAST(try_strptime(dropoff_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS dropoff_ts,
         CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
         trip_distance, CAST(PULocationID AS INTEGER) AS pickup_location_id,
         CAST(DOLocationID AS INTEGER) AS dropoff_location_id, fare_amount
  FROM (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup_text, tpep_dropoff_datetime AS dropoff_text,
           passenger_count, trip_distance, PULocationID, DOLocationID, fare_amount FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime,
           passenger_count, trip_distance, PULocationID, DOLocationID, fare_amount FROM green_trips
  ) AS raw_rows
), judged AS (
  SELECT *, CASE WHEN pickup_ts IS NULL THEN 'pickup_time'
                 WHEN dropoff_ts IS NULL THEN 'dropoff_time'
                 WHEN NOT coalesce(trip_distance >= 0 AND NOT isnan(trip_distance) AND NOT isinf(trip_distance), false) THEN 'distance'
                 WHEN NOT coalesce(fare_amount >= 0 AND NOT isnan(fare_amount) AND NOT isinf(fare_amount), false) THEN 'fare'
            END AS reason
  FROM assessed
), clean AS (
  SELECT service, pickup_ts, dropoff_ts, passenger_count, trip_distance, pickup_location_id,
         dropoff_location_id, fare_amount
  FROM judged WHERE reason IS NULL
)"""

NORMALIZE_TRIPS_SQL = f"""WITH {ASSESSED_SQL}
SELECT service, pickup_ts, dropoff_ts, passenger_count, trip_distance, pickup_location_id,
       dropoff_location_id, fare_amount FROM judged"""

CLEAN_TRIPS_SQL = f"WITH {ASSESSED_SQL}\nSELECT * FROM clean"

REJECTED_TRIPS_SQL = f"""WITH {ASSESSED_SQL}
SELECT service, pickup_text, dropoff_text, trip_distance, fare_amount, reason
FROM judged WHERE reason IS NOT NULL"""

REJECT_REASON_COUNTS_SQL = f"""WITH {ASSESSED_SQL}
SELECT service, coalesce(reason, 'kept') AS outcome, count(*) AS trip_count
FROM judged GROUP BY ALL"""


def assess_feed(raw: DataFrame, service: str,
                pickup_window: tuple[str, str] | None = None,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Canonical columns of one raw feed, plus its raw time texts and the first failed rule.

    ``reason`` is NULL for rows that pass. ``pickup_window`` (two ``yyyy-MM-dd``
    dates, inclusive) keeps only rows whose pickup text can lie in that range; it is
    a scan-level prefilter for analyses of a date range and must not be used when
    every raw row is wanted. ``carry`` names further raw columns to pass through.
    """
    layout = FEEDS[service]
    if pickup_window is not None:
        raw = raw.filter(text_prefix_range(layout.pickup_col, *pickup_window))
    pickup_text = F.col(layout.pickup_col)
    dropoff_text = F.col(layout.dropoff_col)
    pickup_ts = parse_wallclock(pickup_text)
    dropoff_ts = parse_wallclock(dropoff_text)
    reason = (F.when(pickup_ts.isNull(), F.lit("pickup_time"))
              .when(dropoff_ts.isNull(), F.lit("dropoff_time"))
              .when(~finite_non_negative("trip_distance"), F.lit("distance"))
              .when(~finite_non_negative("fare_amount"), F.lit("fare")))
    return raw.select(
        F.lit(service).alias("service"),
        pickup_ts.alias("pickup_ts"),
        dropoff_ts.alias("dropoff_ts"),
        whole_number("passenger_count").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("PULocationID").try_cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").try_cast("int").alias("dropoff_location_id"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        pickup_text.alias("pickup_text"),
        dropoff_text.alias("dropoff_text"),
        reason.alias("reason"),
        *[F.col(c) for c in carry],
    )


def assess_feeds(feeds: Mapping[str, DataFrame],
                 pickup_window: tuple[str, str] | None = None) -> DataFrame:
    """``assess_feed`` over several feeds, UNION ALL."""
    parts = [assess_feed(raw, service, pickup_window) for service, raw in feeds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def passes_cleaning(df: DataFrame) -> Column:
    """The cleaning rule on canonical columns, as a filter condition."""
    def finite(c: str) -> Column:
        return (F.col(c) >= F.lit(0.0)) & (F.col(c) < F.lit(float("inf")))
    return (F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull()
            & finite("trip_distance") & finite("fare_amount"))


def normalize_trips(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw row of every feed in canonical typed columns; nothing is dropped."""
    return assess_feeds(feeds).select(*TRIP_COLUMNS)


def clean_trips(feeds: Mapping[str, DataFrame],
                pickup_window: tuple[str, str] | None = None) -> DataFrame:
    """The cleaned trip table: valid pickup and dropoff times, finite non-negative
    distance and fare. Repeated raw rows stay as often as they occur."""
    assessed = assess_feeds(feeds, pickup_window)
    return assessed.filter(passes_cleaning(assessed)).select(*TRIP_COLUMNS)


def reclean(trips: DataFrame) -> DataFrame:
    """Apply the cleaning rule to an already canonical trip table (idempotent)."""
    return trips.filter(passes_cleaning(trips))


def rejected_trips(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows that cleaning drops, with their raw texts and the first failed rule."""
    return (assess_feeds(feeds).filter(F.col("reason").isNotNull())
            .select(*REJECTED_COLUMNS))


def write_assessed_trips(feeds: Mapping[str, DataFrame], folder: str) -> tuple[DataFrame, DataFrame]:
    """Write cleaned trips and rejected rows in one pass over the feeds; returns both tables.

    They lie beside each other as ``kept=true`` and ``kept=false`` in ``folder``, which must not
    exist yet. Raw texts and the failed rule are stored for rejected rows only.
    """
    assessed = assess_feeds(feeds).withColumn("kept", F.col("reason").isNull())
    rejected_only = {c: F.when(~F.col("kept"), F.col(c)) for c in ("pickup_text", "dropoff_text")}
    rows = assessed.withColumns(rejected_only)
    rows.write.partitionBy("kept").parquet(folder)
    written = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return (written.filter(F.col("kept")).select(*TRIP_COLUMNS),
            written.filter(~F.col("kept")).select(*REJECTED_COLUMNS))


def reject_reason_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows per service and cleaning outcome ('kept' or the rejection reason)."""
    return (assess_feeds(feeds)
            .groupBy("service", F.coalesce("reason", F.lit("kept")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def labelled_schema_ddl(raw: DataFrame) -> str:
    """DDL of the labelled trip table built from a raw feed: every raw column carried
    through, then the six zone columns."""
    zone_cols = [f"{role}_{label}" for role in ("pickup", "dropoff")
                 for label in ("borough", "zone", "service_zone")]
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in raw.schema.fields]
    fields += [f"{c} string" for c in zone_cols]
    return ", ".join(fields)


def dataset_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per service: raw rows, cleaned (and labelled) trips, and the labelled table's
    width and schema.

    Left joins to a lookup with a unique key keep the row count, so the labelled
    count equals the cleaned count and needs no join here; raw and cleaned counts
    come from one aggregation over each feed.
    """
    parts = []
    for service, raw in feeds.items():
        assessed = assess_feed(raw, service)
        parts.append(assessed.agg(
            F.lit(service).alias("service"),
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.col("reason").isNull()).alias("trip_count"),
            F.lit(len(raw.columns) + 6).alias("column_count"),
            F.lit(labelled_schema_ddl(raw)).alias("schema_ddl"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_copies(raw: DataFrame) -> DataFrame:
    """How often each different row of a raw feed occurs, as ``__copies``.

    Most rows differ, so combining them where they are read would fill a task's memory with
    its whole part of the feed. They are dealt out by hash first, to more tasks the longer
    the feed is, and counted there. Only rows whose hash slot is crowded, as a row with very
    many copies makes it, are combined where they are read, so that no task gets all copies.
    """
    slot = F.pmod(F.xxhash64(*raw.columns), F.lit(HASH_SLOTS))
    raw_rows, crowded = (raw.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("held"))
                         .agg(F.sum("held"), F.collect_list(F.when(F.col("held") > ROWS_PER_TASK, F.col("slot")))).first())
    tasks = 1 + (raw_rows or 0) // ROWS_PER_TASK

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies")).select("__copies")

    if not crowded:
        return counted(raw.repartition(tasks, *raw.columns))
    return (counted(raw.filter(~slot.isin(crowded)).repartition(tasks, *raw.columns))
            .union(counted(raw.filter(slot.isin(crowded)))))


def duplicate_trip_summary(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact repeats per raw feed: rows, distinct rows, repeated groups, extra copies.

    Grouping by every column treats NULL as equal to NULL and NaN as equal to NaN.
    """
    parts = []
    for service, raw in raw_tables.items():
        parts.append(row_copies(raw).agg(
            F.lit(service).alias("service"),
            F.coalesce(F.sum("__copies"), F.lit(0)).cast("long").alias("raw_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("__copies") > 1).alias("repeated_groups"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("extra_copies", F.col("raw_rows") - F.col("distinct_rows"))


DUPLICATE_TRIP_SUMMARY_SQL = """
WITH y AS (SELECT *, count(*) AS c FROM yellow_trips GROUP BY ALL),
     g AS (SELECT *, count(*) AS c FROM green_trips GROUP BY ALL)
SELECT 'yellow' AS service, sum(c)::BIGINT AS raw_rows, count(*)::BIGINT AS distinct_rows,
       count(*) FILTER (WHERE c > 1)::BIGINT AS repeated_groups, (sum(c) - count(*))::BIGINT AS extra_copies FROM y
UNION ALL
SELECT 'green', sum(c)::BIGINT, count(*)::BIGINT, count(*) FILTER (WHERE c > 1)::BIGINT,
       (sum(c) - count(*))::BIGINT FROM g"""

__all__ = [
    "REJECT_RULES",
    "assess_feed",
    "assess_feeds",
    "clean_trips",
    "dataset_profile",
    "duplicate_trip_summary",
    "normalize_trips",
    "reclean",
    "rejected_trips",
    "reject_reason_counts",
    "row_copies",
    "write_assessed_trips",
]
