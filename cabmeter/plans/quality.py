"""Data-quality views of the raw feeds: who produces bad rows, and what cleaning drops.

Both are one aggregation over the assessed raw rows, so they add no pass beyond the
scan and can run beside every load.
"""

from __future__ import annotations

from collections.abc import Mapping

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.timestamps import parse_wallclock, text_prefix_range, year_month_text
from cabmeter.plans.cleaning import REJECT_RULES, assess_feed
from cabmeter.schema import FEEDS

CODED_COLUMNS = ("VendorID", "RatecodeID", "payment_type", "passenger_count", "store_and_fwd_flag", "PULocationID", "DOLocationID")

_RAW = """
  SELECT 'yellow' AS service, VendorID, tpep_pickup_datetime AS pickup_text, tpep_dropoff_datetime AS dropoff_text,
         trip_distance, fare_amount, total_amount FROM yellow_trips
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, fare_amount, total_amount
  FROM green_trips"""

_JUDGED = f"""WITH raw_rows AS ({_RAW}), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(pickup_text, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
         THEN CAST(try_strptime(pickup_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS pickup_ts,
    CASE WHEN regexp_full_match(dropoff_text, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
         THEN CAST(try_strptime(dropoff_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS dropoff_ts
  FROM raw_rows), judged AS (
  SELECT *, CASE WHEN pickup_ts IS NULL THEN 'pickup_time'
                 WHEN dropoff_ts IS NULL THEN 'dropoff_time'
                 WHEN NOT coalesce(trip_distance >= 0 AND NOT isnan(trip_distance) AND NOT isinf(trip_distance), false) THEN 'distance'
                 WHEN NOT coalesce(fare_amount >= 0 AND NOT isnan(fare_amount) AND NOT isinf(fare_amount), false) THEN 'fare'
            END AS reason
  FROM parsed)"""

VENDOR_REJECT_RATES_SQL = f"""{_JUDGED}
SELECT service, VendorID AS vendor_id, count(*) AS raw_rows,
  count(*) FILTER (WHERE reason IS NULL) AS kept,
  count(*) FILTER (WHERE reason = 'pickup_time') AS pickup_time,
  count(*) FILTER (WHERE reason = 'dropoff_time') AS dropoff_time,
  count(*) FILTER (WHERE reason = 'distance') AS distance,
  count(*) FILTER (WHERE reason = 'fare') AS fare,
  (count(*) - count(*) FILTER (WHERE reason IS NULL)) / count(*) * 100.0 AS reject_percent
FROM judged GROUP BY ALL"""

REFUND_TRIPS_BY_MONTH_SQL = f"""{_JUDGED}
SELECT service, strftime(pickup_ts, '%Y-%m') AS pickup_month, count(*) AS raw_rows,
  count(*) FILTER (WHERE fare_amount < 0 AND total_amount < 0) AS refund_rows,
  coalesce(sum(total_amount) FILTER (WHERE fare_amount < 0 AND total_amount < 0), 0) AS refund_amount,
  count(*) FILTER (WHERE fare_amount < 0 AND total_amount < 0) / count(*) * 100.0 AS refund_percent
FROM judged GROUP BY ALL"""


def _assessed(raw_tables: Mapping[str, DataFrame], carry: tuple[str, ...]) -> DataFrame:
    parts = [assess_feed(raw, service, carry=carry) for service, raw in raw_tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def vendor_reject_rates(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per service and meter vendor: raw rows, rows kept, rows dropped by each
    cleaning rule (the first one failed) and the percentage dropped, so a vendor
    whose meters start sending malformed times shows up at once."""
    judged = _assessed(raw_tables, ("VendorID",))
    per_rule = [F.count_if(F.col("reason") == F.lit(rule)).alias(rule) for rule in REJECT_RULES]
    counts = judged.groupBy("service", F.col("VendorID").alias("vendor_id")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col("reason").isNull()).alias("kept"),
        *per_rule)
    return counts.withColumn("reject_percent",
                             (F.col("raw_rows") - F.col("kept")) / F.col("raw_rows") * F.lit(100.0))


def refund_trips_by_month(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per service and pickup year-month (NULL when the pickup time is not valid):
    raw rows, refunds (fare and total both negative, which cleaning drops), the money
    they return and their percentage of the month's raw rows, to reconcile takings
    with the cleaned trips."""
    judged = _assessed(raw_tables, ("total_amount",))
    refund = (F.col("fare_amount") < 0) & (F.col("total_amount") < 0)
    counts = judged.groupBy("service", year_month_text("pickup_ts").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(refund).alias("refund_rows"),
        F.coalesce(F.sum(F.when(refund, F.col("total_amount"))), F.lit(0.0)).alias("refund_amount"))
    return counts.withColumn("refund_percent",
                             F.col("refund_rows") / F.col("raw_rows") * F.lit(100.0))


_WATCHED = " UNION ALL ".join(
    f"SELECT service, '{column}' AS column_name, m, CAST({column} AS VARCHAR) AS v FROM coded" for column in CODED_COLUMNS)
FEED_DRIFT_BY_MONTH_SQL = f"""WITH coded AS (
  SELECT *, month(try_strptime(pickup_text, '%Y-%m-%d %H:%M:%S')) AS m FROM (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup_text, {", ".join(CODED_COLUMNS)} FROM yellow_trips
    UNION ALL SELECT 'green', lpep_pickup_datetime, {", ".join(CODED_COLUMNS)} FROM green_trips)
  WHERE regexp_full_match(pickup_text, '2023-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') AND try_strptime(pickup_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), shares AS (
  SELECT service, column_name, m, v, count(*) / sum(count(*)) OVER (PARTITION BY service, column_name, m) AS share
  FROM ({_WATCHED}) GROUP BY service, column_name, m, v
), months AS (SELECT DISTINCT service, column_name, m FROM shares)
SELECT now.service, now.column_name, '2023-' || lpad(CAST(now.m AS VARCHAR), 2, '0') AS pickup_month,
  (SELECT sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 FROM (SELECT * FROM shares s WHERE s.service = now.service AND s.column_name = now.column_name AND s.m = now.m) a
   FULL JOIN (SELECT * FROM shares s WHERE s.service = now.service AND s.column_name = now.column_name AND s.m = now.m - 1) b ON a.v IS NOT DISTINCT FROM b.v) AS drift,
  coalesce((SELECT share FROM shares s WHERE s.service = now.service AND s.column_name = now.column_name AND s.m = now.m AND v IS NULL), 0) AS null_share,
  coalesce((SELECT share FROM shares s WHERE s.service = now.service AND s.column_name = now.column_name AND s.m = now.m - 1 AND v IS NULL), 0) AS previous_null_share
FROM months now JOIN months past ON past.service = now.service AND past.column_name = now.column_name AND past.m = now.m - 1"""


def feed_drift_by_month(raw_tables: Mapping[str, DataFrame], year: int = 2023) -> DataFrame:
    """How much the mix of values of each coded column moved from one month of ``year`` to the next.

    ``drift`` is half the sum of the differences between the values' shares: 0 for equal mixes,
    1 for months without a common value. Rows are counted per value and month first; each
    count then stands once for its own month and once as the past of the next.
    """
    counted = []
    for service, raw in raw_tables.items():
        text = F.col(FEEDS[service].pickup_col)
        month = F.month(parse_wallclock(text)).alias("month")
        values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in CODED_COLUMNS]))
        rows = raw.filter(text_prefix_range(text, f"{year}-01-01", f"{year}-12-31")).select(*CODED_COLUMNS, month).filter("month IS NOT NULL")
        mixes = rows.groupBy("month", *CODED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
        counted.append(mixes.select(F.lit(service).alias("service"), "month", "n", values))
    key = ["service", "column_name", "month"]
    counts = reduce(DataFrame.unionByName, counted).groupBy(*key, "value").agg(F.sum("n").alias("n"))
    zero = F.lit(0).cast("long")
    paired = (counts.select("service", "column_name", "value", F.inline(F.array(
        F.struct(F.col("month"), F.col("n").alias("now"), zero.alias("past")),
        F.struct((F.col("month") + 1).alias("month"), zero.alias("now"), F.col("n").alias("past")))))
        .groupBy(*key, "value").agg(F.sum("now").alias("now"), F.sum("past").alias("past")))
    whole = Window.partitionBy(*key)
    shares = (paired.withColumn("all_now", F.sum("now").over(whole)).withColumn("all_past", F.sum("past").over(whole))
              .filter((F.col("all_now") > 0) & (F.col("all_past") > 0))
              .withColumn("now", F.col("now") / F.col("all_now")).withColumn("past", F.col("past") / F.col("all_past")))
    blank = F.col("value").isNull()
    return shares.groupBy("service", "column_name", F.format_string(f"{year}-%02d", "month").alias("pickup_month")).agg(
        (F.sum(F.abs(F.col("now") - F.col("past"))) / 2).alias("drift"),
        F.coalesce(F.sum(F.when(blank, F.col("now"))), F.lit(0.0)).alias("null_share"),
        F.coalesce(F.sum(F.when(blank, F.col("past"))), F.lit(0.0)).alias("previous_null_share"))
