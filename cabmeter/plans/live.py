"""Demand around each pickup of the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.timestamps import duration_seconds, parse_wallclock
from cabmeter.operators.relational import materialize
from cabmeter.operators.running import totals_before

HOUR = 3600
WEEK = 7 * 24 * HOUR

LIVE_PICKUP_DEMAND_SQL = r"""WITH timed AS (
  SELECT message_id, PULocationID AS pickup_location_id,
         CASE WHEN regexp_full_match(pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN CAST(try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS pickup_ts
  FROM live_pickups WHERE PULocationID IS NOT NULL
)
SELECT message_id, pickup_location_id, pickup_ts,
  max(pickup_ts) OVER (zone RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS previous_pickup_ts,
  count(*) OVER (zone RANGE BETWEEN INTERVAL 3600 SECOND PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS last_hour_pickups,
  count(*) OVER (zone RANGE BETWEEN INTERVAL 608400 SECOND PRECEDING AND INTERVAL 604801 SECOND PRECEDING) AS week_ago_pickups
FROM timed WHERE pickup_ts IS NOT NULL WINDOW zone AS (PARTITION BY pickup_location_id ORDER BY pickup_ts)"""


def timed_pickups(messages: DataFrame) -> DataFrame:
    """Messages with a position and a valid pickup time, which is parsed to ``pickup_ts``."""
    timed = messages.withColumn("pickup_ts", parse_wallclock("pickup_datetime"))
    return (timed.filter(F.col("PULocationID").isNotNull() & F.col("pickup_ts").isNotNull())
            .withColumnRenamed("PULocationID", "pickup_location_id"))


def live_pickup_demand(messages: DataFrame) -> DataFrame:
    """For every timed message, its zone's pickup before and how many there were in the hour
    before, now and a week ago.

    A count over a span of time is the number of pickups before its end less the number before
    its start. So each second with pickups asks for the running count at four moments; the
    moments and the pickups are sorted together once per zone and day, however long the spans.
    """
    pickups = materialize(timed_pickups(messages).select("message_id", "pickup_location_id", "pickup_ts"))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    seconds = (pickups.withColumn("second", duration_seconds(epoch, "pickup_ts"))
               .groupBy("pickup_location_id", "second", "pickup_ts").agg(F.count(F.lit(1)).alias("pickups")))
    # (seconds back from the pickup, weight in the last hour's count, weight in the week-ago count)
    moments = [(0, 1, 0), (HOUR, -1, 0), (WEEK, 0, 1), (WEEK + HOUR, 0, -1)]
    asked = F.inline(F.array(*[
        F.struct((F.col("second") - back).alias("at"), F.lit(back).alias("back"), F.lit(now).alias("now"), F.lit(then).alias("then"),
                 (F.col("pickups") if back == 0 else F.lit(0).cast("long")).alias("added")) for back, now, then in moments]))
    points = materialize(seconds.select("pickup_location_id", "pickup_ts", asked)
                         .withColumn("day", F.floor(F.col("at") / (24 * HOUR))))
    counted = totals_before(points, ["pickup_location_id"], "day", ["at", "added"], {"before": F.col("added")},
                            {"previous_pickup_ts": F.when(F.col("back") == 0, F.col("pickup_ts"))})
    demand = counted.groupBy("pickup_location_id", "pickup_ts").agg(
        F.max(F.when(F.col("back") == 0, F.col("previous_pickup_ts"))).alias("previous_pickup_ts"),
        F.sum(F.col("before") * F.col("now")).alias("last_hour_pickups"),
        F.sum(F.col("before") * F.col("then")).alias("week_ago_pickups"))
    return pickups.join(demand, ["pickup_location_id", "pickup_ts"]).select(
        "message_id", "pickup_location_id", "pickup_ts", "previous_pickup_ts", "last_hour_pickups", "week_ago_pickups")
