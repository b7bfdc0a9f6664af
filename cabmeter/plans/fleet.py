"""How many cabs the trips need: trips under way at once, cabs per zone, trips that could share one.

All three sweep over the starts and ends of trips in order of time. Starts and ends are
first counted per second, so a day never holds more than 86,400 rows of a service (and
zone), and the sweep goes day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.timestamps import duration_seconds
from cabmeter.operators.relational import materialize
from cabmeter.operators.running import totals_before
from cabmeter.plans.cleaning import ASSESSED_SQL
from cabmeter.plans.zones import ENRICHED_SQL

# The level after every start, end and midnight, from one running sum per service.
PEAK_TRIPS_UNDER_WAY_SQL = f"""WITH {ASSESSED_SQL}, moving AS (
  SELECT * FROM clean WHERE dropoff_ts > pickup_ts
), events AS (
  SELECT service, pickup_ts AS moment, 1 AS step FROM moving
  UNION ALL SELECT service, dropoff_ts, -1 FROM moving
  UNION ALL SELECT DISTINCT service, unnest(generate_series(date_trunc('day', pickup_ts), dropoff_ts, INTERVAL 1 DAY)), 0 FROM moving
), levels AS (
  SELECT service, moment, sum(sum(step)) OVER (PARTITION BY service ORDER BY moment) AS under_way FROM events GROUP BY service, moment
)
SELECT service, CAST(moment AS DATE) AS trip_date, CAST(under_way AS BIGINT) AS peak_trips, moment AS peak_at FROM levels
WHERE under_way > 0 QUALIFY row_number() OVER (PARTITION BY service, CAST(moment AS DATE) ORDER BY under_way DESC, moment) = 1"""

CABS_NEEDED_BY_ZONE_SQL = f"""WITH {ASSESSED_SQL}, ends AS (
  SELECT service, pickup_ts AS moment, pickup_location_id AS location_id, 1 AS p, 0 AS d FROM clean WHERE dropoff_ts > pickup_ts
  UNION ALL SELECT service, dropoff_ts, dropoff_location_id, 0, 1 FROM clean WHERE dropoff_ts > pickup_ts
), missing AS (
  SELECT service, CAST(moment AS DATE) AS trip_date, location_id, sum(p) AS p, sum(d) AS d,
         sum(sum(p - d)) OVER (PARTITION BY service, CAST(moment AS DATE), location_id ORDER BY moment) AS short FROM ends
  GROUP BY service, moment, location_id
)
SELECT service, trip_date, location_id, sum(p)::BIGINT AS pickups, sum(d)::BIGINT AS dropoffs,
       greatest(max(short), 0)::BIGINT AS cabs_at_start, (greatest(max(short), 0) - sum(p) + sum(d))::BIGINT AS cabs_at_end
FROM missing GROUP BY ALL"""

SHAREABLE_TRIPS_SQL = f"""WITH {ENRICHED_SQL}, placed AS (
  SELECT DISTINCT * FROM enriched
  WHERE pickup_borough NOT IN ('Unknown', 'N/A') AND dropoff_borough NOT IN ('Unknown', 'N/A')
), ordered AS (
  SELECT *, row_number() OVER route AS place,
         coalesce(pickup_ts - lag(pickup_ts) OVER route > INTERVAL 10 MINUTE, true) AS apart FROM placed
  WINDOW route AS (PARTITION BY service, pickup_location_id, dropoff_location_id ORDER BY pickup_ts, dropoff_ts, trip_distance, fare_amount)
), chains AS (
  SELECT *, place - max(CASE WHEN apart THEN place END) OVER (
    PARTITION BY service, pickup_location_id, dropoff_location_id ORDER BY place) AS link FROM ordered
)
SELECT service, pickup_location_id, dropoff_location_id, min(pickup_ts) AS first_pickup_ts,
       max(pickup_ts) AS second_pickup_ts, min(trip_distance) AS saved_miles
FROM chains GROUP BY service, pickup_location_id, dropoff_location_id, place - link % 2 HAVING count(*) = 2"""


def _starts_and_ends(trips: DataFrame) -> DataFrame:
    """A row with time, location and +1 or -1 for both ends of every trip that takes some time."""
    start = F.struct(F.col("pickup_ts").alias("at"), F.col("pickup_location_id").alias("location_id"), F.lit(1).alias("step"))
    end = F.struct(F.col("dropoff_ts").alias("at"), F.col("dropoff_location_id").alias("location_id"), F.lit(-1).alias("step"))
    return trips.filter(F.col("dropoff_ts") > F.col("pickup_ts")).select("service", F.inline(F.array(start, end)))


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per service and date, the greatest number of trips under way at one moment and the first such moment.

    A trip is under way from its pickup up to, not including, its dropoff, on every date in
    between. Each date is swept by itself, counting from 0; how many trips it starts with is
    the running sum of the net counts of the dates before. Dates on which trips are under way
    but none starts or ends are filled in.
    """
    seconds = (_starts_and_ends(trips).groupBy("service", "at").agg(F.sum("step").alias("step"))
               .withColumn("trip_date", F.to_date("at")))
    so_far = Window.partitionBy("service", "trip_date").orderBy("at")
    level = seconds.withColumn("level", F.sum("step").over(so_far))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    days = level.groupBy("service", "trip_date").agg(
        F.sum("step").alias("net"), F.min("at").alias("first_at"),
        F.max("level").alias("high"), F.min_by("at", F.struct(-F.col("level"), "at")).alias("high_at"))
    # Before the day's first event the level is that of the day's start, unless the event falls on midnight.
    at_start = (F.col("first_at") > midnight) & (F.col("high") <= 0)
    by_date = Window.partitionBy("service").orderBy("trip_date")
    carried = F.coalesce(F.sum("net").over(by_date.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    swept = days.select("service", "trip_date", (carried + F.when(at_start, 0).otherwise(F.col("high"))).alias("peak_trips"),
                        F.when(at_start, midnight).otherwise(F.col("high_at")).alias("peak_at"),
                        (carried + F.col("net")).alias("left_over"), F.lead("trip_date").over(by_date).alias("next_date"))
    quiet = F.when((F.col("left_over") > 0) & (F.datediff("next_date", "trip_date") > 1),
                   F.transform(F.sequence(F.date_add("trip_date", 1), F.date_sub("next_date", 1)),
                               lambda day: F.struct(day.alias("trip_date"), F.col("left_over").alias("peak_trips"),
                                                    day.cast("timestamp_ntz").alias("peak_at"))))
    own = F.array(F.struct("trip_date", "peak_trips", "peak_at"))
    return (swept.select("service", F.inline(F.concat(own, F.coalesce(quiet, F.slice(own, 1, 0)))))
            .filter(F.col("peak_trips") > 0))


def cabs_needed_by_zone(trips: DataFrame) -> DataFrame:
    """Per service, date and location, how many cabs must wait there at midnight for every trip to start.

    Cabs move only with trips, so the need is the most by which pickups have exceeded dropoffs
    at any second of the date; cabs dropped off in a second can leave in the same one.
    """
    seconds = _starts_and_ends(trips).groupBy("service", "location_id", "at").agg(
        F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("pickups"), F.count_if(F.col("step") < 0).alias("dropoffs"))
    so_far = Window.partitionBy("service", "trip_date", "location_id").orderBy("at")
    short = seconds.withColumn("trip_date", F.to_date("at")).withColumn("short", F.sum("step").over(so_far))
    return (short.groupBy("service", "trip_date", "location_id")
            .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"),
                 F.greatest(F.max("short"), F.lit(0)).alias("cabs_at_start"))
            .withColumn("cabs_at_end", F.col("cabs_at_start") - F.col("pickups") + F.col("dropoffs")))


def shareable_trips(enriched: DataFrame, minutes: int = 10) -> DataFrame:
    """Pairs of trips on one route, picked up at most ``minutes`` apart, that could have shared a cab.

    In order of pickup, trips form chains in which each follows the one before closely enough;
    the first and second of a chain share, then the third and fourth, and so on, which gives as
    many pairs as any pairing can. Places in the chains are counted day by day, with what
    earlier days leave carried over, so a busy route is not one task's work.
    """
    named = [~F.col(f"{end}_borough").isin("Unknown", "N/A") for end in ("pickup", "dropoff")]
    route = ["service", "pickup_location_id", "dropoff_location_id"]
    columns = [*route, "pickup_ts", "dropoff_ts", "trip_distance", "fare_amount"]
    rows = materialize(enriched.filter(named[0] & named[1]).distinct().select(*columns)
                       .withColumn("day", F.to_date("pickup_ts")).withColumn("tie", F.monotonically_increasing_id()))
    order = ["pickup_ts", "dropoff_ts", "trip_distance", "fare_amount", "tie"]
    placed = totals_before(rows, route, "day", order, {"place": F.lit(1)}, {"previous_ts": F.col("pickup_ts")})
    apart = F.col("previous_ts").isNull() | (duration_seconds("previous_ts", "pickup_ts") > 60 * minutes)
    placed = materialize(placed.withColumn("begins", F.when(apart, F.col("place"))))
    chained = totals_before(placed, route, "day", order, maxima={"chain": F.col("begins")})
    chain = F.coalesce("begins", "chain")
    pair = F.col("place") - (F.col("place") - chain) % 2
    return (chained.groupBy(*route, pair.alias("pair"))
            .agg(F.min("pickup_ts").alias("first_pickup_ts"), F.max("pickup_ts").alias("second_pickup_ts"),
                 F.min("trip_distance").alias("saved_miles"), F.count(F.lit(1)).alias("trips"))
            .filter(F.col("trips") == 2).drop("pair", "trips"))
