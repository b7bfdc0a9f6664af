"""Alerts and bursts from the live feed of pickup messages.

Messages arrive as files, in the order in which the server received them. After every
micro-batch a small table holds, for each zone, all that later messages can still change;
it is stored under the batch's number beside the batch's results, so a batch that is run
again after a failure starts from the same table and replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.functions.timestamps import duration_seconds
from cabmeter.operators.relational import materialize
from cabmeter.plans.live import timed_pickups
from cabmeter.streaming.trips import overwrite_batch, run_stream

SILENCE_STATE = ("pickup_location_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, longest bigint, "
                 "alerted boolean, latest timestamp_ntz, batch_id int")
SILENCE_ALERTS = "pickup_location_id bigint, silent_since timestamp_ntz, alert_at timestamp_ntz, batch_id int"
BURSTS = "pickup_location_id bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, pickup_count bigint, batch_id int"

STREAM_SILENT_ZONES_SQL = """WITH heard AS (
  SELECT DISTINCT PULocationID AS zone, received_at FROM live_pickups WHERE PULocationID IS NOT NULL
), silences AS (
  SELECT zone, received_at, min(received_at) OVER (PARTITION BY zone) AS first_at,
         epoch(coalesce(lead(received_at) OVER (PARTITION BY zone ORDER BY received_at), (SELECT max(received_at) FROM live_pickups)))
           - epoch(received_at) AS lasts FROM heard
), limited AS (
  SELECT *, 2 * max(lasts) OVER (PARTITION BY zone ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS most FROM silences
)
SELECT zone AS pickup_location_id, received_at AS silent_since, received_at + to_seconds(most) AS alert_at FROM limited
WHERE lasts > most AND received_at >= first_at + INTERVAL 168 HOUR"""

STREAM_PICKUP_BURSTS_SQL = r"""WITH timed AS (
  SELECT PULocationID AS zone, received_at, CASE WHEN regexp_full_match(pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN CAST(try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS at_time FROM live_pickups
), counting AS (
  SELECT zone, at_time, coalesce(at_time - lag(at_time) OVER (PARTITION BY zone ORDER BY at_time) > INTERVAL 10 MINUTE, true) AS apart
  FROM timed WHERE zone IS NOT NULL AND received_at BETWEEN at_time - INTERVAL 1 HOUR AND at_time + INTERVAL 1 HOUR
), runs AS (
  SELECT *, sum(apart::INT) OVER (PARTITION BY zone ORDER BY at_time) AS run FROM counting
)
SELECT zone AS pickup_location_id, min(at_time) AS burst_start, max(at_time) AS burst_end, count(*) AS pickup_count
FROM runs GROUP BY zone, run HAVING count(*) >= 3"""


def message_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The messages of the files named ``live_pickups*`` in ``folder``, as they arrive."""
    path = f"{folder.rstrip('/')}/live_pickups*"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def _with_state(spark: SparkSession, messages: DataFrame, step: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
                state_schema: str, state_table: str, results_table: str, checkpoint: str, trigger_once: bool):
    """Run ``step`` on every micro-batch and the state after the one before; it returns the new state and results."""
    def write(batch: DataFrame, batch_id: int) -> None:
        held = spark.createDataFrame([], state_schema)
        if batch_id > 0:
            held = spark.read.schema(state_schema).parquet(state_table).filter(F.col("batch_id") == batch_id - 1)
        state, results = step(materialize(held.drop("batch_id")), batch)
        overwrite_batch(results, results_table, batch_id)
        overwrite_batch(state, state_table, batch_id)

    return run_stream(messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger_once)


def silences(state: DataFrame, batch: DataFrame, judged_after: int = 7 * 24 * 3600, times: int = 2) -> tuple[DataFrame, DataFrame]:
    """Each zone's new state, and alerts for silences that have become too long.

    The last message before the batch joins those in the batch, so a silence that spans
    batches is measured whole. The silence that is still going on lasts until the latest
    message of any zone; once it has raised an alert, ``alerted`` keeps it from another.
    """
    latest = F.greatest(batch.agg(F.max("received_at")).scalar(), state.agg(F.max("latest")).scalar())
    heard = (batch.filter(F.col("PULocationID").isNotNull())
             .select(F.col("PULocationID").alias("pickup_location_id"), F.col("received_at").alias("at")).distinct())
    known = state.select("pickup_location_id", F.col("last_at").alias("at"), "first_at", "longest", "alerted")
    zone = Window.partitionBy("pickup_location_id")
    by_time = zone.orderBy("at", F.col("first_at").isNull())
    # A message of the same second as the last known one adds a silence of no length, which changes nothing.
    spans = (known.unionByName(heard, allowMissingColumns=True)
             .withColumn("next_at", F.lead("at").over(by_time))
             .withColumn("finished", duration_seconds("at", "next_at"))
             .withColumn("lasts", F.coalesce("finished", duration_seconds("at", latest)))
             .withColumn("first_at", F.coalesce(F.max("first_at").over(zone), F.min("at").over(zone)))
             .withColumn("most", times * F.greatest(F.max("longest").over(zone),
                                                    F.max("finished").over(by_time.rowsBetween(Window.unboundedPreceding, -1))))
             .withColumn("due", F.coalesce((F.col("lasts") > F.col("most"))
                                           & (duration_seconds("first_at", "at") >= judged_after), F.lit(False))))
    spans = materialize(spans)
    alerts = spans.filter(F.col("due") & ~F.coalesce("alerted", F.lit(False))).select(
        "pickup_location_id", F.col("at").alias("silent_since"), (F.col("at") + F.make_dt_interval(secs=F.col("most"))).alias("alert_at"))
    new_state = spans.groupBy("pickup_location_id").agg(
        F.first("first_at").alias("first_at"), F.max("at").alias("last_at"), F.greatest(F.max("longest"), F.max("finished")).alias("longest"),
        F.bool_or(F.col("next_at").isNull() & F.col("due")).alias("alerted")).withColumn("latest", latest)
    return new_state, alerts


def stream_silent_zones(spark: SparkSession, messages: DataFrame, state_table: str, alerts_table: str, checkpoint: str,
                        trigger_once: bool = True):
    """Alert once when a zone has sent nothing for over twice its longest silence so far."""
    return _with_state(spark, messages, silences, SILENCE_STATE, state_table, alerts_table, checkpoint, trigger_once)


def _joined_runs(runs: DataFrame, gap: int) -> DataFrame:
    """Runs of pickups, with those at most ``gap`` seconds apart made one."""
    by_start = Window.partitionBy("pickup_location_id").orderBy("burst_start", "burst_end")
    reached = F.max("burst_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(duration_seconds(reached, "burst_start") > gap, F.lit(True)).cast("int")
    return (runs.withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("pickup_location_id", "run")
            .agg(F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("pickup_count").alias("pickup_count"))
            .drop("run"))


def _bursts(gap: int, lateness: int, least: int):
    def step(state: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        late: Column = F.abs(duration_seconds("pickup_ts", "received_at"))
        pickups = (timed_pickups(batch).filter(late <= lateness).groupBy("pickup_location_id", F.col("pickup_ts").alias("burst_start"))
                   .agg(F.count(F.lit(1)).alias("pickup_count")).withColumn("burst_end", F.col("burst_start")))
        latest = batch.agg(F.max("received_at")).scalar()
        runs = materialize(_joined_runs(state.unionByName(pickups), gap)
                           .withColumn("over", duration_seconds("burst_end", latest) > lateness + gap))
        return runs.filter(~F.col("over")).drop("over"), runs.filter(F.col("over") & (F.col("pickup_count") >= least)).drop("over")

    return step


def stream_pickup_bursts(spark: SparkSession, messages: DataFrame, open_table: str, bursts_table: str, checkpoint: str,
                         gap_minutes: int = 10, lateness_minutes: int = 60, least: int = 3, trigger_once: bool = True):
    """Runs of at least ``least`` pickups in a zone, each at most ``gap_minutes`` after the one before.

    Messages received more than ``lateness_minutes`` before or after their pickup time are
    dropped, so a run that ended longer ago than lateness and gap is final and goes to
    ``bursts_table``; the others wait in ``open_table``, where a late message may still join two.
    """
    return _with_state(spark, messages, _bursts(60 * gap_minutes, 60 * lateness_minutes, least), BURSTS,
                       open_table, bursts_table, checkpoint, trigger_once)


def read_bursts(spark: SparkSession, open_table: str, bursts_table: str, least: int = 3) -> DataFrame:
    """Every burst so far: the final ones, and those that were open after the last micro-batch."""
    still_open = spark.read.schema(BURSTS).parquet(open_table)
    last = spark.read.schema(BURSTS).parquet(open_table).agg(F.max("batch_id")).scalar()
    now_open = still_open.filter((F.col("batch_id") == last) & (F.col("pickup_count") >= least))
    return spark.read.schema(BURSTS).parquet(bursts_table).unionByName(now_open).drop("batch_id")
