"""Finds the weeks in which a zone's demand moved to a lasting new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What another level must gain in fit to be worth having.
PRICE = 12.0


def level_starts(counts: np.ndarray, price: float = PRICE) -> list[int]:
    """Where the levels begin that explain a series of counts best.

    A level from week i to j with s trips costs ``price - 2 s ln(s / weeks)``. The best split of
    the weeks from i on is found from those of all later weeks. Of equally good splits the one
    with fewest levels counts, then the one whose levels begin earliest.
    """
    n = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts, dtype=float)])
    cost, levels, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        trips, weeks = sums[i + 1:] - sums[i], np.arange(1, n - i + 1)
        total = price - 2 * trips * np.log(np.maximum(trips, 1) / np.where(trips > 0, weeks, 1)) + cost[i + 1:]
        equal = np.flatnonzero(total <= total.min() + 1e-9 * max(1.0, abs(total.min())))
        best = equal[np.argmin(levels[i + 1:][equal])]
        cost[i], levels[i], following[i] = total[best], 1 + levels[i + 1 + best], i + 1 + best
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = [level_starts(np.array(counts)) for counts in batch["counts"].to_pylist()]
        bounds = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in starts])]).astype(np.int32))
        flat = pa.array([week for s in starts for week in s], pa.int32())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(bounds, flat)], names=[*batch.schema.names, "starts"])


def zone_demand_shifts(trips: DataFrame, first_monday: str = "2023-01-02", weeks: int = 52) -> DataFrame:
    """The levels of weekly pickups per service and zone, each with its change from the level before.

    Trips are counted per week first, so a zone comes down to one row of ``weeks`` numbers.
    """
    week = F.floor(F.datediff("pickup_ts", F.lit(first_monday)) / 7).cast("int")
    counts = (trips.withColumn("week", week).filter(F.col("week").between(0, weeks - 1))
              .groupBy("service", "pickup_location_id", "week").agg(F.count(F.lit(1)).alias("n")))
    by_week = counts.groupBy("service", "pickup_location_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("n"))
    series = by_week.select("service", "pickup_location_id", F.transform(
        F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.coalesce(F.try_element_at("n", w), F.lit(0).cast("long"))).alias("counts"))
    split = series.mapInArrow(_split, "service string, pickup_location_id int, counts array<bigint>, starts array<int>")
    levels = split.select("service", "pickup_location_id", "counts", F.posexplode("starts").alias("level", "start"),
                          F.concat("starts", F.array(F.lit(weeks))).alias("bounds"))
    length = (F.element_at("bounds", F.col("level") + 2) - F.col("start")).cast("int")
    sized = levels.withColumn("weeks", length).withColumn(
        "trip_count", F.aggregate(F.slice("counts", F.col("start") + 1, F.col("weeks")), F.lit(0).cast("long"), lambda a, b: a + b))
    mean = F.col("trip_count") / F.col("weeks")
    before = F.lag("weekly_mean").over(Window.partitionBy("service", "pickup_location_id").orderBy("start"))
    return (sized.withColumn("weekly_mean", mean).withColumn("change", F.col("weekly_mean") - before)
            .select("service", "pickup_location_id", F.date_add(F.lit(first_monday).cast("date"), 7 * F.col("start")).alias("first_week"),
                    "weeks", "trip_count", "weekly_mean", "change"))
