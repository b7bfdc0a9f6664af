"""Levels of weekly demand against every possible split, and on planted shifts."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from cabmeter.plans.shifts import level_starts, zone_demand_shifts


def test_best_of_all_splits():
    draw = random.Random(9)
    for _ in range(60):
        counts = [draw.choice([0, 1, 3, 30, 31, 60]) for _ in range(9)]

        def cost(starts):
            parts = [counts[a:b] for a, b in zip(starts, [*starts[1:], len(counts)])]
            return sum(12 - (2 * sum(p) * math.log(sum(p) / len(p)) if sum(p) else 0) for p in parts)

        splits = [[0, *rest] for k in range(9) for rest in itertools.combinations(range(1, 9), k)]
        best = min(map(cost, splits))
        assert level_starts(np.array(counts)) == min((s for s in splits if cost(s) < best + 1e-7), key=lambda s: (len(s), s))


def test_planted_shifts(spark):
    # Made up for the test: zone 1 triples in week 20, zone 2 stays level, zone 3 has a single trip.
    weeks = spark.range(52).select(F.col("id").cast("int").alias("week"))
    trips = weeks.select("week", F.explode(F.sequence(F.lit(1), F.when(F.col("week") < 20, 10).otherwise(30))), F.lit(1).alias("zone"))
    trips = trips.union(weeks.select("week", F.explode(F.sequence(F.lit(1), F.lit(25))), F.lit(2))).union(weeks.where("week = 51").select("week", F.lit(1), F.lit(3)))
    trips = trips.select(F.lit("green").alias("service"), F.col("zone").alias("pickup_location_id"),
                         F.expr("timestamp_ntz '2023-01-08 23:59:59' + make_dt_interval(7 * week)").alias("pickup_ts"))
    got = {(r.pickup_location_id, str(r.first_week)): tuple(r)[3:] for r in zone_demand_shifts(trips).collect()}
    assert got[1, "2023-01-02"] == (20, 200, 10.0, None) and got[1, "2023-05-22"] == (32, 960, 30.0, 20.0)
    assert got[2, "2023-01-02"] == (52, 1300, 25.0, None) and len(got) == 4
    assert zone_demand_shifts(trips.limit(0)).count() == 0
