"""Sweeps over trips against plain counts, with trips that last for days."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cabmeter.plans import charges, fleet, zones
from cabmeter.schema import TRIP_SCHEMA

START = dt.datetime(2023, 3, 1)


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: busy minutes around midnight, trips over several days, none and negative durations."""
    draw = random.Random(2)
    out = []
    for _ in range(400):
        pickup = START + dt.timedelta(days=draw.choice([0, 1, 1, 2, 9]), minutes=draw.choice([0, 1, 5, 1435, 1438, 720, draw.randrange(1440)]))
        lasts = draw.choice([0, -5, 1, 2, 5, 20, 1440, 60 * 70, 60 * 24 * 5])
        out.append((draw.choice(["yellow", "green"]), pickup, pickup + dt.timedelta(minutes=lasts), draw.choice([None, 1, 2]),
                    float(draw.randrange(5)), draw.choice([1, 2]), draw.choice([1, 3]), float(draw.randrange(3))))
    return out + out[:5]


@pytest.fixture(scope="module")
def trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA).repartition(5)


def test_peak_trips_under_way(trips, rows):
    want = {}
    for service in ("yellow", "green"):
        moving = [(r[1], r[2]) for r in rows if r[0] == service and r[2] > r[1]]
        for day in (START + dt.timedelta(days=d) for d in range(20)):
            moments = sorted({day, *(start for start, _ in moving if start.date() == day.date())})
            level = {m: sum(start <= m < end for start, end in moving) for m in moments}
            if max(level.values()):
                want[service, day.date()] = (max(level.values()), next(m for m in moments if level[m] == max(level.values())))
    got = {(r.service, r.trip_date): (r.peak_trips, r.peak_at) for r in fleet.peak_trips_under_way(trips).collect()}
    assert got == want and any(at == dt.datetime.combine(day, dt.time()) for (_, day), (_, at) in want.items())


def test_cabs_needed_by_zone(trips, rows):
    ends = defaultdict(list)
    for service, start, end, _, _, source, target, _ in rows:
        if end > start:
            ends[service, start.date(), source].append((start, 1))
            ends[service, end.date(), target].append((end, 0))
    got = {(r.service, r.trip_date, r.location_id): r for r in fleet.cabs_needed_by_zone(trips).collect()}
    assert got.keys() == ends.keys()
    for key, events in ends.items():
        waiting = need = 0
        for _, leaves in sorted(events):
            waiting += -1 if leaves else 1
            need = max(need, -waiting)
        assert (got[key].cabs_at_start, got[key].cabs_at_end) == (need, need + waiting)


def test_shareable_trips(spark, trips, rows):
    lookup = spark.createDataFrame([(1, "A", "a", "x"), (2, "B", "b", "x"), (3, "A", "c", "x")], "LocationID long, Borough string, Zone string, service_zone string")
    want = Counter()
    routes = defaultdict(set)
    for row in rows:
        routes[row[0], row[5], row[6]].add(row)
    for route, held in routes.items():
        waiting = None
        for row in sorted(held, key=lambda r: (r[1], r[2], r[4], r[7])):
            if waiting and row[1] - waiting[1] <= dt.timedelta(minutes=10):
                want[(*route, waiting[1], row[1], min(waiting[4], row[4]))] += 1
                waiting = None
            else:
                waiting = row
    got = Counter(map(tuple, fleet.shareable_trips(zones.enrich_zones(trips, lookup)).collect()))
    assert got == want and len(want) > 30


def test_no_trips(trips):
    for sweep in (fleet.peak_trips_under_way, fleet.cabs_needed_by_zone):
        assert sweep(trips.limit(0)).count() == 0


def test_charges_with_odd_amounts(spark, scratch):
    nan, inf = float("nan"), float("inf")
    amounts = [(1, 10.0, 10.0, None), (1, 10.0, 9.0, nan), (1, 10.0, 9.0, 1.0), (1, nan, 0.0, inf), (None, -5.0, -5.0, -inf), (None, None, 2.0, None)]
    rows = spark.createDataFrame(amounts, "payment_type long, total_amount double, fare_amount double, tip_amount double")
    for name in ("extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee"):
        rows = rows.withColumn(name, F.lit(None).cast("double"))
    got = {r.payment_type: tuple(r)[2:] for r in charges.trip_charge_audit({"yellow": rows}, scratch).collect()}
    assert got == {1: (4, 1, 30.0, 29.0), None: (2, 1, -5.0, -3.0)}
    written = spark.read.parquet(f"{scratch}/yellow")
    assert written.columns == rows.columns and sorted(r.fare_amount for r in written.collect()) == [2.0, 9.0]
