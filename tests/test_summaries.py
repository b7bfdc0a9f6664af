"""Answers from stored monthly summaries against exact ones over the trips."""

import bisect

from pyspark.sql import functions as F

from cabmeter import jobs
from cabmeter.plans import summaries


def test_every_period(spark, data_root, scratch):
    rows = jobs.trips(spark, f"{data_root}/sf0.01").filter(F.year("pickup_ts") == 2023).select(
        "service", F.month("pickup_ts"), "pickup_location_id", "dropoff_location_id", "fare_amount").collect()
    got = jobs.trip_summary_any_period(spark, f"{data_root}/sf0.01", f"{scratch}/s").collect()
    assert len(got) == 2 * 78
    for r in got:
        first, last = int(r.first_month[5:]), int(r.last_month[5:])
        held = [t for t in rows if t[0] == r.service and first <= t[1] <= last]
        pairs, fares, n = len({t[2:4] for t in held}), sorted(t[4] for t in held), len(held)
        assert r.trip_count == n and abs(r.zone_pairs - pairs) <= max(2, 0.05 * pairs)
        for fare, share in ((r.median_fare, 0.5), (r.p90_fare, 0.9)):
            low, high, most = bisect.bisect_left(fares, fare) + 1, bisect.bisect_right(fares, fare), max(1, 0.02 * n)
            assert low <= high and low - most <= share * n <= high + most


def test_one_month_is_replaced(spark, data_root, scratch):
    trips = jobs.trips(spark, f"{data_root}/sf0.001").filter(F.year("pickup_ts") == 2023)
    table = f"{scratch}/s"
    summaries.store_summaries(trips, table)
    before = {tuple(r)[:3]: r.trip_count for r in summaries.summaries_of_all_periods(spark, table).collect()}
    march = trips.filter((F.month("pickup_ts") == 3) & (F.col("service") == "yellow"))
    summaries.store_summaries(march.unionAll(march), table)
    after = {tuple(r)[:3]: r.trip_count for r in summaries.summaries_of_all_periods(spark, table).collect()}
    assert after["yellow", "2023-03", "2023-03"] == 2 * before["yellow", "2023-03", "2023-03"]
    assert ("green", "2023-03", "2023-03") not in after and after["green", "2023-04", "2023-12"] == before["green", "2023-04", "2023-12"]
