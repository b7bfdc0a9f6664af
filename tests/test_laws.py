"""Laws the analyses must keep on the shared tables, and parsing against brute force."""

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabmeter import jobs
from cabmeter.functions.timestamps import parse_wallclock
from cabmeter.operators.ordering import row_index, sample_exact
from cabmeter.plans import cleaning, fares


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def _by(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_outcomes_partition_raw_rows(spark, data_dir):
    raw = {svc: df.count() for svc, df in jobs.raw_tables(spark, data_dir).items()}
    outcomes = jobs.reject_reason_counts(spark, data_dir).groupBy("service").agg(F.sum("trip_count").alias("n"))
    assert _by(outcomes, "service", "n") == raw
    normalized = _by(jobs.normalize_trips(spark, data_dir).groupBy("service").count(), "service", "count")
    assert normalized == raw
    clean = _by(jobs.clean_trips(spark, data_dir).groupBy("service").count(), "service", "count")
    rejected = _by(jobs.rejected_trips(spark, data_dir).groupBy("service").count(), "service", "count")
    assert {s: clean[s] + rejected.get(s, 0) for s in raw} == raw


def test_counts_sum_to_trips(spark, data_dir):
    trips = jobs.clean_trips(spark, data_dir)
    total = _by(trips.groupBy("service").count(), "service", "count")
    for name in ("pickup_borough_counts", "dropoff_borough_counts", "daily_trip_counts",
                 "distance_histogram", "duration_histogram", "passenger_share"):
        sums = getattr(jobs, name)(spark, data_dir).groupBy("service").agg(F.sum("trip_count").alias("n"))
        assert _by(sums, "service", "n") == total, name
    shares = jobs.passenger_share(spark, data_dir).groupBy("service").agg(F.sum("percent_pass_count").alias("p"))
    assert all(abs(v - 100.0) < 1e-9 for v in _by(shares, "service", "p").values())
    flows = jobs.borough_flow_matrix(spark, data_dir).groupBy("service").agg(F.sum("percent_of_service").alias("p"))
    assert all(abs(v - 100.0) < 1e-9 for v in _by(flows, "service", "p").values())
    months = jobs.monthly_service_counts(spark, data_dir).agg(F.sum("total_trips")).first()[0]
    assert months == sum(total.values())
    assert jobs.enrich_zones(spark, data_dir).count() == sum(total.values())


def test_cleaning_is_idempotent(spark, data_dir):
    trips = jobs.clean_trips(spark, data_dir)
    again = cleaning.reclean(trips)
    assert trips.exceptAll(again).count() == 0 and again.exceptAll(trips).count() == 0


def test_repeats_are_exact_with_a_crowded_row(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 200)
    # Made-up rows: one with 900 copies, whose fare is either zero, 50 pairs and 1,000 single ones.
    rows = ([(None, float("nan"), 0.0), (None, float("nan"), -0.0)] * 450
            + [(f"pair {i}", None, 1.0) for i in range(50)] * 2 + [(f"single {i}", 1.0, None) for i in range(1000)])
    raw = spark.createDataFrame(rows, "flag string, distance double, fare double").repartition(5)
    got = cleaning.duplicate_trip_summary({"yellow": raw, "green": raw.limit(0)}).collect()
    assert sorted(map(tuple, got)) == [("green", 0, 0, 0, 0), ("yellow", 2000, 1051, 51, 949)]


def test_row_index_is_dense_and_ordered(spark, data_dir):
    fpm = jobs.fare_per_mile(spark, data_dir)
    ranked = fares.fare_per_mile_ranked(fpm).orderBy("row_index").collect()
    assert [r.row_index for r in ranked] == list(range(len(ranked)))
    keys = [(r.fare_per_mile is None, r.fare_per_mile or 0.0, r.fare_amount, r.trip_distance) for r in ranked]
    assert keys == sorted(keys)


def test_row_index_with_many_equal_keys(spark):
    # Made-up rows: a third of them share one key, the rest are distinct.
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"))
    ranked = row_index(df.repartition(5), [F.col("k")]).orderBy("row_index").collect()
    assert [r.row_index for r in ranked] == list(range(3000))
    assert [r.k for r in ranked] == sorted(r.k for r in df.collect())


def test_sample_exact_size_and_partition_independence(spark, data_dir):
    fpm = jobs.fare_per_mile(spark, data_dir)
    n = fpm.count()
    first = sample_exact(fpm, 0.5, 1)
    second = sample_exact(fpm.repartition(7), 0.5, 1)
    expected = round(n * 0.5)
    assert first.count() == expected
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert first.exceptAll(fpm).count() == 0
    assert sample_exact(fpm, 0.5, 2).exceptAll(first).count() > 0


def test_sample_keeps_multiplicity(spark):
    # Made-up rows: every value three times.
    df = spark.range(40).select((F.col("id") % 13).alias("v"))
    sample = sample_exact(df, 0.5, 3)
    assert sample.count() == 20
    counts = {r.v: r["count"] for r in sample.groupBy("v").count().collect()}
    full = {r.v: r["count"] for r in df.groupBy("v").count().collect()}
    assert all(counts[v] <= full[v] for v in counts)


def _brute_parse(text):
    if text is None or len(text) != 19:
        return None
    if not all(text[i].isdigit() for i in (0, 1, 2, 3, 5, 6, 8, 9, 11, 12, 14, 15, 17, 18)):
        return None
    if text[4] != "-" or text[7] != "-" or text[10] != " " or text[13] != ":" or text[16] != ":":
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


texts = st.one_of(
    st.none(),
    st.builds(lambda y, mo, d, h, mi, s, sep: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 60), st.integers(0, 60), st.sampled_from([" ", " ", "T", "  "])),
    st.text(alphabet="0123456789-: T.", max_size=22),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_parse_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.t for r in df.select(parse_wallclock("s").alias("t")).collect()]
    assert got == [_brute_parse(v) for v in values]


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs tables")
def test_top_k_ties_are_total(spark, data_dir):
    top = jobs.top_zone_pairs(spark, data_dir).collect()
    for svc in {r.service for r in top}:
        ranks = sorted(r.rank for r in top if r.service == svc)
        assert ranks == list(range(1, len(ranks) + 1))


def test_dataset_profile_against_counts(spark, data_dir):
    raw = jobs.raw_tables(spark, data_dir)
    clean = _by(jobs.clean_trips(spark, data_dir).groupBy("service").count(), "service", "count")
    profile = {r.service: r for r in jobs.dataset_profile(spark, data_dir).collect()}
    assert set(profile) == set(raw)
    for svc, table in raw.items():
        row = profile[svc]
        assert row.raw_rows == table.count()
        assert row.trip_count == clean[svc]
        assert row.column_count == len(table.columns) + 6
        for col in table.columns + ["pickup_borough", "dropoff_service_zone"]:
            assert col in row.schema_ddl


def test_sample_with_a_hot_duplicate(spark):
    # Made-up rows: a third of them are one repeated row.
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("v"))
    full = {r.v: r["count"] for r in df.groupBy("v").count().collect()}
    for seed in (1, 2, 3):
        sample = sample_exact(df, 0.5, seed)
        assert sample.count() == 1500
        got = {r.v: r["count"] for r in sample.groupBy("v").count().collect()}
        assert all(got[v] <= full[v] for v in got)
        again = sample_exact(df.repartition(5), 0.5, seed)
        assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0


def test_times_end_where_their_text_ends(spark):
    from cabmeter.functions.timestamps import parse_wallclock

    texts = ["2023-01-01 00:00:00", "2023-01-01 00:00:00\n", "2023-01-01 00:00:00\r\n", "\n2023-01-01 00:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_wallclock("t").isNotNull().alias("ok"))
    assert [r.ok for r in rows.collect()] == [True, False, False, False]
