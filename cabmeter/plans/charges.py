"""Compares what trips charged with the items that make up the charge."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.operators.relational import union_tagged

ITEMS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge")
OWN_ITEMS = {"yellow": ("airport_fee",), "green": ("ehail_fee",)}
HALF_CENT = 0.005

_SQL_AMOUNT = "CASE WHEN isfinite({0}) THEN {0} ELSE 0 END"
_SQL_PARTS = " UNION ALL ".join(
    f"SELECT '{service}' AS service, payment_type, {_SQL_AMOUNT.format('total_amount')} AS charged, "
    + " + ".join(_SQL_AMOUNT.format(f"CAST({item} AS DOUBLE)") for item in (*ITEMS, *own)) + f" AS itemised FROM {service}_trips"
    for service, own in OWN_ITEMS.items())
TRIP_CHARGE_AUDIT_SQL = f"""SELECT service, payment_type, count(*) AS trip_count,
  count(*) FILTER (WHERE abs(charged - itemised) > {HALF_CENT}) AS mismatch_count,
  sum(charged) AS charged_total, sum(itemised) AS itemised_total FROM ({_SQL_PARTS}) GROUP BY ALL"""


def amount(name: str) -> Column:
    """A money column as double; NULL, NaN and infinite values count as 0."""
    value = F.col(name).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value).otherwise(F.lit(0.0))


def _charges(service: str) -> tuple[Column, Column]:
    return amount("total_amount"), reduce(Column.__add__, [amount(item) for item in (*ITEMS, *OWN_ITEMS[service])])


def mismatched_charges(raw: DataFrame, service: str) -> DataFrame:
    """The raw rows whose total differs from the sum of its items by more than half a cent, as they are."""
    charged, itemised = _charges(service)
    return raw.filter(F.abs(charged - itemised) > HALF_CENT)


def trip_charge_audit(raw_tables: Mapping[str, DataFrame], follow_up: str) -> DataFrame:
    """Trips, mismatches and both totals per service and payment type.

    The mismatched raw rows are written, every column unchanged, to one Parquet table per
    service in the folder ``follow_up``; rows already there are replaced. The summary reads
    only the money columns.
    """
    parts = {}
    for service, raw in raw_tables.items():
        mismatched_charges(raw, service).write.mode("overwrite").parquet(f"{follow_up.rstrip('/')}/{service}")
        charged, itemised = _charges(service)
        parts[service] = raw.select(F.col("payment_type").cast("bigint").alias("payment_type"),
                                    charged.alias("charged"), itemised.alias("itemised"))
    return union_tagged(parts).groupBy("service", "payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.abs(F.col("charged") - F.col("itemised")) > HALF_CENT).alias("mismatch_count"),
        F.sum("charged").alias("charged_total"), F.sum("itemised").alias("itemised_total"))
