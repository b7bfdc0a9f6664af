"""Month-by-month loads of labelled trips into a table partitioned by service and month.

Every load writes its months to files of its own and then publishes a new version of the
table: a small file that names, for each month, the load that holds it. Readers follow the
latest version, so a load shows up whole or not at all, wherever it may stop, and reloading
a month replaces it without touching the others. Files of replaced months stay until the
table's owner removes them.

A table's folder::

    load=<id>/service=<service>/pickup_month=<month>/*.parquet
    _versions/<number>          lines of "<month> <load id>"
"""

from __future__ import annotations

import calendar as _cal
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.timestamps import year_month_text
from cabmeter.operators.relational import count_by
from cabmeter.plans import cleaning, zones
from cabmeter.plans.zones import ENRICHED_SQL
from cabmeter.schema import ENRICHED_COLUMNS, TRIP_SCHEMA, ZONE_LABELS
from cabmeter.sources.storage import list_names, publish_text, read_text

PARTITION_COLUMNS = ("service", "pickup_month")
COLUMNS = [f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA.fields] + [
    f"{end}_{label} string" for end in ("pickup", "dropoff") for label in ZONE_LABELS]

# Trips per service and month after loading every month of 2023.
MONTHLY_TRIP_LOAD_SQL = f"""WITH {ENRICHED_SQL}
SELECT service, strftime(pickup_ts, '%Y-%m') AS pickup_month, count(*) AS trip_count
FROM enriched WHERE year(pickup_ts) = 2023 GROUP BY ALL"""


def month_window(month: str) -> tuple[str, str]:
    """First and last date of a ``yyyy-MM`` month."""
    year, mon = (int(p) for p in month.split("-"))
    last = _cal.monthrange(year, mon)[1]
    return f"{year:04d}-{mon:02d}-01", f"{year:04d}-{mon:02d}-{last:02d}"


def month_rows(feeds: Mapping[str, DataFrame], zone_lookup: DataFrame, months: Iterable[str]) -> DataFrame:
    """Labelled trips with pickup in ``months``, plus the ``pickup_month`` partition column."""
    wanted = sorted(set(months))
    trips = cleaning.clean_trips(feeds, (month_window(wanted[0])[0], month_window(wanted[-1])[1]))
    in_months = trips.withColumn("pickup_month", year_month_text("pickup_ts")).filter(F.col("pickup_month").isin(wanted))
    return zones.enrich_zones(in_months, zone_lookup)


def current_loads(spark: SparkSession, table_path: str) -> tuple[int, dict[str, str]]:
    """Number of the table's latest version (0 without any) and the load that holds each month."""
    folder = f"{table_path.rstrip('/')}/_versions"
    numbers = [int(name) for name in list_names(spark, folder) if name.isdigit()]
    if not numbers:
        return 0, {}
    return max(numbers), dict(line.split() for line in read_text(spark, f"{folder}/{max(numbers):08d}").splitlines())


def read_months(spark: SparkSession, table_path: str, months: Iterable[str] | None = None) -> DataFrame:
    """The labelled trips of the table's latest version, with ``pickup_month``; of ``months`` only, if given.

    Months and loads are partitions, so files of other or replaced months are not opened.
    """
    _, loads = current_loads(spark, table_path)
    wanted = loads if months is None else {month: loads[month] for month in months if month in loads}
    by_load: dict[str, list[str]] = {}
    for month, load in wanted.items():
        by_load.setdefault(load, []).append(month)
    current = F.lit(False)
    for load, held in by_load.items():
        current = current | ((F.col("load") == load) & F.col("pickup_month").isin(held))
    schema = ", ".join([*COLUMNS, "pickup_month string", "load string"])
    rows = spark.read.schema(schema).parquet(table_path).filter(current) if wanted else spark.createDataFrame([], schema)
    return rows.select(*ENRICHED_COLUMNS, "pickup_month")


def load_months(spark: SparkSession, feeds: Mapping[str, DataFrame], zone_lookup: DataFrame,
                months: Iterable[str], table_path: str) -> DataFrame:
    """Load ``months`` and return the trips per service and loaded month now in the table; a
    month without trips has no row.

    If another load publishes a version meanwhile, this one fails and leaves the table as it
    is. ``rebalance`` lets adaptive execution split a month holding a large share of the rows
    into several files instead of one oversized writer task.
    """
    wanted = sorted(set(months))
    version, loads = current_loads(spark, table_path)
    load = uuid.uuid4().hex
    (month_rows(feeds, zone_lookup, wanted).hint("rebalance", *PARTITION_COLUMNS)
     .write.partitionBy(*PARTITION_COLUMNS).parquet(f"{table_path.rstrip('/')}/load={load}"))
    lines = "".join(f"{month} {held}\n" for month, held in sorted((loads | dict.fromkeys(wanted, load)).items()))
    publish_text(spark, f"{table_path.rstrip('/')}/_versions/{version + 1:08d}", lines)
    return count_by(read_months(spark, table_path, wanted), *PARTITION_COLUMNS)
