"""Canonical trip columns and the raw feed layouts they come from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

SERVICES = ("yellow", "green")


@dataclass(frozen=True)
class FeedLayout:
    """Where a raw feed keeps the columns the trip table needs."""

    service: str
    pickup_col: str
    dropoff_col: str


FEEDS = {
    "yellow": FeedLayout("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": FeedLayout("green", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
}


def raw_declared_types(service: str) -> dict[str, str]:
    """Declared types of the raw columns read by name from a feed."""
    layout = FEEDS[service]
    return {
        layout.pickup_col: "string",
        layout.dropoff_col: "string",
        "passenger_count": "double",
        "trip_distance": "double",
        "PULocationID": "bigint",
        "DOLocationID": "bigint",
        "fare_amount": "double",
    }


ZONE_DECLARED_TYPES = {
    "LocationID": "bigint",
    "Borough": "string",
    "Zone": "string",
    "service_zone": "string",
}

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

ZONE_LABELS = ("borough", "zone", "service_zone")

ENRICHED_COLUMNS = TRIP_COLUMNS + [
    f"{role}_{label}" for role in ("pickup", "dropoff") for label in ZONE_LABELS
]
