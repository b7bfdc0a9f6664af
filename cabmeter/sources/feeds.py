"""Scans of the raw trip feeds and the zone lookup.

Feeds are read by column *name* and cast to declared types, never by position, so a
feed whose columns come in another order (green versus yellow) is read correctly and
a feed that lacks a needed column fails loudly. Only the columns a query needs are
selected, so the Parquet scan reads just those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.schema import ZONE_DECLARED_TYPES, raw_declared_types


@dataclass(frozen=True)
class TripSources:
    """Locations of the two trip feeds and the zone lookup, plus their file format."""

    yellow: str
    green: str
    zones: str
    fmt: str = "parquet"

    @classmethod
    def in_folder(cls, folder: str, fmt: str = "parquet") -> "TripSources":
        """Feeds named ``yellow_trips``, ``green_trips`` and ``trip_zones`` in one folder."""
        folder = folder.rstrip("/")
        ext = "parquet" if fmt == "parquet" else fmt
        return cls(
            yellow=f"{folder}/yellow_trips.{ext}",
            green=f"{folder}/green_trips.{ext}",
            zones=f"{folder}/trip_zones.{ext}",
            fmt=fmt,
        )

    def feed(self, service: str) -> str:
        return {"yellow": self.yellow, "green": self.green}[service]


def csv_scan(spark: SparkSession, path: str, types: dict[str, str] | None = None,
             infer: bool = False) -> DataFrame:
    """Read CSV with a header.

    With ``types``, every column is read as text, looked up by header name and cast
    with ``try_cast`` to its declared type; columns not named in ``types`` stay text.
    ``enforceSchema`` is off so that a file whose header differs from the first
    file's raises instead of being silently read by position.
    """
    reader = spark.read.option("header", "true").option("enforceSchema", "false")
    if types is None and infer:
        return reader.option("inferSchema", "true").csv(path)
    df = reader.option("inferSchema", "false").csv(path)
    if not types:
        return df
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return df.select(*[_typed_text(F.col(c), types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


_INTEGRAL = {"tinyint", "smallint", "int", "integer", "bigint", "long"}


def _typed_text(text, type_name: str):
    """Cast CSV text to a declared type, NULL when it does not fit.

    Integral columns also accept whole numbers written with a decimal point, as
    exporters often write ids and counts (``4.0`` is 4, ``4.5`` is NULL).
    """
    if type_name.lower() not in _INTEGRAL:
        return text.try_cast(type_name)
    as_double = text.try_cast("double")
    whole = F.when(as_double == F.floor(as_double), as_double.try_cast(type_name))
    return F.coalesce(text.try_cast(type_name), whole)


def read_raw_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every column of a raw table, as stored (text for CSV)."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return spark.read.option("header", "true").option("enforceSchema", "false").csv(path)
    return spark.read.format(fmt).load(path)


def declared_columns(df: DataFrame, types: dict[str, str], where: str) -> DataFrame:
    """The columns named in ``types``, cast to their types where stored otherwise."""
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"{where}: missing columns {missing}")
    return df.select(*[F.col(c).try_cast(t).alias(c) if dict(df.dtypes)[c] != t else F.col(c)
                       for c, t in types.items()])


def read_feed(spark: SparkSession, sources: TripSources, service: str) -> DataFrame:
    """The raw columns of one feed that the trip table needs, with declared types."""
    path = sources.feed(service)
    types = raw_declared_types(service)
    if sources.fmt == "csv":
        return csv_scan(spark, path, types).select(*types)
    return declared_columns(read_raw_table(spark, path, sources.fmt), types, path)


def read_zones(spark: SparkSession, sources: TripSources) -> DataFrame:
    """The zone lookup with declared types."""
    if sources.fmt == "csv":
        return csv_scan(spark, sources.zones, ZONE_DECLARED_TYPES).select(*ZONE_DECLARED_TYPES)
    return declared_columns(read_raw_table(spark, sources.zones, sources.fmt),
                            ZONE_DECLARED_TYPES, sources.zones)
