"""Writing analysis results as single CSV files, and reading them back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.functions.timestamps import parse_wallclock

# Text form of times in published CSV files; read back by the same pattern.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Text survives the file exactly: outer spaces, quotes and line breaks stay, and an empty
# text is written as "" while a null is written as nothing.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def csv_sink(df: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header; by default as one file, failing if ``path`` exists.

    A single file is made with ``coalesce(1)`` after the result's last shuffle, so
    the work before it stays parallel; callers that hand in unshuffled row-level
    results should sort or repartition them first. Times are written as
    ``yyyy-MM-dd HH:mm:ss``.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode)
        .options(header="true", emptyValue='""', nullValue="", **EXACT_TEXT)
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("timestampFormat", TIME_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path))


def read_csv_result(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a result folder written by ``csv_sink``, whatever its part files are named.

    Columns are matched to ``schema`` by header name and cast to the declared types,
    so a reordered file still reads correctly; a missing column raises.
    """
    raw = (spark.read.options(header="true", enforceSchema="false", multiLine="true", emptyValue="", nullValue="\0", **EXACT_TEXT)
           .option("inferSchema", "false").csv(folder))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{folder}: missing columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            cols.append(parse_wallclock(c).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)
