"""Joins, counts, shares and rankings expressed with DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                columns: Mapping[str, str]) -> DataFrame:
    """Left join ``fact`` to a dimension keyed by ``dim_key``.

    ``columns`` maps dimension columns to their names in the result, so the same
    dimension can be joined several times under different roles. Facts without a
    match keep NULL in those columns; the dimension key must be unique, so no fact
    row is repeated. The planner broadcasts the dimension while its size is below the
    session's threshold, and shuffles it otherwise.
    """
    key = f"__{fact_key}_lookup"
    side = dim.select(F.col(dim_key).cast("long").alias(key),
                      *[F.col(src).alias(dst) for src, dst in columns.items()])
    joined = fact.join(side, fact[fact_key].cast("long") == side[key], "left")
    return joined.drop(key)


def count_by(df: DataFrame, *keys: str | Column, name: str = "trip_count") -> DataFrame:
    """Rows per key; a NULL key is its own group. Partial counts are combined map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def share_of_total(counts: DataFrame, count_col: str, name: str,
                   within: Sequence[str] = ()) -> DataFrame:
    """Each group's count as a percentage of the total within ``within``.

    Runs on already aggregated counts, so the window holds one row per group.
    """
    total = F.sum(count_col).over(Window.partitionBy(*within))
    return counts.withColumn(name, F.col(count_col) / total * F.lit(100.0))


def top_k(df: DataFrame, k: int, order: Sequence[Column], within: Sequence[str] = (),
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per ``within`` group in ``order``, with a 1-based rank.

    ``order`` must be a total order for the result to be fixed. With groups, Spark
    limits each group before the shuffle (partial window group limit); without, the
    sort and limit become one take-ordered step, and only ``k`` rows are ranked.
    """
    if within:
        w = Window.partitionBy(*within).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str = "service") -> DataFrame:
    """UNION ALL of several frames by column name, each tagged with its key."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def attach_scalar(df: DataFrame, aggregate: Column, name: str) -> DataFrame:
    """Put a whole-table aggregate of ``df`` on every row of ``df``.

    The aggregate is a scalar subquery: computed once by its own partial-and-final
    aggregation and handed to every task as a value, rather than a window over all
    rows, which would send every row to one task.
    """
    return df.withColumn(name, df.agg(aggregate).scalar())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and return it read from there.

    The reliable checkpoint cuts the lineage (iterative plans stay one step deep)
    and, unlike a cache, survives the loss of executors.
    """
    return df.checkpoint(eager=True)
