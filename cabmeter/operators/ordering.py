"""Global row numbers and exact-size samples without sending all rows to one task.

A window ``row_number()`` with no partition moves every row into a single task. Here
the rows are instead range-partitioned and sorted by a distributed sort, each sorted
partition is sized, the running offsets of those few partition sizes are computed,
and every row adds its partition's offset to its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.operators.relational import materialize

_TIE = "__tie"
_PART = "__part"
_POS = "__pos"


def row_index(df: DataFrame, order: Sequence[Column], name: str = "row_index",
              spread_seed: int = 0) -> DataFrame:
    """Number the rows of ``df`` from 0 in ``order``, without gaps or repeats.

    Rows that tie on every ``order`` key are spread over range partitions by a seeded
    random key, so a value held by a large share of the rows does not all land in one
    sort task; such rows are interchangeable, so the values at each index are fixed.
    The sorted, position-marked rows are checkpointed to the session's checkpoint
    folder, which pins them for the sizing pass and the numbering pass and keeps the
    result stable if an executor is lost.
    """
    ordered = df.withColumn(_TIE, F.rand(spread_seed)).orderBy(*order, F.col(_TIE))
    marked = materialize(ordered
                         .withColumn(_PART, F.spark_partition_id())
                         .withColumn(_POS, F.monotonically_increasing_id()))
    sizes = marked.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"),
                                      F.min(_POS).alias("__first"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, "__first",
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    numbered = marked.join(F.broadcast(offsets), _PART)
    index = (F.col("__offset") + F.col(_POS) - F.col("__first")).alias(name)
    return numbered.select(index, *[F.col(c) for c in df.columns])


def sample_exact(df: DataFrame, fraction: float = 0.5, seed: int = 1,
                 hashed: Sequence[str] | None = None) -> DataFrame:
    """A seeded sample without replacement of exactly ``round_half_even(n * fraction)`` rows.

    Each row gets a pseudo-random key from a 64-bit hash of the seed and its own
    values in ``hashed`` (all columns by default), so the choice depends only on the
    data and the seed, never on partitioning. Leave out columns whose last digits depend
    on the order of a sum. The sample is the rows with the smallest keys; identical rows share
    a key and are interchangeable, so a repeated row is taken at most as often as
    it occurs.
    """
    cols = df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in hashed or cols]).alias("__key")
    keyed = df.select(key, *cols)
    order = [F.col("__key")] + [F.col(c).asc_nulls_first() for c in hashed or cols]
    numbered = row_index(keyed, order, name="__idx")
    # The numbered rows come from a checkpoint, so counting them reads no input again.
    take = numbered.agg(F.bround(F.count(F.lit(1)) * F.lit(float(fraction)), 0)).scalar()
    return numbered.filter(F.col("__idx") < take).select(*cols)
