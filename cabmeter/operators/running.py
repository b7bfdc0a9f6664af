"""Running totals over ordered rows, without sending all rows of a busy key to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(rows: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column | str],
                  sums: Mapping[str, Column] = {}, maxima: Mapping[str, Column] = {}) -> DataFrame:
    """Add to every row the sums and maxima over the rows of its key that come before it.

    ``bucket`` is a column that never falls in ``order``, such as the date of a time. Rows are
    spread by key and bucket; what earlier buckets add up to is taken from one row per key and
    bucket and joined in. Sums are 0 and maxima NULL where nothing comes before. ``rows`` is
    read twice, so pass a materialized table if it is costly to compute. Keys and bucket must
    not be NULL.
    """
    def carried(name: str) -> str:
        return f"__{name}_carried"

    before = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*keys, bucket).agg(*[F.sum(c).alias(n) for n, c in sums.items()],
                                              *[F.max(c).alias(n) for n, c in maxima.items()])
    carry = buckets.select(*keys, bucket, *[F.sum(n).over(earlier).alias(carried(n)) for n in sums],
                           *[F.max(n).over(earlier).alias(carried(n)) for n in maxima])
    within = rows.select("*", *[F.sum(c).over(before).alias(n) for n, c in sums.items()],
                         *[F.max(c).over(before).alias(n) for n, c in maxima.items()])
    zero = F.lit(0)
    return within.join(carry, [*keys, bucket]).select(
        *[F.col(c) for c in rows.columns],
        *[(F.coalesce(n, zero) + F.coalesce(carried(n), zero)).alias(n) for n in sums],
        *[F.greatest(n, carried(n)).alias(n) for n in maxima])
