"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.sources.storage import work_folder

EDGES_PER_TASK = 200_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    ends = (F.struct(F.col(a).alias("node"), F.col(b).alias("near")) for a, b in (("high", "low"), ("low", "high")))
    both = edges.select(F.inline(F.array(*ends)))
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    tied = (F.struct(F.col(name).alias("high"), F.col("least").alias("low")) for name in ("high", "low"))
    return edges.join(least, "high").select(F.inline(F.array(*tied))).where("high > low").distinct()


def _written(edges: DataFrame) -> DataFrame:
    """``edges`` from a written table, whose true size lets Spark choose how to join them."""
    path = work_folder(edges.sparkSession, "edges")
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the two bigint columns of ``edges``.

    ``component`` is the component's smallest node. Alternates large-star and small-star
    steps, which shorten all paths at once, until every node hangs on its component's
    smallest. Each round is written, so a lost executor repeats one round at most.
    Edges are few beside the texts they come from, so they lie in as few partitions as
    their number asks for; while one partition holds them all, a round needs no shuffle.
    Loops and repeated edges change nothing; nodes without an edge do not appear.
    """
    first, second = edges.columns
    stars = _written(edges.where(F.col(first) != F.col(second))
                     .select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        parts = -(-state[0] // EDGES_PER_TASK) or 1
        stars = _written(_small_star(_large_star(stars.coalesce(parts))))
    roots = stars.select("low").distinct()
    return stars.toDF("node", "component").union(roots.select(F.col("low").alias("node"), F.col("low").alias("component")))
