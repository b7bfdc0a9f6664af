"""Iterative graph algorithms over an edge table, as repeated DataFrame joins.

Each iteration is one distributed join and aggregation. The per-iteration state
(ranks, labels or distances; one row per node) is checkpointed to the session's
checkpoint folder every iteration, so the plan stays one iteration deep and an
executor loss only repeats the current step. Convergence is tested with a single
aggregated value per iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cabmeter.operators.relational import materialize


def _step(df: DataFrame, measure: Column) -> tuple[DataFrame, float]:
    """Checkpoint one iteration's state and return it with ``measure`` over its rows.

    The measure is observed during the checkpoint job itself, so testing convergence
    costs no extra pass.
    """
    obs = Observation()
    state = materialize(df.observe(obs, measure.alias("m")))
    value = obs.get["m"]
    return state, (0.0 if value is None else float(value))


def nodes_of(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every id used at either end of an edge, once."""
    return (edges.select(F.col(src).alias("node"))
            .union(edges.select(F.col(dst).alias("node"))).distinct())


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    ``edges`` has columns ``src``, ``dst`` and ``weight`` with one row per distinct
    (src, dst). Iterates until the L1 change of the rank vector is below ``tol``.
    Returns ``node`` and ``pagerank``; ranks sum to 1.

    Each iteration is one join of the rank vector to a fixed transition table and
    one aggregation by target node, whose partial sums are formed before the shuffle.
    The transition table holds each edge's share of its source's out-weight and a
    zero-share self row per node that carries the node's previous rank; the rank held
    by dangling nodes is summed by a scalar subquery and spread evenly. With
    ``damping`` below 1 every iteration shrinks the change, so the loop ends.
    """
    edges = materialize(edges)
    nodes = materialize(nodes_of(edges))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("pagerank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    shares = edges.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"), F.lit(False).alias("self"))
    selves = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                          F.lit(0.0).alias("p"), F.lit(True).alias("self"))
    transitions = materialize(shares.unionByName(selves))
    dangling = materialize(nodes.join(out_w.select(F.col("src").alias("node")), "node", "left_anti"))
    ranks = materialize(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    teleport = (1.0 - damping) / n
    while True:
        lost = ranks.join(dangling, "node").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        flow = transitions.join(ranks, transitions["src"] == ranks["node"])
        step = flow.groupBy(F.col("dst").alias("node")).agg(
            (F.lit(teleport) + F.lit(damping) * (F.sum(F.col("rank") * F.col("p")) + lost / F.lit(float(n))))
            .alias("rank"),
            F.max(F.when(F.col("self"), F.col("rank"))).alias("previous"))
        state, change = _step(step, F.sum(F.abs(F.col("rank") - F.col("previous"))))
        ranks = state.select("node", "rank")
        if change < tol:
            return ranks.select("node", F.col("rank").alias("pagerank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node id per node of the undirected graph of ``edges``.

    Min-label propagation: every node takes the smallest label among itself and its
    neighbours until no label changes. Returns ``node`` and ``component``.
    """
    edges = materialize(edges)
    links = materialize(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
                        .union(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
                        .filter(F.col("a") != F.col("b")).distinct())
    labels = materialize(nodes_of(edges).select("node", F.col("node").alias("component")))
    while True:
        offers = (labels.join(links, labels["node"] == links["a"])
                  .groupBy(F.col("b").alias("node")).agg(F.min("component").alias("offer")))
        new, changed = _step(
            labels.join(offers, "node", "left")
            .select("node", F.least("component", F.coalesce("offer", "component")).alias("component"),
                    F.col("component").alias("previous")),
            F.count_if(F.col("component") != F.col("previous")))
        labels = new.drop("previous")
        if changed == 0:
            return labels


def hops_from(edges: DataFrame, source) -> DataFrame:
    """Fewest directed edges from ``source`` to every reachable node (breadth-first).

    Each step joins only the newest frontier to the edges and keeps nodes not seen
    before. Returns ``node`` and ``hops``; unreachable nodes are absent.
    """
    edges = materialize(edges)
    arcs = materialize(edges.select("src", "dst").distinct())
    reached = materialize(nodes_of(edges).filter(F.col("node") == F.lit(source))
                          .select("node", F.lit(0).alias("hops")))
    frontier, depth = reached, 0
    while True:
        depth += 1
        step = (frontier.join(arcs, frontier["node"] == arcs["src"])
                .select(F.col("dst").alias("node")).distinct())
        fresh, found = _step(step.join(reached, "node", "left_anti").select("node", F.lit(depth).alias("hops")),
                             F.count(F.lit(1)))
        if found == 0:
            return reached
        reached = materialize(reached.unionByName(fresh))
        frontier = fresh
