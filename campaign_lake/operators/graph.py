"""Graph algorithms over edge DataFrames: connected components and PageRank.

Both iterate joins and aggregations until they converge, cutting the plan's
lineage after every round (reliable checkpoint, or a written table) so the
plan stays small and a lost executor recomputes at most one round.  Hub
nodes (a donor or supplier linked to a large share of the graph) reach a
join as one skewed key; the aggregations combine them map-side and adaptive
execution splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lake.sources.workspace import cut_lineage


def _both_ways(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    fwd = edges.select(*by, F.col("src").alias("a"), F.col("dst").alias("b"))
    back = edges.select(*by, F.col("dst").alias("a"), F.col("src").alias("b"))
    return fwd.unionByName(back).distinct()


def connected_components(edges: DataFrame, by: Sequence[str], work: str) -> DataFrame:
    """Label every node with the smallest node of its component, per group `by`.

    `edges` has columns *by, src, dst (node labels as text).  Each round
    takes, for every node, the smallest label among itself and its
    neighbours, then short-cuts through the label's own label; labels only
    decrease and stay inside the component, and the loop ends when no label
    changes.  Returns *by, node, component.
    """
    by = list(by)
    e = _both_ways(edges, by)
    e = cut_lineage(e, f"{work}/edges")
    labels = e.select(*by, F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = cut_lineage(labels, f"{work}/labels-0")
    rnd = 0
    while True:
        rnd += 1
        hop = (e.join(labels.withColumnRenamed("node", "a"), on=[*by, "a"])
               .select(*by, F.col("b").alias("node"), "label"))
        m = hop.unionByName(labels).groupBy(*by, "node").agg(F.min("label").alias("label"))
        jump = m.select(*by, F.col("node").alias("label"), F.col("label").alias("via"))
        new = (m.join(jump, on=[*by, "label"], how="left")
               .select(*by, "node", F.least(F.col("label"), F.coalesce("via", "label")).alias("label")))
        new = cut_lineage(new, f"{work}/labels-{rnd}")
        changed = (new.join(labels.withColumnRenamed("label", "old"), on=[*by, "node"])
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")


def _equal_ranks(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """The nodes, each with an equal share of its group's rank.

    The groups' sizes are broadcast, since a shuffled join would send all nodes
    of a group to one task.
    """
    n = nodes.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    return nodes.join(F.broadcast(n), on=by).select(*by, F.col("a").alias("node"), "degree", "_n",
                                                    (F.lit(1.0) / F.col("_n")).alias("rank"))


def pagerank(edges: DataFrame, by: Sequence[str], work: str, damping: float = 0.85,
             tol: float = 1e-3, weight: str | None = None) -> DataFrame:
    """PageRank of an undirected (optionally weighted) graph, per group `by`.

    Each node passes its rank to its neighbours in proportion to edge
    weight.  Power iteration runs until no
    rank changes by more than `tol` times the group's mean rank.  Returns
    *by, node, rank, degree (ranks of a group sum to 1).
    """
    by = list(by)
    w = F.col(weight) if weight else F.lit(1.0)
    fwd = edges.select(*by, F.col("src").alias("a"), F.col("dst").alias("b"), w.alias("w"))
    back = edges.select(*by, F.col("dst").alias("a"), F.col("src").alias("b"), w.alias("w"))
    e = fwd.unionByName(back).groupBy(*by, "a", "b").agg(F.sum("w").alias("w"))
    out_w = e.groupBy(*by, "a").agg(F.sum("w").alias("_ow"), F.count(F.lit(1)).alias("degree"))
    e = e.join(out_w, on=[*by, "a"]).select(*by, "a", "b", (F.col("w") / F.col("_ow")).alias("p"))
    e = cut_lineage(e, f"{work}/edges")
    ranks = _equal_ranks(out_w, by)
    ranks = cut_lineage(ranks, f"{work}/ranks-0")
    rnd = 0
    while True:
        rnd += 1
        contrib = (e.join(ranks.select(*by, F.col("node").alias("a"), "rank"), on=[*by, "a"])
                   .groupBy(*by, F.col("b").alias("node"))
                   .agg(F.sum(F.col("p") * F.col("rank")).alias("_c")))
        new = ranks.join(contrib, on=[*by, "node"], how="left").select(
            *by, "node", "degree", "_n",
            (F.lit(1 - damping) / F.col("_n") + F.lit(damping) * F.coalesce("_c", F.lit(0.0)))
            .alias("rank"), F.col("rank").alias("_old"))
        new = cut_lineage(new, f"{work}/ranks-{rnd}")
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")) * F.col("_n"))).first()[0] or 0.0
        ranks = new.drop("_old")
        if delta < tol:
            break
    return ranks.select(*by, "node", "rank", "degree")
