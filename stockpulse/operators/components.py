"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node in its neighbourhood."""
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v")
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    kept = down.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return kept.unionAll(least.select("u", F.col("m").alias("v"))).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges (a, b)``; the root is the component's smallest node.

    Alternating large-star and small-star steps: each turns the edges into flatter stars and never adds edges, so
    work stays linear in the edges, a giant component included, until every node hangs on its root. A hub's edges
    meet one aggregated row in the join, so adaptive execution can split them over tasks. Runs until nothing
    changes; each step is checkpointed, so a lost executor costs one step. Self-loops give single-node components.
    """
    loops = edges.filter("a = b").select(F.col("a").alias("node"))
    stars = edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    mark = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
        stars = _small_star(_large_star(stars)).checkpoint()
    roots = stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
    alone = stars.select(F.col("v").alias("node")).unionAll(loops).distinct().join(roots.select("node"), "node", "left_anti")
    return roots.unionAll(alone.select("node", F.col("node").alias("root")))
