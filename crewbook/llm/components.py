"""Connected components of a large graph by alternating large-star and small-star.

Each round replaces every edge by edges to a smaller neighbour, so a long chain
folds up in a logarithmic number of rounds. Only edges move, never a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crewbook.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Large-star links larger neighbours to a node's minimum; small-star its smaller ones and itself."""
    if large:
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        linked = around.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:  # every edge points from its larger end u to the smaller v
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        linked = edges.join(least, "u").select("v", "m").unionByName(
            least.select(F.col("u").alias("v"), "m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); the component is its least node.

    Loops and repeated links change nothing; no links give no rows.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        edges = stored(_star(_star(edges, large=True), large=False))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
