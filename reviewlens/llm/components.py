"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.workspace import Workspace


def connected_components(links: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; a component is its smallest node.

    Each step points every node and its larger neighbours at the smallest neighbour, then does
    the same among smaller neighbours, until nothing changes; paths shrink at least by half, so
    a few steps suffice.  The links are grouped by partial aggregation and joined back, never
    gathered per node, and each step is stored, so a lost executor costs one step at most.
    """
    edges = ws.write(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(),
        f"{name}-links-0",
    )
    step, before = 0, None
    while True:
        # Large star: neighbours above u join the smallest node next to u.
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: u and its neighbours below join the smallest of them.
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(lowest, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u != v")
            .distinct()
        )
        step += 1
        edges = ws.write(small, f"{name}-links-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("node", F.col("node").alias("component")))
