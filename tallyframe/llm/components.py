"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.corpus import stored


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    ``upward``: the larger neighbours of a node, else the smaller ones and the
    node itself. Only the smallest neighbour per node is grouped, which
    combines before the shuffle, so a node with very many links is harmless.
    """
    if upward:
        sides = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        sides = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = sides.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    linked = sides.join(least, "u")
    if upward:
        out = linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))
    return out.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node with a link: the smallest node it reaches.

    ``edges`` has two columns of comparable ids. Rounds go on until the links
    no longer change; each round is written to the shared work folder.
    """
    u, v = edges.columns
    edges = stored(edges.select(F.col(u).alias("u"), F.col(v).alias("v")).where("u != v").distinct(), "links")
    state = None
    while True:
        edges = stored(_star(_star(edges, True), False), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
