"""Resharding that moves the fewest bytes, by minimum-cost flow.

The rows of each old shard are counted by size class. The flow sends each
class home, to the new shard of the same number, at no cost, or elsewhere at
its rows' mean size. New shards take equally many rows, one apart at most.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import corpus
from tallyframe.session import fresh_dir

ROW_OVERHEAD = 16
# Rows of one block, the unit that a task numbers and writes.
BLOCK_ROWS = 2_000


def cheapest_flow(edges: list[tuple[int, int, int, float]], source: int, sink: int) -> list[int]:
    """Flow on each edge (from, to, capacity, cost) of a maximum flow of least cost, along cheapest paths in turn."""
    a, b = np.array([e[:2] for e in edges]).T
    tail, head = np.concatenate([a, b]), np.concatenate([b, a])
    room = np.array([e[2] for e in edges] + [0] * len(edges), dtype=np.int64)
    cost = np.array([e[3] for e in edges] + [-e[3] for e in edges])
    nodes = max(tail.max(), head.max()) + 1
    while True:
        reach, via = np.full(nodes, np.inf), np.full(nodes, -1)
        reach[source] = 0
        while True:
            free = np.flatnonzero((room > 0) & np.isfinite(reach[tail]))
            offer = reach[tail[free]] + cost[free]
            better = offer < reach[head[free]] - 1e-9
            if not better.any():
                break
            chosen = free[better][np.argsort(-offer[better], kind="stable")]
            reach[head[chosen]] = reach[tail[chosen]] + cost[chosen]
            via[head[chosen]] = chosen
        if not np.isfinite(reach[sink]):
            return room[len(edges):].tolist()
        path, at = [], sink
        while at != source:
            path.append(via[at])
            at = tail[via[at]]
        path = np.array(path)
        amount = room[path].min()
        room[path] -= amount
        room[(path + len(edges)) % len(room)] += amount


def transfers(classes: list[tuple[int, int, int, int]], shards: int) -> list[tuple[int, int, int, int, int, int]]:
    """(old, class, first rank, end rank, new shard, first slot) from (old, class, rows, bytes) counts."""
    total = sum(c[2] for c in classes)
    capacity = [total // shards + (j < total % shards) for j in range(shards)]
    source, sink, hub, first = 0, 1, 2, 3 + shards
    edges = [(3 + j, sink, capacity[j], 0.0) for j in range(shards)] + [(hub, 3 + j, total, 0.0) for j in range(shards)]
    home = {}
    for k, (old, _, rows, size) in enumerate(classes):
        edges += [(source, first + k, rows, 0.0), (first + k, hub, rows, size / rows)]
        if old < shards:
            home[k] = len(edges)
            edges.append((first + k, 3 + old, rows, 0.0))
    flow = cheapest_flow(edges, source, sink) if classes else []
    wanted = [[j, flow[shards + j]] for j in range(shards) if classes and flow[shards + j]]
    slots, out = defaultdict(int), []
    for k, (old, size_class, rows, _) in enumerate(classes):
        stays, rank = flow[home[k]] if k in home else 0, 0
        moves = [(old, stays)] if stays else []
        left = rows - stays
        while left:
            j, room = wanted[-1]
            amount = min(left, room)
            moves.append((j, amount))
            left -= amount
            wanted[-1][1] -= amount
            if not wanted[-1][1]:
                wanted.pop()
        for j, amount in moves:
            out.append((old, size_class, rank, rank + amount, j, slots[j]))
            rank += amount
            slots[j] += amount
    return out


def reshard(docs: DataFrame, old_shard, shards: int) -> DataFrame:
    """Rewrite the documents from their shards (``old_shard``, a column of numbers from 0) to ``shards`` new ones.

    Returns the rewritten rows: doc_id, text, size (UTF-8 bytes and
    ``ROW_OVERHEAD``; a null text has none), shard and slot, gapless from 0 in
    each shard. They lie in the shared work folder, one folder a shard. Equal
    rows may share a shard or not. A shard that neither gives nor takes rows
    is not written anew; its rows come from ``docs``.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD
    rows = docs.select("doc_id", "text", size.alias("size"), old_shard.cast("int").alias("old")).withColumn(
        "class", F.floor(F.log2("size")).cast("int"))
    counts = [tuple(r) for r in rows.groupBy("old", "class").agg(F.count(F.lit(1)), F.sum("size")).orderBy(
        "old", "class").collect()]
    plan = transfers(counts, shards)
    # Both tables have at most a few rows for each old shard and size class, whatever the number of documents.
    blocks = spark.createDataFrame([(o, c, -(-n // BLOCK_ROWS)) for o, c, n, _ in counts], "old int, class int, blocks long")
    moves = spark.createDataFrame(plan, "old int, class int, first long, end long, shard int, slot long")
    rows = rows.join(F.broadcast(blocks), ["old", "class"]).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "size"), F.col("blocks"))).drop("blocks")
    keys = ["old", "class", "block"]
    before = Window.partitionBy("old", "class").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    number = F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id", F.xxhash64("text"))) - 1
    placed = rows.withColumn("number", number).join(offsets, keys).withColumn("rank", F.col("offset") + F.col("number"))
    placed = placed.join(F.broadcast(moves), ["old", "class"]).where("rank >= first AND rank < end").select(
        "doc_id", "text", "size", "old", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))

    changed = {s for o, _, _, _, s, _ in plan if o != s} | {o for o, _, _, _, s, _ in plan if o != s}
    path, result = fresh_dir(spark, "shards"), ["doc_id", "text", "size", "shard", "slot"]
    placed.where(F.col("shard").isin(sorted(changed))).select(result).write.partitionBy("shard").parquet(path)
    written = spark.read.schema(placed.select(result).schema).parquet(path).select(result)
    kept = {s for *_, s, _ in plan} - changed
    return written.union(placed.where(F.col("shard").isin(sorted(kept))).select(result)) if kept else written


def run_reshard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents, held by source so far, in 40 shards with equally many rows."""
    docs = corpus.read(spark, tables_dir, "documents")
    old = F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(40))
    return reshard(docs, old, 40).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
