"""Resharding: equal counts, gapless slots, whole texts, and the least bytes moved."""

from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from tallyframe.llm.resharding import cheapest_flow, reshard, transfers


def test_flow_against_every_assignment():
    cost = [[4, 1, 3], [2, 0, 5], [3, 2, 2]]
    edges = [(0, 2 + i, 1, 0.0) for i in range(3)] + [(5 + j, 1, 1, 0.0) for j in range(3)]
    edges += [(2 + i, 5 + j, 1, float(cost[i][j])) for i in range(3) for j in range(3)]
    flow = cheapest_flow(edges, 0, 1)
    best = min(sum(cost[i][j] for i, j in enumerate(p)) for p in product(range(3), repeat=3) if len(set(p)) == 3)
    assert sum(f * e[3] for f, e in zip(flow, edges)) == best


def test_small_rows_move():
    plan = transfers([(0, 4, 10, 200), (0, 9, 10, 6000), (1, 5, 4, 150)], 2)
    assert sorted((old, size, end - first, new) for old, size, first, end, new, _ in plan) == [
        (0, 4, 2, 0), (0, 4, 8, 1), (0, 9, 10, 0), (1, 5, 4, 1)]


def test_rows_arrive_whole(documents):
    texts = [None, "", "é"] + ["x" * (i * 37 % 900) for i in range(197)]
    docs = documents(texts)
    rows = reshard(docs, F.when(F.col("doc_id") < 120, 0).otherwise(F.col("doc_id") % 9), 7).collect()
    assert {r["doc_id"]: (r["text"], r["size"]) for r in rows} == {
        i: (t, len((t or "").encode()) + 16) for i, t in enumerate(texts)}
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 7 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {28, 29}


def test_no_rows(documents):
    assert reshard(documents(["a"]).where("false"), F.lit(0), 4).collect() == []
