"""Operators checked against brute-force versions on small made-up rows."""

import random

from pyspark.sql import functions as F

from tallyframe.operators import joins, ranking


def test_salted_join_equals_plain_join(spark):
    fact = spark.createDataFrame([(1 if i % 3 else 2, i) for i in range(300)] + [(None, 999)], "k long, v long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (3, "c")], "id long, tag string")
    hot = joins.hot_keys(fact, "k", 0.2)
    assert sorted(hot) == [1, 2]
    for how in ("inner", "left"):
        salted = sorted((repr(tuple(r)) for r in joins.salted_join(fact, dim, "k", "id", how, hot, buckets=4).collect()))
        plain = sorted((repr(tuple(r)) for r in fact.join(dim, fact["k"] == dim["id"], how).collect()))
        assert salted == plain


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([1, 2, None]), i, float(rnd.randint(0, 20))) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, id long, v double")
    got = sorted((r["g"] or -1, r["id"], r["rank"]) for r in ranking.top_k_per_group(df, "g", "v", 3).collect())
    expected = []
    for g in (1, 2, None):
        members = [(i, v) for gg, i, v in rows if gg == g]
        for i, v in members:
            rank = 1 + sum(1 for _, w in members if w > v)
            if rank <= 3:
                expected.append((g or -1, i, rank))
    assert got == sorted(expected)


def test_rank_by_histogram(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", 1), ("d", 2)], "name string, n long")
    got = {r["name"]: r["rank"] for r in ranking.rank_by_histogram(df, "n").collect()}
    assert got == {"b": 1, "c": 1, "d": 3, "a": 4}


def test_global_positions(spark):
    df = spark.createDataFrame([(i,) for i in [5, 1, 10, 2, 20, None, 3]], "id long")
    got = ranking.global_positions(spark, df, [F.col("id").cast("string").asc_nulls_first()], partitions=3)
    order = [r["id"] for r in sorted(got.collect(), key=lambda r: r["pos"])]
    assert order == [None, 1, 10, 2, 20, 3, 5]
    assert sorted(r["pos"] for r in got.collect()) == list(range(1, 8))


def test_frequent_keys_bounds(spark):
    rnd = random.Random(11)
    large = 2**53 + 1
    keys = [large] * 300 + [8] * 120 + [None] * 80 + [rnd.randint(100, 5000) for _ in range(1500)]
    df = spark.createDataFrame([(k,) for k in keys], "cust_id long").repartition(4)
    got = {r["cust_id"]: r["estimate"] for r in joins.frequent_keys(df, "cust_id", 0.05, 0.002).collect()}
    assert set(got) == {large, 8}
    for k, true in ((large, 300), (8, 120)):
        assert abs(got[k] - true) <= 0.002 * len(keys)
    assert joins.hot_keys(df.where("false"), "cust_id", 0.05) == []


def test_consecutive_gaps_with_a_key_split_over_partitions(spark):
    from tallyframe.operators.sequences import consecutive_gaps
    rnd = random.Random(3)
    rows = [(7, rnd.randint(0, 10_000), i) for i in range(600)] + \
           [(k, rnd.randint(0, 10_000), 1000 + i) for i, k in enumerate(rnd.choice([1, 2, 3]) for _ in range(60))]
    rows.append((9, 5, 5000))
    df = spark.createDataFrame(rows, "k long, t long, tie long")
    got = {r["k"]: (r["n"], r["span"], r["max_gap"]) for r in consecutive_gaps(df, "k", "t", 500).collect()}
    for key in {r[0] for r in rows}:
        times = sorted((t, tie) for k, t, tie in rows if k == key)
        gaps = [b[0] - a[0] for a, b in zip(times, times[1:])]
        assert got[key] == (len(times), times[-1][0] - times[0][0], max(gaps) if gaps else None)
