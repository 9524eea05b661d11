"""Approximate and sampled estimates against exact answers computed by DuckDB."""

import math

import pytest

from tallyframe import schemas
from tallyframe.plans import approximate
from tallyframe.plans.sql_common import CATCH_ALL_BAND_SQL, DISTINCT_PURCHASES_CTE, LATEST_CTE
from tests.conftest import duck, tables_dir


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def _within(approx, exact, rel=0.05, absolute=50):
    return abs(approx - exact) <= (rel * exact if exact >= 1000 else absolute)


def test_approx_buyers(spark, folder, con):
    exact = dict(con.execute("WITH " + DISTINCT_PURCHASES_CTE + ", " + LATEST_CTE + """
        SELECT l.country_code, count(DISTINCT l.id) FROM fdp JOIN latest l ON fdp.cust_id = l.id
        GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in approximate.run_approx_buyers_per_country(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_approx_distinct_names(spark, folder, con):
    per_country = dict(con.execute("SELECT country_code, count(DISTINCT name) FROM customers GROUP BY 1").fetchall())
    total = con.execute("SELECT count(DISTINCT name) FROM customers").fetchall()[0][0]
    got = {(r[0], r[1]): r[2] for r in approximate.run_approx_distinct_names(spark, folder).collect()}
    assert _within(got[(0, None)], total)
    assert {k[1] for k in got if k[0] == 1} == set(per_country)
    assert all(_within(got[(1, c)], n) for c, n in per_country.items())


def test_approx_quantiles_rank_error(spark, folder, con):
    band = CATCH_ALL_BAND_SQL.format(a="c.age")
    values = {}
    for a, g, v in con.execute(f"""SELECT {band}, c.gender, CAST(p.trans_total AS DOUBLE)
            FROM customers c JOIN purchases p ON c.id = p.cust_id
            WHERE p.trans_total IS NOT NULL AND NOT isnan(p.trans_total)""").fetchall():
        values.setdefault((a, g), []).append(v)
    got = approximate.run_approx_amount_quantiles(spark, folder).collect()
    assert {(r[0], r[1]) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r[0], r[1])])
        n = len(vals)
        for f, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert q in vals
            rank = sum(1 for v in vals if v <= q)
            assert abs(rank - f * n) <= 0.01 * n + 1
        assert r["q25"] <= r["q50"] <= r["q75"]


def test_approx_heavy_hitters(spark, folder, con):
    total = con.execute("SELECT count(*) FROM purchases").fetchall()[0][0]
    counts = dict(con.execute("SELECT cust_id, count(*) FROM purchases WHERE cust_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in approximate.run_approx_heavy_hitters(spark, folder).collect()}
    heavy = {k for k, n in counts.items() if n / total >= 0.01}
    assert heavy <= set(got)
    for k, est in got.items():
        assert counts[k] / total >= 0.009
        assert abs(est - counts[k]) <= 0.001 * total


def test_sample_is_repeatable_and_sized(spark, folder, con):
    n = con.execute("SELECT count(*) FROM purchases").fetchall()[0][0]
    first = approximate.run_sample_purchases(spark, folder)
    rows = sorted(map(repr, first.collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = sorted(map(repr, approximate.run_sample_purchases(spark, folder).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == again
    f = 0.01
    assert abs(len(rows) - n * f) <= 4 * math.sqrt(n * f * (1 - f))


def test_sample_does_not_depend_on_the_files(spark, folder, tmp_path):
    purchases = spark.read.parquet(f"{folder}/purchases.parquet")
    samples = []
    for files in (1, 7):
        purchases.repartition(files).write.parquet(f"{tmp_path}/{files}/purchases.parquet")
        samples.append(sorted(map(repr, approximate.run_sample_purchases(spark, f"{tmp_path}/{files}").collect())))
    assert samples[0] == samples[1]


def test_sampled_stats_close_on_large_groups(spark):
    folder = tables_dir("sf0.1")
    band = CATCH_ALL_BAND_SQL.format(a="c.age")
    exact = {(a, g): (avg, cnt) for a, g, avg, cnt in duck(folder).execute(f"""
        SELECT {band}, c.gender, avg(p.trans_total), count(*)
        FROM customers c JOIN purchases p ON c.id = p.cust_id WHERE NOT isnan(p.trans_total) GROUP BY 1, 2""").fetchall()}
    got = approximate.run_sampled_age_gender_stats(spark, folder).collect()
    assert {(r[0], r[1]) for r in got} <= set(exact)
    large = [r for r in got if exact[(r[0], r[1])][1] >= 20000]
    assert large
    f = 0.05
    for r in large:
        avg, cnt = exact[(r[0], r[1])]
        assert abs(r["est_avg"] - avg) <= 0.05 * abs(avg)
        assert abs(r["est_count"] - cnt) <= 4 * math.sqrt(cnt * (1 - f) / f)


def test_purchases_without_an_amount_are_not_counted(spark):
    customers = spark.createDataFrame([(1, "A", 20, "male", 1, 1.0)], schemas.CUSTOMERS)
    rows = [(i, 1, amount, "f", i) for i, amount in enumerate([20.0, None, float("nan")] * 2000)]
    purchases = spark.createDataFrame(rows, "trans_id long, cust_id long, trans_total float, _row_file string, _row_index long")
    got = approximate.sampled_age_gender_stats(customers, purchases).first()
    assert abs(got["est_count"] - 2000) <= 4 * math.sqrt(2000 * 0.95 / 0.05) and got["est_avg"] == 20.0


def test_total_of_no_names(spark):
    empty = spark.createDataFrame([], schemas.CUSTOMERS)
    assert [tuple(r) for r in approximate.approx_distinct_names(empty).collect()] == [(0, None, 0)]
