"""Reports on what was known, who is active and who comes again, on made-up rows and against plain Python."""

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.running import greatest_before, sum_before
from tallyframe.plans import activity, forecast, names, reach, spending
from tallyframe.sources.tables import read_customers, read_purchases
from tests import fixtures
from tests.conftest import tables_dir


@pytest.mark.parametrize("period", [1, 7, 10_000])
def test_running_totals_do_not_depend_on_periods(spark, period):
    rng = random.Random(period)
    rows = [(i, "hot" if i % 3 else f"k{i % 5}", rng.randrange(-50, 50), rng.randrange(9)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, k string, t long, v long").repartition(5)
    both = sum_before(greatest_before(df, "k", "t", F.col("v"), period, "most"), "k", "t", F.col("v"), period, "total")
    for r in both.collect():
        earlier = [v for _, k, t, v in rows if k == r["k"] and t < r["t"]]
        assert (r["most"], r["total"]) == (max(earlier, default=None), sum(earlier))


def test_a_late_purchase_is_unknown_until_it_arrives(spark):
    def at(hour):
        return fixtures.START + dt.timedelta(hours=hour)
    rows = [(1, 5, at(0), at(1)), (2, 5, at(2), at(50)), (3, 5, at(3), at(4)), (4, 5, at(60), at(61)), (5, 5, at(59), at(61)),
            (6, None, at(1), at(1)), (7, 8, at(1), at(1))]
    df = spark.createDataFrame(rows + rows[:3], "trans_id long, cust_id long, trans_time timestamp, ingested_at timestamp")
    got = {r["trans_id"]: r["known_trans_id"] for r in activity.last_purchase_known(df).collect()}
    assert got == {1: None, 3: 1, 2: 3, 4: 3, 5: 3, 7: None}


def test_all_names_at_most_one_edit_apart_are_found(spark):
    made_up = ["", "a", "b", "ab", "ba", "aab", "aaab", "abab", "Ann", "Anne", "Anna", "Ana", "an", " ANN ", "ANNE", "жук", "жуки", "лук", "😀a", "😀", "x" * 300,
               "x" * 299 + "y", "x" * 301]
    rows = [(i, n) for i, n in enumerate(made_up + ["Ann"] * 50 + [None])]
    stored = [(r["id"], r["name"]) for r in read_customers(spark, tables_dir("sf0.1")).collect()]

    def near(a, b):
        a, b = (n.strip(" ").lower() for n in (a, b))
        if a == b:
            return True
        if abs(len(a) - len(b)) > 1:
            return False
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]
    for table in (rows, stored):
        ids = {}
        for i, n in table:
            ids.setdefault(n, set()).add(i)
        ids.pop(None, None)
        expected = [(a, b, len(ids[a]), len(ids[b])) for a, b in combinations(sorted(ids), 2) if near(a, b)]
        got = names.similar_names(spark.createDataFrame(table, "id long, name string")).collect()
        assert sorted(tuple(r) for r in got) == expected


def test_buyers_who_come_again_score_higher(spark):
    start = dt.datetime(2025, 1, 1)
    rng = random.Random(3)
    rows = []
    for buyer in range(1500):
        every, day = rng.choice([2, 5, 20, 60]), 0.0
        while (day := day + rng.expovariate(1 / every)) < 120:
            rows.append((len(rows), buyer, start + dt.timedelta(days=day), start + dt.timedelta(days=day, hours=rng.choice([0, 0, 90]))))
    df = spark.createDataFrame(rows, "trans_id long, cust_id long, trans_time timestamp, ingested_at timestamp")
    got = forecast.next_week_buyers_model(spark, df).collect()
    cutoff = max(r[2] for r in rows) - dt.timedelta(days=7)
    assert {r["cust_id"] for r in got} == {r[1] for r in rows if max(r[2:]) <= cutoff}
    later = {r[1] for r in rows if r[2] > cutoff}
    assert all(r["bought"] == (r["cust_id"] in later) for r in got)
    yes, no = ([r["score"] for r in got if r["bought"] is b] for b in (True, False))
    assert min(len(yes), len(no)) >= 100
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) >= 0.75 * len(yes) * len(no)
    assert abs(sum(yes + no) / len(got) - len(yes) / len(got)) < 0.1

    moved = df.withColumn("cust_id", F.when(F.col("trans_time") > F.lit(cutoff), F.lit(1)).otherwise(F.col("cust_id")))
    again = {r["cust_id"]: r["score"] for r in forecast.next_week_buyers_model(spark, moved).collect()}
    assert again == pytest.approx({r["cust_id"]: r["score"] for r in got}, abs=1e-9)


def test_scores_without_anything_to_learn_from(spark):
    assert forecast.next_week_buyers_model(spark, fixtures.timed_purchases(spark).where("false")).collect() == []
    rows = [(1, 1, fixtures.START, fixtures.START), (2, 2, fixtures.START + dt.timedelta(days=8), fixtures.START + dt.timedelta(days=8))]
    df = spark.createDataFrame(rows, "trans_id long, cust_id long, trans_time timestamp, ingested_at timestamp")
    assert [tuple(r) for r in forecast.next_week_buyers_model(spark, df).collect()] == [(1, 0.5, False)]


def test_stored_sketches_give_the_buyers_of_any_period(spark, tmp_path):
    customers, purchases = (read(spark, tables_dir("sf0.1")) for read in (read_customers, read_purchases))
    table = str(tmp_path / "daily")
    reach.add_daily_buyers(customers, purchases.where("trans_time < '2025-07-01'"), table)
    earlier = set((tmp_path / "daily").glob("*.parquet"))
    reach.add_daily_buyers(customers, purchases.where("trans_time >= '2025-07-01'"), table)
    new = [str(f) for f in set((tmp_path / "daily").glob("*.parquet")) - earlier]
    assert spark.read.parquet(*new).where("day < '2025-07-01'").count() == 0
    reach.add_daily_buyers(customers, purchases.where("trans_time >= '2025-12-01'"), table)
    daily = spark.read.parquet(table)
    countries = customers.groupBy("id").agg(F.max(F.struct("name", "age", "gender", "country_code")).alias("c"))
    for days in ("day >= '2025-06-28' AND day < '2025-07-04'", "true"):
        bought = purchases.withColumn("day", F.to_date("trans_time")).where(days)
        exact = {r[0]: r[1] for r in bought.join(countries, F.col("cust_id") == F.col("id"))
                 .groupBy("c.country_code").agg(F.count_distinct("cust_id")).collect()}
        got = {r["country_code"]: r["buyers"] for r in reach.distinct_buyers(daily.where(days)).collect()}
        assert got == pytest.approx(exact, rel=0.05)


def test_outliers_of_countries_whose_amounts_do_not_overlap(spark):
    customers = spark.createDataFrame([(i, "made up", 30, "male", 1 + i % 2, 1.0) for i in range(6)], fixtures.customers(spark).schema)
    rows = [(i, i % 6, (10.0 if i % 2 == 0 else 5000.0) + i % 5) for i in range(600)] + [(900, 2, 5000.0), (901, 3, 10.0), (902, 77, 1e6)]
    got = spending.amount_outliers_by_country(customers, spark.createDataFrame(rows, "trans_id long, cust_id long, trans_total float"))
    assert {(r["trans_id"], r["country_code"]) for r in got.collect()} == {(900, 1), (901, 2)}
