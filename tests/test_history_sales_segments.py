"""Version history, the sales table and buyer scores on made-up rows, against plain Python."""

import datetime as dt
import random
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import history, sales, segments
from tests import fixtures

LINES = "file string, line_no long, line string"


@pytest.mark.parametrize("block", [2, 7, 100_000])
def test_versions_do_not_depend_on_blocks(spark, block):
    rng = random.Random(1)
    rows = [(f"f{i % 3}", i, f"{rng.choice([1, 1, 1, 2, 3])},{rng.choice('AB')},20,male,{rng.choice('12')},5") for i in range(200)]
    rows += [("f0", 900, "bad"), ("f2", 901, "4,é,1,,2,3")]
    expected = []
    parsed = sorted((line.split(","), file, no) for file, no, line in rows if line != "bad")
    for key, lines in groupby(sorted(parsed, key=lambda r: (int(r[0][0]), r[1], r[2])), key=lambda r: int(r[0][0])):
        before, found = None, []
        for values, file, no in lines:
            if values != before:
                found.append((key, len(found) + 1, values[1], file, no))
            before = values
        expected += [(*v, v is found[-1]) for v in found]
    df = spark.createDataFrame(rows, LINES).repartition(3)
    got = history.customer_version_history(df, block).select("id", "version", "name", "from_file", "from_line_no", "is_current")
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_current_versions_are_the_last_lines(spark):
    rows = [("a", i, f"{i % 7},N{i % 5},20,male,1,{i % 3}") for i in range(100)]
    current = history.customer_version_history(spark.createDataFrame(rows, LINES)).where("is_current")
    assert {(r["id"], r["name"], r["salary"]) for r in current.collect()} == {
        (i % 7, f"N{i % 5}", float(i % 3)) for i in range(93, 100)}


def test_each_month_has_files_of_even_size_and_is_read_alone(spark, tmp_path):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, i % 9 if i % 10 else None, 1.5, 1, "made up", start + dt.timedelta(days=0 if i < 900 else i % 300)) for i in range(1000)]
    purchases = spark.createDataFrame(rows + rows[:50], "trans_id long, cust_id long, trans_total float, trans_num_items int, "
                                                        "trans_desc string, trans_time timestamp")
    out = str(tmp_path / "sales")
    table = sales.sales_fact_table_job(spark, fixtures.customers(spark), purchases, out, rows_per_file=100)
    aside = sales.read_set_aside(spark, out)
    assert table.count() + aside.count() == 1000 and aside.where("cust_id IN (1, 2, 3, 4, 5, 6)").count() == 0
    sizes = [r[0] for r in table.where("month = '2025-01-01'").groupBy(F.input_file_name()).count().select("count").collect()]
    assert len(sizes) >= 9 and max(sizes) < 2.2 * min(sizes)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        month = table.where("month = '2025-03-01'").select("trans_id")
        plan = month._jdf.queryExecution().executedPlan()
        month._jdf.collect()
        opened = plan.collectLeaves().apply(0).metrics().get("numFiles").get().value()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert opened == len(list((tmp_path / "sales" / "buyer=known" / "month=2025-03-01").glob("*.parquet"))) > 0
    with pytest.raises(FileExistsError):
        sales.sales_fact_table_job(spark, fixtures.customers(spark), purchases, out)


@pytest.mark.parametrize("buyers,amounts", [(1, 3), (4, 2), (97, 5), (500, 1000)])
def test_scores_equal_a_full_ranking(spark, buyers, amounts):
    rng = random.Random(buyers)
    rows = [(i, rng.randrange(buyers), rng.choice([float("nan"), None, -0.1, 0.1, 0.2, 0.3, rng.randrange(amounts) / 7, 1e7]),
             dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(50))) for i in range(buyers * 4)]
    df = spark.createDataFrame([r for r in rows], "trans_id long, cust_id long, trans_total float, trans_time timestamp")
    stored = {}
    for r in df.collect():
        last, n, spent = stored.get(r["cust_id"], (r["trans_time"], 0, Fraction(0)))
        amount = r["trans_total"]
        stored[r["cust_id"]] = (max(last, r["trans_time"]), n + 1,
                                spent + (Fraction(amount) if amount is not None and amount == amount else 0))
    expected = {}
    for key, values in stored.items():
        expected[key] = tuple(1 + 5 * sum(other[i] < values[i] for other in stored.values()) // len(stored) for i in range(3))
    got = segments.customer_rfm_segments(spark, df.union(df.limit(3))).collect()
    assert {r["cust_id"]: tuple(r[1:4]) for r in got} == expected
    assert all(r["segment_size"] == list(expected.values()).count(tuple(r[1:4])) for r in got)


def test_no_buyers(spark):
    empty = fixtures.timed_purchases(spark).where("false")
    assert segments.customer_rfm_segments(spark, empty).collect() == []
