"""Hand-derived results of the reports on the small fixture."""

import os
import tempfile

from tallyframe.plans import reports, text_jobs
from tests import fixtures


def _lines(df):
    return sorted(r[0] for r in df.collect())


def _out(name):
    return os.path.join(tempfile.mkdtemp(prefix="golden-"), name)


def test_customer_summary_text(spark):
    got = text_jobs.customer_summary_formatted(spark, fixtures.customers(spark), fixtures.purchases(spark),
                                               _out("summary"))
    assert _lines(got) == sorted([
        "1,Ann,1000.500000,3,1010.500000,3",
        "2,Bob,2000.250000,1,200.250000,1",
        "3,Bob,3000.000000,1,300.000000,10",
        "4,Dee,4000.000000,1,400.500000,10",
        "5,Eve,5000.000000,0,0.000000,10",
        "6,Fay,6000.000000,1,50.000000,2",
        "10,Gus,7000.000000,2,-12.500000,4",
        ",,0.000000,1,77.000000,9",
    ])


def test_customer_summary_rows(spark):
    rows = {r["id"]: r for r in reports.customer_summary(fixtures.customers(spark),
                                                         fixtures.purchases(spark)).collect()}
    assert rows[5]["num_transactions"] == 0 and rows[5]["total_sum"] == 0.0 and rows[5]["min_items"] == 10
    assert rows[4]["min_items"] == 10
    assert rows[None]["num_transactions"] == 1 and rows[None]["name"] == ""


def test_country_amount_and_stats(spark):
    cca = reports.customer_country_amount(fixtures.customers(spark), fixtures.purchases(spark))
    assert sorted((r[0] if r[0] is not None else -1, r[1], r[2]) for r in cca.collect()) == sorted([
        (1, 1, 100.0), (2, 1, 200.25), (3, 2, 300.0), (4, 2, 400.5), (5, 2, 0.0), (6, 3, 50.0),
        (10, 10, -7.5), (-1, 0, 77.0)])
    stats = sorted(tuple(r) for r in reports.country_stats(cca).collect())
    assert stats == [(0, 1, 77.0, 77.0), (1, 2, 100.0, 200.25), (2, 3, 0.0, 400.5),
                     (3, 1, 50.0, 50.0), (10, 1, -7.5, 0.0)]


def test_demographic_amount_and_stats(spark):
    cda = reports.customer_demographic_amount(fixtures.customers(spark), fixtures.purchases(spark))
    unmatched = [tuple(r) for r in cda.collect() if r["id"] is None]
    assert unmatched == [(None, 0, "", 77.0)]
    stats = sorted(tuple(r) for r in reports.age_gender_customer_stats(cda).collect())
    assert stats == sorted([
        ("", "", 77.0, 77.0, 77.0),
        ("", "female", 50.0, 50.0, 50.0),
        ("", "male", -7.5, 0.0, -7.5),
        ("[10 to 20)", "female", 100.0, 100.0, 100.0),
        ("[10 to 20)", "male", 200.25, 200.25, 200.25),
        ("[20 to 30)", "male", 300.0, 300.0, 300.0),
        ("[60 to 70]", "female", 0.0, 400.5, 200.25),
    ])


def test_least_active_customers(spark):
    got = sorted(tuple(r) for r in reports.least_active_customers(
        fixtures.customers(spark), fixtures.purchases(spark)).collect())
    assert got == [("Dee", 1), ("Fay", 1)]


def test_least_active_customers_empty_without_purchases(spark):
    none = fixtures.purchases(spark).limit(0)
    assert reports.least_active_customers(fixtures.customers(spark), none).count() == 0


def test_country_count_outliers(spark):
    got = sorted(tuple(r) for r in reports.country_count_outliers(fixtures.customers(spark), 2, 2).collect())
    assert got == [(2, 3), (3, 1), (10, 1)]


def test_age_gender_transaction_stats(spark):
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in reports.age_gender_transaction_stats(
        fixtures.customers(spark), fixtures.purchases(spark)).collect()}
    assert set(got) == {("[10 to 20)", "female"), ("[10 to 20)", "male"), ("[20 to 30)", "male"),
                        ("[60 to 70)", "female"), ("[60 to 70)", "male")}
    lo, hi, avg = got[("[10 to 20)", "female")]
    assert (lo, hi) == (10.5, 900.0) and abs(avg - 336.8333333333333) < 1e-9
    assert got[("[60 to 70)", "female")] == (50.0, 400.5, 225.25)
    assert got[("[60 to 70)", "male")] == (-7.5, -5.0, -6.25)


def test_repeated_customer_row_multiplies_pairs(spark):
    from tallyframe import schemas
    doubled = spark.createDataFrame(fixtures.CUSTOMER_ROWS + [fixtures.CUSTOMER_ROWS[3]], schemas.CUSTOMERS)
    got = dict(tuple(r) for r in reports.matched_counts_by_name(doubled, fixtures.purchases(spark)).collect())
    assert got["Dee"] == 2
    summary = reports.customer_summary(doubled, fixtures.purchases(spark))
    assert summary.where("id = 4").count() == 1


def test_nan_amount_rules(spark):
    from tallyframe import schemas
    rows = fixtures.PURCHASE_ROWS + [(11, 1, float("nan"), 1, "k")]
    p = spark.createDataFrame(rows, schemas.PURCHASES)
    c = fixtures.customers(spark)
    summary = {r["id"]: r for r in reports.customer_summary(c, p).collect()}
    assert summary[1]["total_sum"] != summary[1]["total_sum"]
    cca = {r["id"]: r["trans_total"] for r in reports.customer_country_amount(c, p).collect()}
    assert cca[1] != cca[1]
    stats = {r["country_code"]: r for r in reports.country_stats(reports.customer_country_amount(c, p)).collect()}
    assert stats[1]["min_trans_total"] == 200.25 and stats[1]["max_trans_total"] == 200.25
    ag = {(r[0], r[1]): r for r in reports.age_gender_transaction_stats(c, p).collect()}
    row = ag[("[10 to 20)", "female")]
    assert row["min_trans_total"] == 10.5
    assert row["max_trans_total"] != row["max_trans_total"] and row["avg_trans_total"] != row["avg_trans_total"]


def test_unique_ids_option_gives_the_same_summary(spark):
    c, p = fixtures.customers(spark), fixtures.purchases(spark)
    key = lambda r: repr(tuple(r))
    for build in (reports.customer_summary, reports.customer_country_amount, reports.customer_demographic_amount):
        assert sorted(map(key, build(c, p).collect())) == sorted(map(key, build(c, p, assume_unique_ids=True).collect()))


def test_edge_cases(spark):
    from tallyframe import schemas
    c = fixtures.customers(spark)
    p = fixtures.purchases(spark)
    # a null age forms its own (null) band in the per-purchase statistics
    with_null_age = spark.createDataFrame(fixtures.CUSTOMER_ROWS[:-1] + [(10, "Gus", None, "male", 10, 7000.0)],
                                          schemas.CUSTOMERS)
    bands = {(r[0], r[1]) for r in reports.age_gender_transaction_stats(with_null_age, p).collect()}
    assert (None, "male") in bands
    # one NaN amount: min and max skip it, the mean becomes NaN
    nan_rows = [(11, 2, float("nan"), 1, "n")]
    cda = reports.customer_demographic_amount(c, spark.createDataFrame(fixtures.PURCHASE_ROWS + nan_rows,
                                                                       schemas.PURCHASES))
    stats = {(r[0], r[1]): r for r in reports.age_gender_customer_stats(cda).collect()}
    male_teen = stats[("[10 to 20)", "male")]
    assert male_teen["min_trans_total"] is None and male_teen["max_trans_total"] == 0.0
    assert male_teen["avg_trans_total"] != male_teen["avg_trans_total"]
    # strict bounds: with low 2 and high 3, counts of exactly 2 and 3 stay out
    counts = spark.createDataFrame([(i, f"c{i}", 30, "male", cc, 1.0) for i, cc in
                                    enumerate([1, 2, 2, 3, 3, 3, 4, 4, 4, 4])], schemas.CUSTOMERS)
    assert sorted(tuple(r) for r in reports.country_count_outliers(counts, 2, 3).collect()) == [(1, 1), (4, 4)]
    # no purchases at all
    none = p.limit(0)
    assert reports.age_gender_transaction_stats(c, none).count() == 0
    summary = reports.customer_summary(c, none).collect()
    assert {(r["num_transactions"], r["total_sum"], r["min_items"]) for r in summary} == {(0, 0.0, 10)}
    # a repeated id is one summary row but two rows per country
    doubled = spark.createDataFrame(fixtures.CUSTOMER_ROWS + [fixtures.CUSTOMER_ROWS[0]], schemas.CUSTOMERS)
    assert dict(tuple(r) for r in reports.country_count_outliers(doubled, 0, 0).collect())[1] == 3


def test_six_decimal_lines_match_exact_rounding(spark):
    """Every formatted line equals exact half-even rounding of the exact float sums."""
    import math
    from decimal import ROUND_HALF_EVEN, Decimal
    from fractions import Fraction

    from tests.conftest import duck, tables_dir

    folder = tables_dir("sf0.01")
    con = duck(folder)
    latest = {}
    for cid, name, age, gender, country, salary in con.execute(
            "SELECT id, name, age, gender, country_code, salary FROM customers").fetchall():
        row = (name, age, gender, country, salary)
        best = latest.get(cid)
        key = tuple((0,) if v is None else (1, v) for v in row)
        if best is None or key > best[0]:
            latest[cid] = (key, row)
    sums, counts, items = {}, {}, {}
    for cust, total, n_items in con.execute("SELECT cust_id, trans_total, trans_num_items FROM purchases").fetchall():
        counts[cust] = counts.get(cust, 0) + 1
        if total is not None:
            sums[cust] = sums.get(cust, Fraction(0)) + (Fraction(total) if not math.isnan(total) else Fraction(0))
            if math.isnan(total):
                sums.setdefault(("nan", cust), True)
        if n_items is not None:
            items[cust] = min(items.get(cust, 10), n_items)

    def six(value):
        exact = Decimal(value.numerator) / Decimal(value.denominator)
        return str(exact.quantize(Decimal("0.000001"), ROUND_HALF_EVEN))

    from decimal import getcontext
    getcontext().prec = 60
    expected = set()
    keys = set(latest) | set(counts)
    for k in keys:
        name, salary = ("", 0.0) if k not in latest else (latest[k][1][0] or "", latest[k][1][4] or 0.0)
        total = "NaN" if ("nan", k) in sums else six(sums.get(k, Fraction(0)))
        expected.add(",".join(["" if k is None or k not in latest else str(k), name, six(Fraction(salary)),
                               str(counts.get(k, 0)), total, str(min(items.get(k, 10), 10))]))
    import os
    import tempfile
    got = {r[0] for r in text_jobs.customer_summary_formatted(
        spark, spark.read.parquet(folder + "/customers.parquet"), spark.read.parquet(folder + "/purchases.parquet"),
        os.path.join(tempfile.mkdtemp(prefix="exact-"), "lines")).collect()}
    assert got == expected
