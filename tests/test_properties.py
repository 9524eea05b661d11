"""Laws of the reports on small random tables (values are made up by Hypothesis)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe import schemas
from tallyframe.plans import reports, spending

ids = st.integers(min_value=1, max_value=8)
customer = st.tuples(ids, st.sampled_from(["Ann", "Bob", "ann ", None]), st.one_of(st.none(), st.integers(0, 90)),
                     st.sampled_from(["male", "female", "Male", None]), st.one_of(st.none(), st.integers(0, 12)),
                     st.one_of(st.none(), st.floats(0, 20000, width=32)))
purchase = st.tuples(st.integers(1, 40), st.one_of(st.none(), st.integers(1, 10)),
                     st.one_of(st.none(), st.floats(-100, 1000, width=32)), st.one_of(st.none(), st.integers(0, 15)),
                     st.just("d"))

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _copies_agree(rows):
    first = {}
    return [first.setdefault(r[0], r) for r in rows]


@SETTINGS
@given(st.lists(customer, max_size=10), st.lists(purchase, max_size=25))
def test_summary_counts_add_up(spark, customers, purchases):
    c = spark.createDataFrame(customers, schemas.CUSTOMERS)
    p = spark.createDataFrame(_copies_agree(purchases), schemas.PURCHASES)
    rows = reports.customer_summary(c, p).collect()
    assert sum(r["num_transactions"] for r in rows) == len(purchases)
    assert len({r["id"] for r in rows if r["id"] is not None}) == len({r[0] for r in customers})
    assert all(r["min_items"] <= 10 for r in rows)


@SETTINGS
@given(st.lists(customer, max_size=10), st.lists(purchase, max_size=25))
def test_country_counts_add_up_and_order_does_not_matter(spark, customers, purchases):
    c = spark.createDataFrame(customers, schemas.CUSTOMERS)
    p = spark.createDataFrame(_copies_agree(purchases), schemas.PURCHASES)
    cca = reports.customer_country_amount(c, p)
    stats = reports.country_stats(cca).collect()
    assert sum(r["num_customers"] for r in stats) == cca.count()
    flipped = spark.createDataFrame(list(reversed(_copies_agree(purchases))), schemas.PURCHASES)
    again = reports.country_stats(reports.customer_country_amount(
        spark.createDataFrame(list(reversed(customers)), schemas.CUSTOMERS), flipped)).collect()
    key = lambda r: repr(tuple(r))
    assert sorted(map(key, stats)) == sorted(map(key, again))


@SETTINGS
@given(st.lists(purchase, min_size=1, max_size=25))
def test_items_distribution_shares_sum_to_one(spark, purchases):
    import datetime as dt
    t = dt.datetime(2025, 5, 1)
    timed = [r + (t, t) for r in _copies_agree(purchases)]
    rows = spending.items_per_purchase_distribution(
        spark.createDataFrame(timed, schemas.PURCHASES_TIMED)).collect()
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9
    assert sum(r["num_purchases"] for r in rows) == len({r[0] for r in purchases})
