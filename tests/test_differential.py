"""Reports against their SQL on random small tables (all values made up by Hypothesis).

The tables mix nulls, NaN amounts, repeated customer ids, re-delivered
purchase copies and shared names, so both sides must agree on every rule.
"""

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tallyframe import schemas
from tallyframe.plans import reports
from tests.conftest import assert_same_rows

ids = st.integers(min_value=1, max_value=6)
amounts = st.one_of(st.none(), st.just(float("nan")), st.floats(-50, 2000, width=32, allow_nan=False))
customer = st.tuples(ids, st.sampled_from(["Ann", "Bob", "ann ", "", None]),
                     st.one_of(st.none(), st.integers(0, 80)), st.sampled_from(["male", "female", "Male", None]),
                     st.one_of(st.none(), st.integers(0, 11)), st.one_of(st.none(), st.floats(0, 9000, width=32)))
purchase = st.tuples(st.integers(1, 30), st.one_of(st.none(), st.integers(1, 8)), amounts,
                     st.one_of(st.none(), st.integers(0, 14)), st.just("d"))

CASES = [
    ("customer_summary", lambda c, p: reports.customer_summary(c, p), reports.CUSTOMER_SUMMARY_SQL),
    ("country_stats", lambda c, p: reports.country_stats(reports.customer_country_amount(c, p)),
     reports.COUNTRY_STATS_SQL),
    ("age_gender_customer_stats", lambda c, p: reports.age_gender_customer_stats(
        reports.customer_demographic_amount(c, p)), reports.AGE_GENDER_CUSTOMER_STATS_SQL),
    ("least_active_customers", lambda c, p: reports.least_active_customers(c, p),
     reports.LEAST_ACTIVE_CUSTOMERS_SQL),
    ("age_gender_transaction_stats", lambda c, p: reports.age_gender_transaction_stats(c, p),
     reports.AGE_GENDER_TRANSACTION_STATS_SQL),
]


def _copies_agree(rows):
    first = {}
    return [first.setdefault(r[0], r) for r in rows]


ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "float": pa.float32(), "string": pa.string()}


def _table(rows, schema):
    """Rows as an Arrow table; unlike pandas, Arrow keeps NaN and null apart."""
    columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    return pa.table({f.name: pa.array(list(col), type=ARROW_TYPES[f.dataType.simpleString()])
                     for f, col in zip(schema.fields, columns)})


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(customer, max_size=9), st.lists(purchase, max_size=20))
def test_reports_agree_with_sql(spark, customers, purchases):
    purchases = _copies_agree(purchases)
    c = spark.createDataFrame(customers, schemas.CUSTOMERS)
    p = spark.createDataFrame(purchases, schemas.PURCHASES)
    con = duckdb.connect()
    con.register("customers", _table(customers, schemas.CUSTOMERS))
    con.register("purchases", _table(purchases, schemas.PURCHASES))
    for name, build, sql in CASES:
        assert_same_rows(build(c, p).collect(), con.execute(sql).fetchall(), name)


def _timed_purchase():
    import datetime as dt
    base = dt.datetime(2025, 3, 30, 22, 0)
    times = st.integers(0, 60).map(lambda h: base + dt.timedelta(hours=h * 7))
    delays = st.sampled_from([0, 30, 4000, 90000])
    return st.tuples(st.integers(1, 30), st.one_of(st.none(), st.integers(1, 8)), amounts,
                     st.one_of(st.none(), st.integers(0, 14)), st.sampled_from(["d", " ", None]),
                     times, delays).map(lambda r: r[:6] + (r[5] + dt.timedelta(seconds=r[6]),))


def _timed_table(rows):
    tz = pa.timestamp("us", tz="UTC")
    columns = list(zip(*rows)) if rows else [[] for _ in range(7)]
    types = [pa.int64(), pa.int64(), pa.float32(), pa.int32(), pa.string(), tz, tz]
    names = schemas.PURCHASES_TIMED.names
    utc = [[v.replace(tzinfo=__import__("datetime").timezone.utc) if hasattr(v, "tzinfo") else v for v in col]
           for col in columns]
    return pa.table({n: pa.array(col, type=t) for n, col, t in zip(names, utc, types)})


def _spending_cases():
    from tallyframe.plans import quality, rankings, spending
    return [
        ("customer_spend_profile", lambda c, p: spending.customer_spend_profile(p), spending.CUSTOMER_SPEND_PROFILE_SQL),
        ("country_spend_summary", spending.country_spend_summary, spending.COUNTRY_SPEND_SUMMARY_SQL),
        ("country_stats_all_purchases", spending.country_stats_all_purchases,
         spending.COUNTRY_STATS_ALL_PURCHASES_SQL),
        ("country_age_gender_rollup", spending.country_age_gender_rollup, spending.COUNTRY_AGE_GENDER_ROLLUP_SQL),
        ("top_spenders_per_country", spending.top_spenders_per_country, spending.TOP_SPENDERS_PER_COUNTRY_SQL),
        ("daily_country_spend", spending.daily_country_spend, spending.DAILY_COUNTRY_SPEND_SQL),
        ("monthly_active_customers", lambda c, p: spending.monthly_active_customers(p),
         spending.MONTHLY_ACTIVE_CUSTOMERS_SQL),
        ("purchase_gap_stats", lambda c, p: spending.purchase_gap_stats(p), spending.PURCHASE_GAP_STATS_SQL),
        ("hourly_purchase_profile", lambda c, p: spending.hourly_purchase_profile(p),
         spending.HOURLY_PURCHASE_PROFILE_SQL),
        ("purchase_domain_violations", lambda c, p: quality.purchase_domain_violations(p, c),
         quality.PURCHASE_DOMAIN_VIOLATIONS_SQL),
        ("orphan_purchases", lambda c, p: quality.orphan_purchases(p, c), quality.ORPHAN_PURCHASES_SQL),
        ("late_purchases", lambda c, p: quality.late_purchases(p), quality.LATE_PURCHASES_SQL),
        ("least_active_customer_ids", rankings.least_active_customer_ids, rankings.LEAST_ACTIVE_CUSTOMER_IDS_SQL),
        ("name_transaction_counts", rankings.name_transaction_counts, rankings.NAME_TRANSACTION_COUNTS_SQL),
        ("country_distinct_customer_outliers", lambda c, p: rankings.country_distinct_customer_outliers(c),
         rankings.COUNTRY_DISTINCT_CUSTOMER_OUTLIERS_SQL),
        ("customer_domain_violations", lambda c, p: quality.customer_domain_violations(c),
         quality.CUSTOMER_DOMAIN_VIOLATIONS_SQL),
        ("duplicate_customer_ids", lambda c, p: quality.duplicate_customer_ids(c), quality.DUPLICATE_CUSTOMER_IDS_SQL),
        ("customers_without_purchases", quality.customers_without_purchases,
         quality.CUSTOMERS_WITHOUT_PURCHASES_SQL),
        ("shared_customer_names", lambda c, p: quality.shared_customer_names(c), quality.SHARED_CUSTOMER_NAMES_SQL),
        ("repeated_purchase_rows", lambda c, p: quality.repeated_purchase_rows(p), quality.REPEATED_PURCHASE_ROWS_SQL),
        ("items_per_purchase_distribution", lambda c, p: spending.items_per_purchase_distribution(p),
         spending.ITEMS_PER_PURCHASE_DISTRIBUTION_SQL),
        ("monthly_retention", lambda c, p: spending.monthly_retention(p), spending.MONTHLY_RETENTION_SQL),
        ("cohort_retention", lambda c, p: spending.cohort_retention(p), spending.COHORT_RETENTION_SQL),
    ]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(customer, max_size=9), st.lists(_timed_purchase(), max_size=20))
def test_spending_reports_agree_with_sql(spark, customers, purchases):
    purchases = _copies_agree(purchases)
    c = spark.createDataFrame(customers, schemas.CUSTOMERS)
    p = spark.createDataFrame(purchases, schemas.PURCHASES_TIMED)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("customers", _table(customers, schemas.CUSTOMERS))
    con.register("purchases", _timed_table(purchases))
    for name, build, sql in _spending_cases():
        assert_same_rows(build(c, p).collect(), con.execute(sql).fetchall(), name)


TOKENS = ["1", "12", "-3", "+4", " 5 ", "007", "12.7", "2.6822E+03", "1e39", "1e-50", "-.5", "5.", ".", "x", "NULL",
          "NaN", "Infinity", "", " ", "99999999999999999999", "2147483648", '"q', "Ann", "male", "a b"]


def _line():
    field = st.sampled_from(TOKENS)
    sep = st.sampled_from([",", ",", ",", ";"])
    end = st.sampled_from(["", "", ",", "\r", ",,"])
    return st.tuples(st.lists(st.tuples(field, sep), min_size=0, max_size=8), end).map(
        lambda t: "".join(f + s for f, s in t[0])[:-1] + t[1] if t[0] else t[1])


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(_line(), min_size=1, max_size=30))
def test_line_parsers_agree_with_sql(spark, texts):
    from tallyframe.plans import text_jobs
    from tallyframe.sources import lines as L
    rows = [("f.txt", i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.LINES)
    con = duckdb.connect()
    for name in ("customer_lines", "purchase_lines"):
        con.register(name, pa.table({"file": pa.array([r[0] for r in rows]),
                                     "line_no": pa.array([r[1] for r in rows], type=pa.int64()),
                                     "line": pa.array([r[2] for r in rows])}))
    checks = [
        (L.accepted(L.classify_customer_lines(df), L.CUSTOMER_LAYOUT), text_jobs.INGEST_CUSTOMER_LINES_SQL),
        (L.accepted(L.classify_purchase_lines(df), L.PURCHASE_LAYOUT), text_jobs.INGEST_PURCHASE_LINES_SQL),
        (L.load_customer_lines_lenient(df), text_jobs.LOAD_CUSTOMER_LINES_LENIENT_SQL),
        (L.load_purchase_lines_lenient(df), text_jobs.LOAD_PURCHASE_LINES_LENIENT_SQL),
    ]
    for got, sql in checks:
        assert_same_rows(got.collect(), con.execute(sql).fetchall(), sql[:40])
