"""Generated tables: domains, valid keys and repeatability."""

from pyspark.sql import functions as F

from tallyframe.sources.generate import generate_customers, generate_transactions


def test_customer_domains(spark):
    c = generate_customers(spark, 2000, seed=4, partitions=3)
    r = c.agg(F.count("*"), F.min("id"), F.max("id"), F.min("age"), F.max("age"), F.min("country_code"),
              F.max("country_code"), F.min("salary"), F.max("salary"), F.min(F.length("name")),
              F.max(F.length("name")), F.count_distinct("gender")).first()
    assert tuple(r) [:7] == (2000, 1, 2000, 10, 70, 1, 10)
    assert 100 <= r[7] and r[8] <= 10000 and r[9] >= 10 and r[10] <= 20 and r[11] == 2
    assert c.where(~F.col("name").rlike("^[a-zA-Z0-9]+$")).count() == 0


def test_transaction_domains_and_keys(spark):
    t = generate_transactions(spark, 5000, n_customers=300, seed=4, partitions=4)
    r = t.agg(F.min("cust_id"), F.max("cust_id"), F.min("trans_num_items"), F.max("trans_num_items"),
              F.min("trans_total"), F.max("trans_total"), F.min(F.length("trans_desc")),
              F.max(F.length("trans_desc"))).first()
    assert r[0] >= 1 and r[1] <= 300 and (r[2], r[3]) == (1, 10)
    assert r[4] >= 10 and r[5] <= 1000 and r[6] >= 20 and r[7] <= 50


def test_same_rows_for_same_seed(spark):
    a = sorted(generate_transactions(spark, 500, 50, seed=9, partitions=1).collect())
    b = sorted(generate_transactions(spark, 500, 50, seed=9, partitions=6).collect())
    c = sorted(generate_transactions(spark, 500, 50, seed=10, partitions=1).collect())
    assert a == b and a != c
