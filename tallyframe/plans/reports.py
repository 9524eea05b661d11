"""The classic customer and purchase reports.

* ``customer_summary``: per customer, purchase count, total spent and the
  fewest items in one purchase; buyers without a customer record are kept.
* ``customer_country_amount`` / ``customer_demographic_amount``: per
  customer, one kept amount (that of the purchase with the greatest
  trans_id) with the customer's country, or age and gender. Later stages
  deliberately work on this single amount per customer.
* ``country_stats`` / ``age_gender_customer_stats``: second stages over those.
* ``least_active_customers``: names tied for the fewest matched purchases.
* ``country_count_outliers``: countries with unusually many or few customers.
* ``age_gender_transaction_stats``: min, max and mean over every matched
  purchase per age band and gender.

Purchases are always aggregated per buyer before meeting the customers, so a
buyer with a large share of all purchases is reduced map-side and never
skews a join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.bands import age_band_catch_all, age_band_strict
from tallyframe.operators.aggregates import exact_sum, max_floored, min_ignoring_nan
from tallyframe.operators.dedup import latest_customer_rows
from tallyframe.operators.joins import full_outer_with_defaults
from tallyframe.operators.ranking import min_with_ties, outside_range
from tallyframe.sources.tables import read_customers, read_purchases

CUSTOMER_COLS = ["id", "name", "age", "gender", "country_code", "salary"]


def _customer_rows(customers: DataFrame, assume_unique_ids: bool) -> DataFrame:
    """One row per customer id: the greatest row, or the rows as they are when ids are known unique.

    Passing ``assume_unique_ids=True`` for a table whose ids are unique by
    construction skips the aggregate (a shuffle and sort of all customers).
    """
    rows = customers.select(*CUSTOMER_COLS)
    return rows if assume_unique_ids else latest_customer_rows(rows)


def _last_amount_per_buyer(purchases: DataFrame) -> DataFrame:
    """The amount of each buyer's purchase with the greatest trans_id."""
    return purchases.groupBy("cust_id").agg(F.max_by("trans_total", "trans_id").alias("_amount"))


def summary_parts(customers: DataFrame, purchases: DataFrame, min_items_cap: int = 10,
                  assume_unique_ids: bool = False, exact_totals: bool = False) -> DataFrame:
    """The customer summary before typing: id, name, salary, count, total, fewest items.

    With ``exact_totals`` there is also the total as a decimal sum, for reports
    that print it to a fixed number of decimals; it is 0 when an amount is NaN,
    and ``total_is_nan`` says so.
    """
    latest = _customer_rows(customers, assume_unique_ids)
    totals, exact = [F.sum("trans_total").alias("_sum")], []
    if exact_totals:
        total, has_nan = exact_sum(F.col("trans_total"))
        totals += [total.alias("_exact"), has_nan.alias("_has_nan")]
        exact = [F.coalesce("_exact", F.lit(0).cast("decimal(38,6)")).alias("exact_total"),
                 F.coalesce("_has_nan", F.lit(False)).alias("total_is_nan")]
    per_buyer = purchases.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("_n"), *totals, F.min("trans_num_items").alias("_min_items"))
    joined = full_outer_with_defaults(latest.select("id", "name", "salary"), per_buyer, "id", "cust_id",
                                      {"name": "", "_n": 0})
    return joined.select(
        "id", "name",
        F.coalesce(F.col("salary").cast("double"), F.lit(0.0)).alias("salary"),
        F.col("_n").cast("long").alias("num_transactions"),
        F.coalesce(F.col("_sum"), F.lit(0.0)).alias("total_sum"), *exact,
        F.least(F.coalesce(F.col("_min_items"), F.lit(min_items_cap)), F.lit(min_items_cap))
        .cast("int").alias("min_items"))


def customer_summary(customers: DataFrame, purchases: DataFrame, min_items_cap: int = 10,
                     assume_unique_ids: bool = False) -> DataFrame:
    parts = summary_parts(customers, purchases, min_items_cap, assume_unique_ids)
    return parts.select("id", "name", "salary", "num_transactions",
                        F.col("total_sum").cast("double").alias("total_sum"), "min_items")


def customer_country_amount(customers: DataFrame, purchases: DataFrame,
                            assume_unique_ids: bool = False) -> DataFrame:
    latest = _customer_rows(customers, assume_unique_ids)
    joined = full_outer_with_defaults(latest.select("id", "country_code"), _last_amount_per_buyer(purchases),
                                      "id", "cust_id", {"country_code": 0})
    return joined.select("id", F.col("country_code").cast("int").alias("country_code"),
                         F.coalesce(F.col("_amount").cast("double"), F.lit(0.0)).alias("trans_total"))


def country_stats(country_amounts: DataFrame) -> DataFrame:
    """Per country: rows, smallest kept amount (NaN skipped), largest floored at 0."""
    return country_amounts.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("num_customers"),
        min_ignoring_nan(F.col("trans_total")).cast("double").alias("min_trans_total"),
        max_floored(F.col("trans_total"), 0.0).cast("double").alias("max_trans_total"))


def customer_demographic_amount(customers: DataFrame, purchases: DataFrame,
                                assume_unique_ids: bool = False) -> DataFrame:
    latest = _customer_rows(customers, assume_unique_ids)
    joined = full_outer_with_defaults(latest.select("id", "age", "gender"), _last_amount_per_buyer(purchases),
                                      "id", "cust_id", {"age": 0, "gender": ""})
    return joined.select("id", F.col("age").cast("int").alias("age"), "gender",
                         F.coalesce(F.col("_amount").cast("double"), F.lit(0.0)).alias("trans_total"))


def age_gender_customer_stats(demographic_amounts: DataFrame) -> DataFrame:
    """Per strict age band and exact gender over one kept amount per customer."""
    banded = demographic_amounts.select(age_band_strict(F.col("age")).alias("age_range"), "gender",
                                        F.col("trans_total").cast("double").alias("trans_total"))
    return banded.groupBy("age_range", "gender").agg(
        min_ignoring_nan(F.col("trans_total")).alias("min_trans_total"),
        max_floored(F.col("trans_total"), 0.0).alias("max_trans_total"),
        F.avg("trans_total").alias("avg_trans_total"))


def matched_counts_by_name(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per exact name: number of (customer row, purchase row) pairs with id = cust_id.

    Purchases are counted per buyer and customer rows per (id, name) first,
    so the join sees one row per key on each side; a pair count is then the
    product of the two multiplicities.
    """
    per_buyer = (purchases.where(F.col("cust_id").isNotNull())
                 .groupBy("cust_id").agg(F.count(F.lit(1)).alias("_n")))
    per_row = customers.groupBy("id", "name").agg(F.count(F.lit(1)).alias("_mult"))
    pairs = per_row.join(per_buyer, per_row["id"] == per_buyer["cust_id"], "inner")
    return pairs.groupBy("name").agg(F.sum(F.col("_n") * F.col("_mult")).cast("long").alias("trans_count"))


def least_active_customers(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    return min_with_ties(matched_counts_by_name(customers, purchases), "trans_count")


def country_count_outliers(customers: DataFrame, low: int = 2000, high: int = 5000) -> DataFrame:
    counts = customers.groupBy("country_code").agg(F.count("id").alias("num_customers"))
    return outside_range(counts, "num_customers", low, high)


def age_gender_transaction_stats(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Min, max and mean over every matched (customer row, purchase row) pair.

    Per buyer the purchases are reduced to count, sum, min and max; a
    customer row repeated m times multiplies its buyer's count and sum by m.
    NaN ranks above every number, as in Spark's own ordering.
    """
    per_buyer = (purchases.where(F.col("cust_id").isNotNull())
                 .groupBy("cust_id").agg(
                     F.count("trans_total").alias("_c"),
                     F.sum("trans_total").alias("_s"),
                     F.min("trans_total").alias("_mn"),
                     F.max("trans_total").alias("_mx")))
    per_row = (customers.select("id", age_band_catch_all(F.col("age")).alias("age_range"), "gender")
               .groupBy("id", "age_range", "gender").agg(F.count(F.lit(1)).alias("_mult")))
    pairs = per_row.join(per_buyer, per_row["id"] == per_buyer["cust_id"], "inner")
    total = F.sum(F.col("_s") * F.col("_mult"))
    count = F.sum(F.col("_c") * F.col("_mult"))
    return pairs.groupBy("age_range", "gender").agg(
        F.min("_mn").cast("double").alias("min_trans_total"),
        F.max("_mx").cast("double").alias("max_trans_total"),
        F.when(count > 0, total / count).alias("avg_trans_total"))


# ---- entry points over stored tables -------------------------------------

def run_latest_customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_customer_rows(read_customers(spark, tables_dir).select(*CUSTOMER_COLS))


def run_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_summary(read_customers(spark, tables_dir), read_purchases(spark, tables_dir))


def run_customer_country_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_country_amount(read_customers(spark, tables_dir), read_purchases(spark, tables_dir))


def run_country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_stats(run_customer_country_amount(spark, tables_dir))


def run_customer_demographic_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_demographic_amount(read_customers(spark, tables_dir), read_purchases(spark, tables_dir))


def run_age_gender_customer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_gender_customer_stats(run_customer_demographic_amount(spark, tables_dir))


def run_least_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return least_active_customers(read_customers(spark, tables_dir), read_purchases(spark, tables_dir))


def run_country_count_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_count_outliers(read_customers(spark, tables_dir))


def run_age_gender_transaction_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_gender_transaction_stats(read_customers(spark, tables_dir), read_purchases(spark, tables_dir))


# ---- the same reports stated in SQL (DuckDB dialect), used by the tests --

LATEST_CUSTOMER_ROWS_SQL = """
SELECT id, name, age, gender, country_code, salary FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY name DESC NULLS LAST, age DESC NULLS LAST,
         gender DESC NULLS LAST, country_code DESC NULLS LAST, salary DESC NULLS LAST) AS rn
  FROM customers) WHERE rn = 1
"""

_LATEST = "latest AS (" + LATEST_CUSTOMER_ROWS_SQL + ")"

CUSTOMER_SUMMARY_SQL = "WITH " + _LATEST + """
SELECT id, coalesce(name, '') AS name, CAST(coalesce(salary, 0) AS DOUBLE) AS salary,
       coalesce(n, 0) AS num_transactions, CAST(coalesce(s, 0) AS DOUBLE) AS total_sum,
       CAST(least(coalesce(m, 10), 10) AS INTEGER) AS min_items
FROM latest FULL JOIN (
  SELECT cust_id, count(*) AS n, sum(CAST(trans_total AS DOUBLE)) AS s, min(trans_num_items) AS m
  FROM purchases GROUP BY cust_id) t ON id = cust_id
"""

_LAST_AMOUNT = """(SELECT p.cust_id, max(p.trans_total) AS amount
  FROM purchases p JOIN (SELECT cust_id, max(trans_id) AS top_id FROM purchases GROUP BY cust_id) m
    ON p.cust_id IS NOT DISTINCT FROM m.cust_id AND p.trans_id = m.top_id
  GROUP BY p.cust_id)"""

CUSTOMER_COUNTRY_AMOUNT_SQL = "WITH " + _LATEST + """
SELECT id, CAST(coalesce(country_code, 0) AS INTEGER) AS country_code,
       coalesce(CAST(amount AS DOUBLE), 0) AS trans_total
FROM latest FULL JOIN """ + _LAST_AMOUNT + """ t ON id = cust_id
"""

COUNTRY_STATS_SQL = "WITH cca AS (" + CUSTOMER_COUNTRY_AMOUNT_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT country_code, count(*) AS num_customers,
       min(CASE WHEN NOT isnan(trans_total) THEN trans_total END) AS min_trans_total,
       coalesce(greatest(max(CASE WHEN NOT isnan(trans_total) THEN trans_total END), 0), 0) AS max_trans_total
FROM cca GROUP BY country_code
"""

CUSTOMER_DEMOGRAPHIC_AMOUNT_SQL = "WITH " + _LATEST + """
SELECT id, CAST(coalesce(age, 0) AS INTEGER) AS age, coalesce(gender, '') AS gender,
       coalesce(CAST(amount AS DOUBLE), 0) AS trans_total
FROM latest FULL JOIN """ + _LAST_AMOUNT + """ t ON id = cust_id
"""

AGE_GENDER_CUSTOMER_STATS_SQL = "WITH cda AS (" + CUSTOMER_DEMOGRAPHIC_AMOUNT_SQL + """)
SELECT CASE WHEN age >= 10 AND age < 20 THEN '[10 to 20)' WHEN age >= 20 AND age < 30 THEN '[20 to 30)'
            WHEN age >= 30 AND age < 40 THEN '[30 to 40)' WHEN age >= 40 AND age < 50 THEN '[40 to 50)'
            WHEN age >= 50 AND age < 60 THEN '[50 to 60)' WHEN age >= 60 AND age <= 70 THEN '[60 to 70]'
            ELSE '' END AS age_range,
       gender,
       min(CASE WHEN NOT isnan(trans_total) THEN trans_total END) AS min_trans_total,
       coalesce(greatest(max(CASE WHEN NOT isnan(trans_total) THEN trans_total END), 0), 0) AS max_trans_total,
       sum(trans_total) / count(*) AS avg_trans_total
FROM cda GROUP BY 1, 2
"""

NAME_PAIR_COUNTS_SQL = """
SELECT name, count(*) AS trans_count FROM customers JOIN purchases ON id = cust_id GROUP BY name
"""

LEAST_ACTIVE_CUSTOMERS_SQL = "WITH counts AS (" + NAME_PAIR_COUNTS_SQL + """)
SELECT name, trans_count FROM counts WHERE trans_count = (SELECT min(trans_count) FROM counts)
"""

COUNTRY_COUNT_OUTLIERS_SQL = """
SELECT country_code, count(id) AS num_customers FROM customers
GROUP BY country_code HAVING count(id) > 5000 OR count(id) < 2000
"""

AGE_GENDER_TRANSACTION_STATS_SQL = """
SELECT CASE WHEN age >= 10 AND age < 20 THEN '[10 to 20)' WHEN age >= 20 AND age < 30 THEN '[20 to 30)'
            WHEN age >= 30 AND age < 40 THEN '[30 to 40)' WHEN age >= 40 AND age < 50 THEN '[40 to 50)'
            WHEN age >= 50 AND age < 60 THEN '[50 to 60)' WHEN age IS NOT NULL THEN '[60 to 70)' END AS age_range,
       gender,
       CAST(min(trans_total) AS DOUBLE) AS min_trans_total,
       CAST(max(trans_total) AS DOUBLE) AS max_trans_total,
       sum(CAST(trans_total AS DOUBLE)) / count(trans_total) AS avg_trans_total
FROM customers JOIN purchases ON id = cust_id GROUP BY 1, 2
"""
