"""Activity rankings behind the least-active report.

Ranks are computed from a histogram of counts (one row per distinct count)
rather than from a window over all names, and first-n lists use Spark's
distributed top-k, so nothing is ordered in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.dedup import latest_customer_rows, one_row_per_key
from tallyframe.operators.ranking import min_with_ties, outside_range, rank_by_histogram
from tallyframe.plans.reports import CUSTOMER_COLS, NAME_PAIR_COUNTS_SQL, matched_counts_by_name
from tallyframe.plans.sql_common import LATEST_CTE
from tallyframe.sources.tables import read_customers, read_purchases


def name_transaction_counts(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    counts = matched_counts_by_name(customers, purchases)
    ranked = rank_by_histogram(counts, "trans_count", "rank")
    return ranked.select("name", "trans_count", F.col("rank").cast("long").alias("rank"))


def fewest_purchases_first_n(customers: DataFrame, purchases: DataFrame, n: int = 1) -> DataFrame:
    counts = matched_counts_by_name(customers, purchases)
    first = counts.orderBy(F.col("trans_count").asc(), F.col("name").asc_nulls_first()).limit(n)
    w = Window.orderBy(F.col("trans_count").asc(), F.col("name").asc_nulls_first())
    return first.select(F.row_number().over(w).cast("long").alias("pos"), "name", "trans_count")


def least_active_customer_ids(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    latest = latest_customer_rows(customers.select(*CUSTOMER_COLS)).select("id", "name")
    per_buyer = (one_row_per_key(purchases.select("trans_id", "cust_id"), "trans_id")
                 .groupBy("cust_id").agg(F.count(F.lit(1)).alias("_n")))
    counted = latest.join(per_buyer, latest["id"] == per_buyer["cust_id"], "left").select(
        "id", "name", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("trans_count"))
    return min_with_ties(counted, "trans_count")


def country_distinct_customer_outliers(customers: DataFrame, low: int = 2000, high: int = 5000) -> DataFrame:
    latest = latest_customer_rows(customers.select(*CUSTOMER_COLS))
    counts = latest.groupBy("country_code").agg(F.count(F.lit(1)).alias("num_customers"))
    return outside_range(counts, "num_customers", low, high)


def run_name_transaction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_transaction_counts(read_customers(spark, tables_dir), read_purchases(spark, tables_dir))


def run_fewest_purchases_first_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fewest_purchases_first_n(read_customers(spark, tables_dir), read_purchases(spark, tables_dir))


def run_least_active_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return least_active_customer_ids(read_customers(spark, tables_dir), read_purchases(spark, tables_dir))


def run_country_distinct_customer_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_distinct_customer_outliers(read_customers(spark, tables_dir))


# ---- the same rankings stated in SQL (DuckDB dialect), used by the tests -


NAME_TRANSACTION_COUNTS_SQL = """
SELECT name, trans_count, rank() OVER (ORDER BY trans_count) AS rank FROM (""" + NAME_PAIR_COUNTS_SQL + ")"

FEWEST_PURCHASES_FIRST_N_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY trans_count, name NULLS FIRST) AS pos, name, trans_count
  FROM (""" + NAME_PAIR_COUNTS_SQL + """)) WHERE pos <= 1
"""

LEAST_ACTIVE_CUSTOMER_IDS_SQL = "WITH " + LATEST_CTE + """,
counts AS (SELECT l.id, l.name, count(DISTINCT p.trans_id) AS trans_count
           FROM latest l LEFT JOIN purchases p ON p.cust_id = l.id GROUP BY l.id, l.name)
SELECT id, name, trans_count FROM counts WHERE trans_count = (SELECT min(trans_count) FROM counts)
"""

COUNTRY_DISTINCT_CUSTOMER_OUTLIERS_SQL = "WITH " + LATEST_CTE + """
SELECT country_code, count(*) AS num_customers FROM latest GROUP BY country_code
HAVING count(*) > 5000 OR count(*) < 2000
"""
