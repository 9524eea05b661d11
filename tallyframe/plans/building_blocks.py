"""The single-step operators of the reports, each run on its own over the stored tables.

These are direct Spark calls (projection, banding, inner join, grouped
aggregates, sort); registering them separately lets each step be checked and
timed alone. The multi-step operators (outer join with defaults, minimum with
ties, first-n, text-key order, typed and positional scans, delimited and
formatted sinks) are the reports and text jobs themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.bands import age_band_catch_all, age_band_strict
from tallyframe.operators.aggregates import min_capped, sum_or_zero
from tallyframe.operators.joins import hot_keys, salted_join
from tallyframe.sources.tables import read_customers, read_purchases


def run_project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep, reorder and rename columns."""
    return read_customers(spark, tables_dir).select(
        F.col("country_code").alias("country"), F.col("id").alias("customer_id"), "name")


def run_age_band_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_customers(spark, tables_dir).select("id", "age", age_band_strict(F.col("age")).alias("age_range"))


def run_age_band_catch_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_customers(spark, tables_dir).select("id", "age",
                                                    age_band_catch_all(F.col("age")).alias("age_range"))


def run_join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (customer row, purchase row) pair with id = cust_id; buyers with many rows are salted."""
    c = read_customers(spark, tables_dir).select("id", "name")
    p = read_purchases(spark, tables_dir).select("trans_id", "cust_id", "trans_total")
    pairs = salted_join(p, c, "cust_id", "id", "inner", hot_keys(p, "cust_id", 0.01))
    return pairs.select("id", "name", "trans_id", "trans_total")


def run_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_purchases(spark, tables_dir).groupBy("cust_id").agg(F.count(F.lit(1)).alias("num_rows"))


def run_group_count_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_customers(spark, tables_dir).groupBy("country_code").agg(F.count("id").alias("num_ids"))


def run_group_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_purchases(spark, tables_dir).groupBy("cust_id").agg(
        sum_or_zero(F.col("trans_total").cast("double")).alias("total"))


def run_group_min_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_purchases(spark, tables_dir).groupBy("cust_id").agg(
        min_capped(F.col("trans_num_items"), 10).cast("int").alias("min_items"))


def run_group_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_purchases(spark, tables_dir).groupBy("cust_id").agg(
        F.min("trans_total").cast("double").alias("min_trans_total"),
        F.max("trans_total").cast("double").alias("max_trans_total"))


def run_group_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_purchases(spark, tables_dir).groupBy("cust_id").agg(
        F.avg(F.col("trans_total").cast("double")).alias("avg_trans_total"))


def run_group_last_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each buyer's amount on the purchase with the greatest trans_id."""
    return read_purchases(spark, tables_dir).groupBy("cust_id").agg(
        F.max_by("trans_total", "trans_id").cast("double").alias("last_trans_total"))


def run_sort_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All purchases in ascending (cust_id, trans_total, trans_id) order."""
    return read_purchases(spark, tables_dir).select("cust_id", "trans_total", "trans_id").orderBy(
        F.col("cust_id").asc_nulls_first(), F.col("trans_total").asc_nulls_first(), "trans_id")


# ---- the same steps stated in SQL (DuckDB dialect), used by the tests ----

PROJECT_COLUMNS_SQL = "SELECT country_code AS country, id AS customer_id, name FROM customers"

AGE_BAND_STRICT_SQL = """
SELECT id, age, CASE WHEN age >= 10 AND age < 20 THEN '[10 to 20)' WHEN age >= 20 AND age < 30 THEN '[20 to 30)'
  WHEN age >= 30 AND age < 40 THEN '[30 to 40)' WHEN age >= 40 AND age < 50 THEN '[40 to 50)'
  WHEN age >= 50 AND age < 60 THEN '[50 to 60)' WHEN age >= 60 AND age <= 70 THEN '[60 to 70]' ELSE '' END AS age_range
FROM customers
"""

AGE_BAND_CATCH_ALL_SQL = """
SELECT id, age, CASE WHEN age >= 10 AND age < 20 THEN '[10 to 20)' WHEN age >= 20 AND age < 30 THEN '[20 to 30)'
  WHEN age >= 30 AND age < 40 THEN '[30 to 40)' WHEN age >= 40 AND age < 50 THEN '[40 to 50)'
  WHEN age >= 50 AND age < 60 THEN '[50 to 60)' WHEN age IS NOT NULL THEN '[60 to 70)' END AS age_range
FROM customers
"""

JOIN_INNER_SQL = """
SELECT c.id, c.name, p.trans_id, p.trans_total FROM customers c JOIN purchases p ON c.id = p.cust_id
"""

GROUP_COUNT_SQL = "SELECT cust_id, count(*) AS num_rows FROM purchases GROUP BY cust_id"

GROUP_COUNT_NON_NULL_SQL = "SELECT country_code, count(id) AS num_ids FROM customers GROUP BY country_code"

GROUP_SUM_SQL = """
SELECT cust_id, coalesce(sum(CAST(trans_total AS DOUBLE)), 0) AS total FROM purchases GROUP BY cust_id
"""

GROUP_MIN_CAPPED_SQL = """
SELECT cust_id, CAST(least(coalesce(min(trans_num_items), 10), 10) AS INTEGER) AS min_items
FROM purchases GROUP BY cust_id
"""

GROUP_MIN_MAX_SQL = """
SELECT cust_id, CAST(min(trans_total) AS DOUBLE) AS min_trans_total, CAST(max(trans_total) AS DOUBLE) AS max_trans_total
FROM purchases GROUP BY cust_id
"""

GROUP_AVG_SQL = "SELECT cust_id, avg(CAST(trans_total AS DOUBLE)) AS avg_trans_total FROM purchases GROUP BY cust_id"

GROUP_LAST_VALUE_SQL = """
SELECT p.cust_id, CAST(max(p.trans_total) AS DOUBLE) AS last_trans_total
FROM purchases p JOIN (SELECT cust_id, max(trans_id) AS top_id FROM purchases GROUP BY cust_id) m
  ON p.cust_id IS NOT DISTINCT FROM m.cust_id AND p.trans_id = m.top_id
GROUP BY p.cust_id
"""

SORT_BY_SQL = """
SELECT cust_id, trans_total, trans_id FROM purchases
ORDER BY cust_id NULLS FIRST, trans_total NULLS FIRST, trans_id
"""
