"""Data-quality audits of the delivered customer and purchase tables.

They measure what the reports have to cope with: rows outside the declared
domains, repeated ids, re-delivered copies, orphan purchases, customers
without purchases, shared names, heavy buyers that skew joins, and late
arrivals. Each audit is one or two aggregates; joins against customers are
made on per-buyer aggregates, never on raw purchase rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.calendar import seconds_between
from tallyframe.operators.aggregates import sum_finite_or_zero
from tallyframe.operators.dedup import latest_customer_rows, one_row_per_key
from tallyframe.operators.joins import key_not_in
from tallyframe.plans.reports import CUSTOMER_COLS
from tallyframe.plans.sql_common import DISTINCT_PURCHASES_CTE, LATEST_CTE
from tallyframe.sources.tables import read_customers, read_purchases


def _rule_table(aggregated: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row table of per-rule counts into (rule, rows) rows."""
    stacked = ", ".join(f"'{r}', `{r}`" for r in rules)
    return aggregated.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, rows)").select(
        "rule", F.col("rows").cast("long").alias("rows"))


def customer_domain_violations(customers: DataFrame) -> DataFrame:
    c = F.col
    rules = {
        "name": c("name").isNull() | (F.trim(c("name")) == ""),
        "age": c("age").isNull() | ~c("age").between(10, 70),
        "gender": c("gender").isNull() | ~c("gender").isin("male", "female"),
        "country_code": c("country_code").isNull() | ~c("country_code").between(1, 10),
        "salary": c("salary").isNull() | F.isnan(c("salary")) | ~c("salary").between(100, 10000),
    }
    counts = customers.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    return _rule_table(counts, list(rules))


def purchase_domain_violations(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Per rule, the purchase rows failing it.

    All rules are counted per cust_id in one pass; only that per-buyer table
    is matched against the customer ids to count unknown buyers.
    """
    c = F.col
    row_rules = {
        "cust_id_null": c("cust_id").isNull(),
        "trans_total": c("trans_total").isNull() | F.isnan(c("trans_total"))
        | ~c("trans_total").between(10, 1000),
        "trans_num_items": c("trans_num_items").isNull() | ~c("trans_num_items").between(1, 10),
        "trans_desc": c("trans_desc").isNull() | (F.trim(c("trans_desc")) == ""),
        "arrival": c("ingested_at") < c("trans_time"),
    }
    per_buyer = purchases.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(cond).alias(name) for name, cond in row_rules.items()])
    ids = customers.select("id").distinct()
    flagged = per_buyer.join(ids, per_buyer["cust_id"] == ids["id"], "left").withColumn(
        "cust_id_unknown", F.when(c("cust_id").isNotNull() & c("id").isNull(), c("_rows")).otherwise(0))
    rules = ["cust_id_null", "cust_id_unknown", "trans_total", "trans_num_items", "trans_desc", "arrival"]
    totals = flagged.agg(*[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in rules])
    return _rule_table(totals, rules)


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    row = F.struct(*[F.col(c) for c in CUSTOMER_COLS])
    return (customers.groupBy("id").agg(F.count(F.lit(1)).alias("num_rows"),
                                        F.count_distinct(row).alias("num_versions"))
            .where(F.col("num_rows") > 1))


def repeated_purchase_rows(purchases: DataFrame) -> DataFrame:
    return (purchases.groupBy("trans_id").agg(F.max("cust_id").alias("cust_id"),
                                              F.count(F.lit(1)).alias("num_rows"))
            .where(F.col("num_rows") > 1).select("trans_id", "cust_id", "num_rows"))


def orphan_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    d = one_row_per_key(purchases, "trans_id")
    per_buyer = d.groupBy("cust_id").agg(F.count(F.lit(1)).alias("num_purchases"),
                                         sum_finite_or_zero(F.col("trans_total")).alias("total"))
    return key_not_in(per_buyer, "cust_id", customers, "id")


def customers_without_purchases(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    latest = latest_customer_rows(customers.select(*CUSTOMER_COLS))
    buyers = purchases.where(F.col("cust_id").isNotNull()).select("cust_id").distinct()
    return key_not_in(latest, "id", buyers, "cust_id").select("id", "name", "country_code")


def shared_customer_names(customers: DataFrame) -> DataFrame:
    return (customers.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.count_distinct("id").alias("num_ids")).where(F.col("num_ids") >= 2))


def heavy_customers(purchases: DataFrame, min_share: float = 0.01) -> DataFrame:
    total = purchases.agg(F.count(F.lit(1))).scalar()
    counts = (purchases.where(F.col("cust_id").isNotNull()).groupBy("cust_id")
              .agg(F.count(F.lit(1)).alias("num_rows")))
    return (counts.withColumn("share", F.col("num_rows") / total)
            .where(F.col("share") >= min_share))


def late_purchases(purchases: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Purchases that arrived late, once each; copies are alike, so only late rows are compared."""
    delay = seconds_between(F.col("trans_time"), F.col("ingested_at"))
    late = (purchases.select("trans_id", "cust_id", "trans_time", "ingested_at", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > max_delay_seconds))
    return one_row_per_key(late, "trans_id")


# ---- entry points over stored tables ------------------------------------

def run_customer_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_domain_violations(read_customers(spark, tables_dir))


def run_purchase_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_domain_violations(read_purchases(spark, tables_dir), read_customers(spark, tables_dir))


def run_duplicate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_customer_ids(read_customers(spark, tables_dir))


def run_repeated_purchase_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_purchase_rows(read_purchases(spark, tables_dir))


def run_orphan_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_purchases(read_purchases(spark, tables_dir), read_customers(spark, tables_dir))


def run_customers_without_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_without_purchases(read_customers(spark, tables_dir), read_purchases(spark, tables_dir))


def run_shared_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_customer_names(read_customers(spark, tables_dir))


def run_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_customers(read_purchases(spark, tables_dir))


def run_late_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_purchases(read_purchases(spark, tables_dir))


# ---- the same audits stated in SQL (DuckDB dialect), used by the tests ---


CUSTOMER_DOMAIN_VIOLATIONS_SQL = """
SELECT 'name' AS rule, count(*) FILTER (WHERE name IS NULL OR trim(name) = '') AS "rows" FROM customers
UNION ALL SELECT 'age', count(*) FILTER (WHERE age IS NULL OR NOT (age BETWEEN 10 AND 70)) FROM customers
UNION ALL SELECT 'gender', count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('male', 'female')) FROM customers
UNION ALL SELECT 'country_code', count(*) FILTER (WHERE country_code IS NULL OR NOT (country_code BETWEEN 1 AND 10))
  FROM customers
UNION ALL SELECT 'salary', count(*) FILTER (WHERE salary IS NULL OR isnan(salary) OR NOT (salary BETWEEN 100 AND 10000))
  FROM customers
"""

PURCHASE_DOMAIN_VIOLATIONS_SQL = """
SELECT 'cust_id_null' AS rule, count(*) FILTER (WHERE cust_id IS NULL) AS "rows" FROM purchases
UNION ALL SELECT 'cust_id_unknown', count(*) FILTER (WHERE cust_id IS NOT NULL AND cust_id NOT IN (SELECT id FROM customers))
  FROM purchases
UNION ALL SELECT 'trans_total', count(*) FILTER (WHERE trans_total IS NULL OR isnan(trans_total)
  OR NOT (trans_total BETWEEN 10 AND 1000)) FROM purchases
UNION ALL SELECT 'trans_num_items', count(*) FILTER (WHERE trans_num_items IS NULL
  OR NOT (trans_num_items BETWEEN 1 AND 10)) FROM purchases
UNION ALL SELECT 'trans_desc', count(*) FILTER (WHERE trans_desc IS NULL OR trim(trans_desc) = '') FROM purchases
UNION ALL SELECT 'arrival', count(*) FILTER (WHERE ingested_at < trans_time) FROM purchases
"""

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT id, count(*) AS num_rows, count(DISTINCT (name, age, gender, country_code, salary)) AS num_versions
FROM customers GROUP BY id HAVING count(*) > 1
"""

REPEATED_PURCHASE_ROWS_SQL = """
SELECT trans_id, max(cust_id) AS cust_id, count(*) AS num_rows FROM purchases GROUP BY trans_id HAVING count(*) > 1
"""

ORPHAN_PURCHASES_SQL = "WITH " + DISTINCT_PURCHASES_CTE + """
SELECT cust_id, count(*) AS num_purchases, coalesce(sum(f), 0) AS total FROM fdp
WHERE cust_id IS NULL OR cust_id NOT IN (SELECT id FROM customers) GROUP BY cust_id
"""

CUSTOMERS_WITHOUT_PURCHASES_SQL = "WITH " + LATEST_CTE + """
SELECT id, name, country_code FROM latest
WHERE id NOT IN (SELECT cust_id FROM purchases WHERE cust_id IS NOT NULL)
"""

SHARED_CUSTOMER_NAMES_SQL = """
SELECT name, count(DISTINCT id) AS num_ids FROM customers WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT id) >= 2
"""

HEAVY_CUSTOMERS_SQL = """
SELECT cust_id, count(*) AS num_rows, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM purchases) AS share
FROM purchases WHERE cust_id IS NOT NULL GROUP BY cust_id
HAVING CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM purchases) >= 0.01
"""

LATE_PURCHASES_SQL = "WITH " + DISTINCT_PURCHASES_CTE + """
SELECT trans_id, cust_id, trans_time, ingested_at, (epoch_us(ingested_at) - epoch_us(trans_time)) / 1e6 AS delay_seconds
FROM dp WHERE (epoch_us(ingested_at) - epoch_us(trans_time)) / 1e6 > 3600
"""
