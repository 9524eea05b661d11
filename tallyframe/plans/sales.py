"""The table of sales that analyses start from: purchases with their buyers, stored by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.calendar import utc_month
from tallyframe.operators.dedup import latest_customer_rows, one_row_per_key
from tallyframe.plans.reports import CUSTOMER_COLS
from tallyframe.plans.sql_common import DISTINCT_PURCHASES_CTE, LATEST_CTE
from tallyframe.session import fresh_dir
from tallyframe.sources.publishing import published_folder
from tallyframe.sources.tables import read_customers, read_purchases

PURCHASE_COLS = ["trans_id", "cust_id", "trans_total", "trans_num_items", "trans_desc", "trans_time"]
SALES_SCHEMA = ("trans_id long, cust_id long, trans_total float, trans_num_items int, trans_desc string, trans_time timestamp, "
                "age int, gender string, country_code int, month date")
# About 100 MB a file with descriptions of usual length.
ROWS_PER_FILE = 2_000_000


def sales_fact_table_job(spark: SparkSession, customers: DataFrame, purchases: DataFrame, out_path: str,
                         rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write each purchase once with its buyer's age, gender and country, and return the table.

    ``out_path`` must be new; it appears once all is written. It holds the
    purchases with a known buyer under ``buyer=known`` and those without one,
    set aside, under ``buyer=unknown``, both by the UTC month of the purchase.
    Each month gets as many files as its purchases fill, and its rows are dealt
    out evenly among them, so that a month with most of the rows is neither one
    file nor one task.
    """
    months = (purchases.groupBy(utc_month(F.col("trans_time")).alias("month")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_files", F.ceil(F.col("_n") / rows_per_file)))
    # One row a month: small enough for one task and for all tasks to have.
    months = months.select("month", "_files", (F.sum("_files").over(Window.orderBy("month")) - F.col("_files")).alias("_begin"))
    files = max(1, months.agg(F.sum("_files")).first()[0] or 0)
    latest = latest_customer_rows(customers.select(*CUSTOMER_COLS)).select("id", "age", "gender", "country_code")
    distinct = one_row_per_key(purchases, "trans_id").select(*PURCHASE_COLS, utc_month(F.col("trans_time")).alias("month"))
    sales = (distinct.join(latest, distinct["cust_id"] == latest["id"], "left")
             .withColumn("buyer", F.when(F.col("id").isNotNull(), "known").otherwise("unknown")).drop("id")
             .join(F.broadcast(months), "month")
             .withColumn("_file", (F.col("_begin") + F.pmod(F.xxhash64("trans_id"), F.col("_files"))).cast("int")))
    with published_folder(spark, out_path) as out:
        (sales.repartitionById(files, F.col("_file")).drop("_files", "_begin", "_file")
         .write.partitionBy("buyer", "month").parquet(out))
    return read_sales(spark, out_path)


def _read(spark: SparkSession, path: str, buyer: str) -> DataFrame:
    stored = spark.read.schema(f"{SALES_SCHEMA}, buyer string").parquet(path).where(F.col("buyer") == buyer)
    return stored.select("month", *PURCHASE_COLS, "age", "gender", "country_code")


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The stored sales; a condition on ``month`` opens only that month's files."""
    return _read(spark, path, "known")


def read_set_aside(spark: SparkSession, path: str) -> DataFrame:
    """The purchases whose buyer is missing or unknown; they have no age, gender and country."""
    return _read(spark, path, "unknown")


def run_sales_fact_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_fact_table_job(spark, read_customers(spark, tables_dir), read_purchases(spark, tables_dir),
                                fresh_dir(spark, "sales"))


SALES_FACT_TABLE_JOB_SQL = "WITH " + DISTINCT_PURCHASES_CTE + ", " + LATEST_CTE + """
SELECT CAST(date_trunc('month', trans_time AT TIME ZONE 'UTC') AS DATE) AS month, trans_id, cust_id, trans_total, trans_num_items,
       trans_desc, trans_time, age, gender, country_code
FROM dp JOIN latest ON cust_id = id"""
