"""Distinct buyers of any period, from small stored summaries of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.calendar import utc_date
from tallyframe.operators.dedup import latest_customer_rows
from tallyframe.plans.reports import CUSTOMER_COLS
from tallyframe.session import fresh_dir
from tallyframe.sources.tables import read_customers, read_purchases

# A sketch has 2 ** PRECISION registers; its standard error is about 0.8%.
PRECISION = 14


def add_daily_buyers(customers: DataFrame, purchases: DataFrame, table: str) -> None:
    """Add sketches of the buyers in ``purchases``, one for each country and day, to the Parquet table at that path.

    Pass only purchases that are new: earlier ones are never read again, and
    only days with new purchases get new rows. A sketch doesn't change when a
    buyer comes again, so purchases that are delivered or added twice, as when
    a failed run is repeated, count once. Buyers without a customer record
    are left out.
    """
    days = (purchases.where(F.col("cust_id").isNotNull())
            .select("cust_id", utc_date(F.col("trans_time")).alias("day")).distinct())
    latest = latest_customer_rows(customers.select(*CUSTOMER_COLS)).select("id", "country_code")
    (days.join(latest, days["cust_id"] == latest["id"]).groupBy("country_code", "day")
     .agg(F.hll_sketch_agg("cust_id", PRECISION).alias("buyers")).write.mode("append").parquet(table))


def distinct_buyers(daily: DataFrame, *periods: Column) -> DataFrame:
    """Estimated distinct buyers by country and ``periods``, which are expressions of ``day``.

    ``daily`` is the stored table, or the days of it that matter.
    """
    return daily.groupBy("country_code", *periods).agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))


def run_distinct_buyers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers for each country and month."""
    table = fresh_dir(spark, "daily-buyers")
    add_daily_buyers(read_customers(spark, tables_dir), read_purchases(spark, tables_dir), table)
    return distinct_buyers(spark.read.parquet(table), F.trunc("day", "month").alias("month"))
