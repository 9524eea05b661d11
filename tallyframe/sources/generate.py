"""Synthetic customers and transactions at any size, generated by Spark.

Rows come from ``spark.range`` and every field is a hash draw of (seed,
field, row id), so a table is the same for a given seed whatever the
partition count, and generation scales out with the cluster. Domains:

customers: id 1..n, name of 10..20 alphanumerics, age 10..70, gender
'male' or 'female', country_code 1..10, salary 100..10,000.
transactions: trans_id 1..n, cust_id uniform in 1..n_customers, trans_total
10..1,000, trans_num_items 1..10, trans_desc of 20..50 alphanumerics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.draws import random_choice, random_string, uniform_float, uniform_int

GENDERS = ["male", "female"]


def generate_customers(spark: SparkSession, n: int = 50_000, seed: int = 0,
                       partitions: int | None = None) -> DataFrame:
    rows = spark.range(1, n + 1, numPartitions=partitions)
    key = F.col("id")
    return rows.select(
        key.alias("id"),
        random_string(seed, "name", 10, 20, key).alias("name"),
        uniform_int(seed, "age", 10, 70, key).alias("age"),
        random_choice(seed, "gender", GENDERS, key).alias("gender"),
        uniform_int(seed, "country", 1, 10, key).alias("country_code"),
        uniform_float(seed, "salary", 100.0, 10_000.0, key).alias("salary"))


def generate_transactions(spark: SparkSession, n: int = 5_000_000, n_customers: int = 50_000, seed: int = 0,
                          partitions: int | None = None) -> DataFrame:
    rows = spark.range(1, n + 1, numPartitions=partitions)
    key = F.col("id")
    return rows.select(
        key.alias("trans_id"),
        uniform_int(seed, "cust", 1, n_customers, key).cast("long").alias("cust_id"),
        uniform_float(seed, "total", 10.0, 1_000.0, key).alias("trans_total"),
        uniform_int(seed, "items", 1, 10, key).alias("trans_num_items"),
        random_string(seed, "desc", 20, 50, key).alias("trans_desc"))
