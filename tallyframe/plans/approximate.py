"""Approximate and sampled estimates for very large purchase tables.

* Quartiles come from one quantile sketch for each buyer, merged by group.
* Heavy hitters and distinct names use Spark's frequency and HyperLogLog sketches.
* Samples keep each row by a hash of its values and its number among equal
  rows, so they repeat exactly for the same seed and rows. The sampled age and
  gender estimate keeps the rare atypical amounts whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.bands import age_band_catch_all
from tallyframe.functions.draws import uniform01
from tallyframe.functions.numbers import nan_to_null
from tallyframe.operators.dedup import latest_customer_rows
from tallyframe.operators.joins import frequent_keys
from tallyframe.plans.reports import CUSTOMER_COLS
from tallyframe.sources.tables import read_customers, read_purchases, read_with_row_identity

ROW_IDENTITY = ["_row_file", "_row_index"]
PURCHASE_COLS = ["trans_id", "cust_id", "trans_total", "trans_num_items", "trans_desc",
                 "trans_time", "ingested_at"]


def approx_buyers_per_country(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Buyers in each country; one row for each buyer meets the customers, so the count is exact."""
    buyers = purchases.where(F.col("cust_id").isNotNull()).select("cust_id").distinct()
    latest = latest_customer_rows(customers.select(*CUSTOMER_COLS)).select("id", "country_code")
    matched = latest.join(buyers, latest["id"] == buyers["cust_id"], "inner")
    return matched.groupBy("country_code").agg(F.count(F.lit(1)).alias("approx_buyers"))


def _with_age_and_gender(customers: DataFrame, per_buyer: DataFrame) -> DataFrame:
    """One row per buyer joined to each of that buyer's customer rows."""
    known = customers.select("id", age_band_catch_all(F.col("age")).alias("age_range"), "gender")
    return per_buyer.join(known, per_buyer["cust_id"] == known["id"])


def approx_amount_quantiles(customers: DataFrame, purchases: DataFrame, sketch_size: int = 2000) -> DataFrame:
    """Quartiles of amounts by age band and gender; a sketch of 2,000 errs by about 0.3% of the rank."""
    amounts = purchases.select("cust_id", nan_to_null(F.col("trans_total")).alias("amount")).where(
        "cust_id IS NOT NULL AND amount IS NOT NULL")
    sketches = amounts.groupBy("cust_id").agg(F.kll_sketch_agg_float("amount", sketch_size).alias("sketch"))
    merged = _with_age_and_gender(customers, sketches).groupBy("age_range", "gender").agg(
        F.kll_merge_agg_float("sketch", sketch_size).alias("sketch"))
    quartile = lambda q: F.kll_sketch_get_quantile_float("sketch", F.lit(q)).cast("double")
    return merged.select("age_range", "gender", quartile(0.25).alias("q25"), quartile(0.5).alias("q50"),
                         quartile(0.75).alias("q75"))


def approx_heavy_hitters(purchases: DataFrame, min_share: float = 0.01, max_error: float = 0.001) -> DataFrame:
    """Buyers with at least ``min_share`` of all purchase rows, counted within ``max_error`` of all rows."""
    return frequent_keys(purchases, "cust_id", min_share, min(max_error, min_share / 10)).select(
        "cust_id", F.col("estimate").alias("approx_rows"))


def approx_distinct_names(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct names per country (level 1) and of all customers (level 0); that row is there without customers too."""
    names = F.approx_count_distinct("name", rsd).cast("long").alias("approx_names")
    countries = customers.groupBy("country_code").agg(names).select(F.lit(1).alias("level"), "country_code", "approx_names")
    return countries.union(customers.agg(names).select(F.lit(0), F.lit(None).cast("int"), "approx_names"))


def sample_purchases(purchases: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each purchase row kept independently with probability ``fraction``, copies as separate rows.

    Equal rows are counted first, so the draw depends on nothing but the
    rows, and a row with very many copies is reduced before the shuffle.
    """
    counted = purchases.groupBy(*PURCHASE_COLS).agg(F.count(F.lit(1)).alias("_copies"))
    drawn = F.filter(F.sequence(F.lit(1), F.col("_copies")), lambda copy: uniform01(
        seed, "sample", *[F.col(c) for c in PURCHASE_COLS], copy) < fraction)
    return counted.select(*PURCHASE_COLS, F.explode(drawn)).select(*PURCHASE_COLS)


def sampled_age_gender_stats(customers: DataFrame, purchases_with_identity: DataFrame,
                             fraction: float = 0.05, seed: int = 17, typical_low: float = 10.0,
                             typical_high: float = 1000.0) -> DataFrame:
    """Mean amount and pair count per catch-all age band and gender, from a sample of the purchases with an amount.

    Purchases with an amount inside the typical range [typical_low,
    typical_high] are kept with probability ``fraction`` (a repeatable draw
    per stored row) and weigh 1 / fraction; the rare amounts outside it
    (refunds, zeros, very large purchases) are all kept and weigh 1, so a
    single extreme amount cannot swing the estimate. The sample is taken in
    the scan and added up by buyer before it meets the customers.
    """
    amount = nan_to_null(F.col("trans_total")).cast("double")
    typical = amount.between(typical_low, typical_high)
    draw = uniform01(seed, "sample", *[F.col(c) for c in ROW_IDENTITY])
    weight = F.when(typical, 1.0 / fraction).otherwise(1.0)
    chosen = F.col("cust_id").isNotNull() & amount.isNotNull() & (~typical | (draw < fraction))
    per_buyer = (purchases_with_identity.where(chosen)
                 .groupBy("cust_id").agg(F.sum(weight).alias("_rows"), F.sum(weight * amount).alias("_sum")))
    return _with_age_and_gender(customers, per_buyer).groupBy("age_range", "gender").agg(
        (F.sum("_sum") / F.sum("_rows")).alias("est_avg"), F.sum("_rows").alias("est_count"))


def run_approx_buyers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_buyers_per_country(read_customers(spark, tables_dir), read_purchases(spark, tables_dir))


def run_approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_amount_quantiles(read_customers(spark, tables_dir), read_purchases(spark, tables_dir))


def run_approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_hitters(read_purchases(spark, tables_dir))


def run_approx_distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_names(read_customers(spark, tables_dir))


def run_sample_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_purchases(read_purchases(spark, tables_dir))


def run_sampled_age_gender_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampled_age_gender_stats(read_customers(spark, tables_dir),
                                    read_with_row_identity(spark, tables_dir, "purchases"))
