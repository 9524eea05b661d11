"""Spending analytics over distinct purchases.

Purchases may be re-delivered as exact copies; these reports count each
trans_id once. Deduplication shuffles on trans_id, which spreads evenly;
every later aggregate is first combined per buyer (or buyer and day) so the
buyer holding a large share of the purchases is reduced map-side before it
meets the customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.bands import age_band_strict
from tallyframe.functions.calendar import utc_date, utc_hour, utc_month
from tallyframe.functions.numbers import nan_to_null
from tallyframe.operators.aggregates import sum_finite_or_zero
from tallyframe.operators.dedup import latest_customer_rows, one_row_per_key
from tallyframe.operators.ranking import top_k_per_group
from tallyframe.operators.sequences import consecutive_gaps
from tallyframe.plans.reports import CUSTOMER_COLS
from tallyframe.plans.sql_common import DISTINCT_PURCHASES_CTE, LATEST_CTE, STRICT_BAND_SQL
from tallyframe.sources.tables import read_customers, read_purchases


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    return one_row_per_key(purchases, "trans_id")


def _finite(col: str = "trans_total"):
    return nan_to_null(F.col(col)).cast("double")


def customer_spend_profile(purchases: DataFrame) -> DataFrame:
    d = distinct_purchases(purchases).where(F.col("cust_id").isNotNull())
    return d.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("num_purchases"),
        sum_finite_or_zero(F.col("trans_total")).alias("total_spent"),
        F.min(_finite()).alias("min_amount"),
        F.max(_finite()).alias("max_amount"),
        F.avg(_finite()).alias("avg_amount"),
        F.min("trans_time").alias("first_time"),
        F.max("trans_time").alias("last_time"))


def _per_buyer(purchases: DataFrame) -> DataFrame:
    """Per buyer over distinct purchases: count, finite sum/count/min/max."""
    d = distinct_purchases(purchases).where(F.col("cust_id").isNotNull())
    return d.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(_finite()).alias("_sum"),
        F.count(_finite()).alias("_cnt"),
        F.min(_finite()).alias("_min"),
        F.max(_finite()).alias("_max"))


def _matched(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    latest = latest_customer_rows(customers.select(*CUSTOMER_COLS))
    per_buyer = _per_buyer(purchases)
    return latest.join(per_buyer, latest["id"] == per_buyer["cust_id"], "inner")


def country_spend_summary(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    m = _matched(customers, purchases)
    return m.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("num_buyers"),
        F.sum("_n").cast("long").alias("num_purchases"),
        F.coalesce(F.sum("_sum"), F.lit(0.0)).alias("total_spent"),
    ).withColumn("spent_per_buyer", F.col("total_spent") / F.col("num_buyers"))


def country_stats_all_purchases(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    m = _matched(customers, purchases)
    cnt = F.sum("_cnt")
    return m.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("_n").cast("long").alias("num_purchases"),
        F.min("_min").alias("min_trans_total"),
        F.max("_max").alias("max_trans_total"),
        F.when(cnt > 0, F.sum("_sum") / cnt).alias("avg_trans_total"))


def country_age_gender_rollup(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Counts and totals at (country, band, gender), (country, band), (country) and overall."""
    m = _matched(customers, purchases).select(
        "country_code", age_band_strict(F.col("age")).alias("age_range"), "gender", "_n", "_sum")
    sums = [F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("num_purchases"),
            F.coalesce(F.sum("_sum"), F.lit(0.0)).alias("total_spent")]
    rolled = m.rollup("country_code", "age_range", "gender").agg(F.grouping_id().alias("_gid"), *sums)
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).otherwise(1)).cast("int")
    grouped = rolled.where(F.col("_gid") != 7).select(level.alias("level"), "country_code", "age_range",
                                                      "gender", "num_purchases", "total_spent")
    # The grand total is a global aggregate, so it exists (with zeros) even when nothing matched.
    total = m.agg(*sums).select(F.lit(0).alias("level"), F.lit(None).cast("int").alias("country_code"),
                                F.lit(None).cast("string").alias("age_range"),
                                F.lit(None).cast("string").alias("gender"), "num_purchases", "total_spent")
    return grouped.unionByName(total)


def top_spenders_per_country(customers: DataFrame, purchases: DataFrame, k: int = 10) -> DataFrame:
    latest = latest_customer_rows(customers.select(*CUSTOMER_COLS)).select("id", "country_code")
    spend = customer_spend_profile(purchases).select("cust_id", "total_spent")
    joined = latest.join(spend, latest["id"] == spend["cust_id"], "inner").select(
        "country_code", "id", "total_spent")
    return top_k_per_group(joined, "country_code", "total_spent", k).select(
        "country_code", "id", "total_spent", "rank")


def items_per_purchase_distribution(purchases: DataFrame) -> DataFrame:
    grouped = distinct_purchases(purchases).groupBy("trans_num_items").agg(
        F.count(F.lit(1)).alias("num_purchases"),
        sum_finite_or_zero(F.col("trans_total")).alias("total_spent"))
    # The total is the sum over the few rows of the result.
    total = F.sum("num_purchases").over(Window.partitionBy(F.lit(0)))
    return grouped.withColumn("share", F.col("num_purchases") / total)


def daily_country_spend(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    d = distinct_purchases(purchases)
    per_buyer_day = d.groupBy("cust_id", utc_date(F.col("trans_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_finite()).alias("_sum"))
    latest = latest_customer_rows(customers.select(*CUSTOMER_COLS)).select("id", "country_code")
    joined = per_buyer_day.join(latest, per_buyer_day["cust_id"] == latest["id"], "left")
    return joined.groupBy("day", "country_code").agg(
        F.sum("_n").cast("long").alias("num_purchases"),
        F.coalesce(F.sum("_sum"), F.lit(0.0)).alias("total_spent"))


def monthly_active_customers(purchases: DataFrame) -> DataFrame:
    d = distinct_purchases(purchases)
    return d.groupBy(utc_month(F.col("trans_time")).alias("month")).agg(
        F.count_distinct("cust_id").alias("active_customers"),
        F.count(F.lit(1)).alias("num_purchases"))


def purchase_gap_stats(purchases: DataFrame) -> DataFrame:
    """Mean and longest gap between a buyer's consecutive purchases.

    The mean needs no ordering: the gaps add up to last - first. For the
    longest one, purchases are ordered within each buyer's hour.
    """
    d = distinct_purchases(purchases).where(F.col("cust_id").isNotNull()).select(
        "cust_id", F.unix_micros("trans_time").alias("_t"))
    per_buyer = consecutive_gaps(d, "cust_id", "_t", 3_600_000_000)
    return per_buyer.where(F.col("n") >= 2).select(
        "cust_id",
        (F.col("n") - 1).cast("long").alias("num_gaps"),
        (F.col("span") / F.lit(1e6) / (F.col("n") - 1)).alias("mean_gap_seconds"),
        (F.col("max_gap") / F.lit(1e6)).alias("max_gap_seconds"))


def hourly_purchase_profile(purchases: DataFrame) -> DataFrame:
    d = distinct_purchases(purchases)
    return d.groupBy(utc_hour(F.col("trans_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("num_purchases"),
        sum_finite_or_zero(F.col("trans_total")).alias("total_spent"),
        F.avg(_finite()).alias("avg_amount"))


def amount_outliers_by_country(customers: DataFrame, purchases: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Purchases more than ``z_limit`` population deviations from their country's mean.

    Country statistics come from per-buyer partial moments merged exactly
    (count, mean and sum of squared deviations). Only buyers whose least or
    greatest amount is an outlier in their own country have any, so only their
    purchases are matched. Amounts that are inliers for all countries at once
    are dropped before that.
    """
    d = distinct_purchases(purchases).where(F.col("cust_id").isNotNull()).select(
        "trans_id", "cust_id", _finite().alias("amount")).where(F.col("amount").isNotNull())
    per_buyer = d.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("amount").alias("_mean"),
        (F.var_pop("amount") * F.count(F.lit(1))).alias("_m2"), F.min("amount").alias("_least"), F.max("amount").alias("_most"))
    latest = latest_customer_rows(customers.select(*CUSTOMER_COLS)).select("id", "country_code")
    buyers = per_buyer.join(latest, per_buyer["cust_id"] == latest["id"], "inner")
    country_n = F.sum("_n")
    country_mean = F.sum(F.col("_n") * F.col("_mean")) / country_n
    firsts = buyers.groupBy(F.col("country_code").alias("_cc")).agg(
        country_n.alias("_cn"), country_mean.alias("_cmean"))
    merged = buyers.join(firsts, F.col("country_code").eqNullSafe(F.col("_cc")))
    stats = merged.groupBy(F.col("country_code").alias("_sc")).agg(
        F.first("_cmean").alias("mean"),
        F.sqrt(F.sum(F.col("_m2") + F.col("_n") * (F.col("_mean") - F.col("_cmean")) ** 2)
               / F.first("_cn")).alias("sd")).where(F.col("sd") > 0)
    bounds = stats.agg(F.struct(F.max(F.col("mean") - z_limit * F.col("sd")).alias("lo"),
                                F.min(F.col("mean") + z_limit * F.col("sd")).alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    candidates = d.where((F.col("amount") < lo) | (F.col("amount") > hi) | (lo > hi))

    def z_of(amount: str) -> Column:
        return (F.col(amount) - F.col("mean")) / F.col("sd")

    with_outliers = (buyers.join(stats, F.col("country_code").eqNullSafe(F.col("_sc")))
                     .where((z_of("_least") < -z_limit) | (z_of("_most") > z_limit))
                     .select(F.col("id").alias("_buyer"), "country_code", "mean", "sd"))
    scored = candidates.join(with_outliers, F.col("cust_id") == F.col("_buyer"))
    z = z_of("amount")
    return scored.select("trans_id", "cust_id", "country_code", F.col("amount").alias("trans_total"),
                         z.alias("z")).where(F.abs(F.col("z")) > z_limit)


def _active_months(purchases: DataFrame) -> DataFrame:
    """Distinct (buyer, month) pairs: a buyer has one row for each month, however many purchases."""
    return (purchases.where(F.col("cust_id").isNotNull())
            .select("cust_id", utc_month(F.col("trans_time")).alias("month")).distinct())


def monthly_retention(purchases: DataFrame) -> DataFrame:
    """Per month: active buyers, those also active the month before, and the share kept."""
    before = F.lag("month").over(Window.partitionBy("cust_id").orderBy("month"))
    kept = (before == F.add_months("month", -1)).cast("int")
    counts = _active_months(purchases).withColumn("_kept", kept).groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("_kept"), F.lit(0)).alias("retained_customers"))
    # One row for each month is left here.
    months = Window.partitionBy(F.lit(0)).orderBy("month")
    previous = F.when(F.lag("month").over(months) == F.add_months("month", -1), F.lag("active_customers").over(months))
    return counts.withColumn("_previous", previous).select(
        "month", "active_customers", "retained_customers",
        (F.col("retained_customers") / F.col("_previous")).alias("retention_rate"))


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Buyers grouped by the month of their first purchase, followed month by month.

    For each cohort month and each number of months since it: how many of
    the cohort bought in that month, the cohort's size, and their ratio.
    """
    tracked = _active_months(purchases).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("cust_id"))).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
    counts = tracked.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn(
        "retention_rate", F.col("active_customers") / F.col("cohort_size"))


def description_word_spend(purchases: DataFrame) -> DataFrame:
    """What sells: for each word of the descriptions, the purchases and buyers that have it and what they spend.

    Words are split at spaces and lower-cased, and count once a purchase.
    Rows are added up by word and buyer first, so a common word is no hot key.
    """
    words = F.array_distinct(F.array_remove(F.split(F.lower("trans_desc"), " "), ""))
    per_buyer = (distinct_purchases(purchases).select("cust_id", _finite().alias("_amount"), F.explode(words).alias("word"))
                 .groupBy("word", "cust_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("_amount").alias("_sum")))
    return per_buyer.groupBy("word").agg(
        F.sum("_n").alias("num_purchases"), F.count("cust_id").alias("num_buyers"),
        F.coalesce(F.sum("_sum"), F.lit(0.0)).alias("total_spent"))


def monthly_close_restatement(purchases: DataFrame, close_days: int = 0) -> DataFrame:
    """Per month: purchases and spend known ``close_days`` after its end, and what arrived later."""
    month = utc_month(F.col("trans_time"))
    close = (F.unix_date(F.add_months(month, 1)) + close_days).cast("long") * F.lit(86_400_000_000)
    later = F.unix_micros("ingested_at") >= close
    spent = lambda when: F.coalesce(F.sum(F.when(when, _finite())), F.lit(0.0))
    return (distinct_purchases(purchases).select(month.alias("month"), later.alias("_later"), "trans_total")
            .groupBy("month").agg(
                F.count_if(~F.col("_later")).alias("num_at_close"), spent(~F.col("_later")).alias("spent_at_close"),
                F.count_if("_later").alias("num_later"), spent(F.col("_later")).alias("spent_later")))


# ---- entry points over stored tables ------------------------------------

def _both(spark, tables_dir):
    return read_customers(spark, tables_dir), read_purchases(spark, tables_dir)


def run_customer_spend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_spend_profile(read_purchases(spark, tables_dir))


def run_country_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_spend_summary(*_both(spark, tables_dir))


def run_country_stats_all_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_stats_all_purchases(*_both(spark, tables_dir))


def run_country_age_gender_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_age_gender_rollup(*_both(spark, tables_dir))


def run_top_spenders_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_spenders_per_country(*_both(spark, tables_dir))


def run_items_per_purchase_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_per_purchase_distribution(read_purchases(spark, tables_dir))


def run_daily_country_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_country_spend(*_both(spark, tables_dir))


def run_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_active_customers(read_purchases(spark, tables_dir))


def run_purchase_gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_gap_stats(read_purchases(spark, tables_dir))


def run_hourly_purchase_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_purchase_profile(read_purchases(spark, tables_dir))


def run_amount_outliers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_outliers_by_country(*_both(spark, tables_dir))


def run_monthly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_retention(read_purchases(spark, tables_dir))


def run_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention(read_purchases(spark, tables_dir))


def run_description_word_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return description_word_spend(read_purchases(spark, tables_dir))


def run_monthly_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_close_restatement(read_purchases(spark, tables_dir))


# ---- the same reports stated in SQL (DuckDB dialect), used by the tests --


CUSTOMER_SPEND_PROFILE_SQL = "WITH " + DISTINCT_PURCHASES_CTE + """
SELECT cust_id, count(*) AS num_purchases, coalesce(sum(f), 0) AS total_spent, min(f) AS min_amount,
       max(f) AS max_amount, avg(f) AS avg_amount, min(trans_time) AS first_time, max(trans_time) AS last_time
FROM fdp WHERE cust_id IS NOT NULL GROUP BY cust_id
"""

COUNTRY_SPEND_SUMMARY_SQL = "WITH " + DISTINCT_PURCHASES_CTE + ", " + LATEST_CTE + """
SELECT l.country_code, count(DISTINCT l.id) AS num_buyers, count(*) AS num_purchases,
       coalesce(sum(f), 0) AS total_spent, coalesce(sum(f), 0) / count(DISTINCT l.id) AS spent_per_buyer
FROM fdp JOIN latest l ON fdp.cust_id = l.id GROUP BY l.country_code
"""

COUNTRY_STATS_ALL_PURCHASES_SQL = "WITH " + DISTINCT_PURCHASES_CTE + ", " + LATEST_CTE + """
SELECT l.country_code, count(DISTINCT l.id) AS num_customers, count(*) AS num_purchases,
       min(f) AS min_trans_total, max(f) AS max_trans_total, avg(f) AS avg_trans_total
FROM fdp JOIN latest l ON fdp.cust_id = l.id GROUP BY l.country_code
"""

COUNTRY_AGE_GENDER_ROLLUP_SQL = "WITH " + DISTINCT_PURCHASES_CTE + ", " + LATEST_CTE + """,
m AS (SELECT l.country_code, """ + STRICT_BAND_SQL.format(a="l.age") + """ AS age_range, l.gender, f
      FROM fdp JOIN latest l ON fdp.cust_id = l.id)
SELECT CAST(CASE grouping(country_code, age_range, gender) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END
            AS INTEGER) AS level,
       country_code, age_range, gender, count(*) AS num_purchases, coalesce(sum(f), 0) AS total_spent
FROM m GROUP BY ROLLUP (country_code, age_range, gender)
"""

TOP_SPENDERS_PER_COUNTRY_SQL = "WITH " + DISTINCT_PURCHASES_CTE + ", " + LATEST_CTE + """,
spend AS (SELECT cust_id, coalesce(sum(f), 0) AS total_spent FROM fdp WHERE cust_id IS NOT NULL GROUP BY cust_id),
j AS (SELECT l.country_code, l.id, s.total_spent FROM latest l JOIN spend s ON l.id = s.cust_id)
SELECT country_code, id, total_spent, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY country_code ORDER BY total_spent DESC) AS rnk FROM j) WHERE rnk <= 10
"""

ITEMS_PER_PURCHASE_DISTRIBUTION_SQL = "WITH " + DISTINCT_PURCHASES_CTE + """
SELECT trans_num_items, count(*) AS num_purchases, coalesce(sum(f), 0) AS total_spent,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM dp) AS share
FROM fdp GROUP BY trans_num_items
"""

DAILY_COUNTRY_SPEND_SQL = "WITH " + DISTINCT_PURCHASES_CTE + ", " + LATEST_CTE + """
SELECT CAST(timezone('UTC', trans_time) AS DATE) AS day, l.country_code, count(*) AS num_purchases,
       coalesce(sum(f), 0) AS total_spent
FROM fdp LEFT JOIN latest l ON fdp.cust_id = l.id GROUP BY 1, 2
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = "WITH " + DISTINCT_PURCHASES_CTE + """
SELECT CAST(date_trunc('month', timezone('UTC', trans_time)) AS DATE) AS month,
       count(DISTINCT cust_id) AS active_customers, count(*) AS num_purchases
FROM dp GROUP BY 1
"""

PURCHASE_GAP_STATS_SQL = "WITH " + DISTINCT_PURCHASES_CTE + """
SELECT cust_id, count(*) AS num_gaps, avg(g) AS mean_gap_seconds, max(g) AS max_gap_seconds FROM (
  SELECT cust_id, (epoch_us(trans_time) - lag(epoch_us(trans_time))
         OVER (PARTITION BY cust_id ORDER BY trans_time, trans_id)) / 1e6 AS g
  FROM dp WHERE cust_id IS NOT NULL) WHERE g IS NOT NULL GROUP BY cust_id
"""

HOURLY_PURCHASE_PROFILE_SQL = "WITH " + DISTINCT_PURCHASES_CTE + """
SELECT CAST(hour(timezone('UTC', trans_time)) AS INTEGER) AS hour, count(*) AS num_purchases,
       coalesce(sum(f), 0) AS total_spent, avg(f) AS avg_amount
FROM fdp GROUP BY 1
"""

AMOUNT_OUTLIERS_BY_COUNTRY_SQL = "WITH " + DISTINCT_PURCHASES_CTE + ", " + LATEST_CTE + """,
x AS (SELECT trans_id, cust_id, l.country_code, f AS amount FROM fdp JOIN latest l ON fdp.cust_id = l.id
      WHERE f IS NOT NULL),
s AS (SELECT country_code, avg(amount) AS m, stddev_pop(amount) AS sd FROM x GROUP BY country_code)
SELECT trans_id, cust_id, x.country_code, amount AS trans_total, (amount - m) / sd AS z
FROM x JOIN s ON x.country_code IS NOT DISTINCT FROM s.country_code
WHERE sd > 0 AND abs((amount - m) / sd) > 3
"""

MONTHLY_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT cust_id, CAST(date_trunc('month', timezone('UTC', trans_time)) AS DATE) AS month
                FROM purchases WHERE cust_id IS NOT NULL),
counts AS (SELECT a.month, count(*) AS active_customers, count(b.cust_id) AS retained_customers
           FROM active a LEFT JOIN active b ON a.cust_id = b.cust_id AND b.month = a.month - INTERVAL 1 MONTH
           GROUP BY a.month)
SELECT c.month, c.active_customers, c.retained_customers,
       CAST(c.retained_customers AS DOUBLE) / p.active_customers AS retention_rate
FROM counts c LEFT JOIN counts p ON p.month = c.month - INTERVAL 1 MONTH
"""

COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT cust_id, CAST(date_trunc('month', timezone('UTC', trans_time)) AS DATE) AS month
                FROM purchases WHERE cust_id IS NOT NULL),
firsts AS (SELECT cust_id, min(month) AS cohort_month FROM active GROUP BY cust_id),
counts AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
                  count(*) AS active_customers
           FROM active a JOIN firsts f USING (cust_id) GROUP BY 1, 2)
SELECT c.cohort_month, c.months_since, c.active_customers, s.active_customers AS cohort_size,
       CAST(c.active_customers AS DOUBLE) / s.active_customers AS retention_rate
FROM counts c JOIN counts s ON s.cohort_month = c.cohort_month AND s.months_since = 0
"""

DESCRIPTION_WORD_SPEND_SQL = "WITH " + DISTINCT_PURCHASES_CTE + """,
w AS (SELECT cust_id, f, unnest(list_distinct(string_split(lower(trans_desc), ' '))) AS word FROM fdp)
SELECT word, count(*) AS num_purchases, count(DISTINCT cust_id) AS num_buyers, coalesce(sum(f), 0) AS total_spent
FROM w WHERE word <> '' GROUP BY word
"""

MONTHLY_CLOSE_RESTATEMENT_SQL = "WITH " + DISTINCT_PURCHASES_CTE + """,
m AS (SELECT date_trunc('month', timezone('UTC', trans_time)) AS month, timezone('UTC', ingested_at) AS arrived, f FROM fdp)
SELECT CAST(month AS DATE) AS month, count(*) FILTER (WHERE arrived < month + INTERVAL 1 MONTH) AS num_at_close,
       coalesce(sum(f) FILTER (WHERE arrived < month + INTERVAL 1 MONTH), 0) AS spent_at_close,
       count(*) FILTER (WHERE arrived >= month + INTERVAL 1 MONTH) AS num_later,
       coalesce(sum(f) FILTER (WHERE arrived >= month + INTERVAL 1 MONTH), 0) AS spent_later
FROM m GROUP BY month
"""
