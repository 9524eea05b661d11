"""What was known of a buyer at a moment, and how many buyers are active at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.dedup import latest_customer_rows
from tallyframe.operators.running import greatest_before, sum_before
from tallyframe.plans.reports import CUSTOMER_COLS
from tallyframe.plans.spending import distinct_purchases
from tallyframe.plans.sql_common import DISTINCT_PURCHASES_CTE, LATEST_CTE
from tallyframe.sources.tables import read_customers, read_purchases

DAY = 86_400_000_000
ACTIVE_DAYS = 7


def last_purchase_known(purchases: DataFrame) -> DataFrame:
    """For each purchase, the buyer's latest other one that had arrived before it did.

    This is what a decision made on arrival could know: a purchase that
    arrives late is missing until then. The latest is that with the greatest
    time, then the greatest trans_id; it is null for the first to arrive.
    Purchases that arrive at the same instant don't know each other.
    """
    arrivals = distinct_purchases(purchases).where(F.col("cust_id").isNotNull()).select(
        "trans_id", "cust_id", "trans_time", F.unix_micros("ingested_at").alias("_arrived"))
    known = greatest_before(arrivals, "cust_id", "_arrived", F.struct("trans_time", "trans_id"), DAY, "_known")
    return known.select("trans_id", "cust_id", "trans_time", F.col("_known.trans_id").alias("known_trans_id"),
                        F.col("_known.trans_time").alias("known_trans_time"))


def most_buyers_at_once(customers: DataFrame, purchases: DataFrame, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Per country, the most buyers active at one instant, and the first instant with that many.

    A buyer is active from each purchase until ``active_days`` later, that
    end left out, and counts once however many purchases overlap. Each purchase
    adds the time by which it prolongs the buyer's activity; begins and ends
    at the same instant cancel out, so a steady buyer leaves few changes. The
    changes of a country are then summed up over time. Buyers without a
    customer record are left out; customers without a country are a group.
    """
    span = active_days * DAY
    times = (purchases.where(F.col("cust_id").isNotNull())
             .select("cust_id", F.unix_micros("trans_time").alias("_t")).distinct())
    spans = greatest_before(times, "cust_id", "_t", F.col("_t"), DAY, "_previous")
    begin = F.greatest(F.col("_t"), F.col("_previous") + span)
    changes = (spans.select("cust_id", F.explode(F.array(F.struct(begin.alias("_at"), F.lit(1).alias("_change")),
                                                         F.struct((F.col("_t") + span).alias("_at"), F.lit(-1).alias("_change"))))
                            .alias("_c")).select("cust_id", "_c.*")
               .groupBy("cust_id", "_at").agg(F.sum("_change").alias("_change")).where("_change <> 0"))
    latest = latest_customer_rows(customers.select(*CUSTOMER_COLS)).select("id", F.struct("country_code").alias("_country"))
    by_country = (changes.join(latest, changes["cust_id"] == latest["id"])
                  .groupBy("_country", "_at").agg(F.sum("_change").alias("_change")))
    active = sum_before(by_country, "_country", "_at", F.col("_change"), DAY, "_before").select(
        "_country", "_at", (F.col("_before") + F.col("_change")).alias("_active"))
    best = F.max(F.struct("_active", (-F.col("_at")).alias("_first")))
    return active.groupBy("_country").agg(best.alias("_best")).select(
        "_country.country_code", F.col("_best._active").alias("most_active"),
        F.timestamp_micros(-F.col("_best._first")).alias("first_at"))


def run_last_purchase_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_purchase_known(read_purchases(spark, tables_dir))


def run_most_buyers_at_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_buyers_at_once(read_customers(spark, tables_dir), read_purchases(spark, tables_dir))


LAST_PURCHASE_KNOWN_SQL = f"""
WITH {DISTINCT_PURCHASES_CTE},
known AS (
  SELECT trans_id, cust_id, trans_time, max({{'t': trans_time, 'id': trans_id}}) OVER (
    PARTITION BY cust_id ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS k
  FROM dp WHERE cust_id IS NOT NULL)
SELECT trans_id, cust_id, trans_time, k.id, k.t FROM known"""

# Ends are counted where no other purchase of the buyer prolongs the activity, begins where none did before.
MOST_BUYERS_AT_ONCE_SQL = f"""
WITH times AS (SELECT DISTINCT cust_id, epoch_us(trans_time) AS t FROM purchases WHERE cust_id IS NOT NULL),
near AS (SELECT *, lag(t) OVER w AS previous, lead(t) OVER w AS next FROM times WINDOW w AS (PARTITION BY cust_id ORDER BY t)),
changes AS (
  SELECT cust_id, t AS instant, 1 AS change FROM near WHERE previous IS NULL OR previous + {ACTIVE_DAYS * DAY} < t
  UNION ALL SELECT cust_id, t + {ACTIVE_DAYS * DAY}, -1 FROM near WHERE next IS NULL OR t + {ACTIVE_DAYS * DAY} < next),
{LATEST_CTE},
summed AS (
  SELECT country_code, instant, sum(change) AS change FROM changes JOIN latest ON cust_id = id GROUP BY ALL),
active AS (SELECT country_code, instant, sum(change) OVER (PARTITION BY country_code ORDER BY instant) AS active FROM summed)
SELECT country_code, CAST(max(active) AS BIGINT), make_timestamp(min(instant) FILTER (active = most))
FROM (SELECT *, max(active) OVER (PARTITION BY country_code) AS most FROM active) GROUP BY country_code"""
