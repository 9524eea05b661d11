"""Buyers scored against each other by recency, frequency and spend."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.numbers import nan_to_null
from tallyframe.operators.ranking import share_bounds
from tallyframe.plans.sql_common import DISTINCT_PURCHASES_CTE
from tallyframe.plans.spending import distinct_purchases
from tallyframe.session import checkpoint_root
from tallyframe.sources.tables import read_purchases

MEASURES = ["recency", "frequency", "spend"]
# Parts of one in which amounts are summed: a power of two, so that all floats from 0.00001 up are whole numbers of them.
PARTS = 1 << 40


def exact_units(amount: Column) -> tuple[Column, Column]:
    """Whole part and fraction in ``PARTS`` of a float amount, both exact; NaN and null count as 0."""
    value = F.coalesce(nan_to_null(amount).cast("double"), F.lit(0.0))
    return F.floor(value), ((value - F.floor(value)) * PARTS).cast("long")


def customer_rfm_segments(spark: SparkSession, purchases: DataFrame, scores: int = 5) -> DataFrame:
    """Per buyer, scores from 1 to ``scores`` for last purchase, number of purchases and spend, and the size of its segment.

    A score is 1 + floor(scores * b / n), where b of the n buyers have a
    smaller value. It depends on a few bounds only, which are found by counting
    buyers over ranges of values; buyers are never ranked in one task. Spend is
    summed in whole numbers, so equal totals tie in whatever order they add up.
    """
    whole, part = exact_units(F.col("trans_total"))
    buyers = (distinct_purchases(purchases).where(F.col("cust_id").isNotNull())
              .select("cust_id", "trans_time", whole.cast("decimal(20,0)").alias("_whole"), part.alias("_part"))
              .groupBy("cust_id").agg(
                  F.unix_micros(F.max("trans_time")).cast("decimal(38,0)").alias("recency"),
                  F.count(F.lit(1)).cast("decimal(38,0)").alias("frequency"),
                  (F.sum("_whole").cast("decimal(25,0)") * F.lit(PARTS).cast("decimal(13,0)")
                   + F.sum(F.col("_part").cast("decimal(20,0)"))).cast("decimal(38,0)").alias("spend")))
    checkpoint_root(spark)
    buyers = buyers.checkpoint()
    values = buyers.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]))
                           .alias("v")).select("v.*")
    bounds = share_bounds(spark, values, "measure", "value", scores)

    def score(measure: str) -> Column:
        above = [(F.col(measure) > F.lit(b).cast("decimal(38,0)")).cast("int") for b in bounds.get(measure, [])]
        return reduce(lambda a, b: a + b, above, F.lit(1))
    scored = buyers.select("cust_id", *[score(m).alias(f"{m}_score") for m in MEASURES])
    keys = [f"{m}_score" for m in MEASURES]
    # At most scores ** 3 rows.
    sizes = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("segment_size"))
    return scored.join(F.broadcast(sizes), keys).select("cust_id", *keys, "segment_size")


def run_customer_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_rfm_segments(spark, read_purchases(spark, tables_dir))


def _score_sql(measure: str) -> str:
    return f"CAST(1 + (5 * (rank() OVER (ORDER BY {measure}) - 1)) // count(*) OVER () AS INTEGER) AS {measure}_score"


CUSTOMER_RFM_SEGMENTS_SQL = f"""
WITH {DISTINCT_PURCHASES_CTE},
amounts AS (
  SELECT cust_id, trans_time, CASE WHEN trans_total IS NULL OR isnan(trans_total) THEN 0 ELSE trans_total::DOUBLE END AS v
  FROM dp WHERE cust_id IS NOT NULL),
buyers AS (
  SELECT cust_id, max(trans_time) AS recency, count(*) AS frequency,
    sum(floor(v)::HUGEINT) * {PARTS} + sum(((v - floor(v)) * {PARTS})::HUGEINT) AS spend
  FROM amounts GROUP BY cust_id),
scored AS (SELECT cust_id, {", ".join(_score_sql(m) for m in MEASURES)} FROM buyers)
SELECT *, count(*) OVER (PARTITION BY recency_score, frequency_score, spend_score) FROM scored"""
