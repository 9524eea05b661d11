"""Which buyers will purchase again soon, learned from what was known before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.spending import distinct_purchases
from tallyframe.session import checkpoint_root
from tallyframe.sources.tables import read_purchases

DAY = 86_400_000_000
FEATURES = ["recency", "purchases", "recent", "latest", "pace"]


def _habits(known: Column, now: Column, horizon: int) -> Column:
    """A buyer's purchases known at ``now``: number, first, last, and number in the last four horizons and the last one."""
    time = F.col("_t")
    return F.struct(F.count_if(known).alias("n"), F.min(F.when(known, time)).alias("first"), F.max(F.when(known, time)).alias("last"),
                    F.count_if(known & (time > now - 4 * horizon)).alias("recent"),
                    F.count_if(known & (time > now - horizon)).alias("latest"))


def _features(habits: str, now: Column, horizon: int) -> list[Column]:
    h = F.col(habits)
    periods = (now - h["first"]) / horizon + 1
    return [F.log1p((now - h["last"]) / horizon).alias("recency"), F.log1p(h["n"]).alias("purchases"),
            F.log1p(h["recent"]).alias("recent"), F.log1p(h["latest"]).alias("latest"), F.log(h["n"] / periods).alias("pace")]


def next_week_buyers_model(spark: SparkSession, purchases: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Per buyer known at the cutoff, the estimated chance to purchase within the horizon after it, and whether it did.

    The cutoff lies one horizon before the last purchase. A purchase is known
    once it has both happened and arrived. The model learns from the horizon
    before the cutoff: from what was known at its begin, whether a
    purchase in it was known at the cutoff. It then scores what was known
    at the cutoff, so nothing later reaches a score. If there is nothing to learn
    from, or only one outcome, every buyer gets the smoothed share that bought.
    """
    horizon = horizon_days * DAY
    end = purchases.agg(F.max(F.unix_micros("trans_time"))).first()[0]
    cutoff, before = F.lit(end).cast("long") - horizon, F.lit(end).cast("long") - 2 * horizon
    rows = distinct_purchases(purchases).where(F.col("cust_id").isNotNull()).select(
        "cust_id", F.unix_micros("trans_time").alias("_t"), F.unix_micros("ingested_at").alias("_arrived"))
    seen = F.greatest("_t", "_arrived")
    checkpoint_root(spark)
    buyers = rows.groupBy("cust_id").agg(
        _habits(seen <= cutoff, cutoff, horizon).alias("now"), _habits(seen <= before, before, horizon).alias("then"),
        F.max((seen <= cutoff) & (F.col("_t") > before)).cast("double").alias("label"),
        F.max(F.col("_t") > cutoff).alias("bought")).where("now.n > 0").checkpoint()

    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = buyers.where("then.n > 0").select("label", *_features("then", before, horizon))
    n, positive = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < positive < n:
        model = LogisticRegression(regParam=1e-3).fit(vector.transform(past))
        weights = zip(FEATURES, model.coefficients.toArray().tolist())
        margin = sum((F.col(f) * w for f, w in weights), F.lit(model.intercept))
        score = 1 / (1 + F.exp(-margin))
    else:
        score = F.lit((positive + 1) / (n + 2))
    return buyers.select("cust_id", "bought", *_features("now", cutoff, horizon)).select("cust_id", score.alias("score"), "bought")


def run_next_week_buyers_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_week_buyers_model(spark, read_purchases(spark, tables_dir))
