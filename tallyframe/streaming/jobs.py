"""Streaming jobs over arriving purchases and delivered lines.

Every job takes the landing folder of its source, an output folder and,
where needed, the fixed customers table. Outputs live under the output
folder together with the job's checkpoint (``_checkpoint``). Calling a job
again with the same folders resumes where the previous run stopped.

A run takes all files that have arrived as one micro-batch;
``files_per_trigger`` bounds the files of a batch where one would be too large.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tallyframe import schemas
from tallyframe.functions.bands import age_band_catch_all
from tallyframe.functions.calendar import seconds_between
from tallyframe.functions.numbers import nan_to_null
from tallyframe.operators.dedup import latest_customer_rows
from tallyframe.plans.reports import CUSTOMER_COLS
from tallyframe.sources import lines as L
from tallyframe.streaming.tables import read_appended, read_current, write_version

# Ship this module's task code by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _arriving(spark: SparkSession, schema, landing: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def purchase_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    return _arriving(spark, schemas.PURCHASES_TIMED, landing, files_per_trigger)


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    return _arriving(spark, schemas.LINES, landing, files_per_trigger)


def _run(writer, out_dir: str) -> None:
    query = writer.option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


# ---- ingestion ------------------------------------------------------------------

def ingest_purchase_lines(spark: SparkSession, landing: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parse arriving transaction lines; accepted rows to ``table``, rejects to ``quarantine``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        classified = L.classify_lines(df, L.PURCHASE_LAYOUT).persist()
        write_version(L.accepted(classified, L.PURCHASE_LAYOUT), f"{out_dir}/table", batch_id)
        write_version(L.rejected(classified), f"{out_dir}/quarantine", batch_id)
        classified.unpersist()
    _run(line_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(batch), out_dir)
    return read_appended(spark, f"{out_dir}/table")


def customer_lines_upsert(spark: SparkSession, landing: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Keep one customer record per id: the one from the last accepted line in (file, line_no) order."""
    record = [name for name, _ in L.CUSTOMER_LAYOUT if name != "id"]

    def batch(df: DataFrame, batch_id: int) -> None:
        classified = L.classify_lines(df, L.CUSTOMER_LAYOUT).persist()
        write_version(L.rejected(classified), f"{out_dir}/quarantine", batch_id)
        ok = L.accepted(classified, L.CUSTOMER_LAYOUT)
        newest = ok.groupBy("id").agg(F.max_by(F.struct(*record, "file", "line_no"),
                                               F.struct("file", "line_no")).alias("_r"))
        write_version(newest.select("id", "_r.*"), f"{out_dir}/table", batch_id)
        classified.unpersist()
    _run(line_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(batch), out_dir)
    return read_current(spark, f"{out_dir}/table", ["id"], record, order=("file", "line_no"))


# ---- purchases ------------------------------------------------------------------

def dedup_purchases(spark: SparkSession, landing: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Store each trans_id once; seen ids stay in checkpointed state without a time limit."""
    stream = purchase_stream(spark, landing, files_per_trigger).dropDuplicates(["trans_id"])
    _run(stream.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/table"), out_dir)
    return spark.read.parquet(f"{out_dir}/table")


def late_arrivals(spark: SparkSession, landing: str, out_dir: str, max_delay_seconds: float = 3600.0,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Flag purchases that arrived more than ``max_delay_seconds`` after they happened, once each.

    Copies repeat the whole row, so the delay filter runs first and only
    late trans_ids enter the deduplication state.
    """
    delay = seconds_between(F.col("trans_time"), F.col("ingested_at"))
    stream = (purchase_stream(spark, landing, files_per_trigger)
              .select("trans_id", "cust_id", "trans_time", "ingested_at", delay.alias("delay_seconds"))
              .where(F.col("delay_seconds") > max_delay_seconds)
              .dropDuplicates(["trans_id"]))
    _run(stream.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/table"), out_dir)
    return spark.read.parquet(f"{out_dir}/table")


def hourly_spend(spark: SparkSession, landing: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Per hour of trans_time: distinct purchases and finite spend, corrected by late rows however late."""
    stream = (purchase_stream(spark, landing, files_per_trigger).dropDuplicates(["trans_id"])
              .groupBy(F.window("trans_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("num_purchases"),
                   F.coalesce(F.sum(nan_to_null(F.col("trans_total")).cast("double")), F.lit(0.0))
                   .alias("total_spent"))
              .select(F.col("w.start").alias("window_start"), "num_purchases", "total_spent"))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_version(df, f"{out_dir}/table", batch_id)
    _run(stream.writeStream.outputMode("update").foreachBatch(batch), out_dir)
    return read_current(spark, f"{out_dir}/table", ["window_start"], ["num_purchases", "total_spent"])


def hourly_spend_watermarked(spark: SparkSession, landing: str, out_dir: str, lateness: str = "2 hours",
                             files_per_trigger: int | None = None) -> DataFrame:
    """Hourly spend with bounded state.

    The watermark trails the largest trans_time seen by ``lateness``. A
    window is written once, when the watermark passes its end, and its state
    is then dropped. A row is dropped when its trans_time is behind the
    watermark of the previous micro-batch (Spark judges late rows one batch
    behind when operators are chained); copies are recognised only while
    their original is within the watermark.
    """
    stream = (purchase_stream(spark, landing, files_per_trigger)
              .withWatermark("trans_time", lateness)
              .dropDuplicatesWithinWatermark(["trans_id"])
              .groupBy(F.window("trans_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("num_purchases"),
                   F.coalesce(F.sum(nan_to_null(F.col("trans_total")).cast("double")), F.lit(0.0))
                   .alias("total_spent"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "num_purchases", "total_spent"))
    _run(stream.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/table"), out_dir)
    return spark.read.parquet(f"{out_dir}/table")


def customer_summary(spark: SparkSession, customers: DataFrame, landing: str, out_dir: str,
                     files_per_trigger: int | None = None, min_items_cap: int = 10) -> DataFrame:
    """Per-customer purchase summary kept current as purchases arrive.

    Per-buyer counts, sums and minima live in the streaming aggregation
    state; each micro-batch upserts the rows of the buyers it changed. The
    de-duplicated customers are written once per run and each micro-batch
    joins its changed buyers to that snapshot. Every customer starts with a
    zero row (0, 0, cap), written before the stream, so customers without
    purchases are present too.
    """
    snapshot = f"{out_dir}/customers"
    latest_customer_rows(customers.select(*CUSTOMER_COLS)).select("id", "name", "salary") \
        .write.mode("overwrite").parquet(snapshot)
    latest = spark.read.parquet(snapshot)
    table = f"{out_dir}/table"
    values = ["id", "name", "salary", "num_transactions", "total_sum", "min_items"]

    def summary_rows(per_buyer: DataFrame, how: str) -> DataFrame:
        joined = latest.join(per_buyer, latest["id"] == per_buyer["cust_id"], how)
        return joined.select(
            F.coalesce(F.col("id"), F.col("cust_id")).alias("key"), "id",
            F.coalesce(F.col("name"), F.lit("")).alias("name"),
            F.coalesce(F.col("salary").cast("double"), F.lit(0.0)).alias("salary"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("num_transactions"),
            F.coalesce(F.col("_sum"), F.lit(0.0)).cast("double").alias("total_sum"),
            F.least(F.coalesce(F.col("_min"), F.lit(min_items_cap)), F.lit(min_items_cap))
            .cast("int").alias("min_items"))

    empty = spark.createDataFrame([], "cust_id long, _n long, _sum double, _min int")
    write_version(summary_rows(empty, "left"), table, -1)
    stream = (purchase_stream(spark, landing, files_per_trigger).groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("trans_total").alias("_sum"),
        F.min("trans_num_items").alias("_min")))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_version(summary_rows(df, "right"), table, batch_id)
    _run(stream.writeStream.outputMode("update").foreachBatch(batch), out_dir)
    return read_current(spark, table, ["key"], values).select(*values)


def age_gender_transaction_stats(spark: SparkSession, customers: DataFrame, landing: str, out_dir: str,
                                 files_per_trigger: int | None = None) -> DataFrame:
    """Per catch-all age band and gender: min, max and mean over every matched pair, kept current.

    The state and the output table hold one row per buyer, so a buyer with
    very many purchases is combined before any shuffle; customers join those
    rows when the result is read.
    """
    stream = (purchase_stream(spark, landing, files_per_trigger).where("cust_id IS NOT NULL").groupBy("cust_id").agg(
        F.min("trans_total").alias("_min"), F.max("trans_total").alias("_max"),
        F.sum("trans_total").alias("_sum"), F.count("trans_total").alias("_count")))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_version(df, f"{out_dir}/buyers", batch_id)
    _run(stream.writeStream.outputMode("update").foreachBatch(batch), out_dir)
    buyers = read_current(spark, f"{out_dir}/buyers", ["cust_id"], ["_min", "_max", "_sum", "_count"])
    dim = customers.select("id", age_band_catch_all(F.col("age")).alias("age_range"), "gender")
    return (buyers.join(dim, buyers["cust_id"] == dim["id"]).groupBy("age_range", "gender").agg(
        F.min("_min").cast("double").alias("min_trans_total"), F.max("_max").cast("double").alias("max_trans_total"),
        F.try_divide(F.sum("_sum"), F.sum("_count")).alias("avg_trans_total")))


def country_spend(spark: SparkSession, customers: DataFrame, landing: str, out_dir: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Per customer country: distinct purchases and spend without NaN amounts, kept current.

    Each micro-batch updates the rows of its buyers and then the countries'
    totals in ``table``. Purchases of unknown buyers are left out; customers
    without a country form a group of their own.
    """
    countries = latest_customer_rows(customers.select(*CUSTOMER_COLS)).select("id", "country_code")
    stream = (purchase_stream(spark, landing, files_per_trigger).dropDuplicates(["trans_id"])
              .where("cust_id IS NOT NULL").groupBy("cust_id").agg(
                  F.count(F.lit(1)).alias("_n"), F.sum(nan_to_null(F.col("trans_total")).cast("double")).alias("_sum")))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_version(df, f"{out_dir}/buyers", batch_id)
        buyers = read_current(spark, f"{out_dir}/buyers", ["cust_id"], ["_n", "_sum"])
        totals = buyers.join(countries, buyers["cust_id"] == countries["id"]).groupBy("country_code").agg(
            F.sum("_n").alias("num_purchases"), F.coalesce(F.sum("_sum"), F.lit(0.0)).alias("total_spent"))
        write_version(totals, f"{out_dir}/table", batch_id)
    _run(stream.writeStream.outputMode("update").foreachBatch(batch), out_dir)
    return read_current(spark, f"{out_dir}/table", ["country_code"], ["num_purchases", "total_spent"])


_ALERT_SCHEMA = "cust_id long, crossing_trans_id long, crossing_time timestamp"
# The buyers of a group and their distinct purchases so far.
_ALERT_STATE = "buyers array<long>, seen array<long>"
# Groups that the buyers are dealt to by hash. A checkpoint holds one state for each, so the number must stay as it is.
ALERT_GROUPS = 512
# Rows of one group in memory beyond the earliest that may cross the threshold.
ALERT_ROWS = 500_000


def _earliest(rows: pd.DataFrame, need: pd.Series) -> pd.DataFrame:
    """In order of arrival, as many rows of each buyer as it needs to reach the threshold, with their place from 1."""
    rows = rows.sort_values(["cust_id", "ingested_at", "trans_id"], kind="mergesort")
    place = rows.groupby("cust_id").cumcount() + 1
    return rows.assign(place=place)[place <= need.loc[rows["cust_id"]].to_numpy()]


def _alert_once(threshold: int):
    """State step of a group of buyers: their running distinct counts, and an alert for each that reaches the threshold.

    Only the (threshold - seen) earliest rows of a buyer in the micro-batch can
    hold the crossing purchase, so others are dropped while the rows stream
    through in chunks.
    """
    columns = ["cust_id", "trans_id", "ingested_at"]

    def step(key, batches, state):
        buyers, counts = state.get if state.exists else ([], [])
        before = pd.Series(counts, index=pd.Index(buyers, dtype="int64"), dtype="int64")
        seen, kept, fresh, size = before, None, [], 0

        def pruned() -> pd.DataFrame:
            rows = pd.concat(fresh if kept is None else [kept[columns], *fresh])
            return _earliest(rows, threshold - before.reindex(rows["cust_id"].unique(), fill_value=0))
        for chunk in batches:
            arrived = chunk["cust_id"].value_counts()
            open_buyers = before.reindex(arrived.index, fill_value=0) < threshold
            seen = seen.add(arrived, fill_value=0).astype("int64")
            fresh.append(chunk.loc[chunk["cust_id"].isin(open_buyers.index[open_buyers]), columns])
            size += len(fresh[-1])
            if size > ALERT_ROWS:
                kept, fresh, size = pruned(), [], 0
        rows = pruned()
        hit = rows[rows["place"] == threshold - before.reindex(rows["cust_id"], fill_value=0).to_numpy()]
        state.update((seen.index.tolist(), seen.tolist()))
        yield pd.DataFrame({"cust_id": hit["cust_id"], "crossing_trans_id": hit["trans_id"], "crossing_time": hit["ingested_at"]})
    return step


def heavy_customer_alerts(spark: SparkSession, landing: str, out_dir: str, threshold: int = 1000,
                          files_per_trigger: int | None = None) -> DataFrame:
    """One alert per buyer when their distinct purchase count first reaches ``threshold``.

    Copies are dropped first (trans_id state); then the running counts of the
    buyers are kept in the state of ``ALERT_GROUPS`` groups, as a Python call
    for every single buyer would cost more than the counting. The crossing
    purchase is found by ordering only the current micro-batch's rows of
    that buyer by (ingested_at, trans_id).
    """
    stream = (purchase_stream(spark, landing, files_per_trigger).dropDuplicates(["trans_id"])
              .where(F.col("cust_id").isNotNull()).select(
                  "cust_id", "trans_id", "ingested_at", F.pmod(F.xxhash64("cust_id"), F.lit(ALERT_GROUPS)).alias("buyers"))
              .groupBy("buyers").applyInPandasWithState(
                  _alert_once(threshold), _ALERT_SCHEMA, _ALERT_STATE, "append", GroupStateTimeout.NoTimeout))
    _run(stream.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/table"), out_dir)
    return spark.read.parquet(f"{out_dir}/table")
