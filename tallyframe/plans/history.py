"""Every version of the customer records, as deliveries changed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.plans.text_jobs import INGEST_CUSTOMER_LINES_SQL
from tallyframe.sources import lines as L
from tallyframe.sources.tables import read_table

# Lines of a file that are put in order together for one customer.
BLOCK = 100_000
VALUES = ["name", "age", "gender", "country_code", "salary"]


def customer_version_history(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per customer and version, from accepted customer lines in the order of file and line number.

    A version begins where a line's values differ from those of the
    customer's line before it, so going back to earlier values makes a new
    version and a repeated line makes none. Lines are compared within blocks of
    a file; only the first and last record of each block meet those of the
    customer's other blocks, so one customer with very many lines is spread
    over many tasks.
    """
    record = F.struct(*VALUES)
    keys = ["id", "file", "_block"]
    within = Window.partitionBy(*keys).orderBy("line_no")
    rows = (L.accepted(L.classify_customer_lines(lines), L.CUSTOMER_LAYOUT)
            .withColumn("_block", F.floor(F.col("line_no") / block))
            .withColumn("_first", F.row_number().over(within) == 1)
            .withColumn("_changed", ~F.col("_first") & ~record.eqNullSafe(F.lag(record).over(within))))
    blocks = rows.groupBy(*keys).agg(F.min_by(record, "line_no").alias("_from"), F.max_by(record, "line_no").alias("_to"),
                                     F.count_if("_changed").alias("_inside"))
    order = Window.partitionBy("id").orderBy("file", "_block")
    begins = (F.row_number().over(order) == 1) | ~F.col("_from").eqNullSafe(F.lag("_to").over(order))
    blocks = blocks.withColumn("_begins", begins).withColumn("_versions", F.col("_inside") + F.col("_begins").cast("int"))
    blocks = blocks.select(
        *keys, "_begins", (F.sum("_versions").over(order) - F.col("_versions")).alias("_before"),
        F.sum("_versions").over(Window.partitionBy("id")).alias("_all"))
    versions = (rows.join(blocks, keys)
                .withColumn("_new", F.when(F.col("_first"), F.col("_begins")).otherwise(F.col("_changed")))
                .withColumn("_version", F.col("_before") + F.sum(F.col("_new").cast("int")).over(within)))
    return versions.where("_new").select(
        "id", F.col("_version").cast("int").alias("version"), *VALUES, F.col("file").alias("from_file"),
        F.col("line_no").alias("from_line_no"), (F.col("_version") == F.col("_all")).alias("is_current"))


def run_customer_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_version_history(read_table(spark, tables_dir, "customer_lines").select("file", "line_no", "line"))


CUSTOMER_VERSION_HISTORY_SQL = f"""
WITH accepted AS ({INGEST_CUSTOMER_LINES_SQL}),
compared AS (
  SELECT *, row_number() OVER w = 1 OR (name, age, gender, country_code, salary)
    IS DISTINCT FROM lag((name, age, gender, country_code, salary)) OVER w AS begins
  FROM accepted WINDOW w AS (PARTITION BY id ORDER BY file, line_no)),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY file, line_no) AS version, count(*) OVER (PARTITION BY id) AS versions
  FROM compared WHERE begins)
SELECT id, CAST(version AS INTEGER), name, age, gender, country_code, salary, file, line_no, version = versions
FROM versions"""
