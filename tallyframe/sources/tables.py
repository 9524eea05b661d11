"""Typed tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe import schemas

# Tables with a declared layout are read with it, so no footer has to be
# opened on the driver to learn the schema.
DECLARED = {
    "customers": schemas.CUSTOMERS,
    "purchases": schemas.PURCHASES_TIMED,
    "customer_lines": schemas.LINES,
    "purchase_lines": schemas.LINES,
    "country_stage_lines": schemas.LINES,
    "demographic_stage_lines": schemas.LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))


def read_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customers")


def read_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def read_with_row_identity(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with a stable identity per stored row.

    ``_row_file`` and ``_row_index`` come from the Parquet scan itself (file
    name and position in it), so they stay the same whatever the partition
    count, and identical copies of a row still get different identities.
    """
    df = read_table(spark, tables_dir, name)
    return df.select("*", F.col("_metadata.file_name").alias("_row_file"),
                     F.col("_metadata.row_index").alias("_row_index"))
