"""Customer names that differ by a typing error, case or outer spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import read_customers


def similar_names(customers: DataFrame) -> DataFrame:
    """All pairs of names at most one edit apart, with the number of customers that have each.

    Case and spaces around a name don't count. An edit inserts, removes or
    replaces one character; ``name`` comes before ``similar_name`` in code
    point order. Two names with one replaced character are equal without the
    character at that position, and a name with one more character equals the
    other without it. So every name meets, by plain equality, only those that
    really are one edit away. Each distinct name is looked up once, however
    many customers share it.
    """
    written = (customers.where(F.col("name").isNotNull()).groupBy("name").agg(F.count_distinct("id").alias("customers"))
               .withColumn("form", F.lower(F.trim("name"))))
    forms = written.select("form").distinct()
    cut = (forms.where(F.length("form") > 0)
           .withColumn("position", F.explode(F.sequence(F.lit(1), F.length("form"))))
           .withColumn("rest", F.concat(F.expr("substring(form, 1, position - 1)"), F.expr("substring(form, position + 1)"))))
    replaced = (cut.join(cut.select("rest", "position", F.col("form").alias("other")), ["rest", "position"])
                .where("form <> other").select("form", "other"))
    # Removing any of several equal characters in a row gives the same name: only the first is removed.
    first = (F.col("position") == 1) | F.expr("substring(form, position, 1) <> substring(form, position - 1, 1)")
    removed = cut.where(first).select("form", "rest").join(forms.select(F.col("form").alias("rest")), "rest")
    both_ways = F.inline(F.array(F.struct(F.col("form"), F.col("rest").alias("other")),
                                 F.struct(F.col("rest").alias("form"), F.col("form").alias("other"))))
    near = replaced.unionAll(removed.select(both_ways)).unionAll(forms.select("form", F.col("form").alias("other")))
    similar = written.select(F.col("name").alias("similar_name"), F.col("customers").alias("similar_customers"),
                             F.col("form").alias("other"))
    return near.join(written, "form").join(similar, "other").where("name < similar_name").select(
        "name", "similar_name", "customers", "similar_customers")


def run_similar_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_names(read_customers(spark, tables_dir))
