"""Headerless, unquoted comma-separated text output.

Lines are built with column expressions and written with the text writer,
which by default refuses an existing folder. A text value that contains
the separator or a line break cannot be written without quoting, so the
write fails on it instead of producing a line that reads back wrongly. For
exports (``text``) a carriage return is a line break too; jobs, whose lines
end at newlines only, write it as it is (``field``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.numbers import shortest_float_text, six_decimals


# Amounts from here on are written with an exponent, as they have too many digits for six decimals.
LARGE = 1e31


def without(c: Column, *marks: str) -> Column:
    """The text itself; an error if it contains one of ``marks``."""
    bad = reduce(or_, [c.contains(m) for m in marks])
    return F.when(bad, F.raise_error(F.concat(F.lit("unquotable text value: "), c))).otherwise(c)


def field_text(c: Column, kind: str) -> Column:
    """One field's text; null becomes the empty field."""
    if kind == "float":
        text = shortest_float_text(c)
    elif kind == "six":
        text = six_decimals(c)
    elif kind == "amount":
        text = F.when(F.abs(c) >= LARGE, c.cast("string")).otherwise(six_decimals(c))
    elif kind == "text":
        text = without(c, ",", "\n", "\r")
    elif kind == "field":
        text = without(c, ",", "\n")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def to_lines(df: DataFrame, fields: Sequence[tuple[str, str]], sep: str = ",") -> DataFrame:
    """One ``line`` per row: the given (column, kind) fields joined by ``sep``."""
    parts = [field_text(F.col(name), kind) for name, kind in fields]
    return df.select(F.concat_ws(sep, *parts).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column ``line`` DataFrame as text; fails if ``path`` exists."""
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


CUSTOMER_TEXT_FIELDS = [("id", "int"), ("name", "text"), ("age", "int"), ("gender", "text"),
                        ("country_code", "int"), ("salary", "float")]
PURCHASE_TEXT_FIELDS = [("trans_id", "int"), ("cust_id", "int"), ("trans_total", "float"),
                        ("trans_num_items", "int"), ("trans_desc", "text")]
