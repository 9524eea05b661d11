"""Delivered comma-separated text lines, as rows of (file, line_no, line).

Two readings exist:

* ``classify_*_lines`` parses by position and validates every line; a line
  is accepted only when all of its used fields parse. Rejected lines keep
  their text and a reason so they can be quarantined.
* ``load_*_lines_lenient`` applies a declared schema: every non-empty line
  becomes a row and a missing or unparsable field becomes null.

Both are plain column expressions over the lines, so parsing runs inside
whole-stage code generation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numbers import parse_amount, parse_decimal_float, parse_integer

# Field layouts: (name, kind) by position; kinds are parsed as listed.
CUSTOMER_LAYOUT = [("id", "bigint"), ("name", "text"), ("age", "int"), ("gender", "text"),
                   ("country_code", "int"), ("salary", "float")]
PURCHASE_LAYOUT = [("trans_id", "bigint"), ("cust_id", "bigint"), ("trans_total", "float"),
                   ("trans_num_items", "int"), ("trans_desc", "text")]
# What the first stages of the country and of the age and gender statistics leave behind.
COUNTRY_STAGE_LAYOUT = [("id", "text"), ("country_code", "int"), ("trans_total", "double")]
DEMOGRAPHIC_STAGE_LAYOUT = [("id", "text"), ("age", "int"), ("gender", "text"), ("trans_total", "double")]


def read_text_lines(spark, path: str, positions: bool = False, line_sep: str | None = None) -> DataFrame:
    """Delivered text files as (file, line_no, line) rows; ``file`` is the file's name.

    Spark's text reader splits files across tasks and does not number lines.
    With ``positions``, ``line_no`` is the byte offset at which the line
    begins in its file, else null; lines then end at newlines only, else at ``line_sep``
    or any line end. Offsets are summed within each block of a file that a
    task reads, and then over the blocks before it. The reader drops a byte
    order mark; a file that is three bytes longer than its lines had one, and
    its first line gets the mark back.
    """
    if not positions:
        return spark.read.text(path, lineSep=line_sep).select(
            F.col("_metadata.file_name").alias("file"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"), F.col("_metadata.file_size").alias("_size"),
        F.monotonically_increasing_id().alias("_row"), (F.octet_length("value") + 1).alias("_bytes"),
        F.col("value").alias("line"))
    in_file, in_block = Window.partitionBy("_path").orderBy("_block"), Window.partitionBy("_path", "_block").orderBy("_row")
    missing = F.max("_size").over(Window.partitionBy("_path")) - F.sum("_bytes").over(Window.partitionBy("_path"))
    blocks = lines.groupBy("_path", "_block").agg(F.sum("_bytes").alias("_bytes"), F.max("_size").alias("_size")).select(
        "_path", "_block", (F.sum("_bytes").over(in_file) - F.col("_bytes")).alias("_begin"),
        # The last line may have no newline, which was counted.
        missing.isin(2, 3).alias("_marked"))
    within = lines.withColumn("_before", F.sum("_bytes").over(in_block) - F.col("_bytes"))
    begin = F.col("_begin") + F.col("_before")
    first = F.col("_marked") & (begin == 0)
    return within.join(blocks, ["_path", "_block"]).select(
        "file", F.when(F.col("_marked") & (begin > 0), begin + 3).otherwise(begin).alias("line_no"),
        F.when(first, F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"))


def without_carriage_return(line: Column) -> Column:
    """The line with one trailing carriage return removed."""
    return F.regexp_replace(line, r"\r\z", "")


def _field(fields: Column, pos: int) -> Column:
    return F.try_element_at(fields, F.lit(pos + 1))


def _parse(text: Column, kind: str) -> Column:
    if kind == "text":
        return text
    if kind == "float":
        return parse_decimal_float(text)
    if kind == "double":
        return parse_amount(text)
    return parse_integer(text, kind)


def classify_lines(lines: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    """Positional parse with validation.

    Drop one trailing carriage return, split on ',', drop trailing empty
    fields. The line is accepted when at least ``len(layout)`` fields remain
    and every numeric field parses; later fields are ignored. ``reason`` is
    null for accepted lines and names the first failed rule otherwise.

    The split and each parsed field are computed once, in separate
    projections, and the rule check only tests the parsed columns.
    """
    body = without_carriage_return(F.col("line"))
    split = lines.select("file", "line_no", "line", (body == "").alias("_blank"),
                         F.split(F.regexp_replace(body, r",+\z", ""), ",", -1).alias("_fields"))
    parsed = split.select("file", "line_no", "line", "_blank", F.size("_fields").alias("_n"),
                          *[_parse(_field(F.col("_fields"), i), kind).alias(name)
                            for i, (name, kind) in enumerate(layout)])
    reason = F.when(F.col("_blank"), F.lit("blank line")).when(
        F.col("_n") < len(layout), F.lit(f"fewer than {len(layout)} fields"))
    for name, kind in layout:
        if kind != "text":
            reason = reason.when(F.col(name).isNull(), F.lit(f"bad {name}"))
    return parsed.select("file", "line_no", "line", reason.alias("reason"), *[name for name, _ in layout])


def accepted(classified: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "file", "line_no", *[name for name, _ in layout])


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def classify_customer_lines(lines: DataFrame) -> DataFrame:
    return classify_lines(lines, CUSTOMER_LAYOUT)


def classify_purchase_lines(lines: DataFrame) -> DataFrame:
    return classify_lines(lines, PURCHASE_LAYOUT)


def load_lines_lenient(lines: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    """Declared-schema load: one row per non-empty line, bad fields become null."""
    body = without_carriage_return(F.col("line"))
    fields = F.split(body, ",", -1)
    cols = [_parse(_field(fields, i), kind).alias(name) for i, (name, kind) in enumerate(layout)]
    return lines.where(body != "").select("file", "line_no", *cols)


def load_customer_lines_lenient(lines: DataFrame) -> DataFrame:
    return load_lines_lenient(lines, CUSTOMER_LAYOUT)


def load_purchase_lines_lenient(lines: DataFrame) -> DataFrame:
    return load_lines_lenient(lines, PURCHASE_LAYOUT)


def line_file_report(customer_lines: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Per delivered file: lines read, accepted, rejected and blank."""
    def per_file(lines: DataFrame, layout, kind: str) -> DataFrame:
        classified = classify_lines(lines, layout)
        return classified.groupBy("file").agg(
            F.count(F.lit(1)).alias("num_lines"),
            F.count_if(F.col("reason").isNull()).alias("valid_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
            F.count_if(F.col("reason") == "blank line").alias("blank_lines"),
        ).select(F.lit(kind).alias("kind"), "file", "num_lines", "valid_lines",
                 "rejected_lines", "blank_lines")
    return per_file(customer_lines, CUSTOMER_LAYOUT, "customers").unionByName(
        per_file(purchase_lines, PURCHASE_LAYOUT, "transactions"))
