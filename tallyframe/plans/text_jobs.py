"""Jobs over delivered text files and text exports.

Ingestion jobs parse delivered lines by position, quarantine what does not
parse and append the accepted rows to a typed table. The end-to-end jobs
run a report over ingested (or leniently loaded) lines and write it as
text; the two-stage jobs write their first stage as six-decimal text lines
and read it back for the second stage, so each stage can be rerun alone.

Every job writes into folders it creates itself under the session's
shared checkpoint root and refuses to write over an existing folder.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.numbers import parse_integer, six_decimals
from tallyframe.operators.ranking import global_positions
from tallyframe.plans import reports
from tallyframe.plans.sql_common import STRICT_BAND_SQL
from tallyframe.session import fresh_dir
from tallyframe.sources import delimited, lines as L
from tallyframe.sources.publishing import published_folder
from tallyframe.sources.tables import read_table


# ---- ingestion ------------------------------------------------------------

def ingest_lines(spark: SparkSession, raw_lines: DataFrame, layout, out_dir: str) -> dict:
    """Parse, quarantine rejects and append accepted rows, in one pass over the lines.

    Every line is written once into ``out_dir/parsed``, partitioned by
    ``status``: the ``accepted`` partition is the typed table (its ``line``
    and ``reason`` are null) and the ``rejected`` partition is the
    quarantine (file, line number, text and reason). The counts of read,
    valid and rejected lines are observed while the write runs, so no
    extra pass is needed; they are also written to ``out_dir/report``.
    """
    classified = L.classify_lines(raw_lines, layout)
    bad = F.col("reason").isNotNull()
    names = [name for name, _ in layout]
    parsed_path = f"{out_dir}/parsed"
    counts = Observation("ingest")
    (classified.select("file", "line_no", *[F.when(~bad, F.col(n)).alias(n) for n in names],
                       F.when(bad, F.col("line")).alias("line"), "reason",
                       F.when(bad, F.lit("rejected")).otherwise(F.lit("accepted")).alias("status"))
     .observe(counts, F.count(F.lit(1)).alias("read"), F.count_if(~bad).alias("valid"),
              F.count_if(bad).alias("rejected"))
     .write.mode("append").partitionBy("status").parquet(parsed_path))
    seen = counts.get
    report = {"read": seen["read"], "valid": seen["valid"], "rejected": seen["rejected"],
              "table": f"{parsed_path}/status=accepted", "quarantine": f"{parsed_path}/status=rejected"}
    spark.range(1).select(F.lit(json.dumps(report)).alias("value")).write.mode("append").text(f"{out_dir}/report")
    return report


def _parsed(spark: SparkSession, report: dict, layout) -> DataFrame:
    """All parsed lines; the schema is declared, as a table without rows has no file to tell it."""
    fields = "".join(f"{name} {'string' if kind == 'text' else kind}, " for name, kind in layout)
    schema = f"file string, line_no bigint, {fields}line string, reason string, status string"
    return spark.read.schema(schema).parquet(report["table"].rsplit("/", 1)[0])


def claim_folder(spark: SparkSession, path: str) -> None:
    """Create a job's output folder, or fail before anything is written if it exists."""
    spark.range(0).select(F.lit("").alias("value")).write.mode("errorifexists").text(path)


def accepted_rows(spark: SparkSession, report: dict, layout) -> DataFrame:
    parsed = _parsed(spark, report, layout)
    return parsed.where(F.col("status") == "accepted").select("file", "line_no", *[n for n, _ in layout])


def quarantined_rows(spark: SparkSession, report: dict) -> DataFrame:
    parsed = _parsed(spark, report, [])
    return parsed.where(F.col("status") == "rejected").select("file", "line_no", "line", "reason")


def ingested_table(spark: SparkSession, raw_lines: DataFrame, layout, out_dir: str) -> DataFrame:
    report = ingest_lines(spark, raw_lines, layout, out_dir)
    return accepted_rows(spark, report, layout)


def _typed(df: DataFrame, layout) -> DataFrame:
    return df.select(*[name for name, _ in layout])


# ---- exports ----------------------------------------------------------------

def write_customers_delimited(spark: SparkSession, customers: DataFrame, out_path: str) -> DataFrame:
    delimited.write_lines(delimited.to_lines(customers, delimited.CUSTOMER_TEXT_FIELDS), out_path)
    return delimited.read_lines(spark, out_path)


def write_purchases_delimited(spark: SparkSession, purchases: DataFrame, out_path: str) -> DataFrame:
    delimited.write_lines(delimited.to_lines(purchases, delimited.PURCHASE_TEXT_FIELDS), out_path)
    return delimited.read_lines(spark, out_path)


def customer_summary_lines(parts: DataFrame) -> DataFrame:
    """Rows of ``reports.summary_parts`` with exact totals as report lines with six decimals for amounts.

    Amounts are summed in decimal so that the sixth decimal is rounded
    half-even from the sum itself, not from a floating-point running total.
    """
    total_text = F.when(F.col("total_is_nan"), F.lit("NaN")).otherwise(six_decimals(F.col("exact_total")))
    return parts.select(F.concat_ws(
        ",", F.coalesce(F.col("id").cast("string"), F.lit("")), delimited.without(F.col("name"), "\n"),
        six_decimals(F.col("salary")), F.col("num_transactions").cast("string"), total_text,
        F.col("min_items").cast("string")).alias("line"))


def customer_summary_formatted(spark: SparkSession, customers: DataFrame, purchases: DataFrame,
                               out_path: str) -> DataFrame:
    parts = reports.summary_parts(customers, purchases, exact_totals=True)
    delimited.write_lines(customer_summary_lines(parts), out_path)
    return delimited.read_lines(spark, out_path)


def summary_in_text_key_order(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """customer_summary rows numbered in the text order of their id ('10' before '2')."""
    # The hash spreads rows without an id, which may stand in any order, over several tasks.
    order = [F.col("id").cast("string").asc_nulls_first(), F.xxhash64(*summary.columns)]
    numbered = global_positions(spark, summary, order)
    return numbered.select("pos", "id", "name", "salary", "num_transactions", "total_sum", "min_items")


# ---- end-to-end jobs ----------------------------------------------------------

COUNTRY_AMOUNT_FIELDS = [("id", "int"), ("country_code", "int"), ("trans_total", "amount")]
DEMOGRAPHIC_AMOUNT_FIELDS = [("id", "int"), ("age", "int"), ("gender", "field"), ("trans_total", "amount")]
COUNTRY_STATS_FIELDS = [("country_code", "int"), ("num_customers", "int"), ("min_trans_total", "amount"),
                        ("max_trans_total", "amount")]
AGE_GENDER_STATS_FIELDS = [("age_range", "field"), ("gender", "field"), ("min_trans_total", "amount"),
                           ("max_trans_total", "amount"), ("avg_trans_total", "amount")]
TRANSACTION_STATS_FIELDS = [("age_range", "field"), ("gender", "field"), ("min_trans_total", "double"),
                            ("max_trans_total", "double"), ("avg_trans_total", "double")]
LEAST_ACTIVE_FIELDS = [("name", "field"), ("trans_count", "int")]
COUNTRY_COUNT_FIELDS = [("country_code", "int"), ("num_customers", "int")]


def _kept(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """The rows, computed once and read back, for several readers."""
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _reported(spark: SparkSession, result: DataFrame, fields, out_dir: str, text: str = "report") -> DataFrame:
    """The result, computed once, and also written as text lines."""
    rows = _kept(spark, result, f"{out_dir}/rows")
    delimited.write_lines(delimited.to_lines(rows, fields), f"{out_dir}/{text}")
    return rows


def _through_text(spark: SparkSession, first_stage: DataFrame, fields, path: str) -> DataFrame:
    """A first stage as the second one sees it: written as text lines and read back by position."""
    delimited.write_lines(delimited.to_lines(first_stage, fields), path)
    parts = F.split(F.col("line"), ",", -1)
    cols = []
    for i, (name, kind) in enumerate(fields):
        text = F.try_element_at(parts, F.lit(i + 1))
        if kind == "int":
            text = parse_integer(text, "bigint" if name == "id" else "int")
        elif kind == "amount":
            text = F.trim(text).try_cast("float")
        cols.append(text.alias(name))
    return delimited.read_lines(spark, path).select(*cols)


def _positional_pair(spark: SparkSession, customer_lines: DataFrame, purchase_lines: DataFrame, out_dir: str):
    """Customers and purchases from lines parsed by position; rejected lines are kept beside them."""
    return [_typed(ingested_table(spark, lines, layout, f"{out_dir}/{name}"), layout)
            for lines, layout, name in ((customer_lines, L.CUSTOMER_LAYOUT, "customers"),
                                        (purchase_lines, L.PURCHASE_LAYOUT, "purchases"))]


def customer_summary_job(spark: SparkSession, customer_lines: DataFrame, purchase_lines: DataFrame,
                         out_dir: str) -> DataFrame:
    claim_folder(spark, out_dir)
    customers, purchases = _positional_pair(spark, customer_lines, purchase_lines, out_dir)
    parts = _kept(spark, reports.summary_parts(customers, purchases, exact_totals=True), f"{out_dir}/rows")
    delimited.write_lines(customer_summary_lines(parts), f"{out_dir}/report")
    return parts.drop("exact_total", "total_is_nan")


def customer_summary_text_job(spark: SparkSession, customers_path: str, purchases_path: str,
                              out_dir: str) -> DataFrame:
    """customer_summary_job from two paths of text files; rejected lines carry their byte offset as ``line_no``."""
    return customer_summary_job(spark, L.read_text_lines(spark, customers_path, positions=True),
                                L.read_text_lines(spark, purchases_path, positions=True), out_dir)


def country_stats_job(spark: SparkSession, customer_lines: DataFrame, purchase_lines: DataFrame,
                      out_dir: str) -> DataFrame:
    claim_folder(spark, out_dir)
    first = reports.customer_country_amount(*_positional_pair(spark, customer_lines, purchase_lines, out_dir))
    reread = _through_text(spark, first, COUNTRY_AMOUNT_FIELDS, f"{out_dir}/stage_one")
    return _reported(spark, reports.country_stats(reread), COUNTRY_STATS_FIELDS, out_dir, "stage_two")


def age_gender_customer_stats_job(spark: SparkSession, customer_lines: DataFrame,
                                  purchase_lines: DataFrame, out_dir: str) -> DataFrame:
    claim_folder(spark, out_dir)
    first = reports.customer_demographic_amount(*_positional_pair(spark, customer_lines, purchase_lines, out_dir))
    reread = _through_text(spark, first, DEMOGRAPHIC_AMOUNT_FIELDS, f"{out_dir}/stage_one")
    return _reported(spark, reports.age_gender_customer_stats(reread), AGE_GENDER_STATS_FIELDS, out_dir, "stage_two")


def country_stats_second_stage(spark: SparkSession, stage_lines: DataFrame, out_dir: str) -> DataFrame:
    """Country statistics from the lines an earlier first stage left, without customers or purchases.

    ``lines.read_text_lines`` reads such lines from a path. Those that do
    not parse are kept under ``out_dir/lines`` with their file and position.
    """
    claim_folder(spark, out_dir)
    amounts = ingested_table(spark, stage_lines, L.COUNTRY_STAGE_LAYOUT, f"{out_dir}/lines")
    return _reported(spark, reports.country_stats(amounts), COUNTRY_STATS_FIELDS, out_dir)


def age_gender_stats_second_stage(spark: SparkSession, stage_lines: DataFrame, out_dir: str) -> DataFrame:
    """Age and gender statistics from the lines an earlier first stage left; see country_stats_second_stage."""
    claim_folder(spark, out_dir)
    amounts = ingested_table(spark, stage_lines, L.DEMOGRAPHIC_STAGE_LAYOUT, f"{out_dir}/lines")
    return _reported(spark, reports.age_gender_customer_stats(amounts), AGE_GENDER_STATS_FIELDS, out_dir)


def _lenient_pair(customer_lines: DataFrame, purchase_lines: DataFrame):
    customers = _typed(L.load_customer_lines_lenient(customer_lines), L.CUSTOMER_LAYOUT)
    purchases = _typed(L.load_purchase_lines_lenient(purchase_lines), L.PURCHASE_LAYOUT)
    return customers, purchases


def least_active_customers_job(spark: SparkSession, customer_lines: DataFrame, purchase_lines: DataFrame,
                               out_dir: str) -> DataFrame:
    claim_folder(spark, out_dir)
    result = reports.least_active_customers(*_lenient_pair(customer_lines, purchase_lines))
    return _reported(spark, result, LEAST_ACTIVE_FIELDS, out_dir)


def country_count_outliers_job(spark: SparkSession, customer_lines: DataFrame, out_dir: str,
                               low: int = 2000, high: int = 5000) -> DataFrame:
    claim_folder(spark, out_dir)
    customers = _typed(L.load_customer_lines_lenient(customer_lines), L.CUSTOMER_LAYOUT)
    return _reported(spark, reports.country_count_outliers(customers, low, high), COUNTRY_COUNT_FIELDS, out_dir)


def age_gender_transaction_stats_job(spark: SparkSession, customer_lines: DataFrame,
                                     purchase_lines: DataFrame, out_dir: str) -> DataFrame:
    claim_folder(spark, out_dir)
    result = reports.age_gender_transaction_stats(*_lenient_pair(customer_lines, purchase_lines))
    return _reported(spark, result, TRANSACTION_STATS_FIELDS, out_dir)


def all_reports_text_job(spark: SparkSession, customers_path: str, purchases_path: str, out_path: str,
                         low: int = 2000, high: int = 5000) -> DataFrame:
    """The whole run, from two paths of text files to six reports, each a folder of text lines below ``out_path``.

    Lines are parsed once by position for three of the reports, and once
    leniently for the others; both readings, rejected lines with their byte
    offsets and the first stages of the two-stage reports are kept under
    ``stages``. The result is the manifest, also written as text: ``report``
    and ``num_lines`` for each of the six. All of it appears at once when the
    run is complete: a run that fails leaves no ``out_path``, and one that
    finds an existing ``out_path`` changes nothing.
    """
    with published_folder(spark, out_path) as out:
        stages = f"{out}/stages"
        customers, purchases = _positional_pair(spark, L.read_text_lines(spark, customers_path, positions=True),
                                                L.read_text_lines(spark, purchases_path, positions=True), stages)
        loaded = _lenient_pair(L.read_text_lines(spark, customers_path, line_sep="\n"),
                               L.read_text_lines(spark, purchases_path, line_sep="\n"))
        loaded = [_kept(spark, rows, f"{stages}/{name}_as_loaded") for rows, name in zip(loaded, ("customers", "purchases"))]
        by_country = _through_text(spark, reports.customer_country_amount(customers, purchases), COUNTRY_AMOUNT_FIELDS,
                                   f"{stages}/country_amounts")
        by_person = _through_text(spark, reports.customer_demographic_amount(customers, purchases), DEMOGRAPHIC_AMOUNT_FIELDS,
                                  f"{stages}/demographic_amounts")
        texts = {
            "customer_summary": customer_summary_lines(reports.summary_parts(customers, purchases, exact_totals=True)),
            "country_stats": delimited.to_lines(reports.country_stats(by_country), COUNTRY_STATS_FIELDS),
            "age_gender_customer_stats": delimited.to_lines(reports.age_gender_customer_stats(by_person),
                                                            AGE_GENDER_STATS_FIELDS),
            "least_active_customers": delimited.to_lines(reports.least_active_customers(*loaded), LEAST_ACTIVE_FIELDS),
            "country_count_outliers": delimited.to_lines(reports.country_count_outliers(loaded[0], low, high),
                                                         COUNTRY_COUNT_FIELDS),
            "age_gender_transaction_stats": delimited.to_lines(reports.age_gender_transaction_stats(*loaded),
                                                               TRANSACTION_STATS_FIELDS),
        }
        for name, lines in texts.items():
            delimited.write_lines(lines, f"{out}/{name}")
        counts = [delimited.read_lines(spark, f"{out}/{name}").agg(F.count(F.lit(1)).alias("num_lines")).select(
            F.lit(name).alias("report"), "num_lines") for name in texts]
        delimited.write_lines(delimited.to_lines(reduce(DataFrame.union, counts), [("report", "field"), ("num_lines", "int")]),
                              f"{out}/manifest")
    return spark.read.schema("report string, num_lines long").csv(f"{out_path}/manifest")


# ---- entry points over stored tables ------------------------------------------

def _lines(spark, tables_dir, name):
    return read_table(spark, tables_dir, name).select("file", "line_no", "line")


def run_ingest_customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingested_table(spark, _lines(spark, tables_dir, "customer_lines"), L.CUSTOMER_LAYOUT,
                          fresh_dir(spark, "ingest-customers"))


def run_ingest_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingested_table(spark, _lines(spark, tables_dir, "purchase_lines"), L.PURCHASE_LAYOUT,
                          fresh_dir(spark, "ingest-purchases"))


def run_load_customer_lines_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.load_customer_lines_lenient(_lines(spark, tables_dir, "customer_lines"))


def run_load_purchase_lines_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.load_purchase_lines_lenient(_lines(spark, tables_dir, "purchase_lines"))


def run_line_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.line_file_report(_lines(spark, tables_dir, "customer_lines"),
                              _lines(spark, tables_dir, "purchase_lines"))


def run_write_customers_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_customers_delimited(spark, read_table(spark, tables_dir, "customers"),
                                     fresh_dir(spark, "customers-text"))


def run_write_purchases_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_purchases_delimited(spark, read_table(spark, tables_dir, "purchases"),
                                     fresh_dir(spark, "purchases-text"))


def run_customer_summary_formatted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_summary_formatted(spark, read_table(spark, tables_dir, "customers"),
                                      read_table(spark, tables_dir, "purchases"),
                                      fresh_dir(spark, "summary-text"))


def run_summary_in_text_key_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary_in_text_key_order(spark, reports.run_customer_summary(spark, tables_dir))


def run_country_stats_second_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_stats_second_stage(spark, _lines(spark, tables_dir, "country_stage_lines"),
                                      fresh_dir(spark, "country-second-stage"))


def run_age_gender_stats_second_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_gender_stats_second_stage(spark, _lines(spark, tables_dir, "demographic_stage_lines"),
                                         fresh_dir(spark, "age-gender-second-stage"))


def run_customer_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_summary_job(spark, _lines(spark, tables_dir, "customer_lines"),
                                _lines(spark, tables_dir, "purchase_lines"), fresh_dir(spark, "summary-job"))


def run_country_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_stats_job(spark, _lines(spark, tables_dir, "customer_lines"),
                             _lines(spark, tables_dir, "purchase_lines"), fresh_dir(spark, "country-job"))


def run_age_gender_customer_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_gender_customer_stats_job(spark, _lines(spark, tables_dir, "customer_lines"),
                                         _lines(spark, tables_dir, "purchase_lines"),
                                         fresh_dir(spark, "age-gender-job"))


def run_least_active_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return least_active_customers_job(spark, _lines(spark, tables_dir, "customer_lines"),
                                      _lines(spark, tables_dir, "purchase_lines"),
                                      fresh_dir(spark, "least-active-job"))


def run_country_count_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_count_outliers_job(spark, _lines(spark, tables_dir, "customer_lines"),
                                      fresh_dir(spark, "outliers-job"))


def run_age_gender_transaction_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_gender_transaction_stats_job(spark, _lines(spark, tables_dir, "customer_lines"),
                                            _lines(spark, tables_dir, "purchase_lines"),
                                            fresh_dir(spark, "transaction-stats-job"))


# ---- the same results stated in SQL (DuckDB dialect), used by the tests --

_INT_RE = r"' *[+-]?[0-9]+ *'"
_DEC_RE = r"' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def _int_sql(field: str, type_name: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, {_INT_RE}) THEN TRY_CAST(trim({field}) AS {type_name}) END"


def _float_sql(field: str) -> str:
    return (f"CASE WHEN regexp_full_match({field}, {_DEC_RE}) AND NOT isnan(TRY_CAST(trim({field}) AS FLOAT))"
            f" AND NOT isinf(TRY_CAST(trim({field}) AS FLOAT)) THEN TRY_CAST(trim({field}) AS FLOAT) END")


def _typed_fields_sql(layout) -> str:
    out = []
    for i, (name, kind) in enumerate(layout):
        field = f"fs[{i + 1}]"
        if kind == "text":
            out.append(f"{field} AS {name}")
        elif kind == "float":
            out.append(f"{_float_sql(field)} AS {name}")
        else:
            out.append(f"{_int_sql(field, kind.upper())} AS {name}")
    return ",\n       ".join(out)


def _accepted_sql(table: str, layout) -> str:
    numeric = " AND ".join(f"{name} IS NOT NULL" for name, kind in layout if kind != "text")
    return rf"""
SELECT file, line_no, {", ".join(n for n, _ in layout)} FROM (
  SELECT file, line_no, len(fs) AS n,
       {_typed_fields_sql(layout)}
  FROM (SELECT file, line_no, string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS fs
        FROM {table}))
WHERE n >= {len(layout)} AND {numeric}
"""


def _lenient_sql(table: str, layout) -> str:
    return rf"""
SELECT file, line_no,
       {_typed_fields_sql(layout)}
FROM (SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS fs FROM {table}
      WHERE regexp_replace(line, '\r$', '') <> '')
"""


INGEST_CUSTOMER_LINES_SQL = _accepted_sql("customer_lines", L.CUSTOMER_LAYOUT)
INGEST_PURCHASE_LINES_SQL = _accepted_sql("purchase_lines", L.PURCHASE_LAYOUT)
LOAD_CUSTOMER_LINES_LENIENT_SQL = _lenient_sql("customer_lines", L.CUSTOMER_LAYOUT)
LOAD_PURCHASE_LINES_LENIENT_SQL = _lenient_sql("purchase_lines", L.PURCHASE_LAYOUT)

LINE_FILE_REPORT_SQL = rf"""
WITH c AS (SELECT file, line_no, regexp_replace(line, '\r$', '') = '' AS blank FROM customer_lines),
cv AS ({INGEST_CUSTOMER_LINES_SQL}),
p AS (SELECT file, line_no, regexp_replace(line, '\r$', '') = '' AS blank FROM purchase_lines),
pv AS ({INGEST_PURCHASE_LINES_SQL})
SELECT 'customers' AS kind, c.file, count(*) AS num_lines, count(cv.line_no) AS valid_lines,
       count(*) - count(cv.line_no) AS rejected_lines, count(*) FILTER (WHERE blank) AS blank_lines
FROM c LEFT JOIN cv ON c.file = cv.file AND c.line_no = cv.line_no GROUP BY c.file
UNION ALL
SELECT 'transactions', p.file, count(*), count(pv.line_no), count(*) - count(pv.line_no),
       count(*) FILTER (WHERE blank)
FROM p LEFT JOIN pv ON p.file = pv.file AND p.line_no = pv.line_no GROUP BY p.file
"""


def _float_text_sql(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN 'NaN' ELSE CAST({col} AS VARCHAR) END"


WRITE_CUSTOMERS_DELIMITED_SQL = f"""
SELECT concat_ws(',', coalesce(CAST(id AS VARCHAR), ''), coalesce(name, ''), coalesce(CAST(age AS VARCHAR), ''),
       coalesce(gender, ''), coalesce(CAST(country_code AS VARCHAR), ''),
       coalesce({_float_text_sql("salary")}, '')) AS line
FROM customers
"""

WRITE_PURCHASES_DELIMITED_SQL = f"""
SELECT concat_ws(',', coalesce(CAST(trans_id AS VARCHAR), ''), coalesce(CAST(cust_id AS VARCHAR), ''),
       coalesce({_float_text_sql("trans_total")}, ''), coalesce(CAST(trans_num_items AS VARCHAR), ''),
       coalesce(trans_desc, '')) AS line
FROM purchases
"""

CUSTOMER_SUMMARY_FORMATTED_SQL = """
SELECT concat_ws(',', coalesce(CAST(id AS VARCHAR), ''), name, printf('%.6f', salary), CAST(num_transactions AS VARCHAR),
       CASE WHEN isnan(total_sum) THEN 'NaN' ELSE printf('%.6f', total_sum) END, CAST(min_items AS VARCHAR)) AS line
FROM (""" + reports.CUSTOMER_SUMMARY_SQL + ")"


def _over_ingested(report_sql: str) -> str:
    cols_c = ", ".join(n for n, _ in L.CUSTOMER_LAYOUT)
    cols_p = ", ".join(n for n, _ in L.PURCHASE_LAYOUT)
    return (f"WITH customers AS (SELECT {cols_c} FROM ({INGEST_CUSTOMER_LINES_SQL})),\n"
            f"purchases AS (SELECT {cols_p} FROM ({INGEST_PURCHASE_LINES_SQL}))\n"
            f"SELECT * FROM ({report_sql})")


def _over_lenient(report_sql: str) -> str:
    cols_c = ", ".join(n for n, _ in L.CUSTOMER_LAYOUT)
    cols_p = ", ".join(n for n, _ in L.PURCHASE_LAYOUT)
    return (f"WITH customers AS (SELECT {cols_c} FROM ({LOAD_CUSTOMER_LINES_LENIENT_SQL})),\n"
            f"purchases AS (SELECT {cols_p} FROM ({LOAD_PURCHASE_LINES_LENIENT_SQL}))\n"
            f"SELECT * FROM ({report_sql})")


CUSTOMER_SUMMARY_JOB_SQL = _over_ingested(reports.CUSTOMER_SUMMARY_SQL)
COUNTRY_STATS_JOB_SQL = _over_ingested(reports.COUNTRY_STATS_SQL)
AGE_GENDER_CUSTOMER_STATS_JOB_SQL = _over_ingested(reports.AGE_GENDER_CUSTOMER_STATS_SQL)
LEAST_ACTIVE_CUSTOMERS_JOB_SQL = _over_lenient(reports.LEAST_ACTIVE_CUSTOMERS_SQL)
COUNTRY_COUNT_OUTLIERS_JOB_SQL = _over_lenient(reports.COUNTRY_COUNT_OUTLIERS_SQL)
AGE_GENDER_TRANSACTION_STATS_JOB_SQL = _over_lenient(reports.AGE_GENDER_TRANSACTION_STATS_SQL)

_STAGE_FIELDS_CTE = r"""WITH s AS (
  SELECT string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS f FROM {table}),
v AS (
  SELECT f, try_cast(trim(f[2]) AS INTEGER) AS whole, try_cast(trim(f[{amount}]) AS DOUBLE) AS a FROM s
  WHERE len(f) >= {amount} AND regexp_full_match(f[2], ' *[+-]?[0-9]+ *') AND regexp_full_match(
    f[{amount}], ' *(NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?) *')),
g AS (SELECT *, CASE WHEN NOT isnan(a) THEN a END AS b FROM v WHERE whole IS NOT NULL AND a IS NOT NULL AND NOT isinf(a))
"""

COUNTRY_STATS_SECOND_STAGE_SQL = (
    _STAGE_FIELDS_CTE.replace("{table}", "country_stage_lines").replace("{amount}", "3") + """
SELECT whole AS country_code, count(*) AS num_customers, min(b) AS min_trans_total,
       greatest(coalesce(max(b), 0), 0) AS max_trans_total FROM g GROUP BY 1
""")

AGE_GENDER_STATS_SECOND_STAGE_SQL = (
    _STAGE_FIELDS_CTE.replace("{table}", "demographic_stage_lines").replace("{amount}", "4") + "SELECT "
    + STRICT_BAND_SQL.format(a="whole") + """ AS age_range, f[3] AS gender, min(b) AS min_trans_total,
       greatest(coalesce(max(b), 0), 0) AS max_trans_total, sum(a) / count(*) AS avg_trans_total FROM g GROUP BY 1, 2
""")
