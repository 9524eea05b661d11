"""Positional and lenient reading of delivered lines (all lines are made up for the tests)."""

import os
import tempfile

import pytest

from tallyframe import schemas
from tallyframe.sources import lines as L
from tallyframe.plans import text_jobs


def _lines(spark, texts, file="f.txt"):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)], schemas.LINES)


CUSTOMER_TEXTS = [
    "ID,Name,Age,Gender,CountryCode,Salary",   # header
    "1,Ann,10,female,1,5.0",                   # good
    "2,Bob,x,male,1,5.0",                      # non-number age
    "3,Cy",                                    # cut short
    "4,Di,30,female,2,7.5,extra",              # extra field
    '5,"Ed,40,male,3,8.0',                     # name starting with a quote
    "6,Flo,50,female,4,9.0,",                  # trailing comma
    "7,Gil,60,male,5,1.0\r",                   # carriage return
    " 8 ,Hal, 20 ,male, 6 , 2.6822E+03 ",      # spaces and exponent
    "9;Ida;20;female;1;1.0",                   # wrong separator
    "",                                        # blank
    "10,Jo,12.7,male,1,1.0",                   # decimal in an integer field
    "11,Kim,20,male,1,NaN",                    # not a finite decimal
    "12,Lu,20,,1,3.0",                         # empty gender is kept
    "13,Mo,20,male,1,1e39",                    # overflows a float
    "+14,Ned,-3,male,1,-.5",                   # signs and a bare fraction
]


def test_positional_rules(spark):
    got = {r["line_no"]: r for r in L.classify_customer_lines(_lines(spark, CUSTOMER_TEXTS)).collect()}
    accepted = sorted(n for n, r in got.items() if r["reason"] is None)
    assert accepted == [2, 5, 6, 7, 8, 9, 14, 16]
    assert got[6]["name"] == '"Ed'
    assert got[9]["id"] == 8 and got[9]["age"] == 20 and abs(got[9]["salary"] - 2682.2) < 1e-3
    assert got[14]["gender"] == ""
    assert got[16]["id"] == 14 and got[16]["age"] == -3 and got[16]["salary"] == -0.5
    assert got[11]["reason"] == "blank line"
    assert got[4]["reason"].startswith("fewer than")


def test_lenient_rules(spark):
    got = {r["line_no"]: r for r in L.load_customer_lines_lenient(_lines(spark, CUSTOMER_TEXTS)).collect()}
    assert 11 not in got
    assert got[1]["id"] is None and got[1]["name"] == "Name"
    assert got[3]["age"] is None and got[3]["name"] == "Bob"
    assert got[4]["age"] is None and got[4]["gender"] is None
    assert got[12]["age"] is None and got[12]["id"] == 10
    assert got[13]["salary"] is None
    assert got[8]["salary"] == 1.0


def test_purchase_description_cut_by_comma(spark):
    texts = ["1,2,3.5,4,red, blue", "2,2,3.5,4,plain"]
    got = {r["line_no"]: r for r in L.classify_purchase_lines(_lines(spark, texts)).collect()}
    assert got[1]["trans_desc"] == "red" and got[1]["reason"] is None


def test_file_report_counts(spark):
    customers = _lines(spark, CUSTOMER_TEXTS, "c.txt")
    purchases = _lines(spark, ["1,2,3.5,4,x", "", "bad"], "p.txt")
    got = {r["kind"]: r for r in L.line_file_report(customers, purchases).collect()}
    assert tuple(got["customers"])[2:] == (16, 8, 8, 1)
    assert tuple(got["transactions"])[2:] == (3, 1, 2, 1)


def test_ingest_writes_table_and_quarantine(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "run")
    report = text_jobs.ingest_lines(spark, _lines(spark, CUSTOMER_TEXTS), L.CUSTOMER_LAYOUT, out)
    assert (report["read"], report["valid"], report["rejected"]) == (16, 8, 8)
    quarantine = text_jobs.quarantined_rows(spark, report)
    assert quarantine.count() == 8 and set(quarantine.columns) == {"file", "line_no", "line", "reason"}
    table = text_jobs.accepted_rows(spark, report, L.CUSTOMER_LAYOUT)
    assert table.count() == 8 and table.where("id IS NULL").count() == 0


def test_writer_refuses_unquotable_text(spark):
    from tallyframe.sources import delimited
    df = spark.createDataFrame([(1, "a,b", 10, "male", 1, 5.0)], schemas.CUSTOMERS)
    out = os.path.join(tempfile.mkdtemp(prefix="write-"), "out")
    with pytest.raises(Exception):
        delimited.write_lines(delimited.to_lines(df, delimited.CUSTOMER_TEXT_FIELDS), out)


def test_export_round_trip(spark):
    rows = [(1, "Ann", 10, "female", 1, 2682.17), (2, None, None, "male", None, 1e7), (3, "", 5, "x", 2, 100.0)]
    df = spark.createDataFrame(rows, schemas.CUSTOMERS)
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    lines = sorted(r[0] for r in text_jobs.write_customers_delimited(spark, df, out).collect())
    assert lines == ["1,Ann,10,female,1,2682.17", "2,,,male,,10000000.0", "3,,5,x,2,100.0"]
    back = L.load_customer_lines_lenient(_lines(spark, lines)).collect()
    assert sorted((r["id"], r["salary"]) for r in back) == [(1, 2682.169921875), (2, 1e7), (3, 100.0)]


def test_text_files_read_like_the_lines_table(spark):
    folder = tempfile.mkdtemp(prefix="delivered-")
    with open(os.path.join(folder, "customers-1.txt"), "w", newline="") as f:
        f.write("\r\n".join(CUSTOMER_TEXTS[:9]) + "\r\n" + "\n".join(CUSTOMER_TEXTS[9:]) + "\n")
    from_files = L.read_text_lines(spark, folder)
    assert {r["file"] for r in from_files.collect()} == {"customers-1.txt"}
    got = sorted(repr(tuple(r)[4:]) for r in L.classify_customer_lines(from_files).collect()
                 if r["reason"] is None)
    expected = sorted(repr(tuple(r)[4:]) for r in L.classify_customer_lines(_lines(spark, CUSTOMER_TEXTS)).collect()
                      if r["reason"] is None)
    assert got == expected
