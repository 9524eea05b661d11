"""Very large and very small amounts in text reports, and reruns of jobs."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyframe.functions.numbers import parse_decimal_float, shortest_float_text, six_decimals
from tallyframe.plans import text_jobs

LINES = "file string, line_no long, line string"


def run(spark, out, customers, purchases):
    return text_jobs.customer_summary_job(
        spark, spark.createDataFrame([("c", i, x) for i, x in enumerate(customers)], LINES),
        spark.createDataFrame([("p", i, x) for i, x in enumerate(purchases)], LINES), out)


def test_floats_read_back(spark):
    values = [1e-25, 1.5e-4, 1.2345678e7, 1e20, 3e38, -3.25e25, 1.4e-45, 2682.17, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v float").select("v", shortest_float_text(F.col("v")).alias("t"))
    assert all("E" not in r["t"] and "." in r["t"] for r in df.collect())
    assert df.where(F.col("t").cast("float") != F.col("v")).count() == 0


def test_large_amounts_stay_in_the_report(spark, tmp_path):
    out = str(tmp_path / "job")
    run(spark, out, ["1,Ann,20,male,3,1e25"], ["1,1,1e20,2,a", "2,1,3e25,2,b", "3,1,0.5,2,c"]).collect()
    line = spark.read.text(f"{out}/report").first()[0].split(",")
    assert len(line) == 6 and float(line[2]) == pytest.approx(1e25) and float(line[4]) == pytest.approx(3.00001e25)
    assert line[4].endswith(".500000")
    with pytest.raises(PySparkException):
        spark.createDataFrame([(3e38,)], "v float").select(six_decimals(F.col("v"))).collect()
    with pytest.raises(PySparkException):
        run(spark, out, ["1,Ann,20,male,3,1"], ["1,1,1,2,a"])
    assert spark.read.parquet(f"{out}/customers/parsed").count() == 1


def test_jobs_without_lines(spark, tmp_path):
    assert run(spark, str(tmp_path / "empty"), [], []).collect() == []


def test_one_carriage_return_at_most(spark):
    df = spark.createDataFrame([("5.0\r",), ("5.0\n",), ("5.0",)], "t string")
    assert [r[0] for r in df.select(parse_decimal_float(F.col("t"))).collect()] == [None, None, 5.0]
