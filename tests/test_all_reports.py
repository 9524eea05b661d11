"""The whole run from text paths to six reports, with made-up lines."""

import pytest

from tallyframe.plans import text_jobs
from tallyframe.sources.lines import read_text_lines

CUSTOMERS = ["ID,Name,Age,Gender,CountryCode,Salary", "1,Ann,10,female,1,5.0", "", "2,Zoë 漢,20,fe\rmale,2,6.5\r", "bad",
             "3,C\ry,30,male,2,7.0", "4,Dee,x,male,3,1", "5,Eve,70,male,3,2e33"]
PURCHASES = ["1,1,10.5,3,first", "2,1,x,3,bad amount", "3,2,4.0,2,second", "4,9,1.0,1,unknown buyer", "5,3,1e33,2,large",
             "6,4,2.0,2,lenient only", "7,2,4.5,2,third", "8,1,3,1,a", "9,5,3,1,a", "9,5,3,1,a"]


def _files(folder, name, lines, parts):
    folder = folder / f"{name}{parts}"
    folder.mkdir(parents=True)
    for i in range(parts):
        (folder / f"{i}.txt").write_bytes("".join(x + "\n" for x in lines[i::parts]).encode())
    return str(folder)


def _text(spark, path):
    return sorted(r["value"] for r in spark.read.text(path, lineSep="\n").collect())


@pytest.mark.parametrize("parts", [1, 3])
def test_reports_equal_those_of_the_single_jobs(spark, tmp_path, parts):
    # The summary prints six decimals, which these amounts are too large for.
    small = [x.replace("e33", "e3") for x in CUSTOMERS], [x.replace("e33", "e3") for x in PURCHASES]
    customers, purchases = _files(tmp_path, "c", small[0], parts), _files(tmp_path, "p", small[1], parts)
    out = str(tmp_path / "out")
    manifest = {r["report"]: r["num_lines"] for r in text_jobs.all_reports_text_job(spark, customers, purchases, out).collect()}
    lines = [read_text_lines(spark, p, line_sep="\n") for p in (customers, purchases)]
    for name, text in [("customer_summary", "report"), ("country_stats", "stage_two"), ("age_gender_customer_stats", "stage_two"),
                       ("least_active_customers", "report"), ("country_count_outliers", "report"),
                       ("age_gender_transaction_stats", "report")]:
        alone = str(tmp_path / name)
        inputs = lines[:1] if name == "country_count_outliers" else lines
        rows = getattr(text_jobs, f"{name}_job")(spark, *inputs, alone).count()
        assert _text(spark, f"{out}/{name}") == _text(spark, f"{alone}/{text}")
        assert manifest.pop(name) == rows > 0
    assert not manifest
    rejected = spark.read.parquet(f"{out}/stages/customers/parsed").where("status = 'rejected'").collect()
    assert {"bad", "4,Dee,x,male,3,1"} <= {r["line"] for r in rejected}
    before = sorted(p.name for p in tmp_path.iterdir())
    with pytest.raises(FileExistsError):
        text_jobs.all_reports_text_job(spark, customers, purchases, out)
    assert sorted(p.name for p in tmp_path.iterdir()) == before


def test_a_failed_run_leaves_nothing(spark, tmp_path, monkeypatch):
    customers, purchases = _files(tmp_path, "c", CUSTOMERS, 1), _files(tmp_path, "p", PURCHASES, 1)
    before = sorted(p.name for p in tmp_path.iterdir())
    with pytest.raises(Exception, match="too large"):
        text_jobs.all_reports_text_job(spark, customers, purchases, str(tmp_path / "out"))
    assert sorted(p.name for p in tmp_path.iterdir()) == before


def test_no_lines(spark, tmp_path):
    paths = _files(tmp_path, "c", [], 1), _files(tmp_path, "p", [], 1)
    got = text_jobs.all_reports_text_job(spark, *paths, str(tmp_path / "out")).collect()
    assert len(got) == 6 and all(r["num_lines"] == 0 for r in got)


def test_stages_take_carriage_returns_and_large_amounts(spark, tmp_path):
    lines = [spark.createDataFrame([("f", i, x) for i, x in enumerate(rows)], "file string, line_no long, line string")
             for rows in (CUSTOMERS, PURCHASES)]
    got = text_jobs.age_gender_customer_stats_job(spark, *lines, str(tmp_path / "a")).collect()
    assert "fe\rmale" in {r["gender"] for r in got} and max(r["max_trans_total"] for r in got) > 9e32
    assert text_jobs.country_stats_job(spark, *lines, str(tmp_path / "b")).where("max_trans_total > 9e32").count() == 1
    stage = spark.createDataFrame([("f", 0, "1,3,1e40"), ("f", 1, "2,4,2")], "file string, line_no long, line string")
    stats = text_jobs.country_stats_second_stage(spark, stage, str(tmp_path / "c"))
    assert {(r["country_code"], r["max_trans_total"]) for r in stats.collect()} == {(3, 1e40), (4, 2.0)}
    name = text_jobs.least_active_customers_job(spark, *lines, str(tmp_path / "d")).where("name = 'C\ry'")
    assert name.count() == 1


def test_byte_order_mark_counts(spark, tmp_path):
    for name, raw in [("a", b"\xef\xbb\xbf1,x\n2,y\n"), ("b", b"\xef\xbb\xbf1,x\n2,y"), ("c", b"1,x\n2,y")]:
        (tmp_path / name).write_bytes(raw)
    got = sorted(tuple(r) for r in read_text_lines(spark, str(tmp_path), True).collect())
    assert got == [("a", 0, "\ufeff1,x"), ("a", 7, "2,y"), ("b", 0, "\ufeff1,x"), ("b", 7, "2,y"), ("c", 0, "1,x"), ("c", 4, "2,y")]
