"""Streaming jobs, run in two legs with a restart, against the batch reports.

The landing folders are filled by the tests themselves with the small
made-up fixture rows, a re-delivered copy and a late arrival.
"""

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest

from tallyframe import schemas
from tallyframe.plans import quality, reports, spending
from tallyframe.sources import lines as L
from tallyframe.streaming import jobs
from tests import fixtures
from tests.conftest import assert_same_rows


def _rows():
    rows = fixtures.timed_purchase_rows()
    copy = rows[2]
    late_time = fixtures.START + dt.timedelta(hours=3, minutes=10)
    late = (11, 1, 42.0, 2, "late", late_time, late_time + dt.timedelta(hours=5))
    nan_row = (12, 6, float("nan"), 1, "nan", fixtures.START, fixtures.START + dt.timedelta(seconds=5))
    return [rows[:4], rows[4:8] + [nan_row], rows[8:] + [copy, late]]


def _stage(spark, landing, part):
    spark.createDataFrame(part, schemas.PURCHASES_TIMED).coalesce(1).write.mode("append").parquet(landing)


def _two_legs(spark, run):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    parts = _rows()
    _stage(spark, landing, parts[0])
    run(landing, out)
    for part in parts[1:]:
        _stage(spark, landing, part)
    return run(landing, out)


@pytest.fixture(scope="module")
def batch_purchases(spark):
    return spark.createDataFrame([r for part in _rows() for r in part], schemas.PURCHASES_TIMED)


def test_dedup(spark, batch_purchases):
    got = _two_legs(spark, lambda l, o: jobs.dedup_purchases(spark, l, o))
    assert sorted(r["trans_id"] for r in got.collect()) == sorted({r["trans_id"] for r in batch_purchases.collect()})


def test_late_arrivals(spark, batch_purchases):
    got = _two_legs(spark, lambda l, o: jobs.late_arrivals(spark, l, o))
    assert_same_rows(got.collect(), quality.late_purchases(batch_purchases).collect())
    assert [r["trans_id"] for r in got.collect()] == [11]


def test_customer_summary(spark, batch_purchases):
    customers = fixtures.customers(spark)
    got = _two_legs(spark, lambda l, o: jobs.customer_summary(spark, customers, l, o))
    assert_same_rows(got.collect(), reports.customer_summary(customers, batch_purchases).collect())


def test_age_gender_stats(spark, batch_purchases):
    customers = fixtures.customers(spark)
    got = _two_legs(spark, lambda l, o: jobs.age_gender_transaction_stats(spark, customers, l, o))
    assert_same_rows(got.collect(), reports.age_gender_transaction_stats(customers, batch_purchases).collect())


@pytest.mark.parametrize("files", [None, 1])
def test_country_spend(spark, batch_purchases, files):
    customers = fixtures.customers(spark)
    got = _two_legs(spark, lambda l, o: jobs.country_spend(spark, customers, l, o, files_per_trigger=files))
    expected = spending.country_spend_summary(customers, batch_purchases)
    assert_same_rows(got.collect(), expected.select("country_code", "num_purchases", "total_spent").collect())


def test_hourly_spend(spark, batch_purchases):
    got = {r["window_start"]: (r["num_purchases"], r["total_spent"])
           for r in _two_legs(spark, lambda l, o: jobs.hourly_spend(spark, l, o)).collect()}
    expected = {}
    for r in {r["trans_id"]: r for r in batch_purchases.collect()}.values():
        hour = r["trans_time"].replace(minute=0, second=0, microsecond=0)
        n, s = expected.get(hour, (0, 0.0))
        amount = r["trans_total"] if r["trans_total"] == r["trans_total"] else 0.0
        expected[hour] = (n + 1, s + amount)
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 1e-6


def test_heavy_customer_alerts(spark):
    got = [tuple(r) for r in _two_legs(
        spark, lambda l, o: jobs.heavy_customer_alerts(spark, l, o, threshold=3)).collect()]
    assert [(c, t) for c, t, _ in got] == [(1, 3)]


def test_many_buyers_share_few_alert_states(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "ALERT_GROUPS", 5)
    monkeypatch.setattr(jobs, "ALERT_ROWS", 20)
    draw, start, landing, out = random.Random(1), dt.datetime(2024, 1, 1), str(tmp_path / "in"), str(tmp_path / "out")
    rows = [(i, draw.choice([None, 7, 7, *range(100)]), 1.0, 1, "x", start, start + dt.timedelta(seconds=i // 3)) for i in range(900)]
    expected, seen = [], Counter()
    for i, buyer, *_, arrived in rows:
        seen[buyer] += 1
        if buyer is not None and seen[buyer] == 6:
            expected.append((buyer, i, arrived))
    for leg in (rows[:300], rows[300:] + rows[:50]):
        draw.shuffle(leg)
        spark.createDataFrame(leg, schemas.PURCHASES_TIMED).write.mode("append").parquet(landing)
        got = [tuple(r) for r in jobs.heavy_customer_alerts(spark, landing, out, threshold=6).collect()]
    assert sorted(got) == sorted(expected) and len(got) > 50
    assert spark.read.format("statestore").load(f"{out}/_checkpoint").count() <= 5


def test_watermarked_hourly_spend_runs(spark):
    got = _two_legs(spark, lambda l, o: jobs.hourly_spend_watermarked(spark, l, o, lateness="1 hour")).collect()
    assert all(r["num_purchases"] >= 1 for r in got)


def _line_parts(spark, texts, per):
    return [[("c.txt", i + 1, t) for i, t in enumerate(texts)][k:k + per] for k in range(0, len(texts), per)]


def test_lines_ingest_and_upsert(spark):
    texts = ["ID,Name,Age,Gender,CountryCode,Salary", "1,Ann,10,female,1,5.0", "2,Bob,x,male,1,5.0",
             "1,Ann B,11,female,2,6.0", "", "3,Cy,30,male,3,7.0", "3,Cy,31,male,3,7.5"]
    root = tempfile.mkdtemp(prefix="lines-")
    landing = os.path.join(root, "landing")
    parts = _line_parts(spark, texts, 3)
    spark.createDataFrame(parts[0], schemas.LINES).write.mode("append").parquet(landing)
    jobs.customer_lines_upsert(spark, landing, os.path.join(root, "upsert"))
    for part in parts[1:]:
        spark.createDataFrame(part, schemas.LINES).write.mode("append").parquet(landing)
    got = {r["id"]: r for r in jobs.customer_lines_upsert(spark, landing, os.path.join(root, "upsert")).collect()}
    assert sorted(got) == [1, 3]
    assert got[1]["name"] == "Ann B" and got[3]["age"] == 31
    ingested = jobs.ingest_purchase_lines(spark, landing, os.path.join(root, "ingest"))
    assert ingested.count() == 0
    batch = L.accepted(L.classify_customer_lines(
        spark.createDataFrame([r for p in parts for r in p], schemas.LINES)), L.CUSTOMER_LAYOUT)
    assert batch.count() == 4


def test_watermark_closes_windows_and_drops_rows_behind_it(spark):
    base = dt.datetime(2025, 6, 1)

    def row(tid, hour, minute, arrive_hours):
        t = base + dt.timedelta(hours=hour, minutes=minute)
        return (tid, 1, 10.0, 1, "w", t, base + dt.timedelta(hours=arrive_hours))

    # Late rows are judged against the watermark of the previous micro-batch, so the late row
    # and the copy arrive one batch after the one that moved the watermark past their window.
    parts = [[row(1, 10, 0, 10), row(2, 10, 30, 10)],           # window 10:00
             [row(3, 13, 0, 13)],                               # watermark moves to 12:00
             [row(5, 14, 30, 14)],                              # window 10:00 is closed and written
             [row(4, 10, 45, 15), row(2, 10, 30, 15)]]          # a late row and a late copy
    root = tempfile.mkdtemp(prefix="watermark-")
    landing = os.path.join(root, "landing")
    for part in parts:
        spark.createDataFrame(part, schemas.PURCHASES_TIMED).coalesce(1).write.mode("append").parquet(landing)
    got = {r["window_start"]: r["num_purchases"] for r in
           jobs.hourly_spend_watermarked(spark, landing, os.path.join(root, "out"), lateness="1 hour",
                                         files_per_trigger=1).collect()}
    assert got[base + dt.timedelta(hours=10)] == 2
    assert base + dt.timedelta(hours=14) not in got


def test_versioned_table_compaction(spark):
    from tallyframe.streaming.tables import compact, read_current, write_version
    root = tempfile.mkdtemp(prefix="versions-")
    table = os.path.join(root, "table")
    write_version(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), table, 0)
    write_version(spark.createDataFrame([(2, "c"), (None, "n")], "k long, v string"), table, 1)
    write_version(spark.createDataFrame([(2, "c")], "k long, v string"), table, 1)
    current = sorted(repr(tuple(r)) for r in read_current(spark, table, ["k"], ["v"]).collect())
    assert current == sorted([repr((1, "a")), repr((2, "c"))])
    out = os.path.join(root, "compacted")
    compact(spark, table, ["k"], ["v"], out)
    assert sorted(repr(tuple(r)) for r in spark.read.parquet(out).collect()) == current
