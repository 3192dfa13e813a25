import os

from ledgerflow.operators.joins import except_rows, union_feeds
from ledgerflow.plans import ledger
from ledgerflow.sources import snapshots
from ledgerflow.sources.files import read_lines

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_snapshot_read_or_build(spark, scratch):
    path = os.path.join(scratch, "snap")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1,)], "x int")

    assert snapshots.read_snapshot(spark, path) is None
    assert snapshots.read_or_build(spark, path, build).count() == 1
    assert snapshots.read_or_build(spark, path, build).count() == 1
    assert calls == [1]


def test_lines_except_union(spark, scratch):
    p = os.path.join(scratch, "t.txt")
    with open(p, "w") as fh:
        fh.write("a\nb\n")
    assert [r.value for r in read_lines(spark, p).collect()] == ["a", "b"]
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([("x", 2), (None, 1)], "v string, k int")
    assert except_rows(a, b).count() == 0
    assert union_feeds(a, a).count() == 6


BAL = "cust_no string, validity string, cust_name string, points_val bigint, timestamp string, bak1 string, bak2 string"
DET = ("sys_serial_no string, occur_date string, occur_time string, points_type string, cust_no string, "
       "points_val bigint, status string, timestamp string, remark string, bak2 string, validity string")


def test_commit_posting_order_and_rerun(spark, scratch):
    bal = spark.createDataFrame([("1000000001", "20181231", "n", 5, None, None, None)], BAL)
    staged = spark.createDataFrame([("e1", "20170101", "000000", "0004", "1000000001 ", 3, "0", "", "r", "J", "v")],
                                   DET)
    cust = spark.createDataFrame([("1000000001", "Name", None)], "cust_no string, cust_name string, cre_dt date")
    bl = spark.createDataFrame([], "cust_no string, black_type string")
    led_path = os.path.join(scratch, "ledger")
    empty = spark.createDataFrame([], DET)
    p1 = ledger.post_awards(staged, bal, cust, bl, "2017-01-01", 1, "run-1", ledger=empty)
    ledger.commit_posting(p1, led_path, os.path.join(scratch, "bal1"))
    led = spark.read.parquet(led_path)
    p2 = ledger.post_awards(staged, bal, cust, bl, "2017-01-01", 1, "run-2", ledger=led)
    assert p2.ledger_entries.count() == 0
    ledger.commit_posting(p2, led_path, os.path.join(scratch, "bal2"))
    assert spark.read.parquet(led_path).count() == 1
    got = {(r.cust_no, r.validity): (r.cust_name, r.points_val) for r in spark.read.parquet(
        os.path.join(scratch, "bal2")).collect()}
    # The staged award goes to the 2018 bucket with the customer's current name.
    assert got == {("1000000001", "20181231"): ("Name", 8)}


def test_commit_reversal_marks_jobs(spark, scratch):
    bal = spark.createDataFrame([("1", "v", "n", 10, None, None, None)], BAL)
    led = spark.createDataFrame([("e1", "20170101", "000000", "0004", "1", 10, "0", "", "r", "J1", "v")], DET)
    log = spark.createDataFrame([("J1", "B", "R", 0, 1, "20170101", None, None, "0")],
                                "job_id string, batch_id string, rule_id string, special_flag int, repetition int, "
                                "data_date string, start_time timestamp, end_time timestamp, result string")
    bl = spark.createDataFrame([], "cust_no string, black_type string")
    rev = ledger.reverse_entries(ledger.select_job(led, "J1"), led, bal, bl, "undo")
    ledger.commit_reversal(rev, os.path.join(scratch, "ledger"), os.path.join(scratch, "bal"), log,
                           os.path.join(scratch, "jobs"))
    assert {r.job_id: r.result for r in spark.read.parquet(os.path.join(scratch, "jobs")).collect()} == {
        "J1": ledger.REVERSED, "undo": ledger.SUCCESS}
    assert [r.points_val for r in spark.read.parquet(os.path.join(scratch, "bal")).collect()] == [0]


def test_staging_is_empty_after_an_append(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "id string, n int")
    with snapshots.staged(rows) as ready:
        folder = os.path.dirname(ready.inputFiles()[0].removeprefix("file://"))
        assert ready.count() == 3 and os.path.isdir(folder)
    assert not os.path.exists(folder)
    for _ in range(2):
        ledger.append_once(rows, os.path.join(scratch, "t"), "id")
    assert spark.read.parquet(os.path.join(scratch, "t")).count() == 2
