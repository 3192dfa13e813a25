"""Statements, expiry, redemption, recalculation and repeated postings, on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import accounts, campaigns, citations, clicks, conform, ledger
from ledgerflow.sources.tables import SCHEMAS, read_table
from tests.helpers import assert_same, duck

BALANCES = "cust_no string, validity string, cust_name string, points_val long"


@pytest.mark.parametrize("job,sql", [
    (accounts.points_statement_job, accounts.POINTS_STATEMENT_SQL), (clicks.silent_codes_job, clicks.SILENT_CODES_SQL),
    (citations.institution_impact_job, citations.INSTITUTION_IMPACT_SQL)])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


def test_quiet_months_repeat_the_closing_total(spark):
    entries = spark.createDataFrame([("a", "20161105", 10, "j"), ("a ", "20170102", -4, "j"), ("a", "20170102", 99, "bad")],
                                    "cust_no string, occur_date string, points_val long, bak2 string")
    log = spark.createDataFrame([("bad", "1")], "job_id string, result string")
    got = accounts.points_statement(entries, log).orderBy("month").collect()
    assert [tuple(r)[1:] for r in got] == [("201611", 0, 10, 0, 10), ("201612", 10, 0, 0, 10), ("201701", 10, 0, -4, 6)]


def test_expiry_keeps_ledger_and_balances_reconciled(spark, scratch):
    balances = spark.createDataFrame([("a", "20171231", "n", 300), ("b", "20171231", "n", -5), ("a", "20180101", "n", 7),
                                      ("a", "99999999", "n", 9), ("c", "soon", None, 1)], BALANCES)
    found = accounts.expire_buckets(balances, "2018-01-01", "e1")
    accounts.commit_withdrawal(found, f"{scratch}/ledger", f"{scratch}/log", f"{scratch}/b1")
    accounts.commit_withdrawal(found, f"{scratch}/ledger", f"{scratch}/log", f"{scratch}/b2")  # repeated after a stop
    left = spark.read.parquet(f"{scratch}/b2")
    written = spark.read.parquet(f"{scratch}/ledger")
    assert sorted((r["cust_no"], r["points_val"]) for r in written.collect()) == [("a", -300), ("b", 5)]
    assert sorted(r["points_val"] for r in left.collect()) == [0, 0, 1, 7, 9]
    assert spark.read.parquet(f"{scratch}/log").count() == 1
    assert accounts.expire_buckets(left, "2018-01-01", "e2").entries.count() == 0


def test_redemption_takes_the_earliest_expiry_first(spark):
    balances = spark.createDataFrame([("a", "20181231", "n", 50), ("a", "20171231", "n", 30), ("a", "20161231", "n", 9)], BALANCES)
    requests = spark.createDataFrame([("r2", "a ", 60, "20170102", "0"), ("r1", "a", 40, "20170101", "0"), ("r3", "b", 1, "20170101", "0")],
                                     "request_id string, cust_no string, amount long, occur_date string, occur_time string")
    paid = accounts.payments(balances, requests, "2017-07-01")
    assert {tuple(r) for r in paid.collect()} == {
        ("r1", "a", "20171231", 30), ("r1", "a", "20181231", 10), ("r2", "a", "20181231", 40), ("r2", "a", None, 20), ("r3", "b", None, 1)}
    done = accounts.redeem_points(balances, paid, "2017-07-01", "r")
    assert {r["validity"]: r["points_val"] for r in done.balances.collect()} == {"20181231": 0, "20171231": 0, "20161231": 9}
    assert done.entries.count() == 3


def test_posting_a_batch_again_changes_nothing(spark, scratch):
    staged = spark.createDataFrame([("s1", "a", 5, "j1"), ("s2", "b", 7, "j1")],
                                   "sys_serial_no string, cust_no string, points_val long, bak2 string")
    names = spark.createDataFrame([], "cust_no string, cust_name string, cre_dt date")
    blocked = spark.createDataFrame([("b", "1")], "cust_no string, black_type string")
    balances = spark.createDataFrame([], BALANCES)
    log = spark.createDataFrame([("j1", "0")], "job_id string, result string")
    for run in (1, 2):
        post = ledger.post_awards(staged, balances, names, blocked, "2020-01-01", 1, tag="j1",
                                  applied=ledger.applied_jobs(spark, f"{scratch}/b{run - 1}"))
        ledger.commit_posting(post, f"{scratch}/ledger", f"{scratch}/b{run}")
        balances = spark.read.parquet(f"{scratch}/b{run}")
        assert {r["cust_no"]: r["points_val"] for r in balances.collect()} == {"a": 5, "b": 0}
    entries = spark.read.schema(SCHEMAS["point_detail"]).parquet(f"{scratch}/ledger")
    assert sorted(r["points_val"] for r in entries.collect()) == [-7, 5, 7]
    assert all(r["agrees"] for r in ledger.balance_reconciliation(balances, entries, log).collect())


def test_reversal_and_adjustment_reconcile(spark, scratch):
    award = spark.createDataFrame([("e1", "a", 10, "j1", "v"), ("e2", "a", -6, "j2", "v")],
                                  "sys_serial_no string, cust_no string, points_val long, bak2 string, validity string")
    log = spark.createDataFrame([("j1", "0"), ("j2", "0")], "job_id string, result string")
    balances = spark.createDataFrame([("a", "v", "n", 4)], BALANCES)
    nobody = spark.createDataFrame([], "cust_no string, black_type string")
    rev = ledger.reverse_entries(ledger.select_job(award, "j1"), award, balances, nobody, tag="undo-j1")
    ledger.append_once(award, f"{scratch}/ledger")
    ledger.commit_reversal(rev, f"{scratch}/ledger", f"{scratch}/b", log, f"{scratch}/log", "2020-01-01")
    entries = spark.read.schema(SCHEMAS["point_detail"]).parquet(f"{scratch}/ledger")
    got = ledger.balance_reconciliation(spark.read.parquet(f"{scratch}/b"), entries, spark.read.parquet(f"{scratch}/log"))
    assert [(r["balance"], r["ledger_points"]) for r in got.collect()] == [(0, 0)]


def test_runs_with_their_own_tags_reconcile(spark, scratch):
    """Two clearings, two clamps and a reversal that a blacklisted customer escapes, from one ledger."""
    columns = "sys_serial_no string, occur_date string, cust_no string, points_val long, bak2 string, validity string"
    nobody = spark.createDataFrame([], "cust_no string, black_type string")
    ledger.append_once(spark.createDataFrame([(f"e{i}", "20200101", c, n, "j1", "v") for i, (c, n) in enumerate([("a", 10), ("b", 5), ("c", -3)])], columns),
                       f"{scratch}/ledger")
    log = spark.createDataFrame([("j1", "0")], "job_id string, result string")
    balances = spark.createDataFrame([("a", "v", "n", 10), ("b", "v", "n", 5), ("c", "v", "n", -3)], BALANCES)

    def stored():
        return spark.read.schema(SCHEMAS["point_detail"]).parquet(f"{scratch}/ledger")

    def agrees(balances, log):
        closing = {r["cust_no"]: r["closing"] for r in accounts.points_statement(stored(), log).orderBy("month").collect()}
        assert closing == {r["cust_no"]: r["points_val"] for r in balances.collect()}
        assert all(r["agrees"] for r in ledger.balance_reconciliation(balances, stored(), log).collect())

    for run in ("clear-1", "clear-2"):  # the customer earns again in between
        balances, entries = ledger.clear_blacklisted(balances, spark.createDataFrame([("a", "1")], "cust_no string, black_type string"), run)
        ledger.append_once(ledger.complete_entries(entries, "2020-01-02", run, "cleared"), f"{scratch}/ledger")
        log = log.unionByName(ledger.finished_job(spark, run, "clearing", "2020-01-02"), allowMissingColumns=True)
        agrees(balances, log)
        more = spark.createDataFrame([(f"m-{run}", "20200103", "a", 4, "j1", "v"), (f"n-{run}", "20200103", "c", -2, "j1", "v")], columns)
        ledger.append_once(more, f"{scratch}/ledger")
        balances = ledger.merge_balances(balances, ledger.ledger_deltas(more, None), names_from_deltas=False)
    for run in ("clamp-1", "undo-j1"):
        if run == "clamp-1":
            balances, entries = ledger.clamp_balances(balances, run)
            ledger.append_once(ledger.complete_entries(entries, "2020-01-04", run, "raised"), f"{scratch}/ledger")
            log = log.unionByName(ledger.finished_job(spark, run, "clamp", "2020-01-04"), allowMissingColumns=True)
        else:
            kept = spark.createDataFrame([("b", "3")], "cust_no string, black_type string")
            undo = ledger.reverse_entries(ledger.select_job(stored(), "j1"), stored(), balances, kept, run)
            ledger.commit_reversal(undo, f"{scratch}/ledger", f"{scratch}/balances", log, f"{scratch}/log", "2020-01-05")
            balances, log = spark.read.parquet(f"{scratch}/balances"), spark.read.parquet(f"{scratch}/log")
            assert {r["cust_no"]: r["points_val"] for r in balances.where("cust_no = 'b'").collect()} == {"b": 5}
        agrees(balances, log)


def test_every_row_of_a_repeated_bucket_expires(spark):
    rows = [("a", "20161231", "n", 3), ("a ", "20161231", "n", 3), ("a", "20161231", "n", 3)]
    gone = accounts.expire_buckets(spark.createDataFrame(rows, BALANCES), "2017-07-01", "x")
    assert gone.entries.select("sys_serial_no").distinct().count() == 3


def flow(spark, *amounts):
    day = dt.date(2020, 1, 1)
    return spark.createDataFrame([(str(i), "10a", day, Decimal(a), dt.datetime(2020, 1, 1, 5)) for i, a in enumerate(amounts)],
                                 "serial_no string, cust_no string, trans_dt date, trans_amt decimal(18,2), load_ts timestamp_ntz")


def test_backfill_logs_jobs_and_marks_dates(spark, small_dir, scratch):
    t = lambda n: read_table(spark, small_dir, n)
    ready = spark.createDataFrame([("20170410", "0", "1"), ("20170409", "0", "3"), ("20170408", "1", "1")], SCHEMAS["readiness"])
    log = t("job_log").where("data_date <> '20170411'")
    broken = t("point_prop").withColumn("prop_key", F.when(F.col("rule_id") == "PR2002", "no_such_column").otherwise(F.col("prop_key")))
    for props, mark, results in ((t("point_prop"), "2", {"0"}), (broken, "3", {"0", "1"})):
        done = campaigns.execute_backfill(campaigns.sources_from_tables(spark, small_dir), t("point_rule"), props, log, ready,
                                          f"{scratch}/{mark}", "b")
        assert {r["data_date"]: r["calculated"] for r in done.readiness.collect()} == {"20170410": mark, "20170409": "3", "20170408": "1"}
        assert {r["result"] for r in done.job_rows.collect()} == results and done.awards.count()


def test_load_by_spec(spark):
    raw = spark.createDataFrame([("a", " 7 "), ("b", None), (None, "1"), ("c", "12.0"), ("toolong", "1"), ("a", "99999999999"), ("a", "7")],
                                "name string, n string")
    spec = [conform.ColumnSpec("id", "bigint", ai=True), conform.ColumnSpec("name", "varchar", 3, nn=True),
            conform.ColumnSpec("n", "int", default="0")]
    first = conform.load_by_spec(raw, spec)
    assert sorted(map(tuple, first.rows.select("name", "n").collect())) == [("a", 7), ("a", 7), ("b", 0)]
    assert sorted(r["id"] for r in first.rows.collect()) == [1, 2, 3]
    assert sorted(r["breaches"][0]["reason"] for r in first.rejected.collect()) == ["bad_type", "bad_type", "null", "too_long"]
    assert sorted(r["id"] for r in conform.load_by_spec(raw.repartition(3), spec, first.rows).rows.collect()) == [4, 5, 6]


def test_report_days_are_added_once(spark, scratch):
    rows = spark.createDataFrame([("2020-01-01", "x"), ("2020-01-02", "y")], "daystr string, event_name string")
    for part in (rows.limit(1), rows, rows):
        clicks.write_city_report(part, f"{scratch}/report")
    assert spark.read.parquet(f"{scratch}/report").count() == 2
