"""Jobs that run again, repeated rows and exact scores, on small made-up tables."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions.scoring import Formula, score_points
from ledgerflow.plans import ledger, listings


def test_whole_number_scores_truncate_before_dividing(spark):
    rows = spark.createDataFrame([(Decimal("199.50"),), (Decimal("200.00"),), (Decimal("-199.50"),)], "m decimal(18,2)")
    assert [r[0] for r in rows.select(score_points(F.col("m"), Formula.parse("100,1,0"), "int")).collect()] == [1, 2, -1]


def test_an_entry_is_reversed_once(spark):
    entries = spark.createDataFrame([("e1", "c1", 5, "j1", "20201231")], "sys_serial_no string, cust_no string, points_val long, bak2 string, validity string")
    balances = spark.createDataFrame([("c1", "20201231", "n", 5)], "cust_no string, validity string, cust_name string, points_val long")
    nobody = spark.createDataFrame([], "cust_no string, black_type string")
    first = ledger.reverse_entries(entries, entries, balances, nobody, "undo")
    assert [(r["points_val"], r["kind"]) for r in first.entries.collect()] == [(-5, "reversal")]
    # Read back with the ledger's own columns only, as a declared schema does.
    after = entries.unionByName(first.entries.select("sys_serial_no", "cust_no", "points_val", F.lit(None).cast("string").alias("bak2"), "validity"))
    assert ledger.reverse_entries(entries, after, first.balances, nobody, "again").entries.count() == 0


def test_clearing_entries_of_a_stopped_commit_are_not_written_twice(spark, scratch):
    staged = spark.createDataFrame([("s1", "c1", 7)], "sys_serial_no string, cust_no string, points_val long")
    balances = spark.createDataFrame([], "cust_no string, validity string, cust_name string, points_val long")
    names = spark.createDataFrame([], "cust_no string, cust_name string, cre_dt date")
    blocked = spark.createDataFrame([("c1", "1")], "cust_no string, black_type string")
    for attempt in (1, 2):  # the second run finds the ledger written but no balances
        known = spark.read.parquet(f"{scratch}/ledger") if attempt == 2 else None
        posting = ledger.post_awards(staged, balances, names, blocked, "2020-01-01", 1, ledger=known, tag="batch")
        ledger.commit_posting(posting, f"{scratch}/ledger", f"{scratch}/balances{attempt}")
    assert sorted(r["points_val"] for r in spark.read.parquet(f"{scratch}/ledger").collect()) == [-7, 7]


def test_listings_that_share_an_id_within_a_feed_are_conflicts(spark, scratch):
    rows = spark.createDataFrame([("r1", "a", "hz", "he"), ("r1", "b", "hz", "he"), ("r2", "a", "hz", "he")],
                                 "res_id string, area_name string, city_code string, kind string")
    conflicts = listings.store(spark, rows, f"{scratch}/listings")
    assert [(r["res_id"], r["area_name"]) for r in conflicts.collect()] == [("r1", "b")]
    assert spark.read.parquet(f"{scratch}/listings").count() == 2


def test_jobs_that_posted_nothing_are_marked_reversed(spark):
    log = spark.createDataFrame([("j1", "r", "20200102", "0"), ("j2", "r", "20200102", "0"), ("j3", "r", "20200103", "0")],
                                "job_id string, rule_id string, data_date string, result string")
    entries = spark.createDataFrame([("e1", "c1", 5, "j1", "20201231")], "sys_serial_no string, cust_no string, points_val long, bak2 string, validity string")
    balances = spark.createDataFrame([("c1", "20201231", "n", 5)], "cust_no string, validity string, cust_name string, points_val long")
    nobody = spark.createDataFrame([], "cust_no string, black_type string")
    found = ledger.reverse_entries(ledger.select_date(entries, log, "20200102"), entries, balances, nobody, "undo",
                                   jobs=ledger.jobs_of_date(log, "20200102"))
    marked = {r["job_id"]: r["result"] for r in ledger.mark_reversed(log, found.jobs).collect()}
    assert marked == {"j1": ledger.REVERSED, "j2": ledger.REVERSED, "j3": "0"}
