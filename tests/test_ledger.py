import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerflow.plans import ledger
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("job,sql", [
    (ledger.latest_cust_info_job, ledger.LATEST_CUST_INFO_SQL),
    (ledger.blacklist_action_job, ledger.BLACKLIST_ACTION_SQL),
    (ledger.ledger_totals_job, ledger.LEDGER_TOTALS_SQL),
    (ledger.exclusion_counts_job, ledger.EXCLUSION_COUNTS_SQL),
    (ledger.discard_failed_entries_job, ledger.DISCARD_FAILED_ENTRIES_SQL),
    (ledger.merge_balances_job, ledger.MERGE_BALANCES_SQL),
    (ledger.merge_stored_balances_job, ledger.MERGE_BALANCES_SQL),
    (ledger.clamp_balances_job, ledger.CLAMP_BALANCES_SQL),
    (ledger.clear_blacklisted_job, ledger.CLEAR_BLACKLISTED_SQL),
    (ledger.balance_reconciliation_job, ledger.BALANCE_RECONCILIATION_SQL),
    (ledger.split_name_scripts_job, ledger.SPLIT_NAME_SCRIPTS_SQL),
    (ledger.limit_rows_job, ledger.LIMIT_ROWS_SQL),
    (ledger.bound_query_scan_job, ledger.BOUND_QUERY_SCAN_SQL),
    (ledger.reverse_job_job, ledger.REVERSE_JOB_SQL),
    (ledger.reverse_date_job, ledger.REVERSE_DATE_SQL),
    (ledger.reverse_rule_job, ledger.REVERSE_RULE_SQL),
])
def test_matches_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


BAL = "cust_no string, validity string, cust_name string, points_val bigint"
LED = ("sys_serial_no string, cust_no string, points_val bigint, bak2 string, validity string")


def test_reverse_example_and_idempotent(spark):
    bal = spark.createDataFrame([("1000000001", "20181231", "n", 4), ("1000000002", "20181231", "m", -3)], BAL)
    led = spark.createDataFrame([("e1", "1000000001 ", 10, "J1", "20181231"),
                                 ("e2", "1000000009", 5, "J1", "20181231")], LED)
    bl = spark.createDataFrame([("1000000009", "3")], "cust_no string, black_type string")
    rev = ledger.reverse_entries(ledger.select_job(led, "J1"), led, bal, bl, "undo")
    got = sorted((r.cust_no, r.points_val, r.kind, r.reverses_id) for r in rev.entries.collect())
    assert got == [("1000000001", -10, "reversal", "e1"), ("1000000001", 6, "adjustment", None),
                   ("1000000002", 3, "adjustment", None)]
    assert {r.cust_no: r.points_val for r in rev.balances.collect()} == {"1000000001": 0, "1000000002": 0}
    # Second run over the ledger that now holds the reversals adds nothing.
    led2 = led.unionByName(rev.entries.select("sys_serial_no", "cust_no", "points_val", "reverses_id",
                                              "validity", F.lit("R").alias("bak2")), allowMissingColumns=True)
    again = ledger.reverse_entries(ledger.select_job(led2, "J1"), led2, rev.balances, bl, "undo-2")
    assert again.entries.count() == 0


def test_a_reversal_counts_what_it_leaves_out(spark, scratch):
    bal = spark.createDataFrame([("1", "v", "n", 4)], BAL)
    led = spark.createDataFrame([("e1", "1 ", 10, "J1", "v"), ("e2", "9", 5, "J1", "v"), ("e3", None, 1, "J1", "v"),
                                 ("e4", "9", 5, "J2", "v")], LED)
    bl = spark.createDataFrame([("9 ", None), ("9", "3"), (None, "3")], "cust_no string, black_type string")
    counts = Observation()
    rev = ledger.reverse_entries(ledger.select_job(led, "J1"), led, bal, bl, "undo", counts=counts)
    rev.entries.write.parquet(f"{scratch}/entries")
    assert counts.get == {"rows_before": 3, "rows_after": 2}
    assert spark.read.parquet(f"{scratch}/entries").where("kind = 'reversal'").count() == 2


def test_neighbouring_job_ids_do_not_match(spark):
    led = spark.createDataFrame([("e1", "1", 1, "20170101000000100001", "v"),
                                 ("e2", "1", 1, "20170101000000100002", "v")], LED)
    assert ledger.select_job(led, "20170101000000100001").count() == 1


def test_merge_law_and_null_name(spark):
    bal = spark.createDataFrame([("1", "v", "old", 5), ("2", "v", "keep", 7)], BAL)
    deltas = spark.createDataFrame([("1", "v", None, 3), ("3", "v", "new", -2)], BAL)
    out = {r.cust_no: (r.cust_name, r.points_val) for r in ledger.merge_balances(bal, deltas).collect()}
    assert out == {"1": (None, 8), "2": ("keep", 7), "3": ("new", -2)}


def test_clear_law(spark):
    bal = spark.createDataFrame([("1", "a", "x", -5), ("1", "b", "x", 0), ("2", "a", "y", 9)], BAL)
    bl = spark.createDataFrame([("1 ", "2"), ("1", "2"), ("2", None)], "cust_no string, black_type string")
    new, entries = ledger.clear_blacklisted(bal, bl, "run")
    e = [(r.cust_no, r.validity, r.points_val) for r in entries.collect()]
    assert e == [("1", "a", 5)]
    assert {(r.cust_no, r.validity): r.points_val for r in new.collect()} == {("1", "a"): 0, ("1", "b"): 0,
                                                                               ("2", "a"): 9}


def test_append_ledger_idempotent(spark):
    led = spark.createDataFrame([("e1", "1", 1, "J", "v")], LED)
    staged = spark.createDataFrame([("e1", "1", 1, "J", "v"), ("e2", "1", 2, "J", "v"), ("e2", "1", 2, "J", "v")], LED)
    once = ledger.append_ledger(led, staged)
    twice = ledger.append_ledger(once, staged)
    assert sorted(r.sys_serial_no for r in once.collect()) == ["e1", "e2"]
    assert sorted(r.sys_serial_no for r in twice.collect()) == ["e1", "e2"]


def test_merge_law_on_tables(spark, sf_dir):
    from ledgerflow.sources.tables import read_table
    bal = read_table(spark, sf_dir, "point_account")
    led = read_table(spark, sf_dir, "point_detail")
    out = ledger.merge_balances(bal, ledger.ledger_deltas(led, None))
    def total(df):
        return df.agg(F.sum("points_val")).first()[0]
    assert total(out) == total(bal) + total(led)
    assert out.count() == out.select("cust_no", "validity").distinct().count()


def test_small_delta_merge_equals_full_merge(spark, sf_dir):
    from ledgerflow.sources.tables import read_table
    bal = ledger.merge_balances(read_table(spark, sf_dir, "point_account"),
                                spark.createDataFrame([], BAL))  # a normalised snapshot
    deltas = ledger.ledger_deltas(read_table(spark, sf_dir, "point_detail").where(F.col("occur_date") >= "20171201"),
                                  None)
    deltas = deltas.select("cust_no", "validity", "cust_name", "points_val")
    from tests.helpers import rows_of
    full = rows_of(ledger.merge_balances(bal, deltas).select(*ledger.BALANCE_COLUMNS))
    small = rows_of(ledger.merge_small_deltas(bal, deltas))
    assert full == small


def test_stored_balances_are_merged_and_written_in_place(spark, scratch):
    """Ten thousand customers, three postings: balances are never shuffled, and each bucket stays one file."""
    balances = spark.createDataFrame([], BAL)
    awards = spark.range(10_000).select(F.concat(F.lit("c"), "id").alias("cust_no"), F.lit(2).cast("long").alias("points_val"))
    for run in range(3):
        staged = awards.withColumn("sys_serial_no", F.concat(F.lit(f"{run}-"), "cust_no"))
        deltas = staged.withColumns({"validity": F.lit("20201231"), "cust_name": F.lit(None).cast("string")})
        merged = ledger.merge_by_key(balances, deltas)
        if run:
            plan = merged._jdf.queryExecution().executedPlan().toString()
            above = plan[:plan.index("FileScan")]
            assert "Bucketed: true" in plan and "Exchange" not in above[above.rindex("Join"):]
        posting = ledger.Posting(merged, staged.limit(0), staged.limit(0))
        ledger.commit_posting(posting, f"{scratch}/ledger{run}", f"{scratch}/balances{run}", buckets=8)
        balances = ledger.read_balances(spark.newSession(), f"{scratch}/balances{run}", 8)
        assert len(balances.inputFiles()) == 8 or not run
    assert {tuple(r) for r in balances.groupBy("points_val").count().collect()} == {(6, 10_000)}
