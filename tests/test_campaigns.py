import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import campaigns
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("job,sql", [
    (campaigns.period_bounds_job, campaigns.PERIOD_BOUNDS_SQL),
    (campaigns.due_cycles_job, campaigns.DUE_CYCLES_SQL),
    (campaigns.next_attempt_job, campaigns.NEXT_ATTEMPT_SQL),
    (campaigns.job_outcomes_job, campaigns.JOB_OUTCOMES_SQL),
    (campaigns.rule_run_summary_job, campaigns.RULE_RUN_SUMMARY_SQL),
    (campaigns.backfill_rule_source_job, campaigns.BACKFILL_RULE_SOURCE_SQL),
    (campaigns.pending_runs_job, campaigns.PENDING_RUNS_SQL),
    (campaigns.run_rules_job, campaigns.RUN_RULES_SQL),
    (campaigns.counted_awards_job, campaigns.COUNTED_AWARDS_SQL),
])
def test_matches_sql(spark, sf_dir, con, job, sql):
    assert_same(job(spark, sf_dir), con, sql)


def test_period_examples(spark):
    jl = spark.createDataFrame([("20170409",)], "data_date string")
    got = {r.cycle: (r.period_start, r.period_end, r.shard) for r in campaigns.period_bounds(jl).collect()}
    d = dt.date
    assert got["1"][:2] == (d(2017, 4, 8), d(2017, 4, 8))
    assert got["2"][:2] == (d(2017, 3, 27), d(2017, 4, 2))
    assert got["3"][:2] == (d(2017, 3, 1), d(2017, 3, 31))
    assert got["4"][:2] == (d(2017, 4, 1), d(2017, 6, 30))
    assert got["5"][:2] == (d(2016, 7, 1), d(2016, 12, 31))
    assert got["6"][:2] == (d(2016, 1, 1), d(2016, 12, 31))
    assert got["1"][2] == "07"  # 2017-04-08 is a Saturday
    jan = spark.createDataFrame([("20170115",)], "data_date string")
    m = [r for r in campaigns.period_bounds(jan).collect() if r.cycle == "3"][0]
    assert (m.period_start, m.period_end) == (d(2016, 12, 1), d(2016, 12, 31))


def test_due_examples(spark):
    jl = spark.createDataFrame([("20170101",), ("20170411",)], "data_date string")
    got = campaigns.due_cycles_table(jl).where(F.col("run_date").isin(dt.date(2017, 1, 1), dt.date(2017, 4, 11)))
    by = {}
    for r in got.collect():
        by.setdefault(r.run_date, set()).add(r.cycle)
    assert by[dt.date(2017, 1, 1)] == {"1", "3", "4", "5", "6"}
    assert by[dt.date(2017, 4, 11)] == {"1", "2"}


def test_execute_campaign_rerun_safe(spark, small_dir, scratch):
    from ledgerflow.sources.tables import read_table
    t = lambda n: read_table(spark, small_dir, n)
    src = campaigns.sources_from_tables(spark, small_dir)
    args = dict(spark=spark, sources=src, rules=t("point_rule"), props=t("point_prop"), balances=t("point_account"),
                cust_info=t("cust_info"), ledger=t("point_detail"), run_date="2018-01-01",
                staging_path=f"{scratch}/staging", batch_id="B1", keys=[("PR6001", 0), ("PR6004", 0)])
    first = campaigns.execute_campaign(job_log=t("job_log"), **args)
    jobs = first.job_rows.collect()
    assert [(j.rule_id, j.result, j.repetition) for j in jobs] == [("PR6004", "0", 2)]
    entries = first.posting.ledger_entries
    n = entries.count()
    t("point_detail").unionByName(entries, allowMissingColumns=True).write.parquet(f"{scratch}/ledger2")
    ledger2 = spark.read.parquet(f"{scratch}/ledger2")
    # Logged success: a rerun skips the rule and stages nothing.
    log2 = t("job_log").unionByName(first.job_rows)
    second = campaigns.execute_campaign(job_log=log2, **{**args, "ledger": ledger2})
    assert second.job_rows.count() == 0 and n > 0
    # Without the log row the rule runs again, but posts no entry twice.
    third = campaigns.execute_campaign(job_log=t("job_log"), **{**args, "ledger": ledger2})
    assert third.posting.ledger_entries.count() == 0


def test_rule_run_summary_small(spark):
    log = spark.createDataFrame([
        ("j1", "R1", 0, "20170101", "1"),   # failed attempt that still posted an entry
        ("j2", "R1", 0, "20170101", "0"),   # its successful retry
        ("j2", "R1", 0, "20170101", "0"),   # the same attempt logged twice
        ("j3", "R2", 0, "20170101", "0"),   # a run that posted nothing
        ("j4", None, 0, "20170102", "1"),   # a run without a rule id
    ], "job_id string, rule_id string, special_flag int, data_date string, result string")
    led = spark.createDataFrame([
        ("j1", "c1", 5), ("j2", "c1 ", 5), ("j2", "c2", -3), ("j4", "c3", 1), ("j4", None, 2), ("jX", "c9", 7),
    ], "bak2 string, cust_no string, points_val bigint")
    got = {(r.rule_id, r.data_date): (r.attempts, r.succeeded, r.entries, r.customers, r.points)
           for r in campaigns.rule_run_summary(log, led).collect()}
    assert got == {("R1", "20170101"): (3, True, 3, 2, 7), ("R2", "20170101"): (1, True, 0, 0, 0),
                   (None, "20170102"): (1, False, 2, 1, 3)}
