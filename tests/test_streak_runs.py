"""Streaks from merged runs: against SQL over the whole history, and in batches of any order."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerflow.plans import streak_runs
from tests.helpers import assert_same, duck


def test_update_equals_one_run_over_everything(spark, sf_dir):
    assert_same(streak_runs.update_streaks_job(spark, sf_dir), duck(sf_dir), streak_runs.UPDATE_STREAKS_SQL)


def events(spark, days):
    rows = spark.createDataFrame(days, "cust_no string, day date")
    return streak_runs.periods(rows, F.col("day"), "flow", "deposit", "month").unionByName(
        streak_runs.periods(rows, F.col("day"), "flow", "deposit", "week"))


def test_streaks_end_at_the_latest_finished_period(spark):
    days = [("a", dt.date(2017, 9, 3)), ("a", dt.date(2017, 11, 30)), ("a ", dt.date(2017, 12, 31)), ("b", dt.date(2017, 9, 1)),
            ("c", dt.date(2018, 1, 1)), ("a", dt.date(2018, 1, 1)), ("d", None)]
    found = streak_runs.current_streaks(streak_runs.merge_runs(events(spark, days).limit(0), events(spark, days)), "2018-01-01")
    assert {(r["continue_key"], r["cust_pk"]): r["current_value"] for r in found.collect()} == {
        ("deposit_month", "a"): 2, ("deposit_month", "b"): 0, ("deposit_week", "a"): 1, ("deposit_week", "b"): 0}


def test_batches_of_any_order_give_the_same_runs(spark):
    rng = random.Random(6)
    days = [(rng.choice("ab"), dt.date(2016, 1, 1) + dt.timedelta(rng.randrange(700))) for _ in range(60)]
    whole = streak_runs.merge_runs(events(spark, days).limit(0), events(spark, days))
    runs = events(spark, days[:1])
    for start in (40, 0, 20, 0):  # late rows, and one batch twice
        runs = streak_runs.merge_runs(runs, events(spark, days[start:start + 20]))
    assert sorted(runs.collect()) == sorted(whole.collect())


def test_runs_are_sorted_in_the_given_number_of_tasks(spark):
    days = [(str(i), dt.date(2017, 1, 1)) for i in range(200)]
    runs = streak_runs.merge_runs(events(spark, days).limit(0), events(spark, days), partitions=13)
    assert runs.rdd.getNumPartitions() == 13 and runs.count() == 400
