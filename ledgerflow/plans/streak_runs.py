"""Streaks kept up to date as rows arrive: for how many months or weeks running a customer did something.

What is stored are runs: a customer's unbroken periods as their first and last
number. Runs can be joined at their ends, so new rows, late ones included, are
merged into the stored runs, and the history is never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.scoring import AWARD
from ledgerflow.plans.ledger import discard_failed_entries, tcust
from ledgerflow.sources.tables import read_table

STREAK = ["source_table", "continue_key", "cust_pk"]
#: Rows of the source tables for each task that merges runs.
TASK_ROWS = 500_000
DEPOSIT_CODES = ("D001", "D002")


def month_number(day: Column) -> Column:
    """Calendar months, numbered without gaps."""
    return F.year(day) * 12 + F.month(day) - 1


def week_number(day: Column) -> Column:
    """Weeks from Monday to Sunday, numbered without gaps."""
    return F.floor((F.datediff(day, F.lit(dt.date(1970, 1, 1))) + 3) / 7).cast("int")


PERIODS = {"month": month_number, "week": week_number}


def periods(events: DataFrame, day: Column, source_table: str, what: str, period: str) -> DataFrame:
    """Runs of one period each, for the events of ``cust_no``; events without a readable day don't count."""
    number = PERIODS[period](day)
    return events.select(F.lit(source_table).alias("source_table"), F.lit(f"{what}_{period}").alias("continue_key"), tcust().alias("cust_pk"),
                         number.alias("first"), number.alias("last")).where("first is not null and cust_pk is not null")


def merge_runs(runs: DataFrame, more: DataFrame, partitions: int | None = None) -> DataFrame:
    """The runs of both tables, those that overlap or adjoin as one. Merging the same runs again changes nothing.

    With ``partitions`` the runs are sorted in so many tasks. Spark alone goes by their
    size when compressed, a small part of what they take when sorted.
    """
    in_order = Window.partitionBy(*STREAK).orderBy("first", "last")
    so_far = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > so_far + 1, F.lit(True)).cast("int")
    both = runs.unionByName(more)
    if partitions:
        both = both.repartition(partitions, *STREAK)
    return both.distinct().withColumn("_apart", apart).withColumn("_run", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*STREAK, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def current_streaks(runs: DataFrame, as_of) -> DataFrame:
    """A row for the streak table from each customer's runs: the length of the run that reaches the
    latest period ended before ``as_of``, or 0. Later periods don't count yet."""
    day = F.lit(str(as_of)).cast("date")
    latest = F.when(F.col("continue_key").endswith("_week"), week_number(day)).otherwise(month_number(day)) - 1
    length = F.when(F.col("last") >= latest, latest - F.col("first") + 1).otherwise(0)
    return runs.where(F.col("first") <= latest).groupBy(*STREAK).agg(F.max(length).cast("int").alias("current_value")) \
        .withColumn("update_time", day.cast("timestamp"))


def streak_events(deposits: DataFrame, awards: DataFrame, job_log: DataFrame) -> DataFrame:
    """One-period runs of the streaks that rules read: months and weeks with deposits, months with awards."""
    paid_in = deposits.where(F.upper(F.trim("trans_code")).isin(*DEPOSIT_CODES))
    earned = discard_failed_entries(awards, job_log).where(F.col("points_type") == AWARD)
    return periods(paid_in, F.col("trans_dt"), "deposit_flow", "deposit", "month") \
        .unionByName(periods(paid_in, F.col("trans_dt"), "deposit_flow", "deposit", "week")) \
        .unionByName(periods(earned, F.try_to_date("occur_date", "yyyyMMdd"), "point_detail", "award", "month"))


def update_streaks_job(spark: SparkSession, tables_dir: str, as_of: str = "2018-01-01", loaded_until: str = "2017-12-01") -> DataFrame:
    """Streaks as of a day: runs of what was loaded until one day, merged with the rows that came later."""
    flow = read_table(spark, tables_dir, "deposit_flow", ["cust_no", "trans_dt", "trans_code", "load_ts"])
    entries = read_table(spark, tables_dir, "point_detail", ["cust_no", "occur_date", "points_type", "bak2"])
    jobs = read_table(spark, tables_dir, "job_log")
    old = F.coalesce(F.col("load_ts") < F.lit(loaded_until).cast("timestamp_ntz"), F.lit(True))
    posted = F.coalesce(F.col("occur_date") < loaded_until.replace("-", ""), F.lit(True))
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(flow.count() + entries.count()) // TASK_ROWS))
    stored = merge_runs(streak_events(flow.where(old), entries.where(posted), jobs).limit(0),
                        streak_events(flow.where(old), entries.where(posted), jobs), partitions)
    return current_streaks(merge_runs(stored, streak_events(flow.where(~old), entries.where(~posted), jobs), partitions), as_of)


UPDATE_STREAKS_SQL = """
WITH d AS (SELECT trim(cust_no) AS cust_pk, trans_dt AS d FROM deposit_flow WHERE upper(trim(trans_code)) IN ('D001', 'D002')),
a AS (SELECT trim(cust_no) AS cust_pk, CAST(try_strptime(occur_date, '%Y%m%d') AS DATE) AS d FROM point_detail
      WHERE points_type = '0004' AND coalesce(bak2, '') NOT IN (SELECT job_id FROM job_log WHERE result <> '0')),
e AS (SELECT 'deposit_flow' AS source_table, 'deposit_month' AS continue_key, cust_pk, datediff('month', d, DATE '2018-01-01') AS ago FROM d
      UNION SELECT 'deposit_flow', 'deposit_week', cust_pk, datediff('week', date_trunc('week', d), DATE '2018-01-01') FROM d
      UNION SELECT 'point_detail', 'award_month', cust_pk, datediff('month', d, DATE '2018-01-01') FROM a),
r AS (SELECT *, row_number() OVER (PARTITION BY source_table, continue_key, cust_pk ORDER BY ago) AS place
      FROM e WHERE ago >= 1 AND cust_pk IS NOT NULL)
SELECT source_table, continue_key, cust_pk, CAST(count(*) FILTER (ago = place) AS INTEGER) AS current_value,
       TIMESTAMP '2018-01-01' AS update_time
FROM r GROUP BY 1, 2, 3
"""
