"""Customers' points over time: monthly statements, expiry and redemption.

Balances are kept in buckets, one per validity date ('99999999' never ends).
Functions return new tables and ledger entries; the caller writes them, the
ledger before the balances.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.periods import as_date_col
from ledgerflow.functions.scoring import DEDUCTION, entry_id
from ledgerflow.plans.ledger import (BALANCE_COLUMNS, append_once, complete_entries, discard_failed_entries, finished_job,
                                     merge_balances, tcust)
from ledgerflow.sources.tables import read_table

NEVER = "99999999"


@dataclass
class Withdrawal:
    """Points taken out of balance buckets by one run."""
    entries: DataFrame   # ledger entries, one per withdrawal from a bucket
    balances: DataFrame  # the whole new balance table
    jobs: DataFrame      # the run's job-log row


def points_statement(ledger: DataFrame, job_log: DataFrame) -> DataFrame:
    """Opening total, points earned, points deducted and closing total of every customer and
    month, from the customer's first entry to the latest month of the ledger.

    Entries of failed jobs don't count. They are summed per customer and month before
    anything else, so a customer's window holds one row per month."""
    entries = discard_failed_entries(ledger, job_log).select(
        tcust().alias("cust_no"), F.to_date(F.substring("occur_date", 1, 6), "yyyyMM").alias("_month"), "points_val")
    active = entries.groupBy("cust_no", "_month").agg(
        F.sum(F.greatest("points_val", F.lit(0))).alias("earned"),
        F.sum(F.least("points_val", F.lit(0))).alias("deducted"))
    by_month = Window.partitionBy("cust_no").orderBy("_month")
    latest = entries.select(F.max("_month")).scalar()
    until = F.coalesce(F.add_months(F.lead("_month").over(by_month), -1), latest)
    # A month with entries stands for itself and for the quiet months after it.
    months = active.select("*", F.sum(F.col("earned") + F.col("deducted")).over(by_month).alias("closing"),
                           until.alias("_until")) \
        .select("*", F.posexplode(F.sequence("_month", "_until", F.expr("interval 1 month"))).alias("_quiet", "_day"))
    busy = F.col("_quiet") == 0
    earned = F.when(busy, F.col("earned")).otherwise(F.lit(0))
    deducted = F.when(busy, F.col("deducted")).otherwise(F.lit(0))
    return months.select("cust_no", F.date_format("_day", "yyyyMM").alias("month"),
                         (F.col("closing") - earned - deducted).alias("opening"), earned.alias("earned"),
                         deducted.alias("deducted"), "closing")


def has_passed(validity: Column, as_of) -> Column:
    """Whether a validity date lies before ``as_of``; text that is no date never passes."""
    day = F.when(validity.rlike("^[0-9]{8}$"), F.try_to_date(validity, "yyyyMMdd"))
    return F.coalesce(day < as_date_col(as_of), F.lit(False))


def withdrawal_entries(taken: DataFrame, as_of, job_id: str, remark: str, *key: str) -> DataFrame:
    """Ledger entries for ``taken`` (cust_no, validity, points_val); ids follow from the job and ``key``."""
    keyed = taken.select("cust_no", "validity", "points_val", F.lit(DEDUCTION).alias("points_type"),
                         entry_id(F.lit(job_id), *[F.col(k) for k in key]).alias("sys_serial_no"))
    return complete_entries(keyed, as_of, job_id, remark)


def expire_buckets(balances: DataFrame, as_of, job_id: str) -> Withdrawal:
    """Set every bucket whose validity date has passed to zero, with one entry for each of its rows.

    A bucket is good on its last day. Expiring again finds only zeros and adds nothing."""
    gone = has_passed(F.col("validity"), as_of) & (F.col("points_val") != 0)
    same = Window.partitionBy(tcust(), "validity").orderBy("cust_no", "points_val")  # rows of one bucket get ids of their own
    expired = balances.where(gone).select("cust_no", "validity", (-F.col("points_val")).alias("points_val"),
                                          tcust().alias("_customer"), F.row_number().over(same).alias("_place"))
    left = balances.withColumn("points_val", F.when(gone, F.lit(0).cast("bigint")).otherwise(F.col("points_val")))
    return Withdrawal(withdrawal_entries(expired, as_of, job_id, "expired", "_customer", "validity", "_place"), left,
                      finished_job(balances.sparkSession, job_id, "expiry", as_of))


def payments(balances: DataFrame, requests: DataFrame, as_of) -> DataFrame:
    """What each bucket pays to each redemption request, earliest expiry first.

    ``requests`` holds request_id, cust_no, amount, occur_date and occur_time, and a customer's
    requests are served in the order of date, time and id. What stays unpaid is a row with NULL
    validity. Buckets and requests are laid end to end on one scale of points per customer;
    where they overlap, the bucket pays. Requests are summed by day first, so that a customer
    with very many is spread over their days."""
    ends = Window.partitionBy("cust_no").orderBy(F.col("validity") == NEVER, "validity")
    buckets = (balances.where(~has_passed(F.col("validity"), as_of))
               .groupBy(tcust().alias("cust_no"), "validity").agg(F.sum("points_val").alias("_points"))
               .where(F.col("_points") > 0).withColumn("_end", F.sum("_points").over(ends))
               .groupBy("cust_no").agg(F.sort_array(F.collect_list(F.struct("_end", "_points", "validity"))).alias("_buckets"),
                                       F.sum("_points").alias("_funds")))
    asked = requests.select("request_id", tcust().alias("cust_no"), "amount", "occur_date", "occur_time")
    before = Window.partitionBy("cust_no").orderBy("occur_date")
    days = (asked.groupBy("cust_no", "occur_date").agg(F.sum("amount").alias("_day"))
            .withColumn("_earlier", F.sum("_day").over(before) - F.col("_day")).drop("_day")
            .join(buckets, "cust_no", "left"))
    within = Window.partitionBy("cust_no", "occur_date").orderBy("occur_time", "request_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("_end")
    start = end - F.col("amount")
    placed = (asked.withColumn("_upto", F.sum("amount").over(within)).join(days, ["cust_no", "occur_date"])
              .withColumn("_end", F.col("_earlier") + F.col("_upto")))
    paid = F.transform(F.coalesce("_buckets", F.array().cast("array<struct<_end:bigint,_points:bigint,validity:string>>")),
                       lambda b: F.struct(b["validity"].alias("validity"),
                                          (F.least(end, b["_end"]) - F.greatest(start, b["_end"] - b["_points"]))
                                          .alias("points")))
    unpaid = F.struct(F.lit(None).cast("string").alias("validity"),
                      (end - F.greatest(start, F.coalesce("_funds", F.lit(0)))).alias("points"))
    return placed.select("request_id", "cust_no", F.inline(F.concat(paid, F.array(unpaid)))).where(F.col("points") > 0)


def redeem_points(balances: DataFrame, paid: DataFrame, as_of, job_id: str) -> Withdrawal:
    """Take the :func:`payments` out of the balances, with one ledger entry per paying bucket."""
    taken = paid.where(F.col("validity").isNotNull()).withColumn("points_val", -F.col("points"))
    sums = taken.groupBy("cust_no", "validity").agg(F.sum("points_val").alias("points_val"),
                                                    F.lit(None).cast("string").alias("cust_name"))
    return Withdrawal(withdrawal_entries(taken, as_of, job_id, "redeemed", "request_id", "validity"),
                      merge_balances(balances, sums, names_from_deltas=False).select(*BALANCE_COLUMNS),
                      finished_job(balances.sparkSession, job_id, "redemption", as_of))


def commit_withdrawal(found: Withdrawal, ledger_path: str, job_log_path: str, balances_path: str) -> None:
    """Append the entries and the job, each id once, then write the balances to a new location.

    After a stop, the same run on the old balances completes what is missing."""
    append_once(found.entries, ledger_path)
    append_once(found.jobs, job_log_path, "job_id")
    found.balances.write.mode("errorifexists").parquet(balances_path)


# --------------------------------------------------------------------------- table-level jobs

def points_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points_statement(read_table(spark, tables_dir, "point_detail"), read_table(spark, tables_dir, "job_log"))


def expire_buckets_job(spark: SparkSession, tables_dir: str, as_of: str = "2018-01-01") -> DataFrame:
    """The expiry entries of one day."""
    return expire_buckets(read_table(spark, tables_dir, "point_account"), as_of, f"expiry-{as_of}").entries


# --------------------------------------------------------------------------- SQL statements the tests compare with

POINTS_STATEMENT_SQL = """
WITH e AS (SELECT trim(cust_no) AS cust_no, substr(occur_date, 1, 6) AS month, points_val FROM point_detail
           WHERE bak2 NOT IN (SELECT job_id FROM job_log WHERE result <> '0')),
months AS (SELECT strftime(unnest(generate_series(min(strptime(month || '01', '%Y%m%d')),
                                                  max(strptime(month || '01', '%Y%m%d')), INTERVAL 1 MONTH)), '%Y%m') AS month
           FROM e),
grid AS (SELECT f.cust_no, m.month FROM (SELECT cust_no, min(month) AS start FROM e GROUP BY 1) f
         JOIN months m ON m.month >= f.start),
s AS (SELECT cust_no, month, coalesce(sum(greatest(points_val, 0)), 0) AS earned,
             coalesce(sum(least(points_val, 0)), 0) AS deducted
      FROM grid LEFT JOIN e USING (cust_no, month) GROUP BY 1, 2),
c AS (SELECT *, sum(earned + deducted) OVER (PARTITION BY cust_no ORDER BY month) AS closing FROM s)
SELECT cust_no, month, CAST(closing - earned - deducted AS BIGINT) AS opening, CAST(earned AS BIGINT) AS earned,
       CAST(deducted AS BIGINT) AS deducted, CAST(closing AS BIGINT) AS closing
FROM c
"""
