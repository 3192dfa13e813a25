"""Customer streaks: consecutive months with qualifying transactions, and a
gate that selects customers whose stored streak passes a threshold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.conditions import compare_number


def monthly_streaks(facts: DataFrame, as_of_month: str, source_table: str, continue_key: str,
                    customer: str = "cust_no", date: str = "trans_dt") -> DataFrame:
    """The streak table: for each customer whose qualifying months run up to
    ``as_of_month`` ('yyyy-MM'), the number of consecutive months in that run.

    Months are reduced to distinct (customer, month) first, so the window that
    finds runs (gaps and islands) sees at most one row per month.
    """
    month_no = F.year(date) * 12 + F.month(date) - 1
    months = facts.select(F.trim(customer).alias("cust_pk"), month_no.alias("m")).distinct()
    w = Window.partitionBy("cust_pk").orderBy("m")
    runs = months.withColumn("grp", F.col("m") - F.row_number().over(w)).groupBy("cust_pk", "grp").agg(
        F.count(F.lit(1)).alias("current_value"), F.max("m").alias("last_m"))
    y, mo = (int(x) for x in as_of_month.split("-"))
    target = y * 12 + mo - 1
    return runs.where(F.col("last_m") == target).select(
        F.lit(source_table).alias("source_table"), F.lit(continue_key).alias("continue_key"), "cust_pk",
        F.col("current_value").cast("bigint").alias("current_value"),
        F.lit(dt.datetime(y, mo, 1)).alias("update_time"))


def streak_gate(streaks: DataFrame, source_table: str, continue_key: str, comparator: str,
                threshold) -> DataFrame:
    """Customers whose stored streak for the source and key passes the threshold."""
    s = streaks.where((F.col("source_table") == source_table) & (F.col("continue_key") == continue_key))
    return s.where(F.coalesce(compare_number(F.col("current_value"), comparator, str(threshold)), F.lit(False))) \
        .select(F.col("cust_pk").alias("cust_no"), "current_value")


def streak_gate_job(spark, tables_dir: str, as_of_month: str = "2017-12", threshold: int = 3) -> DataFrame:
    """Customers with deposits (code D001) in at least ``threshold`` consecutive
    months up to ``as_of_month``."""
    from ledgerflow.sources.tables import read_table
    deposits = read_table(spark, tables_dir, "deposit_flow", ["cust_no", "trans_dt", "trans_code"]) \
        .where(F.trim("trans_code") == "D001")
    streaks = monthly_streaks(deposits, as_of_month, "deposit_flow", "monthly_deposit")
    return streak_gate(streaks, "deposit_flow", "monthly_deposit", ">=", threshold)


STREAK_GATE_SQL = """
WITH m AS (SELECT DISTINCT trim(cust_no) AS cust_pk, year(trans_dt) * 12 + month(trans_dt) - 1 AS m
           FROM deposit_flow WHERE trim(trans_code) = 'D001'),
g AS (SELECT cust_pk, m, m - row_number() OVER (PARTITION BY cust_pk ORDER BY m NULLS FIRST) AS grp FROM m),
r AS (SELECT cust_pk, count(*) AS n, max(m) AS last_m FROM g GROUP BY cust_pk, grp)
SELECT cust_pk AS cust_no, n AS current_value FROM r WHERE last_m = 2017 * 12 + 11 AND n >= 3
"""
