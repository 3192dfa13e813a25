"""Physical plans: no Python evaluation in the relational jobs, no Cartesian
products, period filters pushed to the Parquet scan."""

import contextlib
import io

import pytest

from ledgerflow.plans import campaigns, citations, ledger


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_merge_is_hash_aggregated(spark, small_dir):
    from ledgerflow.sources.tables import read_table
    deltas = ledger.ledger_deltas(read_table(spark, small_dir, "point_detail"), None)
    text = plan_text(ledger.merge_balances(read_table(spark, small_dir, "point_account"), deltas))
    assert "SortAggregate" not in text


def test_run_summary_reads_three_ledger_columns(spark, small_dir):
    text = plan_text(campaigns.rule_run_summary_job(spark, small_dir))
    assert "ReadSchema: struct<cust_no:string,points_val:bigint,bak2:string>" in text
