import datetime as dt
from decimal import Decimal

from ledgerflow.plans.conform import ColumnSpec, conform


def test_violations_defaults_and_comments(spark):
    spec = [ColumnSpec("id", "varchar", 3, nn=True, pk=True, comment="id"),
            ColumnSpec("amt", "decimal(18,2)", nn=True, default="0"),
            ColumnSpec("code", "varchar", 2, default="XY")]
    rows = [("a", None, None), ("b", Decimal("1.00"), "abc"), ("b", Decimal("2.00"), "z "), ("dddd", None, "q"),
            (None, Decimal("3.00"), "q")]
    res = conform(spark.createDataFrame(rows, "id string, amt decimal(18,2), code string"), spec, key="id")
    got = sorted((r.id or "", r.column_name, r.reason) for r in res.violations.collect())
    assert got == [("", "id", "null"), ("b", "code", "too_long"), ("b", "id", "duplicate_key"),
                   ("b", "id", "duplicate_key"), ("dddd", "id", "too_long")]
    ok = res.rows.collect()
    assert [(r.id, r.amt, r.code) for r in ok] == [("a", Decimal("0.00"), "XY")]
    assert res.rows.schema["id"].metadata == {"comment": "id"}
