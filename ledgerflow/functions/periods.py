"""Rule-cycle calendars: data periods, due cycles, weekday shards and expiry buckets.

All functions take a date Column, so the same expression serves a literal run
date (folded to constants by the optimizer, which keeps period filters pushed
down to the scan) and a whole column of run dates (period tables, backfills).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAILY, WEEKLY, MONTHLY, QUARTERLY, HALF_YEARLY, YEARLY = "1", "2", "3", "4", "5", "6"
CYCLES = (DAILY, WEEKLY, MONTHLY, QUARTERLY, HALF_YEARLY, YEARLY)
TUESDAY = 3  # dayofweek numbering: Sunday 1 ... Saturday 7


def as_date_col(value) -> Column:
    """A Column for a run date given as Column, date, 'yyyy-MM-dd' or 'yyyyMMdd'."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(parse_date(value))


def parse_date(text: str) -> dt.date:
    text = text.strip()
    if "-" in text:
        return dt.date.fromisoformat(text)
    return dt.datetime.strptime(text, "%Y%m%d").date()


def _half_start(d: Column) -> Column:
    return F.make_date(F.year(d), F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(7)), F.lit(1))


def period_start_end(run_date, cycle: str, quarter: str = "current") -> tuple[Column, Column]:
    """First and last day (both included) of the data period of ``cycle`` for ``run_date``.

    1 the day before; 2 the Monday-to-Sunday week before the run date's week;
    3 the previous month; 4 the quarter containing the run date (``quarter='previous'``
    gives the quarter before it); 5 the previous half-year; 6 the previous year.
    """
    r = as_date_col(run_date)
    cycle = str(cycle).strip()
    if cycle == DAILY:
        d = F.date_sub(r, 1)
        return d, d
    if cycle == WEEKLY:
        monday = F.trunc(r, "week")
        return F.date_sub(monday, 7), F.date_sub(monday, 1)
    if cycle == MONTHLY:
        first = F.trunc(r, "month")
        return F.add_months(first, -1), F.date_sub(first, 1)
    if cycle == QUARTERLY:
        first = F.trunc(r, "quarter")
        if quarter == "previous":
            return F.add_months(first, -3), F.date_sub(first, 1)
        return first, F.date_sub(F.add_months(first, 3), 1)
    if cycle == HALF_YEARLY:
        first = _half_start(r)
        return F.add_months(first, -6), F.date_sub(first, 1)
    if cycle == YEARLY:
        y = F.year(r) - 1
        return F.make_date(y, F.lit(1), F.lit(1)), F.make_date(y, F.lit(12), F.lit(31))
    raise ValueError(f"unknown rule cycle {cycle!r}")


def period_case(run_date: Column, cycle: Column, quarter: str = "current") -> tuple[Column, Column]:
    """Period bounds for a column of cycles (one CASE per bound)."""
    start = None
    end = None
    for c in CYCLES:
        s, e = period_start_end(run_date, c, quarter)
        start = F.when(cycle == c, s) if start is None else start.when(cycle == c, s)
        end = F.when(cycle == c, e) if end is None else end.when(cycle == c, e)
    return start, end


def weekday_shard(day) -> Column:
    """Two-digit weekday code of a day: Sunday '01' ... Saturday '07'."""
    return F.lpad(F.dayofweek(as_date_col(day)).cast("string"), 2, "0")


def shard_for_run(run_date) -> Column:
    """The shard holding the data of the day before ``run_date``."""
    return weekday_shard(F.date_sub(as_date_col(run_date), 1))


def due_cycles(day: Column, weekly_on: int = TUESDAY) -> Column:
    """Array of cycles that fire on ``day``: daily always, weekly on ``weekly_on``
    (dayofweek numbering, Tuesday by default), the others on the first day of their period."""
    first = F.dayofmonth(day) == 1
    m = F.month(day)
    flags = [
        F.lit(DAILY),
        F.when(F.dayofweek(day) == weekly_on, F.lit(WEEKLY)),
        F.when(first, F.lit(MONTHLY)),
        F.when(first & m.isin(1, 4, 7, 10), F.lit(QUARTERLY)),
        F.when(first & m.isin(1, 7), F.lit(HALF_YEARLY)),
        F.when(first & (m == 1), F.lit(YEARLY)),
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def expiry_bucket(as_of, years: int) -> Column:
    """Balance bucket: 31 December of ``year(as_of) + years``, or '99999999' (never expires) for -1."""
    if int(years) == -1:
        return F.lit("99999999")
    return F.concat((F.year(as_date_col(as_of)) + F.lit(int(years))).cast("string"), F.lit("1231"))


def as_day(col: Column, col_type: str = "date") -> Column:
    """The day of a date, timestamp or text column ('yyyyMMdd' or 'yyyy-MM-dd'); NULL for other text."""
    if col_type == "string":
        return F.coalesce(F.try_to_date(col, "yyyyMMdd"), F.try_to_date(col, "yyyy-MM-dd"))
    return col if col_type == "date" else col.cast("date")


def in_period(col: Column, start: Column, end: Column, col_type: str = "date") -> Column:
    """``start <= col <= end`` with the bounds typed like the column, so the
    predicate reaches the Parquet scan when ``col`` is a bare column."""
    if col_type in ("timestamp", "timestamp_ntz"):
        return (col >= start.cast(col_type)) & (col < F.date_add(end, 1).cast(col_type))
    if col_type == "string":
        return as_day(col, col_type).between(start, end)
    return col.between(start, end)
