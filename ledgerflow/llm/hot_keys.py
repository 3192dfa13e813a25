"""Joins with a table of unique keys, of which a few may match a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most keys that are sent to every task.
MOST_KEYS = 100_000


def looked_up(rows: DataFrame, table: DataFrame, on: list[str], uses: str) -> DataFrame:
    """``rows`` with the columns of ``table`` (one row a key), NULL where it lacks the key.

    ``uses`` is a column of ``table`` that no key's number of rows exceeds. Keys used
    by more than a ``MOST_KEYS``-th of all uses, so fewer than that, are broadcast;
    rows with other keys are shuffled.
    """
    least = (table.agg(F.sum(uses)).first()[0] or 0) / MOST_KEYS
    common = F.broadcast(table.where(F.col(uses) > max(least, 1000)))
    rare = rows.join(common.select(on), on, "left_anti")
    return rows.join(common, on).unionByName(rare.join(table, on, "left")).drop(uses)
