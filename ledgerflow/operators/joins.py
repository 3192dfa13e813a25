"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key-only side below this many rows is broadcast; anything larger is left to
# a shuffle join (which adaptive execution may still turn into a broadcast).
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check is one small job (a bounded ``limit`` count), so the broadcast
    never grows with the data past the bound.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def except_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` not in ``right``, columns aligned by name; NULLs
    compare equal (set difference, as SQL EXCEPT)."""
    return left.subtract(right.select(*left.columns))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Concatenate feeds by column name, keeping duplicates."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out
