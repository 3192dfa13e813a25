"""Training rows and bounded samples of them, chosen by hash so that every run agrees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, 0 to ``folds - 1``; a row without an id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def bounded_sample(rows: DataFrame, group: str, most: int, *keys: str) -> DataFrame:
    """About ``most`` rows of each group, all of a smaller group, picked by a hash of ``keys``.

    Groups are few: their sizes travel through the driver.
    """
    sizes = {r[group]: r["count"] for r in rows.groupBy(group).count().collect()}
    share = F.lit(1.0)
    for value, size in sizes.items():
        if size > most:
            share = F.when(F.col(group) == value, most / size).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) < share * (1 << 30))
