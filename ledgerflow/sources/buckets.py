"""Datasets stored in buckets by key, so that joins on the key need not shuffle them.

The files alone don't tell Spark that they are buckets. Both functions therefore
register the dataset in the session's catalog under a name that follows from its path.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def _table(path: str) -> str:
    return f"buckets_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def write_buckets(df: DataFrame, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Write ``df`` to a new location, each key in one of ``buckets`` sorted buckets, and read it back.

    Rows that come from a join on the same keys with equally many buckets are in
    place already and are written without a shuffle.
    """
    df.write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys).option("path", path).mode("errorifexists").saveAsTable(_table(path))
    return df.sparkSession.table(_table(path))


def read_buckets(spark: SparkSession, path: str, keys: list[str], buckets: int) -> DataFrame:
    """A dataset that :func:`write_buckets` wrote with these keys and buckets, in this or another session."""
    if not spark.catalog.tableExists(_table(path)):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        by = ", ".join(f"`{k}`" for k in keys)
        spark.sql(f"CREATE TABLE {_table(path)} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")
    return spark.table(_table(path))
