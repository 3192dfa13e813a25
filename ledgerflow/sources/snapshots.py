"""Dataset snapshots on a file system: replace, and read-or-build."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import ensure_checkpoint_dir


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the dataset at ``path`` (the caller never reads it in the same plan)."""
    df.write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a snapshot; None when it does not exist (any other error is raised)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_or_build(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the snapshot at ``path``; if it does not exist, build it, write it and read it back."""
    df = read_snapshot(spark, path)
    if df is None:
        write_snapshot(build(), path)
        df = spark.read.parquet(path)
    return df


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written to a new staging folder and read back; the folder goes when the block ends.

    After an error it stays, so that nothing computed is lost.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/staging-{uuid.uuid4().hex}"
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
