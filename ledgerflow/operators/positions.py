"""Global 1-based positions in a sort order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed


def with_position(df: DataFrame, order_col: str, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order_col`` order (unique values).

    The rows are range-partitioned and checkpointed (so partition ids stay put),
    each partition numbers its rows, and a small table of per-partition counts
    gives the offsets. No step holds all rows in one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.repartitionByRange(n, order_col).withColumn("_pid", F.spark_partition_id()))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition, so one task orders them.
    offsets = sizes.select("_pid", (F.sum("_rows").over(Window.orderBy("_pid")) - F.col("_rows")).alias("_offset"))
    w = Window.partitionBy("_pid").orderBy(order_col)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.row_number().over(w)).cast("bigint")).drop("_pid", "_offset"))
