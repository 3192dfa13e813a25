"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import gc
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew
# splitting, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerflow") -> SparkSession:
    """A local session configured like the cluster jobs expect (tests, benchmarks)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def scale_conf(input_bytes: int, cores: int, partition_bytes: int = 256 << 20,
               max_partitions: int = 65536, broadcast_bytes: int = 64 << 20) -> dict[str, str]:
    """SQL settings for a cluster run, sized from the bytes the jobs read.

    File splits and shuffle partitions aim at ``partition_bytes`` each (never
    fewer than two waves over ``cores``; at most ``max_partitions``, beyond which
    partitions grow and sorts spill instead of the scheduler drowning in tasks).
    Adaptive execution merges partitions that turn out small after filters and
    partial aggregation and splits partitions of hot keys above the same size.
    Spark broadcasts a join side on its own only below ``broadcast_bytes``; the
    library's explicit broadcasts carry their own row-count check.
    """
    parts = min(max_partitions, max(2 * cores, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Set runtime SQL settings (such as :func:`scale_conf`) on a running session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the configured checkpoint folder. A local session without one takes a fresh
    temporary folder; on a cluster, whose machines share no such folder, that is an error."""
    value = checkpoint_dir(spark)
    if value is None:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        value = tempfile.mkdtemp(prefix="ledgerflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def checkpointed(df):
    """``df`` materialized in the shared checkpoint folder (lineage cut), so a
    lost executor never forces its recomputation and later reuse reads it once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt(df, partitions: int, key: str):
    """``df`` checkpointed in partitions by ``key``, so later groupings by it need no shuffle.

    Spark remembers the partitioning only of plans that are not adaptive.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return checkpointed(df.repartition(partitions, key))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark drop the shuffle files of plans that nothing refers to any more.

    It does so only when its driver collects garbage, which may be long after a
    large step is checkpointed.
    """
    gc.collect()
    spark._jvm.System.gc()
