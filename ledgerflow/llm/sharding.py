"""Shards of near-equal size by a k-d tree over the documents' metadata.

Each node is split where the weight of its documents divides in the ratio of the
leaves on either side, along the dimension in which it is widest. Medians come
from weight histograms over all nodes of a level at once; a value that many
documents share is cut by a hash, so a hot source is spread over several shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

STEPS = 4096  # of a dimension, and of the hash within one step

Cut = tuple[int, int, int]  # dimension, step, hash step: the first that belong to the right side


def _ordered(text: Column) -> Column:
    """A number that sorts as the first six bytes of a text."""
    return F.conv(F.rpad(F.hex(F.substring(F.encode(text, "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("double")


def _by_node(nodes: dict[int, object], kind: str) -> Column:
    """A value for each row by its node; NULL for nodes that aren't listed."""
    return reduce(lambda rest, n: F.when(F.col("node") == n, F.lit(nodes[n])).otherwise(rest), nodes, F.lit(None)).cast(kind)


def _crossing(weights: DataFrame, step: str, targets: dict[int, float]) -> dict[int, tuple[int, float, float]]:
    """For each node the step in which the summed weight passes its target, with the sums before and after it."""
    w = Window.partitionBy("node").orderBy(step)
    summed = weights.withColumn("after", F.sum("size").over(w)).withColumn("before", F.col("after") - F.col("size"))
    found = summed.where(F.col("after") >= _by_node(targets, "double")).groupBy("node") \
        .agg(F.min(F.struct(step, "before", "after")).alias("at"))
    return {r["node"]: tuple(r["at"]) for r in found.collect()}  # one row for each node


def _cuts(rows: DataFrame, dimensions: list[str], leaves: dict[int, int]) -> dict[int, Cut]:
    """Where to split each node that has several leaves."""
    spread = rows.groupBy("node").agg(F.sum("size").alias("size"), *[(F.max(d) - F.min(d)).alias(d) for d in dimensions])
    nodes = {r["node"]: r for r in spread.collect() if leaves[r["node"]] > 1}
    if not nodes:
        return {}
    widest = {n: max(range(len(dimensions)), key=lambda i, r=r: (r[dimensions[i]], -i)) for n, r in nodes.items()}
    targets = {n: r["size"] * (leaves[n] // 2) / leaves[n] for n, r in nodes.items()}
    own = F.element_at(F.array(*dimensions), _by_node(widest, "int") + 1)
    split = rows.where(F.col("node").isin(list(nodes))).withColumn("step", own)
    found = _crossing(split.groupBy("node", "step").agg(F.sum("size").alias("size")), "step", targets)
    at_step = split.where(F.col("step") == _by_node({n: f[0] for n, f in found.items()}, "int"))
    within = _crossing(at_step.groupBy("node", "part").agg(F.sum("size").alias("size")), "part",
                       {n: targets[n] - f[1] for n, f in found.items()})
    cuts = {}
    for n, (part, before, after) in within.items():
        rest = targets[n] - found[n][1]
        cuts[n] = (widest[n], found[n][0], part + (after - rest < rest - before))
    return cuts


def shard_documents(docs: DataFrame, shards: int = 24, dimensions: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each row of ``docs``.

    ``size`` is 8 and the text's UTF-8 bytes; shards get near-equal sums of it.
    Slots count a shard's rows from 0 without gaps. The tree's dimensions are the
    text columns named and the size. NULL metadata sort first, a NULL text counts
    as empty, repeated rows are dealt each, and other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    values = {f"d{i}": F.coalesce(_ordered(F.col(c).cast("string")), F.lit(-1.0)) for i, c in enumerate(dimensions)}
    slim = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       *[v.alias(d) for d, v in values.items()], F.monotonically_increasing_id().alias("row"))
    names = [*values, "d_size"]
    # Row ids are written down with the rows, so every later step deals them alike.
    slim = checkpointed(slim.withColumn("d_size", F.log2("size")).withColumn("hash", F.xxhash64("row", "doc_id")))
    ranges = slim.agg(*[f(d).alias(f"{k}_{d}") for d in names for k, f in (("min", F.min), ("max", F.max))]).first()
    steps = [F.lit(0) if ranges[f"max_{d}"] in (None, ranges[f"min_{d}"]) else
             F.floor((F.col(d) - ranges[f"min_{d}"]) / (ranges[f"max_{d}"] - ranges[f"min_{d}"]) * (STEPS - 1)) for d in names]
    rows = slim.select("doc_id", "size", "text_crc32", "hash", *[s.cast("int").alias(d) for d, s in zip(names, steps)],
                       F.pmod("hash", F.lit(STEPS)).cast("int").alias("part"), F.lit(1).alias("node"))
    leaves, first = {1: shards}, {1: 0}
    while cuts := _cuts(rows, names, leaves):
        right = F.lit(False)
        for n, (d, step, part) in cuts.items():
            own = F.col(names[d])
            right = F.when(F.col("node") == n, (own > step) | ((own == step) & (F.col("part") >= part))).otherwise(right)
            leaves |= {2 * n: leaves[n] // 2, 2 * n + 1: leaves[n] - leaves[n] // 2}
            first |= {2 * n: first[n], 2 * n + 1: first[n] + leaves[n] // 2}
        node = F.when(F.col("node").isin(list(cuts)), F.col("node") * 2 + right.cast("int")).otherwise(F.col("node"))
        rows = checkpointed(rows.withColumn("node", node))
    rows = rows.withColumn("shard", _by_node(first, "int"))
    return with_slots(rows).select("doc_id", "size", "text_crc32", "shard", "slot")


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each ``shard`` from 0 in ``hash`` order, a stretch of hashes at a time."""
    stretches = max(16, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.withColumn("stretch", F.pmod(F.shiftright("hash", 20), F.lit(stretches)).cast("int"))
    counts = rows.groupBy("shard", "stretch").count()
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    own = Window.partitionBy("shard", "stretch").orderBy("hash")
    return rows.withColumn("n", F.row_number().over(own) - 1).join(offsets, ["shard", "stretch"]) \
        .withColumn("slot", (F.col("n") + F.col("offset")).cast("long"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    found = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
