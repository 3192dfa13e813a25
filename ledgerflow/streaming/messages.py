"""Key/value message streams: consume and decode, publish, and preview.

Messages are (key binary, value binary) rows, as a Kafka source delivers them;
the same code runs on a folder of message files. Positions are committed in the
query's checkpoint, so a restart neither loses nor repeats messages with an
idempotent file sink. Messages that a producer sent twice can be dropped by
content, with the time they were sent (:func:`without_repeats`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "key binary, value binary"
TIMED_SCHEMA = f"{MESSAGE_SCHEMA}, timestamp timestamp"


def decode(messages: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text; invalid byte sequences become U+FFFD."""
    return messages.select(F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
                           F.make_valid_utf8(F.col("value").cast("string")).alias("value"))


def read_messages(spark: SparkSession, path_or_servers: str, fmt: str = "parquet", topic: str | None = None,
                  files_per_trigger: int | None = None, timed: bool = False) -> DataFrame:
    """A message stream from a folder of message files, or from Kafka
    (``fmt='kafka'``, ``path_or_servers`` the bootstrap servers). ``timed`` messages
    keep the ``timestamp`` at which they were sent."""
    if fmt == "kafka":
        return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", path_or_servers)
                .option("subscribe", topic).load().select("key", "value", *["timestamp"] * timed))
    reader = spark.readStream.format(fmt).schema(TIMED_SCHEMA if timed else MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path_or_servers)


def without_repeats(stream: DataFrame, within: str) -> DataFrame:
    """Timed messages without those that repeat the key and value of an earlier one sent less than ``within`` before.

    Each message is remembered by a digest until the newest message is more than ``within``
    younger; the memory is part of the checkpoint, so repeats across a restart are found too.
    A message that arrives later than that is dropped, since nothing tells any more whether it
    is a repeat; the query's progress counts such rows as ``numRowsDroppedByWatermark``.
    """
    sizes = F.concat_ws(" ", *[F.coalesce(F.length(c), F.lit(-1)).cast("string") for c in ("key", "value")], F.lit(""))
    content = F.concat(F.encode(sizes, "UTF-8"), *[F.coalesce(c, F.lit(b"")) for c in ("key", "value")])
    return stream.withColumn("_digest", F.sha2(content, 256)).withWatermark("timestamp", within) \
        .dropDuplicatesWithinWatermark(["_digest"]).drop("_digest")


def consume(stream: DataFrame, output_path: str, checkpoint: str, available_now: bool = True,
            repeats_within: str | None = None):
    """Decode the stream into a Parquet folder; the checkpoint holds the position.

    With ``repeats_within``, such as ``"1 hour"``, timed messages pass :func:`without_repeats` first."""
    if repeats_within:
        stream = without_repeats(stream, repeats_within)
    writer = (decode(stream).writeStream.format("parquet").option("path", output_path)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def time_messages(events: DataFrame, key: str = "event_id", ts: str = "ts") -> DataFrame:
    """One message per row: key = the id as decimal text, value = the time as
    HH:mm:ss (24-hour, session time zone) in UTF-8 bytes."""
    return events.select(F.col(key).cast("string").alias("key"),
                         F.encode(F.date_format(F.col(ts), "HH:mm:ss"), "UTF-8").alias("value"))


def publish(messages: DataFrame, target: str, checkpoint: str, fmt: str = "parquet", topic: str | None = None,
            available_now: bool = True):
    """Write a message stream to a folder (or to Kafka with ``fmt='kafka'``,
    ``target`` the bootstrap servers)."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if fmt == "kafka":
        writer = writer.format("kafka").option("kafka.bootstrap.servers", target).option("topic", topic)
    else:
        writer = writer.format(fmt).option("path", target)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def preview(stream: DataFrame, n: int, order_by: str, output_path: str | None = None, checkpoint: str | None = None,
            console: bool = False, available_now: bool = True):
    """Show (console) or keep (``output_path``) the first ``n`` rows of each
    micro-batch by ``order_by``: a top-k per batch, never the whole batch."""

    def show(batch: DataFrame, batch_id: int) -> None:
        head = batch.orderBy(order_by).limit(n).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if console:
            head.show(n, truncate=80)
        if output_path:
            head.write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(show)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
