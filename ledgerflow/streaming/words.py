"""Word counts per micro-batch of a text message stream.

Counts never accumulate across batches: each batch is counted on its own in
``foreachBatch`` and written under its batch id, replacing any earlier write of
the same batch (a restart after a failure replays the batch idempotently). A
streaming ``groupBy`` would instead keep running totals in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def word_counts(messages: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of each word, words split on single spaces only (newlines and
    tabs stay inside words, empty tokens count); case and Unicode kept as is."""
    words = messages.select(F.explode(F.split(F.col(text), " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def read_message_files(spark: SparkSession, path: str, fmt: str = "json", schema: str = "value string",
                       files_per_trigger: int | None = 1) -> DataFrame:
    """A folder of message files as a stream (oldest file first)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def stream_word_counts(stream: DataFrame, output_path: str, checkpoint: str, text: str = "value",
                       available_now: bool = True):
    """Start the per-batch word count; each batch goes to ``<output>/batch_id=<id>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (word_counts(batch, text).write.mode("overwrite")
         .parquet(f"{output_path}/batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """All batches' counts: batch_id, word, count."""
    df = spark.read.parquet(output_path)
    return df.select(F.col("batch_id").cast("bigint").alias("batch_id"), "word", "count")
