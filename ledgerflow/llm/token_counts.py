"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

The rollup is a folder of committed batches. A batch holds the summed changes of
its documents: plus for an insert, minus for a delete, the difference for a
revised count. Totals are the sum over batches, so nothing is ever recounted.
A batch is known by its id: committing it again changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import default_tokenizer, word_tokens
from ledgerflow.llm.words import slices

KEYS = ["source", "lang", "tokenizer"]
MEASURES = ["documents", "tokens"]
_BATCH = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (its file's name) and ``n_tokens`` of every document.

    A NULL or empty text has no tokens; a NULL source or language stays NULL and is a group of its own.
    """
    path = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(path)
        for batch in batches:
            sizes = [np.diff(encoder.encode(part)[1]) for part in slices(batch.column(3))]
            counts = pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], counts], ["doc_id", "source", "lang", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    version = os.path.basename(path).partition(".")[0]
    return rows.mapInArrow(count, f"doc_id {kind}, source string, lang string, n_tokens long") \
        .withColumn("tokenizer", F.lit(version))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Changes that turn the counted documents ``before`` into those ``after``.

    Both as :func:`count_tokens` returns them. Rows only in ``after`` are inserts,
    rows only in ``before`` deletes, and a document in both is taken out with its
    old count, source and language and put in with its new ones.
    """
    signed = [df.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * F.col("n_tokens")).alias("tokens"))
              for df, sign in ((before, -1), (after, 1)) if df is not None]
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def committed(spark: SparkSession, rollup: str, batch: str) -> bool:
    """Whether the batch has been written whole: Spark's marker file is there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{rollup}/batch={batch}/_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def commit_batch(rollup: str, batch: str, changes: DataFrame) -> bool:
    """Add the changes to the rollup as ``batch``; False if that batch is already in it.

    A commit that stopped half way left no marker and is written anew.
    """
    spark = changes.sparkSession
    if committed(spark, rollup, batch):
        return False
    _summed(changes).write.mode("overwrite").parquet(f"{rollup}/batch={batch}")
    return True


def totals(spark: SparkSession, rollup: str, batches: list[str]) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over the given committed batches.

    Groups whose documents have all been deleted are left out.
    """
    paths = [f"{rollup}/batch={b}" for b in batches if committed(spark, rollup, b)]
    rows = spark.read.schema(_BATCH).parquet(*paths) if paths else spark.createDataFrame([], _BATCH)
    return _summed(rows).where("documents != 0 or tokens != 0")
