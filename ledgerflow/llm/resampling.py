"""Documents drawn so that their words resemble a target corpus, by importance resampling.

A regular expression with overlapping matches reads every n-gram of a text, which
falls into a bucket by its CRC. Buckets that the target uses more than the corpus
add to a document's weight. Adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import PLAIN, slices
from ledgerflow.operators.positions import with_position
from ledgerflow.session import checkpointed

NGRAMS = 1
BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024

#: Small letters for A-Z and a space for every byte that belongs to no word.
_PLAIN_TEXT = bytes(ord(chr(b).lower()) if b < 128 and PLAIN[b] else b if PLAIN[b] else 32 for b in range(256))
_SPACES = regex.compile(rb"  +")


def ngram_pattern(size: int) -> regex.Pattern:
    """``size`` words joined by single spaces, from a word's first byte to a word's last."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (size - 1))


def _scanner(ngrams: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    patterns = [ngram_pattern(n) for n in range(1, ngrams + 1)]
    kind = np.min_scalar_type(buckets - 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                data, words, found = part.data.tobytes().translate(_PLAIN_TEXT), [], []
                for start, end in zip(part.bounds[:-1], part.bounds[1:]):
                    text = _SPACES.sub(b" ", data[start:end])
                    own = [np.fromiter((zlib.crc32(m[0]) % buckets for m in p.finditer(text, overlapped=True)), kind) for p in patterns]
                    words.append(len(own[0]))
                    found.append(np.concatenate(own).tobytes())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows), pa.array(words, pa.int64()),
                                                  pa.array(found, pa.large_binary()).cast(pa.binary())], ["doc_id", "n_words", "features"])

    return scan


def hashed_features(docs: DataFrame, ngrams: int = NGRAMS, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``features``, the bucket numbers of all n-grams of one to ``ngrams`` words."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(_scanner(ngrams, buckets), "doc_id long, n_words long, features binary")


def _numbers(features: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket numbers of a batch one after the other, and where each row's begin."""
    kind = np.min_scalar_type(buckets - 1)
    _, offsets, data = features.buffers()
    bounds = np.frombuffer(offsets, np.int32)[features.offset:features.offset + len(features) + 1] // kind.itemsize
    values = np.frombuffer(data, kind, count=bounds[-1]) if data is not None and bounds[-1] else np.zeros(0, kind)
    return values[bounds[0]:], bounds - bounds[0]


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall into each bucket. Tasks send one row a bucket, however much they read."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch.column(0), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and the corpus, rounded down."""
    size = float(len(corpus))
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, bounds = _numbers(batch.column(2), len(gains))
            sums = np.concatenate([[0], np.cumsum(gains[numbers])])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.diff(bounds).astype(np.int64)), pa.array(np.diff(sums[bounds]))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a standard Gumbel draw that depends only on the id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(-1000 * F.log(-F.log(share)))


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, ngrams: int = NGRAMS, buckets: int = BUCKETS,
                        least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of each row of ``docs``.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred
    are drawn: those with the highest scores, ties going to smaller ids. They are
    numbered from 1; ``rank`` is NULL for all others. NULL and empty texts have no
    features and weight 0. Repeated rows are answered and drawn each; rows without an
    id share one draw of noise. Other columns are ignored. ``target`` needs ``text``.
    """
    features = checkpointed(hashed_features(docs, ngrams, buckets))
    wanted = hashed_features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), ngrams, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    scored = _weigh(features, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    enough = features.where(F.col("n_words") >= least_words).count()
    order = F.struct((-F.col("score")).alias("score"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    ranked = with_position(scored.where(F.col("n_words") >= least_words).withColumn("order", order), "order", "rank") \
        .withColumn("rank", F.when(F.col("rank") <= percent * enough // 100, F.col("rank")))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(rest.select(columns))


def drawn_documents(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The rows of ``docs`` whose ids :func:`importance_resample` draws."""
    drawn = importance_resample(docs, target, **options).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi")


def document_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and a tenth drawn by it."""
    return importance_resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
