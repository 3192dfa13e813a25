"""Toxicity of whole texts, learned from document labels and traced to sentences.

Multiple-instance learning: each sentence gets a probability from its words, a
document is toxic if any of its sentences is (noisy-or), and only the document's
label is known in training. The sentence scores then show where a text offends.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.sampling import bounded_sample, fold
from ledgerflow.llm.words import PLAIN, Slice, slices, words

PLACES = 1 << 18
#: Labelled documents of each label that the model is fitted on.
SAMPLE = 5000
#: A sentence offends from this probability on.
OFFENDS = 0.5

_BREAKS = np.isin(np.arange(256), list(b".!?\n"))


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Words of a slice by place, where each sentence's begin, and each sentence's row and byte range."""

    places: np.ndarray
    firsts: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def sentences(part: Slice) -> Sentences:
    """Sentences end at ``.``, ``!``, ``?`` or a line's end; those without a word don't count."""
    found = words(part, PLAIN)
    n = len(found.hashes)
    row = np.repeat(np.arange(part.rows), np.diff(found.rows))
    ended = np.concatenate([[0], np.cumsum(_BREAKS[part.data])])[found.starts] + row
    firsts = np.flatnonzero(np.diff(ended, prepend=-1)) if n else np.zeros(0, int)
    places = (found.hashes >> np.uint64(46)).astype(np.int32)
    lasts = np.append(firsts[1:], n)[:len(firsts)] - 1
    return Sentences(places, firsts, row[firsts], found.starts[firsts], found.ends[lasts])


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def _scores(s: Sentences, part: Slice, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Scores of a slice's rows and of their sentences."""
    if not len(s.firsts):
        return np.zeros(part.rows), np.zeros(0)
    z = np.add.reduceat(model.weights[s.places], s.firsts) + model.bias
    return -np.expm1(-np.bincount(s.rows, _softplus(z), part.rows)), _chance(z)


def train(places: np.ndarray, firsts: np.ndarray, rows: np.ndarray, toxic: np.ndarray, weight: np.ndarray,
          turns: int = 100, rate: float = 0.15, shrink: float = 4e-5) -> Model:
    """Fit word weights by Adam on the noisy-or likelihood of the documents' labels.

    ``rows`` are the sentences' documents, ``weight`` the documents' weights.
    Words of fewer than 4 sentences keep weight 0.
    """
    common = np.bincount(places, minlength=PLACES) >= 4
    kept, places = np.unique(np.where(common[places], places, -1), return_inverse=True)
    sizes = np.diff(np.append(firsts, len(places)))
    x, bias = np.zeros(len(kept)), -6.0
    mean, square = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    total = weight.sum()
    for turn in range(1, turns + 1):
        z = np.add.reduceat(x[places], firsts) + bias
        clean = np.exp(-np.bincount(rows, _softplus(z), len(toxic)))  # probability that no sentence is toxic
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-6), 1.0) * weight / total
        slope = pull[rows] * _chance(z)
        step = np.append(np.bincount(places, np.repeat(slope, sizes), len(kept)) + shrink * np.sign(x), slope.sum())
        mean, square = 0.9 * mean + 0.1 * step, 0.99 * square + 0.01 * step**2
        move = rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-7)
        x, bias = x - move[:-1], bias - move[-1]
        if kept[0] < 0:
            x[0] = 0
    weights = np.zeros(PLACES, np.float32)
    weights[kept[kept >= 0]] = x[kept >= 0]
    return Model(weights, float(bias))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most about ``sample`` documents of each label are used and weighted to stand
    for all. Labels that are NULL are ignored; of several labels for a document the
    largest counts. Without labels of both kinds every text gets a score near 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = bounded_sample(known, "toxic", sample, "doc_id")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                s = sentences(part)
                for i in range(part.rows):
                    a, b = np.searchsorted(s.rows, [i, i + 1])
                    if a < b:
                        first, last = s.firsts[a], s.firsts[b] if b < len(s.firsts) else len(s.places)
                        yield pa.RecordBatch.from_pydict({
                            "toxic": pa.array([batch.column(0)[part.first + i].as_py()], pa.int32()), "places": [s.places[first:last].tobytes()],
                            "firsts": [(s.firsts[a:b] - first).astype(np.int32).tobytes()]})

    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text") \
        .mapInArrow(featurize, "toxic int, places binary, firsts binary").collect()  # bounded by the sample
    toxic = np.array([r["toxic"] for r in rows], bool)
    if not toxic.any() or toxic.all():
        return Model(np.zeros(PLACES, np.float32), -20.0)
    places = [np.frombuffer(r["places"], np.int32) for r in rows]
    firsts = [np.frombuffer(r["firsts"], np.int32) for r in rows]
    before = np.cumsum([0, *map(len, places)])
    weight = np.where(toxic, sizes[1] / toxic.sum(), sizes[0] / (~toxic).sum())
    return train(np.concatenate(places), np.concatenate([f + b for f, b in zip(firsts, before)]),
                 np.repeat(np.arange(len(rows)), [len(f) for f in firsts]), toxic, weight)


def assess(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the offending sentences of each row of ``docs``.

    ``offending`` lists ``start``, ``end`` (bytes of the UTF-8 text) and ``score``.
    An empty or NULL text has no sentence and scores 0. Repeated rows are answered
    each; other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                s = sentences(part)
                score, own = _scores(s, part, model)
                bad = np.flatnonzero(own >= OFFENDS)
                start = part.bounds[s.rows[bad]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(s.starts[bad] - start), pa.array(s.ends[bad] - start), pa.array(own[bad].astype(float))], ["start", "end", "score"])
                places = np.searchsorted(s.rows[bad], np.arange(part.rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), pa.array(score.astype(float)), pa.ListArray.from_arrays(pa.array(places), spans)],
                    ["doc_id", "score", "offending"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, score double, offending array<struct<start:bigint,end:bigint,score:double>>")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score 0.5 or more, learned from ``labels``; all columns stay."""
    model = fit(docs, labels)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [_scores(sentences(part), part, model)[0] for part in slices(batch.column(batch.schema.get_field_index("text")))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    found = assess(docs, fit(docs, labels.where(fold(F.col("doc_id"), 5) != 0)))
    return found.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
