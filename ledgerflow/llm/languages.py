"""Language of whole texts by the nearest of several centroids per language.

A text is the TF-IDF vector of its letter trigrams, hashed into a fixed number of
places and scaled to length one. Each language's sample is clustered into a few
centroids, and a text takes the language of the centroid with the largest cosine.
A text further from it than almost all of the sample is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.sampling import bounded_sample, fold
from ledgerflow.llm.words import Slice, slices

PLACES = 4096
#: Documents per language that the centroids are fitted on; document frequencies cover all.
SAMPLE = 1500
CENTROIDS = 4
UNKNOWN = "und"

_SLICE = {"size": 2 << 20, "most_rows": 512}

# Small letters and all non-ASCII bytes stand for themselves, all else for a blank.
_LETTERS = np.array([b if b >= 128 or chr(b).islower() else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)


class Model(NamedTuple):
    languages: list[str]      # of each centroid, the commonest language first
    centroids: np.ndarray     # one per row, of length one
    weights: np.ndarray       # inverse document frequencies
    least: np.ndarray         # cosine below which a text is rejected


def trigram_counts(part: Slice) -> np.ndarray:
    """Hashed trigram counts of each row of a slice, runs of blanks left out."""
    rows, data = part.rows, _LETTERS[part.data]
    counts = np.zeros((rows, PLACES), np.float32)
    if len(data) < 3:
        return counts
    a, b, c = data[:-2], data[1:-1], data[2:]
    place = ((a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA6B) ^ c * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)) >> np.uint32(20)
    row = np.repeat(np.arange(rows), np.diff(part.bounds))
    good = (row[:-2] == row[2:]) & (b != 32)
    flat = np.bincount(row[:-2][good] * PLACES + place[good], minlength=rows * PLACES)
    return flat.reshape(rows, PLACES).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def vectors(part: Slice, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(trigram_counts(part)) * weights)


def cluster(x: np.ndarray, k: int, turns: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starts: centroids, and the cosine that 99.5 % of each one's rows reach."""
    centres = [_unit(x.mean(0, keepdims=True))[0]]
    while len(centres) < min(k, len(x)):
        centres.append(x[np.argmin((x @ np.array(centres).T).max(1))])
    centres = np.array(centres)
    for _ in range(turns):
        own = (x @ centres.T).argmax(1)
        centres = _unit(np.array([x[own == i].mean(0) if (own == i).any() else c for i, c in enumerate(centres)]))
    near = x @ centres.T
    own = near.argmax(1)
    least = [np.quantile(near[own == i, i], 0.005) if (own == i).any() else 1.0 for i in range(len(centres))]
    return centres.astype(np.float32), np.array(least, np.float32)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, documents = np.zeros(PLACES, np.int64), 0
    for batch in batches:
        for part in slices(batch.column(0), **_SLICE):
            found += (trigram_counts(part) > 0).sum(0)
            documents += part.rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(PLACES + 1)), pa.array(np.append(found, documents))], ["place", "n"])


def fit(docs: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> Model:
    """Learn from documents (``doc_id``, ``text``, ``lang``); rows without text or language teach nothing."""
    known = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    counted = known.select("text").mapInArrow(_document_frequencies, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    n = np.zeros(PLACES + 1)
    for row in counted.collect():  # one row for each place
        n[row["place"]] = row["n"]
    weights = np.log((1 + n[-1]) / (1 + n[:-1])).astype(np.float32) + np.float32(0.1)

    def learn(table: pa.Table) -> pa.Table:
        x = np.concatenate([vectors(p, weights) for p in slices(table["text"], **_SLICE)])
        centres, least = cluster(x, centroids)
        return pa.table({"lang": [table["lang"][0].as_py()] * len(centres), "size": [len(x)] * len(centres),
                         "centre": [c.tobytes() for c in centres], "least": least})

    fitted = bounded_sample(known, "lang", sample, "doc_id", "text").groupBy("lang") \
        .applyInArrow(learn, "lang string, size long, centre binary, least float").collect()
    fitted.sort(key=lambda r: (-r["size"], r["lang"]))
    return Model([r["lang"] for r in fitted], np.array([np.frombuffer(r["centre"], np.float32) for r in fitted]).reshape(-1, PLACES),
                 weights, np.array([r["least"] for r in fitted]))


def _has_letter(part: Slice) -> np.ndarray:
    """Which rows hold a letter of any script."""
    letters = np.concatenate([[0], np.cumsum(_LETTERS[part.data] - 32 > 0)])
    ascii_letters = np.concatenate([[0], np.cumsum((_LETTERS[part.data] != 32) & (part.data < 128))])
    some, plain = (np.diff(c[part.bounds]) > 0 for c in (letters, ascii_letters))
    for i in np.flatnonzero(some & ~plain):
        some[i] = any(map(str.isalpha, part.data[part.bounds[i]:part.bounds[i + 1]].tobytes().decode()))
    return some


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for each row of ``docs``.

    A NULL text, a text without a letter, and every text if no language is known
    get ``und`` with score 0. Repeated rows are answered each; other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch.column(1), **_SLICE):
                if model.languages:
                    near = vectors(part, model.weights) @ model.centroids.T
                    best = near.argmax(1)
                    score = np.clip(near[np.arange(part.rows), best], 0, 1).astype(float)
                    rejected = score < model.least[best]
                else:
                    best, score, rejected = np.zeros(part.rows, int), np.zeros(part.rows), np.ones(part.rows, bool)
                empty = ~_has_letter(part)
                best[empty], score[empty], rejected[empty] = len(names) - 1, 0, True
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)],
                    ["doc_id", "lang_pred", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify(docs, fit(docs.where(fold(F.col("doc_id"), 4) != 2)))
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")
