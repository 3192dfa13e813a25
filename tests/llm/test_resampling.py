"""Importance resampling against a plain version of its formulas."""

import hashlib
import math
import re
import zlib
from collections import Counter

from ledgerflow.llm import resampling

TEXTS = [None, "", " \n--", "One", "ÉTÉ été x1", "alpha beta  gamma\tdelta " * 8, "Alpha-beta " * 30, "w " * 5000,
         *[" ".join(f"t{(i * k) % 37}" for k in range(i + 15)) for i in range(60)], "t1 t2 t3 t4 " * 6, "t1 t2 t3 t4 " * 6]


def plain(texts, target, ngrams, buckets, percent):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    def features(t):
        own = words(t)
        return [zlib.crc32(" ".join(own[i:i + n]).encode()) % buckets for n in range(1, ngrams + 1) for i in range(len(own) - n + 1)]

    s, t = (Counter(f for x in side for f in features(x)) for side in (texts, target))
    rows, enough = {}, []
    for i, x in enumerate(texts):
        weight = sum(math.floor(1000 * math.log((t[f] + 1) * (s.total() + buckets) / ((s[f] + 1) * (t.total() + buckets)))) for f in features(x))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(features(x)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        enough += [i] if len(words(x)) >= 20 else []
    for place, i in enumerate(sorted(enough, key=lambda i: (-rows[i][2], i))[:percent * len(enough) // 100]):
        rows[i][3] = place + 1
    return rows


def test_scores_and_draws_follow_the_formulas(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, rank string").repartition(5)
    target = ["t1 t2 t3, T4", None, "alpha"]
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for ngrams, buckets, percent in ((1, 10_000, 10), (3, 70_000, 50)):
        found = {r[0]: list(r)[1:] for r in resampling.importance_resample(docs, goal, percent, ngrams, buckets).collect()}
        assert found == plain(TEXTS, target, ngrams, buckets, percent)


def test_likely_documents_are_drawn_more_often(spark):
    rows = [(i, ("bank loan rate " if i % 2 else "song dance film ") * 8, i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    drawn = resampling.drawn_documents(docs, spark.createDataFrame([("bank loan rate " * 50,)], "text string"), percent=25)
    assert drawn.count() == 100 and drawn.where("kind = 1").count() > 95


def test_empty_tables_missing_ids_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(None, "a " * 20), (7, "a " * 20), (7, "a " * 20)], "doc_id long, text string")
    assert resampling.importance_resample(none, none).count() == 0
    ranks = [r["rank"] for r in resampling.importance_resample(docs, none, percent=100).collect()]
    assert sorted(ranks) == [1, 2, 3]
