"""Learned jobs: accuracy on held-out documents, and odd rows."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import language_model, languages, toxicity
from ledgerflow.llm.components import components


def test_languages_of_held_out_documents(spark, sf_dir):
    lang = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "lang")
    held = languages.document_languages(spark, sf_dir).where("held_out").join(lang, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 – 34", "en"),
                                  (5, "猫", None), (6, "", "de")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in languages.identify(docs, languages.fit(docs)).collect()}
    assert found[1] == "en" and found[2] == "de" and found[5] in ("en", "de")
    assert found[3] == found[4] == found[6] == "und"
    assert languages.identify(docs, languages.fit(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_toxic_sentences_are_found_from_document_labels(spark):
    # Made-up documents: a toxic one has one sentence with the word "zog".
    rows = [(i, f"all is well{i % 7}. {'you zog here' if i % 4 == 0 else 'good day here'}. the end{i % 5}!") for i in range(600)]
    docs = spark.createDataFrame(rows + [(600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(600, None)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.assess(docs, toxicity.fit(docs, labels)).collect()}
    for i, text in rows[400:]:
        assert (found[i]["score"] >= 0.5) == (i % 4 == 0)
        assert [text[s["start"]:s["end"]] for s in found[i]["offending"]] == (["you zog here"] if i % 4 == 0 else [])
    assert found[600]["score"] == found[601]["score"] == 0
    assert toxicity.drop_toxic(docs, labels).count() == 602 - 150


def test_texts_and_hashes_of_the_model_are_stored_small():
    hashes = np.sort(np.random.default_rng(3).integers(0, 2**64, 7000, np.uint64))
    for numbers in (hashes, hashes[:0]):
        packed = language_model._packed_steps(numbers)
        assert np.array_equal(language_model._unpacked_steps(packed, len(numbers), np.uint64), numbers)
    assert len(language_model._packed_steps(hashes)) < 0.9 * hashes.nbytes
    texts = pa.table({"doc_id": range(500), "text": [None, ""] + [f"the same few words, {i}" for i in range(498)]})
    zipped = language_model._zipped(texts)
    assert language_model._unzipped(pa.table({"rows": [zipped]})).equals(texts) and len(zipped) < texts.nbytes / 2


def test_model_beats_word_counts_on_held_out_texts(spark, sf_dir):
    held = language_model.document_scores(spark, sf_dir).where("held_out")
    model, base = held.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > 0.95 * base
    docs = spark.createDataFrame([(0, "a b a c b a"), (1, "b a"), (2, "a"), (3, "b"), (4, "c"), (5, None), (6, "new")], "doc_id long, text string")
    scored = {r["doc_id"]: r for r in language_model.score_documents(docs, "doc_id < 2").collect()}
    assert scored[0]["train_tokens"] == 10 and scored[6]["n_known"] == 1 and scored[5]["n_tokens"] == 1
    assert all(r["score"] < 0 for r in scored.values())


def test_words_that_end_alike_are_contexts_of_their_own(spark):
    rows = [(i, "fast car" if i % 2 else "last day") for i in range(40)] + [(40, "fast car"), (41, "fast day"), (42, "last car"), (43, "last day")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs, "doc_id < 40").where("doc_id >= 40").collect()}
    assert min(score[40], score[43]) > max(score[41], score[42]) + 0.5


@pytest.mark.parametrize("links", [[], [(5, 4), (4, 3), (3, 2), (2, 1), (9, 8), (8, 8)]])
def test_components_are_named_by_their_smallest_id(spark, links):
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r["id"], r["component"]) for r in found} == ({(5, 1), (4, 1), (3, 1), (2, 1), (9, 8)} if links else set())
