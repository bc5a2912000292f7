"""Held-out accuracy of language identification, and odd texts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cadenza.llm import language

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_documents_get_their_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder)
    assert found.count() == truth.count()
    right = found.where("held_out").join(truth.where("lang is not null"), "doc_id").select(
        (F.col("lang") == F.col("lang_pred")).cast("int").alias("right"), "accepted")
    assert right.agg(F.avg("right")).first()[0] > 0.97
    assert right.where("accepted").agg(F.avg("right")).first()[0] > 0.99


def test_odd_texts(spark):
    rows = [(1, "the river and the stone", "en", "x"), (2, "der Fluss und der Stein", "de", "x"), (3, None, "fr", "x"),
            (4, "only text", None, "x"), (5, "12 + 7 = 19!", "it", "x"), (6, "", "en", "x"),
            (7, "UND DER STEIN " * 20_000, None, "x"), (7, "UND DER STEIN " * 20_000, None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    samples = language.language_samples(docs)
    assert set(samples) == {"en", "de"}         # nothing is learned from texts without letters
    got = {r.doc_id: r for r in language.identify_languages(docs, samples).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 5, 6, 7)] == ["en", "de", "und", "und", "und", "de"]
    assert got[3].score == 0 and not got[3].accepted and all(0 <= r.score <= 1 for r in got.values())
    assert language.identify_languages(docs, samples).count() == len(rows)
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}
    assert language.identify_languages(docs.where("doc_id < 0"), samples).isEmpty()
