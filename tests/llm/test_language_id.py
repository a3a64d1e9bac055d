"""Held-out accuracy, the kernel against its definition, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from basketry.llm import language_id


def test_kernel_equals_definition():
    texts = ["Abcab", "cab ABC", "zz"]
    grams = [{t.lower()[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)} for t in texts]
    ends = [{t.lower()[-1] + "\n", t.lower()[-1] + "\n\n", t.lower()[-2:] + "\n", "\n", "\n\n"} for t in texts]
    grams = [g | e for g, e in zip(grams, ends)]
    slots = np.unique(np.concatenate([s for _, s in language_id._gram_slots(texts)]))
    rows = [language_id._presence([t], language_id._columns(slots), len(slots))[0] for t in texts]
    for a in range(3):
        for b in range(3):
            if a != b:
                shared = {g for g in grams[a] & grams[b]}
                assert abs(rows[a] @ rows[b] - len(shared) / np.sqrt((rows[a] > 0).sum() * (rows[b] > 0).sum())) < 0.15


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("held_out", F.col("doc_id") % 4 == 0)
    model = language_id.learn(docs.filter(~F.col("held_out")), texts_per_language=60, landmarks_per_language=20)
    rows = language_id.identify(docs, model).filter("held_out and lang is not null and text is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert all(0 <= r.lang_score <= 1 for r in rows)


def test_odd_rows(spark):
    train = [(i, t * 3, lang) for i in range(4) for t, lang in [("the cat and the dog ", "en"), ("der hund und die katze ", "de")]]
    train += [(9, None, "en"), (10, "no label", None)]
    model = language_id.learn(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    rows = [(1, None), (1, ""), (None, "123 !?"), (2, "the dog and the cat"), (2, "the dog and the cat"), (3, "die katze und der hund " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang_pred string")
    docs = docs.select("doc_id", F.col("lang_pred").alias("text"), F.lit("x").alias("lang_pred"), F.lit(1).alias("slots"))
    got = sorted(r.lang_pred for r in language_id.identify(docs, model).collect())
    assert got == ["de", "en", "en", "und", "und", "und"]
    assert language_id.identify(docs.filter("false"), model).count() == 0
    nothing = language_id.learn(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}
