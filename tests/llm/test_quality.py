"""The quality classifier on held-out labels and on odd rows; made-up texts but for the held-out ones."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from namelink.llm import quality as q
from namelink.llm.tables import BATCH_ROWS_CONF, DOCUMENTS_PER_BATCH, limit_batches

from .corpora import documents, odd_texts, with_keys


def same(a, b):
    return all(np.array_equal(x, y) for x, y in zip(a, b))


def corpus(spark, n=1200, labelled=200):
    """Good and bad texts, from sources of their own.  Most bad ones hold a word that no labelled text has."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(n):
        good = rng.random() < 0.7
        words = rng.choices(["the", "river", "house", "stone", "walks"], k=30) + ["fine" if good else "spam"]
        if i >= labelled and rng.random() < 0.8:
            words[-1] = "noble" if good else "casino"
        rows.append((i, " ".join(words), "en", "books" if good else "adverts", 5))
        if i < labelled:
            labels.append((i, int(good), 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.xxhash64("doc_id") % 5 == 0
    scored = q.score_quality(docs, q.learn(docs, labels.filter(~held))).join(labels.filter(held), "doc_id")
    kind = F.when(F.col("quality") == 0, "low").when(F.col("toxic") == 1, "toxic").otherwise("good")
    accepted = {r.kind: r.share for r in scored.groupBy(kind.alias("kind")).agg(
        F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert accepted["good"] >= 0.97 and accepted["low"] <= 0.05 and accepted["toxic"] <= 0.4, accepted


def test_unlabelled_documents_teach_new_words(spark):
    docs, labels = corpus(spark)
    model = q.learn(docs, labels)
    assert same(model, q.learn(docs.repartition(7, "text"), labels.repartition(3)))
    new = documents(spark, ["the river noble house", "the river casino house"]).withColumn("source", F.lit("elsewhere"))
    good, bad = q.score_quality(new, model).orderBy("doc_id").collect()
    assert good.content > 0 > bad.content, (good, bad)


def test_odd_rows(spark):
    rows = with_keys(documents(spark, odd_texts(n=80), extra=True), [None, 3, 3, 5, 7, 8, 9, 11] * 10)
    labels = spark.createDataFrame([(None, 1, 0), (3, 1, 0), (3, 1, 1), (5, 0, None), (7, None, 1), (8, 1, None), (99, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    model = q.learn(rows, labels)
    assert same(model, q.learn(rows.repartition(5), labels))
    assert q.score_quality(rows, model).filter("score BETWEEN 0 AND 1").count() == 80
    kept = q.keep_good(rows, model)
    assert kept.columns == rows.columns and kept.count() == q.score_quality(rows, model).filter("accepted").count()


def test_no_labels_and_no_documents(spark):
    docs, labels = corpus(spark, 20, 5)
    model = q.learn(docs, labels.limit(0))
    assert q.keep_good(docs, model).count() == 20
    assert q.score_quality(docs.limit(0), q.learn(docs.limit(0), labels)).count() == 0


def test_python_gets_few_documents_at_a_time(spark):
    before = spark.conf.get(BATCH_ROWS_CONF)
    try:
        for own, expected in ((10_000, DOCUMENTS_PER_BATCH), (0, DOCUMENTS_PER_BATCH), (100, 100)):
            spark.conf.set(BATCH_ROWS_CONF, own)
            limit_batches(spark)
            assert int(spark.conf.get(BATCH_ROWS_CONF)) == expected
    finally:
        spark.conf.set(BATCH_ROWS_CONF, before)
