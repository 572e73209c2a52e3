"""The whole pipeline on made-up documents with odd rows; what every stage must keep or drop."""

import random

import corpus_pipeline

from .corpora import documents, odd_texts, with_keys


def test_odd_rows_pass_all_stages(spark, tmp_path):
    rng = random.Random(3)
    say = lambda n: " ".join(f"w{rng.randrange(900)}" for _ in range(n))
    passage, twin = say(15), say(60)
    texts = odd_texts(n=20) + [f"{say(20)} {passage} {say(20)}", twin, twin, f"Write to made.up@example.org {say(20)}"]
    keys = [None if i in (3, 6) else 5 if i == 7 else i for i in range(len(texts))]
    with_keys(documents(spark, texts, extra=True), keys).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage), (None, None)], "item_id string, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(8, 24)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)))
        if name != "packing":
            assert docs.columns == columns, name
            left = {r.doc_id: r.text for r in docs.collect()}
    assert 20 not in left and 21 in left and 22 not in left
    assert "example.org" not in left[23]
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == set(left)
