from collections import Counter

from pyspark.sql import functions as F

from namelink.llm import tables
from namelink.llm.shards import interleave

from .corpora import documents, odd_texts


def test_shards_are_even_gapless_and_follow_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 50)
    rows = spark.range(1003).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("s"), F.col("id") % 5))
        .alias("source"))
    got = interleave(rows, 8).collect()
    assert sorted(r.doc_id for r in got) == list(range(1003))
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(8):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sizes[shard]))
    for source, n in Counter(r.source for r in got).items():
        per_shard = Counter(r.shard for r in got if r.source == source)
        assert all(abs(per_shard[s] - n / 8) <= 2 for s in range(8)), source


def test_odd_rows(spark):
    rows = documents(spark, odd_texts(), extra=True)
    rows = rows.union(rows.filter("doc_id < 5")).withColumn(
        "doc_id", F.when(F.col("doc_id") != 9, F.col("doc_id")))
    got = interleave(rows, 3)
    assert set(rows.columns) == set(got.columns)
    assert Counter(r.doc_id for r in got.collect()) == Counter(r.doc_id for r in rows.collect())
    assert interleave(rows.limit(0), 3).count() == 0
    assert interleave(rows.limit(2), 3).count() == 2


def test_same_shards_whatever_the_partitioning(spark):
    rows = documents(spark, odd_texts())
    place = lambda df: {(r.doc_id, r.shard, r.slot) for r in interleave(df, 4).collect()}
    assert place(rows) == place(rows.repartition(7, "n_chars"))


def test_rows_without_a_key_go_everywhere(spark):
    rows = spark.range(2400).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id"), F.lit("s").alias("source"),
                                    F.col("id").alias("size"), F.create_map(F.lit("a"), F.col("id")).alias("more"))
    keyless = Counter(r.shard for r in interleave(rows, 24).filter("doc_id IS NULL").collect())
    assert len(keyless) == 24 and max(keyless.values()) < 80
