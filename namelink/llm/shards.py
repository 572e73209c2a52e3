"""Shards that all show the corpus's mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked.  Sorting all rows by
their fractional rank interleaves the sources in proportion, so that any contiguous cut
holds every source at its share of the corpus.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm.tables import bucket_count, numbered, read

HASH_BITS = 32


def interleave(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id",
               seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the gapless place in the shard.

    Shard sizes differ by one row at most.  Rows without a source form a source of their
    own.  The shuffle goes by all columns that Spark can compare, so rows with a null or repeated key
    are shuffled like any other; only rows equal in everything stay together.  Repeated rows each get a
    slot, and an empty table gives an empty result.  Columns named ``shard`` or ``slot`` are replaced.
    """
    total = rows.count()
    buckets = bucket_count(total)
    ties = [F.col(f.name) for f in rows.schema.fields if f.name not in (source, key, "shard", "slot")
            and not re.search("map<|variant", f.dataType.simpleString())]
    drawn = rows.drop("shard", "slot").withColumn(
        "__draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), *ties), 64 - HASH_BITS))
    ranked = numbered(drawn, [source], F.floor(F.col("__draw") * buckets / 2**HASH_BITS),
                      [F.col("__draw"), F.col(key), *ties], "__rank", "__size")
    share = ranked.withColumn("__share", (F.col("__rank") + 0.5) / F.col("__size"))
    placed = numbered(share, [], F.floor(F.col("__share") * buckets),
                      [F.col("__share"), F.col("__draw"), F.col(key), F.col(source), *ties],
                      "__place", "__total")
    shard = F.floor(F.col("__place") * shards / F.col("__total"))
    first = F.ceil(shard * F.col("__total") / shards)
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", (F.col("__place") - first).cast("long"))
            .drop("__draw", "__rank", "__size", "__share", "__place", "__total"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of equal row counts."""
    rows = read(spark, folder, "documents").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return interleave(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
