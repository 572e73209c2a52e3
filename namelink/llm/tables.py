"""Reading a corpus folder, cutting lineage, and numbering rows without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from namelink.session import scratch_path

ROWS_PER_BUCKET = 65_536
BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
DOCUMENTS_PER_BATCH = 500


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def limit_batches(spark: SparkSession) -> None:
    """Hand Python at most DOCUMENTS_PER_BATCH rows at a time.  Spark's default of 10,000 long texts takes hundreds
    of MB, several times over.  A smaller number in the session stays."""
    if not 0 < int(spark.conf.get(BATCH_ROWS_CONF)) <= DOCUMENTS_PER_BATCH:
        spark.conf.set(BATCH_ROWS_CONF, DOCUMENTS_PER_BATCH)


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there, so that
    later steps neither recompute it nor depend on the executors that made it."""
    spark = df.sparkSession
    path = scratch_path(spark, "llm")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_own_ids(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``__id``, an integer of its own for every row, in the order of the integer
    column ``key`` with nulls last.

    Keys that are unique and not null serve themselves.  Otherwise the rows are written once,
    sorted, so that equal rows can be told apart in all later steps.
    """
    own = F.col(key).cast("long")
    unclear = rows.groupBy(own.alias("key")).count().filter("key IS NULL OR count > 1")
    if unclear.isEmpty():
        return rows.withColumn("__id", own)
    # The random number spreads a key that very many rows share.
    spread = rows.withColumn("__spread", F.rand(1))
    return written(spread.orderBy(own.asc_nulls_last(), "__spread").drop("__spread")
                   .withColumn("__id", F.monotonically_increasing_id()))


def bucket_count(rows: int) -> int:
    """Buckets that hold about ROWS_PER_BUCKET rows each."""
    return max(1, -(-rows // ROWS_PER_BUCKET))


def numbered(rows: DataFrame, within: list[str], bucket: Column, order: list[Column],
             position: str, size: str) -> DataFrame:
    """Number the rows of each group from 0, in the order of ``bucket``, then ``order``.

    A group may hold any share of the rows: only one bucket of it is ever sorted in a
    task, and buckets are placed behind one another by their counts.  Nulls in
    ``within`` form one group.  ``position`` and ``size`` (rows in the group) are added.
    """
    rows = rows.withColumn("__bucket", bucket)
    keys = [f"__key{i}" for i, _ in enumerate(within)]
    counts = rows.groupBy(*within, "__bucket").agg(F.count(F.lit(1)).alias("__rows"))
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    before = group.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(c).alias(k) for c, k in zip(within, keys)], F.col("__bucket").alias("__b"),
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"),
        F.sum("__rows").over(group).alias(size))
    match = F.col("__bucket") == F.col("__b")
    for column, key in zip(within, keys):
        match = match & F.col(column).eqNullSafe(F.col(key))
    own = Window.partitionBy(*within, "__bucket").orderBy(*order)
    return (rows.withColumn("__row", F.row_number().over(own))
            .join(starts, match)
            .withColumn(position, F.col("__start") + F.col("__row") - 1)
            .drop("__bucket", "__row", "__b", "__start", *keys))
