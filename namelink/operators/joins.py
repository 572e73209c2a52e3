"""Joins of a large record table against a registry-derived table.

The registry side (an index of winning listings, or a list of keys) is
materialised once with a reliable checkpoint, which also cuts its lineage, and
its measured size decides the strategy:

* few enough rows (``spark.namelink.broadcast.maxRows``, default 1,000,000) and
  bytes (``spark.namelink.broadcast.maxBytes``, default 256 MB), and no key with so many
  rows that one task would make too many pairs (``spark.namelink.broadcast.maxRowsPerKey``,
  default 10,000): a broadcast hash join, so the record table is never shuffled for the join;
* otherwise: a shuffle join on the key, with hot keys split.  Hot keys are found
  exactly by counting both sides per key (map-side combined).  A key counts by
  the rows it reads and the pairs it makes, so it is split too when few records
  meet very many listings.  Its pairs form a grid, cut on both sides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namelink.session import checkpoint_dir

BROADCAST_ROWS_CONF = "spark.namelink.broadcast.maxRows"
BROADCAST_BYTES_CONF = "spark.namelink.broadcast.maxBytes"
ROWS_PER_KEY_CONF = "spark.namelink.broadcast.maxRowsPerKey"
HOT_SHARE_CONF = "spark.namelink.skew.hotKeyShare"

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 256 << 20
DEFAULT_ROWS_PER_KEY = 10_000
# A key is hot when it holds at least this share of the join's work; so there
# are at most 1 / share hot keys, which bounds the broadcast list of hot keys.
DEFAULT_HOT_SHARE = 0.001
# Of the values of a ``unit`` column, one in so many is looked at to find hot keys.
UNITS_PER_PROBE = 64
# The broadcast bits that tell possible matches apart: a million rows of 64.
MOST_BITS = 1 << 26


def _conf(df: DataFrame, name: str, default):
    value = df.sparkSession.conf.get(name, None)
    return type(default)(value) if value not in (None, "") else default


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def row_bytes(df: DataFrame) -> F.Column:
    """About the bytes a row takes in memory: its texts, and eight for each column."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields
             if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    return reduce(lambda a, b: a + b, texts, F.lit(8 * len(df.columns))).cast("long")


def can_broadcast(df: DataFrame, on: list[str] | None = None, max_rows: int | None = None) -> bool:
    """Whether ``df``, which is materialised, is small enough to broadcast, and no key of ``on``
    has too many rows."""
    # The size comes first, as it needs no shuffle: the keys of a large table are not counted.
    rows, size = df.agg(F.count(F.lit(1)), F.sum(row_bytes(df))).first()
    if (rows > (_conf(df, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS) if max_rows is None else max_rows)
            or (size or 0) > _conf(df, BROADCAST_BYTES_CONF, DEFAULT_BROADCAST_BYTES)):
        return False
    most = _conf(df, ROWS_PER_KEY_CONF, DEFAULT_ROWS_PER_KEY)
    return not on or rows <= most or df.groupBy(*on).count().agg(F.max("count")).first()[0] <= most


def hot_keys(big: DataFrame, small: DataFrame, on: list[str], how: str, share: float, unit: str | None = None) -> DataFrame:
    """Keys holding at least ``share`` of the join's work (so at most 1/share of them), each with the
    number of parts its rows of ``big`` and of ``small`` are cut into.

    A key's work is the rows it reads on both sides and the pairs it makes.  It gets as many
    pieces as its share of the shuffle partitions, at least 2.  Only an inner join can cut the small
    side: the others must see all of a key's small rows at once.

    With ``unit``, a column of ``big`` with very many values such as a record number, the rows of a part of its
    values stand for all.  They only decide how the join's work is dealt out."""
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*on).agg(F.count(F.lit(1)).alias(name))

    if unit:
        big = big.filter(F.pmod(F.xxhash64(unit), F.lit(UNITS_PER_PROBE)) == 0)
    counts = counted(big, "_big").join(counted(small, "_small"), on, "full").fillna(0, ["_big", "_small"])
    if unit:
        # Lone listings without a probed record are no hot keys.
        counts = counts.withColumn("_big", F.col("_big") * UNITS_PER_PROBE).filter("_big > 0 OR _small > 1")
    pairs = F.col("_big").cast("double") * F.col("_small") if how in ("inner", "left") else F.lit(0.0)
    counts = materialize(counts.withColumn("_work", F.col("_big") + F.col("_small") + pairs))
    total = counts.agg(F.sum("_work")).first()[0] or 1.0
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = F.greatest(F.lit(2), F.ceil(F.col("_work") * partitions / total)).cast("int")
    # Copies are fewest when both sides' parts are of about the same size.
    cut = F.round(F.sqrt(pieces * F.col("_big") / F.greatest("_small", F.lit(1)))).cast("int")
    big_parts = F.greatest(F.lit(1), F.least(pieces, cut)) if how == "inner" else pieces
    return (counts.filter(F.col("_work") >= total * share)
            .select(*on, big_parts.alias("_big_parts"), F.ceil(pieces / big_parts).cast("int").alias("_small_parts")))


def salted_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                share: float | None = None, unit: str | None = None, distinct: bool = False) -> DataFrame:
    """Shuffle join with hot keys cut into pieces: each row of a hot key goes to one part of its own
    side and is copied to every part of the other side.

    ``unit`` is explained at :func:`hot_keys`.  With ``distinct``, equal rows of ``big`` count once; they meet in
    the join's own shuffle."""
    share = share or _conf(big, HOT_SHARE_CONF, DEFAULT_HOT_SHARE)
    # It has at most 1/share rows by construction, so broadcasting it is safe.
    hot = F.broadcast(materialize(hot_keys(big, small, on, how, share, unit)))
    # Null keys match nothing, so their rows may go anywhere.
    spread = F.when(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in on]),
                    F.lit(int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        parts = F.coalesce(f"_{own}_parts", spread, F.lit(1)), F.coalesce(f"_{other}_parts", F.lit(1))
        # Equal rows may go to different parts, unless they are to meet.
        apart = [] if distinct and own == "big" else [F.spark_partition_id()]
        part = F.pmod(F.xxhash64(*apart, *[F.col(c) for c in df.columns]), parts[0])
        return (df.join(hot, on, "left")
                .withColumn(f"_{own}_salt", part.cast("int"))
                .withColumn(f"_{other}_salt", F.explode(F.sequence(F.lit(0), parts[1] - 1)))
                .drop("_big_parts", "_small_parts"))

    salts = ["_big_salt", "_small_salt"]
    left = dealt(big, "big", "small")
    if distinct:
        left = left.repartition(*on, *salts).distinct()
    # Spark's own estimate of a derived table can be far too low, and it would then broadcast ``small`` after all.
    return left.join(dealt(small, "small", "big").hint("merge"), [*on, *salts], how).drop(*salts)


def told_apart(big: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows of ``big`` whose values of ``on`` may occur in ``keys``, the rows for which they surely don't).

    ``keys`` is materialised.  A broadcast table of bits, about eight for each key, tells them apart, so that the second
    ones need no shuffle.  One in eight of them is taken for a possible match; a join has to follow."""
    bits = min(MOST_BITS, 8 * keys.count() + 64)
    place = F.coalesce(F.pmod(F.xxhash64(*on), F.lit(bits)), F.lit(0))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("_place", F.lit(64)).cast("int"))
    words = (keys.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word"))
             .agg(F.bit_or(bit).alias("_bits")))
    marked = (big.withColumn("_place", place).withColumn("_word", F.shiftright("_place", 6))
              .join(F.broadcast(words), "_word", "left"))
    maybe = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.filter(maybe).select(big.columns), marked.filter(~maybe).select(big.columns)


def join_with_small_side(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                         max_broadcast_rows: int | None = None, unit: str | None = None,
                         distinct: bool = False) -> DataFrame:
    """Join ``big`` to a registry-derived ``small`` side, broadcasting it only when its
    size is proven small, else with a salted shuffle join.  With ``distinct``, equal rows of ``big``
    count once."""
    small = materialize(small)
    if can_broadcast(small, on if how in ("inner", "left") else None, max_broadcast_rows):
        return (big.distinct() if distinct else big).join(F.broadcast(small), on, how)
    if distinct and how == "inner":
        # Rows without a partner need not be shuffled to be made distinct.
        big = told_apart(big, small, on)[0]
    return salted_join(big, small, on, how, unit=unit, distinct=distinct)
