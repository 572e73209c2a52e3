"""A Merkle manifest of a table: one root hash for all rows, and for each row the proof that it
belongs under that root.

Rows become leaves, ordered by key within each group.  Runs of ``fanout`` consecutive nodes are hashed
into one until a single node is left, the group's subroot; the subroots, in the order of their groups,
are hashed into the root in the same way.

Leaves are sorted once and dealt out in aligned blocks, each small enough for a task to hash.  Above
the blocks, the nodes climb by butterfly exchange: in every round, aligned runs of subtrees swap
their roots, each block receiving one copy from each sibling subtree, and every block hashes the parent
for itself.  After the last round each block holds the proof of its way up, so nothing has to travel
back down from the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namelink.llm.tables import written

BLOCK_LEAVES = 4096
SIBLINGS = "array<struct<before:string,after:string>>"


def hashed(columns: list[str]) -> Column:
    """Hash of a row's ``columns``: each value as its length in bytes, a colon and its text; ``-`` for null."""
    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that ``leaf`` leads to; it differs from the manifest's if the row has changed."""
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_text(proof: Column | str) -> Column:
    """All sibling hashes of a proof, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def numbered_in_order(rows: DataFrame) -> DataFrame:
    """Adds ``position`` from 0 in each ``part`` by ``key`` (nulls first) and ``leaf``, and ``size``, the part's rows.

    All rows are sorted together, so a part may hold any share of them; the random number splits
    rows that are alike in everything.
    """
    order = ["part", F.col("key").asc_nulls_first(), "leaf", "spread"]
    dealt = written(rows.withColumn("spread", F.rand(1)).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumns({"task": F.spark_partition_id(), "line": F.monotonically_increasing_id()})
                    .drop("spread"))
    runs = dealt.groupBy("part", "task").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("lines"))
    part = Window.partitionBy("part")  # one row for each task
    before = part.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumns({"ahead": F.coalesce(F.sum("lines").over(before), F.lit(0)),
                             "size": F.sum("lines").over(part)})
    return (dealt.join(runs, ["part", "task"])
            .withColumn("position", F.col("ahead") + F.col("line") - F.col("first"))
            .drop("task", "line", "first", "lines", "ahead"))


def subtree(leaves: list[str], fanout: int, rounds: int | None) -> tuple[str, list[str], list[str], np.ndarray]:
    """Top of a tree over ``leaves``, the hashes before and after each node in its run, and the nodes
    on each leaf's way up.  Without ``rounds`` it ends at a single node."""
    before, after, ways = [], [], []
    level, place = leaves, np.arange(len(leaves))
    while len(ways) < rounds if rounds is not None else len(level) > 1:
        ways.append(place + len(before))
        parents = []
        for start in range(0, len(level), fanout):
            run = "".join(level[start:start + fanout])
            parents.append(sha256(run.encode()).hexdigest())
            for end in range(64, len(run) + 1, 64):
                before.append(run[:end - 64])
                after.append(run[end:])
        level, place = parents, place // fanout
    return level[0], before, after, np.array(ways, np.int64).reshape(len(ways), len(leaves)).T


def _blocks(fanout: int, height: int):
    """Hashes each block's leaves, which arrive in order; adds the block's ``node`` and the ``proof`` up to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed_block(rows: pa.Table) -> pa.RecordBatch:
            one = rows.column("size")[0].as_py() <= fanout ** height
            node, before, after, ways = subtree(rows.column("leaf").to_pylist(), fanout, None if one else height)
            levels = pa.StructArray.from_arrays(
                [pa.array(side, pa.string()).take(pa.array(ways.ravel())) for side in (before, after)], ["before", "after"])
            ends = np.arange(len(ways) + 1, dtype=np.int32) * ways.shape[1]
            rows = rows.append_column("node", pa.array([node] * len(ways)))
            return rows.append_column("proof", pa.ListArray.from_arrays(ends, levels)).combine_chunks().to_batches()[0]

        held, last = [], None
        for batch in batches:
            parts, blocks = batch.column("part").to_pylist(), batch.column("block").to_pylist()
            start = 0
            for i, now in enumerate(zip(parts, blocks)):
                if now != last:
                    held += [batch.slice(start, i - start)] if i > start else []
                    if held:
                        yield hashed_block(pa.Table.from_batches(held))
                    held, start, last = [], i, now
            if batch.num_rows > start:
                held.append(batch.slice(start))
        if held:
            yield hashed_block(pa.Table.from_batches(held))
    return run


def climbed(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` (part, place from 0, count of the part, node) with ``node`` replaced by the part's top
    and ``proof``, the siblings on the way there, by butterfly exchange."""
    most = nodes.agg(F.max("count")).first()[0] or 0
    state = nodes.withColumn("proof", F.expr(f"CAST(array() AS {SIBLINGS})"))
    span = 1  # places under one subtree
    while span < most:
        # A subtree's places send its root to the same places of each sibling.  The last subtree may
        # have fewer places; its last one sends to all places that have no partner in it.
        run = f"place div {span * fanout} * {fanout}"
        place = f"place % {span} + sibling * {span}"
        until = f"least(count - 1, if(place = count - 1, sibling * {span} + {span - 1}, {place}))"
        to = F.expr(f"""flatten(transform(
            filter(sequence({run}, {run} + {fanout - 1}), sibling -> sibling != place div {span} AND {place} < count),
            sibling -> sequence({place}, {until})))""")
        own = F.array(F.struct("place", F.lit(None).cast("long").alias("sender"), "node", "proof"))
        sent = F.transform(to, lambda place: F.struct(
            place.alias("place"), F.expr(f"place div {span}").alias("sender"), F.col("node"),
            F.lit(None).cast(SIBLINGS).alias("proof")))
        mail = state.select("part", "count", F.explode(F.concat(own, sent)).alias("mail")).select("part", "count", "mail.*")
        mine = F.col("sender").isNull()
        got = mail.groupBy("part", "count", "place").agg(
            F.max(F.when(mine, F.col("node"))).alias("node"), F.first(F.when(mine, F.col("proof")), True).alias("proof"),
            F.sort_array(F.collect_list(F.when(~mine, F.struct("sender", "node")))).alias("siblings"))
        side = lambda test: F.array_join(F.transform(F.filter("siblings", test), lambda s: s["node"]), "")
        index = F.expr(f"place div {span}")
        got = got.withColumns({"before": side(lambda s: s["sender"] < index), "after": side(lambda s: s["sender"] > index)})
        climbs = F.col("count") > span
        state = got.select(
            "part", "count", "place",
            F.when(climbs, F.sha2(F.concat("before", "node", "after"), 256)).otherwise(F.col("node")).alias("node"),
            F.when(climbs, F.concat("proof", F.array(F.struct("before", "after")))).otherwise(F.col("proof")).alias("proof"))
        span *= fanout
    return state


def manifest(rows: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang", fanout: int = 2,
             carry: list[str] | None = None) -> DataFrame:
    """``leaf``, ``subroot``, ``root`` and ``proof`` of every row, after the columns in ``carry``
    (by default the key and the group).

    A leaf hashes the values of ``columns``.  Leaves are ordered by ``key``, nulls first, and groups
    by their text, null first.  Rows with the same key are ordered by their hashes, so equal rows have
    equal leaves, each with a proof of its own.  ``proof`` holds, for each level from the leaf up, the hashes
    before and after the node in its run; see :func:`folded`.  An empty table has no rows and no root.
    """
    height = 1
    while fanout ** (height + 1) <= BLOCK_LEAVES:
        height += 1
    # A text that no group has stands for null and sorts before all others.
    part = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    leaves = written(rows.select(part.alias("part"), F.col(key).alias("key"), hashed(columns).alias("leaf"),
                                 F.struct(*(carry or [key, group])).alias("own")))
    placed = numbered_in_order(leaves).drop("key").withColumn("block", F.expr(f"position div {fanout ** height}"))
    dealt = placed.repartition("part", "block").sortWithinPartitions("part", "block", "position")
    added = StructType.fromDDL(f"node string, proof {SIBLINGS}")
    hashes = written(dealt.mapInArrow(_blocks(fanout, height), StructType([*dealt.schema, *added])))

    blocks = hashes.groupBy("part", F.col("block").alias("place")).agg(
        F.first("node").alias("node"), F.expr(f"(first(size) - 1) div {fanout ** height} + 1").alias("count"))
    blocks = written(climbed(blocks, fanout))
    groups = blocks.filter("place = 0").select(F.lit("").alias("part"), F.col("part").alias("key"), F.col("node").alias("leaf"))
    groups = numbered_in_order(groups).select("part", "key", F.col("position").alias("place"),
                                              F.col("size").alias("count"), F.col("leaf").alias("node"))
    tops = climbed(groups.drop("key"), fanout).select("place", F.col("node").alias("root"), F.col("proof").alias("top"))
    tops = groups.select(F.col("key").alias("part"), "place").join(tops, "place").drop("place")
    above = blocks.join(tops, "part").select("part", F.col("place").alias("block"), F.col("node").alias("subroot"),
                                             "root", F.concat("proof", "top").alias("above"))
    return hashes.join(above, ["part", "block"]).select(
        "own.*", "leaf", "subroot", "root", F.concat("proof", "above").alias("proof"))
