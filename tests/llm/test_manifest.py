from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from namelink.llm import manifest as mf

from .corpora import CLASHING, documents, odd_texts, with_keys

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes, fanout):
    """Brute force: the top, and per leaf the (before, after) texts of each level."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, groups = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start:start + fanout]
            for i in range(len(run)):
                for leaf in under[start + i]:
                    proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            parents.append(h("".join(run)))
            groups.append(sum(under[start:start + fanout], []))
        nodes, under = parents, groups
    return nodes[0], proofs


def expected(rows, fanout):
    first = lambda x: (x is not None, x if x is not None else 0)
    leaf = lambda r: h("".join("-" if r[c] is None else f"{len(str(r[c]).encode())}:{r[c]}" for c in COLUMNS))
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        leaves = sorted(((first(r["doc_id"]), leaf(r), r["doc_id"]) for r in rows if r["lang"] == lang))
        trees.append((leaves, *tree([x[1] for x in leaves], fanout)))
    root, tops = tree([t[1] for t in trees], fanout)
    return sorted(str((key, one, subroot, root, proof + top))
                  for (leaves, subroot, proofs), top in zip(trees, tops) for (_, one, key), proof in zip(leaves, proofs))


@pytest.mark.parametrize("fanout, block, n", [(2, 4, 75), (2, 4096, 30), (3, 9, 70), (4, 4, 61), (2, 2, 33), (2, 4, 1)])
def test_equals_brute_force(spark, monkeypatch, fanout, block, n):
    monkeypatch.setattr(mf, "BLOCK_LEAVES", block)
    langs = F.when(F.col("doc_id") % 10 == 1, "de").when(F.col("doc_id") == 2, "").when(F.col("doc_id") == 3, "é")
    docs = documents(spark, odd_texts(n=max(n, 10)), extra=True).withColumn("lang", F.coalesce(langs, "lang")).limit(n)
    docs = docs.withColumns({name: F.lit("x") for name in ("part", "key", "leaf", "own", "node", "proof", "position")})
    got = mf.manifest(docs, COLUMNS, fanout=fanout)
    assert got.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
    rows = got.withColumn("folded", mf.folded("leaf", "proof")).collect()
    assert all(r.folded == r.root for r in rows)
    found = sorted(str((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof])) for r in rows)
    assert found == expected(docs.collect(), fanout)


def test_null_and_repeated_keys(spark, monkeypatch):
    monkeypatch.setattr(mf, "BLOCK_LEAVES", 4)
    docs = with_keys(documents(spark, odd_texts(n=40)), [None, 5, 5, 7, None] * 8)
    docs = docs.unionByName(docs)
    rows = mf.manifest(docs, COLUMNS).collect()
    found = sorted(str((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof])) for r in rows)
    assert found == expected(docs.collect(), 2)


def test_changed_rows_are_found(spark):
    docs = documents(spark, odd_texts(n=30)).withColumn("now", F.concat("text", F.when(F.col("doc_id") % 3 == 0, "!").otherwise("")))
    docs = docs.withColumn("new_leaf", mf.hashed(["doc_id", "source", "lang", "n_chars", "now"]))
    rows = mf.manifest(docs, COLUMNS, carry=["doc_id", "new_leaf"]).withColumn("folded", mf.folded("new_leaf", "proof")).collect()
    assert {r.doc_id for r in rows if r.folded != r.root} == set(range(3, 30, 3))  # the text of 0 is null


def test_no_rows(spark):
    assert mf.manifest(documents(spark, ["x"]).limit(0), COLUMNS).count() == 0
