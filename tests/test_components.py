"""Connected components against a brute-force union-find over made-up edges."""

from pyspark.sql import functions as F

from namelink.operators.components import connected_components, link_components


def union_find(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for i, hub in edges:
        by_hub.setdefault(hub, []).append(i)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    return {i: min(j for j in ids if find(j) == find(i)) for i in ids}


def test_components_match_union_find(spark):
    ids = list(range(1, 16))
    # a chain through alternating hubs, a star, and isolated nodes
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (9, "c"),
             (5, "s"), (6, "s"), (7, "s"), (8, "t"), (7, "t"), (12, "u"), (13, "u")]
    nodes = spark.createDataFrame([(i,) for i in ids], "id long")
    edf = spark.createDataFrame(edges, "id long, hub string")
    got = {r.id: r.component for r in connected_components(nodes, edf).collect()}
    assert got == union_find(ids, edges)


def test_long_chain_is_one_component(spark):
    n = 300
    nodes = spark.range(n)
    edges = nodes.select("id", F.explode(F.array("id", F.col("id") + 1)).alias("hub"))
    got = connected_components(nodes, edges).collect()
    assert len(got) == n and {r.component for r in got} == {0}


def test_random_links_against_a_search(spark):
    import random

    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(900, i) for i in range(400, 700)]
    near = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    want = {}
    for start in sorted(near):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in want:
                want[node] = start
                stack += near[node]
    got = link_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == {k: v for k, v in want.items() if k != v}
