"""Likely links against the same model worked out over every single pair."""

import numpy as np

from namelink import schema as S
from namelink.plans import links as L

from .helpers import assert_same_bag, duck

# Made-up records: agreement on name and place in all mixtures, nulls, case and spaces, and repeated rows.
NAMES = ["Acme Inc", "ACME LLC", "Beta", "Gamma Works", "Delta", None, "...", "Omega"]
PLACES = [("NY", "Albany", "12207"), ("ny ", " albany", "12207-1234"), ("MA", "Boston", "02108"), (None, "Boston", None),
          ("TX", None, "73301"), ("TX", "Austin", " 73301")]


def tables(spark):
    policies = [(f"P{i}", NAMES[i % 7], *PLACES[i * i % 6], None, None, "x") for i in range(40)]
    registry = [(i, NAMES[i % 8], 1.0, None, None, None, *PLACES[(i * i + i // 9) % 6]) for i in range(24)]
    return (spark.createDataFrame(policies + policies[:9], S.POLICIES), spark.createDataFrame(registry, S.REGISTRY),
            policies, registry)


def fields(name, state, city, code):
    name = None if name in (None, "...") else name.lower().replace(" inc", "").replace(" llc", "").replace(" ", "")
    low = lambda x: None if x is None else x.strip(" ").lower()
    return name, low(state), low(city), None if code is None else code.strip(" ")[:5]


def test_equals_every_pair(spark):
    pol, reg, policies, registry = tables(spark)
    pairs = [(p[:5], r[0], [a is not None and a == b for a, b in zip(fields(*p[1:5]), fields(r[1], *r[6:9]))])
             for p in policies for r in registry]
    agree = np.array([x for _, _, x in pairs], float)
    p, m, u = 1 / len(registry), np.full(4, 0.9), agree.mean(0)
    for _ in range(20_000):
        link, other = (share * np.where(agree, of, 1 - of).prod(1) for share, of in ((p, m), (1 - p, u)))
        link = link / (link + other)
        p, m, u = link.mean(), link @ agree / link.sum(), (1 - link) @ agree / (1 - link).sum()
    want = {(p, c): x for (p, c, _), x in zip(pairs, link) if x >= 0.5}

    found, weights = L.link_probabilities(pol, reg)
    assert found.columns == [*S.POLICY_COLS, "company_id", "probability"]
    got = {(tuple(r[:5]), r[5]): r[6] for r in found.collect()}
    assert len(want) > 20 and got.keys() == want.keys() and found.count() == len(got)
    assert np.allclose([got[k] for k in want], list(want.values()), atol=1e-6)
    assert np.allclose([(r.p, r.m, r.u) for r in weights.collect()], list(zip([p] * 4, m, u)), atol=1e-6)


def test_no_pairs(spark):
    pol, reg, *_ = tables(spark)
    assert L.link_probabilities(pol, reg.limit(0))[0].count() == 0
    assert L.link_probabilities(pol.limit(0), reg)[0].count() == 0


def test_links_of_odd_tables(spark, odd_dir):
    from namelink.plans import jobs

    cols, rows = duck(odd_dir, L.PUBLISH_POLICY_LINKS_SQL)
    assert_same_bag(jobs.publish_policy_links(spark, odd_dir), cols, rows)
