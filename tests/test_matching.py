"""The matchers on a small hand-made case, on the odd tables, and their laws."""

import math

import pytest
from pyspark.sql import functions as F

from namelink import schema as S
from namelink.operators import candidates as C
from namelink.operators.joins import (BROADCAST_BYTES_CONF, BROADCAST_ROWS_CONF, HOT_SHARE_CONF,
                                      ROWS_PER_KEY_CONF, can_broadcast, hot_keys, salted_join)
from namelink.plans import matching as M
from namelink.sources import tables as T
from tests.helpers import bag, assert_same_bag, duck

# Made-up policies and listings covering ties, repeats, nulls, empty keys and
# ineligible revenue.
POLICIES = [
    ("P1", "Acme Inc", "NY", "Albany", "12207"), ("P1", "Acme Inc", "NY", "Albany", "12207"),
    ("P2", "ACME, LLC", "MA", "Boston", "02108"), ("P3", "Twin Ltd", "TX", "Austin", "73301"),
    ("P4", "Zero Corp", "OH", "Akron", "44301"), ("P5", "Nobody LP", "NV", "Reno", "89501"),
    ("P6", None, "UT", "Provo", "84601"), ("P7", "***", "OR", "Salem", "97301"),
]
REGISTRY = [
    (1, "Acme Inc", 100.0, "0111", "111140", 10), (2, "ACME INC", 50.0, "0111", "111140", 5),
    (3, "Acme Corporation", 900.0, "3571", "334111", 90), (4, "Twin Ltd", 70.0, "5812", "722511", 7),
    (5, "Twin Ltd", 70.0, "5812", "722511", 8), (6, "Twin Ltd", 70.0, "5812", "722511", 8),
    (7, "Zero Corp", 0.0, "7372", "511210", 1), (8, "Zero Corp", -5.0, "7372", "511210", 1),
    (9, "Zero Corp", None, "7372", "511210", 1), (10, None, 10.0, None, None, None),
    (11, "...", 5.0, None, None, 2),
]


@pytest.fixture(scope="module")
def small(spark):
    pol = spark.createDataFrame(POLICIES, "Pol_Num string, InsName string, State string, City string, ZIP_Code string")
    reg = spark.createDataFrame([r + (None, None, None) for r in REGISTRY], S.REGISTRY)
    return pol, reg


def _pairs(df, id_col="Pol_Num"):
    return sorted((r[0], r[1], r[2]) for r in df.select(id_col, "BusinessName", "EmployeesTotal").collect())


def test_distinct_and_dedupe(small):
    pol, _ = small
    assert C.distinct_names(pol).count() == 7
    assert C.count_distinct_names(pol).first()[0] == 7
    assert C.dedupe_policies(pol).count() == 7


def test_join_exact_name(small):
    pol, reg = small
    out = C.join_exact_name(pol, reg)
    assert out.count() == 10
    assert sorted(r.company_id for r in out.collect()) == [1, 1, 2, 2, 4, 5, 6, 7, 8, 9]


def test_match_exact(small):
    pol, reg = small
    out = M.match_exact(pol, reg)
    assert out.columns == S.MATCH_COLS
    assert _pairs(out) == [("P1", "acme inc", 10), ("P1", "acme inc", 10), ("P3", "twin ltd", 7),
                           ("P3", "twin ltd", 8), ("P3", "twin ltd", 8)]


def test_join_name_key(small):
    pol, reg = small
    out = C.join_name_key(pol, reg)
    assert out.count() == 13
    assert C.dedupe_candidates(out).count() == 12
    back = C.join_back_policies(pol, C.dedupe_candidates(out))
    assert back.count() == 12


def test_match_normalized(small):
    pol, reg = small
    out = M.match_normalized(pol, reg)
    assert _pairs(out) == [("P1", "acme corporation", 90), ("P2", "acme corporation", 90),
                           ("P3", "twin ltd", 7), ("P3", "twin ltd", 8), ("P7", "...", 2)]


def test_match_normalized_token(small):
    pol, reg = small
    out = M.match_normalized_token(pol, reg)
    assert _pairs(out) == [("P1", "acme corporation", 90), ("P2", "acme corporation", 90),
                           ("P3", "twin ltd", 7), ("P3", "twin ltd", 8)]


def test_cascade_and_layers(small):
    pol, reg = small
    out = M.match_cascade(pol, reg).collect()
    layer_of = {(r.Pol_Num, r.InsName): r.layer for r in out}
    assert layer_of[("P1", "Acme Inc")] == 1 and layer_of[("P2", "ACME, LLC")] == 2
    # each distinct policy row under one layer only
    assert len({(r.Pol_Num, r.InsName, r.layer) for r in out}) == len(
        {(r.Pol_Num, r.InsName) for r in out})
    l1, l2 = M.match_both_layers(pol, reg)
    assert l1.count() == 5 and l2.count() == 5


@pytest.mark.parametrize("name", ["match_exact", "match_normalized", "match_normalized_token"])
def test_matchers_on_odd_tables(spark, odd_dir, name):
    pol, reg = T.policies_at(spark, odd_dir), T.registry_at(spark, odd_dir)
    cols, rows = duck(odd_dir, getattr(M, name.upper() + "_SQL"))
    assert_same_bag(getattr(M, name)(pol, reg), cols, rows, name)


def test_salted_path_equals_broadcast_path(spark, odd_dir):
    pol, reg = T.policies_at(spark, odd_dir), T.registry_at(spark, odd_dir)
    want = M.match_normalized(pol, reg).collect()
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    spark.conf.set(HOT_SHARE_CONF, "0.01")
    try:
        salted = M.match_normalized(pol, reg)
        plan = salted._jdf.queryExecution().executedPlan().toString()
        got = salted.collect()
        exact_got = M.match_exact(pol, reg).count()
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)
        spark.conf.unset(HOT_SHARE_CONF)
    assert "_salt" in plan
    assert bag(got) == bag(want)
    assert exact_got == M.match_exact(pol, reg).count()


def test_laws_on_sample_tables(spark, sf001):
    pol, reg = T.policies_at(spark, sf001), T.registry_at(spark, sf001)
    norm = M.match_normalized(pol, reg)
    assert norm.count() == norm.distinct().count()
    assert norm.filter(~((F.col("Revenue") > 0) | F.isnan("Revenue"))).count() == 0
    exact = M.match_exact(pol, reg).groupBy("InsName").agg(F.max("Revenue").alias("e"))
    both = exact.join(norm.groupBy("InsName").agg(F.max("Revenue").alias("n")), "InsName", "left")
    rows = both.collect()
    assert all(r.n is not None and (r.n >= r.e or math.isnan(r.n)) for r in rows)


def test_plan_has_one_policy_shuffle_and_no_python(spark, sf001):
    out = M.match_normalized(T.policies_at(spark, sf001), T.registry_at(spark, sf001))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hot_keys_are_cut_by_their_pairs(spark):
    # made-up skewed keys: "a" has many records, "b" few records and many listings, the rest are rare
    big = spark.createDataFrame([("a", i) for i in range(3000)] + [("b", i) for i in range(3)]
                                + [(f"k{i}", i) for i in range(500)], "k string, v long")
    small = spark.createDataFrame([("a", "A"), ("a", "AA")] + [("b", f"B{i}") for i in range(2000)]
                                  + [(f"k{i}", "K") for i in range(0, 500, 2)] + [("z", "Z")], "k string, name string")
    got = {r.k: (r._big_parts, r._small_parts) for r in hot_keys(big, small, ["k"], "inner", 0.05).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"][0] > 1 and got["a"][1] == 1  # cut by its records
    assert got["b"][0] == 1 and got["b"][1] > 1  # cut by its listings
    for how in ("inner", "left", "left_semi", "left_anti"):
        want = bag(big.join(small, ["k"], how).collect())
        assert bag(salted_join(big, small, ["k"], how, 0.05).collect()) == want, how


def test_equal_records_meet_in_the_shuffle_of_the_join(spark):
    # made-up records, each twice, a third of them with one key
    big = spark.createDataFrame([("a" if i % 3 else f"k{i % 50}", f"P{i}", None if i % 7 else "x") for i in range(2000)] * 2
                                + [(None, "P1", "x")] * 2, "k string, record string, note string").repartition(5)
    small = spark.createDataFrame([("a", 1), ("a", 2), ("k3", 3), ("k3", 4), ("z", 5)], "k string, n int")
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = salted_join(big, small, ["k"], how, 0.01, unit="record", distinct=True)
        assert bag(got.collect()) == bag(big.distinct().join(small, ["k"], how).collect()), how
    plan = salted_join(big, small, ["k"], distinct=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # one for each side


def test_salted_join_never_broadcasts_its_sides(spark):
    # A few rows that multiply when exploded: Spark takes them for a tiny table.
    names = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    many = names.select("k", F.explode(F.sequence(F.lit(1), F.lit(5000))).alias("rule"))
    joined = salted_join(names, many, ["k"], "left")
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 10_000


def test_broadcast_needs_few_rows_bytes_and_rows_per_key(spark):
    small = spark.createDataFrame([("a", "x" * 1000)] * 5 + [("b", None)], "k string, name string")
    assert can_broadcast(small, ["k"])
    for conf, value in ((BROADCAST_ROWS_CONF, 5), (BROADCAST_BYTES_CONF, 5000), (ROWS_PER_KEY_CONF, 4)):
        spark.conf.set(conf, value)
        try:
            assert not can_broadcast(small, ["k"]), conf
        finally:
            spark.conf.unset(conf)
