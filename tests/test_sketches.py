"""Approximate profiling within its stated error, against exact answers."""

from pyspark.sql import functions as F

from namelink.functions.names import compat_key
from namelink.plans import jobs
from namelink.sources import tables as T


def test_approx_distinct_names(spark, sf001):
    est = {r.source_system: r.names_estimate for r in jobs.approx_distinct_names(spark, sf001).collect()}
    exact = T.policies_at(spark, sf001).groupBy("source_system").agg(
        F.count_distinct("InsName").alias("n")).collect()
    for r in exact:
        assert abs(est[r.source_system] - r.n) <= 0.05 * r.n


def test_approx_hot_keys(spark, sf001):
    got = {r.name_key: r.share_estimate for r in jobs.approx_hot_keys(spark, sf001).collect()}
    keyed = T.policies_at(spark, sf001).filter(F.col("InsName").isNotNull()) \
        .select(compat_key(F.col("InsName")).alias("k"))
    total = keyed.count()
    shares = {r.k: r.n / total for r in keyed.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(k in got for k, s in shares.items() if s >= 0.01)
    assert all(shares[k] >= 0.005 for k in got)
    assert all(abs(got[k] - shares[k]) <= 0.1 * shares[k] for k in got)


def test_approx_revenue_quantiles(spark, sf001):
    values = sorted(r.Revenue for r in T.registry_at(spark, sf001)
                    .filter((F.col("Revenue") > 0) & ~F.isnan("Revenue")).collect())
    n = len(values)
    for r in jobs.approx_revenue_quantiles(spark, sf001).collect():
        below = sum(v <= r.revenue for v in values)
        above = sum(v >= r.revenue for v in values)
        assert r.revenue in values
        assert below >= (r.p - 0.01) * n and above >= (1 - r.p - 0.01) * n
