"""Queries whose result is not fixed: checked against brute force or an exact twin."""

import pytest
from namelink.plans import jobs, matching, reports
from namelink.sources import tables as T
from tests.helpers import duck


def population(folder):
    """(state, Pol_Num, company_id) winners not yet reviewed, by DuckDB."""
    sql = f"""
    WITH idx AS ({reports.BUILD_REGISTRY_KEY_INDEX_SQL})
    SELECT DISTINCT upper(trim(p.State, ' ')) AS state, p.Pol_Num, idx.company_id
    FROM policies p JOIN idx ON {reports._CK_P.replace('InsName', 'p.InsName')} = idx.name_key
    WHERE NOT EXISTS (SELECT 1 FROM match_reviews r
                      WHERE r.Pol_Num = p.Pol_Num AND r.company_id = idx.company_id)
    """
    return duck(folder, sql)[1]


def test_minhash_recall_on_tables(spark, sf001):
    exact = {(r.InsName, r.company_id): r.similarity
             for r in jobs.fuzzy_match_candidates(spark, sf001).collect()}
    approx = {(r.InsName, r.company_id): r.similarity
              for r in jobs.approx_fuzzy_match(spark, sf001).collect()}
    assert set(approx) <= set(exact)
    assert all(abs(approx[k] - exact[k]) < 1e-12 for k in approx)
    assert {k for k, v in exact.items() if v == 1.0} <= set(approx)
    assert len(approx) >= 0.95 * len(exact)


def test_explain_matches_against_python_rules(spark, sf001):
    import re

    from namelink.functions.names import COMPAT_PATTERNS

    def fired(name):
        s, out = name.lower(), []
        for p in COMPAT_PATTERNS:
            t = re.sub(p, "", s)
            if t != s:
                out.append(p)
            s = t
        return out

    rows = reports.explain_matches(
        matching.match_normalized(T.policies_at(spark, sf001), T.registry_at(spark, sf001))).collect()
    assert rows
    for r in rows:
        assert r.policy_rules == fired(r.InsName)
        assert r.registry_rules == fired(r.BusinessName)
        assert r.same_name == (r.InsName.lower() == r.BusinessName)
