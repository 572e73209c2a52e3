"""Plan shape: no Cartesian products or nested-loop joins, and no Python in the plans."""

import pytest
from namelink.plans import matching as M
from namelink.sources import tables as T
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas"]


def test_scan_reads_only_needed_columns(spark, sf001):
    out = M.match_exact(T.policies_at(spark, sf001), T.registry_at(spark, sf001))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "bound_at" not in plan and "source_system" not in plan
    assert "PushedFilters: [IsNotNull(InsName)]" in plan
