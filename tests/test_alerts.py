"""Streams that go on where they stopped, over files that land in any order."""

import pytest

from namelink.streaming import alerts, jobs

from .helpers import assert_same_bag, duck


@pytest.mark.parametrize("job, sql", [("stream_policy_corrections", alerts.STREAM_POLICY_CORRECTIONS_SQL),
                                      ("stream_match_recent_deliveries", alerts.STREAM_MATCH_RECENT_DELIVERIES_SQL)])
def test_files_land_one_by_one(spark, data_root, work_dir, job, sql):
    source, folder = f"{data_root}/sf0.001", f"{work_dir}/landing/{job}"
    for table in ("registry", "registry_updates"):
        spark.read.parquet(f"{source}/{table}.parquet").coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    policies = spark.read.parquet(f"{source}/policies.parquet")
    for part in policies.randomSplit([1.0, 1.0, 1.0], 3):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/policies.parquet")
        getattr(jobs, job)(spark, folder)
    cols, rows = duck(source, sql)
    assert rows
    for _ in range(2):  # a further call finds nothing new
        assert_same_bag(getattr(jobs, job)(spark, folder), cols, rows, job)


def test_alerts_keep_no_rows_in_memory(spark, data_root, work_dir):
    # The feeds' rows lie in files, so that the state of the stream doesn't grow with them.
    source = f"{data_root}/sf0.001"
    query = alerts.stream_match_recent_deliveries(
        jobs._policies(spark, source), jobs._updates(spark, source), spark.read.parquet(f"{source}/registry.parquet"),
        f"{work_dir}/alerts/table", f"{work_dir}/alerts/checkpoint")
    query.awaitTermination()
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)
