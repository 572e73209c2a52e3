"""The command-line runner delivers a job's result as a committed table."""

import os

from namelink.__main__ import available_jobs, main
from namelink.plans import jobs
from namelink.sources import sinks


def test_runner_delivers_job_result(spark, work_dir, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = f"{work_dir}/cli-output"
    assert "match_normalized" in available_jobs() and "stream_dedupe_policies" in available_jobs()
    assert main(["match_exact", folder, out, "--shuffle-partitions", "8"]) == 0
    delivered = sinks.read_table(spark, out)
    assert delivered.count() == jobs.match_exact(spark, folder).count()
