"""The runnable streaming jobs over tables stored as one file and as folders of part files."""

import pytest

from namelink.streaming import jobs

from .helpers import bag

TABLES = ["policies", "registry", "registry_updates"]


@pytest.fixture(scope="module")
def in_parts(spark, data_root, work_dir):
    for table in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3) \
            .write.parquet(f"{work_dir}/parts/{table}.parquet")
    return f"{work_dir}/parts"


@pytest.mark.parametrize("job", ["stream_match_exact", "stream_dedupe_policies", "stream_late_policies",
                                 "stream_daily_intake", "stream_apply_registry_updates"])
def test_same_rows_from_one_file_and_from_parts(spark, data_root, in_parts, job):
    rows = [bag(tuple(r) for r in getattr(jobs, job)(spark, folder).collect())
            for folder in (f"{data_root}/sf0.001", in_parts)]
    assert rows[0] and rows[0] == rows[1]


def test_missing_table_is_an_error(spark, work_dir):
    with pytest.raises(FileNotFoundError):
        jobs.stream_dedupe_policies(spark, f"{work_dir}/nowhere")
