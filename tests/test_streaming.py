"""Streaming jobs: final sink content, and restarts that neither lose nor double rows."""

import uuid

from pyspark.sql import functions as F

from tests.helpers import bag
from namelink import schema as S
from namelink.sources import tables as T
from namelink.streaming import feeds


def landing(spark, work_dir, sf001, parts=3):
    """Split the policy table into several files in a fresh landing folder."""
    folder = f"{work_dir}/landing-{uuid.uuid4().hex[:6]}"
    pol = T.policies_at(spark, sf001)
    for i in range(parts):
        pol.filter(F.abs(F.hash("Pol_Num", "received_at")) % parts == i) \
            .write.parquet(f"{folder}/part{i}")
    return folder, pol


def stream(spark, folder):
    return feeds.read_stream(spark, f"{folder}/*", S.POLICIES, files_per_trigger=1)


def test_dedupe_survives_restart(spark, work_dir, sf001):
    folder, pol = landing(spark, work_dir, sf001)
    sink, ck = f"{folder}-sink", f"{folder}-ck"
    feeds.stream_dedupe_policies(stream(spark, folder), sink, ck).awaitTermination()
    # a restart on the same checkpoint, and a late copy of rows already seen
    pol.limit(50).write.parquet(f"{folder}/part-late")
    feeds.stream_dedupe_policies(stream(spark, folder), sink, ck).awaitTermination()
    out = spark.read.schema(S.POLICIES).parquet(sink)
    assert out.count() == pol.distinct().count() == out.distinct().count()


def test_match_normalized_stream_equals_batch(spark, work_dir, sf001):
    from namelink.plans import matching as M

    folder, pol = landing(spark, work_dir, sf001)
    reg = T.registry_at(spark, sf001)
    sink, ck = f"{folder}-sink", f"{folder}-ck"
    feeds.stream_match_normalized(stream(spark, folder), reg, sink, ck).awaitTermination()
    pol.limit(100).write.parquet(f"{folder}/part-repeat")
    feeds.stream_match_normalized(stream(spark, folder), reg, sink, ck).awaitTermination()
    got = spark.read.schema(S.MATCH).parquet(sink).collect()
    want = M.match_normalized(pol, reg).collect()
    assert bag(got) == bag(want)


def test_late_rows_and_daily_counts(spark, work_dir, sf001):
    folder, pol = landing(spark, work_dir, sf001)
    q1, q2 = feeds.stream_late_policies(stream(spark, folder), f"{folder}-q", f"{folder}-m",
                                        f"{folder}-ck")
    q1.awaitTermination()
    q2.awaitTermination()
    late = spark.read.parquet(f"{folder}-q")
    main = spark.read.parquet(f"{folder}-m")
    assert late.count() + main.count() == pol.count()
    assert late.filter(F.col("delay_seconds") < 172800).count() == 0
    a, b = feeds.stream_daily_intake(stream(spark, folder), f"{folder}-counts", f"{folder}-ck2")
    a.awaitTermination()
    b.awaitTermination()
    counts = feeds.daily_intake_table(spark, f"{folder}-counts")
    assert counts.agg(F.sum("rows")).first()[0] == pol.count()
    assert counts.agg(F.sum("late_rows")).first()[0] == late.count()
