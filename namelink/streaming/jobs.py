"""Runnable streaming jobs: each treats the stored table files in a folder as the
landing zone of a feed, consumes everything available, and returns the sink as
read back.  Each job keeps its sinks and checkpoints in one folder for each landing zone, so a call
after a stop, or after more files have landed, goes on where the last one ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from namelink import schema as S
from namelink.session import kept_path
from namelink.sources import layers, tables
from namelink.sources.sinks import is_folder
from namelink.streaming import alerts, feeds

QUARANTINE = T.StructType(S.POLICIES.fields + [T.StructField("delay_seconds", T.LongType())])

FILES_PER_BATCH_CONF = "spark.namelink.stream.filesPerBatch"
DEFAULT_FILES_PER_BATCH = "1000"


def _landed(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> DataFrame:
    """The stream of one stored table, be it a single file or a folder of part files."""
    path = f"{folder}/{table}.parquet"
    files = int(spark.conf.get(FILES_PER_BATCH_CONF, DEFAULT_FILES_PER_BATCH))
    if is_folder(spark, path):
        return feeds.read_stream(spark, path, schema, files_per_trigger=files)
    return feeds.read_stream(spark, folder, schema, glob=f"{table}.parquet", files_per_trigger=files)


def _policies(spark: SparkSession, folder: str) -> DataFrame:
    return _landed(spark, folder, "policies", S.POLICIES)


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return _landed(spark, folder, "registry_updates", S.REGISTRY_UPDATES)


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_match_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Layer 1 over the policy feed, appended to a file sink."""
    run = kept_path(spark, "stream_match_exact", folder)
    _await(feeds.stream_match_exact(_policies(spark, folder), tables.registry_at(spark, folder),
                                    f"{run}/sink", f"{run}/checkpoint"))
    return spark.read.schema(S.MATCH).parquet(f"{run}/sink")


def stream_match_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Layer 2 over the policy feed, repeats suppressed across the stream."""
    run = kept_path(spark, "stream_match_normalized", folder)
    _await(feeds.stream_match_normalized(_policies(spark, folder), tables.registry_at(spark, folder),
                                         f"{run}/sink", f"{run}/checkpoint"))
    return spark.read.schema(S.MATCH).parquet(f"{run}/sink")


def stream_dedupe_policies(spark: SparkSession, folder: str) -> DataFrame:
    """First copies of the policy feed's rows."""
    run = kept_path(spark, "stream_dedupe_policies", folder)
    _await(feeds.stream_dedupe_policies(_policies(spark, folder), f"{run}/sink", f"{run}/checkpoint"))
    return spark.read.schema(S.POLICIES).parquet(f"{run}/sink")


def stream_late_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined late rows of the policy feed; on-time rows go to the main sink."""
    run = kept_path(spark, "stream_late_policies", folder)
    _await(*feeds.stream_late_policies(_policies(spark, folder), f"{run}/quarantine", f"{run}/main",
                                       f"{run}/checkpoint"))
    return spark.read.schema(QUARANTINE).parquet(f"{run}/quarantine")


def stream_daily_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Daily intake counts of the policy feed by UTC binding date."""
    run = kept_path(spark, "stream_daily_intake", folder)
    _await(*feeds.stream_daily_intake(_policies(spark, folder), f"{run}/counts", f"{run}/checkpoint"))
    return feeds.daily_intake_table(spark, f"{run}/counts")


def stream_apply_registry_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The registry kept current by the delivery stream."""
    run = kept_path(spark, "stream_apply_registry_updates", folder)
    _await(feeds.stream_apply_registry_updates(_updates(spark, folder),
                                               tables.registry_at(spark, folder),
                                               f"{run}/registry", f"{run}/checkpoint"))
    return feeds.current_registry(spark, f"{run}/registry", tables.registry_at(spark, folder))


def stream_match_live_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Layer 2 on the policy feed against a registry another stream keeps current;
    both streams run at the same time, and the result follows all deliveries."""
    run = kept_path(spark, "stream_match_live_registry", folder)
    registry_q = feeds.stream_apply_registry_updates(_updates(spark, folder),
                                                     tables.registry_at(spark, folder),
                                                     f"{run}/registry", f"{run}/registry_checkpoint")
    match_q = feeds.stream_match_live_registry(_policies(spark, folder),
                                               tables.registry_at(spark, folder), f"{run}/registry",
                                               f"{run}/matched", f"{run}/match_checkpoint")
    _await(registry_q, match_q)
    return feeds.live_matches(spark, f"{run}/matched", f"{run}/registry", tables.registry_at(spark, folder))


def stream_policy_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections in the policy feed, kept current as rows arrive."""
    run = kept_path(spark, "stream_policy_corrections", folder)
    _await(alerts.stream_policy_corrections(_policies(spark, folder), f"{run}/table", f"{run}/checkpoint"))
    return layers.read_layers(spark, f"{run}/table", "Pol_Num")


def stream_match_recent_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts about registry deliveries for the companies of recently bound policies."""
    run = kept_path(spark, "stream_match_recent_deliveries", folder)
    _await(alerts.stream_match_recent_deliveries(_policies(spark, folder), _updates(spark, folder),
                                                 tables.registry_at(spark, folder), f"{run}/table", f"{run}/checkpoint"))
    return alerts.recent_delivery_alerts(spark, f"{run}/table")
