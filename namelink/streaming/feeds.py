"""Structured Streaming jobs over the policy feed and the registry deliveries.

Every job reads files as they land (``readStream`` with a declared schema),
keeps its progress and state in a checkpoint folder, and writes through a sink
that is exactly-once across restarts:

* append-only outputs use Spark's file sink, whose commit log makes a replayed
  micro-batch invisible until it is committed once;
* outputs that are recomputed (counts) or merged (registry deltas) are written
  by ``foreachBatch`` as one version per batch id; a replayed batch finds its
  version committed and writes nothing.

State that must cover the whole stream (rows already seen) lives in Spark's
state store, so a repeat arriving any time later is still recognised.  Use the
RocksDB state store provider on a cluster (see :data:`namelink.session.RECOMMENDED_CONF`).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from namelink import schema as S
from namelink.functions.names import compat_key
from namelink.operators.candidates import keyed_policies
from namelink.operators.joins import can_broadcast, join_with_small_side, materialize, told_apart
from namelink.functions.numbers import parse_double, parse_long
from namelink.operators.updates import OPS, apply_latest, normalized_op
from namelink.plans import matching as M
from namelink.plans.registry import affected_keys
from namelink.sources import sinks

LATE_AFTER_SECONDS = 48 * 3600


def read_stream(spark: SparkSession, path: str, schema, glob: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``path`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def append_to_files(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending ``df`` to Parquet files, each row once even across restarts."""
    writer = (df.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def batch_version(batch_id: int) -> str:
    """Version name of a micro-batch's output; the base (-1) sorts before batch 0."""
    return f"v{batch_id:015d}"


def batch_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    latest = sinks.current_version(spark, table)
    return latest is not None and latest >= batch_version(batch_id)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as the version of ``table`` for micro-batch ``batch_id``, unless a
    previous attempt of the same batch already committed it."""
    if not batch_committed(df.sparkSession, table, batch_id):
        sinks.write_version(df, table, batch_version(batch_id))


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Union of the committed per-batch tables written under ``folder``."""
    parts = []
    for table in sinks.list_folders(spark, folder):
        version = sinks.current_version(spark, table)
        if version:
            parts.append(f"{table}/{version}")
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


def read_versions(spark: SparkSession, table: str, batch_id: int | None, schema) -> tuple[DataFrame, DataFrame]:
    """What the micro-batches before ``batch_id`` wrote to ``table``, and what this one wrote; without
    ``batch_id`` all counts as before."""
    parts: tuple[list[str], list[str]] = [], []
    for version in sinks.committed_versions(spark, table):
        own = batch_id is not None and version >= batch_version(batch_id)
        parts[own].append(f"{table}/{version}")
    nothing = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    return tuple(spark.read.schema(schema).parquet(*paths) if paths else nothing for paths in parts)


def join_static(stream: DataFrame, static: DataFrame, on: list[str]) -> DataFrame:
    """Stream-static join: the static side is materialised once and broadcast when
    its size is proven small, else joined by shuffle."""
    static = materialize(static)
    if can_broadcast(static):
        return stream.join(F.broadcast(static), on)
    return stream.join(static, on)


def late_flag() -> F.Column:
    delay = F.unix_micros("received_at") - F.unix_micros("bound_at")
    return delay > F.lit(LATE_AFTER_SECONDS * 1_000_000)


def delay_seconds() -> F.Column:
    delay = F.unix_micros("received_at") - F.unix_micros("bound_at")
    return F.floor(delay / F.lit(1_000_000)).cast("long")


def utc_date(col: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


# --- policy feed -----------------------------------------------------------

def stream_match_exact(policies: DataFrame, registry: DataFrame, sink: str,
                       checkpoint: str) -> StreamingQuery:
    """Layer 1 per arriving policy row against the static registry's winners."""
    index = M.keep_top_revenue(registry).select(
        "name_lower", F.col("name_lower").alias("BusinessName"), "Revenue", "SICCode",
        "NAICSCode", "EmployeesTotal")
    rows = (policies.filter(F.col("InsName").isNotNull())
            .select(*S.POLICY_COLS, F.lower("InsName").alias("name_lower")))
    return append_to_files(join_static(rows, index, ["name_lower"]).select(*S.MATCH_COLS), sink, checkpoint)


def stream_match_normalized(policies: DataFrame, registry: DataFrame, sink: str,
                            checkpoint: str) -> StreamingQuery:
    """Layer 2 on the feed: each distinct policy row matched once, however late a
    repeat arrives (the seen rows are streaming state)."""
    index = M.key_winners(registry, compat_key)
    rows = (policies.filter(F.col("InsName").isNotNull()).select(*S.POLICY_COLS)
            .dropDuplicates(S.POLICY_COLS)
            .withColumn("name_key", compat_key(F.col("InsName"))))
    return append_to_files(join_static(rows, index, ["name_key"]).select(*S.MATCH_COLS), sink, checkpoint)


def stream_dedupe_policies(policies: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """First copies of each policy row (all eight columns) to the sink."""
    return append_to_files(policies.dropDuplicates(S.POLICIES.fieldNames()), sink, checkpoint)


def stream_late_policies(policies: DataFrame, quarantine: str, main: str,
                         checkpoint: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Rows arriving more than 48 hours after binding go to the quarantine (with their
    delay), the others to the main sink.  Two queries over one source, each with its
    own commit log."""
    late = policies.filter(late_flag()).withColumn("delay_seconds", delay_seconds())
    on_time = policies.filter(~late_flag())
    return (append_to_files(late, quarantine, f"{checkpoint}/quarantine"),
            append_to_files(on_time, main, f"{checkpoint}/main"))


def stream_daily_intake(policies: DataFrame, table: str,
                        checkpoint: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Running counts per UTC binding date: rows and late rows, and distinct policy
    numbers.  Both are complete-mode aggregations whose state is the per-date
    counts (and the seen (date, Pol_Num) pairs); each batch writes the full
    counts as a new version, so no row is dropped for lateness."""
    dated = policies.withColumn("bound_date", utc_date("bound_at"))
    rows = dated.groupBy("bound_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(late_flag().cast("long")).alias("late_rows"))
    pols = (dated.select("bound_date", "Pol_Num").dropDuplicates()
            .groupBy("bound_date").agg(F.count(F.lit(1)).alias("policies")))

    def start(df: DataFrame, name: str) -> StreamingQuery:
        return (df.writeStream.outputMode("complete")
                .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{table}/{name}", batch_id))
                .option("checkpointLocation", f"{checkpoint}/{name}")
                .trigger(availableNow=True).start())

    return start(rows, "rows"), start(pols, "policies")


def daily_intake_table(spark: SparkSession, table: str) -> DataFrame:
    rows = sinks.read_table(spark, f"{table}/rows")
    pols = sinks.read_table(spark, f"{table}/policies")
    return rows.join(pols, "bound_date").select("bound_date", "rows", "policies", "late_rows")


# --- registry deliveries ---------------------------------------------------

def parsed_deliveries(updates: DataFrame) -> DataFrame:
    """Deliveries with op normalised (other ops dropped) and numbers converted."""
    return (updates.withColumn("op", normalized_op()).filter(F.col("op").isin(*OPS))
            .withColumn("Revenue", parse_double("Revenue"))
            .withColumn("EmployeesTotal", parse_long("EmployeesTotal")))


def stream_apply_registry_updates(updates: DataFrame, registry: DataFrame, table: str,
                                  checkpoint: str, snapshot_every: int = 20) -> StreamingQuery:
    """Keep the registry table current as deliveries land.

    The deciding delivery per company_id is a streaming ``max`` aggregation
    (latest delivered_at, a delete winning a tie), so an older delivery arriving
    later changes nothing.  In update mode each micro-batch carries only the
    companies whose decider changed; it is written as that batch's delta
    (``<table>/deltas``), so a batch costs in proportion to its changes.  Every
    ``snapshot_every`` batches the current registry is written as a new snapshot
    (``<table>/snapshot``).  :func:`current_registry` reads a snapshot and the
    deltas after it.  Locations always come from the base ``registry``.
    """
    deciding = parsed_deliveries(updates).groupBy("company_id").agg(F.max(F.struct(
        "delivered_at", (F.col("op") == "D").alias("is_delete"), "BusinessName", "Revenue",
        "SIC1", "NAICS1Code", "EmployeesTotal")).alias("d"))
    deciding = deciding.select("company_id", *[F.col("d")[c].alias(c) for c in DECIDER_COLS])
    spark = registry.sparkSession
    if sinks.current_version(spark, f"{table}/snapshot") is None:
        write_batch(registry, f"{table}/snapshot", -1)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")),
                    f"{table}/deltas/batch-{batch_id:015d}", batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            write_batch(current_registry(batch.sparkSession, table, registry),
                        f"{table}/snapshot", batch_id)

    return (deciding.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


DECIDER_COLS = ("delivered_at", "is_delete", "BusinessName", "Revenue", "SIC1", "NAICS1Code",
                "EmployeesTotal")


def _version_batch(version: str) -> int:
    return int(re.match(r"^v(-?\d+)-", version).group(1))


def current_registry(spark: SparkSession, table: str, registry: DataFrame) -> DataFrame:
    """The registry kept by :func:`stream_apply_registry_updates`: the latest snapshot
    with the deciders of later batches applied (the latest batch per company wins)."""
    snapshot_version = sinks.current_version(spark, f"{table}/snapshot")
    snapshot = sinks.read_table(spark, f"{table}/snapshot", schema=S.REGISTRY)
    since = _version_batch(snapshot_version)
    deltas = []
    for folder in sinks.list_folders(spark, f"{table}/deltas"):
        version = sinks.current_version(spark, folder)
        if version and _version_batch(version) > since:
            deltas.append(f"{folder}/{version}")
    if not deltas:
        return snapshot
    changed = spark.read.parquet(*deltas)
    latest = changed.groupBy("company_id").agg(
        F.max(F.struct("batch_id", *DECIDER_COLS)).alias("d"))
    deciders = materialize(latest.select("company_id", *[F.col("d")[c].alias(c) for c in DECIDER_COLS]))
    kept = snapshot.join(deciders.select("company_id"), "company_id", "left_anti")
    fresh = apply_latest(registry.join(deciders.select("company_id"), "company_id", "left_semi"),
                         deciders)
    return kept.unionByName(fresh)


def stream_match_live_registry(policies: DataFrame, registry: DataFrame, registry_table: str,
                               sink: str, checkpoint: str) -> StreamingQuery:
    """Layer 2 on the policy feed against the registry another stream keeps current
    (:func:`stream_apply_registry_updates` writing ``registry_table``): each
    micro-batch is matched against the registry as it stands when the batch runs.
    Its records are kept beside their matches, so that :func:`live_matches` can match
    them again when later deliveries change the companies of their names."""

    def match(batch: DataFrame, batch_id: int) -> None:
        current = current_registry(batch.sparkSession, registry_table, registry)
        keyed = materialize(keyed_policies(batch))
        write_batch(keyed, f"{sink}/records/batch-{batch_id:012d}", batch_id)
        write_batch(M.match_keyed(keyed, M.key_winners(current), distinct=False), f"{sink}/matches/batch-{batch_id:012d}", batch_id)

    return (policies.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def live_matches(spark: SparkSession, sink: str, registry_table: str, registry: DataFrame) -> DataFrame:
    """All matches of :func:`stream_match_live_registry`, as the registry stands now.

    Matches of names that no delivery touches are read as written; the records of the
    others are matched again, whichever registry their micro-batch saw."""
    key = [T.StructField("name_key", T.StringType())]
    stored = read_batches(spark, f"{sink}/matches", T.StructType(S.MATCH.fields + key))
    records = read_batches(spark, f"{sink}/records", T.StructType([S.POLICIES[c] for c in S.POLICY_COLS] + key))
    delivered = read_batches(spark, f"{registry_table}/deltas", T.StructType([
        S.REGISTRY["company_id"], T.StructField("is_delete", T.BooleanType()), S.REGISTRY["BusinessName"]]))
    keys = materialize(affected_keys(registry, delivered))
    concerned, others = told_apart(stored, keys, ["name_key"])
    kept = join_with_small_side(concerned, keys, ["name_key"], "left_anti").unionByName(others).select(*S.MATCH_COLS).distinct()
    again = join_with_small_side(told_apart(records, keys, ["name_key"])[0], keys, ["name_key"], "left_semi", unit="Pol_Num")
    winners = M.key_winners(current_registry(spark, registry_table, registry))
    return kept.unionByName(M.match_keyed(again, winners).select(*S.MATCH_COLS))


# ---------------------------------------------------------------------------
# DuckDB statements stating the final sink content of the stream jobs.

STREAM_DEDUPE_POLICIES_SQL = "SELECT DISTINCT * FROM policies"

STREAM_LATE_POLICIES_SQL = """
SELECT *, (epoch_us(received_at) - epoch_us(bound_at)) // 1000000 AS delay_seconds
FROM policies WHERE epoch_us(received_at) - epoch_us(bound_at) > 172800000000
"""

STREAM_DAILY_INTAKE_SQL = """
SELECT CAST(timezone('UTC', bound_at) AS DATE) AS bound_date, count(*) AS rows,
       count(DISTINCT Pol_Num) AS policies,
       sum(CASE WHEN epoch_us(received_at) - epoch_us(bound_at) > 172800000000 THEN 1 ELSE 0 END)
         AS late_rows
FROM policies GROUP BY 1
"""
