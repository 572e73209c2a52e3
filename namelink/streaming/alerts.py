"""Continuous jobs that tell users what changed: corrected policies, and news about their companies."""

from __future__ import annotations

from functools import reduce
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from namelink import schema as S
from namelink.functions.names import compat_key
from namelink.operators.joins import join_with_small_side, materialize
from namelink.operators.updates import OPS, normalized_op
from namelink.plans import matching as M
from namelink.sources import layers, sinks
from namelink.streaming.feeds import batch_version, read_versions, write_batch

CONTENT = ["InsName", "State", "City", "ZIP_Code"]
CHANGED = {"name_changed": "InsName", "state_changed": "State", "city_changed": "City", "zip_changed": "ZIP_Code"}
CORRECTIONS = T.StructType([S.POLICIES[c] for c in ("Pol_Num", "received_at", *CONTENT)]
                           + [T.StructField(c, T.BooleanType()) for c in CHANGED])

RECENT_MICROS = 30 * 86400 * 1_000_000
ALERTS = T.StructType([S.POLICIES["Pol_Num"], S.REGISTRY["company_id"], S.POLICIES["bound_at"],
                       S.REGISTRY_UPDATES["delivered_at"], S.REGISTRY_UPDATES["op"]])


def corrections(seen: DataFrame) -> DataFrame:
    """Per policy, contents that it has at one moment but not at the moment before.

    ``seen`` has one row for each policy, whose ``rows`` are its different (received_at, content)."""
    moments = (seen.select("Pol_Num", F.explode("rows").alias("row"))
               .groupBy("Pol_Num", F.col("row.received_at").alias("received_at"))
               .agg(F.collect_set(F.struct(*[f"row.{c}" for c in CONTENT])).alias("contents")))
    before = F.lag("contents").over(Window.partitionBy("Pol_Num").orderBy("received_at"))
    rows = (moments.withColumn("before", before).filter(F.col("before").isNotNull())
            .select("Pol_Num", "received_at", "before", F.explode("contents").alias("now")))

    def new(part) -> F.Column:
        return ~F.exists("before", lambda old: part(old).eqNullSafe(part(F.col("now"))))

    return rows.filter(new(lambda row: row)).select(
        "Pol_Num", "received_at", "now.*",
        *[new(itemgetter(column)).alias(name) for name, column in CHANGED.items()])


def stream_policy_corrections(policies: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the table of corrections current as policy rows arrive, in any order.

    The state holds each policy's different rows.  A micro-batch works out the corrections of the policies it
    touches anew and replaces theirs alone, so a late row also revises what was written before."""
    spark = policies.sparkSession
    if not sinks.table_exists(spark, table):
        layers.write_base(spark.createDataFrame([], CORRECTIONS), table, batch_version(-1))
    seen = policies.groupBy("Pol_Num").agg(F.collect_set(F.struct("received_at", *CONTENT)).alias("rows"))

    def revise(batch: DataFrame, batch_id: int) -> None:
        touched = materialize(batch)
        layers.replace_keys(corrections(touched), touched, table, "Pol_Num", batch_version(batch_id))

    return (seen.writeStream.outputMode("update").foreachBatch(revise)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _recent(links: DataFrame, news: DataFrame) -> DataFrame:
    """Alerts for policies of ``links`` that were bound in the 30 days before a delivery of ``news``."""
    at = F.unix_micros("delivered_at")
    first, last = (F.lit(v).cast("long") for v in news.agg(F.min(at), F.max(at)).first())
    # Stored links of other times are not read.
    links = links.filter(F.col("bound_at").between(F.timestamp_micros(first - RECENT_MICROS), F.timestamp_micros(last)))
    period = lambda c: F.floor(F.unix_micros(c) / RECENT_MICROS)
    news = news.withColumn("period", F.explode(F.array(period("delivered_at"), period("delivered_at") - 1)))
    after = at - F.unix_micros("bound_at")
    return (join_with_small_side(links.withColumn("period", period("bound_at")), news, ["company_id", "period"], unit="Pol_Num")
            .filter(after.between(0, RECENT_MICROS)).select(ALERTS.fieldNames()))


def stream_match_recent_deliveries(policies: DataFrame, updates: DataFrame, registry: DataFrame, table: str,
                                   checkpoint: str) -> StreamingQuery:
    """One alert for each registry delivery that touches the company of a policy bound in the 30 days before it.

    Both feeds are streams that may be late by any time, so all their rows are kept: as files beside the alerts,
    as they would outgrow the memory.  A micro-batch joins its policies with all deliveries, and its deliveries
    with the earlier policies."""
    spark = registry.sparkSession
    winners = materialize(M.key_winners(registry, keep_id=True).select("name_key", "company_id"))
    feed = (policies.filter(F.col("InsName").isNotNull()).select("Pol_Num", "InsName", "bound_at")
            .unionByName(updates.select("company_id", "delivered_at", normalized_op().alias("op"))
                         .filter(F.col("op").isin(*OPS)), allowMissingColumns=True))

    def alert(batch: DataFrame, batch_id: int) -> None:
        named = batch.filter("op IS NULL").select("Pol_Num", "bound_at", compat_key(F.col("InsName")).alias("name_key"))
        linked = join_with_small_side(named, winners, ["name_key"], unit="Pol_Num")
        write_batch(linked.select("Pol_Num", "company_id", "bound_at"), f"{table}/links", batch_id)
        write_batch(batch.filter("op IS NOT NULL").select("company_id", "delivered_at", "op").distinct(),
                    f"{table}/news", batch_id)
        (old_links, links), (old_news, news) = (read_versions(spark, f"{table}/{name}", batch_id, ALERTS)
                                                for name in ("links", "news"))
        found = [_recent(links.drop("delivered_at", "op"), both.select("company_id", "delivered_at", "op"))
                 for links, both in ((links, old_news.unionByName(news)), (old_links, news)) if not both.isEmpty()]
        earlier, _ = read_versions(spark, f"{table}/alerts", batch_id, ALERTS)
        rows = reduce(DataFrame.unionByName, found, earlier.limit(0)).distinct()
        write_batch(rows.join(earlier, ALERTS.fieldNames(), "left_anti"), f"{table}/alerts", batch_id)

    return (feed.writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def recent_delivery_alerts(spark: SparkSession, table: str) -> DataFrame:
    """All alerts written so far."""
    return reduce(DataFrame.unionByName, read_versions(spark, f"{table}/alerts", None, ALERTS))


# ---------------------------------------------------------------------------
# DuckDB statements stating the final content of the tables.

_CONTENT = ", ".join(CONTENT)

STREAM_POLICY_CORRECTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT Pol_Num, received_at, {_CONTENT},
                  dense_rank() OVER (PARTITION BY Pol_Num ORDER BY received_at) AS moment FROM policies)
SELECT Pol_Num, received_at, {_CONTENT}, {", ".join(
    f'''NOT EXISTS (SELECT 1 FROM d b WHERE b.Pol_Num = d.Pol_Num AND b.moment = d.moment - 1
                AND b.{column} IS NOT DISTINCT FROM d.{column}) AS {name}''' for name, column in CHANGED.items())}
FROM d WHERE moment > 1 AND NOT EXISTS (
  SELECT 1 FROM d b WHERE b.Pol_Num = d.Pol_Num AND b.moment = d.moment - 1
  AND {" AND ".join(f"b.{c} IS NOT DISTINCT FROM d.{c}" for c in CONTENT)})
"""

STREAM_MATCH_RECENT_DELIVERIES_SQL = f"""
WITH w AS ({M.winners_sql(M.COMPAT_KEY_SQL.format(name="BusinessName"), "company_id")}),
p AS (SELECT DISTINCT p.Pol_Num, w.company_id, p.bound_at
      FROM policies p JOIN w ON {M.COMPAT_KEY_SQL.format(name="p.InsName")} = w.name_key),
u AS (SELECT DISTINCT company_id, delivered_at, upper(trim(op, ' ')) AS op FROM registry_updates
      WHERE upper(trim(op, ' ')) IN ('I', 'U', 'D'))
SELECT p.Pol_Num, p.company_id, p.bound_at, u.delivered_at, u.op
FROM p JOIN u ON p.company_id = u.company_id AND epoch_us(u.delivered_at) - epoch_us(p.bound_at) BETWEEN 0 AND {RECENT_MICROS}
"""
