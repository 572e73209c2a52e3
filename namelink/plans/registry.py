"""Registry maintenance: deltas, point-in-time rebuilds, incremental rematching,
company-level deduplication and clustering of listings."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink import schema as S
from namelink.functions.names import COMPAT_KEY_SQL, TOKEN_KEY_SQL, compat_key, token_key
from namelink.operators.components import connected_components
from namelink.operators.joins import join_with_small_side, materialize, told_apart
from namelink.plans import matching as M

# The moment the point-in-time rebuild looks back to.
AS_OF_MOMENT = datetime(2025, 9, 30, 23, 59, 59, tzinfo=timezone.utc)


def affected_keys(registry: DataFrame, latest: DataFrame) -> DataFrame:
    """Compat keys whose candidate listings a set of deliveries changes: the old key
    of every touched listing and the new key of every upserted one."""
    touched = latest.select("company_id")
    old = (registry.join(touched, "company_id", "left_semi")
           .select(compat_key(F.col("BusinessName")).alias("name_key")))
    new = latest.filter(~F.col("is_delete")).select(compat_key(F.col("BusinessName")).alias("name_key"))
    return old.union(new).filter(F.col("name_key").isNotNull()).distinct()


def match_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Match rows added or removed between two versions of the layer-2 table, tagged
    'added' or 'removed', for notifying downstream users of a registry delivery.
    Rows are compared whole, nulls equal to nulls (set difference)."""
    cols = S.MATCH_COLS
    added = after.select(*cols).exceptAll(before.select(*cols)).distinct()
    removed = before.select(*cols).exceptAll(after.select(*cols)).distinct()
    return (added.select(F.lit("added").alias("change"), *cols)
            .unionByName(removed.select(F.lit("removed").alias("change"), *cols)))


def dedupe_registry(registry: DataFrame) -> DataFrame:
    """One surviving listing per token key: greatest revenue (NaN above every number,
    null below), then smallest company_id."""
    reg = registry.withColumn("token_key", token_key(F.col("BusinessName"))) \
        .filter(F.col("token_key").isNotNull())
    best = F.max(F.struct(F.col("Revenue"), (-F.col("company_id")).alias("neg_id"),
                          "company_id", "BusinessName", "SIC1", "NAICS1Code", "EmployeesTotal"))
    out = reg.groupBy("token_key").agg(best.alias("s"), F.count(F.lit(1)).alias("listings"))
    return out.select("token_key", *[F.col("s")[c].alias(c) for c in (
        "company_id", "BusinessName", "Revenue", "SIC1", "NAICS1Code", "EmployeesTotal")],
        "listings")


def name_clusters(registry: DataFrame) -> DataFrame:
    """Listings grouped transitively by a shared compat key (not '') or token key."""
    keyed = registry.select(F.col("company_id").alias("id"),
                            compat_key(F.col("BusinessName")).alias("ck"),
                            token_key(F.col("BusinessName")).alias("tk"))
    edges = (keyed.filter(F.col("ck").isNotNull() & (F.col("ck") != ""))
             .select("id", F.concat(F.lit("c:"), "ck").alias("hub"))
             .union(keyed.filter(F.col("tk").isNotNull())
                    .select("id", F.concat(F.lit("t:"), "tk").alias("hub"))))
    comps = connected_components(keyed.select("id"), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comps.join(sizes, "component")
            .select(F.col("id").alias("company_id"), F.col("component").alias("cluster_id"),
                    "size"))


# ---------------------------------------------------------------------------
# DuckDB statements stating what these jobs return.

CAST_REVENUE_SQL = (
    "CASE WHEN regexp_full_match(trim(Revenue, ' '), "
    "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(trim(Revenue, ' ') AS DOUBLE)) "
    "THEN TRY_CAST(trim(Revenue, ' ') AS DOUBLE) END")
CAST_EMPLOYEES_SQL = (
    "CASE WHEN regexp_full_match(trim(EmployeesTotal, ' '), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(EmployeesTotal, ' ') AS BIGINT) END")

CAST_NUMERIC_FIELDS_SQL = f"""
SELECT company_id, op, delivered_at, BusinessName, {CAST_REVENUE_SQL} AS Revenue,
       {CAST_EMPLOYEES_SQL} AS EmployeesTotal, SIC1, NAICS1Code
FROM registry_updates
"""

VALIDATE_REGISTRY_UPDATES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN op IS NULL OR upper(trim(op, ' ')) NOT IN ('I', 'U', 'D') THEN 'bad_op'
    WHEN upper(trim(op, ' ')) IN ('I', 'U') AND (BusinessName IS NULL OR trim(BusinessName, ' ') = '')
      THEN 'no_name'
    WHEN upper(trim(op, ' ')) IN ('I', 'U') AND Revenue IS NOT NULL AND ({CAST_REVENUE_SQL}) IS NULL
      THEN 'bad_revenue'
    WHEN upper(trim(op, ' ')) IN ('I', 'U') AND EmployeesTotal IS NOT NULL
         AND ({CAST_EMPLOYEES_SQL}) IS NULL THEN 'bad_employees'
  END AS reason FROM registry_updates)
WHERE reason IS NOT NULL
"""


def apply_updates_sql(where: str = "TRUE") -> str:
    """DuckDB statement of the registry after the deliveries selected by ``where``.
    Tied non-delete deliveries with different content make the result open; the
    statement then picks the greatest row, like the Spark job."""
    return f"""
WITH u AS (SELECT DISTINCT company_id, upper(trim(op, ' ')) AS op, delivered_at, BusinessName,
                  {CAST_REVENUE_SQL} AS Revenue, {CAST_EMPLOYEES_SQL} AS EmployeesTotal,
                  SIC1, NAICS1Code
           FROM registry_updates WHERE upper(trim(op, ' ')) IN ('I', 'U', 'D') AND ({where})),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id
        ORDER BY delivered_at DESC, (op = 'D') DESC, BusinessName DESC NULLS LAST,
                 Revenue DESC NULLS LAST, SIC1 DESC NULLS LAST, NAICS1Code DESC NULLS LAST,
                 EmployeesTotal DESC NULLS LAST) AS rn FROM u) WHERE rn = 1)
SELECT r.company_id, r.BusinessName, r.Revenue, r.SIC1, r.NAICS1Code, r.EmployeesTotal,
       r.State, r.City, r.ZIP_Code
FROM registry r WHERE r.company_id NOT IN (SELECT company_id FROM l)
UNION ALL
SELECT l.company_id, l.BusinessName, l.Revenue, l.SIC1, l.NAICS1Code, l.EmployeesTotal,
       r.State, r.City, r.ZIP_Code
FROM l LEFT JOIN registry r ON l.company_id = r.company_id WHERE l.op <> 'D'
"""


APPLY_REGISTRY_UPDATES_SQL = apply_updates_sql()
REGISTRY_AS_OF_SQL = apply_updates_sql("delivered_at <= TIMESTAMPTZ '2025-09-30 23:59:59+00'")

DEDUPE_REGISTRY_SQL = f"""
WITH k AS (SELECT *, {TOKEN_KEY_SQL.format(name="BusinessName")} AS token_key FROM registry)
SELECT token_key, company_id, BusinessName, Revenue, SIC1, NAICS1Code, EmployeesTotal, listings
FROM (SELECT *, count(*) OVER (PARTITION BY token_key) AS listings,
             row_number() OVER (PARTITION BY token_key
               ORDER BY Revenue DESC NULLS LAST, company_id) AS rn
      FROM k WHERE token_key IS NOT NULL)
WHERE rn = 1
"""

NAME_CLUSTERS_SQL = f"""
WITH RECURSIVE n AS (
  SELECT company_id, {COMPAT_KEY_SQL.format(name="BusinessName")} AS ck,
         {TOKEN_KEY_SQL.format(name="BusinessName")} AS tk FROM registry),
e AS (SELECT a.company_id AS a, b.company_id AS b FROM n a JOIN n b
      ON (a.ck = b.ck AND a.ck <> '') OR a.tk = b.tk),
r(a, b) AS (SELECT company_id, company_id FROM n
            UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
c AS (SELECT a AS company_id, min(b) AS cluster_id FROM r GROUP BY a)
SELECT company_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM c
"""

REMATCH_AFTER_UPDATES_SQL = (
    "WITH reg_after AS (" + APPLY_REGISTRY_UPDATES_SQL + ") "
    + M.MATCH_NORMALIZED_SQL.replace("FROM registry", "FROM reg_after"))

KEY_INDEX_AFTER_UPDATES_SQL = f"""
WITH reg_after AS ({APPLY_REGISTRY_UPDATES_SQL})
SELECT {COMPAT_KEY_SQL.format(name="BusinessName")} AS name_key, company_id, lower(BusinessName) AS BusinessName,
       Revenue, SIC1 AS SICCode, NAICS1Code AS NAICSCode, EmployeesTotal
FROM reg_after WHERE Revenue > 0 AND BusinessName IS NOT NULL
QUALIFY rank() OVER (PARTITION BY {COMPAT_KEY_SQL.format(name="BusinessName")} ORDER BY Revenue DESC) = 1
"""

REMATCH_CHANGES_SQL = (
    "WITH before AS (" + M.MATCH_NORMALIZED_SQL + "), after AS (" + REMATCH_AFTER_UPDATES_SQL + ") "
    "SELECT 'added' AS change, * FROM (SELECT * FROM after EXCEPT SELECT * FROM before) "
    "UNION ALL SELECT 'removed', * FROM (SELECT * FROM before EXCEPT SELECT * FROM after)")
