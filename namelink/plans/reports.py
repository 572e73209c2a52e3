"""Reports over the matching: key quality, skew, coverage, ambiguity and exposure.

They reuse the matchers' building blocks.  Per-name and per-key statistics are
grouped aggregations (combined map-side, so a hot name never lands whole in one
task); presence tests against the registry join a distinct key list whose size
is checked before it is broadcast.  Top-k reports take the k-th value with an
ordered limit (a bounded per-partition top-k) and then filter, so no global
window gathers all keys into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink import schema as S
from namelink.functions.names import (COMPAT_KEY_SQL, TOKEN_KEY_SQL, compat_key, token_key,
                                     with_fired_rules)
from namelink.operators.candidates import dedupe_policies
from namelink.operators.joins import join_with_small_side, materialize
from namelink.operators.resolve import filter_positive_revenue
from namelink.plans import matching as M

WINNER_COLS = ["BusinessName", "Revenue", "SICCode", "NAICSCode", "EmployeesTotal"]


def eligible_keys(registry: DataFrame, key=compat_key) -> DataFrame:
    """Distinct name keys having at least one eligible listing (Revenue > 0, NaN passes)."""
    reg = filter_positive_revenue(registry.filter(F.col("BusinessName").isNotNull()))
    return M.keyed_listings(reg.select(key(F.col("BusinessName")).alias("name_key")), key).distinct()


def flag_keys(df: DataFrame, keys: DataFrame, flag: str, on: str = "name_key", unit: str | None = None) -> DataFrame:
    """Add boolean ``flag``: the row's ``on`` value occurs in ``keys``.  ``unit`` is explained at
    :func:`namelink.operators.joins.hot_keys`."""
    marked = keys.select(F.col("name_key").alias(on)).withColumn(flag, F.lit(True))
    joined = join_with_small_side(df, marked, [on], "left", unit=unit)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def top_with_ties(df: DataFrame, by: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows with the k largest ``by`` values plus every row tied with the k-th, with
    rank = 1 + number of rows having a larger value."""
    leaders = [r[0] for r in df.select(by).orderBy(F.col(by).desc()).limit(k).collect()]
    if not leaders:
        return df.withColumn(rank_col, F.lit(1)).limit(0)
    threshold = min(leaders)
    ahead: Column = F.lit(1)
    for value in leaders:
        ahead = ahead + F.when(F.col(by) < F.lit(value), 1).otherwise(0)
    return df.filter(F.col(by) >= F.lit(threshold)).withColumn(rank_col, ahead.cast("int"))


def compare_name_keys(policies: DataFrame, registry: DataFrame) -> DataFrame:
    names = (policies.filter(F.col("InsName").isNotNull())
             .groupBy("InsName").agg(F.count(F.lit(1)).alias("policy_rows"))
             .withColumn("compat_key", compat_key(F.col("InsName")))
             .withColumn("token_key", token_key(F.col("InsName"))))
    names = flag_keys(names, eligible_keys(registry, compat_key), "compat_found", "compat_key", "InsName")
    names = flag_keys(names, eligible_keys(registry, token_key), "token_found", "token_key", "InsName")
    return names.select("InsName", "compat_key", "token_key", "compat_found", "token_found",
                        "policy_rows")


def empty_key_names(policies: DataFrame, registry: DataFrame) -> DataFrame:
    def side(df: DataFrame, col: str, source: str) -> DataFrame:
        return (df.filter(F.col(col).isNotNull() & (compat_key(F.col(col)) == ""))
                .groupBy(F.col(col).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(source).alias("source"), "name", "rows"))

    return side(policies, "InsName", "policies").unionByName(side(registry, "BusinessName", "registry"))


def key_collisions(registry: DataFrame) -> DataFrame:
    reg = (registry.filter(F.col("BusinessName").isNotNull())
           .select(compat_key(F.col("BusinessName")).alias("name_key"),
                   token_key(F.col("BusinessName")).alias("token_key"),
                   F.lower("BusinessName").alias("name_lower")))
    out = reg.groupBy("name_key").agg(F.count(F.lit(1)).alias("listings"),
                                      F.count_distinct("token_key").alias("token_keys"),
                                      F.count_distinct("name_lower").alias("names"))
    return out.filter(F.col("token_keys") >= 2)


def key_pair_counts(policies: DataFrame, registry: DataFrame) -> DataFrame:
    """Per compat key: policy rows, listings and the candidate pairs they create."""
    pol = (policies.filter(F.col("InsName").isNotNull())
           .groupBy(compat_key(F.col("InsName")).alias("name_key"))
           .agg(F.count(F.lit(1)).alias("policy_rows")))
    reg = (registry.filter(F.col("BusinessName").isNotNull())
           .groupBy(compat_key(F.col("BusinessName")).alias("name_key"))
           .agg(F.count(F.lit(1)).alias("listings")))
    return (pol.join(reg, "name_key")
            .withColumn("pairs", F.col("policy_rows") * F.col("listings"))
            .filter(F.col("pairs") > 0))


def hot_keys(policies: DataFrame, registry: DataFrame, k: int = 20) -> DataFrame:
    counts = materialize(key_pair_counts(policies, registry))
    return top_with_ties(counts, "pairs", k).select("name_key", "policy_rows", "listings",
                                                     "pairs", "rank")


def unmatched_policies(policies: DataFrame, registry: DataFrame) -> DataFrame:
    reg = (registry.filter(F.col("BusinessName").isNotNull())
           .groupBy(compat_key(F.col("BusinessName")).alias("name_key"))
           .agg(F.max(F.coalesce(F.col("Revenue") > 0, F.lit(False))).alias("any_eligible")))
    pol = dedupe_policies(policies).withColumn("name_key", compat_key(F.col("InsName")))
    joined = join_with_small_side(pol, reg, ["name_key"], "left")
    reason = (F.when(F.col("InsName").isNull(), "null_name")
              .when(F.col("any_eligible").isNull(), "no_candidate")
              .when(~F.col("any_eligible"), "no_positive_revenue"))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*S.POLICY_COLS, "reason"))


def top_unmatched_names(policies: DataFrame, registry: DataFrame, k: int = 100) -> DataFrame:
    rows = unmatched_policies(policies, registry).filter(
        F.col("reason").isin("no_candidate", "no_positive_revenue"))
    per_key = (rows.groupBy(compat_key(F.col("InsName")).alias("name_key"))
               .agg(F.count_distinct("Pol_Num").alias("policies"),
                    F.count_distinct("InsName").alias("names")))
    return top_with_ties(materialize(per_key), "policies", k).select("name_key", "policies",
                                                                     "names", "rank")


def _winner_tuple() -> Column:
    return F.struct(*[F.col(c) for c in WINNER_COLS])


def ambiguous_matches(matches: DataFrame) -> DataFrame:
    per_name = matches.groupBy("InsName").agg(
        F.count_distinct(_winner_tuple()).alias("winners"),
        F.max("Revenue").alias("top_revenue"),
        F.count_distinct("Pol_Num").alias("policies"))
    return (per_name.filter(F.col("winners") >= 2)
            .select("InsName", compat_key(F.col("InsName")).alias("name_key"), "winners",
                    "top_revenue", "policies"))


def layer_disagreement(policies: DataFrame, registry: DataFrame) -> DataFrame:
    names = policies.filter(F.col("InsName").isNotNull()).select("InsName").distinct()
    key_rev = (M.key_winners(registry, compat_key)
               .select("name_key", F.col("Revenue").alias("normalized_revenue")).distinct())
    exact_rev = (M.keep_top_revenue(registry)
                 .select("name_lower", F.col("Revenue").alias("exact_revenue")).distinct())
    named = names.withColumn("name_key", compat_key(F.col("InsName")))
    named = join_with_small_side(named, key_rev, ["name_key"])
    named = join_with_small_side(named.withColumn("name_lower", F.lower("InsName")), exact_rev,
                                 ["name_lower"], "left")
    status = (F.when(F.col("exact_revenue").isNull(), "normalized_only")
              .when(F.col("exact_revenue") == F.col("normalized_revenue"), "same")
              .otherwise("normalized_higher"))
    return named.select("InsName", "exact_revenue", "normalized_revenue", status.alias("status"))


def match_rate_by_state(policies: DataFrame, registry: DataFrame) -> DataFrame:
    pol = dedupe_policies(policies).withColumn("name_key", compat_key(F.col("InsName")))
    pol = flag_keys(pol, eligible_keys(registry), "matched")
    out = pol.groupBy(F.upper(F.trim("State")).alias("state")).agg(
        F.count(F.lit(1)).alias("policy_rows"),
        F.sum(F.col("matched").cast("long")).alias("matched_rows"))
    return out.withColumn("match_rate", F.col("matched_rows") / F.col("policy_rows"))


def match_rate_by_source(policies: DataFrame, registry: DataFrame) -> DataFrame:
    pol = policies.select("source_system", "InsName",
                          compat_key(F.col("InsName")).alias("name_key"))
    pol = flag_keys(pol, eligible_keys(registry), "matched")
    out = pol.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("matched").cast("long")).alias("matched_rows"),
        F.sum(F.col("InsName").isNull().cast("long")).alias("null_names"))
    return out.select("source_system", "rows", "matched_rows",
                      (F.col("matched_rows") / F.col("rows")).alias("match_rate"), "null_names")


def policies_per_company(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*WINNER_COLS).agg(F.count_distinct("Pol_Num").alias("policies"),
                                             F.count_distinct("InsName").alias("names"))


def industry_exposure(matches: DataFrame) -> DataFrame:
    # Both counts read the matches, which are made once.
    m = materialize(matches.select("Pol_Num", *WINNER_COLS, F.substring("SICCode", 1, 2).alias("sic_group")))
    companies = (m.select("sic_group", *WINNER_COLS).distinct()
                 .groupBy("sic_group").agg(F.count(F.lit(1)).alias("companies"),
                                           F.sum("Revenue").alias("revenue")))
    pols = m.groupBy("sic_group").agg(F.count_distinct("Pol_Num").alias("policies"))
    out = pols.join(companies, pols["sic_group"].eqNullSafe(companies["sic_group"]))
    return out.select(pols["sic_group"], "policies", "companies", "revenue")


def registry_revenue_quality(registry: DataFrame) -> DataFrame:
    rev = F.col("Revenue")
    category = (F.when(rev.isNull(), "null").when(F.isnan(rev), "nan")
                .when(rev < 0, "negative").when(rev == 0, "zero").otherwise("positive"))
    return registry.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("listings"), F.count("BusinessName").alias("named"))


def policy_number_conflicts(policies: DataFrame) -> DataFrame:
    out = policies.groupBy("Pol_Num").agg(
        F.count_distinct(F.struct("InsName", "State", "City", "ZIP_Code")).alias("variants"),
        F.count_distinct(F.struct("InsName")).alias("names"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return out.filter(F.col("variants") >= 2)


def build_registry_key_index(registry: DataFrame) -> DataFrame:
    """Per compat key, the listings that would win a match (ties kept)."""
    return M.key_winners(registry, compat_key, keep_id=True).select(
        "name_key", "company_id", *WINNER_COLS)


def _method_stats(method: str, matches: DataFrame, names: DataFrame) -> DataFrame:
    """The counts of one method, whose ``matches`` have one row for each name and winner."""
    winners = matches.groupBy("InsName").agg(F.count(F.lit(1)).alias("winners")).join(names, "InsName")
    return winners.agg(F.sum("rows").alias("matched_rows"), F.sum(F.col("rows") * F.col("winners")).alias("match_rows"),
                       F.count_if(F.col("winners") > 1).alias("ambiguous_names")) \
        .select(F.lit(method).alias("method"), F.lit(0).cast("long").alias("policy_rows"),
                "matched_rows", "match_rows", "ambiguous_names")


def match_summary(policies: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per method.  A record's winners depend on its name alone, so each method matches every name once,
    which counts for all of its records.  Partial counts are tagged with their method, unioned and
    summed, so no join (and no cross join of single rows) is needed."""
    names = materialize(dedupe_policies(policies).groupBy("InsName").agg(F.count(F.lit(1)).alias("rows")))
    each = names.select("InsName", *[F.lit(None).cast("string").alias(c) for c in S.POLICY_COLS if c != "InsName"])
    total = names.agg(F.sum("rows").alias("policy_rows")).select(
        F.explode(F.array(F.lit("exact"), F.lit("compat"), F.lit("token"))).alias("method"),
        "policy_rows", *[F.lit(0).cast("long").alias(c)
                         for c in ("matched_rows", "match_rows", "ambiguous_names")])
    parts = (total
             .unionByName(_method_stats("exact", M.match_exact(each, registry).distinct(), names))
             .unionByName(_method_stats("compat", M.match_normalized(each, registry), names))
             .unionByName(_method_stats("token", M.match_normalized_token(each, registry), names)))
    return parts.groupBy("method").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in (
        "policy_rows", "matched_rows", "match_rows", "ambiguous_names")])


def explain_matches(matches: DataFrame) -> DataFrame:
    """Per layer-2 match row: the compat key and which cleaning rules changed the
    insured name and the (lower-cased) registry name, with whether the names were
    already equal ignoring case.  The rules run where the matches lie, so that these aren't shuffled again."""
    pairs = matches.select("Pol_Num", "InsName", "BusinessName")
    out = with_fired_rules(with_fired_rules(pairs, "InsName", "policy_rules"), "BusinessName", "registry_rules")
    return out.select("Pol_Num", "InsName", "BusinessName",
                      compat_key(F.col("InsName")).alias("name_key"),
                      (F.lower("InsName") == F.col("BusinessName")).alias("same_name"),
                      "policy_rules", "registry_rules")


def match_rate_trend(policies: DataFrame, registry: DataFrame) -> DataFrame:
    """Per UTC binding month: delivered rows, rows whose name finds a layer-2 match,
    and the rate, to see whether the feeds' name quality drifts over time."""
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("bound_at") / 86400).cast("int")),
                    "month")
    pol = policies.select(month.alias("bound_month"), compat_key(F.col("InsName")).alias("name_key"))
    pol = flag_keys(pol, eligible_keys(registry), "matched")
    out = pol.groupBy("bound_month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("matched").cast("long")).alias("matched_rows"))
    return out.withColumn("match_rate", F.col("matched_rows") / F.col("rows"))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the reports return.

_CK_P = COMPAT_KEY_SQL.format(name="InsName")
_CK_R = COMPAT_KEY_SQL.format(name="BusinessName")
_TK_P = TOKEN_KEY_SQL.format(name="InsName")
_TK_R = TOKEN_KEY_SQL.format(name="BusinessName")

COMPARE_NAME_KEYS_SQL = f"""
WITH n AS (SELECT InsName, count(*) AS policy_rows FROM policies WHERE InsName IS NOT NULL
           GROUP BY InsName),
k AS (SELECT InsName, policy_rows, {_CK_P} AS compat_key, {_TK_P} AS token_key FROM n),
ec AS (SELECT DISTINCT {_CK_R} AS key FROM registry WHERE Revenue > 0),
et AS (SELECT DISTINCT {_TK_R} AS key FROM registry WHERE Revenue > 0)
SELECT InsName, compat_key, token_key,
       compat_key IN (SELECT key FROM ec WHERE key IS NOT NULL) AS compat_found,
       coalesce(token_key IN (SELECT key FROM et WHERE key IS NOT NULL), false) AS token_found,
       policy_rows
FROM k
"""

EMPTY_KEY_NAMES_SQL = f"""
SELECT 'policies' AS source, InsName AS name, count(*) AS rows FROM policies
WHERE InsName IS NOT NULL AND {_CK_P} = '' GROUP BY InsName
UNION ALL
SELECT 'registry', BusinessName, count(*) FROM registry
WHERE BusinessName IS NOT NULL AND {_CK_R} = '' GROUP BY BusinessName
"""

KEY_COLLISIONS_SQL = f"""
SELECT name_key, count(*) AS listings, count(DISTINCT token_key) AS token_keys,
       count(DISTINCT lower(BusinessName)) AS names
FROM (SELECT BusinessName, {_CK_R} AS name_key, {_TK_R} AS token_key FROM registry
      WHERE BusinessName IS NOT NULL)
GROUP BY name_key HAVING count(DISTINCT token_key) >= 2
"""

HOT_KEYS_SQL = f"""
WITH p AS (SELECT {_CK_P} AS name_key, count(*) AS policy_rows FROM policies
           WHERE InsName IS NOT NULL GROUP BY 1),
r AS (SELECT {_CK_R} AS name_key, count(*) AS listings FROM registry
      WHERE BusinessName IS NOT NULL GROUP BY 1),
j AS (SELECT p.name_key, policy_rows, listings, policy_rows * listings AS pairs
      FROM p JOIN r ON p.name_key = r.name_key)
SELECT * FROM (SELECT *, CAST(rank() OVER (ORDER BY pairs DESC) AS INTEGER) AS rank FROM j
               WHERE pairs > 0)
WHERE rank <= 20
"""

UNMATCHED_POLICIES_SQL = f"""
WITH p AS (SELECT DISTINCT Pol_Num, InsName, State, City, ZIP_Code FROM policies),
r AS (SELECT {_CK_R} AS k, bool_or(Revenue > 0) AS any_eligible FROM registry
      WHERE BusinessName IS NOT NULL GROUP BY 1),
j AS (SELECT p.*, r.k AS rk, r.any_eligible FROM p LEFT JOIN r ON {_CK_P} = r.k)
SELECT Pol_Num, InsName, State, City, ZIP_Code,
       CASE WHEN InsName IS NULL THEN 'null_name' WHEN rk IS NULL THEN 'no_candidate'
            ELSE 'no_positive_revenue' END AS reason
FROM j WHERE InsName IS NULL OR rk IS NULL OR NOT coalesce(any_eligible, false)
"""

TOP_UNMATCHED_NAMES_SQL = f"""
WITH u AS (SELECT * FROM ({UNMATCHED_POLICIES_SQL})
           WHERE reason IN ('no_candidate', 'no_positive_revenue')),
g AS (SELECT {_CK_P} AS name_key, count(DISTINCT Pol_Num) AS policies,
             count(DISTINCT InsName) AS names FROM u GROUP BY 1)
SELECT * FROM (SELECT *, CAST(rank() OVER (ORDER BY policies DESC) AS INTEGER) AS rank FROM g)
WHERE rank <= 100
"""

_M = M.MATCH_NORMALIZED_SQL

AMBIGUOUS_MATCHES_SQL = f"""
WITH m AS ({_M}),
t AS (SELECT InsName, count(*) AS winners, max(Revenue) AS top_revenue FROM
      (SELECT DISTINCT InsName, BusinessName, Revenue, SICCode, NAICSCode, EmployeesTotal FROM m)
      GROUP BY InsName),
p AS (SELECT InsName, count(DISTINCT Pol_Num) AS policies FROM m GROUP BY InsName)
SELECT t.InsName, {COMPAT_KEY_SQL.format(name="t.InsName")} AS name_key, winners, top_revenue,
       policies
FROM t JOIN p ON t.InsName = p.InsName WHERE winners >= 2
"""

LAYER_DISAGREEMENT_SQL = f"""
WITH n AS (SELECT DISTINCT InsName, Revenue AS normalized_revenue FROM ({_M})),
e AS (SELECT DISTINCT InsName, Revenue AS exact_revenue FROM ({M.MATCH_EXACT_SQL}))
SELECT n.InsName, e.exact_revenue, n.normalized_revenue,
       CASE WHEN e.exact_revenue IS NULL THEN 'normalized_only'
            WHEN e.exact_revenue = n.normalized_revenue THEN 'same'
            ELSE 'normalized_higher' END AS status
FROM n LEFT JOIN e ON n.InsName = e.InsName
"""

MATCH_RATE_BY_STATE_SQL = f"""
WITH p AS (SELECT DISTINCT Pol_Num, InsName, State, City, ZIP_Code FROM policies),
ek AS (SELECT DISTINCT {_CK_R} AS k FROM registry WHERE Revenue > 0 AND BusinessName IS NOT NULL),
f AS (SELECT upper(trim(State, ' ')) AS state,
             coalesce({_CK_P} IN (SELECT k FROM ek), false) AS matched FROM p)
SELECT state, count(*) AS policy_rows, sum(CAST(matched AS BIGINT)) AS matched_rows,
       sum(CAST(matched AS BIGINT)) / count(*) AS match_rate
FROM f GROUP BY state
"""

MATCH_RATE_BY_SOURCE_SQL = f"""
WITH ek AS (SELECT DISTINCT {_CK_R} AS k FROM registry WHERE Revenue > 0 AND BusinessName IS NOT NULL),
f AS (SELECT source_system, InsName, coalesce({_CK_P} IN (SELECT k FROM ek), false) AS matched
      FROM policies)
SELECT source_system, count(*) AS rows, sum(CAST(matched AS BIGINT)) AS matched_rows,
       sum(CAST(matched AS BIGINT)) / count(*) AS match_rate,
       sum(CAST(InsName IS NULL AS BIGINT)) AS null_names
FROM f GROUP BY source_system
"""

POLICIES_PER_COMPANY_SQL = f"""
SELECT BusinessName, Revenue, SICCode, NAICSCode, EmployeesTotal,
       count(DISTINCT Pol_Num) AS policies, count(DISTINCT InsName) AS names
FROM ({_M}) GROUP BY BusinessName, Revenue, SICCode, NAICSCode, EmployeesTotal
"""

INDUSTRY_EXPOSURE_SQL = f"""
WITH m AS (SELECT *, substr(SICCode, 1, 2) AS sic_group FROM ({_M})),
c AS (SELECT sic_group, count(*) AS companies, sum(Revenue) AS revenue FROM
      (SELECT DISTINCT sic_group, BusinessName, Revenue, SICCode, NAICSCode, EmployeesTotal FROM m)
      GROUP BY sic_group),
p AS (SELECT sic_group, count(DISTINCT Pol_Num) AS policies FROM m GROUP BY sic_group)
SELECT p.sic_group, policies, companies, revenue
FROM p JOIN c ON p.sic_group IS NOT DISTINCT FROM c.sic_group
"""

REGISTRY_REVENUE_QUALITY_SQL = """
SELECT CASE WHEN Revenue IS NULL THEN 'null' WHEN isnan(Revenue) THEN 'nan'
            WHEN Revenue < 0 THEN 'negative' WHEN Revenue = 0 THEN 'zero'
            ELSE 'positive' END AS category,
       count(*) AS listings, count(BusinessName) AS named
FROM registry GROUP BY 1
"""

POLICY_NUMBER_CONFLICTS_SQL = """
SELECT Pol_Num, count(DISTINCT (InsName, State, City, ZIP_Code)) AS variants,
       count(DISTINCT row(InsName)) AS names,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM policies GROUP BY Pol_Num
HAVING count(DISTINCT (InsName, State, City, ZIP_Code)) >= 2
"""

BUILD_REGISTRY_KEY_INDEX_SQL = f"""
SELECT name_key, company_id, BusinessName, Revenue, SICCode, NAICSCode, EmployeesTotal FROM (
  SELECT {_CK_R} AS name_key, company_id, lower(BusinessName) AS BusinessName, Revenue,
         SIC1 AS SICCode, NAICS1Code AS NAICSCode, EmployeesTotal,
         max(Revenue) OVER (PARTITION BY {_CK_R}) AS m
  FROM registry WHERE BusinessName IS NOT NULL AND Revenue > 0)
WHERE Revenue = m
"""

_DISTINCT_POLICIES = "(SELECT DISTINCT Pol_Num, InsName, State, City, ZIP_Code FROM policies)"


def _summary_sql(method: str, matches_sql: str) -> str:
    return f"""
SELECT '{method}' AS method,
       (SELECT count(*) FROM {_DISTINCT_POLICIES}) AS policy_rows,
       (SELECT count(*) FROM (SELECT DISTINCT Pol_Num, InsName, State, City, ZIP_Code FROM m_{method}))
         AS matched_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM m_{method})) AS match_rows,
       (SELECT count(*) FROM (SELECT InsName FROM (SELECT DISTINCT InsName, BusinessName, Revenue,
          SICCode, NAICSCode, EmployeesTotal FROM m_{method}) GROUP BY InsName HAVING count(*) >= 2))
         AS ambiguous_names
"""


MATCH_SUMMARY_SQL = (
    "WITH m_exact AS (" + M.MATCH_EXACT_SQL.replace("FROM policies p", f"FROM {_DISTINCT_POLICIES} p")
    + "), m_compat AS (" + M.MATCH_NORMALIZED_SQL + "), m_token AS ("
    + M.MATCH_NORMALIZED_TOKEN_SQL + ")"
    + _summary_sql("exact", "") + " UNION ALL " + _summary_sql("compat", "")
    + " UNION ALL " + _summary_sql("token", ""))

MATCH_RATE_TREND_SQL = f"""
WITH ek AS (SELECT DISTINCT {_CK_R} AS k FROM registry WHERE Revenue > 0 AND BusinessName IS NOT NULL),
f AS (SELECT date_trunc('month', CAST(timezone('UTC', bound_at) AS DATE)) AS bound_month,
             coalesce({_CK_P} IN (SELECT k FROM ek), false) AS matched FROM policies)
SELECT CAST(bound_month AS DATE) AS bound_month, count(*) AS rows,
       sum(CAST(matched AS BIGINT)) AS matched_rows,
       sum(CAST(matched AS BIGINT)) / count(*) AS match_rate
FROM f GROUP BY 1
"""
