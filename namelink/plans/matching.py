"""The matchers: attach the highest-revenue registry company to policy records.

All three share one plan shape.  The registry is reduced to its winners per key
first (eligible listings, greatest revenue per key, ties kept), which is the
same as ranking candidates per insured name afterwards because the key is a
function of the name.  Policy records then join that small index once:

    registry -> project, lower-case -> revenue > 0 -> key -> rank = 1 per key --+
    policies -> [distinct] -> key ------------------------------------ join ----+-> 10 columns

For a key shared by p policies and b listings this produces p x ties rows
instead of p x b, and the policy side is never shuffled when the index is
provably small enough to broadcast (see :mod:`namelink.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink import schema as S
from namelink.functions.names import COMPAT_KEY_SQL, TOKEN_KEY_SQL, compat_key, token_key
from namelink.operators.candidates import KeyFn, keyed_rows, project_registry
from namelink.operators.joins import join_with_small_side
from namelink.operators.resolve import filter_positive_revenue, keep_top


def keep_top_revenue(registry: DataFrame) -> DataFrame:
    """Per lower-cased registry name, the eligible listings with the greatest revenue."""
    reg = (registry.filter(F.col("BusinessName").isNotNull())
           .select(F.lower("BusinessName").alias("name_lower"), "company_id", "Revenue",
                   F.col("SIC1").alias("SICCode"), F.col("NAICS1Code").alias("NAICSCode"),
                   "EmployeesTotal"))
    return keep_top(filter_positive_revenue(reg), ["name_lower"])


def keyed_listings(listings: DataFrame, key: KeyFn) -> DataFrame:
    """Those of the named ``listings`` that have a ``name_key``.  Every name has a compat key, and asking for it would
    clean each name twice."""
    return listings if key is compat_key else listings.filter(F.col("name_key").isNotNull())


def key_winners(registry: DataFrame, key: KeyFn = compat_key, keep_id: bool = False) -> DataFrame:
    """Per name key, the eligible listings with the greatest revenue (ties kept).

    Without ``keep_id`` listings equal in the five company attributes collapse,
    which is what set-valued matches need."""
    reg = project_registry(registry.filter(F.col("BusinessName").isNotNull()), key, keep_id)
    reg = keyed_listings(filter_positive_revenue(reg), key)
    winners = keep_top(reg, ["name_key"])
    return winners if keep_id else winners.distinct()


def match_exact(policies: DataFrame, registry: DataFrame) -> DataFrame:
    """Layer 1: every policy row (repeats kept) with the highest-revenue listings whose
    lower-cased name equals its lower-cased insured name; ties and repeats kept."""
    index = (keep_top_revenue(registry)
             .select("name_lower", F.col("name_lower").alias("BusinessName"), "Revenue",
                     "SICCode", "NAICSCode", "EmployeesTotal"))
    pol = (policies.filter(F.col("InsName").isNotNull())
           .select(*S.POLICY_COLS, F.lower("InsName").alias("name_lower")))
    return join_with_small_side(pol, index, ["name_lower"], unit="Pol_Num").select(*S.MATCH_COLS)


def match_keyed(keyed: DataFrame, index: DataFrame, distinct: bool = True) -> DataFrame:
    """Keyed policy records, each once, joined to a winner index; keeps ``name_key``.  Without ``distinct``
    the records are known to differ."""
    return (join_with_small_side(keyed, index, ["name_key"], unit="Pol_Num", distinct=distinct)
            .select(*S.MATCH_COLS, "name_key"))


def match_on_key(policies: DataFrame, registry: DataFrame, key: KeyFn) -> DataFrame:
    """Distinct policy records with the highest-revenue listings sharing their name key."""
    return match_keyed(keyed_rows(policies, key), key_winners(registry, key)).select(*S.MATCH_COLS)


def match_normalized(policies: DataFrame, registry: DataFrame) -> DataFrame:
    """Layer 2: match on the compat key; the output is a set."""
    return match_on_key(policies, registry, compat_key)


def match_normalized_token(policies: DataFrame, registry: DataFrame) -> DataFrame:
    """Layer 2 on the whole-word token key; null keys never match."""
    return match_on_key(policies, registry, token_key)


def match_both_layers(policies: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both layers over the same inputs.  The registry name is lower-cased once and
    shared; the layers are independent and returned separately."""
    registry = registry.withColumn("BusinessName", F.lower("BusinessName"))
    return match_exact(policies, registry), match_normalized(policies, registry)


def tag_layers(layer1: DataFrame, layer2: DataFrame) -> DataFrame:
    """Bag union of two match outputs tagged with their layer number."""
    return (layer1.select(F.lit(1).alias("layer"), *S.MATCH_COLS)
            .unionByName(layer2.select(F.lit(2).alias("layer"), *S.MATCH_COLS)))


def match_cascade(policies: DataFrame, registry: DataFrame) -> DataFrame:
    """Exact name first; the compat key only for distinct policy rows the exact layer
    left unmatched.  Each distinct policy row appears under one layer at most.

    Whether the exact layer covers a row depends on its name alone, so the names of
    eligible listings decide which rows go on to the compat key."""
    layer1 = match_exact(policies, registry).distinct()
    listed = (filter_positive_revenue(registry).filter(F.col("BusinessName").isNotNull())
              .select(F.lower("BusinessName").alias("name_lower")).distinct())
    rest = join_with_small_side(policies.withColumn("name_lower", F.lower("InsName")), listed,
                                ["name_lower"], "left_anti", unit="Pol_Num")
    return tag_layers(layer1, match_normalized(rest, registry))


def latest_policy_version(policies: DataFrame) -> DataFrame:
    """One row per Pol_Num: its most recently received row, with the number of
    different rows delivered under it.  Copies collapse map-side first."""
    rows = policies.distinct()
    other = [c for c in rows.columns if c not in ("Pol_Num", "received_at")]
    latest = F.max(F.struct("received_at", *other)).alias("_latest")
    grouped = rows.groupBy("Pol_Num").agg(latest, F.count(F.lit(1)).alias("versions"))
    fields = [F.col("_latest")[c].alias(c) for c in S.POLICIES.fieldNames() if c != "Pol_Num"]
    return (grouped.select("Pol_Num", *fields, "versions")
            .select(*S.POLICIES.fieldNames(), "versions"))


def match_latest_policies(policies: DataFrame, registry: DataFrame) -> DataFrame:
    """Layer 2 over the current version of each policy only."""
    # The same choice as in latest_policy_version, whose other fields come last and decide nothing here.
    fields = [c for c in S.POLICY_COLS if c != "Pol_Num"]
    latest = policies.groupBy("Pol_Num").agg(F.max(F.struct("received_at", *fields)).alias("_latest"))
    latest = latest.select("Pol_Num", *[F.col("_latest")[c].alias(c) for c in fields])
    return match_keyed(keyed_rows(latest), key_winners(registry), distinct=False).select(*S.MATCH_COLS)


# ---------------------------------------------------------------------------
# DuckDB statements stating what the matchers return, over tables named policies
# and registry.

_COMPAT_P = COMPAT_KEY_SQL.format(name="InsName")
_COMPAT_R = COMPAT_KEY_SQL.format(name="BusinessName")
_TOKEN_P = TOKEN_KEY_SQL.format(name="InsName")
_TOKEN_R = TOKEN_KEY_SQL.format(name="BusinessName")
_TEN = "Pol_Num, BusinessName, InsName, Revenue, SICCode, NAICSCode, EmployeesTotal, State, City, ZIP_Code"


def winners_sql(key: str, *more: str) -> str:
    """The eligible listings with the highest revenue for each key, ties included; with columns ``more``."""
    return f"""
  SELECT {', '.join(more + (f'{key} AS name_key',))}, lower(BusinessName) AS BusinessName, Revenue, SIC1 AS SICCode,
         NAICS1Code AS NAICSCode, EmployeesTotal
  FROM registry WHERE Revenue > 0
  QUALIFY rank() OVER (PARTITION BY {key} ORDER BY Revenue DESC) = 1"""


MATCH_EXACT_SQL = f"""
SELECT {_TEN}
FROM policies p JOIN ({winners_sql('lower(BusinessName)')}) ON lower(p.InsName) = name_key
"""


def _key_match_sql(policy_key: str, registry_key: str) -> str:
    return f"""
SELECT {_TEN}
FROM (SELECT DISTINCT Pol_Num, InsName, State, City, ZIP_Code FROM policies)
JOIN (SELECT DISTINCT * FROM ({winners_sql(registry_key)})) ON {policy_key} = name_key
"""


MATCH_NORMALIZED_SQL = _key_match_sql(_COMPAT_P, _COMPAT_R)
MATCH_NORMALIZED_TOKEN_SQL = _key_match_sql(_TOKEN_P, _TOKEN_R)

MATCH_BOTH_LAYERS_SQL = f"""
SELECT 1 AS layer, * FROM ({MATCH_EXACT_SQL})
UNION ALL
SELECT 2 AS layer, * FROM ({MATCH_NORMALIZED_SQL})
"""

MATCH_CASCADE_SQL = f"""
WITH l1 AS (
  SELECT DISTINCT * FROM ({MATCH_EXACT_SQL.replace('FROM policies p', 'FROM (SELECT DISTINCT Pol_Num, InsName, State, City, ZIP_Code FROM policies) p')})),
l2 AS (SELECT * FROM ({MATCH_NORMALIZED_SQL}) m
       WHERE NOT EXISTS (SELECT 1 FROM l1 WHERE l1.Pol_Num IS NOT DISTINCT FROM m.Pol_Num
         AND l1.InsName IS NOT DISTINCT FROM m.InsName AND l1.State IS NOT DISTINCT FROM m.State
         AND l1.City IS NOT DISTINCT FROM m.City AND l1.ZIP_Code IS NOT DISTINCT FROM m.ZIP_Code))
SELECT 1 AS layer, * FROM l1 UNION ALL SELECT 2 AS layer, * FROM l2
"""

KEEP_TOP_REVENUE_SQL = """
SELECT name_lower, company_id, Revenue, SICCode, NAICSCode, EmployeesTotal FROM (
  SELECT lower(BusinessName) AS name_lower, company_id, Revenue, SIC1 AS SICCode,
         NAICS1Code AS NAICSCode, EmployeesTotal,
         max(Revenue) OVER (PARTITION BY lower(BusinessName)) AS m
  FROM registry WHERE BusinessName IS NOT NULL AND Revenue > 0)
WHERE Revenue = m
"""
