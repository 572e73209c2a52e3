"""The registry through time: every version of each listing, and matches as of a policy's binding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink import schema as S
from namelink.functions.names import COMPAT_KEY_SQL, compat_key
from namelink.functions.numbers import parse_double, parse_long
from namelink.operators.candidates import NO_KEY
from namelink.operators.joins import join_with_small_side, materialize
from namelink.operators.resolve import filter_positive_revenue, keep_top
from namelink.operators.updates import OPS, normalized_op
from namelink.plans.registry import CAST_EMPLOYEES_SQL, CAST_REVENUE_SQL

DELIVERED = ["BusinessName", "Revenue", "SIC1", "NAICS1Code", "EmployeesTotal"]
PLACE = ["State", "City", "ZIP_Code"]


def registry_history(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each listing, valid from ``valid_from`` (null: always) to before ``valid_to``
    (null: still).

    The registry row is the first version.  Each moment with deliveries for a listing ends the version
    before it and, unless one of them deletes the listing, starts another.  Deliveries with an unknown
    op are ignored; of several at one moment the greatest row counts.  The place is always the
    registry's.
    """
    known = updates.withColumns({"op": normalized_op(), "Revenue": parse_double("Revenue"),
                                 "EmployeesTotal": parse_long("EmployeesTotal")}).filter(F.col("op").isin(*OPS))
    moments = known.groupBy("company_id", F.col("delivered_at").alias("valid_from")).agg(
        F.max(F.struct((F.col("op") == "D").alias("deleted"), *DELIVERED)).alias("d")).select(
        "company_id", "valid_from", "d.*")
    first = registry.withColumns({"valid_from": F.lit(None).cast("timestamp"), "deleted": F.lit(False)})
    listing = Window.partitionBy("company_id").orderBy(F.col("valid_from").asc_nulls_first())
    return (first.unionByName(moments, allowMissingColumns=True)
            .withColumns({"valid_to": F.lead("valid_from").over(listing),
                          **{c: F.first(c).over(listing) for c in PLACE}})
            .filter("NOT deleted").select("company_id", "valid_from", "valid_to", *DELIVERED, *PLACE))


def winners_through_time(history: DataFrame) -> DataFrame:
    """Per compat key, the listings with the greatest revenue in each period (ties kept): the index columns of
    :func:`namelink.plans.matching.key_winners` with ``since`` and ``until``.

    Listings that never changed always compete, so only their best one counts, and versions that
    held for a while matter only where they reach it.  This leaves few versions of each key to
    compare period by period.
    """
    rows = filter_positive_revenue(history.filter(F.col("BusinessName").isNotNull()))
    rows = materialize(rows.select(
        compat_key(F.col("BusinessName")).alias("name_key"), F.lower("BusinessName").alias("BusinessName"), "Revenue",
        F.col("SIC1").alias("SICCode"), F.col("NAICS1Code").alias("NAICSCode"), "EmployeesTotal",
        "valid_from", "valid_to"))
    lasting = F.col("valid_from").isNull() & F.col("valid_to").isNull()
    best = keep_top(rows.filter(lasting), ["name_key"]).distinct()
    floors = best.groupBy("name_key").agg(F.max("Revenue").alias("floor"))
    passing = join_with_small_side(rows.filter(~lasting), floors, ["name_key"], "left")
    passing = materialize(passing.filter(F.col("floor").isNull() | (F.col("Revenue") >= F.col("floor"))).drop("floor"))

    starts = passing.select("name_key", F.explode(F.array(
        F.lit(None).cast("timestamp"), "valid_from", "valid_to")).alias("since")).distinct()
    key = Window.partitionBy("name_key").orderBy(F.col("since").asc_nulls_first())
    periods = materialize(starts.withColumn("until", F.lead("since").over(key)))
    changing = periods.select("name_key").distinct()
    rivals = passing.unionByName(join_with_small_side(best, changing, ["name_key"], "left_semi"))
    held = ((F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("since")))
            & (F.col("valid_to").isNull() | F.col("since").isNull() | (F.col("since") < F.col("valid_to"))))
    contested = keep_top(join_with_small_side(rivals, periods, ["name_key"]).filter(held), ["name_key", "since"])
    steady = join_with_small_side(best, changing, ["name_key"], "left_anti")
    index = ["name_key", *S.COMPANY_COLS, "since", "until"]
    return contested.select(index).distinct().unionByName(
        steady.withColumnsRenamed({"valid_from": "since", "valid_to": "until"}).select(index))


def match_at_binding(policies: DataFrame, registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct policy records, ``bound_at`` included, with the highest-revenue listings that shared their
    compat key in the registry as it stood at that moment.  Rows bound at no known moment match nothing."""
    pol = (policies.filter(F.col("InsName").isNotNull() & F.col("bound_at").isNotNull())
           .select(*S.POLICY_COLS, "bound_at", F.coalesce(compat_key(F.col("InsName")), F.lit(NO_KEY)).alias("name_key")))
    index = winners_through_time(registry_history(registry, updates))
    return (join_with_small_side(pol, index, ["name_key"], unit="Pol_Num", distinct=True)
            .filter((F.col("since").isNull() | (F.col("since") <= F.col("bound_at")))
                    & (F.col("until").isNull() | (F.col("bound_at") < F.col("until"))))
            .select(*S.MATCH_COLS, "bound_at"))


# ---------------------------------------------------------------------------
# DuckDB statements stating what these jobs return.

REGISTRY_HISTORY_SQL = f"""
WITH u AS (SELECT DISTINCT company_id, upper(trim(op, ' ')) = 'D' AS deleted, delivered_at, BusinessName,
                  {CAST_REVENUE_SQL} AS Revenue, {CAST_EMPLOYEES_SQL} AS EmployeesTotal, SIC1, NAICS1Code
           FROM registry_updates WHERE upper(trim(op, ' ')) IN ('I', 'U', 'D')),
m AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY company_id, delivered_at
        ORDER BY deleted DESC, BusinessName DESC NULLS LAST, Revenue DESC NULLS LAST, SIC1 DESC NULLS LAST,
                 NAICS1Code DESC NULLS LAST, EmployeesTotal DESC NULLS LAST) = 1),
v AS (SELECT company_id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, false AS deleted, BusinessName, Revenue,
             SIC1, NAICS1Code, EmployeesTotal FROM registry
      UNION ALL
      SELECT company_id, delivered_at, deleted, BusinessName, Revenue, SIC1, NAICS1Code, EmployeesTotal FROM m),
p AS (SELECT *, lead(valid_from) OVER (PARTITION BY company_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM v)
SELECT p.company_id, p.valid_from, p.valid_to, p.BusinessName, p.Revenue, p.SIC1, p.NAICS1Code,
       p.EmployeesTotal, r.State, r.City, r.ZIP_Code
FROM p LEFT JOIN registry r ON p.company_id = r.company_id WHERE NOT p.deleted
"""

MATCH_AT_BINDING_SQL = f"""
WITH p AS (SELECT DISTINCT Pol_Num, InsName, State, City, ZIP_Code, bound_at,
                  {COMPAT_KEY_SQL.format(name="InsName")} AS name_key FROM policies),
h AS (SELECT *, {COMPAT_KEY_SQL.format(name="BusinessName")} AS name_key FROM ({REGISTRY_HISTORY_SQL}) WHERE Revenue > 0),
c AS (SELECT p.*, lower(h.BusinessName) AS BusinessName, h.Revenue, h.SIC1 AS SICCode,
             h.NAICS1Code AS NAICSCode, h.EmployeesTotal
      FROM p JOIN h ON p.name_key = h.name_key AND (valid_from IS NULL OR valid_from <= bound_at)
                   AND (valid_to IS NULL OR bound_at < valid_to)
      QUALIFY rank() OVER (PARTITION BY Pol_Num, InsName, p.State, p.City, p.ZIP_Code, bound_at ORDER BY h.Revenue DESC) = 1)
SELECT DISTINCT Pol_Num, BusinessName, InsName, Revenue, SICCode, NAICSCode, EmployeesTotal,
       State, City, ZIP_Code, bound_at
FROM c
"""
