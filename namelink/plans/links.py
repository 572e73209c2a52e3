"""Links between policies and listings that go beyond one name key: reviewed links, and probabilities
learned from how often names and places agree."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import prod
from operator import and_, or_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink import schema as S
from namelink.functions.names import COMPAT_KEY_SQL, compat_key, token_key
from namelink.operators.candidates import NO_KEY, project_registry
from namelink.operators.joins import can_broadcast, join_with_small_side, materialize
from namelink.operators.resolve import filter_positive_revenue, keep_top
from namelink.plans import matching as M
from namelink.plans.reviews import REVIEW_CONSENSUS_SQL, review_consensus


def publish_policy_links(policies: DataFrame, registry: DataFrame, reviews: DataFrame) -> DataFrame:
    """The final links of every policy number: the listings that reviewers confirmed or, without any, the
    layer-2 matches of its names among the listings that reviewers did not reject for it.

    ``source`` says which: 'review', 'match', or 'none' for a policy without a link.
    """
    verdicts = materialize(review_consensus(reviews).filter(F.col("verdict").isNotNull())
                           .select("Pol_Num", "company_id", "verdict"))
    rejected = verdicts.filter("NOT verdict").select("Pol_Num", "company_id")
    every = policies.select("Pol_Num").distinct()
    listings = project_registry(registry, None, keep_id=True)
    confirmed = materialize(listings.join(verdicts.filter("verdict").drop("verdict"), "company_id")
                            .join(every, "Pol_Num", "left_semi"))

    names = (policies.filter(F.col("InsName").isNotNull())
             .select("Pol_Num", "InsName", F.coalesce(compat_key(F.col("InsName")), F.lit(NO_KEY)).alias("name_key"))
             .distinct())
    names = join_with_small_side(names, confirmed.select("Pol_Num").distinct(), ["Pol_Num"], "left_anti")
    best = materialize(join_with_small_side(names, M.key_winners(registry, keep_id=True), ["name_key"]))
    # Where reviewers rejected a winner, the name chooses again among all listings of its key.
    again = materialize(join_with_small_side(best, rejected, ["Pol_Num", "company_id"], "left_semi")
                        .select("Pol_Num", "InsName", "name_key").distinct())
    settled = join_with_small_side(best, again, ["Pol_Num", "InsName", "name_key"], "left_anti")
    eligible = filter_positive_revenue(project_registry(registry.filter(F.col("BusinessName").isNotNull()), keep_id=True))
    others = join_with_small_side(join_with_small_side(eligible, again, ["name_key"]), rejected,
                                  ["Pol_Num", "company_id"], "left_anti")
    columns = ["Pol_Num", "company_id", *S.COMPANY_COLS]
    matched = settled.select(columns).unionByName(keep_top(others, ["Pol_Num", "InsName"]).select(columns)).distinct()
    links = (confirmed.select(*columns, F.lit("review").alias("source"))
             .unionByName(matched.withColumn("source", F.lit("match"))))
    return every.join(links, "Pol_Num", "left").select(
        "Pol_Num", "company_id", F.coalesce("source", F.lit("none")).alias("source"), *S.COMPANY_COLS)


# --- probabilities -----------------------------------------------------------

#: What a policy and a listing can agree on.  A set of fields is a number with one bit for each.
FIELDS = ["name", "state", "city", "zip"]
PATTERNS = range(1 << len(FIELDS))
LIKELY = 0.5
#: More listings with one name are joined by further fields too.
MOST_LISTINGS = 16


def _fields(name: str) -> dict[str, F.Column]:
    """The fields of a record whose name is in column ``name``; null agrees with nothing."""
    return {"name": token_key(F.col(name)), "state": F.lower(F.trim("State")), "city": F.lower(F.trim("City")),
            "zip": F.substring(F.trim("ZIP_Code"), 1, 5)}


def pairs_by_agreement(records: DataFrame, listings: DataFrame) -> list[int]:
    """For each set of fields, how many of all pairs agree on exactly these.

    No pair is formed.  Both sides are counted by the values of every set of fields; equal values multiply to
    the pairs that agree on at least this set, and subtracting larger sets leaves the exact ones.  The sets with
    one field are counted together, where its values lie, and then the field is dropped from the rows."""
    def summed(df: DataFrame, *by: str) -> DataFrame:
        return df.groupBy(*by).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))

    left = ["name", "zip", "city", "state"]
    rows = materialize(summed(records.select(*FIELDS, F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        listings.select(*FIELDS, F.lit(0).alias("a"), F.lit(1).alias("b"))), *left))
    at_least = {0: prod(n or 0 for n in rows.agg(F.sum("a"), F.sum("b")).first())}
    while left:
        field, *left = left
        bits = {f: 1 << FIELDS.index(f) for f in (field, *left)}
        known = sum((F.when(F.col(f).isNotNull(), F.lit(bits[f])).otherwise(0) for f in left), F.lit(bits[field]))
        sets = [a for a in PATTERNS if a & bits[field] and a & ~sum(bits.values()) == 0]
        values = [F.when(F.col("agree").bitwiseAND(F.lit(bits[f])) > 0, F.col(f)).otherwise("").alias(f) for f in left]
        each = (rows.filter(F.col(field).isNotNull()).repartition(field)
                .withColumn("agree", F.explode(F.array(*map(F.lit, sets))))
                .filter(F.col("agree").bitwiseAND(known) == F.col("agree")))
        both = summed(each.select(field, "agree", *values, "a", "b"), field, "agree", *left).filter("a > 0 AND b > 0")
        pairs = F.sum(F.col("a").cast("decimal(19,0)") * F.col("b").cast("decimal(19,0)"))
        at_least |= {r["agree"]: int(r["pairs"]) for r in both.groupBy("agree").agg(pairs.alias("pairs")).collect()}
        rows = materialize(summed(rows, *left)) if left else rows
    return [sum((-1) ** (more ^ agree).bit_count() * at_least.get(more, 0) for more in PATTERNS if more & agree == agree)
            for agree in PATTERNS]


def learn_weights(pairs: Sequence[int], listings: int, steps: int = 1_000_000) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """(share of links p, chance m that a link agrees on each field, chance u that another pair does, probability
    of a link for each set of fields), by expectation-maximisation until nothing changes any more."""
    n = np.array(pairs, float)
    agree = np.array([[pattern >> i & 1 for i, _ in enumerate(FIELDS)] for pattern in PATTERNS], float)
    p, m, u = 1 / listings, np.full(len(FIELDS), 0.9), n @ agree / n.sum()

    def chance(of: np.ndarray) -> np.ndarray:
        return np.where(agree > 0, of, 1 - of).prod(1)

    def links() -> np.ndarray:
        link, other = p * chance(m), (1 - p) * chance(u)
        return np.divide(link, link + other, out=np.zeros(len(n)), where=link + other > 0)

    for _ in range(steps):
        linked = n * links()
        old, rest = np.array([p, *m, *u]), n - linked
        p = linked.sum() / n.sum()
        m = linked @ agree / linked.sum() if linked.sum() > 0 else m
        u = rest @ agree / rest.sum() if rest.sum() > 0 else u
        if np.abs(np.array([p, *m, *u]) - old).max() <= 1e-15 + 1e-13 * p:
            break
    return p, m, u, links()


def link_probabilities(policies: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs of distinct policy records and listings that are more likely links than not, with their
    ``probability``; the learned weights of each field).

    Links are judged by agreement on name key, state, city and ZIP code together.  Only pairs that agree on
    enough to be likely are joined.
    """
    own, its = _fields("InsName"), _fields("BusinessName")
    records = materialize(policies.select(*S.POLICY_COLS).distinct().withColumn("own_name", own["name"]))
    own["name"] = F.col("own_name")
    listings = materialize(registry.select("company_id", *[c.alias(f"its_{f}") for f, c in its.items()]))
    spark, total = policies.sparkSession, listings.count()
    pairs = pairs_by_agreement(records.select(*[c.alias(f) for f, c in own.items()]),
                               listings.select(*[F.col(f"its_{f}").alias(f) for f in FIELDS]))
    if not sum(pairs):
        p, (m, u), chances = 0.0, np.zeros((2, len(FIELDS))), np.zeros(len(PATTERNS))
    else:
        p, m, u, chances = learn_weights(pairs, total)
    weights = spark.createDataFrame([(f, float(p), float(a), float(b)) for f, a, b in zip(FIELDS, m, u)],
                                    "field string, p double, m double, u double")

    likely = [a for a in PATTERNS if pairs[a] and chances[a] >= LIKELY]
    # A pair is found by the first of the smallest likely sets that it agrees on.
    smallest = [a for a in likely if not any(b != a and b & a == b for b in likely)]
    found = records.select(*S.POLICY_COLS, F.lit(0).cast("long").alias("company_id"),
                           F.lit(0.0).alias("probability")).limit(0)
    # All sets' pairs are found by one join on the fields that the sets have in common, but for values of these
    # fields that many listings have: they would make many other pairs.
    parts = [(records, listings, smallest)]
    common = reduce(and_, smallest, PATTERNS[-1])
    if common and len(smallest) > 1:
        met = [f for j, f in enumerate(FIELDS) if common >> j & 1]
        crowded = materialize(listings.groupBy(*[F.col(f"its_{f}").alias(f"on_{f}") for f in met]).agg(F.count(F.lit(1)).alias("n"))
                              .filter((F.col("n") > MOST_LISTINGS) & ~reduce(or_, [F.col(f"on_{f}").isNull() for f in met])).drop("n"))

        def kept(df: DataFrame, fields: dict[str, F.Column], how: str) -> DataFrame:
            keyed = df.withColumns({f"on_{f}": fields[f] for f in met})
            return join_with_small_side(keyed, crowded, [f"on_{f}" for f in met], how).select(df.columns)

        its = {f: F.col(f"its_{f}") for f in FIELDS}
        if can_broadcast(crowded):
            parts = [(*[kept(df, of, how) for df, of in ((records, own), (listings, its))], sets)
                     for how, sets in (("left_anti", [common]), ("left_semi", smallest))]
    for records, listings, i, needed in [(*part[:2], i, needed) for part in parts for i, needed in enumerate(part[2])]:
        met = [f for j, f in enumerate(FIELDS) if needed >> j & 1]
        on = {f"on_{f}": f for f in met} or {"on_all": None}
        left = records.withColumns({c: own[f] if f else F.lit(0) for c, f in on.items()})
        right = listings.withColumns({c: F.col(f"its_{f}") if f else F.lit(0) for c, f in on.items()})
        left = left.drop("own_name") if "name" in met else left
        joined = join_with_small_side(left, right.drop(*[f"its_{f}" for f in met]), list(on), unit="Pol_Num")
        agree = sum((F.when(own[f] == F.col(f"its_{f}"), 1 << j).otherwise(0) for j, f in enumerate(FIELDS) if f not in met),
                    F.lit(needed))
        joined = joined.withColumn("agree", agree)
        for earlier in smallest[:i] if needed in smallest else []:
            joined = joined.filter(F.col("agree").bitwiseAND(F.lit(earlier)) != earlier)
        found = found.unionByName(joined.filter(F.col("agree").isin(likely)).select(
            *S.POLICY_COLS, "company_id", F.element_at(F.array(*[F.lit(float(c)) for c in chances]),
                                                       F.col("agree") + 1).alias("probability")))
    return found, weights


# ---------------------------------------------------------------------------
# DuckDB statement stating what publish_policy_links returns.

PUBLISH_POLICY_LINKS_SQL = f"""
WITH v AS (SELECT * FROM ({REVIEW_CONSENSUS_SQL}) WHERE verdict IS NOT NULL),
confirmed AS (SELECT v.Pol_Num, v.company_id FROM v JOIN registry USING (company_id) WHERE verdict),
n AS (SELECT DISTINCT Pol_Num, InsName, {COMPAT_KEY_SQL.format(name="InsName")} AS name_key FROM policies p
      WHERE NOT EXISTS (SELECT 1 FROM confirmed c WHERE c.Pol_Num = p.Pol_Num)),
r AS (SELECT company_id, Revenue, {COMPAT_KEY_SQL.format(name="BusinessName")} AS name_key FROM registry WHERE Revenue > 0),
m AS (SELECT n.Pol_Num, r.company_id FROM n JOIN r ON n.name_key = r.name_key
      WHERE NOT EXISTS (SELECT 1 FROM v WHERE NOT verdict AND v.Pol_Num = n.Pol_Num AND v.company_id = r.company_id)
      QUALIFY rank() OVER (PARTITION BY n.Pol_Num, n.InsName ORDER BY r.Revenue DESC) = 1),
l AS (SELECT Pol_Num, company_id, 'review' AS source FROM confirmed
      UNION ALL SELECT DISTINCT Pol_Num, company_id, 'match' FROM m)
SELECT p.Pol_Num, l.company_id, coalesce(l.source, 'none') AS source, lower(g.BusinessName) AS BusinessName,
       g.Revenue, g.SIC1 AS SICCode, g.NAICS1Code AS NAICSCode, g.EmployeesTotal
FROM (SELECT DISTINCT Pol_Num FROM policies) p LEFT JOIN l ON p.Pol_Num = l.Pol_Num
     LEFT JOIN registry g ON l.company_id = g.company_id
"""
