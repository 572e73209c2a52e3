"""What the policy feed itself says about insureds: their industry and the spellings of their names."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.functions.names import COMPAT_KEY_SQL, NAME_TOKENS_SQL, TOKEN_KEY_SQL, compat_key, name_tokens, token_key
from namelink.functions.trigrams import trigram_set
from namelink.operators.candidates import NO_KEY
from namelink.operators.components import link_components
from namelink.operators.joins import join_with_small_side, materialize
from namelink.operators.resolve import filter_positive_revenue
from namelink.operators.similarity import similar_within

TIED = 1e-9  # logarithms of weights this close count as equal


def predict_industry(policies: DataFrame, registry: DataFrame) -> DataFrame:
    """The likely industry (first two characters of the SIC code) of each insured name without a layer-2 match.

    A naive Bayes classifier over the words of registry names.  Among equally likely groups the smallest code
    is taken; without any classified listing group and probability are null.  The table of groups is held by
    every task; it has a row for each two-character code, about a hundred.
    """
    words = lambda name: F.array_sort(F.array_distinct(name_tokens(name)))
    examples = materialize(registry.filter(F.col("SIC1").isNotNull() & F.col("BusinessName").isNotNull())
                           .select(F.substring("SIC1", 1, 2).alias("sic_group"), words("BusinessName").alias("words"))
                           .filter(F.size("words") > 0))
    groups = examples.groupBy("sic_group").count().orderBy("sic_group").collect()
    total = sum(r["count"] for r in groups)

    eligible = filter_positive_revenue(registry).filter(F.col("BusinessName").isNotNull())
    matched = eligible.select(compat_key("BusinessName").alias("key")).distinct()
    names = (policies.filter(F.col("InsName").isNotNull()).select("InsName").distinct()
             .select("InsName", words("InsName").alias("words"), compat_key("InsName").alias("key")).filter(F.size("words") > 0))
    # No token holds a space.
    names = materialize(join_with_small_side(names, matched, ["key"], "left_anti")
                        .select("InsName", F.array_join("words", " ").alias("words")))
    if not groups:
        return names.select("InsName", F.lit(None).cast("string").alias("sic_group"),
                            F.lit(None).cast("double").alias("probability"), F.lit(0).cast("long").alias("known_words"))

    def literals(values) -> F.Column:
        return F.array(*map(F.lit, values))

    # Per word of the registry, the logarithm of its count + 1 in every group, in the order of the groups.
    counts = examples.select("sic_group", F.explode("words").alias("word")).groupBy("word", "sic_group").count()
    seen = F.map_from_entries(F.collect_list(F.struct("sic_group", "count")))
    logs = F.transform(literals(r["sic_group"] for r in groups),
                       lambda g: F.log(F.coalesce(F.try_element_at("seen", g), F.lit(0)) + 1.0))
    counts = counts.groupBy("word").agg(seen.alias("seen")).select("word", logs.alias("logs"))

    # Each set of words is judged once, so names that differ in order or case get the same result.
    sets = materialize(names.select("words").distinct())
    asked = sets.withColumn("word", F.explode(F.split("words", " ")))
    known = join_with_small_side(asked, counts, ["word"]).groupBy("words").agg(F.collect_list("logs").alias("logs"))
    judged = sets.join(known, "words", "left").withColumn("logs", F.coalesce("logs", F.array().cast("array<array<double>>")))
    start = literals(log(r["count"] / total) for r in groups)
    size = literals(log(r["count"] + 2) for r in groups)
    alone = F.zip_with(start, size, lambda a, b: a - b * F.size("logs"))
    judged = (judged.withColumn("weights", F.aggregate("logs", alone, lambda a, b: F.zip_with(a, b, lambda x, y: x + y)))
              .withColumn("most", F.array_max("weights")))
    best = F.array_position(F.transform("weights", lambda w: w >= F.col("most") - TIED), True)
    share = 1 / F.aggregate("weights", F.lit(0.0), lambda a, w: a + F.exp(w - F.col("most")))
    judged = judged.select("words", F.element_at(literals(r["sic_group"] for r in groups), best.cast("int")).alias("sic_group"),
                           share.alias("probability"), F.size("logs").cast("long").alias("known_words"))
    return join_with_small_side(names, judged, ["words"]).drop("words")


def resolve_insureds(policies: DataFrame) -> DataFrame:
    """Insured names grouped into insureds, with the smallest token key, the names and the policies of each.

    Names belong together when their token keys are equal, or when they occur in one place (the first five
    characters of the ZIP code) and at least half of the trigrams of their keys are the same; and so on through
    other names.  Names without a token key are left out.
    """
    rows = (policies.filter(F.col("InsName").isNotNull())
            .select("InsName", "Pol_Num", F.nullif(F.substring(F.trim("ZIP_Code"), 1, 5), F.lit("")).alias("place"))
            .distinct().withColumn("id", F.coalesce(token_key("InsName"), F.lit(NO_KEY))).filter(F.col("id") != NO_KEY))
    rows = materialize(rows)
    keys = rows.filter(F.col("place").isNotNull()).select("place", "id").distinct()
    sets = materialize(keys.withColumn("grams", trigram_set("id")))
    found = link_components(similar_within(sets, 1, 2))
    named = materialize(join_with_small_side(rows.select("InsName", "Pol_Num", "id"), found, ["id"], "left",
                                             unit="Pol_Num", distinct=True)
                        .select("InsName", "Pol_Num", F.coalesce("component", "id").alias("insured_key")))
    names = materialize(named.select("InsName", "insured_key").distinct())
    totals = (names.groupBy("insured_key").agg(F.count(F.lit(1)).alias("names"))
              .join(named.select("insured_key", "Pol_Num").distinct()
                    .groupBy("insured_key").agg(F.count(F.lit(1)).alias("policies")), "insured_key"))
    return join_with_small_side(names, totals, ["insured_key"], unit="InsName").select("InsName", "insured_key", "names", "policies")


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results.

_WORDS = "list_sort(list_distinct({}))"

PREDICT_INDUSTRY_SQL = f"""
WITH e AS (SELECT company_id, SIC1[1:2] AS g, {_WORDS.format(NAME_TOKENS_SQL.format(name="BusinessName"))} AS t
           FROM registry WHERE SIC1 IS NOT NULL AND BusinessName IS NOT NULL),
gs AS (SELECT g, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM e WHERE len(t) > 0 GROUP BY g),
gw AS (SELECT g, word, count(*) AS n FROM (SELECT g, unnest(t) AS word FROM e) GROUP BY ALL),
names AS (SELECT InsName, {_WORDS.format(NAME_TOKENS_SQL.format(name="InsName"))} AS t
          FROM (SELECT DISTINCT InsName FROM policies WHERE InsName IS NOT NULL)
          WHERE {COMPAT_KEY_SQL.format(name="InsName")} NOT IN (SELECT {COMPAT_KEY_SQL.format(name="BusinessName")}
                FROM registry WHERE Revenue > 0 AND BusinessName IS NOT NULL)),
k AS (SELECT InsName, word FROM (SELECT InsName, unnest(t) AS word FROM names) WHERE word IN (SELECT word FROM gw)),
s AS (SELECT n.InsName, gs.g, any_value(share) AS share, count(k.word) AS known,
             sum(CASE WHEN k.word IS NULL THEN 0 ELSE ln((coalesce(gw.n, 0) + 1) / (gs.n + 2)) END) + ln(any_value(share)) AS weight
      FROM names n CROSS JOIN gs LEFT JOIN k ON k.InsName = n.InsName
      LEFT JOIN gw ON gw.g = gs.g AND gw.word = k.word WHERE len(n.t) > 0 GROUP BY n.InsName, gs.g),
m AS (SELECT *, max(weight) OVER (PARTITION BY InsName) AS most FROM s)
SELECT InsName, min(g) FILTER (weight >= most - {TIED}) AS sic_group, 1 / sum(exp(weight - most)) AS probability,
       any_value(known) AS known_words
FROM m GROUP BY InsName
"""

_GRAMS = "CASE WHEN length(k) < 3 THEN [k] ELSE list_distinct([substr(k, i, 3) for i in range(1, length(k) - 1)]) END"

RESOLVE_INSUREDS_SQL = f"""
WITH RECURSIVE n AS MATERIALIZED (
  SELECT InsName, Pol_Num, nullif(trim(ZIP_Code, ' ')[1:5], '') AS place, {TOKEN_KEY_SQL.format(name="InsName")} AS k
  FROM policies WHERE InsName IS NOT NULL),
g AS MATERIALIZED (SELECT place, k, {_GRAMS} AS grams
                   FROM (SELECT DISTINCT place, k FROM n WHERE k IS NOT NULL AND place IS NOT NULL)),
e AS MATERIALIZED (SELECT DISTINCT a.k AS a, b.k AS b FROM g a JOIN g b USING (place)
      WHERE a.k <> b.k AND 3 * len(list_intersect(a.grams, b.grams)) >= len(a.grams) + len(b.grams)),
r(a, b) AS (SELECT DISTINCT k, k FROM n WHERE k IS NOT NULL UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
c AS (SELECT a AS k, min(b) AS insured_key FROM r GROUP BY a),
t AS (SELECT insured_key, count(DISTINCT InsName) AS names, count(DISTINCT Pol_Num) AS policies
      FROM n JOIN c USING (k) GROUP BY insured_key)
SELECT DISTINCT InsName, insured_key, names, policies FROM n JOIN c USING (k) JOIN t USING (insured_key)
"""
