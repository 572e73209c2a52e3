"""Runnable jobs: each reads the stored tables from a folder and returns its result.

Every job takes ``(spark, folder)``, where the folder holds ``policies``,
``registry``, ``registry_updates`` and ``match_reviews`` as Parquet.  Jobs that
deliver a table write it under :func:`namelink.session.output_dir` (replaced
whole, see :mod:`namelink.sources.sinks`) and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink import schema as S
from namelink.functions import names as N
from namelink.functions.names import compat_key
from namelink.functions.numbers import cast_numeric_fields as _cast_numeric
from namelink.operators import candidates as C
from namelink.operators import sketches as SK
from namelink.operators import updates as U
from namelink.operators.joins import join_with_small_side
from namelink.operators.resolve import filter_positive_revenue as _positive
from namelink.plans import cleaning as CN
from namelink.plans import fuzzy as FZ
from namelink.plans import history as HS
from namelink.plans import insureds as IN
from namelink.plans import links as L
from namelink.plans import matching as M
from namelink.plans import registry as RG
from namelink.plans import reports as R
from namelink.plans import reviews as RV
from namelink.session import kept_path, output_dir
from namelink.sources import layers, sinks
from namelink.sources import tables as T


def _deliver(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as table ``name`` under the output folder and read it back."""
    return sinks.write_matches(df, f"{output_dir(spark)}/{name}")


def _inputs(spark: SparkSession, folder: str):
    """The policy feed and the registry stored in ``folder``."""
    return T.policies_at(spark, folder), T.registry_at(spark, folder)


# --- sources and sinks -----------------------------------------------------

def load_policies(spark: SparkSession, folder: str) -> DataFrame:
    """The policy feed, read with its declared eight-column schema."""
    return T.policies_at(spark, folder)


def load_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The registry, read with its declared schema; Revenue must be numeric."""
    return T.registry_at(spark, folder)


def write_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Layer 1's matches delivered as a Parquet table, returned as read back."""
    matches = M.match_exact(T.policies_at(spark, folder), T.registry_at(spark, folder))
    return _deliver(spark, "write_matches", matches)


def cast_numeric_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor deliveries with Revenue and EmployeesTotal converted to numbers."""
    updates = T.registry_updates_at(spark, folder)
    return _cast_numeric(updates, {"Revenue": "double", "EmployeesTotal": "bigint"})


# --- projections and filters -----------------------------------------------

def project_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry reduced to the compat key and the five company attributes."""
    return C.project_registry(T.registry_at(spark, folder))


def project_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Policies reduced to the compat key and the five policy columns."""
    return C.project_policies(T.policies_at(spark, folder))


def project_match_output(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-name candidate pairs shaped into the ten match columns, no winner choice."""
    pairs = C.join_exact_name(T.policies_at(spark, folder), T.registry_at(spark, folder))
    return C.project_match_output(pairs)


def filter_positive_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Registry listings eligible to win a match."""
    return _positive(T.registry_at(spark, folder))


# --- joins -----------------------------------------------------------------

def join_exact_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every policy row and listing with equal lower-cased names."""
    return C.join_exact_name(T.policies_at(spark, folder), T.registry_at(spark, folder))


def join_name_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct policy row and listing with equal compat keys."""
    return C.join_name_key(T.policies_at(spark, folder), T.registry_at(spark, folder))


def dedupe_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The name-to-company crosswalk over compat-key candidate pairs."""
    return C.name_crosswalk(*_inputs(spark, folder))


def join_back_policies(spark: SparkSession, folder: str) -> DataFrame:
    """The crosswalk re-attached to the distinct policy records on the raw name."""
    policies, registry = _inputs(spark, folder)
    return C.join_back_policies(policies, C.name_crosswalk(policies, registry))


# --- aggregation and distinct ----------------------------------------------

def distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct insured names as typed."""
    return C.distinct_names(T.policies_at(spark, folder))


def count_distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct insured names, null counting once."""
    return C.count_distinct_names(T.policies_at(spark, folder))


def dedupe_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Policy records without repeats over the five matching columns."""
    return C.dedupe_policies(T.policies_at(spark, folder))


# --- winners ---------------------------------------------------------------

def max_revenue_over_name(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible exact-name pairs annotated with their name's greatest revenue.  All listings of a
    name are among its pairs, so the registry alone gives the maxima."""
    policies, registry = _inputs(spark, folder)
    eligible = _positive(registry).filter(F.col("BusinessName").isNotNull()).withColumn("name", F.lower("BusinessName"))
    maxima = eligible.groupBy("name").agg(F.max("Revenue").alias("max_revenue"))
    return C.join_exact_name(policies, join_with_small_side(eligible, maxima, ["name"]), "max_revenue")


def keep_top_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per lower-cased registry name, the top-revenue eligible listings."""
    return M.keep_top_revenue(T.registry_at(spark, folder))


# --- name cleaning ---------------------------------------------------------

def _policy_names(spark: SparkSession, folder: str, expr) -> DataFrame:
    policies = T.policies_at(spark, folder)
    return policies.select("Pol_Num", "InsName", expr(F.col("InsName")).alias("cleaned"))


def lowercase_names(spark: SparkSession, folder: str) -> DataFrame:
    """Insured names lower-cased beside the original."""
    policies = T.policies_at(spark, folder)
    return policies.select("Pol_Num", "InsName", N.lowercase("InsName").alias("name_lower"))


def remove_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Every match of the regular expression '.com' deleted from the raw name."""
    return _policy_names(spark, folder, lambda c: N.remove_pattern(c, ".com"))


def remove_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """The punctuation set deleted from the raw name."""
    return _policy_names(spark, folder, lambda c: N.remove_chars(c, N.PUNCTUATION_CHARS))


def strip_company_word(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased names without ' company'."""
    return _policy_names(spark, folder, N.strip_company_word)


def strip_web_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased names without the web-suffix patterns."""
    return _policy_names(spark, folder, N.strip_web_suffixes)


def strip_legal_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased names without the legal-form patterns."""
    return _policy_names(spark, folder, N.strip_legal_suffixes)


def squash_name(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased names without punctuation and spaces."""
    return _policy_names(spark, folder, N.squash)


def _all_names(spark: SparkSession, folder: str) -> DataFrame:
    policies = T.policies_at(spark, folder).select(F.col("InsName").alias("name"))
    registry = T.registry_at(spark, folder).select(F.col("BusinessName").alias("name"))
    return policies.union(registry).distinct()


def name_key(spark: SparkSession, folder: str) -> DataFrame:
    """The compat key of every distinct name of policies and registry."""
    return _all_names(spark, folder).select("name", N.compat_key("name").alias("name_key"))


def name_key_token(spark: SparkSession, folder: str) -> DataFrame:
    """The token key of every distinct name of policies and registry."""
    return _all_names(spark, folder).select("name", N.token_key("name").alias("token_key"))


# --- end-to-end matchers ---------------------------------------------------

def match_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Layer 1, delivered as a table."""
    matches = M.match_exact(T.policies_at(spark, folder), T.registry_at(spark, folder))
    return _deliver(spark, "match_exact", matches)


def match_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Layer 2 on the compat key, delivered as a table."""
    matches = M.match_normalized(T.policies_at(spark, folder), T.registry_at(spark, folder))
    return _deliver(spark, "match_normalized", matches)


def match_normalized_token(spark: SparkSession, folder: str) -> DataFrame:
    """Layer 2 on the token key, delivered as a table."""
    matches = M.match_normalized_token(T.policies_at(spark, folder), T.registry_at(spark, folder))
    return _deliver(spark, "match_normalized_token", matches)


def match_both_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Both layers, each delivered as its own table, returned tagged by layer."""
    layer1, layer2 = M.match_both_layers(T.policies_at(spark, folder), T.registry_at(spark, folder))
    return M.tag_layers(_deliver(spark, "layer_1", layer1), _deliver(spark, "layer_2", layer2))


def match_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Exact first, compat key for the rest; delivered as a table."""
    out = M.match_cascade(T.policies_at(spark, folder), T.registry_at(spark, folder))
    return _deliver(spark, "match_cascade", out)


def latest_policy_version(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of each policy, delivered as a table."""
    return _deliver(spark, "latest_policy_version",
                    M.latest_policy_version(T.policies_at(spark, folder)))


def match_latest_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Layer 2 over the current version of each policy."""
    return M.match_latest_policies(T.policies_at(spark, folder), T.registry_at(spark, folder))


# --- reports ---------------------------------------------------------------

def compare_name_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct insured name: both keys and whether each finds an eligible listing."""
    return R.compare_name_keys(*_inputs(spark, folder))


def empty_key_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names whose compat key is empty, per table."""
    return R.empty_key_names(*_inputs(spark, folder))


def cleaning_rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What each compat cleaning rule does for layer 2, by leaving it out."""
    return CN.cleaning_rule_impact(*_inputs(spark, folder), T.reviews_at(spark, folder))


def suggest_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Further words that the token key could drop, with what that wins and merges."""
    return CN.suggest_stop_words(*_inputs(spark, folder))


def predict_industry(spark: SparkSession, folder: str) -> DataFrame:
    """The likely industry of insured names without a layer-2 match."""
    return IN.predict_industry(*_inputs(spark, folder))


def resolve_insureds(spark: SparkSession, folder: str) -> DataFrame:
    """The spellings of each insured in the policy feed."""
    return IN.resolve_insureds(T.policies_at(spark, folder))


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Compat keys that merge registry names with different token keys."""
    return R.key_collisions(T.registry_at(spark, folder))


def hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 compat keys creating the most candidate pairs (ties kept)."""
    return R.hot_keys(*_inputs(spark, folder))


def unmatched_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct policy records layer 2 drops, with the reason."""
    return R.unmatched_policies(*_inputs(spark, folder))


def top_unmatched_names(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 compat keys of unmatched names with the most policies (ties kept)."""
    return R.top_unmatched_names(*_inputs(spark, folder))


def ambiguous_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Insured names whose layer-2 winners are several different companies."""
    return R.ambiguous_matches(M.match_normalized(*_inputs(spark, folder)))


def layer_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per matched insured name, the exact and compat winners' revenue compared."""
    return R.layer_disagreement(*_inputs(spark, folder))


def match_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Share of distinct policy records layer 2 matches, per state."""
    return R.match_rate_by_state(*_inputs(spark, folder))


def match_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows and matched rows per feeding system."""
    return R.match_rate_by_source(*_inputs(spark, folder))


def explain_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Which compat cleaning rules produced each layer-2 match."""
    return R.explain_matches(M.match_normalized(*_inputs(spark, folder)))


def match_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Layer-2 match rate of delivered rows per UTC binding month."""
    return R.match_rate_trend(*_inputs(spark, folder))


def policies_per_company(spark: SparkSession, folder: str) -> DataFrame:
    """Policies and names linked to each matched company under layer 2."""
    return R.policies_per_company(M.match_normalized(*_inputs(spark, folder)))


def industry_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Matched policies, companies and revenue per two-digit SIC group."""
    return R.industry_exposure(M.match_normalized(*_inputs(spark, folder)))


def registry_revenue_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Registry listings by revenue category."""
    return R.registry_revenue_quality(T.registry_at(spark, folder))


def policy_number_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Policy numbers delivered with conflicting content."""
    return R.policy_number_conflicts(T.policies_at(spark, folder))


def build_registry_key_index(spark: SparkSession, folder: str) -> DataFrame:
    """The winning listings per compat key, delivered as a table."""
    index = R.build_registry_key_index(T.registry_at(spark, folder))
    return _deliver(spark, "registry_key_index", index)


def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One headline row per matching method."""
    return R.match_summary(*_inputs(spark, folder))


# --- registry maintenance --------------------------------------------------

def validate_registry_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery rows that cannot be applied, with the reason; written to a quarantine
    table while the other rows go to the table the merge reads."""
    problems, clean = U.validate_updates(T.registry_updates_at(spark, folder))
    sinks.write_table(clean, f"{output_dir(spark)}/registry_updates_accepted")
    return _deliver(spark, "registry_updates_quarantine", problems)


def apply_registry_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The registry with all deliveries merged, delivered as a table; rows with an
    unknown op are quarantined."""
    updates = T.registry_updates_at(spark, folder)
    bad_op = updates.filter(~F.coalesce(U.normalized_op().isin(*U.OPS), F.lit(False)))
    sinks.write_table(bad_op, f"{output_dir(spark)}/registry_updates_bad_op")
    return _deliver(spark, "registry", U.apply_updates(T.registry_at(spark, folder), updates))


def registry_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The registry as it stood at the end of 2025-09-30 (UTC)."""
    return U.registry_as_of(T.registry_at(spark, folder), T.registry_updates_at(spark, folder),
                            RG.AS_OF_MOMENT)


def rematch_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The stored layer-2 matches, brought up to date by replacing only those whose key the deliveries
    touch.  The matches before the deliveries are stored once, by the first run."""
    policies, registry = _inputs(spark, folder)
    table, keyed = kept_path(spark, "layer_2_matches", folder), M.keyed_rows(policies)
    if not sinks.table_exists(spark, table):
        layers.write_base(M.match_keyed(keyed, M.key_winners(registry)), table)
    fresh, keys = RG.rematched(keyed, registry, T.registry_updates_at(spark, folder))
    layers.replace_keys(fresh, keys, table, "name_key")
    return layers.read_layers(spark, table, "name_key").select(*S.MATCH_COLS)


def registry_key_index_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The stored index of winning listings, brought up to date by replacing only the keys that the
    deliveries touch.  The index before the deliveries is stored once, by the first run."""
    registry, table = T.registry_at(spark, folder), kept_path(spark, "kept_key_index", folder)
    index = R.build_registry_key_index(registry)
    if not sinks.table_exists(spark, table):
        layers.write_base(index, table)
    winners, keys = RG.changed_winners(registry, T.registry_updates_at(spark, folder), keep_id=True)
    layers.replace_keys(winners.select(index.columns), keys, table, "name_key")
    return layers.read_layers(spark, table, "name_key")


def rematch_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Layer-2 match rows a registry delivery adds or removes, delivered as a table."""
    return _deliver(spark, "layer_2_changes",
                    RG.rematch_changes(*_inputs(spark, folder), T.registry_updates_at(spark, folder)))


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each listing with the period in which it held, delivered as a table."""
    history = HS.registry_history(T.registry_at(spark, folder), T.registry_updates_at(spark, folder))
    return _deliver(spark, "registry_history", history)


def match_at_binding(spark: SparkSession, folder: str) -> DataFrame:
    """Layer 2 against the registry as it stood when each policy was bound, delivered as a table."""
    matches = HS.match_at_binding(*_inputs(spark, folder), T.registry_updates_at(spark, folder))
    return _deliver(spark, "match_at_binding", matches)


def dedupe_registry(spark: SparkSession, folder: str) -> DataFrame:
    """One surviving listing per token key, delivered as a table."""
    return _deliver(spark, "registry_deduplicated", RG.dedupe_registry(T.registry_at(spark, folder)))


def name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Listings clustered through shared compat or token keys."""
    return RG.name_clusters(T.registry_at(spark, folder))


# --- reviews ---------------------------------------------------------------

def review_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Majority verdict per reviewed policy-company pair."""
    return RV.review_consensus(T.reviews_at(spark, folder))


def match_quality_vs_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of each matching method against the reviews."""
    return RV.match_quality_vs_reviews(*_inputs(spark, folder), T.reviews_at(spark, folder))


def sample_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded per-state sample of unreviewed layer-2 links, written as a worklist."""
    sample = RV.sample_for_review(*_inputs(spark, folder), T.reviews_at(spark, folder))
    return _deliver(spark, "review_worklist", sample)


def publish_policy_links(spark: SparkSession, folder: str) -> DataFrame:
    """The final company links of every policy, reviewers' verdicts first; delivered as a table."""
    return _deliver(spark, "policy_links", L.publish_policy_links(*_inputs(spark, folder), T.reviews_at(spark, folder)))


def link_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Likely links by name and place together, with weights learned from the tables; both are delivered
    as tables."""
    links, weights = L.link_probabilities(*_inputs(spark, folder))
    sinks.write_table(weights, f"{output_dir(spark)}/link_weights")
    return _deliver(spark, "link_probabilities", links)


def _model_folder(spark: SparkSession) -> str:
    return f"{output_dir(spark)}/match_model"


def train_match_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a match score from the reviews, save the model, return scored examples."""
    model, scored = RV.train_match_classifier(*_inputs(spark, folder), T.reviews_at(spark, folder))
    sinks.save_model(model, _model_folder(spark))
    return scored


def score_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Token-key candidate pairs and reviewed pairs scored with the saved model
    (trained first when none is saved), written as a table."""
    from pyspark.ml import PipelineModel

    path = sinks.latest_model_path(spark, _model_folder(spark))
    if path is None:
        train_match_classifier(spark, folder)
        path = sinks.latest_model_path(spark, _model_folder(spark))
    model = PipelineModel.load(path)
    scored = RV.score_candidate_pairs(model, *_inputs(spark, folder), T.reviews_at(spark, folder))
    return _deliver(spark, "scored_pairs", scored)


# --- similarity matching ---------------------------------------------------

def fuzzy_match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct insured name and listing with trigram similarity >= 0.8 (exact)."""
    return FZ.fuzzy_candidates(*_inputs(spark, folder), exact=True)


def approx_fuzzy_match(spark: SparkSession, folder: str) -> DataFrame:
    """Similar name pairs found through MinHash LSH blocking, similarities exact."""
    return FZ.fuzzy_candidates(*_inputs(spark, folder), exact=False)


def match_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """The most similar, then highest-revenue, eligible company per distinct policy
    record, delivered as a table."""
    return _deliver(spark, "match_fuzzy", FZ.match_fuzzy(*_inputs(spark, folder)))


# --- approximate profiling -------------------------------------------------

def approx_distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct insured names per source system (HyperLogLog++, 1% rsd)."""
    return SK.approx_distinct(T.policies_at(spark, folder), "source_system", "InsName",
                              0.01, "names_estimate")


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Compat keys holding at least 1% of the named policy rows, from one sketch."""
    keyed = T.policies_at(spark, folder).select(compat_key(F.col("InsName")).alias("name_key"))
    return SK.heavy_hitters(keyed, "name_key", 0.01, 0.0075)


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of eligible registry revenue."""
    reg = T.registry_at(spark, folder)
    eligible = reg.filter((F.col("Revenue") > 0) & ~F.isnan("Revenue"))
    return SK.approx_quantiles(eligible, "Revenue", [0.5, 0.9, 0.99])


# ---------------------------------------------------------------------------
# DuckDB statements stating what the jobs above return, over tables named
# policies, registry and registry_updates.

_COMPAT = N.COMPAT_KEY_SQL
_TOKEN = N.TOKEN_KEY_SQL

PROJECT_REGISTRY_SQL = f"""
SELECT {_COMPAT.format(name="BusinessName")} AS name_key, lower(BusinessName) AS BusinessName,
       Revenue, SIC1 AS SICCode, NAICS1Code AS NAICSCode, EmployeesTotal
FROM registry
"""

PROJECT_POLICIES_SQL = f"""
SELECT {_COMPAT.format(name="InsName")} AS name_key, Pol_Num, InsName, State, City, ZIP_Code
FROM policies
"""

EXACT_NAME_PAIRS_SQL = """
SELECT p.Pol_Num, p.InsName, p.State, p.City, p.ZIP_Code, r.company_id,
       lower(r.BusinessName) AS BusinessName, r.Revenue, r.SIC1 AS SICCode,
       r.NAICS1Code AS NAICSCode, r.EmployeesTotal
FROM policies p JOIN registry r ON lower(p.InsName) = lower(r.BusinessName)
"""

PROJECT_MATCH_OUTPUT_SQL = f"""
SELECT Pol_Num, BusinessName, InsName, Revenue, SICCode, NAICSCode, EmployeesTotal,
       State, City, ZIP_Code
FROM ({EXACT_NAME_PAIRS_SQL})
"""

POSITIVE_REVENUE_SQL = "SELECT * FROM registry WHERE Revenue > 0"

NAME_KEY_PAIRS_SQL = f"""
WITH p AS (SELECT DISTINCT Pol_Num, InsName, State, City, ZIP_Code FROM policies)
SELECT {_COMPAT.format(name="p.InsName")} AS name_key, p.Pol_Num, p.InsName, p.State, p.City,
       p.ZIP_Code, r.company_id, lower(r.BusinessName) AS BusinessName, r.Revenue,
       r.SIC1 AS SICCode, r.NAICS1Code AS NAICSCode, r.EmployeesTotal
FROM p JOIN registry r
  ON {_COMPAT.format(name="p.InsName")} = {_COMPAT.format(name="r.BusinessName")}
"""

CROSSWALK_SQL = f"""
SELECT DISTINCT BusinessName, InsName, Revenue, SICCode, NAICSCode, EmployeesTotal
FROM ({NAME_KEY_PAIRS_SQL})
"""

JOIN_BACK_POLICIES_SQL = f"""
WITH p AS (SELECT DISTINCT Pol_Num, InsName, State, City, ZIP_Code FROM policies)
SELECT p.Pol_Num, c.BusinessName, p.InsName, c.Revenue, c.SICCode, c.NAICSCode,
       c.EmployeesTotal, p.State, p.City, p.ZIP_Code
FROM p JOIN ({CROSSWALK_SQL}) c ON p.InsName = c.InsName
"""

DISTINCT_NAMES_SQL = "SELECT DISTINCT InsName FROM policies"

COUNT_DISTINCT_NAMES_SQL = "SELECT count(*) AS distinct_names FROM (SELECT DISTINCT InsName FROM policies)"

DEDUPE_POLICIES_SQL = "SELECT DISTINCT Pol_Num, InsName, State, City, ZIP_Code FROM policies"

MAX_REVENUE_OVER_NAME_SQL = f"""
SELECT *, max(Revenue) OVER (PARTITION BY InsName) AS max_revenue
FROM ({EXACT_NAME_PAIRS_SQL}) WHERE Revenue > 0
"""

LOWERCASE_NAMES_SQL = "SELECT Pol_Num, InsName, lower(InsName) AS name_lower FROM policies"

REMOVE_COM_PATTERN_SQL = """
SELECT Pol_Num, InsName, regexp_replace(InsName, '.com', '', 'g') AS cleaned FROM policies
"""

REMOVE_PUNCTUATION_SQL = """
SELECT Pol_Num, InsName, translate(InsName, '!@#$%^&*()_+/<>:;''.,', '') AS cleaned FROM policies
"""

STRIP_COMPANY_WORD_SQL = """
SELECT Pol_Num, InsName, regexp_replace(lower(InsName), ' company', '', 'g') AS cleaned
FROM policies
"""

STRIP_WEB_SUFFIXES_SQL = """
SELECT Pol_Num, InsName,
       regexp_replace(regexp_replace(regexp_replace(lower(InsName), '.com', '', 'g'),
                      '.net', '', 'g'), '.org', '', 'g') AS cleaned
FROM policies
"""

STRIP_LEGAL_SUFFIXES_SQL = """
SELECT Pol_Num, InsName,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(InsName),
  ' corporation', '', 'g'), ' corp', '', 'g'), ' co.', '', 'g'), ' incorporated', '', 'g'),
  ' inc', '', 'g'), ' llc', '', 'g'), ' ltd', '', 'g'), ' limited', '', 'g'), ' lp', '', 'g'),
  ' l.p', '', 'g'), ' llp', '', 'g') AS cleaned
FROM policies
"""

SQUASH_NAME_SQL = """
SELECT Pol_Num, InsName, translate(lower(InsName), '!@#$%^&*()_+/<>:;''.,\" ', '') AS cleaned
FROM policies
"""

_ALL_NAMES = "(SELECT InsName AS name FROM policies UNION SELECT BusinessName FROM registry)"

NAME_KEY_SQL = f"SELECT name, {_COMPAT.format(name='name')} AS name_key FROM {_ALL_NAMES}"

NAME_KEY_TOKEN_SQL = f"SELECT name, {_TOKEN.format(name='name')} AS token_key FROM {_ALL_NAMES}"

LATEST_POLICY_VERSION_SQL = """
WITH d AS (SELECT DISTINCT * FROM policies)
SELECT Pol_Num, InsName, State, City, ZIP_Code, bound_at, received_at, source_system, versions
FROM (SELECT *, count(*) OVER (PARTITION BY Pol_Num) AS versions,
             row_number() OVER (PARTITION BY Pol_Num ORDER BY received_at DESC,
               InsName DESC NULLS LAST, State DESC NULLS LAST, City DESC NULLS LAST,
               ZIP_Code DESC NULLS LAST, bound_at DESC NULLS LAST,
               source_system DESC NULLS LAST) AS rn FROM d)
WHERE rn = 1
"""

MATCH_LATEST_POLICIES_SQL = (
    "WITH latest_pol AS (SELECT Pol_Num, InsName, State, City, ZIP_Code FROM ("
    + LATEST_POLICY_VERSION_SQL + ")) "
    + M.MATCH_NORMALIZED_SQL.replace("FROM policies", "FROM latest_pol"))
