"""Candidate pairs of policy records and registry listings, and their reshaping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink import schema as S
from namelink.functions.names import compat_key
from namelink.operators.joins import join_with_small_side

KeyFn = Callable[[Column], Column]

# Stand-in for a missing key on the record side: no compat or token key contains a space.
NO_KEY = " "


def project_registry(registry: DataFrame, key: KeyFn | None = compat_key,
                     keep_id: bool = False) -> DataFrame:
    """Registry listings reduced to the match key and the five company attributes
    under their output names (BusinessName lower-cased)."""
    cols = []
    if key is not None:
        cols.append(key(F.col("BusinessName")).alias("name_key"))
    if keep_id:
        cols.append(F.col("company_id"))
    cols += [F.lower("BusinessName").alias("BusinessName"), F.col("Revenue"),
             F.col("SIC1").alias("SICCode"), F.col("NAICS1Code").alias("NAICSCode"),
             F.col("EmployeesTotal")]
    return registry.select(*cols)


def project_policies(policies: DataFrame, key: KeyFn | None = compat_key) -> DataFrame:
    """Policy records reduced to the match key and the five policy columns."""
    cols = [key(F.col("InsName")).alias("name_key")] if key is not None else []
    return policies.select(*cols, *S.POLICY_COLS)


def project_match_output(pairs: DataFrame) -> DataFrame:
    """The ten match columns in output order."""
    return pairs.select(*S.MATCH_COLS)


def dedupe_policies(policies: DataFrame) -> DataFrame:
    """Distinct policy records over the five columns the matching uses.  The
    aggregation combines copies map-side, so repeated rows never pile up in one task."""
    return policies.select(*S.POLICY_COLS).distinct()


def keyed_rows(policies: DataFrame, key: KeyFn = compat_key) -> DataFrame:
    """Policy rows (five columns) with their name key.

    Neither key can contain a space, so a null key is replaced by " ", which no
    registry key equals.  The key column is then not nullable and Catalyst adds
    no ``isnotnull(key)`` filter, which it would push below the distinct and
    evaluate the whole cleaning twice.  The key is a function of InsName, so
    including it in the distinct changes nothing."""
    return (policies.filter(F.col("InsName").isNotNull())
            .select(*S.POLICY_COLS, F.coalesce(key(F.col("InsName")), F.lit(NO_KEY)).alias("name_key")))


def keyed_policies(policies: DataFrame, key: KeyFn = compat_key) -> DataFrame:
    """Distinct policy records (five columns) with their name key."""
    return keyed_rows(policies, key).distinct()


def distinct_names(policies: DataFrame, name: str = "InsName") -> DataFrame:
    """Distinct raw names, compared exactly; null is one row."""
    return policies.select(name).distinct()


def count_distinct_names(policies: DataFrame, name: str = "InsName") -> DataFrame:
    """Number of distinct raw names, null counting once when present."""
    return distinct_names(policies, name).agg(F.count(F.lit(1)).alias("distinct_names"))


def join_exact_name(policies: DataFrame, registry: DataFrame, *more: str) -> DataFrame:
    """Every pair of policy row and listing whose names are equal after lower-casing
    (no trimming), with columns ``more`` of the registry.  Repeats on either side multiply;
    nulls never match."""
    pol = (policies.filter(F.col("InsName").isNotNull())
           .select(*S.POLICY_COLS, F.lower("InsName").alias("_name")))
    reg = (registry.filter(F.col("BusinessName").isNotNull())
           .select(F.lower("BusinessName").alias("_name"), "company_id",
                   F.lower("BusinessName").alias("BusinessName"), "Revenue",
                   F.col("SIC1").alias("SICCode"), F.col("NAICS1Code").alias("NAICSCode"),
                   "EmployeesTotal", *more))
    pairs = join_with_small_side(pol, reg, ["_name"], unit="Pol_Num")
    return pairs.select(*S.POLICY_COLS, "company_id", *S.COMPANY_COLS, *more)


def join_name_key(policies: DataFrame, registry: DataFrame, key: KeyFn = compat_key) -> DataFrame:
    """Every pair of distinct policy row and listing with equal name keys ('' equals '',
    null never matches).  No revenue filter."""
    pol = keyed_rows(policies, key)
    reg = project_registry(registry.filter(F.col("BusinessName").isNotNull()), key, keep_id=True)
    # No filter on the key here: it would clean every name a second time, and null keys match nothing anyway.
    pairs = join_with_small_side(pol, reg, ["name_key"], unit="Pol_Num", distinct=True)
    return pairs.select("name_key", *S.POLICY_COLS, "company_id", *S.COMPANY_COLS)


def dedupe_candidates(pairs: DataFrame) -> DataFrame:
    """The name-to-company crosswalk: distinct raw name and company attributes."""
    return pairs.select("BusinessName", "InsName", "Revenue", "SICCode", "NAICSCode",
                        "EmployeesTotal").distinct()


def name_crosswalk(policies: DataFrame, registry: DataFrame, key: KeyFn = compat_key) -> DataFrame:
    """The crosswalk of all pairs with equal name keys, joined from distinct names and distinct
    company attributes.  A name has one key, so no pair repeats."""
    # Each name is cleaned once, after its repeats are gone.
    names = (distinct_names(policies.filter(F.col("InsName").isNotNull()))
             .select("InsName", F.coalesce(key(F.col("InsName")), F.lit(NO_KEY)).alias("name_key")))
    companies = project_registry(registry.filter(F.col("BusinessName").isNotNull()), key).distinct()
    return join_with_small_side(names, companies, ["name_key"], unit="InsName").select(
        "BusinessName", "InsName", "Revenue", "SICCode", "NAICSCode", "EmployeesTotal")


def join_back_policies(policies: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Distinct policy records joined to the crosswalk on the raw, case-sensitive name."""
    pol = policies.filter(F.col("InsName").isNotNull()).select(*S.POLICY_COLS)
    return join_with_small_side(pol, crosswalk, ["InsName"], unit="Pol_Num", distinct=True).select(*S.MATCH_COLS)
