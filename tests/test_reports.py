"""Reports do each piece of work once, however many records share a name."""

from pyspark.sql import functions as F

from namelink.plans import matching as M
from namelink.plans import reports as R

# Made-up listings and policy records.
REGISTRY = "company_id long, BusinessName string, Revenue double, SIC1 string, NAICS1Code string, EmployeesTotal long"
POLICIES = "Pol_Num string, InsName string, State string, City string, ZIP_Code string"
MATCHES = "Pol_Num string, BusinessName string, InsName string, Revenue double, SICCode string, NAICSCode string, EmployeesTotal long"


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_summary_matches_each_name_once(spark, monkeypatch):
    policies = spark.createDataFrame([(f"P{i}", "Acme Inc", "TX", None, None) for i in range(50)]
                                     + [("P0", "Acme Inc", "TX", None, None), ("Q", "Other", None, None, None), ("R", None, None, None, None)], POLICIES)
    registry = spark.createDataFrame([(1, "ACME INC", 5.0, "1234", None, 3), (2, "Acme, Inc.", 5.0, "9999", None, 3)], REGISTRY)
    match, seen = M.match_exact, []
    monkeypatch.setattr(M, "match_exact", lambda rows, listings: seen.append(rows.count()) or match(rows, listings))
    got = {tuple(r) for r in R.match_summary(policies, registry).collect()}
    assert got == {("exact", 52, 50, 50, 0), ("compat", 52, 50, 100, 1), ("token", 52, 50, 100, 1)}
    assert seen == [3]


def test_explanations_do_not_move_the_matches(spark):
    matches = spark.createDataFrame([("P1", "acme inc", "Acme Company")], "Pol_Num string, BusinessName string, InsName string")
    explained = R.explain_matches(matches)
    assert "Join" not in optimized(explained)
    assert [tuple(r) for r in explained.collect()] == [("P1", "Acme Company", "acme inc", "acme", False, [" company"], [" inc"])]


def test_exposure_makes_the_matches_once(spark):
    matches = spark.createDataFrame([("P1", "acme", "Acme", 5.0, "1234", None, 3), ("P2", "acme", "ACME", 5.0, "1234", None, 3)], MATCHES)
    exposure = R.industry_exposure(matches.withColumn("BusinessName", F.translate("BusinessName", "-", "")))
    assert "translate" not in optimized(exposure)
    assert [tuple(r) for r in exposure.collect()] == [("12", 2, 1, 5.0)]
