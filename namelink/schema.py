"""Declared schemas of the inputs and outputs, and the column names the matchers use."""

from __future__ import annotations

from pyspark.sql import types as T

POLICIES = T.StructType([
    T.StructField("Pol_Num", T.StringType()),
    T.StructField("InsName", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("ZIP_Code", T.StringType()),
    T.StructField("bound_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_system", T.StringType()),
])

REGISTRY = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("BusinessName", T.StringType()),
    T.StructField("Revenue", T.DoubleType()),
    T.StructField("SIC1", T.StringType()),
    T.StructField("NAICS1Code", T.StringType()),
    T.StructField("EmployeesTotal", T.LongType()),
    T.StructField("State", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("ZIP_Code", T.StringType()),
])

REGISTRY_UPDATES = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("BusinessName", T.StringType()),
    T.StructField("Revenue", T.StringType()),
    T.StructField("EmployeesTotal", T.StringType()),
    T.StructField("SIC1", T.StringType()),
    T.StructField("NAICS1Code", T.StringType()),
])

MATCH_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("Pol_Num", T.StringType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("is_match", T.BooleanType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("reviewer", T.StringType()),
])

# The five policy columns a match carries, and the policy record identity.
POLICY_COLS = ["Pol_Num", "InsName", "State", "City", "ZIP_Code"]

# The company attributes a match carries, under their output names.
COMPANY_COLS = ["BusinessName", "Revenue", "SICCode", "NAICSCode", "EmployeesTotal"]

# The ten match columns, in output order.
MATCH_COLS = ["Pol_Num", "BusinessName", "InsName", "Revenue", "SICCode", "NAICSCode",
              "EmployeesTotal", "State", "City", "ZIP_Code"]

MATCH = T.StructType([
    T.StructField("Pol_Num", T.StringType()),
    T.StructField("BusinessName", T.StringType()),
    T.StructField("InsName", T.StringType()),
    T.StructField("Revenue", T.DoubleType()),
    T.StructField("SICCode", T.StringType()),
    T.StructField("NAICSCode", T.StringType()),
    T.StructField("EmployeesTotal", T.LongType()),
    T.StructField("State", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("ZIP_Code", T.StringType()),
])
