"""Declared-schema loading, table delivery that replaces whole, and format round trips."""

import math

import pytest
from pyspark.sql import functions as F

from namelink import schema as S
from namelink.sources import sinks
from namelink.sources.tables import SchemaError, load_policies, load_registry

# Made-up listings with a NaN revenue, a leading-zero code and Unicode text.
ROWS = [(1, "Café Ltd", float("nan"), "0111", "111140", 3, "NY", "Albany", "02108"),
        (2, None, None, None, None, None, None, None, None),
        (3, "Smith, \"Jones\" & Co", 12.5, "0042", "000001", 7, "ma", "BOSTON", "00501-1234")]


@pytest.fixture(scope="module")
def listings(spark):
    return spark.createDataFrame(ROWS, S.REGISTRY)


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv", "orc"])
def test_round_trip_keeps_values(spark, work_dir, listings, fmt):
    path = f"{work_dir}/roundtrip-{fmt}"
    sinks.write_table(listings, path, fmt)
    back = load_registry(spark, f"{path}/{sinks.current_version(spark, path)}", fmt)
    got = sorted(back.collect(), key=lambda r: r.company_id)
    assert got[0].SIC1 == "0111" and got[2].ZIP_Code == "00501-1234"
    assert got[2].BusinessName == 'Smith, "Jones" & Co' and got[1].BusinessName is None
    assert math.isnan(got[0].Revenue) and got[1].Revenue is None


def test_second_write_replaces_first(spark, work_dir, listings):
    table = f"{work_dir}/replace"
    sinks.write_table(listings, table)
    sinks.write_table(listings.filter("company_id = 1"), table)
    assert sinks.read_table(spark, table).count() == 1


def test_uncommitted_version_is_invisible(spark, work_dir, listings):
    table = f"{work_dir}/partial"
    sinks.write_table(listings, table)
    # a version folder without a commit marker, as a stopped write leaves it
    listings.write.parquet(f"{table}/v999999999999999-stopped")
    assert sinks.read_table(spark, table).count() == 3


def test_missing_column_fails(spark, work_dir, listings):
    path = f"{work_dir}/no-revenue"
    listings.drop("Revenue").write.parquet(path)
    with pytest.raises(SchemaError):
        load_registry(spark, path)


def test_text_revenue_fails(spark, work_dir, listings):
    path = f"{work_dir}/text-revenue"
    listings.withColumn("Revenue", F.col("Revenue").cast("string")).write.parquet(path)
    with pytest.raises(SchemaError):
        load_registry(spark, path)


def test_integer_revenue_is_accepted(spark, work_dir, listings):
    path = f"{work_dir}/int-revenue"
    listings.withColumn("Revenue", F.lit(5).cast("int")).write.parquet(path)
    assert dict(load_registry(spark, path).dtypes)["Revenue"] == "double"


def test_policies_wrong_type_fails(spark, work_dir, sf001):
    path = f"{work_dir}/bad-policies"
    load_policies(spark, f"{sf001}/policies.parquet").withColumn(
        "bound_at", F.col("bound_at").cast("string")).write.parquet(path)
    with pytest.raises(SchemaError):
        load_policies(spark, path)


def test_csv_columns_in_another_order(spark, work_dir, listings):
    path = f"{work_dir}/csv-reordered"
    cols = list(reversed(listings.columns))
    listings.select(*cols).write.option("header", "true").csv(path)
    back = load_registry(spark, path, "csv")
    assert back.columns == S.REGISTRY.fieldNames()
    assert sorted(r.SIC1 or "" for r in back.collect()) == ["", "0042", "0111"]


def test_csv_missing_column_fails(spark, work_dir, listings):
    path = f"{work_dir}/csv-missing"
    listings.drop("SIC1").write.option("header", "true").csv(path)
    with pytest.raises(SchemaError):
        load_registry(spark, path, "csv")


def test_json_missing_column_fails(spark, work_dir, listings):
    path = f"{work_dir}/json-missing"
    listings.drop("Revenue").write.json(path)
    with pytest.raises(SchemaError):
        load_registry(spark, path, "json")


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_in_a_number_column_fails(spark, work_dir, listings, fmt):
    path = f"{work_dir}/text-revenue-{fmt}"
    listings.withColumn("Revenue", F.lit("12 million")).write.option("header", "true").format(fmt).save(path)
    with pytest.raises(Exception, match="(?i)malformed"):
        load_registry(spark, path, fmt).collect()
