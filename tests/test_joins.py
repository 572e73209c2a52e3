from pyspark.sql import functions as F

from namelink.operators import candidates, joins
from namelink.operators.joins import told_apart


def test_rows_without_a_partner_are_told_apart_without_losing_a_match(spark):
    big = spark.range(5000).selectExpr("CAST(id AS STRING) AS key").unionByName(spark.sql("SELECT CAST(NULL AS STRING) AS key"))
    maybe, others = told_apart(big, spark.range(100).selectExpr("CAST(id * 7 AS STRING) AS key"), ["key"])
    near, far = [{r.key for r in df.collect()} for df in (maybe, others)]
    assert {str(i * 7) for i in range(100)} <= near and not near & far and len(near | far) == 5001
    assert len(near) < 1500


def test_rows_without_a_partner_are_not_shuffled_to_be_made_distinct(spark, monkeypatch):
    big = spark.range(5000).selectExpr("CAST(id AS STRING) AS key").withColumn("n", F.explode(F.array(F.lit(1), F.lit(1))))
    small = spark.range(40).selectExpr("CAST(id % 20 * 7 AS STRING) AS key", "id AS listing")
    shuffled, salted_join = [], joins.salted_join
    monkeypatch.setattr(joins, "salted_join", lambda df, *a, **k: shuffled.append(df.count()) or salted_join(df, *a, **k))
    pairs = joins.join_with_small_side(big, small, ["key"], max_broadcast_rows=0, distinct=True)
    assert sorted((int(r.key), r.listing) for r in pairs.collect()) == sorted((i % 20 * 7, i) for i in range(40))
    assert shuffled[0] < 3000


def test_the_crosswalk_cleans_repeated_names_once(spark):
    # Names and companies are made up for this test.
    policies = spark.range(3000).select(F.concat(F.lit("Acme "), (F.col("id") % 5).cast("string")).alias("InsName"))
    registry = spark.createDataFrame([(f"ACME {i}", 1.0, "1", "2", 3) for i in (1, 2, 2, 9)],
                                     "BusinessName string, Revenue double, SIC1 string, NAICS1Code string, EmployeesTotal bigint")
    cleaned = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def key(name):
        cleaned.add(1)
        return name.lower()

    rows = candidates.name_crosswalk(policies, registry, key).collect()
    assert sorted((r.InsName, r.BusinessName) for r in rows) == [("Acme 1", "acme 1"), ("Acme 2", "acme 2")]
    assert cleaned.value < 100
