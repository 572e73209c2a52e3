"""Words to drop, likely industries and insureds, on made-up names worked out by hand."""

from namelink import schema as S
from namelink.plans import insureds


def policies(spark, rows):
    return spark.createDataFrame([(number, name, None, None, code, None, None, "x") for number, name, code in rows], S.POLICIES)


def registry(spark, rows):
    return spark.createDataFrame([(i, name, revenue, sic, None, None, None, None, None)
                                  for i, (name, revenue, sic) in enumerate(rows)], S.REGISTRY)


def test_industry_by_hand(spark):
    feed = policies(spark, [("P1", "North Bakery", None), ("P2", "bakery NORTH", None), ("P3", "Unheard", None),
                            ("P4", "Sun Bakery", None), ("P5", None, None), ("P6", "***", None)])
    listings = registry(spark, [("Sun Bakery", 1.0, "2051"), ("Moon Bakery", None, "2052"), ("Moon Bank", 1.0, "6021"),
                                ("Nothing", 1.0, None)])
    got = {r.InsName: (r.sic_group, round(r.probability, 9), r.known_words)
           for r in insureds.predict_industry(feed, listings).collect()}
    # 2/3 * 3/4 against 1/3 * 1/3
    north = ("20", round(0.5 / (0.5 + 1 / 9), 9), 1)
    assert got == {"North Bakery": north, "bakery NORTH": north, "Unheard": ("20", round(2 / 3, 9), 0)}
    nothing = insureds.predict_industry(feed, listings.filter("SIC1 IS NULL")).collect()
    assert {(r.sic_group, r.probability, r.known_words) for r in nothing} == {(None, None, 0)}


def test_insureds_by_hand(spark):
    rows = [("P1", "Acme Holdings", "12207"), ("P1", "Acme Holdings", "12207"), ("P2", "ACME HOLDINGS INC", "02108"),
            ("P3", "Acme Holding", " 12207-12"), ("P4", "Acme Holdingz", "99999"), ("P5", "Other", ""), ("P6", "Othe", ""),
            ("P7", None, "12207"), ("P8", "&", "12207")]
    got = {r.InsName: (r.insured_key, r.names, r.policies) for r in insureds.resolve_insureds(policies(spark, rows)).collect()}
    acme = ("acmeholding", 3, 3)
    assert got == {"Acme Holdings": acme, "ACME HOLDINGS INC": acme, "Acme Holding": acme,
                   "Acme Holdingz": ("acmeholdingz", 1, 1), "Other": ("other", 1, 1), "Othe": ("othe", 1, 1)}


def test_insureds_where_common_trigrams_are_cut(spark):
    rows = [(f"P{i}", f"{'abcdefgh'[i % 8]}{'xyzw'[i // 8 % 4]} services {i % 5}", "11111") for i in range(60)]
    before = spark.conf.get("spark.namelink.skew.hotKeyShare", None)
    feed = policies(spark, rows)
    want = sorted(map(tuple, insureds.resolve_insureds(feed).collect()))
    spark.conf.set("spark.namelink.skew.hotKeyShare", "0.9")
    try:
        assert sorted(map(tuple, insureds.resolve_insureds(feed).collect())) == want
    finally:
        if before is None:
            spark.conf.unset("spark.namelink.skew.hotKeyShare")
        else:
            spark.conf.set("spark.namelink.skew.hotKeyShare", before)
