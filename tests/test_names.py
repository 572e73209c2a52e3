"""Name cleaning: both keys on the fixture cases, each cleaning step, number parsing."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from namelink.functions import names as N
from tests.helpers import duck_frames

# Made-up company names with their (compat key, token key).
KEY_CASES = [
    ("Acme Company", "acme", "acme"), ("Acme.com", "acme", "acme"), ("ACME.NET", "acme", "acme"),
    ("Acme.org, Inc.", "acme", "acme"), ("Acme Corporation", "acme", "acme"),
    ("Acme Corp.", "acme", "acme"), ("Acme Co., Ltd.", "acme", "acme"),
    ("Acme Incorporated", "acme", "acme"), ("Acme Inc Inc", "acme", "acme"),
    ("Acme LLC", "acme", "acme"), ("Acme Limited", "acme", "acme"), ("Acme LP", "acme", "acme"),
    ("Acme L.P.", "acme", "acme"), ("Acme LLP", "acme", "acme"), ("Acme Co", "acmeco", "acme"),
    ("Acme Co Ltd", "acmeltd", "acme"), ("My Company Co", "myco", "my"),
    ("Acme L.L.C.", "acmellc", "acme"), ("Acme,Inc", "acmeinc", "acme"),
    ("Telecom Partners", "telpartners", "telecompartners"),
    ("Acme Income Fund", "acmeiefund", "acmeincomefund"), ("Comet Labs", "cometlabs", "cometlabs"),
    ("Planet Foods", "plfoods", "planetfoods"), ("Morgan Tools", "antools", "morgantools"),
    ("Acme Corporate Travel", "acmeoratetravel", "acmecorporatetravel"),
    ("Acme Consulting", "acmesulting", "acmeconsulting"), ("Acme Laptops", "acmetops", "acmelaptops"),
    ("Limited Editions", "limitededitions", "limitededitions"),
    ("Smith & Sons", "smithsons", "smithsons"), ("Smith and Sons", "smithandsons", "smithsons"),
    ("Smith-Jones", "smith-jones", "smith-jones"),
    ('O\'Neil "Tools" (US)', "oneiltoolsus", "oneiltoolsus"), ("Café Ltd", "café", "café"),
    ("Inet", "", "inet"), ("***", "", None), (None, None, None),
    ("xc om", "xcom", "xcom"), ("\tAcme Inc ", "\tacme inc", "acme inc"),
]


@pytest.fixture(scope="module")
def key_rows(spark):
    df = spark.createDataFrame([(c[0],) for c in KEY_CASES], "name string")
    return df.select("name", N.compat_key("name").alias("c"), N.token_key("name").alias("t")).collect()


def test_compat_key_cases(key_rows):
    assert [r.c for r in key_rows] == [c[1] for c in KEY_CASES]


def test_token_key_cases(key_rows):
    assert [r.t for r in key_rows] == [c[2] for c in KEY_CASES]


def test_key_sql_agrees_with_spark():
    frame = pd.DataFrame({"name": [c[0] for c in KEY_CASES]})
    _, rows = duck_frames({"x": frame}, f"SELECT {N.COMPAT_KEY_SQL.format(name='name')}, "
                                        f"{N.TOKEN_KEY_SQL.format(name='name')} FROM x")
    assert [(r[0], r[1]) for r in rows] == [(c[1], c[2]) for c in KEY_CASES]


def test_compat_key_is_not_idempotent(spark):
    once = spark.createDataFrame([("xc om",)], "n string").select(N.compat_key("n").alias("k"))
    twice = once.select(N.compat_key("k").alias("k")).first().k
    assert once.first().k == "xcom" and twice == ""


@pytest.mark.parametrize("fn,name,want", [
    (N.strip_company_word, "My Company Co", "my co"),
    (N.strip_company_word, "Acme Companyx", "acmex"),
    (N.strip_company_word, "Company Acme", "company acme"),
    (N.strip_web_suffixes, "Acme.com", "acme"), (N.strip_web_suffixes, "Telecom", "tel"),
    (N.strip_web_suffixes, "Planet", "pl"), (N.strip_web_suffixes, "Morgan", "an"),
    (N.strip_web_suffixes, "Comet", "comet"),
    (N.strip_legal_suffixes, "acme co ltd", "acmeltd"),
    (N.strip_legal_suffixes, "acme consulting", "acmesulting"),
    (N.strip_legal_suffixes, "acme laptops", "acmetops"), (N.strip_legal_suffixes, "acme llp", "acme"),
    (N.squash, "A.B, C\t-D?", "abc\t-d?"), (N.squash, "***", ""),
])
def test_cleaning_steps(spark, fn, name, want):
    assert spark.createDataFrame([(name,)], "n string").select(fn("n")).first()[0] == want


def test_raw_pattern_and_punctuation(spark):
    df = spark.createDataFrame([("Acme.com",), ("Telecom",), ("ACME.COM",), ("O'Neil & Co.",), (None,)],
                               "n string")
    out = df.select(N.remove_pattern("n", ".com").alias("p"),
                    N.remove_chars("n", N.PUNCTUATION_CHARS).alias("q")).collect()
    assert [r.p for r in out] == ["Acme", "Tel", "ACME.COM", "O'Neil & Co.", None]
    assert [r.q for r in out] == ["Acmecom", "Telecom", "ACMECOM", "ONeil  Co", None]


def test_plain_patterns_are_removed_as_regular_expressions_would(spark):
    # Names made up for this test: removals that join up to new matches, overlaps, line ends and other scripts.
    names = ["A in incc", "x  inc lincp", "B corp corporation co.", "ÉÇ  llcllc ltd", "q l incp llp", " co\n company", "a.comnet", "日本 inc limited", "", " inc"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    expected = F.lower("name")
    for pattern in N.COMPAT_PATTERNS:
        expected = F.regexp_replace(expected, pattern, "")
    expected = F.translate(expected, N.SQUASH_CHARS, "")
    key = N.compat_key("name")
    assert all(a == b for a, b in df.select(key, expected).collect())
    assert str(key).count("regexp_replace") == sum("." in p for p in N.COMPAT_PATTERNS)
