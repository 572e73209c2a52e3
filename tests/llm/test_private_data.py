import random
import re

import numpy as np
from pyspark.sql import functions as F

from namelink.llm import private_data as pii

from .corpora import documents, odd_texts

# All addresses and numbers are made up for the tests.
TEXTS = [
    "mail a.b+c@x-1.example.com, @no.one a@b c@d.e_f@g.h.i x@y@z.w",
    "1.2.3.4 and 256.1.1.1 then 001.002.003.0004 1.2.3.4.5.6.7.8.9",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 41111111111111 4111  1111",
    "call +1 (017) 555-7713 or +1 23 or +12345678901234567890 now; (415) 555-0100",
    "+1 (017) 555-7713 4111111111111111\n+49.30.1234567",
    "9" * 3000 + "." + "a" * 3000 + "@",
]


def rules(text):
    """The rules as plain expressions, slow on long runs."""
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        total = sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(reversed(d)))
        if 14 <= len(d) <= 19 and total % 10 == 0:
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], pii.KINDS.index(s[2])))


def test_base_spans_equal_the_plain_rules():
    rng = random.Random(8)
    texts = TEXTS[:-1] + ["".join(rng.choices("12509.@+-_ (a%é", k=60)) for _ in range(20_000)]
    for text in texts:
        assert pii.base_spans(text) == rules(text), text
    assert pii.base_spans(TEXTS[-1]) == []


def sample(n, seed=1):
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    make = [lambda: f"+1 ({digits(3)}) 555-{digits(4)}", lambda: digits(16),
            lambda: ".".join(str(rng.randrange(256)) for _ in range(4)), lambda: digits(9)]
    return [rng.choice(make)() for _ in range(n)]


def test_field_learns_kinds_and_boundaries():
    weights = pii.train(sample(300))
    right = [pii.decode(z, weights) == pii.base_spans(z) for z in sample(300, seed=2)]
    assert np.mean(right) > 0.97
    assert pii.decode("(415) 555-0100", weights) == [(0, 14, "phone")]
    assert pii.decode("123456789", weights) == []


def test_gradient_is_that_of_the_likelihood():
    rng = np.random.default_rng(3)
    weights = rng.normal(size=(4, pii.FEATURES)) / 5
    cuts, ends = pii.segments("+1 23.45 (6")
    gold = {(0, 2, 3), (3, 8, 1)}

    def likelihood(w):
        score = lambda i, j, k: next(w[k, own].sum() for s, own in ends[j] if s == i)
        ahead = [0.0]
        for j in range(1, len(cuts)):
            ahead.append(pii.log_sum([ahead[-1], *(ahead[i] + s for i, own in ends[j] for s in w[:, own].sum(1))]))
        return sum(score(cuts.index(a), cuts.index(b), k) for a, b, k in gold) - ahead[-1]

    slope = pii.slope(cuts, ends, gold, weights)
    for k, f in ((3, 1), (1, 4), (0, 2), (3, 21)):
        step = np.zeros_like(weights)
        step[k, f] = 1e-5
        assert abs((likelihood(weights + step) - likelihood(weights - step)) / 2e-5 - slope[k, f]) < 1e-5


def test_documents(spark):
    texts = TEXTS + odd_texts()
    rows = documents(spark, texts, extra=True)
    weights = pii.learn(rows)
    for r in pii.find_spans(rows, weights).collect():
        want = pii.joined(rules(texts[r.doc_id] or "")) if r.doc_id != 5 else ""
        assert r.base == want
        assert set(r.base.split(",")) - {""} <= set(r.spans.split(","))
    clean = pii.redact(rows, weights)
    assert clean.columns == rows.columns and clean.count() == len(texts)
    got = {r.doc_id: r.text for r in clean.collect()}
    assert got[2].startswith("card <card>, ") and got[6] is None
    assert all(pii.base_spans(t or "") == [] for t in got.values())
    assert pii.find_spans(rows.limit(0), pii.learn(rows.limit(0))).count() == 0
    assert clean.filter(F.col("doc_id") < 0).count() == 0


def test_rare_phone_numbers_are_learned(spark):
    # Made-up numbers: 10,000 ordinary ones for each phone number.
    rng = random.Random(4)
    texts = [" x ".join(str(rng.randrange(10**11, 10**12)) for _ in range(2000)) for _ in range(100)]
    phones = [f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}" for _ in range(20)]
    weights = pii.learn(documents(spark, texts + phones))
    assert pii.decode("1 (415) 555-0100", weights) == [(0, 16, "phone")]
    assert pii.decode("123456789012", weights) == []


def test_numbers_in_many_groups_are_whole_spans():
    weights = pii.train(sample(300))
    for text in ("0033 (0)6 12 34 56 78", "0049 (0) 30 12 34 56 78"):
        assert pii.decode(text, weights) == [(0, len(text), "phone")]


# Made-up texts whose numbers are no personal data.
ORDINARY = [
    "logged 2024-01-15 10:30:22 ok", "pi is 3.14159265358979", "doi 10.1145/3292500.3330701", "order 20240115103022",
    "2019-2021 and 1990 - 2005", "from 01.02.2024 09.15 to 17.00", "ISBN 978-3-16-148410-0", "id 123456789012",
    "at 52.520008 13.404954", "in 2020 2021 2022 2023", "550e8400-e29b-41d4-a716-446655440000", "a sum of 1234567.89",
    "on 2024.01.15 2024.01.16", "Order #4155550100", "12:30:45.123456789", "rows 1,234,567,890"]


def test_ordinary_numbers_stay():
    weights = pii.train(sample(300))
    assert [t for t in ORDINARY if pii.redacted(t, weights) != t] == []
    for phone in ("415-555-0100", "(415) 555-0100", "1 (415) 555-0100", "0049 (0) 30 12 34 56 78"):
        assert pii.redacted(f"Call {phone}, or write.", weights) == "Call <phone>, or write."


def test_held_out_made_up_numbers():
    weights = pii.train(sample(300))
    rng = random.Random(77)  # train() draws its numbers with another seed
    ordinary = [n for _ in range(40) for n in pii.ordinary_numbers(rng) if not pii.base_spans(n[1])]
    digits = lambda k: "".join(rng.choices("23456789", k=k))
    phones = [form for _ in range(100) for form in (f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}",
                                                    f"1 ({digits(3)}) {digits(3)}-{digits(4)}")]
    wrong = sum(bool(pii.decode(zone, weights, before, after)) for before, zone, after in ordinary)
    found = sum(pii.decode(phone, weights) == [(0, len(phone), "phone")] for phone in phones)
    assert wrong <= 0.02 * len(ordinary) and found >= 0.98 * len(phones), (wrong, len(ordinary), found, len(phones))
