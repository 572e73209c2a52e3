"""Personal data in documents: e-mail and IP addresses, card and phone numbers.

Exact rules give the base spans.  A semi-Markov conditional random field adds others, such as
phone numbers written without a plus sign.  It scores whole candidate spans (how many digits,
which separators, whether the checksum holds) and chooses boundaries and kinds of all spans
around a number together, by dynamic programming over spans of bounded length.

The field is trained on numbers from the documents themselves, with the base spans as labels, and on
made-up dates, decimals and identifiers, so that it leaves these alone even where the documents held none.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from namelink.llm.tables import read

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Possessive, and only from the start of a number: the same matches, in linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Numbers and what joins their parts: where the field looks for spans.
ZONE = re.compile(r"[+(]?[0-9]++(?:[\x20().-]{1,3}[0-9]++)*+")
TOKEN = re.compile(r"[0-9]+|[^0-9]")
MOST_DIGITS = 19  # in a span: those of the longest card number, however they are separated
EXAMPLES = 200  # zones of each kind that the field learns from
ORDINARY = 400  # and zones without personal data
MADE_UP = 30  # made-up numbers of each ordinary form
DATE = re.compile(r"([0-9]{4}([-. ])[0-9]{1,2}\2[0-9]{1,2}|[0-9]{1,2}([-. ])[0-9]{1,2}\3[0-9]{4})(?![0-9])")
DECIMALS = re.compile(r"[0-9]+\.[0-9]+([- ]+[0-9]+\.[0-9]+)*")
#: What a number that goes on to the left or right is tied to, besides letters.
TIED_BEFORE, TIED_AFTER = frozenset("/_=#.-:%"), frozenset("/_=:%@")
FEATURES = 39

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def small_parts(address: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in address.split("."))


def emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end, "email"
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[Span]:
    """What the exact rules find, per kind from left to right, sorted by start, then kind."""
    found = [*emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if small_parts(m[0])]
    for m in CARD.finditer(text):
        if len(m[0]) >= 14 and 14 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def zones(text: str) -> Iterator[tuple[int, str]]:
    """Numbers that are long enough to be personal data, with their place."""
    for m in ZONE.finditer(text):
        if len(m[0]) >= 7 and (len(digits_of(m[0])) >= 7 or m[0].count(".") >= 3):
            yield m.start(), m[0]


def features(text: str, before: str, after: str) -> list[int]:
    """Numbers of the features that a whole span has, the last one always; ``before`` and ``after``
    are its neighbours."""
    digits, bare = digits_of(text), text.strip("+(")
    n = len(digits)
    groups = re.split(r"[^0-9]+", bare)
    sizes = [*map(len, groups)]
    tests = (text[0] == "+", n in range(14, 20) and passes_luhn(digits), n in range(14, 20),
             n in range(10, 16), text.count(".") == 3 == len(groups) - 1 and small_parts(bare),
             "(" in text and ")" in text, "-" in text, " " in text, before.isdigit() or after.isdigit(),
             before.isalpha() or after.isalpha() or before in TIED_BEFORE or after in TIED_AFTER,
             DATE.match(bare) is not None, DECIMALS.fullmatch(bare) is not None, len(groups) == 1,
             sizes[-2:] == [3, 4], len(groups) > 2 and max(sizes) <= 4, max(sizes) >= 7,
             sizes[-1] == 1)
    return [min(n, 20), *(21 + i for i, test in enumerate(tests) if test), FEATURES - 1]


def ordinary_numbers(rng: random.Random) -> Iterator[tuple[str, str, str]]:
    """Made-up numbers that are no personal data, one of each form, with their neighbours."""
    digits = lambda least, most: "".join(rng.choices("0123456789", k=rng.randint(least, most)))
    year, month, day = rng.randint(1900, 2099), f"{rng.randint(1, 12):02}", f"{rng.randint(1, 28):02}"
    hour, minute = f"{rng.randrange(24):02}", f"{rng.randrange(60):02}"
    mark = rng.choice("-.")
    yield "", f"{year}{mark}{month}{mark}{day} {hour}", ":"
    yield "", f"{day}{mark}{month}{mark}{year} {hour}", ":"
    yield "", f"{day}{mark}{month}{mark}{year} {hour}.{minute}", ""
    yield "", f"{year}-{month}-{day} - {year}-{month}-{day}", ""
    yield rng.choice("T_ "), f"{year}{month}{day}{hour}{minute}{digits(2, 2)}", ""
    yield "", f"{digits(1, 3)}.{digits(6, 18)}", ""
    yield "/", f"{digits(6, 8)}.{digits(6, 8)}", ""
    yield rng.choice("#/-:x "), digits(7, 20), rng.choice(["", "/", "a"])
    yield "", f"{year} - {year + rng.randint(1, 9)}", ""
    yield "", " ".join(str(year + i) for i in range(rng.randint(2, 5))), ""
    book, cut = digits(8, 8), rng.randint(2, 6)
    yield "", f"978-{digits(1, 1)}-{book[:cut]}-{book[cut:]}-{digits(1, 1)}", ""
    yield "", f"{digits(1, 3)}.{digits(2, 4)} {digits(1, 3)}.{digits(2, 4)}", ""


Segments = list[list[tuple[int, list[int]]]]


def segments(zone: str, before: str = "", after: str = "") -> tuple[list[int], Segments]:
    """Token boundaries, and for each one the spans that end there: where they begin, features.
    ``before`` and ``after`` are what stands around the zone.  A span begins with a digit, a plus or a bracket, and ends with a digit."""
    cuts = [0, *(m.end() for m in TOKEN.finditer(zone))]
    ends: Segments = [[] for _ in cuts]
    for j in range(1, len(cuts)):
        if zone[cuts[j] - 1].isdigit():
            digits = 0
            for i in range(j - 1, -1, -1):
                text = zone[cuts[i]:cuts[j]]
                digits += cuts[i + 1] - cuts[i] if text[0].isdigit() else 0
                if digits > MOST_DIGITS:
                    break
                if text[0] in "+(" or text[0].isdigit():
                    ends[j].append((i, features(text, zone[cuts[i] - 1] if i else before,
                                                 zone[cuts[j]] if cuts[j] < len(zone) else after)))
    return cuts, ends


def decode(zone: str, weights: np.ndarray, before: str = "", after: str = "") -> list[Span]:
    """The best segmentation of a zone into spans and single other tokens."""
    cuts, ends = segments(zone, before, after)
    best: list[tuple[float, int, int]] = [(0.0, 0, -1)]
    for j in range(1, len(cuts)):
        top = (best[j - 1][0], j - 1, -1)
        for i, own in ends[j]:
            score = weights[:, own].sum(1)
            kind = int(score.argmax())
            top = max(top, (best[i][0] + float(score[kind]), i, kind))
        best.append(top)
    found, j = [], len(cuts) - 1
    while j:
        _, i, kind = best[j]
        if kind >= 0:
            found.append((cuts[i], cuts[j], KINDS[kind]))
        j = i
    return found[::-1]


def log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def tabled(cuts: list[int], ends: Segments, gold: set[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """For each span of a zone, its features and the kinds that ``gold`` gives it, as ones."""
    spans = [(cuts[i], cuts[j], own) for j, row in enumerate(ends) for i, own in row]
    x = np.zeros((len(spans), FEATURES))
    for row, (_, _, own) in zip(x, spans):
        row[own] = 1
    return x, np.array([[(a, b, k) in gold for k in range(len(KINDS))] for a, b, _ in spans], float).reshape(-1, len(KINDS))


def marginals(ends: Segments, scores: list[list[float]]) -> list[list[float]]:
    """How likely each span of a zone is, for each kind, given the ``scores`` of all spans."""
    n, rows = len(ends), iter(scores)
    scored = [[(i, next(rows)) for i, _ in row] for row in ends]
    ahead, behind, after = [0.0] * n, [[] for _ in range(n)], [0.0] * n
    for j in range(1, n):
        ahead[j] = log_sum([ahead[j - 1], *(ahead[i] + s for i, kinds in scored[j] for s in kinds)])
    for j in range(n - 1, 0, -1):
        if j < n - 1:
            after[j] = log_sum(behind[j])
        behind[j - 1].append(after[j])
        for i, kinds in scored[j]:
            behind[i] += [after[j] + s for s in kinds]
    return [[math.exp(ahead[i] + s + after[j] - ahead[-1]) for s in kinds] for j in range(1, n) for i, kinds in scored[j]]


def slope(cuts: list[int], ends: Segments, gold: set[tuple[int, int, int]], weights: np.ndarray) -> np.ndarray:
    """Gradient of the log-likelihood of the spans ``gold`` in one zone."""
    x, actual = tabled(cuts, ends, gold)
    return (actual - marginals(ends, (x @ weights.T).tolist())).T @ x


def train(samples: list[str], rounds: int = 25) -> np.ndarray:
    """Weights by kind and feature.  Phone numbers are learned without their plus sign, with
    hyphens, and in pairs of digits after 00, as well."""
    examples = []
    for zone in samples:
        spans: list[Span] = []
        for span in base_spans(zone):
            if not spans or span[0] >= spans[-1][1]:
                spans.append(span)
        examples.append((zone, spans))
        if len(spans) == 1 and spans[0][2] == "phone" and spans[0][0] == 0 and "(" in zone:
            examples.append((zone[1:], [(0, spans[0][1] - 1, "phone")]))
            local = zone.index("(")
            examples.append((zone[local:], [(0, spans[0][1] - local, "phone")]))
            # The same digits after 00 and a country code of two digits, in pairs.
            digits = digits_of(zone[:spans[0][1]])
            if len(digits) >= 10:
                number = "-".join([digits[-10:-7], digits[-7:-4], digits[-4:]])
                examples.append((number, [(0, len(number), "phone")]))
            for start in (f"00{digits[:2]} (0){digits[2]}", f"00{digits[:2]} (0)"):
                rest = digits[-8:] if start[-1] != ")" else digits[-10:]
                number = " ".join([start, *(rest[i:i + 2] for i in range(0, len(rest), 2))])
                examples.append((number, [(0, len(number), "phone")]))
    rng = random.Random(5)
    made_up = [number for _ in range(MADE_UP) for number in ordinary_numbers(rng)]
    ready = [(*segments(zone), {(a, b, KINDS.index(k)) for a, b, k in spans}) for zone, spans in examples]
    ready += [(*segments(zone, before, after), set()) for before, zone, after in made_up if not base_spans(zone)]
    tables = [tabled(*example) for example in ready]
    x, actual = (np.concatenate(parts) for parts in zip(*tables))
    edges = np.cumsum([0, *(len(spans) for spans, _ in tables)])
    weights, square = np.zeros((len(KINDS), FEATURES)), np.full((len(KINDS), FEATURES), 1e-8)
    weights[:, -1] = -3.0  # what was never seen is no span
    for _ in range(rounds):
        scores = (x @ weights.T).tolist()
        expected = [row for (_, ends, _), a, b in zip(ready, edges, edges[1:]) for row in marginals(ends, scores[a:b])]
        total = (actual - expected).T @ x / len(ready) - 1e-4 * weights
        square += total**2
        weights += 1.0 * total / np.sqrt(square)
    return weights


def all_spans(text: str, base: list[Span], weights: np.ndarray) -> list[Span]:
    """Base spans and those of the field that overlap none of them."""
    more = []
    for at, zone in zones(text):
        around = text[max(at - 1, 0):at], text[at + len(zone):at + len(zone) + 1]
        more += [(at + a, at + b, kind) for a, b, kind in decode(zone, weights, *around)]
    taken = sorted((a, b) for a, b, _ in base)
    starts, reach = [a for a, _ in taken], np.maximum.accumulate([0, *(b for _, b in taken)])
    free = [s for s in more if reach[np.searchsorted(starts, s[1])] <= s[0]]
    return sorted(base + free, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = sorted({z for text in batch.column("text") for _, z in zones(text.as_py() or "") if len(z) <= 80})
        kinds = [next((kind for *_, kind in base_spans(zone)), None) for zone in found]
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(found, pa.string())],
                                         names=["kind", "zone"])


def learn(documents: DataFrame, text: str = "text") -> np.ndarray:
    """The field's weights, from EXAMPLES of the documents' numbers of each kind, by the exact rules,
    and ORDINARY others: rare kinds are learned however many other numbers there are."""
    found = documents.select(F.col(text).alias("text")).mapInArrow(_zones, "kind string, zone string").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("zone"), "zone"))
    chosen = (found.withColumn("place", place).filter(F.col("place") <= max(EXAMPLES, ORDINARY))
              .filter(F.col("place") <= F.when(F.col("kind").isNull(), ORDINARY).otherwise(EXAMPLES)))
    return train(sorted(r["zone"] for r in chosen.collect()))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def find_spans(documents: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``base`` and ``spans``, as kind:start:end in code points, the end exclusive,
    and the number of base spans of each kind.

    Null and empty texts have none.  Other columns are ignored; repeated rows each give a row.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column("text"):
                own = value.as_py() or ""
                base = base_spans(own)
                kinds = [kind for *_, kind in base]
                found.append((*map(kinds.count, KINDS), joined(base), joined(all_spans(own, base, weights))))
            columns = [*zip(*found)] or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string()] * 2)]],
                names=["id", "n_email", "n_ip", "n_card", "n_phone", "base", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_email long, n_ip long, n_card long, n_phone long, base string, "
                                "spans string").withColumnRenamed("id", key)


def redacted(text: str, weights: np.ndarray) -> str:
    """The text with the kind of data in place of each span; overlapping spans are one.  Repeated,
    as what stands around a span may be personal data once the span is gone."""
    spans = all_spans(text, base_spans(text), weights)
    if not spans:
        return text
    parts, end = [], 0
    for a, b, kind in spans:
        if a >= end:
            parts += [text[end:a], f"<{kind}>"]
        end = max(end, b)
    return redacted("".join(parts) + text[end:], weights)


def redact(documents: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``documents`` with all personal data replaced; other columns and null texts stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [None if own is None else redacted(own, weights)
                      for own in batch.column(text).to_pylist()]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)


def find_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    documents = read(spark, folder, "documents")
    found = find_spans(documents, learn(documents))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base", 256).alias("base_sha256"), "spans")
