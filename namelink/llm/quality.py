"""Quality classifier for documents, trained by co-training two views.

One classifier sees a document's content (which words occur), the other its page metadata
(source, language, size and layout).  Both are first fitted to labelled documents.  Then, for some
rounds, each labels all documents of the corpus that it is sure of, and the other learns from these as well:
Spark counts how often every feature occurs in them, which gives the weights that the labelled documents then
correct.  Both views are calibrated on labelled documents that neither has seen, and their
combination scores every document.

Only the labelled documents are a bounded sample (LABELLED), and the model's size is bounded (MOST_WORDS).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm.tables import read, written
from namelink.llm.words import PLAIN_LOWER, chunks

LABELLED = 12_000  # labelled documents that are learned from, at most
MOST_WORDS = 50_000  # words that the content view learns from unlabelled documents: the most telling ones
ROUNDS = 2
SURE = 3.0  # a view labels the documents for which its calibrated logit is as far from zero
DOUBT = 1.0  # and does not take a label for which its own logit says the opposite as clearly
HELD_WORDS = 1 << 18  # different words that a task counts before it hands them on
LEAST_DOCUMENTS = 8  # a word must occur in as many documents to be a feature
TELLING = 3.0  # and its share among good and bad ones must differ by so many standard errors
LEAST_ODDS = 1.0  # how much a word must change the log-odds to be learned from unlabelled documents
STEP = 512  # documents looked at together
BINS = 12  # steps that each measure of the page is cut into
NAMES = 64  # sources, and languages, are hashed into as many features


def views(texts: pa.Array, sources: pa.Array, languages: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per document: fingerprints of its distinct words, measures of its page, and the
    numbers of its source and language."""
    names = np.array([[0 if v is None else 1 + crc32(str(v).encode()) % (NAMES - 1) for v in column.to_pylist()]
                      for column in (sources, languages)], np.int64)
    for words in chunks(texts, PLAIN_LOWER):
        symbols = np.cumsum(np.concatenate([[0], ~PLAIN_LOWER.accepted[words.data] & (words.data > 32)]))
        lines = np.cumsum(np.concatenate([[0], words.data == 10]))
        digits = np.cumsum(np.concatenate([[0], (words.data >= 48) & (words.data <= 57)]))
        for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
            distinct = np.unique(words.prints[a:b])
            s, e = words.edges[i], words.edges[i + 1]
            size, n = max(e - s, 1), max(b - a, 1)
            measures = np.array([np.log1p(e - s), (symbols[e] - symbols[s]) / size, (lines[e] - lines[s]) / n,
                                 (digits[e] - digits[s]) / size, len(distinct) / n, n / size])
            yield distinct, measures, names[:, words.first + i]


class Sparse(NamedTuple):
    """Rows of features that are each present or not."""

    bounds: np.ndarray
    features: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        # Each row is summed by itself, so its sum doesn't depend on the rows around it.
        total, held = np.zeros(len(self.bounds) - 1), np.diff(self.bounds) > 0
        if held.any():
            total[held] = np.add.reduceat(weights[self.features], self.bounds[:-1][held])
        return total

    def take(self, rows: np.ndarray) -> Sparse:
        parts = [self.features[self.bounds[i]:self.bounds[i + 1]] for i in rows]
        return sparse(parts)


def sparse(rows: list[np.ndarray]) -> Sparse:
    return Sparse(np.cumsum([0, *map(len, rows)]), np.concatenate([np.zeros(0, np.int64), *rows]))


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(x: Sparse, y: np.ndarray, start: np.ndarray, steps: int = 200, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression, drawn towards ``start``; the last one is the bias."""
    size = len(start) - 1
    weights, mean, square = start.copy(), np.zeros(size + 1), np.zeros(size + 1)
    row = np.repeat(np.arange(len(y)), np.diff(x.bounds))
    for step in range(1, steps + 1):
        error = logistic(x.sums(weights[:-1]) + weights[-1]) - y
        slope = np.append(np.bincount(x.features, error[row], size), error.sum()) / max(len(y), 1)
        slope[:-1] += decay * (weights - start)[:-1]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


class Model(NamedTuple):
    vocabulary: np.ndarray  # fingerprints of the words that count, sorted
    cuts: np.ndarray  # by measure: where its steps begin
    content: np.ndarray
    page: np.ndarray
    blend: np.ndarray  # weights of what evidence() gives
    sure: np.ndarray  # by view: factor and summand that calibrate its logit

    def content_row(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, words), max(len(self.vocabulary) - 1, 0))
        return at[self.vocabulary[at] == words] if len(self.vocabulary) else at[:0]

    def page_row(self, measures: np.ndarray, names: np.ndarray) -> np.ndarray:
        steps = (measures[:, None] >= self.cuts).sum(1)
        return np.concatenate([steps + np.arange(len(steps)) * BINS,
                               len(steps) * BINS + names + NAMES * np.arange(len(names))])

    def logits(self, content: Sparse, page: Sparse) -> np.ndarray:
        return np.stack([content.sums(self.content[:-1]) + self.content[-1],
                         page.sums(self.page[:-1]) + self.page[-1]])


def evidence(logits: np.ndarray) -> np.ndarray:
    """What the views are blended from: both logits, the lower one (a fault that only one view
    sees still counts), and a constant."""
    logits = np.clip(logits, -30, 30)
    return np.vstack([logits, logits.min(0), np.ones(logits.shape[1])])


def blended(logits: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return logistic(weights @ evidence(logits))


class Counts(NamedTuple):
    """How many good and bad documents hold each feature, and how many there are."""

    features: np.ndarray
    good: np.ndarray
    bad: np.ndarray
    all_good: int
    all_bad: int

    def log_odds(self) -> np.ndarray:
        """What each feature's presence says about a document."""
        return np.log((self.good + 1) / (self.all_good + 2)) - np.log((self.bad + 1) / (self.all_bad + 2))


class Sample(NamedTuple):
    """The labelled documents."""

    words: list[np.ndarray]
    measures: np.ndarray
    names: np.ndarray
    labels: np.ndarray


def telling_words(words: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Words whose presence says something about the label, by a test of proportions."""
    seen, row = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_inverse=True)
    label = np.repeat(labels, [len(w) for w in words])
    good, bad = (np.bincount(row[label == v], minlength=len(seen)) for v in (1, 0))
    n_good, n_bad = max((labels == 1).sum(), 1), max((labels == 0).sum(), 1)
    share = (good + bad) / (n_good + n_bad)
    error = np.sqrt(share * (1 - share) * (1 / n_good + 1 / n_bad)) + 1e-12
    return seen[(good + bad >= LEAST_DOCUMENTS) & (np.abs(good / n_good - bad / n_bad) >= TELLING * error)]


def newton(x: np.ndarray, y: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Weights of a small logistic regression, held back by a weak pull towards ``start``."""
    def loss(weights: np.ndarray) -> float:
        z = weights @ x
        return np.logaddexp(0, z).sum() - y @ z + ((weights - start) ** 2).sum() / 2

    weights = start
    for _ in range(50):
        p = logistic(weights @ x)
        step = np.linalg.solve((x * p * (1 - p)) @ x.T + np.eye(len(start)), x @ (y - p) - (weights - start))
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
    return weights


def train(known: Sample, taught: tuple[Counts, Counts] | None = None) -> Model:
    """Fit both views to the labelled documents, starting from what each was ``taught`` by the other."""
    words, measures, names, labels = known
    cuts = np.quantile(measures, np.arange(1, BINS) / BINS, axis=0).T if len(measures) else np.zeros((6, BINS - 1))
    held = np.arange(len(labels)) % 5 == 0
    telling = telling_words([w for w, out in zip(words, held) if not out], labels[~held])
    vocabulary = np.union1d(telling, taught[0].features) if taught else telling
    model = Model(vocabulary, cuts, *np.zeros((4, 4)))
    content = sparse([model.content_row(w) for w in words])
    page = sparse([model.page_row(m, n) for m, n in zip(measures, names)])
    own, fitted = np.flatnonzero(~held), []
    for view, (x, size) in enumerate(((content, len(vocabulary)), (page, len(cuts) * BINS + 2 * NAMES))):
        start = np.zeros(size + 1)
        if taught:
            places = np.searchsorted(vocabulary, taught[0].features) if view == 0 else taught[1].features
            start[places] = taught[view].log_odds()
            if view == 0:  # about these words the labelled documents say enough
                start[np.searchsorted(vocabulary, telling)] = 0
            # Features repeat one another, so the labelled documents say how much their sum counts: half, if
            # they hold none of them.
            sums = x.take(own).sums(start[:-1])
            factor, start[-1] = newton(np.stack([sums, np.ones(len(own))]), labels[own], np.array([0.5, 0.0]))
            start[:-1] *= factor
        fitted.append(fit(x.take(own), labels[own], start))
    model = model._replace(content=fitted[0], page=fitted[1])
    logits, y = model.logits(content, page)[:, held], labels[held]
    return model._replace(blend=newton(evidence(logits), y, np.array([0.3, 0.3, 0.4, 0.0])),
                          sure=np.array([newton(np.stack([z, np.ones(len(z))]), y, np.array([1.0, 0.0]))
                                         for z in np.clip(logits, -30, 30)]))


def _lessons(model: Model):
    """Counts the features of the documents that one view is sure of, for the other to learn from."""
    def counted(view: int, rows: list[np.ndarray], good: np.ndarray) -> pa.RecordBatch:
        features, place = np.unique(np.concatenate([np.zeros(0, np.int64), *rows]), return_inverse=True)
        label = np.repeat(good, [len(r) for r in rows])
        counts = [np.bincount(place[label == v], minlength=len(features)) for v in (True, False)]
        total = pa.array([None], pa.int64())  # a null feature counts the documents
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(features) + 1, view, np.int32)), pa.concat_arrays([pa.array(features), total]),
             *[pa.array(np.append(c, (good == v).sum())) for c, v in zip(counts, (True, False))]],
            names=["view", "feature", "good", "bad"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[list[np.ndarray], list[bool]]] = [([], []), ([], [])]
        for batch in (b.slice(at, STEP) for b in batches for at in range(0, b.num_rows, STEP)):
            seen = [*views(*map(batch.column, ("text", "source", "lang")))]
            pages = [model.page_row(m, n) for _, m, n in seen]
            logits = model.logits(sparse([model.content_row(w) for w, _, _ in seen]), sparse(pages))
            logits = logits * model.sure[:, :1] + model.sure[:, 1:]
            for view, rows in enumerate(([w.view(np.int64) for w, _, _ in seen], pages)):
                teacher = logits[1 - view]
                # Not where the pupil sees the opposite itself: some faults show in one view only.
                opposed = -np.sign(teacher) * logits[view] >= DOUBT
                for i in np.flatnonzero(~opposed & (np.abs(teacher) >= SURE)):
                    held[view][0].append(rows[i])
                    held[view][1].append(teacher[i] > 0)
                if sum(map(len, held[view][0])) >= HELD_WORDS:
                    yield counted(view, held[view][0], np.array(held[view][1], bool))
                    held[view] = [], []
        for view, (rows, good) in enumerate(held):
            yield counted(view, rows, np.array(good, bool))
    return run


def teach(rows: DataFrame, model: Model) -> tuple[Counts, Counts]:
    """What the views' sure labels of all documents say: about words, and about pages."""
    counts = written(rows.select("text", "source", "lang").mapInArrow(_lessons(model), "view int, feature long, good long, bad long")
                     .groupBy("view", "feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    # A page has a fixed number of features.
    fixed = counts.filter("view = 1 OR feature IS NULL").collect()
    totals = {r["view"]: (r["good"], r["bad"]) for r in fixed if r["feature"] is None}
    page = sorted((r["feature"], r["good"], r["bad"]) for r in fixed if r["feature"] is not None)
    (n_good, n_bad), pages = (totals.get(view, (0, 0)) for view in (0, 1))
    share = (F.col("good") + F.col("bad")) / max(n_good + n_bad, 1)
    odds = (F.log((F.col("good") + 1) / (n_good + 2)) - F.log((F.col("bad") + 1) / (n_bad + 2)))
    error = F.sqrt(share * (1 - share) * (1 / max(n_good, 1) + 1 / max(n_bad, 1))) + 1e-12
    strength = F.abs(F.col("good") / max(n_good, 1) - F.col("bad") / max(n_bad, 1)) / error
    words = (counts.filter((F.col("view") == 0) & F.col("feature").isNotNull()
                           & (F.col("good") + F.col("bad") >= LEAST_DOCUMENTS) & (strength >= TELLING) & (F.abs(odds) >= LEAST_ODDS))
             .orderBy(strength.desc(), "feature").limit(MOST_WORDS).select("feature", "good", "bad").toArrow())
    prints, good, bad = (words[c].to_numpy() for c in ("feature", "good", "bad"))
    order = np.argsort(prints.view(np.uint64))
    return (Counts(prints.view(np.uint64)[order], good[order], bad[order], n_good, n_bad),
            Counts(*np.array(page, np.int64).reshape(-1, 3).T, *pages))


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(w.tobytes(), m.tolist(), n.tolist()) for w, m, n in views(*map(batch.column, ("text", "source", "lang")))]
        columns = [*zip(*rows)] or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), *[pa.array(c, t) for c, t in zip(
                columns, (pa.binary(), pa.list_(pa.float64()), pa.list_(pa.int64())))]],
            names=["label", "words", "measures", "names"])


def learn(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          source: str = "source", lang: str = "lang") -> Model:
    """Fit the model.  ``labels`` holds ``key``, ``quality`` and ``toxic`` (0 or 1); a good document
    has quality and isn't toxic.  Rows without a quality count as unlabelled.  Of several labels the
    worst counts, and of several documents with one key the one whose text comes first.  The
    model depends on the rows alone, not on how they are partitioned."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = (labels.filter(F.col("quality").isNotNull()).groupBy(F.col(key).alias("id"))
             .agg(F.min(good.cast("long")).alias("label")).orderBy(F.xxhash64(F.lit(11), "id"), "id").limit(LABELLED))
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(source).alias("source"),
                            F.col(lang).alias("lang"))
    # ``known`` has LABELLED rows at most, which bounds the broadcast and, with one row for each id, the result.
    found = (rows.join(F.broadcast(known), "id").groupBy("id", "label").agg(F.min(F.struct("text", "source", "lang")).alias("own"))
             .orderBy(F.xxhash64(F.lit(12), "id"), "id").select("label", "own.*")
             .mapInArrow(_views, "label long, words binary, measures array<double>, names array<long>").toArrow())
    sample = Sample([np.frombuffer(w, np.uint64) for w in found["words"].to_pylist()],
                    np.array(found["measures"].to_pylist()).reshape(-1, 6),
                    np.array(found["names"].to_pylist(), np.int64).reshape(-1, 2), found["label"].to_numpy())
    model = train(sample)
    for _ in range(ROUNDS if len(sample.labels) else 0):
        model = train(sample, teach(rows, model))
    return model


def scores(model: Model, texts: pa.Array, sources: pa.Array, languages: pa.Array) -> np.ndarray:
    """Per document, the logit of each view and the combined probability that it is good."""
    seen = [(model.content_row(w), model.page_row(m, n)) for w, m, n in views(texts, sources, languages)]
    logits = model.logits(sparse([c for c, _ in seen]), sparse([p for _, p in seen]))
    return np.vstack([logits, blended(logits, model.blend)])


def score_quality(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text",
                  source: str = "source", lang: str = "lang") -> DataFrame:
    """Per document: ``content`` and ``page`` (each view's logit), ``score`` (the probability that
    it is good) and ``accepted`` (a score of at least one half).

    Null and empty texts, sources and languages are features like any other; with no labels
    at all, every document scores one half and is accepted.  Other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(source).alias("source"),
                            F.col(lang).alias("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scores(model, *map(batch.column, ("text", "source", "lang")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, found), pa.array(found[2] >= 0.5)],
                names=["id", "content", "page", "score", "accepted"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, content double, page double, score double, accepted boolean") \
        .withColumnRenamed("id", key)


def keep_good(documents: DataFrame, model: Model, text: str = "text", source: str = "source",
              lang: str = "lang") -> DataFrame:
    """The accepted ``documents``, all columns kept, filtered where they lie."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(model, *map(batch.column, (text, source, lang)))[2] >= 0.5))

    return documents.mapInArrow(run, documents.schema)


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    documents = read(spark, folder, "documents")
    return score_quality(documents, learn(documents, read(spark, folder, "labels")))
