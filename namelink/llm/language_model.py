"""Log-likelihood of documents under a gated recurrent language model.

The output is factored: a recurrent network predicts the class of the next word, and the
word is then predicted within its class by its count in the training documents.  Frequent
words are classes of their own, other words share a class with words of the same ending, so
the network's softmax stays small while the vocabulary may grow with the corpus.

Counts and network are learned from all training documents.  Every partition trains a copy
of the network by backpropagation through windows of WINDOW words, and the copies are
averaged.  To score a document its state is carried from its first word to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm.tables import read, written
from namelink.llm.words import SPACED_LOWER, Words, chunks

END = 0  # class of the end of a document
OWN = 47  # most frequent words, each a class of its own
ENDINGS = 48  # classes that all other words share
CLASSES = 1 + OWN + ENDINGS
STATE = 24  # size of the network's state
WINDOW = 16  # steps that errors are carried back
STRETCH = 512  # words after which training starts from an empty state again
LANES = 512  # stretches that one step of training learns from
FREQUENT = 65_536  # words, at most, whose counts every task holds
GATHERERS = 32  # tasks that average the copies of the network
SMOOTH = 0.1
LARGEST = 3.0  # weight from state to classes: as states lie within -1 and 1, exp() needs no maximum taken off
ONES = np.ones(CLASSES, np.float32)


class Network(NamedTuple):
    enter: np.ndarray  # class of the last word to update gate, reset gate and candidate
    keep: np.ndarray  # state to both gates
    turn: np.ndarray  # reset state to candidate
    leave: np.ndarray  # state to classes
    bias: np.ndarray


SHAPES = ((CLASSES, 3 * STATE), (STATE, 2 * STATE), (STATE, STATE), (STATE, CLASSES), (CLASSES,))


def unpacked(flat: np.ndarray) -> Network:
    cuts = np.cumsum([0, *(int(np.prod(s)) for s in SHAPES)])
    return Network(*(flat[a:b].reshape(s) for a, b, s in zip(cuts, cuts[1:], SHAPES)))


def first_network(classes: np.ndarray) -> np.ndarray:
    """Small random weights; the bias already predicts each class by its count."""
    rng = np.random.default_rng(7)
    parts = [rng.normal(size=s).ravel() * 0.1 for s in SHAPES[:-1]]
    return np.concatenate([*parts, np.log((classes + 1) / (classes + 1).sum())]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def step(net: Network, last: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """New state, and the gates and candidate that it came from."""
    entered = net.enter.take(last, 0)
    gates = sigmoid(entered[:, :2 * STATE] + state @ net.keep)
    update, reset = gates[:, :STATE], gates[:, STATE:]
    candidate = np.tanh(entered[:, 2 * STATE:] + (reset * state) @ net.turn)
    return state + update * (candidate - state), update, reset, candidate


def softmax(net: Network, state: np.ndarray) -> np.ndarray:
    out = state @ net.leave
    out += net.bias
    np.exp(out, out=out)
    out /= (out @ ONES)[:, None]  # many times as fast as a sum along rows
    return out


def slope(net: Network, last: np.ndarray, target: np.ndarray, real: np.ndarray,
          state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the mean loss over one window (steps by lanes), and the state after it.
    ``real`` is 0 behind the end of a lane."""
    total = Network(*(np.zeros(s, np.float32) for s in SHAPES))
    trace = []
    for t in range(len(last)):
        before = state
        state, *gates = step(net, last[t], state)
        trace.append((before, state, *gates))
    back = np.zeros_like(state)
    lanes = np.arange(state.shape[0])
    d_entered = np.empty((*last.shape, 3 * STATE), np.float32)
    share = real / max(real.sum(), 1)
    for t in range(len(last) - 1, -1, -1):
        before, after, update, reset, candidate = trace[t]
        error = softmax(net, after)
        error[lanes, target[t]] -= 1
        error *= share[t][:, None]
        total.leave[:] += after.T @ error
        total.bias[:] += error.sum(0)
        back = back + error @ net.leave.T
        d_candidate = back * update * (1 - candidate**2)
        d_reset_state = d_candidate @ net.turn.T
        d_gates = d_entered[t, :, :2 * STATE]
        d_gates[:, :STATE] = back * (candidate - before) * update * (1 - update)
        d_gates[:, STATE:] = d_reset_state * before * reset * (1 - reset)
        d_entered[t, :, 2 * STATE:] = d_candidate
        total.turn[:] += (reset * before).T @ d_candidate
        total.keep[:] += before.T @ d_gates
        back = back * (1 - update) + d_reset_state * reset + d_gates @ net.keep.T
    order = np.argsort(last, axis=None, kind="stable")
    entered, first = np.unique(last.ravel()[order], return_index=True)
    total.enter[entered] = np.add.reduceat(d_entered.reshape(-1, 3 * STATE)[order], first)
    return np.concatenate([part.ravel() for part in total]), state


class Trainer:
    """A copy of the network with the running moments of its gradients (Adam)."""

    def __init__(self, flat: np.ndarray, lanes: int = LANES, rate: float = 0.01):
        self.flat, self.lanes, self.rate, self.steps = flat.copy(), lanes, rate, 0
        self.mean, self.square = np.zeros_like(flat), np.zeros_like(flat)

    def learn(self, classes: np.ndarray, bounds: np.ndarray) -> None:
        """One pass over documents: the classes of their words, each with its end."""
        start = np.concatenate([np.arange(a, b, STRETCH) for a, b in zip(bounds, bounds[1:])] or [bounds[:0]])
        size = np.minimum(STRETCH, bounds[np.searchsorted(bounds, start, "right")] - start)
        order = np.argsort(-size, kind="stable")
        padded = np.concatenate([[END], classes, np.zeros(STRETCH + WINDOW, classes.dtype)])
        for i in range(0, len(order), self.lanes):
            part = order[i:i + self.lanes]
            self.learn_together(padded, start[part], size[part])

    def learn_together(self, padded: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        """Stretches side by side, longest first, window after window."""
        state = np.zeros((len(start), STATE), np.float32)
        for at in range(0, int(size.max(initial=0)), WINDOW):
            n = int((size > at).sum())
            where = start[:n] + at + np.arange(WINDOW)[:, None]
            real = (at + np.arange(WINDOW)[:, None] < size[:n]).astype(np.float32)
            gradient, state = slope(unpacked(self.flat), padded[where], padded[where + 1], real, state[:n])
            self.steps += 1
            self.mean += 0.1 * (gradient - self.mean)
            self.square += 0.01 * (gradient**2 - self.square)
            self.flat -= self.rate * (self.mean / (1 - 0.9**self.steps)) / (
                np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-6)
            leave = unpacked(self.flat).leave
            np.clip(leave, -LARGEST, LARGEST, out=leave)


def class_scores(net: Network, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document, the log10 probability of its classes; the state is never reset."""
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    start, longest = bounds[:-1][order], size[order]
    state, total = np.zeros((len(order), STATE), np.float32), np.zeros(len(order))
    last, lanes = np.zeros(len(order), np.int64), np.arange(len(order))
    active = np.searchsorted(-longest, -np.arange(int(size.max(initial=0))), "left")
    for t, n in enumerate(active.tolist()):
        state = step(net, last[:n], state[:n])[0]
        last = classes[start[:n] + t]
        out = state @ net.leave
        out += net.bias
        total[:n] += out[lanes[:n], last]
        total[:n] -= np.log(np.exp(out, out=out) @ ONES)
    scores = np.empty(len(order))
    scores[order] = total / np.log(10)
    return scores


def endings(words: Words) -> np.ndarray:
    """Class by the last two bytes of each word, A-Z counting as a-z."""
    fold = np.arange(256)
    fold[65:91] += 32
    last = fold[words.data[words.end - 1]]
    before = fold[words.data[np.maximum(words.end - 2, words.start)]]
    return 1 + OWN + (last * 31 + before) % ENDINGS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in chunks(batch.column("text"), SPACED_LOWER, 8 << 20):
            word, first, n = np.unique(words.prints, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word.view(np.int64)), pa.array(endings(words)[first]), pa.array(n)],
                names=["word", "class", "n"])


class Corpus(NamedTuple):
    """What the training documents say about words; of bounded size."""

    words: np.ndarray  # frequent words, sorted
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    distinct: int
    documents: int
    class_tokens: np.ndarray
    class_words: np.ndarray

    def classified(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Class of each word, and its count, or -1 where only the count table has it."""
        prints = words.prints.view(np.int64)
        at = np.minimum(np.searchsorted(self.words, prints), max(len(self.words) - 1, 0))
        known = self.words[at] == prints if len(self.words) else np.zeros(len(prints), bool)
        if not known.any():
            return endings(words), np.full(len(prints), -1)
        return np.where(known, self.classes[at], endings(words)), np.where(known, self.counts[at], -1)


def gather(counts: DataFrame, documents: int) -> Corpus:
    """Totals, and the frequent words: all above a count that at most FREQUENT words reach."""
    step_of = F.floor(F.log2("n") * 16)
    steps = counts.groupBy(step_of.alias("step")).agg(F.count(F.lit(1)).alias("words")) \
        .orderBy(F.desc("step")).collect()
    reach = np.cumsum([r["words"] for r in steps])
    least = [r["step"] for r, n in zip(steps, reach) if n <= FREQUENT][-1:] or [1 << 20]
    top = counts.filter(step_of >= least[0]).toArrow()
    word, kind, n = (top[c].to_numpy() for c in ("word", "class", "n"))
    order = np.argsort(word)
    word, kind, n = word[order], kind[order].astype(np.int64), n[order]
    own = np.lexsort((word, -n))[:OWN]
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        tokens[r["class"]], distinct[r["class"]] = r["n"], r["words"]
    words, total = int(distinct.sum()), int(tokens.sum())
    np.subtract.at(tokens, kind[own], n[own])
    np.subtract.at(distinct, kind[own], 1)
    kind[own] = 1 + np.arange(len(own))
    tokens[kind[own]], distinct[kind[own]], tokens[END] = n[own], 1, documents
    return Corpus(word, n, kind, total + documents, words + (documents > 0), documents, tokens, distinct)


def with_ends(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes with an end behind each document."""
    return np.insert(classes, bounds[1:], END), bounds + np.arange(len(bounds))


def _train(corpus: Corpus, flat: np.ndarray, lanes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, seen = Trainer(flat, lanes), 0
        for batch in batches:
            for words in chunks(batch.column("text"), SPACED_LOWER, 4 << 20):
                trainer.learn(*with_ends(corpus.classified(words)[0], words.bounds))
                seen += len(words.prints) + len(words.bounds) - 1
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([float(seen)]), pa.array([trainer.flat.tobytes()])],
                                             names=["weight", "network"])
    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weight, total = 0.0, 0.0
    for batch in batches:
        for row in batch.to_pylist():
            weight += row["weight"]
            total = total + row["weight"] * np.frombuffer(row["network"], np.float32).astype(float)
    if weight:
        yield pa.RecordBatch.from_arrays([pa.array([weight]), pa.array([(total / weight).astype(np.float32).tobytes()])],
                                         names=["weight", "network"])


def _score(corpus: Corpus, flat: np.ndarray):
    below = np.log10(corpus.class_tokens + SMOOTH * (corpus.class_words + 1))
    below[END] = 0  # the class is its only word
    net = unpacked(flat)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for words in chunks(batch.column("text"), SPACED_LOWER, 8 << 20):
                classes, counts = corpus.classified(words)
                sums = lambda x, b=words.bounds: np.diff(np.concatenate([[0.0], np.cumsum(x)])[b])
                held = counts >= 0
                rare = np.split(words.prints.view(np.int64)[~held], np.cumsum(sums(~held).astype(int))[:-1])
                parts.append((np.diff(words.bounds) + 1, sums(held).astype(int),
                              sums(np.where(held, np.log10(np.maximum(counts, 0) + SMOOTH), 0)),
                              class_scores(net, *with_ends(classes, words.bounds)) - sums(below[classes]), rare))
            if parts:
                *columns, rare = zip(*parts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), *(pa.array(np.concatenate(c)) for c in columns),
                     pa.array([r for part in rare for r in part], pa.list_(pa.int64()))],
                    names=["id", "n_tokens", "n_known", "counted", "classed", "rare"])
    return run


def score_likelihood(documents: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_tokens`` (words and one end), ``n_known`` of them that ``training`` has,
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (that of the model).

    Words are separated by ASCII white space and A-Z count as a-z.  Null and empty texts are
    just an end.  Other columns are ignored.  Every row is scored on its own, whatever its key.
    """
    learned = training.select(F.col(text).alias("text"))
    counts = written(learned.mapInArrow(_count, "word long, class long, n long")
                     .groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")))
    corpus = gather(counts, learned.count())
    flat = first_network(corpus.class_tokens)
    copies = (learned.mapInArrow(_train(corpus, flat, LANES), "weight double, network binary")
              .repartition(GATHERERS).mapInArrow(_average, "weight double, network binary").collect())
    if copies:
        flat = np.average([np.frombuffer(r["network"], np.float32) for r in copies], axis=0,
                          weights=[r["weight"] for r in copies]).astype(np.float32)
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = written(rows.mapInArrow(_score(corpus, flat), f"id {kind}, n_tokens long, n_known long, "
                                     "counted double, classed double, rare array<long>")
                     .withColumn("row", F.monotonically_increasing_id()))
    # Rare words meet their counts in a shuffle; by their rarity no word is hot there.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("more_known"),
                               F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("more_counted")))
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    below = float(np.log10(corpus.tokens + SMOOTH * (corpus.distinct + 1)))
    end = float(np.log10(corpus.documents + SMOOTH))
    return (scored.join(rare, "row", "left").select(
        F.col("id").alias(key), "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(corpus.documents > 0)).alias("n_known"),
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        (counted + end - F.col("n_tokens") * below).alias("base_score"),
        (counted + F.col("classed")).alias("score")))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood of every document; a tenth of them is held out from training."""
    documents = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    found = score_likelihood(documents, documents.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")
