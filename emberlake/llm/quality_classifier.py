"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector.  A word's vector is the sum
of its neighbours' index vectors over the whole corpus, so words used alike
have similar vectors.  A text is described by the pooled vectors of its words,
and a two-layer network, calibrated by a temperature, turns that into the
probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from emberlake.llm.storage import stored
from emberlake.llm.words import PLAIN, Words, small_slices, words_of

#: Words share a fixed number of vectors by hash, so the table's size does not follow the vocabulary.
WORD_SLOTS = 1 << 14
#: Further slots for a word's make-up: which kinds of characters it holds.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "#*$%&", "|<>"]
DIM = 32
_STEP = 1 << 18


def _kind_bits() -> np.ndarray:
    bits = np.full(256, 1 << len(KINDS), np.uint8)
    bits[128:] = 1
    for k, chars in enumerate(KINDS):
        bits[list(chars.encode())] = 1 << k
    return bits


_KIND_BITS = _kind_bits()


def _slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The word slot and the kind slot of every word."""
    if not len(words.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = np.stack([words.starts, words.ends], axis=1).ravel()
    if edges[-1] == len(words.data):
        edges = edges[:-1]
    kinds = np.bitwise_or.reduceat(_KIND_BITS[words.data], edges)[::2]
    return (words.hashes % np.uint64(WORD_SLOTS)).astype(np.int64), WORD_SLOTS + kinds.astype(np.int64)


def _index_places() -> np.ndarray:
    """Where each slot's index vector is +1 and where it is -1."""
    order = np.random.default_rng(7).random((WORD_SLOTS + 256, DIM)).argsort(axis=1)
    return order[:, :2]


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit-length vectors of all slots from the neighbours in every text of ``docs``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _index_places()
        size = (WORD_SLOTS + 256) * DIM
        sums = np.zeros(size, np.int64)
        for batch in (part for whole in batches for part in small_slices(whole, 0)):
            words = words_of(batch.column(0), PLAIN)
            rows = words.rows()
            pair = np.flatnonzero(rows[1:] == rows[:-1])
            for mine in _slots(words):
                for other in _slots(words):
                    for a, b in ((mine[pair], other[pair + 1]), (mine[pair + 1], other[pair])):
                        sums += np.bincount(a * DIM + places[b, 0], minlength=size)
                        sums -= np.bincount(a * DIM + places[b, 1], minlength=size)
        sums = sums.reshape(-1, DIM)
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(sums[used, k]) for k in range(DIM))], ["slot", *(f"v{k}" for k in range(DIM))]
        )

    columns = [f"v{k}" for k in range(DIM)]
    summed = (
        docs.select(text).mapInArrow(gather, "slot long, " + ", ".join(f"{c} long" for c in columns))
        .groupBy("slot").agg(*(F.sum(c).cast("double").alias(c) for c in columns)).toArrow()
    )
    vectors = np.zeros((WORD_SLOTS + 256, DIM), np.float32)
    if summed.num_rows:
        vectors[summed["slot"].to_numpy()] = np.stack([summed[c].to_numpy() for c in columns], axis=1)
    return vectors / np.maximum(np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1e-9)


def pooled(words: Words, vectors: np.ndarray) -> np.ndarray:
    """Per text: the mean word vector, the mean kind vector, and how far
    neighbouring words' vectors lie apart on average, per component."""
    n = len(words.offsets) - 1
    sums = np.zeros((n, 3 * DIM), np.float64)
    slots, kinds = _slots(words)
    rows = words.rows()
    for at in range(0, len(slots), _STEP):
        part = slice(at, at + _STEP)
        word = vectors[slots[part]]
        after = vectors[slots[at + 1 : at + _STEP + 1]]
        apart = np.zeros_like(word)
        apart[: len(after)] = np.abs(word[: len(after)] - after)
        last = words.offsets[1:][rows[part]] - 1 == np.arange(at, at + len(word))
        apart[last] = 0
        firsts = np.flatnonzero(np.diff(rows[part], prepend=-1))
        sums[rows[part][firsts]] += np.add.reduceat(np.hstack([word, vectors[kinds[part]], apart]), firsts, axis=0)
    return (sums / np.maximum(words.counts(), 1)[:, None]).astype(np.float32)


@dataclass
class Network:
    """Standardized inputs, one hidden layer, and a temperature on the output."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2[:, 0] + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))

    @classmethod
    def train(cls, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 0) -> Network:
        """Adam on the log loss; every fifth row only sets the temperature."""
        rng = np.random.default_rng(seed)
        spare = np.arange(len(y)) % 5 == 4
        fit_x, fit_y = x[~spare], y[~spare].astype(np.float64)
        net = cls(
            fit_x.mean(axis=0), fit_x.std(axis=0) + 1e-3,
            [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
             rng.normal(0, hidden**-0.5, (hidden, 1)), np.zeros(1)],
        )
        fit_x = (fit_x - net.mean) / net.scale
        first, second = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers]
        step = 0
        for _ in range(max(epochs, 2000 // (len(fit_y) // 256 + 1))):
            order = rng.permutation(len(fit_y))
            for at in range(0, len(order), 256):
                rows = order[at : at + 256]
                w1, b1, w2, b2 = net.layers
                inner = np.maximum(fit_x[rows] @ w1 + b1, 0)
                error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -50, 50))) - fit_y[rows, None]) / len(rows)
                back = error @ w2.T * (inner > 0)
                slopes = [fit_x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), inner.T @ error + 1e-4 * w2, error.sum(axis=0)]
                step += 1
                for k, slope in enumerate(slopes):
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope**2
                    net.layers[k] = net.layers[k] - 0.003 * (first[k] / (1 - 0.9**step)) / (
                        np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        if spare.any():
            raw, truth = net.logits(x[spare]), y[spare]
            loss = lambda t: np.logaddexp(0, np.where(truth == 1, -raw, raw) / t).mean()
            net.temperature = min(np.geomspace(0.25, 16, 61), key=loss)
        return net


def score_quality(
    docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, key: str = "doc_id", text: str = "text",
    most_labels: int = 20_000,
) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1, the probability that the text is good.

    Word vectors come from all texts.  The network learns from up to
    ``most_labels`` rows of ``labels`` (``key``, ``quality`` 1: good) for which
    ``may_learn``, a condition on ``key``, holds; which rows, a hash of the key
    decides.  Of texts that share a labelled key one is learnt from.  Null texts count as empty, and every row gets a score; without
    labels of both kinds all scores are the share of good labels, or 0.5.  A
    column of ``docs`` named ``score`` is replaced.
    """
    context = docs.sparkSession.sparkContext
    vectors = context.broadcast(word_vectors(docs, text))
    known = labels.filter(F.col("quality").isin(0, 1) & (F.lit(True) if may_learn is None else may_learn))
    known = known.groupBy(key).agg(F.max("quality").alias("quality"))
    known = known.orderBy(F.xxhash64(key), key).limit(most_labels)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in small_slices(whole, 1)):
            found = pooled(words_of(batch.column(1), PLAIN), vectors.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.tobytes() for r in found], pa.binary()), batch.column(2)], ["quality", "pooled", "key"])

    # One text for each label: ``most_labels`` bounds what reaches the driver, also where rows repeat a key.
    sample = stored(known.select(F.col(key).alias("_key"), F.col("quality").alias("_quality")), "quality-labels")
    kinds = [sample.schema[c].dataType.simpleString() for c in ("_quality", "_key")]
    lessons = (
        docs.select(key, text).join(F.broadcast(sample), F.col(key) == F.col("_key")).select("_quality", text, "_key")
        .mapInArrow(describe, f"quality {kinds[0]}, pooled binary, key {kinds[1]}")
        .groupBy("key").agg(F.max("quality").alias("quality"), F.min("pooled").alias("pooled")).toArrow()
    )
    y = lessons["quality"].to_numpy() if lessons.num_rows else np.zeros(0)
    net = None
    if len(set(y.tolist())) == 2:
        x = np.frombuffer(b"".join(lessons["pooled"].to_pylist()), np.float32).reshape(len(y), -1)
        order = np.lexsort((*x[:, :4].T, y))  # rows arrive in any order; reruns should agree
        order = order[np.random.default_rng(1).permutation(len(y))]
        net = Network.train(x[order], y[order])
    plain = float(y.mean()) if len(y) else 0.5
    kept = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = kept.index(text)
        for batch in (part for whole in batches for part in small_slices(whole, at)):
            found = pooled(words_of(batch.column(at), PLAIN), vectors.value)
            scores = net.probability(found) if net else np.full(len(found), plain)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores.astype(np.float64))], [*kept, "score"])

    return docs.select(*kept).mapInArrow(score, docs.select(*kept).schema.add("score", "double"))
