"""Scoring text quality with word vectors and a small network.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and its context vector is the sum of those of its neighbours over the
whole corpus. Words are hashed to a fixed number of slots, so the vectors have
a fixed size however large the vocabulary is. A document is the mean and spread
of its words' vectors. A two-layer network learns the label from labelled
documents, and a temperature fitted on rows that it did not learn from turns
its output into calibrated probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.common import documents, hash_sample, stored
from authwatch.sources.tables import read_table

SLOTS, WIDTH, NONZERO = 4096, 48, 2
_MEMO = 1_000_000


class WordSlots:
    """Slots of words. A word with characters other than letters counts as
    those characters, so `end.` and `stop.` are both a full stop."""

    def __init__(self):
        self._memo: dict[str, int] = {}

    def slots(self, text: str) -> np.ndarray:
        words = text.split()
        if len(self._memo) > _MEMO:
            self._memo.clear()
        for word in set(words).difference(self._memo):
            token = word if word.isalpha() else "".join(c for c in word if not c.isalpha())
            self._memo[word] = zlib.crc32(token.encode()) % SLOTS
        return np.fromiter(map(self._memo.__getitem__, words), dtype=np.int64, count=len(words))


def index_vectors(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few entries of each slot's random vector."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, WIDTH, (SLOTS, NONZERO)), rng.choice([-1, 1], (SLOTS, NONZERO))


def word_vectors(docs: DataFrame, seed: int) -> np.ndarray:
    """Context vectors of all slots over all texts, each of length 1.

    Every task adds up its own texts; the sums of whole numbers are exact, so
    the result does not depend on how the texts are split.
    """
    places, signs = index_vectors(seed)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words = np.zeros(SLOTS * WIDTH), WordSlots()
        for batch in batches:
            for text in batch["text"].to_pylist():
                slots = words.slots(text or "")
                for here, near in ((slots[1:], slots[:-1]), (slots[:-1], slots[1:])):
                    cells = (here[:, None] * WIDTH + places[near]).ravel()
                    np.add.at(total, cells, signs[near].ravel())
        cells = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cells), pa.array(total[cells].astype(np.int64))], names=["cell", "n"])

    sums = docs.select("text").mapInArrow(contexts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table = sums.toArrow()  # at most SLOTS * WIDTH rows
    vectors = np.zeros(SLOTS * WIDTH)
    vectors[table["cell"].to_numpy()] = table["n"].to_numpy()
    vectors = vectors.reshape(SLOTS, WIDTH)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(text: Column, vectors: np.ndarray) -> Column:
    """Mean and standard deviation of the word vectors of a text; zeros
    without words."""
    narrow = vectors.astype(np.float32)

    @F.arrow_udf("array<float>")
    def pool(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordSlots()
        for batch in batches:
            out = np.zeros((len(batch), 2 * WIDTH), dtype=np.float32)
            for i, text in enumerate(batch.to_pylist()):
                # Weights by slot: a text of any length needs one small table.
                counts = np.bincount(words.slots(text or ""), minlength=SLOTS)
                used = np.flatnonzero(counts)
                if used.size:
                    share = (counts[used] / counts.sum()).astype(np.float32)
                    mean = share @ narrow[used]
                    out[i, :WIDTH] = mean
                    out[i, WIDTH:] = np.sqrt(np.maximum(0, share @ narrow[used] ** 2 - mean**2))
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * 2 * WIDTH)
            yield pa.ListArray.from_arrays(ends, pa.array(out.ravel()))

    return pool(text)


@dataclass
class Network:
    """Two layers over standardised inputs, and a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, seed: int, hidden: int = 32, epochs: int = 60, batch: int = 256) -> Network:
    """Train on four fifths of the rows and set the temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    held, learn = order[: len(x) // 5], order[len(x) // 5 :]
    start = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    net = Network(x[learn].mean(axis=0), x[learn].std(axis=0) + 1e-3, start)
    inputs = (x - net.mean) / net.scale
    first, second, step = [np.zeros_like(w) for w in start], [np.zeros_like(w) for w in start], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(learn), max(1, len(learn) // batch)):
            w1, b1, w2, b2 = net.weights
            inner = np.tanh(inputs[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2[0], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - inner**2)
            slopes = [inputs[rows].T @ back + 1e-4 * w1, back.sum(axis=0), inner.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            step += 1
            for i, g in enumerate(slopes):  # Adam
                first[i] += 0.1 * (g - first[i])
                second[i] += 0.001 * (g * g - second[i])
                net.weights[i] = net.weights[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8
                )
    if len(held):
        raw = net.logit(x[held])

        def loss(t: float) -> float:
            return np.logaddexp(0, np.where(y[held] > 0, -raw, raw) / t).mean()

        net.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return net


def score_quality(
    docs: DataFrame, labels: DataFrame, learn_from: Column, max_labels: int = 50_000, seed: int = 5
) -> DataFrame:
    """Probability that each document has label 1.

    docs: `doc_id`, `text`; only the text is an input of a score. labels:
        `doc_id`, `quality` (0 or 1); rows with nulls are ignored. learn_from:
        condition on doc_id for labels that may be used.
    max_labels: about the most labelled rows that the network is fitted on,
        picked by a hash of doc_id. Word vectors come from all texts, and all are scored.
    Returns one row per row of docs: doc_id, score. Null texts count as empty.
    If the usable labels do not hold both classes, every score is their mean,
    or 0.5 without labels.
    """
    vectors = stored(docs.select("doc_id", pooled(F.col("text"), word_vectors(docs, seed)).alias("v")), "text-vectors")
    usable = labels.where(learn_from & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    some = hash_sample(usable, ["doc_id"], max_labels, usable.count(), seed)
    order = [F.xxhash64(F.lit(seed), "doc_id").alias("place"), F.xxhash64("v").alias("row")]
    sample = vectors.join(some, "doc_id").select("v", "quality", *order).toArrow()
    # The fit depends on the order of rows; sorted, it is the same in every run.
    sample = sample.sort_by([(c, "ascending") for c in ("place", "quality", "row")])
    y = sample["quality"].to_numpy().astype(float)
    if len(set(y)) < 2:
        return vectors.select("doc_id", F.lit(float(y.mean()) if len(y) else 0.5).alias("score"))
    net = fit(sample["v"].combine_chunks().flatten().to_numpy().reshape(len(y), -1).astype(float), y, seed)

    @F.arrow_udf("double")
    def probability(v: pa.Array) -> pa.Array:
        return pa.array(net.probability(v.flatten().to_numpy(zero_copy_only=False).reshape(len(v), -1).astype(float)))

    return vectors.select("doc_id", probability("v").alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels.

    A third of all documents, by a checksum of doc_id, is held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scores = score_quality(documents(spark, data_dir), read_table(spark, data_dir, "labels"), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
