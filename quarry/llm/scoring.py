"""Document scores by masked pseudo-likelihood.

A small window network, trained here in numpy, predicts every word from the
two words on each side. A document's score is the sum of the conditional
log-probabilities of its words; fluent text scores higher per word than noise.

The most frequent words of the corpus have classes of their own; rarer words
share classes by hash. The network predicts the class, and a rare word's
probability is that of its class times the word's share of it, counted over the
corpus. The number of classes grows with the vocabulary. Each training
round runs through all documents: every task trains its own copy of the
network on a masked share of its positions, and the copies are averaged,
weighted by the positions they saw. The rounds take turns, so each position is
masked in one of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.llm.arrays import GOLDEN, mix, portions, utf8, word_hashes
from quarry.plans.common import materialize
from quarry.session import scratch_dir

LEAST_CLASSES = 256
#: One of so many classes is shared by rare words.
RARE_PART = 8
WINDOW = (-2, -1, 1, 2)
WIDTH = 16
#: So few positions at a time that the scores of all classes stay in the processor's cache.
BLOCK = 512
#: Exponentials of higher scores might not fit into 32 bits.
HIGHEST_SCORE = 40


@dataclass
class WindowNetwork:
    """Word vectors per window position, and the output layer. Class 0 is the text's edge."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, frequency: np.ndarray, seed: int = 1) -> WindowNetwork:
        """Start from the classes' own frequencies."""
        random, classes = np.random.default_rng(seed), len(frequency)
        return cls(random.normal(0, 0.3, (len(WINDOW), classes, WIDTH)).astype(np.float32),
                   random.normal(0, 0.05, (WIDTH, classes)).astype(np.float32),
                   np.log((frequency + 1) / (frequency.sum() + classes)).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.vectors.ravel(), self.output.ravel(), self.bias])

    @classmethod
    def from_flat(cls, values: np.ndarray) -> WindowNetwork:
        classes = len(values) // (len(WINDOW) * WIDTH + WIDTH + 1)
        vectors, output, bias = np.split(values.astype(np.float32), np.cumsum([len(WINDOW) * classes * WIDTH, WIDTH * classes]))
        return cls(vectors.reshape(len(WINDOW), classes, WIDTH), output.reshape(WIDTH, classes), bias)

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and scores of all classes, without the bias; ``around`` is (window, positions).

        Hidden values lie between -1 and 1, so the output layer bounds the scores. Only
        if that bound is too high for their exponentials, each row is shifted to end at 0.
        """
        hidden = self.vectors[0].take(around[0], 0)
        for table, column in zip(self.vectors[1:], around[1:], strict=True):
            hidden += table.take(column, 0)
        np.tanh(hidden, out=hidden)
        scores = hidden @ self.output
        if np.abs(self.output).sum(0).max() > HIGHEST_SCORE:
            scores -= scores.max(1, keepdims=True)
        return hidden, scores

    def log_probabilities(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each position's own class."""
        _, scores = self.forward(around)
        own = scores[np.arange(len(target)), target] + self.bias[target]
        return own - np.log(np.exp(scores, out=scores) @ np.exp(self.bias))

    def learn(self, around: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One gradient step on a block of masked positions.

        The error of a class is its probability, less 1 for the position's own. Factors of
        whole rows and columns are applied to the small matrices, not to that of all classes.
        """
        hidden, scores = self.forward(around)
        prior = np.exp(self.bias)
        error = np.exp(scores, out=scores)
        total = error @ prior
        error[np.arange(len(target)), target] -= total / prior[target]
        share = (1 / (total * len(target)))[:, None]
        back = (error @ (self.output * prior).T) * share * (1 - hidden ** 2)
        self.output -= rate * (error.T @ (hidden * share)).T * prior
        self.bias -= rate * (share[:, 0] @ error) * prior
        rows = around + (np.arange(len(WINDOW)) * len(self.bias))[:, None]
        cells = (rows * WIDTH)[:, :, None] + np.arange(WIDTH)
        change = np.bincount(cells.ravel(), np.broadcast_to(back.astype(float), cells.shape).ravel(), self.vectors.size)
        self.vectors -= rate * change.reshape(self.vectors.shape).astype(np.float32)


def laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts of word classes in one row with edges between them; positions of the words and their text."""
    edge = bytes(4)
    row = np.frombuffer(edge + edge.join(texts) + edge, np.uint16)
    size = np.fromiter(map(len, texts), np.int64, len(texts)) // 2
    owner = np.repeat(np.arange(len(texts)), size)
    return row, np.arange(len(owner)) + 2 * (owner + 1), owner


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all documents: ``word`` (hash) and ``n``."""
    def run(batches):
        for part in portions(batches):
            words, counts = np.unique(word_hashes(*utf8(part.column(0)))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_count(vocabulary: int) -> int:
    """Number of classes for so many different words."""
    return min(max(LEAST_CLASSES, int(4 * np.cbrt(vocabulary))), 1 << 16)


def rare_shares(counts: DataFrame, frequent: DataFrame, shared: int) -> DataFrame:
    """Rare words with their shared class (from 0) and its size: ``word``, ``n``, ``class``, ``total``."""
    rare = counts.join(F.broadcast(frequent), "word", "left_anti").withColumn("class", F.shiftrightunsigned("word", 33) % shared)
    return rare.join(F.broadcast(rare.groupBy("class").agg(F.sum("n").alias("total"))), "class")


def to_classes(docs: DataFrame, frequent: np.ndarray, classes: int) -> DataFrame:
    """Replace ``text`` by ``classes``, two bytes per word, and ``rare``, its words without a class of their own.

    ``frequent`` has word hashes. ``row`` numbers the rows.
    """
    order = np.argsort(frequent)
    table = docs.sparkSession.sparkContext.broadcast((frequent[order], (order + 1).astype(np.uint16)))

    @F.arrow_udf("struct<classes binary, rare array<long>>")
    def encode(texts: pa.Array) -> pa.Array:
        known, number = table.value
        made = []
        for part in portions([pa.RecordBatch.from_arrays([texts], ["text"])]):
            words, places = word_hashes(*(data := utf8(part.column(0))))
            found = (classes - 1 - (words >> np.uint64(33)) % np.uint64(classes // RARE_PART)).astype(np.uint16)
            rare = np.ones(len(words), bool)
            if len(known):
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                rare = known[at] != words
                found = np.where(rare, found, number[at])
            bounds = np.searchsorted(places, data[1])
            column = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer((bounds * 2).astype(np.int32)), pa.py_buffer(found.tobytes())])
            rare_bounds = np.append(0, np.cumsum(rare))[bounds].astype(np.int32)
            made.append(pa.StructArray.from_arrays(
                [column, pa.ListArray.from_arrays(pa.array(rare_bounds), pa.array(words[rare].view(np.int64)))], ["classes", "rare"]))
        return pa.concat_arrays(made) if made else pa.array([], pa.struct([("classes", pa.binary()), ("rare", pa.list_(pa.int64()))]))

    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), encode("text").alias("made")).select("doc_id", "row", "made.*")


def masked_words(words: np.ndarray, owner: np.ndarray, turn: int, rounds: int) -> np.ndarray:
    """The positions to learn in a round, shuffled. A word's round depends on its place in its text only."""
    place = np.arange(len(words)) - np.searchsorted(owner, owner)
    chosen = words[mix(place.astype(np.uint64) + GOLDEN) % np.uint64(rounds) == turn]
    return np.random.default_rng([turn, len(words)]).permutation(chosen)


def train_round(classes: DataFrame, network: WindowNetwork, turn: int, rounds: int, rate: float) -> WindowNetwork:
    """Train copies of the network in all tasks, each on this round's positions, and average them."""
    start = classes.sparkSession.sparkContext.broadcast(network.flat())

    def run(batches):
        own, seen = WindowNetwork.from_flat(start.value), 0
        for part in portions(batches):
            row, words, owner = laid_out(part.column(0).to_pylist())
            masked = masked_words(words, owner, turn, rounds)
            for low in range(0, len(masked), BLOCK):
                at = masked[low:low + BLOCK]
                own.learn(np.stack([row[at + step] for step in WINDOW]), row[at], rate)
            seen += len(masked)
        if seen:
            values = own.flat().astype(float)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values * seen), pa.array(np.full(len(values), seen))],
                ["place", "total", "seen"])

    means = (classes.select("classes").mapInArrow(run, "place int, total double, seen long")
             .groupBy("place").agg((F.sum("total") / F.sum("seen")).alias("value")).toArrow())
    values = network.flat()
    values[means["place"].to_numpy()] = means["value"].to_numpy()
    return WindowNetwork.from_flat(values)


def log_likelihood(network: WindowNetwork, texts: list[bytes]) -> np.ndarray:
    """Sum of the log-probabilities of each text's words, given the words around them."""
    row, words, owner = laid_out(texts)
    total = np.zeros(len(texts))
    for low in range(0, len(words), BLOCK):
        at = words[low:low + BLOCK]
        logs = network.log_probabilities(np.stack([row[at + step] for step in WINDOW]), row[at])
        total += np.bincount(owner[low:low + BLOCK], logs, len(texts))
    return total


def score_documents(docs: DataFrame, rounds: int = 2, rate: float = 0.5) -> DataFrame:
    """Train on all documents and score each: ``doc_id``, ``n_words``, ``log_likelihood``, ``per_word``.

    A text without words (null, empty, only signs) has the sum 0 and a null
    mean. Repeated rows are scored alike; a null ``doc_id`` stays null. Words
    that are equally frequent enter the vocabulary in the order of their hash.
    """
    spark = docs.sparkSession
    counts = materialize(count_words(docs), scratch_dir(spark, "word-counts"))
    size = class_count(counts.count())
    shared = size // RARE_PART
    top = counts.orderBy(F.desc("n"), "word").limit(size - 1 - shared).toArrow()
    classes = materialize(to_classes(docs, top["word"].to_numpy().view(np.uint64), size), scratch_dir(spark, "word-classes"))
    shares = rare_shares(counts, spark.createDataFrame(top.select(["word"])), shared)
    totals = shares.select("class", "total").distinct().toArrow()
    frequency = np.zeros(size)
    frequency[1:1 + top.num_rows] = top["n"].to_numpy()
    frequency[size - 1 - totals["class"].to_numpy()] = totals["total"].to_numpy()
    network = WindowNetwork.new(frequency)
    for turn in range(rounds):
        network = train_round(classes, network, turn, rounds, rate)
    trained = spark.sparkContext.broadcast(network.flat())

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        own = WindowNetwork.from_flat(trained.value)
        made = [log_likelihood(own, p.column(0).to_pylist()) for p in portions([pa.RecordBatch.from_arrays([texts], ["classes"])])]
        return pa.array(np.concatenate(made) if made else [], pa.float64())

    within = (classes.select("row", F.explode("rare").alias("word")).join(shares.select("word", F.log(F.col("n") / F.col("total")).alias("share")), "word")
              .groupBy("row").agg(F.sum("share").alias("within")))
    scored = (classes.select("doc_id", "row", (F.length("classes") / 2).cast("long").alias("n_words"), score("classes").alias("by_class"))
              .join(within, "row", "left")
              .select("doc_id", "n_words", (F.col("by_class") + F.coalesce("within", F.lit(0.0))).alias("log_likelihood")))
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_scores(spark, tables_dir: str) -> DataFrame:
    """Score every document with a network trained on all of them."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
