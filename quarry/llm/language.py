"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a logistic classifier on
hashed three-byte n-grams predicts whether a text's language has it set. The
language whose codeword loses least, with each bit's loss weighted by how sure
its classifier is, is the answer; a small lead over the next one marks the
text as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrays import IN_WORD, LOWER, SEGMENT, portions, utf8

BUCKETS = 4096
UNDETERMINED = "und"
#: Letters in lower case; everything else that is ASCII counts as a blank.
FOLDED = np.where(IN_WORD & ~np.isin(np.arange(256), np.arange(48, 58)), LOWER, 32).astype(np.int64)


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes that end at each position; texts begin after blanks."""
    now = FOLDED[data]
    before, earlier = np.full(len(now), 32), np.full(len(now), 32)
    before[1:], earlier[2:] = now[:-1], now[:-2]
    heads = offsets[:-1][np.diff(offsets) > 0]
    before[heads] = earlier[heads] = 32
    second = heads[heads + 1 < len(now)] + 1
    earlier[second] = 32
    return ((now + 263 * before + 69169 * earlier) * 0x9E3779B1 >> 16) % BUCKETS


def codewords(n: int) -> np.ndarray:
    """+1/-1 codewords, one row per language, far apart from each other.

    Up to seven languages get every different split into two groups; more get
    random splits, which keep about half of the bits between any two apart.
    """
    if n <= 7:
        splits = [s for size in range(1, n) for s in combinations(range(1, n), size)]
        words = -np.ones((n, max(1, len(splits))))
        for bit, split in enumerate(splits):
            words[list(split), bit] = 1
        return words
    bits = int(15 * np.ceil(np.log2(n)))
    return np.random.default_rng(7).choice([-1.0, 1.0], (n, bits))


@dataclass
class LanguageModel:
    """Languages, their codewords, and per bucket the weights of all bits."""

    languages: list[str]
    words: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, its score from 0 to 1, and its lead over the next."""
        data, offsets = utf8(texts)
        total = np.zeros((len(texts), self.weights.shape[1]))
        for low in range(0, len(data), SEGMENT):  # bounded memory for texts of any length
            reach = max(0, low - 2)
            high = min(low + SEGMENT, len(data))
            inner = np.clip(offsets, reach, high) - reach
            each = self.weights[gram_buckets(data[reach:high], inner)[low - reach:]]
            owners = np.flatnonzero((offsets[:-1] < high) & (offsets[1:] > low))
            total[owners] += np.add.reduceat(each, np.maximum(offsets[owners] - low, 0), axis=0)
        margin = total / np.maximum(np.diff(offsets), 1)[:, None] + self.bias
        loss = np.logaddexp(0, -margin[:, None, :] * self.words).sum(2)
        share = np.exp(loss.min(1, keepdims=True) - loss)
        share /= share.sum(1, keepdims=True)
        ranked = np.sort(share, 1)
        lead = ranked[:, -1] - (ranked[:, -2] if share.shape[1] > 1 else 0)
        return loss.argmin(1), ranked[:, -1], lead


def fit_bits(features: np.ndarray, targets: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression of all bits at once by accelerated gradient steps."""
    scale = 1 / np.sqrt(features.mean(0) + 1e-5)
    x = (features * scale).astype(np.float32)
    x /= np.sqrt((x ** 2).sum(1).mean())
    scale /= np.sqrt(((features * scale) ** 2).sum(1).mean())
    weights, bias = np.zeros((x.shape[1], targets.shape[1]), np.float32), np.zeros(targets.shape[1], np.float32)
    speed, speed_bias = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        pull = -targets / (1 + np.exp(targets * (x @ weights + bias))) / len(x)
        speed = 0.9 * speed - 2.0 * (x.T @ pull.astype(np.float32) + 1e-5 * weights)
        speed_bias = 0.9 * speed_bias - 0.5 * pull.sum(0)
        weights, bias = weights + speed, bias + speed_bias
    return weights * scale[:, None], bias


def training_rows(texts: pa.Array, spans: int = 4, width: int = 80):
    """Bucket shares of each whole text and of a few short spans spread over it."""
    for text in texts.to_pylist():
        raw = (text or "").encode()
        step = max(1, len(raw) // spans)
        for part in [raw, *(raw[i:i + width] for i in range(0, len(raw), step))]:
            if part:
                data = np.frombuffer(part, np.uint8)
                buckets, counts = np.unique(gram_buckets(data, np.array([0, len(data)])), return_counts=True)
                yield buckets.astype(np.int32).tolist(), (counts / len(data)).tolist()


def fit_languages(labelled: DataFrame, per_language: int = 150) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of at most ``per_language`` rows of each language.

    The rows are the first by a hash of their text, so the choice is even and
    repeatable. Rows without text or language are left out. ``per_language``
    bounds what the driver receives: shares of at most 4,096 buckets a text.
    """
    rows = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text", F.xxhash64("text").alias("turn"))
    order = Window.partitionBy("lang").orderBy("turn")
    chosen = (rows.select("lang", "turn").distinct().withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).select("lang", "turn"))

    def run(batches):
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text"), strict=True):
                made = list(training_rows(pa.array([text.as_py()])))
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang.as_py()] * len(made)), "buckets": pa.array([m[0] for m in made], pa.list_(pa.int32())),
                    "shares": pa.array([m[1] for m in made], pa.list_(pa.float32()))})

    # At most per_language rows of each language: small enough to send everywhere.
    sample = rows.join(F.broadcast(chosen), ["lang", "turn"]).dropDuplicates(["lang", "turn"]).select("lang", "text")
    made = sample.mapInArrow(run, "lang string, buckets array<int>, shares array<float>").toArrow()
    languages = sorted(set(made["lang"].to_pylist()))
    if not languages:
        return LanguageModel([UNDETERMINED], np.ones((1, 1)), np.zeros((BUCKETS, 1)), np.zeros(1))
    features = np.zeros((made.num_rows, BUCKETS), np.float32)
    buckets = made["buckets"].combine_chunks()
    owner = np.repeat(np.arange(made.num_rows), np.diff(buckets.offsets.to_numpy()))
    features[owner, buckets.flatten().to_numpy()] = made["shares"].combine_chunks().flatten().to_numpy()
    words = codewords(len(languages))
    targets = words[np.searchsorted(languages, made["lang"].to_pylist())]
    weights, bias = fit_bits(features, targets)
    return LanguageModel(languages, words, weights.astype(np.float32), bias)


def identify(docs: DataFrame, model: LanguageModel, least_lead: float = 0.05) -> DataFrame:
    """Add a struct ``identified`` with ``language``, ``score`` and ``ambiguous``.

    A text that is null or has no letter gets ``und`` with score 0 and counts
    as ambiguous. Every row stays, repeated or not.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language string, score double, ambiguous boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        found = []
        for part in portions([pa.RecordBatch.from_arrays([texts], ["text"])]):
            which, score, lead = shared.value.predict(part.column(0))
            found.append(pa.StructArray.from_arrays(
                [pa.array(np.array(shared.value.languages, object)[which], pa.string()), pa.array(score), pa.array(lead < least_lead)],
                ["language", "score", "ambiguous"]))
        return pa.concat_arrays(found)

    nothing = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("identified", predict(F.col("text"))).withColumn(
        "identified", F.when(has_letter, F.col("identified")).otherwise(nothing))


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Documents with all their columns whose language could be told; undetermined and ambiguous ones go."""
    found = identify(docs.select(F.struct("*").alias("row"), "text"), model)
    return found.where(~F.col("identified.ambiguous")).select("row.*")


def held_out() -> F.Column:
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("identified.language").alias("lang_pred"),
                        "identified.score", "identified.ambiguous")
