"""Toxicity scores from confirmed toxic texts and unlabelled text.

Non-negative positive-unlabelled learning: unlabelled texts stand for negatives, and the share
of positives among them (the class prior) is taken out of their risk. When the corrected risk
of the negatives falls below zero the model has begun to fit single texts; training then steps back
until the risk is above zero again.
"""

from __future__ import annotations

from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.batches import add_text_columns, remainder
from sylva.llm.decontaminate import words
from sylva.sources.tables import table_path

STEM_BYTES = 5


def features(word: bytes) -> tuple[int, int]:
    """Hashes of a word and of its first bytes, which catch inflected and joined forms."""
    return crc32(word), crc32(b"^" + word[:STEM_BYTES])


class _WordWeights(dict):
    """The weight of each word, worked out when first met and kept up to a bound."""

    def __init__(self, weights: dict[int, float]):
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= 300_000:
            self.clear()
        value = self[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return value


class PUClassifier:
    """Linear model on the distinct words of a text, fitted from positive and unlabelled texts.

    Each text costs the probability of the wrong side (sigmoid loss), so no single text weighs much.

    It uses the features whose share of the positive texts differs from their share of the
    unlabelled ones by at least `min_z` standard errors, and pulls weights to zero by `decay`.
    """

    def __init__(self, prior: float, steps: int = 200, rate: float = 0.1, decay: float = 1e-4, min_z: float = 4.0):
        self.prior, self.steps, self.rate, self.decay, self.min_z = prior, steps, rate, decay, min_z
        self.bias, self.weights = float(np.log(max(prior, 1e-9) / max(1 - prior, 1e-9))), {}

    def _telling(self, cols: np.ndarray, in_positive: np.ndarray, size: int, n_pos: int, n_other: int) -> np.ndarray:
        """Which features set the positive texts apart."""
        pos, other = (np.bincount(cols[of], minlength=size) for of in (in_positive, ~in_positive))
        share = np.minimum((pos + other) / (n_pos + n_other), 1)
        error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n_pos + 1 / n_other))
        return np.abs(pos / n_pos - other / n_other) >= self.min_z * error

    def fit(self, texts: list[np.ndarray], positive: np.ndarray) -> PUClassifier:
        """`texts`: hashed features of each text; `positive`: which are confirmed, the others are unlabelled."""
        n_pos, n_other = int(positive.sum()), int((~positive).sum())
        if not n_pos or not n_other:
            return self
        flat, lengths = np.concatenate(texts), [len(t) for t in texts]
        rows = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
        # Few features tell anything: look at buckets of features first, then at single ones.
        bucket = flat & (1 << 22) - 1
        used = self._telling(bucket, np.repeat(positive, lengths), 1 << 22, n_pos, n_other)[bucket]
        flat, rows = flat[used], rows[used]
        ids, cols = np.unique(flat, return_inverse=True)
        pairs = np.unique(rows.astype(np.int64) * len(ids) + cols)  # a text counts once for a feature
        used = self._telling(pairs % len(ids), positive[pairs // len(ids)], len(ids), n_pos, n_other)[cols]
        kept, cols = np.unique(cols[used], return_inverse=True)
        rows = rows[used]
        w, b = np.zeros(len(kept)), self.bias
        mean, square = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
        for step in range(1, self.steps + 1):
            score = b + np.bincount(rows, w[cols], len(texts))
            toxic = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
            steep = toxic * (1 - toxic)
            negative_risk = toxic[~positive].mean() - self.prior * toxic[positive].mean()
            negative_slope = np.where(positive, -self.prior / n_pos, 1 / n_other) * steep
            if negative_risk >= 0:
                slope = negative_slope - np.where(positive, self.prior / n_pos, 0) * steep
            else:
                slope = -negative_slope
            grad = np.append(np.bincount(cols, slope[rows], len(kept)) + self.decay * w, slope.sum())
            mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
            move = self.rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
            w, b = w - move[:-1], b - move[-1]
        self.bias, self.weights = float(b), dict(zip(ids[kept].tolist(), w.tolist()))
        return self


def _text_features(texts: list[bytes]) -> list[pa.Array]:
    return [pa.array([np.array([f for w in set(words(t)) for f in features(w)], np.uint32).tobytes()
                      for t in texts], pa.binary())]


def training_sample(df: DataFrame, confirmed: str, key: str = "doc_id", max_positive: int = 3_000,
                    max_unlabelled: int = 9_000) -> DataFrame:
    """About `max_positive` confirmed and `max_unlabelled` other rows of `df`, chosen by the hash of `key`.

    Texts aren't needed here, so a sample can be drawn from ids alone. Rows that share a key come together.
    """
    toxic = F.coalesce(F.col(confirmed), F.lit(False))
    count = df.groupBy(toxic.alias("t")).count().collect()
    bounds = {True: max_positive, False: max_unlabelled}
    share = {r["t"]: min(1.0, bounds[r["t"]] / r["count"]) for r in count}
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 20)) / (1 << 20)
    return df.where(place < F.when(toxic, share.get(True, 0.0)).otherwise(share.get(False, 0.0)))


def fit_toxicity(sample: DataFrame, confirmed: str, prior: float, text: str = "text") -> PUClassifier:
    """Fit a classifier on all rows of a `training_sample`, where `confirmed` is true for known toxic texts.

    The driver gets two hashes for each distinct word of a text. Without rows of either kind every text
    scores the prior.
    """
    toxic = F.coalesce(F.col(confirmed), F.lit(False))
    rows = add_text_columns(sample.withColumn("toxic_", toxic), lambda: _text_features, {"f_": T.BinaryType()},
                            text, ["toxic_"]).collect()
    texts = [np.frombuffer(r["f_"], np.uint32) for r in rows]
    return PUClassifier(prior).fit(texts, np.array([r["toxic_"] for r in rows], bool))


def _scorer(model):
    weights, bias = _WordWeights(model.value.weights), model.value.bias

    def compute(texts: list[bytes]) -> list[pa.Array]:
        raw = np.array([bias + sum(map(weights.__getitem__, set(words(t)))) for t in texts])
        return [pa.array(1 / (1 + np.exp(-np.clip(raw, -500, 500))), pa.float64())]

    return compute


def score_toxicity(df: DataFrame, model: PUClassifier, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `score`, from 0 to 1 and higher for texts that are likelier toxic.

    Every text is read as a whole. Null and empty texts get the score of a text without words.
    A column named `score` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(df, partial(_scorer, shared), {"score": T.DoubleType()}, text, keep)


def document_toxicity(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Toxicity of every document; one fold in `folds` is held out of training.

    The class prior is the toxic share of the labelled training rows.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels")).where(remainder(F.col("doc_id"), folds) != 0)
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.01
    known = labels.where("toxic = 1").select("doc_id", F.lit(True).alias("confirmed"))
    training = docs.where(remainder(F.col("doc_id"), folds) != 0).select("doc_id").join(known, "doc_id", "left")
    # the sample has a fixed size, so it goes to the texts and no text is shuffled
    sample = docs.select("doc_id", "text").join(F.broadcast(training_sample(training, "confirmed")), "doc_id")
    scored = score_toxicity(docs, fit_toxicity(sample, "confirmed", prior), keep=["doc_id"])
    return scored.select("doc_id", (remainder(F.col("doc_id"), folds) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
