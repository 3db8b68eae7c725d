"""Quality grades from an ordinal regression on hashed text.

Ratings are ordered grades 0, 1, 2, ... One set of weights over hashed words
and word shapes gives a text its value; ordered thresholds cut the values
into grades: P(grade <= k) = logistic(threshold_k - value). A document gets
its expected grade and the probability of at least a wanted grade.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import per_text
from logmetrics.sources import read_table

BUCKETS = 1024
_MEMO_SIZE = 1 << 18


def word_buckets(word: bytes) -> tuple[int, int]:
    """The buckets of a word and of its shape (length, case, closing signs)."""
    core = word.rstrip(b"#*$%&|<>!?.,;:-=")
    shape = b"%d %d %b" % (min(len(word), 16), word.isupper(), word[len(core):][:3])
    return crc32(word.lower()) % BUCKETS, crc32(shape, 1) % BUCKETS


def text_buckets(words: list[bytes]) -> tuple[int, int]:
    """Buckets for the text as a whole: how varied its words are, and how many."""
    varied = 10 * len(set(words)) // max(len(words), 1)
    return crc32(b"varied %d %d" % (varied, len(words) > 200)) % BUCKETS, crc32(b"words %d" % len(words).bit_length()) % BUCKETS


def features(text: str) -> np.ndarray:
    """Mean bucket counts over the words of a text, plus its whole-text buckets."""
    words = text.encode("utf-8", "surrogatepass").split()
    hits = np.array([b for w in words for b in word_buckets(w)], dtype=np.int64)
    row = np.bincount(hits, minlength=BUCKETS) / max(len(words), 1)
    for bucket in text_buckets(words):
        row[bucket] += 1
    return row.astype(np.float32)


@dataclass
class GradeModel:
    """Weights per bucket and ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def values(self, texts: list[str]) -> list[float]:
        """The value of each text: what :func:`features` times the weights gives."""
        weights, known, results = self.weights.tolist(), {}, []
        for text in texts:
            words = text.encode("utf-8", "surrogatepass").split()
            if len(known) > _MEMO_SIZE:
                known = {}
            total = 0.0
            for word in words:
                value = known.get(word)
                if value is None:
                    a, b = word_buckets(word)
                    value = known[word] = weights[a] + weights[b]
                total += value
            results.append(total / max(len(words), 1) + sum(weights[b] for b in text_buckets(words)))
        return results

    def at_least(self, values: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... per value."""
        return 1 / (1 + np.exp(self.thresholds[None, :] - np.asarray(values)[:, None]))


def fit_grades(x: np.ndarray, grades: np.ndarray, steps: int = 300, rate: float = 0.05,
               penalty: float = 2e-3) -> GradeModel:
    """Maximum likelihood with a quadratic penalty, by Adam steps on all rows."""
    x = x.astype(np.float32)
    scale = x.std(axis=0) + 1e-3
    x = x / scale
    top = int(grades.max())
    # Thresholds are a first one plus positive gaps, so they stay in order.
    beta = np.zeros(x.shape[1] + top)
    first, second = np.zeros_like(beta), np.zeros_like(beta)

    def thresholds() -> np.ndarray:
        free = beta[x.shape[1]:]
        return np.cumsum(np.r_[free[:1], np.exp(free[1:])])

    rows = np.arange(len(grades))
    for t in range(1, steps + 1):
        value = x @ beta[:x.shape[1]].astype(np.float32)
        below = np.column_stack([np.zeros(len(x)), 1 / (1 + np.exp(value[:, None] - thresholds())), np.ones(len(x))])
        chance = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-9)
        slope = below * (1 - below)
        high, low = slope[rows, grades + 1] / chance, slope[rows, grades] / chance
        by_threshold = np.array([low[grades == k + 1].sum() - high[grades == k].sum() for k in range(top)])
        tail = np.cumsum(by_threshold[::-1])[::-1] * np.r_[1.0, np.exp(beta[x.shape[1] + 1:])]
        gradient = np.r_[x.T @ (high - low).astype(np.float32), tail] / len(x)
        gradient[:x.shape[1]] += penalty * beta[:x.shape[1]]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        beta -= rate * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    return GradeModel(beta[:x.shape[1]] / scale, thresholds())


def train(docs: DataFrame, ratings: DataFrame, sample: int = 6000) -> GradeModel:
    """A model from about ``sample`` rated documents, chosen by a hash of their id.

    ``ratings`` has doc_id and grade (0, 1, ...). Rows without either are left
    out; the lowest of several grades counts. Without two different grades,
    every document has the only grade there is.
    """
    usable = ratings.where("doc_id is not null and grade >= 0").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    part = int(min(1.0, sample / max(usable.count(), 1)) * (1 << 20))
    rated = docs.join(usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < part), "doc_id")
    packed = per_text(rated, lambda texts: [features(t).tobytes() for t in texts], "binary")
    rows = rated.select("grade", packed.alias("x")).collect()
    grades = np.array([r["grade"] for r in rows], dtype=np.int64)
    if len(set(grades.tolist())) < 2:
        return GradeModel(np.zeros(BUCKETS), np.full(int(grades.max(initial=0)), -30.0))
    return fit_grades(np.stack([np.frombuffer(r["x"], dtype=np.float32) for r in rows]), grades)


def grade(docs: DataFrame, model: GradeModel, wanted: int = 1) -> Column:
    """A struct per text: expected grade and P(grade >= ``wanted``); null counts as empty."""
    def run(texts: list[str]) -> list[dict]:
        tails = model.at_least(np.array(model.values(texts)))
        tail = tails[:, wanted - 1] if tails.shape[1] >= wanted else np.zeros(len(texts))
        return [{"expected_grade": float(e), "tail_probability": float(p)} for e, p in zip(tails.sum(axis=1), tail)]

    return per_text(docs, run, "struct<expected_grade:double,tail_probability:double>")


def document_grades(spark: SparkSession, folder: str, least: float = 0.5) -> DataFrame:
    """Expected grade of every document, and whether it is kept for training.

    Grades follow from the labels: 0 for poor text, 1 for good but toxic text,
    2 for good text. A document is kept if a grade of at least 1 has
    probability ``least`` or more.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good, clean = F.col("quality") == 1, F.coalesce(F.col("toxic"), F.lit(0)) == 0
    ratings = read_table(spark, folder, "labels").where("quality is not null").select(
        "doc_id", F.when(good & clean, 2).when(good, 1).otherwise(0).alias("grade"))
    scored = docs.select("doc_id", grade(docs, train(docs, ratings)).alias("_g")).select("doc_id", "_g.*")
    return scored.withColumn("kept", F.col("tail_probability") >= least)
