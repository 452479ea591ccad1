"""A quality score for documents, learnt from pairs of a good and a poor document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.sources.tables import read_table

KEEP_SCORE = 0.7

# Which kind each byte of UTF-8 belongs to; the share of each kind is a feature.
KINDS = ["lower", "upper", "digit", "space", "newline", "stop", "symbol", "other"]
BYTE_KIND = np.array([
    KINDS.index("newline" if c == "\n" else "space" if c.isspace() else "digit" if c.isdigit() else "upper" if c.isupper()
                else "lower" if c.islower() else "stop" if c in ".,;:'\"()-?" else "symbol" if " " < c < "\x7f" else "other")
    for c in map(chr, range(256))], dtype=np.uint8)
BYTE_KIND[128:] = KINDS.index("other")

FEATURES = [*KINDS, "words", "word length", "distinct words", "most common word", "words per stop", "repeated pairs", "symbol words"]


def features(text: str | None) -> np.ndarray:
    """What a text looks like, as ``FEATURES``: shares of kinds of characters, and how words vary and repeat."""
    data = (text or "").encode()
    shares = np.bincount(BYTE_KIND[np.frombuffer(data, dtype=np.uint8)], minlength=len(KINDS)) / max(1, len(data))
    words = data.split()
    n = len(words)
    if not n:
        return np.r_[shares, np.zeros(len(FEATURES) - len(KINDS))]
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=n)
    _, counts = np.unique(hashes, return_counts=True)
    pairs = np.unique(hashes[1:] * 31 + hashes[:-1]) if n > 1 else hashes
    stops = data.count(b".") + data.count(b"!") + data.count(b"?")
    spread = np.log(n + 1)
    return np.r_[shares, spread, np.log(len(data) / n), np.log(len(counts)) / spread, counts.max() / n,
                 np.log((n + 1) / (stops + 1)), 1 - len(pairs) / max(1, n - 1),
                 sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n]


def _shaped(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardised features and, so that a middle value can be best, how far each is from the centre."""
    z = np.clip((x - centre) / scale, -6, 6)
    return np.concatenate([z, np.abs(z), np.maximum(z - 1.5, 0), np.maximum(-z - 1.5, 0)], axis=-1)


@dataclass
class PairwiseRanker:
    """A linear score: of two documents the one with the greater score is likelier to be the better one."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float  # the raw score, a quantile of those learnt from, from which on a document is kept

    @classmethod
    def fit(cls, x: np.ndarray, good: np.ndarray, pairs: int = 20_000, rounds: int = 300, ridge: float = 1e-3,
            seed: int = 1) -> PairwiseRanker:
        """Bradley-Terry: the chance that i is preferred to j is the logistic function of their scores' difference.

        Without labels of both kinds nothing can be learnt, and every score is the same.
        """
        centre = np.median(x, axis=0) if len(x) else np.zeros(len(FEATURES))
        scale = np.maximum(x.std(axis=0), 1e-6) if len(x) else np.ones(len(FEATURES))
        shaped = _shaped(x, centre, scale)
        weights = np.zeros(4 * len(centre))
        if not len(x) or good.all() or not good.any():
            return cls(centre, scale, weights, 0.0)
        draw = np.random.default_rng(seed)
        difference = shaped[draw.choice(np.flatnonzero(good), pairs)] - shaped[draw.choice(np.flatnonzero(~good), pairs)]
        for _ in range(rounds):  # Newton's steps with a damped Hessian; the loss is convex
            chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
            gradient = difference.T @ (1 - chance) / pairs - ridge * weights
            curve = (difference * (chance * (1 - chance))[:, None]).T @ difference / pairs + ridge * np.eye(len(weights))
            step = np.linalg.solve(curve, gradient)
            weights = weights + step
            if np.abs(step).max() < 1e-6:
                break
        raw = shaped @ weights
        levels = np.quantile(raw, np.linspace(0, 1, 401))
        right = np.array([((raw >= level) == good).mean() for level in levels])
        best = np.flatnonzero(right == right.max())
        return cls(centre, scale, weights, float(levels[best].mean()))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, with ``KEEP_SCORE`` at the threshold."""
        raw = _shaped(x, self.centre, self.scale) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)) * (1 / KEEP_SCORE - 1))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features(t.as_py()) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["good"], pa.array(found, type=pa.list_(pa.float64()))], ["good", "x"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> PairwiseRanker:
    """Fit on at most ``sample`` labelled documents, those with the smallest hashed ids.

    A document that is labelled more than once is good if at least half its labels say so.
    Rows without an id or a label teach nothing.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good").mapInArrow(
        _feature_rows, "good boolean, x array<double>").collect()
    return PairwiseRanker.fit(np.array([r.x for r in rows]).reshape(len(rows), len(FEATURES)), np.array([r.good for r in rows], dtype=bool))


def quality_scores(docs: DataFrame, model: PairwiseRanker) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1; empty and null texts too) in place of any column of that name."""

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        found = np.array([features(t) for t in texts]).reshape(len(texts), len(FEATURES))
        return pd.Series(model.score(found))

    return docs.withColumn("quality_score", score("text"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score of at least 0.7 under a model learnt from ``labels``."""
    scored = quality_scores(docs.select("text", F.struct(*[docs[c] for c in docs.columns]).alias("row")), learn_quality(docs, labels))
    return scored.where(F.col("quality_score") >= KEEP_SCORE).select("row.*")


def _held_out() -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``, learnt from three quarters of the labels; the rest is held out to test it."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = quality_scores(docs.select("doc_id", "text"), learn_quality(docs, labels.where(~_held_out())))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"))
