"""Quality classifier: a regularised quadratic discriminant over text statistics.

Each text becomes a dozen transformed statistics of its characters and words.
Both classes are described by a mean and a covariance, shrunk towards the
common covariance and towards a sphere so that it can always be inverted. A
text's score is the probability of class 1 from the difference between the
two log densities; each takes a Mahalanobis distance through the inverse of a
Cholesky factor that is computed once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.tables import fold, read, stored
from tradeloom.llm.words import Words, text_slices

#: At most so many labelled documents, chosen by a hash of their id, are used to fit.
MAX_LABELLED = 50_000
KEEP_FROM = 0.3
TO_COMMON, TO_SPHERE = 0.2, 0.02

_KINDS = {
    "upper": [c for c in range(256) if 65 <= c <= 90],
    "digit": [c for c in range(256) if 48 <= c <= 57],
    "stop": [ord(c) for c in ".,;:?'\"-()"],
    "symbol": [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:?'\"-()"],
    "line": [10],
}
_STATS = ["words", "word_length", "length_spread", "distinct", "repeated", *_KINDS]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; texts without words are all zeros."""
    words = Words(texts)
    first, counts = words.first, np.diff(words.first)
    bounds = words.bounds
    out = np.zeros((len(texts), len(_STATS)))
    if not len(words.hashes):
        return out

    def per_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
        return sums[edges[1:]] - sums[edges[:-1]]

    n = np.maximum(counts, 1)
    lengths = (words.ends - words.starts).astype(np.float64)
    mean = per_text(lengths, first) / n
    spread = np.sqrt(np.maximum(per_text(lengths**2, first) / n - mean**2, 0))
    again = np.zeros(len(words.hashes), dtype=bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[first[:-1][counts > 0]] = False
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(first[:-1], first[1:])])
    # A longer text repeats more words; the exponent makes the share comparable.
    columns = [np.log1p(counts), np.log1p(mean), np.log1p(spread), np.log1p(distinct) / np.log1p(n), np.sqrt(per_text(again, first) / n)]
    data = words.data[bounds[0] : bounds[-1]]
    edges, size = bounds - bounds[0], np.maximum(np.diff(bounds), 1)
    for kind in _KINDS.values():
        flags = np.zeros(256, dtype=bool)
        flags[kind] = True
        columns.append(np.sqrt(per_text(flags[data], edges) / size))
    out[:] = np.stack(columns, axis=1)
    out[counts == 0] = 0
    return out


class QuadraticDiscriminant:
    """Two shrunk Gaussians; ``score`` gives the probability of class 1."""

    def __init__(self, stats: np.ndarray, labels: np.ndarray):
        self.prior = (float((labels == 1).sum()) + 1) / (len(labels) + 2)
        self.classes = []
        parts = [stats[labels == k] for k in (0, 1)]
        if min(map(len, parts)) < 2:
            return
        self.shift, self.scale = stats.mean(axis=0), stats.std(axis=0) + 1e-3
        parts = [(p - self.shift) / self.scale for p in parts]
        common = sum(np.cov(p.T) * len(p) for p in parts) / len(stats)
        for p in parts:
            own = (1 - TO_COMMON) * np.cov(p.T) + TO_COMMON * common
            own = (1 - TO_SPHERE) * own + TO_SPHERE * max(np.trace(own) / len(own), 1e-3) * np.eye(len(own))
            factor = np.linalg.cholesky(own)
            self.classes.append((p.mean(axis=0), np.linalg.inv(factor), 2 * np.log(np.diag(factor)).sum()))

    def score(self, stats: np.ndarray) -> np.ndarray:
        odds = np.full(len(stats), np.log(self.prior / (1 - self.prior)))
        for sign, (mean, inverse, log_det) in zip((-1, 1), self.classes):
            distance = (((stats - self.shift) / self.scale - mean) @ inverse.T) ** 2
            odds -= sign * 0.5 * (distance.sum(axis=1) + log_det)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _statistics(batches):
    for batch in text_slices(batches):
        stats = text_statistics(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(stats), pa.list_(pa.float64()))], names=["doc_id", "stats"])


def _all_statistics(docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(texts.mapInArrow(_statistics, "doc_id long, stats array<double>"), "text-statistics")


def fit(stats: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """The discriminant of ``stats(doc_id, stats)`` by ``labels(doc_id, quality)`` outside the held-out fold."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label")).where("label in (0, 1)").where(fold() != 0)
    sample = stats.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_LABELLED).select("stats", "label").toPandas()
    return QuadraticDiscriminant(np.array(sample["stats"].tolist()).reshape(-1, len(_STATS)), sample["label"].to_numpy())


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text)``.

    Learns from ``labels(doc_id, quality)`` outside the held-out fold, from at
    most ``MAX_LABELLED`` documents; null labels and ids are left out. Null
    texts count as empty. With fewer than two documents of either class every
    text gets the share of class 1. Repeated rows are scored alike. Other
    columns are ignored.
    """
    stats = _all_statistics(docs)
    model = fit(stats, labels)

    def score(batches):
        for batch in batches:
            rows = batch["stats"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(_STATS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(rows), pa.float64())], names=["doc_id", "score"])

    scored = stats.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the ``documents`` table."""
    return quality_scores(read(spark, root, "documents"), read(spark, root, "labels"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text the classifier rejects."""
    model = fit(_all_statistics(docs), labels)

    def keep(batches):
        for batch in text_slices(batches):
            yield batch.filter(pa.array(model.score(text_statistics(batch["text"])) >= KEEP_FROM))

    return docs.mapInArrow(keep, docs.schema)
