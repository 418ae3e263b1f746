"""Toxicity: a factorization machine over hashed terms.

Each term has a weight and a short vector. A text's score adds the weights of
its distinct terms and the products of the vectors of all their pairs, so that
an insult together with the mention of a group can count for more than both
apart. The pairs cost no more than the terms: their sum is half the squared
sum of the vectors less the sum of their squares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.tables import fold, read
from tradeloom.llm.words import NOT_ALNUM, Words, mix, text_slices

#: At most so many labelled documents, chosen by a hash of their id, are used to fit.
MAX_LABELLED = 20_000
TERMS = 1 << 18
FACTORS = 4
#: Terms are used if the chi-square statistic of term and label reaches this (a chance of about 1 in 10,000).
MIN_CHI_SQUARE = 15.0
PREFIX_BYTES = 4


def distinct_terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed terms, and where each text's begin; ``known`` flags those to keep.

    A word gives two terms, itself and its first letters, which inflected and
    compound forms of an insult share.
    """
    pairs = []
    for kind, prefix in enumerate((None, PREFIX_BYTES)):
        words = Words(texts, NOT_ALNUM, prefix)
        terms = (mix(words.hashes + np.uint64(kind)) & np.uint64(TERMS - 1)).astype(np.int64)
        docs = np.repeat(np.arange(len(texts)), np.diff(words.first))
        if known is not None:
            kept = known[terms]
            terms, docs = terms[kept], docs[kept]
        pairs.append(docs * TERMS + terms)
    pairs = np.unique(np.concatenate(pairs))
    return pairs % TERMS, np.searchsorted(pairs, np.arange(len(texts) + 1) * TERMS)


def telling_terms(terms: np.ndarray, first: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Flags the terms that occur more, or less, often in texts of one label than chance explains."""
    total, toxic = len(labels), float(labels.sum())
    seen = np.bincount(terms, minlength=TERMS).astype(np.float64)
    both = np.bincount(terms, np.repeat(labels, np.diff(first)), TERMS)
    spread = seen * (total - seen) * toxic * (total - toxic)
    return total * (both * total - seen * toxic) ** 2 >= MIN_CHI_SQUARE * np.maximum(spread, 1)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's terms."""
    running = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)])
    return running[first[1:]] - running[first[:-1]]


class FactorizationMachine:
    """Weights and vectors of ``terms``, fitted by Adam on the logistic loss."""

    def __init__(self, factors: int = FACTORS, epochs: int = 12, batch: int = 500, rate: float = 0.02, decay: float = 2e-3):
        self.factors, self.epochs, self.batch, self.rate, self.decay = factors, epochs, batch, rate, decay

    def fit(self, terms: np.ndarray, first: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
        often = telling_terms(terms, first, labels)
        self.known = often
        self.place = np.cumsum(often) - 1
        rng = np.random.default_rng(5)
        size = int(often.sum())
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.bias = float(np.log(share / (1 - share)))
        # Column 0 holds the weights, the others the vectors.
        self.table = np.concatenate([np.zeros((size, 1)), rng.normal(0, 0.01, (size, self.factors))], axis=1)
        if not size or len(np.unique(labels)) < 2:
            return self
        mean, square, step = np.zeros_like(self.table), np.zeros_like(self.table), 0
        kept = often[terms]
        first = np.concatenate([[0], np.cumsum(kept)])[first]
        terms = self.place[terms[kept]]
        counts = np.diff(first)
        for _ in range(self.epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), self.batch):
                rows = order[at : at + self.batch]
                n = counts[rows]
                edges = np.concatenate([[0], np.cumsum(n)])
                own = terms[np.arange(edges[-1]) - np.repeat(edges[:-1], n) + np.repeat(first[:-1][rows], n)]
                values = self.table[own]
                odds, sums = self._odds(values, edges)
                error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[rows]) / len(rows)
                each = np.repeat(error, n)
                gradient = self.decay * self.table / self.batch
                gradient[:, 0] += np.bincount(own, each, size)
                for f in range(1, self.factors + 1):
                    gradient[:, f] += np.bincount(own, each * (np.repeat(sums[:, f], n) - values[:, f]), size)
                step += 1
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                self.table -= self.rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                self.bias -= self.rate * float(error.sum())
        return self

    def _odds(self, values: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = _sums(values, edges)
        squares = _sums(values[:, 1:] ** 2, edges)
        return self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1), sums

    def score(self, texts: pa.Array) -> np.ndarray:
        terms, first = distinct_terms(texts, self.known)
        odds, _ = self._odds(self.table[self.place[terms]], first)
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _terms(batches):
    for batch in text_slices(batches):
        terms, first = distinct_terms(batch["text"])
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(terms, pa.int32()))
        yield pa.RecordBatch.from_arrays([batch["label"], lists], names=["label", "terms"])


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text)``.

    Learns from ``labels(doc_id, toxic)`` outside the held-out fold, from at
    most ``MAX_LABELLED`` documents; null labels and ids are left out. Null
    and empty texts have no terms and get the share of toxic documents.
    Repeated rows are scored alike. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("label")).where("label in (0, 1)").where(fold() != 0)
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_LABELLED)
    # The sample has a fixed bound, so sending it to every task is safe.
    fitted = texts.join(F.broadcast(sample), "doc_id").select("label", "text").mapInArrow(_terms, "label int, terms array<int>").toArrow().combine_chunks()
    lists = fitted["terms"].combine_chunks()
    sizes = lists.value_lengths().to_numpy() if len(lists) else np.zeros(0, dtype=np.int64)
    terms = lists.flatten().to_numpy().astype(np.int64)
    model = FactorizationMachine().fit(terms, np.concatenate([[0], np.cumsum(sizes)]), fitted["label"].to_numpy())

    def score(batches):
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(batch["text"]))], names=["doc_id", "score"])

    scored = texts.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of the ``documents`` table."""
    return toxicity_scores(read(spark, root, "documents"), read(spark, root, "labels"))
