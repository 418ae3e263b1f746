"""Hidden Markov language model: trains on all training texts, scores every text exactly.

A text is a sequence of words and one end. A hidden state (a language, a
register, a kind of word) changes slowly along it. Each state makes every word
as likely as its smoothed share of all training words, times a factor for the
word's class; classes are hashes of words, so the model has a fixed size while
word counts cover an unlimited vocabulary.

Texts are encoded once, in blocks with a vocabulary of their own. Baum-Welch
runs over the blocks in parallel: each task sums its expected counts, Spark
adds them up by word class, and the next model is made from the totals. For
the scores each block gets its words' counts from the whole training set, and
the scaled forward recursion gives each text's exact likelihood.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.tables import read, run_once, stored
from tradeloom.llm.words import Words, text_slices

STATES = 8
CLASSES = 1 << 15
ROUNDS = 8
#: Longer texts are cut into pieces of so many words for training, never for scoring.
PIECE = 256
HELD_OUT = 1

_END = np.uint64(0x0123456789ABCDEF)
_BLOCK_BYTES = 16 << 20
#: So many words are laid out at a time, so that a task's memory does not follow from the size of a block.
_STEP_WORDS = 1 << 18
_BLOCKS = "block long, words array<long>, counts array<int>, tokens binary, doc_ids array<long>, lengths array<int>, held_out array<boolean>"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _blocks(batches):
    """Slices of texts in runs of about ``_BLOCK_BYTES``, however few rows come at once."""
    run, size = [], 0
    for batch in text_slices(batches):
        run.append(batch.select(["doc_id", "text"]))
        size += batch.column("text").nbytes
        if size >= _BLOCK_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def _encode(batches):
    task = TaskContext.get().partitionId()
    for number, run in enumerate(_blocks(batches)):
        vocabularies, parts, lengths = [np.array([_END])], [], []
        for batch in run:
            words = Words(batch["text"])
            known, places = np.unique(words.hashes, return_inverse=True)
            parts.append(np.insert(places + sum(map(len, vocabularies)), words.first[1:], 0).astype("<u4"))  # the end is the first of all
            vocabularies.append(known)
            lengths.append(np.diff(words.first) + 1)
        known, places = np.unique(np.concatenate(vocabularies), return_inverse=True)
        tokens, lengths = places.astype("<u4")[np.concatenate(parts)], np.concatenate(lengths)
        ids = pa.concat_arrays([batch["doc_id"] for batch in run])
        held = np.array([zlib.crc32(b"" if i is None else str(i).encode()) % 5 == HELD_OUT for i in ids.to_pylist()])
        counts = np.bincount(tokens[~np.repeat(held, lengths)], minlength=len(known))
        row = [(task << 32) + number, known.view(np.int64), counts, tokens.tobytes(), ids, lengths, held]
        schema = pa.schema([("block", pa.int64()), ("words", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("tokens", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("held_out", pa.list_(pa.bool_()))])
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)


def word_class(words: np.ndarray) -> np.ndarray:
    return (words.view(np.uint64) >> np.uint64(20)).astype(np.int64) & (CLASSES - 1)


class _Steps:
    """Sequences laid out step by step: first words of all, second words, and so on; longest first."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[self.order], lengths[self.order]
        longest = int(lengths[0]) if len(lengths) else 0
        self.active = np.searchsorted(-lengths, -np.arange(longest), side="left")
        self.edges = np.concatenate([[0], np.cumsum(self.active)])
        step = np.repeat(np.arange(longest), self.active)
        self.rank = np.arange(self.edges[-1]) - self.edges[:-1][step]
        self.index = starts[self.rank] + step


def parts_of(lengths: np.ndarray, words: int = _STEP_WORDS) -> list[np.ndarray]:
    """Positions of sequences that are laid out together: like lengths, and about ``words`` in all or one longer sequence."""
    order = np.argsort(-lengths, kind="stable")
    return np.split(order, np.flatnonzero(np.diff((np.cumsum(lengths[order]) - 1) // words)) + 1)


class HiddenMarkovModel:
    """First-state and transition probabilities, and each state's factor for each word class."""

    def __init__(self, first: np.ndarray, moves: np.ndarray, factors: np.ndarray):
        self.first, self.moves, self.factors = first, moves, factors

    @classmethod
    def initial(cls) -> HiddenMarkovModel:
        factors = np.exp(np.random.default_rng(3).normal(0, 0.5, (CLASSES, STATES)))
        stay = 0.98
        moves = np.full((STATES, STATES), (1 - stay) / (STATES - 1))
        np.fill_diagonal(moves, stay)
        return cls(np.full(STATES, 1 / STATES), moves, factors)

    def forward(self, steps: _Steps, emitted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities after each word, and the scale of each step (its likelihood given all before)."""
        states, scales = np.empty_like(emitted), np.empty(len(emitted), dtype=emitted.dtype)
        moves, now = self.moves.astype(emitted.dtype), None
        for a, b in zip(steps.edges[:-1].tolist(), steps.edges[1:].tolist()):
            now = (self.first.astype(emitted.dtype) if now is None else now[: b - a] @ moves) * emitted[a:b]
            scale = now.sum(axis=1)
            now /= scale[:, None]
            states[a:b], scales[a:b] = now, scale
        return states, scales

    def expected(self, steps: _Steps, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, of moves, and of each class by state (one Baum-Welch pass)."""
        observed = classes[steps.index]
        emitted = self.factors.astype(np.float32)[observed]
        states, scales = self.forward(steps, emitted)
        emitted /= scales[:, None]
        moves = np.zeros((STATES, STATES))
        transposed = self.moves.T.astype(np.float32)
        later = None
        for a, b in zip(steps.edges[-2::-1].tolist(), steps.edges[:0:-1].tolist()):
            after = np.ones((b - a, STATES), dtype=np.float32)
            if later is not None:
                moves += states[a : a + len(later)].T @ later
                after[: len(later)] = later @ transposed
            later = emitted[a:b] * after
            states[a:b] *= after
        totals = np.stack([np.bincount(observed, states[:, k], CLASSES) for k in range(STATES)], axis=1)
        return states[: steps.active[0]].sum(axis=0, dtype=np.float64), moves * self.moves, totals

    @classmethod
    def fitted(cls, first: np.ndarray, moves: np.ndarray, totals: np.ndarray, shares: np.ndarray) -> HiddenMarkovModel:
        """The next model; ``shares`` are the classes' shares of all words, which rare classes lean on."""
        weight = 5.0 * CLASSES / 100
        by_state = (totals + weight * shares[:, None]) / (totals.sum(axis=0) + weight)
        moves = moves + 0.1
        return cls((first + 1) / (first + 1).sum(), moves / moves.sum(axis=1, keepdims=True), by_state / np.maximum(shares, 1e-300)[:, None])


def _expected_counts(model: HiddenMarkovModel):
    """One row for each class a task has seen, and rows below zero for first states and moves."""

    def count(batches):
        first, moves, totals = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
        for batch in batches:
            for words, tokens, lengths, held in zip(batch["words"], batch["tokens"], batch["lengths"], batch["held_out"]):
                lengths = lengths.values.to_numpy().astype(np.int64)
                starts = np.cumsum(lengths) - lengths
                used = ~held.values.to_numpy(zero_copy_only=False)
                starts, lengths = starts[used], lengths[used]
                if not len(starts):
                    continue
                pieces = -(-lengths // PIECE)
                part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                cut = np.minimum(np.repeat(lengths, pieces) - part * PIECE, PIECE)
                classes = word_class(words.values.to_numpy())[np.frombuffer(tokens.as_buffer(), dtype="<u4")]
                starts = np.repeat(starts, pieces) + part * PIECE
                for own in parts_of(cut):
                    found = model.expected(_Steps(starts[own], cut[own]), classes)
                    first, moves, totals = first + found[0], moves + found[1], totals + found[2]
        seen = np.flatnonzero(totals.any(axis=1))
        keys = np.concatenate([[-1], np.arange(-2, -2 - STATES, -1), seen])
        rows = np.concatenate([first[None], moves, totals[seen]])
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), *(pa.array(rows[:, k].astype(np.float32)) for k in range(STATES))], names=["key", *(f"s{k}" for k in range(STATES))])

    return count


def train(blocks: DataFrame, shares: np.ndarray) -> HiddenMarkovModel:
    """Baum-Welch over all training texts; what comes back each round has one row for each word class."""
    model = HiddenMarkovModel.initial()
    columns = [f"s{k}" for k in range(STATES)]
    for _ in range(ROUNDS):
        counted = blocks.select("words", "tokens", "lengths", "held_out").mapInArrow(_expected_counts(model), "key int, " + ", ".join(f"{c} float" for c in columns))
        with run_once(blocks.sparkSession):
            summed = counted.groupBy("key").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
        keys, rows = summed["key"].to_numpy(), summed[columns].to_numpy(dtype=np.float64)
        totals = np.zeros((CLASSES, STATES))
        totals[keys[keys >= 0]] = rows[keys >= 0]
        rest = {int(k): r for k, r in zip(keys, rows) if k < 0}
        if not rest:
            break
        model = HiddenMarkovModel.fitted(rest[-1], np.stack([rest[-2 - k] for k in range(STATES)]), totals, shares)
    return model


def _score(model: HiddenMarkovModel, n_words: int, n_tokens: int):
    """Scores a block's texts, given the block and its words' counts in the training set."""

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        row = {c: block[c][0] for c in block.column_names}
        tokens = np.frombuffer(row["tokens"].as_buffer(), dtype="<u4")
        known = np.zeros(int(tokens.max()) + 1, dtype=np.int64)
        known[counts["place"].to_numpy()] = counts["count"].to_numpy()
        # A word that training never saw says nothing about the state.
        factors = np.ones((len(known), STATES))
        factors[counts["place"].to_numpy()] = model.factors[counts["class"].to_numpy()]
        lengths = row["lengths"].values.to_numpy().astype(np.int64)
        edges = np.concatenate([[0], np.cumsum(lengths)])
        base = np.log10((known + 0.5) / (n_tokens + 0.5 * (n_words + 1)))[tokens]
        base_scores = np.add.reduceat(base, edges[:-1])
        scores = base_scores.copy()
        for own in parts_of(lengths):
            steps = _Steps(edges[own], lengths[own])
            _, scales = model.forward(steps, factors[tokens[steps.index]])
            scores[own[steps.order]] += np.bincount(steps.rank, np.log10(scales), len(own))
        n_known = np.add.reduceat((known[tokens] > 0).astype(np.int64), edges[:-1])
        columns = [row["doc_ids"].values, row["held_out"].values, lengths, n_known, base_scores, scores]
        names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
        return pa.table({n: pa.array(c) if isinstance(c, np.ndarray) else c for n, c in zip(names, columns)})

    return score


def language_scores(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs(doc_id, text)``.

    ``base_score`` is the log10 probability of the text by smoothed word
    shares alone, ``score`` that of the whole model. Held-out texts are scored
    but never learned from. A null or empty text is only its end. A null id
    counts as empty text when folds are dealt. Repeated rows count and are
    scored each. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = stored(texts.mapInArrow(_encode, _BLOCKS), "encoded-texts")
    # A word has one row for each block, however often it occurs there.
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")).select("block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counts = stored(words.where("n > 0").groupBy("word").agg(F.sum("n").alias("count")), "word-counts")
    by_class = F.shiftrightunsigned("word", 20).bitwiseAND(F.lit(CLASSES - 1)).cast("int")
    sizes = counts.groupBy(by_class.alias("class")).agg(F.count("*").alias("words"), F.sum("count").alias("tokens")).toPandas()
    n_words, n_tokens = int(sizes["words"].sum()), int(sizes["tokens"].sum())
    shares = np.zeros(CLASSES)
    shares[sizes["class"].to_numpy(dtype=np.int64)] = sizes["tokens"] + 0.5 * sizes["words"]
    model = train(blocks, shares / max(shares.sum(), 1))
    of_blocks = words.join(counts, "word").select(F.col("block").alias("of_block"), "place", "count", by_class.alias("class"))
    scored = blocks.drop("words", "counts").groupBy("block").cogroup(of_blocks.groupBy("of_block")).applyInArrow(_score(model, n_words, n_tokens), _SCORES)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of the ``documents`` table."""
    return language_scores(read(spark, root, "documents"))
