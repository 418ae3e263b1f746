"""Hard negatives: rows of another label that score close to an anchor's positives.

Vectors are scaled to integers, so scores are exact inner products. They are
computed as a residue number system: one float32 matrix product for each of
several small primes, whose sums stay below 2**24 and so are exact, and the
Chinese remainder theorem, which restores the signed score from the residues.

Vectors are stored in blocks, and each block of anchors meets each block of
rows: first for the positives, then for the rows whose scores lie in the
windows that the positives' scores open. Every pair of blocks only passes on
its best rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm.tables import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LOWEST, HIGHEST = 30, 90  # percent of the positive's score

_EXACT = 1 << 24  # float32 holds all integers up to here
_LARGEST_SQUARE = 1 << 56  # so 100 times a score still fits 64 bits
_INNER = 4096  # components multiplied at a time
_ANCHORS = 128  # anchors scored at a time

_WINDOW = "array<struct<other_id: long, score: long>>"
_BLOCK = f"size int, ids array<long>, labels array<long>, windows array<{_WINDOW}>, vectors binary"
_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"
_IDS = pa.list_(pa.int64())
_WINDOWS = pa.list_(pa.list_(pa.struct([("other_id", pa.int64()), ("score", pa.int64())])))


def moduli(size: int, largest: int) -> list[int]:
    """Odd primes for vectors of ``size`` whose scores lie within ``largest`` of zero.

    Residues lie within half a prime of zero, so that ``size`` products of two
    of them add up to at most 2**24; the primes' product exceeds the range of scores.
    """
    limit = 2 * int((_EXACT / max(1, min(size, _INNER))) ** 0.5)
    found, product, candidate = [], 1, limit - 1 | 1
    while product <= 2 * largest:
        if all(candidate % d for d in range(3, int(candidate**0.5) + 1, 2)):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def _residues(x: np.ndarray, prime: int) -> np.ndarray:
    """The residues next to zero."""
    half = prime // 2
    return (x + half) % prime - half


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the integer rows of ``a`` and ``b``, each below 2**62."""
    length = lambda m: float(np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0.0)))
    primes = moduli(a.shape[1], int(length(a) * length(b) * 1.001) + 1)
    score = np.zeros((len(a), len(b)), dtype=np.int64)
    digits: list[np.ndarray] = []
    with np.errstate(over="ignore"):  # only the final sum has to fit 64 bits
        weight = 1
        for k, prime in enumerate(primes):
            left, right = (_residues(m, prime).astype(np.float32) for m in (a, b))
            rest = np.zeros(score.shape, dtype=np.int64)
            for at in range(0, a.shape[1], _INNER):
                rest += (left[:, at : at + _INNER] @ right[:, at : at + _INNER].T).astype(np.int64)
            # The score in mixed radix: its next digit makes it agree modulo this prime, too.
            known, place = np.zeros_like(rest), 1
            for digit, earlier in zip(digits, primes):
                known = (known + digit * place) % prime
                place = place * earlier % prime
            digits.append(_residues((rest - known) % prime * pow(place, -1, prime), prime))
            score += digits[k] * np.int64(weight if weight < 1 << 63 else weight - (1 << 64))
            weight = weight * prime % (1 << 64)
    return score


def _pack(batches):
    """One row for each batch and vector size, with all its vectors in one buffer."""
    for batch in batches:
        vectors = batch["vector"]
        values, starts = vectors.values.to_numpy(), vectors.offsets.to_numpy()[:-1]
        sizes = np.diff(vectors.offsets.to_numpy())
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            data = values[starts[own][:, None] + np.arange(size)].astype("<i8").tobytes()
            lists = [pa.array([batch[name].take(own).to_pylist()], t) for name, t in (("vec_id", _IDS), ("label", _IDS), ("windows", _WINDOWS))]
            yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *lists, pa.array([data], pa.binary())], names=["size", "ids", "labels", "windows", "vectors"])


def _first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores, smaller ids first among equals."""
    near = np.arange(len(scores))
    if len(scores) > n:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    return near[np.lexsort((ids[near], -scores[near]))[:n]]


def _scored(find):
    """Applies ``find`` to every block pair of equal vector size, for a few anchors at a time."""

    def side(batch, i: int, name: str):
        ids, labels = (batch[f"{name}_{c}"][i].values.to_numpy() for c in ("ids", "labels"))
        return ids, labels, np.frombuffer(batch[f"{name}_vectors"][i].as_buffer(), dtype="<i8").reshape(len(ids), -1)

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                if batch["a_size"][i] != batch["b_size"][i]:
                    continue
                ids, labels, anchors = side(batch, i, "a")
                windows = batch["a_windows"][i].as_py()
                others = side(batch, i, "b")
                order = np.argsort(labels, kind="stable")
                for at in range(0, len(ids), _ANCHORS):
                    part = order[at : at + _ANCHORS]
                    rows = list(find(ids[part], labels[part], anchors[part], [windows[k] for k in part], *others))
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], names=["anchor_id", "positive_id", "positive_score", "other_id", "score"])

    return run


def _positives(n: int):
    """For each anchor, the ``n`` best other rows of its label."""

    def find(ids, labels, anchors, _, others, of, vectors):
        for label in np.unique(labels):
            own, same = labels == label, of == label
            for anchor, scores in zip(ids[own].tolist(), exact_scores(anchors[own], vectors[same])):
                other = others[same] != anchor
                names, scores = others[same][other], scores[other]
                yield from ((anchor, None, None, int(names[k]), int(scores[k])) for k in _first(scores, names, n))

    return find


def _negatives(n: int, lowest: int, highest: int):
    """For each anchor and positive, the ``n`` best rows of other labels within the positive's window."""

    def find(ids, labels, anchors, windows, others, of, vectors):
        for anchor, label, scores, own in zip(ids.tolist(), labels, exact_scores(anchors, vectors), windows):
            foreign = of != label
            names, scores = others[foreign], scores[foreign]
            for w in own:
                inside = (100 * scores >= lowest * w["score"]) & (100 * scores <= highest * w["score"])
                of_window, found = names[inside], scores[inside]
                yield from ((anchor, w["other_id"], w["score"], int(of_window[k]), int(found[k])) for k in _first(found, of_window, n))

    return find


def _block_pairs(anchors: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every block of anchors beside every block of rows."""
    packed = stored(anchors.mapInArrow(_pack, _BLOCK), "anchor-blocks")
    return blocks.select(*[F.col(c).alias(f"b_{c}") for c in blocks.columns]).crossJoin(packed.select(*[F.col(c).alias(f"a_{c}") for c in packed.columns]))


def _best(found: DataFrame, by: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` from ``vectors(vec_id, embedding, label)``.

    Components become ``floor(256 * x)`` and a score is the inner product. An
    anchor's positives are the best ``positives`` other rows of its label; its
    negatives for each of them are the best ``negatives`` rows of other labels
    that score from ``lowest`` to ``highest`` percent of the positive. Ties go
    to the smaller id.

    ``is_anchor`` chooses the anchors by ``vec_id``. Rows without id, label or
    vector, with null or non-finite components, or so large that a score might
    not fit 64 bits take no part, and only vectors of equal size are compared.
    Of rows with one id, the least by label and vector is used. An anchor
    without a positive, or a positive without a negative, gives no row. Other
    columns are ignored.
    """
    x = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), x.alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    square = F.aggregate("x", F.lit(0.0), lambda s, v: s + (F.abs(v) * SCALE + 1) * (F.abs(v) * SCALE + 1))
    usable = F.when(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite, square < float(_LARGEST_SQUARE))
    scaled = rows.where(usable).select("vec_id", "label", F.transform("x", lambda v: F.floor(v * SCALE)).alias("vector"))
    one_each = scaled.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.*")
    integers = stored(one_each.withColumn("windows", F.lit(None).cast(_WINDOW)), "integer-vectors")
    blocks = stored(integers.mapInArrow(_pack, _BLOCK).drop("windows"), "vector-blocks")

    anchors = integers.where(is_anchor)
    found = _block_pairs(anchors, blocks).mapInArrow(_scored(_positives(positives)), _FOUND)
    windows = _best(found, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("other_id", "score")).alias("windows"))
    found = _block_pairs(anchors.drop("windows").join(windows, "vec_id"), blocks).mapInArrow(_scored(_negatives(negatives, lowest, highest)), _FOUND)
    chosen = _best(found, ["anchor_id", "positive_id"], negatives)
    return chosen.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
