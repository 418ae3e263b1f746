"""Repeated passages: finds and removes word sequences that earlier documents already hold.

A compact window stands for all sequences of a text that contain one position
and have their least shingle hash there. Splitting a text at its least hash,
and each part again, gives all its windows that are at least a passage wide:
the upper nodes of the Cartesian tree over its hashes, about two per passage
length. Two texts that share a passage have windows with the same hash there,
so grouping windows by hash finds them for any length and position.

Every window is compared with the first document that has its hash, shingle by
shingle, which gives the exact passage and its similarity. That document may
share no more than a frequent line. Then the others of its group are grouped
again by the shingles around that line which the first document lacks, and
compared with the first of their new group. Documents that have only the line
in common part at once, so the work doesn't grow with the square of their
number. Small groups are compared completely instead; what counts as small
doubles each time, so that few rounds are needed until no group is left.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.idsets import may_contain
from tradeloom.llm.tables import read, stored
from tradeloom.llm.words import Words, mix, text_slices

SHINGLE_WORDS = 5
MIN_WORDS = 50
THRESHOLD = 0.75
HASHES = 4

_WIDTH = MIN_WORDS - SHINGLE_WORDS + 1
_FACTORS = np.random.default_rng(23).integers(1, 2**63, size=HASHES, dtype=np.uint64) | np.uint64(1)
_NONE = np.uint64(2**64 - 1)
_WINDOWS = "window_hash long, doc_id long, low int, high int"
_COMPARED = "doc_id long, start_word int, end_word int, source_doc_id long, similarity double, window_hash long, is_open boolean"
_COMPARED_TYPES = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.float64(), pa.int64(), pa.bool_())


def _least(hashes: np.ndarray, low: int, high: int) -> int:
    """Where the window ``[low, high)`` has its least hash."""
    least = low + int(hashes[low:high].argmin())
    if least - low < 8 or high - least < 9:  # among equal hashes one near the middle keeps the tree flat
        middle = (low + high) // 2
        near = middle + int(hashes[middle : middle + 64].argmin())
        if near < high and hashes[near] == hashes[least]:
            return near
    return least


def compact_windows(hashes: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """``(low, least, high)`` of every window of at least ``width`` positions; ``high`` is exclusive."""
    found, stack = [], [(0, len(hashes))] if len(hashes) >= width else []
    while stack:
        low, high = stack.pop()
        least = _least(hashes, low, high)
        found.append((low, least, high))
        if least - low >= width:
            stack.append((low, least))
        if high - least > width:
            stack.append((least + 1, high))
    return found


def _of_runs(values: np.ndarray, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of every run of ``_WIDTH`` values."""
    size = 1
    while size < _WIDTH:
        step = min(size, _WIDTH - size)
        values = choose(values[:-step], values[step:])
        size += step
    return values


def _runs_inside(first: np.ndarray) -> np.ndarray:
    """Which runs of ``_WIDTH`` positions lie in one text; text ``d`` begins at ``first[d]``."""
    ends = np.repeat(first[1:], np.diff(first))
    return np.arange(_WIDTH, len(ends) + 1) <= ends[: max(0, len(ends) - _WIDTH + 1)]


def _least_of_runs(hashes: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Positions that have the least hash of any of the chosen ``runs``."""
    if not runs.any():
        return np.zeros(0, dtype=np.int64)
    padded = np.zeros(len(hashes) + _WIDTH - 1, dtype=np.uint64)
    padded[_WIDTH - 1 : len(hashes)] = np.where(runs, _of_runs(hashes, np.minimum), 0)
    return np.flatnonzero(hashes == _of_runs(padded, np.maximum))


def all_windows(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``compact_windows`` of many texts at once: text, low, least, high."""
    at = _least_of_runs(hashes, _runs_inside(first))
    text = np.searchsorted(first, at, side="right") - 1
    ranks = np.argsort(hashes[at], kind="stable")
    equal = (np.diff(hashes[at][ranks]) == 0) & (np.diff(text[ranks]) == 0)
    tied = np.unique(text[ranks[1:][equal]])  # texts where a least hash recurs are split one by one
    own = ~np.isin(text, tied)
    at, text = at[own], text[own]

    # A window reaches to the next smaller hash on either side; a zero stands between two texts.
    places, sizes = np.concatenate([first, at]), np.concatenate([np.zeros(len(first), np.uint64), hashes[at]])
    order = np.argsort(places, kind="stable")
    places, sizes = places[order], sizes[order]
    windows, bounds = np.flatnonzero(sizes), []
    for step in (-1, 1):
        near, left = np.arange(len(sizes)) + step, windows
        while len(left):
            left = left[sizes[near[left]] > sizes[left]]
            near[left] = near[near[left]]
        bounds.append(near[windows])
    low = places[bounds[0]] + (sizes[bounds[0]] > 0) - first[text]
    found = [np.stack([text, low, at - first[text], places[bounds[1]] - first[text]])]
    for d in tied.tolist():
        split = np.array(compact_windows(hashes[first[d] : first[d + 1]], _WIDTH), dtype=np.int64).T
        found.append(np.vstack([np.full(split.shape[1], d), split]))
    text, low, least, high = np.concatenate(found, axis=1)
    return text, low, least, high


def _windows(batches):
    for batch in text_slices(batches):
        values, first = Words(batch["text"]).shingles(SHINGLE_WORDS)
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for factor in _FACTORS:
            hashes = values * factor
            text, low, least, high = all_windows(hashes, first)
            keys = mix(hashes[first[text] + least])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(ids[text], pa.int64()), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))],
                names=["window_hash", "doc_id", "low", "high"],
            )


def covered(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches that overlapping or adjoining spans cover together."""
    found: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if found and low <= found[-1][1]:
            found[-1] = (found[-1][0], max(found[-1][1], high))
        else:
            found.append((low, high))
    return found


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def run_hashes(values: np.ndarray, width: int = _WIDTH) -> np.ndarray:
    """A hash of every run of ``width`` values."""
    if len(values) < width:
        return values[:0]
    out, size = values, 1
    while size < width:
        step = min(size, width - size)
        out = mix(out[:-step] * _FACTORS[0] + out[step:])
        size += step
    return out


def _stretches_of(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags, [0]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _grown(same: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of at least a passage, grown over gaps while enough of their shingles are repeated.

    Either side must be as long as the gap, so that a few shingles by chance don't extend a passage.
    """
    price = 2 * THRESHOLD / (1 - THRESHOLD)  # repeated shingles that outweigh one that isn't
    runs: list[list[float]] = []  # start, end, repeated shingles less the price of the others
    for a, b in _stretches_of(same):
        runs.append([a, b, b - a])
        i, short, worth = len(runs) - 2, 0, 0.0  # between run i and the last one: length and worth of shorter runs
        while i >= 0:
            (low, middle, one), (after, high, two) = runs[i], runs[-1]
            gap = after - middle - short
            if gap > high - after:
                break
            if gap <= middle - low and gap * price <= one + worth + two:
                runs[i:] = [[low, high, one + worth + two - gap * price]]
                short, worth = 0, 0.0
            else:
                short, worth = short + middle - low, worth + one
            i -= 1
    return [(a, b) for a, b, _ in runs if b - a >= _WIDTH]


def places_in(values: np.ndarray, source: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Where ``source``, which ``order`` sorts, first has each of ``values``; -1 where it hasn't."""
    ranked = source[order]
    at = np.minimum(np.searchsorted(ranked, values), len(ranked) - 1)
    return np.where(ranked[at] == values, order[at], -1)


def shared_passages(values: np.ndarray, source: np.ndarray, places: np.ndarray | None = None) -> list[tuple[int, int, float]]:
    """Passages of ``values`` that ``source`` repeats: first word, end word, similarity.

    A passage grows over gaps as long as its share of repeated shingles stays
    high enough for the threshold; its similarity is then the Jaccard
    similarity with the part of ``source`` that it repeats. Where that is too
    low, the passage may join several that lie apart in ``source``; each is
    then judged alone. Exact repeats are always found. ``places`` are those of
    ``places_in``, where they are known already.
    """
    places = places_in(values, source, np.argsort(source, kind="stable")) if places is None else places
    same = places >= 0
    if np.count_nonzero(same) < THRESHOLD * _WIDTH:
        return []  # even one passage repeats more shingles

    def similarity(a: int, b: int, here: np.ndarray) -> float:
        own, there = np.unique(values[a:b]), places[here]
        shift = there - here
        aligned = np.abs(shift - np.sort(shift)[len(shift) // 2]) <= (b - a) // 8  # leaves out shingles that recur elsewhere
        return max(_jaccard(own, np.unique(source[t.min() : t.max() + 1])) for t in (there, there[aligned]))

    found = []
    for a, b in _grown(same):
        here = a + np.flatnonzero(same[a:b])
        x = similarity(a, b, here)
        if x >= THRESHOLD:
            found.append((a, b, x))
            continue
        shift = places[here] - here
        ranks = np.argsort(shift, kind="stable")
        for part in np.split(here[ranks], np.flatnonzero(np.diff(shift[ranks]) > SHINGLE_WORDS) + 1):
            if len(part) >= THRESHOLD * _WIDTH:
                own = np.zeros(len(values), dtype=bool)
                own[part] = True
                for c, d in _grown(own):
                    x = similarity(c, d, c + np.flatnonzero(own[c:d]))
                    if x >= THRESHOLD:
                        found.append((c, d, x))

    def is_new(a: int, b: int) -> bool:
        return not any(c <= a and b <= d for c, d, _ in found)

    if any(b - a >= _WIDTH and is_new(a, b) for a, b in _stretches_of(same)):
        exact = [(a, b + _WIDTH - 1) for a, b in _stretches_of(np.isin(run_hashes(values), run_hashes(source)))]
        found.extend([(a, b, 1.0) for a, b in exact if is_new(a, b)])
    return [(a, b + SHINGLE_WORDS - 1, x) for a, b, x in found]


def _distinct(texts: pa.Array) -> tuple[pa.Array, list[int]]:
    """The distinct texts, and which of them each row has: a join repeats a text for each of its partners."""
    encoded = texts.fill_null("").dictionary_encode()
    return encoded.dictionary, encoded.indices.to_pylist()


def _stretches(batches):
    """Cuts out of each text the stretches that its windows cover, one row for each source and stretch."""
    for batch in text_slices(batches):
        words = Words(batch["text"])
        rows = []
        for d, (doc, windows) in enumerate(zip(batch["doc_id"].to_pylist(), batch["windows"])):
            first, n = int(words.first[d]), int(words.first[d + 1] - words.first[d])
            spans = defaultdict(list)
            unfinished = set()
            for source, low, high, more in zip(*(windows.values.field(i).to_pylist() for i in range(4))):
                spans[source].append((low, high))
                if more:
                    unfinished.add(source)
            for source, own in spans.items():
                for low, high in covered(own):
                    last = min(high + SHINGLE_WORDS - 1, n)
                    if last - low >= MIN_WORDS:
                        part = words.data[words.starts[first + low] : words.ends[first + last - 1]]
                        rows.append((doc, source, low, part.tobytes().decode(), source in unfinished))
        columns = list(zip(*rows)) if rows else [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "source_doc_id", "low", "text", "has_more"])


def _beside(values: np.ndarray, first: np.ndarray, shared: np.ndarray, copied: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last positions and hashes by which texts are grouped again: what they hold beside the shingles ``shared`` with their source.

    These are the least other shingles of each run that holds a shared one.
    Runs that the source has completely, but not ``copied`` in one piece, differ
    in how their shingles are put together: there the least ones of all hash
    functions count as one.
    """
    inside = _runs_inside(first)
    if not len(inside):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), values[:0]
    n = np.concatenate([[0], np.cumsum(shared)])
    n = n[_WIDTH:] - n[:-_WIDTH]
    whole, partly = inside & (n == _WIDTH) & ~copied[: len(n)], inside & (n > 0) & (n < _WIDTH)
    places, hashes, together = [], [], np.zeros(len(n), dtype=np.uint64)
    for factor in _FACTORS:
        own = values * factor
        if whole.any():
            together = mix(together + _of_runs(own, np.minimum))
        own[shared] = _NONE
        places.append(_least_of_runs(own, partly))
        hashes.append(own[places[-1]])
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (together[1:] != together[:-1])
    runs = np.flatnonzero(new)
    at = np.concatenate([*places, runs])
    return at, np.concatenate([*places, runs + _WIDTH - 1]), np.concatenate([*hashes, together[runs]])


def _verified(batches):
    """Passages that texts share with their source, and windows (without similarity) that group the texts again.

    Texts for which ``has_more`` is false have no further partners and give no windows.
    """
    names = [column.split()[0] for column in _COMPARED.split(", ")]
    for batch in text_slices(text_slices(batches), "source_text"):
        values, first = Words(batch["text"]).shingles(SHINGLE_WORDS)
        sources, which = _distinct(batch["source_text"])
        theirs, their_first = Words(sources).shingles(SHINGLE_WORDS)
        orders = [np.argsort(theirs[a:b], kind="stable") for a, b in zip(their_first[:-1], their_first[1:])]
        docs, source_ids, lows = (batch[c].to_numpy() for c in ("doc_id", "source_doc_id", "low"))
        shared, explained, copied = np.zeros((3, len(values)), dtype=bool)
        more = batch["has_more"].to_pylist() if "has_more" in batch.schema.names else [True] * len(docs)
        rows = []
        for d, (doc, source, low) in enumerate(zip(docs.tolist(), source_ids.tolist(), lows.tolist())):
            own, other = values[first[d] : first[d + 1]], theirs[their_first[which[d]] : their_first[which[d] + 1]]
            if len(own) and len(other):
                places = places_in(own, other, orders[which[d]])
                shared[first[d] : first[d + 1]] = (places >= 0) & more[d]
                for a, b, x in shared_passages(own, other, places):
                    rows.append((doc, low + a, low + b, source, x, None, None))
                    passage = slice(first[d] + a, first[d] + b - SHINGLE_WORDS + 1)
                    explained[passage] = True
                    copied[passage] |= x == 1
        columns = list(zip(*rows)) if rows else [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _COMPARED_TYPES)], names=names)

        at, last, hashes = _beside(values, first, shared, copied)
        d = np.searchsorted(first, at, side="right") - 1
        keys = mix(hashes ^ mix(source_ids[d].astype(np.uint64) + np.uint64(1)))  # only texts with the same source are grouped
        low, high = np.maximum(at - _WIDTH + 1, first[d]), np.minimum(last + _WIDTH, first[d + 1])
        low, high = ((x - first[d] + lows[d]).astype(np.int32) for x in (low, high))
        columns = [docs[d], low, high, source_ids[d], [None] * len(at), keys.view(np.int64), ~(explained[at] & explained[last])]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _COMPARED_TYPES)], names=names)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` that a document with a smaller id holds too.

    Returns ``(doc_id, start_word, end_word, source_doc_id, similarity)``:
    at least ``MIN_WORDS`` words from ``start_word`` up to ``end_word``
    (exclusive), and the document they repeat. A passage that repeats several
    documents may be listed with more than one. Null, empty and shorter texts,
    and rows without an id, have no passages. Rows with the same id are
    compared with other ids only. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    windows = stored(texts.mapInArrow(_windows, _WINDOWS), "compact-windows")
    partners, found = _partners(windows.withColumn("is_open", F.lit(True)), 2), []
    while not found or not partners.isEmpty():
        compared = stored(_compared(texts, partners), "compared-texts")
        found.append(compared.where("similarity is not null").drop("window_hash", "is_open"))
        rest = compared.where("similarity is null").select("window_hash", "doc_id", F.col("start_word").alias("low"), F.col("end_word").alias("high"), "is_open")
        partners = _partners(rest, 2 ** (len(found) + 1))
    return reduce(DataFrame.union, found).distinct()


def _partners(windows: DataFrame, small: int) -> DataFrame:
    """For each document its open windows that earlier ones have too, with all of these in groups of up to ``small`` windows, else the first."""
    groups = windows.groupBy("window_hash").agg(F.min("doc_id").alias("source_doc_id"), F.max("doc_id").alias("last"), F.count("*").alias("size"))
    groups = stored(groups.where("source_doc_id < last").drop("last"), "shared-windows")
    shared = may_contain(groups, "window_hash")(windows, "window_hash")
    sources = groups.select("window_hash", "source_doc_id", (F.col("size") > small).alias("has_more"))
    if small > 2:  # of two, the first is the only partner
        others = shared.join(groups.where(F.col("size").between(3, small)), "window_hash").where("doc_id > source_doc_id")
        sources = sources.union(others.select("window_hash", "doc_id", F.lit(False)).distinct())
    pairs = shared.where("is_open").join(sources, "window_hash").where("source_doc_id < doc_id")
    return stored(pairs.groupBy("doc_id").agg(F.collect_list(F.struct("source_doc_id", "low", "high", "has_more")).alias("windows")), "window-partners")


def _compared(texts: DataFrame, partners: DataFrame) -> DataFrame:
    """What the documents share with their ``partners``, as ``_verified`` gives it."""
    repeating = may_contain(partners, "doc_id")(texts).join(partners, "doc_id")
    parts = repeating.select("doc_id", "windows", "text").mapInArrow(_stretches, "doc_id long, source_doc_id long, low int, text string, has_more boolean")
    source_ids = partners.select(F.explode("windows.source_doc_id").alias("source_doc_id"))
    sources = may_contain(source_ids, "source_doc_id")(texts).select(F.col("doc_id").alias("source_doc_id"), F.col("text").alias("source_text"))
    both = parts.join(sources, "source_doc_id").select("doc_id", "source_doc_id", "low", "text", "has_more", "source_text")
    return both.mapInArrow(_verified, _COMPARED)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of the ``documents`` table."""
    return repeated_passages(read(spark, root, "documents"))


def _cut(batches):
    for batch in text_slices(batches):
        words = Words(batch["text"])
        texts = []
        for d, spans in enumerate(batch["spans"]):
            text = batch["text"][d].as_py()
            if spans.is_valid:
                first, last, end = int(words.first[d]), int(words.first[d + 1]), int(words.bounds[d + 1])
                at, kept = int(words.bounds[d]), []
                for low, high in sorted((s["start_word"].as_py(), s["end_word"].as_py()) for s in spans):
                    start = int(words.starts[first + low])
                    stop = int(words.starts[first + high]) if first + high < last else end
                    kept.append(words.data[at : max(at, start)].tobytes())
                    at = max(at, stop)
                text = b"".join([*kept, words.data[at:end].tobytes()]).decode()
            texts.append(text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).drop_columns(["spans"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of all but the first document that holds them.

    ``n_chars``, where there is such a column, follows the new text. A
    document of which no word is left goes; all other rows stay.
    """
    passages = stored(repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("spans")), "passage-spans")
    marked = may_contain(passages, "doc_id")
    joined = marked(docs).join(passages.withColumnRenamed("doc_id", "cut_id"), F.col("doc_id") == F.col("cut_id"), "left").drop("cut_id")
    whole = marked(docs, contained=False).unionByName(joined.where("spans is null").drop("spans"))
    cut = joined.where("spans is not null").mapInArrow(_cut, docs.schema).where(F.col("text").rlike(r"[^ \t-\r]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole.unionByName(cut)
