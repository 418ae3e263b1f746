"""Benchmark decontamination: documents that hold passages of a benchmark's items.

Every text is read through sliding windows about as wide as the items, and
each window gets a 64-bit SimHash of its word shingles. A multi-index over the
items' fingerprints finds all within ``RADIUS`` bits: cut into four parts, two
such fingerprints differ in the last part by at most a quarter of the radius,
or in another by less. A candidate is then aligned with its item and kept if their weighted shingle
similarity reaches ``THRESHOLD``; a shingle's weight is how often it occurs.

The items are read in slices of bounded size, so a benchmark of any length
can be used; the documents are scanned once for each slice.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.tables import read
from tradeloom.llm.words import Words, mix, text_slices

SHINGLE_WORDS = 5
THRESHOLD = 0.75
RADIUS = 20
ITEMS_PER_SLICE = 4_000

_PARTS = 4
# If all parts differed by more than this, the whole would differ by more than the radius.
_PART_RADIUS = [RADIUS // _PARTS - 1] * (_PARTS - 1) + [RADIUS // _PARTS]
_CHUNK = 1 << 14
_LONGEST = 1 << 15
_HITS = "doc_id long, item_id long, start_word int, end_word int, similarity double"


def _running_bits(values: np.ndarray) -> np.ndarray:
    """Running count of each bit of fewer than 2**16 ``values``, with a leading zero row.

    Each row is 64 counters of 16 bits, added and subtracted four at a time.
    """
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.uint16).view(np.uint64)
    sums = np.zeros((len(values) + 1, 16), dtype=np.uint64)
    np.cumsum(bits, axis=0, out=sums[1:])
    return sums


def _simhash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the windows ``[start, end)``: the majority of each bit."""
    ones = (sums.take(ends, axis=0) - sums.take(starts, axis=0)).view(np.uint16)
    return np.packbits(ones > ((ends - starts) // 2).astype(np.uint16)[:, None], axis=1).view(np.uint64).ravel()


def _of_item(shingles: np.ndarray, item) -> np.ndarray:
    """Hashes of shingles that differ from item to item."""
    return mix(shingles + np.asarray(item, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _apart(matches: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """The best of all matches ``(start, end, similarity)`` that overlap, the first of equally good ones."""
    kept: list[tuple[int, int, float]] = []
    for start, end, similarity in sorted(matches, key=lambda m: (-m[2], m[0])):
        if all(end <= a or start >= b for a, b, _ in kept):
            kept.append((start, end, similarity))
    return kept


class _Items:
    """Benchmark items of similar length, and the index of their fingerprints."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]):
        self.ids, self.sets = ids, sets
        self.counts = [np.unique(s, return_counts=True) for s in sets]
        self.width = int(np.median([len(s) for s in sets]))
        self.shortest = min(len(s) for s in sets)
        self.members = np.unique(np.concatenate([_of_item(known, i) for i, (known, _) in enumerate(self.counts)]))
        self.prints = np.array([_simhash(_running_bits(s), np.array([0]), np.array([len(s)]))[0] for s in sets], dtype=np.uint64)
        values = np.arange(1 << 16, dtype=np.uint16)
        parts = self.prints.view(np.uint16).reshape(-1, _PARTS)
        self.index = np.zeros((_PARTS, 1 << 16), dtype=np.uint64)
        for i, row in enumerate(parts):
            for p in range(_PARTS):
                self.index[p, np.bitwise_count(values ^ row[p]) <= _PART_RADIUS[p]] |= np.uint64(1 << i)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (window, item) positions whose fingerprints differ in at most ``RADIUS`` bits."""
        parts = prints.view(np.uint16).reshape(-1, _PARTS)
        maybe = self.index[0, parts[:, 0]]
        for p in range(1, _PARTS):
            maybe |= self.index[p, parts[:, p]]
        used = maybe.view(np.uint8).reshape(-1, 8)[:, : (len(self.prints) + 7) // 8]
        bits = np.unpackbits(np.ascontiguousarray(used), bitorder="little").view(bool)
        windows, items = np.divmod(np.flatnonzero(bits).astype(np.uint32), np.uint32(8 * used.shape[1]))
        near = np.bitwise_count(prints[windows] ^ self.prints[items]) <= RADIUS
        return windows[near], items[near]

    def sharing(self, values: np.ndarray, starts: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Which windows share a quarter of their shingles with the item found near them.

        A window that overlaps a match shares far more, other text next to nothing.
        """
        window = values[np.minimum(starts[:, None] + np.arange(self.width), len(values) - 1)]
        sought = _of_item(window, items[:, None])
        same = self.members[np.minimum(np.searchsorted(self.members, sought), len(self.members) - 1)] == sought
        return 4 * same.sum(axis=1) >= self.shortest

    def aligned(self, i: int, values: np.ndarray, at: int) -> tuple[int, int, float] | None:
        """The best match of item ``i`` around position ``at``: start, end, similarity."""
        item, (known, weights) = self.sets[i], self.counts[i]
        low = max(0, at - len(item) // 2)
        part = values[low : at + self.width + len(item) // 2]
        same = known[np.minimum(np.searchsorted(known, part), len(known) - 1)] == part
        if 2 * same.sum() < len(item):
            return None
        sums = np.concatenate([[0], np.cumsum(same)])
        wide = min(len(item), len(part))
        start = int(np.argmax(sums[wide:] - sums[: len(sums) - wide]))
        window, counts = np.unique(part[start : start + wide], return_counts=True)
        _, a, b = np.intersect1d(known, window, assume_unique=True, return_indices=True)
        shared = int(np.minimum(weights[a], counts[b]).sum())
        return low + start, low + start + wide, shared / (len(item) + wide - shared)


@lru_cache(maxsize=2)
def _index(items: tuple[tuple[int, str], ...]) -> list[_Items]:
    """The items in groups of at most 64 whose lengths differ by less than an eighth.

    An item of more than ``_LONGEST`` shingles is searched in parts.
    """
    values, first = Words(pa.array([t for _, t in items], pa.string())).shingles(SHINGLE_WORDS)
    parts = [(i, values[at : min(at + _LONGEST, int(b))]) for i, (a, b) in enumerate(zip(first[:-1], first[1:])) for at in range(int(a), int(b), _LONGEST)]
    sized = sorted((len(part), k) for k, (_, part) in enumerate(parts))
    groups: list[list[int]] = []
    shortest = 0
    for n, k in sized:
        if not groups or len(groups[-1]) == 64 or n > shortest * 9 // 8:
            groups.append([])
            shortest = n
        groups[-1].append(k)
    return [_Items([items[parts[k][0]][0] for k in g], [parts[k][1] for k in g]) for g in groups]


def _starts(first: np.ndarray, width: int, shortest: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows over each document, also one at its end; a somewhat shorter document is one window."""
    counts = np.diff(first)
    wide = counts >= width
    steps = np.where(wide, (counts - width) // step + 1, 0)
    ordinal = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
    starts = np.repeat(first[:-1], steps) + ordinal * step
    short = ~wide & (counts >= THRESHOLD * shortest) & (counts > 0)
    return (
        np.concatenate([starts, first[1:][wide] - width, first[:-1][short]]),
        np.concatenate([starts + width, first[1:][wide], first[1:][short]]),
    )


def _places(groups: list[_Items], texts: pa.Array) -> list[tuple[int, int, int, int, float]]:
    """``(text, item id, start word, end word, similarity)`` of every item found in ``texts``."""
    values, first = Words(texts).shingles(SHINGLE_WORDS)
    found: dict[tuple[int, int], set[tuple[int, int, float]]] = {}
    spans = [(g, *_starts(first, g.width, g.shortest, max(1, g.width // 8))) for g in groups]
    widest = max((g.width for g in groups), default=0)
    for at in range(0, len(values), _CHUNK):
        sums = _running_bits(values[at : at + _CHUNK + widest])
        for group, starts, ends in spans:
            own = (starts >= at) & (starts < at + _CHUNK)
            low = starts[own]
            windows, which = group.near(_simhash(sums, low - at, ends[own] - at))
            shared = group.sharing(values, low[windows], which)
            windows, which = windows[shared], which[shared]
            docs = np.searchsorted(first, low[windows], side="right") - 1
            for start, i, d in zip(low[windows].tolist(), which.tolist(), docs.tolist()):
                a, b = int(first[d]), int(first[d + 1])
                match = group.aligned(i, values[a:b], start - a)
                if match and match[2] >= THRESHOLD:
                    found.setdefault((d, group.ids[i]), set()).add(match)
    return [(d, item, a, b + SHINGLE_WORDS - 1, x) for (d, item), matches in found.items() for a, b, x in _apart(list(matches))]


def _hits(items: tuple[tuple[int, str], ...]):
    def scan(batches):
        groups = _index(items)
        for batch in text_slices(batches, max_bytes=1 << 20):
            ids = batch["doc_id"].to_pylist()
            rows = [(ids[d], *rest) for d, *rest in _places(groups, batch["text"])]
            columns = list(zip(*rows)) if rows else [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "start_word", "end_word", "similarity"])

    return scan


def _clean(items: tuple[tuple[int, str], ...]):
    def scan(batches):
        groups = _index(items)
        for batch in text_slices(batches, max_bytes=1 << 20):
            keep = np.ones(batch.num_rows, dtype=bool)
            keep[[d for d, *_ in _places(groups, batch["text"])]] = False
            yield batch.filter(pa.array(keep))

    return scan


def _slices(benchmark: DataFrame):
    """The benchmark's items, in parts of about ``ITEMS_PER_SLICE``."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    slices = items.count() // ITEMS_PER_SLICE + 1
    for s in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == s).collect()
        yield tuple((r.item_id, r.text) for r in part)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where ``docs(doc_id, text)`` hold items of ``benchmark(item_id, text)``.

    Returns ``(doc_id, item_id, start_word, end_word, similarity)``, one row
    for each place: of matches that overlap, the best. Items and documents without words match nothing. Items of
    fewer than five words count as one shingle and match a document of just
    those words. Repeated rows give repeated hits; a null id stays null. Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [texts.mapInArrow(_hits(items), _HITS) for items in _slices(benchmark)]
    return reduce(DataFrame.union, found)


def document_hits(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table."""
    return benchmark_hits(read(spark, root, "documents"), read(spark, root, "benchmark"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    for items in _slices(benchmark):
        docs = docs.mapInArrow(_clean(items), docs.schema)
    return docs
