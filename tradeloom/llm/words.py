"""Words and word shingles of whole texts, as NumPy arrays over Arrow buffers.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
Each word is represented by a 64-bit hash, computed for all words of a slice
at once from prefix sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BATCH_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Separators for terms: white space and ASCII characters other than letters and digits.
NOT_ALNUM = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**63, size=256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for factor in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


class Words:
    """The words of a run of documents.

    ``hashes[first[d]:first[d + 1]]`` are document ``d``'s words; ``starts``
    and ``ends`` are their byte positions in ``data``, and ``bounds`` the byte
    positions where documents begin and end. With ``prefix``, a word's hash is
    that of its first ``prefix`` bytes.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACE, prefix: int | None = None):
        self.prefix = prefix
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.bounds = bounds
        parts = [([], [], [])]
        at, end = (int(bounds[0]), int(bounds[-1])) if len(bounds) else (0, 0)
        while at < end:
            stop = self._cut(at, end, separators)
            parts.append(self._slice(at, stop, separators))
            at = stop
        hashes, starts, ends = (np.concatenate([np.asarray(p[i], dtype=t) for p in parts]) for i, t in enumerate((np.uint64, np.int64, np.int64)))
        self.hashes, self.starts, self.ends = hashes, starts, ends
        self.first = np.searchsorted(starts, bounds)

    def _cut(self, at: int, end: int, separators: np.ndarray) -> int:
        """Where a slice that begins at ``at`` may end without splitting a word."""
        stop = at + SLICE_BYTES
        while stop < end:
            found = np.flatnonzero(separators[self.data[stop - 4096 : stop]])
            if len(found):
                return stop - 4096 + int(found[-1]) + 1
            stop += 4096
        return end

    def _slice(self, at: int, stop: int, separators: np.ndarray):
        data = self.data[at:stop]
        powers, inverse = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * powers[: len(data)], out=sums[1:])
        gap = separators[data]
        before, after = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
        before[1:], after[:-1] = gap[:-1], gap[1:]
        edges = self.bounds[(self.bounds > at) & (self.bounds < stop)] - at
        before[edges], after[edges - 1] = True, True
        starts = np.flatnonzero(before & ~gap)
        ends = np.flatnonzero(after & ~gap) + 1
        hashed = ends if self.prefix is None else np.minimum(ends, starts + self.prefix)
        return mix((sums[hashed] - sums[starts]) * inverse[starts]), starts + at, ends + at

    def __len__(self) -> int:
        return len(self.first) - 1

    def shingles(self, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and each document's first position in them.

        A document of fewer words gives one shingle of its whole sequence; one
        without words gives none.
        """
        h, first = self.hashes, self.first
        counts = np.diff(first)
        out = np.zeros(len(h), dtype=np.uint64)
        factor = np.uint64(_BASE)
        full = max(0, len(h) - size + 1)
        for k in range(size):
            out[:full] = out[:full] * factor + h[k : k + full]
        keep = np.zeros(len(h) + 1, dtype=np.int64)
        longer = counts >= size
        np.add.at(keep, first[:-1][longer], 1)
        np.add.at(keep, first[1:][longer] - size + 1, -1)
        for d in np.flatnonzero((counts > 0) & ~longer):
            value = np.uint64(counts[d])
            for w in h[first[d] : first[d + 1]]:
                value = np.uint64((int(value) * _BASE + int(w)) & (2**64 - 1))
            out[first[d]] = value
            keep[first[d]] += 1
            keep[first[d] + 1] -= 1
        chosen = np.cumsum(keep[:-1]) > 0
        sizes = np.where(longer, counts - size + 1, counts > 0)
        return mix(out[chosen]), np.concatenate([[0], np.cumsum(sizes)])


def text_slices(batches, column: str = "text", max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        at = 0
        while at < batch.num_rows:
            stop = int(np.searchsorted(bounds, bounds[at] + max_bytes, side="right")) - 1
            stop = min(max(stop, at + 1), batch.num_rows)
            yield batch.slice(at, stop - at)
            at = stop
        pa.default_memory_pool().release_unused()  # workers stay alive between stages
