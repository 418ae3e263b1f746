"""Best-fit packing: puts tokenised documents into as few sequences as it can.

Documents longer than a sequence are cut so that all pieces but the first
fill one. Best-fit decreasing then puts each piece, longest first, into the
open sequence with the least room that still holds it; a segment tree over
remaining capacities finds that sequence in logarithmic time.

Only the number of pieces of each length matters for that, so the plan is made
from a table of at most one row per length, for any number of documents. The
plan says where the first, second, ... piece of each length goes, in runs.
Pieces are numbered within their length in parallel and look up their place.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.llm.tables import read, stored
from tradeloom.llm.tokens import default_tokenizer, load_encoder
from tradeloom.llm.words import text_slices

CAPACITY = 2048
END_ID = 0
_PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, task int, place long"


class CapacityTree:
    """Which remaining capacities have an open sequence; finds the least that is large enough."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.size)

    def mark(self, room: int, is_open: bool) -> None:
        i = room + self.size
        self.open[i] = is_open
        while i > 1:
            i //= 2
            self.open[i] = self.open[2 * i] or self.open[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """The least open capacity of at least ``length``."""
        i = length + self.size
        if self.open[i]:
            return length
        while i > 1:
            if i % 2 == 0 and self.open[i + 1]:
                i += 1
                while i < self.size:
                    i = 2 * i if self.open[2 * i] else 2 * i + 1
                return i - self.size
            i //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int]]:
    """Best-fit decreasing for ``counts[length]`` pieces.

    Returns runs ``(length, first place, first sequence, offset)``: from that
    place on, pieces of the length go into consecutive sequences at the offset,
    up to the next run of the same length. Alike sequences are handled at once.
    """
    tree, rooms, runs, made = CapacityTree(capacity), {}, [], 0
    for length in sorted((n for n, k in counts.items() if n > 0 and k > 0), reverse=True):
        place, left = 0, counts[length]
        emptied = []
        while left:
            room = tree.tightest(length)
            if room is None:
                # Each new sequence takes pieces of this length until it is full, as one at a time would.
                each = capacity // length
                full, rest = divmod(left, each)
                for k in range(each if full else 0):
                    runs.append((length, place + k * full, made, k * length))
                place += full * each
                if full:
                    emptied.append((capacity - each * length, made, made + full))
                for k in range(rest):
                    runs.append((length, place + k, made + full, k * length))
                if rest:
                    emptied.append((capacity - rest * length, made + full, made + full + 1))
                made += full + (rest > 0)
                left = 0
            else:
                first, last = rooms[room].pop()
                if not rooms[room]:
                    tree.mark(room, False)
                taken = min(left, last - first)
                runs.append((length, place, first, capacity - room))
                if taken < last - first:
                    rooms[room].append((first + taken, last))
                    tree.mark(room, True)
                place, left = place + taken, left - taken
                rooms.setdefault(room - length, []).append((first, first + taken))
                tree.mark(room - length, room > length)
        for room, first, last in emptied:
            rooms.setdefault(room, []).append((first, last))
            tree.mark(room, room > 0)
    return runs


def _pieces(tokenizer: str):
    def encode(batches):
        encoder = load_encoder(tokenizer)
        task = TaskContext.get().partitionId()
        seen = np.zeros(CAPACITY + 1, dtype=np.int64)
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encoder(text or ""), END_ID).astype("<u4")
                cuts = [0, *range(len(ids) % CAPACITY or CAPACITY, len(ids) + 1, CAPACITY)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), task, int(seen[b - a])))
                    seen[b - a] += 1
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return encode


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece of ``docs(doc_id, text)`` with its sequence and offset.

    ``tokenizer`` is the path of a tokenizers file. Each document is its
    tokens followed by ``END_ID``; a null or empty text is only that id.
    Repeated rows are packed each for itself, and a null id stays null. Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stored(texts.mapInArrow(_pieces(tokenizer), _PIECES), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = np.array(sorted(plan_packing(counts)), dtype=np.int64).reshape(-1, 4)
    limit = int(runs[:, 1].max(initial=0)) + 1 + max(counts.values(), default=0)

    def look_up(batches):
        keys = runs[:, 0] * limit + runs[:, 1]
        for batch in batches:
            length, place = (batch[c].to_numpy().astype(np.int64) for c in ("length", "place"))
            run = runs[np.searchsorted(keys, length * limit + place, side="right") - 1]
            kept = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(run[:, 2] + place - run[:, 1]), pa.array(run[:, 3])], names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    placed = pieces.join(offsets, ["length", "task"]).select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", (F.col("place") + F.col("before")).alias("place"))
    return placed.mapInArrow(look_up, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def document_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Packs the ``documents`` table; the tokenizer defaults to the byte-level one in ``TOKENIZER_DIR``."""
    return pack_documents(read(spark, root, "documents"), tokenizer or default_tokenizer())

