"""N-gram Jaccard self-join: which documents share most of their word shingles.

Documents whose shingle sets overlap by at least ``THRESHOLD`` are linked, and
linked documents form groups. The work has three parts:

1. Documents with equal sets are one node. MinHash bands bring together all
   others that may be alike; a one-byte sketch per hash drops pairs that
   clearly are not.
2. The few documents that remain are dealt into blocks of bounded size. In a
   block, a signature tree finds the links: its nodes hold the OR of their
   documents' token bitmaps and their range of set sizes, and a traversal of
   the tree against itself skips node pairs that cannot overlap enough, and
   those already in one group. What is left is compared exactly.
3. Links become groups through distributed connected components.

With 50 bands of 5 hashes, a pair at exactly 0.75 misses all bands with a
probability of 1.3e-6; more alike pairs less.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.components import connected_components, split_groups
from tradeloom.llm.idsets import may_contain, without_ids
from tradeloom.llm.tables import read, stored
from tradeloom.llm.words import Words, text_slices

THRESHOLD = (3, 4)
SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 50, 5
SKETCH_FLOOR = 0.6
BLOCK_ROWS, HUBS = 256, 16

_FACTORS = np.random.default_rng(11).integers(1, 2**63, size=BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_SIGNED = "doc_id long, n_shingles long, digest binary, sketch binary, bands array<long>"
_EDGES = "a long, b long"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    values, first = Words(texts).shingles(SHINGLE_WORDS)
    return [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:])]


def _sign(batches):
    for batch in text_slices(batches):
        sets = shingle_sets(batch["text"])
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        sketches, bands = [None] * len(sets), [None] * len(sets)
        if len(full):
            values = np.concatenate([sets[d] for d in full])
            starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            least = np.stack([np.minimum.reduceat(values * f, starts) for f in _FACTORS], axis=1)
            sketch = ((least >> np.uint64(8)) & np.uint64(255)).astype(np.uint8)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS)).copy()
            for r in range(BAND_ROWS):
                keys = (keys ^ (keys >> np.uint64(31))) * _FACTORS[0] + least[:, r::BAND_ROWS]
            for row, d in enumerate(full):
                sketches[d], bands[d] = sketch[row].tobytes(), keys[row].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "digest", "sketch", "bands"],
        )


def _alike_by_sketch(batches):
    """Ties each bucket's members together where their sketches agree well enough."""
    for batch in batches:
        left, right = [], []
        for members in batch["members"]:
            ids = np.array([m["doc_id"].as_py() for m in members])
            sketch = np.frombuffer(b"".join(m["sketch"].as_py() for m in members), dtype=np.uint8).reshape(len(ids), -1)
            waiting = np.ones(len(ids), dtype=bool)
            while waiting.any():  # one connected set of members at a time
                seed = int(np.argmax(waiting))
                waiting[seed] = False
                reached = [seed]
                for i in reached:
                    rest = np.flatnonzero(waiting)
                    near = rest[(sketch[rest] == sketch[i]).mean(axis=1) >= SKETCH_FLOOR]
                    waiting[near] = False
                    reached.extend(near.tolist())
                    left.extend([ids[i]] * len(near))
                    right.extend(ids[near].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])


class _Node:
    """A signature-tree node over documents ``docs``, with what bounds their overlap with others."""

    def __init__(self, docs, mask, low, high, spare, children=()):
        self.docs, self.mask, self.low, self.high, self.spare, self.children = docs, mask, low, high, spare, children

    @classmethod
    def leaf(cls, doc: int, values: np.ndarray, bits: int) -> _Node:
        flags = np.zeros(bits, dtype=np.uint8)
        flags[(values % np.uint64(bits)).astype(np.int64)] = 1
        mask = int.from_bytes(np.packbits(flags).tobytes(), "big")
        return cls([doc], mask, len(values), len(values), len(values) - mask.bit_count())

    @classmethod
    def over(cls, children: list[_Node]) -> _Node:
        mask = 0
        for c in children:
            mask |= c.mask
        docs = [d for c in children for d in c.docs]
        return cls(docs, mask, min(c.low for c in children), max(c.high for c in children), max(c.spare for c in children), children)

    def may_link(self, other: _Node) -> bool:
        """False only if no document here can reach the threshold with one of ``other``."""
        num, den = THRESHOLD
        if self.high * den < other.low * num or other.high * den < self.low * num:
            return False
        most = min(self.high, other.high, (self.mask & other.mask).bit_count() + min(self.spare, other.spare))
        return most * (num + den) >= num * (self.low + other.low)


def tree_links(sets: list[np.ndarray], fanout: int = 8, bits: int = 2048, known: np.ndarray | None = None) -> list[int]:
    """For each set the position of its group's first member, by links of at least ``THRESHOLD``.

    Sets with the same value in ``known`` are in one group from the start.
    """
    parent = list(range(len(sets)))
    if known is not None:
        _, firsts, which = np.unique(known, return_index=True, return_inverse=True)
        parent = firsts[which].tolist()

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    filled = [d for d in range(len(sets)) if len(sets[d])]
    if not filled:
        return parent
    level = [_Node.leaf(d, sets[d], bits) for d in sorted(filled, key=lambda d: (int(sets[d][0]), len(sets[d])))]
    while len(level) > 1:
        level = [_Node.over(level[i : i + fanout]) for i in range(0, len(level), fanout)]
    members: dict[int, frozenset] = {}

    def as_set(d: int) -> frozenset:
        if d not in members:
            members[d] = frozenset(sets[d].tolist())
        return members[d]

    num, den = THRESHOLD
    stack = [(level[0], level[0])]
    while stack:
        x, y = stack.pop()
        if x is y and not x.children:
            continue
        if len({root(d) for d in x.docs} | {root(d) for d in y.docs}) == 1 or not x.may_link(y):
            continue
        if x is y:
            pairs = [(a, b) for i, a in enumerate(x.children) for b in x.children[i:]]
            stack.extend(reversed(pairs))
        elif x.children and (not y.children or len(x.docs) >= len(y.docs)):
            stack.extend((c, y) for c in x.children)
        elif y.children:
            stack.extend((x, c) for c in y.children)
        else:
            a, b = as_set(x.docs[0]), as_set(y.docs[0])
            shared = len(a & b)
            if shared * den >= num * (len(a) + len(b) - shared):
                i, j = root(x.docs[0]), root(y.docs[0])
                parent[max(i, j)] = min(i, j)
    return [root(i) for i in range(len(sets))]


def _links_of_block(table: pa.Table) -> pa.Table:
    texts = table["text"].combine_chunks()
    known = table["found"].to_numpy() if "found" in table.column_names else None
    roots = tree_links(shingle_sets(texts if isinstance(texts, pa.Array) else texts.chunk(0)), known=known)
    ids = table["doc_id"].to_numpy()
    return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array(ids[roots], pa.int64())})


def _block_links(texts: DataFrame, keys: list[str]) -> DataFrame:
    return texts.groupBy(*keys).applyInArrow(_links_of_block, _EDGES).where("a <> b")


def _with_size(rows: DataFrame, key: str) -> DataFrame:
    """The rows of groups with several members, with their group's size."""
    sizes = rows.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(sizes, key)


def similar_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable by links. Null,
    empty and blank texts have no shingles and link with nothing; a text
    shorter than a shingle counts as one. Repeated rows and rows that repeat an
    id are one node, which has the links of all its texts. Rows without an id
    keep a null component. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_sign, _SIGNED), "shingle-signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    first = known.groupBy("digest").agg(F.min("doc_id").alias("b"))
    copies = known.select("doc_id", "digest").join(first, "digest").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")
    nodes = first.select(F.col("b").alias("doc_id"), "digest")
    kept = known.join(nodes, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])

    banded = kept.select("doc_id", F.explode("bands").alias("band"))
    members = split_groups(_with_size(banded, "band"), "band", "doc_id", BLOCK_ROWS, HUBS)
    buckets = members.join(kept.select("doc_id", "sketch"), "doc_id").groupBy("band", "block").agg(F.collect_list(F.struct("doc_id", "sketch")).alias("members"))
    loose = connected_components(buckets.select("members").mapInArrow(_alike_by_sketch, _EDGES))

    clustered = split_groups(_with_size(loose, "component"), "component", "node", BLOCK_ROWS, HUBS)
    placed = stored(may_contain(loose, "node")(texts).join(clustered.withColumnRenamed("node", "doc_id"), "doc_id"), "alike-texts")
    links = stored(_block_links(placed.select("component", "block", "doc_id", "text"), ["component", "block"]), "links")
    across = _links_across_blocks(placed.where(F.col("size") > BLOCK_ROWS), links)
    groups = connected_components(links.union(across).union(copies))
    return signed.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _links_across_blocks(placed: DataFrame, links: DataFrame) -> DataFrame:
    """Links between blocks of one large cluster that its shared members don't show.

    Documents outside their cluster's largest group are dealt into chunks. Each
    chunk is compared with every other chunk and with every block of the
    largest group, so no link is left out.
    """
    groups = connected_components(links.join(placed.select(F.col("doc_id").alias("a")).distinct(), "a", "left_semi"))
    rows = placed.dropDuplicates(["component", "doc_id", "text"]).join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("found")), "doc_id", "left").withColumn("found", F.coalesce("found", "doc_id"))
    main = rows.groupBy("component", "found").count().groupBy("component").agg(F.max_by("found", F.struct("count", "found")).alias("main"))
    rows = rows.join(main, "component").withColumn("outside", F.col("found") != F.col("main"))
    outside = rows.where("outside").groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("chunks"))
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    # Chunks are numbered first, then blocks; each pair that holds a chunk is one comparison.
    part = F.when(F.col("outside"), F.pmod(F.xxhash64("doc_id"), "chunks").cast("int")).otherwise(F.col("chunks") + F.col("block"))
    others = F.sequence(F.lit(0), F.when(F.col("outside"), F.col("chunks") + blocks).otherwise(F.col("chunks")) - 1)
    pairs = rows.join(outside, "component").withColumn("part", part).withColumn("other", F.explode(others)).where("part <> other")
    pairs = pairs.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    return _block_links(pairs.select("component", "low", "high", "doc_id", "text", "found"), ["component", "low", "high"])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-identical documents in the ``documents`` table."""
    return similar_groups(read(spark, root, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without those that repeat another: the smallest id of each group stays, once."""
    groups = stored(similar_groups(docs), "document-groups")
    repeats = groups.where("doc_id <> component_id").select("doc_id").distinct()
    again = stored(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    kept = without_ids(docs, repeats)
    twice = may_contain(again, "doc_id")(kept).join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return without_ids(kept, again).unionByName(twice)
