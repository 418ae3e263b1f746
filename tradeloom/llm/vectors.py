"""Near-duplicate embeddings: links between vectors that point almost the same way.

The signs of a vector against random hyperplanes give one short key per hash
table; vectors at a small angle agree on a whole key in at least one table.
Vectors that share a key are compared exactly. A pair counts in the first
table that brings it together, so links can be counted without listing pairs.
Large buckets are dealt into blocks, and each pair of blocks is a row of its own.

At a cosine of 0.93, ``TABLES`` tables of ``BITS`` signs miss a pair with a
probability of 0.2 %, and far less above it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.components import connected_components
from tradeloom.llm.tables import read, stored

MIN_COSINE = 0.93
TABLES, BITS = 28, 12
BLOCK_ROWS = 512

_SIGNED = "class long, vec_id long, n long, embedding array<double>, signs binary, buckets array<long>"


def _planes(size: int) -> np.ndarray:
    return np.random.default_rng(size).normal(size=(size, TABLES * BITS))


def _sign(batches):
    for batch in batches:
        vectors = [np.array(v, dtype=np.float64) for v in batch["embedding"].to_pylist()]
        signs, buckets = [], []
        for label, vector in zip(batch["label"].to_pylist(), vectors):
            above = (vector @ _planes_of(len(vector)) > 0).reshape(TABLES, BITS)
            keys = above @ (1 << np.arange(BITS))
            signs.append(keys.astype("<u2").tobytes())
            # Label, size and table are part of the key, so only comparable vectors meet.
            buckets.append([hash((label, len(vector), t, k)) for t, k in enumerate(keys.tolist())])
        yield pa.RecordBatch.from_arrays([batch["class"], batch["vec_id"], batch["n"], pa.array(vectors, pa.list_(pa.float64())), pa.array(signs, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))], names=["class", "vec_id", "n", "embedding", "signs", "buckets"])


_known_planes: dict[int, np.ndarray] = {}


def _planes_of(size: int) -> np.ndarray:
    if size not in _known_planes:
        _known_planes[size] = _planes(size)
    return _known_planes[size]


def linked(vectors: np.ndarray, signs: np.ndarray, table: int, minimum: float = MIN_COSINE) -> np.ndarray:
    """Which pairs reach ``minimum`` and share no key in a table before ``table``."""
    lengths = np.sqrt((vectors**2).sum(axis=1))
    links = (vectors @ vectors.T) / np.outer(lengths, lengths) >= minimum
    np.fill_diagonal(links, False)
    left, right = np.nonzero(links)
    links[left, right] = ~(signs[left, :table] == signs[right, :table]).any(axis=1)
    return links


def _count(batches):
    """For each bucket's members: how many vectors each is linked with, and a member it is connected to."""
    for batch in batches:
        out = [[], [], []]
        for table, low, high, members in zip(batch["table"].to_pylist(), batch["low"].to_pylist(), batch["high"].to_pylist(), batch["members"]):
            rows = members.values
            block = rows.field("block").to_numpy()
            signs = np.frombuffer(b"".join(rows.field("signs").to_pylist()), dtype="<u2").reshape(len(rows), TABLES)
            links = linked(np.stack([v.values.to_numpy() for v in rows.field("embedding")]), signs, table)
            if low != high:  # pairs inside one block have a row of their own
                links &= block[:, None] != block[None, :]
            found = np.flatnonzero(links.any(axis=1))
            root = np.arange(len(rows))
            while True:
                least = np.minimum(root[found], np.where(links[found], root, len(rows)).min(axis=1))
                if (least == root[found]).all():
                    break
                root[found] = least
            ids, n = rows.field("class").to_numpy(), rows.field("n").to_numpy()
            out[0].append(ids[found])
            out[1].append((links[found] * n).sum(axis=1))
            out[2].append(ids[root[found]])
        columns = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in out]
        yield pa.RecordBatch.from_arrays(columns, names=["class", "links", "near"])


def near_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Only vectors of one label and size are compared. Vectors that are null,
    empty or zero, hold null or non-finite components, or have no label, link
    with nothing. Equal vectors are one node that counts for all of them, so a
    repeated row is another vector and adds a link. ``component_id`` is the
    smallest ``vec_id`` reachable by links; a null id stays null and is not
    kept. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("class", F.when(usable, F.xxhash64("label", "embedding")))
    classes = rows.where("class is not null").groupBy("class").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    signed = stored(classes.select("class", "vec_id", "n", F.xxhash64("label").alias("label"), "embedding").mapInArrow(_sign, _SIGNED), "vector-signs")

    keys = signed.select("class", F.posexplode("buckets").alias("table", "bucket"))
    sizes = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = keys.join(sizes, "bucket").withColumn("blocks", F.ceil(F.col("size") / BLOCK_ROWS).cast("int"))
    members = members.withColumn("block", F.pmod(F.xxhash64("class", "bucket"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.join(signed.select("class", "n", "embedding", "signs"), "class")
    pairs = members.groupBy("bucket", "table", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(F.collect_list(F.struct("class", "n", "block", "embedding", "signs")).alias("members"))
    found = stored(pairs.where(F.size("members") > 1).select("table", "low", "high", "members").mapInArrow(_count, "class long, links long, near long"), "vector-links")

    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("class").alias("a"), F.col("near").alias("b"))).withColumnRenamed("node", "class")
    of_class = signed.select("class", "vec_id", "n").join(links, "class", "left").join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = of_class.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    of_class = of_class.join(smallest, "component").select("class", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    judged = rows.select("vec_id", "class").join(of_class, "class", "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return judged.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates in the ``embeddings`` table."""
    return near_vectors(read(spark, root, "embeddings"))
