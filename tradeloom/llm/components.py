"""Connected components over an edge table, and splitting of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours
    are tied to its smallest neighbour, then each node's smaller neighbours
    are. Edges stay linear in number, and the rounds grow with the logarithm
    of a component's diameter. Each round is written to the checkpoint folder.
    Edges with a null end and self-loops count for nothing.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs = stored(pairs, "components")
    mark = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(now) == mark or not now[0]:
            break
        mark = tuple(now)
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(small.union(least).distinct(), "components")
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def split_groups(rows: DataFrame, group: str, member: str, limit: int, hubs: int) -> DataFrame:
    """Adds ``block``: groups of more than ``limit`` rows are dealt over several blocks.

    ``rows`` has the size of each row's group in column ``size``. About
    ``hubs`` members of a large group, chosen by hash, are put in all its
    blocks, so that what is alike across blocks meets there.
    """
    blocks = F.ceil(F.col("size") / limit).cast("int")
    own = F.pmod(F.xxhash64(member, group), blocks).cast("int")
    is_hub = (blocks > 1) & (F.pmod(F.xxhash64(group, member), "size") < hubs)
    return rows.withColumn("block", F.explode(F.when(is_hub, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))))
