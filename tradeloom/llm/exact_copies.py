"""Exact copies of whole texts, also where one text makes up much of the table.

Copies are merged in three steps: each task first merges those it has read,
then texts are merged by digest, and a digest with more than ``HOT_SHARE`` of
all rows is spread over ``SALTS`` groups, whose winners are merged last. Every
step compares whole texts; the digest only decides where they meet. The
results go back to the documents by digest, hot ones spread again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.tables import read, stored

HOT_SHARE = 0.001
SALTS = 256


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text, 256)


def _merged(texts: DataFrame, hot: DataFrame) -> DataFrame:
    """``(digest, text, keep_id, group_size)`` for every distinct text."""
    winners = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    common = texts.join(F.broadcast(hot), "digest", "left_anti").groupBy("digest", "text").agg(*winners)
    spread = texts.join(F.broadcast(hot), "digest", "left_semi").withColumn("salt", F.spark_partition_id() % SALTS)
    of_salt = spread.groupBy("digest", "text", "salt").agg(*winners)
    overall = of_salt.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return common.unionByName(overall)


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for every row of ``docs(doc_id, text)``.

    A null text counts as empty. Of rows with equal texts the one with the
    largest ``doc_id`` is kept; where ids repeat, all rows with that id and
    text are marked. Null ids are below all others, and are kept only if the
    text has no other. Texts that share a digest are told apart by content.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    ids = stored(texts.select("doc_id", "digest"), "text-digests")
    # Fewer than 1 / HOT_SHARE digests can be hot.
    hot = ids.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > HOT_SHARE * ids.count()).select("digest")

    winners = stored(_merged(texts, hot).select("digest", "keep_id", "group_size"), "text-winners")
    if winners.groupBy("digest").count().where("count > 1").isEmpty():
        salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        is_hot = F.broadcast(hot.withColumn("hot", F.lit(True)))
        spread = winners.join(F.broadcast(hot), "digest", "left_semi").withColumn("salt", salts)
        results = winners.join(F.broadcast(hot), "digest", "left_anti").withColumn("salt", F.lit(0)).unionByName(spread)
        own_salt = F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).otherwise(0)
        members = ids.join(is_hot, "digest", "left").withColumn("salt", own_salt).join(results, ["digest", "salt"])
    else:
        members = texts.join(_merged(texts, hot), ["digest", "text"])
    return members.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text no row with a larger id has, with all their columns.

    Of rows with the same id and text, any one stays.
    """
    kept = exact_copies(docs).where("kept").select(F.col("doc_id").alias("_kept"), F.col("digest").alias("_of"))
    rows = docs.withColumn("_digest", sha256(F.coalesce("text", F.lit(""))))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_kept")) & (F.col("_digest") == F.col("_of"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies in the ``documents`` table."""
    return exact_copies(read(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")
