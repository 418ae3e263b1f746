"""Token counts of documents in flat token files that have no index.

Such a file is only token ids, with an end-of-document id after each document.
It is read in byte ranges of equal size, each in any task: one vectorised
search per range finds the separators. Documents run across ranges, so a
prefix scan over the ranges' summaries tells each how many documents came
before it and where the document that is open at its start began.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.llm.tables import read, stored
from tradeloom.llm.tokens import default_tokenizer, load_encoder
from tradeloom.llm.words import text_slices
from tradeloom.session import fresh_dir

#: The id that ends a document in the byte-level vocabulary.
END_OF_DOCUMENT = 50256
BLOCK_TOKENS = 1 << 19
TASK_BYTES = 32 << 20

# A document's id stands before its tokens as 15-bit digits, lowest first, which are never the separator.
ID_TOKENS, _ID_BITS = 5, 15
_NO_ID = 16  # as the highest digit; a 64-bit id leaves only four bits for it

_FOUND = "file string, block long, until long, first array<int>, ends array<long>, heads array<array<int>>"


def _id_tokens(doc_id: int | None) -> list[int]:
    if doc_id is None:
        return [0] * (ID_TOKENS - 1) + [_NO_ID]
    return [(doc_id % 2**64 >> _ID_BITS * k) % 2**_ID_BITS for k in range(ID_TOKENS)]


def _id_of(head: Column) -> Column:
    digits = [F.shiftleft(F.get(head, F.lit(k)).cast("long"), _ID_BITS * k) for k in range(ID_TOKENS)]
    value = digits[0]
    for digit in digits[1:]:
        value = value.bitwiseOR(digit)
    return F.when(F.get(head, F.lit(ID_TOKENS - 1)) != _NO_ID, value)


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Writes ``docs(doc_id, text)`` to the new folder ``path`` as flat files of 16-bit tokens.

    Each document is its id in ``ID_TOKENS`` tokens, its text's tokens and the
    separator. A null or empty text has no tokens. The vocabulary must have
    fewer than 65,536 ids.
    """

    def encode(batches):
        encoder = load_encoder(tokenizer, special=False)
        for batch in text_slices(batches):
            pairs = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            rows = [np.concatenate([_id_tokens(i), encoder(t or "")]).astype("<u2").tobytes() for i, t in pairs]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["tokens"])

    tokens = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "tokens binary")
    # The text writer copies each row's bytes and adds the line separator, here the two bytes of the end-of-document id.
    separator = END_OF_DOCUMENT.to_bytes(2, "little").decode("latin-1")
    tokens.select(F.col("tokens").cast("string").alias("value")).write.option("encoding", "ISO-8859-1").option("lineSep", separator).text(path)


def _read_range(file: str, start: int, size: int) -> np.ndarray:
    """Up to ``size`` tokens of ``file`` from token ``start``."""
    system, name = (fs.LocalFileSystem(), file.removeprefix("file:")) if file.startswith("file:") else fs.FileSystem.from_uri(file)
    with system.open_input_file(name) as source:
        data = source.read_at(2 * size, 2 * start)
    return np.frombuffer(data, dtype="<u2", count=len(data) // 2)


def find_separators(spark: SparkSession, path: str, end_id: int = END_OF_DOCUMENT, head: int = 0, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The separators in the flat token files at ``path``, one row for each range of ``block_tokens``.

    ``ends`` are their positions in the file, and ``heads`` the ``head`` tokens
    after each; ``first`` are those at the file's start. Files may have any size.
    """

    def search(batches):
        for batch in batches:
            for file, block in zip(batch["file"].to_pylist(), batch["block"].to_pylist()):
                start = block * block_tokens
                tokens = _read_range(file, start, block_tokens + head)
                ends = np.flatnonzero(tokens[:block_tokens] == end_id)
                row = {
                    "file": file,
                    "block": block,
                    "until": start + min(len(tokens), block_tokens),
                    "first": tokens[:head].tolist() if block == 0 else None,
                    "ends": ends + start,
                    "heads": [tokens[e + 1 : e + 1 + head].tolist() for e in ends.tolist()],
                }
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    numbers = pa.list_(pa.int32())
    schema = pa.schema({"file": pa.string(), "block": pa.int64(), "until": pa.int64(), "first": numbers, "ends": pa.list_(pa.int64()), "heads": pa.list_(numbers)})
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").where("length >= 2")
    tasks = (files.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    blocks = F.sequence(F.lit(0).cast("long"), F.expr(f"(length div 2 - 1) div {block_tokens}"))
    return files.select("file", F.explode(blocks).alias("block")).repartition(tasks, "file", "block").mapInArrow(search, _FOUND)


def count_tokens(found: DataFrame) -> DataFrame:
    """``(file, doc_no, start, n_tokens, closed, head)`` for every document between the separators ``found``.

    ``n_tokens`` leaves out the separator. Tokens after a file's last separator
    are one more document, which is not ``closed``. Empty files have no
    documents. ``found`` is read twice.
    """
    begun = F.transform(F.arrays_zip("ends", "heads"), lambda e: F.struct((e["ends"] + 1).alias("start"), e["heads"].alias("head")))
    at_start = F.struct(F.lit(0).cast("long").alias("start"), F.col("first").alias("head"))
    own = F.when(F.col("block") == 0, F.concat(F.array(at_start), begun)).otherwise(begun)
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    summaries = found.select("file", "block", F.size("ends").alias("n"), F.get(own, F.size(own) - 1).alias("last"))
    carried = summaries.select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("docs_before"),
        F.last("last", ignorenulls=True).over(before).alias("open"),
        F.lead("block").over(order).isNull().alias("is_last"),
    )
    begins = F.when(F.col("block") == 0, own).otherwise(F.concat(F.array("open"), begun))
    placed = found.join(carried, ["file", "block"]).withColumn("begins", begins).withColumn("n_closed", F.size("ends"))
    tail = F.col("is_last") & (F.col("until") > F.get("begins", F.col("n_closed"))["start"])
    stops = F.when(tail, F.concat("ends", F.array("until"))).otherwise(F.col("ends"))
    rows = placed.select("file", "docs_before", "n_closed", "begins", F.posexplode(stops).alias("i", "stop"))
    rows = rows.withColumn("begin", F.get("begins", F.col("i")))
    return rows.select(
        "file",
        (F.col("docs_before") + F.col("i")).alias("doc_no"),
        F.col("begin.start").alias("start"),
        (F.col("stop") - F.col("begin.start")).alias("n_tokens"),
        (F.col("i") < F.col("n_closed")).alias("closed"),
        F.col("begin.head").alias("head"),
    )


def token_counts(docs: DataFrame, tokenizer: str, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Writes ``docs(doc_id, text)`` as flat token files, and counts each document's tokens there.

    Returns ``(file, doc_no, doc_id, start, n_tokens, closed)``, one row for
    each row of ``docs``, also repeated ones. Null and empty texts have no
    tokens, a null id stays null, and other columns are ignored.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "token-files")
    write_token_files(docs, tokenizer, path)
    counted = count_tokens(stored(find_separators(spark, path, head=ID_TOKENS, block_tokens=block_tokens), "separators"))
    return counted.select("file", "doc_no", _id_of(F.col("head")).alias("doc_id"), (F.col("start") + ID_TOKENS).alias("start"), (F.col("n_tokens") - ID_TOKENS).alias("n_tokens"), "closed")


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table, found in flat token files."""
    return token_counts(read(spark, root, "documents"), tokenizer or default_tokenizer())
