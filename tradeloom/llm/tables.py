"""Reading the text tables, and writing intermediate results once.

Intermediate tables go to the shared checkpoint folder: a later job reads
them back from there, also after executors were lost.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.session import fresh_dir

BATCH_ROWS = 500  # whole texts that a Python worker gets at once; Spark's own 10,000 can be hundreds of MB


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


@contextmanager
def run_once(spark: SparkSession) -> Iterator[None]:
    """For jobs whose result is kept: their shuffle files go as soon as they end, not when the driver next collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under the checkpoint folder and reads it back."""
    path = fresh_dir(df.sparkSession, name)
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = conf.get(key)
    conf.set(key, min(int(rows), BATCH_ROWS) if int(rows) > 0 else BATCH_ROWS)
    try:
        with run_once(df.sparkSession):
            df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(key, rows)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str = "doc_id"):
    """One of five folds, by the CRC-32 of the id's decimal text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5
