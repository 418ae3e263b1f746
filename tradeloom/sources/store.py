"""Idempotent writers for the stored tables.

Parquet has no transactions, so every writer is shaped so that a rerun, or a
run after an interrupted one, leaves the same table as one clean run:

* ``replace_partitions`` overwrites exactly the partitions present in the new
  data (dynamic partition overwrite) and leaves the others untouched;
* ``append_missing`` appends only rows whose key is not stored yet;
* ``replace_table`` rewrites a derived table as a whole.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tradeloom.session import fresh_dir


def exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table is stored at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, as Spark's own writers make it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``; none where it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    if not exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, also when it has no rows or was never written."""
    found = read_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under the checkpoint folder and reads it back."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions that ``df`` holds rows for."""
    # Unlike repartition, the hint splits a large partition over several tasks.
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def empty_other_partitions(df: DataFrame, path: str, column: str, values: list) -> None:
    """Leave no rows in those stored partitions of ``values`` for which ``df`` has none."""
    spark = df.sparkSession
    filled = {r[0] for r in df.select(column).distinct().collect()}
    for value in set(values) - filled:
        partition = join_path(path, f"{column}={value}")
        if exists(spark, partition):
            df.drop(column).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(partition)


def replace_rows(df: DataFrame, path: str, key: list[str], partition_by: list[str]) -> None:
    """Store the rows of ``df`` in place of stored rows with the same ``key``.

    Other rows of the partitions that ``df`` touches are kept: both are put
    together in a folder of this run before the partitions are replaced.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}._staging-{uuid.uuid4().hex[:12]}"
    df.write.parquet(join_path(staging, "new"))
    new = spark.read.schema(df.schema).parquet(join_path(staging, "new"))
    stored = read_or_none(spark, path, df.schema)
    if stored is not None:
        beside = stored.join(new.select(*partition_by).distinct(), partition_by, "left_semi").join(new.select(*key), key, "left_anti")
        new.unionByName(beside).write.parquet(join_path(staging, "all"))
        new = spark.read.schema(df.schema).parquet(join_path(staging, "all"))
    replace_partitions(new, path, partition_by)


def append_missing(df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not stored at ``path``; returns them.

    The new rows are checkpointed by the write itself: they are written once
    and the returned DataFrame reads them back from the file listing of that
    write, so a later read of the table does not change them.
    """
    spark = df.sparkSession
    stored = read_or_none(spark, path, df.schema)
    new = df if stored is None else df.join(stored.select(*key).distinct(), key, "left_anti")
    staging = f"{path.rstrip('/')}._staging-{uuid.uuid4().hex[:12]}"
    new.write.parquet(staging)
    fresh = spark.read.schema(df.schema).parquet(staging)
    fresh.write.mode("append").parquet(path)
    return fresh


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the whole table at ``path`` and read it back."""
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)
