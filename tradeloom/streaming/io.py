"""Stream sources and exactly-once sinks.

Stateful aggregates run in update mode and are written by ``foreachBatch`` to
a changelog table partitioned by micro-batch id. Rewriting a batch after a
restart replaces its partition, so replays never duplicate; the current state
is the newest row per key. Every ``SNAPSHOT_EVERY`` batches the state is
written beside the table, and readers start from the newest complete one. Append-only streams use the file sink, whose
metadata log makes output exactly-once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradeloom.sources import store
from tradeloom.sources.tables import SCHEMAS, table_path

DEFAULT_TRIGGER = "300 seconds"  # the delivery buffer of the feed
SNAPSHOT_EVERY = 100  # batches


def read_table_stream(spark: SparkSession, folder: str, name: str, files: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table as they appear in ``folder``.

    ``files`` is a glob on file names; in a landing folder it is typically
    ``*.parquet``. Without it the table ``<name>.parquet`` is read, which may be
    one file or a folder of part files.
    """
    if files is None and store.is_folder(spark, table_path(folder, name)):
        folder, files = table_path(folder, name), "*"
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", files or f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start(writer, trigger: str | None) -> StreamingQuery:
    """Starts a stream that runs every ``trigger``, or once over what is there if that is None."""
    timed = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return timed.start()


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}.snapshots"


def _newest_snapshot(spark: SparkSession, path: str) -> int:
    """The batch before which the newest complete snapshot was taken; 0 without one."""
    taken = [int(name.partition("=")[2]) for name in store.children(spark, _snapshots(path)) if name.startswith("before=")]
    return max((n for n in taken if store.exists(spark, os.path.join(_snapshots(path), f"before={n}", "_SUCCESS"))), default=0)


def write_changelog(
    df: DataFrame, path: str, checkpoint: str, key: list[str], trigger: str | None = DEFAULT_TRIGGER, snapshot_every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    """Start an update-mode stream whose changed rows, one for each ``key``, land in ``path/batch_id=N``.

    A snapshot holds the state before a batch. One that was interrupted is
    ignored, and written anew when the batch is repeated.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % snapshot_every == 0 and _newest_snapshot(spark, path) < batch_id:
            state = _newest_rows(_changes(spark, path, batch.schema), key)
            state.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(os.path.join(_snapshots(path), f"before={batch_id}"))
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    writer = df.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def _changes(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest snapshot and the batches after it."""
    logged = StructType([*schema.fields]).add("batch_id", "long")
    start = _newest_snapshot(spark, path)
    later = [name for name in store.children(spark, path) if name.startswith("batch_id=") and int(name.partition("=")[2]) >= start]
    rows = spark.createDataFrame([], logged)
    if later:
        rows = spark.read.schema(logged).option("basePath", path).parquet(*[os.path.join(path, name) for name in later])
    if start:
        rows = rows.unionByName(spark.read.schema(logged).parquet(os.path.join(_snapshots(path), f"before={start}")))
    return rows


def _newest_rows(log: DataFrame, key: list[str]) -> DataFrame:
    rest = [c for c in log.columns if c not in key]
    newest = log.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_s"))
    return newest.select(*key, *[F.col(f"_s.{c}").alias(c) for c in rest])


def latest_state(spark: SparkSession, path: str, key: list[str], schema: StructType | None = None) -> DataFrame:
    """The newest row per key of a changelog table; ``schema`` is needed where it may be empty."""
    if schema is None:
        schema = spark.read.parquet(path).drop("batch_id").schema
    return _newest_rows(_changes(spark, path, schema), key).drop("batch_id")


def write_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start an append-mode stream into a Parquet file sink (exactly-once via its log)."""
    writer = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start(writer, trigger)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def paths(root: str) -> tuple[str, str]:
    """(table path, checkpoint path) of a stream's output folder."""
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")
