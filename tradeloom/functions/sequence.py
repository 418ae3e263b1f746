"""Consecutive numbering of rows without sending them through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.session import checkpoint_root


def consecutive_ids(df: DataFrame, order: list, start: int | object, name: str = "position") -> DataFrame:
    """Add ``name`` = start, start + 1, ... in ``order``, distributed.

    Rows are range-partitioned by ``order``; each partition numbers its own
    rows, and partition offsets come from the per-partition counts, a table
    with one row per partition. ``start`` may be a number or a Column. The
    partitioned rows are written to the checkpoint folder first, so that the
    numbers and the counts come from the same partitions.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    begin = start if not isinstance(start, int) else F.lit(start)
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, begin + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") - 1)
        .drop("_part", "_local", "_before")
    )
