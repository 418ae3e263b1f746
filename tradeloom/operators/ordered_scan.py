"""Running values over ordered rows of any number, without a task for each key.

A window function puts all rows of a key in one task. Here rows are first cut
into partitions of about equal size along their order, so a busy key is spread
over several. Each partition is scanned on its own, and starts from the state
that the key's earlier partitions leave behind. Those states are a small
table, with a row for each partition and key.

A running value is anything whose parts can be put together: see ``Running``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradeloom.sources.store import written_once


@dataclass(frozen=True)
class Running:
    """A value at each row that depends on the rows before it.

    ``within`` computes it over a window from a partition's first row to its
    current one; ``whole`` is the aggregate that a partition hands on, given the order;
    ``earlier`` combines those of all earlier partitions over a window; and
    ``combine`` puts the earlier partitions' value and the row's own together.
    """

    within: Callable[[WindowSpec], Column]
    whole: Callable[[Column], Column]
    earlier: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Running:
    """Sum up to and including this row; NULL adds nothing, and is the sum of nothing else."""

    def plus(a: Column, b: Column) -> Column:
        return F.coalesce(a + b, a, b)

    return Running(lambda w: F.sum(value).over(w), lambda _: F.sum(value), lambda total, w: F.sum(total).over(w), plus)


def previous(value: Column) -> Running:
    """The last value before this row that is not NULL."""
    return Running(
        lambda w: F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        lambda order: F.max_by(value, F.when(value.isNotNull(), order)),
        lambda last, w: F.last(last, ignorenulls=True).over(w),
        lambda before, own: F.coalesce(own, before),
    )


def ordered_scan(rows: DataFrame, by: str, order: list[str], values: dict[str, Running], partitions: int | None = None) -> DataFrame:
    """``rows`` with a column for each of ``values``, run along ``order`` for every ``by``.

    Rows equal in ``by`` and ``order`` are interchangeable; a NULL ``by`` is a
    key of its own. The rows are written twice to the checkpoint folder: as
    they come, so that they are computed once, and cut into ``partitions``
    (by default the session's number of shuffle partitions).
    """
    given = written_once(rows, "scan-rows")
    count = [partitions] if partitions else []
    cut = written_once(given.repartitionByRange(*count, by, *order).withColumn("_part", F.spark_partition_id()), "scan-parts")

    upto = Window.partitionBy("_part", by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = cut.select("*", *[v.within(upto).alias(f"_own_{name}") for name, v in values.items()])

    parts = cut.groupBy("_part", by).agg(*[v.whole(F.struct(*order)).alias(f"_{name}") for name, v in values.items()])
    before = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(F.col("_part").alias("_of_part"), F.col(by).alias("_of"), *[v.earlier(F.col(f"_{name}"), before).alias(f"_before_{name}") for name, v in values.items()])

    same = (F.col("_part") == F.col("_of_part")) & F.col(by).eqNullSafe(F.col("_of"))
    results = [v.combine(F.col(f"_before_{name}"), F.col(f"_own_{name}")).alias(name) for name, v in values.items()]
    return own.join(carried, same).select(*rows.columns, *results)
