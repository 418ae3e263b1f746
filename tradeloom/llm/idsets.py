"""Joins of a large table with a smaller set of ids, without shuffling all of the table.

A Bloom filter tells most rows whose id is not in the set; only the others take
part in the join. It is as small as the set allows, since every use of it is
sent through the driver, and never larger than ``FILTER_BITS``. When a set
outgrows that, more rows take part, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25
#: A filter has at least so many bits for each that is set; then about one in a thousand other rows passes.
SPARE = 32


def _positions(h: Column, bits: int = FILTER_BITS) -> tuple[Column, Column]:
    return h.bitwiseAND(F.lit(bits - 1)), F.shiftrightunsigned(h, 32).bitwiseAND(F.lit(bits - 1))


def folded(table: np.ndarray) -> np.ndarray:
    """The filter ``table`` with its upper half laid over the lower one, as often as enough bits stay free."""
    n = int(np.bitwise_count(table.view(np.uint64)).sum())
    while len(table) > 1 and n * SPARE <= len(table) * 32:
        table = table[: len(table) // 2] | table[len(table) // 2 :]
    return table


def may_contain(ids: DataFrame, column: str) -> Callable[..., DataFrame]:
    """A function of rows and their key column: the rows whose key is in ``ids``, and few others.

    With ``contained=False`` it returns exactly the other rows, among them those without a key.
    """
    positions = ids.select(F.explode(F.array(*_positions(F.xxhash64(F.col(column).cast("long"))))).alias("p"))
    words = positions.groupBy(F.shiftright("p", 6).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(p & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    table = folded(table)
    row = pa.table({"id_filter_bits": pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), pa.array(table))})
    bits = ids.sparkSession.createDataFrame(row)  # tested by Spark itself, so that no task needs a Python worker for it

    def chosen(rows: DataFrame, key: str = "doc_id", contained: bool = True) -> DataFrame:
        found = [F.getbit(F.get("id_filter_bits", F.shiftright(p, 6).cast("int")), p.bitwiseAND(F.lit(63)).cast("int")) == 1 for p in _positions(F.xxhash64(F.col(key).cast("long")), 64 * len(table))]
        passes = F.col(key).isNotNull() & found[0] & found[1]
        return rows.crossJoin(F.broadcast(bits)).where(passes if contained else ~passes).drop("id_filter_bits")

    return chosen


def without_ids(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """``rows`` whose id is not in ``ids``; rows without an id stay."""
    chosen = may_contain(ids, column)
    return chosen(rows, column, contained=False).unionByName(chosen(rows, column).join(ids.select(column), column, "left_anti").select(*rows.columns))
