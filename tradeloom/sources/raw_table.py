"""The raw trade table with its many small files packed into few large ones.

A landing stream adds files every few minutes. ``pack_files`` copies those of
a day into large files beside the table, under ``<table>.packed``, and then
lists which files they replace. The list counts once Spark has marked it
complete, all at once, so ``read_raw`` finds every row exactly once at any
moment: in a packed file, or in a file that no complete list names. A run
that stopped early leaves files that nobody reads, and a later run starts
anew. Replaced files stay where they are, for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections import Counter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.sources import store

DAY = "ingest_date"
FILE_BYTES = 256 << 20


def _packed(table: str, part: str) -> str:
    return f"{table.rstrip('/')}.packed/{part}"


def _current_files(spark: SparkSession, table: str, schema: StructType) -> tuple[list[str], list[str]]:
    """The files that hold the table now: those of the landing stream, and packed ones."""
    lists = _packed(table, "replaced")
    runs = [run for run in store.children(spark, lists) if store.exists(spark, f"{lists}/{run}/_SUCCESS")]
    replaced: set[str] = set()
    packed: list[str] = []
    if runs:
        replaced = {r.file for r in spark.read.schema("file string").parquet(*[f"{lists}/{run}" for run in runs]).collect()}
        base = _packed(table, "rows")
        packed = spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{run}" for run in runs]).inputFiles()
    landed = spark.read.schema(schema).parquet(table).inputFiles() if store.exists(spark, table) else []
    return [f for f in landed if f not in replaced], [f for f in packed if f not in replaced]


def _rows(spark: SparkSession, table: str, schema: StructType, landed: list[str], packed: list[str]) -> DataFrame:
    rows = spark.createDataFrame([], schema)
    for base, files in ((table, landed), (_packed(table, "rows"), packed)):
        if files:
            found = spark.read.schema(schema).option("basePath", base).parquet(*map(unquote, files))
            rows = rows.unionByName(found.select(*schema.names))
    return rows


def read_raw(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of the raw table, from packed files where there are any."""
    return _rows(spark, table, schema, *_current_files(spark, table, schema))


def files_by_day(spark: SparkSession, table: str, schema: StructType) -> Counter:
    """How many files a reader of each day reads."""
    return Counter(unquote(f).split(f"{DAY}=")[1].split("/")[0] for files in _current_files(spark, table, schema) for f in files)


def pack_files(spark: SparkSession, table: str, schema: StructType, file_bytes: int = FILE_BYTES) -> None:
    """Packs each day that has more files than its size needs.

    Rows keep all their columns, and repeated rows stay repeated. Files that
    land meanwhile are read as they are until the next run.
    """
    landed, packed = _current_files(spark, table, schema)
    sizes = [
        spark.read.schema(schema).option("basePath", base).parquet(*map(unquote, files)).select(DAY, F.col("_metadata.file_size").alias("bytes"), F.col("_metadata.file_path").alias("file")).distinct()
        for base, files in ((table, landed), (_packed(table, "rows"), packed))
        if files
    ]
    if not sizes:
        return
    files = sizes[0] if len(sizes) == 1 else sizes[0].union(sizes[1])
    days = files.groupBy(DAY).agg(F.count("*").alias("files"), F.ceil(F.sum("bytes") / file_bytes).alias("needed")).where("files > needed")
    needed = {str(r[DAY]): r.needed for r in days.collect()}  # one row a day
    if not needed:
        return

    def of_day(names: list[str], day: str) -> list[str]:
        return [f for f in names if unquote(f).split(f"{DAY}=")[1].split("/")[0] == day]

    run = f"run={uuid.uuid4().hex[:12]}"
    columns = [c for c in schema.names if c != DAY]
    replaced: list[str] = []
    # A write of several days sorts its rows by day, and holds a whole file's rows for that. One day's rows just pass through.
    for day, count in sorted(needed.items()):
        own = of_day(landed, day), of_day(packed, day)
        if any(own):
            _rows(spark, table, schema, *own).select(*columns).repartition(count, *columns).write.parquet(_packed(table, f"rows/{run}/{DAY}={day}"))
            replaced += own[0] + own[1]
    if not replaced:
        return
    spark.createDataFrame([(f,) for f in replaced], "file string").coalesce(1).write.parquet(_packed(table, f"replaced/{run}"))
