"""Incremental loading of landed files into the stored trade tables.

Each load has a number and writes partitions of that number only: typed trades
and the states of their minutes by ``(trade_date, load)``, quarantined records
and the file report by ``load``. Candles are merged from the states, so a load
doesn't read the trades of earlier ones. The report is written last, in one partition, and decides which files
count as loaded. A run that stopped before it is repeated under the same
number and replaces what the stopped run had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.candle_states import candle_states, merge_states, state_candles
from tradeloom.operators.candles import CANDLE_COLUMNS
from tradeloom.operators.trades import parse_trades, quarantine_bad_records
from tradeloom.session import fresh_dir
from tradeloom.sources import store
from tradeloom.sources.tables import read_table

CANDLE_TABLES = {"minute_candles": "minute", "hourly_candles": "hour", "daily_candles": "day"}
REPORT_COLUMNS = ["file_name", "landed_at", "lines", "envelopes", "trades", "rejected", "first_trade", "last_trade", "trade_dates"]
REPORT = (
    "file_name string, landed_at timestamp_ntz, lines long, envelopes long, trades long, rejected long, "
    "first_trade timestamp_ntz, last_trade timestamp_ntz, trade_dates array<date>, load int"
)


def file_report(records: DataFrame, trades: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per landed file what it held: lines, envelopes, trades, rejects, and the times its trades span.

    Every envelope is either a trade or rejected, and a line without text is
    rejected as a whole, so envelopes follow from the other counts.
    """
    files = records.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce("record", F.lit("")) == "").alias("_empty"),
    )
    found = trades.groupBy(F.col("file_name").alias("_file")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.min("trade_time").alias("first_trade"),
        F.max("trade_time").alias("last_trade"),
        F.sort_array(F.collect_set("trade_date")).alias("trade_dates"),
    )
    left_out = rejected.groupBy(F.col("file_name").alias("_file")).agg(F.count(F.lit(1)).alias("rejected"))
    for part in (found, left_out):
        files = files.join(part, F.col("file_name").eqNullSafe(F.col("_file")), "left").drop("_file")
    files = files.fillna(0, ["trades", "rejected"]).withColumn("trade_dates", F.coalesce("trade_dates", F.array().cast("array<date>")))
    return files.withColumn("envelopes", F.col("trades") + F.col("rejected") - F.col("_empty")).select(*REPORT_COLUMNS)


def load_landed_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the files of ``trade_records`` that ``out`` doesn't have yet; returns the report of all loaded files.

    Stores ``out/trades``, ``out/quarantine``, ``out/candle_states``,
    ``out/minute_candles``, ``out/hourly_candles`` and ``out/daily_candles`` (by
    trade date), and ``out/loaded_files``. A landed file is complete when it
    appears: lines added to a loaded file later are not read.
    """
    out = out or fresh_dir(spark, "landed")
    paths = {name: store.join_path(out, name) for name in ("trades", "quarantine", "candle_states", "loaded_files")}
    records = read_table(spark, root, "trade_records")
    loaded = store.read_or_none(spark, paths["loaded_files"], REPORT)
    number = 1
    if loaded is not None:
        number = loaded.agg(F.coalesce(F.max("load"), F.lit(0))).first()[0] + 1
        known = loaded.select(F.col("file_name").alias("_known"))
        records = records.join(known, F.col("file_name").eqNullSafe(F.col("_known")), "left_anti")
        if records.isEmpty():
            return loaded.select(*REPORT_COLUMNS)

    this_load = F.lit(number).alias("load")
    store.replace_partitions(parse_trades(records).select("*", this_load), paths["trades"], ["trade_date", "load"])
    store.replace_partitions(quarantine_bad_records(records).select("*", this_load), paths["quarantine"], ["load"])

    # Without any trade or reject so far, the tables hold no file to take a schema from.
    stored = spark.read.schema(parse_trades(records).select("*", this_load).schema).parquet(paths["trades"])
    rejected = spark.read.schema(quarantine_bad_records(records).select("*", this_load).schema).parquet(paths["quarantine"])
    new = stored.where(F.col("load") == number)
    # A store from before states were kept has none for its earlier trades.
    unread = new if store.exists(spark, paths["candle_states"]) else stored
    states = candle_states(unread, "trade_date", "load")
    store.replace_partitions(states, paths["candle_states"], ["trade_date", "load"])
    touched = [r.trade_date for r in new.select("trade_date").distinct().collect()]  # one value a day
    if touched:
        of_days = spark.read.schema(states.schema).parquet(paths["candle_states"]).where(F.col("trade_date").isin(touched))
        for name, unit in CANDLE_TABLES.items():
            merged = state_candles(merge_states(of_days, unit)).select(*CANDLE_COLUMNS, F.to_date("time").alias("trade_date"))
            store.replace_partitions(merged, store.join_path(out, name), ["trade_date"])

    report = file_report(records, new, rejected.where(F.col("load") == number)).select("*", this_load)
    store.replace_partitions(report, paths["loaded_files"], ["load"])
    return spark.read.schema(REPORT).parquet(paths["loaded_files"]).select(*REPORT_COLUMNS)
