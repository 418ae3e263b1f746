"""Lists of ad hoc SQL queries over stored tables."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.candles import candles
from tradeloom.plans.trade_reports import parsed_trades
from tradeloom.session import fresh_dir
from tradeloom.sources import store
from tradeloom.sources.tables import read_table

# One query for each kind of table, and one that fails.
STATEMENTS = (
    "SELECT symbol, count(*) AS n FROM btc_candle_hours WHERE close > open GROUP BY symbol",
    "SELECT count(*) AS n FROM trades WHERE trade_date = DATE '2026-02-10'",
    "SELECT id FROM trainOps WHERE train",
    "SELECT price FROM no_such_table",
    "SELECT m.symbol, count(*) AS n FROM guesses g JOIN models m ON g.model_id = m.model_id GROUP BY m.symbol",
)
RESULTS = "statement int, ok boolean, fields array<string>"


def store_queried_tables(spark: SparkSession, root: str, out: str) -> None:
    """Store typed trades and candles under ``out``, and name all tables for SQL."""
    typed = store.replace_table(parsed_trades(spark, root), store.join_path(out, "trades"), ("trade_date",))
    tables = {"trades": typed}
    for name, unit in (("btc_candle_minutes", "minute"), ("btc_candle_hours", "hour")):
        tables[name] = store.replace_table(candles(typed, unit), store.join_path(out, name))
    for name, source in (("trainOps", "train_ops"), ("models", "models"), ("guesses", "guesses")):
        tables[name] = read_table(spark, root, source)
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def _as_text(result: DataFrame) -> DataFrame:
    """Each row as the list of its values; columns may share a name."""
    named = result.toDF(*[f"_{k}" for k in range(len(result.columns))])
    return named.select(F.array(*[F.col(c).cast("string") for c in named.columns]).alias("fields"))


def run_sql_script(spark: SparkSession, root: str, statements: tuple[str, ...] = STATEMENTS, out: str | None = None) -> DataFrame:
    """Answers each of ``statements`` from stored tables; returns ``(statement, ok, fields)`` for every result row.

    A statement that fails gives one row without fields, and the others still
    run. Results are written by the tasks that compute them, to ``out/results``.
    """
    out = out or fresh_dir(spark, "sql-script")
    store_queried_tables(spark, root, out)
    answers = spark.createDataFrame([], RESULTS)
    for number, text in enumerate(statements, 1):
        try:
            rows = store.replace_table(_as_text(spark.sql(text)), store.join_path(out, "results", f"statement={number}"))
            answer = rows.select(F.lit(number).alias("statement"), F.lit(True).alias("ok"), "fields")
        except PySparkException:
            answer = spark.createDataFrame([(number, False, None)], RESULTS)
        answers = answers.unionByName(answer)
    return answers
