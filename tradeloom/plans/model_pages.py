"""All that the model pages show, rebuilt in one run over stored typed trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import forecasts as FC
from tradeloom.operators import registry as RG
from tradeloom.operators.candles import candles
from tradeloom.plans.trade_reports import parsed_trades
from tradeloom.session import fresh_dir
from tradeloom.sources import store
from tradeloom.sources.tables import read_table

_CANDLES = "array<struct<time: timestamp_ntz, open: double, high: double, low: double, close: double>>"


def _in_order(order: str, *fields: str) -> Column:
    """The rows of a group as a list of their ``fields``, by ``order``; nulls stay in their places."""
    rows = F.array_sort(F.collect_list(F.struct(F.col(order).alias("_order"), F.struct(*fields).alias("_row"))))
    return F.transform(rows, lambda r: r["_row"])


def covered_trades(typed: DataFrame, spans: DataFrame) -> DataFrame:
    """The stored trades of those dates that ``spans`` cover; only their partitions are read."""
    dates = typed.select("trade_date").distinct()
    within = F.col("trade_date").between(F.to_date("first_time"), F.to_date("last_time"))
    wanted = [r.trade_date for r in dates.join(spans.select("first_time", "last_time").distinct(), within, "left_semi").collect()]  # one value a day
    return typed.where(F.col("trade_date").isin(wanted))


def model_pages(board: DataFrame, models: DataFrame, guesses: DataFrame, steps: DataFrame, actuals: DataFrame) -> DataFrame:
    """Each row of the job board with every forecast of its model, and the curves drawn for them."""
    losses = RG.loss_curve(models).groupBy("model_id").agg(F.transform(_in_order("point", "err"), lambda r: r["err"]).alias("losses"))
    forecast = steps.groupBy("guess_id").agg(_in_order("step", "time", "open", "high", "low", "close").alias("forecast"))
    actual = actuals.groupBy("guess_id").agg(_in_order("time", "time", "open", "high", "low", "close").alias("actual"))
    drawn = guesses.select("guess_id", "model_id").join(forecast, "guess_id", "left").join(actual, "guess_id", "left")
    pages = (
        board.select("job_id", "model_id", F.col("display_name").alias("title"), "symbol")
        .join(models.select("model_id", "svg"), "model_id", "left")
        .join(losses, "model_id", "left")
        .join(drawn, "model_id", "left")
    )
    return pages.select(
        "job_id",
        "model_id",
        "guess_id",
        "title",
        "symbol",
        "svg",
        F.coalesce("losses", F.array().cast("array<double>")).alias("losses"),
        *[F.coalesce(name, F.array().cast(_CANDLES)).cast(_CANDLES).alias(name) for name in ("forecast", "actual")],
    )


def refresh_model_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store typed trades by date in ``out/trades`` and the model pages, made from them, in ``out/model_pages``."""
    out = out or fresh_dir(spark, "model-pages")
    models, guesses = read_table(spark, root, "models"), read_table(spark, root, "guesses")
    typed = store.replace_table(parsed_trades(spark, root), store.join_path(out, "trades"), ("trade_date",))
    steps = FC.forecast_candles(guesses, models)
    spans = FC.forecast_span(steps)
    actuals = FC.forecast_actuals(spans, candles(covered_trades(typed, spans), "minute"))
    board = RG.job_board(models, read_table(spark, root, "train_ops"), None)
    return store.replace_table(model_pages(board, models, guesses, steps, actuals), store.join_path(out, "model_pages"))
