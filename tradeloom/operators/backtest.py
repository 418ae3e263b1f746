"""Replay of forecasting models over the history since they were saved.

Each symbol's minute candles are numbered and cut into blocks of equal size.
A block also holds the candles just before it, which the first forecasts take
as input, and those just after it, which the last ones are compared with. So
every hour is replayed in one block. A symbol's models are dealt into sets, and
every block with every set is a piece of work of its own: a block's candles
travel once for a whole set of models.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions import lstm
from tradeloom.functions.timecols import epoch_seconds
from tradeloom.operators.models import CONTEXT, HORIZON, MOST_TASKS
from tradeloom.operators.ordered_scan import ordered_scan, running_sum
from tradeloom.sources.store import written_once

BLOCK_CANDLES = 10_000
SET_MODELS = 32
TIE = 1e-9
_ERRORS = "model_id long, compared long, model_error double, naive_error double"


def candle_blocks(minute_candles: DataFrame, size: int = BLOCK_CANDLES) -> DataFrame:
    """``(symbol, block, candles)``: candles oldest first, and in ``own`` whether they are the block's or a neighbour's."""
    if size < CONTEXT:
        raise ValueError(f"a block must hold the {CONTEXT} candles that a forecast takes as input")
    numbered = ordered_scan(minute_candles.select("symbol", "time", "open", "high", "low", "close"), "symbol", ["time"], {"n": running_sum(F.lit(1))})
    at, block = (F.col("n") - 1) % size, F.floor((F.col("n") - 1) / size)
    nearby = F.array_compact(F.array(block, F.when(at >= size - CONTEXT, block + 1), F.when((at < HORIZON) & (block > 0), block - 1)))
    placed = numbered.withColumn("_own", block).withColumn("block", F.explode(nearby))
    candle = F.struct(epoch_seconds(F.col("time")).alias("time"), "open", "high", "low", "close", (F.col("_own") == F.col("block")).alias("own"))
    return placed.groupBy("symbol", "block").agg(F.array_sort(F.collect_list(candle)).alias("candles"))


def replay(params: dict, norm: float, start: int, times: np.ndarray, prices: np.ndarray, own: np.ndarray) -> tuple[int, float, float]:
    """Compared steps and summed errors of a model and of the last close, over all full hours from ``start``.

    An hour counts in the block that holds its last input candle.
    """
    hours = np.unique(times[times % 3600 < 60 * HORIZON] // 3600 * 3600)
    hours = hours[hours >= start]
    ends = np.searchsorted(times, hours)  # inputs are the candles before this one
    usable = (ends > 0) & own[np.maximum(ends, 1) - 1]
    hours, ends = hours[usable], ends[usable]
    compared, error, naive = 0, 0.0, 0.0
    widths = np.minimum(ends, CONTEXT)
    for width in np.unique(widths):
        these = widths == width
        inputs = prices[ends[these][:, None] - width + np.arange(width)]
        steps = lstm.predict_many(params, inputs / norm, HORIZON)[..., 3] * norm
        minutes = hours[these][:, None] + 60 * np.arange(HORIZON)
        found = np.minimum(np.searchsorted(times, minutes), len(times) - 1)
        known = times[found] == minutes
        actual = prices[found, 3]
        compared += int(known.sum())
        error += float(np.abs(steps - actual)[known].sum())
        naive += float(np.abs(inputs[:, -1:, 3] - actual)[known].sum())
    return compared, error, naive


def _replay_rows(batches):
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            fields = [np.array([c[name] for c in row.candles]) for name in ("time", "open", "high", "low", "close", "own")]
            times, prices, own = fields[0], np.stack(fields[1:5], axis=1).astype(float), fields[5].astype(bool)
            for model in row.models:
                params = lstm.from_flat(model["layers"], model["output"], model["output_bias"])
                if params is not None:
                    out.append((model["model_id"], *replay(params, model["norm"], model["start"], times, prices, own)))
        yield pd.DataFrame(out, columns=["model_id", "compared", "model_error", "naive_error"])


def model_sets(runnable: DataFrame, size: int = SET_MODELS) -> DataFrame:
    """``(symbol, set, models, start)``: each symbol's models, ``size`` together in the order of their starts."""
    place = F.row_number().over(Window.partitionBy("symbol").orderBy("start", "model_id")) - 1
    keys = runnable.select("model_id", "symbol", "start").distinct().withColumn("set", F.floor(place / size))
    model = F.struct("model_id", "norm", "start", "layers", "output", "output_bias")
    return runnable.join(keys, ["model_id", "symbol", "start"]).groupBy("symbol", "set").agg(F.collect_list(model).alias("models"), F.min("start").alias("start"))


def backtest_models(models: DataFrame, weights: DataFrame, minute_candles: DataFrame, block_candles: int = BLOCK_CANDLES) -> DataFrame:
    """Every model's mean error since its ``date``, and each symbol's best model.

    ``models`` has model_id, symbol, date and norm. At every full hour, ten
    steps are forecast from the symbol's latest candles, and compared with the
    minutes that have a candle, beside a forecast that repeats the last close.
    Models that can't run, or have nothing to compare, keep a row.
    """
    start = F.ceil(epoch_seconds(F.timestamp_add("MILLISECOND", F.lit(999), F.col("date"))) / 3600) * 3600
    runnable = models.where("norm <> 0").select("model_id", "symbol", "norm", start.alias("start")).join(weights.select("model_id", "layers", "output", "output_bias"), "model_id")
    sets = written_once(model_sets(runnable), "model-sets")
    blocks = written_once(candle_blocks(minute_candles, block_candles), "candle-blocks")
    work = sets.join(blocks, "symbol").where(F.element_at("candles", -1)["time"] >= F.col("start"))
    # Small but slow rows. Spark merges small partitions unless their number is given.
    pairs = sets.select("symbol").join(blocks.select("symbol"), "symbol").count()
    errors = work.repartitionByRange(min(max(pairs, 1), MOST_TASKS), "block", "set", "symbol").mapInPandas(_replay_rows, _ERRORS).groupBy("model_id").agg(*[F.sum(c).alias(c) for c in ("compared", "model_error", "naive_error")])
    scored = models.select("model_id", "symbol", "date").join(errors, "model_id", "left")
    scored = scored.withColumn("model_mae", F.try_divide("model_error", "compared")).withColumn("naive_mae", F.try_divide("naive_error", "compared"))
    scored = scored.withColumn("error_ratio", F.try_divide("model_mae", "naive_mae"))
    of_symbol = Window.partitionBy("symbol")
    near_lowest = F.coalesce(F.col("error_ratio") <= F.min("error_ratio").over(of_symbol) * (1 + TIE), F.lit(False))
    ranked = scored.withColumn("_near", near_lowest)
    newest = F.max(F.when(F.col("_near"), F.struct("date", "model_id"))).over(of_symbol)
    best = F.col("_near") & (newest["model_id"] == F.col("model_id"))
    return ranked.select("model_id", "symbol", F.coalesce("compared", F.lit(0)).cast("long").alias("compared"), "model_mae", "naive_mae", "error_ratio", best.alias("best"))
