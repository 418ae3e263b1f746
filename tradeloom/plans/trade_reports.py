"""Trade and candle reports as jobs over a folder of tables.

Each job takes ``(spark, root)``: ``root`` holds ``trade_records.parquet`` and
the other tables. The landed records are split, parsed and reported in one
lazy plan, so Catalyst prunes every column the report does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import candles as C
from tradeloom.operators import reports as R
from tradeloom.operators.trades import parse_trades, quarantine_bad_records
from tradeloom.sources import store
from tradeloom.sources.landing import split_landed_records
from tradeloom.sources.tables import read_table

AS_OF = R.DEFAULT_AS_OF


def parsed_trades(spark: SparkSession, root: str, rounding: str = "nearest") -> DataFrame:
    """Typed trades of every landed record under ``root``, parsed anew."""
    return parse_trades(read_table(spark, root, "trade_records"), rounding)


def trades(spark: SparkSession, root: str) -> DataFrame:
    """Typed trades under ``root``: those stored in ``root/trades``, by trade date, or parsed ones where none are.

    ``store_typed_trades`` and ``loading.load_landed_files`` store them there
    with ``out=root``. Stored trades are as recent as the last such run.
    """
    parsed = parsed_trades(spark, root)
    stored = store.read_or_none(spark, store.join_path(root, "trades"), parsed.schema)
    return parsed if stored is None else stored.select(*parsed.columns)


def split_records(spark: SparkSession, root: str) -> DataFrame:
    return split_landed_records(read_table(spark, root, "trade_records"))


def typed_trades(spark: SparkSession, root: str) -> DataFrame:
    return parsed_trades(spark, root)


def bad_records(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_bad_records(read_table(spark, root, "trade_records"))


def minute_candles(spark: SparkSession, root: str) -> DataFrame:
    return C.candles(trades(spark, root), "minute")


def minute_candles_as_written(spark: SparkSession, root: str) -> DataFrame:
    return C.candles(trades(spark, root), "minute", "as_written")


def minute_candles_floor(spark: SparkSession, root: str) -> DataFrame:
    return C.candles(parsed_trades(spark, root, rounding="floor"), "minute")


def hourly_candles(spark: SparkSession, root: str) -> DataFrame:
    return C.candles(trades(spark, root), "hour")


def hourly_candles_as_written(spark: SparkSession, root: str) -> DataFrame:
    return C.candles(trades(spark, root), "hour", "as_written")


def daily_candles(spark: SparkSession, root: str) -> DataFrame:
    return C.candles(trades(spark, root), "day")


def candle_minima(spark: SparkSession, root: str) -> DataFrame:
    return C.candle_minima(hourly_candles(spark, root))


def candle_direction(spark: SparkSession, root: str) -> DataFrame:
    return C.candle_direction(minute_candles(spark, root))


def candles_between(
    spark: SparkSession, root: str, symbol: str = "ORBUSDT", start="2026-02-10 12:00:00", end="2026-02-10 13:00:00"
) -> DataFrame:
    return C.candles_between(minute_candles(spark, root), symbol, start, end)


def trade_activity(spark: SparkSession, root: str) -> DataFrame:
    return R.trade_activity(trades(spark, root))


def minute_candles_24h(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return R.minute_candles_24h(trades(spark, root), as_of)


def hourly_candles_7d(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return R.hourly_candles_7d(trades(spark, root), as_of)


def minute_volume_24h(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return R.minute_volume_24h(trades(spark, root), as_of)


def hourly_volume_7d(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return R.hourly_volume_7d(trades(spark, root), as_of)


def hourly_candles_with_volume_7d(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return R.hourly_candles_with_volume_7d(trades(spark, root), as_of)


def stats_24h(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return R.stats_24h(trades(spark, root), as_of)


def stats_24h_global(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return R.stats_24h_global(trades(spark, root), as_of)


def daily_symbol_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_symbol_summary(trades(spark, root))


def top_symbols_by_notional(spark: SparkSession, root: str) -> DataFrame:
    return R.top_symbols_by_notional(trades(spark, root))


def symbol_catalog(spark: SparkSession, root: str) -> DataFrame:
    return R.symbol_catalog(trades(spark, root))


def landing_delay_report(spark: SparkSession, root: str) -> DataFrame:
    return R.landing_delay_report(trades(spark, root))


def landing_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.landing_lag_quantiles(trades(spark, root))


def approx_notional_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_notional_quantiles(trades(spark, root))


def approx_distinct_orders_hourly(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_distinct_orders_hourly(trades(spark, root))


def duplicate_trade_report(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicate_trade_report(trades(spark, root))


def latest_candles(spark: SparkSession, root: str, n: int = 11520) -> DataFrame:
    return C.latest_candles(minute_candles(spark, root), n)


def normalize_candles(spark: SparkSession, root: str, norm: float = 7800.0) -> DataFrame:
    return C.normalize_candles(minute_candles(spark, root), norm)


def chunk_sequences(spark: SparkSession, root: str, n: int = 11520, seq_len: int = 5) -> DataFrame:
    return C.chunk_sequences(latest_candles(spark, root, n), seq_len)


def running_totals(spark: SparkSession, root: str) -> DataFrame:
    from tradeloom.operators.ticker import running_totals as totals

    return totals(trades(spark, root))


def tick_direction(spark: SparkSession, root: str) -> DataFrame:
    from tradeloom.operators.ticker import tick_direction as ticks

    return ticks(trades(spark, root))


def feed_latency_hourly(spark: SparkSession, root: str) -> DataFrame:
    from tradeloom.operators.ticker import feed_latency_hourly as latency
    from tradeloom.operators.trades import parse_messages

    feed = read_table(spark, root, "ticker_feed")
    return latency(parse_messages(feed, "message", ("seq", "received_at")))


def store_typed_trades(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse every landed record, store typed trades by trade date and rejects in quarantine.

    Writes ``out/trades`` (partitioned by ``trade_date``; only the dates
    present are replaced, so a rerun is idempotent) and ``out/quarantine``;
    returns the stored trades.
    """
    from tradeloom.operators.trades import TRADE_COLUMNS
    from tradeloom.session import fresh_dir

    out = out or fresh_dir(spark, "typed_trades")
    trades_path = store.join_path(out, "trades")
    typed = parsed_trades(spark, root)
    store.replace_partitions(typed, trades_path, ["trade_date"])
    store.replace_table(bad_records(spark, root), store.join_path(out, "quarantine"))
    return store.read_stored(spark, trades_path, typed.schema).select(*TRADE_COLUMNS)


def store_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the records that yield no trade to ``out/quarantine`` and return them."""
    from tradeloom.session import fresh_dir

    out = out or fresh_dir(spark, "quarantine")
    return store.replace_table(bad_records(spark, root), store.join_path(out, "quarantine"))


def rebuild_trade_dates(spark: SparkSession, root: str, dates=None, out: str | None = None) -> DataFrame:
    """Recompute stored typed trades for the chosen trade dates (default: all).

    Only the partitions of those dates are replaced, also where no trade is
    left; other dates are left as stored. Running it twice leaves the same table as running it once.
    """
    import datetime as dt

    from pyspark.sql import functions as F

    from tradeloom.operators.trades import TRADE_COLUMNS
    from tradeloom.session import fresh_dir

    out = out or fresh_dir(spark, "typed_trades")
    chosen = parsed_trades(spark, root)
    if dates is not None:
        wanted = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates]
        chosen = chosen.where(F.col("trade_date").isin(wanted))
    path = store.join_path(out, "trades")
    store.replace_partitions(chosen, path, ["trade_date"])
    if dates is not None:
        store.empty_other_partitions(chosen, path, "trade_date", wanted)
    stored = spark.read.schema(chosen.schema).parquet(path).select(*TRADE_COLUMNS)
    if dates is not None:
        stored = stored.where(F.col("trade_date").isin(wanted))
    return stored


def vwap_minute(spark: SparkSession, root: str) -> DataFrame:
    return R.vwap_minute(trades(spark, root))


def candle_gaps(spark: SparkSession, root: str) -> DataFrame:
    return C.candle_gaps(minute_candles(spark, root))


def reconcile_trades(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store each trade of the landed and the live feed once, by trade date, in ``out/reconciled_trades``.

    A rerun replaces the table, so later deliveries never add a second row.
    """
    from tradeloom.operators.trades import parse_messages
    from tradeloom.session import fresh_dir

    out = out or fresh_dir(spark, "reconciled")
    one_each = R.reconcile_trades(trades(spark, root), parse_messages(read_table(spark, root, "ticker_feed")))
    return store.replace_table(one_each, store.join_path(out, "reconciled_trades"), ("trade_date",)).select(*one_each.columns)


DASHBOARD_SCHEMA = (
    "report string, symbol string, time timestamp_ntz, label string, open double, high double, low double, close double, volume double, "
    "volumeprice double, minprice double, maxprice double, totalprice double, trades bigint, volume_text string, notional_text string, trades_text string"
)


def refresh_dashboard(spark: SparkSession, root: str, out: str | None = None, as_of=AS_OF) -> DataFrame:
    """Store typed trades by date in ``out/trades`` and every dashboard report, made from them, beside it.

    Records are parsed once; the reports read only the dates they cover.
    Returns the rows of all reports, named in column ``report``.
    """
    from pyspark.sql import functions as F

    from tradeloom.session import fresh_dir

    out = out or fresh_dir(spark, "dashboard")
    typed = store.replace_table(parsed_trades(spark, root), store.join_path(out, "trades"), ("trade_date",))
    rows = spark.createDataFrame([], DASHBOARD_SCHEMA)
    for name, report in R.dashboard_reports(typed, as_of).items():
        saved = store.replace_table(report, store.join_path(out, name))
        rows = rows.unionByName(saved.withColumn("report", F.lit(name)), allowMissingColumns=True)
    return rows
