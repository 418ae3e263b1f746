"""The typed trades view and the quarantine of records that yield no trade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.messages import (
    BARE_PATH,
    ENVELOPE_PATH,
    is_valid_trade,
    message_columns,
    message_struct,
    parse_document,
    rejection_reason,
)
from tradeloom.sources.landing import split_landed_records

TRADE_COLUMNS = [
    "file_name",
    "line_no",
    "envelope_no",
    "landed_at",
    "symbol",
    "trade_id",
    "trade_time",
    "trade_time_ms",
    "trade_date",
    "event_time",
    "event_type",
    "price",
    "quantity",
    "dollar",
    "buyer_order_id",
    "seller_order_id",
    "market_maker",
]

FIELD_ORDER = [c for c in TRADE_COLUMNS if c not in ("file_name", "line_no", "envelope_no", "landed_at")]


LINEAGE = ("file_name", "line_no", "envelope_no", "landed_at")


def _messages(rows: DataFrame, text: str, path: str, keep: tuple[str, ...]) -> DataFrame:
    """Each row's message as column ``_msg``; the text is parsed in a projection of its own, so only once."""
    return rows.select(*keep, parse_document(F.col(text)).alias("_doc")).select(*keep, message_struct(F.col("_doc"), path).alias("_msg"))


def typed_rows(parsed: DataFrame, keep: tuple[str, ...], rounding: str = "nearest") -> DataFrame:
    """Typed trade rows of parsed messages (column ``_msg``), invalid ones left out.

    The typed fields are computed in one projection, where Spark shares the
    common sub-expressions. See ``computed_once`` for the filter.
    """
    fields = message_columns(F.col("_msg"), rounding)
    typed = parsed.select(*keep, *[fields[name].alias(name) for name in FIELD_ORDER])
    return computed_once(typed, is_valid_trade({name: F.col(name) for name in FIELD_ORDER})).select(*keep, *FIELD_ORDER)


def computed_once(rows: DataFrame, condition: Column) -> DataFrame:
    """The rows for which ``condition`` holds, without computing their columns twice.

    A plain filter would be pushed below the projection that parses messages,
    and parse each a second time, and so would those that joins add. They can't
    pass the explosion of a one-element array that holds the whole row.
    """
    one = F.when(condition, F.array(F.struct(*rows.columns)))
    return rows.select(F.explode_outer(one).alias("_row")).where("_row is not null").select("_row.*")


def parse_trades(records: DataFrame, rounding: str = "nearest") -> DataFrame:
    """Typed trades from landed records (batch or stream).

    Splits each line into envelopes, parses every envelope once and keeps those
    with a convertible id, numeric trade time and price. Every envelope
    occurrence is its own row: re-sent copies are not removed.
    """
    envelopes = split_landed_records(records)
    return typed_rows(_messages(envelopes, "raw", ENVELOPE_PATH, LINEAGE), LINEAGE, rounding)


def quarantine_bad_records(records: DataFrame, rounding: str = "nearest") -> DataFrame:
    """Landed lines and envelopes that yield no trade, with the reason.

    Null or empty lines give one row with reason ``empty`` and no envelope;
    rejected envelopes keep their text for replay.
    """
    empty = records.where(F.col("record").isNull() | (F.col("record") == "")).select(
        "file_name",
        "line_no",
        F.lit(None).cast("int").alias("envelope_no"),
        "landed_at",
        F.lit("empty").alias("reason"),
        F.lit(None).cast("string").alias("raw"),
    )
    envelopes = split_landed_records(records)
    parsed = _messages(envelopes, "raw", ENVELOPE_PATH, (*LINEAGE, "raw"))
    fields = message_columns(F.col("_msg"), rounding)
    judged = parsed.select(*LINEAGE, rejection_reason(F.col("_msg"), fields).alias("reason"), "raw")
    return empty.unionByName(computed_once(judged, F.col("reason").isNotNull()))


def parse_messages(feed: DataFrame, message_col: str = "message", keep: tuple[str, ...] = ("seq", "received_at")) -> DataFrame:
    """Typed trades from bare ticker messages (no envelope, no splitting); batch or stream."""
    return typed_rows(_messages(feed, message_col, BARE_PATH, keep), keep)
