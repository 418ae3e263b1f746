"""Field extraction from feed messages.

A feed message is a JSON object whose keys differ only by case (``e``/``E``,
``t``/``T``, ``m``/``M``), so it is parsed once into a VARIANT, whose paths are
case-sensitive, and each field is read with ``try_variant_get``. Landed records
wrap the message as ``{"trade": {...}}``; the live ticker sends it bare.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.functions.timecols import floor_div, from_epoch_seconds

ENVELOPE_PATH = "$[0].trade"
BARE_PATH = "$[0]"

# Times from here on (the year 10,000) are no times.
MAX_EPOCH_MS = 253402300800000

ROUNDING_MODES = ("nearest", "floor")


def parse_document(text: Column) -> Column:
    """VARIANT of a list that holds the JSON text's document, or NULL when it does not parse.

    The parser ignores what follows a document; inside brackets, text that
    follows makes the whole unparsable.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


# The message keys as they arrive (case-sensitive), and the names they take
# once read; a struct cast between the two is positional.
MESSAGE_KEYS = ["e", "E", "s", "t", "p", "q", "b", "a", "T", "m"]
FIELD_NAMES = ["event_type", "event_ms", "symbol", "trade_id", "price", "quantity", "buyer", "seller", "trade_ms", "maker"]
_AS_READ = "struct<" + ", ".join(f"{k}: variant" for k in MESSAGE_KEYS) + ">"
_RENAMED = "struct<" + ", ".join(f"{k}: variant" for k in FIELD_NAMES) + ">"


def epoch_ms_to_seconds(ms: Column, rounding: str = "nearest") -> Column:
    """Whole epoch seconds of epoch milliseconds: nearest (half up) or floor."""
    if rounding == "nearest":
        return floor_div(ms + F.lit(500), 1000)
    if rounding == "floor":
        return floor_div(ms, 1000)
    raise ValueError(f"rounding must be one of {ROUNDING_MODES}, got {rounding!r}")


def message_struct(doc: Column, root: str = ENVELOPE_PATH) -> Column:
    """The message object as one struct of VARIANT fields, NULL when it is not an object.

    One case-sensitive cast reads all keys at once, which is several times
    cheaper than one path lookup per field. Text that holds a comma and a
    second document is a longer list, and no message.
    """
    alone = F.try_variant_get(doc, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(doc, root, _AS_READ)).cast(_RENAMED)


def _as(node: Column, type_name: str) -> Column:
    return F.try_variant_get(node, "$", type_name)


def _decimal_number(node: Column) -> Column:
    """A number, or text that spells one, as a double; booleans are neither."""
    return _as(node, "string").try_cast("double")


def _epoch_ms(node: Column) -> Column:
    ms = _as(node, "bigint")
    return F.when(F.abs(ms) < MAX_EPOCH_MS, ms)


def message_columns(msg: Column, rounding: str = "nearest") -> dict[str, Column]:
    """Typed trade fields of a message struct (see ``message_struct``).

    ``trade_id`` accepts a number or digit text; ``price`` accepts text or a
    number; the trade time must be a JSON number. Values that do not convert
    are NULL, which is what the validity rules test.
    """
    t_node = msg["trade_ms"]
    t_ms = _epoch_ms(t_node)
    id_node = msg["trade_id"]
    trade_time_ms = F.when(t_ms.isNotNull() & ~F.schema_of_variant(t_node).rlike("^(STRING|BOOLEAN)"), t_ms)
    price = _decimal_number(msg["price"])
    quantity = _decimal_number(msg["quantity"])
    trade_time = from_epoch_seconds(epoch_ms_to_seconds(trade_time_ms, rounding))
    return {
        "symbol": _as(msg["symbol"], "string"),
        "trade_id": F.when(F.schema_of_variant(id_node) != "BOOLEAN", _as(id_node, "bigint")),
        "trade_time": trade_time,
        "trade_time_ms": trade_time_ms,
        "trade_date": F.to_date(trade_time),
        "event_time": from_epoch_seconds(epoch_ms_to_seconds(_epoch_ms(msg["event_ms"]), rounding)),
        "event_type": _as(msg["event_type"], "string"),
        "price": price,
        "quantity": quantity,
        "dollar": price * quantity,
        "buyer_order_id": _as(msg["buyer"], "bigint"),
        "seller_order_id": _as(msg["seller"], "bigint"),
        "market_maker": _as(msg["maker"], "boolean"),
    }


def rejection_reason(msg: Column, fields: dict[str, Column]) -> Column:
    """Why a message yields no trade, or NULL when it yields one.

    Reasons are tested in order: ``not_json`` (no JSON, or the trade value is
    not an object), ``missing_id``, ``missing_time``, ``missing_price``.
    """
    return (
        F.when(is_valid_trade(fields), F.lit(None).cast("string"))
        .when(msg.isNull(), F.lit("not_json"))
        .when(fields["trade_id"].isNull(), F.lit("missing_id"))
        .when(fields["trade_time_ms"].isNull(), F.lit("missing_time"))
        .otherwise(F.lit("missing_price"))
    )


def is_valid_trade(fields: dict[str, Column]) -> Column:
    """A message is a trade when id, numeric time and price all convert."""
    return fields["trade_id"].isNotNull() & fields["trade_time_ms"].isNotNull() & fields["price"].isNotNull()
