"""Training options documents.

Job and model options are JSON objects that may use unquoted keys (the seed
job is written that way). They are read with ``from_json`` into a typed struct,
with case-sensitive keys; a field of the wrong JSON type reads as NULL. Numbers
are read as doubles so that ``8`` and ``8.0`` or ``1e3`` and ``1000`` compare
equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPTIONS_SCHEMA = (
    "learningRate double, errorThresh double, iterations double, logPeriod double, "
    "hiddenLayers array<double>, norm double, email string, identifier string"
)
_READ = {"allowUnquotedFieldNames": "true", "mode": "PERMISSIVE"}

# Fields a job needs before it can be trained.
REQUIRED_NUMBERS = ["learningRate", "errorThresh", "iterations", "logPeriod", "norm"]


def options_document(text: Column) -> Column:
    """VARIANT of the options text (relaxed JSON), or NULL when it does not parse."""
    return F.from_json(text, "variant", _READ)


def is_object_document(text: Column) -> Column:
    """True when the text parses as a JSON object."""
    doc = options_document(text)
    return F.coalesce(doc.isNotNull() & F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def typed_options(text: Column) -> Column:
    """The options as a typed struct (numbers as doubles, layers as doubles)."""
    return F.from_json(text, OPTIONS_SCHEMA, _READ)


# The pieces of a JSON text: strings, numbers, and what stands between them.
_PIECES = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'
_NUMBER = r"^(-?)([0-9]+)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"


def _one_spelling(number: Column) -> Column:
    """A JSON number as sign, digits without outer zeros, and power of ten."""
    sign, whole, fraction, power = (F.regexp_extract(number, _NUMBER, k) for k in (1, 2, 3, 4))
    digits = F.concat(whole, fraction)
    short = F.regexp_replace(digits, "0+$", "")
    exponent = F.coalesce(power.try_cast("int"), F.lit(0)) - F.length(fraction) + F.length(digits) - F.length(short)
    return F.when(short == "", "0").otherwise(F.concat(sign, F.ltrim(short, F.lit("0")), F.lit("e"), exponent.cast("string")))


def options_key(text: Column) -> Column:
    """Content key of an options text: equal exactly when the parsed documents are.

    Quoting and order of keys don't matter, nor does the spelling of numbers,
    at any depth; any other difference does, also in fields that training never
    reads. A parsed document's text has its keys in order, so only its numbers
    are rewritten.
    """
    pieces = F.regexp_extract_all(F.to_json(options_document(text)), F.lit(_PIECES), F.lit(0))
    same = F.transform(pieces, lambda p: F.when(p.rlike("^-?[0-9]"), _one_spelling(p)).otherwise(p))
    return F.sha2(F.array_join(same, ""), 256)


def layers_are_integers(layers: Column) -> Column:
    """True for a list whose elements are all whole numbers (an empty list included)."""
    return F.forall(layers, lambda x: x.isNotNull() & (x == F.floor(x)))


def whole_layers(layers: Column) -> Column:
    """Layer sizes as integers; a size that is too large for one is NULL."""
    return F.transform(layers, lambda x: x.try_cast("int"))


def display_name(identifier: Column) -> Column:
    """The identifier up to its first ``__``."""
    return F.substring_index(identifier, "__", 1)


def layers_label(layers: Column) -> Column:
    """Each layer size preceded by one space, e.g. `` 8 4 8``."""
    return F.array_join(F.transform(layers, lambda x: F.concat(F.lit(" "), x.cast("string"))), "")
