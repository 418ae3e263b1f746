"""Figures as the pages show them: rounded half away from zero, digits in groups of three."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: float | None, places: int) -> float | None:
    """Round the shortest decimal form of ``x`` to ``places``, ties away from zero."""
    if x is None or x != x:
        return x
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def grouped_figure(value: Column) -> Column:
    """``value`` as text with two decimals and commas between thousands, e.g. ``1,234,567.80``."""
    return F.format_number(F.round(value, 2), 2)
