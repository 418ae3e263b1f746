"""Landed feed records: envelopes and the splitting of back-to-back records.

The collector wraps each feed message as ``{"trade": <message>}`` and sends it
with no delimiter, so one landed line can hold several envelopes. A line is
split before every ``{"trade"`` that directly follows ``}``; the pieces are kept
as text, unchanged, so concatenating them gives the line back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Zero-width split point between two envelopes sent back to back.
ENVELOPE_BOUNDARY = r'(?<=\})(?=\{"trade")'
BACK_TO_BACK = '}{"trade"'


def envelope(message: Column) -> Column:
    """The landed form of a bare message: ``{"trade":`` + message + ``}``, untouched."""
    return F.concat(F.lit('{"trade":'), message, F.lit("}"))


def envelope_messages(feed: DataFrame) -> DataFrame:
    """Wrap each bare ticker message as the collector lands it; batch or stream."""
    return feed.select("seq", envelope(F.col("message")).alias("record"))


def split_record(record: Column) -> Column:
    """Pieces of one landed line; the regex only runs on lines that need it."""
    return F.when(F.instr(record, BACK_TO_BACK) > 0, F.split(record, ENVELOPE_BOUNDARY)).otherwise(
        F.array(record)
    )


def split_landed_records(records: DataFrame) -> DataFrame:
    """One row per envelope of every non-empty landed line, in input multiplicity.

    Columns: file_name, line_no, envelope_no (1-based), pieces, landed_at, raw.
    Works on a batch or a streaming DataFrame; it is a narrow transformation.
    """
    return (
        records.where(F.col("record").isNotNull() & (F.col("record") != ""))
        .select("file_name", "line_no", "landed_at", split_record(F.col("record")).alias("_pieces"))
        .select(
            "file_name",
            "line_no",
            "landed_at",
            F.size("_pieces").alias("pieces"),
            F.posexplode("_pieces").alias("_pos", "raw"),
        )
        .select(
            "file_name",
            "line_no",
            (F.col("_pos") + 1).cast("int").alias("envelope_no"),
            F.col("pieces").cast("int").alias("pieces"),
            "landed_at",
            "raw",
        )
    )
