"""Schemas of the stored tables and a reader that enforces them.

Tables are Parquet. Reading with an explicit schema avoids inference, keeps
column pruning exact and lets filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OUTPUT_STEP = T.StructType(
    [
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("t", T.LongType()),
    ]
)

NETWORK_LAYER = T.StructType(
    [
        T.StructField("size", T.IntegerType()),
        T.StructField("input", T.ArrayType(T.DoubleType())),
        T.StructField("recurrent", T.ArrayType(T.DoubleType())),
        T.StructField("bias", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    # Landed feed lines, one file per delivery batch.
    "trade_records": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("landed_at", T.TimestampNTZType()),
            T.StructField("record", T.StringType()),
        ]
    ),
    # Bare live messages in arrival order.
    "ticker_feed": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("message", T.StringType()),
        ]
    ),
    # Raw job submission form values.
    "job_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("submitted_at", T.TimestampNTZType()),
            T.StructField("learn_rate", T.StringType()),
            T.StructField("error_thresh", T.StringType()),
            T.StructField("iterations", T.StringType()),
            T.StructField("hidden_layers", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("unique_id", T.StringType()),
        ]
    ),
    "train_ops": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("date", T.TimestampNTZType()),
            T.StructField("ops", T.StringType()),
            T.StructField("train", T.BooleanType()),
        ]
    ),
    "models": T.StructType(
        [
            T.StructField("model_id", T.LongType()),
            T.StructField("date", T.TimestampNTZType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("model", T.StringType()),
            T.StructField("svg", T.StringType()),
            T.StructField("log_lines", T.ArrayType(T.StringType())),
            T.StructField("ops", T.StringType()),
        ]
    ),
    # Complete networks of trained models, matrices as flat lists.
    "model_weights": T.StructType(
        [
            T.StructField("model_id", T.LongType()),
            T.StructField("layers", T.ArrayType(NETWORK_LAYER)),
            T.StructField("output", T.ArrayType(T.DoubleType())),
            T.StructField("output_bias", T.ArrayType(T.DoubleType())),
        ]
    ),
    "guesses": T.StructType(
        [
            T.StructField("guess_id", T.LongType()),
            T.StructField("model_id", T.LongType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("date", T.TimestampNTZType()),
            T.StructField("output", T.ArrayType(OUTPUT_STEP)),
        ]
    ),
    "job_completions": T.StructType(
        [
            T.StructField("job_id", T.LongType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("started", T.TimestampNTZType()),
            T.StructField("ended", T.TimestampNTZType()),
            T.StructField("status", T.StringType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with a table's schema."""
    return spark.createDataFrame([], SCHEMAS[name])
