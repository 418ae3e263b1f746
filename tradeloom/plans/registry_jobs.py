"""Job, model and forecast registry jobs over a folder of tables.

Readers take ``(spark, root)``. Jobs that change stored state take an output
folder as well; when none is given they write to a fresh folder under the
session's checkpoint root, so they never touch the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.timecols import as_timestamp
from tradeloom.operators import jobs as J
from tradeloom.operators import registry as RG
from tradeloom.operators.candles import candles, latest_candles, normalize_candles
from tradeloom.plans.trade_reports import trades
from tradeloom.session import fresh_dir
from tradeloom.sources import store
from tradeloom.sources.tables import read_table, table_path

AS_OF = "2026-02-11 00:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---- jobs -----------------------------------------------------------------


def build_job_options(spark: SparkSession, root: str) -> DataFrame:
    return J.build_job_options(_t(spark, root, "job_requests"))


def parse_job_options(spark: SparkSession, root: str) -> DataFrame:
    return J.parse_job_options(_t(spark, root, "train_ops"))


def validate_job_options(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine untrainable jobs into ``out/job_quarantine`` and return them."""
    out = out or fresh_dir(spark, "job_quarantine")
    bad = J.validate_job_options(_t(spark, root, "train_ops"))
    return store.replace_table(bad, store.join_path(out, "job_quarantine"))


def _own_job_table(spark: SparkSession, root: str, out: str) -> tuple[str, DataFrame]:
    """The job table under ``out``, which starts as a copy of ``root``'s."""
    path = store.join_path(out, "train_ops")
    if not store.exists(spark, path):
        _t(spark, root, "train_ops").withColumn("request_id", F.lit(None).cast("bigint")).write.parquet(path)
    return path, spark.read.parquet(path)


def submit_jobs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append valid submissions as pending jobs to ``out/train_ops``; returns the appended rows.

    The job table under ``out`` starts as a copy of ``root``'s and records the
    request id of every submitted job, so a rerun appends nothing.
    """
    path, current = _own_job_table(spark, root, out or fresh_dir(spark, "jobs"))
    new = J.new_jobs(_t(spark, root, "job_requests"), current, submitted=current)
    return store.append_missing(new, path, ["request_id"]).select("id", "request_id", "date", "ops", "train")


def complete_jobs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite the job state table from jobs and completions; idempotent."""
    out = out or fresh_dir(spark, "job_state")
    state = J.complete_jobs(_t(spark, root, "train_ops"), _t(spark, root, "job_completions"))
    return store.replace_table(state, store.join_path(out, "train_ops"))


def pending_jobs(spark: SparkSession, root: str) -> DataFrame:
    return J.pending_jobs(_t(spark, root, "train_ops"), _t(spark, root, "job_completions"))


def next_jobs(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    return J.next_jobs(_t(spark, root, "train_ops"), _t(spark, root, "job_completions"), n)


def job_by_id(spark: SparkSession, root: str, job_id: int | None = None) -> DataFrame:
    return J.job_by_id(_t(spark, root, "train_ops"), job_id)


def job_progress(spark: SparkSession, root: str) -> DataFrame:
    return J.job_progress(_t(spark, root, "job_completions"))


def run_report(spark: SparkSession, root: str) -> DataFrame:
    return J.run_report(_t(spark, root, "job_completions"), _t(spark, root, "train_ops"))


# ---- models ---------------------------------------------------------------


def model_for_job(spark: SparkSession, root: str) -> DataFrame:
    return RG.model_for_job(_t(spark, root, "models"), _t(spark, root, "train_ops"))


def job_board(spark: SparkSession, root: str, n: int = 52) -> DataFrame:
    return RG.job_board(_t(spark, root, "models"), _t(spark, root, "train_ops"), n)


def forecast_lineage(spark: SparkSession, root: str) -> DataFrame:
    return RG.forecast_lineage(_t(spark, root, "guesses"), _t(spark, root, "models"), _t(spark, root, "train_ops"))


def model_artifacts(spark: SparkSession, root: str, identifier: str | None = None) -> DataFrame:
    return RG.model_artifacts(_t(spark, root, "guesses"), _t(spark, root, "models"), identifier)


def models_by_identifier(spark: SparkSession, root: str, identifier: str | None = None) -> DataFrame:
    return RG.models_by_identifier(_t(spark, root, "models"), identifier)


def models_by_identifier_pattern(spark: SparkSession, root: str, pattern: str = "a__1%") -> DataFrame:
    return RG.models_by_identifier_pattern(_t(spark, root, "models"), pattern)


def model_catalog(spark: SparkSession, root: str) -> DataFrame:
    return RG.model_catalog(_t(spark, root, "models"))


def parse_training_log(spark: SparkSession, root: str) -> DataFrame:
    return RG.parse_training_log(_t(spark, root, "models"))


def loss_curve(spark: SparkSession, root: str) -> DataFrame:
    return RG.loss_curve(_t(spark, root, "models"))


def final_training_error(spark: SparkSession, root: str) -> DataFrame:
    return RG.final_training_error(_t(spark, root, "models"))


def duplicate_models(spark: SparkSession, root: str) -> DataFrame:
    return RG.duplicate_models(_t(spark, root, "models"))


def options_sweep_summary(spark: SparkSession, root: str) -> DataFrame:
    return RG.options_sweep_summary(_t(spark, root, "models"))


# ---- forecasts ------------------------------------------------------------


def _minute_candles(spark: SparkSession, root: str) -> DataFrame:
    return candles(trades(spark, root), "minute")


def model_unit_steps(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each model's newest ``n`` minute candles of its symbol, scaled by its own norm, as steps 0..n-1."""
    keyed = RG.keyed_models(_t(spark, root, "models")).select("model_id", "symbol", "norm")
    latest = latest_candles(_minute_candles(spark, root), n)
    scaled = normalize_candles(keyed.join(latest, "symbol").where(F.col("norm") != 0), F.col("norm"))
    return scaled.select("model_id", (F.col("seq") - 1).cast("int").alias("step"), "norm", "open", "high", "low", "close")


# ---- stored registry --------------------------------------------------------


def create_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Create the job, model and forecast tables in ``out`` from those of ``root``; lists their columns.

    Earlier tables of the same names are replaced.
    """
    out = out or fresh_dir(spark, "registry")
    listed = []
    for name in ("train_ops", "models", "guesses"):
        table = store.replace_table(spark.read.parquet(table_path(root, name)), store.join_path(out, name))
        counts = table.agg(F.count(F.lit(1)).alias("row_count"), F.array(*[F.count(F.col(c)) for c in table.columns]).alias("filled"))
        columns = F.posexplode(F.arrays_zip(F.array(*map(F.lit, table.columns)).alias("name"), F.col("filled").alias("filled")))
        rows = counts.select("row_count", columns.alias("at", "c"))
        listed.append(rows.select(F.lit(name).alias("table_name"), (F.col("at") + 1).alias("position"), F.col("c.name").alias("column_name"), "row_count", F.col("c.filled").alias("filled")))
    return listed[0].unionByName(listed[1]).unionByName(listed[2])
