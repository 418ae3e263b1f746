"""The training-job registry: submissions, options, validation and run state.

Jobs live in ``train_ops`` (id, date, ops, train). Completion of a run is
recorded in ``job_completions`` rather than by updating rows in place; the
pending flag is derived from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions import options as O
from tradeloom.functions.sequence import consecutive_ids
from tradeloom.functions.timecols import epoch_millis

# Fixed by the submission form.
FORM_LOG_PERIOD = 10
FORM_NORM = 7800.0
IDENTIFIER_SUFFIX_MOD = 1_000_000_000

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_LAYERS = r"^[+-]?[0-9]+(\s*,\s*[+-]?[0-9]+)*$"


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def _trimmed(text: Column) -> Column:
    """Text without white space at its ends, tabs and line breaks included."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def build_job_options(requests: DataFrame) -> DataFrame:
    """Typed training options from raw form submissions.

    Values are read after trimming; empty percentages count as 0. Invalid rows
    keep their id with ``valid = false`` and NULL options. The identifier suffix
    is a repeatable hash of the request id, up to nine digits.
    """
    lr, et, it, hl = (_trimmed(_text(c)) for c in ("learn_rate", "error_thresh", "iterations", "hidden_layers"))

    def number(t: Column, empty_is_zero: bool) -> Column:
        parsed = F.when(t.rlike(_NUMBER), t.cast("double"))
        return F.when(t == "", F.lit(0.0)).otherwise(parsed) if empty_is_zero else parsed

    lr_n, et_n, it_n = number(lr, True), number(et, True), number(it, False)
    layers_ok = (hl == "") | hl.rlike(_LAYERS)
    valid = lr_n.isNotNull() & et_n.isNotNull() & it_n.isNotNull() & layers_ok
    layers = F.when(hl == "", F.array().cast("array<int>")).otherwise(
        F.transform(F.split(hl, ","), lambda x: _trimmed(x).try_cast("int"))
    )
    # A layer size that is no integer of ordinary size makes the request invalid.
    valid = valid & F.forall(layers, lambda x: x.isNotNull())
    suffix = F.pmod(F.xxhash64(F.col("request_id")), F.lit(IDENTIFIER_SUFFIX_MOD)).cast("string")

    def v(c: Column) -> Column:
        return F.when(valid, c)

    return requests.select(
        "request_id",
        valid.alias("valid"),
        v(lr_n / 100).alias("learning_rate"),
        v(et_n / 100).alias("error_thresh"),
        v(it_n).alias("iterations"),
        v(F.lit(FORM_LOG_PERIOD)).cast("int").alias("log_period"),
        v(layers).alias("hidden_layers"),
        v(F.lit(FORM_NORM)).alias("norm"),
        v(_text("email")).alias("email"),
        v(F.concat(_text("unique_id"), F.lit("__"), suffix)).alias("identifier"),
    )


def options_json(opts: DataFrame) -> Column:
    """The JSON text a job stores for built options."""
    return F.to_json(
        F.struct(
            F.col("learning_rate").alias("learningRate"),
            F.col("error_thresh").alias("errorThresh"),
            F.col("iterations").alias("iterations"),
            F.col("log_period").alias("logPeriod"),
            F.col("hidden_layers").alias("hiddenLayers"),
            F.col("norm").alias("norm"),
            F.col("email").alias("email"),
            F.col("identifier").alias("identifier"),
        )
    )


def new_jobs(requests: DataFrame, jobs: DataFrame, submitted: DataFrame | None = None) -> DataFrame:
    """Pending job rows for valid requests not yet submitted, with the next ids.

    Ids continue from ``max(jobs.id)`` in (submitted_at, request_id) order.
    ``submitted`` holds request ids already turned into jobs; they are skipped,
    so a rerun adds nothing.
    """
    built = build_job_options(requests).where("valid")
    todo = requests.select("request_id", "submitted_at").join(built, "request_id")
    if submitted is not None:
        todo = todo.join(submitted.select("request_id").where(F.col("request_id").isNotNull()), "request_id", "left_anti")
    last_id = jobs.select(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    numbered = consecutive_ids(todo, [F.col("submitted_at"), F.col("request_id")], last_id + 1, "id")
    return numbered.select(
        F.col("id").cast("bigint").alias("id"),
        "request_id",
        F.col("submitted_at").alias("date"),
        options_json(numbered).alias("ops"),
        F.lit(True).alias("train"),
    )


def parse_job_options(jobs: DataFrame) -> DataFrame:
    """Typed options of every job whose ops parse as a JSON object."""
    o = O.typed_options(F.col("ops"))
    return (
        jobs.where(O.is_object_document(F.col("ops")))
        .withColumn("_o", o)
        .select(
            "id",
            "date",
            "train",
            F.col("_o.learningRate").alias("learning_rate"),
            F.col("_o.errorThresh").alias("error_thresh"),
            F.col("_o.iterations").try_cast("int").alias("iterations"),
            F.col("_o.logPeriod").try_cast("int").alias("log_period"),
            O.whole_layers(F.col("_o.hiddenLayers")).alias("hidden_layers"),
            F.col("_o.norm").alias("norm"),
            F.col("_o.email").alias("email"),
            F.col("_o.identifier").alias("identifier"),
            O.display_name(F.col("_o.identifier")).alias("display_name"),
            O.layers_label(O.whole_layers(F.col("_o.hiddenLayers"))).alias("layers_label"),
            O.options_key(F.col("ops")).alias("ops_key"),
        )
    )


def job_problem(ops: Column) -> Column:
    """Why a job's options cannot be trained, or NULL when they can."""
    o = O.typed_options(ops)
    missing = F.lit(False)
    for name in O.REQUIRED_NUMBERS:
        missing = missing | o[name].isNull()
    missing = missing | o["hiddenLayers"].isNull() | ~O.layers_are_integers(o["hiddenLayers"])
    bad = (
        (o["learningRate"] <= 0)
        | (o["iterations"] <= 0)
        | (o["logPeriod"] <= 0)
        | (o["norm"] <= 0)
        | (o["errorThresh"] < 0)
        | F.exists(o["hiddenLayers"], lambda x: x < 1)
    )
    return (
        F.when(~O.is_object_document(ops), F.lit("unparsable"))
        .when(missing, F.lit("missing_field"))
        .when(bad, F.lit("bad_value"))
    )


def validate_job_options(jobs: DataFrame) -> DataFrame:
    """Jobs whose options cannot be trained, with the first reason that applies."""
    return jobs.select("id", job_problem(F.col("ops")).alias("reason"), "ops").where(F.col("reason").isNotNull())


def finished_job_ids(completions: DataFrame) -> DataFrame:
    """Distinct ids of jobs with a run recorded as ``done``."""
    return completions.where(F.col("status") == "done").select(F.col("job_id").alias("id")).distinct()


def complete_jobs(jobs: DataFrame, completions: DataFrame) -> DataFrame:
    """Every job, with ``train`` false once a finished run is recorded for it."""
    done = finished_job_ids(completions).withColumn("_done", F.lit(True))
    return jobs.join(done, "id", "left").select(
        "id", "date", "ops", F.when(F.col("_done"), F.lit(False)).otherwise(F.col("train")).alias("train")
    )


def pending_jobs(jobs: DataFrame, completions: DataFrame) -> DataFrame:
    """Jobs still waiting to be trained."""
    return complete_jobs(jobs, completions).where("train").select("id", "date", "ops")


def trainable_pending_jobs(jobs: DataFrame, completions: DataFrame) -> DataFrame:
    """Pending jobs whose options can be trained."""
    return pending_jobs(jobs, completions).where(job_problem(F.col("ops")).isNull())


def next_jobs(jobs: DataFrame, completions: DataFrame, n: int | None = 1) -> DataFrame:
    """The ``n`` oldest trainable pending jobs by (date, id); all of them when ``n`` is None."""
    waiting = trainable_pending_jobs(jobs, completions)
    return waiting if n is None else waiting.orderBy("date", "id").limit(n)


def job_by_id(jobs: DataFrame, job_id: int | None = None) -> DataFrame:
    """The job with that id (default: the smallest id), or no row."""
    target = F.lit(job_id) if job_id is not None else jobs.select(F.min("id")).scalar()
    return jobs.where(F.col("id") == target)


def job_progress(completions: DataFrame) -> DataFrame:
    """Latest run state per job and symbol, with attempt and failure counts.

    Exact repeated rows count once. The latest run is the one with the latest
    start; ties prefer a recorded end, then the later end, then status order.
    """
    runs = completions.distinct()
    started_us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("started"))
    ended_us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ended"))
    order = F.struct(-started_us, F.col("ended").isNull(), -ended_us, F.col("status"))
    latest = F.min_by(F.struct("status", "started", "ended"), order)
    return (
        runs.groupBy("job_id", "symbol")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(F.col("status") == "failed", True)).alias("failures"),
            latest.alias("_l"),
        )
        .select(
            "job_id",
            "symbol",
            "attempts",
            "failures",
            F.col("_l.status").alias("status"),
            F.col("_l.started").alias("last_started"),
            F.col("_l.ended").alias("last_ended"),
        )
    )


def run_report(completions: DataFrame, jobs: DataFrame) -> DataFrame:
    """Completion notice per finished job: recipient, start, end, runtime and identifier."""
    spans = completions.groupBy("job_id").agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.max(F.col("status") == "done").alias("_done"),
    )
    opts = parse_job_options(jobs).select(F.col("id").alias("job_id"), "email", "identifier")
    known = jobs.select(F.col("id").alias("job_id"))
    return (
        spans.where("_done")
        .join(known, "job_id")
        .join(opts, "job_id", "left")
        .select(
            "job_id",
            "email",
            "identifier",
            "started",
            "ended",
            (epoch_millis(F.col("ended")) - epoch_millis(F.col("started"))).alias("runtime_ms"),
        )
    )


def jobs_to_repeat(chosen: DataFrame, jobs: DataFrame, completions: DataFrame, date: Column) -> DataFrame:
    """New pending jobs with the options of the jobs in ``chosen(job_id)``.

    Each options document is added once, and not at all while a job with equal
    options is pending. Ids continue from the largest in ``jobs``.
    """
    keyed = jobs.select("id", "ops", F.when(O.is_object_document(F.col("ops")), O.options_key(F.col("ops"))).alias("ops_key"))
    waiting = keyed.join(pending_jobs(jobs, completions).select("id"), "id", "left_semi").select("ops_key")
    again = keyed.join(chosen.select(F.col("job_id").alias("id")), "id", "left_semi").where("ops_key is not null")
    once = again.groupBy("ops_key").agg(F.min_by("ops", "id").alias("ops"), F.min("id").alias("first_id")).join(waiting, "ops_key", "left_anti")
    last_id = jobs.select(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    numbered = consecutive_ids(once, [F.col("first_id")], last_id + 1, "id")
    return numbered.select(F.col("id").cast("bigint").alias("id"), date.alias("date"), "ops", F.lit(True).alias("train"))
