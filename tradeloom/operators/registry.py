"""The model registry: matching models to jobs, model cards and training logs.

A model belongs to every job whose options parse to the same document; the
match is an equi-join on the options content key. Keys are computed once per
side, and per-job results are reduced on the model side before the join so
the join emits only result rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions import options as O

NEW_YORK = "America/New_York"
# A character that never occurs in identifiers, so LIKE patterns are used unescaped.
_NO_ESCAPE = "\u0001"


def keyed_models(models: DataFrame) -> DataFrame:
    """Models with their parsed options and content key (NULL when the ops do not parse)."""
    o = O.typed_options(F.col("ops"))
    ok = O.is_object_document(F.col("ops"))
    return models.withColumn("_o", F.when(ok, o)).select(
        "*",
        F.when(ok, O.options_key(F.col("ops"))).alias("ops_key"),
        F.col("_o.identifier").alias("identifier"),
        F.col("_o.errorThresh").alias("error_thresh_opt"),
        F.col("_o.norm").alias("norm"),
    ).drop("_o")


def job_keys(jobs: DataFrame) -> DataFrame:
    """Job id, date, flag, display name and content key of every job.

    Jobs whose options do not parse keep NULL name and key, so they match no model.
    """
    o = O.typed_options(F.col("ops"))
    ok = O.is_object_document(F.col("ops"))
    return jobs.select(
        F.col("id").alias("job_id"),
        F.col("date").alias("job_date"),
        "train",
        F.when(ok, O.display_name(o["identifier"])).alias("display_name"),
        F.when(ok, O.options_key(F.col("ops"))).alias("ops_key"),
    )


def model_for_job(models: DataFrame, jobs: DataFrame) -> DataFrame:
    """For each job and symbol, the newest model trained with the job's options."""
    newest = (
        keyed_models(models)
        .where(F.col("ops_key").isNotNull())
        .groupBy("ops_key", "symbol")
        .agg(F.max_by(F.struct("model_id", "date"), F.struct("date", "model_id")).alias("_m"))
    )
    return job_keys(jobs).where(F.col("ops_key").isNotNull()).join(newest, "ops_key").select(
        "job_id", "symbol", F.col("_m.model_id").alias("model_id"), F.col("_m.date").alias("model_date")
    )


def job_board(models: DataFrame, jobs: DataFrame, n: int | None = 52) -> DataFrame:
    """Model cards: jobs with the highest ids, each with its models or one row without.

    Every job yields at least one row, so the first ``n`` rows come from the
    ``n`` highest job ids; only those jobs (a table of at most ``n`` rows) are
    joined to the models. Without ``n``, all jobs are returned, in no order.
    """
    top = job_keys(jobs)
    if n is not None:
        top = top.orderBy(F.col("job_id").desc()).limit(n)
    cards = keyed_models(models).where(F.col("ops_key").isNotNull()).select(
        "ops_key", "model_id", "symbol", F.col("date").alias("model_date"), "log_lines"
    )
    joined = top.join(cards, "ops_key", "left")
    if n is not None:
        joined = joined.orderBy(F.col("job_id").desc(), F.col("model_date").desc_nulls_last(), F.col("model_id").desc_nulls_last()).limit(n)
    return joined.select("job_id", "train", "display_name", "model_id", "symbol", "model_date", "log_lines")


def forecast_lineage(guesses: DataFrame, models: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every forecast traced to its model and to each job with the model's options."""
    m = keyed_models(models).where(F.col("ops_key").isNotNull()).select(
        "model_id", "ops_key", F.col("date").alias("model_date")
    )
    g = guesses.select("guess_id", "model_id", "symbol", F.col("date").alias("guess_date"))
    return (
        g.join(m, "model_id")
        .join(job_keys(jobs).where(F.col("ops_key").isNotNull()).select("job_id", "job_date", "ops_key"), "ops_key")
        .select("guess_id", "model_id", "job_id", "symbol", "guess_date", "model_date", "job_date")
    )


def _default_identifier(models: DataFrame) -> Column:
    """Identifier of the model with the lowest id among ``models``."""
    return models.select(F.min_by("identifier", "model_id")).scalar()


def models_by_identifier(models: DataFrame, identifier: str | None = None) -> DataFrame:
    """Models whose options carry exactly ``identifier`` (default: that of the lowest model id)."""
    keyed = keyed_models(models)
    target = F.lit(identifier) if identifier is not None else _default_identifier(keyed)
    return keyed.where(F.col("identifier") == target).select("model_id", "symbol", "date", "identifier")


def models_by_identifier_pattern(models: DataFrame, pattern: str = "a__1%") -> DataFrame:
    """Models whose identifier matches ``pattern`` as an unescaped SQL LIKE pattern."""
    keyed = keyed_models(models)
    like = F.expr(f"identifier LIKE '{_sql_text(pattern)}' ESCAPE '{_NO_ESCAPE}'")
    return keyed.where(like).select("model_id", "symbol", "date", "identifier")


def _sql_text(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def model_artifacts(guesses: DataFrame, models: DataFrame, identifier: str | None = None) -> DataFrame:
    """Weights and diagram of the models with ``identifier`` that have a forecast."""
    keyed = keyed_models(models)
    forecast_models = guesses.select("model_id").distinct()
    with_forecast = keyed.join(forecast_models, "model_id", "left_semi")
    target = F.lit(identifier) if identifier is not None else _default_identifier(with_forecast)
    return with_forecast.where(F.col("identifier") == target).select("model_id", "symbol", "model", "svg")


def model_catalog(models: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """All models with a content fingerprint, the model count and the save time in ``tz``."""
    total = models.select(F.count(F.lit(1))).scalar()
    return models.select(
        "model_id",
        "date",
        F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("date")).alias("date_local"),
        total.alias("total"),
        F.sha2(F.col("model"), 256).alias("model_hash"),
    )


def _value_after_colon(part: Column) -> Column:
    pos = F.instr(part, ":")
    return F.when(pos > 0, F.trim(F.substring(part, pos + 1, 1 << 30)))


def parse_log_line(line: Column) -> tuple[Column, Column]:
    """(iter, err) of a ``label: N, label: X`` line; unconvertible values are NULL."""
    comma = F.instr(line, ",")
    head = F.when(comma > 0, F.substring(line, F.lit(1), comma - 1)).otherwise(line)
    tail = F.when(comma > 0, F.substring(line, comma + 1, 1 << 30))
    iter_ = _value_after_colon(head).try_cast("int")
    err = _value_after_colon(tail).try_cast("double")
    return iter_, err


def parse_training_log(models: DataFrame) -> DataFrame:
    """One row per model and log line: 1-based line number, iteration and error."""
    exploded = models.select("model_id", F.posexplode("log_lines").alias("_pos", "_line"))
    it, err = parse_log_line(F.col("_line"))
    return exploded.select(
        "model_id", (F.col("_pos") + 1).cast("int").alias("line_no"), it.alias("iter"), err.alias("err")
    )


def loss_curve(models: DataFrame, drop_first: int = 9, longer_than: int = 10) -> DataFrame:
    """Loss points as the model cards draw them.

    Logs longer than ten entries lose their first nine; kept points are
    numbered from 0 and labelled ``10 * point``. Computed per row from the
    array, with no shuffle.
    """
    n = F.size("log_lines")
    skip = F.when(n > longer_than, F.lit(drop_first)).otherwise(F.lit(0))
    exploded = models.select("model_id", skip.alias("_skip"), F.posexplode("log_lines").alias("_pos", "_line"))
    it, err = parse_log_line(F.col("_line"))
    point = (F.col("_pos") - F.col("_skip")).cast("int")
    return exploded.where(point >= 0).select(
        "model_id", point.alias("point"), (point * 10).alias("display_iter"), it.alias("iter"), err.alias("err")
    )


def final_training_error(models: DataFrame) -> DataFrame:
    """Per model: logged points, last iteration and error, and whether it beat its threshold."""
    keyed = keyed_models(models)
    last = F.when(F.size("log_lines") > 0, F.element_at("log_lines", -1))
    it, err = parse_log_line(last)
    return keyed.select(
        "model_id",
        "symbol",
        F.coalesce(F.size("log_lines"), F.lit(0)).cast("int").alias("entries"),
        it.alias("last_iter"),
        err.alias("last_err"),
        (err < F.col("error_thresh_opt")).alias("converged"),
    ).select(
        "model_id",
        "symbol",
        F.when(F.col("entries") < 0, 0).otherwise(F.col("entries")).cast("int").alias("entries"),
        "last_iter",
        "last_err",
        "converged",
    )


def duplicate_models(models: DataFrame) -> DataFrame:
    """Models saved more than once for the same options and symbol."""
    keyed = keyed_models(models).withColumn("_group", F.coalesce(F.col("ops_key"), F.concat(F.lit("text:"), F.col("ops"))))
    return (
        keyed.groupBy("_group", "symbol")
        .agg(
            F.count(F.lit(1)).alias("models"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.array_sort(F.collect_list("model_id")).alias("model_ids"),
        )
        .where(F.col("models") > 1)
        .select("symbol", "models", "first_date", "last_date", "model_ids")
    )


def options_sweep_summary(models: DataFrame) -> DataFrame:
    """Per option setting: models, how many converged, and the median last error."""
    o = O.typed_options(F.col("ops"))
    settings = models.where(O.is_object_document(F.col("ops"))).select(
        "model_id",
        o["learningRate"].alias("learning_rate"),
        o["errorThresh"].alias("error_thresh"),
        o["iterations"].try_cast("int").alias("iterations"),
        O.whole_layers(o["hiddenLayers"]).alias("hidden_layers"),
    )
    final = final_training_error(models).select("model_id", "last_err", "converged")
    return (
        settings.join(final, "model_id")
        .groupBy("learning_rate", "error_thresh", "iterations", "hidden_layers")
        .agg(
            F.count(F.lit(1)).alias("models"),
            F.count(F.when(F.col("converged"), True)).alias("converged"),
            F.median("last_err").alias("median_last_err"),
        )
    )
