"""Registry and forecast figures against values worked out by hand on small made-up tables."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from tradeloom.operators import jobs as J
from tradeloom.operators import registry as RG
from tradeloom.plans import registry_jobs
from tradeloom.sources.landing import envelope_messages
from tradeloom.sources.tables import SCHEMAS

D0 = dt.datetime(2026, 2, 1)
OPS = '{"learningRate":0.1,"errorThresh":0.03,"iterations":50,"logPeriod":10,"hiddenLayers":[8],"norm":100,"email":" a@x ","identifier":"u__1"}'
OTHER = OPS.replace("u__1", "u__2").replace('"iterations":50', '"iterations":60')
CANDLES = "symbol string, time timestamp_ntz, open double, high double, low double, close double"


def at(hours: float) -> dt.datetime:
    return D0 + dt.timedelta(hours=hours)


def table(spark, name: str, *rows: dict):
    return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])


@pytest.fixture(scope="module")
def registry(spark):
    """Three jobs, four models and four forecasts; jobs 1 and 2 have the same options, written differently."""
    respelled = OPS.replace('"iterations":50', '"iterations":5e1').replace(",", ", ")
    jobs = table(spark, "train_ops", *({"id": i, "date": at(i), "ops": o, "train": True} for i, o in ((1, OPS), (2, respelled), (3, OTHER))))
    log = ["iterations: 10, training error: 0.5", "iterations: 20, training error: %s"]
    models = table(
        spark,
        "models",
        {"model_id": 10, "date": at(10), "symbol": "A", "model": "m10", "svg": "<svg/>", "ops": OPS, "log_lines": [log[0], log[1] % 0.02]},
        {"model_id": 11, "date": at(11), "symbol": "A", "model": "m11", "ops": respelled, "log_lines": [log[0], log[1] % 0.04]},
        {"model_id": 12, "date": at(12), "symbol": "B", "model": "m12", "ops": OTHER, "log_lines": []},
        {"model_id": 13, "date": at(24 * 180), "symbol": "B", "model": "m12", "ops": "{broken", "log_lines": None},
    )
    guesses = table(spark, "guesses", *({"guess_id": g, "date": at(20 + g), "model_id": m, "symbol": s} for g, m, s in ((1, 10, "A"), (2, 11, "A"), (3, 13, "B"), (4, 99, "B"))))
    return jobs, models, guesses


def test_next_jobs_and_lookup(spark):
    waiting = [(1, 2, OPS, True), (2, 1, "{oops", True), (3, 1, OPS, True), (4, 1, OPS, True), (5, 0, OPS, False), (6, 0, OPS, True)]
    jobs = table(spark, "train_ops", *({"id": i, "date": at(h), "ops": o, "train": t} for i, h, o, t in waiting))
    runs = table(spark, "job_completions", {"job_id": 6, "symbol": "S", "started": at(1), "ended": at(2), "status": "done"})
    assert [r.id for r in J.next_jobs(jobs, runs, 2).collect()] == [3, 4]
    assert {r.id for r in J.next_jobs(jobs, runs, None).collect()} == {1, 3, 4}
    assert [r.id for r in J.job_by_id(jobs).collect()] == [1]
    assert [(r.id, r.ops) for r in J.job_by_id(jobs, 2).collect()] == [(2, "{oops")]
    assert J.job_by_id(jobs, 77).count() == 0


def test_run_report(spark, registry):
    runs = [(1, 1, 2, "failed"), (1, 3, 4.5, "done"), (1, 5, None, "running"), (2, 1, 2, "failed"), (9, 1, 2, "done")]
    done = table(spark, "job_completions", *({"job_id": j, "symbol": "S", "started": at(a), "ended": b and at(b), "status": s} for j, a, b, s in runs))
    assert [tuple(r) for r in J.run_report(done, registry[0]).collect()] == [(1, " a@x ", "u__1", at(1), at(4.5), 12_600_000)]


def test_forecast_lineage_and_artifacts(registry):
    jobs, models, guesses = registry
    lineage = RG.forecast_lineage(guesses, models, jobs).collect()
    assert sorted((r.guess_id, r.model_id, r.job_id) for r in lineage) == [(1, 10, 1), (1, 10, 2), (2, 11, 1), (2, 11, 2)]
    assert {(r.guess_date, r.model_date, r.job_date) for r in lineage if (r.guess_id, r.job_id) == (1, 2)} == {(at(21), at(10), at(2))}
    found = RG.model_artifacts(guesses, models).collect()
    assert sorted(tuple(r) for r in found) == [(10, "A", "m10", "<svg/>"), (11, "A", "m11", None)]
    assert RG.model_artifacts(guesses, models, "u__2").count() == 0  # no forecast


def test_model_catalog_in_local_time(registry):
    rows = {r.model_id: r for r in RG.model_catalog(registry[1]).collect()}
    assert {r.total for r in rows.values()} == {4}
    assert rows[10].date_local == at(10 - 5) and rows[13].date_local == at(24 * 180 - 4)  # winter and summer time
    assert rows[10].model_hash == hashlib.sha256(b"m10").hexdigest() != rows[12].model_hash == rows[13].model_hash


def test_final_errors_duplicates_and_sweep(registry):
    models = registry[1]
    final = {r.model_id: tuple(r)[2:] for r in RG.final_training_error(models).collect()}
    assert final == {10: (2, 20, 0.02, True), 11: (2, 20, 0.04, False), 12: (0, None, None, None), 13: (0, None, None, None)}
    assert [tuple(r) for r in RG.duplicate_models(models).collect()] == [("A", 2, at(10), at(11), [10, 11])]
    sweep = {r.iterations: (r.learning_rate, r.error_thresh, r.hidden_layers, r.models, r.converged, r.median_last_err) for r in RG.options_sweep_summary(models).collect()}
    assert sweep == {50: (0.1, 0.03, [8], 2, 1, pytest.approx(0.03)), 60: (0.1, 0.03, [8], 1, 0, None)}


def test_messages_are_wrapped_unchanged(spark):
    # Made-up messages, one of them broken on purpose.
    texts = {1: '{"s":"A", "p":"1.0"}', 2: '{"s":', 3: ""}
    feed = table(spark, "ticker_feed", *({"seq": i, "received_at": D0, "message": m} for i, m in texts.items()))
    assert {r.seq: r.record for r in envelope_messages(feed).collect()} == {i: '{"trade":' + m + "}" for i, m in texts.items()}
