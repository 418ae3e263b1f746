"""Job options, model matching and registry rules on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import Window

from tradeloom.functions.sequence import consecutive_ids
from tradeloom.operators import jobs as J
from tradeloom.operators import registry as RG
from tradeloom.sources.tables import SCHEMAS

D0 = dt.datetime(2026, 2, 1)
SEED_OPS = "{\n learningRate:0.007,\n errorThresh:0.03,\n iterations:50,\n logPeriod:10,\n hiddenLayers:[8,4,8],\n norm:7800\n}"


def jobs_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["train_ops"])


def models_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["models"])


def model(model_id, ops, symbol="S", log=None, day=1):
    return (model_id, D0 + dt.timedelta(days=day), symbol, "{}", None, log, ops)


def test_build_job_options(spark):
    # Made-up form submissions, including unparsable values.
    req = spark.createDataFrame(
        [
            (1, D0, "0.7", "3", "50", "8,4,8", "a@x", "u"),
            (2, D0, " 0.7 ", "", "1e3", "8, 4 ,8", None, None),
            (3, D0, "0,7", "3", "50", "8", "a@x", "u"),
            (4, D0, "0.7", "3", "50", "8;4", "a@x", "u"),
            (5, D0, "0.7", "3", "", "", "a@x", "u"),
            (6, D0, "abc", "3", "-5", "", "a@x", "u"),
            (7, D0, "0.7", "3", "-5", "8,,4", "a@x", "u"),
            (8, D0, "0.7", "3", "-5", "", " A@X ", "u"),
        ],
        SCHEMAS["job_requests"],
    )
    out = {r.request_id: r for r in J.build_job_options(req).collect()}
    assert [k for k, r in sorted(out.items()) if r.valid] == [1, 2, 8]
    r1 = out[1]
    assert abs(r1.learning_rate - 0.007) < 1e-12 and abs(r1.error_thresh - 0.03) < 1e-12
    assert r1.hidden_layers == [8, 4, 8] and r1.log_period == 10 and r1.norm == 7800 and r1.iterations == 50
    assert r1.identifier.startswith("u__") and 1 <= len(r1.identifier) - 3 <= 9
    assert out[2].iterations == 1000 and out[2].error_thresh == 0 and out[2].hidden_layers == [8, 4, 8]
    assert out[2].email == "" and out[8].email == " A@X " and out[8].iterations == -5
    assert out[3].learning_rate is None and out[3].hidden_layers is None


def test_ops_key_ignores_order_quoting_and_spelling(spark):
    a = '{"learningRate":0.007,"errorThresh":0.03,"iterations":50,"logPeriod":10,"hiddenLayers":[8,4,8],"norm":7800}'
    jobs = jobs_df(spark, [(1, D0, SEED_OPS, True), (2, D0, a, True), (3, D0, a.replace("50", "5e1"), True),
                           (4, D0, a.replace("0.007", "0.006999999999999999"), True), (5, D0, "{broken", True)])
    keys = {r.id: r.ops_key for r in J.parse_job_options(jobs).collect()}
    assert keys[1] == keys[2] == keys[3] != keys[4]
    assert 5 not in keys


def test_validate_job_options(spark):
    jobs = jobs_df(spark, [(1, D0, SEED_OPS, True), (2, D0, "{oops", True), (3, D0, '{"learningRate":0.1}', True),
                           (4, D0, SEED_OPS.replace("iterations:50", "iterations:0"), True),
                           (5, D0, SEED_OPS.replace("[8,4,8]", "[8,0]"), True),
                           (6, D0, SEED_OPS.replace("iterations:50", 'iterations:"50"'), True)])
    reasons = {r.id: r.reason for r in J.validate_job_options(jobs).collect()}
    assert reasons == {2: "unparsable", 3: "missing_field", 4: "bad_value", 5: "bad_value", 6: "missing_field"}


def test_job_board_shares_models_and_keeps_jobs_without(spark):
    other = SEED_OPS.replace("iterations:50", "iterations:60")
    jobs = jobs_df(spark, [(1, D0, SEED_OPS, False), (2, D0, SEED_OPS.replace("\n", " "), False), (3, D0, other, True)])
    quoted = '{"norm":7800,"hiddenLayers":[8,4,8],"logPeriod":10,"iterations":50,"errorThresh":0.03,"learningRate":0.007}'
    models = models_df(spark, [model(10, quoted, "A"), model(11, quoted, "B", day=2)])
    board = RG.job_board(models, jobs).collect()
    assert len(board) == 5
    assert [(r.job_id, r.model_id) for r in board] == [(3, None), (2, 11), (2, 10), (1, 11), (1, 10)]
    mj = sorted((r.job_id, r.symbol, r.model_id) for r in RG.model_for_job(models, jobs).collect())
    assert mj == [(1, "A", 10), (1, "B", 11), (2, "A", 10), (2, "B", 11)]


def test_identifier_equality_and_like(spark):
    ops = '{"identifier":"%s","norm":1}'
    models = models_df(spark, [model(1, ops % "a__1"), model(2, ops % "axy1"), model(3, "{}")])
    assert [r.model_id for r in RG.models_by_identifier(models, "a__1").collect()] == [1]
    assert sorted(r.model_id for r in RG.models_by_identifier_pattern(models, "a__1").collect()) == [1, 2]


def test_loss_curve_trim(spark):
    log = lambda n: [f"iterations: {10 * (i + 1)}, training error: {1 / (i + 1):.6f}" for i in range(n)]
    models = models_df(spark, [model(1, "{}", log=log(10)), model(2, "{}", log=log(11)), model(3, "{}", log=None), model(4, "{}", log=[])])
    points = {}
    for r in RG.loss_curve(models).collect():
        points.setdefault(r.model_id, []).append((r.point, r.display_iter, r.iter))
    assert len(points[1]) == 10 and len(points[2]) == 2
    assert sorted(points[2]) == [(0, 0, 100), (1, 10, 110)]
    assert 3 not in points and 4 not in points


def test_parse_training_log_values(spark):
    models = models_df(spark, [model(1, "{}", log=["iterations: 10, training error: 0.5", "garbage", "x: abc, y: 2"])])
    rows = sorted((r.line_no, r.iter, r.err) for r in RG.parse_training_log(models).collect())
    assert rows == [(1, 10, 0.5), (2, None, None), (3, None, 2.0)]


def test_complete_and_pending(spark):
    jobs = jobs_df(spark, [(1, D0, SEED_OPS, True), (2, D0, SEED_OPS, True), (3, D0, SEED_OPS, False)])
    comp = spark.createDataFrame(
        [(1, "S", D0, D0, "done"), (1, "S", D0, D0, "done"), (2, "S", D0, None, "failed")], SCHEMAS["job_completions"]
    )
    state = {r.id: r.train for r in J.complete_jobs(jobs, comp).collect()}
    assert state == {1: False, 2: True, 3: False}
    assert [r.id for r in J.pending_jobs(jobs, comp).collect()] == [2]


def test_consecutive_ids_match_row_number(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"))
    got = consecutive_ids(df, [F.col("k")], 101, "pos").collect()
    assert sorted((r.k + 101, r.pos) for r in got) == [(k + 101, k + 101) for k in range(500)]


def test_submit_is_idempotent(spark):
    req = spark.createDataFrame(
        [(5, D0 + dt.timedelta(hours=2), "1", "3", "50", "8", "e", "x"), (6, D0 + dt.timedelta(hours=1), "1", "3", "50", "8", "e", "y")],
        SCHEMAS["job_requests"],
    )
    jobs = jobs_df(spark, [(100, D0, SEED_OPS, False)]).withColumn("request_id", F.lit(None).cast("bigint"))
    new = J.new_jobs(req, jobs, submitted=jobs).collect()
    assert sorted((r.id, r.request_id) for r in new) == [(101, 6), (102, 5)]
    both = jobs.unionByName(spark.createDataFrame(new).select(*jobs.columns))
    assert J.new_jobs(req, both, submitted=both).count() == 0


def test_job_progress_latest_run(spark):
    t = lambda h: D0 + dt.timedelta(hours=h)
    comp = spark.createDataFrame(
        [(1, "S", t(1), t(2), "failed"), (1, "S", t(3), None, "running"), (1, "S", t(3), t(4), "done"), (1, "S", t(3), t(4), "done")],
        SCHEMAS["job_completions"],
    )
    r = J.job_progress(comp).collect()[0]
    assert (r.attempts, r.failures, r.status, r.last_ended) == (3, 1, "done", t(4))
