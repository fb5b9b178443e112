import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabletree.jobs import runs as run_jobs
from tabletree.operators import runlog
from tabletree.sources.tables import RUN_LOG_LINES_SCHEMA, RUNS_SCHEMA


def test_parse_run_log_lines(spark):
    # Made-up log lines: good ones, spacing variants and broken ones.
    lines = [
        "2025-01-01 19:43:54 | accuracy = 0.71271 | depth = 5 | criterion = gini | seed = 9283 | sampling = oversampling",
        "2025-01-28 07:32:14  |  accuracy = 0.81998  |  depth = 10 | criterion = entropy | seed = 2001 | sampling = none\r",
        "2025-02-25 15:52:44 | accuracy = nan | depth = None | criterion = gini | seed = 9578 | sampling = undersampling",
        "2025-05-19 09:27:11 | accuracy = 0",
        "",
        "------------------------------------------------------------",
        "2025-02-30 10:00:00 | accuracy = 0.5 | depth = 1 | criterion = gini | seed = 1 | sampling = none",
        "2025-03-01 10:00:00 | accuracy = 0.5 | depth = 1 | criterion = misc | seed = 1 | sampling = none",
        "2025-03-01 10:00:00 | accuracy = 0.5 | depth = 1 | criterion = gini | seed = 1 | sampling = none | extra",
    ]
    df = spark.createDataFrame([(i, "ws/log.txt", i + 1, line) for i, line in enumerate(lines)], RUN_LOG_LINES_SCHEMA)
    out = {r.line_id: r for r in runlog.parse_lines(df).collect()}
    assert [i for i, r in out.items() if r.ok] == [0, 1, 2]
    assert out[0].run_ts == dt.datetime(2025, 1, 1, 19, 43, 54) and out[0].accuracy == 0.71271 and out[0].depth == 5
    assert out[1].sampling == "none" and out[1].depth == 10
    assert out[2].accuracy is None and out[2].depth is None and out[2].seed == 9578


def test_format_then_parse_round_trips(spark):
    runs = spark.createDataFrame(
        [("r1", dt.datetime(2026, 3, 2, 10, 15, 1, 123000), 0.8123, 5, "gini", 42, "none", None),
         ("r2", dt.datetime(2026, 3, 3, 0, 0, 0), None, None, "entropy", 7, "oversampling", "m/r2")],
        RUNS_SCHEMA,
    )
    lines = runs.select("run_id", runlog.format_line(*[F.col(c) for c in ("run_ts", "accuracy", "depth", "criterion", "seed", "sampling")]).alias("line"))
    got = dict(lines.collect())
    assert got["r1"] == "2026-03-02 10:15:01 | accuracy = 0.81230 | depth = 5 | criterion = gini | seed = 42 | sampling = none"
    assert got["r2"] == "2026-03-03 00:00:00 | accuracy = nan | depth = None | criterion = entropy | seed = 7 | sampling = oversampling"
    parsed = runlog.parse_lines(lines.select(F.lit(1).cast("long").alias("line_id"), "line")).collect()
    assert all(r.ok for r in parsed)


def test_run_log_append_writes_each_run_once(spark, scratch):
    runs = spark.createDataFrame([("r1", dt.datetime(2026, 1, 1), 0.5, 1, "gini", 1, "none", None)] * 2, RUNS_SCHEMA)
    assert runlog.append_log_lines(runs, f"{scratch}/log") == 1
    assert runlog.append_log_lines(runs, f"{scratch}/log") == 0
    assert spark.read.text(f"{scratch}/log/text").count() == 1


def test_run_table_merge_is_idempotent(spark, scratch):
    table = runlog.create_run_table(spark, scratch)
    rows = [(f"r{i}", dt.datetime(2026, 1, 1 + i), 0.5, 1, "gini", 1, "none", None) for i in range(5)]
    batch = spark.createDataFrame(rows + rows[:2], RUNS_SCHEMA)
    assert runlog.merge_runs(spark, table, batch) == 5
    assert runlog.merge_runs(spark, table, batch.where("run_id IN ('r1', 'r3')")) == 0
    assert spark.table(table).count() == 5


def _run_dir(spark, scratch, rows):
    spark.createDataFrame(rows, RUNS_SCHEMA).write.parquet(f"{scratch}/runs.parquet")
    return scratch


def test_newest_saved_model_is_position_zero(spark, scratch):
    folder = _run_dir(
        spark,
        scratch,
        [
            ("old", dt.datetime(2025, 1, 1), 0.7, 5, "gini", 1, "undersampling", "m/old"),
            ("new", dt.datetime(2026, 1, 1), 0.8, 5, "gini", 1, "none", "m/new"),
            ("unsaved", dt.datetime(2027, 1, 1), 0.9, 5, "gini", 1, "none", None),
            ("new", dt.datetime(2026, 1, 1), 0.8, 5, "gini", 1, "none", "m/new"),
        ],
    )
    top = run_jobs.model_top_n(spark, folder).collect()
    assert [(r.position, r.run_id) for r in top] == [(0, "new"), (1, "old")]
    assert run_jobs.model_pick(spark, folder, 1).collect()[0].run_id == "old"
    with pytest.raises(IndexError):
        run_jobs.model_pick(spark, folder, 2)
    with pytest.raises(IndexError):
        run_jobs.model_pick(spark, folder, -1)


def test_latest_model_per_sampling_breaks_ties_by_run_id(spark, scratch):
    folder = _run_dir(
        spark,
        scratch,
        [
            ("b", dt.datetime(2026, 1, 1), 0.7, 5, "gini", 1, "none", "m/b"),
            ("a", dt.datetime(2026, 1, 1), None, 5, "gini", 1, "none", "m/a"),
            ("c", dt.datetime(2025, 1, 1), 0.7, 5, "gini", 1, "none", "m/c"),
        ],
    )
    r = run_jobs.latest_model_per_sampling(spark, folder).collect()
    assert [(x.sampling, x.run_id, x.accuracy) for x in r] == [("none", "a", None)]
