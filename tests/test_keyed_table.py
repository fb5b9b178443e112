import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabletree.jobs import cases as case_jobs
from tabletree.plans.keyed_table import KeyedTable
from tabletree.sources.tables import CASES_SCHEMA

T0 = dt.datetime(2025, 1, 1)


def _rows(spark, *rows):
    return spark.createDataFrame([(i, a, "m", "s", "n", "n", "absent", T0 + dt.timedelta(days=d)) for i, a, d in rows], CASES_SCHEMA)


def _counts(load):
    return load["n_rows"], load["n_stored"], load["n_null_id"], load["n_too_long"], load["n_taken"], load["n_total"]


def test_ids_stay_unique_over_loads(spark, scratch):
    table = KeyedTable(spark, scratch)
    first = _rows(spark, (1, "late", 2), (1, "early", 1), (2, "x" * 13, 0), (None, "a", 0), (3, "b", 0), (3, "b", 0))
    assert _counts(table.load("first", first)) == (6, 2, 1, 1, 2, 2)
    assert _counts(table.load("second", _rows(spark, (1, "again", 0), (2, "now fits", 0), (4, "c", 0)))) == (3, 2, 0, 0, 1, 4)
    assert _counts(table.load("nothing", _rows(spark))) == (0, 0, 0, 0, 0, 4)
    assert {(r.id, r.A1) for r in table.read().collect()} == {(1, "early"), (2, "now fits"), (3, "b"), (4, "c")}
    rejected = {(r.load, r.reason, r.id) for r in table.rejected().collect()}
    assert rejected == {("first", "taken", 1), ("first", "too_long", 2), ("first", "null_id", None), ("first", "taken", 3), ("second", "taken", 1)}


def test_repeated_and_failed_loads_change_nothing(spark, scratch):
    table = KeyedTable(spark, scratch)
    done = table.load("a", _rows(spark, (1, "a", 0)))
    broken = _rows(spark, (5, "b", 0)).withColumn("A1", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        table.load("b", broken)
    again = KeyedTable(spark, scratch)
    assert again.load("a", _rows(spark, (9, "other", 0))) == done
    assert [r.id for r in again.read().collect()] == [1]
    assert _counts(again.load("b", _rows(spark, (1, "b", 0), (5, "b", 0)))) == (2, 1, 0, 0, 1, 2)


def test_the_key_filter_grows_with_the_table(spark, scratch):
    table = KeyedTable(spark, scratch)
    wide = spark.range(30_000).select("id", *[F.lit("v").alias(c) for c in ("A1", "A2", "A3", "A4", "A5", "class")], F.lit(T0).cast("timestamp_ntz").alias("recorded_at"))
    sizes = [table.load(f"{start}", wide.where(f"id >= {start} and id < {end}"))["slices"] for start, end in ((0, 1000), (500, 3000), (2000, 30_000))]
    assert sizes == sorted(sizes) and sizes[0] < sizes[-1]
    assert [load["n_taken"] for load in table.loads] == [0, 500, 1000]
    assert table.read().distinct().count() == table.loads[-1]["n_total"] == 30_000


def test_monthly_loads_end_in_the_table_of_one_load(spark, sf001, scratch):
    report = case_jobs.load_cases_by_month(spark, sf001, work_dir=scratch).orderBy("month").collect()
    total = 0
    for r in report:
        total += r.n_stored
        assert r.n_total == total and r.n_rows == r.n_stored + r.n_null_id + r.n_too_long + r.n_taken
    assert sum(r.n_rows for r in report) == spark.read.parquet(f"{sf001}/cases.parquet").count()
    at_once = case_jobs.load_cases_table(spark, sf001)
    monthly = KeyedTable(spark, f"{scratch}/cases").read()
    assert monthly.exceptAll(at_once).isEmpty() and at_once.exceptAll(monthly).isEmpty()


def test_open_cases_follow_their_answers(spark, sf001):
    found = {r.id: r for r in case_jobs.predict_open_cases(spark, sf001).collect()}
    tree = {r.node_id: r for r in case_jobs.case_question_tree(spark, sf001).collect()}
    latest = case_jobs.case_ops.latest_per_id(case_jobs.case_ops.clean_case_values(spark.read.parquet(f"{sf001}/cases.parquet")))
    open_cases = latest.where(F.col("class").isNull()).collect()
    assert open_cases and len(open_cases) == len(found)
    for case in open_cases:
        node = tree[0]
        while node.field and (step := [n for n in tree.values() if n.parent_id == node.node_id and case[node.field] in n.answers]):
            node = step[0]
        got = found[case.id]
        assert (got.node_id, got.predicted, got.n_rows, got.n_predicted) == (node.node_id, node.prediction, node.n_rows, node.n_predicted)
        assert (got.next_field, got.next_question) == (node.field, node.question)
