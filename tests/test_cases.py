import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabletree.jobs import cases as case_jobs
from tabletree.operators import cases
from tabletree.sources.tables import CASES_SCHEMA

T0 = dt.datetime(2025, 1, 1)


def _cases(spark, rows):
    return spark.createDataFrame(rows, CASES_SCHEMA)


def test_cleaning_is_idempotent_and_case_blind(spark):
    # Made-up intake values in mixed case and spacing.
    df = _cases(spark, [(1, " Elderly", "MALE ", " fast", "n/a", "?", "Present", T0)])
    once = cases.clean_case_values(df)
    r = once.collect()[0]
    assert (r.A1, r.A2, r.A3, r.A4, r.A5, r["class"]) == ("elderly", "male", "fast", None, None, "present")
    assert cases.clean_case_values(once).collect() == once.collect()


def test_latest_per_id_prefers_time_then_smallest_values(spark):
    df = _cases(
        spark,
        [
            (1, "b", "x", "x", "x", "x", "absent", T0),
            (1, "a", "x", "x", "x", "x", "absent", T0 + dt.timedelta(days=1)),
            (1, None, "x", "x", "x", "x", "absent", T0 + dt.timedelta(days=1)),
            (2, "c", "x", "x", "x", "x", "absent", T0),
            (None, "z", "x", "x", "x", "x", "absent", T0),
        ],
    )
    got = {r.id: r.A1 for r in cases.latest_per_id(df).collect()}
    assert got == {1: None, 2: "c"}


def test_each_rule_is_counted_once(spark):
    df = _cases(
        spark,
        [
            (1, "young", "male", "slow", "normal", "normal", "absent", T0),
            (1, "young", "male", "slow", "normal", "normal", "absent", T0),
            (None, "young", "male", "slow", "normal", "normal", "absent", T0),
            (2, "x" * 13, "male", "slow", "normal", "normal", "absent", T0),
        ],
    )
    got = {(r.rule, r.column_name): r.n_violations for r in cases.rule_violations(df).collect()}
    assert got[("not_null", "id")] == 1 and got[("unique", "id")] == 1 and got[("max_length", "A1")] == 1
    assert sum(got.values()) == 3


def test_empty_table_has_no_violations(spark):
    got = cases.rule_violations(_cases(spark, [])).collect()
    assert len(got) == 8 and all(r.n_violations == 0 for r in got)


def test_upsert_is_order_and_batch_independent(spark, scratch):
    rows = [
        (1, "a", "x", "x", "x", "x", "absent", T0),
        (1, "b", "x", "x", "x", "x", "present", T0 + dt.timedelta(days=2)),
        (2, "c", "x", "x", "x", "x", "absent", T0),
        (None, "d", "x", "x", "x", "x", "absent", T0),
    ]
    one = case_jobs.CaseStore(spark, f"{scratch}/one")
    one.merge(_cases(spark, rows))
    two = case_jobs.CaseStore(spark, f"{scratch}/two")
    for r in reversed(rows):
        two.merge(_cases(spark, [r]))
    two.merge(_cases(spark, rows))
    a = sorted(spark.table(one.table).collect())
    b = sorted(spark.table(two.table).collect())
    assert a == b and [(r.id, r.A1) for r in a] == [(1, "b"), (2, "c")]


def test_load_cases_table_accepts_first_valid_row_per_id(spark, scratch, tmp_path):
    rows = [
        (1, "young", "male", "slow", "normal", "normal", "absent", T0 + dt.timedelta(days=1)),
        (1, "young", "female", "slow", "normal", "normal", "absent", T0 + dt.timedelta(days=2)),
        (2, "x" * 13, "male", "slow", "normal", "normal", "absent", T0),
        (2, "young", "male", "slow", "normal", "normal", "present", T0 + dt.timedelta(days=3)),
        (None, "young", "male", "slow", "normal", "normal", "absent", T0),
    ]
    folder = str(tmp_path)
    _cases(spark, rows).write.parquet(f"{folder}/cases.parquet")
    stored = {r.id: (r.A2, r["class"]) for r in case_jobs.load_cases_table(spark, folder, work_dir=scratch).collect()}
    assert stored == {1: ("male", "absent"), 2: ("male", "present")}
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert sorted(r.rule for r in rejected.collect()) == ["max_length", "not_null", "unique"]
    assert rejected.count() + len(stored) == len(rows)


def test_declared_tables_read_back(spark, scratch, sf001):
    cols = case_jobs.table_create(spark, sf001, work_dir=scratch).collect()
    got = {(r.table_name, r.column_name): (r.position, r.data_type, r.nullable) for r in cols}
    assert got[("case_table", "id")] == (1, "bigint", False)
    assert got[("case_table", "A1")] == (2, "varchar(12)", True)
    assert got[("attribute", "attribute_name")] == (2, "varchar(25)", True)


def test_attribute_lookup_gives_five_rows_per_id(spark, sf001):
    out = case_jobs.attribute_lookup(spark, sf001)
    n_ids = spark.read.parquet(f"{sf001}/cases.parquet").where(F.col("id").isNotNull()).select("id").distinct().count()
    assert out.count() == 5 * n_ids


def test_a_merge_rewrites_only_the_buckets_of_its_ids(spark, scratch, monkeypatch):
    store = case_jobs.CaseStore(spark, scratch, buckets=50)
    store.merge(_cases(spark, [(i, "young", "male", "slow", "normal", "normal", "absent", T0) for i in range(500)]))
    before = dict(store.folders)
    later = [(i, "old", "male", "slow", "normal", "normal", "present", T0 + dt.timedelta(days=1)) for i in range(10)]
    store.merge(_cases(spark, later))
    changed = [b for b in before if store.folders[b] != before[b]]
    assert 0 < len(changed) <= 10 and store.folders.keys() == before.keys()
    rows = {r.id: r.A1 for r in spark.table(store.table).collect()}
    assert rows == {i: "old" if i < 10 else "young" for i in range(500)}
    store.merge(_cases(spark, [(None, "old", "male", "slow", "normal", "normal", "present", T0)]))

    def fail(*_):
        raise RuntimeError("lost")

    monkeypatch.setattr(store, "_publish", fail)
    with pytest.raises(RuntimeError):
        store.merge(_cases(spark, [(1, "new", "male", "slow", "normal", "normal", "present", T0 + dt.timedelta(days=9))]))
    assert {r.id: r.A1 for r in spark.table(store.table).collect()} == rows
    again = case_jobs.CaseStore(spark, scratch)
    assert again.folders == store.folders and {r.id: r.A1 for r in again.read().collect()} == rows


def test_attribute_rows_too_wide_or_without_an_id_are_reported(spark, tmp_path, scratch):
    rows = [(1, "x" * 25, "A1"), (2, "x" * 26, "A2"), (7, "ok", "y" * 26), (9, None, "A3"), (None, "no id", "A4")]
    spark.createDataFrame(rows, "id long, attribute_name string, attribute_field_name string").write.parquet(f"{tmp_path}/attribute_dictionary.parquet")
    assert {tuple(r) for r in case_jobs.table_insert(spark, str(tmp_path), scratch).collect()} == {(1, "x" * 25, "A1"), (9, None, "A3")}
    rejected = {(r.id, r.column_name) for r in spark.read.parquet(f"{scratch}/rejected").collect()}
    assert rejected >= {(2, "attribute_name"), (7, "attribute_field_name")}
