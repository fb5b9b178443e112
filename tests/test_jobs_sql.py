"""Each job with reference SQL returns what its SQL says, on the sf0.01 tables."""

import datetime as dt
import math

import duckdb
import pytest

from tabletree.jobs import cases, cases_sql, ingest, runs, runs_sql, stored, stored_sql, streams, trips, trips_sql

TABLES = ("trips", "cases", "attribute_dictionary", "runs", "run_log_lines", "tree_nodes", "index_labels")

PAIRS = {
    "scan_parquet": (trips.scan_parquet, trips_sql.SCAN_PARQUET),
    "select_columns": (trips.select_columns, trips_sql.SELECT_COLUMNS),
    "rename_columns": (trips.rename_columns, trips_sql.RENAME_COLUMNS),
    "binarize": (trips.binarize, trips_sql.BINARIZE),
    "filter_not_null": (trips.filter_not_null, trips_sql.FILTER_NOT_NULL),
    "filter_class": (trips.filter_class, trips_sql.FILTER_CLASS),
    "drop_incomplete": (trips.drop_incomplete, trips_sql.DROP_INCOMPLETE),
    "null_profile": (trips.null_profile, trips_sql.NULL_PROFILE),
    "distinct_profile": (trips.distinct_profile, trips_sql.DISTINCT_PROFILE),
    "row_count": (trips.row_count, trips_sql.ROW_COUNT),
    "class_counts": (trips.class_counts, trips_sql.CLASS_COUNTS),
    "class_labels": (trips.class_labels, trips_sql.CLASS_LABELS),
    "limit_rows": (trips.limit_rows, trips_sql.LIMIT_ROWS),
    "minority_class": (trips.minority_class, trips_sql.MINORITY_CLASS),
    "majority_class": (trips.majority_class, trips_sql.MAJORITY_CLASS),
    "union_all": (trips.union_all, trips_sql.UNION_ALL),
    "profile_table": (trips.profile_table, trips_sql.PROFILE_TABLE),
    "approx_class_share": (trips.approx_class_share, trips_sql.APPROX_CLASS_SHARE_EXACT),
    "root_impurity": (trips.root_impurity, trips_sql.ROOT_IMPURITY),
    "pattern_weights": (trips.pattern_weights, trips_sql.PATTERN_WEIGHTS),
    "pattern_conflicts": (trips.pattern_conflicts, trips_sql.PATTERN_CONFLICTS),
    "bins_check": (trips.bins_check, trips_sql.BINS_CHECK),
    "prepare_decision_table": (trips.prepare_decision_table, trips_sql.PREPARE_DECISION_TABLE),
    "random_split": (trips.random_split, trips_sql.RANDOM_SPLIT),
    "sample_with_replacement": (trips.sample_with_replacement, trips_sql.SAMPLE_WITH_REPLACEMENT),
    "sample_without_replacement": (trips.sample_without_replacement, trips_sql.SAMPLE_WITHOUT_REPLACEMENT),
    "oversample": (trips.oversample, trips_sql.OVERSAMPLE),
    "undersample": (trips.undersample, trips_sql.UNDERSAMPLE),
    "rebalance_training_set": (trips.rebalance_training_set, trips_sql.REBALANCE_TRAINING_SET),
    "index_categories": (trips.index_categories, trips_sql.INDEX_CATEGORIES),
    "category_index_map": (trips.category_index_map, trips_sql.CATEGORY_INDEX_MAP),
    "assemble_features": (trips.assemble_features, trips_sql.ASSEMBLE_FEATURES),
    "encode_unseen_keep": (trips.encode_unseen_keep, trips_sql.ENCODE_UNSEEN_KEEP),
    "dedupe_trips": (ingest.dedupe_trips, trips_sql.DEDUPE_TRIPS),
    "quarantine_trips": (ingest.quarantine_trips, trips_sql.QUARANTINE_TRIPS),
    "ingest_trip_files": (ingest.ingest_trip_files, trips_sql.INGEST_TRIP_FILES),
    "stream_trip_ingest": (streams.stream_trip_ingest, trips_sql.STREAM_TRIP_INGEST),
    "stream_class_counts": (streams.stream_class_counts, trips_sql.STREAM_CLASS_COUNTS),
    "clean_case_values": (cases.clean_case_values, cases_sql.CLEAN_CASE_VALUES),
    "attribute_lookup": (cases.attribute_lookup, cases_sql.ATTRIBUTE_LOOKUP),
    "table_constraints": (cases.table_constraints, cases_sql.TABLE_CONSTRAINTS),
    "table_create": (cases.table_create, cases_sql.TABLE_CREATE),
    "table_insert": (cases.table_insert, cases_sql.TABLE_INSERT),
    "load_cases_table": (cases.load_cases_table, cases_sql.LOAD_CASES_TABLE),
    "upsert_cases": (cases.upsert_cases, cases_sql.UPSERT_CASES),
    "model_top_n": (runs.model_top_n, runs_sql.MODEL_TOP_N),
    "rank_stored_models": (stored.rank_stored_models, stored_sql.RANK_STORED_MODELS),
    "model_pick": (runs.model_pick, runs_sql.MODEL_PICK),
    "latest_model_per_sampling": (runs.latest_model_per_sampling, runs_sql.LATEST_MODEL_PER_SAMPLING),
    "run_summary": (runs.run_summary, runs_sql.RUN_SUMMARY),
    "run_table_merge": (runs.run_table_merge, runs_sql.RUN_TABLE_MERGE),
    "run_log_append": (runs.run_log_append, runs_sql.RUN_LOG_APPEND),
    "parse_run_log": (runs.parse_run_log, runs_sql.PARSE_RUN_LOG),
    "stream_run_log": (streams.stream_run_log, runs_sql.STREAM_RUN_LOG),
    "tree_explain": (stored.tree_explain, stored_sql.TREE_EXPLAIN),
    "tree_node_check": (stored.tree_node_check, stored_sql.TREE_NODE_CHECK),
    "model_load_score": (stored.model_load_score, stored_sql.MODEL_LOAD_SCORE),
    "prediction_path": (stored.prediction_path, stored_sql.PREDICTION_PATH),
    "leaf_profile": (stored.leaf_profile, stored_sql.LEAF_PROFILE),
    "stored_model_accuracy": (stored.stored_model_accuracy, stored_sql.STORED_MODEL_ACCURACY),
    "unseen_categories": (stored.unseen_categories, stored_sql.UNSEEN_CATEGORIES),
    "stream_score_trips": (streams.stream_score_trips, stored_sql.STREAM_SCORE_TRIPS),
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, sf01, duck, name):
    job, sql = PAIRS[name]
    df = job(spark, sf01)
    want = duck.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in want.columns]
    assert _rows(df.collect()) == _rows(want.fetchall())
