"""Physical plans: pruned scans, pushed filters, no Python in the row path."""

from tabletree.jobs import cases, classify, stored, trips


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reaches_the_scan(spark, sf001):
    # Class counts never read the tip flag, so even the tip amount is pruned.
    plan = _plan(trips.class_counts(spark, sf001))
    assert "ReadSchema: struct<trip_id:bigint,VendorID:bigint,passenger_count:double,RatecodeID:double,payment_type:bigint,airport_fee:double>" in plan
    plan = _plan(trips.pattern_weights(spark, sf001))
    assert "ReadSchema: struct<trip_id:bigint,VendorID:bigint,passenger_count:double,RatecodeID:double,payment_type:bigint,tip_amount:double,airport_fee:double>" in plan


def test_filters_are_pushed_to_the_scan(spark, sf001):
    plan = _plan(trips.filter_class(spark, sf001))
    assert "PushedFilters: [IsNotNull(VendorID), EqualTo(VendorID,6)]" in plan


def test_dedupe_is_combined_map_side(spark, sf001):
    plan = _plan(trips.pattern_weights(spark, sf001))
    assert plan.count("HashAggregate") >= 4 and "SortMergeJoin" not in plan


def test_no_python_in_row_paths(spark, sf001):
    frames = [
        trips.oversample(spark, sf001),
        trips.index_categories(spark, sf001),
        classify.predict(spark, sf001),
        stored.model_load_score(spark, sf001),
        cases.attribute_lookup(spark, sf001),
    ]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_stored_tree_enters_as_one_subquery_without_a_join(spark, sf001):
    plan = _plan(stored.model_load_score(spark, sf001))
    assert "Subquery" in plan and "Join" not in plan.split("Subquery")[0]


def test_attribute_names_are_broadcast(spark, sf001):
    assert "BroadcastExchange" in _plan(cases.attribute_lookup(spark, sf001))


def test_no_python_udf_in_any_trip_or_run_job(spark, sf001):
    from tabletree.jobs import ingest, runs

    jobs = [
        trips.scan_parquet, trips.select_columns, trips.rename_columns, trips.binarize, trips.filter_not_null,
        trips.filter_class, trips.drop_incomplete, trips.null_profile, trips.distinct_profile, trips.row_count,
        trips.class_counts, trips.class_labels, trips.limit_rows, trips.minority_class, trips.majority_class,
        trips.union_all, trips.profile_table, trips.approx_distinct_profile, trips.approx_class_share,
        trips.root_impurity, trips.pattern_weights, trips.pattern_conflicts, trips.bins_check, trips.random_split,
        trips.sample_with_replacement, trips.sample_without_replacement, trips.undersample,
        trips.rebalance_training_set, trips.category_index_map, trips.assemble_features, trips.encode_unseen_keep,
        ingest.dedupe_trips, ingest.quarantine_trips, runs.model_top_n, runs.latest_model_per_sampling,
        runs.run_summary, cases.clean_case_values, cases.table_constraints,
    ]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, job.__name__
