"""Every job whose result SQL can state, against DuckDB over the same files.

Run on the mid-sized tables and on the odd tables (extra NULLs, repeated
rows and repeated keys).
"""

from __future__ import annotations

import pytest

from tabwise.jobs import checks, cleaning, columns, deliveries, features, habits, metrics, profiling
from tests.compare import assert_same, duck

JOBS = {
    "drop_columns": (columns.drop_columns, columns.DROP_COLUMNS_SQL),
    "rename_columns": (columns.rename_columns, columns.RENAME_COLUMNS_SQL),
    "select_columns": (columns.select_columns, columns.SELECT_COLUMNS_SQL),
    "cast_to_double": (columns.cast_to_double, columns.CAST_TO_DOUBLE_SQL),
    "flag_missing": (columns.flag_missing, columns.FLAG_MISSING_SQL),
    "preview_rows": (columns.preview_rows, columns.PREVIEW_ROWS_SQL),
    "table_shape": (profiling.table_shape, profiling.TABLE_SHAPE_SQL),
    "schema_profile": (profiling.schema_profile, profiling.SCHEMA_PROFILE_SQL),
    "distinct_counts": (profiling.distinct_counts, profiling.DISTINCT_COUNTS_SQL),
    "describe_summary": (profiling.describe_summary, profiling.DESCRIBE_SUMMARY_SQL),
    "quartile_summary": (profiling.quartile_summary, profiling.QUARTILE_SUMMARY_SQL),
    "column_min": (profiling.column_min, profiling.COLUMN_MIN_SQL),
    "column_max": (profiling.column_max, profiling.COLUMN_MAX_SQL),
    "column_mean": (profiling.column_mean, profiling.COLUMN_MEAN_SQL),
    "column_median": (profiling.column_median, profiling.COLUMN_MEDIAN_SQL),
    "column_mode": (profiling.column_mode, profiling.COLUMN_MODE_SQL),
    "distinct_values": (profiling.distinct_values, profiling.DISTINCT_VALUES_SQL),
    "label_check": (profiling.label_check, profiling.LABEL_CHECK_SQL),
    "low_cardinality_columns": (profiling.low_cardinality_columns, profiling.LOW_CARDINALITY_COLUMNS_SQL),
    "high_cardinality_columns": (profiling.high_cardinality_columns, profiling.HIGH_CARDINALITY_COLUMNS_SQL),
    "high_null_columns": (profiling.high_null_columns, profiling.HIGH_NULL_COLUMNS_SQL),
    "zero_counts": (profiling.zero_counts, profiling.ZERO_COUNTS_SQL),
    "null_counts": (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    "profile_survey_table": (profiling.profile_survey_table, profiling.PROFILE_SURVEY_TABLE_SQL),
    "zeros_to_null": (cleaning.zeros_to_null, cleaning.ZEROS_TO_NULL_SQL),
    "impute_mean": (cleaning.impute_mean, cleaning.IMPUTE_MEAN_SQL),
    "impute_median": (cleaning.impute_median, cleaning.IMPUTE_MEDIAN_SQL),
    "impute_min_mean_median": (cleaning.impute_min_mean_median, cleaning.IMPUTE_MIN_MEAN_MEDIAN_SQL),
    "impute_max_mean_median": (cleaning.impute_max_mean_median, cleaning.IMPUTE_MAX_MEAN_MEDIAN_SQL),
    "impute_mode": (cleaning.impute_mode, cleaning.IMPUTE_MODE_SQL),
    "outlier_fences": (cleaning.outlier_fences, cleaning.OUTLIER_FENCES_SQL),
    "outlier_counts": (cleaning.outlier_counts, cleaning.OUTLIER_COUNTS_SQL),
    "outlier_counts_all_k": (cleaning.outlier_counts_all_k, cleaning.OUTLIER_COUNTS_ALL_K_SQL),
    "outlier_keys": (cleaning.outlier_keys, cleaning.OUTLIER_KEYS_SQL),
    "outlier_values": (cleaning.outlier_values, cleaning.OUTLIER_VALUES_SQL),
    "cap_outliers": (cleaning.cap_outliers, cleaning.CAP_OUTLIERS_SQL),
    "fit_category_index": (features.fit_category_index, features.FIT_CATEGORY_INDEX_SQL),
    "encode_categories": (features.encode_categories, features.ENCODE_CATEGORIES_SQL),
    "encode_new_batch": (features.encode_new_batch, features.ENCODE_NEW_BATCH_SQL),
    "minmax_scale": (features.minmax_scale, features.MINMAX_SCALE_SQL),
    "standard_scale": (features.standard_scale, features.STANDARD_SCALE_SQL),
    "scale_with_training_ranges": (features.scale_with_training_ranges, features.SCALE_WITH_TRAINING_RANGES_SQL),
    "train_test_split": (features.train_test_split, features.TRAIN_TEST_SPLIT_SQL),
    "prepare_training_table": (features.prepare_training_table, features.PREPARE_TRAINING_TABLE_SQL),
    "assemble_features": (features.assemble_features, features.ASSEMBLE_FEATURES_SQL),
    "feature_properties": (features.feature_properties, features.FEATURE_PROPERTIES_SQL),
    "feature_preview": (features.feature_preview, features.FEATURE_PREVIEW_SQL),
    "accuracy": (metrics.accuracy, metrics.ACCURACY_SQL),
    "binary_auc": (metrics.binary_auc, metrics.BINARY_AUC_SQL),
    "class_support": (metrics.class_support, metrics.CLASS_SUPPORT_SQL),
    "confusion_matrix": (metrics.confusion_matrix, metrics.CONFUSION_MATRIX_SQL),
    "classification_report": (metrics.classification_report, metrics.CLASSIFICATION_REPORT_SQL),
    "overweight_obese_share": (metrics.overweight_obese_share, metrics.OVERWEIGHT_OBESE_SHARE_SQL),
    "split_overlap_check": (checks.split_overlap_check, checks.SPLIT_OVERLAP_CHECK_SQL),
    "unseen_category_values": (checks.unseen_category_values, checks.UNSEEN_CATEGORY_VALUES_SQL),
    "new_batch_schema_check": (checks.new_batch_schema_check, checks.NEW_BATCH_SCHEMA_CHECK_SQL),
    "class_share_by_site": (checks.class_share_by_site, checks.CLASS_SHARE_BY_SITE_SQL),
    "profile_drift_train_new": (checks.profile_drift_train_new, checks.PROFILE_DRIFT_TRAIN_NEW_SQL),
    "reconcile_deliveries": (deliveries.reconcile_deliveries, deliveries.RECONCILE_DELIVERIES_SQL),
    "habit_risk_report": (habits.habit_risk_report, habits.HABIT_RISK_REPORT_SQL),
    "label_bmi_agreement": (checks.label_bmi_agreement, checks.LABEL_BMI_AGREEMENT_SQL),
}


@pytest.fixture(scope="module")
def mid_con(mid_dir):
    return duck(mid_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_mid_tables(spark, mid_dir, mid_con, name):
    job, sql = JOBS[name]
    assert_same(job(spark, mid_dir), mid_con, sql)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_tables(spark, odd_dir, odd_con, name):
    job, sql = JOBS[name]
    assert_same(job(spark, odd_dir), odd_con, sql)


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, mid_dir):
    plan = metrics.accuracy(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Weight:double,NObeyesdad:string>" in plan
    assert "IsNotNull(Weight)" in plan
    sites = checks.class_share_by_site(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in sites and "SortMergeJoin" not in sites
