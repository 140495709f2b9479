"""Each job against an independent SQL statement of what it returns."""

import duckdb
import pytest

from compare import assert_same_rows, rows_of_duckdb, rows_of_spark
from furrow.plans import checkpoints, curves, digits, meters, rates, tumours

TABLES = ["meter_readings", "houses", "rate_lines", "tumour_samples", "digit_images", "curve_points", "model_params"]

CASES = [
    (meters.ingest_meter_readings, meters.CURRENT_READINGS_SQL),
    (meters.meter_sliding_windows, meters.SLIDING_WINDOWS_SQL),
    (meters.meter_timed_windows, meters.TIMED_WINDOWS_SQL),
    (meters.meter_multi_horizon_windows, meters.MULTI_HORIZON_WINDOWS_SQL),
    (meters.flatten_window_targets, meters.FLATTENED_TARGETS_SQL),
    (meters.meter_trim_tail, meters.TRIMMED_SERIES_SQL),
    (meters.meter_room_temp_summary, meters.ROOM_TEMP_SUMMARY_SQL),
    (meters.room_temp_calibration, meters.CALIBRATED_TEMPS_SQL),
    (meters.appliance_histogram, meters.APPLIANCE_HISTOGRAM_SQL),
    (meters.meter_last_value_regression, meters.LAST_VALUE_REGRESSION_SQL),
    (rates.ingest_rate_files, rates.CLEAN_RATES_SQL),
    (rates.quarantine_rate_lines, rates.QUARANTINED_LINES_SQL),
    (meters.meter_series_health, meters.SERIES_HEALTH_SQL),
    (rates.rate_revision_audit, rates.REVISION_AUDIT_SQL),
    (rates.rate_currency_pairs, rates.CURRENCY_PAIRS_SQL),
    (rates.rate_align_series, rates.ALIGNED_RATES_SQL),
    (rates.rate_time_features, rates.TIME_FEATURES_SQL),
    (rates.rate_summary_by_currency, rates.RATE_SUMMARY_SQL),
    (rates.rate_chrono_split, rates.CHRONO_SPLIT_SQL),
    (rates.rate_expanding_folds, rates.EXPANDING_FOLDS_SQL),
    (rates.rate_recent_train_split, rates.RECENT_TRAIN_SPLIT_SQL),
    (rates.rate_last_value_regression, rates.RATE_LAST_VALUE_REGRESSION_SQL),
    (rates.window_split_shapes, rates.WINDOW_SPLIT_SHAPES_SQL),
    (rates.rate_multivariate_windows, rates.MULTIVARIATE_WINDOWS_SQL),
    (curves.ingest_curve_points, curves.CLEAN_POINTS_SQL),
    (curves.paired_product_target, curves.PRODUCT_TARGET_SQL),
    (curves.line_least_squares, curves.LEAST_SQUARES_SQL),
    (curves.paired_lines_multi_target_fit, curves.MULTI_TARGET_FIT_SQL),
    (curves.line_cyclic_batches, curves.CYCLIC_BATCHES_SQL),
    (curves.score_line_fit, curves.LINE_SCORES_SQL),
    (curves.line_fit_errors, curves.LINE_FIT_ERRORS_SQL),
    (curves.line_learning_curve, curves.LEARNING_CURVE_SQL),
    (curves.line_split_report, curves.LINE_SPLIT_REPORT_SQL),
    (curves.score_curve_mlp, curves.CURVE_MLP_SCORES_SQL),
    (curves.curve_sorted_predictions, curves.SORTED_PREDICTIONS_SQL),
    (curves.curve_regularized_loss, curves.REGULARIZED_LOSS_SQL),
    (checkpoints.latest_checkpoint, checkpoints.LATEST_CHECKPOINT_SQL),
    (checkpoints.rename_checkpoint_params, checkpoints.RENAMED_PARAMS_SQL),
    (checkpoints.energy_checkpoint_roundtrip, checkpoints.ROUNDTRIP_CHECKPOINT_SQL),
    (checkpoints.training_log_compaction, checkpoints.PARAMETER_LOG_SQL),
    (tumours.ingest_tumour_samples, tumours.CLEAN_SAMPLES_SQL),
    (tumours.tumour_random_split, tumours.RANDOM_SPLIT_SQL),
    (tumours.score_tumour_softmax, tumours.TUMOUR_SCORES_SQL),
    (tumours.tumour_accuracy_precision, tumours.ACCURACY_PRECISION_SQL),
    (tumours.tumour_score_auc, tumours.SCORE_AUC_SQL),
    (tumours.tumour_confusion_matrix, tumours.TUMOUR_CONFUSION_SQL),
    (digits.ingest_digit_images, digits.DECODED_IMAGES_SQL),
    (digits.digit_minmax_scale, digits.MINMAX_SCALED_SQL),
    (digits.digit_epoch_batches, digits.EPOCH_BATCHES_SQL),
    (digits.score_digits_softmax, digits.DIGIT_SCORES_SQL),
    (digits.digit_cross_entropy, digits.DIGIT_CROSS_ENTROPY_SQL),
    (digits.digit_confusion_matrix, digits.DIGIT_CONFUSION_SQL),
]

#: Jobs that find nothing in the smallest tables.
NEEDS_MORE_ROWS = [rates.rate_revision_audit]


def _con(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue("large_dir" if which == "small_dir" and job in NEEDS_MORE_ROWS else which)
    df = job(spark, data_dir)
    found = rows_of_spark(df)
    assert found or which == "odd_dir", "a comparison without rows shows nothing"
    assert_same_rows(found, rows_of_duckdb(_con(data_dir), sql, df.columns))
