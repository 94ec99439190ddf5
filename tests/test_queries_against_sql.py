"""Tests comparing each SQL-expressible query with DuckDB on typical and edge-case tables."""

import re

import pytest

from tabclass.queries import (
    baselines,
    baselines_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
    vectorizing,
    vectorizing_sql,
)
from tests import sample_data
from tests.support import assert_matches_sql, get_data_dir, get_physical_plan

EXPECTED_SQL = {
    preparation.export_gzip_csv: preparation_sql.EXPORTED_INCIDENTS,
    preparation.prepare_training_rows: preparation_sql.PREPARED_TRAINING_ROWS,
    preparation.prepare_scoring_rows: preparation_sql.PREPARED_SCORING_ROWS,
    preparation.conform_records: preparation_sql.CONFORMING_RECORDS,
    preparation.add_missing_columns: preparation_sql.ROWS_WITH_HOUR_AND_MONTH,
    preparation.parse_incident_times: preparation_sql.INCIDENT_TIMES,
    profiling.input_validation_report: profiling_sql.INPUT_FAULTS,
    profiling.quarantine_summary: profiling_sql.REJECTION_REASONS,
    profiling.rejected_csv_lines: profiling_sql.LINE_OUTCOMES,
    profiling.predictor_screening: profiling_sql.LABEL_ASSOCIATIONS,
    profiling.unseen_value_report: profiling_sql.UNSEEN_VALUES,
    profiling.predictor_drift: profiling_sql.PREDICTOR_DISTANCES,
    profiling.category_cardinality: profiling_sql.CARDINALITIES,
    splits.limit_rows: splits_sql.FIRST_INCIDENTS,
    splits.sample_rows: splits_sql.SAMPLED_INCIDENTS,
    splits.train_test_split: splits_sql.SIDES,
    splits.kfold_assign: splits_sql.FOLDS,
    splits.fold_coverage: splits_sql.FOLD_COVERAGE,
    splits.label_cut_split: splits_sql.MOST_FREQUENT_DESCRIPTIONS,
    baselines.frequency_baseline_scores: baselines_sql.DISTRICT_BASELINE_SCORES,
    baselines.frequency_baseline_selection: baselines_sql.BASELINE_LEADERBOARD,
    encoding.category_dictionaries: encoding_sql.CATEGORY_DICTIONARIES,
    encoding.address_index: encoding_sql.ADDRESS_INDICES,
    encoding.one_hot_encode: encoding_sql.HOT_SLOTS,
    encoding.assemble_vector: encoding_sql.ASSEMBLED_SLOTS,
    encoding.min_max_scale: encoding_sql.SCALED_COORDINATES,
    encoding.vector_index: encoding_sql.SLOT_CATEGORIES,
    encoding.feature_layout: encoding_sql.ONE_HOT_LAYOUT,
    encoding.onehot_features: encoding_sql.ONE_HOT_VECTORS,
    encoding.tree_features: encoding_sql.TREE_VECTORS,
    vectorizing.typed_features: vectorizing_sql.TYPED_FEATURES,
    vectorizing.response_index: vectorizing_sql.RESPONSE_INDICES,
    vectorizing.datetime_vectorize: vectorizing_sql.CYCLIC_TIMES,
    vectorizing.picklist_vectorize: vectorizing_sql.PICK_LIST_SLOTS,
    vectorizing.geo_vectorize: vectorizing_sql.IMPUTED_POSITIONS,
    vectorizing.auto_vectorize: vectorizing_sql.AUTOMATIC_VECTORS,
    evaluation.index_to_label: evaluation_sql.PREDICTED_LABELS,
    evaluation.probability_table: evaluation_sql.PROBABILITY_CELLS,
    evaluation.blend_predictions: evaluation_sql.BLENDED_PROBABILITIES,
    evaluation.weighted_f1: evaluation_sql.WEIGHTED_F1,
    evaluation.top_k_accuracy: evaluation_sql.TOP_K_ACCURACY,
    evaluation.log_loss: evaluation_sql.LOG_LOSS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.per_class_metrics: evaluation_sql.PER_CLASS_METRICS,
    evaluation.metrics_by_district: evaluation_sql.DISTRICT_METRICS,
    evaluation.calibration_table: evaluation_sql.CALIBRATION,
    streams.stream_ingest_csv: streams_sql.INGESTED_TRAINING_ROWS,
    streams.stream_frequency_model: streams_sql.FREQUENCY_MODEL,
    streams.stream_daily_metrics: streams_sql.DAILY_METRICS,
    streams.stream_upsert_scoring_rows: streams_sql.CURRENT_SCORING_ROWS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_matches_sql_on_shared_tables(spark, query):
    data_dir = get_data_dir("sf0.01")
    result_df = query(spark, data_dir)
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, EXPECTED_SQL[query], data_dir)


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), EXPECTED_SQL[query], empty_dir)


@pytest.fixture(scope="module")
def many_districts_dir(tmp_path_factory):
    def make_predictors(n):
        return (
            f"2022-{n % 12 + 1:02}-01 12:00",
            "Monday",
            f"district {n}",
            "A ST",
            str(n % 7),
            "1",
        )

    def make_labelled_row(n):
        dates, weekday, district, *location = make_predictors(n % 20_000)
        return n, dates, f"class {n % 11_000}", "", weekday, district, "", *location

    rows_by_table = {
        "incidents": [make_labelled_row(n) for n in range(25_000)],
        "scoring_incidents": [(n, *make_predictors(n)) for n in range(0, 21_000, 3)],
    }
    return sample_data.write_tables(tmp_path_factory.mktemp("districts"), rows_by_table)


@pytest.mark.parametrize(
    "query",
    [
        encoding.one_hot_encode,
        encoding.vector_index,
        encoding.feature_layout,
        encoding.onehot_features,
        encoding.tree_features,
    ],
)
def test_matches_sql_with_high_cardinality_districts(spark, many_districts_dir, query):
    assert_matches_sql(
        query(spark, many_districts_dir), EXPECTED_SQL[query], many_districts_dir
    )


def test_baselines_support_high_cardinality_labels(spark, many_districts_dir):
    scores = baselines.frequency_baseline_scores(spark, many_districts_dir).collect()
    assert scores and all(0 < row.label_probability < 3 / 11_000 for row in scores)
