"""Tests for cross-validation metrics, model selection and resuming interrupted searches."""

import threading
import time

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrameWriter

from tabclass.features.explicit import TreeFeatures
from tabclass.models import selection
from tabclass.models.candidates import (
    Candidate,
    expand_grid,
    forest,
    build_logistic_candidate,
    build_perceptron_candidate,
    build_standard_candidates,
)
from tabclass.models.classifier import LabelledTable, fit_candidate
from tabclass.models.forest import RandomForest
from tabclass.models.selection import (
    FoldResult,
    Leaderboard,
    Search,
    cross_validate,
    select_model,
)
from tabclass.operators.metrics import Metrics
from tabclass.operators.splits import Folds
from tests import brute_force
from tests.sample_data import (
    TRIP_ROLES,
    TRIP_SCHEMA,
    prepare_labelled_trips,
    make_trip_rows,
)

STRONG_CANDIDATE = forest(TRIP_ROLES, trees=5, depth=4)
WEAK_CANDIDATE = Candidate(
    "month_only", TreeFeatures(numeric=("month",)), RandomForest(trees=2, depth=1)
)


@pytest.fixture
def fits(monkeypatch):
    """Track the count and peak concurrency of random forest fits. Fits beyond `allowed` raise."""
    stats = {"started": 0, "running": 0, "peak": 0, "allowed": 99}
    lock = threading.Lock()
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, df):
        with lock:
            if stats["started"] >= stats["allowed"]:
                raise InterruptedError
            stats["started"] += 1
            stats["running"] += 1
            stats["peak"] = max(stats["peak"], stats["running"])
        time.sleep(0.2)
        model = original_fit(estimator, df)
        with lock:
            stats["running"] -= 1
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    return stats


def test_fold_result_matches_training_on_remaining_folds(trips):
    dataset = prepare_labelled_trips(trips)
    best_model, leaderboard = select_model(dataset, [WEAK_CANDIDATE, STRONG_CANDIDATE])
    assert (leaderboard.winner, best_model.learner) == (
        STRONG_CANDIDATE,
        STRONG_CANDIDATE.learner,
    )

    in_fold = Folds().number("trip") == 2
    train_set = LabelledTable(
        dataset.training.filter(~in_fold), TRIP_ROLES, dataset.class_names
    )
    predictions = (
        fit_candidate(train_set, STRONG_CANDIDATE)
        .predict(dataset.training.filter(in_fold))
        .collect()
    )
    result = leaderboard.results[-1]
    assert (result.n_fit, result.metrics.n_rows) == (
        train_set.rows.count(),
        len(predictions),
    )
    assert result.metrics.weighted_f1 == pytest.approx(
        brute_force.weighted_f1(predictions)
    )


def test_resumed_search_runs_only_missing_fits(trips, fits, tmp_path):
    def run_search(raw_df):
        dataset = prepare_labelled_trips(raw_df)
        return cross_validate(
            dataset,
            [STRONG_CANDIDATE, WEAK_CANDIDATE],
            Search(parallelism=2),
            str(tmp_path),
        )

    fits["allowed"] = 4
    with pytest.raises(InterruptedError):
        run_search(trips)
    fits["allowed"] = 99
    resumed = run_search(trips.repartition(3))
    assert (fits["started"], fits["peak"]) == (6, 2)
    assert run_search(trips) == resumed and fits["started"] == 6
    run_search(trips.replace("hill", "valley"))
    assert fits["started"] == 12


def test_search_limits_parallelism_and_checkpoints_only_examples_and_confusion_matrices(
    trips, fits, monkeypatch
):
    dataset = prepare_labelled_trips(trips)
    checkpointed_columns = []
    original_checkpoint = type(trips).checkpoint

    def spy_checkpoint(df):
        checkpointed_columns.append(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(type(trips), "checkpoint", spy_checkpoint)
    monkeypatch.delattr(DataFrameWriter, "parquet")
    cross_validate(
        dataset,
        [STRONG_CANDIDATE, forest(TRIP_ROLES, trees=6, depth=15)],
        Search(parallelism=2),
    )
    assert (fits["started"], fits["peak"]) == (6, 2)
    confusion_columns = ["label", "predicted_label", "n_rows", "loss"]
    assert (
        sorted(checkpointed_columns)
        == [["_target", "_features"]] * 3 + [confusion_columns] * 6
    )


def test_duplicate_candidates_are_fitted_once_per_fold(trips, fits):
    duplicate = Candidate("twin", WEAK_CANDIDATE.features, WEAK_CANDIDATE.learner)
    assert cross_validate(
        prepare_labelled_trips(trips), [WEAK_CANDIDATE, duplicate, WEAK_CANDIDATE]
    ).candidates == (WEAK_CANDIDATE,)
    assert fits["started"] == 3


def test_all_model_families_handle_class_and_value_unique_to_one_fold(table):
    raw_df = table(
        TRIP_SCHEMA,
        [*make_trip_rows(60), (99, "balloon", "2021-12-31 23:00", "sky", "99")],
    )
    candidates = [
        STRONG_CANDIDATE,
        build_perceptron_candidate(TRIP_ROLES, iterations=3),
        build_logistic_candidate(TRIP_ROLES, iterations=3),
    ]
    leaderboard = cross_validate(
        prepare_labelled_trips(raw_df, holdout_share=0), candidates
    )
    assert sum(result.metrics.n_rows for result in leaderboard.results) == 3 * 61


def test_empty_folds_are_excluded_from_mean_score(table):
    dataset = prepare_labelled_trips(
        table(TRIP_SCHEMA, make_trip_rows(4)), holdout_share=0
    )
    leaderboard = cross_validate(dataset, [WEAK_CANDIDATE], Search(Folds(7)))
    assert len(leaderboard.results) == 7 and 0 <= leaderboard.standings[0].mean <= 1
    with pytest.raises(ValueError, match="too few"):
        cross_validate(
            prepare_labelled_trips(table(TRIP_SCHEMA, make_trip_rows(1))),
            [WEAK_CANDIDATE],
        )


def test_f1_is_maximized_and_log_loss_minimized():
    results = (
        FoldResult(STRONG_CANDIDATE.name, 0, 1, Metrics(1, 0.9, 0.9, log_loss=3.0)),
        FoldResult(WEAK_CANDIDATE.name, 0, 1, Metrics(1, 0.5, 0.5, log_loss=1.0)),
    )
    assert (
        Leaderboard((STRONG_CANDIDATE, WEAK_CANDIDATE), results, "weighted_f1").winner
        == STRONG_CANDIDATE
    )
    assert (
        Leaderboard((STRONG_CANDIDATE, WEAK_CANDIDATE), results, "log_loss").winner
        == WEAK_CANDIDATE
    )


def test_expand_grid_deduplicates_parameter_combinations():
    param_grid = {"depth": (2, 3, 2), "trees": (1, 9)}
    candidates = expand_grid(
        "{depth}x{trees}", WEAK_CANDIDATE.features, WEAK_CANDIDATE.learner, **param_grid
    )
    assert [candidate.name for candidate in candidates] == ["2x1", "2x9", "3x1", "3x9"]
    assert candidates[-1].learner == RandomForest(trees=9, depth=3)


def test_fits_run_sequentially_when_memory_is_limited(trips, fits, monkeypatch):
    monkeypatch.setattr(selection, "_MAX_CACHED_ROWS_PER_CORE", 1)
    assert (
        len(cross_validate(prepare_labelled_trips(trips), [WEAK_CANDIDATE]).results)
        == 3
    )
    assert (fits["started"], fits["peak"]) == (3, 1)


def test_deep_forest_folds_are_scheduled_before_faster_fits(trips, monkeypatch):
    start_order = []

    def fake_validate(folded, candidate, fold, examples):
        start_order.append(candidate.name)
        return FoldResult(candidate.name, fold, examples.n_rows, Metrics(n_rows=0))

    monkeypatch.setattr(selection._FoldedRows, "validate", fake_validate)
    cross_validate(
        prepare_labelled_trips(trips),
        build_standard_candidates(TRIP_ROLES),
        Search(parallelism=1),
    )
    assert start_order == ["forest_15"] * 3 + ["perceptron"] * 3 + ["forest_5"] * 3
