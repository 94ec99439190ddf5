"""Model selection over full pipelines using resumable cross-validation.

`CrossValidator` does not keep per-fold results, cannot resume, and waits for the slowest fit of a
fold before starting the next. Here each (candidate, fold) pair runs as an independent trial.
"""

import hashlib
import logging
import threading
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from statistics import fmean, pstdev

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from tabclass.features.encoder import FeatureSet
from tabclass.functions.columns import column
from tabclass.models.candidates import Candidate
from tabclass.models.classifier import (
    Classifier,
    LabelledTable,
    fit_candidate,
    fit_examples,
)
from tabclass.models.examples import Examples
from tabclass.operators.metrics import Metrics, aggregate_loss_cells, metrics_from_cells
from tabclass.operators.splits import Folds
from tabclass.runtime import checkpoint_rows, map_concurrently, create_report_table
from tabclass.serialization import from_json, storable, to_json
from tabclass.sources import files

logger = logging.getLogger(__name__)

# Supported selection metrics, each mapped to the sign that makes higher values better.
METRIC_SIGNS = {"weighted_f1": 1, "accuracy": 1, "log_loss": -1}

# Each concurrent fit caches its own copy of the training data. This many rows use about 1 GB.
_MAX_CACHED_ROWS_PER_CORE = 1_500_000


@dataclass(frozen=True)
class Search:
    """Cross-validation settings: folds, selection metric and maximum number of concurrent fits."""

    folds: Folds = Folds()
    metric: str = "weighted_f1"
    parallelism: int = 5

    def __post_init__(self) -> None:
        if self.metric not in METRIC_SIGNS:
            raise ValueError(
                f"metric must be one of {list(METRIC_SIGNS)}, not {self.metric!r}"
            )


@storable
@dataclass(frozen=True)
class FoldResult:
    """A candidate's metrics on one fold, after training on the `n_fit` rows of the other folds."""

    candidate: str
    fold: int
    n_fit: int
    metrics: Metrics


@storable
@dataclass(frozen=True)
class Standing:
    """The mean and standard deviation of a candidate's selection metric across folds."""

    candidate: Candidate
    mean: float
    deviation: float


@dataclass(frozen=True)
class Leaderboard:
    """Cross-validation results for all candidates in a search."""

    candidates: tuple[Candidate, ...]
    results: tuple[FoldResult, ...]
    metric: str

    @property
    def standings(self) -> list[Standing]:
        """Candidate scores, best first, with ties broken by name. Empty folds are excluded."""
        standings = []
        for candidate in self.candidates:
            fold_metrics = [
                result.metrics
                for result in self.results
                if result.candidate == candidate.name
            ]
            scores = [
                getattr(metrics, self.metric)
                for metrics in fold_metrics
                if metrics.n_rows
            ]
            standings.append(Standing(candidate, fmean(scores), pstdev(scores)))
        sign = METRIC_SIGNS[self.metric]
        return sorted(
            standings, key=lambda entry: (-sign * entry.mean, entry.candidate.name)
        )

    @property
    def winner(self) -> Candidate:
        """The best candidate."""
        return self.standings[0].candidate

    def by_candidate(self, spark: SparkSession) -> DataFrame:
        """Return a report with one row per candidate."""
        records = [
            (
                rank,
                entry.candidate.name,
                entry.candidate.learner.family,
                entry.candidate.settings,
            )
            + (self.metric, entry.mean, entry.deviation, rank == 1)
            for rank, entry in enumerate(self.standings, 1)
        ]
        return create_report_table(
            spark,
            records,
            "place int, candidate string, model_family string, settings string, "
            "metric string, mean_score double, std_score double, winner boolean",
        )

    def by_fold(self, spark: SparkSession) -> DataFrame:
        """Return a report with one row per candidate and fold."""
        mean_scores = {entry.candidate.name: entry.mean for entry in self.standings}
        best_name = self.winner.name
        records = [
            (result.candidate, result.fold, result.n_fit, result.metrics.n_rows)
            + (getattr(result.metrics, self.metric), mean_scores[result.candidate])
            + (result.candidate == best_name,)
            for result in self.results
        ]
        return create_report_table(
            spark,
            records,
            "candidate string, fold int, n_fit bigint, n_validation bigint, "
            "score double, mean_score double, winner boolean",
        )


def select_model(
    table: LabelledTable,
    candidates: Sequence[Candidate],
    search: Search = Search(),
    progress_dir: str | None = None,
) -> tuple[Classifier, Leaderboard]:
    """Cross-validate the candidates and refit the best one on all training rows."""
    leaderboard = cross_validate(table, candidates, search, progress_dir)
    return fit_candidate(table, leaderboard.winner), leaderboard


def cross_validate(
    table: LabelledTable,
    candidates: Sequence[Candidate],
    search: Search = Search(),
    progress_dir: str | None = None,
) -> Leaderboard:
    """Evaluate every distinct candidate on every fold of the training rows.

    Encodings are fitted per fold to prevent data leakage, and are shared by candidates with the
    same features. If `progress_dir` is set, each result is saved as it completes, and a later
    call on the same data runs only the remaining fits.
    """
    candidates = _deduplicate_candidates(candidates)
    fold_data = _FoldedRows(table, search.folds)
    result_store = _FoldResultStore(fold_data, progress_dir)
    spark = table.rows.sparkSession
    trials = [
        (candidate, fold) for candidate in candidates for fold in range(search.folds.k)
    ]
    results = {
        trial: fold_data.empty_result(*trial) or result_store.load(*trial)
        for trial in trials
    }

    pending_trials = [trial for trial in trials if results[trial] is None]
    pending_trials.sort(key=lambda trial: -trial[0].learner.relative_cost)
    examples_cache = _FoldExamplesCache(
        fold_data, [(candidate.features, fold) for candidate, fold in pending_trials]
    )

    def run_trial(trial: tuple[Candidate, int]) -> FoldResult:
        candidate, fold = trial
        result = fold_data.validate(
            candidate, fold, examples_cache.take(candidate.features, fold)
        )
        result_store.save(candidate, result)
        logger.info("%s on fold %d: %s", candidate.name, fold, result.metrics)
        return result

    max_cached_rows = _MAX_CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    max_concurrent_fits = max(
        1, max_cached_rows // max(map(fold_data.n_fit, fold_data.sizes))
    )
    new_results = map_concurrently(
        spark, run_trial, pending_trials, min(search.parallelism, max_concurrent_fits)
    )
    results.update(zip(pending_trials, new_results, strict=True))
    return Leaderboard(candidates, tuple(results.values()), search.metric)


def _deduplicate_candidates(candidates: Sequence[Candidate]) -> tuple[Candidate, ...]:
    by_pipeline: dict[tuple, Candidate] = {}
    for candidate in candidates:
        by_pipeline.setdefault((candidate.features, candidate.learner), candidate)
    names = [candidate.name for candidate in by_pipeline.values()]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"expected one or more candidates with distinct names, got {names}"
        )
    return tuple(by_pipeline.values())


class _FoldedRows:
    """A table's training rows, split into folds by filtering rather than copying."""

    def __init__(self, table: LabelledTable, folds: Folds) -> None:
        self.table = table
        self.rows, self.fold = table.folded(folds)
        self.columns = [column(name) for name in table.rows.columns]
        checksum = F.sum(xxhash64(*self.columns).cast("decimal(38,0)")).cast("string")
        fold_stats = sorted(
            self.rows.groupBy(self.fold).agg(count("*"), checksum).collect()
        )
        self.sizes = {fold: n_rows for fold, n_rows, _ in fold_stats}
        if len(self.sizes) < 2:
            raise ValueError("too few training keys: at least two folds must have rows")
        self.fingerprint = to_json(
            [folds, table.class_names, table.rows.schema.json(), fold_stats]
        )

    def n_fit(self, fold: int) -> int:
        return sum(
            n_rows for other_fold, n_rows in self.sizes.items() if other_fold != fold
        )

    def empty_result(self, candidate: Candidate, fold: int) -> FoldResult | None:
        """Return a placeholder result for an empty fold, which needs no fit; otherwise None."""
        if fold in self.sizes:
            return None
        return FoldResult(candidate.name, fold, self.n_fit(fold), Metrics(n_rows=0))

    def encode(self, features: FeatureSet, fold: int) -> Examples:
        train_df = self.rows.filter(self.fold != fold).select(self.columns)
        return self.table.examples(features, train_df, self.n_fit(fold))

    def validate(
        self, candidate: Candidate, fold: int, examples: Examples
    ) -> FoldResult:
        classifier = fit_examples(self.table, examples, candidate.learner)
        validation_df = self.rows.filter(self.fold == fold).select(self.columns)
        # Checkpoint to truncate the lineage, or every later evaluation stage would ship the model.
        loss_cells_df = checkpoint_rows(
            aggregate_loss_cells(classifier.predict(validation_df))
        )
        metrics = Metrics(*metrics_from_cells(loss_cells_df, ()).first())
        return FoldResult(candidate.name, fold, self.n_fit(fold), metrics)


class _FoldExamplesCache:
    """Encodes a fold when its first trial starts and evicts it when its last trial starts.

    With `spark.cleaner.referenceTracking.cleanCheckpoints` enabled, Spark then frees the
    checkpoint once it is no longer referenced.
    """

    def __init__(
        self, fold_data: _FoldedRows, trial_keys: Iterable[tuple[FeatureSet, int]]
    ) -> None:
        self.folded = fold_data
        self.n_waiting = Counter(trial_keys)
        self.locks = {key: threading.Lock() for key in self.n_waiting}
        self.held: dict[tuple[FeatureSet, int], Examples] = {}

    def take(self, features: FeatureSet, fold: int) -> Examples:
        key = features, fold
        with self.locks[key]:
            examples = self.held.pop(key, None) or self.folded.encode(features, fold)
            self.n_waiting[key] -= 1
            if self.n_waiting[key]:
                self.held[key] = examples
        return examples


class _FoldResultStore:
    """Persists fold results, keyed by a hash of the data and settings that produced them."""

    def __init__(self, fold_data: _FoldedRows, progress_dir: str | None) -> None:
        self.spark = fold_data.rows.sparkSession
        self.fingerprint = fold_data.fingerprint
        self.folder = progress_dir

    def load(self, candidate: Candidate, fold: int) -> FoldResult | None:
        path = self._path(candidate, fold)
        if self.folder is None or not files.exists(self.spark, path):
            return None
        return from_json(files.read_text(self.spark, path))

    def save(self, candidate: Candidate, result: FoldResult) -> None:
        if self.folder is not None:
            files.write_text_atomically(
                self.spark, self._path(candidate, result.fold), to_json(result)
            )

    def _path(self, candidate: Candidate, fold: int) -> str:
        digest = hashlib.sha256(
            (self.fingerprint + to_json(candidate)).encode()
        ).hexdigest()
        return f"{self.folder}/{digest[:32]}-fold{fold}.json"
