"""Multinomial logistic regression with an elastic-net penalty."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml import classification
from pyspark.ml.common import callJavaFunc
from pyspark.ml.linalg import DenseMatrix, DenseVector, Matrix, SparseMatrix, Vector
from pyspark.ml.param import Params
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, inline, lit, nanvl, transform, unwrap_udt

from tabclass.features.encoder import MAX_NARROW_SLOTS
from tabclass.functions.columns import literal_array
from tabclass.functions.vectors import sparse_vector, active_entries
from tabclass.models.base import ESTIMATOR_COLUMNS, FittedModel, Learner, apply_stage
from tabclass.models.examples import TARGET, VECTOR, Examples
from tabclass.models.packed_logistic import fit_packed
from tabclass.runtime import checkpoint_rows
from tabclass.serialization import storable

logger = logging.getLogger(__name__)

# Dense packing is faster for many rows with few features; otherwise MLlib's sparse blocks are.
_MIN_PACKED_ROWS = 400_000
_MAX_PACKED_SLOTS = 128


@dataclass(frozen=True)
class LogisticModel(FittedModel):
    """A fitted logistic regression model."""

    regression: classification.LogisticRegressionModel

    @property
    def settings(self) -> str:
        return (
            f"iterations={self.regression.getMaxIter()},penalty={self.regression.getRegParam()},"
            f"l1_share={self.regression.getElasticNetParam()}"
        )

    @property
    def size(self) -> int:
        return int(np.count_nonzero(self.regression.coefficientMatrix.values))

    def weights(self) -> np.ndarray:
        """Return the (n_classes, n_features) weight matrix for unstandardized features."""
        return self.regression.coefficientMatrix.toArray()

    def intercepts(self) -> np.ndarray:
        """Return the intercept for each class."""
        return self.regression.interceptVector.toArray()

    def add_probabilities(self, encoded_df: DataFrame, output: str) -> DataFrame:
        return apply_stage(self.regression, encoded_df, output)

    def save(self, spark: SparkSession, path: str) -> None:
        self.regression.write().session(spark).save(path)


@storable
@dataclass(frozen=True)
class LogisticRegression(Learner):
    """An elastic-net logistic regression learner.

    `penalty` applies to standardized weights; `l1_share` is the L1 fraction and the rest is L2.

    Weights take 8 bytes per feature and class. Each task holds two copies, and the solver on the
    driver holds about thirty. For wide vectors, features whose weights are provably zero under the
    L1 penalty are dropped first, which does not change the optimum. An indicator block then retains
    at most about `(penalty * l1_share) ** -2` features, regardless of its width.

    Datasets with many narrow rows are packed into dense matrices; the solver steps are unchanged.
    """

    family = "logistic_regression"

    penalty: float = 0.01
    l1_share: float = 0.8
    iterations: int = 500
    tolerance: float = 1e-6

    @property
    def relative_cost(self) -> float:
        return min(self.iterations, 60)

    def fit(self, examples: Examples) -> LogisticModel:
        estimator = classification.LogisticRegression(
            family="multinomial",
            regParam=self.penalty,
            elasticNetParam=self.l1_share,
            maxIter=self.iterations,
            tol=self.tolerance,
            **ESTIMATOR_COLUMNS,
        )
        width = examples.encoder.width
        l1_penalty = self.penalty * self.l1_share
        if (
            examples.n_rows >= _MIN_PACKED_ROWS
            and width <= _MAX_PACKED_SLOTS
            and l1_penalty > 0
        ):
            if packed_model := self._fit_packed(examples, estimator):
                return packed_model
        use_screening = width > MAX_NARROW_SLOTS and l1_penalty > 0
        slots = (
            _find_active_slots(examples, l1_penalty) if use_screening else range(width)
        )
        is_full_width = len(slots) == width
        model = estimator.fit(
            examples.rows if is_full_width else _slice_features(examples.rows, slots)
        )
        self._warn_if_unfinished(model.summary.totalIterations)
        if not is_full_width:
            model = _expand_to_full_width(
                examples.rows.sparkSession, model, slots, width
            )
        return LogisticModel(model)

    def load(self, spark: SparkSession, path: str) -> LogisticModel:
        reader = classification.LogisticRegressionModel.read().session(spark)
        return LogisticModel(reader.load(path))

    def _fit_packed(
        self, examples: Examples, estimator: classification.LogisticRegression
    ) -> LogisticModel | None:
        l1 = self.penalty * self.l1_share
        l2 = self.penalty * (1 - self.l1_share)
        solution = fit_packed(examples, l1, l2, self.iterations, self.tolerance)
        if solution is None:
            return None
        weights, intercepts, n_iterations = solution
        self._warn_if_unfinished(n_iterations)
        matrix = DenseMatrix(*weights.shape, weights.ravel(), isTransposed=True)
        spark = examples.rows.sparkSession
        return LogisticModel(
            _build_model_with_weights(spark, estimator, matrix, DenseVector(intercepts))
        )

    def _warn_if_unfinished(self, n_iterations: int) -> None:
        if n_iterations >= self.iterations:
            logger.warning("%s used all its iterations without converging", self)


def _find_active_slots(examples: Examples, l1_penalty: float) -> list[int]:
    """Return the sorted indices of features that may have a nonzero optimal weight (at least one).

    Residuals never exceed 1, so the gradient of a standardized weight is bounded by the feature's
    mean absolute value divided by its standard deviation. If that bound is below the L1 penalty,
    the weight is zero regardless of the labels.
    """
    value = col("slot_value")
    n_rows = examples.n_rows
    variance = F.sum(value * value) / n_rows - (F.sum(value) / n_rows) ** 2
    is_inactive = (F.sum(F.abs(value)) / n_rows) ** 2 < l1_penalty**2 * nanvl(
        variance, lit(0.0)
    )
    active_df = (
        examples.rows.select(inline(active_entries(unwrap_udt(col(VECTOR)))))
        .groupBy("slot")
        .agg(is_inactive.alias("is_idle"))
        .filter("NOT is_idle")
    )
    return sorted(row.slot for row in active_df.collect()) or [0]


def _slice_features(df: DataFrame, slots: list[int]) -> DataFrame:
    """Slice the feature vectors to the indices in `slots` and checkpoint the result."""
    slot_to_index = {slot: index for index, slot in enumerate(slots)}
    index_lookup = literal_array(
        [slot_to_index.get(slot) for slot in range(slots[-1] + 1)], "int"
    )
    entries = transform(
        active_entries(unwrap_udt(col(VECTOR))),
        lambda entry: entry.withField("slot", get(index_lookup, entry.slot)),
    )
    metadata = {"ml_attr": {"num_attrs": len(slots)}}
    vector = sparse_vector(len(slots), entries).alias(VECTOR, metadata=metadata)
    return checkpoint_rows(df.select(TARGET, vector))


def _expand_to_full_width(
    spark: SparkSession,
    narrow: classification.LogisticRegressionModel,
    slots: list[int],
    width: int,
) -> classification.LogisticRegressionModel:
    """Expand a model fitted on sliced vectors to full width, using a sparse weight matrix."""
    weights = narrow.coefficientMatrix.toArray()
    n_classes = narrow.numClasses
    row_indices, col_indices = np.nonzero(weights)
    row_ptrs = np.searchsorted(row_indices, np.arange(n_classes + 1))
    entries = np.array(slots)[col_indices], weights[row_indices, col_indices]
    matrix = SparseMatrix(n_classes, width, row_ptrs, *entries, isTransposed=True)
    return _build_model_with_weights(spark, narrow, matrix, narrow.interceptVector)


def _build_model_with_weights(
    spark: SparkSession, settings: Params, weights: Matrix, intercepts: Vector
) -> classification.LogisticRegressionModel:
    """Build a model from the given weights, copying params from an estimator or another model."""
    # Only the JVM class has a constructor that accepts weights.
    constructor = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    args = settings.uid, weights, intercepts, len(intercepts), True
    java_model = callJavaFunc(spark.sparkContext, constructor, *args)
    params = {
        key: value
        for key, value in settings.extractParamMap().items()
        if settings.isSet(key)
    }
    return classification.LogisticRegressionModel(java_model).copy(params)
