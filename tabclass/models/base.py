"""Base classes shared by all model families."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tabclass.models.examples import TARGET, VECTOR, Examples

DEFAULT_SEED = 1234

_PROBABILITY_COLUMN = "_probabilities"
_PREDICTION_COLUMN = "_prediction"

# Column params shared by all `pyspark.ml` estimators. An empty name disables that output.
ESTIMATOR_COLUMNS = {
    "labelCol": TARGET,
    "featuresCol": VECTOR,
    "probabilityCol": _PROBABILITY_COLUMN,
    "predictionCol": _PREDICTION_COLUMN,
    "rawPredictionCol": "",
}


class FittedModel(ABC):
    """Maps feature vectors to class probabilities."""

    @property
    @abstractmethod
    def settings(self) -> str:
        """The main hyperparameters, as reported by the fitted model."""

    @property
    @abstractmethod
    def size(self) -> int:
        """The number of nodes or weights."""

    @abstractmethod
    def add_probabilities(self, encoded_df: DataFrame, output_column: str) -> DataFrame:
        """Add an array column with one probability per class index."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""


class Learner(ABC):
    """Hyperparameters for one model family. Subclasses are frozen dataclasses."""

    family: ClassVar[str]

    @abstractmethod
    def fit(self, examples: Examples) -> FittedModel:
        """Train a model on all examples."""

    @abstractmethod
    def load(self, spark: SparkSession, path: str) -> FittedModel:
        """Load a saved model fitted by this learner."""

    @property
    @abstractmethod
    def relative_cost(self) -> float:
        """Approximate fit cost in passes over the data. Searches schedule expensive fits first."""


def apply_stage(stage: Model, encoded_df: DataFrame, output_column: str) -> DataFrame:
    """Add the class probabilities predicted by a stage fitted with `ESTIMATOR_COLUMNS`."""
    scored_df = stage.transform(encoded_df)
    return scored_df.withColumn(
        output_column, vector_to_array(_PROBABILITY_COLUMN)
    ).drop(_PROBABILITY_COLUMN, _PREDICTION_COLUMN)
