"""Incrementally update a stored prediction table, rescoring only new or corrected rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabclass.functions.columns import column
from tabclass.models.classifier import Classifier
from tabclass.models.store import pinned_classifier
from tabclass.operators.predictions import PREDICTION_COLUMNS
from tabclass.runtime import repartition_if_small, stored
from tabclass.sources.keyed_table import REMOVED, KeyedTable


@dataclass(frozen=True)
class PredictionStore:
    """Stores the prediction for the latest version of each key, using a single pinned model.

    A key whose latest version fails validation is stored in `quarantine` instead of `predictions`.
    """

    classifier: Classifier
    predictions: KeyedTable
    quarantine: KeyedTable

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        model_path: str,
        version_cols: Sequence[str],
    ) -> "PredictionStore":
        """Open a new or existing store. An existing store stays pinned to its original model."""
        classifier = pinned_classifier(spark, model_path, path)
        key_cols = (classifier.inputs.key,)
        version_cols = tuple(version_cols)
        return cls(
            classifier,
            KeyedTable(spark, f"{path}/predictions", key_cols, version_cols),
            KeyedTable(spark, f"{path}/quarantine", key_cols, version_cols),
        )

    def initialize(self, raw_df: DataFrame) -> None:
        """Score a full table with unique keys and version columns. No-op if already initialized."""
        if self.predictions.exists():
            return
        scored_df, rejected_df = self._score(raw_df)
        self.quarantine.replace(rejected_df)
        self.predictions.replace(scored_df)

    def merge(self, updates_df: DataFrame) -> None:
        """Score updates that are newer than the stored version, then upsert or delete by key.

        The merge is idempotent. Predictions are committed last and determine which updates are new,
        so an interrupted merge is safe to retry and rerunning a completed merge is a no-op.
        """
        newer_df = stored(self.predictions.newer(updates_df))
        if newer_df.isEmpty():
            return
        scored_df, rejected_df = self._score(newer_df)
        self.quarantine.upsert(self._changes(rejected_df, removing=scored_df))
        self.predictions.upsert(self._changes(scored_df, removing=rejected_df))

    def _score(self, raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        screened = self.classifier.score(
            repartition_if_small(raw_df), carry=self.predictions.version
        )
        return (
            screened.accepted.select(*self._identity(), *PREDICTION_COLUMNS),
            screened.rejected,
        )

    def _changes(self, df: DataFrame, removing: DataFrame) -> DataFrame:
        deletes_df = removing.select(*self._identity(), lit(True).alias(REMOVED))
        upserts_df = df.withColumn(REMOVED, lit(False))
        return upserts_df.unionByName(deletes_df, allowMissingColumns=True)

    def _identity(self) -> list:
        return [
            column(name) for name in (*self.predictions.key, *self.predictions.version)
        ]
