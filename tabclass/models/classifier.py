"""Training and scoring for end-to-end classifiers that map raw rows to class names."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from tabclass.features.declarations import FeatureSchema
from tabclass.features.encoder import FeatureEncoder, FeatureSet
from tabclass.functions.columns import literal_array, temp_column_name
from tabclass.models.base import FittedModel, Learner
from tabclass.models.candidates import Candidate
from tabclass.models.examples import VECTOR, Examples, encode_examples
from tabclass.operators.labels import MAX_CLASSES, get_class_names
from tabclass.operators.predictions import PROBABILITY, decode_predictions
from tabclass.operators.preparation import ColumnRoles
from tabclass.operators.screening import Screened
from tabclass.operators.splits import Folds, Holdout
from tabclass.runtime import map_concurrently, stored

NO_HOLDOUT = Holdout(share=0.0)


@dataclass(frozen=True)
class StoredFolds:
    """Materialized rows with their fold index in the column `name` (null for holdout rows).

    Folds are precomputed because hashing a key costs several times more than reading its row, and
    a search scans the data dozens of times.
    """

    rows: DataFrame
    folds: Folds
    name: str

    @classmethod
    def store(
        cls, prepared_df: DataFrame, key: str, holdout: Holdout, folds: Folds
    ) -> "StoredFolds":
        """Materialize prepared rows in shared storage with their holdout and fold assignments."""
        fold_col = temp_column_name()
        fold_index = when(~holdout.contains(key), folds.number(key))
        return cls(
            stored(prepared_df.withColumn(fold_col, fold_index)), folds, fold_col
        )

    @property
    def training(self) -> DataFrame:
        """The rows assigned to a fold, which excludes the holdout set."""
        return self.rows.filter(col(self.name).isNotNull())


@dataclass(frozen=True)
class LabelledTable:
    """Prepared rows with a key and a `label`, materialized once and reused across fits.

    Class names come from both the training and holdout sets, so every model in a run has the same
    outputs. Nothing else is learned from the holdout set. Training repartitions the rows into
    `n_partitions`, which by default depends on the row and core counts. If given, `stored_folds`
    must contain the same rows with the same holdout split.
    """

    rows: DataFrame
    inputs: ColumnRoles | FeatureSchema
    class_names: tuple[str, ...]
    holdout: Holdout = NO_HOLDOUT
    n_partitions: int | None = None
    stored_folds: StoredFolds | None = None

    @classmethod
    def store(
        cls,
        prepared_df: DataFrame,
        inputs: ColumnRoles | FeatureSchema,
        holdout: Holdout = NO_HOLDOUT,
        path: str | None = None,
        n_partitions: int | None = None,
        max_classes: int | None = MAX_CLASSES,
    ) -> "LabelledTable":
        """Materialize prepared rows, in shared storage by default, and collect the class names."""
        df = stored(prepared_df, path)
        return cls(
            df, inputs, get_class_names(df, None, max_classes), holdout, n_partitions
        )

    @property
    def training(self) -> DataFrame:
        """The training set."""
        if stored_folds := self.stored_folds:
            return stored_folds.training.drop(stored_folds.name)
        return self.holdout.split(self.rows, self.inputs.key)[0]

    @property
    def reserved(self) -> DataFrame:
        """The holdout set used for evaluation."""
        if stored_folds := self.stored_folds:
            return stored_folds.rows.filter(col(stored_folds.name).isNull()).drop(
                stored_folds.name
            )
        return self.holdout.split(self.rows, self.inputs.key)[1]

    def folded(self, folds: Folds) -> tuple[DataFrame, Column]:
        """Return the training set, possibly with an extra fold column, and its fold expression."""
        if (stored_folds := self.stored_folds) and stored_folds.folds == folds:
            return stored_folds.training, col(stored_folds.name)
        return self.training, folds.number(self.inputs.key)

    def examples(self, features: FeatureSet, df: DataFrame, n_rows: int) -> Examples:
        """Fit a feature encoder on `df`, a subset of this table, and encode those rows."""
        encoder = features.fit(df)
        return encode_examples(df, encoder, self.class_names, n_rows, self.n_partitions)


@dataclass(frozen=True)
class Classifier:
    """A fitted scoring pipeline. `holdout` identifies the labelled rows excluded from training."""

    inputs: ColumnRoles | FeatureSchema
    encoder: FeatureEncoder
    class_names: tuple[str, ...]
    holdout: Holdout
    learner: Learner
    model: FittedModel

    def predict(self, prepared_df: DataFrame) -> DataFrame:
        """Add the per-class `probability` array and the columns from `decode_predictions`.

        Supports batch and streaming input, and joins only against large lookup tables. Python UDFs
        are used only by deep forests trained on large datasets.
        """
        encoded_df = self.encoder.transform(prepared_df, VECTOR)
        scored_df = self.model.add_probabilities(encoded_df, PROBABILITY).drop(VECTOR)
        if len(self.class_names) == 1:
            scored_df = scored_df.withColumn(PROBABILITY, array(lit(1.0)))
        return decode_predictions(scored_df, literal_array(self.class_names, "string"))

    def score(
        self, raw_df: DataFrame, *, labelled: bool = False, carry: Sequence[str] = ()
    ) -> Screened:
        """Apply the training-time preprocessing to raw rows and score the valid ones."""
        screened = self.inputs.screen(
            raw_df, labelled=labelled, carry=(self.inputs.key, *carry)
        )
        return Screened(self.predict(screened.accepted), screened.rejected)


def fit_examples(
    table: LabelledTable, examples: Examples, learner: Learner
) -> Classifier:
    """Fit a classifier on examples already encoded from the table."""
    return Classifier(
        inputs=table.inputs,
        encoder=examples.encoder,
        class_names=table.class_names,
        holdout=table.holdout,
        learner=learner,
        model=learner.fit(examples),
    )


def fit_candidates(
    table: LabelledTable, candidates: Sequence[Candidate]
) -> list[Classifier]:
    """Fit candidates concurrently on the training set, encoding each distinct feature set once."""
    spark = table.rows.sparkSession
    train_df = table.training
    n_rows = train_df.count()

    def encode(features: FeatureSet) -> Examples:
        return table.examples(features, train_df, n_rows)

    def fit(candidate: Candidate) -> Classifier:
        return fit_examples(table, examples[candidate.features], candidate.learner)

    feature_sets = list(dict.fromkeys(candidate.features for candidate in candidates))
    examples = dict(
        zip(feature_sets, map_concurrently(spark, encode, feature_sets), strict=True)
    )
    return map_concurrently(spark, fit, candidates)


def fit_candidate(table: LabelledTable, candidate: Candidate) -> Classifier:
    """Fit a single candidate on the training set."""
    return fit_candidates(table, [candidate])[0]
