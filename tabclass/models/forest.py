"""Random forests."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from tabclass.models.base import (
    DEFAULT_SEED,
    ESTIMATOR_COLUMNS,
    FittedModel,
    Learner,
    apply_stage,
)
from tabclass.models.deep_forest import METADATA_FILE, DeepForestModel, fit_deep_forest
from tabclass.models.examples import Examples
from tabclass.serialization import storable
from tabclass.sources import files

# Caching node IDs cuts training time by about a sixth, but more than doubles memory per row.
_SMALL_FOREST_LEAVES = 10_000
_FEW_ROWS_PER_CORE = 200_000
# Each task shuffles statistics for every node. In a large forest these exceed the task's input.
_LARGE_FOREST_LEAVES = 250_000
_LARGE_FOREST_TASK_ROWS = 750_000
_LARGE_FOREST_MIN_TASKS = 4
# For a large forest on many narrow rows, shuffling rows is far cheaper than shuffling statistics.
_MIN_BRANCHED_ROWS = 200_000
_MAX_BRANCHED_SLOTS = 64
# Merging statistics and choosing splits for this many leaves costs about one pass over the data.
_LEAVES_PER_PASS = 1000


@dataclass(frozen=True)
class ForestModel(FittedModel):
    """A fitted MLlib random forest with equally weighted trees."""

    forest: RandomForestClassificationModel

    @property
    def settings(self) -> str:
        forest = self.forest
        return f"trees={forest.getNumTrees},depth={forest.getMaxDepth()},bins={forest.getMaxBins()}"

    @property
    def size(self) -> int:
        return self.forest.totalNumNodes

    def importances(self) -> list[float]:
        """Return normalized Gini importances averaged over trees, or zeros if no tree splits."""
        return self.forest.featureImportances.toArray().tolist()

    def add_probabilities(self, encoded_df: DataFrame, output: str) -> DataFrame:
        return apply_stage(self.forest, encoded_df, output)

    def save(self, spark: SparkSession, path: str) -> None:
        self.forest.write().session(spark).save(path)


@storable
@dataclass(frozen=True)
class RandomForest(Learner):
    """A random forest using Gini impurity, bootstrapping and sqrt(n) random features per split.

    Each pass over the data splits as many nodes as fit their statistics in `memory_mb` per task.
    `cache_node_ids` caches each row's current node to avoid sending deep trees to the tasks, and
    the IDs are checkpointed every `checkpoint_interval` passes. Small forests on large datasets
    skip this cache so that the rows stay in memory. The resulting trees are identical either way.

    Large forests on many narrow rows are trained by subtree (see `deep_forest`). That path uses
    the same split rules with different random sampling, and ignores these three settings.
    """

    family = "random_forest"

    trees: int = 30
    depth: int = 5
    bins: int = 40
    min_leaf_rows: int = 1
    seed: int = DEFAULT_SEED
    memory_mb: int = 256
    cache_node_ids: bool = True
    checkpoint_interval: int = 10

    @property
    def relative_cost(self) -> float:
        return self.trees * (self.depth**2 / 20 + 2**self.depth / _LEAVES_PER_PASS)

    def fit(self, examples: Examples) -> ForestModel | DeepForestModel:
        self._check_bins(examples)
        max_leaves = self.trees * 2**self.depth
        is_narrow = examples.encoder.width <= _MAX_BRANCHED_SLOTS
        if (
            max_leaves > _LARGE_FOREST_LEAVES
            and examples.n_rows >= _MIN_BRANCHED_ROWS
            and is_narrow
        ):
            forest_params = self.trees, self.depth, self.bins, self.min_leaf_rows
            return fit_deep_forest(examples, *forest_params, self.seed)
        n_cores = examples.rows.sparkSession.sparkContext.defaultParallelism
        should_cache_ids = (
            max_leaves > _SMALL_FOREST_LEAVES
            or examples.n_rows <= _FEW_ROWS_PER_CORE * n_cores
        )
        estimator = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            maxMemoryInMB=self.memory_mb,
            cacheNodeIds=self.cache_node_ids and should_cache_ids,
            checkpointInterval=self.checkpoint_interval,
            seed=self.seed,
            **ESTIMATOR_COLUMNS,
        )
        train_df = examples.rows
        if max_leaves > _LARGE_FOREST_LEAVES:
            n_tasks = math.ceil(examples.n_rows / _LARGE_FOREST_TASK_ROWS)
            train_df = train_df.coalesce(max(n_tasks, _LARGE_FOREST_MIN_TASKS))
        return ForestModel(estimator.fit(train_df))

    def load(self, spark: SparkSession, path: str) -> ForestModel | DeepForestModel:
        if files.exists(spark, f"{path}/{METADATA_FILE}"):
            return DeepForestModel.load(spark, path)
        return ForestModel(
            RandomForestClassificationModel.read().session(spark).load(path)
        )

    def _check_bins(self, examples: Examples) -> None:
        for slot in examples.encoder.scalar_slots.values():
            if (slot.n_categories or 0) > self.bins:
                raise ValueError(
                    f"the categorical predictor {slot.name!r} needs {slot.n_categories} bins but "
                    f"the forest allows {self.bins}; raise bins or lower max_categories"
                )
