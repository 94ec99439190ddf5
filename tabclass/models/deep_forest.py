"""Training and scoring for random forests with very large node counts.

MLlib shuffles a histogram for every node from every task, and serializes the trees into each
scoring task. This module uses aggregated histograms only for the few large nodes near the roots.
It then shuffles the binned rows once by tree and node, and grows each subtree within a single task.
"""

import json
import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tabclass.models.base import FittedModel
from tabclass.models.examples import TARGET, VECTOR, Examples
from tabclass.models.tree_growth import (
    SplitRules,
    find_leaf_indices,
    prune_tree,
    build_routing_arrays,
)
from tabclass.sources import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METADATA_FILE = "forest.json"

# Approximate sample size for computing bin edges, as in MLlib. All rows are binned and counted.
_BINNING_SAMPLE_ROWS = 10_000
_CHUNK_ROWS = 60_000
_TASK_BYTES = 96 * 1024**2
_SHUFFLED_TASK_BYTES = 48 * 1024**2
_MAX_BRANCH_BYTES = 16 * 1024**2
_MIN_BRANCHES = 3
_MAX_DEPTH = 30
_TREE_ARRAY_DTYPES = {"slots": "<i4", "bits": "u1", "lefts": "<i8", "shares": "<f4"}


@dataclass(frozen=True, eq=False)
class DeepForestModel(FittedModel):
    """A forest of equally weighted trees, stored as flat arrays and broadcast once.

    `binning` holds each feature's category count or bin edges. Each tree consists of the arrays
    from `build_routing_arrays` followed by the class probabilities of its leaves.
    """

    depth: int
    bins: int
    n_classes: int
    binning: list[int | list[float]]
    slot_importances: list[float]
    trees: list[tuple]

    @property
    def settings(self) -> str:
        return f"trees={len(self.trees)},depth={self.depth},bins={self.bins}"

    @property
    def size(self) -> int:
        return sum(len(slots) for slots, *_ in self.trees)

    def importances(self) -> list[float]:
        """Return normalized Gini importances averaged over trees, or zeros if no tree splits."""
        return list(self.slot_importances)

    def add_probabilities(self, encoded_df: DataFrame, output: str) -> DataFrame:
        broadcast_trees = self._shared_trees
        binning = self.binning
        n_classes = self.n_classes

        def predict_proba(vectors: pa.Array) -> pa.Array:
            rows = _apply_binning(_vectors_to_matrix(vectors, len(binning)), binning)
            probs = np.zeros((len(rows), n_classes))
            for slots, bitmasks, left_children, leaf_probs in broadcast_trees.value:
                node_to_leaf = (
                    np.cumsum(left_children == np.arange(len(left_children))) - 1
                )
                probs += leaf_probs.take(
                    node_to_leaf[
                        find_leaf_indices(slots, bitmasks, left_children, rows)
                    ],
                    axis=0,
                )
            probs /= probs.sum(axis=1, keepdims=True)
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * n_classes, probs.ravel()
            )

        predict_udf = arrow_udf(predict_proba, "array<double>")
        return encoded_df.withColumn(output, predict_udf(vector_to_array(VECTOR)))

    def save(self, spark: SparkSession, path: str) -> None:
        records = [
            (
                tree_id,
                *map(
                    np.ndarray.tobytes,
                    map(np.asarray, tree, _TREE_ARRAY_DTYPES.values()),
                ),
            )
            for tree_id, tree in enumerate(self.trees)
        ]
        schema = ", ".join(
            ["tree int", *(f"{name} binary" for name in _TREE_ARRAY_DTYPES)]
        )
        trees_rdd = spark.sparkContext.parallelize(records, len(records))
        spark.createDataFrame(trees_rdd, schema).write.parquet(f"{path}/trees")
        metadata_fields = ("depth", "bins", "n_classes", "binning", "slot_importances")
        metadata_json = json.dumps(
            {name: getattr(self, name) for name in metadata_fields}
        )
        files.write_text(spark, f"{path}/{METADATA_FILE}", metadata_json)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DeepForestModel":
        """Load a model written by `save`."""
        metadata = json.loads(files.read_text(spark, f"{path}/{METADATA_FILE}"))
        trees = []
        for _, *buffers in sorted(spark.read.parquet(f"{path}/trees").collect()):
            slots, bitmasks, left_children, leaf_probs = map(
                np.frombuffer, buffers, _TREE_ARRAY_DTYPES.values()
            )
            leaf_probs = leaf_probs.reshape(-1, metadata["n_classes"])
            trees.append(
                (slots, bitmasks.reshape(len(slots), -1), left_children, leaf_probs)
            )
        return cls(**metadata, trees=trees)

    @cached_property
    def _shared_trees(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(self.trees)


def fit_deep_forest(
    examples: Examples,
    n_trees: int,
    depth: int,
    bins: int,
    min_leaf_rows: int,
    seed: int,
) -> DeepForestModel:
    """Fit a forest, growing each tree on its own bootstrap sample of all the examples."""
    if depth > _MAX_DEPTH or bins < 2 or min_leaf_rows < 1:
        raise ValueError(
            f"expected depth <= {_MAX_DEPTH}, bins >= 2 and min_leaf_rows >= 1"
        )
    sc = examples.rows.sparkSession.sparkContext
    n_classes = max(2, examples.n_classes)
    binning = _fit_binning(examples, bins, seed)
    n_cores = sc.defaultParallelism
    categorical = frozenset(
        slot for slot, rule in enumerate(binning) if isinstance(rule, int)
    )
    n_bins = tuple(map(_count_bins, binning))
    growth = SplitRules(
        n_bins, categorical, bins, n_classes, depth, min_leaf_rows, seed % 2**64
    )

    row_bytes = len(binning) + 2
    tasks_per_core = math.ceil(
        examples.n_rows * (row_bytes + n_trees) / _TASK_BYTES / n_cores
    )
    serialize = partial(
        _serialize_chunks, binning=binning, n_trees=n_trees, growth=growth
    )
    chunks = (
        examples.rows.select(F.col(TARGET).cast("int"), vector_to_array(VECTOR))
        .mapInArrow(serialize, "chunk binary")
        .coalesce(tasks_per_core * n_cores)
        .rdd.map(lambda row: pickle.loads(row.chunk))
    )
    max_samples = min(_MAX_BRANCH_BYTES / row_bytes, examples.n_rows / _MIN_BRANCHES)
    n_tasks = max(
        n_cores, math.ceil(examples.n_rows * n_trees * row_bytes / _SHUFFLED_TASK_BYTES)
    )
    try:
        chunks.persist(StorageLevel.MEMORY_AND_DISK)
        top_nodes = _grow_top_levels(chunks, growth, n_trees, max_samples)
        fitted_trees = _grow_subtrees(
            chunks, growth, top_nodes, max_samples, n_tasks
        ).collectAsMap()
    finally:
        chunks.unpersist()
    trees, gains = zip(
        *(fitted_trees[tree_id] for tree_id in range(n_trees)), strict=True
    )
    importances = _normalize(sum(map(_normalize, gains))).tolist()
    return DeepForestModel(depth, bins, n_classes, binning, importances, list(trees))


def _grow_top_levels(
    chunks: RDD, growth: SplitRules, n_trees: int, max_samples: float
) -> list[np.ndarray]:
    """Split nodes larger than `max_samples` level by level; return each tree's nodes in order."""
    top_nodes = [growth.leaves(np.array([1]), 0) for _ in range(n_trees)]
    frontier = {tree_id: np.array([0]) for tree_id in range(n_trees)}

    def compute_histograms(chunk: tuple) -> Iterator[tuple]:
        for tree_id, leaf_indices in frontier.items():
            rows, positions = _get_rows_at_leaves(
                chunk, tree_id, top_nodes[tree_id], leaf_indices
            )
            yield tree_id, growth.histograms(
                tree_id, top_nodes[tree_id][leaf_indices], rows, positions
            )

    def split_nodes(tree_histograms: tuple) -> tuple:
        tree_id, histograms = tree_histograms
        return tree_id, *growth.split(
            tree_id, top_nodes[tree_id][frontier[tree_id]], histograms
        )

    while frontier:
        n_tasks = min(math.ceil(math.sqrt(chunks.getNumPartitions())), len(frontier))
        splits = (
            chunks.flatMap(compute_histograms)
            .reduceByKey(np.add, n_tasks)
            .map(split_nodes)
            .collect()
        )
        for tree_id, nodes, children in splits:
            top_nodes[tree_id][frontier.pop(tree_id)] = nodes
            is_large = growth.may_split(children) & (
                children["counts"].sum(axis=1) > max_samples
            )
            if is_large.any():
                frontier[tree_id] = len(top_nodes[tree_id]) + np.flatnonzero(is_large)
            top_nodes[tree_id] = np.concatenate([top_nodes[tree_id], children])
    return top_nodes


def _grow_subtrees(
    chunks: RDD,
    growth: SplitRules,
    top_nodes: list[np.ndarray],
    max_samples: float,
    n_tasks: int,
) -> RDD:
    """Grow the remaining subtrees; return an RDD of (tree ID, (tree arrays, gain per feature))."""
    subtree_roots = [
        np.flatnonzero(
            growth.may_split(nodes)
            & (nodes["gain"] == 0)
            & (nodes["counts"].sum(axis=1) <= max_samples)
        )
        for nodes in top_nodes
    ]

    def key_by_subtree(chunk: tuple) -> Iterator[tuple]:
        for tree_id, nodes in enumerate(top_nodes):
            rows, subtree_ids = _get_rows_at_leaves(
                chunk, tree_id, nodes, subtree_roots[tree_id]
            )
            order = subtree_ids.astype(
                np.min_scalar_type(len(subtree_roots[tree_id]))
            ).argsort(kind="stable")
            blocks = np.split(
                rows.take(order, axis=0), np.bincount(subtree_ids).cumsum()
            )
            yield from (
                ((tree_id, subtree_id), block)
                for subtree_id, block in enumerate(blocks)
                if len(block)
            )

    def grow_subtree(group: tuple) -> tuple:
        (tree_id, subtree_id), blocks = group
        root = top_nodes[tree_id][[subtree_roots[tree_id][subtree_id]]]
        return tree_id, growth.branch(tree_id, root, np.concatenate(list(blocks)))

    def assemble_tree(node_arrays: Iterable[np.ndarray]) -> tuple:
        nodes = prune_tree(np.concatenate(list(node_arrays)))
        leaf_probs = _normalize(nodes["counts"][nodes["gain"] == 0]).astype(np.float32)
        gains = np.bincount(nodes["slot"], nodes["gain"], len(growth.n_bins))
        return (*build_routing_arrays(nodes), leaf_probs), gains

    sc = chunks.context
    finalized_nodes = [
        (tree_id, np.delete(nodes, subtree_roots[tree_id]))
        for tree_id, nodes in enumerate(top_nodes)
    ]
    nodes_rdd = chunks.flatMap(key_by_subtree).groupByKey(n_tasks).map(
        grow_subtree
    ) + sc.parallelize(finalized_nodes, 1)
    return nodes_rdd.groupByKey(min(len(top_nodes), sc.defaultParallelism)).mapValues(
        assemble_tree
    )


def _get_rows_at_leaves(
    chunk: tuple, tree_id: int, nodes: np.ndarray, leaf_indices: np.ndarray
) -> tuple:
    """Return the in-bag rows that reach the given leaves, and their positions in `leaf_indices`."""
    rows, bootstrap_counts = chunk
    in_bag = np.flatnonzero(bootstrap_counts[tree_id] > 0)
    rows = rows.take(in_bag, axis=0)
    rows[:, -1] = bootstrap_counts[tree_id].take(in_bag)
    node_to_position = np.full(len(nodes), -1)
    node_to_position[leaf_indices] = np.arange(len(leaf_indices))
    positions = node_to_position[find_leaf_indices(*build_routing_arrays(nodes), rows)]
    matched_indices = np.flatnonzero(positions >= 0)
    return rows.take(matched_indices, axis=0), positions[matched_indices]


def _serialize_chunks(
    batches: Iterable[pa.RecordBatch],
    binning: Sequence,
    n_trees: int,
    growth: SplitRules,
) -> Iterator[pa.RecordBatch]:
    """Yield pickled chunks of binned rows and per-tree bootstrap counts.

    Sampling is seeded per partition, so a retried task produces the same counts.
    """
    seed_sequence = np.random.SeedSequence(
        growth.seed, spawn_key=[TaskContext.get().partitionId()]
    )
    rng = np.random.default_rng(seed_sequence)
    buffer = []

    def build_chunk(rows: np.ndarray) -> pa.RecordBatch:
        bootstrap_counts = (
            rng.poisson(size=(len(rows), n_trees)).astype(np.uint8).T.copy()
        )
        return pa.record_batch({"chunk": [pickle.dumps((rows, bootstrap_counts))]})

    for batch in batches:
        values = _vectors_to_matrix(batch.column(1), len(binning))
        if not np.isfinite(values).all():
            raise ValueError("a forest cannot learn from NaN or infinite predictors")
        targets = (
            batch.column(0).to_numpy().astype(np.min_scalar_type(growth.n_classes))
        )
        buffer.append(
            np.column_stack(
                [_apply_binning(values, binning), targets, np.zeros_like(targets)]
            )
        )
        if sum(map(len, buffer)) >= _CHUNK_ROWS:
            yield build_chunk(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield build_chunk(np.concatenate(buffer))


def _fit_binning(examples: Examples, bins: int, seed: int) -> list[int | list[float]]:
    fraction = min(1.0, max(_BINNING_SAMPLE_ROWS, bins**2) / examples.n_rows)
    sample_df = examples.rows.sample(fraction=fraction, seed=seed).select(
        vector_to_array(VECTOR)
    )
    values = _vectors_to_matrix(
        sample_df.toArrow().column(0).combine_chunks(), examples.encoder.width
    )
    cardinalities = {
        i: slot.n_categories for i, slot in examples.encoder.scalar_slots.items()
    }
    return [
        cardinalities.get(i) or _compute_bin_edges(col, bins)
        for i, col in enumerate(values.T)
    ]


def _compute_bin_edges(sample: np.ndarray, bins: int) -> list[float]:
    """Return approximately equal-frequency bin edges at midpoints between adjacent values."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] / 2 + values[1:] / 2).tolist()
    edges = []
    if len(values) <= bins:
        return midpoints
    for midpoint, midrank in zip(
        midpoints, (counts.cumsum() - counts / 2)[1:], strict=True
    ):
        if midrank > (len(edges) + 1) * len(sample) / bins:
            edges.append(midpoint)
    return edges


def _count_bins(rule: int | list[float]) -> int:
    return rule if isinstance(rule, int) else len(rule) + 1


def _vectors_to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def _apply_binning(values: np.ndarray, binning: Sequence) -> np.ndarray:
    binned_cols = [
        np.minimum(col, rule) if isinstance(rule, int) else np.searchsorted(rule, col)
        for col, rule in zip(values.T, binning, strict=True)
    ]
    return np.column_stack(binned_cols).astype(
        np.min_scalar_type(max(map(_count_bins, binning)))
    )


def _normalize(amounts: np.ndarray) -> np.ndarray:
    totals = amounts.sum(axis=-1, keepdims=True)
    return amounts / np.where(totals > 0, totals, 1)
