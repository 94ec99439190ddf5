"""Full-batch neural network loss and gradient, computed in one Spark aggregation per evaluation.

MLlib's trainer rebuilds dense matrices from every row in each iteration. Here the rows are packed
once into cached chunks, using one bit per indicator feature, and tasks process each chunk as a
matrix. These matrices can optionally use single precision. The weights and the sums across chunks
always use double precision.
"""

import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql.functions import col, unwrap_udt

from tabclass.models.examples import TARGET, VECTOR, Examples
from tabclass.runtime import Result

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_ROWS = 1024
# Below this row count, task startup takes longer than the computation.
_MIN_TASK_ROWS = 100_000
_MAX_TASK_VALUES = 100_000_000
# A chunk stays in double precision unless every non-constant feature's maximum deviation from its
# median is within these bounds.
_SINGLE_PRECISION_SPREAD_BOUNDS = 1e-12, 1e3
_GC_FREEZE_THRESHOLD = 20_000


def train_network(
    examples: Examples,
    layers: Sequence[int],
    block_rows: int,
    solve: Callable[[Callable], Result],
    single_precision: bool = False,
) -> Result:
    """Return the result of `solve` on the objective that maps weights to mean loss and gradient.

    As in MLlib, the mean is taken over blocks of `block_rows` rows formed within each partition.
    """
    sc = examples.rows.sparkSession.sparkContext
    n_rows = examples.n_rows
    parallelism = min(sc.defaultParallelism, math.ceil(n_rows / _MIN_TASK_ROWS))
    n_waves = math.ceil(n_rows * layers[0] / parallelism / _MAX_TASK_VALUES)
    serialize = partial(
        _serialize_chunks,
        width=layers[0],
        block_rows=block_rows,
        is_single=single_precision,
    )
    chunks_rdd = (
        examples.rows.select(col(TARGET).cast("int"), unwrap_udt(col(VECTOR)))
        .mapInArrow(serialize, "chunk binary")
        .coalesce(n_waves * parallelism)
        .rdd.map(lambda row: pickle.loads(row.chunk))
    )

    def solve_partition(partition: Iterable[tuple]) -> list:
        chunks = list(partition)
        return [
            solve(
                lambda weights: _average_loss_and_gradient(
                    _sums(chunks, weights, layers)
                )
            )
        ]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        def sum_partition(partition: Iterable[tuple]) -> list:
            _freeze_loaded_modules()
            return [_sums(partition, weights, layers)]

        return _average_loss_and_gradient(
            chunks_rdd.mapPartitions(sum_partition).reduce(np.add)
        )

    # A single partition has no partial sums to merge, so avoid launching a job per iteration.
    if chunks_rdd.getNumPartitions() == 1:
        return chunks_rdd.mapPartitions(solve_partition).collect()[0]
    try:
        chunks_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        return solve(objective)
    finally:
        chunks_rdd.unpersist()


def _freeze_loaded_modules() -> None:
    """Exclude a worker's live objects from future GC runs if their count exceeds the threshold.

    Workers run GC after every task, and scanning the loaded modules takes as long as a short task.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _serialize_chunks(
    batches: Iterable[pa.RecordBatch], width: int, block_rows: int, is_single: bool
) -> Iterator:
    """Split a partition into pickled chunks, each holding rows from blocks of the same size."""
    chunk_rows = 2 * _CHUNK_ROWS if is_single else _CHUNK_ROWS

    def iter_chunks(
        rows: pa.RecordBatch, rows_per_block: int
    ) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(rows), chunk_rows):
            slots, numeric, bits, targets = _build_chunk(
                rows.slice(start, chunk_rows), width
            )
            medians, numeric = (
                _center_and_downcast(numeric) if is_single else (None, numeric)
            )
            chunk = slots, medians, numeric, bits, targets, 1 / rows_per_block
            yield pa.record_batch({"chunk": [pickle.dumps(chunk)]})

    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        n_full_block_rows = len(rows) - len(rows) % block_rows
        yield from iter_chunks(rows.slice(0, n_full_block_rows), block_rows)
        remainder = [rows.slice(n_full_block_rows)]
    for rows in remainder:
        yield from iter_chunks(rows, len(rows))


def _build_chunk(batch: pa.RecordBatch, width: int) -> tuple:
    """Return active feature indices, numeric values, bit-packed indicators and class indices."""
    targets, vectors = batch.columns
    values = vectors.field("values")
    lengths = values.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(batch)), lengths)
    feature_indices = (
        np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices]
    )
    is_sparse = vectors.field("indices").is_valid().to_numpy(zero_copy_only=False)
    feature_indices[is_sparse[row_indices]] = (
        vectors.field("indices").flatten().to_numpy()
    )
    is_active = np.bincount(feature_indices, minlength=width) > 0
    active_indices = np.flatnonzero(is_active)
    inputs = np.zeros((len(active_indices), len(batch)))
    inputs[np.cumsum(is_active)[feature_indices] - 1, row_indices] = (
        values.flatten().to_numpy()
    )
    is_binary = ((inputs == 0) | (inputs == 1)).all(axis=1)
    slots = np.concatenate([active_indices[~is_binary], active_indices[is_binary]])
    return (
        slots,
        inputs[~is_binary],
        np.packbits(inputs[is_binary] > 0, axis=1),
        targets.to_numpy(),
    )


def _center_and_downcast(values: np.ndarray) -> tuple[np.ndarray | None, np.ndarray]:
    """Return each feature's median and the centered values in single precision.

    Returns `(None, values)` if any nonzero spread is out of bounds. Centering preserves the digits
    that distinguish close values, such as coordinates within one city.
    """
    min_spread, max_spread = _SINGLE_PRECISION_SPREAD_BOUNDS
    with np.errstate(all="ignore"):
        medians = np.median(values, axis=1)
        centered = values - medians[:, None]
    spreads = np.abs(centered).max(axis=1)
    if not ((spreads == 0) | (spreads >= min_spread) & (spreads <= max_spread)).all():
        return None, values
    return medians, centered.astype(np.float32)


def _get_weight_matrices(
    weights: np.ndarray, layers: Sequence[int]
) -> list[np.ndarray]:
    """Return a view of each layer's weights, with one row per input and a final bias row."""
    ends = np.cumsum(
        [(n_inputs + 1) * n_outputs for n_inputs, n_outputs in pairwise(layers)]
    )
    parts = zip(np.split(weights, ends[:-1]), layers[1:], strict=True)
    return [part.reshape(-1, n_outputs) for part, n_outputs in parts]


def _sums(
    chunks: Iterable[tuple], weights: np.ndarray, layers: Sequence[int]
) -> np.ndarray:
    """Return the block count followed by the sums of the per-block mean losses and gradients."""
    sums = np.zeros(2 + len(weights))
    matrices = _get_weight_matrices(weights, layers)
    gradients = _get_weight_matrices(sums[2:], layers)
    float32_pass = _SinglePrecisionPass(matrices)
    for slots, medians, numeric, bits, targets, share in chunks:
        indicators = np.unpackbits(bits, axis=1, count=len(targets))
        if medians is None:
            inputs = np.concatenate([numeric, indicators])
            loss = _run_double_precision_pass(
                matrices, gradients, slots, inputs, targets, share
            )
        else:
            loss = float32_pass.run(slots, medians, numeric, indicators, targets, share)
        sums[:2] += share * len(targets), share * loss
    float32_pass.add_to(gradients)
    return sums


def _run_double_precision_pass(
    matrices: list[np.ndarray],
    gradients: list[np.ndarray],
    slots: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    share: float,
) -> float:
    """Accumulate one chunk's gradients, weighted by `share`, and return its total loss."""
    (first_matrix, *later_matrices), activations = matrices, [inputs]
    logits = first_matrix[slots].T @ inputs
    logits += first_matrix[-1, :, None]
    for matrix in later_matrices:
        activations.append(_sigmoid_in_place(logits))
        logits = matrix[:-1].T @ activations[-1]
        logits += matrix[-1, :, None]

    loss, deltas = _softmax_loss_and_gradient_in_place(logits, targets)
    for layer in reversed(range(len(activations))):
        gradients[layer][slice(-1) if layer else slots] += share * (
            activations[layer] @ deltas.T
        )
        gradients[layer][-1] += share * deltas.sum(axis=1)
        if layer:
            deltas = later_matrices[layer - 1][:-1] @ deltas
            deltas *= activations[layer]
            deltas *= np.subtract(1, activations[layer], out=activations[layer])
    return loss


class _SinglePrecisionPass:
    """Single-precision forward and backward pass, reformulated to use fewer operations per row.

    Since sigmoid(x) = (1 + tanh(x / 2)) / 2, each hidden activation is one tanh call once the
    constants are folded into the weights. A final row of ones in each layer's activations applies
    the biases.
    """

    def __init__(self, matrices: list[np.ndarray]) -> None:
        self.factors = [*[0.5] * (len(matrices) - 1), 1.0]
        self.first, *later = (
            f * matrix for f, matrix in zip(self.factors, matrices, strict=True)
        )
        for matrix in later:
            matrix[:-1] /= 2
            matrix[-1] += matrix[:-1].sum(axis=0)
        self.later = [matrix.astype(np.float32) for matrix in later]
        self.gradients = [np.zeros_like(matrix) for matrix in matrices]

    def run(
        self,
        slots: np.ndarray,
        medians: np.ndarray,
        centered: np.ndarray,
        indicators: np.ndarray,
        targets: np.ndarray,
        share: float,
    ) -> float:
        """Accumulate one chunk's gradients, weighted by `share`, and return its total loss."""
        ones = np.ones((1, len(targets)), np.float32)
        centered_slots = slots[: len(medians)]
        activations = [np.concatenate([centered, indicators, ones])]
        indices = np.append(slots, -1)
        first_matrix = self.first[indices]
        first_matrix[-1] += medians @ first_matrix[: len(medians)]
        logits = first_matrix.astype(np.float32).T @ activations[0]
        for matrix in self.later:
            activations.append(np.empty((len(matrix), len(targets)), np.float32))
            np.tanh(logits, out=activations[-1][:-1])
            activations[-1][-1] = 1
            logits = matrix.T @ activations[-1]

        loss, deltas = _softmax_loss_and_gradient_in_place(logits, targets)
        for layer in range(len(self.later), 0, -1):
            self.gradients[layer] += share * (activations[layer] @ deltas.T).astype(
                float
            )
            derivatives = np.square(
                activations[layer][:-1], out=activations[layer][:-1]
            )
            deltas = self.later[layer - 1][:-1] @ deltas
            deltas *= np.subtract(1, derivatives, out=derivatives)
        gradient = share * (activations[0] @ deltas.T).astype(float)
        self.gradients[0][indices] += gradient
        self.gradients[0][centered_slots] += medians[:, None] * gradient[-1]
        return loss

    def add_to(self, gradients: list[np.ndarray]) -> None:
        """Map the accumulated gradients to the original weights and add them to `gradients`."""
        for layer, (factor, grad) in enumerate(
            zip(self.factors, self.gradients, strict=True)
        ):
            gradients[layer] += factor * ((grad + grad[-1]) / 2 if layer else grad)


def _softmax_loss_and_gradient_in_place(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the total cross-entropy loss and its gradient with respect to the logits."""
    target_indices = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logit_sum = logits[target_indices].sum(dtype=float)
    deltas = np.exp(logits, out=logits)
    exp_sums = deltas.sum(axis=0)
    deltas *= 1 / exp_sums
    deltas[target_indices] -= 1
    return np.log(exp_sums).sum(dtype=float) - target_logit_sum, deltas


def _sigmoid_in_place(logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        np.exp(np.negative(logits, out=logits), out=logits)
    logits += 1
    return np.reciprocal(logits, out=logits)


def _average_loss_and_gradient(sums: np.ndarray) -> tuple[float, np.ndarray]:
    return float(sums[1] / sums[0]), sums[2:] / sums[0]
