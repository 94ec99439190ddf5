"""Forward filtering and backward sampling over a lattice of vocabulary pieces.

Texts are split at boundaries that no piece can span, giving independent runs about a word long.
The forward pass visits each distinct run in a chunk once, and both passes are vectorised over runs.
"""

from collections import deque
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tabclass.llm.batches import value_lengths, lengths_to_offsets

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))
_DRAW_BITS = 24


def build_lattice(
    piece_ids: Mapping[bytes, int], log_weights: np.ndarray
) -> SimpleNamespace:
    """Build the lookup tables for `sample_pieces`. `piece_ids` must include every single byte.

    `moves` is an Aho-Corasick transition table, and `endings` lists the pieces that end in each
    state, longest first, padded with a zero-weight piece.
    """
    children, terminal_pieces = [{}], {}
    joinable = np.zeros((256, 256), bool)
    lengths = np.ones(len(log_weights) + 1, np.int64)
    for piece, piece_id in piece_ids.items():
        state = 0
        for byte in piece:
            state = children[state].setdefault(byte, len(children))
            if state == len(children):
                children.append({})
        terminal_pieces[state], lengths[piece_id] = (piece_id,), len(piece)
        joinable[list(piece[:-1]), list(piece[1:])] = True

    transitions = np.zeros((len(children), 256), np.min_scalar_type(len(children)))
    outputs = [()] * len(children)
    queue = deque([(0, 0)])
    while queue:
        state, suffix_link = queue.popleft()
        outputs[state] = terminal_pieces.get(state, ()) + outputs[suffix_link]
        transitions[state] = transitions[suffix_link]
        for byte, child in children[state].items():
            queue.append((child, int(transitions[state, byte])))
            transitions[state, byte] = child

    n_endings = np.array([len(matches) for matches in outputs], np.int16)
    endings = np.full((n_endings.max(), len(outputs)), len(log_weights), np.int32)
    for state, matches in enumerate(outputs):
        endings[: len(matches), state] = matches
    return SimpleNamespace(
        moves=transitions,
        endings=endings,
        n_endings=n_endings,
        joinable=joinable.ravel(),
        lengths=lengths,
        log_weights=np.append(log_weights, -np.inf),
    )


def sample_pieces(
    lattice: SimpleNamespace, texts: list[bytes], seeds: np.ndarray
) -> tuple:
    """Sample a segmentation of each text and return the flattened piece IDs and per-text offsets.

    A segmentation's probability is proportional to the product of its piece weights. Each random
    draw depends only on the text's seed and the byte position within the text.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_starts = lengths_to_offsets(np.array([len(text) for text in texts]))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~lattice.joinable.take(
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    )
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)

    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    runs = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    states, cdf = _forward_filter(lattice, runs.dictionary)

    # Traverse backwards: `node` indexes the distinct run, and `pos` its occurrence in `data`.
    node = (
        lengths_to_offsets(value_lengths(runs.dictionary))[1:].take(
            runs.indices.to_numpy()
        )
        - 1
    )
    pos = boundaries[1:] - 1
    text_seeds = seeds - text_starts[:-1].view(np.uint64) * _INCREMENT
    run_seeds = np.repeat(text_seeds, np.diff(np.searchsorted(boundaries, text_starts)))
    sampled_ids = np.full(len(data), -1, np.int32)
    while len(node):
        ranks = _sample_ranks(
            cdf, node, _to_uniform(run_seeds + pos.view(np.uint64) * _INCREMENT)
        )
        sampled_ids[pos] = pieces = lattice.endings[ranks, states.take(node)]
        piece_lengths = lattice.lengths.take(pieces)
        node = node - piece_lengths
        pos = pos - piece_lengths
        active = np.flatnonzero(~is_boundary.take(pos + 1))
        node = node.take(active)
        pos = pos.take(active)
        run_seeds = run_seeds.take(active)
    piece_ends = np.flatnonzero(sampled_ids >= 0)
    return sampled_ids.take(piece_ends), np.searchsorted(piece_ends, text_starts)


def _forward_filter(
    lattice: SimpleNamespace, runs: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the automaton state at each byte and the CDF over the pieces that end there."""
    lengths = value_lengths(runs)
    starts = lengths_to_offsets(lengths)
    data = np.frombuffer(runs.buffers()[2] or b"", np.uint8, starts[-1])
    states = np.zeros(len(data), lattice.moves.dtype)
    cdf = np.empty((len(lattice.endings), len(data)), np.float32)
    # Log of the total weight of all segmentations before each byte; stays 0 at the start of a run.
    log_alpha = np.zeros(len(data) + 1)

    node = starts[np.argsort(-lengths)]
    state = np.zeros(len(node), np.int64)
    for n_active in len(node) - np.cumsum(np.bincount(lengths))[1:]:
        states[node] = state = lattice.moves[state, data.take(node)]
        pieces = lattice.endings[: lattice.n_endings.take(state).max()].take(
            state, axis=1
        )
        log_scores = lattice.log_weights.take(pieces)
        log_scores += log_alpha.take(node + 1 - lattice.lengths.take(pieces))
        max_log_score = log_scores.max(axis=0)
        sums = np.exp((log_scores - max_log_score).astype(np.float32))
        for rank in range(1, len(sums)):
            sums[rank] += sums[rank - 1]
        cdf[: len(sums), node] = sums / sums[-1]
        node = node[:n_active] + 1
        state = state[:n_active]
        log_alpha[node] = max_log_score[:n_active] + np.log(sums[-1, :n_active])
    return states, cdf


def _to_uniform(counters: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIXERS:
        counters ^= counters >> shift
        counters *= multiplier
    return (counters >> (64 - _DRAW_BITS)).astype(np.int32).astype(
        np.float32
    ) / 2**_DRAW_BITS


def _sample_ranks(cdf: np.ndarray, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Return the first rank at each node whose cumulative probability exceeds the random draw."""
    ranks = np.zeros(len(nodes), np.int64)
    pending = np.flatnonzero(cdf[0].take(nodes) <= draws)
    rank = 1
    while len(pending):
        ranks[pending] = rank
        pending = pending[cdf[rank].take(nodes.take(pending)) <= draws.take(pending)]
        rank += 1
    return ranks
