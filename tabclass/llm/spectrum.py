"""Binary character n-gram features for the blended-spectrum presence kernel."""

import unicodedata

import numpy as np
import pandas as pd

from tabclass.llm.batches import lengths_to_offsets

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_presence(texts: list[str], max_gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams of 1 to `max_gram` characters and their presence matrix.

    The matrix has one row per text and one column per hash. Texts are lowercased and padded with
    spaces, and each run of characters other than Unicode letters and marks collapses to one space.
    """
    padded = [f" {text.lower()} " for text in texts]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    counts = np.bincount(code_points)
    letter_lookup = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts):
        letter_lookup[code_point] = unicodedata.category(chr(code_point))[0] in "LM"

    is_letter = letter_lookup.take(code_points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[lengths_to_offsets(lengths)[:-1]] = True
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]
    text_ids = np.repeat(np.arange(len(texts)), lengths)[keep_mask]

    hashes = np.zeros(len(code_points) + 1, np.uint64)
    ngram_hashes = []
    blocks = []
    for shift in range(min(max_gram, len(code_points))):
        hashes = (hashes[:-1] + code_points[shift:]) * _MULTIPLIER
        columns, unique_hashes = pd.factorize(hashes, size_hint=2**14)
        # N-grams that cross a text boundary go to an extra row, which is dropped below.
        rows = np.where(
            text_ids[shift:] == text_ids[: len(hashes)], text_ids[shift:], len(texts)
        )
        block = np.zeros((len(texts) + 1, len(unique_hashes)), bool)
        block.ravel()[rows * len(unique_hashes) + columns] = True
        ngram_hashes.append(unique_hashes)
        blocks.append(block[:-1])
    return np.concatenate(ngram_hashes), np.hstack(blocks)


def known_ngram_features(
    texts: list[str], max_gram: int, vocabulary: pd.Index
) -> tuple:
    """L2-normalize the texts' presence vectors, then keep only the n-grams in `vocabulary`.

    Returns the vocabulary index of each remaining column, and the feature matrix.
    """
    ngram_hashes, presence = ngram_presence(texts, max_gram)
    indices = vocabulary.get_indexer(ngram_hashes)
    scales = 1 / np.sqrt(np.count_nonzero(presence, axis=1))
    return (
        indices[indices >= 0],
        presence.compress(indices >= 0, axis=1) * scales[:, None],
    )
