"""Language identification by kernel ridge regression with a string kernel.

The kernel counts the character n-grams that two texts share, over all lengths up to a limit,
normalised so that self-similarity is 1. The Nystrom approximation restricts the solution to a few
landmark passages, so tasks only need to accumulate a small system of equations. Each language has
a one-vs-rest regression, and scoring a chunk of texts takes a single matrix product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    broadcast,
    col,
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    substring,
    xxhash64,
)

from tabclass.functions.columns import column
from tabclass.llm.batches import (
    as_bytes,
    bounded_slices,
    value_lengths,
    apply_per_chunk,
)
from tabclass.llm.frames import with_struct_fields
from tabclass.llm.spectrum import ngram_presence, known_ngram_features
from tabclass.runtime import create_report_table, stored

UNDETERMINED = "und"

_CHUNK_BYTES, _CHUNK_ROWS = 2**17, 32
_EXAMPLES_PER_TASK = 1000


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters for fitting a `LanguageModel`.

    Training uses up to `max_examples` distinct, untruncated texts per language, sampled by hash.
    The `n_landmarks` are split evenly across languages, and each is a passage of at most
    `landmark_chars` from an example. These limits bound the model size regardless of the corpus.
    """

    max_gram: int = 4
    n_landmarks: int = 384
    landmark_chars: int = 600
    ridge: float = 0.01
    max_examples: int = 5000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    `weights` has one row per landmark n-gram hash in `grams` and one column per language. It is the
    product of the landmarks' presence vectors and their regression coefficients.
    """

    languages: tuple[str, ...]
    max_gram: int
    grams: pd.Index
    weights: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    settings: KernelSettings = KernelSettings(),
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the deduplicated rows that have a language label and at least one letter.

    Returns an empty model if no rows qualify. Raises `ValueError` if languages outnumber landmarks.
    """
    examples, languages = _sample_examples(
        labelled, settings, text_column, language_column
    )
    if not languages:
        return LanguageModel(
            (), settings.max_gram, pd.Index([], np.uint64), np.zeros((0, 0))
        )

    landmarks = _select_landmarks(
        examples, settings.n_landmarks // len(languages), settings.landmark_chars
    )
    landmark_grams = [
        ngram_presence([landmark], settings.max_gram)[0] for landmark in landmarks
    ]
    grams = pd.Index(np.concatenate(landmark_grams)).unique()
    gram_indices = [grams.get_indexer(hashes) for hashes in landmark_grams]
    presence_bits = np.zeros((len(grams), math.ceil(len(landmarks) / 8)), np.uint8)
    for landmark_idx, indices in enumerate(gram_indices):
        presence_bits[indices, landmark_idx // 8] |= 128 >> (landmark_idx % 8)
    scales = 1 / np.sqrt([len(indices) for indices in gram_indices])
    basis = settings.max_gram, grams, presence_bits, scales

    landmark_kernel = np.vstack(
        [_kernel_matrix([landmark], *basis) for landmark in landmarks]
    )
    gram_matrix, targets = np.hsplit(
        _compute_normal_equations(examples, basis, len(languages)), [len(landmarks)]
    )
    coefficients = np.linalg.lstsq(
        gram_matrix + settings.ridge * landmark_kernel, targets
    )[0]
    weights = np.zeros((len(grams), len(languages)))
    for indices, scale, row in zip(gram_indices, scales, coefficients, strict=True):
        weights[indices] += scale * row
    return LanguageModel(
        languages, settings.max_gram, grams, weights.astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the top language's share of the positive regression outputs.

    Predictions use the full text and no other column. Null texts and texts without letters get
    `und` and 0, as do all texts if the model is empty. Ties resolve to the first language.
    """
    languages = np.array([*model.languages, UNDETERMINED], object)
    max_gram = model.max_gram
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.grams, model.weights)
    )

    def predict_chunk(chunk: pa.Array) -> tuple:
        (grams, weights), texts = broadcast_model.value, _decode_texts(chunk)
        if not weights.size:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        gram_indices, features = known_ngram_features(texts, max_gram, grams)
        outputs = features @ weights[gram_indices]
        clipped = outputs.clip(min=np.finfo(float).tiny)
        scores = (clipped.max(axis=1) / clipped.sum(axis=1)).round(6)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        return (
            languages[np.where(has_letter, outputs.argmax(axis=1), -1)],
            scores * has_letter,
        )

    text = column(text_column).cast("binary")
    schema = "lang_pred string, score double"
    predictions = apply_per_chunk(
        predict_chunk, schema, text, max_size=_CHUNK_BYTES, max_rows=_CHUNK_ROWS
    )
    return with_struct_fields(docs, predictions)


def _sample_examples(
    labelled: DataFrame,
    settings: KernelSettings,
    text_column: str,
    language_column: str,
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the sample (`text`, language index `label`, hash `draw`) and the language names."""
    text = column(text_column)
    language = column(language_column).cast("string")
    valid_rows = labelled.where(language.isNotNull() & text.rlike(r"\p{L}")).select(
        language.alias("language"), text.alias("text"), xxhash64(text).alias("draw")
    )
    counts = valid_rows.groupBy("language").agg(approx_count_distinct("draw", 0.02))
    counts = counts.orderBy("language").take(settings.n_landmarks + 1)
    if len(counts) > settings.n_landmarks:
        raise ValueError(f"more languages than the {settings.n_landmarks} landmarks")

    # Downsample by hash first, so little more than the final sample is shuffled and ranked.
    rates = [
        (name, i, 1.1 * settings.max_examples / n) for i, (name, n) in enumerate(counts)
    ]
    rates = create_report_table(
        labelled.sparkSession, rates, "language string, label int, rate double"
    )
    downsampled = stored(
        valid_rows.join(broadcast(rates), "language")
        .where(col("draw") / 2.0**64 + 0.5 <= col("rate"))
        .select("label", "draw", "text")
        .dropDuplicates(["label", "draw"])
    )
    return _limit_per_language(downsampled, settings.max_examples), tuple(
        name for name, _ in counts
    )


def _limit_per_language(sample: DataFrame, n: int) -> DataFrame:
    """Keep the `n` rows per language with the smallest `draw`. Only the hashes are shuffled."""
    max_hash = array_max(F.slice(sort_array(collect_list("draw")), 1, n))
    cutoffs = sample.groupBy("label").agg(max_hash.alias("last"))
    return sample.join(broadcast(cutoffs), "label").where("draw <= last").drop("last")


def _select_landmarks(
    examples: DataFrame, per_language: int, max_chars: int
) -> list[str]:
    start = pmod("draw", greatest(length("text") - max_chars + 1, lit(1))).cast("int")
    passage = substring("text", start + 1, lit(max_chars))
    landmarks = _limit_per_language(examples, per_language).select(
        "label", "draw", passage
    )
    return [text for _, _, text in sorted(landmarks.collect())]


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def _kernel_matrix(
    texts: list[str],
    max_gram: int,
    grams: pd.Index,
    presence_bits: np.ndarray,
    scales: np.ndarray,
) -> np.ndarray:
    """Compute the text-by-landmark kernel. `presence_bits` has one bit per (n-gram, landmark)."""
    gram_indices, features = known_ngram_features(texts, max_gram, grams)
    return (
        features
        @ np.unpackbits(presence_bits[gram_indices], axis=1, count=len(scales))
        * scales
    )


def _compute_normal_equations(
    examples: DataFrame, basis: tuple, n_languages: int
) -> np.ndarray:
    """Return [K'K | K'Y] for the examples' kernel matrix K and one-hot language labels Y."""
    broadcast_basis = examples.sparkSession.sparkContext.broadcast(basis)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for chunk in bounded_slices(
                value_lengths(batch["text"]), _CHUNK_BYTES, _CHUNK_ROWS
            ):
                kernel = _kernel_matrix(
                    _decode_texts(batch["text"][chunk]), *broadcast_basis.value
                )
                one_hot = np.eye(n_languages)[batch["label"][chunk].to_numpy()]
                products = kernel.T @ np.hstack([kernel, one_hot])
                total = products if total is None else total + products
        if total is not None:
            yield pa.record_batch(
                {"landmark": np.arange(len(total)), "sums": list(total)}
            )

    rows = (
        examples.repartition(math.ceil(examples.count() / _EXAMPLES_PER_TASK), "draw")
        .select("label", col("text").cast("binary"))
        .mapInArrow(sum_partition, "landmark long, sums array<double>")
        .groupBy("landmark")
        .agg(Summarizer.sum(array_to_vector(col("sums"))).alias("sums"))
        .collect()
    )
    return np.array(
        [row.sums.toArray() for row in sorted(rows, key=lambda row: row.landmark)]
    )
