"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash set. Each task slides a window over its
documents, probes the set, and checks hits for hash collisions. Documents are never shuffled.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_union, col, size, sort_array, struct

from tabclass.functions.columns import column, temp_column_name
from tabclass.llm.batches import as_bytes, apply_per_chunk, lengths_to_offsets
from tabclass.llm.frames import with_struct_fields
from tabclass.runtime import stored

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UNKNOWN_WORD = 0
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"

Item = tuple[str | None, list[bytes]]
# (word -> token id, window width -> n-gram hashes, n-gram token ids -> benchmark item ids)
WindowIndex = tuple[dict[bytes, int], dict[int, pd.Index], dict[bytes, list[str]]]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    min_hit_percent: float = 5,
    text_column: str = "text",
    block_words: int = 1_000_000,
) -> DataFrame:
    """Add the `n_words`, `n_hit`, `hit_words`, `item_ids` and `contaminated` columns.

    `benchmark_df` has `item_id` and `text`. Items are split into n-grams of `window` words; a shorter
    item is a single n-gram. `hit_words` holds the zero-based positions of document words in any
    matched n-gram, and `item_ids` the sorted, distinct ids of matched items, as strings. A
    document is contaminated if it has hits covering at least `min_hit_percent` of its words.

    Null text has no words. Items with no words match nothing; items with a null id produce hits
    but are omitted from `item_ids`. Each broadcast holds at most `block_words` words; a larger
    benchmark takes one pass per block and gives the same result.
    """
    if not 1 <= window <= block_words:
        raise ValueError("expected 1 <= window <= block_words")
    items_df = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    blocks = _split_into_blocks(items_df.toLocalIterator(), window, block_words)
    sc = docs_df.sparkSession.sparkContext
    text = column(text_column)
    hit_exprs = (
        _hits(text, sc.broadcast(_build_window_index(block, window)))
        for block in blocks
    )

    hits_column = temp_column_name()
    block_column = temp_column_name()
    hits = col(hits_column)
    docs_df = docs_df.withColumn(hits_column, next(hit_exprs))
    for hit_expr in hit_exprs:
        docs_df = stored(docs_df).withColumn(block_column, hit_expr)
        docs_df = docs_df.withColumn(
            hits_column, _merge_hits(hits, col(block_column))
        ).drop(block_column)

    n_hit = size(hits.hit_words).cast("long")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * hits.n_words)
    result = struct(
        hits.n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        hits.hit_words.alias("hit_words"),
        hits.item_ids.alias("item_ids"),
        is_contaminated.alias("contaminated"),
    )
    return with_struct_fields(docs_df, result).drop(hits_column)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the rest unchanged."""
    annotated_df = find_contamination(
        _pack_rows(docs_df, text_column), benchmark_df, **options
    )
    return annotated_df.where(~col("contaminated")).select("row.*")


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Return all documents with spans of matched words removed. Null text stays null."""
    annotated_df = find_contamination(
        _pack_rows(docs_df, text_column), benchmark_df, **options
    )
    cleaned = apply_per_chunk(
        _remove_words_batch, "text binary", col("text").cast("binary"), col("hit_words")
    )
    cleaned_column = temp_column_name()
    unpacked_df = annotated_df.select(
        "row.*", cleaned.text.cast("string").alias(cleaned_column)
    )
    return unpacked_df.withColumn(text_column, col(cleaned_column)).drop(cleaned_column)


def _pack_rows(docs_df: DataFrame, text_column: str) -> DataFrame:
    return docs_df.select(struct("*").alias("row"), column(text_column).alias("text"))


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _split_into_blocks(
    items: Iterable, window: int, block_words: int
) -> Iterator[list[Item]]:
    """Yield at least one block of items, splitting oversized items into overlapping chunks."""
    block, n_words = [], 0
    for item_id, text in items:
        words = _tokenize(bytes(text or b""))
        n_windows = max(len(words) - window + 1, 1) if words else 0
        for start in range(0, n_windows, block_words - window + 1):
            chunk = words[start : start + block_words]
            if n_words + len(chunk) > block_words:
                yield block
                block, n_words = [], 0
            block.append((item_id, chunk))
            n_words += len(chunk)
    yield block


def _window_hashes(token_ids: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash for each sliding window of `width` token ids."""
    hashes = np.zeros(max(len(token_ids) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes += token_ids[shift : shift + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes


def _build_window_index(items: list[Item], window: int) -> WindowIndex:
    vocabulary, hashes, items_by_ngram = {}, {}, {}
    for item_id, words in items:
        token_ids = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in words]
        token_ids, width = np.array(token_ids, np.uint32), min(window, len(words))
        hashes.setdefault(width, []).append(_window_hashes(token_ids, width))
        for start in range(len(words) - width + 1):
            item_ids = items_by_ngram.setdefault(
                token_ids[start : start + width].tobytes(), []
            )
            if item_id is not None:
                item_ids.append(item_id)
    hash_sets = {
        width: pd.Index(np.concatenate(parts)).unique()
        for width, parts in hashes.items()
    }
    return vocabulary, hash_sets, items_by_ngram


def _hits(text: Column, index_bc: Broadcast) -> Column:
    return apply_per_chunk(
        lambda texts: _scan(texts, index_bc.value), _HITS_SCHEMA, text.cast("binary")
    )


def _scan(texts: pa.Array, window_index: WindowIndex) -> tuple:
    vocabulary, hash_sets, items_by_ngram = window_index
    # Append an empty sentinel token, which no item contains, so matches cannot span documents.
    documents = [[*_tokenize(text), b""] for text in as_bytes(texts)]
    offsets = lengths_to_offsets(np.array([len(words) for words in documents]))
    token_id_iter = map(
        vocabulary.get, chain.from_iterable(documents), repeat(_UNKNOWN_WORD)
    )
    token_ids = np.fromiter(token_id_iter, np.uint32, offsets[-1])

    is_hit = np.zeros(len(token_ids), bool)
    matches = [set() for _ in documents]
    for width, hash_set in hash_sets.items():
        positions = np.flatnonzero(
            hash_set.get_indexer(_window_hashes(token_ids, width)) >= 0
        )
        doc_indices = np.searchsorted(offsets, positions, side="right") - 1
        for position, doc_index in zip(
            positions.tolist(), doc_indices.tolist(), strict=True
        ):
            candidate = token_ids[position : position + width].tobytes()
            if candidate in items_by_ngram:
                is_hit[position : position + width] = True
                matches[doc_index].add(candidate)
    hit_words = [
        np.flatnonzero(doc_mask).tolist()
        for doc_mask in np.split(is_hit, offsets[1:-1])
    ]
    item_ids = [
        sorted({item for key in keys for item in items_by_ngram[key]})
        for keys in matches
    ]
    return np.diff(offsets) - 1, hit_words, item_ids


def _merge_hits(previous_hits: Column, hits: Column) -> Column:
    for field in ("hit_words", "item_ids"):
        hits = hits.withField(
            field, sort_array(array_union(previous_hits[field], hits[field]))
        )
    return hits


def _remove_words_batch(texts: pa.Array, hit_words: pa.Array) -> tuple:
    return (list(map(_remove_words, texts.to_pylist(), hit_words.to_pylist())),)


def _remove_words(text: bytes | None, hit_words: list[int]) -> bytes | None:
    if not hit_words:
        return text
    spans = [match.span() for match in _WORD.finditer(text)]
    segments = []
    segment_start = 0
    previous_index = None
    for word_index in hit_words:
        if word_index - 1 != previous_index:
            segments.append(text[segment_start : spans[word_index][0]])
        segment_start = spans[word_index][1]
        previous_index = word_index
    return b"".join([*segments, text[segment_start:]])
