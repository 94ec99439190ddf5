"""Near-duplicate document detection with SimHash. Detection shuffles fingerprints, not text."""

import functools
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, min_by, struct

from tabclass.functions.columns import column
from tabclass.llm.batches import apply_per_text
from tabclass.llm.components import find_connected_components
from tabclass.llm.frames import document_key, bloom_inner_join, bloom_anti_join
from tabclass.llm.hamming_join import FINGERPRINT_BITS, find_spanning_edges
from tabclass.operators.joins import lookup
from tabclass.runtime import stored

HASH_SEED = 42

_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A-Z lowercased. Repeated shingles count once per occurrence. Text with
    fewer than `shingle_words` words forms a single shingle. Null or blank text returns zero.
    """
    if shingle_words < 1:
        raise ValueError("expected at least one word per shingle")
    return apply_per_text(
        functools.partial(_compute_fingerprint, width=shingle_words), "bits long", text
    ).bits


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return only the ID, `fingerprint` and `component_id` for each input row.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, so
    all texts without words are connected. `component_id` is the smallest ID in the connected
    component, and is null only if all of its IDs are. Sharing an ID does not connect documents.
    """
    labeled_df = _with_representatives(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return labeled_df.select(
        col("doc.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unchanged row for the first document in each `find_near_duplicates` component.

    Among rows with the same ID and text, the one that sorts first when cast to a string is kept.
    """
    labeled_df = _with_representatives(
        docs, shingle_words, max_distance, id_column, text_column
    )
    duplicates_df = stored(
        labeled_df.groupBy("doc")
        .agg(count_if(col("doc") == col("leader")).alias("n_leading_rows"))
        .filter("n_leading_rows != 1")
    )
    key = document_key(id_column, text_column)
    keyed_df = docs.select(key.alias("doc"), struct("*").alias("row"))
    deduped_df = bloom_anti_join(keyed_df, duplicates_df, "doc")
    ties_df = duplicates_df.filter("n_leading_rows > 1")
    if not ties_df.isEmpty():
        first_row = min_by("row", col("row").cast("string")).alias("row")
        candidates_df = bloom_inner_join(keyed_df, stored(ties_df), "doc")
        deduped_df = deduped_df.unionByName(candidates_df.groupBy("doc").agg(first_row))
    return deduped_df.select("row.*")


def _with_representatives(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's `doc` key, `fingerprint` and component representative's key (`leader`)."""
    simhash = fingerprint(column(text_column), shingle_words).alias("fingerprint")
    hashed_df = stored(
        docs.select(document_key(id_column, text_column).alias("doc"), simhash)
    )
    roots_df = find_connected_components(find_spanning_edges(hashed_df, max_distance))
    members_df = lookup(
        hashed_df, roots_df.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    members_df = members_df.withColumn("root", coalesce("root", "fingerprint"))
    representatives_df = stored(
        members_df.groupBy("root")
        .agg(F.min("doc").alias("leader"), count("*").alias("n_rows"))
        .filter("n_rows > 1")
        .drop("n_rows")
    )
    representative = coalesce("leader", "doc").alias("leader")
    return lookup(members_df, representatives_df, ["root"]).select(
        "doc", "fingerprint", representative
    )


def _compute_fingerprint(text: bytes, width: int) -> tuple[int]:
    words = text.lower().split()
    shifted_words = [
        islice(words, shift, None) for shift in range(min(width, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return (int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0]),)
