"""A read-only, string-keyed lookup table stored in memory-mapped files sorted by 64-bit digest.

Tasks write the files in parallel, one per hash bucket. Each executor fetches them once, and
its Python workers share the mapped pages.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from tabclass.runtime import new_work_folder

# Must match the seed of Spark's xxhash64, which computes the stored digests.
_SEED = 42


@dataclass(frozen=True)
class DigestIndex:
    """A handle to an index: its file names, number of hash buckets and digest length in bits."""

    file_names: tuple[str, ...]
    n_ranges: int
    digest_bits: int

    def find(self, keys: Sequence[bytes], field: str) -> dict[bytes, object]:
        """Look up `field` for each UTF-8 key, omitting missing keys. Call from within a task."""
        digests = np.fromiter(
            map(xxhash.xxh64_intdigest, keys, repeat(_SEED)), np.uint64
        )
        digests = digests.view(np.int64) >> (64 - self.digest_bits)
        lookup_keys = pa.array(keys, pa.binary())
        buckets = digests % self.n_ranges
        matches = {}
        for path in filter(os.path.getsize, map(SparkFiles.get, self.file_names)):
            entries = pa.ipc.open_stream(pa.memory_map(path)).read_next_batch()
            stored_digests = entries["digest"].to_numpy()
            key_indices = np.flatnonzero(
                buckets == int(entries.schema.metadata[b"range"])
            )
            positions = np.searchsorted(stored_digests, digests[key_indices])
            ends = np.searchsorted(stored_digests, digests[key_indices], side="right")
            while (has_next := positions < ends).any():
                key_indices = key_indices[has_next]
                positions = positions[has_next]
                ends = ends[has_next]
                stored_keys = entries["key"].take(positions).cast(pa.binary())
                is_match = pc.equal(stored_keys, lookup_keys.take(key_indices))
                values = entries[field].take(positions).filter(is_match).to_pylist()
                matches.update(
                    zip(stored_keys.filter(is_match).to_pylist(), values, strict=True)
                )
                positions = positions + 1
        return matches


def build_index(
    entries: DataFrame, entries_per_file: int = 1_000_000, digest_bits: int = 64
) -> DigestIndex:
    """Index a DataFrame by its unique `key` column and distribute the files to all executors.

    Shorter digests cause more collisions, which slows lookups but never affects results.
    """
    spark = entries.sparkSession
    n_buckets = entries.count() // entries_per_file + 1
    index_dir = new_work_folder(spark, "digests")
    files_df = (
        entries.withColumn("digest", shiftright(xxhash64("key"), 64 - digest_bits))
        .withColumn("range", pmod("digest", lit(n_buckets)))
        .groupBy("range")
        .applyInArrow(_serialize_range, "content binary")
    )
    # The text writer preserves raw bytes and works on any file system that Spark supports.
    writer = files_df.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(index_dir, compression="none")
    paths = sorted(spark.read.text(index_dir).inputFiles())
    for path in paths:
        spark.sparkContext.addFile(path)
    return DigestIndex(
        tuple(path.rpartition("/")[2] for path in paths), n_buckets, digest_bits
    )


def _serialize_range(entries: pa.Table) -> pa.Table:
    """Serialize one hash bucket as a single-batch Arrow stream. Readers ignore trailing bytes."""
    metadata = {"range": str(entries["range"][0].as_py())}
    table = entries.drop_columns("range").sort_by("digest").combine_chunks()
    table = table.replace_schema_metadata(metadata)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})
