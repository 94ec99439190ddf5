"""Corpus-wide removal of exact and near-duplicate lines.

Exact duplicates are detected by hash. Each distinct line is split into one more segment than its
maximum edit distance, and the segments go into a substring index by length (see `segments`). Lines
that share an index bucket are verified with a banded edit distance (see `edit_join`).
The edit threshold grows with line length, and long lines use a separate index (see `long_lines`).

Everything runs as Spark SQL. The index stores hashes; text is fetched only for candidate lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    length,
    lit,
    ltrim,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tabclass.functions.columns import column
from tabclass.llm.edit_join import bigram_parity, find_similar_lines
from tabclass.llm.expressions import bind, encode_utf32
from tabclass.llm.frames import document_key, bloom_inner_join, lookup_join
from tabclass.llm.long_lines import find_similar_long_lines
from tabclass.llm.segments import EditThreshold, segments_and_probes
from tabclass.runtime import new_work_folder, with_low_disk_usage, stored

_WHITESPACE = " \t\r\x0b\f"


def remove_duplicate_lines(
    docs: DataFrame,
    threshold: EditThreshold = EditThreshold(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each text and add `n_lines`, `n_repeated` and `n_similar`.

    Lines are split on line feeds, compared without normalisation, and ordered by document and line
    number. A line is removed as repeated if it equals an earlier line, or otherwise as similar if
    an earlier line is within the threshold, even if that line is itself removed. Blank lines are
    kept and not counted. Null texts stay null, and a text with all lines removed becomes empty.
    """
    key = document_key(id_column, text_column)
    text = column(text_column)
    keyed_docs = with_low_disk_usage(docs.select(key.alias("doc"), text.alias("text")))
    occurrences = _explode_lines(keyed_docs)
    lines = stored(_distinct_lines(occurrences, threshold))

    repeated_lines = stored(
        lines.filter("n_copies > 1").select("line", col("place").alias("first"))
    )
    copies = bloom_inner_join(
        occurrences.select("line", "place"), repeated_lines, "line"
    )
    duplicates = copies.filter(col("place") != col("first")).select("place.*")
    duplicates = duplicates.withColumn("is_exact", lit(True))
    similar_dfs = find_similar_lines(_find_candidates(lines, keyed_docs), threshold)
    if threshold.long_chars is not None:
        is_long = length("content") >= threshold.long_chars
        similar_dfs += find_similar_long_lines(
            occurrences.filter(is_long), lines, threshold
        )
    for similar_df in similar_dfs:
        duplicates = duplicates.union(similar_df.select("place.*", lit(False)))

    n_exact = size(collect_set(when(col("is_exact"), col("line_no")))).cast("long")
    summary = struct(collect_set("line_no").alias("line_nos"), n_exact.alias("n_exact"))
    path = new_work_folder(docs.sparkSession, "removals")
    removals = stored(
        duplicates.groupBy(col("doc").alias("key")).agg(summary.alias("value")), path
    )
    removals = docs.sparkSession.read.schema(removals.schema).parquet(path)
    return lookup_join(
        docs,
        key,
        removals,
        lambda doc_removals: _remove_lines(text_column, doc_removals),
    )


def _has_content(line: Column) -> Column:
    return ltrim(line, lit(_WHITESPACE)) != ""


def _explode_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line: 128-bit hash `line`, position `place` and `content`."""
    content = col("content")
    line_hash = struct(
        xxhash64(content).alias("high"), xxhash64(lit(1), content).alias("low")
    )
    return (
        keyed_docs.select(
            "doc", posexplode(split("text", "\n")).alias("line_no", "content")
        )
        .filter(_has_content(content))
        .select(
            line_hash.alias("line"), struct("doc", "line_no").alias("place"), content
        )
    )


def _distinct_lines(occurrences: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Deduplicate by `line`, returning `n_copies`, the first `place`, `segments` and `probes`."""
    segments, probes = segments_and_probes(col("code"), threshold)
    entry = struct("place", segments.alias("segments"), probes.alias("probes"))
    return (
        occurrences.withColumn("code", encode_utf32(col("content")))
        .select("line", entry.alias("entry"))
        .groupBy("line")
        .agg(count("*").alias("n_copies"), F.min("entry").alias("entry"))
        .select("line", "n_copies", "entry.*")
    )


def _find_candidates(lines: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Return one row per line and shared `bucket`, with the bucket `size` and the line's text."""
    keys = posexplode(array_union("segments", "probes")).alias("number", "bucket")
    is_segment = (col("number") < size("segments")).alias("is_segment")
    entries = lines.select("place", "segments", keys).select(
        "place.*", "bucket", is_segment
    )
    shared_buckets = stored(
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), bool_or("is_segment").alias("is_indexed"))
        .filter("size > 1 AND is_indexed")
        .select("bucket", "size")
    )
    candidates_by_doc = stored(
        bloom_inner_join(entries, shared_buckets, "bucket")
        .repartition("doc")
        .groupBy("doc", "line_no")
        .agg(collect_list(struct("bucket", "is_segment", "size")).alias("buckets"))
        .groupBy("doc")
        .agg(collect_list(struct("line_no", "buckets")).alias("wanted"))
    )

    def with_content(doc_lines: Column) -> Column:
        return transform(
            "wanted", lambda line: line.withField("content", doc_lines[line.line_no])
        )

    candidates = stored(
        bloom_inner_join(keyed_docs, candidates_by_doc, "doc")
        .select("doc", inline(bind(split("text", "\n"), with_content)))
        .dropDuplicates(["doc", "line_no"])
        .select(
            struct("doc", "line_no").alias("place"),
            "content",
            length("content").alias("length"),
            bind(encode_utf32(col("content")), bigram_parity).alias("bigrams"),
            "buckets",
        )
    )
    return candidates.select("place", "content", "length", "bigrams", inline("buckets"))


def _remove_lines(text_column: str, removals: Column) -> Column:
    text = column(text_column)

    def rewrite_text(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), removals.line_nos
        )
        deduplicated = array_join(
            transform(retained_line_nos, lambda i: lines[i]), "\n"
        )
        n_similar = size(removals.line_nos) - removals.n_exact
        return struct(
            when(removals.isNull(), text).otherwise(deduplicated).alias(text_column),
            size(F.filter(lines, _has_content)).cast("long").alias("n_lines"),
            coalesce(removals.n_exact, lit(0)).alias("n_repeated"),
            coalesce(n_similar, lit(0)).alias("n_similar"),
        )

    return bind(split(coalesce(text, lit("")), "\n"), rewrite_text)
