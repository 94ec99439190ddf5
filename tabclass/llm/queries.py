"""Queries that run each operator on a directory's `documents`, `pages` and `benchmark` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    transform,
    xxhash64,
)

from tabclass.llm.decontamination import find_contamination
from tabclass.llm.html_extraction import extract_main_text
from tabclass.llm.identifiers import STANDARD_IDENTIFIERS
from tabclass.llm.language import fit_language_model, identify_languages
from tabclass.llm.line_dedup import remove_duplicate_lines
from tabclass.llm.pieces import PieceVocabulary, encode_pieces
from tabclass.llm.quality import evaluate_quality, with_text_counts, sketch_signals
from tabclass.llm.sanitisation import TERM_KIND, sanitise
from tabclass.llm.sharding import assign_shards
from tabclass.llm.simhash import find_near_duplicates
from tabclass.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tabclass.runtime import create_report_table, repartition_if_small, stored

N_SHARDS = 16
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards balanced by byte size, co-locating identical texts."""
    text = col("text")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length(text), lit(0)).cast("long") + 1).alias("size"),
        crc32(coalesce(text, lit(""))).alias("text_crc32"),
        xxhash64(coalesce(text, lit(""))).alias("digest"),
    )
    size = col("size")
    group_key = col("digest")
    doc_id = col("doc_id")
    return assign_shards(stored(metadata_df), N_SHARDS, size, group_key, doc_id).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages, and the items it matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    deduplicated_df = remove_duplicate_lines(_read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "text", "n_lines", "n_repeated", "n_similar"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the identifiers and revealing terms in each document, with its sanitised text."""

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    identifier_spans = F.filter("spans", lambda span: span.kind != TERM_KIND)
    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[count_spans(identifier.kind) for identifier in STANDARD_IDENTIFIERS],
        sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans(TERM_KIND),
        "sanitised",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"))
    texts = extract_main_text(pages).withColumn("text", array_join("blocks", " "))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    groups = find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of each document and check that it decodes to the original text."""
    encoded_df = encode_pieces(_read_documents(spark, data_dir), PieceVocabulary.load())
    n_pieces = coalesce(array_size("piece_ids"), lit(0)).cast("long")
    return encoded_df.select(
        "doc_id", "piece_ids", n_pieces.alias("n_pieces"), "lossless"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = _read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules = create_report_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    evaluated_df = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return evaluated_df.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and quality check results for its language and source."""
    counts_df = stored(with_text_counts(_read_documents(spark, data_dir)).drop("text"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = evaluate_quality(counts_df, sketch_signals(counts_df))
    outliers = array_join("outliers", ",").alias("outliers")
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", outliers
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))
