"""End-to-end tests for the corpus queries and pipeline on full tables."""

import hashlib
import html
import io
import pickle
import re
import zlib

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import struct
from tabclass.llm import queries, queries_sql
from tests.llm.corpus import (
    make_random_text,
    with_clashing_columns,
)
from tests.llm.test_sanitisation import reference_spans
from tests.llm.test_simhash import reference_fingerprint
from tests.support import assert_matches_sql, get_data_dir, values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def beside(spark):
    """Return a query runner that joins results to a table by ID, nesting its row under `given`."""

    def run_query(query, table_name="documents", scale="sf0.01"):
        result_df = query(spark, get_data_dir(scale))
        source_df = queries.read_table(spark, get_data_dir(scale), table_name)
        join_key = result_df.columns[0]
        rows = result_df.join(
            source_df.select(join_key, struct("*").alias("given")), join_key
        ).collect()
        assert len(rows) == source_df.count()
        return rows

    return run_query


@pytest.fixture(autouse=True)
def tasks_need_no_package(monkeypatch):
    """Fail the test if unpickling a function on the executors would import this library."""

    class ImportCheckingUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith(
                "tabclass"
            ), f"tasks would import {module}.{name}"
            return (
                id
                if module.endswith(".broadcast")
                else super().find_class(module, name)
            )

    def dumps_and_validate(
        serializer, value, original_dumps=CloudPickleSerializer.dumps
    ):
        ImportCheckingUnpickler(
            io.BytesIO(payload := original_dumps(serializer, value))
        ).load()
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_and_validate)


@pytest.fixture
def folder_of(table, tmp_path):
    """Return a function that writes documents and a one-item benchmark to a temp directory."""

    def write_dataset(docs):
        rows = [(i, text, "en", "web", text and len(text) or 0) for i, text in docs]
        with_clashing_columns(table(DOCUMENT_SCHEMA, rows)).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark_df = table(
            "item_id long, text string", [(1, make_random_text(9000, 30))]
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_dataset


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
    ],
    ids=["contamination", "urls"],
)
def test_query_matches_reference_sql(spark, query, sql):
    assert_matches_sql(
        query(spark, get_data_dir("sf0.01")), sql, get_data_dir("sf0.01")
    )


def test_shard_sizes_are_balanced(beside):
    rows = beside(queries.document_shards)
    shard_sizes = [0] * 16
    for row in rows:
        text_bytes = row.given.text.encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        shard_sizes[row.shard] += row.size
    assert max(shard_sizes) < 1.2 * sum(shard_sizes) / 16 and min(shard_sizes) > 0


def test_pii_spans_and_digests_match_reference(beside):
    rows = beside(queries.personal_data)
    for row in rows:
        spans = [
            f"{kind}:{start}:{end}"
            for start, _, end, kind in reference_spans(row.given.text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(",")) and not reference_spans(
            row.sanitised
        )
        assert spans or row.sanitised == row.given.text
    assert any(row.n_term for row in rows)


def test_extracted_text_matches_article_content(beside):
    for row in beside(queries.page_texts, "pages"):
        article = re.search("<article>(.*)</article>", row.given.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)


def test_fingerprints_are_unsigned_hex(beside):
    for row in beside(queries.near_duplicate_groups, scale="sf0.001"):
        assert (
            row.fingerprint == f"{reference_fingerprint(row.given.text) % 2**64:016x}"
        )


def test_deduplicated_lines_are_unique(beside):
    rows = beside(queries.deduplicated_lines)
    lines = [line for row in rows for line in row.text.split("\n") if line.strip()]
    n_retained = sum(row.n_lines - row.n_repeated - row.n_similar for row in rows)
    assert len(set(lines)) == len(lines) == n_retained


def test_piece_encoding_is_lossless(beside):
    assert all(row.lossless and row.n_pieces for row in beside(queries.sampled_pieces))


def test_held_out_language_accuracy(beside):
    rows = [row for row in beside(queries.document_languages) if row.held_out]
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in rows)
    assert sum(row.lang_pred == row.given.lang for row in rows) > 0.97 * len(rows)


def test_quality_verdicts_match_labels(beside):
    rows = [
        row for row in beside(queries.quality_verdicts, "labels") if not row.base_failed
    ]
    assert sum(row.kept == bool(row.given.quality) for row in rows) > 0.98 * len(rows)
