"""Tests for adaptive quality filtering. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabclass.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    with_text_counts,
    sketch_signals,
)
from tabclass.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values

GROUPED_DOCS_SCHEMA = "doc_id long, text string, lang string, source string"


def compute_expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def evaluate_quality_by_doc_id(docs_df):
    counts_df = with_text_counts(docs_df)
    return {
        row.doc_id: row
        for row in evaluate_quality(counts_df, sketch_signals(counts_df)).collect()
    }


def make_tabular_text(seed):
    return make_random_text(seed, 60).replace(" ", " | ")


def test_text_counts_match_reference_implementation(table):
    rng, fragments = random.Random(1), [
        "a b ",
        "é ",
        "\n",
        "#<",
        "\r\n",
        "\x85",
        "a b a b ",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 50)) for i in range(500)]
    texts += [text for _, text in make_edge_case_documents()]
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    counts_df = with_text_counts(table("text string", texts)).select(
        "text", *count_columns
    )
    assert_same_rows(
        counts_df, [(text, *compute_expected_counts(text)) for text in texts]
    )


def test_merged_sketches_approximate_global_quantiles(table):
    samples = np.random.default_rng(1).lognormal(size=3000)
    samples_df = table(
        "whole int, part int, x double", [(0, i % 7, x) for i, x in enumerate(samples)]
    )
    merged_df = merge_sketches(
        build_sketches(samples_df, ["whole", "part"], col("x")), ["whole"]
    )
    assert_same_rows(merged_df, build_sketches(samples_df, ["whole"], col("x")))
    actual = sketch_quantiles(merged_df, ["whole"], {"low": 0.1, "high": 0.99}).first()
    expected = np.quantile(samples, [0.1, 0.99], method="inverted_cdf")
    assert [actual.low, actual.high] == pytest.approx(expected, rel=0.0101)


def test_uses_per_source_thresholds_with_fallback_for_small_sources(table, either_join):
    docs = [(i, make_random_text(i, 60), "en", "news") for i in range(300)]
    docs += [(i, make_tabular_text(i), "en", None) for i in range(300, 360)]
    docs += [
        (1000, make_tabular_text(300), "en", "news"),
        (1001, make_tabular_text(1), "en", "tiny"),
    ]
    docs += [
        (1002, make_tabular_text(2), None, "tiny"),
        (360, make_random_text(1, 60), None, "tiny"),
    ]
    rows_by_id = evaluate_quality_by_doc_id(table(GROUPED_DOCS_SCHEMA, docs))
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.kept} == {
        1000,
        1001,
        1002,
    }
    assert "symbols" in rows_by_id[1000].outliers


def test_drops_low_quality_documents_making_up_a_third_of_source(table):
    words = make_random_text(1, 30).split()
    low_quality_texts = [
        " ".join(words).upper(),
        " ".join(f"{word} {word}" for word in words),
    ]
    low_quality_texts += [make_tabular_text(1)] * 60
    docs = [(i, make_random_text(i, 60), "en", "news") for i in range(120)]
    docs += [(1000 + i, text, "en", "news") for i, text in enumerate(low_quality_texts)]
    assert sorted(values(drop_low_quality(table(GROUPED_DOCS_SCHEMA, docs)))) == list(
        range(120)
    )


def test_base_rule_boundary_values(table):
    texts = [make_random_text(1, 19), make_random_text(1, 20)]
    texts += [
        f"{make_random_text(2, 9)} {make_random_text(3, n)} {make_random_text(2, 9)}"
        for n in (41, 42)
    ]
    rows_by_id = evaluate_quality_by_doc_id(
        table(
            GROUPED_DOCS_SCHEMA,
            [(i, text, "en", "news") for i, text in enumerate(texts)],
        )
    )
    verdicts = [(rows_by_id[i].base_failed, rows_by_id[i].kept) for i in range(4)]
    assert verdicts == [(True, False), (False, True)] * 2


def test_handles_edge_cases_column_collisions_and_empty_input(table):
    docs_df = table(
        GROUPED_DOCS_SCHEMA, [(*doc, None, None) for doc in make_edge_case_documents()]
    )
    clashing_df = with_clashing_columns(docs_df, "Kept", "n_words")
    filtered_df = drop_low_quality(clashing_df)
    assert filtered_df.columns == clashing_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "Kept"),
        [(i, "mine") for i in (None, 4, 5, 5, 5, 7)],
    )
    counts_df = with_text_counts(clashing_df)
    assert_extra_columns_preserved(
        evaluate_quality(counts_df, sketch_signals(counts_df))
    )
    assert drop_low_quality(table(GROUPED_DOCS_SCHEMA, [])).collect() == []
