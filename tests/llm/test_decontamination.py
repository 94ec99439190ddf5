"""Tests for benchmark decontamination."""

import random
import re

import numpy as np
import pytest

from tabclass.llm import decontamination
from tabclass.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, values

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(doc_id, text, items, ngram_size):
    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(ngram_size, len(item))
        ngrams = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1) if item
        }
        for start in range(len(tokens)):
            if tuple(tokens[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        doc_id,
        text,
        len(tokens),
        len(hit_positions),
        sorted(hit_positions),
        ids,
        20 * len(hit_positions) >= len(tokens) > 0,
    )


def assert_matches_brute_force(table, docs, items, ngram_size, **kwargs):
    result_df = find_contamination(
        table(DOCS_SCHEMA, docs), table(ITEMS_SCHEMA, items), ngram_size, **kwargs
    )
    assert_same_rows(result_df, [brute_force(*doc, items, ngram_size) for doc in docs])


def make_random_texts(seed, n_texts, max_words):
    rng = random.Random(seed)
    words = ["a", "B", "b", "É", "é", "7", "c,", "-d", "e_f"]
    return [
        (i, " ".join(rng.choices(words, k=rng.randint(2, max_words))))
        for i in range(n_texts)
    ]


@pytest.mark.parametrize("block_words", [1_000_000, 25])
def test_matches_brute_force_with_single_or_multiple_blocks(table, block_words):
    items = [
        *make_random_texts(1, 11, 7),
        (None, "a b c"),
        (3, "7 7"),
        (20, None),
        (21, "!"),
        (22, ""),
    ]
    items.append((100, make_random_texts(2, 1, 60)[0][1] + " a" * 30))
    assert_matches_brute_force(
        table, make_random_texts(2, 200, 60), items, 4, block_words=block_words
    )


def test_hash_collisions_do_not_cause_false_positives(table, monkeypatch):
    monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(0))
    assert_matches_brute_force(
        table, make_random_texts(3, 50, 40), make_random_texts(4, 8, 9), 3
    )


def test_drops_documents_at_five_percent_word_overlap(table):
    passage = make_random_text(1, 13)
    docs = [
        (n, f"{make_random_text(2, n - 13)}. {passage.upper()}!") for n in (260, 261)
    ]
    docs += [(1, passage.rpartition(" ")[0]), (2, passage.rpartition(" ")[2])]
    clean_df = drop_contaminated(
        table(DOCS_SCHEMA, docs).coalesce(1), table(ITEMS_SCHEMA, [(1, passage)])
    )
    assert sorted(values(clean_df)) == [1, 2, 261]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_removes_contaminated_spans(table):
    docs_df = table(
        DOCS_SCHEMA,
        [(1, "Où: Red, green blue; stay red green blue"), (2, None), (3, "red")],
    )
    clean_df = remove_contaminated_spans(
        docs_df, table(ITEMS_SCHEMA, [(1, "red green blue")])
    )
    assert_same_rows(clean_df, [(1, "Où: ; stay "), (2, None), (3, "red")])


def test_handles_edge_cases_column_collisions_and_empty_input(table, odd_docs, no_docs):
    items = [(1, make_random_text(2, 20)), (1, make_random_text(2, 20)), (2, "one")]
    assert_matches_brute_force(
        table, [tuple(row) for row in odd_docs.collect()], items, 13
    )
    clashing_df = with_clashing_columns(odd_docs, "Contaminated")
    benchmark_df = table(ITEMS_SCHEMA, items)
    assert_extra_columns_preserved(find_contamination(clashing_df, benchmark_df))
    assert set(
        values(drop_contaminated(clashing_df, benchmark_df), "Contaminated")
    ) == {"mine"}
    assert_same_rows(drop_contaminated(odd_docs, table(ITEMS_SCHEMA, [])), odd_docs)
    assert find_contamination(no_docs, benchmark_df).collect() == []
