"""Tests for SentencePiece segmentation sampling."""

import math
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from tabclass.llm.pieces import (
    DEFAULT_MODEL,
    PieceVocabulary,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_edge_case_documents,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load()


def segmentations(text, piece_to_id):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in piece_to_id:
            yield from (
                (piece_to_id[text[:end]], *rest)
                for rest in segmentations(text[end:], piece_to_id)
            )


@pytest.mark.parametrize("alpha", [0, 0.2, 1])
def test_sampled_segmentations_match_exact_distribution(table, vocabulary, alpha):
    log_probs = vocabulary.log_probabilities
    n_samples = 40_000
    piece_to_id = {vocabulary.spellings[piece_id]: piece_id for piece_id in log_probs}
    candidates = segmentations(" thé in".encode(), piece_to_id)
    weights = {
        candidate: math.exp(alpha * sum(map(log_probs.get, candidate)))
        for candidate in candidates
    }
    encoded_df = encode_pieces(
        table(DOCS_SCHEMA, [(i, "thé in") for i in range(n_samples)]), vocabulary, alpha
    )
    observed_counts = Counter(map(tuple, values(encoded_df, "piece_ids")))
    assert set(observed_counts) <= set(weights) and len(weights) > 10
    for candidate, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert (
            abs(observed_counts[candidate] - expected) <= 4.5 * math.sqrt(expected) + 2
        )


def test_text_round_trips_through_decode_pieces_and_sentencepiece(table, vocabulary):
    rng = random.Random(1)
    fragments = [*"ab \n\r\t▁é漢😀\x00ﬁ\U0010ffff", "  ", "<s>", "<0x41>", "the"]
    docs = [(i, "".join(rng.choices(fragments, k=i % 40))) for i in range(400)]
    docs += [
        *make_edge_case_documents(),
        (8, "a" * 20_000),
        (9, " " * 5000),
        (10, make_random_text(5, 500_000)),
    ]
    rows = decode_pieces(
        encode_pieces(table(DOCS_SCHEMA, docs), vocabulary), vocabulary
    ).collect()
    assert_same_rows([(row.doc_id, row.decoded) for row in rows], docs)
    assert all(row.lossless for row in rows)
    model = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    assert all(model.decode(row.piece_ids) == row.text for row in rows if row.text)


def test_sampling_depends_only_on_key_and_seed(table, vocabulary):
    docs_df = table(DOCS_SCHEMA, [(i, make_random_text(i % 2, 60)) for i in range(40)])
    baseline_rows = encode_pieces(docs_df.coalesce(1), vocabulary).collect()
    assert_same_rows(
        encode_pieces(docs_df.filter("doc_id > 9").repartition(7), vocabulary),
        baseline_rows[10:],
    )
    reseeded_rows = encode_pieces(docs_df, vocabulary, seed=1).collect()
    assert len({tuple(row.piece_ids) for row in baseline_rows + reseeded_rows}) == 80


def test_decodes_special_and_invalid_ids(table, vocabulary):
    unk_id = 0
    bos_id = 1
    lead_byte_id = vocabulary.byte_ids[0xC3]
    encoded_df = table(
        "piece_ids array<int>",
        [[unk_id, bos_id, None, -5, 10**6, lead_byte_id], [], None],
    )
    decoded = values(decode_pieces(encoded_df, vocabulary), "decoded")
    assert decoded == ["\N{REPLACEMENT CHARACTER}" * 5, "", None]


def test_handles_nulls_column_collisions_and_empty_input(table, no_docs, vocabulary):
    docs_df = with_clashing_columns(
        table(DOCS_SCHEMA, [(1, None), (None, "")]), "Piece_ids"
    )
    encoded_df = encode_pieces(docs_df, vocabulary)
    assert_extra_columns_preserved(encoded_df)
    assert values(encoded_df, "piece_ids") == [None, []]
    assert encode_pieces(no_docs, vocabulary).collect() == []
