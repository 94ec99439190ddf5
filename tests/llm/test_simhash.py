"""Tests for SimHash fingerprints, the Hamming distance join and connected components."""

import itertools
import random
import re

import pytest
import xxhash

from tabclass.llm import hamming_join
from tabclass.llm.components import find_connected_components
from tabclass.llm.hamming_join import find_spanning_edges
from tabclass.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_edge_case_documents,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def flip_bits(bits, positions):
    return to_signed_int64(bits ^ sum(1 << position for position in positions))


@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(3, 2), (3, 8), (0, 2), (6, 4)]
)
def test_grid_join_components_match_brute_force(table, max_distance, segment_bits):
    rng = random.Random(max_distance)
    fingerprints = [
        0,
        -1,
        -(2**63),
        *(to_signed_int64(rng.getrandbits(64)) for _ in range(400)),
    ]
    distances = itertools.cycle([max_distance, max_distance, max_distance + 1, 1])
    fingerprints += [
        flip_bits(bits, rng.sample(range(64), next(distances))) for bits in fingerprints
    ]
    edges_df = find_spanning_edges(
        table("fingerprint long", fingerprints), max_distance, segment_bits
    )
    assert reference_connected_components(
        fingerprints, edges_df.collect()
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_skewed_cells_are_tiled_without_emitting_all_pairs(table, monkeypatch):
    monkeypatch.setattr(hamming_join, "_TILE", 16)
    rng = random.Random(1)
    fingerprints = [
        *range(512),
        *(flip_bits(-1, rng.sample(range(24), 4)) for _ in range(300)),
    ]
    edges = find_spanning_edges(table("fingerprint long", fingerprints), 3).collect()
    pairs = find_near_duplicate_pairs(fingerprints, 3)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)
    assert len(edges) < len(pairs) / 4


def make_same_cell_fingerprints(rng, n):
    """Generate fingerprints that share a cell in the first grid but are otherwise random."""
    return [
        to_signed_int64(rng.getrandbits(64) & 0xCCCC_CCCC_CCCC_CCCC) for _ in range(n)
    ]


@pytest.mark.parametrize(("max_distance", "crowd"), [(3, 1), (3, 64), (1, 1), (6, 1)])
def test_grid_refinement_preserves_connected_components(
    table, monkeypatch, max_distance, crowd
):
    monkeypatch.setattr(hamming_join, "_CROWD", crowd)
    rng = random.Random(max_distance)
    fingerprints = [
        *make_same_cell_fingerprints(rng, 300),
        *(to_signed_int64(rng.getrandbits(64)) for _ in range(300)),
    ]
    distances = itertools.cycle([max_distance, max_distance, max_distance + 1])
    fingerprints += [
        flip_bits(bits, rng.sample(range(64), next(distances))) for bits in fingerprints
    ]
    edges_df = find_spanning_edges(
        table("fingerprint long", fingerprints), max_distance
    )
    assert reference_connected_components(
        fingerprints, edges_df.collect()
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_prunes_most_dissimilar_pairs_in_a_skewed_cell(table, monkeypatch, either_join):
    original_tiles = hamming_join._tiles
    captured_dfs = []
    monkeypatch.setattr(
        hamming_join, "_tiles", lambda df: captured_dfs.append(df) or original_tiles(df)
    )
    fingerprints = make_same_cell_fingerprints(random.Random(3), 3000)
    find_spanning_edges(table("fingerprint long", fingerprints), 3)
    (n_comparisons,) = (
        original_tiles(captured_dfs[0])
        .selectExpr("sum(size(residents) * size(visitors))")
        .first()
    )
    assert n_comparisons < len(fingerprints) ** 2 / 30


def test_connected_components_of_path_star_and_random_graphs(table):
    rng = random.Random(2)
    edges = list(itertools.pairwise(rng.sample(range(200), 200)))
    edges += [(1500, node) for node in range(1000, 2000)]
    edges += [(-rng.randint(1, 300), -rng.randint(1, 300)) for _ in range(200)]
    roots = reference_connected_components(set(itertools.chain(*edges)), edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        find_connected_components(table("a long, b long", edges)), expected
    )


def test_near_duplicate_groups_match_brute_force(table, either_join):
    variants = [
        (100 + i, f"{make_random_text(i % 4 + 50, 400)} {make_random_text(i, i % 9)}")
        for i in range(60)
    ]
    docs = [*make_edge_case_documents(), *variants, (200, "a b c d " * 20_000)]
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    min_doc_ids = {}
    for (doc_id, _), bits in zip(docs, fingerprints, strict=True):
        if doc_id is not None:
            min_doc_ids[roots[bits]] = min(doc_id, min_doc_ids.get(roots[bits], doc_id))
    expected = [
        (i, bits, min_doc_ids[roots[bits]])
        for (i, _), bits in zip(docs, fingerprints, strict=True)
    ]
    assert len(min_doc_ids) < len(set(fingerprints))
    docs_df = with_clashing_columns(table(DOCS_SCHEMA, docs), "fingerprint")
    assert_same_rows(find_near_duplicates(docs_df), expected)


def test_deduplication_keeps_one_row_per_group(odd_docs, either_join):
    deduplicated_df = drop_near_duplicates(with_clashing_columns(odd_docs, "leader"))
    assert_extra_columns_preserved(deduplicated_df)
    assert sorted(values(deduplicated_df)) == [-(2**63), 1, 4, 5, 5, 6, 7, 2**63 - 1]


def test_deduplication_is_independent_of_input_order(table):
    rows = [
        (1, make_random_text(1, 30), source)
        for source in ("news", "blog", None, "wiki")
    ]
    for ordered_rows in (rows, rows[::-1]):
        deduplicated_df = drop_near_duplicates(
            table(f"{DOCS_SCHEMA}, source string", ordered_rows)
        )
        assert_same_rows(deduplicated_df, [rows[1]])


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_near_duplicates(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
