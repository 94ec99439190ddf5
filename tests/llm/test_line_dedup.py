"""Tests for line deduplication and edit distance. The misspelt lines are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from tabclass.llm import edit_join, long_lines
from tabclass.llm.edit_distance import edit_distance
from tabclass.llm.line_dedup import remove_duplicate_lines
from tabclass.llm.queries import deduplicated_lines
from tabclass.llm.segments import EditThreshold, split_crowds
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    apply_random_edits,
    levenshtein,
    make_edge_case_documents,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan


def brute_force(docs, threshold):
    def is_similar(line, other):
        max_edits = min(len(line), len(other)) // threshold.chars_per_edit
        if threshold.max_edits is not None:
            max_edits = min(max_edits, threshold.max_edits)
        return (
            abs(len(line) - len(other)) <= max_edits
            and levenshtein(line, other) <= max_edits
        )

    seen = set()
    for doc_id, text in sorted(docs):
        retained_lines, counts = [], [0, 0, 0]
        for line in text.split("\n"):
            if line.strip():
                duplicate_type = (
                    1
                    if line in seen
                    else 2 * any(is_similar(line, other) for other in seen)
                )
                counts[duplicate_type] += 1
                seen.add(line)
            if not line.strip() or not duplicate_type:
                retained_lines.append(line)
        yield doc_id, "\n".join(retained_lines), sum(counts), *counts[1:]


def group_lines_into_documents(lines, rng):
    rng.shuffle(lines)
    return [(i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]


@pytest.mark.parametrize("limit", [0, 1, 3, 6])
def test_banded_edit_distance_matches_levenshtein_up_to_limit(table, limit):
    rng = random.Random(limit)
    texts = ["".join(rng.choices("abé😀", k=rng.randint(0, 90))) for _ in range(700)]
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, limit + 3), rng))
        for text in texts
    ]
    pairs += [(a[:4], b[:3]) for a, b in zip(texts, reversed(texts), strict=True)]
    distance = edit_distance(col("a"), col("b"), limit)
    result_df = table("a string, b string", [*pairs, (None, "a")]).withColumn(
        "d", distance
    )
    expected = [(a, b, min(levenshtein(a, b), limit + 1)) for a, b in pairs]
    assert_same_rows(result_df, [*expected, (None, "a", None)])


@pytest.mark.parametrize(
    "threshold", [EditThreshold(), EditThreshold(4, 5), EditThreshold(0)]
)
def test_deduplication_matches_brute_force(table, threshold):
    rng = random.Random(1)
    step = threshold.chars_per_edit
    lengths = [
        step * n + offset for n in range(1, 6) for offset in (-2, -1, 0, 1, step // 2)
    ]
    originals = ["".join(rng.choices("abcdé😀", k=length)) for length in lengths]
    lines = [
        apply_random_edits(line, n, rng)
        for line in originals
        for n in (0, 0, 1, 1, 2, 2, 3, 3, 4, 5)
    ]
    docs = group_lines_into_documents([*lines, "", "", " \t"], rng)
    result_df = remove_duplicate_lines(table(DOCS_SCHEMA, docs), threshold)
    assert_same_rows(result_df, brute_force(docs, threshold))


def test_finds_all_pairs_within_threshold(table):
    rng, docs = random.Random(2), []
    for i in range(3000):
        line = make_random_text(i, 30)[: rng.randint(19, 100)]
        edited_line = apply_random_edits(line, min(3, (len(line) - 3) // 16), rng)
        docs.append((i, "\n".join(rng.sample([line, edited_line], 2))))
    result_df = remove_duplicate_lines(table(DOCS_SCHEMA, docs)).select(
        "doc_id", "text"
    )
    assert_same_rows(result_df, [(i, text.partition("\n")[0]) for i, text in docs])


def test_edit_rate_threshold_is_exact_across_line_lengths(table, monkeypatch):
    monkeypatch.setattr(long_lines, "MAX_SIFTED_KEYS", 30_000)
    rng, docs, expected = random.Random(7), [], []
    for i, length in enumerate(
        [*range(60, 500), *[*range(120, 136)] * 10, 1000, 4000, 12_000]
    ):
        line = "".join(rng.choices("abcdé😀", k=length))
        excess_edits = rng.randint(0, 1)
        edited_chars = list(line)
        n_edits = length // 16 + excess_edits
        # Each "#" costs one edit; even spacing maximises the number of modified segments.
        for pos in range(0, n_edits * (length // n_edits), length // n_edits):
            edited_chars[pos] = "#" + edited_chars[pos] * (rng.random() < i % 3 / 2)
        docs.append((i, "\n".join(rng.sample([line, "".join(edited_chars)], 2))))
        expected.append((i, 1 - excess_edits))
    result_df = remove_duplicate_lines(table(DOCS_SCHEMA, docs))
    assert_same_rows(result_df.select("doc_id", "n_similar"), expected)


def test_clusters_of_similar_long_lines_match_brute_force(table):
    rng = random.Random(8)
    originals = [make_random_text(8, 60)[:150], "ab é" * 33]
    lines = [
        apply_random_edits(line, rng.randint(2, 12), rng)
        for line in originals
        for _ in range(20)
    ]
    docs = group_lines_into_documents(lines, rng)
    assert_same_rows(
        remove_duplicate_lines(table(DOCS_SCHEMA, docs)),
        brute_force(docs, EditThreshold()),
    )


def test_tiled_multi_pass_search_of_skewed_bucket_matches_brute_force(
    table, monkeypatch, either_join
):
    for name, value in (
        ("_TILE", 16),
        ("_FIRST_WAVE", 3),
        ("_WAVE_GROWTH", 8),
        ("_CROWD", 99),
    ):
        monkeypatch.setattr(edit_join, name, value)
    rng = random.Random(3)
    lines = [f"Printed on page {rng.randrange(300):04}" for _ in range(60)]
    lines += [f"Printed on page {rng.randrange(10**4):04}" for _ in range(120)]
    docs = group_lines_into_documents(lines, rng)
    assert_same_rows(
        remove_duplicate_lines(table(DOCS_SCHEMA, docs)),
        brute_force(docs, EditThreshold()),
    )


def test_splits_skewed_bucket_of_templated_lines_on_differing_segments(
    table, monkeypatch
):
    rng = random.Random(4)
    docs = []
    max_bucket_sizes = []
    for i in range(1500):
        user, code = (
            "".join(rng.choices("abcdefgh", k=n)) for n in (rng.randint(9, 11), 12)
        )
        line = f"{user} wrote in the forum for growers of old kinds of apples, under entry {code}"
        docs.append(
            (i, "\n".join(rng.sample([line, apply_random_edits(line, 3, rng)], 2)))
        )

    def split_spy(members_df, threshold):
        output_dfs = split_crowds(members_df, threshold)
        max_bucket_sizes.append(
            [df.agg(F.max("size")).first()[0] or 0 for df in (members_df, *output_dfs)]
        )
        return output_dfs

    monkeypatch.setattr(edit_join, "_CROWD", 200)
    monkeypatch.setattr(edit_join, "split_crowds", split_spy)
    result_df = remove_duplicate_lines(table(DOCS_SCHEMA, docs)).select(
        "doc_id", "text"
    )
    assert_same_rows(result_df, [(i, text.partition("\n")[0]) for i, text in docs])
    input_sizes, split_sizes, unsplit_sizes = zip(*max_bucket_sizes, strict=True)
    assert input_sizes[0] > 1500 and split_sizes[-1] <= 200 and not any(unsplit_sizes)


def test_compares_very_long_lines_without_truncation(table):
    line = make_random_text(4, 30_000)
    docs = [
        (1, line),
        (2, f"X{line[1:90_000]}{line[90_001:]}!"),
        (3, f"{line[:-4]}WXYZ"),
    ]
    capped_df = remove_duplicate_lines(
        table(DOCS_SCHEMA, docs), EditThreshold(max_edits=3)
    )
    assert_same_rows(capped_df.select("doc_id", "n_similar"), [(1, 0), (2, 1), (3, 0)])
    result_df = remove_duplicate_lines(table(DOCS_SCHEMA, docs))
    assert_same_rows(result_df.select("doc_id", "n_similar"), [(1, 0), (2, 1), (3, 1)])
    assert "Python" not in get_physical_plan(result_df)


def test_documents_are_identified_by_both_id_and_text(table):
    line = make_random_text(5, 12)
    docs = [*[(1, f"a\na\n{line}\n{line}!")] * 3, (2, "b\nc"), (2, "b\nd")]
    result_df = remove_duplicate_lines(table(DOCS_SCHEMA, docs))
    assert_same_rows(result_df.filter("doc_id = 1"), [(1, f"a\n{line}", 4, 1, 1)] * 3)
    assert_same_rows(result_df.filter("doc_id = 2").select("n_repeated"), [(0,), (1,)])


def test_handles_edge_cases_column_collisions_and_empty_input(odd_docs, no_docs):
    result_df = remove_duplicate_lines(with_clashing_columns(odd_docs, "N_lines"))
    assert_extra_columns_preserved(result_df)
    # Only the null-ID row counts as a duplicate: it sorts after the row with the same text.
    expected = [
        (i, "" if i is None and text else text)
        for i, text in make_edge_case_documents()
    ]
    assert_same_rows(result_df.select("doc_id", "text"), expected)
    assert remove_duplicate_lines(no_docs).collect() == []


def test_partitioned_index_respects_key_limit_without_losing_lines(table, monkeypatch):
    rng = random.Random(9)
    key_counts = []
    original_hits = long_lines._hits
    lines = [make_random_text(i, 60)[:200] for i in range(40)]
    docs = [
        (i, f"{line}\n{apply_random_edits(line, 11, rng)}")
        for i, line in enumerate(lines)
    ]

    def hits_spy(lines, index_partition, *args):
        key_counts.append(index_partition.n_keys)
        return original_hits(lines, index_partition, *args)

    monkeypatch.setattr(long_lines, "MAX_SIFTED_KEYS", 450)
    monkeypatch.setattr(long_lines, "_MIN_BATCH_HITS", 0)
    monkeypatch.setattr(long_lines, "_hits", hits_spy)
    result_df = remove_duplicate_lines(table(DOCS_SCHEMA, docs)).select(
        "doc_id", "text"
    )
    assert_same_rows(result_df, enumerate(lines))
    assert len(key_counts) > 2 and max(key_counts) <= 450


def test_position_filter_keeps_probes_within_edit_range_and_drops_distant_ones(table):
    schema = "gram long, start int, length int"
    shifts = range(-20, 21)
    segments = [(100 * start, start, 320) for start in range(0, 309, 12)]
    in_range = [
        (gram, start + prefix_delta, length + prefix_delta + suffix_delta)
        for gram, start, length in segments
        for prefix_delta in shifts
        for suffix_delta in shifts
        if abs(prefix_delta) + abs(suffix_delta) <= 20
        and start + prefix_delta >= 0
        and length + suffix_delta >= start + 12
    ]
    out_of_range = [
        (gram, (start + 160) % 320, length) for gram, start, length in segments
    ]
    probes_df = table(schema, in_range + out_of_range)
    index_df = table(schema, segments)
    assert_same_rows(
        long_lines._filter_by_position(probes_df, index_df, 1000, EditThreshold()),
        in_range,
    )


def test_lines_with_common_substring_use_few_buckets_without_missing_matches(
    table, monkeypatch
):
    rng = random.Random(10)
    docs = []
    avg_bucket_counts = []
    original_search = long_lines._search

    def make_random_letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    def search_spy(hits_df, *args):
        avg_bucket_counts.append(
            hits_df.groupBy("id").count().agg(avg("count")).first()[0]
        )
        return original_search(hits_df, *args)

    common_substring = make_random_letters(360)
    for i in range(90):
        line = (
            make_random_letters(48 + i % 3) + common_substring + make_random_letters(48)
        )
        # Edit every segment outside the common substring, so the pair shares only skewed buckets.
        edited_line = "".join(
            "#" if pos % 6 == 0 and not 54 < pos < 402 else char
            for pos, char in enumerate(line)
        )
        docs.append((i, f"{line}\n{edited_line}"))
    monkeypatch.setattr(long_lines, "_search", search_spy)
    result_df = remove_duplicate_lines(table(DOCS_SCHEMA, docs)).select(
        "doc_id", "text"
    )
    assert_same_rows(result_df, [(i, text.partition("\n")[0]) for i, text in docs])
    assert max(avg_bucket_counts) < 10


def test_compares_lines_with_common_substring_without_materialising_all_pairs(
    table, monkeypatch
):
    rng = random.Random(11)
    docs = []
    pair_counts = []
    original_verified = long_lines._verified

    def make_random_letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    def verified_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    common_substring = make_random_letters(240)
    for i in range(150):
        line = make_random_letters(48) + common_substring + make_random_letters(48)
        # The threshold is 21 edits, and every segment outside the common substring is modified.
        edit_positions = {*range(0, 48, 4), *range(288, 324 + 4 * (i % 2), 4)[1:], 330}
        edited_line = "".join(
            "#" if pos in edit_positions else char for pos, char in enumerate(line)
        )
        docs.append((i, f"{line}\n{edited_line}"))
    monkeypatch.setattr(long_lines, "_TEXT_TILE", 64)
    monkeypatch.setattr(long_lines, "_verified", verified_spy)
    result_df = remove_duplicate_lines(table(DOCS_SCHEMA, docs)).select(
        "doc_id", "n_similar"
    )
    assert_same_rows(result_df, [(i, 1 - i % 2) for i, _ in docs])
    assert sum(pair_counts) < 2 * len(docs)


def test_shared_ngrams_require_later_line_within_length_and_offset_bounds(table):
    candidates_by_gram = {
        1: (6, 340, 20, False),
        2: (6, 300, -20, True),
        3: (4, 320, 0, True),
        4: (4, 320, 0, False),
        5: (6, 341, 0, False),
        6: (6, 320, -21, False),
        7: (6, 320, 21, True),
        8: (5, 320, 2, False),
    }
    entries = [
        (gram, *entry)
        for gram, candidate in candidates_by_gram.items()
        for entry in ((5, 320, 0, True), candidate)
    ]
    schema = "gram long, id long, length int, offset int, is_segment boolean"
    shared_df = long_lines._shared_grams(table(schema, entries), EditThreshold())
    assert_same_rows(shared_df.select("gram"), [(1,), (2,), (3,)])
