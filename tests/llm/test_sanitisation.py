"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col, size

from tabclass.llm.identifiers import STANDARD_IDENTIFIERS, Identifier, find_identifiers
from tabclass.llm.sanitisation import (
    DisclosurePolicy,
    sanitise,
    compute_term_disclosures,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, values


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        14 <= len(weighted) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

PII_DOCUMENTS = [
    (1, "Write to the beekeeper Zorvath at zq@example.org today"),
    (2, "ZORVATH the beekeeper moved, mail ZQ@example.org"),
    (3, "the hives of Zorvath: zq@example.org"),
    (4, "We met Zorvath in the park"),
    *[
        (i, f"write or mail to us at {i} today: the hives of Ann moved")
        for i in range(10, 400)
    ],
]


def reference_spans(text):
    spans = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans)


def collect_spans(table, texts):
    spans_col = find_identifiers(col("text"), STANDARD_IDENTIFIERS)
    rows = table("text string", texts).select("text", spans_col).collect()
    return {text: [tuple(span[:4]) for span in spans] for text, spans in rows}


def test_identifier_spans_match_reference_regexes(table):
    parts = [
        "a@b.c",
        "_d@e-f.gh",
        "4111 1111-1111 1111",
        "+1 (555) 555-0100",
        "10.0.0.255",
    ]
    parts += ["000000000001.2.3.4", "1.2.3.256", "0" * 14, "é😀", *" \n.-+@(70x"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    texts.append(" é ".join(texts[:800]))
    assert collect_spans(table, texts) == {
        text: reference_spans(text) for text in texts
    }


def test_long_repetitive_inputs_do_not_overflow_or_hang(table):
    repetitive_texts = [
        "7" * 400_000,
        "a" * 400_000,
        "1 " * 200_000,
        "+1" + " " * 400_000,
    ]
    long_email = "a@b" + ".c" * 200_000
    spans_by_text = collect_spans(table, [*repetitive_texts, long_email])
    assert [spans_by_text[text] for text in repetitive_texts] == [[]] * len(
        repetitive_texts
    )
    assert spans_by_text[long_email] == [(0, 0, len(long_email), "email")]


def test_disclosure_is_pmi_normalised_by_identifier_self_information(table):
    disclosures = dict(
        compute_term_disclosures(table(DOCS_SCHEMA, PII_DOCUMENTS))
        .select("term", "disclosure")
        .collect()
    )
    n_docs = len(PII_DOCUMENTS)
    assert disclosures["zorvath"] == pytest.approx(
        math.log(3 * n_docs / (3 * 4)) / math.log(n_docs / 3)
    )
    assert disclosures["beekeeper"] == pytest.approx(1)
    assert disclosures["the"] == pytest.approx(0)


def test_redacts_revealing_terms_even_in_documents_without_identifiers(
    table, either_join
):
    result_df = sanitise(table(DOCS_SCHEMA, PII_DOCUMENTS))
    redacted = {
        row.doc_id: row for row in result_df.collect() if row.sanitised != row.text
    }
    assert set(redacted) == {1, 2, 3, 4}
    assert redacted[1].sanitised == "Write to the [REMOVED] [REMOVED] at [EMAIL] today"
    assert [span.kind for span in redacted[1].spans] == ["term", "term", "email"]
    assert [tuple(span) for span in redacted[4].spans] == [("term", 7, 14)]
    assert "Python" not in get_physical_plan(result_df)


def test_terms_are_generalised_to_the_nearest_safe_level(table):
    levels = [
        ("Zorvath", "beekeeper", 1),
        ("Zorvath", "farmer", 2),
        ("Zorvath", "person", 3),
    ]
    taxonomy_df = table(
        "term string, broader string, level int", [*levels, (None, None, None)]
    )
    result_df = sanitise(
        table(DOCS_SCHEMA, PII_DOCUMENTS), taxonomy=taxonomy_df
    ).filter("doc_id = 2")
    assert values(result_df, "sanitised") == [
        "farmer the [REMOVED] moved, mail [EMAIL]"
    ]


def test_disclosure_flags_unique_and_distant_terms_but_counts_duplicates_once(table):
    duplicate_docs = [(i, "Ulmbrook quince a@b.example") for i in range(9)] + [
        (9, "quince")
    ]
    distant_term_docs = [(i, f"medlar {' ' * 200} {i} c@d.example") for i in range(3)]
    revealing_df = compute_term_disclosures(
        table(DOCS_SCHEMA, [*duplicate_docs, *distant_term_docs, *PII_DOCUMENTS[4:]])
    ).filter("is_revealing")
    assert {"ulmbrook", "quince", "medlar"} & set(values(revealing_df)) == {
        "ulmbrook",
        "medlar",
    }


def test_counts_cooccurrence_regardless_of_distance_to_identifier(table):
    body = "the hives of Ann moved " * 20
    pii_docs = [
        (i, f"Zorvath {body * (i > 1)} {i} zq@example.org 10.0.0.7") for i in range(10)
    ]
    docs = [*pii_docs, (400, "We met Zorvath"), *PII_DOCUMENTS[4:]]
    term_row = (
        compute_term_disclosures(table(DOCS_SCHEMA, docs))
        .filter("term = 'zorvath'")
        .first()
    )
    assert term_row.disclosure == pytest.approx(
        math.log(len(docs) / 11) / math.log(len(docs) / 10)
    )
    assert term_row.is_revealing


def test_long_document_with_many_identifiers_is_fully_sanitised(table):
    contact_list = "\n".join(f"Name{i} at u{i}@h.example" for i in range(8000))
    docs_df = table(DOCS_SCHEMA, [(0, contact_list), *PII_DOCUMENTS[4:]])
    policy = DisclosurePolicy(context_chars=20)
    result_df = sanitise(docs_df, policy).filter("doc_id = 0")
    assert values(result_df, "sanitised") == [
        "\n".join(["[REMOVED] at [EMAIL]"] * 8000)
    ]


def test_redacts_overlapping_and_custom_identifiers(table):
    policy = DisclosurePolicy(
        (*STANDARD_IDENTIFIERS, Identifier("badge", "B-[0-9]{3}"))
    )
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    docs_df = table(DOCS_SCHEMA, [(1, f"{bom}😀 root@10.0.0.1{bom} B-123.")])
    assert values(sanitise(docs_df, policy), "sanitised") == [
        f"{bom}😀 [EMAIL]{bom} [BADGE]."
    ]


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(
    odd_docs, no_docs
):
    result_df = sanitise(with_clashing_columns(odd_docs, "Spans"))
    assert_extra_columns_preserved(result_df)
    assert_same_rows(
        result_df.filter(size("spans") == 0).select("doc_id", "sanitised"), odd_docs
    )
    assert sanitise(no_docs).collect() == []
