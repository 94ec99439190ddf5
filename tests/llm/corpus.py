"""Synthetic documents and helpers for the corpus operator tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id long, text string"

# Column names the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "value",
    "doc",
    "size",
    "group",
    "salt",
    "_salt",
    "term",
    "a.`b",
)


def make_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate space-separated random words of two to seven letters."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls, blanks, duplicates, extreme IDs, special characters and long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\n"),
        (None, make_random_text(1, 30)),
        (None, None),
        (4, make_random_text(1, 30)),
        (5, make_random_text(2, 40)),
        (5, make_random_text(2, 40)),
        (5, make_random_text(3, 40)),
        (-(2**63), "one"),
        (2**63 - 1, "ONE  two"),
        (
            6,
            "\N{ZERO WIDTH NO-BREAK SPACE}Ünï 漢字 😀\N{NO-BREAK SPACE}İ x\x00y ▁ z\x1f\x85 ",
        ),
        (7, "\n".join(make_random_text(seed, 25) for seed in range(100, 1300))),
    ]


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns set to `mine` whose names collide with internal columns and `output_columns`."""
    return df.select(
        "*",
        *[lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *output_columns)]
    )


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    """Assert that column names are unique and input columns with internal names are unchanged."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert {
        row[name] for row in result_df.collect() for name in INTERNAL_COLUMN_NAMES
    } == {"mine"}


def levenshtein(left: str, right: str) -> int:
    """Compute the edit distance using full (unbanded) dynamic programming."""
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, alphabet: str = "abé😀"
) -> str:
    """Apply `n_edits` random insertions, deletions or substitutions to the text."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text
