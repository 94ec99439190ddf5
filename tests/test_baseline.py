"""Tests for the frequency baseline's class probability table."""

from collections import Counter

import pytest

from tabclass.models.baseline import build_frequency_model
from tests.support import assert_same_rows

COUNTS_SCHEMA = "district string, label string, n_rows long"


def reference_model(counts):
    class_counts, group_counts = Counter(), Counter()
    for (group, label), n_rows in counts.items():
        class_counts[label] += n_rows
        group_counts[group] += n_rows
    class_names = sorted(class_counts, key=lambda name: (-class_counts[name], name))
    return [
        (
            *group,
            name,
            index,
            counts[group, name],
            (counts[group, name] + 1) / (size + len(class_names)),
        )
        for group, size in group_counts.items()
        for index, name in enumerate(class_names)
    ]


@pytest.mark.parametrize("n_classes", [0, 1, 12_000])
def test_model_has_a_row_for_every_group_and_class(table, n_classes):
    districts = ("north", "", None)
    rows = [(districts[i % 3], f"class {i}", i % 7 + 1) for i in range(n_classes)]
    counts = Counter({((district,), label): n_rows for district, label, n_rows in rows})
    assert_same_rows(
        build_frequency_model(table(COUNTS_SCHEMA, rows), ["district"]),
        reference_model(counts),
    )


def test_model_without_group_columns_returns_smoothed_class_priors(table):
    model_df = build_frequency_model(
        table("label string, n_rows long", [("a", 1), ("b", 5)]), []
    )
    assert_same_rows(model_df, [("b", 0, 5, 0.75), ("a", 1, 1, 0.25)])
