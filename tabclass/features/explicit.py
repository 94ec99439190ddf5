"""Feature sets where the caller specifies how each column is encoded.

Both support three kinds of column: `numeric`, `categorical` (strings indexed by frequency) and
`ordinal` (small, low-cardinality integers such as the hour of day).
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabclass.features.encoder import FeatureEncoder
from tabclass.features.encodings import (
    Encoding,
    NumberCategories,
    NumberIndicators,
    RawNumber,
    ScaledNumber,
    TextIndex,
    TextIndicators,
)
from tabclass.features.summary import TableSummary, summarize
from tabclass.functions.columns import column
from tabclass.operators.dictionaries import MAX_EMBEDDED_VALUES
from tabclass.operators.preparation import CALENDAR_COLUMNS, ColumnRoles
from tabclass.serialization import storable


@storable
@dataclass(frozen=True, kw_only=True)
class OneHotFeatures:
    """Features for linear models and neural networks: min-max scaled values, then one-hot blocks.

    Ordinal values are used directly as indices. Each block drops its last category, except for
    `optional` text columns, which use null as the all-zeros baseline. An ordinal above
    `max_ordinal` raises an error, since every smaller integer would also need a slot.
    """

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    ordinal: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    max_ordinal: int = 10_000

    @classmethod
    def for_roles(cls, roles: ColumnRoles) -> "OneHotFeatures":
        """Create the feature set for a DataFrame prepared with `roles`."""
        return cls(
            numeric=roles.numeric,
            categorical=roles.categorical,
            ordinal=CALENDAR_COLUMNS,
        )

    def fit(self, df: DataFrame) -> FeatureEncoder:
        """Fit all ranges and dictionaries in one scan, plus one per large dictionary."""
        text_cols = (*self.categorical, *self.optional)
        numeric_cols = (*self.numeric, *self.ordinal)
        return self.from_summary(summarize(df, text_cols, numeric_cols))

    def from_summary(self, summary: TableSummary) -> FeatureEncoder:
        """Build an encoder from a precomputed table summary."""
        stats = summary.numbers
        dictionaries = summary.dictionaries
        widths = {name: int(stats[name].high or 0) for name in self.ordinal}
        if any(width > self.max_ordinal for width in widths.values()):
            raise ValueError(
                f"ordinal columns reach {widths}; max_ordinal is {self.max_ordinal}"
            )
        encodings = (
            *(
                ScaledNumber(name, stats[name].low, stats[name].high)
                for name in self.numeric
            ),
            *(TextIndicators(name, dictionaries[name]) for name in self.categorical),
            *(NumberIndicators(name, width) for name, width in widths.items()),
            *(
                TextIndicators(name, dictionaries[name], drop_last=False)
                for name in self.optional
            ),
        )
        return FeatureEncoder(encodings)


@storable
@dataclass(frozen=True, kw_only=True)
class TreeFeatures:
    """Features for trees: one slot per categorical, numeric and ordinal column, in that order.

    A slot with at most `max_categories` distinct values is marked as categorical. Numeric values
    in such slots are replaced by their category index: zero first, then in ascending order.
    """

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    ordinal: tuple[str, ...] = ()
    max_categories: int = 40

    @classmethod
    def for_roles(cls, roles: ColumnRoles) -> "TreeFeatures":
        """Create the feature set for a DataFrame prepared with `roles`."""
        return cls(
            categorical=roles.categorical,
            numeric=roles.numeric,
            ordinal=CALENDAR_COLUMNS,
        )

    def fit(self, df: DataFrame) -> FeatureEncoder:
        """Fit the encoder in one scan, plus one per potentially low-cardinality numeric column."""
        max_embedded = max(self.max_categories, MAX_EMBEDDED_VALUES)
        summary = summarize(
            df, (*self.categorical, *self.ordinal), self.numeric, max_embedded
        )
        encodings: list[Encoding] = []
        for name in self.categorical:
            dictionary = summary.dictionaries[name]
            encodings.append(
                TextIndex(name, dictionary, len(dictionary) <= self.max_categories)
            )
        for name in self.numeric:
            if summary.numbers[name].min_distinct > self.max_categories:
                encodings.append(RawNumber(name))
            else:
                distinct_df = df.select(column(name).cast("double")).dropna().distinct()
                distinct_rows = distinct_df.take(self.max_categories + 1)
                encodings.append(
                    self._number_encoding(name, (value for (value,) in distinct_rows))
                )
        for name in self.ordinal:
            dictionary = summary.dictionaries[name]
            if len(dictionary) > self.max_categories:
                encodings.append(RawNumber(name))
            else:
                encodings.append(self._number_encoding(name, map(float, dictionary)))
        return FeatureEncoder(tuple(encodings))

    def _number_encoding(self, name: str, distinct_values: Iterable[float]) -> Encoding:
        sorted_values = tuple(
            sorted(distinct_values, key=lambda value: (value != 0, value))
        )
        if len(sorted_values) > self.max_categories:
            return RawNumber(name)
        return NumberCategories(name, sorted_values)
