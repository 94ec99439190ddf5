"""Fitted single-column encodings.

An encoding holds its fitted parameters and the SQL expression that applies them. It is serialized
as JSON and supports both batch and streaming DataFrames. Only large dictionaries require a join.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, nullif, when

from tabclass.functions.columns import column, index_in, literal_array
from tabclass.functions.times import CYCLE_PERIODS, cyclic_coordinates
from tabclass.operators.dictionaries import Dictionary, StoredDictionary
from tabclass.serialization import storable

MISSING = "missing"


@dataclass(frozen=True)
class Slot:
    """One element of a feature vector. A categorical slot holds an index below `n_categories`."""

    source_column: str
    source_value: str | None = None
    n_categories: int | None = None

    @property
    def name(self) -> str:
        """The display name used in reports, such as `x` or `hour=23`."""
        if self.source_value is None:
            return self.source_column
        return f"{self.source_column}={self.source_value}"


@dataclass(frozen=True)
class Encoding(ABC):
    """Base class for encoding the `source` column into a contiguous range of slots."""

    source: str

    @abstractmethod
    def slots(self) -> list[Slot]:
        """Return the output slots of this encoding."""

    @property
    def n_slots(self) -> int:
        """The number of slots."""
        return len(self.slots())

    def is_invalid(self) -> Column:
        """Return whether the `skip` and `error` policies reject the value."""
        return lit(False)


class ScalarEncoding(Encoding):
    """An encoding that computes each slot with a column expression."""

    @abstractmethod
    def values(self) -> list[Column]:
        """Return one numeric expression per slot."""


class IndicatorEncoding(Encoding):
    """An encoding that sets at most one slot to 1."""

    @abstractmethod
    def hot_slot(self) -> Column:
        """Return the index of the active slot within this encoding, or null if there is none."""


@storable
@dataclass(frozen=True)
class RawNumber(ScalarEncoding):
    """Pass a numeric column through unchanged."""

    def slots(self) -> list[Slot]:
        return [Slot(self.source)]

    def values(self) -> list[Column]:
        return [column(self.source)]

    def is_invalid(self) -> Column:
        return column(self.source).isNull()


@storable
@dataclass(frozen=True)
class ScaledNumber(RawNumber):
    """Scale the fitted range to [0, 1] without clipping. A constant column becomes 0.5."""

    low: float | None
    high: float | None

    def values(self) -> list[Column]:
        if self.low == self.high:
            return [lit(0.5)]
        # Halving preserves the ratio and prevents overflow when the bounds are extreme.
        factor = 0.5 if math.isinf(self.high - self.low) else 1.0
        low, high = self.low * factor, self.high * factor
        return [(column(self.source) * factor - low) / (high - low)]


@storable
@dataclass(frozen=True)
class NumberCategories(ScalarEncoding):
    """Encode a value as its index in the fitted `numbers`. Unseen values map to `len(numbers)`."""

    numbers: tuple[float, ...]

    def slots(self) -> list[Slot]:
        return [Slot(self.source, n_categories=len(self.numbers))]

    def values(self) -> list[Column]:
        return [coalesce(self._index(), lit(len(self.numbers)))]

    def is_invalid(self) -> Column:
        return self._index().isNull()

    def _index(self) -> Column:
        return index_in(
            literal_array(self.numbers, "double"), column(self.source).cast("double")
        )


@dataclass(frozen=True)
class DictionaryEncoding(Encoding):
    """Base class for encoding strings by their index in a fitted `dictionary`."""

    dictionary: Dictionary

    @property
    def is_joined(self) -> bool:
        """Whether the dictionary is a table that must first be joined to add `index_column`."""
        return isinstance(self.dictionary, StoredDictionary)

    @property
    def index_column(self) -> str:
        """The name of the index column added by `FeatureEncoder.with_indices`."""
        return f"_index_of_{self.source}"

    def is_invalid(self) -> Column:
        return self._index().isNull()

    def _index(self) -> Column:
        if self.is_joined:
            return column(self.index_column).cast("int")
        text = column(self.source).cast("string")
        return index_in(literal_array(self.dictionary, "string"), text)


@storable
@dataclass(frozen=True)
class TextIndex(DictionaryEncoding, ScalarEncoding):
    """Encode a string as its dictionary index. Null and unseen values map to `len(dictionary)`."""

    categorical: bool = True

    def slots(self) -> list[Slot]:
        return [
            Slot(
                self.source,
                n_categories=len(self.dictionary) if self.categorical else None,
            )
        ]

    def values(self) -> list[Column]:
        return [coalesce(self._index(), lit(len(self.dictionary)))]


@storable
@dataclass(frozen=True)
class TextIndicators(DictionaryEncoding, IndicatorEncoding):
    """One-hot encode strings with one slot per dictionary value.

    Nulls, unseen values and, with `drop_last`, the last category encode as all zeros. Slots backed
    by a dictionary table are named by index; use `slot_table` to look up their values.
    """

    drop_last: bool = True

    @property
    def n_slots(self) -> int:
        return max(len(self.dictionary) - self.drop_last, 0)

    def slots(self) -> list[Slot]:
        if self.is_joined:
            return [Slot(self.source, f"#{index}") for index in range(self.n_slots)]
        return [Slot(self.source, value) for value in self.dictionary[: self.n_slots]]

    def hot_slot(self) -> Column:
        return nullif(self._index(), lit(self.n_slots))


@storable
@dataclass(frozen=True)
class PickList(DictionaryEncoding, IndicatorEncoding):
    """One-hot encode dictionary values, followed by an out-of-vocabulary slot and a null slot."""

    def slots(self) -> list[Slot]:
        return [
            Slot(self.source, value)
            for value in (*self.dictionary, "(other)", "(null)")
        ]

    def hot_slot(self) -> Column:
        other_slot = len(self.dictionary)
        fallback_slot = when(column(self.source).isNull(), other_slot + 1).otherwise(
            other_slot
        )
        return coalesce(self._index(), fallback_slot)

    def is_invalid(self) -> Column:
        return lit(False)


@storable
@dataclass(frozen=True)
class NumberIndicators(IndicatorEncoding):
    """One-hot encode integers in [0, `width`). The fitted maximum, `width`, maps to all zeros."""

    width: int

    def slots(self) -> list[Slot]:
        return [Slot(self.source, str(value)) for value in range(self.width)]

    def hot_slot(self) -> Column:
        value = column(self.source)
        return when(value.between(0, self.width - 1), value.cast("int"))

    def is_invalid(self) -> Column:
        return ~coalesce(column(self.source).between(0, self.width), lit(False))


@storable
@dataclass(frozen=True)
class MissingFlag(ScalarEncoding):
    """Encode null as 1 and any other value as 0."""

    def slots(self) -> list[Slot]:
        return [Slot(self.source, MISSING)]

    def values(self) -> list[Column]:
        return [column(self.source).isNull().cast("int")]


@storable
@dataclass(frozen=True)
class CyclicTime(ScalarEncoding):
    """Encode epoch milliseconds as the sine and cosine of the hour, weekday, day and month."""

    def slots(self) -> list[Slot]:
        names = [
            f"{cycle}_{func}" for cycle in CYCLE_PERIODS for func in ("sin", "cos")
        ]
        return [Slot(self.source, name) for name in names]

    def values(self) -> list[Column]:
        coordinates = cyclic_coordinates(column(self.source))
        return [coordinates[slot.source_value] for slot in self.slots()]


@storable
@dataclass(frozen=True)
class FilledPosition(ScalarEncoding):
    """Encode a point as latitude and longitude, imputing nulls with the fitted centre."""

    latitude: float
    longitude: float

    def slots(self) -> list[Slot]:
        return [Slot(self.source, "latitude"), Slot(self.source, "longitude")]

    def values(self) -> list[Column]:
        point = column(self.source)
        return [
            coalesce(point["latitude"], lit(self.latitude)),
            coalesce(point["longitude"], lit(self.longitude)),
        ]


@storable
@dataclass(frozen=True)
class TokenCounts(Encoding):
    """Encode text as counts of lowercase alphanumeric tokens, hashed into `width` slots.

    Feature hashing needs no vocabulary, so there is no fitting or state that grows with the data.
    """

    width: int = 512

    def slots(self) -> list[Slot]:
        return [Slot(self.source, f"hash_{bucket}") for bucket in range(self.width)]

    def add_counts(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the token counts as a sparse vector column. Null text yields a zero vector."""
        text_col = f"{output_col}_text"
        tokens_col = f"{output_col}_tokens"
        tokenizer = RegexTokenizer(
            inputCol=text_col,
            outputCol=tokens_col,
            pattern=r"[\p{L}\p{N}]+",
            gaps=False,
        )
        hashing_tf = HashingTF(
            inputCol=tokens_col, outputCol=output_col, numFeatures=self.width
        )
        filled_df = df.withColumn(text_col, coalesce(column(self.source), lit("")))
        return hashing_tf.transform(tokenizer.transform(filled_df)).drop(
            text_col, tokens_col
        )
