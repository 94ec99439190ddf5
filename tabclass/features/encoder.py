"""Apply fitted encodings to produce one feature vector per row."""

import operator
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from typing import Protocol

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    unwrap_udt,
    when,
)

from tabclass.features.assembly import vector_metadata
from tabclass.features.encodings import (
    DictionaryEncoding,
    Encoding,
    IndicatorEncoding,
    ScalarEncoding,
    Slot,
    TokenCounts,
)
from tabclass.functions.columns import column
from tabclass.functions.vectors import ENTRIES_TYPE, sparse_vector, active_entries
from tabclass.operators.dictionaries import StoredDictionary, check_policy, with_index
from tabclass.operators.screening import require_columns
from tabclass.serialization import from_json, storable, to_json
from tabclass.sources import files

FEATURES = "features"

# Wider indicator blocks bypass `pyspark.ml` stages, which embed per-slot metadata in every plan.
MAX_NARROW_SLOTS = 1024


@storable
@dataclass(frozen=True)
class FeatureEncoder:
    """Build feature vectors from fitted encodings, applied in slot order.

    `on_invalid` controls how null or unseen values are handled: use each encoding's fallback
    (`keep`), drop the row (`skip`), or fail the job (`error`).
    """

    encodings: tuple[Encoding, ...]
    on_invalid: str = "keep"

    def __post_init__(self) -> None:
        check_policy(self.on_invalid)

    @property
    def sources(self) -> list[str]:
        """The distinct input column names."""
        return list(dict.fromkeys(encoding.source for encoding in self.encodings))

    @property
    def slots(self) -> list[Slot]:
        """The slots of the feature vector, in order."""
        return [slot for encoding in self.encodings for slot in encoding.slots()]

    @property
    def width(self) -> int:
        """The length of the vector."""
        return sum(encoding.n_slots for encoding in self.encodings)

    @property
    def scalar_slots(self) -> dict[int, Slot]:
        """The scalar slots, keyed by vector index. Excludes indicator blocks and token counts."""
        slots, offset = {}, 0
        for encoding in self.encodings:
            if isinstance(encoding, ScalarEncoding):
                slots.update(enumerate(encoding.slots(), offset))
            offset += encoding.n_slots
        return slots

    @property
    def dictionary_sizes(self) -> dict[str, int]:
        """The fitted dictionary size of each dictionary-encoded column."""
        return {
            encoding.source: len(encoding.dictionary)
            for encoding in self.encodings
            if isinstance(encoding, DictionaryEncoding)
        }

    def with_indices(self, df: DataFrame) -> DataFrame:
        """Join the dictionary tables to add any missing index columns."""
        for encoding in filter(_requires_join, self.encodings):
            if encoding.index_column not in df.columns:
                dictionary_df = encoding.dictionary.read(df.sparkSession)
                df = with_index(
                    df, dictionary_df, encoding.source, encoding.index_column
                )
        return df

    def is_known(self, source: str) -> Column:
        """Return whether a column's value was seen during fitting. Call `with_indices` first."""
        return ~next(e for e in self.encodings if e.source == source).is_invalid()

    def transform(self, df: DataFrame, output_col: str = FEATURES) -> DataFrame:
        """Add the feature vector to a batch or streaming DataFrame, sparse when more efficient.

        No shuffle is needed unless a dictionary table is too large to broadcast.
        """
        require_columns(df, self.sources)
        passthrough_cols = [column(name) for name in df.columns if name != output_col]
        df = self._apply_policy(self.with_indices(df))
        input_cols = []
        expressions = []
        one_hot_cols = []
        wide_encodings = {}
        offset = 0
        for i, encoding in enumerate(self.encodings):
            block_col = f"_part_{i}"
            if isinstance(encoding, ScalarEncoding):
                for slot_index, value in enumerate(encoding.values()):
                    input_cols.append(f"{block_col}_{slot_index}")
                    expressions.append(value.cast("double").alias(input_cols[-1]))
            elif isinstance(encoding, TokenCounts):
                input_cols.append(block_col)
                df = encoding.add_counts(df, block_col)
            elif (
                isinstance(encoding, IndicatorEncoding)
                and encoding.n_slots > MAX_NARROW_SLOTS
            ):
                wide_encodings[offset] = encoding
            elif isinstance(encoding, IndicatorEncoding) and encoding.n_slots:
                input_cols.append(block_col)
                one_hot_cols.append(block_col)
                expressions.append(_category_code(encoding, f"{block_col}_code"))
            offset += encoding.n_slots
        df = df.select("*", *expressions)
        if one_hot_cols:
            code_cols = [f"{block_col}_code" for block_col in one_hot_cols]
            df = (
                OneHotEncoder(inputCols=code_cols, outputCols=one_hot_cols)
                .fit(df)
                .transform(df)
            )
        df = VectorAssembler(inputCols=input_cols, outputCol="_vector").transform(df)
        vector = col("_vector")
        if wide_encodings:
            entries = (
                active_entries(unwrap_udt(vector))
                if input_cols
                else array().cast(ENTRIES_TYPE)
            )
            for offset, encoding in wide_encodings.items():
                entries = _insert_indicator_block(entries, offset, encoding)
            vector = sparse_vector(self.width, entries)
        return df.select(
            *passthrough_cols, vector.alias(output_col, metadata=self._metadata())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encodings to a JSON file and copy their dictionary tables alongside it."""

        def copy_dictionary(dictionary: StoredDictionary) -> str:
            suffix = f".dictionaries/{uuid.uuid4().hex}"
            dictionary.read(spark).write.parquet(path + suffix)
            return suffix

        files.write_text(spark, path, to_json(self._with_table_paths(copy_dictionary)))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load an encoder written by `save`, even if its directory has been moved."""
        encoder = from_json(files.read_text(spark, path))
        return encoder._with_table_paths(lambda dictionary: path + dictionary.path)

    def _with_table_paths(
        self, get_path: Callable[[StoredDictionary], str]
    ) -> "FeatureEncoder":
        encodings = list(self.encodings)
        for i, encoding in enumerate(encodings):
            if _requires_join(encoding):
                dictionary = replace(
                    encoding.dictionary, path=get_path(encoding.dictionary)
                )
                encodings[i] = replace(encoding, dictionary=dictionary)
        return replace(self, encodings=tuple(encodings))

    def _apply_policy(self, df: DataFrame) -> DataFrame:
        if self.on_invalid == "keep":
            return df
        if self.on_invalid == "skip":
            return df.filter(
                ~reduce(operator.or_, (e.is_invalid() for e in self.encodings))
            )
        checks = [
            when(
                encoding.is_invalid(), raise_error(f"null or unseen {encoding.source}")
            )
            for encoding in self.encodings
        ]
        return df.filter(coalesce(*checks, lit(True)))

    def _metadata(self) -> dict:
        """Build metadata for scalar slots only, as indicator slots would bloat serialized tasks."""
        attributes = {
            index: _slot_attribute(slot) for index, slot in self.scalar_slots.items()
        }
        return vector_metadata(self.width, attributes)


class FeatureSet(Protocol):
    """A feature specification that can be fitted to produce an encoder."""

    def fit(self, df: DataFrame) -> FeatureEncoder:
        """Fit the encodings using only the rows in `df`."""


def fit_and_save(features: FeatureSet, df: DataFrame, path: str) -> FeatureEncoder:
    """Fit an encoder and save it as JSON for reuse with `FeatureEncoder.load`."""
    encoder = features.fit(df)
    encoder.save(df.sparkSession, path)
    return encoder


def _requires_join(encoding: Encoding) -> bool:
    return isinstance(encoding, DictionaryEncoding) and encoding.is_joined


def _insert_indicator_block(
    entries: Column, offset: int, encoding: IndicatorEncoding
) -> Column:
    """Insert an indicator block into a vector's entries at `offset`, shifting later slots."""

    def shift_entry(entry: Column) -> Column:
        shift = when(entry.slot >= offset, encoding.n_slots).otherwise(0)
        return entry.withField("slot", entry.slot + shift)

    block_entries = array(struct(offset + encoding.hot_slot(), lit(1.0))).cast(
        ENTRIES_TYPE
    )
    return concat(F.transform(entries, shift_entry), block_entries)


def _category_code(encoding: IndicatorEncoding, name: str) -> Column:
    """Build the index column for `OneHotEncoder`. The last category encodes as all zeros.

    Declaring the number of categories in the metadata avoids a scan when fitting that stage.
    """
    width = encoding.n_slots
    metadata = {"ml_attr": {"type": "nominal", "num_vals": width + 1}}
    return coalesce(encoding.hot_slot(), lit(width)).alias(name, metadata=metadata)


def _slot_attribute(slot: Slot) -> dict:
    if slot.n_categories is None:
        return {"type": "numeric", "name": slot.name}
    return {"type": "nominal", "name": slot.name, "num_vals": slot.n_categories}
