"""Declare features by semantic type so the library can choose their encodings."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, unix_millis
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tabclass.functions.columns import column
from tabclass.functions.geo import geo_point
from tabclass.functions.parsing import (
    STANDARD_FORMAT,
    parse_epoch_millis,
    cast_field,
    parse_standard_timestamp,
)
from tabclass.functions.times import epoch_millis
from tabclass.operators.preparation import LABEL
from tabclass.operators.screening import REASON, Screened, require_columns
from tabclass.serialization import storable

# Column metadata keys that expose a feature's type and role to downstream stages.
TYPE_KEY = "semantic_type"
ROLE_KEY = "role"


class SemanticType(StrEnum):
    """The kind of data a feature represents. All types are nullable."""

    DATE_TIME = "date_time"
    PICK_LIST = "pick_list"
    GEOLOCATION = "geolocation"
    TEXT = "text"


class Role(StrEnum):
    """Whether a feature is a model input or the prediction target."""

    PREDICTOR = "predictor"
    RESPONSE = "response"


@storable
@dataclass(frozen=True)
class Feature:
    """A named feature, read directly from raw `columns` or derived with a SQL `expression`."""

    name: str
    semantic_type: str
    columns: tuple[str, ...]
    role: str = Role.PREDICTOR
    expression: str | None = None
    time_formats: tuple[str, ...] = (STANDARD_FORMAT,)

    def derived_by(self, expression: str, *columns: str) -> "Feature":
        """Return a copy of this feature derived from a Spark SQL expression over raw `columns`.

        The expression is saved with the model and re-evaluated at scoring time.
        """
        if self.semantic_type == SemanticType.GEOLOCATION:
            raise ValueError(
                "a geolocation takes two columns and cannot be one expression"
            )
        return replace(self, expression=expression, columns=columns or self.columns)


def date_time(
    source: str, name: str | None = None, formats: Sequence[str] = (STANDARD_FORMAT,)
) -> Feature:
    """Declare a datetime feature, stored as epoch milliseconds.

    The source can be a timestamp, a date, epoch milliseconds, or a string parsed with the first
    exact match in `formats`. Values without a time zone are treated as UTC.
    """
    return Feature(
        name or source, SemanticType.DATE_TIME, (source,), time_formats=tuple(formats)
    )


def pick_list(source: str, name: str | None = None) -> Feature:
    """Declare a categorical feature whose values are compared by exact string match."""
    return Feature(name or source, SemanticType.PICK_LIST, (source,))


def geolocation(latitude: str, longitude: str, name: str = "position") -> Feature:
    """Declare a geolocation in degrees, null unless both coordinates parse and are in range."""
    return Feature(name, SemanticType.GEOLOCATION, (latitude, longitude))


def free_text(source: str, name: str | None = None) -> Feature:
    """Declare a free-text feature for tokenization."""
    return Feature(name or source, SemanticType.TEXT, (source,))


def response(source: str) -> Feature:
    """Declare the target class, which is extracted as the `label` column."""
    return Feature(LABEL, SemanticType.PICK_LIST, (source,), Role.RESPONSE)


def extract_features(
    df: DataFrame, features: Sequence[Feature], carry: Sequence[str] = ()
) -> DataFrame:
    """Select the `carry` columns and one typed column per feature, with type and role metadata."""
    require_columns(df, carry)
    df, features = _with_derived_columns(df, features)
    parsed_cols, feature_cols = [], []

    def add_parsed_column(value: Column) -> Column:
        parsed_cols.append(value.alias(f"_parsed_{len(parsed_cols)}"))
        return col(f"_parsed_{len(parsed_cols) - 1}")

    for feature in features:
        sources = [column(name) for name in feature.columns]
        match SemanticType(feature.semantic_type), df.schema[
            feature.columns[0]
        ].dataType:
            case SemanticType.GEOLOCATION, _:
                coordinates = [
                    cast_field(df.schema[name], "double") for name in feature.columns
                ]
                value = geo_point(*map(add_parsed_column, coordinates))
            case SemanticType.DATE_TIME, StringType() if feature.time_formats == (
                STANDARD_FORMAT,
            ):
                value = epoch_millis(
                    add_parsed_column(parse_standard_timestamp(sources[0]))
                )
            case SemanticType.DATE_TIME, StringType():
                parse_exprs = [
                    parse_epoch_millis(sources[0], fmt) for fmt in feature.time_formats
                ]
                value = add_parsed_column(coalesce(*parse_exprs))
            case SemanticType.DATE_TIME, TimestampNTZType() | DateType():
                value = epoch_millis(sources[0].cast("timestamp_ntz"))
            case SemanticType.DATE_TIME, TimestampType():
                value = unix_millis(sources[0])
            case SemanticType.DATE_TIME, LongType():
                value = sources[0]
            case SemanticType.DATE_TIME, data_type:
                raise ValueError(
                    f"{feature.name!r} cannot be read from {data_type.simpleString()}"
                )
            case _:
                value = sources[0].cast("string")
        metadata = {TYPE_KEY: feature.semantic_type, ROLE_KEY: feature.role}
        feature_cols.append(value.alias(feature.name, metadata=metadata))
    return df.select("*", *parsed_cols).select(*map(column, carry), *feature_cols)


def count_unparsed_times(df: DataFrame, features: Sequence[Feature]) -> dict[str, int]:
    """Count the non-null values of each datetime feature that match none of its formats."""
    time_features = [
        feature
        for feature in features
        if feature.semantic_type == SemanticType.DATE_TIME
    ]
    if not time_features:
        return {}
    df, time_features = _with_derived_columns(df, time_features)
    raw_cols = {
        f"_given_{i}": column(feature.columns[0])
        for i, feature in enumerate(time_features)
    }
    extracted_df = extract_features(
        df.withColumns(raw_cols), time_features, list(raw_cols)
    )
    unparsed_counts = [
        (count(source) - count(column(feature.name))).alias(feature.name)
        for source, feature in zip(raw_cols, time_features, strict=True)
    ]
    return extracted_df.agg(*unparsed_counts).first().asDict()


def _with_derived_columns(
    df: DataFrame, features: Sequence[Feature]
) -> tuple[DataFrame, list[Feature]]:
    """Return `df` with a column per expression, and the features updated to read those columns."""
    require_columns(df, [name for feature in features for name in feature.columns])
    derived_cols, resolved_features = {}, []
    for feature in features:
        if feature.expression is not None:
            name, value = f"_derived_{len(derived_cols)}", expr(feature.expression)
            try:
                # Resolve the expression against only its declared columns to prevent label leakage.
                df.select(*map(column, feature.columns)).select(value)
            except AnalysisException as error:
                message = (
                    f"{feature.name!r} cannot be derived from {list(feature.columns)}"
                )
                raise ValueError(f"{message}: {error.getMessage()}") from error
            derived_cols[name], feature = value, replace(
                feature, columns=(name,), expression=None
            )
        resolved_features.append(feature)
    return df.withColumns(derived_cols), resolved_features


@storable
@dataclass(frozen=True)
class FeatureSchema:
    """A table's key column, predictors and single response."""

    key: str
    features: tuple[Feature, ...]

    def __post_init__(self) -> None:
        n_responses = len(self.features) - len(self.predictors)
        if n_responses != 1:
            raise ValueError(f"declare exactly one response, not {n_responses}")
        if not self.predictors:
            raise ValueError("declare at least one predictor")
        names = [self.key, *(feature.name for feature in self.features)]
        if len(set(names)) < len(names):
            raise ValueError(f"the key and the features need distinct names: {names}")
        leaking = [
            p.name
            for p in self.predictors
            if set(p.columns) & set(self.response.columns)
        ]
        if leaking:
            raise ValueError(f"the predictors {leaking} read the response column")

    @property
    def predictors(self) -> tuple[Feature, ...]:
        """The input features, in declaration order."""
        return tuple(
            feature for feature in self.features if feature.role == Role.PREDICTOR
        )

    @property
    def response(self) -> Feature:
        """The feature to predict."""
        return next(
            feature for feature in self.features if feature.role == Role.RESPONSE
        )

    def prepare(
        self, df: DataFrame, *, labelled: bool, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Extract the predictors of every row, and the response if the table is `labelled`."""
        return extract_features(
            df, self.features if labelled else self.predictors, carry
        )

    def screen(
        self, df: DataFrame, *, labelled: bool, carry: Sequence[str] = ()
    ) -> Screened:
        """Run `prepare` without rejecting rows, since every semantic type can encode nulls."""
        empty_df = df.filter(lit(False)).withColumn(REASON, lit(""))
        return Screened(self.prepare(df, labelled=labelled, carry=carry), empty_df)
