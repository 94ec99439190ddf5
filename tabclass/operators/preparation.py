"""Preprocess raw string columns. Shared by training and scoring to prevent training-serving skew."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import hour, month
from pyspark.sql.types import StructType

from tabclass.functions.columns import column
from tabclass.functions.parsing import cast_field
from tabclass.operators.screening import Screened, require_columns, screen
from tabclass.serialization import storable

LABEL = "label"
CALENDAR_COLUMNS = ("hour", "month")


@storable
@dataclass(frozen=True)
class ColumnRoles:
    """The role of each raw column. Columns without a role are dropped.

    A prepared row contains any passthrough (`carry`) columns, `label` (in training data), the
    unchanged categorical columns, the numeric columns cast to double, and the `hour` and `month` of
    the time column. `optional` columns, such as an address, come last as strings and may be null.
    """

    key: str
    label: str
    time: str
    categorical: Sequence[str] = ()
    numeric: Sequence[str] = ()
    optional: Sequence[str] = ()

    def __post_init__(self) -> None:
        for role in ("categorical", "numeric", "optional"):
            object.__setattr__(self, role, tuple(getattr(self, role)))
        for names in (
            (
                self.key,
                self.label,
                self.time,
                *self.categorical,
                *self.numeric,
                *self.optional,
            ),
            (self.key, LABEL, *self.predictors),
        ):
            duplicates = sorted({name for name in names if names.count(name) > 1})
            if duplicates:
                raise ValueError(
                    f"{duplicates} would have two roles; rename the column(s)"
                )

    @property
    def predictors(self) -> tuple[str, ...]:
        """Return the predictor column names of a prepared DataFrame."""
        return (*self.categorical, *self.numeric, *CALENDAR_COLUMNS, *self.optional)

    def prepare(
        self, raw_df: DataFrame, *, labelled: bool, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Prepare all rows, setting unparseable values to null."""
        require_columns(raw_df, carry)
        return self._arrange(
            cast_columns(raw_df, self.types(labelled)), labelled, carry
        )

    def screen(
        self, raw_df: DataFrame, *, labelled: bool, carry: Sequence[str] = ()
    ) -> Screened:
        """Prepare valid rows and reject those with a null or unparseable required column."""
        cast_exprs = build_cast_expressions(raw_df, self.types(labelled))
        required_cols = [name for name in cast_exprs if name not in self.optional]
        screened = screen(
            raw_df, {name: column(name) for name in carry} | cast_exprs, required_cols
        )
        return Screened(
            self._arrange(screened.accepted, labelled, carry), screened.rejected
        )

    def types(self, labelled: bool) -> dict[str, str]:
        """Map each raw column to the SQL type required by its role."""
        string_cols = (self.label, *self.categorical) if labelled else self.categorical
        column_types = dict.fromkeys(string_cols, "string") | dict.fromkeys(
            self.numeric, "double"
        )
        return (
            {self.time: "timestamp_ntz"}
            | column_types
            | dict.fromkeys(self.optional, "string")
        )

    def _arrange(
        self, typed_df: DataFrame, labelled: bool, carry: Sequence[str]
    ) -> DataFrame:
        timestamp = column(self.time)
        return typed_df.select(
            *map(column, carry),
            *([column(self.label).alias(LABEL)] if labelled else []),
            *map(column, (*self.categorical, *self.numeric)),
            hour(timestamp).alias("hour"),
            month(timestamp).alias("month"),
            *map(column, self.optional),
        )


def build_cast_expressions(
    df: DataFrame, column_types: Mapping[str, str]
) -> dict[str, Column]:
    """Build an expression for each named column that casts it to the given SQL type."""
    require_columns(df, column_types)
    return {
        name: cast_field(df.schema[name], type_name)
        for name, type_name in column_types.items()
    }


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given SQL types, setting unparseable values to null."""
    return df.withColumns(build_cast_expressions(df, column_types))


def enforce_schema(df: DataFrame, schema: StructType | str) -> Screened:
    """Cast columns to `schema` by name, rejecting rows that violate a `NOT NULL` constraint."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    cast_exprs = build_cast_expressions(
        df, {field.name: field.dataType.simpleString() for field in schema}
    )
    return screen(
        df, cast_exprs, [field.name for field in schema if not field.nullable]
    )


def with_missing_columns(
    df: DataFrame, column_exprs: Mapping[str, Column]
) -> DataFrame:
    """Append the given columns in order, skipping names that already exist (case-sensitive)."""
    existing_cols = set(df.columns)
    return df.select(
        "*",
        *[
            expr.alias(name)
            for name, expr in column_exprs.items()
            if name not in existing_cols
        ],
    )
