"""Assemble numeric and vector columns into a single vector."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame

from tabclass.functions.vectors import slot_attributes
from tabclass.operators.dictionaries import check_policy


def assemble(
    df: DataFrame, input_cols: Sequence[str], output_col: str, on_invalid: str = "error"
) -> DataFrame:
    """Concatenate the numeric and vector `input_cols`, in order, into a new vector column.

    Slot names are preserved at any nesting depth. `on_invalid` controls how null inputs are
    handled: fail the job (`error`), drop the row (`skip`), or substitute NaN (`keep`).
    """
    check_policy(on_invalid)
    attributes = []
    for name in input_cols:
        if isinstance(df.schema[name].dataType, VectorUDT):
            attributes += slot_attributes(df, name)
        else:
            attributes.append({"type": "numeric", "name": name})
    assembler = VectorAssembler(
        inputCols=list(input_cols), outputCol=output_col, handleInvalid=on_invalid
    )
    metadata = vector_metadata(len(attributes), dict(enumerate(attributes)))
    return assembler.transform(df).withMetadata(output_col, metadata)


def vector_metadata(width: int, attributes: dict[int, dict]) -> dict:
    """Build `pyspark.ml` vector metadata from the attributes of some or all slots."""
    attrs_by_type: dict[str, list[dict]] = {}
    for index, attribute in attributes.items():
        fields = {key: value for key, value in attribute.items() if key != "type"}
        attrs_by_type.setdefault(attribute["type"], []).append({**fields, "idx": index})
    return {"ml_attr": {"num_attrs": width, "attrs": attrs_by_type}}
