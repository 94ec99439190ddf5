"""JSON serialization for the small frozen dataclasses that make up a saved model."""

import dataclasses
import json
from typing import Any

_TYPE_FIELD = "@type"
_TYPE_REGISTRY: dict[str, type] = {}


def storable(cls: type) -> type:
    """Register a dataclass for serialization. Only registered classes can be deserialized."""
    _TYPE_REGISTRY[cls.__name__] = cls
    return cls


def to_json(value: Any) -> str:
    """Serialize plain values and storable dataclasses to deterministic JSON."""
    return json.dumps(value, default=_to_record, indent=2, sort_keys=True)


def from_json(text: str) -> Any:
    """Deserialize the output of `to_json`. List-valued dataclass fields become tuples."""
    return json.loads(text, object_hook=_from_record)


def _to_record(value: Any) -> dict:
    type_name = type(value).__name__
    if _TYPE_REGISTRY.get(type_name) is not type(value):
        raise TypeError(f"{type_name} is not marked as storable")
    fields = {
        field.name: getattr(value, field.name) for field in dataclasses.fields(value)
    }
    return {_TYPE_FIELD: type_name, **fields}


def _from_record(record: dict) -> Any:
    type_name = record.pop(_TYPE_FIELD, None)
    if type_name is None:
        return record
    if type_name not in _TYPE_REGISTRY:
        raise ValueError(f"cannot load a value of the unknown type {type_name!r}")
    fields = {
        key: tuple(item) if isinstance(item, list) else item
        for key, item in record.items()
    }
    return _TYPE_REGISTRY[type_name](**fields)
