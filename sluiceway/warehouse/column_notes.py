"""Column annotations used by the loader, stored as JSON in column comments."""

import json
from collections.abc import Iterable
from itertools import count
from typing import Any

from pyspark.sql.types import DataType, StringType, StructField, StructType

_PREFIX = "sluiceway "


def annotated_field(name: str, data_type: DataType, **annotations: Any) -> StructField:
    """Create a nullable field with the annotations stored in its comment."""
    return StructField(
        name, data_type, metadata={"comment": _PREFIX + json.dumps(annotations)}
    )


def get_annotations(field: StructField) -> dict[str, Any]:
    """Return a field's annotations, or an empty dict if sluiceway did not write its comment."""
    comment = field.metadata.get("comment", "")
    return (
        json.loads(comment.removeprefix(_PREFIX)) if comment.startswith(_PREFIX) else {}
    )


def header_names(schema: StructType) -> dict[str, str | None]:
    """Map each staged column to its source header name, or None if no file can populate it."""
    return {
        field.name: get_annotations(field).get("header", field.name) for field in schema
    }


def fields_for_header(names: Iterable[str], schema: StructType) -> list[StructField]:
    """Create new string fields for the given header names.

    Spark does not allow column names that differ only in case. On a collision, the later name gets
    a numeric suffix (``Site_2`` if ``site`` exists) and is annotated with its original spelling.
    """
    used_names = {name.lower() for name in schema.names}
    fields = []
    for name in names:
        field = StructField(name, StringType())
        if name.lower() in used_names:
            unique_name = next(
                f"{name}_{n}"
                for n in count(2)
                if f"{name}_{n}".lower() not in used_names
            )
            field = annotated_field(unique_name, StringType(), header=name)
        used_names.add(field.name.lower())
        fields.append(field)
    return fields
