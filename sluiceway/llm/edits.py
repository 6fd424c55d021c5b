"""Text edits that replace the code points in ``[start, end)`` with a ``replacement`` string.

All offsets refer to the original text. Edits may be given in any order.
"""

from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, size, when

EDITS_TYPE = "array<struct<start: int, end: int, replacement: string>>"


class Edit(NamedTuple):
    """A span replacement: an insertion if ``start == end``, a deletion if the replacement is empty."""

    start: int
    end: int
    replacement: str


def edited(text: Column, edits: Column) -> Column:
    """Apply edits to a text column. Texts without edits, including nulls, stay unchanged in the JVM."""

    @arrow_udf("string")
    def apply_edits(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        pairs = zip(
            texts.fill_null("").to_pylist(), edit_lists.to_pylist(), strict=True
        )
        return pa.array(
            [splice(doc, in_order(doc_edits, len(doc))) for doc, doc_edits in pairs],
            pa.string(),
        )

    has_edits = size(edits) > 0
    return when(has_edits, apply_edits(when(has_edits, text), edits)).otherwise(text)


def in_order(
    edits: Iterable[Mapping[str, Any] | None] | None, text_length: int
) -> list[Edit]:
    """Normalize edits into a sorted, non-overlapping list within the bounds of the text.

    Offsets are clamped to the text, and ``end`` is clamped to at least ``start``. Edits with a null
    offset are ignored, and a null replacement is treated as empty. Overlapping edits are merged,
    keeping the first edit's replacement.
    """
    clamped_edits = []
    for edit in edits or ():
        if edit and edit["start"] is not None and edit["end"] is not None:
            start = min(max(edit["start"], 0), text_length)
            end = min(max(edit["end"], start), text_length)
            clamped_edits.append(Edit(start, end, edit["replacement"] or ""))

    merged_edits: list[Edit] = []
    for edit in sorted(clamped_edits, key=lambda edit: (edit.start, edit.end)):
        if merged_edits and edit.start < merged_edits[-1].end:
            merged_edits[-1] = merged_edits[-1]._replace(
                end=max(edit.end, merged_edits[-1].end)
            )
        else:
            merged_edits.append(edit)
    return merged_edits


def splice(
    text: str, edits: Iterable[Edit], start: int = 0, end: int | None = None
) -> str:
    """Apply edits to ``text[start:end]``. They must be in range and normalized by :func:`in_order`."""
    parts = []
    for edit in edits:
        parts += text[start : edit.start], edit.replacement
        start = edit.end
    return "".join([*parts, text[start:end]])
