"""Token counts that follow edits without encoding a whole text again.

A text is cut into leaves of whole pre-tokens, and a segment tree sums their code points and tokens.
The tree is a column, to be stored with the documents. After an edit, only the leaves that it
touches are encoded again, and the sums above them are corrected.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, get, length, lit, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from sluiceway.llm.batches import iter_row_chunks
from sluiceway.llm.columns import null_to_empty, with_fields
from sluiceway.llm.edits import Edit, in_order, splice
from sluiceway.llm.vocabulary import SPLIT_PATTERN, Ranks, expand_unicode_classes

LEAF_CHARS = 256

# Where white space follows anything else, a pre-token ends whatever stands further left or right.
_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")
_MAX_LEAF_GROWTH = 4
# The pattern matcher in tiktoken runs out of stack on very long runs of white space.
_LONG_LEAF_CHARS = 50_000

_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_UPDATE_TYPE = pa.struct(
    {"text": pa.string(), "token_tree": _TREE_TYPE, "reencoded_chars": pa.int64()}
)


def count_tokens(
    docs: DataFrame, ranks: Ranks, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add ``n_tokens`` of each whole text, 0 if it is null or empty, and its ``token_tree``."""

    @arrow_udf(from_arrow_type(_TREE_TYPE))
    def token_tree(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(ranks, leaf_chars)
        for texts in batches:
            yield pa.array(
                [vars(counter.tree(text.as_py() or "")) for text in texts], _TREE_TYPE
            )

    return _with_token_count(
        with_fields(docs, struct(token_tree("text").alias("token_tree")))
    )


def recount_tokens(
    counted: DataFrame, edits: Column, ranks: Ranks, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply ``edits`` to documents from :func:`count_tokens`, or from an earlier call of this.

    ``text``, ``token_tree`` and ``n_tokens`` are brought up to date, and ``reencoded_chars`` tells
    how much had to be encoded for that. :func:`sluiceway.llm.edits.in_order` says how odd edits are
    read. A tree that is missing, or was made for a text of another length, is built anew. Other
    rows with no or null edits stay as they are, and their texts are not sent to Python.
    """

    @arrow_udf(from_arrow_type(_UPDATE_TYPE))
    def update(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(ranks, leaf_chars)
        for work in batches:
            rows = (
                row
                for chunk in iter_row_chunks([pa.record_batch({"": work})])
                for (row,) in chunk
            )
            yield pa.array([row and counter.edit(**row) for row in rows], _UPDATE_TYPE)

    fits_text = get("token_tree.chars", 1).eqNullSafe(length(null_to_empty("text")))
    outdated = (F.size(edits) > 0) | ~fits_text
    work = when(outdated, struct("text", "token_tree", edits.alias("edits")))
    unchanged = struct(
        "text", "token_tree", lit(0).cast("long").alias("reencoded_chars")
    )
    return _with_token_count(
        with_fields(counted, when(outdated, update(work)).otherwise(unchanged))
    )


def _with_token_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", col("token_tree.tokens")[1].cast("long"))


@dataclass
class _SegmentTree:
    """Node 1 is the root, the children of node n are 2n and 2n + 1, and the leaves come last."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> Self:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * width + leaves + [(0, 0)] * (width - len(leaves))
        tree = cls(*map(list, zip(*nodes, strict=True)))
        for node in range(width - 1, 0, -1):
            tree._sum_children(node)
        return tree

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def locate(self, position: int) -> tuple[int, int, int]:
        """The leaf that holds a position, or is nearest to it, with the leaf's start and end."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node - self.width, start, start + self.chars[node]

    def replace(self, slots: range, leaves: list[tuple[int, int]]) -> Self:
        """Put new leaves in the place of others. If they do not fit, a wider tree is returned."""
        if len(leaves) > len(slots):
            old = list(
                zip(self.chars[self.width :], self.tokens[self.width :], strict=True)
            )
            later = [leaf for leaf in old[slots.stop :] if any(leaf)]
            return self.over(old[: slots.start] + leaves + later)
        for slot, leaf in zip(
            slots, leaves + [(0, 0)] * (len(slots) - len(leaves)), strict=True
        ):
            node = self.width + slot
            self.chars[node], self.tokens[node] = leaf
            while node := node // 2:
                self._sum_children(node)
        return self

    def _sum_children(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


@dataclass
class _EditRegion:
    """Adjacent leaves, the part of the text that they hold, and the edits within it."""

    slots: range
    start: int
    end: int
    edits: list[Edit]


def _find_affected_regions(tree: _SegmentTree, edits: list[Edit]) -> list[_EditRegion]:
    """An edit also touches the code point on each side, so the regions' outer boundaries hold."""
    regions: list[_EditRegion] = []
    for edit in edits:
        first, start, _ = tree.locate(edit.start - 1)
        last, _, end = tree.locate(edit.end)
        if not regions or first >= regions[-1].slots.stop:
            regions.append(_EditRegion(range(first, first), start, start, []))
        region = regions[-1]
        region.slots, region.end = range(region.slots.start, last + 1), end
        region.edits.append(edit)
    return regions


class _TokenCounter:
    """Builds and updates trees within one task."""

    def __init__(self, ranks: Ranks, leaf_chars: int) -> None:
        self._leaf_chars = leaf_chars
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def tree(self, text: str) -> _SegmentTree:
        return _SegmentTree.over(self._leaves(text, self._leaf_chars))

    def edit(
        self, text: str | None, token_tree: dict | None, edits: list[dict] | None
    ) -> tuple:
        given, text, reencoded = text, text or "", 0
        if token_tree and token_tree["chars"][1] == len(text):
            tree = _SegmentTree(**token_tree)
        else:
            tree, reencoded = self.tree(text), len(text)

        ordered = in_order(edits, len(text))
        # From the right, so that added leaves do not move the slots of the regions still to come.
        for region in reversed(_find_affected_regions(tree, ordered)):
            changed = splice(text, region.edits, region.start, region.end)
            size = max(-(-len(changed) // len(region.slots)), self._leaf_chars)
            fits = size <= _MAX_LEAF_GROWTH * self._leaf_chars
            leaves = self._leaves(changed, size if fits else self._leaf_chars)
            tree = tree.replace(region.slots, leaves)
            reencoded += len(changed)
        return splice(text, ordered) if edits else given, vars(tree), reencoded

    def _leaves(self, text: str, least_chars: int) -> list[tuple[int, int]]:
        leaves, start = [], 0
        while start < len(text):
            boundary = _BOUNDARY.search(text, start + least_chars)
            end = boundary.start() if boundary else len(text)
            leaves.append((end - start, self._count(text[start:end])))
            start = end
        return leaves

    def _count(self, leaf: str) -> int:
        if len(leaf) < _LONG_LEAF_CHARS:
            return len(self._encoding.encode_ordinary(leaf))
        pre_tokens = regex.findall(
            expand_unicode_classes(SPLIT_PATTERN), leaf, regex.VERSION1
        )
        return sum(
            len(self._encoding._encode_single_piece(piece)) for piece in pre_tokens
        )
