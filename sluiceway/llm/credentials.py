"""Detection of leaked credentials, including those whose parts look harmless on their own.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are
always reported. Weak matches, such as a username, short password or URL, are reported only when a
confirming match is nearby in the same scope: a paragraph or a config file section.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sluiceway.llm.batches import iter_row_chunks
from sluiceway.llm.columns import columns_except, fingerprint, integer_divide
from sluiceway.llm.edits import edited
from sluiceway.operators.sparse_joins import sparse_left_join
from sluiceway.scratch import materialize, materialized

MAX_CONFIRMATION_DISTANCE = 200
MASK = "[SECRET]"


class CredentialRule(NamedTuple):
    """A detection rule for one kind of credential part.

    Attributes:
        pattern: A regex matched left to right without overlap. The last group captures the value.
        accepts: A predicate on the value. Failing matches are dropped without trying a shorter one.
        confirmed_by: For a weak rule, the confirming rules. At least one must match nearby.
    """

    name: str
    pattern: str
    accepts: Callable[[str], bool] = bool
    confirmed_by: tuple[str, ...] = ()


def _has_mixed_case_and_digit(value: str) -> bool:
    return all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_PATTERN = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)"
_LOGIN_PATTERN = rf"(?i:user(?:_?name)?|login|(?:user|client|app|account|key)_?s?id){_ASSIGNMENT_PATTERN}([\w@.+-]{{3,}})"
_ENDPOINT_PATTERN = rf"(?i:(?:host|server|endpoint){_ASSIGNMENT_PATTERN}|\b[a-z][a-z0-9+]{{1,14}}://)([\w.:@/%+~-]{{4,}})"

CREDENTIAL_RULES = (
    CredentialRule("assign", _SECRET_PATTERN, lambda value: len(value) >= 12),
    CredentialRule("access", "(AKIA[A-Z0-9]{14,})"),
    CredentialRule("hex", "([0-9a-f]{16,})"),
    CredentialRule(
        "password",
        _SECRET_PATTERN,
        lambda value: 4 <= len(value) < 12,
        ("access", "login", "endpoint"),
    ),
    CredentialRule(
        "token",
        "([A-Za-z0-9+/_-]{30,}={0,2})",
        _has_mixed_case_and_digit,
        ("access", "login"),
    ),
    CredentialRule(
        "login", _LOGIN_PATTERN, confirmed_by=("assign", "hex", "password", "token")
    ),
    CredentialRule(
        "endpoint", _ENDPOINT_PATTERN, confirmed_by=("assign", "access", "password")
    ),
)
STRONG_KINDS = tuple(rule.name for rule in CREDENTIAL_RULES if not rule.confirmed_by)

# A line break before a blank line or a section header such as [production].
_SCOPE_BREAK_PATTERN = r"\n(?=[ \t\r]*\n|\[[\w .-]+\][ \t\r]*\n)"

_CANDIDATE_SCHEMA = pa.schema(
    {"text_key": pa.binary(), "kind": pa.string()}
    | dict.fromkeys(["kind_order", "scope", "start", "value_start", "end"], pa.int32())
)


def scan_credentials(
    docs_df: DataFrame, max_distance: int = MAX_CONFIRMATION_DISTANCE
) -> DataFrame:
    """Add ``findings``: the ``kind``, ``start``, ``value_start`` and ``end`` of each reported match.

    Offsets are zero-based code point indexes with an exclusive end. Findings are sorted by start,
    then by ``CREDENTIAL_RULES`` order; different kinds may overlap. Null or empty text has none.
    A confirming match must be within ``max_distance`` code points and must not overlap.

    Findings are keyed by text hash, so null and duplicate ids need no special handling. Documents
    without findings are not shuffled.
    """
    keyed_df = docs_df.select(
        fingerprint("text").alias("text_key"),
        struct(*columns_except(docs_df, "findings")).alias("row"),
    )
    texts_df = keyed_df.select("text_key", "row.text")
    matches_df = texts_df.mapInArrow(
        _find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
    ).distinct()
    with materialized(matches_df) as candidates_df:
        strong_df = candidates_df.where(col("kind").isin(*STRONG_KINDS))
        reported_df = strong_df.unionByName(
            _confirm_weak_candidates(candidates_df, max_distance)
        )
        finding = struct("start", "kind_order", "kind", "value_start", "end")
        sorted_findings = sort_array(collect_list(finding))
        findings = transform(
            sorted_findings, lambda x: x.dropFields("kind_order")
        ).alias("findings")
        findings_df = materialize(
            reported_df.groupBy("text_key").agg(findings), "findings"
        )

    scanned_df = sparse_left_join(keyed_df, findings_df, "text_key")
    return scanned_df.select("row.*", coalesce("findings", array()).alias("findings"))


def build_masking_edits(findings: Column | str, mask: str = MASK) -> Column:
    """Build edits that mask each finding's value and preserve any preceding key name."""

    def build_edit(finding: Column) -> Column:
        start = finding["value_start"].alias("start")
        end = finding["end"].alias("end")
        return struct(start, end, lit(mask).alias("replacement"))

    return transform(findings, build_edit)


def redact_credentials(
    docs_df: DataFrame, mask: str = MASK, max_distance: int = MAX_CONFIRMATION_DISTANCE
) -> DataFrame:
    """Mask detected credential values in ``text``, preserving all rows and columns."""
    scanned_df = scan_credentials(
        docs_df.select("text", struct("*").alias("doc")), max_distance
    )
    masked_text = edited(col("text"), build_masking_edits("findings", mask))
    return scanned_df.select(
        col("doc").withField("text", masked_text).alias("doc")
    ).select("doc.*")


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefilter with Arrow's regex engine, then locate matches in the few remaining texts in Python."""
    combined_pattern = "|".join(
        dict.fromkeys(rule.pattern for rule in CREDENTIAL_RULES)
    )
    filtered_batches = (
        batch.filter(pc.match_substring_regex(batch["text"], combined_pattern))
        for batch in batches
    )
    for chunk in iter_row_chunks(filtered_batches):
        if rows := [
            (key, *match)
            for key, text in dict(chunk).items()
            for match in _iter_credential_matches(text)
        ]:
            yield pa.record_batch(
                list(zip(*rows, strict=True)), schema=_CANDIDATE_SCHEMA
            )


def _iter_credential_matches(text: str) -> Iterator[tuple]:
    scope_breaks = [match.start() for match in re.finditer(_SCOPE_BREAK_PATTERN, text)]
    for rule_index, rule in enumerate(CREDENTIAL_RULES):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            if rule.accepts(match[match.lastindex]):
                start, value_start, end = match.start(), *match.span(match.lastindex)
                yield rule.name, rule_index, bisect_right(
                    scope_breaks, start
                ), start, value_start, end


def _confirm_weak_candidates(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak candidates that have a confirming match within ``max_distance``.

    This range join is implemented as an equi-join on binned text offsets. Each bin holds few
    matches, so a dump of a million credentials costs no more than a million small files.
    """

    def explode_bins(margin: int) -> Column:
        start = greatest(col("start") - margin, lit(0))
        end = col("end") + margin
        return explode(
            sequence(
                integer_divide(start, max_distance + 1),
                integer_divide(end, max_distance + 1),
            )
        )

    confirming_kinds = coalesce(
        *(
            when(col("kind") == rule.name, lit(list(rule.confirmed_by)))
            for rule in CREDENTIAL_RULES
            if rule.confirmed_by
        )
    )
    weak_df = candidates_df.withColumn("needs", confirming_kinds).where(
        "needs IS NOT NULL"
    )
    join_condition = expr(f"""
        weak.text_key = other.text_key AND weak.scope = other.scope
        AND weak.stretch = other.stretch AND array_contains(weak.needs, other.kind)
        AND greatest(other.start - weak.end, weak.start - other.end) BETWEEN 0 AND {max_distance:d}
    """)
    return (
        weak_df.withColumn("stretch", explode_bins(max_distance))
        .alias("weak")
        .join(
            candidates_df.withColumn("stretch", explode_bins(0)).alias("other"),
            join_condition,
            "left_semi",
        )
        .select(*candidates_df.columns)
        .distinct()
    )
