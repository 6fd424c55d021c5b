"""Byte-level BPE vocabularies in tiktoken's rank file format."""

import base64
import os
import re
import sys
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# GPT-2's pre-tokenizer pattern. Tokens never cross a pre-token boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = dict[bytes, int]


def read_ranks(path: str | Path | None = None) -> Ranks:
    """Read the mapping from token bytes to rank. A token's rank is also its ID.

    ``path`` defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``. The file is read on the driver,
    and the ranks are shipped to the executors with the job.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    lines = (line.split() for line in path.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def expand_unicode_classes(pattern: str, template: str = "[{ranges}]") -> str:
    """Expand the Unicode letter and number classes in ``pattern`` to the ranges tiktoken uses.

    Regex engines use different Unicode versions and would otherwise split recently added scripts
    differently. ``template`` formats each class from its ``name`` and ``ranges``. The target engine
    must support nested character classes.
    """

    def expand_class(match: re.Match) -> str:
        return template.format(name=match[0], ranges=_unicode_class_ranges(match[0]))

    return re.sub(r"\\p\{[LN]\}", expand_class, pattern)


@cache
def _unicode_class_ranges(unicode_class: str) -> str:
    """Return the code point ranges that tiktoken matches for ``unicode_class``.

    An encoder drops text that its pattern does not match, so round-tripping every code point leaves
    only the members of the class.
    """
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoder = tiktoken.Encoding(
        "sieve", pat_str=unicode_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    matched_chars = encoder.decode(encoder.encode_ordinary(all_chars))
    code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
