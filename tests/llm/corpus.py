"""Small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.frames import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

CLASHING_NAMES = (
    *(
        "row",
        "doc",
        "hash",
        "point",
        "slice",
        "Shard",
        "slot",
        "size",
        "bytes",
        "content",
        "place",
    ),
    *(
        "score",
        "label",
        "KEPT",
        "n_words",
        "words",
        "known",
        "text_key",
        "component_size",
        "node",
    ),
    *("findings", "token_ids", "token_tree", "n_tokens", "_word", "a.b"),
)


def generate_text(seed, num_words):
    """Generate ``num_words`` words, twelve per line. Different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllables = ["an", "er", "th", "on", "é", "st", "ing", "ou"]
    words = ["".join(rng.choices(syllables, k=3)) for _ in range(num_words)]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n\x0b\x0c\r", "en", "a", 6),
    (4, generate_text(4, 30), "en", "a", 200),
    (4, generate_text(4, 30), "en", "a", 200),
    (4, generate_text(5, 30), "de", "b", 200),
    (None, generate_text(4, 30), "en", None, 200),
    (None, generate_text(6, 20), None, "b", -1),
    (5, generate_text(7, 30_000), "en", "é", 200_000),
    (6, "x" * 100_000, "en", "", 100_000),
    (7, "ÉCOLE\xa0naïve 😀 日本語\x00\x1f it's", "fr", "😀", 25),
    (-8, "one", "en", "a", 3),
    (2**62, "ONE ", "en", "a", 4),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id long, text string").coalesce(2)


def read_table(snapshot_dir, name):
    return pq.read_table(Path(snapshot_dir, f"{name}.parquet")).to_pylist()
