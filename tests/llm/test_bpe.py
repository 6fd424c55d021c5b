import hashlib
import random
import struct

import pytest
from pyspark.sql.functions import col, sha1

from sluiceway.llm.bpe import ByteBpe
from sluiceway.llm.queries import bpe_round_trip
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table
from tests.support.frames import count_row_occurrences, create_df, get_physical_plan


def test_corpus_encoding_matches_tiktoken_and_round_trips(
    spark, medium_dir, tiktoken_ids
):
    def build_expected_row(doc):
        ids = tiktoken_ids(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    expected = dict.fromkeys(
        map(build_expected_row, read_table(medium_dir, "documents")), 1
    )
    assert count_row_occurrences(bpe_round_trip(spark, medium_dir)) == expected


def test_encoding_without_word_lookup_table_matches_tiktoken(
    spark, ranks, tiktoken_ids
):
    rng = random.Random(0)
    alphabet = [*"aab  \n\t'sdl1٣.=é日😀\x85\x1c　́", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=60)) for _ in range(200)]
    texts += [
        "".join(rng.choices(letters, k=700))
        for letters in ("ab", "etaoinshr", "=-", "日本語")
    ]
    texts += ["a" * 1001, " " * 5000 + "x"]
    texts.append("\n".join(token.decode(errors="ignore") for token in ranks))
    encoded_df = ByteBpe(ranks).encode(documents(spark, texts), max_table_words=0)
    assert [row.token_ids for row in encoded_df.collect()] == list(
        map(tiktoken_ids, texts)
    )


def test_edge_case_rows_round_trip(odd_docs, no_docs, ranks, tiktoken_ids):
    tokenizer = ByteBpe(ranks)
    rows = tokenizer.decode(tokenizer.encode(odd_docs)).collect()
    unpacked_ids = [list(memoryview(row.packed).cast("I")) for row in rows]
    assert unpacked_ids == [tiktoken_ids(row[1]) for row in EDGE_CASE_ROWS]
    assert all(
        row.decoded == (row.text or "").encode() and row.words == "extra"
        for row in rows
    )
    assert tokenizer.decode(tokenizer.encode(no_docs)).collect() == []


def test_lookup_tables_are_not_copied_per_row_or_printed_in_plan(spark, ranks):
    docs_df = spark.range(3).select(sha1(col("id").cast("string")).alias("text"))
    plan = get_physical_plan(ByteBpe(ranks).encode(docs_df))
    assert "AS tables" not in plan
    assert "Python" not in plan
    assert len(plan) < 100_000


def test_decode_keeps_partial_characters_and_skips_unknown_ids(spark, ranks):
    df = create_df(
        spark, [([ranks[b"\xc3"], None, -1, 10**6],), ([],), (None,)], "ids array<int>"
    )
    decoded_df = ByteBpe(ranks).decode(df.toDF("token_ids"))
    assert [row.decoded for row in decoded_df.collect()] == [b"\xc3", b"", b""]


def test_unicode_alphanumerics_unknown_to_jvm_match_tiktoken(
    spark, ranks, tiktoken_ids
):
    code_points = [
        *range(0x80, 0xD800, 7),
        *range(0xE000, 0x33500, 31),
        0x870,
        0x11F50,
        0x1C89,
    ]
    texts = [f"{chr(cp)}'s 1{chr(cp)}'d a{chr(cp)}" for cp in code_points]
    encoded_df = ByteBpe(ranks).encode(documents(spark, texts), max_table_words=0)
    assert [
        row.text
        for row in encoded_df.collect()
        if row.token_ids != tiktoken_ids(row.text)
    ] == []


@pytest.mark.parametrize(
    "letters", [range(0x61, 0x7B), range(0x4E00, 0x9FA0)], ids=["a-z", "Han"]
)
def test_long_word_encoding_matches_tiktoken(spark, ranks, tiktoken_ids, letters):
    text = "".join(map(chr, random.Random(0).choices(letters, k=30_000)))
    encoded_df = ByteBpe(ranks).encode(documents(spark, [text]))
    assert [row.token_ids for row in encoded_df.collect()] == [tiktoken_ids(text)]
