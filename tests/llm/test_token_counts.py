import random

from pyspark.sql.functions import array, col, lit, struct

from sluiceway.llm.credentials import redact_credentials
from sluiceway.llm.edits import EDITS_TYPE
from sluiceway.llm.queries import token_counts_after_masking
from sluiceway.llm.token_counts import count_tokens, recount_tokens
from sluiceway.sources.snapshot import Snapshot
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.frames import count_row_occurrences, create_df


def make_single_edit(start, end, replacement):
    return array(struct(*map(lit, (start, end, replacement)))).cast(EDITS_TYPE)


def test_counts_tokens_before_and_after_masking(spark, medium_dir, tiktoken_ids):
    docs = Snapshot(spark, medium_dir).table("documents").select("doc_id", "text")
    before = dict(docs.collect())
    after = dict(redact_credentials(docs).collect())
    assert before != after
    counted = token_counts_after_masking(spark, medium_dir)
    assert count_row_occurrences(counted, "doc_id", "n_tokens", "n_tokens_after") == {
        (key, len(tiktoken_ids(before[key])), len(tiktoken_ids(after[key]))): 1
        for key in before
    }


def test_persisted_trees_stay_correct_across_random_edits(
    spark, ranks, tiktoken_ids, tmp_path
):
    rng = random.Random(0)

    def generate_snippet(length_limit):
        return "".join(
            rng.choices("the  \n'lls1.é😀\xa0", k=rng.randrange(length_limit))
        )

    def generate_edits(text):
        offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randrange(4)))
        spans = zip(offsets[::2], offsets[1::2], strict=True)
        return [(*span, generate_snippet(rng.choice([2, 4, 90]))) for span in spans]

    texts = [generate_snippet(120) for _ in range(300)]
    counted = count_tokens(documents(spark, texts), ranks, leaf_chars=3)
    for iteration in range(3):
        edits = list(map(generate_edits, texts))
        for key, doc_edits in enumerate(edits):
            for start, end, replacement in reversed(doc_edits):
                texts[key] = texts[key][:start] + replacement + texts[key][end:]
        counted.write.parquet(str(tmp_path / str(iteration)))
        edits_df = create_df(
            spark, enumerate(edits), f"doc_id long, edits {EDITS_TYPE}"
        )
        stored = spark.read.parquet(str(tmp_path / str(iteration))).join(
            edits_df, "doc_id"
        )
        counted = recount_tokens(stored, col("edits"), ranks, leaf_chars=3).drop(
            "edits"
        )
    expected = {
        (key, text, len(tiktoken_ids(text))): 1 for key, text in enumerate(texts)
    }
    assert count_row_occurrences(counted, "doc_id", "text", "n_tokens") == expected


def test_small_edit_to_long_text_reencodes_few_characters(spark, ranks, tiktoken_ids):
    counted = count_tokens(documents(spark, [generate_text(0, 30_000)]), ranks)
    (row,) = recount_tokens(
        counted, make_single_edit(90_000, 90_004, "'s new"), ranks
    ).collect()
    assert row.n_tokens == len(tiktoken_ids(row.text))
    assert row.reencoded_chars < 600


def test_recount_handles_malformed_edits_and_stale_trees(spark, ranks, tiktoken_ids):
    cases = [
        ("one two", None, "one two"),
        (None, [], None),
        (None, [(0, 5, "new")], "new"),
        ("one two", [None, (None, 2, "x"), (4, 99, None), (-3, 1, "O")], "One "),
        ("one two", [(2, 5, "b"), (1, 3, "a"), (6, 2, "c")], "oawco"),
    ]
    docs = create_df(
        spark, cases, f"text string, edits {EDITS_TYPE}, wanted string"
    ).coalesce(1)
    counted = count_tokens(docs, ranks)
    stale = count_tokens(
        docs.withColumns({"real": col("text"), "text": lit("x")}), ranks
    )
    combined = counted.unionByName(stale.drop("text").withColumnRenamed("real", "text"))
    for row in recount_tokens(combined, col("edits"), ranks).collect():
        assert (row.text, row.n_tokens) == (row.wanted, len(tiktoken_ids(row.wanted)))


def test_counts_tokens_for_edge_case_rows(
    spark, odd_docs, no_docs, ranks, tiktoken_ids
):
    counts = count_tokens(odd_docs, ranks).select("n_tokens").collect()
    assert [row.n_tokens for row in counts] == [
        len(tiktoken_ids(row[1])) for row in EDGE_CASE_ROWS
    ]
    assert count_tokens(no_docs, ranks).collect() == []
    whitespace_df = count_tokens(documents(spark, [" " * 1_100_000]), ranks)
    assert count_row_occurrences(whitespace_df, "n_tokens") == {1_100_000: 1}


def test_count_matches_tiktoken_for_long_supplementary_plane_text(
    spark, ranks, tiktoken_ids
):
    text = "".join(f"{chr(code_point)}'s" for code_point in range(0x10000, 0x34000, 5))
    counted = count_tokens(documents(spark, [text]), ranks)
    assert count_row_occurrences(counted, "n_tokens") == {len(tiktoken_ids(text)): 1}
