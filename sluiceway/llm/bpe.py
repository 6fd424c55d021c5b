"""Byte-level BPE built from Spark expressions, producing the same token ids as tiktoken.

Each word (a match of the split pattern) is encoded by repeatedly merging its bytes using a literal
rank map. Frequent words are encoded once and stored in a lookup table. The rest are encoded
inline, so documents and their token ids are never shuffled. Only decoding uses Arrow.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from sluiceway.llm.batches import split_batches
from sluiceway.llm.columns import (
    columns_except,
    large_literal,
    let,
    null_to_empty,
    with_lookup,
)
from sluiceway.llm.vocabulary import SPLIT_PATTERN, Ranks, expand_unicode_classes
from sluiceway.scratch import materialize, materialized

MAX_TABLE_WORDS = 500_000
MAX_TABLE_WORD_BYTES = 32

# Spark map lookups are linear scans, so large maps are split into arrays of hash buckets.
_PAIR_BUCKETS = 1 << 16
_WORD_BUCKETS = 1 << 17
# Prefilter to at most this multiple of the word limit before selecting the most frequent words.
_SHORTLIST_FACTOR = 64

# During merging, each token is represented by one four-byte character. These characters sort in
# rank order, so a token pair is a substring and a merge is a string replacement.
_FIRST_CHARACTER, _CHARACTER_BYTES = 0x10000, 4
_FINISHED = "."
# Splitting shorter words into segments would cost more than it saves.
_LONG_WORD_BYTES = 64

# The JVM tests ranges sequentially, so only use them for code points it considers unassigned.
_JVM_CLASS = r"[{name}[\p{{Cn}}&&[{ranges}]]]"


class ByteBpe:
    """Byte-level BPE encoder and decoder for a vocabulary whose ranks define the merge order."""

    def __init__(self, ranks: Ranks) -> None:
        self._ranks = ranks
        self._ids = range(max(ranks.values()) + 1)

    def encode(
        self, docs_df: DataFrame, max_table_words: int = MAX_TABLE_WORDS
    ) -> DataFrame:
        """Add ``token_ids`` for each full text. Null and empty texts produce an empty array.

        There are no special tokens. Letters and digits newer than the JVM's Unicode version are
        still recognized. ``max_table_words`` limits the word lookup table sent to each task (about
        80 bytes per word); it affects performance only, never the token ids.
        """
        merges_df = self._merges(docs_df.sparkSession)

        def encode_words(words: Column, tables: Column) -> Column:
            def encode_word(word: Column) -> Column:
                cached_ids = tables["known"][_word_bucket(word)][word]
                return coalesce(cached_ids, self._fold(word, tables))

            return flatten(transform(words, encode_word))

        tables = {
            "known": self._word_table(docs_df, merges_df, max_table_words),
            "merges": merges_df,
        }
        return with_lookup(
            docs_df, "token_ids", _pretokenize("text"), encode_words, **tables
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Replace ``token_ids`` with two binary columns, both empty for a null array.

        ``decoded`` contains the concatenated token bytes. ``packed`` contains the ids as
        little-endian 32-bit integers, the format that training loaders memory-map. Null and unknown
        ids are omitted from both.
        """
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        token_bytes = pa.array(
            [tokens_by_id.get(rank, b"") for rank in self._ids], pa.binary()
        )
        id_bytes = pa.array(
            [rank.to_bytes(4, "little") for rank in self._ids], pa.binary()
        )

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                binary_cols = [
                    _concat_token_bytes(batch["ids"], table)
                    for table in (token_bytes, id_bytes)
                ]
                yield pa.record_batch(
                    [batch["row"], *binary_cols], ["row", "decoded", "packed"]
                )

        row = struct(
            *columns_except(encoded_df, "token_ids", "decoded", "packed")
        ).alias("row")
        input_df = encoded_df.select(row, coalesce("token_ids", array()).alias("ids"))
        schema = (
            input_df.select("row")
            .schema.add("decoded", "binary")
            .add("packed", "binary")
        )
        return input_df.mapInArrow(decode_batches, schema).select(
            "row.*", "decoded", "packed"
        )

    def _merges(self, spark: SparkSession) -> DataFrame:
        """Build the merge table, mapping each token pair to its merged token followed by the pair."""
        buckets: list[dict[bytes, str]] = [{} for _ in range(_PAIR_BUCKETS)]
        for token in self._ranks:
            for left, right in ((token[:i], token[i:]) for i in range(1, len(token))):
                if left in self._ranks and right in self._ranks:
                    pair = self._spelt(left, right).encode()
                    buckets[crc32(pair) % _PAIR_BUCKETS][pair] = self._spelt(
                        token, left, right
                    )
        return large_literal(spark, buckets, "array<map<binary, string>>")

    def _spelt(self, *tokens: bytes) -> str:
        return "".join(chr(_FIRST_CHARACTER + self._ranks[token]) for token in tokens)

    def _fold(self, word: Column, tables: Column) -> Column:
        """Encode a word by merging all occurrences of the lowest-ranked pair until no merge applies.

        This takes min(byte length, vocabulary size) steps, and each step scans all bytes. Long
        words are therefore split into segments at boundaries that no token can span.
        """

        def merge_best_pair(tokens: Column, _step: Column) -> Column:
            def lookup_merge(start: Column) -> Column:
                pair = substring(tokens.cast("binary"), start, 2 * _CHARACTER_BYTES)
                bucket = F.crc32(pair).bitwiseAND(_PAIR_BUCKETS - 1)
                return tables["merges"][bucket][pair]

            def apply_merge(merge: Column) -> Column:
                merged = replace(tokens, merge.substr(2, 2), merge.substr(1, 1))
                return coalesce(merged, concat(lit(_FINISHED), tokens))

            max_start = greatest(octet_length(tokens) - _CHARACTER_BYTES, lit(1))
            pair_starts = sequence(lit(1), max_start, lit(_CHARACTER_BYTES))
            best_merge = array_min(transform(pair_starts, lookup_merge))
            return when(tokens.startswith(_FINISHED), tokens).otherwise(
                let(best_merge, apply_merge)
            )

        def to_token_ids(tokens: Column) -> Column:
            characters = split(replace(tokens, lit(_FINISHED)), "")
            return transform(characters, lambda char: F.ascii(char) - _FIRST_CHARACTER)

        def encode_segment(segment: Column) -> Column:
            all_bytes = bytes(range(256))
            byte_tokens = self._spelt(*(bytes([value]) for value in all_bytes))
            initial_tokens = translate(
                segment, all_bytes.decode("ISO-8859-1"), byte_tokens
            )
            steps = sequence(lit(1), least(length(segment), lit(len(self._ranks))))
            return aggregate(steps, initial_tokens, merge_best_pair, to_token_ids)

        latin1_word = F.decode(word.cast("binary"), "ISO-8859-1")
        split_segments = regexp_extract_all(latin1_word, lit(self._run_pattern), 0)
        is_long = octet_length(word) > _LONG_WORD_BYTES
        segments = when(is_long, split_segments).otherwise(array(latin1_word))
        return flatten(transform(segments, encode_segment))

    @cached_property
    def _run_pattern(self) -> str:
        """A regex matching segments in which every adjacent byte pair occurs in some token."""
        successors = defaultdict(str)
        for first, second in sorted(
            {pair for token in self._ranks for pair in pairwise(token)}
        ):
            successors[first] += rf"\x{second:02x}"
        alternatives = "|".join(
            rf"\x{first:02x}(?=[{next_bytes}])"
            for first, next_bytes in successors.items()
        )
        return f"(?s)(?:{alternatives})*+."

    def _word_table(
        self, docs_df: DataFrame, merges_df: DataFrame, max_words: int
    ) -> DataFrame:
        """Build a single-value table of hash-bucketed maps from the most frequent words to token ids."""
        word_counts_df = (
            docs_df.select(explode(_pretokenize("text")).alias("word"))
            .filter(octet_length("word") <= MAX_TABLE_WORD_BYTES)
            .groupBy("word")
            .count()
        )
        with materialized(word_counts_df.filter("count > 1")) as repeated_words_df:
            total_count = repeated_words_df.agg(F.sum("count")).first()[0] or 0
            top_words_df = (
                repeated_words_df.filter(
                    col("count")
                    >= total_count / (_SHORTLIST_FACTOR * max(max_words, 1))
                )
                .orderBy(desc("count"), "word")
                .limit(max_words)
                .repartition(docs_df.sparkSession.sparkContext.defaultParallelism)
                .withColumn("id", _word_bucket(col("word")))
            )
            encoded_df = with_lookup(
                top_words_df, "ids", col("word"), self._fold, merges=merges_df
            )
            encoded_df = materialize(encoded_df, "folded-words")

        by_frequency = sort_array(
            collect_list(struct("count", "word", "ids")), asc=False
        )
        entries = map_from_arrays(by_frequency["word"], by_frequency["ids"]).alias(
            "entries"
        )
        bucket_ids_df = docs_df.sparkSession.range(_WORD_BUCKETS)
        buckets_df = bucket_ids_df.join(
            encoded_df.groupBy("id").agg(entries), "id", "left"
        )
        bucket_list = collect_list(struct(col("id").cast("int").alias("id"), "entries"))
        sorted_buckets = array_sort(
            bucket_list, lambda left, right: left["id"] - right["id"]
        )
        return buckets_df.agg(sorted_buckets["entries"].alias("words"))


def _pretokenize(text: Column | str) -> Column:
    # Fast path: try complete runs of letters known to the JVM first. This is safe because no
    # earlier alternative in the split pattern can start the same way.
    pattern = r"(?U) ?+\p{L}++(?!\p{Cn})|" + expand_unicode_classes(
        SPLIT_PATTERN, _JVM_CLASS
    )
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def _word_bucket(word: Column) -> Column:
    return F.crc32(word).bitwiseAND(_WORD_BUCKETS - 1)


def _concat_token_bytes(
    token_ids: pa.ListArray, token_bytes: pa.BinaryArray
) -> pa.BinaryArray:
    """Concatenate each row's token bytes. Arrow stores them contiguously, so only offsets change."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    tokens = token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
    _, token_offsets, data = tokens.buffers()
    list_offsets = token_ids.offsets.to_numpy()
    row_offsets = np.frombuffer(token_offsets, np.int32)[list_offsets - list_offsets[0]]
    return pa.Array.from_buffers(
        pa.binary(), len(token_ids), [None, pa.py_buffer(row_offsets), data]
    )
