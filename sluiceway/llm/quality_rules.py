"""Quality filtering rules based on document length, repetition and n-gram likelihood."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sluiceway.llm.columns import WORD, let, null_to_empty, with_fields, words
from sluiceway.llm.likelihood_ratio import LikelihoodRatio

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5


def apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatio,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_log_ratio: float = -0.4,
) -> DataFrame:
    """Add the :func:`text_measures` fields, ``log_ratio``, ``base_failed`` and ``kept`` as columns.

    A text fails the base rules if it is too short (including null or empty) or too repetitive.
    Otherwise it is kept if the model's log ratio is at least ``min_log_ratio``. The default accepts
    text whose n-grams are two thirds as likely in trusted text; a threshold of zero would reject
    half of an already clean corpus. Rows are evaluated independently, so duplicate rows get the
    same result.
    """
    log_ratio = model.score("text")
    scored = let(
        text_measures("text"), lambda metrics: metrics.withField("log_ratio", log_ratio)
    )
    too_short = col("n_words") < min_words
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = too_short | too_repetitive
    is_kept = ~base_failed & (col("log_ratio") >= min_log_ratio)
    return with_fields(docs, scored).withColumns(
        {"base_failed": base_failed, "kept": is_kept}
    )


def text_measures(text: Column | str) -> Column:
    """Return a struct of text metrics, all of which are 0 for a null text.

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in those words.
    - ``n_symbols``: number of markup or decorative characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a five-word window that occurs more than once.
    """
    text = null_to_empty(text)

    def compute_metrics(word_array: Column) -> Column:
        counts = {
            "n_words": size(word_array),
            "word_chars": length(array_join(word_array, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines(text), repeats),
            "n_repeat_words": let(
                window_hashes(word_array, REPEAT_WINDOW),
                _count_words_in_repeated_windows,
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(words(text), compute_metrics)


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def repeats(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(items) - size(array_distinct(items))


def window_hashes(word_array: Column, width: int) -> Column:
    """Return a 64-bit hash of each sliding window of ``width`` words, in text order."""

    def hash_windows(word_hashes: Column) -> Column:
        def hash_window(last_hash: Column, start: Column) -> Column:
            return xxhash64(
                *(word_hashes[start + i] for i in range(width - 1)), last_hash
            )

        return transform(F.slice(word_hashes, width, size(word_hashes)), hash_window)

    return let(transform(word_array, lambda word: xxhash64(word)), hash_windows)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicate windows adjacent, so the cost is O(n log n) instead of O(n^2).
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            previous = get(sorted_windows, i - 1)
            following = get(sorted_windows, i + 1)
            return (window["hash"] == previous["hash"]) | (
                window["hash"] == following["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    indexed_windows = transform(
        windows, lambda x, i: struct(x.alias("hash"), i.alias("start"))
    )
    starts = let(sort_array(indexed_windows), find_duplicate_starts)
    return when(repeats(windows) == 0, 0).otherwise(let(starts, count_covered_words))
