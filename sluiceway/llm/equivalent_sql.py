"""DuckDB reference queries used to test the parts of the corpus reports expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

TEXT_MEASURES = rf"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
windows AS (
    SELECT row_id, unnest(range(1, len(words) - 3)) AS start,
        unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) AS five
    FROM split
),
repeated AS (
    SELECT row_id, unnest(range(start, start + 5)) AS position
    FROM (SELECT row_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, five) > 1)
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(DISTINCT position) FROM repeated WHERE row_id = split.row_id) AS n_repeat_words
FROM split
"""

DOCUMENT_AND_SOURCE_SIZES = f"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_WORDS}) AS size FROM documents)
"""
