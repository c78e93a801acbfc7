"""DuckDB reference queries over the same tables, for the results that can be expressed in SQL."""

from tidemill.llm.documents import WORD_PATTERN
from tidemill.llm.quality_rules import STOP_WORDS

_ALL_STOP_WORDS = sorted({word for words in STOP_WORDS.values() for word in words})

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, lang, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines
    FROM documents
), tokens AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS content, count(*) OVER eight AS width
    FROM tokens WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE width = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS words_covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines) AS dup_lines,
        coalesce(words_covered, 0) AS n_repeat_words, len(regexp_extract_all(body, '\p{{Lu}}')) AS capitals,
        CASE WHEN lang IN {tuple(STOP_WORDS)}
            THEN len(list_filter(words, lambda word: list_contains({_ALL_STOP_WORDS}, lower(word)))) END AS stops,
        len(lines) AS n_lines, len(list_filter(lines, lambda line: regexp_matches(line, '^\s*[-*•‣◦▪]'))) AS bullets,
        len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$'))) AS ellipses
    FROM split LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, list_filter([
        CASE WHEN n_words < 20 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 30 * n_words THEN 'repeated_words' END,
        CASE WHEN 2 * word_chars < 5 * n_words OR word_chars > 12 * n_words THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 10 * capitals > 4 * word_chars THEN 'capitals' END,
        CASE WHEN 100 * stops < 4 * n_words THEN 'stop_words' END,
        CASE WHEN 2 * dup_lines > n_lines THEN 'repeated_lines' END,
        CASE WHEN 10 * bullets > 9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN 10 * ellipses > 3 * n_lines THEN 'ellipsis_lines' END
    ], lambda name: name IS NOT NULL) AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, dup_lines::BIGINT AS n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, len(failed_rules) = 0 AS kept,
    coalesce(array_to_string(failed_rules, ','), '') AS failed_rules
FROM judged
"""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        coalesce(list_sum(list_transform(list_zip(asking.weights, other.weights), lambda p: p[1] * p[2])), 0) AS total
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY total DESC, vec_id)::INTEGER AS rank,
    vec_id, total::BIGINT AS score
FROM scored QUALIFY rank <= 20
"""
