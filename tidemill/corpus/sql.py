"""DuckDB reference SQL that defines the expected results of the corpus queries in tests."""

TOKENS = r"""
WITH texts AS (SELECT *, regexp_extract_all(lower(coalesce(body, '')), '\pL+') AS words FROM articles),
tokens AS MATERIALIZED (
    SELECT article_id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word FROM texts
),
vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS word_index, count(*) AS occurrences,
           count(DISTINCT article_id) AS article_count,
           ln((SELECT count(DISTINCT article_id) FROM tokens) / count(DISTINCT article_id)) AS idf
    FROM tokens GROUP BY word
)"""


def build_window_pairs_sql(window_size: int, tokens_table: str = "tokens") -> str:
    """Build a subquery that returns all ordered token pairs at most ``window_size`` positions apart."""
    return f"""(
        SELECT a.article_id, a.pos, b.pos AS context_pos, a.word, b.word AS context, abs(step) AS distance
        FROM (SELECT *, unnest(range(-{window_size}, {window_size} + 1)) AS step FROM {tokens_table}) a
        JOIN {tokens_table} b ON b.article_id = a.article_id AND b.pos = a.pos + step WHERE step <> 0
    )"""


VOCABULARY = f"{TOKENS} SELECT * FROM vocabulary"

COMMON_WORD_INDEXES = f"""{TOKENS}
SELECT article_id, coalesce(list(word_index::INT ORDER BY pos) FILTER (word_index < 1000), []) AS word_indexes,
       count(*) FILTER (word_index >= 1000) AS dropped
FROM articles LEFT JOIN tokens USING (article_id) LEFT JOIN vocabulary USING (word) GROUP BY article_id
"""

WORD_ARTICLE_WEIGHTS = f"""{TOKENS}
SELECT word, article_id, count(*) AS occurrences, count(*) * idf AS weight
FROM tokens JOIN vocabulary USING (word) GROUP BY word, article_id, idf
"""

TASK_COVERAGE = TOKENS + " UNION ALL ".join(
    f"""
    SELECT '{task}' AS task, count(*) AS tokens, count(DISTINCT word) AS words,
           count(DISTINCT word) FILTER (in_vec IS NOT NULL) AS known_words,
           known_words / nullif((SELECT count(*) FROM word_vectors), 0) AS table_coverage,
           count(in_vec) / nullif(count(*), 0) AS token_coverage
    FROM tokens JOIN articles USING (article_id) LEFT JOIN word_vectors USING (word) WHERE {column} IS NOT NULL
    """
    for task, column in {
        "sentiment": "sentiment",
        "names": "token_labels",
        "corpus": "article_id",
    }.items()
)

DIRECTIONAL_COUNTS = f"""{TOKENS}
SELECT word, context, count(*) FILTER (context_pos < pos) AS left_count,
       count(*) FILTER (context_pos > pos) AS right_count, count(*) AS pair_count
FROM {build_window_pairs_sql(5)} GROUP BY ALL
"""

CAPPED_AND_FILTERED_COUNTS = f"""{TOKENS},
content AS (
    SELECT article_id, word, row_number() OVER (PARTITION BY article_id ORDER BY pos) AS pos
    FROM tokens WHERE word NOT IN (SELECT word FROM word_vectors WHERE is_function_word)
)
SELECT word, context, least(count(*) FILTER (whole), 100) AS capped_count, count(*) FILTER (NOT whole) AS content_count
FROM (SELECT word, context, true AS whole FROM {build_window_pairs_sql(5)}
      UNION ALL SELECT word, context, false FROM {build_window_pairs_sql(5, "content")})
GROUP BY word, context
"""

GAUSSIAN_WEIGHTED_COUNTS = f"""{TOKENS}
SELECT word, context, count(*) AS pair_count, sum(exp(-distance * distance / 8)) AS weight
FROM {build_window_pairs_sql(5)} GROUP BY ALL
"""

POSITIVE_CORRELATIONS = f"""{TOKENS}
SELECT word, context, n AS pair_count, (t * n - r * c) / sqrt(r * (t - r) * c * (t - c)) AS correlation
FROM (SELECT word, context, count(*) AS n, sum(count(*)) OVER (PARTITION BY word) AS r,
             sum(count(*)) OVER (PARTITION BY context) AS c, sum(count(*)) OVER () AS t
      FROM {build_window_pairs_sql(5)} GROUP BY word, context)
WHERE t * n > r * c
"""

HARMONIC_WEIGHTS = f"{TOKENS} SELECT word, context, sum(1 / distance) AS weight FROM {build_window_pairs_sql(10)} GROUP BY ALL"

TOP_KEYWORD_MATCHES = rf"""{TOKENS},
keywords AS (
    SELECT DISTINCT campaign_id, unnest(regexp_extract_all(lower(search_phrase), '\pL+')) AS word FROM campaigns
)
SELECT campaign_id,
       (row_number() OVER (PARTITION BY campaign_id ORDER BY matched_words DESC, score DESC, article_id))::INT AS place,
       article_id, matched_words, score
FROM (SELECT campaign_id, article_id, count(DISTINCT word) AS matched_words, count(*) AS score
      FROM keywords JOIN tokens USING (word) GROUP BY ALL)
QUALIFY place <= 10
"""

# DuckDB has no regex lookaround, so digit sequences are wrapped in angle brackets to mark their boundaries.
MENTIONS = r"""
WITH found(article_id, kind, mentions) AS (
    SELECT article_id, 'price', regexp_extract_all(body, '[$¥]\d+(,\d{3})*(\.\d\d)?') FROM articles
    UNION ALL
    SELECT article_id, 'date', regexp_extract_all(regexp_replace(body, '(\d+)', '<\1>', 'g'), '<\d{4}>-<\d\d?>-<\d\d?>')
    FROM articles
)
SELECT *, CASE kind WHEN 'price' THEN try_cast(translate(mention, '$¥,', '') AS DOUBLE) END AS amount,
       CASE WHEN kind = 'date' AND mention NOT LIKE '0000%' THEN try_cast(mention AS DATE) END AS mention_date
FROM (SELECT article_id, kind, (generate_subscripts(mentions, 1) - 1)::INT AS mention_no,
             translate(unnest(mentions), '<>', '') AS mention FROM found)
"""

ADJACENT_PAIRS = f"{TOKENS} SELECT article_id, pos, context_pos, word AS centre, context FROM {build_window_pairs_sql(1)}"

NOISE_PROBABILITIES = f"""{TOKENS}
SELECT word, occurrences, pow(occurrences, 0.75) / sum(pow(occurrences, 0.75)) OVER () AS probability,
       sum(pow(occurrences, 0.75)) OVER (ORDER BY word_index) / sum(pow(occurrences, 0.75)) OVER () AS cumulative
FROM vocabulary
"""
